"""Token ids and counts of texts of any length under a byte-level BPE vocabulary."""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulo.llm.columns import documents

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters encoded at once, and by how many neighbouring chunks overlap at first.
CHUNK_CHARS = 1 << 17
OVERLAP_CHARS = 1 << 9


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class ByteTokenizer:
    """Encodes texts with the vocabulary of a byte-level BPE ``.json`` file.

    The ids are those that the file's own library gives without added begin or
    end tokens; strings of special tokens inside a text become those tokens.
    The merges run in a second library that reads the same vocabulary several
    times as fast.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {token["content"]: token["id"] for token in spec.get("added_tokens", [])}
        # The file writes each byte as a visible character: itself if printable, else the next free one from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = sorted(set(range(256)) - set(shown))
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(byte_of[c] for c in token): rank
                 for token, rank in spec["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding(
            os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._widths = np.zeros(max([*ranks.values(), *special.values()]) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self._widths[rank] = len(token)
        for token, rank in special.items():
            self._widths[rank] = len(token.encode())

    def _encode_chunk(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special="all")

    def encode_parts(self, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> Iterator[np.ndarray]:
        """The ids of ``text``, in order, as one array per chunk.

        Chunks overlap, and two neighbours are joined at a place where both
        begin a token and where a space or line end follows a visible ASCII character.  No
        token spans such a place, whatever stands around it, so from there on
        the right chunk's tokens are those of the whole text.  If an overlap
        has no such place, it is doubled, up to the whole chunk, and then the
        chunk itself.
        """
        begin, end = 0, chunk
        ids = self._encode_chunk(text[begin:end])
        while end < len(text):
            left_starts = np.cumsum(self._widths[ids]) - self._widths[ids]
            width = overlap
            while True:
                start = max(begin, end - width)
                if start == begin:  # no joint in the whole chunk: read on from its beginning
                    end = begin + 2 * (end - begin)
                    ids = self._encode_chunk(text[begin:end])
                    break
                right = self._encode_chunk(text[start:start + chunk + width])
                right_starts = np.cumsum(self._widths[right]) - self._widths[right]
                shared = text[start:end].encode("utf-8", "replace")
                joint = self._joint(left_starts, right_starts, shared, len(text[begin:start].encode("utf-8", "replace")))
                if joint:
                    yield ids[:joint[0]]
                    ids, begin, end = right[joint[1]:], start + joint[2], start + chunk + width
                    break
                width *= 2
        yield ids

    @staticmethod
    def _joint(left: np.ndarray, right: np.ndarray, shared: bytes, skipped: int) -> tuple[int, int, int] | None:
        """The last joint: its token in the left and in the right chunk, and its character in the overlap."""
        seen = np.frombuffer(shared, dtype=np.uint8)
        stable = np.flatnonzero((seen[:-1] > 32) & (seen[:-1] < 127) & ((seen[1:] == 32) | (seen[1:] == 10))) + 1
        both = np.intersect1d(np.intersect1d(stable, left - skipped), right)
        if not len(both):
            return None
        at = int(both[-1])
        return (int(np.searchsorted(left, at + skipped)), int(np.searchsorted(right, at)),
                len(shared[:at].decode("utf-8", "replace")))

    def encode(self, text: str) -> np.ndarray:
        return np.concatenate(list(self.encode_parts(text)))

    def count(self, text: str) -> int:
        return sum(len(part) for part in self.encode_parts(text))


@functools.lru_cache(maxsize=4)
def byte_tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of a file, loaded once in each Python process."""
    return ByteTokenizer(path)


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None, limit: int = 512,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Size of every text in bytes and tokens, and whether it exceeds ``limit`` tokens.

    One row per input row, repeated rows included: the id column, ``n_bytes``,
    ``n_tokens`` and ``over_limit``.  A null or empty text has 0 of both.
    Other columns of ``docs`` are left out, whatever their names.
    """
    path = tokenizer_path or tokenizer_file()

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        tokenizer = byte_tokenizer(path)
        return pa.array([tokenizer.count(text) if text else 0 for text in texts.to_pylist()], pa.int64())

    counted = docs.select(
        F.col(id_col),
        F.octet_length(F.coalesce(F.col(text_col), F.lit(""))).cast("long").alias("n_bytes"),
        n_tokens(F.col(text_col)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, flagging those over 512 tokens."""
    return count_tokens(documents(spark, data_dir))
