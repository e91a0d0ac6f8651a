"""Which tokens of two tokenizers cover the same stretch of a text, and how often over a corpus."""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulo.llm.columns import documents, stored
from cumulo.llm.tokens import CHUNK_CHARS, ByteTokenizer, tokenizer_file

#: Tokens that go back to Spark together.
BATCH_TOKENS = 1 << 18
#: Columns that hold a text's tokens.
TOKENS = ["a_ids", "b_ids", "a_inner", "b_inner"]


class PlainByteTokenizer(ByteTokenizer):
    """A byte-level tokenizer to which strings of special tokens are ordinary text."""

    def _encode_chunk(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special=set(), disallowed_special=())

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """The byte at which each token ends."""
        return np.cumsum(self._widths[ids])


class PieceTokenizer:
    """A SentencePiece vocabulary, whose pieces are known by the bytes that they stand for."""

    def __init__(self, path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self._bytes = [bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()
                       for i, piece in enumerate(pieces)]
        self._widths = np.array([len(piece) for piece in self._bytes])
        # Where no piece runs on over a space, a text can be cut before one without changing its pieces.
        self._cuts = not any(re.search("[^▁]▁", piece) for piece in pieces)

    def _chunks(self, text: str, chunk: int) -> Iterator[str]:
        start = 0
        while self._cuts and len(text) - start > chunk:
            cut = re.compile(r"(?<=[^ ▁]) (?!\Z)").search(text, start + chunk)
            if not cut:
                break
            yield text[start:cut.start()]
            start = cut.end()  # the space comes back: the tokenizer puts one before every text
        yield text[start:]

    def encode(self, text: str, chunk: int = CHUNK_CHARS) -> np.ndarray:
        return np.concatenate([np.array(self._model.encode(part), dtype=np.int32) for part in self._chunks(text, chunk)])

    def ends(self, ids: np.ndarray) -> np.ndarray:
        return np.cumsum(self._widths[ids])

    def spells(self, ids: np.ndarray, text: bytes) -> bool:
        """Whether the tokens' bytes are those of ``text``."""
        return b"".join([self._bytes[i] for i in ids.tolist()]) == text


@functools.lru_cache(maxsize=2)
def _tokenizers(byte_path: str, piece_path: str) -> tuple[PlainByteTokenizer, PieceTokenizer]:
    return PlainByteTokenizer(byte_path), PieceTokenizer(piece_path)


def match_ends(a: np.ndarray, b: np.ndarray) -> tuple[list[int], list[int]]:
    """The tokens on either side that end inside a group, that is, where no token of the other side ends.

    ``a`` and ``b`` are the rising places at which tokens end; the last ones
    are equal.  Over long stretches tokens match one to one, at a constant
    shift between their numbers.  Such a stretch is jumped in steps that double
    while all ends in them are equal and then halve down to its exact end.
    Where ends differ, the side that is behind moves on until they meet again,
    which gives the next shift.
    """
    ends_a, ends_b, width = a.tolist(), b.tolist(), a.itemsize
    raw_a, raw_b = a.tobytes(), b.tobytes()  # ranges of bytes compare fastest
    inner_a, inner_b = [], []
    i, shift, n = 0, 0, len(ends_a)
    while i < n:
        at_a, at_b, step = i * width, (i + shift) * width, width
        while at_a < len(raw_a) and raw_a[at_a:at_a + step] == raw_b[at_b:at_b + step]:
            at_a += step
            at_b += step
            step *= 2
        while step > width and at_a < len(raw_a):
            step //= 2
            if raw_a[at_a:at_a + step] == raw_b[at_b:at_b + step]:
                at_a += step
                at_b += step
        i = at_a // width
        if i < n:
            j = i + shift
            left, right = ends_a[i], ends_b[j]
            while left != right:
                if left < right:
                    inner_a.append(i)
                    i += 1
                    left = ends_a[i]
                else:
                    inner_b.append(j)
                    j += 1
                    right = ends_b[j]
            shift = j - i
            i += 1
    return inner_a, inner_b


def _pack(values: list | np.ndarray) -> bytes:
    """Numbers as bytes, in the least width that holds them all; the first byte tells it."""
    width = 2 if len(values) == 0 or np.max(values) < 1 << 16 else 4
    return bytes([width]) + np.asarray(values).astype(f"<u{width}").tobytes()


def align_tokens(docs: DataFrame, byte_path: str | None = None, piece_path: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text", packed: bool = False) -> DataFrame:
    """The tokens of every text under a byte-level and a piece vocabulary, in the smallest groups that cover the same bytes.

    Both tokenizers see the text after one space.  One row per input row: the
    id column, ``a_ids`` and ``b_ids`` (byte-level and piece tokens) and
    ``a_inner`` and ``b_inner``, the places in them of tokens after which their
    group goes on.  All are empty for null and empty texts, and for texts that
    the pieces do not spell byte for byte, such as those that hold a U+2581.
    Other columns of ``docs`` are left out, whatever their names.  With
    ``packed``, the four columns are binary, which takes half the memory in
    large tables; ``count_links`` and ``score_links`` read both forms.
    """
    paths = byte_path or tokenizer_file(), piece_path or tokenizer_file("piece_bpe_32k.model")
    kind = dict(docs.dtypes)[id_col]
    nothing = [np.zeros(0, np.int32)] * 4

    def one(text: str | None) -> list:
        tokenizer_a, tokenizer_b = _tokenizers(*paths)
        if text:
            b = tokenizer_b.encode(text)
            if tokenizer_b.spells(b, f" {text}".encode()):
                a = tokenizer_a.encode(f" {text}")
                return [a, b, *match_ends(tokenizer_a.ends(a), tokenizer_b.ends(b))]
        return nothing

    def together(ids: pa.Array, found: list[list]) -> pa.RecordBatch:
        if packed:
            return pa.record_batch([ids, *(pa.array(map(_pack, column), pa.binary()) for column in zip(*found))], [id_col, *TOKENS])
        columns = [pa.ListArray.from_arrays(
            pa.array(np.cumsum([0, *map(len, column)]), pa.int32()), pa.array(np.concatenate(column).astype(np.int32)))
            for column in zip(*found)]
        return pa.record_batch([ids, *columns], [id_col, *TOKENS])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, size, found = 0, 0, []
            for text in batch.column(1):
                found.append(one(text.as_py()))
                size += len(found[-1][0])
                if size > BATCH_TOKENS:
                    yield together(batch.column(0).slice(first, len(found)), found)
                    first, size, found = first + len(found), 0, []
            if found:
                yield together(batch.column(0).slice(first, len(found)), found)

    return docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).mapInArrow(
        align, f"`{id_col}` {kind}, " + ", ".join(f"{name} {'binary' if packed else 'array<int>'}" for name in TOKENS))


def _last(n: int, inner: np.ndarray) -> np.ndarray:
    """Which of ``n`` tokens end their group."""
    last = np.ones(n, bool)
    last[inner] = False
    return last


def _texts(*columns: pa.Array) -> Iterator[list[np.ndarray]]:
    """The numbers of list or packed columns, row by row."""
    for row in zip(*columns):
        if isinstance(row[0], pa.ListScalar):
            yield [value.values.to_numpy() for value in row]
        else:
            buffers = [value.as_buffer() for value in row]
            yield [np.frombuffer(buffer, f"<u{buffer[0]}", offset=1).astype(np.int32) for buffer in buffers]


def _links(a: np.ndarray, b: np.ndarray, inner_a: np.ndarray, inner_b: np.ndarray) -> np.ndarray:
    """The two tokens that end each group, as one number."""
    return a[_last(len(a), inner_a)].astype(np.int64) << 32 | b[_last(len(b), inner_b)]


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each byte-level token and each piece end together: ``a_id``, ``b_id`` and ``n``."""
    def summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        pairs, places = np.unique(np.concatenate([pairs for pairs, _ in parts]), return_inverse=True)
        return pairs, np.bincount(places, np.concatenate([n for _, n in parts]), len(pairs)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64), np.zeros(0, np.int64)
        waiting, size = [], 0
        for batch in batches:
            for row in _texts(*batch.columns):
                waiting.append(_links(*row))
                size += len(waiting[-1])
                if size > 4 * BATCH_TOKENS:
                    total = summed([total, np.unique(np.concatenate(waiting), return_counts=True)])
                    waiting, size = [], 0
        pairs, n = summed([total, *(np.unique(links, return_counts=True) for links in waiting)])
        yield pa.record_batch([pa.array(pairs >> 32), pa.array(pairs & 0xFFFFFFFF), pa.array(n)], ["a_id", "b_id", "n"])

    counted = aligned.select(*TOKENS).mapInArrow(count, "a_id long, b_id long, n long")
    return counted.groupBy("a_id", "b_id").agg(F.sum("n").alias("n"))


def _written(a: np.ndarray, b: np.ndarray, inner_a: np.ndarray, inner_b: np.ndarray) -> bytes:
    """Groups as text: ``a1,a2|b1;a3|b2,b3``."""
    last_a, last_b = _last(len(a), inner_a), _last(len(b), inner_b)
    ends_a, ends_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
    out = np.empty(len(a) + len(b), dtype=object)
    # A token stands behind all tokens of earlier groups, and a piece also behind its own group's other side.
    out[np.arange(len(a)) + np.repeat(np.append(0, ends_b)[:-1], np.diff(ends_a, prepend=0))] = _numerals()[last_a * 1, a]
    out[np.arange(len(b)) + np.repeat(ends_a, np.diff(ends_b, prepend=0))] = _numerals()[last_b * 2, b]
    return b"".join(out.tolist())[:-1]


@functools.lru_cache(maxsize=1)
def _numerals(n: int = 1 << 17) -> np.ndarray:
    """Every token id as text, followed by each of the signs that can stand behind it."""
    return np.array([[b"%d%c" % (i, sign) for i in range(n)] for sign in b",|;"], dtype=object)


def score_links(aligned: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per text, how usual its links between the two vocabularies are over all of ``aligned``.

    Gives the id column, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links that are their piece's most frequent, ties included),
    ``count_sum`` (frequencies of all links) and ``groups_sha256`` (of the
    groups as text; '' without tokens).

    Of two tokens that end together, one is the ending of the other.  So there
    are no more pairs than bytes in both vocabularies, however large the
    corpus, and their counts fit on every machine.
    """
    counts = count_links(aligned).toArrow()
    a, b, n = (counts[name].to_numpy() for name in ("a_id", "b_id", "n"))
    order = np.argsort(pairs := a << 32 | b)
    most = np.zeros(int(b.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, b, n)
    shared = aligned.sparkSession.sparkContext.broadcast((pairs[order], n[order], (n == most[b])[order]))
    kind = dict(aligned.dtypes)[id_col]
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = shared.value
        for batch in batches:
            found = []
            for row in _texts(*batch.columns[1:]):
                links = _links(*row)
                places = np.searchsorted(pairs, links)
                found.append((len(row[0]), len(row[1]), len(links), len(links), int(best[places].sum()), int(counts[places].sum()),
                              hashlib.sha256(_written(*row)).hexdigest() if len(links) else ""))
            if found:
                yield pa.record_batch([batch.column(0), *map(pa.array, zip(*found))], [id_col, *names])

    return aligned.select(F.col(f"`{id_col}`"), *TOKENS).mapInArrow(
        score, f"`{id_col}` {kind}, {', '.join(f'{name} long' for name in names[:-1])}, groups_sha256 string")


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies meet in every document."""
    return score_links(stored(align_tokens(documents(spark, data_dir), packed=True), "token-alignment"))
