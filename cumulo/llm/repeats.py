"""Removing long passages that repeat anywhere in a corpus, found by prefix doubling."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulo.llm.columns import documents, stored

#: Start positions whose ranks are worked out at once; it bounds a task's memory for very long texts.
BLOCK = 1 << 20
_ODD = 0x9E3779B97F4A7C15


@cache
def _powers(count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, and a random number for each byte."""
    def powers(of: int) -> np.ndarray:
        factors = np.full(count, of, np.uint64)
        factors[0] = 1
        return np.cumprod(factors)

    letters = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
    return powers(_ODD), powers(pow(_ODD, -1, 1 << 64)), letters


class Ranks:
    """Ranks of the substrings of one stretch of bytes: equal strings have equal 64-bit ranks."""

    def __init__(self, data: np.ndarray):
        up, self._down, letters = _powers(BLOCK + 4096)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters[data] * up[:len(data)])])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        rank = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        rank = (rank ^ (rank >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return rank ^ (rank >> np.uint64(32))

    def doubled(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Ranks of strings of ``length`` from the pair of ranks of their two halves."""
        half = (length + 1) // 2
        first, second = self.of(starts, starts + half), self.of(starts + length - half, starts + length)
        return (first * np.uint64(_ODD) + second) ^ (second >> np.uint64(31))


def _blocks(text: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Stretches of the text that each hold up to ``BLOCK`` starts of strings of ``length``."""
    data = np.frombuffer(text, np.uint8)
    for start in range(0, len(data) - length + 1, BLOCK):
        yield start, data[start:start + BLOCK + length - 1]


def sampled_runs(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Group the starts of all strings of ``length`` by the smallest half-length rank inside each string.

    Equal strings have the same smallest rank, and neighbouring starts mostly
    share theirs, so that one row stands for a run of starts.  Gives, per run,
    the rank, the first start, the number of starts, and whether the ranked
    half occurs in the run more than once.
    """
    half = (length + 1) // 2
    for offset, data in _blocks(text, length):
        ranks = Ranks(data)
        starts = np.arange(len(data) - half + 1)
        own = ranks.of(starts, starts + half)
        least, width, window = own, 1, length - half + 1
        while 2 * width <= window:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if width < window:
            least = np.minimum(least[:width - window], least[window - width:])
        first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        count = np.diff(np.append(first, len(least)))
        again = np.append((own[:len(least) - 1] == least[:-1]) & (least[1:] == least[:-1]), False)
        yield least[first].view(np.int64), first + offset, count, np.logical_or.reduceat(again, first)


def _batches(rows: Iterator[tuple[np.ndarray, ...]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of a bounded size from many small groups of arrays."""
    waiting, size = [], 0
    for arrays in rows:
        waiting.append(arrays)
        size += len(arrays[0])
        if size >= 1 << 16:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*waiting, strict=True)], names)
            waiting, size = [], 0
    if size:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*waiting, strict=True)], names)


def _spans(runs: list[dict], offset: int, stop: int) -> np.ndarray:
    """First start and one past the last start of the runs that begin in a block, counted from its beginning."""
    found = np.array([(run["at"], run["at"] + run["n"]) for run in runs], np.int64).reshape(-1, 2)
    return found[(found[:, 0] >= offset) & (found[:, 0] < stop)] - offset


def repeated_passages(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What remains of each text that shares a string of ``length`` bytes with another place.

    Every byte under a string that also starts elsewhere, in the same text or
    in another row's, is taken out; all places lose it, and places are judged
    on the texts as given.  One row per distinct changed text: ``text_key``
    (its hash), ``kept`` (the remaining bytes), ``n_removed`` and ``n_spans``
    (the number of removed stretches).  Null and short texts never change.

    The search is prefix doubling with positions dropped early.  First each run
    of starts is ranked by a string of half the length, and runs with a rank of
    their own end there.  The others are compared as a whole, context included.
    Where that does not settle it, each start is ranked by the pair of
    half-length ranks at itself and half a length on, and shared pairs are repeats.
    """
    texts = docs.select(F.xxhash64(F.col(text_col)).alias("text_key"), F.xxhash64(F.col(id_col)).alias("row"),
                        F.col(text_col).cast("binary").alias("data")).where(F.octet_length("data") >= length)
    # Equal texts are repeats from end to end; one of them is compared with the others.
    distinct = texts.groupBy("text_key").agg(
        F.min("row").alias("row"), F.count("*").alias("copies"), F.max(F.octet_length("data")).alias("size"))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for text_key, data in zip(batch["text_key"].to_pylist(), batch["data"], strict=True):
                    for rank, at, n, again in sampled_runs(data.as_py(), length):
                        yield np.full(len(at), text_key), rank, at, n, again
        return _batches(rows(), ["text_key", "rank", "at", "n", "again"])

    runs = texts.select("text_key", "data").mapInArrow(sample, "text_key long, rank long, at long, n long, again boolean")
    # All places of a rank meet once, and only those of shared ranks go on.
    equal = Window.partitionBy("rank")
    many = [F.min(c).over(equal) != F.max(c).over(equal) for c in ("text_key", "at")]
    shared = runs.select("text_key", "at", "n", (many[0] | many[1] | F.max("again").over(equal)).alias("shared")).where("shared")
    open_runs = shared.groupBy("text_key").agg(F.collect_set(F.struct("at", "n")).alias("runs"))

    # The texts that a shared half touches.
    touched = stored(texts.join(distinct.join(open_runs, "text_key"), ["text_key", "row"]).select(
        "text_key", "data", "copies", "runs"), "repeats")

    def whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for text_key, data, own in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    for offset, block in _blocks(data, length):
                        spans = _spans(own, offset, offset + BLOCK)
                        ranks = Ranks(block).of(spans[:, 0], spans[:, 1] + length - 1)
                        yield (np.full(len(spans), text_key), spans[:, 0] + offset, spans[:, 1] - spans[:, 0],
                               ranks.view(np.int64))
        return _batches(rows(), ["text_key", "at", "n", "rank"])

    wholes = touched.select("text_key", "data", "runs").mapInArrow(whole_runs, "text_key long, at long, n long, rank long")
    place = F.xxhash64("text_key", "at")
    groups = wholes.groupBy("rank", "n").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    judged = wholes.join(groups, ["rank", "n"]).select(
        "text_key", "at", "n", (F.col("first") != F.col("last")).alias("repeated"), (place == F.col("first")).alias("speaks"))
    judged = stored(judged, "repeats")

    def single_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for text_key, data, own in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    for offset, block in _blocks(data, length):
                        spans = _spans(own, offset, offset + BLOCK)
                        if len(spans):
                            starts = np.concatenate([np.arange(*span) for span in spans])
                            ranks = Ranks(block).doubled(starts, length)
                            yield np.full(len(starts), text_key), starts + offset, ranks.view(np.int64)
        return _batches(rows(), ["text_key", "at", "rank"])

    # One run speaks for all that equal it.
    speaking = judged.where("speaks").groupBy("text_key").agg(F.collect_set(F.struct("at", "n")).alias("runs"))
    starts = touched.select("text_key", "data").join(speaking, "text_key").mapInArrow(
        single_starts, "text_key long, at long, rank long")
    pairs = starts.select("text_key", "at", F.count("*").over(equal).alias("places")).where("places > 1")
    found = stored(pairs.groupBy("text_key").agg(F.collect_set("at").alias("starts")), "repeats")
    settled = judged.where("repeated").groupBy("text_key").agg(F.collect_set(F.struct("at", "n")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64())
        for batch in batches:
            rows = []
            for text_key, data, runs, starts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                edges = np.zeros(len(data) + 1, np.int64)
                np.add.at(edges, [run["at"] for run in runs or []] + (starts or []), 1)
                np.add.at(edges, [run["at"] + run["n"] + length - 1 for run in runs or []]
                          + [at + length for at in starts or []], -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                rows.append((text_key, kept, len(data) - len(kept), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)],
                ["text_key", "kept", "n_removed", "n_spans"])

    parts = touched.where("copies = 1").select("text_key", "data").join(settled, "text_key", "left").join(
        found, "text_key", "left").where("runs is not null or starts is not null").mapInArrow(
        cut, "text_key long, kept binary, n_removed long, n_spans long")
    return parts.unionByName(distinct.where("copies > 1").select(
        "text_key", F.lit(b"").alias("kept"), F.col("size").cast("long").alias("n_removed"), F.lit(1).cast("long").alias("n_spans")))


def cut_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with repeated passages taken out of their texts; see ``repeated_passages``.

    A character of which a part goes, goes whole.  Rows stay even if nothing is left of their text.
    """
    changed = repeated_passages(docs, length, id_col, text_col).select("text_key", "kept")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                       F.xxhash64(F.col(text_col)).alias("text_key"))

    @F.arrow_udf("string")
    def whole_characters(kept: pa.Array) -> pa.Array:
        return pa.array([None if data is None else data.decode("utf-8", "ignore") for data in kept.to_pylist()], pa.string())

    text = F.coalesce(whole_characters(F.col("kept")), F.col(f"row.{text_col}"))
    return rows.join(changed, "text_key", "left").select(
        *((text if c == text_col else F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere in strings of 200 bytes, and a digest of what remains."""
    docs = documents(spark, data_dir)
    changed = repeated_passages(docs).select("text_key", "n_removed", "n_spans", F.sha2("kept", 256).alias("changed_sha256"))
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    own = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.octet_length(data).cast("long").alias("n_bytes"),
                      F.sha2(data, 256).alias("own_sha256"))
    none = F.lit(0).cast("long")
    return own.join(changed, "text_key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", none).alias("n_removed"), F.coalesce("n_spans", none).alias("n_spans"),
        F.coalesce("changed_sha256", "own_sha256").alias("kept_sha256"))
