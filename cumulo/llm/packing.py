"""Packing documents into training sequences of bounded length."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulo.llm.columns import documents
from cumulo.llm.tokens import byte_tokenizer, tokenizer_file

#: Pieces that are packed together; it bounds a task's memory and the search for a place.
PIECES_AT_ONCE = 1 << 15


def cut_into_pieces(docs: DataFrame, piece_tokens: int, end_token: int, tokenizer_path: str | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize every text, end it with ``end_token``, and cut those that are too long.

    A text longer than ``piece_tokens`` becomes pieces of exactly that length,
    but for the first, which takes what is left over.  Gives per piece the id
    column, ``piece``, ``start``, ``length`` and ``ids_crc32``, the CRC-32 of
    its ids as little-endian 32-bit numbers.  A null text counts as empty: one
    piece that holds the end token only.
    """
    path = tokenizer_path or tokenizer_file()
    id_type = docs.schema[id_col].dataType
    names = [id_col, "piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(path)
        for batch in batches:
            rows, pieces = [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = np.append(tokenizer.encode(text or ""), end_token).astype("<u4")
                start, stop = 0, len(ids) % piece_tokens or piece_tokens
                for piece in range(math.ceil(len(ids) / piece_tokens)):
                    rows.append(row)
                    pieces.append((piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes())))
                    start, stop = stop, stop + piece_tokens
            columns = zip(*pieces, strict=True) if pieces else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())),
                 *(pa.array(values, kind) for values, kind in
                   zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True))], names)

    return docs.select(id_col, text_col).mapInArrow(
        cut, f"`{id_col}` {id_type.simpleString()}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacities: np.ndarray, weights: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Assign pieces to bins by vector best fit; returns each piece's bin and offset.

    A piece of n tokens takes n of the first capacity (tokens), 1 of the second
    (documents) and n squared of the third (attention cost).  Pieces are placed
    longest first.  Among the bins with room for a piece in every respect, the
    tightest takes it: by ``rule`` "norm", that with the smallest weighted norm
    of what is left afterwards; by "dot", that with the smallest weighted dot
    product of what is free and what the piece takes, all as shares of the
    capacities.  Ties go to the bin opened first.
    """
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    smallest = lengths.min(initial=0)
    free = np.empty((3, 1024))
    names, n_open, n_bins = np.empty(1024, np.int64), 0, 0
    for count, i in enumerate(order):
        n = float(lengths[i])
        need = np.array([n, 1.0, n * n])
        if count % 2048 == 0:  # bins that can take no further piece are closed
            usable = np.flatnonzero((free[:, :n_open] >= np.array([[smallest], [1], [smallest ** 2]])).all(axis=0))
            free[:, :len(usable)], names[:len(usable)], n_open = free[:, usable], names[usable], len(usable)
        room = free[:, :n_open]
        fits = np.flatnonzero((room[0] >= need[0]) & (room[1] >= need[1]) & (room[2] >= need[2]))
        if len(fits):
            shares = room[:, fits] / capacities[:, None]
            if rule == "norm":
                score = weights @ (shares - (need / capacities)[:, None]) ** 2
            else:
                score = (weights * need / capacities) @ shares
            at = fits[np.argmin(score)]
        else:
            if n_open == free.shape[1]:
                free, names = np.concatenate([free, free], axis=1), np.concatenate([names, names])
            at, n_open = n_open, n_open + 1
            free[:, at], names[at] = capacities, n_bins
            n_bins += 1
        bins[i], offsets[i] = names[at], int(capacities[0] - free[0, at])
        free[:, at] -= need
    return bins, offsets


def pack(pieces: DataFrame, max_tokens: int = 1024, max_documents: int | None = None,
         max_attention: int | None = None, weights: tuple[float, float, float] = (1.0, 0.1, 0.1),
         rule: str = "norm") -> DataFrame:
    """Add to every piece the sequence it goes to and its place there.

    ``pieces`` has a ``length`` of at most ``max_tokens``, whose square is at
    most ``max_attention``; both other limits are off unless given.  Pieces are
    dealt evenly over the partitions, and each task packs up to
    ``PIECES_AT_ONCE`` of them together, so that memory stays bounded and at
    most a few sequences in each such lot remain part empty.  The rows are
    sorted first: a repeated task gives the same sequences.
    Columns of ``pieces`` named ``sequence_id`` or ``offset`` are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    capacities = np.array([max_tokens, max_documents or max_tokens, max_attention or max_tokens ** 2], dtype=float)
    factors = np.array(weights)

    def packed(table: pa.Table, lot: int) -> pa.Table:
        from pyspark import TaskContext

        bins, offsets = best_fit(table["length"].to_numpy(), capacities, factors, rule)
        first = (TaskContext.get().partitionId() << 40) + (lot << 20)
        return table.append_column("sequence_id", pa.array(first + bins)).append_column("offset", pa.array(offsets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows, lot = [], 0, 0
        for batch in batches:
            while rows + len(batch) >= PIECES_AT_ONCE:
                part = PIECES_AT_ONCE - rows
                yield from packed(pa.Table.from_batches([*waiting, batch.slice(0, part)]), lot).to_batches()
                waiting, rows, lot, batch = [], 0, lot + 1, batch.slice(part)
            waiting, rows = [*waiting, batch], rows + len(batch)
        if rows:
            yield from packed(pa.Table.from_batches(waiting), lot).to_batches()

    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    dealt = pieces.repartition(F.xxhash64(*pieces.columns)).sortWithinPartitions(*pieces.columns)
    return dealt.mapInArrow(run, schema)


def pack_documents(docs: DataFrame, max_tokens: int = 1024, end_token: int = 2, max_documents: int | None = None,
                   max_attention: int | None = None, tokenizer_path: str | None = None) -> DataFrame:
    """Cut the texts of ``docs`` into pieces and pack these into sequences; see ``cut_into_pieces`` and ``pack``."""
    longest = min(max_tokens, math.isqrt(max_attention) if max_attention else max_tokens)
    pieces = cut_into_pieces(docs, longest, end_token, tokenizer_path)
    return pack(pieces, max_tokens, max_documents, max_attention)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in sequences of at most 1024 tokens, one row per piece."""
    return pack_documents(documents(spark, data_dir))
