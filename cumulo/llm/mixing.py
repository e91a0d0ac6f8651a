"""Mixing sources to target weights by hash thresholds, without sorting documents."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulo.llm.columns import WORD_PATTERN, documents, materialize

#: A document's point is a hash of this many bits, read a digit at a time: one digit is one histogram.
POINT_BITS = 60
DIGIT_BITS = 12


def source_targets(sizes: dict, weights: dict, total: float, max_repeats: int) -> dict:
    """Share ``total`` words over the sources in proportion to their weights.

    No source gives more than ``max_repeats`` times its size; what exceeds that
    is shared again over the others by weight, until none is above.  Sources
    without words or weight get 0.
    """
    targets = {source: 0.0 for source in sizes}
    open_sources = {s for s in sizes if sizes[s] > 0 and weights.get(s, 0) > 0}
    left = float(total)
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if unit * weights[s] >= max_repeats * sizes[s]}
        if not full:
            targets |= {s: unit * weights[s] for s in open_sources}
            break
        targets |= {s: float(max_repeats * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def _thresholds(sized: DataFrame, wanted: dict) -> dict:
    """For each source, the point up to which its documents together have nearly ``wanted`` words.

    The first pass sums words by source and leading digit of the point and
    finds the digit in which the budget runs out; each further pass looks only
    into that boundary bucket, one digit deeper, until it holds one point.
    """
    spark = sized.sparkSession
    source_type = sized.schema["source"].dataType.simpleString()
    found = {}
    open_rows = [(source, 0, 0.0, float(want)) for source, want in wanted.items() if want > 0]
    for shift in range(POINT_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        if not open_rows:
            break
        # One row for each source that is named in the mix's weights.
        bounds = spark.createDataFrame(open_rows, f"of {source_type}, prefix long, below double, want double")
        inside = sized.join(F.broadcast(bounds), F.col("source").eqNullSafe(F.col("of"))).where(
            F.shiftright("point", shift + DIGIT_BITS) == F.col("prefix"))
        histogram = inside.groupBy("of", "below", "want", F.shiftright("point", shift).alias("digit")).agg(
            F.sum("size").alias("words"), F.min("point").alias("first"), F.max("point").alias("last"))
        running = Window.partitionBy("of").orderBy("digit").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        reached = histogram.withColumn("upto", F.col("below") + F.sum("words").over(running))
        boundary = reached.where((F.col("upto") >= F.col("want")) & (F.col("upto") - F.col("words") < F.col("want")))
        open_rows = []
        for row in boundary.collect():
            below = row.upto - row.words
            if row.first == row.last:
                nearer = row.upto - row.want <= row.want - below
                found[row.of] = row.last if nearer else row.first - 1
            else:
                open_rows.append((row.of, row.digit, below, row.want))
    return found


def _point(id_col: str, text_col: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(text_col)), 64 - POINT_BITS)


def _plan(docs: DataFrame, weights: dict, total_share: float, max_repeats: int,
          id_col: str, text_col: str, source_col: str) -> tuple[DataFrame, DataFrame]:
    """Every row's size and point, and per source how often it is taken whole and up to which point once more."""
    size = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD_PATTERN)).cast("long")
    sized = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"), _point(id_col, text_col).alias("point")))
    sizes = {row.source: row.words for row in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    targets = source_targets(sizes, weights, total_share * sum(sizes.values()), max_repeats)
    whole = {s: int(targets[s] // sizes[s]) if sizes[s] else 0 for s in sizes}
    thresholds = _thresholds(sized, {s: targets[s] - whole[s] * sizes[s] for s in sizes})
    plan = docs.sparkSession.createDataFrame(
        [(s, sizes[s], targets[s], whole[s], thresholds.get(s, -1)) for s in sizes],
        f"of {sized.schema['source'].dataType.simpleString()}, source_size long, target double, whole int, up_to long")
    return sized, F.broadcast(plan)


def _copies() -> Column:
    return F.col("whole") + (F.col("point") <= F.col("up_to")).cast("int")


def mix_sources(docs: DataFrame, weights: dict, total_share: float = 1.5, max_repeats: int = 2,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document, so that every source comes near its target.

    The size of a text is its number of words, 0 for null.  The targets share
    ``total_share`` of all words by ``weights``; see ``source_targets``.  A
    source whose target exceeds its size is taken whole as often as it fits;
    for the rest, the documents whose point lies under the source's threshold
    are taken once more.  A point is a hash of id and text, so reruns agree and
    a larger target keeps what a smaller one took.  Rows equal in both share
    their fate.

    Gives one row per input row: the id column, ``source``, ``size``,
    ``source_size``, ``target``, ``copies`` and ``taken``, which is size times
    copies.  The number of sources is bounded by what ``weights`` names: their
    totals and thresholds pass through the driver and are broadcast.
    """
    sized, plan = _plan(docs, weights, total_share, max_repeats, id_col, text_col, source_col)
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target", _copies().alias("copies"),
        (F.col("size") * _copies()).alias("taken"))


def take_mix(docs: DataFrame, weights: dict, total_share: float = 1.5, max_repeats: int = 2,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it does; see ``mix_sources``."""
    _, plan = _plan(docs, weights, total_share, max_repeats, id_col, text_col, source_col)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                       F.col(source_col).alias("source"), _point(id_col, text_col).alias("point"))
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "row", F.explode(F.array_repeat(F.lit(0), _copies()))).select("row.*")


def cycled_weights(docs: DataFrame, pattern: tuple[float, ...] = (5, 2, 1), source_col: str = "source") -> dict:
    """Weights that repeat ``pattern`` over the sources in code-point order, null last."""
    names = [row[0] for row in docs.select(source_col).distinct().collect()]
    return dict(zip(sorted(names, key=lambda s: (s is None, s or "")), cycle(pattern), strict=False))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in a mix of 150 % of their words, at most twice each, by weights 5, 2 and 1 in turn."""
    docs = documents(spark, data_dir)
    return mix_sources(docs, cycled_weights(docs))
