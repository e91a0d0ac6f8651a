"""Near-duplicate texts by order-aware MinHash and banded alignment."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulo.llm.columns import documents, materialize, stored, words
from cumulo.llm.components import connected_components

#: Words in a shingle, and the share of shingles that near duplicates have in common, in order.
SHINGLE = 5
SIMILARITY = 0.8
#: Sketches of a text, and shingles in each.  At the similarity above a sketch agrees with a chance
#: of 0.8 ** 4, and all 24 differ for one pair in 400,000.
SKETCHES = 24
SAMPLED = 4
#: Orders in which buckets choose their leader, so that texts meet several others of their group.
LEADER_ORDERS = 4

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(tokens: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ``SHINGLE`` words, each labelled with how often it came before.

    ``tokens`` has a hash of every word.  A shorter text is one shingle.
    """
    tokens = tokens.astype(np.int64).view(np.uint64)
    if not len(tokens):
        return tokens
    size = min(SHINGLE, len(tokens))
    found = np.zeros(len(tokens) - size + 1, np.uint64)
    for i in range(size):
        found = _mix(found * _ODD + tokens[i:len(tokens) - size + 1 + i])
    order = np.argsort(found, kind="stable")
    ordered = found[order]
    first = np.append(True, ordered[1:] != ordered[:-1])
    if not first.all():
        place = np.arange(len(found))
        earlier = np.empty(len(found), np.uint64)
        earlier[order] = place - np.maximum.accumulate(np.where(first, place, 0))
        found = _mix(found + earlier * _ODD)
    return found


def order_min_hashes(labelled: np.ndarray) -> np.ndarray:
    """``SKETCHES`` hashes, each of the ``SAMPLED`` shingles that are least under its order, as they follow in the text."""
    salts = _mix(np.arange(1, SKETCHES + 1, dtype=np.uint64) * _ODD)[:, None]
    places = np.empty((SKETCHES, 0), np.int64)
    for start in range(0, len(labelled), 4096):
        block = np.arange(start, min(start + 4096, len(labelled)))
        places = np.concatenate([places, np.broadcast_to(block, (SKETCHES, len(block)))], axis=1)
        if places.shape[1] > SAMPLED:
            drawn = _mix(labelled[places] ^ salts)
            places = np.take_along_axis(places, np.argpartition(drawn, SAMPLED - 1, axis=1)[:, :SAMPLED], axis=1)
    places.sort(axis=1)
    sketches = np.arange(SKETCHES, dtype=np.uint64)
    for column in labelled[places].T:
        sketches = _mix(sketches * _ODD + column)
    return sketches


def aligned_share(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shared shingles of two texts in common order, as a share of all; 0 if surely under ``least``.

    The alignment stays within a band around the diagonal: texts as similar as
    ``least`` cannot drift apart further.
    """
    total = len(a) + len(b)
    needed = least * total / (1 + least)
    if min(len(a), len(b)) < needed:
        return 0.0
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(in_a - in_b) <= total - 2 * needed
    path = in_b[near][np.argsort(in_a[near])]
    if len(path) < needed:
        return 0.0
    if (path[1:] > path[:-1]).all():
        longest = len(path)
    else:  # the longest rising part of the path
        ends: list[int] = []
        for at in path.tolist():
            i = bisect_left(ends, at)
            ends[i:i + 1] = [at]
        longest = len(ends)
    return longest / (total - longest) if total else 0.0


def _word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda word: F.xxhash64(word))


def near_duplicate_links(texts: DataFrame) -> DataFrame:
    """Links between different texts of at least ``SIMILARITY``.

    ``texts`` has ``text_key``, a hash of ``text``, and ``row``; of equal texts
    the one with the smallest ``row`` stands for all.  Texts whose sketches
    agree share a bucket.  Each bucket has a leader, by one of several fixed
    orders, and its texts are first aligned with that leader, which connects
    large groups in as many steps as they have texts.  Texts that share a bucket
    and are not connected yet are then looked up by their rarest shingles, which
    finds every similar pair among them, so that no link depends on the choice
    of leaders.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found = [], []
            for text_key, tokens in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if len(tokens):
                    keys.append(np.full(SKETCHES, text_key))
                    found.append(order_min_hashes(shingles(tokens.values.to_numpy(zero_copy_only=False))))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys)), pa.array(np.concatenate(found).view(np.int64))], ["text_key", "bucket"])

    hashed = texts.select("text_key", _word_hashes(F.col("text")).alias("tokens"))
    sketches = stored(hashed.mapInArrow(sketch, "text_key long, bucket long"), "near-duplicates")
    # The leader is the text with the least value; the value can be turned back into its key.
    salt = F.xxhash64(F.pmod("bucket", F.lit(LEADER_ORDERS)))
    drawn = F.col("text_key").bitwiseXOR(salt)
    leaders = sketches.groupBy("bucket").agg(F.min(drawn).alias("least"), F.max(drawn).alias("most")).where(
        "least != most").select("bucket", F.col("least").bitwiseXOR(salt).alias("leader"))
    members = stored(sketches.join(leaders, "bucket").distinct(), "near-duplicates")
    pairs = materialize(members.where("text_key != leader").select(
        F.least("text_key", "leader").alias("a"), F.greatest("text_key", "leader").alias("b")).distinct())

    one_row = texts.groupBy("text_key").agg(F.min("row").alias("row"))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("text_key")).distinct().join(one_row, "text_key")
    compared = stored(texts.join(wanted, ["text_key", "row"]).select("text_key", "text").dropDuplicates(["text_key"]), "near-duplicates")

    @F.arrow_udf("double")
    def similarity(a: pa.Array, b: pa.Array) -> pa.Array:
        side = lambda tokens: shingles(tokens.values.to_numpy(zero_copy_only=False))
        return pa.array([aligned_share(side(x), side(y)) for x, y in zip(a, b, strict=True)], pa.float64())

    tokens = compared.select("text_key", _word_hashes(F.col("text")).alias("tokens"))

    def linked(pairs: DataFrame) -> DataFrame:
        both = pairs.join(tokens.toDF("a", "tokens_a"), "a").join(tokens.toDF("b", "tokens_b"), "b")
        return both.select("a", "b", similarity("tokens_a", "tokens_b").alias("similarity")).where(F.col("similarity") >= SIMILARITY)

    links = materialize(linked(pairs))
    listed = _listed_shingles(_unconnected_texts(members, links), tokens)
    links = materialize(links.union(linked(_pairs_with_leaders(listed))))
    return links.union(linked(_unconnected_pairs(listed, links)))


def _unconnected_texts(members: DataFrame, links: DataFrame) -> DataFrame:
    """Texts in buckets that ``links`` leaves in several parts; the leaders are compared with all already."""
    components = connected_components(links.select("a", "b")).withColumnRenamed("node", "text_key")
    rest = members.where("text_key != leader").join(components, "text_key", "left").select(
        "bucket", "text_key", F.coalesce("component", "text_key").alias("component"))
    split = rest.groupBy("bucket").agg(F.min("component").alias("first"), F.max("component").alias("last")).where("first != last")
    return materialize(rest.join(split, "bucket", "left_semi").select("text_key").distinct())


def _listed_shingles(texts: DataFrame, tokens: DataFrame) -> DataFrame:
    """The shingles by which a text can find all that are as similar as ``SIMILARITY``.

    Order the shingles of all texts from rare to common.  The first one that two
    similar texts share is then followed, in both, by all others that they
    share, so it stands near the beginning.  ``behind`` counts the shingles from
    one on, itself included; those with too few behind them are left out, and
    so are those of a single text.  Texts that have much of their own besides
    a common passage or template thus list nothing that others have.
    """
    @F.arrow_udf("array<long>")
    def labelled(tokens: pa.Array) -> pa.Array:
        return pa.array([shingles(row.values.to_numpy(zero_copy_only=False)).view(np.int64) for row in tokens], pa.list_(pa.int64()))

    found = stored(tokens.join(texts, "text_key", "left_semi").select("text_key", labelled("tokens").alias("shingles")).select(
        "text_key", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")), "near-duplicates")
    shared = found.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    from_common = Window.partitionBy("text_key").orderBy(F.desc("texts"), "shingle")
    return stored(found.join(shared, "shingle").withColumn("behind", F.row_number().over(from_common)).where(
        F.col("behind") >= SIMILARITY * F.col("size") - 1e-6).select("shingle", "text_key", "size", "behind"), "near-duplicates")


def _pairs_with_leaders(listed: DataFrame) -> DataFrame:
    """Every text with the one that has most in common with the others, for each shingle that it lists.

    Among edited copies that is the original or the one closest to it, which
    is similar to more of them than they are to each other.
    """
    leaders = listed.groupBy("shingle").agg(
        F.max(F.struct(F.col("behind") / F.col("size"), "text_key"))["text_key"].alias("leader"))
    return materialize(listed.join(leaders, "shingle").where("text_key != leader").select(
        F.least("text_key", "leader").alias("a"), F.greatest("text_key", "leader").alias("b")).distinct())


def _unconnected_pairs(listed: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs that list a common shingle with enough behind it in both, and that ``links`` does not connect."""
    components = connected_components(links.select("a", "b")).withColumnRenamed("node", "text_key")
    rows = listed.join(components, "text_key", "left").withColumn("component", F.coalesce("component", "text_key"))
    needed = lambda sizes: SIMILARITY / (1 + SIMILARITY) * sizes - 1e-6
    # The shorter text of a pair has more of its shingles in common, so fewer of them can be the first.
    shorter = rows.where(F.col("behind") >= needed(2 * F.col("size"))).alias("x")
    both = shorter.join(rows.alias("y"), "shingle").where("x.component != y.component and x.size <= y.size").where(
        F.least("x.behind", "y.behind") >= needed(F.col("x.size") + F.col("y.size")))
    return materialize(both.select(F.least("x.text_key", "y.text_key").alias("a"),
                                   F.greatest("x.text_key", "y.text_key").alias("b")).distinct())


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of near duplicates that every row of ``docs`` belongs to.

    Gives the id column, ``class_id``, the smallest id in the class, and
    ``class_size``.  Two texts are near duplicates if at least ``SIMILARITY`` of
    their shingles of ``SHINGLE`` words agree in order; a class holds all that
    are linked through others.  Equal texts share a class, empty ones too; a
    null text has a class of its own.  Rows with one id and text count as one
    document each and stay together.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col)).alias("row"),
        F.when(F.col(text_col).isNull(), F.xxhash64(F.lit("no text"), F.col(id_col))).otherwise(
            F.xxhash64(F.col(text_col))).alias("text_key"))
    links = near_duplicate_links(rows.where("text is not null").select("text_key", "row", "text")).select("a", "b")
    components = connected_components(links)
    members = rows.select("id", "text_key").join(components.withColumnRenamed("node", "text_key"), "text_key", "left").select(
        "id", F.coalesce("component", "text_key").alias("component"))
    classes = members.groupBy("component").agg(F.min("id").alias("class_id"), F.count("*").alias("class_size"))
    return members.join(classes, "component").select(F.col("id").alias(id_col), "class_id", "class_size")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(documents(spark, data_dir))
