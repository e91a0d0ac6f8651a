"""Quality rules: repetition counts, and how much a text's n-grams resemble trusted text."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cumulo.llm.columns import documents, let, words

#: Hash buckets of the n-gram counts: the model's size whatever the corpus.
BUCKETS = 1 << 16
#: Up to so many labels are sent to every worker, so that texts stay where they are; with more, texts are shuffled by id.
SENT_LABELS = 4_000_000


def _repeat_words(tokens: Column) -> Column:
    """How many words lie in a window of three words that occurs twice or more in the text."""
    def covered(places: Column) -> Column:
        # Each window adds its words up to where the next repeated window starts.
        return F.aggregate(
            F.transform(places, lambda at, i: F.when(i + 1 < F.size(places), F.least(F.lit(3), F.get(places, i + 1) - at))
                        .otherwise(3)),
            F.lit(0).cast("long"), lambda total, n: total + n)

    def repeated(marks: Column) -> Column:
        # Sorted by hash, a repeated window stands beside its equal.
        same = lambda i, j: F.coalesce(F.get(marks, i)["hash"] == F.get(marks, j)["hash"], F.lit(False))
        return F.array_sort(F.transform(
            F.filter(marks, lambda mark, i: same(i, i + 1) | same(i, i - 1)), lambda mark: mark["at"]))

    def windows(hashes: Column) -> Column:
        marks = F.transform(hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("at")))
        # Most texts repeat no window, which a set shows without sorting.
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(let(F.array_sort(marks), repeated), covered))

    starts = F.sequence(F.lit(0), F.size(tokens) - 3)
    hashes = F.transform(starts, lambda i: F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)))
    return F.when(F.size(tokens) < 3, F.lit(0).cast("long")).otherwise(let(hashes, windows))


def _duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))


def _grams(tokens: Column) -> Column:
    """The buckets of all words, and of all words together with the one before."""
    bucket = lambda *parts: F.pmod(F.xxhash64(*parts), F.lit(BUCKETS)).cast("int")
    return F.concat(F.transform(tokens, lambda word: bucket(word)),
                    F.transform(F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))), lambda word, i: bucket(F.get(tokens, i), word)))


def _sent(labels: DataFrame) -> DataFrame:
    """``labels``, marked for a broadcast if there are few enough."""
    return F.broadcast(labels) if labels.limit(SENT_LABELS + 1).count() <= SENT_LABELS else labels


def _held(spark: SparkSession, values: list) -> Column:
    """A number per bucket as one array.

    Spark reads it once per query.  As a literal it would stand, number by
    number, in every description of a plan that the driver keeps.
    """
    return spark.createDataFrame([(list(map(float, values)),)], "held array<double>").scalar()


def count_grams(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[Row]:
    """How often each bucket's n-grams stand in all texts of ``docs`` (``n``) and in trusted ones (``n_trusted``).

    Trusted are texts whose id stands in the first column of ``trusted_ids``.
    """
    trusted = _sent(trusted_ids.toDF("trusted_id").distinct())
    grams = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        trusted, F.col("id") == F.col("trusted_id"), "left").select(
        F.col("trusted_id").isNotNull().cast("long").alias("trusted"), F.explode(let(words(F.col("text")), _grams)).alias("gram"))
    return grams.groupBy("gram").agg(F.count("*").alias("n"), F.sum("trusted").alias("n_trusted")).collect()


def ratios_of(counts: list[Row]) -> list[float]:
    """Per bucket, the log-likelihood ratio between trusted texts and the whole corpus.

    Both are multinomials over hashed n-grams, smoothed by one count per
    bucket.  Without any trusted n-gram all ratios are 0.
    """
    total, total_trusted = sum(row.n for row in counts), sum(row.n_trusted for row in counts)
    if not total_trusted:
        return [0.0] * BUCKETS
    shift = math.log(total + BUCKETS) - math.log(total_trusted + BUCKETS)
    ratios = [shift] * BUCKETS
    for row in counts:
        ratios[row.gram] = math.log(row.n_trusted + 1) - math.log(row.n + 1) + shift
    return ratios


def fit_ratios(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[float]:
    """``ratios_of`` the n-grams of ``docs``."""
    return ratios_of(count_grams(docs, trusted_ids, id_col, text_col))


def _failed(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


def judge_quality(docs: DataFrame, ratios: list[float], least_ratio: float = 0.0,
                  text_col: str = "text") -> DataFrame:
    """Measure every whole text and decide whether to keep it.

    Gives ``row``, a struct of the input's columns, then ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``ratio`` (mean log-likelihood ratio of the n-grams, 0 without any),
    ``base_failed`` (fewer than 50 words, or over half of them in repeated
    windows) and ``kept``: not failed, and a ratio of at least ``least_ratio``.
    A null text counts as one without words.
    """
    table = F.col("ratios")
    text = F.coalesce(F.col("text"), F.lit(""))
    measured = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(text_col).alias("text"),
                           _held(docs.sparkSession, ratios).alias("ratios")).select(
        "row", let(words(F.col("text")), lambda tokens: F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.char_length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            _duplicate_lines(text).cast("long").alias("n_dup_lines"),
            _repeat_words(tokens).alias("n_repeat_words"),
            let(_grams(tokens), lambda grams: F.coalesce(
                F.aggregate(grams, F.lit(0.0), lambda total, gram: total + F.get(table, gram))
                / F.nullif(F.size(grams), F.lit(0)), F.lit(0.0))).alias("ratio"))).alias("found")).select("row", "found.*")
    failed = _failed(F.col("n_words"), F.col("n_repeat_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("ratio") >= least_ratio))


def trusted_sample(labels: DataFrame, bound: int | None = None) -> DataFrame:
    """Ids of the texts labelled as good: all of them, or up to ``bound``, drawn by hash."""
    good = labels.where("quality = 1").select("doc_id").distinct()
    return good if bound is None else good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(bound)


def labelled_ratios(docs: DataFrame, labels: DataFrame, counts: list[Row]) -> list[tuple[float, int, int]]:
    """How many good and bad texts have which mean ratio, to six decimals and in rising order.

    All labelled texts that pass the base rules count.  One labelled as good
    is measured as if it had not been trusted, or it would seem better than
    unknown texts of its kind.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("trusted"))
    n, n_trusted = [0] * BUCKETS, [0] * BUCKETS
    for row in counts:
        n[row.gram], n_trusted[row.gram] = row.n, row.n_trusted
    all_counts, trusted_counts = F.col("all_counts"), F.col("trusted_counts")
    total, total_trusted = sum(n) + BUCKETS, sum(n_trusted) + BUCKETS

    def mean_ratio(grams: Column) -> Column:
        # In sorted order equal n-grams stand together; each run is worked out once, from where it ends.
        def summed(ends: Column) -> Column:
            def of_run(end: Column, i: Column) -> Column:
                own, gram = end - F.coalesce(F.get(ends, i - 1), F.lit(0)), F.get(grams, end - 1)
                return own * (F.log(F.get(trusted_counts, gram) - own * F.col("trusted") + 1) - F.log(F.get(all_counts, gram) + 1))

            return F.aggregate(F.transform(ends, of_run), F.lit(0.0), lambda total, value: total + value)

        ends = F.filter(F.sequence(F.lit(1), F.size(grams)), lambda end: ~F.get(grams, end).eqNullSafe(F.get(grams, end - 1)))
        return let(ends, summed) / F.size(grams) + math.log(total) - F.log(total_trusted - F.size(grams) * F.col("trusted"))

    ratio = let(words(F.col("text")), lambda tokens: F.when(
        ~_failed(F.size(tokens), _repeat_words(tokens)), let(F.sort_array(_grams(tokens)), mean_ratio)))
    held = [_held(docs.sparkSession, side).alias(name) for name, side in (("all_counts", n), ("trusted_counts", n_trusted))]
    found = docs.select("doc_id", "text").join(_sent(known), "doc_id").select("text", "quality", "trusted", *held).select(F.round(ratio, 6).alias("ratio"), "quality").groupBy(
        "ratio").agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")).collect()
    return sorted((row.ratio, row.good, row.bad) for row in found if row.ratio is not None)


def best_threshold(found: list[tuple[float, int, int]]) -> float:
    """The ratio that best parts good from bad texts, both kinds weighing the same.

    ``found`` gives the number of either kind for each ratio.  The threshold
    lies midway between the ratios on either side.  Without texts of both
    kinds no ratio is too low.
    """
    good, bad = (sum(row[kind] for row in found) for kind in (1, 2))
    if not good or not bad:
        return -math.inf
    best, threshold, right = 1.0, -math.inf, 1.0  # Below all texts, every good one is right and no bad one.
    for i, (ratio, n_good, n_bad) in enumerate(found):
        right += n_bad / bad - n_good / good
        above = found[i + 1][0] if i + 1 < len(found) else math.inf
        if right > best + 1e-9:
            best, threshold = right, (ratio + above) / 2
    return threshold


def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``judge_quality`` with ratios and a threshold learned from ``docs`` and all its labelled texts."""
    counts = count_grams(docs, trusted_sample(labels))
    threshold = best_threshold(labelled_ratios(docs, labels, counts)) if any(row.n_trusted for row in counts) else -math.inf
    return judge_quality(docs, ratios_of(counts), threshold)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = judged_documents(documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"))
    return judged.select("row.doc_id", *judged.columns[1:])
