import random
import re
from collections import Counter

import pytest

from cumulo.llm.columns import id_bucket
from cumulo.llm.mixing import mix_sources, source_targets
from cumulo.llm.quality import BUCKETS, count_grams, fit_ratios, judge_quality, judged_documents, labelled_ratios, trusted_sample

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_targets_stop_at_the_repeats():
    targets = source_targets({"a": 10, "b": 1000, "c": 0, None: 100}, {"a": 5, "b": 1, "c": 9, None: 2}, 600, 2)
    assert targets["a"] == 20 and targets["c"] == 0
    assert targets[None] == 200 and targets["b"] == pytest.approx(380)


def test_mix_meets_its_targets(spark):
    # One hot source, many small ones, a null source, and documents of very different lengths.
    rows = [(i, "hot" if i % 3 else [None, "x", "y", "é"][i % 4], "w " * (1 + i * i % 60)) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (3000, "x", None), (3001, "only", "")], "doc_id long, source string, text string")
    weights = {"hot": 1, None: 5, "x": 2, "y": 1, "é": 1, "only": 1}
    first = mix_sources(docs.withColumn("size", docs.doc_id), weights).toPandas()
    again = mix_sources(docs.repartition(7), weights).toPandas()
    assert first.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    assert (first.taken <= 2 * first["size"]).all() and len(first) == 3002
    for _, own in first.groupby("source", dropna=False):
        assert abs(own.taken.sum() - own.target.iloc[0]) <= 60
        assert own["size"].sum() == own.source_size.iloc[0]


def test_mix_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mix_sources(docs, {"a": 1}).count() == 0


def brute_force(text):
    tokens = WORD.findall(text or "")
    windows = [tuple(tokens[i:i + 3]) for i in range(len(tokens) - 2)]
    often = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(tokens), sum(map(len, tokens)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered))


def test_measures_equal_direct_counts(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text")
    made_up = [(-1, ""), (-2, "\n \x0b"), (-3, "a b a b a b a"), (-4, " x y 🙂🙂 z\n\n x\r\n x\r\n"), (-5, "a a a a"),
               (-6, "one two"), (-7, "a b c d a b c e f b c d")]
    docs = docs.union(spark.createDataFrame(made_up, docs.schema))
    judged = judge_quality(docs, [0.0] * BUCKETS).select(
        "row.*", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept").collect()
    for row in judged:
        expected = brute_force(row.text)
        assert tuple(row[2:7]) == expected, row.doc_id
        failed = expected[0] < 50 or 100 * expected[4] > 50 * expected[0]
        assert (row.base_failed, row.kept) == (failed, not failed)


def test_verdict_follows_the_labels(spark, sf_dir):
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    judged = judged_documents(docs, labels).where("not base_failed").select("row.doc_id", "kept").join(labels, "doc_id")
    right = {(r.quality, r.kept): r["count"] for r in judged.groupBy("quality", "kept").count().collect()}
    assert right[1, True] > 0.98 * (right[1, True] + right.get((1, False), 0))
    assert right[0, False] > 0.9 * (right[0, False] + right.get((0, True), 0))


def test_whole_words_tell_texts_apart(spark):
    # Made-up words: good and bad texts differ in their stems only.
    rng = random.Random(4)
    draw = lambda stem: " ".join(f"{stem}{rng.randrange(300)}{rng.choice(['ing', 'ed', 'tion'])}" for _ in range(100))
    docs = spark.createDataFrame([(i, draw("spam" if i % 4 == 0 else "fine")) for i in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id long, quality int")
    assert all(r.kept == (r.doc_id % 4 > 0) for r in judged_documents(docs, labels).select("row.doc_id", "kept").collect())


def test_verdict_holds_for_texts_whose_labels_are_unknown(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    unknown = id_bucket(labels.doc_id, 5) == 1
    judged = judged_documents(docs, labels.where(~unknown)).where("not base_failed").select("row.doc_id", "kept")
    right = {(r.quality, r.kept): r["count"] for r in judged.join(labels.where(unknown), "doc_id").groupBy("quality", "kept").count().collect()}
    print(right)
    assert right[1, True] > 0.98 * (right[1, True] + right.get((1, False), 0))
    assert right[0, False] > 0.98 * (right[0, False] + right.get((0, True), 0))


def test_without_trusted_text_only_the_base_rules_hold(spark):
    docs = spark.createDataFrame([(1, "fine words " * 3), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, quality int")
    assert set(fit_ratios(docs, trusted_sample(labels))) == {0.0}
    assert judge_quality(docs.limit(0), [0.0] * BUCKETS).count() == 0


def test_every_labelled_text_counts(spark):
    # Made-up texts of 60 words each.
    ids = spark.range(24_000).withColumnRenamed("id", "doc_id")
    docs = ids.selectExpr("doc_id", "array_join(transform(sequence(1, 60), i -> concat('w', i * (doc_id % 9 + 1))), ' ') AS text")
    labels = ids.selectExpr("doc_id", "int(doc_id % 12 > 0) AS quality")
    counts = count_grams(docs, trusted_sample(labels))
    assert sum(row.n_trusted for row in counts) == 22_000 * 119 and sum(row.n for row in counts) == 24_000 * 119
    found = labelled_ratios(docs, labels, counts)
    assert (sum(row[1] for row in found), sum(row[2] for row in found)) == (22_000, 2_000)


def test_a_good_text_is_measured_without_its_own_counts(spark):
    docs = spark.createDataFrame([(i, " ".join(f"{'xy'[i]}{j}" for j in range(60))) for i in range(2)], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int")
    found = labelled_ratios(docs, labels, count_grams(docs, trusted_sample(labels)))
    # Without it nothing is trusted, so the good text has no more than the smoothing gives.
    assert [-1 < row[0] < 0 for row in found if row[1]] == [True]


def test_the_ratios_stay_out_of_plan_descriptions(spark):
    """The driver keeps the text of every plan, which one number per bucket would make over a megabyte long."""
    docs = spark.createDataFrame([(1, "some words of a text")], "doc_id long, text string")
    judged = judge_quality(docs, [i / 7 for i in range(BUCKETS)])
    assert len(judged._jdf.queryExecution().toString()) < 200_000
    assert judged.first().ratio > 0
