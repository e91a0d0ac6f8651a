import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cumulo.llm import backoff
from cumulo.llm.backoff import BackoffModel, document_scores, score_texts
from cumulo.llm.neighbours import embedding_neighbours, nearest_neighbours


def test_search_finds_nearly_all_neighbours(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").toPandas()
    vectors, ids = np.array(rows.embedding.tolist(), float), rows.vec_id.to_numpy()
    found = embedding_neighbours(spark, f"{data_root}/sf0.1").toPandas()
    assert (found.groupby("query_id").size() == 20).all() and found.query_id.nunique() == (ids % 20 == 0).sum()
    hits = 0
    for query_id, own in found.groupby("query_id"):
        scores = vectors @ vectors[ids == query_id][0]
        scores[ids == query_id] = -np.inf
        hits += len(set(ids[np.argsort(-scores)[:20]]) & set(own.vec_id))
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21)) and (own.score.diff().dropna() <= 0).all()
        assert own.score.to_numpy() == pytest.approx(scores[[int(np.flatnonzero(ids == i)[0]) for i in own.vec_id]])
    assert hits >= 0.9 * len(found)


def test_unusable_vectors_and_ties(spark):
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (5, [float("inf"), 1.0]),
            *((i, [1.0, 1.0]) for i in range(40, 9, -1)), (60, [5.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(vectors.withColumn("leaf", F.lit("x")), F.col("vec_id") == 0, k=4).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in found] == [(1, 60, 5.0), (2, 10, 1.0), (3, 11, 1.0), (4, 12, 1.0)]
    assert nearest_neighbours(vectors.where("vec_id in (0, 60)"), F.col("vec_id") == 0).count() == 1
    assert nearest_neighbours(vectors.limit(0), F.col("vec_id") == 0).count() == 0


def test_probabilities_sum_to_one(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abcdefghij", range(1, 11), k=rng.randint(0, 30))) for _ in range(40)]
    texts += [f"rare{i} a" for i in range(8)] + ["x y x y x y x y x y x y x y"]
    model = BackoffModel(spark.createDataFrame([(t,) for t in texts], "text string"))
    shares = model.pairs.groupBy("before").agg(F.sum(F.pow(F.lit(10.0), "log_share")).alias("seen"))
    lower = model.pairs.join(model.singles.select("word", "share"), "word").groupBy("before").agg(F.sum("share").alias("covered"))
    for row in shares.join(lower, "before").join(model.after, "before").collect():
        assert row.seen + row.backoff * (1 - row.covered) == pytest.approx(1)
    assert model.singles.agg(F.sum("share")).first()[0] + model.unseen == pytest.approx(1)


def test_base_scores_equal_direct_counts(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    held_out = {r.doc_id: zlib.crc32(str(r.doc_id).encode()) % 7 == 2 for r in docs}
    ascii_lower = lambda text: "".join(c.lower() if c.isascii() else c for c in text or "")
    split = lambda text: [*(w for w in re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))), None]
    counts = Counter(token for r in docs if not held_out[r.doc_id] for token in split(r.text))
    total = sum(counts.values())
    texts = {r.doc_id: r.text for r in docs}
    repeated = {i for i, n in Counter(r.doc_id for r in docs).items() if n > 1}
    scores = document_scores(spark, odd_dir).toPandas()
    assert len(scores) == len(docs) and (scores.train_tokens == total).all()
    for row in scores.itertuples():
        if row.doc_id not in repeated:
            tokens = split(texts[row.doc_id])
            assert (row.n_tokens, row.n_known) == (len(tokens), sum(t in counts for t in tokens))
            assert row.base_score == pytest.approx(
                sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens))
            assert row.held_out == held_out[row.doc_id]
    assert scores[scores.held_out].score.sum() > scores[scores.held_out].base_score.sum()


def test_scores_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a a"), (3, "a a"), (None, "b")], "doc_id long, text string")
    scores = score_texts(docs, BackoffModel(docs)).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known) for r in scores) == [
        ("1", 1, 1), ("2", 1, 1), ("3", 3, 3), ("3", 3, 3), ("None", 2, 2)]
    empty = score_texts(docs, BackoffModel(docs.limit(0))).collect()
    assert all(math.isfinite(r.score) and r.n_known == 0 for r in empty)
    assert score_texts(docs.limit(0), BackoffModel(docs)).count() == 0


def test_scores_do_not_depend_on_how_texts_are_dealt(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(rng.randint(0, 40)))) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scored = []
    for slice_tokens, partitions in ((backoff.SLICE_TOKENS, 1), (256, 6)):
        monkeypatch.setattr(backoff, "SLICE_TOKENS", slice_tokens)
        model = BackoffModel(docs.where("doc_id % 3 > 0").repartition(partitions))
        assert (model.parts > 1) == (partitions > 1)
        scored.append(score_texts(docs.repartition(partitions), model).toPandas().sort_values("doc_id"))
    whole, dealt = scored
    assert len(whole) == len(rows)
    for column in whole.columns:
        assert dealt[column].tolist() == pytest.approx(whole[column].tolist())


def test_texts_counted_with_the_model_score_like_others_and_take_little_room(spark, monkeypatch):
    rng = random.Random(7)
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(rng.randint(0, 40)))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    monkeypatch.setattr(backoff, "SLICE_TOKENS", 1024)
    tables, stored = [], backoff.stored
    monkeypatch.setattr(backoff, "stored", lambda *args, **options: tables.append(stored(*args, **options)) or tables[-1])
    blocks = backoff.packed_texts(docs, learned=F.col("doc_id") % 3 > 0)
    own = score_texts(blocks, BackoffModel(blocks)).toPandas().sort_values("doc_id")
    size = lambda table: F.sum(sum(F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in table.dtypes if kind == "binary"))
    room = sum(table.agg(size(table)).first()[0] or 0 for table in tables if "sums" in table.columns)
    assert room < 8 * own.n_tokens.sum()
    others = score_texts(docs, BackoffModel(docs.where("doc_id % 3 > 0"))).toPandas().sort_values("doc_id")
    assert len(own) == len(rows)
    for column in own.columns:
        assert own[column].tolist() == pytest.approx(others[column].tolist())


def test_repeated_rows_count_once(spark, sf_dir):
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    once, twice = (sorted(map(tuple, nearest_neighbours(rows, F.col("vec_id") % 50 == 0, recall=1.0).collect()))
                   for rows in (vectors, vectors.union(vectors.where("vec_id % 4 = 0"))))
    assert [r[:3] for r in once] == [r[:3] for r in twice] and len({r[2] for r in twice if r[0] == twice[0][0]}) == 20
