from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_what_they_should(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf_dir}/labels.parquet").collect()}
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf_dir), "test")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = [r.doc_id for r in docs.select("doc_id").collect()]
    good = kept["quality rules"]
    assert not [i for i in good if labels.get(i) == 0] and len(good) > 700
    assert set(kept["near duplicates"]) < set(good) and len(kept["near duplicates"]) > 0.85 * len(good)
    assert sorted(kept["shared passages"]) == sorted(kept["near duplicates"])
    assert max(kept["source mix"].count(i) for i in set(kept["source mix"])) == 2


def test_whole_pipeline_on_odd_rows_and_none(spark, odd_dir, tmp_path):
    packed = corpus_pipeline.run(spark, odd_dir)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0] <= 1024
    for name in ("documents", "labels"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_documents_that_stand_in_the_table_twice_keep_their_text(spark, sf_dir, tmp_path):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").where("doc_id < 60")
    docs.union(docs.where("doc_id % 2 = 0")).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{sf_dir}/labels.parquet").limit(0).write.parquet(f"{tmp_path}/labels.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = corpus_pipeline.stored(stage(spark, spark.read.parquet(f"{tmp_path}/documents.parquet") if kept is docs else kept, str(tmp_path)), "test")
    rows = kept.select("doc_id", F.length("text").alias("n")).collect()
    assert len({r.doc_id for r in rows}) == len(rows) > 30
    whole = {r.doc_id: r.n for r in docs.select("doc_id", F.length("text").alias("n")).collect()}
    assert sum(r.n for r in rows) > 0.9 * sum(whole[r.doc_id] for r in rows)
