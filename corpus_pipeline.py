"""From raw documents to packed training sequences, one stage after another.

Every stage takes the session, the documents that its predecessor kept, and the
folder of input tables.  ``run`` writes each stage's result to the shared state
folder and reads it back, so that a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulo.llm.columns import documents, materialize, stored
from cumulo.llm.mixing import cycled_weights, take_mix
from cumulo.llm.near_duplicates import near_duplicate_classes
from cumulo.llm.packing import pack_documents
from cumulo.llm.quality import judged_documents
from cumulo.llm.repeats import cut_repeats


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, learned from the labelled ones among them."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return judged_documents(docs, labels).where("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every class of near duplicates; equal rows count once."""
    first = materialize(near_duplicate_classes(docs).where("doc_id <=> class_id").groupBy(F.col("doc_id").alias("first_id")).count())
    kept = lambda ids: docs.join(ids, docs.doc_id.eqNullSafe(ids.first_id), "left_semi")
    # Few ids stand there twice; only their texts have to be compared.
    return kept(first.where("count = 1")).union(kept(first.where("count > 1")).dropDuplicates())


def cut_shared_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages of 200 bytes and more that stand elsewhere too."""
    cut = cut_repeats(docs)
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return take_mix(docs, cycled_weights(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents' tokens with their places in sequences of 1024."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("shared passages", cut_shared_passages),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, data_dir)
