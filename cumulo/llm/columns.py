"""Column expressions and small steps that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulo.session import new_run_dir, state_root

#: The characters that separate words.
SPACES = " \t\n\x0b\x0c\r"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Spark's setting that removes a query's shuffle files as soon as the query has ended.
_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often the body names it.

    Spark may repeat an expression wherever it is referred to, also once per
    element inside a lambda; a lambda variable holds its result instead.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text as an array; empty for a null text or one without words."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_PATTERN))


def id_bucket(column: Column, buckets: int) -> Column:
    """A fixed bucket of an id: the CRC-32 of its text modulo ``buckets``; null counts as ''."""
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % buckets


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    The copy outlives any executor; Spark removes it when the result is no
    longer referred to, if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(state_root(df.sparkSession))
    return df.checkpoint()


def stored(df: DataFrame, job: str, **options: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared state folder and read it back.

    For tables too large for ``materialize``, whose files are not compressed.
    What Spark shuffled for the table leaves the disk once it is written.
    ``options`` are those of Spark's Parquet writer.
    """
    path = f"{new_run_dir(df.sparkSession, job)}/rows"
    conf = df.sparkSession.conf
    before = conf.get(_REMOVE_SHUFFLES, None)
    conf.set(_REMOVE_SHUFFLES, "true")
    try:
        df.write.options(**options).parquet(path)
    finally:
        if before is None:
            conf.unset(_REMOVE_SHUFFLES)
        else:
            conf.set(_REMOVE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
