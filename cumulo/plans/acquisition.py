"""Which sites first and last referred each user, kept current as event files arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulo.sources.fs import files
from cumulo.sources.merged import MergedTable
from cumulo.sources.schemas import WEB_EVENTS

_SIGHTING = T.StructType([T.StructField("at", T.TimestampNTZType()), T.StructField("value", T.StringType())])

#: Per user, the earliest (for ``last_referrer``: latest) sighting of each kind, which is all that further events can change.
SIGHTINGS = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("first_seen", T.TimestampNTZType()),
    T.StructField("first_host", _SIGHTING), T.StructField("first_referrer", _SIGHTING), T.StructField("last_referrer", _SIGHTING)])


def _first(sighting: Column) -> Column:
    """The earliest sighting; of several at that time, the smallest value."""
    return F.min(sighting)


def _last(sighting: Column) -> Column:
    """The latest sighting; of several at that time, the smallest value."""
    before_epoch = F.lit("1970-01-01").cast("timestamp_ntz") - sighting["at"]  # falls as time goes on
    return F.min_by(sighting, F.when(sighting.isNotNull(), F.struct(before_epoch.alias("before"), sighting["value"].alias("value"))))


def _merged(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id").agg(
        F.min("first_seen").alias("first_seen"), _first(F.col("first_host")).alias("first_host"),
        _first(F.col("first_referrer")).alias("first_referrer"), _last(F.col("last_referrer")).alias("last_referrer"))


def merged_runs(rows: DataFrame) -> DataFrame:
    """One row per user from several stored runs.

    A run has a user only once, so there is little to combine before rows are
    shuffled; shuffled first, they are sorted once instead of twice.
    """
    return _merged(rows.repartition("user_id"))


def user_sightings(event_rows: DataFrame) -> DataFrame:
    """The sightings of every known user in some events."""
    def sighting(value: str) -> Column:
        return F.when(F.col(value).isNotNull() & F.col("event_time").isNotNull(),
                      F.struct(F.col("event_time").alias("at"), F.col(value).alias("value")))

    seen = event_rows.filter(F.col("user_id").isNotNull())
    return _merged(seen.select("user_id", F.col("event_time").alias("first_seen"), sighting("host").alias("first_host"),
                               sighting("referrer").alias("first_referrer"), sighting("referrer").alias("last_referrer")))


class UserAcquisition:
    """A table of users that goes on from its stored state whenever new event files have arrived.

    Earliest and latest sightings stay right in whatever order files come, and
    if rows are repeated.  A load opens only files that no earlier load took in.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = MergedTable(spark, root, SIGHTINGS, merged_runs)

    def load(self, folder: str) -> list[str]:
        """Take in the new Parquet files below ``folder`` in one commit; returns them."""
        return self.table.add_files(files(self.spark, folder), WEB_EVENTS, user_sightings)

    def users(self) -> DataFrame:
        """Per user, when first seen, and the first host, first referrer and last referrer known."""
        return self.table.read().select("user_id", "first_seen", *[
            F.col(f"{name}.value").alias(name) for name in ("first_host", "first_referrer", "last_referrer")])
