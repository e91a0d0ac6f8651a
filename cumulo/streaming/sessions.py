"""User visits kept current from the event stream, however late and in whatever order hits arrive.

A visit is an interval: hits of one user, none further than a gap from the one
before.  Intervals made from any part of the hits can be joined to those made
from others, so a batch only adds its own; a late hit that extends a visit, or
joins two, does so when the table is merged or read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulo.session import new_run_dir
from cumulo.sources.merged import MergedTable
from cumulo.streaming.traffic import event_stream, start_batches, table_folder

GAP_MINUTES = 30

VISITS = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("session_start", T.TimestampNTZType()),
    T.StructField("session_end", T.TimestampNTZType()), T.StructField("hits", T.LongType()), T.StructField("entry_url", T.StringType())])


def joined_visits(gap_minutes: int, *within: str) -> Callable[[DataFrame], DataFrame]:
    """A merge that joins visits of a user which lie no further apart than the gap; exactly the gap still joins.

    ``within`` names columns beside the user that visits must share to be joined.
    """
    keys = ["user_id", *within]

    def join(visits: DataFrame) -> DataFrame:
        in_order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
        so_far = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        begins = so_far.isNull() | (F.col("session_start") > so_far + F.make_dt_interval(mins=F.lit(gap_minutes)))
        numbered = visits.withColumn("_begins", begins.cast("int")).withColumn(
            "_number", F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        # The first hit's URL; of several at that time the smallest, and one that is missing last.
        entry = F.min(F.struct("session_start", F.col("entry_url").isNull().alias("missing"), "entry_url"))
        return numbered.groupBy(*keys, "_number").agg(
            entry.alias("_entry"), F.max("session_end").alias("session_end"), F.sum("hits").alias("hits")).select(
            "user_id", "_entry.session_start", "session_end", "hits", "_entry.entry_url")

    return join


def visits_of(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """The visits that some events make up, still apart at full hours.

    A crawler's hits are so reduced hour by hour, and what one task has to put
    in order is a few visits for each hour, not every hit.
    """
    hits = events.filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()).groupBy("user_id", "event_time").agg(
        F.count(F.lit(1)).alias("hits"), F.min("url").alias("entry_url"))
    return joined_visits(gap_minutes, "_hour")(hits.select(
        "user_id", F.col("event_time").alias("session_start"), F.col("event_time").alias("session_end"), "hits", "entry_url",
        F.date_trunc("hour", "event_time").alias("_hour")))


class VisitSink:
    """A table of visits that a stream of events keeps current."""

    def __init__(self, spark: SparkSession, root: str, gap_minutes: int = GAP_MINUTES):
        self.gap_minutes = gap_minutes
        self.table = MergedTable(spark, root, VISITS, joined_visits(gap_minutes), remove_merged=True)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.latest().get("batch", -1) < batch_id:  # else replayed after its hits were counted
            self.table.spark = batch.sparkSession
            self.table.add(visits_of(batch, self.gap_minutes), batch=batch_id)

    def current(self) -> DataFrame:
        return self.table.read()


def run_web_sessions_stream(spark: SparkSession, data_dir: str, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Stream the events table into visits to completion; return the visits."""
    run = new_run_dir(spark, "web_sessions_stream")
    sink = VisitSink(spark, f"{run}/visits", gap_minutes)
    start_batches(event_stream(spark, *table_folder(data_dir)), sink.write_batch, f"{run}/checkpoint").awaitTermination()
    return sink.current()
