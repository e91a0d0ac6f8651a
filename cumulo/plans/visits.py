"""Host traffic kept as visits, so that counts of any day or range can be stated anew without the events.

A *visit row* counts the hits of one visitor on one host and day; anonymous
hits share a row without a user.  Hits add up and visitors are distinct users,
so late hits only add rows, and every exact count follows from stored visits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulo.functions.dates import day_range_filter
from cumulo.plans.traffic import SPAN_END, SPAN_START, events
from cumulo.session import new_run_dir
from cumulo.sources.merged import MergedTable

VISITS = T.StructType([
    T.StructField("host", T.StringType()), T.StructField("user_id", T.LongType()),
    T.StructField("hits", T.LongType()), T.StructField("day", T.DateType())])

RESTATED = T.StructType([
    T.StructField("host", T.StringType()), T.StructField("day", T.DateType()), T.StructField("new_hits", T.LongType()),
    T.StructField("hits", T.LongType()), T.StructField("unique_visitors", T.LongType()), T.StructField("load_day", T.DateType())])


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("host", "user_id", "day").agg(F.sum("hits").alias("hits"))


def daily_visits(event_rows: DataFrame) -> DataFrame:
    """Hits per host, user and day; NULL hosts and times are left out, anonymous hits counted under a NULL user."""
    return (event_rows.filter(F.col("host").isNotNull() & F.col("event_time").isNotNull())
            .groupBy("host", "user_id", F.to_date("event_time").alias("day")).agg(F.count(F.lit(1)).alias("hits")))


def visits_table(spark: SparkSession, root: str) -> MergedTable:
    """Stored visits by day: an addition touches the days that it has hits of and leaves the others alone."""
    return MergedTable(spark, root, VISITS, _summed, part="day")


class HostTraffic:
    """Daily hits and visitors per host, loaded by arrival day.

    A load reads the rows that arrived on its day and the stored visits of the
    days that these rows belong to, and states those hosts and days anew.
    Loads come in order of their days; a load that is complete is not repeated,
    one that was stopped is finished by running it again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.visits = visits_table(spark, f"{root}/visits")
        self.restated = MergedTable(spark, f"{root}/restated", RESTATED, part="load_day")

    def load(self, arrived: DataFrame, load_day: dt.date | str) -> bool:
        """Take in the events that arrived on ``load_day``; false if that had been done."""
        load = str(load_day)
        if self.restated.latest().get("load", "") >= load:
            return False
        if self.visits.latest().get("load", "") < load:  # else the load was stopped after this step
            self.visits.add(daily_visits(arrived), load=load)
        visitors = self.visits.read_touched().groupBy("host", "day", "user_id").agg(
            F.sum("hits").alias("hits"), F.sum(F.when(F.col("is_new"), F.col("hits"))).alias("new_hits"))
        stated = visitors.groupBy("host", "day").agg(
            F.sum("new_hits").alias("new_hits"), F.sum("hits").alias("hits"), F.count("user_id").alias("unique_visitors"))
        self.restated.add(stated.filter(F.col("new_hits").isNotNull()).withColumn("load_day", F.lit(load).cast("date")), load=load)
        return True

    def restatements(self) -> DataFrame:
        """What each load stated: its own hits, and all hits and visitors of that host and day so far."""
        return self.restated.read().select("load_day", "host", "day", "new_hits", "hits", "unique_visitors")


def rolling_visitors(visits: DataFrame, last_day: dt.date | str = SPAN_END) -> DataFrame:
    """Distinct visitors per host over the 7 days, the 30 days and the month up to each day, zeros included.

    A visit on day ``d`` counts in a window for as long as ``d`` lies in it and
    the user's next visit to the host does not.  These stretches do not
    overlap, so marks where they begin and end, summed by host and day and then
    accumulated, give exact counts; no user is expanded by day.
    """
    last = F.lit(str(last_day)).cast("date")
    visits = visits.filter(F.col("day") <= last)
    following = F.lead("day").over(Window.partitionBy("host", "user_id").orderBy("day"))
    counts = ["visitors_7d", "visitors_30d", "visitors_month"]

    def mark(at, **changes):
        return F.struct(at.alias("day"), *[F.lit(changes.get(name, 0)).cast("bigint").alias(name) for name in counts])

    ends = {"visitors_7d": F.date_add("day", 7), "visitors_30d": F.date_add("day", 30),
            "visitors_month": F.date_add(F.last_day("day"), 1)}
    known = visits.filter(F.col("user_id").isNotNull()).select("host", "user_id", "day", following.alias("_next"))
    marks = known.select("host", F.inline(F.array(
        mark(F.col("day"), **dict.fromkeys(counts, 1)),
        *[mark(F.least(end, F.col("_next")), **{name: -1}) for name, end in ends.items()])))
    # A host's days begin with its first hit, though that may be an anonymous one.
    first = visits.groupBy("host").agg(F.min("day").alias("_first")).select("host", F.inline(F.array(mark(F.col("_first")))))
    changes = marks.unionByName(first).filter(F.col("day") <= last).groupBy("host", "day").agg(*[F.sum(c).alias(c) for c in counts])
    by_day = Window.partitionBy("host").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select(
        "host", F.sequence("day", F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last)).alias("_days"),
        *[F.sum(c).over(so_far).alias(c) for c in counts]).select("host", F.explode("_days").alias("day"), *counts)


def run_host_rolling_visitors(spark: SparkSession, data_dir: str, first_day: str = SPAN_START, last_day: str = SPAN_END) -> DataFrame:
    """Distinct visitors per host over the week, the 30 days and the month up to each day, from stored visits."""
    table = visits_table(spark, f"{new_run_dir(spark, 'host_rolling_visitors')}/visits")
    table.add(daily_visits(events(spark, data_dir).filter(day_range_filter(F.col("event_time"), first_day, last_day))))
    return rolling_visitors(table.read(), last_day)
