"""Actor snapshots and histories that follow their credits when past years are delivered again."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulo.plans.actors import (ACTOR_COLUMNS, FIRST_YEAR, KEYS, LAST_YEAR, actor_snapshots, actors_history, credits,
                                 year_fingerprints, yearly_rollup)
from cumulo.session import new_run_dir
from cumulo.sources.merged import MergedTable, newest_per_key
from cumulo.sources.schemas import ACTOR_FILMS, ACTORS
from cumulo.sources.tables import conform, table_path

REBUILT = T.StructType([
    T.StructField("delivered_on", T.DateType()), T.StructField("year", T.IntegerType()), T.StructField("credits_changed", T.BooleanType()),
    T.StructField("actors", T.LongType()), T.StructField("stars", T.LongType()), T.StructField("films", T.LongType())])

#: A row of the history, and the days from and until which it was held to be true; none where it always was, or still is.
HELD = T.StructType([
    T.StructField("actor", T.StringType()), T.StructField("actorid", T.StringType()), T.StructField("quality_class", T.StringType()),
    T.StructField("is_active", T.BooleanType()), T.StructField("start_film_year", T.IntegerType()), T.StructField("end_film_year", T.IntegerType()),
    T.StructField("known_from", T.DateType()), T.StructField("known_until", T.DateType())])
HISTORY_ROW = HELD.fieldNames()[:6]


def continued_snapshots(before: DataFrame, year_credits: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """The snapshots of ``first_year`` to ``last_year`` in one job, from the snapshot before them and these years' credits.

    The earlier snapshot stands in for all earlier years: one rolled-up year
    with every film so far and the class in force.
    """
    so_far = before.select(*KEYS, F.lit(first_year - 1).cast("int").alias("year"), "films", "quality_class")
    years = yearly_rollup(year_credits).select(*KEYS, "year", "films", "quality_class")
    return actor_snapshots(so_far.unionByName(years), last_year).filter(F.col("current_year") >= first_year).select(*ACTOR_COLUMNS)


class RepairedSnapshots:
    """Credits by year, and the actor snapshots made from them.

    A delivery replaces the credits of whole years.  Every set of snapshots is
    committed with fingerprints of the credits behind it, so the earliest year
    to rebuild is the first whose credits are no longer those.  It is found
    again after a stop at any point, and delivering the same again changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR):
        self.years = range(first_year, last_year + 1)
        self.credits = MergedTable(spark, f"{root}/credits", ACTOR_FILMS, part="year")
        self.snapshots = MergedTable(spark, f"{root}/snapshots", ACTORS, part="current_year")
        self.report = MergedTable(spark, f"{root}/report", REBUILT)

    def deliver(self, rows: DataFrame, delivered_on: dt.date | str = "") -> None:
        """Take in complete years of credits and rebuild the snapshots that they change.

        Deliveries come in order; the first has every year and no date.  Years
        out of range are ignored.
        """
        delivery = str(delivered_on)
        if self.credits.latest().get("delivery", "-") < delivery or not self.credits.log.newest():
            rows = rows.filter(F.col("year").between(self.years[0], self.years[-1]))
            found = {year: facts for year, facts in year_fingerprints(rows, list(self.years)).items() if facts["rows"]}
            known = self.credits.latest().get("facts", {})
            changed = [int(year) for year, facts in found.items() if known.get(year) != facts]
            self.credits.add(rows.filter(F.col("year").isin(changed)), replace=True, delivery=delivery, facts=known | found)
        self._rebuild(delivery)

    def _rebuild(self, delivery: str) -> None:
        facts, built = self.credits.latest()["facts"], self.snapshots.latest()
        changed = [year for year in self.years if facts.get(str(year)) != built.get("facts", {}).get(str(year))]
        if changed:
            before = self.snapshots.read([changed[0] - 1])
            rebuilt = range(changed[0], self.years[-1] + 1)
            self.snapshots.add(continued_snapshots(before, self.credits.read(rebuilt), rebuilt[0], rebuilt[-1]),
                               replace=True, facts=facts, delivery=delivery, changed=changed)
            built = self.snapshots.latest()
        if delivery and built["delivery"] == delivery and self.report.latest().get("delivery", "") < delivery:
            states = self.snapshots.read(range(built["changed"][0], self.years[-1] + 1)).groupBy(F.col("current_year").alias("year")).agg(
                F.count("*").alias("actors"), F.count_if(F.col("quality_class") == "star").alias("stars"), F.sum(F.size("films")).alias("films"))
            self.report.add(states.withColumn("delivered_on", F.lit(delivery).cast("date")).withColumn(
                "credits_changed", F.col("year").isin(built["changed"])), delivery=delivery)


def _differing(old: DataFrame, new: DataFrame, columns: list[str], *kept: str) -> DataFrame:
    """Rows that one side has more often than the other; ``surplus`` is above 0 for those of ``new``.

    NULL equals NULL.  ``kept`` columns are taken over from ``old``.
    """
    sides = old.select(*columns, *kept, F.lit(-1).alias("surplus")).unionByName(
        new.select(*columns, F.lit(1).alias("surplus")), allowMissingColumns=True)
    return sides.groupBy(*columns).agg(F.sum("surplus").alias("surplus"), *[F.max(c).alias(c) for c in kept]).filter(F.col("surplus") != 0)


class CorrectedHistory:
    """The type-2 history of actors, with the dates between which each of its rows was held to be true.

    A delivery replaces the credits of whole years.  Only actors whose credits
    differ are worked out again; of their rows, those that no longer hold get
    an end date and new ones are added.  No other stored row is written.  The
    history is committed before the credits, so a stopped delivery is finished
    by giving it again, and a finished one changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR):
        self.years = range(first_year, last_year + 1)
        self.credits = MergedTable(spark, f"{root}/credits", ACTOR_FILMS, part="year")
        self.history = MergedTable(spark, f"{root}/history", HELD, newest_per_key(*KEYS, "start_film_year", "known_from"))

    def _history(self, credit_rows: DataFrame) -> DataFrame:
        return actors_history(yearly_rollup(credit_rows), self.years[-1]).select(*HISTORY_ROW)

    def start(self, credit_rows: DataFrame) -> None:
        """Begin with the history of all credits known at first."""
        credit_rows = credit_rows.filter(F.col("year").between(self.years[0], self.years[-1]))
        never = F.lit(None).cast("date")
        if not self.history.log.newest():
            self.history.add(self._history(credit_rows).withColumn("known_from", never).withColumn("known_until", never), delivery="")
        if not self.credits.log.newest():
            self.credits.add(credit_rows, delivery="")

    def deliver(self, rows: DataFrame, delivered_on: dt.date | str) -> None:
        """Take in complete years of credits, delivered on a later day than any before."""
        delivery = str(delivered_on)
        rows = rows.filter(F.col("year").between(self.years[0], self.years[-1]))
        if self.credits.latest()["delivery"] >= delivery:
            return
        if self.history.latest()["delivery"] < delivery:
            years = [row.year for row in rows.select("year").distinct().collect()]
            changed = _differing(self.credits.read(years), rows, ACTOR_FILMS.fieldNames()).select(*KEYS).distinct()
            in_force = self.credits.read([year for year in self.years if year not in years]).unionByName(rows)
            now = self._history(in_force.join(changed, KEYS, "left_semi"))
            before = self.history.read().filter(F.col("known_until").isNull()).join(changed, KEYS, "left_semi")
            day, ended = F.lit(delivery).cast("date"), F.col("surplus") < 0
            self.history.add(_differing(before, now, HISTORY_ROW, "known_from").select(
                *HISTORY_ROW, F.when(ended, F.col("known_from")).otherwise(day).alias("known_from"),
                F.when(ended, day).alias("known_until")), delivery=delivery)
        self.credits.add(rows, replace=True, delivery=delivery)


def _deliveries(spark: SparkSession, data_dir: str) -> Iterator[tuple[dt.date, DataFrame]]:
    rows = spark.read.parquet(table_path(data_dir, "actor_films_redelivered"))
    for row in rows.select("delivered_on").distinct().orderBy("delivered_on").collect():
        yield row.delivered_on, conform(rows.filter(F.col("delivered_on") == row.delivered_on), ACTOR_FILMS)


def run_actors_history_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The actor history with all later deliveries of credits applied, replaced rows included."""
    corrected = CorrectedHistory(spark, new_run_dir(spark, "actors_history_corrections"))
    corrected.start(credits(spark, data_dir))
    for delivered_on, rows in _deliveries(spark, data_dir):
        corrected.deliver(rows, delivered_on)
    return corrected.history.read()


def run_actor_films_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all later deliveries of credits to the yearly snapshots; one row per delivery and rebuilt year."""
    repaired = RepairedSnapshots(spark, new_run_dir(spark, "actor_films_repair"))
    repaired.deliver(credits(spark, data_dir))
    for delivered_on, rows in _deliveries(spark, data_dir):
        repaired.deliver(rows, delivered_on)
    return repaired.report.read()
