"""Actor jobs: yearly cumulative snapshots, type-2 history of quality class, reports.

Credits (one row per actor and film) roll up to one row per actor and year.
A yearly snapshot carries every film so far, the quality class of the latest
rated year and whether the actor worked that year.  Keys are ``(actor,
actorid)`` compared exactly as stored, so namesakes and spelling variants stay
apart.

Most jobs never expand actors into one row per year: the class and activity of
an actor only change at years with credits, so each rolled-up year stands for
a *segment* of snapshot years (the year itself, active, then the idle years up
to the next credit).  Histories, transitions and streaks are computed on
segments, which keeps the row count proportional to the credits rather than to
actors times years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulo.functions.arrays import append_arrays
from cumulo.functions.tiers import checked_quality_class, quality_class
from cumulo.operators.keys import assert_valid_keys
from cumulo.operators.merge import in_new, merge_snapshot, upsert
from cumulo.operators.rollforward import roll_forward
from cumulo.operators.scd import scd2_backfill, scd2_increment
from cumulo.session import new_run_dir
from cumulo.sources.schemas import ACTORS, ACTORS_HISTORY, ACTOR_FILMS
from cumulo.sources.store import VersionedTable
from cumulo.sources.tables import conform, read_table

KEYS = ["actor", "actorid"]
TRACKED = ["quality_class", "is_active"]
FIRST_YEAR = 1970
LAST_YEAR = 2021
ACTOR_COLUMNS = [f.name for f in ACTORS.fields]
HISTORY_COLUMNS = [f.name for f in ACTORS_HISTORY.fields]


def credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credits table under its declared schema."""
    return read_table(spark, data_dir, "actor_films")


def _film_sort_key() -> Column:
    # Films sort by filmid, then title, votes and rating, NULL ratings last.
    return F.struct(F.col("filmid"), F.col("film").alias("film_name"), F.col("votes"),
                    F.col("rating").isNull().alias("_unrated"), F.col("rating"))


def _as_films(sorted_keys: Column) -> Column:
    return F.transform(sorted_keys, lambda x: F.struct(
        x["film_name"].alias("film_name"), x["votes"].alias("votes"),
        x["rating"].alias("rating"), x["filmid"].alias("filmid")))


def yearly_rollup(credit_rows: DataFrame) -> DataFrame:
    """One row per actor and year with credits: films, counts, exact rating sum and class."""
    agg = credit_rows.groupBy(*KEYS, "year").agg(
        F.count(F.lit(1)).alias("film_count"),
        F.count("rating").alias("rated_count"),
        F.sum("rating").alias("rating_sum"),
        F.sort_array(F.collect_list(_film_sort_key())).alias("_films"),
    )
    return agg.select(
        *KEYS, F.col("year").cast("int").alias("year"), "film_count", "rated_count", "rating_sum",
        (F.col("rating_sum").cast("double") / F.col("rated_count")).alias("avg_rating"),
        quality_class(F.col("rating_sum"), F.col("rated_count")).alias("quality_class"),
        _as_films(F.col("_films")).alias("films"))


def actor_year_rollup_report(credit_rows: DataFrame) -> DataFrame:
    """Per actor and year with credits: films, counts, mean rating and class."""
    return yearly_rollup(credit_rows).select(
        *KEYS, "year", "film_count", "rated_count", "avg_rating", "quality_class", "films")


def actor_segments(rollup: DataFrame, end_year: int) -> DataFrame:
    """Per actor, runs of snapshot years with constant class and activity.

    Each rolled-up year ``y`` with the next credit year ``n`` gives the active
    segment ``[y, y]`` and, when ``n > y + 1``, the idle segment ``[y+1, n-1]``;
    the last year's idle segment runs to ``end_year``.  The class is carried
    from the latest rated year.
    """
    w = Window.partitionBy(*KEYS).orderBy("year")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = rollup.filter(F.col("year") <= end_year).select(
        *KEYS, "year",
        F.coalesce(F.lead("year").over(w) - 1, F.lit(end_year)).alias("_last"),
        F.last("quality_class", ignorenulls=True).over(running).alias("quality_class"))
    seg = "struct<start:int,end:int,is_active:boolean>"
    pieces = F.when(
        F.col("_last") > F.col("year"),
        F.array(F.struct(F.col("year").alias("start"), F.col("year").alias("end"), F.lit(True).alias("is_active")),
                F.struct((F.col("year") + 1).alias("start"), F.col("_last").alias("end"),
                         F.lit(False).alias("is_active"))),
    ).otherwise(F.array(F.struct(F.col("year").alias("start"), F.col("year").alias("end"),
                                 F.lit(True).alias("is_active")))).cast(f"array<{seg}>")
    return marked.select(*KEYS, "quality_class", F.inline(pieces))


def class_segments(rollup: DataFrame, end_year: int) -> DataFrame:
    """Per actor, runs of years with a constant carried class, activity ignored."""
    w = Window.partitionBy(*KEYS).orderBy("year")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rollup.filter(F.col("year") <= end_year).select(
        *KEYS, F.col("year").alias("start"),
        F.coalesce(F.lead("year").over(w) - 1, F.lit(end_year)).alias("end"),
        F.last("quality_class", ignorenulls=True).over(running).alias("quality_class"))


def actor_states(rollup: DataFrame, end_year: int) -> DataFrame:
    """Class and activity of every actor in every snapshot year up to ``end_year`` (no films)."""
    return actor_segments(rollup, end_year).select(
        *KEYS, F.explode(F.sequence("start", "end")).alias("current_year"), *TRACKED)


def actor_snapshots(rollup: DataFrame, end_year: int) -> DataFrame:
    """Every yearly snapshot from each actor's first credit year to ``end_year``, in one job.

    A running window over the rolled-up years gathers the films so far and the
    carried class; each rolled-up year then expands to itself and the idle
    years before the next credit.  One shuffle on the actor key.
    """
    w = Window.partitionBy(*KEYS).orderBy("year")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = rollup.filter(F.col("year") <= end_year).select(
        *KEYS, "year",
        F.coalesce(F.lead("year").over(w) - 1, F.lit(end_year)).alias("_last"),
        F.flatten(F.collect_list("films").over(running)).alias("films"),
        F.last("quality_class", ignorenulls=True).over(running).alias("quality_class"))
    return cum.select(
        *KEYS, F.posexplode(F.sequence("year", "_last")).alias("_i", "current_year"),
        "films", "quality_class").select(
        *KEYS, F.col("current_year").cast("int").alias("current_year"), "films", "quality_class",
        (F.col("_i") == 0).alias("is_active"))


def actor_snapshot_as_of(rollup: DataFrame, year: int) -> DataFrame:
    """The snapshot of one year straight from the credits: one aggregate, no window."""
    agg = rollup.filter(F.col("year") <= year).groupBy(*KEYS).agg(
        F.sort_array(F.collect_list(F.struct("year", "films"))).alias("_years"),
        F.max(F.when(F.col("quality_class").isNotNull(), F.struct("year", "quality_class"))).alias("_rated"),
        F.max("year").alias("_latest"))
    return agg.select(
        *KEYS, F.lit(year).cast("int").alias("current_year"),
        F.flatten(F.transform("_years", lambda x: x["films"])).alias("films"),
        F.col("_rated.quality_class").alias("quality_class"),
        (F.col("_latest") == year).alias("is_active"))


def _fail_on_null_keys(df: DataFrame) -> DataFrame:
    guard = F.when(F.col("actor").isNull() | F.col("actorid").isNull(),
                   F.raise_error(F.lit("NULL actor key in snapshot")))
    return df.withColumn("actor", F.coalesce(guard.cast("string"), F.col("actor")))


def cumulate_actors(prev: DataFrame | None, year_rollup: DataFrame, year: int) -> DataFrame:
    """The yearly load: merge the stored snapshot of ``year - 1`` with ``year``'s rolled-up credits.

    Films are appended once, the class of a rated year replaces the stored one
    (an unrated year keeps it), every row is stamped with ``year`` and idle
    actors are carried with ``is_active`` false.
    """
    spark = year_rollup.sparkSession
    if prev is None:
        prev = spark.createDataFrame([], ACTORS)
    rules = {
        "current_year": F.lit(year).cast("int"),
        "films": append_arrays(F.col("old.films"), F.col("new.films")),
        "quality_class": checked_quality_class(
            F.coalesce(F.col("new.quality_class"), F.col("old.quality_class"))),
        "is_active": in_new(),
    }
    delta = year_rollup.filter(F.col("year") == year).select(*KEYS, "films", "quality_class")
    merged = merge_snapshot(prev.select(*ACTOR_COLUMNS), delta, KEYS, rules)
    return _fail_on_null_keys(merged).select(*ACTOR_COLUMNS)


def year_fingerprints(credit_rows: DataFrame, years: list[int]) -> dict[str, dict]:
    """Row count and content hash of each year's credits (one small aggregate)."""
    h = F.xxhash64(*[F.col(c) for c in ACTOR_FILMS.fieldNames()])
    rows = (credit_rows.filter(F.col("year").isin(years)).groupBy("year")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(h.cast("decimal(38,0)")).alias("h")).collect())
    found = {str(r["year"]): {"rows": int(r["n"]), "hash": str(r["h"])} for r in rows}
    return {str(y): found.get(str(y), {"rows": 0, "hash": "0"}) for y in years}


def _materialized_rollup(spark: SparkSession, credit_rows: DataFrame, run_dir: str) -> DataFrame:
    """Roll the credits up once, stored by year, so each yearly step reads one partition."""
    store = VersionedTable(spark, f"{run_dir}/rollup")
    store.commit(yearly_rollup(credit_rows), "all", partition_by=["year"])
    return store.read("all")


def load_actor_year(store: VersionedTable, rollup: DataFrame, year: int,
                    first_year: int = FIRST_YEAR) -> DataFrame:
    """Read snapshot ``year - 1`` (absent only for the first year), write snapshot ``year``."""
    attempt = store.attempt_of(year - 1) if year > first_year else None
    prev = store.read_attempt(attempt) if attempt else None
    out = cumulate_actors(prev, rollup, year)
    assert_valid_keys(out, KEYS, f"actors snapshot {year}")
    store.commit(out, year, previous_attempt=attempt)
    return store.read(year)


def rollforward_actors(spark: SparkSession, credit_rows: DataFrame, state_dir: str, end_year: int,
                       first_year: int = FIRST_YEAR, max_steps: int | None = None) -> DataFrame:
    """Run the yearly load for each year, committing each snapshot; resumable.

    Years already committed with unchanged credits are skipped; the run
    restarts at the first uncommitted year or the first year whose credits
    changed since it was committed.
    """
    years = list(range(first_year, end_year + 1))
    store = VersionedTable(spark, f"{state_dir}/actors", ACTORS, bucket_keys=KEYS)
    work = new_run_dir(spark, "actors-rollup")
    rollup = _materialized_rollup(spark, credit_rows, work)
    fingerprints = year_fingerprints(credit_rows, years)
    ready = roll_forward(store, years, lambda y, prev: cumulate_actors(prev, rollup, y),
                         fingerprints=fingerprints, max_steps=max_steps)
    return store.read_versions(ready)


def upsert_current_actors(spark: SparkSession, credit_rows: DataFrame, state_dir: str, end_year: int,
                          first_year: int = FIRST_YEAR, max_steps: int | None = None) -> DataFrame:
    """Keep the one-row-per-actor latest-state table current, one upsert per year.

    Each year's rolled-up credits are the updates: a known actor gets the
    year's class (unless the year is unrated) and its films appended once; a
    new actor is inserted; every row is stamped with the year and marked
    active only if the year touched it.
    """
    years = list(range(first_year, end_year + 1))
    store = VersionedTable(spark, f"{state_dir}/actors_current", ACTORS, bucket_keys=KEYS)
    work = new_run_dir(spark, "actors-rollup")
    rollup = _materialized_rollup(spark, credit_rows, work)
    # Every year's updates at once: one check instead of one job per year.
    assert_valid_keys(rollup, [*KEYS, "year"], "yearly actor updates")

    def step(year, prev):
        target = prev if prev is not None else spark.createDataFrame([], ACTORS)
        updates = rollup.filter(F.col("year") == year).select(
            *KEYS, F.lit(year).cast("int").alias("current_year"), "films", "quality_class",
            F.lit(True).alias("is_active"))
        merged = upsert(target.select(*ACTOR_COLUMNS), updates, KEYS, append=("films",),
                        replace_unless_null=("quality_class",), matched_flag="_touched", check_keys=False)
        return merged.select(*KEYS, F.lit(year).cast("int").alias("current_year"), "films",
                             "quality_class", F.col("_touched").alias("is_active"))

    ready = roll_forward(store, years, step, fingerprints=year_fingerprints(credit_rows, years),
                         max_steps=max_steps)
    return store.read(ready[-1])


# Type-2 history ---------------------------------------------------------------

def actors_history(rollup: DataFrame, as_of: int) -> DataFrame:
    """Type-2 history of class and activity as of ``as_of``, from segments in one job."""
    hist = scd2_backfill(actor_segments(rollup, as_of), KEYS, TRACKED, start="start", end="end")
    return hist.select(
        *KEYS, *TRACKED, F.col("start").cast("int").alias("start_film_year"),
        F.col("end").cast("int").alias("end_film_year"), F.lit(as_of).cast("int").alias("current_year"),
        "streak_identifier")


def states_of_year(rollup: DataFrame, year: int) -> DataFrame:
    """Class and activity of each actor in ``year`` (actors first credited later have none)."""
    seg = actor_segments(rollup, year)
    return seg.filter((F.col("start") <= year) & (F.col("end") >= year)).select(*KEYS, *TRACKED)


def advance_history(history: DataFrame | None, current: DataFrame, year: int,
                    with_branch: bool = False) -> DataFrame:
    """One type-2 step: the history as of ``year - 1`` advanced by the class and activity of ``year``."""
    if history is None:
        history = current.sparkSession.createDataFrame([], ACTORS_HISTORY)
    return scd2_increment(history.select(*HISTORY_COLUMNS), current, KEYS, TRACKED, year,
                          with_branch=with_branch)


def history_increment(spark: SparkSession, rollup: DataFrame, state_dir: str, year: int,
                      with_branch: bool = False) -> DataFrame:
    """Read history ``year - 1`` from the store, write history ``year`` (replacing only it)."""
    store = VersionedTable(spark, f"{state_dir}/actors_history", ACTORS_HISTORY, bucket_keys=KEYS)
    attempt = store.attempt_of(year - 1) if year > FIRST_YEAR else None
    prev = store.read_attempt(attempt) if attempt else None
    out = advance_history(prev, states_of_year(rollup, year), year, with_branch=with_branch)
    if with_branch:
        return out
    store.commit(out, year, previous_attempt=attempt)
    return store.read(year)


def rollforward_history(spark: SparkSession, credit_rows: DataFrame, state_dir: str, end_year: int,
                        first_year: int = FIRST_YEAR, max_steps: int | None = None) -> DataFrame:
    """Apply the yearly type-2 increment for every year, committing each history; resumable."""
    years = list(range(first_year, end_year + 1))
    store = VersionedTable(spark, f"{state_dir}/actors_history", ACTORS_HISTORY, bucket_keys=KEYS)
    work = new_run_dir(spark, "actors-states")
    rollup = yearly_rollup(credit_rows)
    states = VersionedTable(spark, f"{work}/states")
    states.commit(actor_states(rollup, end_year), "all", partition_by=["current_year"])
    all_states = states.read("all")

    def step(year, prev):
        current = all_states.filter(F.col("current_year") == year).select(*KEYS, *TRACKED)
        return advance_history(prev, current, year)

    ready = roll_forward(store, years, step, fingerprints=year_fingerprints(credit_rows, years),
                         max_steps=max_steps)
    return store.read(ready[-1])


# Reports over snapshots ---------------------------------------------------------

def quality_class_by_year(rollup: DataFrame, end_year: int = LAST_YEAR) -> DataFrame:
    """Actors and active actors per class and snapshot year, without expanding actors by year.

    Each segment adds +1 at its start and -1 after its end; a running sum per
    class over the (at most a few dozen) event years gives the counts, and each
    event year expands to the years before the next event.
    """
    seg = actor_segments(rollup, end_year)
    active = F.col("is_active").cast("bigint")
    events = seg.select("quality_class", F.inline(F.array(
        F.struct(F.col("start").alias("year"), F.lit(1).cast("bigint").alias("d"), active.alias("da")),
        F.struct((F.col("end") + 1).alias("year"), F.lit(-1).cast("bigint").alias("d"), (-active).alias("da")))))
    per_year = events.groupBy("quality_class", "year").agg(F.sum("d").alias("d"), F.sum("da").alias("da"))
    w = Window.partitionBy("quality_class").orderBy("year")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = per_year.select(
        "quality_class", "year", F.lead("year").over(w).alias("_next"),
        F.sum("d").over(running).alias("actors"), F.sum("da").over(running).alias("active_actors"))
    return (levels.filter(F.col("actors") > 0)
            .select(F.explode(F.sequence("year", F.col("_next") - 1)).alias("current_year"),
                    "quality_class", "actors", "active_actors")
            .select(F.col("current_year").cast("int").alias("current_year"), "quality_class",
                    F.col("actors").cast("bigint"), F.col("active_actors").cast("bigint")))


def actor_class_transitions(rollup: DataFrame, end_year: int = LAST_YEAR) -> DataFrame:
    """Counts of year-over-year (class at Y-1, class at Y) pairs, unchanged classes included."""
    seg = class_segments(rollup, end_year)
    w = Window.partitionBy(*KEYS).orderBy("start")
    pairs = seg.select(
        F.col("quality_class"), F.lag("quality_class").over(w).alias("_before"),
        F.lag("start").over(w).isNotNull().alias("_has_before"),
        (F.col("end") - F.col("start")).cast("bigint").alias("_stay"))
    moves = pairs.select(F.inline(F.array(
        F.struct(F.col("quality_class").alias("from_class"), F.col("quality_class").alias("to_class"),
                 F.col("_stay").alias("n")),
        F.struct(F.col("_before").alias("from_class"), F.col("quality_class").alias("to_class"),
                 F.when(F.col("_has_before"), 1).otherwise(0).cast("bigint").alias("n")))))
    return (moves.filter(F.col("n") > 0).groupBy("from_class", "to_class")
            .agg(F.sum("n").cast("bigint").alias("transitions")))


def actor_longest_star_streak(rollup: DataFrame, end_year: int = LAST_YEAR) -> DataFrame:
    """Longest run of consecutive star years per actor; the earliest run on a tie."""
    seg = class_segments(rollup, end_year).withColumn(
        "is_star", F.coalesce(F.col("quality_class") == "star", F.lit(False)))
    runs = scd2_backfill(seg, KEYS, ["is_star"], start="start", end="end").filter("is_star")
    best = runs.groupBy(*KEYS).agg(F.max(F.struct(
        (F.col("end") - F.col("start") + 1).alias("len"), (-F.col("start")).alias("neg_start"))).alias("b"))
    return best.select(*KEYS, F.col("b.len").cast("int").alias("star_years"),
                       (-F.col("b.neg_start")).cast("int").alias("first_year"))


def actor_class_as_of(history: DataFrame, year: int) -> DataFrame:
    """Class and activity in force in ``year``, read from a type-2 history."""
    return history.filter((F.col("start_film_year") <= year) & (F.col("end_film_year") >= year)).select(
        *KEYS, *TRACKED, "start_film_year", "end_film_year")


# Validation and profile reports -------------------------------------------------

def actor_career_summary(credit_rows: DataFrame) -> DataFrame:
    """First and last credit year, active years, credits, distinct films and their votes per actor."""
    per_film = credit_rows.groupBy(*KEYS, "filmid").agg(F.max("votes").alias("votes"))
    votes = per_film.groupBy(*KEYS).agg(F.sum("votes").alias("total_votes"),
                                        F.count(F.lit(1)).alias("distinct_films"))
    span = credit_rows.groupBy(*KEYS).agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.countDistinct("year").alias("active_years"), F.count(F.lit(1)).alias("credits"))
    return span.join(votes, KEYS, "inner").select(
        *KEYS, F.col("first_year").cast("int"), F.col("last_year").cast("int"),
        F.col("active_years").cast("int"), F.col("credits").cast("bigint"),
        F.col("distinct_films").cast("bigint"), F.col("total_votes").cast("bigint"))


def actor_credit_repeats(credit_rows: DataFrame) -> DataFrame:
    """Credits listed more than once for one actor, film and year; whether the copies are identical."""
    whole = F.struct(*[F.col(c) for c in ACTOR_FILMS.fieldNames()])
    return (credit_rows.groupBy(*KEYS, "filmid", "year")
            .agg(F.count(F.lit(1)).alias("copies"), F.min(whole).alias("_lo"), F.max(whole).alias("_hi"))
            .filter(F.col("copies") > 1)
            .select(*KEYS, "filmid", F.col("year").cast("int"), F.col("copies").cast("bigint"),
                    F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))


def actorid_name_variants(credit_rows: DataFrame) -> DataFrame:
    """Actor ids credited under two or more exact name strings."""
    return (credit_rows.groupBy("actorid")
            .agg(F.sort_array(F.collect_set("actor")).alias("spellings"), F.count(F.lit(1)).alias("rows"))
            .filter(F.size("spellings") >= 2)
            .select("actorid", "spellings", F.col("rows").cast("bigint")))


# Entry points over a folder of input tables ------------------------------------------

def run_actors_yearly_load(spark: SparkSession, data_dir: str, year: int = 1978) -> DataFrame:
    """Snapshot of ``year`` by one real yearly load on top of the stored snapshot of ``year - 1``."""
    run = new_run_dir(spark, "actors_yearly_load")
    rollup = yearly_rollup(credits(spark, data_dir))
    store = VersionedTable(spark, f"{run}/actors", ACTORS, bucket_keys=KEYS)
    if year > FIRST_YEAR:
        store.commit(actor_snapshot_as_of(rollup, year - 1), year - 1)
    return load_actor_year(store, rollup, year)


def run_actors_backfill(spark: SparkSession, data_dir: str, end_year: int = LAST_YEAR) -> DataFrame:
    """Every yearly snapshot to ``end_year`` in one job, stored as one partition per year."""
    run = new_run_dir(spark, "actors_backfill")
    store = VersionedTable(spark, f"{run}/actors", ACTORS)
    snaps = actor_snapshots(yearly_rollup(credits(spark, data_dir)), end_year)
    store.commit(snaps.select(*ACTOR_COLUMNS), end_year, partition_by=["current_year"])
    return store.read(end_year).select(*ACTOR_COLUMNS)


def run_actors_rollforward(spark: SparkSession, data_dir: str, end_year: int = LAST_YEAR) -> DataFrame:
    """Every yearly snapshot to ``end_year``, each committed by its own yearly load; resumable."""
    return rollforward_actors(spark, credits(spark, data_dir), new_run_dir(spark, "actors_rollforward"),
                              end_year)


def run_actors_current_upsert(spark: SparkSession, data_dir: str, end_year: int = LAST_YEAR) -> DataFrame:
    """The one-row-per-actor latest-state table after upserting every year to ``end_year``."""
    return upsert_current_actors(spark, credits(spark, data_dir),
                                 new_run_dir(spark, "actors_current_upsert"), end_year)


def run_actors_history_backfill(spark: SparkSession, data_dir: str, as_of: int = LAST_YEAR) -> DataFrame:
    """Type-2 history of class and activity as of ``as_of``, with streak numbers, in one job."""
    return actors_history(yearly_rollup(credits(spark, data_dir)), as_of)


def _history_with_prior(spark: SparkSession, data_dir: str, year: int, with_branch: bool) -> DataFrame:
    run = new_run_dir(spark, "actors_history_increment")
    rollup = yearly_rollup(credits(spark, data_dir))
    store = VersionedTable(spark, f"{run}/actors_history", ACTORS_HISTORY, bucket_keys=KEYS)
    if year > FIRST_YEAR:
        store.commit(actors_history(rollup, year - 1).select(*HISTORY_COLUMNS), year - 1)
    return history_increment(spark, rollup, run, year, with_branch=with_branch)


def run_actors_history_increment(spark: SparkSession, data_dir: str, year: int = 1971) -> DataFrame:
    """History of ``year`` by one real increment on top of the stored history of ``year - 1``."""
    return _history_with_prior(spark, data_dir, year, with_branch=False)


def run_actors_history_branches(spark: SparkSession, data_dir: str, year: int = 1971) -> DataFrame:
    """The rows of one yearly increment, each labelled with the branch that produced it."""
    out = _history_with_prior(spark, data_dir, year, with_branch=True)
    return out.select(*KEYS, "start_film_year", "end_film_year", "branch")


def run_actors_history_rollforward(spark: SparkSession, data_dir: str, end_year: int = LAST_YEAR) -> DataFrame:
    """History as of ``end_year`` built by committing every yearly increment; resumable."""
    return rollforward_history(spark, credits(spark, data_dir),
                               new_run_dir(spark, "actors_history_rollforward"), end_year)


def run_quality_class_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actors and active actors per quality class and snapshot year."""
    return quality_class_by_year(yearly_rollup(credits(spark, data_dir)))


def run_actor_class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year counts of moves between quality classes, staying put included."""
    return actor_class_transitions(yearly_rollup(credits(spark, data_dir)))


def run_actor_longest_star_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive star years per actor ever rated star."""
    return actor_longest_star_streak(yearly_rollup(credits(spark, data_dir)))


def run_actor_class_as_of(spark: SparkSession, data_dir: str, year: int = 1995) -> DataFrame:
    """Class and activity of every actor in force in ``year``, read from the history."""
    return actor_class_as_of(actors_history(yearly_rollup(credits(spark, data_dir)), LAST_YEAR), year)


def run_actor_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor and year with credits: films, counts, mean rating and class."""
    return actor_year_rollup_report(credits(spark, data_dir))


def run_actor_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor: first and last credit year, active years, credits, films and their votes."""
    return actor_career_summary(credits(spark, data_dir))


def run_actor_credit_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation: credits listed more than once for one actor, film and year."""
    return actor_credit_repeats(credits(spark, data_dir))


def run_actorid_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation: actor ids credited under more than one exact name string."""
    return actorid_name_variants(credits(spark, data_dir))


def run_conform_actor_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credits under their declared schema; fails on a missing or lossy column."""
    return conform(read_table(spark, data_dir, "actor_films", strict=False), ACTOR_FILMS)
