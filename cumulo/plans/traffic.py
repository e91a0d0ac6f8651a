"""Web-traffic jobs: per-user date lists and activity masks, per-host metric arrays, reports.

Two fact shapes feed everything:

* an *activity* is a hit by a known user on a device of a known browser,
  reduced to distinct ``(user_id, browser_type, date_active)``;
* a *hit* is any row with a host; per ``(host, day)`` it has a count and a
  number of distinct visitors.

Events are reduced to those shapes before any join with state, so a hot host
or a crawler costs one row per day in the joins, never one row per hit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulo.functions.arrays import append_arrays, dense_by_day
from cumulo.functions.bits import MASK_BITS, bit_is_set, bits_string, day_bit, set_bits, shift_left
from cumulo.functions.dates import day_range_filter
from cumulo.operators.keys import assert_valid_keys
from cumulo.operators.merge import in_new, in_old, merge_snapshot
from cumulo.operators.rollforward import roll_forward
from cumulo.session import new_run_dir
from cumulo.sources.schemas import DEVICES, HOST_ACTIVITY_REDUCED, HOSTS_CUMULATED, USER_DEVICES, WEB_EVENTS
from cumulo.sources.store import VersionedTable
from cumulo.sources.tables import conform, read_table

SPAN_START = "2023-01-01"
SPAN_END = "2023-03-31"
USER_KEYS = ["user_id", "browser_type"]
METRIC_NAME = "host_activity"
MONTH_KEYS = ["month_start", "host"]
#: Events whose date-list states one task sorts by day in memory.
EVENTS_PER_TASK = 1_000_000


def _day(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def days_between(first, last) -> list[dt.date]:
    first, last = _day(first), _day(last)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def _lit_date(value) -> Column:
    return F.lit(str(_day(value))).cast("date")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The web events under their declared schema."""
    return read_table(spark, data_dir, "web_events")


def devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device dimension under its declared schema."""
    return read_table(spark, data_dir, "devices")


# Activities -----------------------------------------------------------------------

def device_browsers(device_rows: DataFrame) -> DataFrame:
    """Distinct ``(device_id, browser_type)`` pairs with a known browser."""
    return device_rows.filter(F.col("browser_type").isNotNull()).select("device_id", "browser_type").distinct()


def daily_activity(event_rows: DataFrame, device_rows: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """Distinct ``(user_id as text, browser_type, date_active)`` with activity.

    Anonymous hits and hits without a device are dropped; repeated hits of a
    user on a device in a day collapse before the join with the devices, so
    the join sees at most one row per user, device and day.
    """
    ev = event_rows.filter(F.col("user_id").isNotNull() & F.col("device_id").isNotNull())
    if first_day is not None:
        ev = ev.filter(day_range_filter(F.col("event_time"), str(first_day), str(last_day)))
    per_device = ev.select("user_id", "device_id", F.to_date("event_time").alias("date_active")).distinct()
    joined = per_device.join(device_browsers(device_rows), "device_id", "inner")
    return joined.select(F.col("user_id").cast("string").alias("user_id"), "browser_type", "date_active").distinct()


def user_days(event_rows: DataFrame, first_day: str = SPAN_START, last_day: str = SPAN_END) -> DataFrame:
    """Distinct ``(user_id, day)`` with any hit by the user, whatever device or host."""
    return (event_rows.filter(F.col("user_id").isNotNull()
                              & day_range_filter(F.col("event_time"), first_day, last_day))
            .select("user_id", F.to_date("event_time").alias("day")).distinct())


# User date lists --------------------------------------------------------------------

def datelist_as_of(activity: DataFrame, day) -> DataFrame:
    """The date-list state of ``day`` straight from the activities: one aggregate."""
    return (activity.filter(F.col("date_active") <= _lit_date(day)).groupBy(*USER_KEYS)
            .agg(F.array_sort(F.collect_set("date_active")).alias("device_activity_datelist"))
            .withColumn("date", _lit_date(day)))


def cumulate_datelist(prev: DataFrame | None, day_activity: DataFrame, day) -> DataFrame:
    """The daily load: merge state ``day - 1`` with the day's activities into state ``day``.

    Active keys get the day appended (never twice), idle keys are carried and
    every row is stamped with ``day``.
    """
    if prev is None:
        prev = day_activity.sparkSession.createDataFrame([], USER_DEVICES)
    d = _lit_date(day)
    old_list = F.col("old.device_activity_datelist")
    rules = {
        "device_activity_datelist": F.when(
            in_new() & ~F.coalesce(F.array_contains(old_list, d), F.lit(False)),
            append_arrays(old_list, F.array(d))).otherwise(old_list),
        "date": d,
    }
    delta = day_activity.filter(F.col("date_active") == d).select(*USER_KEYS).distinct()
    return merge_snapshot(prev.select(*USER_KEYS, "device_activity_datelist"), delta, USER_KEYS, rules)


def datelist_backfill(activity: DataFrame, last_day, tasks: int | None = None) -> DataFrame:
    """Every daily state from each key's first activity to ``last_day``, in one job.

    A running window collects the dates so far; each activity date expands to
    itself and the idle days before the next one.  The states are many times
    larger than the activities, so Spark's own choice of tasks, made by the
    size of the latter, can be too few; ``tasks`` sets their number.
    """
    if tasks:
        activity = activity.repartition(tasks, *USER_KEYS)
    w = Window.partitionBy(*USER_KEYS).orderBy("date_active")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = _lit_date(last_day)
    cum = activity.filter(F.col("date_active") <= end).select(
        *USER_KEYS, "date_active",
        F.coalesce(F.date_sub(F.lead("date_active").over(w), 1), end).alias("_last"),
        F.collect_list("date_active").over(running).alias("device_activity_datelist"))
    return cum.select(*USER_KEYS, "device_activity_datelist",
                      F.explode(F.sequence("date_active", "_last")).alias("date"))


def day_fingerprints(facts: DataFrame, day_col: str, hash_cols: list[str], days: list) -> dict[str, dict]:
    """Row count and content hash of each day's facts; one small aggregate per run."""
    h = F.xxhash64(*[F.col(c) for c in hash_cols]).cast("decimal(38,0)")
    rows = facts.groupBy(day_col).agg(F.count(F.lit(1)).alias("n"), F.sum(h).alias("h")).collect()
    found = {str(r[day_col]): {"rows": int(r["n"]), "hash": str(r["h"])} for r in rows}
    return {str(d): found.get(str(d), {"rows": 0, "hash": "None"}) for d in days}


def load_user_devices_day(store: VersionedTable, activity: DataFrame, day, first_day=SPAN_START) -> DataFrame:
    """Read state ``day - 1`` (absent only on the first day), write state ``day``."""
    day = _day(day)
    attempt = store.attempt_of(day - dt.timedelta(days=1)) if day > _day(first_day) else None
    prev = store.read_attempt(attempt) if attempt else None
    out = cumulate_datelist(prev, activity, day)
    assert_valid_keys(out, USER_KEYS, f"user devices state {day}")
    store.commit(out, day, previous_attempt=attempt)
    return store.read(day)


def rollforward_user_devices(spark: SparkSession, event_rows: DataFrame, device_rows: DataFrame,
                             state_dir: str, last_day=SPAN_END, first_day=SPAN_START,
                             max_steps: int | None = None) -> DataFrame:
    """Run the daily date-list load for each day, committing each state; resumable.

    A day whose activities changed since it was committed (late rows) is where
    the run restarts, since every later state includes it.
    """
    days = days_between(first_day, last_day)
    store = VersionedTable(spark, f"{state_dir}/user_devices", USER_DEVICES, bucket_keys=USER_KEYS)
    work = VersionedTable(spark, f"{new_run_dir(spark, 'user-activity')}/activity")
    work.commit(daily_activity(event_rows, device_rows, first_day, last_day), "all", partition_by=["date_active"])
    activity = work.read("all")
    fps = day_fingerprints(activity, "date_active", USER_KEYS, days)
    ready = roll_forward(store, days, lambda d, prev: cumulate_datelist(prev, activity, d),
                         fingerprints=fps, max_steps=max_steps)
    return store.read_versions(ready)


# Activity masks -----------------------------------------------------------------------

def activity_mask(state: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per user, a 32-bit mask of active days in the ``days`` ending on ``as_of``.

    Bit ``31 - (as_of - d)`` is set for an active day ``d``, so the as-of day
    is the highest bit.  Each date list folds to a mask in place and a user's
    browsers merge with a bitwise OR, so no row is expanded per day.
    """
    if not 1 <= days <= MASK_BITS:
        raise ValueError(f"window of {days} days does not fit a {MASK_BITS}-bit mask")
    a = _lit_date(as_of)
    lo = F.date_sub(a, days - 1)
    per_key = state.select("user_id", F.aggregate(
        F.filter("device_activity_datelist", lambda d: (d >= lo) & (d <= a)),
        F.lit(0).cast("bigint"), lambda acc, d: acc.bitwiseOR(day_bit(a, d))).alias("_m"))
    masks = per_key.groupBy("user_id").agg(F.bit_or("_m").alias("datelist_int"))
    return masks.select(
        "user_id", F.col("datelist_int").cast("bigint"), bits_string(F.col("datelist_int")).alias("datelist_bits"),
        set_bits(F.col("datelist_int")).alias("active_days"),
        (set_bits(F.col("datelist_int")) > 0).alias("is_monthly_active"))


def activity_mask_as_written(state: DataFrame, as_of, days: int = 30) -> DataFrame:
    """The literal form: weights ``2^(32 - age)`` summed over browsers and days, modulo ``2^32``.

    The as-of day's weight is ``2^32`` and vanishes, and two browsers active on
    one day carry into the next bit.
    """
    a = _lit_date(as_of)
    lo = F.date_sub(a, days - 1)

    def weight(d):
        return shift_left(F.lit(1).cast("bigint"), F.lit(MASK_BITS) - F.datediff(a, d))

    per_key = state.select("user_id", F.aggregate(
        F.filter("device_activity_datelist", lambda d: (d >= lo) & (d <= a)),
        F.lit(0).cast("bigint"), lambda acc, d: acc + weight(d)).alias("_w"))
    sums = per_key.groupBy("user_id").agg(F.sum("_w").alias("_s"))
    value = F.pmod(F.col("_s"), F.lit(1 << MASK_BITS).cast("bigint")).cast("bigint")
    return sums.select("user_id", value.alias("datelist_int"), bits_string(value).alias("datelist_bits"),
                       set_bits(value).alias("active_days"))


def activity_calendar(state: DataFrame, as_of, days: int = 30) -> DataFrame:
    """One row per user and day of the window, flagging activity; built from the user's mask."""
    a = _lit_date(as_of)
    masks = activity_mask(state, as_of, days)
    cal = masks.select("user_id", "datelist_int",
                       F.explode(F.sequence(F.date_sub(a, days - 1), a)).alias("series_date"))
    return cal.select("user_id", "series_date", bit_is_set(
        F.col("datelist_int"), F.lit(MASK_BITS - 1) - F.datediff(a, F.col("series_date"))).alias("is_active"))


# Host metric arrays -----------------------------------------------------------------------

def host_daily(event_rows: DataFrame, first_day=None, last_day=None, visitors: bool = False) -> DataFrame:
    """Hits (and optionally distinct visitors) per exact host string and day."""
    ev = event_rows.filter(F.col("host").isNotNull())
    if first_day is not None:
        ev = ev.filter(day_range_filter(F.col("event_time"), str(first_day), str(last_day)))
    aggs = [F.count(F.lit(1)).alias("hits")]
    if visitors:
        aggs.append(F.countDistinct("user_id").alias("unique_visitors"))
    return ev.groupBy("host", F.to_date("event_time").alias("day")).agg(*aggs)


def host_metric_as_of(daily: DataFrame, as_of, origin=None) -> DataFrame:
    """Per host, daily hits from its anchor (first hit, or ``origin``) to ``as_of``, zeros on silent days."""
    a = _lit_date(as_of)
    rows = daily.filter(F.col("day") <= a)
    if origin is not None:
        rows = rows.filter(F.col("day") >= _lit_date(origin))
    agg = rows.groupBy("host").agg(F.collect_list(F.struct("day", "hits")).alias("_e"), F.min("day").alias("_first"))
    anchor = _lit_date(origin) if origin is not None else F.col("_first")
    return agg.select("host", anchor.alias("anchor_date"), F.lit(METRIC_NAME).alias("metric_name"),
                      dense_by_day(F.col("_e"), anchor, a, "hits").alias("metric_array"), a.alias("date"))


def cumulate_metric_array(prev: DataFrame | None, daily: DataFrame, day) -> DataFrame:
    """The daily load: append the day's hits (0 when silent) to each host's array."""
    if prev is None:
        prev = daily.sparkSession.createDataFrame([], HOSTS_CUMULATED)
    d = _lit_date(day)
    today = daily.filter(F.col("day") == d).select("host", F.lit(METRIC_NAME).alias("metric_name"), "hits")
    rules = {
        "anchor_date": F.when(in_old(), F.col("old.anchor_date")).otherwise(d),
        "metric_array": append_arrays(F.col("old.metric_array"),
                                      F.array(F.coalesce(F.col("new.hits"), F.lit(0).cast("bigint")))),
        "date": d,
    }
    out = merge_snapshot(prev.select("host", "metric_name", "anchor_date", "metric_array"), today,
                         ["host", "metric_name"], rules)
    return out.select("host", "anchor_date", "metric_name", "metric_array", "date")


def metric_array_backfill(daily: DataFrame, last_day) -> DataFrame:
    """Every daily host state to ``last_day`` in one job: one dense array per host, sliced per day."""
    full = host_metric_as_of(daily, last_day)
    return full.select("host", "anchor_date", "metric_name", "metric_array",
                       F.posexplode(F.sequence("anchor_date", "date")).alias("_i", "_d")).select(
        "host", "anchor_date", "metric_name", F.slice("metric_array", 1, F.col("_i") + 1).alias("metric_array"),
        F.col("_d").alias("date"))


def unpack_metric_array(state: DataFrame) -> DataFrame:
    """One row per host and day of its array: ``anchor_date + i`` with element ``i``."""
    return state.select("host", "anchor_date", F.posexplode("metric_array").alias("_i", "hits")).select(
        "host", F.date_add("anchor_date", F.col("_i")).alias("day"), F.col("hits").cast("bigint"))


def load_host_metric_day(store: VersionedTable, daily: DataFrame, day, first_day=SPAN_START) -> DataFrame:
    """Read host state ``day - 1`` (absent only on the first day), write host state ``day``."""
    day = _day(day)
    attempt = store.attempt_of(day - dt.timedelta(days=1)) if day > _day(first_day) else None
    prev = store.read_attempt(attempt) if attempt else None
    out = cumulate_metric_array(prev, daily, day)
    assert_valid_keys(out, ["host", "metric_name"], f"host metric state {day}")
    store.commit(out, day, previous_attempt=attempt)
    return store.read(day)


def rollforward_host_metrics(spark: SparkSession, event_rows: DataFrame, state_dir: str, last_day=SPAN_END,
                             first_day=SPAN_START, max_steps: int | None = None) -> DataFrame:
    """Run the daily host metric-array load for each day, committing each state; resumable.

    Returns every committed state, which equals the one-job backfill; a day
    whose hits changed since it was committed is where the run restarts.
    """
    days = days_between(first_day, last_day)
    store = VersionedTable(spark, f"{state_dir}/hosts_cumulated", HOSTS_CUMULATED,
                           bucket_keys=["host", "metric_name"])
    work = VersionedTable(spark, f"{new_run_dir(spark, 'host-hits')}/daily")
    work.commit(host_daily(event_rows, first_day, last_day), "all", partition_by=["day"])
    daily = work.read("all")
    fps = day_fingerprints(daily, "day", ["host", "hits"], days)
    ready = roll_forward(store, days, lambda d, prev: cumulate_metric_array(prev, daily, d), fingerprints=fps,
                         max_steps=max_steps)
    return store.read_versions(ready)


# Month-by-host reduced table ---------------------------------------------------------------

def _month_end(month_start: Column) -> Column:
    return F.last_day(month_start)


def monthly_reduced_as_of(daily_hv: DataFrame, as_of, dense: bool = False) -> DataFrame:
    """Month-by-host arrays of daily hits and visitors for all days up to ``as_of``.

    By default only days with hits have an element (position is not day of
    month); ``dense`` gives one element per calendar day with zeros.
    """
    a = _lit_date(as_of)
    agg = (daily_hv.filter(F.col("day") <= a)
           .groupBy(F.trunc("day", "month").alias("month_start"), "host")
           .agg(F.sort_array(F.collect_list(F.struct("day", "hits", "unique_visitors"))).alias("_e")))
    last = F.least(a, _month_end(F.col("month_start")))
    if dense:
        hits = dense_by_day(F.col("_e"), F.col("month_start"), last, "hits")
        visitors = dense_by_day(F.col("_e"), F.col("month_start"), last, "unique_visitors")
    else:
        hits = F.transform("_e", lambda x: x["hits"])
        visitors = F.transform("_e", lambda x: x["unique_visitors"])
    return agg.select("month_start", "host", hits.cast("array<bigint>").alias("daily_hits_array"),
                      visitors.cast("array<bigint>").alias("daily_unique_visitors"), last.alias("date"))


def load_monthly_reduced(target: DataFrame | None, daily_hv: DataFrame, day, check_keys: bool = True) -> DataFrame:
    """Upsert day ``day`` into the month-by-host table.

    Only the day's month changes: hosts with hits get the day's counts
    appended, every row of the month advances its ``date``, and a host first
    seen in the month is inserted.  Closed months pass through untouched.
    """
    spark = daily_hv.sparkSession
    if target is None:
        target = spark.createDataFrame([], HOST_ACTIVITY_REDUCED)
    d = _lit_date(day)
    month = F.trunc(d, "month")
    today = daily_hv.filter(F.col("day") == d).select(
        month.alias("month_start"), "host", "hits", "unique_visitors")
    if check_keys:
        assert_valid_keys(today, MONTH_KEYS, f"host updates of {day}")
    current = target.filter(F.col("month_start") == month)
    others = target.filter(F.col("month_start") != month)
    rules = {
        "daily_hits_array": F.when(in_new(), append_arrays(F.col("old.daily_hits_array"), F.array("new.hits")))
        .otherwise(F.col("old.daily_hits_array")),
        "daily_unique_visitors": F.when(
            in_new(), append_arrays(F.col("old.daily_unique_visitors"), F.array("new.unique_visitors")))
        .otherwise(F.col("old.daily_unique_visitors")),
        "date": d,
    }
    merged = merge_snapshot(current, today, MONTH_KEYS, rules)
    return others.unionByName(merged.select(*HOST_ACTIVITY_REDUCED.fieldNames()))


def load_month_of_day(month_rows: DataFrame | None, daily_hv: DataFrame, day,
                      check_keys: bool = True) -> DataFrame:
    """Rows of ``day``'s month after loading ``day``, from the month's rows after the day before.

    ``month_rows`` is None on the first loaded day of a month: a new month
    starts empty.  Only the current month is touched, so closed months are
    never read or rewritten.
    """
    spark = daily_hv.sparkSession
    d = _lit_date(day)
    current = month_rows if month_rows is not None else spark.createDataFrame([], HOST_ACTIVITY_REDUCED)
    return load_monthly_reduced(current.filter(F.col("month_start") == F.trunc(d, "month")), daily_hv, day,
                                check_keys=check_keys)


class MonthlyReducedTable:
    """The month-by-host table kept as one chain of daily versions per month.

    Version ``D`` holds only the rows of D's month after loading D, so a daily
    load writes the current month alone and a closed month is written for the
    last time on its last day.  The table as of ``D`` is, for every month, the
    newest committed version on or before ``D``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.store = VersionedTable(spark, root, HOST_ACTIVITY_REDUCED, bucket_keys=["month_start", "host"])

    def month_rows_after(self, day) -> DataFrame | None:
        """The month's rows after ``day``; None when ``day`` was not loaded."""
        return self.store.read(day) if self.store.is_committed(day) else None

    def commit_month(self, rows: DataFrame, day) -> str:
        return self.store.commit(rows, _day(day))

    def seed(self, table: DataFrame, as_of) -> None:
        """Store a whole table as of ``as_of``: each month under its last loaded day."""
        a = _day(as_of)
        months = sorted({r["month_start"] for r in table.select("month_start").distinct().collect()})
        for m in months:
            last = min(a, (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1))
            self.commit_month(table.filter(F.col("month_start") == _lit_date(m)), last)

    def as_of(self, day) -> DataFrame:
        d = _day(day)
        newest: dict[tuple[int, int], dt.date] = {}
        for version in self.store.committed():
            v = _day(version)
            if v <= d and v > newest.get((v.year, v.month), dt.date.min):
                newest[(v.year, v.month)] = v
        return self.store.read_versions(sorted(newest.values()))


def rollforward_monthly_reduced(spark: SparkSession, event_rows: DataFrame, state_dir: str, last_day=SPAN_END,
                                first_day=SPAN_START, max_steps: int | None = None) -> DataFrame:
    """Upsert each day into the month-by-host table, one committed version per day; resumable.

    Each day writes only its month's rows.  A day whose hits changed since it
    was loaded (late rows) is reloaded with every later day, starting from its
    month's rows of the day before.
    """
    days = days_between(first_day, last_day)
    table = MonthlyReducedTable(spark, f"{state_dir}/host_activity_reduced")
    work = VersionedTable(spark, f"{new_run_dir(spark, 'host-daily')}/daily")
    work.commit(host_daily(event_rows, first_day, last_day, visitors=True), "all", partition_by=["day"])
    daily_hv = work.read("all")
    fps = day_fingerprints(daily_hv, "day", ["host", "hits", "unique_visitors"], days)
    # Every day's updates at once: one check instead of one job per day.
    assert_valid_keys(daily_hv, ["host", "day"], "daily host updates")

    def step(d, prev):
        same_month = prev is not None and d.day > 1
        return load_month_of_day(prev if same_month else None, daily_hv, d, check_keys=False)

    ready = roll_forward(table.store, days, step, fingerprints=fps, max_steps=max_steps)
    return table.as_of(ready[-1])


# Reports ---------------------------------------------------------------------------------

def active_user_counts(event_rows: DataFrame, first_day: str = SPAN_START, last_day: str = SPAN_END) -> DataFrame:
    """Daily, 7-day and 30-day distinct active users for every day of the span.

    A user active on day ``d`` and next on day ``n`` is counted in a trailing
    window ending on day ``D`` for ``D`` in ``[d, min(d + w, n) - 1]``; those
    stretches do not overlap, so +1/-1 marks summed per day and accumulated
    over the (bounded) days of the span give exact distinct counts without
    expanding users by day.
    """
    w = Window.partitionBy("user_id").orderBy("day")
    ud = user_days(event_rows, first_day, last_day).withColumn("_next", F.lead("day").over(w))
    nxt = F.col("_next")

    def marks(width: int, name: str):
        stop = F.least(F.date_add("day", width), F.coalesce(nxt, F.date_add("day", width)))
        return F.array(F.struct(F.col("day").alias("at"), F.lit(name).alias("k"), F.lit(1).alias("d")),
                       F.struct(stop.alias("at"), F.lit(name).alias("k"), F.lit(-1).alias("d")))

    events_ = ud.select(F.inline(F.concat(marks(1, "dau"), marks(7, "wau"), marks(30, "mau"))))
    per_day = events_.groupBy("at").pivot("k", ["dau", "wau", "mau"]).agg(F.sum("d"))
    spine = ud.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).alias("day"))
    # The span is a fixed, short calendar (one row per day), so a single ordered window over it is cheap.
    joined = spine.join(per_day, spine["day"] == per_day["at"], "left")
    run = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select("day", *[F.coalesce(F.sum(F.coalesce(F.col(k), F.lit(0))).over(run), F.lit(0))
                                  .cast("bigint").alias(k) for k in ["dau", "wau", "mau"]])


def user_retention(event_rows: DataFrame, first_day: str = SPAN_START, last_day: str = SPAN_END,
                   max_offset: int = 29) -> DataFrame:
    """Share of each first-activity-day cohort active again ``n`` days later, ``n = 0..max_offset``."""
    ud = user_days(event_rows, first_day, last_day)
    w = Window.partitionBy("user_id")
    tagged = ud.select("user_id", "day", F.min("day").over(w).alias("cohort_date"))
    offs = tagged.select("cohort_date", F.datediff("day", "cohort_date").alias("day_offset"))
    counts = offs.filter(F.col("day_offset") <= max_offset).groupBy("cohort_date", "day_offset").agg(
        F.count(F.lit(1)).alias("active_users"))
    sizes = counts.filter(F.col("day_offset") == 0).select("cohort_date", F.col("active_users").alias("cohort_size"))
    end = F.lit(last_day).cast("date")
    grid = sizes.select("cohort_date", "cohort_size", F.explode(F.sequence(
        F.lit(0), F.least(F.lit(max_offset), F.datediff(end, "cohort_date")))).alias("day_offset"))
    out = grid.join(counts, ["cohort_date", "day_offset"], "left")
    active = F.coalesce(F.col("active_users"), F.lit(0)).cast("bigint")
    return out.select("cohort_date", F.col("day_offset").cast("int"), F.col("cohort_size").cast("bigint"),
                      active.alias("active_users"), (active / F.col("cohort_size")).cast("double").alias("retention"))


def user_growth(event_rows: DataFrame, first_day: str = SPAN_START, last_day: str = SPAN_END) -> DataFrame:
    """Per day of the span, how many of the users seen so far are new, retained, resurrected, churned or stale.

    Each active day of a user says how the user came to it and, if the next
    day is not active, marks that day as churned.  Who is left of all users
    so far is stale, so idle days need no rows of their own.
    """
    w = Window.partitionBy("user_id").orderBy("day")
    before, after = F.lag("day").over(w), F.lead("day").over(w)
    next_day = F.date_add("day", 1)
    came = (F.when(before.isNull(), "new_users").when(F.date_add(before, 1) == F.col("day"), "retained")
            .otherwise("resurrected"))
    leaves = F.when(after.isNull() | (after > next_day), "churned")
    active = user_days(event_rows, first_day, last_day).select("day", came.alias("came"), leaves.alias("leaves"))
    marks = active.select(F.inline(F.array(
        F.struct(F.col("day").alias("day"), F.col("came").alias("kind")),
        F.struct(next_day.alias("day"), F.col("leaves").alias("kind")))))
    kinds = ["new_users", "retained", "resurrected", "churned"]
    counts = marks.groupBy("day").pivot("kind", kinds).agg(F.count(F.lit(1)))
    span = event_rows.sparkSession.range(1).select(F.explode(F.sequence(
        F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).alias("day"))
    per_day = span.join(counts, "day", "left").na.fill(0, kinds)
    # One row per day of the span.
    so_far = F.sum("new_users").over(Window.orderBy("day"))
    return per_day.select("day", *kinds, (so_far - sum(F.col(kind) for kind in kinds)).alias("stale"))


def browser_daily_users(activity: DataFrame) -> DataFrame:
    """Distinct active users per browser and day."""
    return activity.groupBy("browser_type", F.col("date_active").alias("day")).agg(
        F.countDistinct("user_id").cast("bigint").alias("users"))


def user_activity_summary(event_rows: DataFrame, device_rows: DataFrame) -> DataFrame:
    """First and last active day, active days, events and browsers used, per known user."""
    ev = event_rows.filter(F.col("user_id").isNotNull())
    base = ev.groupBy("user_id").agg(
        F.min(F.to_date("event_time")).alias("first_active"), F.max(F.to_date("event_time")).alias("last_active"),
        F.countDistinct(F.to_date("event_time")).cast("int").alias("active_days"),
        F.count(F.lit(1)).cast("bigint").alias("events"))
    used = ev.select("user_id", "device_id").filter(F.col("device_id").isNotNull()).distinct()
    browsers = used.join(device_browsers(device_rows), "device_id").groupBy("user_id").agg(
        F.countDistinct("browser_type").cast("int").alias("browsers"))
    return base.join(browsers, "user_id", "left").select(
        "user_id", "first_active", "last_active", "active_days", "events",
        F.coalesce(F.col("browsers"), F.lit(0)).cast("int").alias("browsers"))


def device_key_violations(device_rows: DataFrame) -> DataFrame:
    """Device ids on two or more rows: copies, distinct browsers, and whether the rows disagree."""
    whole = F.struct(*[F.col(c) for c in DEVICES.fieldNames()])
    return (device_rows.groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("browser_type").alias("browser_types"),
                 F.min(whole).alias("_lo"), F.max(whole).alias("_hi"))
            .filter(F.col("copies") > 1)
            .select("device_id", F.col("copies").cast("bigint"), F.col("browser_types").cast("int"),
                    (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting")))


# HyperLogLog sketches with 2^12 slots: about 1.6% relative error on large
# groups, and small groups are counted from their list of hashes, nearly exactly.
SKETCH_LG_K = 12


def approx_distinct(c: Column, lg_k: int = SKETCH_LG_K) -> Column:
    """Estimated number of distinct non-NULL values; 0 for a group of NULLs only."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))
    return F.coalesce(estimate, F.lit(0)).cast("double")


def monthly_active_users_approx(event_rows: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct users per calendar month."""
    return (event_rows.groupBy(F.trunc(F.to_date("event_time"), "month").alias("month_start"))
            .agg(approx_distinct(F.col("user_id"), lg_k).alias("approx_users")))


def daily_unique_visitors_approx(event_rows: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct visitors per host and day."""
    return (event_rows.filter(F.col("host").isNotNull())
            .groupBy("host", F.to_date("event_time").alias("day"))
            .agg(approx_distinct(F.col("user_id"), lg_k).alias("approx_visitors")))


def top_hosts_monthly(event_rows: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most-hit hosts of each month; ties go to the smaller host string."""
    monthly = (event_rows.filter(F.col("host").isNotNull())
               .groupBy(F.trunc(F.to_date("event_time"), "month").alias("month_start"), "host")
               .agg(F.count(F.lit(1)).alias("hits")))
    w = Window.partitionBy("month_start").orderBy(F.col("hits").desc(), F.col("host").asc())
    return (monthly.withColumn("host_rank", F.row_number().over(w)).filter(F.col("host_rank") <= n)
            .select("month_start", F.col("host_rank").cast("int"), "host", F.col("hits").cast("bigint")))


def host_activity_summary(event_rows: DataFrame) -> DataFrame:
    """Per host: first and last day with hits, active days, hits and distinct visitors."""
    ev = event_rows.filter(F.col("host").isNotNull()).select("host", "user_id", F.to_date("event_time").alias("day"))
    return ev.groupBy("host").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.countDistinct("day").cast("int").alias("active_days"), F.count(F.lit(1)).cast("bigint").alias("hits"),
        F.countDistinct("user_id").cast("bigint").alias("visitors"))


def host_monthly_totals(event_rows: DataFrame) -> DataFrame:
    """Per month and host: hits, active days, the busiest day's hits and distinct monthly visitors."""
    ev = event_rows.filter(F.col("host").isNotNull())
    daily = host_daily(ev)
    days = daily.groupBy(F.trunc("day", "month").alias("month_start"), "host").agg(
        F.sum("hits").cast("bigint").alias("hits"), F.count(F.lit(1)).cast("int").alias("active_days"),
        F.max("hits").cast("bigint").alias("peak_day_hits"))
    visitors = ev.groupBy(F.trunc(F.to_date("event_time"), "month").alias("month_start"), "host").agg(
        F.countDistinct("user_id").cast("bigint").alias("visitors"))
    return days.join(visitors, MONTH_KEYS, "inner").select(
        "month_start", "host", "hits", "active_days", "peak_day_hits", "visitors")


def event_digest() -> Column:
    """A 32-byte digest of a whole web event, the same only for rows equal in every column, NULLs included."""
    # JSON leaves NULL fields out, which tells them from empty text; as text a time keeps its microseconds.
    fields = [F.col(c).cast("string").alias(c) for c in WEB_EVENTS.fieldNames()]
    return F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))


def web_events_daily_quality(spark: SparkSession, raw_events: DataFrame, device_rows: DataFrame,
                             out_dir: str) -> DataFrame:
    """Land events under the declared schema by event day and write per-day quality counts.

    Repeats are found by a digest of the row, so no URL is shuffled.  Devices
    are looked up once per day and device, where all events without one are a single row a day.
    """
    landed = conform(raw_events, WEB_EVENTS).withColumn("day", F.to_date("event_time"))
    store = VersionedTable(spark, f"{out_dir}/web_events")
    store.commit(landed, "landed", partition_by=["day"])
    nothing = F.lit(0).cast("bigint")
    counts = landed.withColumn("digest", event_digest()).groupBy("day").agg(
        F.count(F.lit(1)).alias("events"), (F.count(F.lit(1)) - F.countDistinct("digest")).alias("repeated_rows"),
        F.count_if(F.col("user_id").isNull()).alias("anonymous"), F.count_if(F.col("host").isNull()).alias("no_host"),
        nothing.alias("unknown_device"))
    known = device_rows.select("device_id").filter(F.col("device_id").isNotNull()).distinct()
    unknown = landed.groupBy("day", "device_id").agg(F.count(F.lit(1)).alias("unknown_device")).join(
        known, "device_id", "left_anti")
    names = ["events", "repeated_rows", "anonymous", "no_host", "unknown_device"]
    unknown = unknown.select("day", *[nothing.alias(c) for c in names[:-1]], "unknown_device")
    quality = counts.unionByName(unknown).groupBy("day").agg(*[F.sum(c).alias(c) for c in names])
    qstore = VersionedTable(spark, f"{out_dir}/web_events_quality")
    qstore.commit(quality, "all")
    return qstore.read("all")


# Entry points over a folder of input tables ----------------------------------------------------

def run_daily_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct user, browser and day triples with activity: the input of the date-list load."""
    return daily_activity(events(spark, data_dir), devices(spark, data_dir))


def run_user_devices_daily_load(spark: SparkSession, data_dir: str, day: str = "2023-01-31") -> DataFrame:
    """State of ``day`` by one real daily load on top of the stored state of the day before."""
    run = new_run_dir(spark, "user_devices_daily_load")
    activity = daily_activity(events(spark, data_dir), devices(spark, data_dir), SPAN_START, day)
    store = VersionedTable(spark, f"{run}/user_devices", USER_DEVICES, bucket_keys=USER_KEYS)
    d = _day(day)
    if d > _day(SPAN_START):
        store.commit(datelist_as_of(activity, d - dt.timedelta(days=1)), d - dt.timedelta(days=1))
    return load_user_devices_day(store, activity, d).select(*USER_DEVICES.fieldNames())


def run_user_devices_backfill(spark: SparkSession, data_dir: str, last_day: str = SPAN_END) -> DataFrame:
    """Every daily date-list state to ``last_day`` in one job, one partition per day."""
    run = new_run_dir(spark, "user_devices_backfill")
    store = VersionedTable(spark, f"{run}/user_devices", USER_DEVICES)
    event_rows = events(spark, data_dir)
    tasks = max(spark.sparkContext.defaultParallelism, -(-event_rows.count() // EVENTS_PER_TASK))
    activity = daily_activity(event_rows, devices(spark, data_dir))
    store.commit(datelist_backfill(activity, last_day, tasks).select(*USER_DEVICES.fieldNames()), "all",
                 partition_by=["date"])
    return store.read("all").select(*USER_DEVICES.fieldNames())


def run_user_devices_rollforward(spark: SparkSession, data_dir: str, last_day: str = SPAN_END) -> DataFrame:
    """Every daily date-list state to ``last_day``, each committed by its own daily load; resumable."""
    return rollforward_user_devices(spark, events(spark, data_dir), devices(spark, data_dir),
                                    new_run_dir(spark, "user_devices_rollforward"), last_day).select(
        *USER_DEVICES.fieldNames())


def _state_as_of(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    activity = daily_activity(events(spark, data_dir), devices(spark, data_dir), SPAN_START, as_of)
    return datelist_as_of(activity, as_of)


def run_user_activity_mask(spark: SparkSession, data_dir: str, as_of: str = "2023-01-31") -> DataFrame:
    """Per user, the 32-bit mask of active days in the 30 days ending on ``as_of``."""
    return activity_mask(_state_as_of(spark, data_dir, as_of), as_of, 30)


def run_user_weekly_activity_mask(spark: SparkSession, data_dir: str, as_of: str = "2023-01-31") -> DataFrame:
    """Per user, the activity mask over the 7 days ending on ``as_of``."""
    return activity_mask(_state_as_of(spark, data_dir, as_of), as_of, 7)


def run_user_activity_mask_as_written(spark: SparkSession, data_dir: str, as_of: str = "2023-01-31") -> DataFrame:
    """Per user, the literal power-of-two sum mask for the 30 days ending on ``as_of``."""
    return activity_mask_as_written(_state_as_of(spark, data_dir, as_of), as_of, 30)


def run_activity_calendar(spark: SparkSession, data_dir: str, as_of: str = "2023-01-31") -> DataFrame:
    """One row per user and day of the 30-day window, flagging activity."""
    return activity_calendar(_state_as_of(spark, data_dir, as_of), as_of, 30)


def run_host_metric_daily_load(spark: SparkSession, data_dir: str, day: str = "2023-01-03") -> DataFrame:
    """Host metric arrays of ``day`` by one real daily load on the stored state of the day before."""
    run = new_run_dir(spark, "host_metric_daily_load")
    daily = host_daily(events(spark, data_dir), SPAN_START, day)
    store = VersionedTable(spark, f"{run}/hosts_cumulated", HOSTS_CUMULATED, bucket_keys=["host", "metric_name"])
    d = _day(day)
    if d > _day(SPAN_START):
        store.commit(host_metric_as_of(daily, d - dt.timedelta(days=1)), d - dt.timedelta(days=1))
    return load_host_metric_day(store, daily, d).select(*HOSTS_CUMULATED.fieldNames())


def run_host_metric_backfill(spark: SparkSession, data_dir: str, last_day: str = SPAN_END) -> DataFrame:
    """Every daily host metric-array state to ``last_day`` in one job, one partition per day."""
    run = new_run_dir(spark, "host_metric_backfill")
    store = VersionedTable(spark, f"{run}/hosts_cumulated", HOSTS_CUMULATED)
    daily = host_daily(events(spark, data_dir), SPAN_START, last_day)
    store.commit(metric_array_backfill(daily, last_day).select(*HOSTS_CUMULATED.fieldNames()), "all",
                 partition_by=["date"])
    return store.read("all").select(*HOSTS_CUMULATED.fieldNames())


def run_host_metric_rollforward(spark: SparkSession, data_dir: str, last_day: str = SPAN_END) -> DataFrame:
    """Every daily host metric-array state to ``last_day``, each committed by its own load; resumable."""
    return rollforward_host_metrics(spark, events(spark, data_dir), new_run_dir(spark, "host_metric_rollforward"),
                                    last_day).select(*HOSTS_CUMULATED.fieldNames())


def run_host_metric_aligned(spark: SparkSession, data_dir: str, origin: str = SPAN_START,
                            as_of: str = SPAN_END) -> DataFrame:
    """Host daily hit arrays all anchored at ``origin``, padded with leading zeros."""
    return host_metric_as_of(host_daily(events(spark, data_dir), origin, as_of), as_of, origin=origin)


def run_host_metric_unpack(spark: SparkSession, data_dir: str, as_of: str = SPAN_END) -> DataFrame:
    """The host arrays as of ``as_of`` turned back into one row per host and day."""
    return unpack_metric_array(host_metric_as_of(host_daily(events(spark, data_dir), SPAN_START, as_of), as_of))


def run_host_monthly_reduced_load(spark: SparkSession, data_dir: str, day: str = "2023-01-03") -> DataFrame:
    """The month-by-host table after loading ``day`` into the stored table of the days before."""
    run = new_run_dir(spark, "host_monthly_reduced_load")
    d = _day(day)
    daily_hv = host_daily(events(spark, data_dir), SPAN_START, d, visitors=True)
    table = MonthlyReducedTable(spark, f"{run}/host_activity_reduced")
    before = d - dt.timedelta(days=1)
    if d > _day(SPAN_START):
        table.seed(monthly_reduced_as_of(daily_hv, before), before)
    prev = table.month_rows_after(before) if d.day > 1 else None
    table.commit_month(load_month_of_day(prev, daily_hv, d), d)
    return table.as_of(d)


def run_host_monthly_reduced_backfill(spark: SparkSession, data_dir: str, as_of: str = SPAN_END) -> DataFrame:
    """The month-by-host table of daily hit and visitor arrays after every day to ``as_of``."""
    return monthly_reduced_as_of(host_daily(events(spark, data_dir), SPAN_START, as_of, visitors=True), as_of)


def run_host_monthly_reduced_dense(spark: SparkSession, data_dir: str, as_of: str = SPAN_END) -> DataFrame:
    """The month-by-host table with one array element per calendar day, zeros on silent days."""
    return monthly_reduced_as_of(host_daily(events(spark, data_dir), SPAN_START, as_of, visitors=True), as_of,
                                 dense=True)


def run_host_monthly_rollforward(spark: SparkSession, data_dir: str, last_day: str = SPAN_END) -> DataFrame:
    """The month-by-host table after loading every day to ``last_day`` one by one; resumable."""
    return rollforward_monthly_reduced(spark, events(spark, data_dir), new_run_dir(spark, "host_monthly_rollforward"),
                                       last_day)


def run_daily_host_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and distinct visitors per host and day."""
    return host_daily(events(spark, data_dir), visitors=True).select(
        "host", "day", F.col("hits").cast("bigint"), F.col("unique_visitors").cast("bigint"))


def run_active_user_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, 7-day and 30-day distinct active users for every day of the span."""
    return active_user_counts(events(spark, data_dir))


def run_user_retention_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first-day cohort active again 0 to 29 days later."""
    return user_retention(events(spark, data_dir))


def run_browser_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users per browser and day."""
    return browser_daily_users(daily_activity(events(spark, data_dir), devices(spark, data_dir)))


def run_user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known user: first and last active day, active days, events and browsers."""
    return user_activity_summary(events(spark, data_dir), devices(spark, data_dir))


def run_device_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation: device ids on more than one row, and whether those rows disagree."""
    return device_key_violations(devices(spark, data_dir))


def run_monthly_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per month, for dashboards."""
    return monthly_active_users_approx(events(spark, data_dir))


def run_daily_unique_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visitors per host and day."""
    return daily_unique_visitors_approx(events(spark, data_dir))


def run_top_hosts_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-hit hosts of each month."""
    return top_hosts_monthly(events(spark, data_dir))


def run_host_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host over the whole span: first and last day, active days, hits and visitors."""
    return host_activity_summary(events(spark, data_dir))


def run_host_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and host: hits, active days, busiest day's hits and distinct visitors."""
    return host_monthly_totals(events(spark, data_dir))


def run_web_events_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events landed by day under the declared schema, with per-day quality counts."""
    raw = read_table(spark, data_dir, "web_events", strict=False)
    return web_events_daily_quality(spark, raw, devices(spark, data_dir), new_run_dir(spark, "web_events_daily_quality"))


def run_user_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily growth accounting of users over the span."""
    return user_growth(read_table(spark, data_dir, "web_events"))
