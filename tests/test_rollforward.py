"""Resumable period-by-period runs: late facts, interrupted writes, repeated runs. Rows are made up."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cumulo.operators.rollforward import first_period_to_run
from cumulo.plans import actors as A
from cumulo.plans import traffic as T
from cumulo.sources.schemas import ACTOR_FILMS, ACTORS_HISTORY, DEVICES, WEB_EVENTS
from cumulo.sources.store import VersionedTable
from tests.oracle import spark_rows


def _events(spark, with_late_row):
    ts = dt.datetime.fromisoformat
    rows = [(10, 1, None, "a", "/", ts("2023-01-01 08:00:00")), (20, 1, None, "b", "/", ts("2023-01-02 00:00:00")),
            (10, 1, None, "a", "/", ts("2023-01-03 23:59:59.999999")), (None, 1, None, "a", "/", ts("2023-01-03 10:00:00"))]
    if with_late_row:
        rows.append((10, 2, None, "a", "/", ts("2023-01-02 12:00:00")))
    return spark.createDataFrame(rows, WEB_EVENTS)


def test_late_rows_rebuild_from_the_day_they_touch(spark, tmp_state):
    devices = spark.createDataFrame([(1, "Chrome", "os", "Other"), (2, "Firefox", "os", "Other")], DEVICES)
    early = _events(spark, with_late_row=False)
    T.rollforward_user_devices(spark, early, devices, tmp_state, "2023-01-04")
    store = VersionedTable(spark, f"{tmp_state}/user_devices", T.USER_DEVICES, bucket_keys=T.USER_KEYS)
    first = store.committed()
    full = _events(spark, with_late_row=True)
    act = T.daily_activity(full, devices)
    days = T.days_between("2023-01-01", "2023-01-04")
    fps = T.day_fingerprints(act, "date_active", T.USER_KEYS, days)
    assert first_period_to_run(store, days, fps) == 1
    out = T.rollforward_user_devices(spark, full, devices, tmp_state, "2023-01-04")
    assert spark_rows(out) == spark_rows(T.datelist_backfill(act, "2023-01-04"))
    after = store.committed()
    assert after["2023-01-01"] == first["2023-01-01"] and after["2023-01-02"] != first["2023-01-02"]
    again = T.rollforward_user_devices(spark, full, devices, tmp_state, "2023-01-04")
    assert store.committed() == after and spark_rows(again) == spark_rows(out)


def test_stopped_repair_goes_on(spark, tmp_state):
    """A late row, a stop after one repaired day, and a resumed run give what the one-job build gives."""
    devices = spark.createDataFrame([(1, "Chrome", "os", "Other"), (2, "Firefox", "os", "Other")], DEVICES)
    early, full = _events(spark, with_late_row=False), _events(spark, with_late_row=True)
    run = lambda events, **more: T.rollforward_user_devices(spark, events, devices, tmp_state, "2023-01-04", **more)
    run(early)
    assert run(full, max_steps=1).agg(F.max("date")).first()[0] == dt.date(2023, 1, 2)
    assert spark_rows(run(full)) == spark_rows(T.datelist_backfill(T.daily_activity(full, devices), "2023-01-04"))


def test_earlier_year_is_returned_as_it_was(spark, sf_dir, tmp_state):
    from cumulo.plans import actors as A

    credits = A.credits(spark, sf_dir).filter(F.col("year") <= 1972)
    for roll in (A.rollforward_history, A.upsert_current_actors):
        first = spark_rows(roll(spark, credits, tmp_state, 1971))
        roll(spark, credits, tmp_state, 1972)
        assert spark_rows(roll(spark, credits, tmp_state, 1971)) == first


def test_interrupted_write_is_never_read(spark, tmp_state):
    store = VersionedTable(spark, f"{tmp_state}/t")
    store.commit(spark.createDataFrame([(1,)], "x int"), 1)
    stray = f"{tmp_state}/t/v=1/attempt=99999999999999999999-deadbeef"
    spark.createDataFrame([(2,)], "x int").write.parquet(stray)
    spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{stray}/_SUCCESS").getFileSystem(
        spark.sparkContext._jsc.hadoopConfiguration()).delete(
        spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{stray}/_SUCCESS"), False)
    assert [r["x"] for r in store.read(1).collect()] == [1]
    assert not store.is_committed(2)


def test_monthly_table_resumes_to_the_same_result(spark, tmp_state):
    events = _events(spark, with_late_row=True)
    partial = T.rollforward_monthly_reduced(spark, events, tmp_state, "2023-01-04", max_steps=2)
    assert {str(r["date"]) for r in partial.collect()} == {"2023-01-02"}
    out = T.rollforward_monthly_reduced(spark, events, tmp_state, "2023-01-04")
    want = T.monthly_reduced_as_of(T.host_daily(events, visitors=True), "2023-01-04")
    assert spark_rows(out) == spark_rows(want)
    assert spark_rows(out.filter(F.col("host") == "a").select("daily_hits_array")) == [((1, 1, 2),)]


def test_host_metric_days_resume_to_the_backfill(spark, tmp_state):
    events = _events(spark, with_late_row=True)
    T.rollforward_host_metrics(spark, events, tmp_state, "2023-01-04", "2023-01-01", max_steps=2)
    out = T.rollforward_host_metrics(spark, events, tmp_state, "2023-01-04", "2023-01-01")
    want = T.metric_array_backfill(T.host_daily(events), "2023-01-04")
    assert spark_rows(out) == spark_rows(want.select(*out.columns))


def test_bucketed_state_chain_gives_the_same_snapshots(spark, sf_dir, tmp_state):
    from cumulo.operators.rollforward import roll_forward
    from cumulo.plans import actors as A
    from cumulo.sources.schemas import ACTORS

    credits = A.credits(spark, sf_dir).filter(F.col("year") <= 1980)
    rollup = A.yearly_rollup(credits)
    years = list(range(1970, 1981))
    store = VersionedTable(spark, f"{tmp_state}/actors", ACTORS, bucket_keys=A.KEYS)
    roll_forward(store, years, lambda y, prev: A.cumulate_actors(prev, rollup, y))
    attempts = store.committed()
    assert all(attempts[str(y)].endswith("-buckets8") for y in years)
    step = A.cumulate_actors(store.read(1979), rollup, 1980)
    plan = spark._jvm.PythonSQLUtils.explainString(step._jdf.queryExecution(), "simple")
    state_scan = [ln for ln in plan.splitlines() if "Bucketed: true" in ln]
    assert len(state_scan) == 1 and "Exchange" not in plan.split(state_scan[0])[0].splitlines()[-1]
    assert spark_rows(store.read_versions(years)) == spark_rows(A.actor_snapshots(rollup, 1980))
    assert spark.catalog.listTables() == []


def test_a_chain_has_buckets_for_its_facts(spark, tmp_state):
    rows = [("a", "1", "f", 1970, 10, Decimal("7.5"), "x1"), ("b", "2", "g", 1971, 10, Decimal("8.5"), "x2")]
    history = A.rollforward_history(spark, spark.createDataFrame(rows, ACTOR_FILMS), tmp_state, 1972)
    store = VersionedTable(spark, f"{tmp_state}/actors_history", ACTORS_HISTORY, bucket_keys=A.KEYS)
    assert len(store.committed()) == 3 and all(attempt.endswith("-buckets1") for attempt in store.committed().values())
    # Once its facts have outgrown them, the chain gets more.
    store.size_buckets(10_000_000)
    grown = store.commit(history, 1973, previous_attempt=store.attempt_of(1972))
    assert grown.endswith("-buckets8") and spark_rows(store.read_attempt(grown)) == spark_rows(history)


def test_backfill_deals_its_states_to_the_tasks_asked_for(spark):
    devices = spark.createDataFrame([(1, "Chrome", "os", "Other"), (2, "Firefox", "os", "Other")], DEVICES)
    activity = T.daily_activity(_events(spark, with_late_row=True), devices)
    states = T.datelist_backfill(activity, "2023-01-04", tasks=13)
    assert states.rdd.getNumPartitions() == 13
    assert spark_rows(states) == spark_rows(T.datelist_backfill(activity, "2023-01-04"))
