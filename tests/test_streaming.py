"""Streaming jobs: final state equals the batch computation, and a restart loses or repeats nothing."""

import pytest
from pyspark.sql import functions as F

from cumulo.plans.traffic import daily_activity, datelist_as_of, host_daily
from cumulo.sources.schemas import WEB_EVENTS
from cumulo.sources.tables import read_table
from cumulo.streaming import traffic as S
from cumulo.streaming import traffic_sql as Q
from cumulo.streaming.sessions import VisitSink, run_web_sessions_stream
from cumulo.streaming.sinks import DistinctEventSink, KeyedUpsertSink
from tests.oracle import assert_same, spark_rows

CASES = [
    (S.run_user_devices_stream, Q.USER_DEVICES_STREAM_SQL),
    (S.run_host_hits_stream, Q.HOST_HITS_STREAM_SQL),
    (S.run_web_events_dedup_stream, Q.WEB_EVENTS_DEDUP_STREAM_SQL),
    (run_web_sessions_stream, Q.WEB_SESSIONS_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_restart_after_stop_neither_loses_nor_repeats(spark, odd_dir, tmp_path):
    events = read_table(spark, odd_dir, "web_events")
    devices = read_table(spark, odd_dir, "devices")
    first = events.filter(F.col("event_time") < F.lit("2023-02-10").cast("timestamp_ntz"))
    second = events.filter(F.col("event_time") >= F.lit("2023-02-10").cast("timestamp_ntz"))
    inbox = str(tmp_path / "inbox")
    first.coalesce(1).write.parquet(f"{inbox}/part=1")
    checkpoint, table = str(tmp_path / "ckpt"), str(tmp_path / "table")

    def run():
        stream = spark.readStream.schema(WEB_EVENTS).option("recursiveFileLookup", "true").parquet(inbox)
        sink = KeyedUpsertSink(spark, table, ["host", "day"])
        S.start_keyed(S.host_day_hits(stream), sink, checkpoint).awaitTermination()
        return sink

    run()
    second.coalesce(1).write.parquet(f"{inbox}/part=2")
    sink = run()
    want = host_daily(events).select("host", "day", F.col("hits"))
    assert spark_rows(sink.current()) == spark_rows(want)

    dl_ckpt, dl_table = str(tmp_path / "ckpt2"), str(tmp_path / "table2")
    stream = spark.readStream.schema(WEB_EVENTS).option("recursiveFileLookup", "true").parquet(inbox)
    sink2 = KeyedUpsertSink(spark, dl_table, ["user_id", "browser_type"])
    S.start_keyed(S.user_devices_datelists(stream, devices), sink2, dl_ckpt).awaitTermination()
    want2 = datelist_as_of(daily_activity(events, devices), "2023-03-31").drop("date")
    assert spark_rows(sink2.current()) == spark_rows(want2)


def test_replayed_batch_is_applied_once(spark, tmp_path):
    sink = KeyedUpsertSink(spark, str(tmp_path / "t"), ["k"])
    df = spark.createDataFrame([(1, 10), (2, 20)], "k int, v bigint")
    sink.write_batch(df, 0)
    sink.write_batch(df.withColumn("v", F.col("v") + 1), 0)
    sink.write_batch(spark.createDataFrame([(2, 25)], "k int, v bigint"), 1)
    assert sorted(tuple(r) for r in sink.current().collect()) == [(1, 11), (2, 25)]


def test_sink_without_batches_is_empty(spark, tmp_path):
    sink = KeyedUpsertSink(spark, str(tmp_path / "t"), ["k"], spark.createDataFrame([], "k int, v bigint").schema)
    assert sink.current().collect() == [] and sink.current().columns == ["k", "v"]


def test_dedup_stream_drops_only_exact_repeats(spark, tmp_path):
    import datetime as dt

    ts = dt.datetime(2023, 1, 1, 12)
    # Made-up events: one logged twice, one differing only in its URL.
    rows = [(1, 1, None, "a", "/x", ts), (1, 1, None, "a", "/x", ts), (1, 1, None, "a", "/y", ts),
            (None, None, None, None, "/z", ts)]
    inbox = str(tmp_path / "in")
    spark.createDataFrame(rows, WEB_EVENTS).coalesce(1).write.parquet(inbox)
    for watermark in (None, "1 hour"):
        out, ckpt = str(tmp_path / f"out{watermark}"), str(tmp_path / f"ck{watermark}")
        S.start_dedup(S.event_stream(spark, inbox), out, ckpt, watermark=watermark).awaitTermination()
        kept = spark.read.schema(WEB_EVENTS).parquet(out) if watermark else DistinctEventSink(spark, out).current()
        got = sorted((r["url"], r["user_id"]) for r in kept.collect())
        assert got == [("/x", 1), ("/y", 1), ("/z", None)]


def test_repeats_in_later_batches_are_dropped_and_late_events_kept(spark, tmp_path):
    import datetime as dt

    def event(url, day):  # made-up events
        return 1, None, None, "a", url, None if day is None else dt.datetime(2023, 1, day, 12, 0, 0, 5)

    sink = DistinctEventSink(spark, str(tmp_path / "events"))
    batches = [[event("/x", 9), event("/n", None)], [event("/x", 9), event("/x", 2), event("/n", None), event(None, 9)],
               [event("", 9), event("/x", 2)]]
    for number, rows in enumerate(batches):
        for _ in range(2):  # every batch is replayed once
            sink.write_batch(spark.createDataFrame(rows, WEB_EVENTS), number)
    got = sorted((str(r.url), str(r.event_time)[:10]) for r in sink.current().collect())
    assert got == [("", "2023-01-09"), ("/n", "None"), ("/x", "2023-01-02"), ("/x", "2023-01-09"), ("None", "2023-01-09")]


def _stored_runs(root):
    return {str(path.parent) for path in root.glob("runs/**/*.parquet")}


@pytest.mark.parametrize("events", [False, True])
def test_stored_runs_stay_few_however_many_batches_arrive(spark, tmp_path, events):
    import datetime as dt

    sink = DistinctEventSink(spark, str(tmp_path)) if events else KeyedUpsertSink(spark, str(tmp_path), ["k"])
    most = 0
    for number in range(40):
        # Made-up events of two days, or values of a few keys.
        rows = [(number, None, None, "a", "/", dt.datetime(2023, 1, 1 + number % 2))] if events else [(number % 7, number)]
        sink.write_batch(spark.createDataFrame(rows, WEB_EVENTS if events else "k int, v bigint").coalesce(1), number)
        most = max(most, len(_stored_runs(tmp_path)))
    assert most <= (34 if events else 24) and len(sink.table.latest()["parts"]) == (2 if events else 1)
    assert sum(map(len, sink.table.latest()["parts"].values())) <= 16
    assert sink.current().count() == (40 if events else 7)
    if not events:
        assert {r.k: r.v for r in sink.current().collect()} == {n % 7: n for n in range(33, 40)}


def test_restart_without_the_last_commit(spark, odd_dir, tmp_path):
    """A query that stopped after its sink had written, before its checkpoint said so, runs that batch again."""
    events = read_table(spark, odd_dir, "web_events")
    inbox, checkpoint = str(tmp_path / "inbox"), tmp_path / "ckpt"
    events.repartition(4).write.parquet(inbox)
    for sink, start in ((KeyedUpsertSink(spark, str(tmp_path / "hits"), ["host", "day"]), "keyed"),
                        (DistinctEventSink(spark, str(tmp_path / "events")), "distinct")):
        for _ in range(2):
            stream = S.event_stream(spark, inbox, max_files_per_trigger=1)
            place = str(checkpoint / start)
            if start == "keyed":
                S.start_keyed(S.host_day_hits(stream), sink, place).awaitTermination()
            else:
                S.start_dedup(stream, str(tmp_path / "events"), place).awaitTermination()
            commits = sorted((checkpoint / start / "commits").glob("[0-9]*"), key=lambda path: int(path.name))
            for lost in (commits[-1], commits[-1].with_name(f".{commits[-1].name}.crc")):
                lost.unlink(missing_ok=True)
        want = host_daily(events).select("host", "day", "hits") if start == "keyed" else events.distinct()
        assert spark_rows(sink.current()) == spark_rows(want)


def test_late_hits_extend_and_join_visits(spark, tmp_path):
    import datetime as dt
    import random

    draw = random.Random(8)
    midnight = dt.datetime(2023, 1, 2)
    # Made-up hits around midnight, in steps of 10 minutes and a microsecond more or less, in random order.
    hits = [(draw.choice([None, 1, 2, 3]), None, None, None, draw.choice(["/a", "/b", "/B", ""]),
             midnight + dt.timedelta(minutes=10 * draw.randrange(-60, 60), microseconds=draw.choice([-1, 0, 1]))) for _ in range(150)]
    expected = {}
    for user, _, _, _, url, at in sorted((h for h in hits if h[0]), key=lambda h: (h[0], h[5], h[4])):
        visits = expected.setdefault(user, [])
        if visits and at - visits[-1][1] <= dt.timedelta(minutes=30):
            visits[-1][1:3] = [at, visits[-1][2] + 1]
        else:
            visits.append([at, at, 1, url])
    sink = VisitSink(spark, str(tmp_path))
    for number in range(12):
        for _ in range(2):  # every batch is replayed once
            sink.write_batch(spark.createDataFrame(hits[number::12], WEB_EVENTS).coalesce(1), number)
    assert spark_rows(sink.current()) == sorted(((user, *visit) for user, visits in expected.items() for visit in visits), key=repr)
