"""Visits: late hits restate only their own days, and ranges count every visitor once."""

import datetime as dt

import pytest

from cumulo.plans.traffic import host_daily
from cumulo.plans.visits import HostTraffic, run_host_rolling_visitors
from cumulo.plans.visits_sql import HOST_ROLLING_VISITORS_SQL
from cumulo.sources.schemas import WEB_EVENTS
from tests.oracle import assert_same, spark_rows


def _hit(user, host, day):  # made-up events
    return user, None, None, host, "/", None if day is None else dt.datetime(2023, 1, day, 23, 59, 59, 999999)


LOADS = {
    "2023-01-01": [_hit(1, "a", 1), _hit(1, "a", 1), _hit(None, "a", 1), _hit(2, "b", 1), _hit(3, None, 1), _hit(3, "a", None)],
    "2023-01-02": [_hit(1, "a", 2), _hit(2, "a", 1)],
    "2023-01-03": [],
    "2023-01-04": [_hit(1, "a", 1), _hit(None, "b", 4)],
}
STATED = [  # load day, host, day, new hits, hits, visitors
    (1, "a", 1, 3, 3, 1), (1, "b", 1, 1, 1, 1), (2, "a", 1, 1, 4, 2), (2, "a", 2, 1, 1, 1), (4, "a", 1, 1, 5, 2), (4, "b", 4, 1, 1, 0)]


def _stated(traffic):
    return sorted((r.load_day.day, r.host, r.day.day, r.new_hits, r.hits, r.unique_visitors) for r in traffic.restatements().collect())


@pytest.mark.parametrize("stopped", [False, True])
def test_late_hits_restate_their_days(spark, tmp_path, stopped, monkeypatch):
    traffic = HostTraffic(spark, str(tmp_path))
    for load, rows in LOADS.items():
        arrived = spark.createDataFrame(rows, WEB_EVENTS)
        if stopped:  # after the visits are stored and before the counts are
            with monkeypatch.context() as patch:
                patch.setattr(traffic.restated, "add", lambda *a, **b: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    traffic.load(arrived, load)
            traffic = HostTraffic(spark, str(tmp_path))
        assert traffic.load(arrived, load)
        assert not traffic.load(arrived, load)  # done already
    assert _stated(traffic) == STATED


def test_a_load_opens_only_the_days_it_touches(spark, tmp_path):
    traffic = HostTraffic(spark, str(tmp_path))
    for day in (1, 2, 3):
        traffic.load(spark.createDataFrame([_hit(day, "a", day)], WEB_EVENTS), f"2023-01-0{day}")
    before = traffic.visits.latest()["parts"]
    traffic.load(spark.createDataFrame([_hit(9, "a", 2)], WEB_EVENTS), "2023-01-04")
    after = traffic.visits.latest()["parts"]
    assert {day for day in after if after[day] != before.get(day)} == {"day=2023-01-02"}
    files = traffic.visits.read(["2023-01-02"]).inputFiles()
    assert len(files) == 2 and all("day=2023-01-02" in name for name in files)


def test_last_statements_are_the_daily_traffic(spark, odd_dir, tmp_path):
    events = spark.read.schema(WEB_EVENTS).parquet(f"{odd_dir}/web_events.parquet").filter("event_time < '2023-01-08'")
    traffic = HostTraffic(spark, str(tmp_path))
    traffic.load(events.filter("user_id % 2 = 0"), "2023-01-08")
    traffic.load(events.filter("user_id is null or user_id % 2 = 1"), "2023-01-09")
    last = {(r.host, r.day): (r.hits, r.unique_visitors) for r in sorted(traffic.restatements().collect(), key=lambda r: r.load_day)}
    assert last == {(r.host, r.day): (r.hits, r.unique_visitors) for r in host_daily(events, visitors=True).collect()}


def test_rolling_visitors_match_sql(spark, sf_dir, odd_dir):
    for folder in (odd_dir, sf_dir):
        assert_same(run_host_rolling_visitors(spark, folder), folder, HOST_ROLLING_VISITORS_SQL)


def test_visits_out_of_span_are_left_out(spark, odd_dir):
    rows = spark_rows(run_host_rolling_visitors(spark, odd_dir, "2023-02-01", "2023-02-03"))
    assert rows and {row[1] for row in rows} <= {dt.date(2023, 2, d) for d in (1, 2, 3)}
