"""Repaired snapshots and histories equal a backfill over the credits in force after every delivery."""

from collections import Counter
from decimal import Decimal

import pytest

from cumulo.plans.actors import ACTOR_COLUMNS, actor_snapshots, actors_history, yearly_rollup
from cumulo.plans.repairs import HISTORY_ROW, CorrectedHistory, RepairedSnapshots, run_actors_history_corrections
from cumulo.sources.schemas import ACTOR_FILMS
from tests.oracle import spark_rows


def _credit(actor, year, rating, film="f"):  # made-up credits
    return actor, f"nm{actor}", film, year, 10, None if rating is None else Decimal(rating), f"tt{film}{year}"


FIRST = [_credit("a", 2000, "8.5"), _credit("a", 2000, "8.5"), _credit("a", 2002, None), _credit("b", 2001, "6.5"), _credit("b", 2003, "9.0")]
DELIVERIES = {
    "2022-01-01": [_credit("b", 2001, "6.5"), _credit("a", 1990, "1.0")],  # as known; and a year out of range
    "2022-02-01": [_credit("a", 2002, "7.5"), _credit("c", 2002, "8.1"), _credit("b", 2003, "9.0")],
    "2022-03-01": [_credit("a", 2000, "8.5")],  # one repeat fewer
}
REBUILT = {"2022-02-01": {2002: True, 2003: False}, "2022-03-01": {2000: True, 2001: False, 2002: False, 2003: False}}


def _after(delivery):
    """The credits in force."""
    rows = FIRST
    for day, new in DELIVERIES.items():
        if day <= delivery:
            rows = [r for r in rows if r[3] not in {n[3] for n in new}] + [n for n in new if n[3] >= 2000]
    return rows


@pytest.mark.parametrize("stop_at", [None, "snapshots", "report"])
def test_every_delivery_leaves_the_snapshots_of_a_backfill(spark, tmp_path, monkeypatch, stop_at):
    def opened():
        return RepairedSnapshots(spark, str(tmp_path), 2000, 2003)

    repaired, expected = opened(), []
    repaired.deliver(spark.createDataFrame(FIRST, ACTOR_FILMS))
    for day, rows in DELIVERIES.items():
        untouched = repaired.snapshots.latest()["parts"]
        delivered = spark.createDataFrame(rows, ACTOR_FILMS)
        if stop_at and day in REBUILT:
            with monkeypatch.context() as patch:
                patch.setattr(getattr(repaired, stop_at), "add", lambda *a, **b: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    repaired.deliver(delivered, day)
            repaired = opened()
        repaired.deliver(delivered, day)
        commits = repaired.snapshots.log.newest()
        repaired.deliver(delivered, day)  # the same again changes nothing
        assert repaired.snapshots.log.newest() == commits
        want = actor_snapshots(yearly_rollup(spark.createDataFrame(_after(day), ACTOR_FILMS)), 2003).select(*ACTOR_COLUMNS)
        assert spark_rows(repaired.snapshots.read()) == spark_rows(want)
        parts = repaired.snapshots.latest()["parts"]
        assert {int(name[-4:]) for name in parts if parts[name] != untouched[name]} == set(REBUILT.get(day, {}))
        states = want.collect()
        for year, changed in REBUILT.get(day, {}).items():
            of_year = [s for s in states if s.current_year == year]
            expected.append((day, year, changed, len(of_year), Counter(s.quality_class for s in of_year)["star"], sum(len(s.films) for s in of_year)))
    assert sorted((str(r.delivered_on), *r[1:]) for r in repaired.report.read().collect()) == sorted(expected)


def _held_on(rows, day):
    return sorted((tuple(r[:6]) for r in rows if (r.known_from is None or str(r.known_from) <= day)
                   and (r.known_until is None or str(r.known_until) > day)), key=repr)


def _assert_no_row_ends_where_it_begins_again(rows):
    ends = {(*r[:6], r.known_until) for r in rows if r.known_until}
    assert not ends & {(*r[:6], r.known_from) for r in rows}


@pytest.mark.parametrize("stopped", [False, True])
def test_history_of_any_day_is_that_of_its_credits(spark, tmp_path, monkeypatch, stopped):
    corrected = CorrectedHistory(spark, str(tmp_path), 2000, 2003)
    corrected.start(spark.createDataFrame(FIRST, ACTOR_FILMS))
    for day, rows in DELIVERIES.items():
        delivered = spark.createDataFrame(rows, ACTOR_FILMS)
        if stopped:
            with monkeypatch.context() as patch:
                patch.setattr(corrected.credits, "add", lambda *a, **b: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    corrected.deliver(delivered, day)
            corrected = CorrectedHistory(spark, str(tmp_path), 2000, 2003)
        corrected.deliver(delivered, day)
        commits = corrected.history.log.newest()
        corrected.deliver(delivered, day)
        assert corrected.history.log.newest() == commits
    rows = corrected.history.read().collect()
    for day in ("2021-12-31", *DELIVERIES):
        want = actors_history(yearly_rollup(spark.createDataFrame(_after(day), ACTOR_FILMS)), 2003).select(*HISTORY_ROW)
        assert _held_on(rows, day) == sorted(map(tuple, want.collect()), key=repr)
    _assert_no_row_ends_where_it_begins_again(rows)


def test_history_after_all_deliveries_of_a_table(spark, odd_dir):
    rows = run_actors_history_corrections(spark, odd_dir).collect()
    credits = spark.read.parquet(f"{odd_dir}/actor_films.parquet")
    late = spark.read.parquet(f"{odd_dir}/actor_films_redelivered.parquet").cache()
    last = late.groupBy("year").agg({"delivered_on": "max"}).toDF("year", "delivered_on")
    now = credits.join(last, "year", "left_anti").unionByName(late.join(last, ["year", "delivered_on"]).drop("delivered_on"))
    want = actors_history(yearly_rollup(now), 2021).select(*HISTORY_ROW)
    assert _held_on(rows, "9999-12-31") == sorted(map(tuple, want.collect()), key=repr)
    assert any(r.known_until for r in rows)
    _assert_no_row_ends_where_it_begins_again(rows)
