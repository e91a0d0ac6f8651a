"""Properties on random small inputs; every row is generated (made up) by hypothesis."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cumulo.plans import actors as A
from cumulo.plans import traffic as T
from cumulo.sources.schemas import ACTOR_FILMS, DEVICES, WEB_EVENTS
from tests.oracle import spark_rows

SETTINGS = settings(max_examples=5, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))

credit = st.tuples(
    st.sampled_from([("Ann", "a1"), ("Ann", "a2"), ("Ann ", "a1"), ("Bo", "b1")]),
    st.integers(1970, 1976), st.integers(0, 5),
    st.one_of(st.none(), st.sampled_from(["6.0", "7.0", "7.9", "8.0", "8.1", "9.5", "5.5"])))


def _credits(spark, rows):
    return spark.createDataFrame(
        [(a, i, f"film{f}", y, 10 * f, Decimal(r) if r else None, f"tt{f}") for (a, i), y, f, r in rows], ACTOR_FILMS)


@SETTINGS
@given(st.lists(credit, min_size=1, max_size=25))
def test_actor_steps_equal_backfill_and_history_laws(spark, tmp_path_factory, rows):
    credits = _credits(spark, rows)
    state = str(tmp_path_factory.mktemp("state"))
    rolled = A.rollforward_actors(spark, credits, state, 1976)
    rollup = A.yearly_rollup(credits)
    assert spark_rows(rolled) == spark_rows(A.actor_snapshots(rollup, 1976))
    hist = A.actors_history(rollup, 1976)
    stepped = A.rollforward_history(spark, credits, state, 1976)
    assert spark_rows(stepped) == spark_rows(hist.drop("streak_identifier"))
    states = {(r["actor"], r["actorid"], r["current_year"]): (r["quality_class"], r["is_active"])
              for r in A.actor_states(rollup, 1976).collect()}
    expanded = {}
    for r in hist.collect():
        for y in range(r["start_film_year"], r["end_film_year"] + 1):
            key = (r["actor"], r["actorid"], y)
            assert key not in expanded
            expanded[key] = (r["quality_class"], r["is_active"])
    assert expanded == states


event = st.tuples(st.one_of(st.none(), st.integers(1, 4)), st.one_of(st.none(), st.integers(1, 4)),
                  st.one_of(st.none(), st.sampled_from(["a", "b", "B "])), st.integers(0, 20), st.integers(0, 86399))


@SETTINGS
@given(st.lists(event, min_size=1, max_size=40), st.integers(1, 7))
def test_masks_and_arrays_agree_with_direct_counts(spark, rows, parts):
    start = dt.datetime(2023, 1, 1)
    events = spark.createDataFrame(
        [(u, dv, None, h, "/", start + dt.timedelta(days=d, seconds=s)) for u, dv, h, d, s in rows], WEB_EVENTS)
    devices = spark.createDataFrame([(1, "Chrome", "o", "Other"), (2, "Chrome", "o", "Other"),
                                     (3, "Firefox", "o", "Other"), (3, "Edge", "o", "Other")], DEVICES)
    as_of = "2023-01-15"
    state = T.datelist_as_of(T.daily_activity(events.repartition(parts), devices), as_of)
    masks = {r["user_id"]: r["active_days"] for r in T.activity_mask(state, as_of, 7).collect()}
    want = {}
    for u, dv, _, d, _ in rows:
        if u is not None and dv in (1, 2, 3) and d <= 14:
            want.setdefault(str(u), set())
            if 8 <= d <= 14:
                want[str(u)].add(d)
    assert masks == {u: len(days) for u, days in want.items()}
    daily = T.host_daily(events)
    arrays = T.host_metric_as_of(daily, "2023-01-21").collect()
    hits = {}
    for _, _, h, d, _ in rows:
        if h is not None:
            hits[h] = hits.get(h, 0) + 1
    assert {r["host"]: sum(r["metric_array"]) for r in arrays} == hits
    for r in arrays:
        assert len(r["metric_array"]) == (r["date"] - r["anchor_date"]).days + 1
    one = T.monthly_reduced_as_of(T.host_daily(events.coalesce(1), visitors=True), "2023-01-21")
    many = T.monthly_reduced_as_of(T.host_daily(events.repartition(parts), visitors=True), "2023-01-21")
    assert spark_rows(one) == spark_rows(many)
    assert {r["host"]: sum(r["daily_hits_array"]) for r in one.collect()} == hits
