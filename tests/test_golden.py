"""Small hand-built cases, worked out by hand; every row here is made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cumulo.operators.keys import KeyViolationError
from cumulo.operators.merge import upsert
from cumulo.operators.scd import scd2_backfill, scd2_increment
from cumulo.plans import actors as A
from cumulo.plans import catalogue as C
from cumulo.plans import traffic as T
from cumulo.sources.schemas import ACTOR_FILMS, ALBUMS, ARTIST_ALBUMS, DEVICES, PLAYLIST_ITEMS, PLAYLISTS, WEB_EVENTS

D = Decimal


@pytest.fixture(scope="module")
def credits(spark):
    rows = [
        ("Ann", "a1", "Alpha", 1977, 100, D("8.5"), "f1"),
        ("Ann", "a1", "Gamma", 1978, 50, D("8.1"), "f3"),
        ("Ann", "a1", "Beta", 1978, 200, D("7.9"), "f2"),
        ("Ann", "a1", "Delta", 1979, 80, D("7.5"), "f4"),
        ("Bo", "a2", "Echo", 1977, 10, D("6.0"), "f5"),
        ("Bo", "a2", "Fox", 1979, 20, D("6.5"), "f6"),
        ("Cy", "a3", "Golf", 1978, 30, D("9.0"), "f7"),
        ("Cy", "a3", "Hotel", 1979, 5, None, "f8"),
        ("Bo", "a4", "India", 1979, 40, D("7.0"), "f9"),
    ]
    return spark.createDataFrame(rows, ACTOR_FILMS)


EXPECTED_SNAPSHOTS = {
    ("a1", 1977): (["f1"], "star", True), ("a1", 1978): (["f1", "f2", "f3"], "good", True),
    ("a1", 1979): (["f1", "f2", "f3", "f4"], "good", True),
    ("a2", 1977): (["f5"], "bad", True), ("a2", 1978): (["f5"], "bad", False),
    ("a2", 1979): (["f5", "f6"], "average", True),
    ("a3", 1978): (["f7"], "star", True), ("a3", 1979): (["f7", "f8"], "star", True),
    ("a4", 1979): (["f9"], "average", True),
}

EXPECTED_HISTORY_1979 = {
    ("a1", "star", True, 1977, 1977), ("a1", "good", True, 1978, 1979),
    ("a2", "bad", True, 1977, 1977), ("a2", "bad", False, 1978, 1978), ("a2", "average", True, 1979, 1979),
    ("a3", "star", True, 1978, 1979), ("a4", "average", True, 1979, 1979),
}


def _snap(df):
    return {(r["actorid"], r["current_year"]): ([f["filmid"] for f in r["films"]], r["quality_class"], r["is_active"])
            for r in df.collect()}


def test_backfill_snapshots(credits):
    assert _snap(A.actor_snapshots(A.yearly_rollup(credits), 1979)) == EXPECTED_SNAPSHOTS


def test_yearly_steps_equal_backfill_and_resume(spark, credits, tmp_state):
    partial = A.rollforward_actors(spark, credits, tmp_state, 1979, first_year=1977, max_steps=1)
    assert {r["current_year"] for r in partial.collect()} == {1977}
    full = A.rollforward_actors(spark, credits, tmp_state, 1979, first_year=1977)
    assert _snap(full) == EXPECTED_SNAPSHOTS


def test_current_upsert_appends_films_once(spark, credits, tmp_state):
    out = A.upsert_current_actors(spark, credits, tmp_state, 1979, first_year=1977)
    got = {r["actorid"]: ([f["filmid"] for f in r["films"]], r["quality_class"], r["is_active"], r["current_year"])
           for r in out.collect()}
    assert got == {k[0]: v + (1979,) for k, v in EXPECTED_SNAPSHOTS.items() if k[1] == 1979}


def _hist(df):
    return {(r["actorid"], r["quality_class"], r["is_active"], r["start_film_year"], r["end_film_year"])
            for r in df.collect()}


def test_history_backfill_and_increments_agree(spark, credits, tmp_state):
    rollup = A.yearly_rollup(credits)
    assert _hist(A.actors_history(rollup, 1979)) == EXPECTED_HISTORY_1979
    streaks = {(r["actorid"], r["start_film_year"]): r["streak_identifier"]
               for r in A.actors_history(rollup, 1979).collect()}
    assert streaks[("a2", 1979)] == 3 and streaks[("a1", 1978)] == 2 and streaks[("a4", 1979)] == 1
    rolled = A.rollforward_history(spark, credits, tmp_state, 1979, first_year=1977)
    assert _hist(rolled) == EXPECTED_HISTORY_1979
    branches = A.advance_history(A.actors_history(rollup, 1978).drop("streak_identifier"),
                                 A.states_of_year(rollup, 1979), 1979, with_branch=True)
    got = {(r["actorid"], r["start_film_year"]): r["branch"] for r in branches.collect()}
    assert got == {("a1", 1977): "closed", ("a1", 1978): "unchanged", ("a2", 1977): "closed",
                   ("a2", 1978): "changed_old", ("a2", 1979): "changed_new", ("a3", 1978): "unchanged",
                   ("a4", 1979): "new"}


@pytest.mark.parametrize("values,expected", [
    ([None, None, "x"], {(None, 1, 2), ("x", 3, 3)}),
    (["x", None, "x"], {("x", 1, 1), (None, 2, 2), ("x", 3, 3)}),
    (["x", "skip", "x"], {("x", 1, 1), ("x", 3, 3)}),
    (["x", "x", "skip"], {("x", 1, 2)}),
])
def test_scd2_null_and_gap_cases(spark, values, expected):
    rows = [("k", v, p, p) for p, v in enumerate(values, start=1) if v != "skip"]
    snaps = spark.createDataFrame(rows, "key string, v string, s int, e int")
    hist = scd2_backfill(snaps, ["key"], ["v"], start="s", end="e")
    assert {(r["v"], r["s"], r["e"]) for r in hist.collect()} == expected
    history = spark.createDataFrame([], "key string, v string, s int, e int, current_year int")
    for p in (1, 2, 3):
        current = snaps.filter(F.col("s") == p).select("key", "v")
        stepped = scd2_increment(history, current, ["key"], ["v"], p, start="s", end="e")
        history = spark.createDataFrame(stepped.collect(), stepped.schema)
    assert {(r["v"], r["s"], r["e"]) for r in history.collect()} == expected


def test_upsert_replace_append_and_key_rejection(spark):
    target = spark.createDataFrame([(1, [1], "p"), (2, [2], "q")], "k int, xs array<int>, v string")
    updates = spark.createDataFrame([(2, [3], None), (3, [4], "r")], "k int, xs array<int>, v string")
    got = lambda df: sorted((r["k"], list(r["xs"]), r["v"]) for r in df.collect())
    assert got(upsert(target, updates, ["k"], replace=("xs",))) == [(1, [1], "p"), (2, [3], "q"), (3, [4], "r")]
    assert got(upsert(target, updates, ["k"], append=("xs",), replace=("v",))) == [
        (1, [1], "p"), (2, [2, 3], None), (3, [4], "r")]
    for bad in ([(2, [3], "a"), (2, [4], "b")], [(None, [3], "a")]):
        with pytest.raises(KeyViolationError):
            upsert(target, spark.createDataFrame(bad, "k int, xs array<int>, v string"), ["k"], replace=("xs",))


@pytest.fixture(scope="module")
def traffic(spark):
    devices = spark.createDataFrame(
        [(1, "Chrome", "os", "Other"), (1, "Chrome", "os", "Other"), (2, "Firefox", "os", "Other"),
         (3, None, "os", "Other")], DEVICES)
    ts = lambda s: dt.datetime.fromisoformat(s)
    events = spark.createDataFrame([
        (10, 1, None, "a", "/", ts("2023-01-29 08:00:00")), (10, 1, None, "a", "/", ts("2023-01-29 09:00:00")),
        (10, 2, None, "a", "/", ts("2023-01-29 23:59:59")), (20, 1, None, "b", "/", ts("2023-01-30 00:00:00")),
        (None, 1, None, "a", "/", ts("2023-01-31 10:00:00")), (10, 1, None, "a", "/", ts("2023-01-31 11:00:00")),
        (30, 9, None, None, "/", ts("2023-01-31 12:00:00")), (20, 3, None, "b", "/", ts("2023-02-01 07:00:00")),
    ], WEB_EVENTS)
    return events, devices


def test_datelists_masks_and_metric_arrays(spark, traffic, tmp_state):
    events, devices = traffic
    act = T.daily_activity(events, devices)
    lists = {(r["user_id"], r["browser_type"]): [str(d) for d in r["device_activity_datelist"]]
             for r in T.rollforward_user_devices(spark, events, devices, tmp_state, "2023-02-01", "2023-01-29")
             .filter(F.col("date") == F.lit("2023-01-31").cast("date")).collect()}
    assert lists == {("10", "Chrome"): ["2023-01-29", "2023-01-31"], ("10", "Firefox"): ["2023-01-29"],
                     ("20", "Chrome"): ["2023-01-30"]}
    state = T.datelist_as_of(act, "2023-01-31")
    mask = {r["user_id"]: (r["datelist_int"], r["datelist_bits"][:4], r["active_days"])
            for r in T.activity_mask(state, "2023-01-31").collect()}
    assert mask == {"10": (2684354560, "1010", 2), "20": (1073741824, "0100", 1)}
    written = {r["user_id"]: (r["datelist_int"], r["active_days"])
               for r in T.activity_mask_as_written(state, "2023-01-31").collect()}
    assert written == {"10": (2147483648, 1), "20": (2147483648, 1)}
    daily = T.host_daily(events)
    arrays = {r["host"]: (str(r["anchor_date"]), list(r["metric_array"]))
              for r in T.host_metric_as_of(daily, "2023-01-31").collect()}
    assert arrays == {"a": ("2023-01-29", [3, 0, 2]), "b": ("2023-01-30", [1, 0])}
    aligned = {r["host"]: list(r["metric_array"]) for r in
               T.host_metric_as_of(daily, "2023-01-31", origin="2023-01-29").collect()}
    assert aligned["b"] == [0, 1, 0]
    store = T.VersionedTable(spark, f"{tmp_state}/hosts", T.HOSTS_CUMULATED)
    for day in T.days_between("2023-01-29", "2023-01-31"):
        T.load_host_metric_day(store, daily, day, first_day="2023-01-29")
    T.load_host_metric_day(store, daily, "2023-01-31", first_day="2023-01-29")
    stepped = {r["host"]: list(r["metric_array"]) for r in store.read("2023-01-31").collect()}
    assert stepped == {"a": [3, 0, 2], "b": [1, 0]}


def test_monthly_reduced_upserts(spark, traffic, tmp_state):
    events, _ = traffic
    out = T.rollforward_monthly_reduced(spark, events, tmp_state, "2023-02-01", "2023-01-29")
    got = {(str(r["month_start"]), r["host"]): (list(r["daily_hits_array"]), list(r["daily_unique_visitors"]),
                                                str(r["date"])) for r in out.collect()}
    assert got == {("2023-01-01", "a"): ([3, 2], [1, 1], "2023-01-31"),
                   ("2023-01-01", "b"): ([1], [1], "2023-01-31"),
                   ("2023-02-01", "b"): ([1], [1], "2023-02-01")}
    daily_hv = T.host_daily(events, visitors=True)
    dense = {r["host"]: list(r["daily_hits_array"]) for r in
             T.monthly_reduced_as_of(daily_hv, "2023-01-31", dense=True).collect()}
    assert dense["a"] == [0] * 28 + [3, 0, 2]


@pytest.fixture(scope="module")
def catalogue(spark):
    track = lambda uri, *artists: {"uri": uri, "name": uri, "duration_ms": 1,
                                   "artists": [{"uri": u, "name": n} for u, n in artists]}
    items = spark.createDataFrame([("pl", 0, dt.datetime(2024, 1, 1), [
        {"added_at": None, "track": track("t1", ("A", "Ada"), ("B", "Ben"))},
        {"added_at": None, "track": None},
        {"added_at": None, "track": track("t3", ("C", "Cal"))},
        {"added_at": None, "track": track("t4", ("A", "Ada K."))},
    ])], PLAYLIST_ITEMS)
    playlists = spark.createDataFrame([("pl", "made_up_blues", "public", None)], PLAYLISTS)
    item = lambda uri, kind, markets: {"uri": uri, "album_type": kind, "release_date": None,
                                       "available_markets": markets}
    listings = spark.createDataFrame([
        ("A", dt.datetime(2024, 1, 1), 4, [item("x1", "album", ["US", "GB"]), item("x2", "album", ["GB"]),
                                           item("x3", "single", ["US"]), item("x4", "album", ["US"])]),
        ("C", dt.datetime(2024, 1, 1), 3, [item("x5", "album", ["GB"]), item("x4", "album", ["US"]),
                                           item("x6", "album", ["US"])]),
    ], ARTIST_ALBUMS)
    album = lambda uri, name, kind, date, artists, durations: (
        uri, name, kind, date, None, 1, [{"uri": a, "name": a} for a in artists],
        {"total": len(durations), "items": [{"uri": f"{uri}-{i}", "name": "t", "duration_ms": d,
                                             "track_number": i, "disc_number": 1}
                                            for i, d in enumerate(durations)]})
    albums = spark.createDataFrame([
        album("x1", "One", "album", "1999-05-01", ["Ada"], [1000, 2000]),
        album("x2", "Two", "album", "1999", ["Ada"], [4000]),
        album("x3", "Three", "single", "2000-01-01", ["Ada"], [500]),
        album("x4", 'Duo, "Live"', "album", "2001-07", ["Cal", "Ada"], [2500, 2500]),
        album("x5", "Five", "album", "2001-01-01", ["Cal"], [7000]),
        album("x6", "Six", "album", "2003-02-03", ["Cal"], []),
    ], ALBUMS)
    return items, playlists, listings, albums


def test_album_extract(spark, catalogue, tmp_path):
    items, playlists, listings, albums = catalogue
    artists = {(r["artist_uri"], r["artist_name"]) for r in C.primary_artists(items).collect()}
    assert artists == {("A", "Ada K."), ("C", "Cal")}
    lengths = C.album_lengths(items, playlists, listings, albums)
    rows = sorted((r["year_released"], r["album_length_ms"], r["album_name"], r["artist"]) for r in lengths.collect())
    assert rows == [("1999", 3000, "One", "Ada"), ("2001", 5000, 'Duo, "Live"', "Cal"),
                    ("2001", 5000, 'Duo, "Live"', "Cal"), ("2003", 0, "Six", "Cal")]
    written = sorted((r["artist_uri"], r["album_uri"])
                     for r in C.album_lengths(items, playlists, listings, albums, as_written=True).collect())
    assert written == [("A", "x1"), ("A", "x2"), ("A", "x4")]
    trend = sorted((r["release_year"], r["albums"], r["mean_length_ms"], round(r["slope_ms_per_year"], 6))
                   for r in C.album_length_trend(lengths).collect())
    assert trend == [(1999, 1, 3000.0, -750.0), (2001, 1, 5000.0, -750.0), (2003, 1, 0.0, -750.0)]
    path = str(tmp_path / "albums.csv")
    C.write_album_csv(lengths.filter(F.col("album_uri") == "x4").limit(1), path)
    text = "".join(open(p, newline="").read() for p in sorted((tmp_path / "albums.csv").glob("part-*")))
    assert text == 'Year Released,Album Length,Album Name,Artist\r\n2001,5000,"Duo, ""Live""",Cal\r\n'


def test_release_date_rules(spark):
    rows = [("a", "2001"), ("b", "2001-02"), ("c", "2001-02-29"), ("d", "2000-02-29"), ("e", "0000"),
            ("f", "2001-13"), ("g", " 2001"), ("h", "２００１"), ("i", "0000-02-29"), ("j", "2001-1-01")]
    df = spark.createDataFrame(rows, "uri string, release_date string")
    got = {r["uri"]: r["reason"] for r in C.release_date_violations(df).collect()}
    assert got == {"c": "format", "e": "zero_year", "f": "format", "g": "format", "h": "format",
                   "i": "zero_year", "j": "format"}


def test_json_landing_quarantines_bad_records(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    # Made-up album records: two good, one with a wrong nested type, one cut off.
    (src / "a.json").write_text(
        '{"uri": "u1", "name": "n", "album_type": "album", "release_date": "2001", "popularity": 5, '
        '"artists": [], "tracks": {"total": 0, "items": []}}\n'
        '{"uri": "u2", "name": "m", "album_type": "album", "release_date": "2001", "popularity": 1, "label": null, '
        '"artists": [{"uri": "a", "name": "b"}], "tracks": {"total": 1, "items": [{"uri": "t", "duration_ms": 5}]}}\n'
        '{"uri": "u3", "popularity": 2, "tracks": {"total": 1, "items": [{"duration_ms": "long"}]}}\n'
        '{"uri": "u4", "popularity": 7\n')
    landed = C.run_land_albums_json(spark, str(src), str(tmp_path / "out"))
    got = {r["uri"]: r for r in landed.collect()}
    assert set(got) == {"u1", "u2"}
    assert got["u1"]["artists"] == [] and got["u2"]["tracks"]["items"][0]["duration_ms"] == 5
    quarantined = spark.read.parquet(str(tmp_path / "out" / "quarantine" / "v=all" / "*"))
    assert quarantined.count() == 2


def test_rerunning_a_committed_year_gives_the_same_snapshot(spark, credits, tmp_state):
    rollup = A.yearly_rollup(credits)
    store = A.VersionedTable(spark, f"{tmp_state}/actors", A.ACTORS, bucket_keys=A.KEYS)
    for year in (1977, 1978, 1979):
        A.load_actor_year(store, rollup, year, first_year=1977)
    first = _snap(store.read(1979))
    again = _snap(A.load_actor_year(store, rollup, 1979, first_year=1977))
    assert first == again == {k: v for k, v in EXPECTED_SNAPSHOTS.items() if k[1] == 1979}


def test_playlist_selection_by_name_and_registry(spark):
    # Made-up registry rows.
    playlists = spark.createDataFrame(
        [("p1", "blues", "public", None), ("p2", "blues", "personal", "me"), ("p3", "Blues ", "public", None)],
        PLAYLISTS)
    pick = lambda **kw: sorted(r["playlist_uri"] for r in C.select_playlists(playlists, **kw).collect())
    assert pick() == ["p1", "p2", "p3"]
    assert pick(names=["blues"]) == ["p1", "p2"]
    assert pick(names=["blues"], registry="public") == ["p1"]


def test_scd2_can_bridge_missing_periods(spark):
    snaps = spark.createDataFrame([("k", "x", 1, 1), ("k", "x", 3, 3), ("k", "y", 4, 4)],
                                  "key string, v string, s int, e int")
    bridged = scd2_backfill(snaps, ["key"], ["v"], start="s", end="e", break_on_gap=False)
    assert {(r["v"], r["s"], r["e"], r["streak_identifier"]) for r in bridged.collect()} == {
        ("x", 1, 3, 1), ("y", 4, 4, 2)}
    split = scd2_backfill(snaps, ["key"], ["v"], start="s", end="e")
    assert {(r["v"], r["s"], r["e"]) for r in split.collect()} == {("x", 1, 1), ("x", 3, 3), ("y", 4, 4)}
