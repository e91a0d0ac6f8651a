"""Catalogue jobs against direct DuckDB computations over the landed records."""

import math

import pytest

from cumulo.plans import catalogue as C
from cumulo.plans import catalogue_sql as S
from tests.oracle import assert_same, duck

CASES = [
    (C.run_playlist_primary_artists, S.PLAYLIST_PRIMARY_ARTISTS_SQL),
    (C.run_playlist_tracks_flat, S.PLAYLIST_TRACKS_FLAT_SQL),
    (C.run_playlist_summary, S.PLAYLIST_SUMMARY_SQL),
    (C.run_artist_album_listing_flat, S.ARTIST_ALBUM_LISTING_FLAT_SQL),
    (C.run_artist_albums_capped, S.ARTIST_ALBUMS_CAPPED_SQL),
    (C.run_album_tracks_flat, S.ALBUM_TRACKS_FLAT_SQL),
    (C.run_album_lengths, S.ALBUM_LENGTHS_SQL),
    (C.run_album_lengths_as_written, S.ALBUM_LENGTHS_AS_WRITTEN_SQL),
    (C.run_album_length_trend, S.ALBUM_LENGTH_TREND_SQL),
    (C.run_catalogue_length_by_year, S.CATALOGUE_LENGTH_BY_YEAR_SQL),
    (C.run_artist_album_length_summary, S.ARTIST_ALBUM_LENGTH_SUMMARY_SQL),
    (C.run_album_release_date_violations, S.ALBUM_RELEASE_DATE_VIOLATIONS_SQL),
    (C.run_album_lengths_csv, S.ALBUM_LENGTHS_CSV_SQL),
    (C.run_playlist_pages_conflicts, S.PLAYLIST_PAGES_CONFLICTS_SQL),
    (C.run_album_fetch_list, S.ALBUM_FETCH_LIST_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_percentiles_within_one_percent_of_rank(spark, sf_dir, odd_dir, which):
    d = sf_dir if which == "sf" else odd_dir
    got = {r["release_year"]: r for r in C.run_album_length_percentiles_approx(spark, d).collect()}
    con = duck(d)
    rows = con.execute("""
        SELECT CAST(substr(release_date, 1, 4) AS INTEGER) AS y,
               list(COALESCE(list_sum(list_transform(tracks.items, lambda t: COALESCE(t.duration_ms, 0))), 0)) AS lens
        FROM albums WHERE album_type = 'album' AND regexp_full_match(substr(release_date, 1, 4), '[0-9]{4}')
          AND substr(release_date, 1, 4) <> '0000' GROUP BY 1""").fetchall()
    assert set(got) == {y for y, _ in rows}
    for y, lens in rows:
        lens = sorted(lens)
        n = len(lens)
        r = got[y]
        assert r["albums"] == n
        tol = max(1, 0.01 * n)
        for q, value in ((0.5, r["p50_length_ms"]), (0.9, r["p90_length_ms"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(lens) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= tol, (y, q, value, target)


def test_csv_keeps_line_ends_quotes_and_empty_names(spark, tmp_path):
    # Made-up names that a spreadsheet dialect must protect.
    rows = [("1999", 1, 'two\nlines, "quoted"', "a"), ("2000", 2, "", None), ("2001", 3, None, " b ")]
    lengths = spark.createDataFrame(rows, "year_released string, album_length_ms long, album_name string, artist string")
    C.write_album_csv(lengths, f"{tmp_path}/albums.csv")
    assert sorted(map(tuple, C.read_album_csv(spark, f"{tmp_path}/albums.csv").collect())) == rows


def test_playlist_of_empty_pages_has_a_row(spark):
    from cumulo.sources.schemas import PLAYLIST_ITEMS

    items = spark.createDataFrame([("p", 0, None, []), ("q", 0, None, None)], PLAYLIST_ITEMS)
    assert sorted(map(tuple, C.playlist_summary(items).collect())) == [("p", 0, 0, 0, 0), ("q", 0, 0, 0, 0)]


def test_release_date_with_a_line_end_is_malformed(spark):
    dates = spark.createDataFrame([("a", "2001\n"), ("b", "2001")], "uri string, release_date string")
    assert [r.uri for r in C.release_date_violations(dates).collect()] == ["a"]


def test_json_values_of_the_wrong_type_are_quarantined(spark, tmp_path):
    # Made-up records: only the first and the last fit.
    records = ['{"uri": "a", "name": "x", "artists": [{"uri": "p", "name": null}], "popularity": 3}',
               '{"uri": "b", "name": 5}', '{"uri": "c", "name": {"x": 1}}', '{"uri": "d", "artists": [{"uri": 1}]}',
               '{"uri": "e", "artists": {"uri": "p"}}', '{"uri": "f", "popularity": "much"}', '[{"uri": "g"}]', '{"uri": "h', '{}']
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "albums.json").write_text("\n".join(records) + "\n\n")
    landed = C.run_land_albums_json(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert sorted((str(r.uri), str(r.name)) for r in landed.collect()) == [("None", "None"), ("a", "x")]
    held = spark.read.parquet(f"{tmp_path}/out/quarantine/v=all").select("record").collect()
    assert sorted(r.record for r in held) == sorted(records[1:-1])


def test_export_of_one_playlist_to_a_chosen_folder(spark, odd_dir, tmp_path):
    playlists = C.read_table(spark, odd_dir, "playlists").filter("name is not null")
    everything = C.run_album_lengths(spark, odd_dir)
    chosen = everything.join(playlists, everything.playlist_uri == playlists.uri).select(playlists.name).first()[0]
    uris = [r.uri for r in playlists.filter(playlists.name == chosen).collect()]
    path = f"{tmp_path}/chosen.csv"
    got = C.run_album_lengths_csv(spark, odd_dir, path=path, playlist=chosen).count()
    assert got == everything.filter(everything.playlist_uri.isin(uris)).count() > 0
    assert C.read_album_csv(spark, path).count() == got


def test_export_replaces_the_earlier_file_in_one_step(spark, sf_dir, tmp_path, monkeypatch):
    path = tmp_path / "export" / "albums.csv"
    assert_same(C.run_playlist_album_export(spark, sf_dir, path=str(path)), sf_dir, S.PLAYLIST_ALBUM_EXPORT_SQL)
    before = path.read_bytes()
    assert before.startswith(b"Year Released,Album Length,Album Name,Artist")
    with pytest.raises(LookupError):
        C.run_playlist_album_export(spark, sf_dir, playlist="Best_blues_2021", path=str(path))
    with monkeypatch.context() as patch:
        patch.setattr(C.fs, "move", lambda *a, **b: 1 / 0)  # stopped just before the file is in place
        with pytest.raises(ZeroDivisionError):
            C.run_playlist_album_export(spark, sf_dir, path=str(path))
    assert path.read_bytes() == before
    C.publish_album_csv(C.run_album_lengths(spark, sf_dir).limit(1), str(path))
    assert path.read_bytes() != before and C.read_album_csv(spark, str(path)).count() == 1
