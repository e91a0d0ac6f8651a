"""The stored album extract after a refresh equals extracts made anew."""

import pytest

from cumulo.plans.catalogue_sql import ALBUM_LENGTHS_REFRESH_SQL
from cumulo.plans.extract import AlbumExtract, run_album_lengths_refresh
from cumulo.sources.tables import read_table
from tests.oracle import assert_same, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_refreshed_extract_matches_sql(spark, data_root, folder):
    assert_same(run_album_lengths_refresh(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", ALBUM_LENGTHS_REFRESH_SQL)


def test_only_playlists_with_other_artists_are_redone(spark, sf_dir, tmp_path, monkeypatch):
    items, *others = (read_table(spark, sf_dir, name) for name in ("playlist_items", "playlists", "artist_albums", "albums"))
    extract = AlbumExtract(spark, str(tmp_path))
    extract.refresh(items, *others)
    playlist = extract.current().first().playlist_uri
    emptied = items.where(f"playlist_uri = '{playlist}'").selectExpr(
        "playlist_uri", "page_offset", "fetched_at + interval 1 day as fetched_at", "filter(items, x -> false) as items")
    with monkeypatch.context() as patch:
        patch.setattr(extract.artists, "add", lambda *a, **b: 1 / 0)  # stopped before the refresh was complete
        with pytest.raises(ZeroDivisionError):
            extract.refresh(items.unionByName(emptied), *others)
    extract = AlbumExtract(spark, str(tmp_path))
    extract.refresh(items.unionByName(emptied), *others)
    changes = {(r.playlist_uri, r.change) for r in extract.current().collect()}
    assert (playlist, "removed") in changes and {change for uri, change in changes if uri != playlist} == {"kept"}
    commits, rows = extract.rows.log.newest(), spark_rows(extract.current())
    extract.refresh(items.unionByName(emptied), *others)
    assert extract.rows.log.newest() == commits and spark_rows(extract.current()) == rows
