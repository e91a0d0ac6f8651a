"""DuckDB statements stating what the catalogue jobs return, computed from the landed records."""

_POS = """pages AS (
    SELECT playlist_uri, page_offset, arg_max(items, fetched_at) AS items
    FROM playlist_items GROUP BY playlist_uri, page_offset),
pos AS (
    SELECT playlist_uri, page_offset + idx AS position, item
    FROM (SELECT playlist_uri, page_offset, unnest(items) AS item, unnest(range(len(items))) AS idx FROM pages))"""

_LISTING = """listing AS (
    SELECT artist_uri, x, pos
    FROM (SELECT artist_uri, unnest(items) AS x, unnest(range(len(items))) AS pos FROM artist_albums)),
full_length AS (
    SELECT *, row_number() OVER (PARTITION BY artist_uri ORDER BY pos) AS rk
    FROM listing WHERE x.album_type = 'album')"""

_DETAILS = """details AS (
    SELECT uri, album_type, substr(release_date, 1, 4) AS year_released,
           COALESCE(list_sum(list_transform(tracks.items, lambda t: COALESCE(t.duration_ms, 0))), 0)::BIGINT
               AS album_length_ms,
           name AS album_name, artists[1].name AS artist
    FROM albums)"""

_PRIMARY = """primary_artists AS (
    SELECT playlist_uri, item.track.artists[1].uri AS artist_uri,
           arg_max_null(item.track.artists[1].name, position) AS artist_name, min(position)::INTEGER AS first_position
    FROM pos
    WHERE playlist_uri IN (SELECT uri FROM playlists)
      AND item.track IS NOT NULL AND item.track.artists[1].uri IS NOT NULL
    GROUP BY 1, 2)"""


def _lengths(as_written: bool) -> str:
    keep = ("rk <= 50 AND EXISTS (SELECT 1 FROM full_length f WHERE f.artist_uri = full_length.artist_uri "
            "AND f.rk = 1 AND COALESCE(list_contains(f.x.available_markets, 'US'), false))"
            if as_written else "rk <= 50 AND COALESCE(list_contains(x.available_markets, 'US'), false)")
    return f"""{_POS}, {_PRIMARY}, {_LISTING}, {_DETAILS},
kept AS (SELECT artist_uri, pos, x.uri AS album_uri FROM full_length WHERE {keep}),
lengths AS (
    SELECT a.playlist_uri, a.artist_uri, k.pos::INTEGER AS listing_position, k.album_uri, d.year_released,
           d.album_length_ms, d.album_name, d.artist
    FROM primary_artists a JOIN kept k ON k.artist_uri = a.artist_uri JOIN details d ON d.uri = k.album_uri)"""


def _by_year(source: str) -> str:
    return f"""
dated AS (
    SELECT CAST(year_released AS INTEGER) AS release_year, album_length_ms AS len FROM {source}
    WHERE regexp_full_match(year_released, '[0-9]{{4}}') AND year_released <> '0000'),
fit AS (SELECT CASE WHEN count(DISTINCT release_year) >= 2 THEN regr_slope(len, release_year) END AS slope
        FROM dated)
SELECT release_year, count(*)::BIGINT AS albums, avg(len)::DOUBLE AS mean_length_ms,
       any_value(fit.slope)::DOUBLE AS slope_ms_per_year
FROM dated CROSS JOIN fit GROUP BY release_year"""


PLAYLIST_PRIMARY_ARTISTS_SQL = f"WITH {_POS}, {_PRIMARY} SELECT * FROM primary_artists"

PLAYLIST_TRACKS_FLAT_SQL = f"""
WITH {_POS}
SELECT playlist_uri, position::INTEGER AS position, item.added_at AS added_at, item.track.uri AS track_uri,
       item.track.name AS track_name, item.track.duration_ms AS duration_ms,
       item.track.artists[1].uri AS artist_uri, item.track.artists[1].name AS artist_name,
       (CASE WHEN item.track IS NULL OR item.track.artists IS NULL THEN NULL
             ELSE len(item.track.artists) END)::INTEGER AS artist_count
FROM pos"""

PLAYLIST_SUMMARY_SQL = f"""
WITH {_POS}
SELECT playlist_uri, count(DISTINCT position)::BIGINT AS items,
       count(*) FILTER (WHERE item.track IS NULL)::BIGINT AS null_tracks,
       count(DISTINCT item.track.artists[1].uri) FILTER (WHERE item.track IS NOT NULL)::BIGINT AS primary_artists,
       COALESCE(sum(item.track.duration_ms), 0)::BIGINT AS total_duration_ms
FROM pos GROUP BY playlist_uri"""

ARTIST_ALBUM_LISTING_FLAT_SQL = f"""
WITH {_LISTING}
SELECT artist_uri, pos::INTEGER AS position, x.uri AS album_uri, x.album_type AS album_type,
       x.release_date AS release_date,
       (CASE WHEN x.available_markets IS NULL THEN NULL ELSE len(x.available_markets) END)::INTEGER AS market_count,
       COALESCE(list_contains(x.available_markets, 'US'), false) AS us_available
FROM listing"""

ARTIST_ALBUMS_CAPPED_SQL = f"""
WITH {_LISTING}
SELECT artist_uri, rk::INTEGER AS album_rank, x.uri AS album_uri, pos::INTEGER AS listing_position
FROM full_length WHERE rk <= 50"""

ALBUM_TRACKS_FLAT_SQL = """
SELECT album_uri, idx::INTEGER AS track_index, t.uri AS track_uri, t.name AS track_name,
       t.duration_ms AS duration_ms, t.track_number AS track_number
FROM (SELECT uri AS album_uri, unnest(tracks.items) AS t, unnest(range(len(tracks.items))) AS idx FROM albums)"""

ALBUM_LENGTHS_SQL = f"WITH {_lengths(False)} SELECT * FROM lengths"

ALBUM_LENGTHS_AS_WRITTEN_SQL = f"WITH {_lengths(True)} SELECT * FROM lengths"

ALBUM_LENGTH_TREND_SQL = f"""
WITH {_lengths(False)},
once AS (SELECT album_uri, any_value(year_released) AS year_released, any_value(album_length_ms) AS album_length_ms
         FROM lengths GROUP BY album_uri),
{_by_year("once")}"""

CATALOGUE_LENGTH_BY_YEAR_SQL = f"""
WITH {_DETAILS},
full_albums AS (SELECT * FROM details WHERE album_type = 'album'),
{_by_year("full_albums")}"""

ARTIST_ALBUM_LENGTH_SUMMARY_SQL = f"""
WITH {_lengths(False)},
once AS (SELECT artist_uri, album_uri, any_value(album_length_ms) AS len FROM lengths GROUP BY 1, 2)
SELECT artist_uri, count(*)::BIGINT AS albums, sum(len)::BIGINT AS total_length_ms,
       (sum(len) / count(*))::DOUBLE AS mean_length_ms
FROM once GROUP BY artist_uri"""

ALBUM_LENGTHS_CSV_SQL = f"""
WITH {_lengths(False)}
SELECT year_released AS "Year Released", album_length_ms AS "Album Length", album_name AS "Album Name",
       artist AS "Artist"
FROM lengths"""

ALBUM_RELEASE_DATE_VIOLATIONS_SQL = """
WITH d AS (
    SELECT uri, release_date,
           COALESCE(regexp_full_match(release_date, '[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?'), false) AS shaped,
           TRY_CAST(substr(release_date, 1, 4) AS INTEGER) AS y,
           TRY_CAST(substr(release_date, 6, 2) AS INTEGER) AS m,
           TRY_CAST(substr(release_date, 9, 2) AS INTEGER) AS dd
    FROM albums),
c AS (
    SELECT *, CASE WHEN m = 2 THEN (CASE WHEN (y % 4 = 0 AND y % 100 <> 0) OR y % 400 = 0 THEN 29 ELSE 28 END)
                   WHEN m IN (4, 6, 9, 11) THEN 30 ELSE 31 END AS month_days
    FROM d),
r AS (
    SELECT uri, release_date,
           CASE WHEN NOT shaped THEN 'format'
                WHEN length(release_date) >= 7 AND m NOT BETWEEN 1 AND 12 THEN 'format'
                WHEN length(release_date) = 10 AND dd NOT BETWEEN 1 AND month_days THEN 'format'
                WHEN substr(release_date, 1, 4) = '0000' THEN 'zero_year' END AS reason
    FROM c)
SELECT * FROM r WHERE reason IS NOT NULL"""

ALBUMS_LANDED_SQL = """
SELECT uri, name, album_type, release_date, label, popularity, artists, tracks FROM albums"""

PLAYLIST_PAGES_CONFLICTS_SQL = """
WITH p AS (
    SELECT playlist_uri, page_offset, fetched_at, CAST(to_json({'i': items}) AS VARCHAR) AS content FROM playlist_items
    UNION ALL
    SELECT playlist_uri, page_offset, fetched_at, CAST(to_json({'i': items}) AS VARCHAR) FROM playlist_items_refetched),
m AS (SELECT *, max(fetched_at) OVER (PARTITION BY playlist_uri, page_offset) AS latest FROM p)
SELECT playlist_uri, page_offset, count(*) AS copies, count(DISTINCT content) AS contents,
       list(fetched_at ORDER BY fetched_at) AS fetch_times,
       count(DISTINCT content) FILTER (fetched_at = latest) AS latest_contents
FROM m GROUP BY 1, 2 HAVING count(DISTINCT content) > 1"""

ALBUM_FETCH_LIST_SQL = f"""
WITH {_lengths(False)}
SELECT album_uri, count(DISTINCT artist_uri) AS artists
FROM kept WHERE artist_uri IN (SELECT artist_uri FROM primary_artists) AND album_uri NOT IN (SELECT uri FROM albums)
GROUP BY album_uri"""

PLAYLIST_ALBUM_EXPORT_SQL = f"""
SELECT e.year_released, e.album_length_ms, e.album_name, e.artist
FROM ({ALBUM_LENGTHS_SQL}) e
JOIN (SELECT DISTINCT uri FROM playlists WHERE name = 'best_blues_2021' AND registry = 'public') p ON p.uri = e.playlist_uri"""

_ALL_PAGES = """(SELECT playlist_uri, page_offset, fetched_at, items FROM playlist_items
    UNION ALL SELECT playlist_uri, page_offset, fetched_at, items FROM playlist_items_refetched)"""

ALBUM_LENGTHS_REFRESH_SQL = f"""
WITH before AS (WITH {_lengths(False)} SELECT * FROM lengths),
after AS (WITH {_lengths(False).replace("FROM playlist_items", f"FROM {_ALL_PAGES}")} SELECT * FROM lengths),
copies AS (
    SELECT playlist_uri, page_offset, fetched_at, CAST(to_json({{'i': items}}) AS VARCHAR) AS content, source
    FROM (SELECT *, 'first' AS source FROM playlist_items UNION ALL SELECT *, 'all' FROM {_ALL_PAGES})),
latest AS (SELECT *, max(fetched_at) OVER (PARTITION BY source, playlist_uri, page_offset) AS latest FROM copies),
held AS (
    SELECT playlist_uri FROM latest WHERE fetched_at = latest
    GROUP BY source, playlist_uri, page_offset HAVING count(DISTINCT content) > 1),
both_ AS (
    SELECT *, 'kept' AS change FROM before INTERSECT SELECT *, 'kept' FROM after
    UNION ALL (SELECT *, 'added' FROM (SELECT * FROM after EXCEPT SELECT * FROM before))
    UNION ALL (SELECT *, 'removed' FROM (SELECT * FROM before EXCEPT SELECT * FROM after)))
SELECT * FROM both_ WHERE playlist_uri NOT IN (SELECT playlist_uri FROM held)"""
