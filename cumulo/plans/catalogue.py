"""Music-catalogue jobs over landed nested records: playlists, artists' album listings, albums.

Pages of a playlist arrive as rows holding an array of items; a listing holds
an artist's albums in order; an album holds its tracks.  Flattening uses
``posexplode`` so positions survive, and per-row work on the arrays (album
length, the first-n cap of a listing, the market test) runs with higher-order
functions inside the row, without a shuffle.  The only shuffles are the page
de-duplication and the two equi-joins artist -> listing -> album.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulo.functions.arrays import sum_array
from cumulo.functions.dates import release_date_well_formed, release_year, release_year_text
from cumulo.session import new_run_dir
from cumulo.sources import fs
from cumulo.sources.schemas import ALBUMS, PLAYLIST_ITEMS
from cumulo.sources.store import VersionedTable
from cumulo.sources.tables import conform, read_table, table_path

FULL_LENGTH = "album"
DEFAULT_MARKET = "US"
LISTING_LIMIT = 50


# Playlists ---------------------------------------------------------------------------

def select_playlists(playlists: DataFrame, names: list[str] | None = None,
                     registry: str | None = None) -> DataFrame:
    """URIs of registered playlists, optionally only those with the given names or registry."""
    rows = playlists
    if names is not None:
        rows = rows.filter(F.col("name").isin(*names))
    if registry is not None:
        rows = rows.filter(F.col("registry") == registry)
    return rows.select(F.col("uri").alias("playlist_uri")).distinct()


def playlist_pages(items: DataFrame) -> DataFrame:
    """One row per ``(playlist_uri, page_offset)``: a page landed twice counts once, the latest fetch wins."""
    return items.groupBy("playlist_uri", "page_offset").agg(
        F.max_by("items", "fetched_at").alias("items"))


def playlist_positions(items: DataFrame) -> DataFrame:
    """One row per playlist position, NULL tracks included; the first artist is the primary one."""
    flat = playlist_pages(items).select(
        "playlist_uri", "page_offset", F.posexplode("items").alias("_i", "item"))
    track = F.col("item.track")
    first = F.get(track["artists"], 0)
    return flat.select(
        "playlist_uri", (F.col("page_offset") + F.col("_i")).cast("int").alias("position"),
        F.col("item.added_at").alias("added_at"), track["uri"].alias("track_uri"),
        track["name"].alias("track_name"), track["duration_ms"].alias("duration_ms"),
        first["uri"].alias("artist_uri"), first["name"].alias("artist_name"),
        F.when(track.isNull() | track["artists"].isNull(), F.lit(None)).otherwise(
            F.size(track["artists"])).cast("int").alias("artist_count"),
        track.isNull().alias("_no_track"))


def playlist_tracks_flat(items: DataFrame) -> DataFrame:
    """One row per playlist position with the track's fields and its first artist."""
    return playlist_positions(items).drop("_no_track")


def primary_artists(items: DataFrame, playlist_uris: DataFrame | None = None) -> DataFrame:
    """Distinct first-credited artists per playlist: the name at the highest position, the first position."""
    pos = playlist_positions(items)
    if playlist_uris is not None:
        pos = pos.join(playlist_uris, "playlist_uri", "left_semi")
    pos = pos.filter(~F.col("_no_track") & F.col("artist_uri").isNotNull())
    return pos.groupBy("playlist_uri", "artist_uri").agg(
        F.max_by("artist_name", "position").alias("artist_name"),
        F.min("position").cast("int").alias("first_position"))


def playlist_summary(items: DataFrame) -> DataFrame:
    """Per landed playlist: positions, missing tracks, distinct primary artists, total track time."""
    pos = playlist_positions(items)
    counts = pos.groupBy("playlist_uri").agg(
        F.countDistinct("position").cast("bigint").alias("items"),
        F.count(F.when(F.col("_no_track"), 1)).cast("bigint").alias("null_tracks"),
        F.countDistinct(F.when(~F.col("_no_track"), F.col("artist_uri"))).cast("bigint").alias("primary_artists"),
        F.coalesce(F.sum("duration_ms"), F.lit(0)).cast("bigint").alias("total_duration_ms"))
    # A playlist whose pages are all empty has no positions, but a row.
    return items.select("playlist_uri").distinct().join(counts, "playlist_uri", "left").na.fill(0)


def page_conflicts(items: DataFrame) -> DataFrame:
    """Playlist pages landed with differing content, with the fetch times of all their copies.

    ``latest_contents`` above 1 means that even the latest fetches disagree.
    Copies are first reduced to one row per content and time.
    """
    page = ["playlist_uri", "page_offset"]
    whole = items.select(*page, "fetched_at", F.struct("items").alias("content"))
    once = whole.groupBy(*page, "content", "fetched_at").agg(F.count(F.lit(1)).alias("n"))
    times = F.collect_list("fetched_at")
    pages = once.groupBy(*page).agg(
        F.sum("n").alias("copies"), F.countDistinct("content").alias("contents"), times.alias("_distinct"),
        F.sort_array(F.flatten(F.collect_list(F.array_repeat("fetched_at", F.col("n").cast("int"))))).alias("fetch_times"))
    latest = F.filter("_distinct", lambda t: t == F.array_max("_distinct"))
    return pages.filter(F.col("contents") > 1).select(
        *page, "copies", "contents", "fetch_times", F.size(latest).cast("bigint").alias("latest_contents"))


# Artist album listings ------------------------------------------------------------------

def _indexed_items(items: Column) -> Column:
    return F.transform(items, lambda x, i: F.struct(
        i.cast("int").alias("listing_position"), x["uri"].alias("album_uri"), x["album_type"].alias("album_type"),
        x["release_date"].alias("release_date"), x["available_markets"].alias("available_markets")))


def capped_albums(items: Column, n: int = LISTING_LIMIT) -> Column:
    """The first ``n`` full-length albums of a listing, each with its index among all items."""
    albums = F.filter(_indexed_items(items), lambda x: x["album_type"] == FULL_LENGTH)
    return F.slice(albums, 1, n)


def _in_market(markets: Column, market: str) -> Column:
    return F.coalesce(F.array_contains(markets, market), F.lit(False))


def artist_album_listing_flat(listings: DataFrame) -> DataFrame:
    """One row per artist and listing position with the album's type, date and markets."""
    flat = listings.select("artist_uri", F.posexplode("items").alias("position", "x"))
    markets = F.col("x.available_markets")
    return flat.select(
        "artist_uri", F.col("position").cast("int"), F.col("x.uri").alias("album_uri"),
        F.col("x.album_type").alias("album_type"), F.col("x.release_date").alias("release_date"),
        F.when(markets.isNull(), F.lit(None)).otherwise(F.size(markets)).cast("int").alias("market_count"),
        _in_market(markets, DEFAULT_MARKET).alias("us_available"))


def artist_albums_capped(listings: DataFrame, n: int = LISTING_LIMIT) -> DataFrame:
    """Per artist, the first ``n`` full-length albums in listing order, ranked 1..n."""
    kept = listings.select("artist_uri", F.posexplode(capped_albums(F.col("items"), n)).alias("_r", "a"))
    return kept.select("artist_uri", (F.col("_r") + 1).cast("int").alias("album_rank"),
                       F.col("a.album_uri").alias("album_uri"), F.col("a.listing_position").alias("listing_position"))


def kept_listing_items(listings: DataFrame, market: str = DEFAULT_MARKET, n: int = LISTING_LIMIT,
                       as_written: bool = False) -> DataFrame:
    """Listing items kept for the album extract: capped full-length albums available in ``market``.

    ``as_written`` gives the literal form of the extract, whose market test
    reads only the first capped album and so keeps all of them or none.
    """
    capped = capped_albums(F.col("items"), n)
    if as_written:
        kept = F.when(_in_market(F.get(capped, 0)["available_markets"], market), capped).otherwise(
            F.slice(capped, 1, 0))
    else:
        kept = F.filter(capped, lambda x: _in_market(x["available_markets"], market))
    return listings.select("artist_uri", F.explode(kept).alias("a")).select(
        "artist_uri", F.col("a.listing_position").alias("listing_position"), F.col("a.album_uri").alias("album_uri"))


# Albums -----------------------------------------------------------------------------------

def album_details(albums: DataFrame) -> DataFrame:
    """Per album: release year text, total length (NULL durations count 0), name and first artist."""
    return albums.select(
        F.col("uri").alias("album_uri"), "album_type", "release_date",
        release_year_text(F.col("release_date")).alias("year_released"),
        sum_array(F.col("tracks.items.duration_ms")).alias("album_length_ms"),
        F.col("name").alias("album_name"), F.get(F.col("artists"), 0)["name"].alias("artist"))


def album_tracks_flat(albums: DataFrame) -> DataFrame:
    """One row per album track with its index and fields as landed."""
    flat = albums.select(F.col("uri").alias("album_uri"), F.posexplode("tracks.items").alias("track_index", "t"))
    return flat.select("album_uri", F.col("track_index").cast("int"), F.col("t.uri").alias("track_uri"),
                       F.col("t.name").alias("track_name"), F.col("t.duration_ms").alias("duration_ms"),
                       F.col("t.track_number").alias("track_number"))


def album_lengths(items: DataFrame, playlists: DataFrame, listings: DataFrame, albums: DataFrame,
                  market: str = DEFAULT_MARKET, n: int = LISTING_LIMIT, as_written: bool = False,
                  playlist: str | None = None, registry: str | None = None) -> DataFrame:
    """One row per registered playlist, primary artist and kept album, with year and length.

    ``playlist`` and ``registry`` keep only the playlists of that name and registry.

    Artists are reduced to distinct ``(playlist, artist)`` pairs before the
    joins, listings are trimmed in place, and album details are projected to
    six columns before meeting the (much smaller) artist side.
    """
    chosen = select_playlists(playlists, None if playlist is None else [playlist], registry)
    artists = primary_artists(items, chosen).select("playlist_uri", "artist_uri")
    kept = kept_listing_items(listings, market, n, as_written)
    details = album_details(albums).drop("album_type", "release_date")
    return artists.join(kept, "artist_uri").join(details, "album_uri").select(
        "playlist_uri", "artist_uri", "listing_position", "album_uri", "year_released", "album_length_ms",
        "album_name", "artist")


def albums_to_fetch(items: DataFrame, playlists: DataFrame, listings: DataFrame, albums: DataFrame,
                    market: str = DEFAULT_MARKET, n: int = LISTING_LIMIT) -> DataFrame:
    """Albums that the extract needs but that never landed, with the number of artists that need them."""
    artists = primary_artists(items, select_playlists(playlists)).select("artist_uri").distinct()
    needed = artists.join(kept_listing_items(listings, market, n), "artist_uri").filter(F.col("album_uri").isNotNull())
    missing = needed.join(albums.select(F.col("uri").alias("album_uri")), "album_uri", "left_anti")
    return missing.groupBy("album_uri").agg(F.countDistinct("artist_uri").alias("artists"))


def length_by_year(albums_with_length: DataFrame, year_text: str = "year_released") -> DataFrame:
    """Album count and mean length per release year, with the least-squares slope over all albums.

    Years that are not four digits or are 0000 are left out.  The slope is
    fitted on per-year sums (count, sum of lengths), centred on the overall
    means for numerical stability; the year table is small (one row per
    distinct year), so the totals are a window over it.
    """
    dated = albums_with_length.select(release_year(F.col(year_text)).alias("release_year"),
                                      "album_length_ms").filter(F.col("release_year").isNotNull())
    per_year = dated.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("albums"), F.sum(F.col("album_length_ms").cast("double")).alias("_sy"))
    everything = Window.partitionBy(F.lit(0))
    n_all = F.sum("albums").over(everything)
    x_bar = F.sum(F.col("albums") * F.col("release_year")).over(everything) / n_all
    y_bar = F.sum("_sy").over(everything) / n_all
    centred = per_year.select("*", x_bar.alias("_xb"), y_bar.alias("_yb"))
    dx = F.col("release_year") - F.col("_xb")
    sxy = F.sum(dx * (F.col("_sy") - F.col("albums") * F.col("_yb"))).over(everything)
    sxx = F.sum(F.col("albums") * dx * dx).over(everything)
    distinct_years = F.count(F.lit(1)).over(everything)
    slope = F.when(distinct_years >= 2, sxy / sxx)
    return centred.select(
        F.col("release_year").cast("int"), F.col("albums").cast("bigint"),
        (F.col("_sy") / F.col("albums")).cast("double").alias("mean_length_ms"),
        slope.cast("double").alias("slope_ms_per_year"))


def album_length_trend(lengths: DataFrame) -> DataFrame:
    """Length trend over the distinct albums reached from the playlists, each counted once."""
    albums_once = lengths.groupBy("album_uri").agg(
        F.first("year_released").alias("year_released"), F.first("album_length_ms").alias("album_length_ms"))
    return length_by_year(albums_once)


def full_length_albums(albums: DataFrame) -> DataFrame:
    """Album details of the albums of type 'album'."""
    return album_details(albums).filter(F.col("album_type") == FULL_LENGTH)


def catalogue_length_by_year(albums: DataFrame) -> DataFrame:
    """Album count, mean length and the overall slope per release year, whole catalogue."""
    return length_by_year(full_length_albums(albums))


def album_length_percentiles_approx(albums: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of album length per release year (rank error ~1/accuracy)."""
    dated = full_length_albums(albums).select(
        release_year(F.col("year_released")).alias("release_year"), "album_length_ms").filter(
        F.col("release_year").isNotNull())
    q = F.percentile_approx("album_length_ms", [0.5, 0.9], accuracy)
    return dated.groupBy("release_year").agg(F.count(F.lit(1)).alias("albums"), q.alias("_q")).select(
        F.col("release_year").cast("int"), F.col("albums").cast("bigint"),
        F.col("_q")[0].cast("bigint").alias("p50_length_ms"), F.col("_q")[1].cast("bigint").alias("p90_length_ms"))


def artist_album_length_summary(lengths: DataFrame) -> DataFrame:
    """Per primary artist: distinct kept albums, their total and mean length."""
    per_album = lengths.groupBy("artist_uri", "album_uri").agg(F.first("album_length_ms").alias("len"))
    return per_album.groupBy("artist_uri").agg(
        F.count(F.lit(1)).cast("bigint").alias("albums"), F.sum("len").cast("bigint").alias("total_length_ms")
    ).select("artist_uri", "albums", "total_length_ms",
             (F.col("total_length_ms") / F.col("albums")).cast("double").alias("mean_length_ms"))


def release_date_violations(albums: DataFrame) -> DataFrame:
    """Albums whose release date is malformed ('format') or has year 0000 ('zero_year')."""
    ok = release_date_well_formed(F.col("release_date"))
    reason = F.when(~ok, F.lit("format")).when(F.substring("release_date", 1, 4) == "0000", F.lit("zero_year"))
    return albums.select("uri", "release_date", reason.alias("reason")).filter(F.col("reason").isNotNull())


# Landing JSON records and exporting CSV --------------------------------------------------------

_CORRUPT = "_corrupt_record"


def _has_declared_form(value: Column, declared: T.DataType) -> Column:
    """Whether a JSON value is text, a list or an object wherever the declared type says so; null fits anywhere."""
    kind = F.schema_of_variant(value)
    none = value.isNull() | (kind == "VOID")
    if isinstance(declared, T.StructType):
        fits = kind.startswith("OBJECT")
        for field in declared.fields:
            fits &= _has_declared_form(F.try_variant_get(value, f"$.{field.name}", "variant"), field.dataType)
        return none | fits
    if isinstance(declared, T.ArrayType):
        items = F.try_variant_get(value, "$", "array<variant>")
        return none | (kind.startswith("ARRAY") & F.forall(items, lambda x: _has_declared_form(x, declared.elementType)))
    return none | (kind == "STRING") if isinstance(declared, T.StringType) else F.lit(True)


def land_json(spark: SparkSession, json_path: str, schema: T.StructType, out_dir: str) -> DataFrame:
    """Read JSON lines under a declared schema (never inferred) into a landed table.

    A record that does not parse, or whose values do not fit the declared
    types at any depth, goes whole to a quarantine table; only the others are
    landed.  Both outputs are written, and the landed table is read back.
    """
    declared = T.StructType(schema.fields + [T.StructField(_CORRUPT, T.StringType())])
    lines = spark.read.text(json_path).filter(F.trim("value") != "")
    parsed = F.from_json("value", declared, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT})
    # The parser turns any value into text where text is declared, so its form is checked on the JSON itself.
    formed = F.try_parse_json("value")
    raw = lines.select("value", parsed.alias("row"), (
        formed.isNotNull() & _has_declared_form(formed, schema)).alias("formed"))
    fits = F.col("formed") & F.col("row").isNotNull() & F.col(f"row.{_CORRUPT}").isNull()
    quarantine = VersionedTable(spark, f"{out_dir}/quarantine")
    # The parsed row is carried along whole: the parser checks only the fields a query uses,
    # so pruning them would let a bad nested value through.
    quarantine.commit(raw.filter(~fits).select(
        F.col("value").alias("record"), F.lit("does not parse or fit the declared schema").alias("reason"),
        F.struct(*[F.col(f"row.{name}") for name in schema.fieldNames()]).alias("partial")), "all")
    store = VersionedTable(spark, f"{out_dir}/landed", schema)
    store.commit(raw.filter(fits).select(*[F.col(f"row.{name}") for name in schema.fieldNames()]), "all")
    return store.read("all")


CSV_HEADER = ["Year Released", "Album Length", "Album Name", "Artist"]

# Options that make Spark's CSV writer produce what Python's default csv dialect does:
# quotes doubled inside quoted fields, CRLF line ends, no trimming.  An empty string is written
# as "" and NULL as nothing, so that both read back as they were.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "lineSep": "\r\n",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "quoteAll": "false",
}


def album_csv_rows(lengths: DataFrame) -> DataFrame:
    """The four export columns, named as in the CSV header."""
    return lengths.select(F.col("year_released").alias(CSV_HEADER[0]),
                          F.col("album_length_ms").alias(CSV_HEADER[1]),
                          F.col("album_name").alias(CSV_HEADER[2]), F.col("artist").alias(CSV_HEADER[3]))


def write_album_csv(lengths: DataFrame, path: str) -> None:
    """Write the four-column album export; any Hadoop file-system URI works (``file:``, ``s3a:``, ...)."""
    album_csv_rows(lengths).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def publish_album_csv(lengths: DataFrame, path: str) -> None:
    """Write the album export of a few playlists as one file, replacing an earlier one in a single step.

    Readers of ``path`` see the old file or the new one, also if the job stops halfway.
    """
    spark, draft = lengths.sparkSession, f"{path}.{uuid.uuid4().hex[:8]}.draft"
    write_album_csv(lengths.coalesce(1), draft)
    fs.move(spark, fs.files(spark, draft, ".csv")[0], path, replace=True)
    fs.remove_own(spark, draft)


def read_album_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an album export written by :func:`write_album_csv` back under its declared columns."""
    schema = (f"`{CSV_HEADER[0]}` string, `{CSV_HEADER[1]}` bigint, `{CSV_HEADER[2]}` string, "
              f"`{CSV_HEADER[3]}` string")
    # Names may hold line ends, so a record can span lines; the parser then finds the line ends itself.
    # NULL is told from "" only if it has a value of its own while parsing.
    options = {name: value for name, value in CSV_OPTIONS.items() if name != "lineSep"}
    return spark.read.options(**options, multiLine="true", nullValue="\0").schema(schema).csv(path)


# Entry points over a folder of input tables -------------------------------------------------------

def _lengths(spark: SparkSession, data_dir: str, **choices) -> DataFrame:
    return album_lengths(read_table(spark, data_dir, "playlist_items"), read_table(spark, data_dir, "playlists"),
                         read_table(spark, data_dir, "artist_albums"), read_table(spark, data_dir, "albums"),
                         **choices)


def run_playlist_primary_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct primary artists of every registered playlist."""
    items = read_table(spark, data_dir, "playlist_items")
    return primary_artists(items, select_playlists(read_table(spark, data_dir, "playlists")))


def run_album_lengths(spark: SparkSession, data_dir: str, playlist: str | None = None,
                      registry: str | None = None) -> DataFrame:
    """Registered playlists' primary artists' US-available albums with year and length."""
    return _lengths(spark, data_dir, playlist=playlist, registry=registry)


def run_album_lengths_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The album extract in its literal form: the market test reads only the first album."""
    return _lengths(spark, data_dir, as_written=True)


def run_album_length_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Album count and mean length per release year over the albums the playlists lead to."""
    return album_length_trend(_lengths(spark, data_dir))


def run_artist_album_length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per primary artist: kept albums, their total and mean length."""
    return artist_album_length_summary(_lengths(spark, data_dir))


def run_playlist_tracks_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed playlist pages flattened to one row per position."""
    return playlist_tracks_flat(read_table(spark, data_dir, "playlist_items"))


def run_playlist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed playlist: positions, missing tracks, primary artists and total time."""
    return playlist_summary(read_table(spark, data_dir, "playlist_items"))


def run_playlist_pages_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages whose copies disagree, over the first landing and the repeated one."""
    pages = [conform(spark.read.parquet(table_path(data_dir, name)), PLAYLIST_ITEMS)
             for name in ("playlist_items", "playlist_items_refetched")]
    return page_conflicts(pages[0].unionByName(pages[1]))


def run_album_fetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Albums that the playlists' extract needs but whose details never landed."""
    return albums_to_fetch(*(read_table(spark, data_dir, name)
                             for name in ("playlist_items", "playlists", "artist_albums", "albums")))


def run_artist_album_listing_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist album listings flattened to one row per listing position."""
    return artist_album_listing_flat(read_table(spark, data_dir, "artist_albums"))


def run_artist_albums_capped(spark: SparkSession, data_dir: str, n: int = LISTING_LIMIT) -> DataFrame:
    """Per artist, the first ``n`` full-length albums in listing order."""
    return artist_albums_capped(read_table(spark, data_dir, "artist_albums"), n)


def run_album_tracks_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Album details flattened to one row per track."""
    return album_tracks_flat(read_table(spark, data_dir, "albums"))


def run_catalogue_length_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Album count and mean length per release year over the whole catalogue, with the slope."""
    return catalogue_length_by_year(read_table(spark, data_dir, "albums"))


def run_album_length_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile album length per release year."""
    return album_length_percentiles_approx(read_table(spark, data_dir, "albums"))


def run_album_release_date_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violating albums, written to a quarantine table and read back from it."""
    store = VersionedTable(spark, f"{new_run_dir(spark, 'album_release_date_violations')}/quarantine")
    store.commit(release_date_violations(read_table(spark, data_dir, "albums")), "all")
    return store.read("all")


def run_album_lengths_csv(spark: SparkSession, data_dir: str, path: str | None = None, playlist: str | None = None,
                          registry: str | None = None) -> DataFrame:
    """The album export written as CSV and read back, the file a downstream warehouse loads.

    It goes to ``path``, a new folder at any URI that Spark can write to, or to a folder of this run.
    """
    path = path or f"{new_run_dir(spark, 'album_lengths_csv')}/album_lengths.csv"
    write_album_csv(_lengths(spark, data_dir, playlist=playlist, registry=registry), path)
    return read_album_csv(spark, path)


def run_playlist_album_export(spark: SparkSession, data_dir: str, playlist: str = "best_blues_2021", registry: str = "public",
                              path: str | None = None) -> DataFrame:
    """The album export of the playlists with one name, written as a CSV file to ``path`` and read back.

    A playlist that is not registered under exactly this name is an error, and
    leaves an earlier export as it is.
    """
    if select_playlists(read_table(spark, data_dir, "playlists"), [playlist], registry).isEmpty():
        raise LookupError(f"no playlist {playlist!r} in registry {registry!r}")
    path = path or f"{new_run_dir(spark, 'playlist_album_export')}/albums.csv"
    publish_album_csv(_lengths(spark, data_dir, playlist=playlist, registry=registry), path)
    return read_album_csv(spark, path).toDF("year_released", "album_length_ms", "album_name", "artist")


def run_land_albums_json(spark: SparkSession, json_path: str, out_dir: str) -> DataFrame:
    """Land album detail records delivered as JSON lines at ``json_path``."""
    return land_json(spark, json_path, ALBUMS, out_dir)
