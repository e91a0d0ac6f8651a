"""The album extract as a stored table that follows its playlists when their pages are fetched again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulo.plans.catalogue import album_lengths, page_conflicts, primary_artists, select_playlists
from cumulo.session import new_run_dir
from cumulo.sources.merged import MergedTable, newest_per_key
from cumulo.sources.schemas import PLAYLIST_ITEMS
from cumulo.sources.tables import conform, read_table, table_path

KEY = ["playlist_uri", "artist_uri", "listing_position"]
LENGTHS = T.StructType([
    T.StructField("playlist_uri", T.StringType()), T.StructField("artist_uri", T.StringType()),
    T.StructField("listing_position", T.IntegerType()), T.StructField("album_uri", T.StringType()),
    T.StructField("year_released", T.StringType()), T.StructField("album_length_ms", T.LongType()),
    T.StructField("album_name", T.StringType()), T.StructField("artist", T.StringType())])
VALUES = LENGTHS.fieldNames()[3:]


class AlbumExtract:
    """Album lengths by playlist, with what became of each row: ``kept``, ``added`` or ``removed``.

    A refresh works out again only playlists whose primary artists are no
    longer those stored.  A playlist is held back once copies of one of its
    pages, fetched at the same latest time, disagree: nobody can tell which is
    right, so its stored rows stay as they are.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.rows = MergedTable(spark, f"{root}/rows", T.StructType([*LENGTHS.fields, T.StructField("change", T.StringType())]), newest_per_key(*KEY))
        self.artists = MergedTable(spark, f"{root}/artists", T.StructType([
            T.StructField("playlist_uri", T.StringType()), T.StructField("artists", T.ArrayType(T.StringType()))]), newest_per_key("playlist_uri"))
        self.held = MergedTable(spark, f"{root}/held", T.StructType([T.StructField("playlist_uri", T.StringType())]), DataFrame.distinct)

    def refresh(self, items: DataFrame, playlists: DataFrame, listings: DataFrame, albums: DataFrame) -> None:
        """Bring the extract up to date with all landed copies of the playlists' pages.

        The first call stores the extract.  A call that was stopped is finished
        by the next, and one without news changes no row.
        """
        first = not self.artists.log.newest()
        conflicts = page_conflicts(items).filter(F.col("latest_contents") > 1).select("playlist_uri").distinct()
        held = conflicts.join(self.held.read(), "playlist_uri", "left_anti")
        if not held.isEmpty():
            self.held.add(held)
        now = primary_artists(items, select_playlists(playlists)).groupBy("playlist_uri").agg(F.sort_array(F.collect_set("artist_uri")).alias("artists"))
        before = self.artists.read().withColumnRenamed("artists", "before")
        news = now.join(before, "playlist_uri", "full").filter(~F.col("artists").eqNullSafe(F.col("before"))).drop("before")
        if not first:
            news = news.join(self.held.read(), "playlist_uri", "left_anti")
        path = f"{new_run_dir(self.spark, 'album-extract')}/changed"
        news.write.parquet(path)
        news = self.spark.read.schema(self.artists.schema).parquet(path)
        if news.isEmpty():
            return
        lengths = album_lengths(items.join(news, "playlist_uri", "left_semi"), playlists, listings, albums)
        stored = self.rows.read().filter(F.col("change") != "removed").join(news, "playlist_uri", "left_semi")
        new, old = F.struct(*[F.col(f"new.{c}") for c in VALUES]), F.struct(*[F.col(f"old.{c}") for c in VALUES])
        both = lengths.withColumn("here", F.lit(True)).alias("new").join(stored.withColumn("here", F.lit(True)).alias("old"), KEY, "full")
        changed = both.filter(F.col("new.here").isNull() | F.col("old.here").isNull() | (new != old))
        self.rows.add(changed.select(
            *KEY, *[F.when(F.col("new.here"), F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in VALUES],
            F.when(F.col("new.here").isNull(), "removed").otherwise("kept" if first else "added").alias("change")))
        self.artists.add(news)

    def current(self) -> DataFrame:
        """All rows but those of playlists held back."""
        return self.rows.read().join(self.held.read(), "playlist_uri", "left_anti")


def run_album_lengths_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The album extract after playlist pages were fetched again, with the albums that came and went."""
    others = [read_table(spark, data_dir, name) for name in ("playlists", "artist_albums", "albums")]
    items = read_table(spark, data_dir, "playlist_items")
    refetched = conform(spark.read.parquet(table_path(data_dir, "playlist_items_refetched")), PLAYLIST_ITEMS)
    extract = AlbumExtract(spark, new_run_dir(spark, "album_lengths_refresh"))
    extract.refresh(items, *others)
    extract.refresh(items.unionByName(refetched), *others)
    return extract.current()
