"""Declared schemas of the input and state tables."""

from __future__ import annotations

from pyspark.sql import types as T

FILM = T.StructType([
    T.StructField("film_name", T.StringType()),
    T.StructField("votes", T.LongType()),
    T.StructField("rating", T.DecimalType(3, 1)),
    T.StructField("filmid", T.StringType()),
])

ACTOR_FILMS = T.StructType([
    T.StructField("actor", T.StringType()),
    T.StructField("actorid", T.StringType()),
    T.StructField("film", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("votes", T.LongType()),
    T.StructField("rating", T.DecimalType(3, 1)),
    T.StructField("filmid", T.StringType()),
])

WEB_EVENTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("referrer", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
])

DEVICES = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("browser_type", T.StringType()),
    T.StructField("os_type", T.StringType()),
    T.StructField("device_type", T.StringType()),
])

ARTIST = T.StructType([T.StructField("uri", T.StringType()), T.StructField("name", T.StringType())])

PLAYLISTS = T.StructType([
    T.StructField("uri", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("registry", T.StringType()),
    T.StructField("owner_id", T.StringType()),
])

PLAYLIST_ITEMS = T.StructType([
    T.StructField("playlist_uri", T.StringType()),
    T.StructField("page_offset", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("added_at", T.TimestampNTZType()),
        T.StructField("track", T.StructType([
            T.StructField("uri", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("duration_ms", T.LongType()),
            T.StructField("artists", T.ArrayType(ARTIST)),
        ])),
    ]))),
])

ARTIST_ALBUMS = T.StructType([
    T.StructField("artist_uri", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("total", T.IntegerType()),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("uri", T.StringType()),
        T.StructField("album_type", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("available_markets", T.ArrayType(T.StringType())),
    ]))),
])

ALBUMS = T.StructType([
    T.StructField("uri", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("album_type", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("artists", T.ArrayType(ARTIST)),
    T.StructField("tracks", T.StructType([
        T.StructField("total", T.IntegerType()),
        T.StructField("items", T.ArrayType(T.StructType([
            T.StructField("uri", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("duration_ms", T.LongType()),
            T.StructField("track_number", T.IntegerType()),
            T.StructField("disc_number", T.IntegerType()),
        ]))),
    ])),
])

INPUTS = {
    "actor_films": ACTOR_FILMS,
    "web_events": WEB_EVENTS,
    "devices": DEVICES,
    "playlists": PLAYLISTS,
    "playlist_items": PLAYLIST_ITEMS,
    "artist_albums": ARTIST_ALBUMS,
    "albums": ALBUMS,
}

# State tables written by the jobs.
ACTORS = T.StructType([
    T.StructField("actor", T.StringType()),
    T.StructField("actorid", T.StringType()),
    T.StructField("current_year", T.IntegerType()),
    T.StructField("films", T.ArrayType(FILM)),
    T.StructField("quality_class", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
])

ACTORS_HISTORY = T.StructType([
    T.StructField("actor", T.StringType()),
    T.StructField("actorid", T.StringType()),
    T.StructField("quality_class", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("start_film_year", T.IntegerType()),
    T.StructField("end_film_year", T.IntegerType()),
    T.StructField("current_year", T.IntegerType()),
])

USER_DEVICES = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("browser_type", T.StringType()),
    T.StructField("device_activity_datelist", T.ArrayType(T.DateType())),
    T.StructField("date", T.DateType()),
])

HOSTS_CUMULATED = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("anchor_date", T.DateType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("metric_array", T.ArrayType(T.LongType())),
    T.StructField("date", T.DateType()),
])

HOST_ACTIVITY_REDUCED = T.StructType([
    T.StructField("month_start", T.DateType()),
    T.StructField("host", T.StringType()),
    T.StructField("daily_hits_array", T.ArrayType(T.LongType())),
    T.StructField("daily_unique_visitors", T.ArrayType(T.LongType())),
    T.StructField("date", T.DateType()),
])

QUALITY_CLASSES = ("star", "good", "average", "bad")
