"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ["actor_films", "web_events", "devices", "playlists", "playlist_items",
          "playlist_items_refetched", "artist_albums", "albums"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, places) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return repr(row)


def spark_rows(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=_key)


def duck_rows(data_dir: str, sql: str):
    con = duck(data_dir)
    try:
        return sorted((norm(tuple(r)) for r in con.execute(sql).fetchall()), key=_key)
    finally:
        con.close()


def assert_same(df, data_dir: str, sql: str, places: int = 6):
    got, want = spark_rows(df), duck_rows(data_dir, sql)
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; missing e.g. {missing}; unexpected e.g. {extra}")
