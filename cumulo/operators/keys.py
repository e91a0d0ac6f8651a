"""Primary-key checks for tables written without a database to enforce them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyViolationError(ValueError):
    """Rows share a key, or a key column is NULL."""


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys carried by more than one row or holding a NULL, with their row counts."""
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("null_key", null_key)
            .filter((F.col("copies") > 1) | F.col("null_key")))


def assert_valid_keys(df: DataFrame, keys: list[str], what: str = "rows") -> None:
    """Fail when ``df`` has a repeated or NULL key; the check is one aggregation."""
    bad = key_violations(df, keys).limit(5).collect()
    if bad:
        sample = [tuple(r[k] for k in keys) + (r["copies"],) for r in bad]
        raise KeyViolationError(f"{what}: repeated or NULL keys {keys}, e.g. {sample}")
