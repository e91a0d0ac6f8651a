"""Array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def append_arrays(old: Column, new: Column) -> Column:
    """``old`` followed by ``new``; a NULL side yields the other side.

    Spark's ``concat`` returns NULL as soon as one input is NULL.
    """
    return F.coalesce(F.concat(old, new), old, new)


def sum_array(arr: Column) -> Column:
    """Sum of a bigint array, NULL elements counting 0; 0 for a NULL or empty array.

    Pass a field path such as ``tracks.items.duration_ms`` rather than a lambda
    over the structs, so the scan reads only that nested field.
    """
    zero = F.lit(0).cast("bigint")
    return F.coalesce(F.aggregate(arr, zero, lambda acc, x: acc + F.coalesce(x, zero)), zero)


def dense_by_day(entries: Column, start: Column, end: Column, value: str) -> Column:
    """Array with one element per day ``start..end`` from an array of ``(day, value)`` structs.

    Days missing from ``entries`` give 0; an empty range gives an empty array.
    """
    lookup = F.map_from_entries(F.transform(entries, lambda e: F.struct(e["day"], e[value])))
    days = F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))
    return F.transform(days, lambda d: F.coalesce(F.element_at(lookup, d), F.lit(0).cast("bigint")))
