"""Keyed merges of a stored table with new rows: the cumulative step and upserts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulo.functions.arrays import append_arrays
from cumulo.operators.keys import assert_valid_keys

IN_OLD = "_in_old"
IN_NEW = "_in_new"


def merge_snapshot(prev: DataFrame, delta: DataFrame, keys: list[str], rules: dict[str, Column],
                   only_if: Column | None = None) -> DataFrame:
    """Full outer join of the stored state ``prev`` with this period's ``delta`` on ``keys``.

    ``rules`` map each output column to an expression over ``old.<col>``,
    ``new.<col>`` and the presence flags ``old._in_old`` / ``new._in_new``.
    Keys come out coalesced.  Reduce ``delta`` to one row per key first, so a
    hot key costs one row in the join.  Rows of ``prev`` that do not meet the
    condition ``only_if`` match nothing and stay as they are.
    """
    old = prev.withColumn(IN_OLD, F.lit(True)).alias("old")
    new = delta.withColumn(IN_NEW, F.lit(True)).alias("new")
    if only_if is None:
        joined, key = new.join(old, on=keys, how="full"), F.col
    else:
        same_key = reduce(lambda a, b: a & b, [F.col(f"new.{k}") == F.col(f"old.{k}") for k in keys])
        joined = new.join(old, same_key & only_if, "full")
        key = lambda k: F.coalesce(F.col(f"new.{k}"), F.col(f"old.{k}")).alias(k)
    return joined.select(*[key(k) for k in keys], *[expr.alias(name) for name, expr in rules.items()])


def in_old() -> Column:
    return F.coalesce(F.col(f"old.{IN_OLD}"), F.lit(False))


def in_new() -> Column:
    return F.coalesce(F.col(f"new.{IN_NEW}"), F.lit(False))


def upsert(target: DataFrame, updates: DataFrame, keys: list[str], replace: tuple[str, ...] = (),
           append: tuple[str, ...] = (), replace_unless_null: tuple[str, ...] = (),
           matched_flag: str | None = None, check_keys: bool = True) -> DataFrame:
    """Insert new keys and update matched ones.

    On a match, ``replace`` columns take the incoming value (a NULL overwrites),
    ``replace_unless_null`` columns take it unless it is NULL, ``append``
    columns concatenate stored then incoming arrays, and other columns keep the
    stored value.  New keys take all incoming values.  Updates with a repeated
    or NULL key are rejected before anything is written.  ``matched_flag``
    names an optional boolean column, true on rows the updates touched.
    """
    if check_keys:
        assert_valid_keys(updates, keys, "updates")
    rules: dict[str, Column] = {}
    for name in [c for c in target.columns if c not in keys]:
        old, new = F.col(f"old.{name}"), F.col(f"new.{name}")
        if name in replace:
            rule = F.when(in_new(), new).otherwise(old)
        elif name in replace_unless_null:
            rule = F.when(in_new(), F.coalesce(new, old)).otherwise(old)
        elif name in append:
            rule = F.when(in_new() & in_old(), append_arrays(old, new)).when(in_new(), new).otherwise(old)
        else:
            rule = F.when(in_old(), old).otherwise(new)
        rules[name] = rule
    if matched_flag:
        rules[matched_flag] = in_new()
    return merge_snapshot(target, updates, keys, rules)
