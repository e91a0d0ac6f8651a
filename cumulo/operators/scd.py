"""Type-2 slowly changing dimensions: one-job backfill and one-period increment."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulo.operators.merge import IN_NEW, IN_OLD, merge_snapshot


def _all(conds):
    return reduce(lambda a, b: a & b, conds)


def scd2_backfill(segments: DataFrame, keys: list[str], tracked: list[str], start: str = "start",
                  end: str = "end", break_on_gap: bool = True) -> DataFrame:
    """Collapse runs of equal tracked values into inclusive ``[start, end]`` ranges.

    ``segments`` holds per key non-overlapping periods ``[start, end]`` (a
    snapshot per period is the case ``start == end``).  Consecutive segments
    with null-safe equal tracked values merge into one streak; a gap between
    them ends the streak unless ``break_on_gap`` is false.  Streaks are
    numbered 1, 2, ... per key in ``streak_identifier``.  The window and the
    aggregate share one shuffle on the keys.
    """
    w = Window.partitionBy(*keys).orderBy(start)
    same = _all([F.col(t).eqNullSafe(F.lag(t).over(w)) for t in tracked])
    first = F.lag(start).over(w).isNull()
    starts = first | ~same
    if break_on_gap:
        starts = starts | (F.lag(end).over(w) + 1 != F.col(start))
    flagged = segments.withColumn("_starts", starts.cast("int"))
    numbered = flagged.withColumn(
        "streak_identifier",
        F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    return (numbered.groupBy(*keys, "streak_identifier")
            .agg(*[F.first(t).alias(t) for t in tracked],
                 F.min(start).alias(start), F.max(end).alias(end)))


BRANCHES = ("closed", "unchanged", "changed_old", "changed_new", "new", "carried")


def scd2_increment(history: DataFrame, current: DataFrame, keys: list[str], tracked: list[str],
                   period: int, start: str = "start_film_year", end: str = "end_film_year",
                   with_branch: bool = False) -> DataFrame:
    """Advance a type-2 history held as of ``period - 1`` by the snapshot of ``period``.

    Rows that ended before ``period - 1`` are kept as they are.  The open row
    of each key (ending at ``period - 1``) meets the key's current values in a
    single full outer join: equal values (null-safe) extend it to ``period``;
    a change keeps it and adds a ``period..period`` row; a key first seen gets
    a new row; a key missing now keeps its open row.  ``with_branch`` adds a
    ``branch`` column naming how each row arose.
    """
    types = dict(current.dtypes)
    row_type = f"struct<{','.join(f'`{t}`:{types[t]}' for t in tracked)},`{start}`:int,`{end}`:int,branch:string>"

    # As SQL text: put together from columns, this takes as long as a small step's join.
    def row(side, first, last, branch):
        return f"struct({', '.join(f'{side}.`{t}`' for t in tracked)}, int({first}), int({last}), '{branch}')"

    same = " AND ".join(f"new.`{t}` <=> old.`{t}`" for t in tracked)
    began, ended = f"old.`{start}`", f"old.`{end}`"
    is_open = F.expr(f"{ended} = {period - 1}")
    rows = F.expr(f"""cast(CASE
        WHEN new.{IN_NEW} AND old.{IN_OLD} AND {same} THEN array({row("new", began, period, "unchanged")})
        WHEN new.{IN_NEW} AND old.{IN_OLD} THEN array({row("old", began, ended, "changed_old")}, {row("new", period, period, "changed_new")})
        WHEN new.{IN_NEW} THEN array({row("new", period, period, "new")})
        WHEN {ended} = {period - 1} THEN array({row("old", began, ended, "carried")})
        ELSE array({row("old", began, ended, "closed")}) END AS array<{row_type}>)""")
    # Ended rows meet nothing, so they pass through the same join as they are.
    merged = merge_snapshot(history.select(*keys, *tracked, start, end), current.select(*keys, *tracked), keys,
                            {"_rows": rows}, only_if=is_open)
    out = merged.select(*keys, F.inline("_rows")).withColumn("current_year", F.lit(period).cast("int"))
    cols = [*keys, *tracked, start, end, "current_year"] + (["branch"] if with_branch else [])
    return out.select(*cols)
