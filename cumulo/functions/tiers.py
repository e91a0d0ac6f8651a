"""Threshold classes with an exact decimal decision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cumulo.sources.schemas import QUALITY_CLASSES

# Lower bounds of the quality classes, all strict: a mean above 8 is star,
# above 7 good, above 6 average, anything else bad.
QUALITY_BOUNDS = ((8, "star"), (7, "good"), (6, "average"))
QUALITY_FALLBACK = "bad"


def quality_class(rating_sum: Column, rated_count: Column) -> Column:
    """Class of the mean ``rating_sum / rated_count``; NULL when nothing is rated.

    ``mean > bound`` is decided as ``sum > bound * count`` on the exact decimal
    sum, so a mean of exactly 8 is good and never rounds across a bound.
    """
    expr = F.when(rated_count.isNull() | (rated_count == 0), F.lit(None).cast("string"))
    for bound, label in QUALITY_BOUNDS:
        expr = expr.when(rating_sum > rated_count * F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(QUALITY_FALLBACK))


def checked_quality_class(c: Column) -> Column:
    """Pass a class label through, failing the job on a label outside the domain."""
    return F.when(c.isNull() | c.isin(*QUALITY_CLASSES), c).otherwise(
        F.raise_error(F.concat(F.lit("unknown quality_class: "), c)).cast("string"))
