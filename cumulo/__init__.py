"""cumulo: history-keeping analytics tables on Spark.

The library builds cumulative snapshots (advanced one period at a time or
backfilled in one job), type-2 slowly changing dimensions, activity date lists
and bitmasks, array-packed daily and monthly metrics, keyed upserts, and flat
reports over nested music-catalogue records.  Every job is a DataFrame
transformation made of built-in Spark expressions.
"""

__version__ = "0.1.0"
