"""Tables kept current by a stream: keyed aggregates, and events without repeats.

Both are tables of merged runs: a micro-batch adds a run, and runs are merged
as they gather, so neither reading a table nor its size on disk grows with the
number of batches.  Runs that were merged are deleted by the process that wrote
them; what a stopped process leaves behind is never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulo.plans.traffic import event_digest
from cumulo.sources.merged import MergedTable, newest_per_key
from cumulo.sources.schemas import WEB_EVENTS


class KeyedUpsertSink:
    """Per key, the value that a stream gave last.

    Each micro-batch of an update-mode aggregation carries the full current
    value of every key it changed.  A batch replayed after a failure runs
    again, which also restores the aggregation's own state, and its rows take
    the place of those of the first attempt: nothing is lost or applied twice.
    Without ``schema``, the table has that of the first batch.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: T.StructType | None = None):
        self.table = MergedTable(spark, root, schema, newest_per_key(*keys), remove_merged=True)

    def _with_schema(self, batch: DataFrame | None = None) -> MergedTable:
        if self.table.schema is None:
            stored = self.table.latest().get("schema")
            self.table.schema = T.StructType.fromJson(stored) if stored or batch is None else batch.schema
        return self.table

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        table = self._with_schema(batch)
        table.spark = batch.sparkSession
        table.add(batch, batch=batch_id, schema=table.schema.jsonValue())

    def current(self) -> DataFrame:
        return self._with_schema().read()


class DistinctEventSink:
    """Web events by day, each kept once however often and however late it arrives.

    Every event is stored with a digest of its row.  A batch reads only the
    digests of the days it touches, so neither the stream's state nor the work
    for a batch grows with the age of the table.
    """

    def __init__(self, spark: SparkSession, root: str):
        extra = [T.StructField("digest", T.BinaryType()), T.StructField("day", T.DateType())]
        self.table = MergedTable(spark, root, T.StructType(WEB_EVENTS.fields + extra), part="day", remove_merged=True)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.latest().get("batch", -1) >= batch_id:
            return  # replayed after its events were stored
        self.table.spark = batch.sparkSession
        events = batch.withColumn("digest", event_digest()).withColumn("day", F.to_date("event_time"))
        days = [row.day for row in events.select("day").distinct().collect()]
        new = events.dropDuplicates(["digest"]).join(self.table.read(days).select("digest"), "digest", "left_anti")
        self.table.add(new, batch=batch_id)

    def current(self) -> DataFrame:
        """All events so far, without repeats."""
        return self.table.read().select(*WEB_EVENTS.fieldNames())
