"""Continuous versions of the traffic loads, fed by a stream of web events.

Progress lives in the query's checkpoint folder; results go to merged
tables through :class:`KeyedUpsertSink` or Spark's exactly-once file sink, so
a query stopped at any point restarts from its checkpoint without losing or
repeating events.  No watermark drops late events: they count by event time
however late they arrive, so the aggregation state is one entry per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cumulo.plans.traffic import device_browsers
from cumulo.session import new_run_dir
from cumulo.sources.schemas import WEB_EVENTS
from cumulo.sources.tables import read_table, table_path
from cumulo.streaming.sinks import DistinctEventSink, KeyedUpsertSink


def event_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Web events arriving as Parquet files in ``folder``, read under the declared schema."""
    reader = spark.readStream.schema(WEB_EVENTS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def user_devices_datelists(stream: DataFrame, device_rows: DataFrame) -> DataFrame:
    """Running distinct active dates per ``(user_id, browser_type)``; the devices are a static lookup."""
    act = (stream.filter(F.col("user_id").isNotNull() & F.col("device_id").isNotNull())
           .select("user_id", "device_id", F.to_date("event_time").alias("date_active"))
           .join(device_browsers(device_rows), "device_id"))
    return act.groupBy(F.col("user_id").cast("string").alias("user_id"), "browser_type").agg(
        F.array_sort(F.collect_set("date_active")).alias("device_activity_datelist"))


def host_day_hits(stream: DataFrame) -> DataFrame:
    """Running hit count per host and day."""
    return (stream.filter(F.col("host").isNotNull())
            .groupBy("host", F.to_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("hits")))


def start_batches(stream: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint: str,
                  available_now: bool = True, output_mode: str = "append") -> StreamingQuery:
    """Start a stream whose micro-batches go to ``write_batch``."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_keyed(aggregate: DataFrame, sink: KeyedUpsertSink, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Start an update-mode aggregation writing into a keyed upsert sink."""
    return start_batches(aggregate, sink.write_batch, checkpoint, available_now, "update")


def dedup_events(stream: DataFrame, watermark: str) -> DataFrame:
    """Drop double-logged events (rows equal in every column) that arrive within ``watermark`` of each other.

    Events that arrive later than the watermark are dropped as well, so use it
    only when such late events may be lost.
    """
    # Watermarks need a zoned timestamp; event times carry none, so read them in the session zone.
    marked = stream.withColumn("_event_ts", F.col("event_time").cast("timestamp"))
    return (marked.withWatermark("_event_ts", watermark).dropDuplicatesWithinWatermark(WEB_EVENTS.fieldNames())
            .drop("_event_ts"))


def start_dedup(stream: DataFrame, out_dir: str, checkpoint: str, watermark: str | None = None,
                available_now: bool = True) -> StreamingQuery:
    """Start the de-duplicated event stream.

    Without ``watermark`` it is exact however late a repeat arrives: each batch
    is compared with the events landed for its days (see ``DistinctEventSink``)
    and the stream itself holds no state.  With one (e.g. ``"1 hour"``), see
    ``dedup_events``; the file sink then writes plain Parquet.
    """
    if watermark is None:
        writer = stream.writeStream.foreachBatch(DistinctEventSink(stream.sparkSession, out_dir).write_batch)
    else:
        writer = dedup_events(stream, watermark).writeStream.format("parquet").outputMode("append").option("path", out_dir)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def table_folder(data_dir: str) -> tuple[str, str]:
    path = table_path(data_dir, "web_events")
    folder, name = path.rsplit("/", 1)
    return folder, name


def run_user_devices_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the events table through the date-list aggregation to completion; return the table."""
    run = new_run_dir(spark, "user_devices_stream")
    folder, name = table_folder(data_dir)
    agg = user_devices_datelists(event_stream(spark, folder, name), read_table(spark, data_dir, "devices"))
    sink = KeyedUpsertSink(spark, f"{run}/user_devices", ["user_id", "browser_type"], agg.schema)
    start_keyed(agg, sink, f"{run}/checkpoint").awaitTermination()
    return sink.current()


def run_host_hits_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the events table through the host-day hit counts to completion; return the table."""
    run = new_run_dir(spark, "host_hits_stream")
    folder, name = table_folder(data_dir)
    agg = host_day_hits(event_stream(spark, folder, name))
    sink = KeyedUpsertSink(spark, f"{run}/host_hits", ["host", "day"], agg.schema)
    start_keyed(agg, sink, f"{run}/checkpoint").awaitTermination()
    return sink.current()


def run_web_events_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the events table through de-duplication to completion; return the events kept."""
    run = new_run_dir(spark, "web_events_dedup_stream")
    folder, name = table_folder(data_dir)
    start_dedup(event_stream(spark, folder, name), f"{run}/events", f"{run}/checkpoint").awaitTermination()
    return DistinctEventSink(spark, f"{run}/events").current()
