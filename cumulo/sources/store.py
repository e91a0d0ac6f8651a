"""Versioned state tables on plain Parquet.

A state table is a folder of versions (a year, a day, a stream batch).  Each
write of a version goes to a new attempt folder; Spark's job commit marks it
complete with ``_SUCCESS``.  Readers see only complete attempts and take the
newest, so re-running a version replaces it without deleting anything and a
stopped write is never read.  An optional fingerprint of the inputs is stored
beside the data before the write starts, so a resumed run can tell whether the
facts behind a committed version have changed since.

A table with ``bucket_keys`` is *bucketed*: an attempt is written as ``n`` hash
buckets of the key (the attempt folder records ``n``), and reading it gives
Spark a bucketed scan.  A keyed merge of such a state with a period's delta
shuffles only the delta and writes the result back one file per bucket, so the
stored state never crosses the network.  A chain keeps its number of buckets
until its facts have outgrown them.
"""

from __future__ import annotations

import json
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cumulo.sources import fs

_SUCCESS = "_SUCCESS"
_INPUT = "_INPUT"
# Suffix of a bucketed attempt folder, with its bucket count; attempt ids are hex, so never match it.
_BUCKETED = re.compile(r"-buckets(\d+)$")
#: Rows of facts that one bucket of a chain's state is meant for.  Each bucket costs a task and a file in every period.
BUCKET_ROWS = 50_000


class VersionedTable:
    """One state table: ``root/v=<version>/attempt=<stamp>/part-*.parquet``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | None = None,
                 bucket_keys: list[str] | None = None, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.bucket_keys = list(bucket_keys) if bucket_keys else None
        if self.bucket_keys and schema is None:
            raise ValueError("a bucketed table needs a declared schema")
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._fewest_buckets = 1

    def size_buckets(self, rows: int) -> None:
        """Fit the buckets to a chain of states that takes in ``rows`` rows of facts in all.

        There are never more than the table was opened with.  A chain with
        less than a quarter of the buckets that it needs is dealt anew.
        """
        self.buckets = min(self.buckets, max(1, -(-rows // BUCKET_ROWS)))
        self._fewest_buckets = self.buckets / 4

    def _version_dir(self, version) -> str:
        return f"{self.root}/v={version}"

    def commit(self, df: DataFrame, version, fingerprint: dict | None = None,
               partition_by: list[str] | None = None, previous_attempt: str | None = None) -> str:
        """Write ``df`` as a new complete attempt of ``version``; return its folder.

        A bucketed table takes its number of buckets from ``previous_attempt``,
        the state that ``df`` was merged from, unless these are far too few.
        """
        attempt = (f"{self._version_dir(version)}/attempt={time.time_ns():020d}-"
                   f"{uuid.uuid4().hex[:8]}")
        if self.bucket_keys:
            known = _BUCKETED.search(previous_attempt or "")
            buckets = int(known.group(1)) if known and int(known.group(1)) >= self._fewest_buckets else self.buckets
            return self._commit_bucketed(df, f"{attempt}-buckets{buckets}", buckets, fingerprint)
        if fingerprint is not None:
            fs.write_text(self.spark, f"{attempt}/{_INPUT}", json.dumps(fingerprint, sort_keys=True))
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(attempt)
        return attempt

    def _commit_bucketed(self, df: DataFrame, attempt: str, buckets: int, fingerprint: dict | None) -> str:
        # The write goes through a catalog entry (Spark writes buckets only for tables); the
        # entry is dropped right after, which leaves the files of this external table in place.
        name = f"cumulo_w_{uuid.uuid4().hex}"
        (df.write.format("parquet").mode("errorifexists").bucketBy(buckets, *self.bucket_keys)
         .sortBy(*self.bucket_keys).option("path", attempt).saveAsTable(name))
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        if fingerprint is not None:
            # Written after the data: an attempt without one counts as changed and is redone.
            fs.write_text(self.spark, f"{attempt}/{_INPUT}", json.dumps(fingerprint, sort_keys=True))
        return attempt

    def committed(self) -> dict[str, str]:
        """Map of version to its newest complete attempt folder."""
        latest: dict[str, str] = {}
        for marker in fs.glob(self.spark, f"{self.root}/v=*/attempt=*/{_SUCCESS}"):
            attempt = marker[: -len(_SUCCESS) - 1]
            version = attempt.rsplit("/v=", 1)[1].split("/attempt=", 1)[0]
            if version not in latest or attempt > latest[version]:
                latest[version] = attempt
        return latest

    def is_committed(self, version) -> bool:
        return str(version) in self.committed()

    def fingerprint(self, version, done: dict[str, str] | None = None) -> dict | None:
        """The input fingerprint stored with the newest complete attempt; ``done`` saves a listing."""
        attempt = (done if done is not None else self.committed()).get(str(version))
        if attempt is None or not fs.exists(self.spark, f"{attempt}/{_INPUT}"):
            return None
        return json.loads(fs.read_text(self.spark, f"{attempt}/{_INPUT}"))

    def read(self, version) -> DataFrame:
        """The newest complete attempt of ``version``; an error if there is none."""
        attempt = self.committed().get(str(version))
        if attempt is None:
            raise FileNotFoundError(f"no committed version {version} in {self.root}")
        return self._read([attempt])

    def attempt_of(self, version) -> str:
        """Folder of the newest complete attempt of ``version``; an error if there is none."""
        attempt = self.committed().get(str(version))
        if attempt is None:
            raise FileNotFoundError(f"no committed version {version} in {self.root}")
        return attempt

    def read_attempt(self, attempt: str) -> DataFrame:
        """Read one complete attempt folder, as returned by :meth:`commit`."""
        return self._read([attempt])

    def read_versions(self, versions=None, partitioned: bool = False) -> DataFrame:
        """Union of the newest complete attempts of the given (default: all) versions.

        ``partitioned`` tells that they were written with ``partition_by``; this needs a declared schema.
        """
        done = self.committed()
        keys = list(done) if versions is None else [str(v) for v in versions]
        missing = [k for k in keys if k not in done]
        if missing:
            raise FileNotFoundError(f"versions {missing} are not committed in {self.root}")
        if not keys:
            if self.schema is None:
                raise FileNotFoundError(f"no committed versions in {self.root}")
            return self.spark.createDataFrame([], self.schema)
        attempts = [done[k] for k in sorted(keys)]
        if partitioned:
            return self.spark.read.schema(self.schema).option("basePath", self.root).parquet(*attempts).select(
                *self.schema.fieldNames())
        return self._read(attempts)

    def _read(self, paths: list[str]) -> DataFrame:
        found = _BUCKETED.search(paths[0]) if len(paths) == 1 and self.bucket_keys else None
        if found:
            return self._read_bucketed(paths[0], int(found.group(1)))
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(*paths)

    def _read_bucketed(self, attempt: str, buckets: int) -> DataFrame:
        name = f"cumulo_r_{uuid.uuid4().hex}"
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        keys = ", ".join(f"`{k}`" for k in self.bucket_keys)
        self.spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys}) "
                       f"INTO {buckets} BUCKETS LOCATION '{attempt}'")
        df = self.spark.table(name)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        return df
