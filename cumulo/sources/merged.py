"""Tables that take in small additions and stay cheap to read.

An addition is written as a *run*, a folder of its own.  A log names the runs
that make up the table; a run that the log does not name is never read, so an
addition counts as a whole or not at all.  When a part of the table has
gathered many runs, the small recent ones are merged into one.  So both the
number of runs to read and the work spent on merging a row grow with the
logarithm of the table, not with the number of additions.

    root/log/000000000012.json     the runs of each part, and what else a commit records
    root/runs/run=000000000012-ab12cd34/[day=2023-01-05/]part-*.parquet
    root/inputs/000000000012.json  input files taken in, where a table is fed from files
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulo.sources import fs

#: Numbers the commit that wrote a row: of two rows for one key, the one with the higher run is newer.
RUN = "run"
_NULL_PART = "__HIVE_DEFAULT_PARTITION__"


class CommitLog:
    """Numbered commits, each a small JSON file that appears in one step."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._seen = 0

    def _path(self, number: int) -> str:
        return f"{self.root}/{number:012d}.json"

    def newest(self) -> int:
        """Number of the newest commit, 0 without any.

        Commits have no gaps, so steps that double and then halve find it;
        the folder, which grows with every commit, is never listed.
        """
        found, step = self._seen, 1
        while fs.exists(self.spark, self._path(found + step)):
            found += step
            step *= 2
        while step > 1:
            step //= 2
            if fs.exists(self.spark, self._path(found + step)):
                found += step
        self._seen = found
        return found

    def read(self, number: int) -> dict:
        return json.loads(fs.read_text(self.spark, self._path(number))) if number else {}

    def publish(self, number: int, entry: dict) -> None:
        """Add commit ``number``; an error if another writer was faster."""
        fs.publish_text(self.spark, self._path(number), json.dumps(entry, sort_keys=True))


def newest_per_key(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """A merge that keeps, of all rows for a key, the one written last."""
    def merge(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys and c != RUN]
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), RUN).alias("_newest"))
        return newest.select(*keys, *[F.col(f"_newest.{c}").alias(c) for c in values])

    return merge


def _first_to_merge(sizes: list[int]) -> int:
    """The first run that is no larger than all later ones together; those before it are left alone."""
    return next((i for i in range(len(sizes)) if sizes[i] <= sum(sizes[i + 1:])), len(sizes) - 1)


class MergedTable:
    """A table of runs.

    ``merge`` turns rows of several runs (with a ``run`` column) into the rows
    that they stand for; it must give the same in whatever steps runs are
    merged.  Without it, all rows count.  With ``part``, a column of few values such
    as a day, a reader or an addition touches only the runs of its own days.

    Merged runs stay on disk for readers that still use them.  With
    ``remove_merged``, the runs that this object wrote itself are deleted one
    merge after the one that took them in.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame] | None = None,
                 part: str | None = None, most_runs: int = 8, remove_merged: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.merge = merge or (lambda rows: rows)
        self.part = part
        self.most_runs = most_runs
        self.remove_merged = remove_merged
        self.log = CommitLog(spark, f"{self.root}/log")
        self._own: set[str] = set()
        self._merged: list[str] = []

    def latest(self) -> dict:
        """What the newest commit recorded; empty before the first."""
        return self.log.read(self.log.newest())

    def parts(self) -> list[str]:
        """The days that have rows, as text."""
        return sorted(name.split("=", 1)[1] for name in self.latest().get("parts", {}) if name and _NULL_PART not in name)

    def _rows(self, runs: Iterable[str]) -> DataFrame:
        paths = [f"{self.root}/runs/{run}" for run in runs]
        schema = T.StructType([*self.schema.fields, T.StructField(RUN, T.StringType())])
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/runs").parquet(*paths)

    def read(self, parts: Iterable | None = None) -> DataFrame:
        """The table as of now, or only the given days of it (None for rows without one)."""
        stored = self.latest().get("parts", {})
        if parts is not None:
            names = {f"{self.part}={_NULL_PART if part is None else part}" for part in parts}
            stored = {name: runs for name, runs in stored.items() if name in names}
        return self.merge(self._rows(run for runs in stored.values() for run, _ in runs)).select(*self.schema.fieldNames())

    def read_touched(self) -> DataFrame:
        """All rows, not merged, of the days that the last addition touched; ``is_new`` marks those it added."""
        entry = self.latest()
        touched = [runs for runs in entry.get("parts", {}).values() if runs[-1][0].startswith(entry["added"])]
        rows = self._rows(run for runs in touched for run, _ in runs)
        return rows.withColumn("is_new", F.concat(F.lit(f"{RUN}="), RUN) == entry.get("added")).drop(RUN)

    def _write(self, rows: DataFrame, number: int) -> tuple[str, dict[str, list]]:
        """Write a run; its name, and per part its folder and size."""
        run = f"run={number:012d}-{uuid.uuid4().hex[:8]}"
        writer = rows.select(*self.schema.fieldNames()).write
        if self.part:
            writer = writer.partitionBy(self.part)
        writer.parquet(f"{self.root}/runs/{run}")
        self._own.add(run)
        found = fs.children(self.spark, f"{self.root}/runs/{run}")
        if not self.part:
            return run, {"": [run, sum(size for _, size in found)]}
        names = [(path.rsplit("/", 1)[1], size) for path, size in found]
        return run, {name: [f"{run}/{name}", size] for name, size in names if name.startswith(f"{self.part}=")}

    def add(self, rows: DataFrame, inputs: list[str] | None = None, replace: bool = False, **notes) -> None:
        """Add rows in one commit, which also records ``inputs`` as taken in, and ``notes``.

        With ``replace``, they take the place of all earlier rows of their days.
        Notes of earlier commits last until they are given anew.
        """
        number, entry = self._merge_runs()
        parts = entry.get("parts", {})
        run, written = self._write(rows, number)
        for name, folder in written.items():
            parts[name] = [folder] if replace else [*parts.get(name, []), folder]
        taken = self._with_inputs(entry.get("inputs", []), inputs, number) if inputs else entry.get("inputs", [])
        self.log.publish(number, {**entry, **notes, "parts": parts, "inputs": taken, "added": run})

    def _merge_runs(self) -> tuple[int, dict]:
        """Merge the runs of parts that have too many; the number of the next commit, and the last one's entry."""
        number = self.log.newest() + 1
        entry = self.log.read(number - 1)
        full = {name: runs for name, runs in entry.get("parts", {}).items() if len(runs) >= self.most_runs}
        if not full:
            return number, entry
        kept = {name: runs[:_first_to_merge([size for _, size in runs])] for name, runs in full.items()}
        old = [run for name, runs in full.items() for run, _ in runs[len(kept[name]):]]
        _, merged = self._write(self.merge(self._rows(old)), number)
        entry["parts"] |= {name: [*kept[name], merged[name]] for name in full}
        self.log.publish(number, entry)
        if self.remove_merged:
            for run in self._merged:
                fs.remove_own(self.spark, f"{self.root}/runs/{run}")
            self._merged = [run for run in old if run.split("/", 1)[0] in self._own]
        return number + 1, entry

    # Input files ---------------------------------------------------------------

    def _names(self, lists: list) -> list[str]:
        return [name for file, _ in lists for name in json.loads(fs.read_text(self.spark, f"{self.root}/inputs/{file}"))]

    def _with_inputs(self, lists: list, new: list[str], number: int) -> list:
        """The lists of files taken in, with ``new`` ones; merged in the same way as runs."""
        kept = lists
        if len(lists) >= self.most_runs:
            kept = lists[:_first_to_merge([n for _, n in [*lists, ["", len(new)]]])]
            new = [*self._names(lists[len(kept):]), *new]
        file = f"{number:012d}-{uuid.uuid4().hex[:8]}.json"
        fs.write_text(self.spark, f"{self.root}/inputs/{file}", json.dumps(new))
        return [*kept, [file, len(new)]]

    def untaken(self, offered: Iterable[str]) -> list[str]:
        """Those of the offered input files that no commit has taken in, each once."""
        taken = set(self._names(self.latest().get("inputs", [])))
        return [name for name in dict.fromkeys(offered) if name not in taken]

    def add_files(self, offered: Iterable[str], schema: T.StructType, reduce: Callable[[DataFrame], DataFrame], **notes) -> list[str]:
        """Add what ``reduce`` makes of the offered Parquet files that are new; no other file is opened."""
        new = self.untaken(offered)
        if new:
            self.add(reduce(self.spark.read.schema(schema).parquet(*new)), inputs=new, **notes)
        return new
