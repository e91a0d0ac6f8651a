"""Small file-system calls through the Hadoop API, so they work on any store Spark reads."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern, as fully qualified strings."""
    fs, hpath = _fs(spark, pattern)
    found = fs.globStatus(hpath)
    if found is None:
        return []
    return sorted(str(status.getPath().toString()) for status in found)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or a fingerprint), replacing nothing."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def children(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """Paths and sizes in bytes of what lies directly in ``folder``, whole subfolders counted."""
    fs, hpath = _fs(spark, folder)
    return sorted((str(status.getPath().toString()), int(fs.getContentSummary(status.getPath()).getLength()))
                  for status in fs.listStatus(hpath))


def files(spark: SparkSession, folder: str, suffix: str = ".parquet") -> list[str]:
    """All files below ``folder`` whose names end in ``suffix``; none if it does not exist."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    found, listing = [], fs.listFiles(hpath, True)
    while listing.hasNext():
        path = str(listing.next().getPath().toString())
        if path.endswith(suffix):
            found.append(path)
    return sorted(found)


def publish_text(spark: SparkSession, path: str, text: str, replace: bool = False) -> None:
    """Write a small text file that readers see whole or not at all."""
    draft = f"{path}.{uuid.uuid4().hex[:8]}.draft"
    write_text(spark, draft, text)
    move(spark, draft, path, replace)


def move(spark: SparkSession, source: str, target: str, replace: bool = False) -> None:
    """Rename a file in one step; unless ``replace``, an error if ``target`` exists."""
    jvm = spark.sparkContext._jvm
    to = jvm.org.apache.hadoop.fs.Path(target)
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE if replace else rename.NONE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(to.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(jvm.org.apache.hadoop.fs.Path(source), to, how)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling object created itself earlier in this process."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)
