"""Committed versions of a stored table in plain Parquet folders.

A store is a folder of versions ``v<n>-<attempt>``. A version is complete once
its ``done`` marker exists; Spark's output committer writes ``_SUCCESS`` only
when a write finished, so a version cut short by a stop is simply ignored,
never repaired or removed. Version numbers are the batch keys (a day, a
micro-batch id), which makes reapplying a committed batch a no-op.

Two shapes are used:

* appended datasets (:func:`read_appended`): a version holds only the rows it added;
* upsert logs (:func:`read_upserts`): a version holds only the keys it changed,
  and a key's rows are those of the latest version that touched it, so rows of
  unchanged keys are never rewritten.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DONE = "done"
VERSION = "_version"
_NAME = re.compile(r"/v(\d+)-[0-9a-f]+/done/_SUCCESS$")


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and ``path`` as a Hadoop path."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def complete_versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """``(n, folder)`` of every complete version, ascending; one folder per number."""
    fs, pattern = hadoop_fs(spark, f"{root}/v*-*/{DONE}/_SUCCESS")
    statuses = fs.globStatus(pattern) or []
    found: dict[int, str] = {}
    for status in statuses:
        full = str(status.getPath().toString())
        match = _NAME.search(full)
        if match:
            n = int(match.group(1))
            folder = full[: -len(f"/{DONE}/_SUCCESS")]
            found.setdefault(n, folder)
    return sorted(found.items())


def new_version(root: str, n: int) -> str:
    """A fresh folder for version ``n``."""
    return f"{root}/v{n:012d}-{uuid.uuid4().hex}"


def mark_done(spark: SparkSession, folder: str, n: int) -> None:
    """Complete a version: written last, after all of its data."""
    spark.createDataFrame([(n,)], "version long").coalesce(1).write.parquet(f"{folder}/{DONE}")


def write_upserts(spark: SparkSession, root: str, n: int, rows: DataFrame, touched: DataFrame | list[str]) -> None:
    """Commit version ``n`` of an upsert log: new ``rows`` for the ``touched`` keys.

    A touched key without rows is deleted. Given column names, the keys of ``rows`` are
    touched. Does nothing when ``n`` is already committed.
    """
    if any(v == n for v, _ in complete_versions(spark, root)):
        return
    folder = new_version(root, n)
    write_changes(spark, folder, n, rows, touched)
    mark_done(spark, folder, n)


def write_changes(
    spark: SparkSession, folder: str, n: int, rows: DataFrame, touched: DataFrame | list[str], part: str = ""
) -> None:
    """Put the changes of one upsert log, named ``part``, into the folder of version ``n``."""
    rows.withColumn(VERSION, F.lit(n).cast("long")).write.parquet(f"{folder}/{part}rows")
    if isinstance(touched, list):
        # Read back, the rows are not computed a second time.
        touched = spark.read.schema(rows.schema).parquet(f"{folder}/{part}rows").select(*touched).distinct()
    touched.withColumn(VERSION, F.lit(n).cast("long")).write.parquet(f"{folder}/{part}touched")


def read_upserts(spark: SparkSession, root: str, keys: list[str], schema: str, part: str = "") -> DataFrame:
    """The current table of an upsert log: for each key, the rows of the latest version touching it."""
    versions = complete_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], schema)
    touched = spark.read.parquet(*[f"{folder}/{part}touched" for _, folder in versions])
    latest = touched.groupBy(*keys).agg(F.max(VERSION).alias(VERSION))
    rows = spark.read.schema(f"{schema}, {VERSION} long").parquet(*[f"{folder}/{part}rows" for _, folder in versions])
    return rows.join(latest, [*keys, VERSION], "left_semi").drop(VERSION)


def read_appended(spark: SparkSession, root: str, part: str) -> DataFrame | None:
    """The rows that all complete versions added to dataset ``part``, or ``None`` for an empty store."""
    versions = complete_versions(spark, root)
    return spark.read.parquet(*[f"{folder}/{part}" for _, folder in versions]) if versions else None
