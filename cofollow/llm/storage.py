"""Intermediate tables kept in the cluster's shared folder.

Writing a table and reading it back cuts its lineage, so a lost executor costs
only the tasks it was running and not everything that led to them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cofollow.workdir import fresh_dir

#: Whether Spark removes a query's shuffle files as soon as it ends, not when the driver next collects garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that end inside leave no shuffle files on the executors' disks."""
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table``, written once as Parquet under the shared folder and read back."""
    spark = table.sparkSession
    path = fresh_dir(spark, name)
    with freed_shuffles(spark):
        table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
