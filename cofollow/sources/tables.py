"""Named Parquet tables in a data folder: ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; later selects prune its columns at the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
