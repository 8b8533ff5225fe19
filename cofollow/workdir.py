"""Where jobs put the files they write.

Jobs that must leave files behind (text exports, quarantines, stores, stream
checkpoints) write them under the folder the cluster names in
``spark.checkpoint.dir``: a shared file system that survives the loss of any
executor. Each call takes a fresh sub-folder, so no run ever overwrites or
removes the output of another.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: a machine-local fallback would be lost
    with the executor that wrote it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A path under :func:`work_dir` that does not exist yet."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def settled(table: DataFrame, name: str) -> DataFrame:
    """``table`` with its rows fixed, so that every use sees the same ones.

    They are written under :func:`work_dir` and read back. A session without such a
    folder gets ``table`` as it is, computed anew wherever Spark does not share it.
    """
    spark = table.sparkSession
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        return table
    path = fresh_dir(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
