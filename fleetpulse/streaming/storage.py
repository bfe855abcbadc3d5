"""Small helpers over the Hadoop FileSystem of the session, so the stream
jobs work the same on local disk, HDFS or object stores."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself, if it is still there."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def count_data_files(spark: SparkSession, path: str) -> int:
    """Parquet files anywhere below ``path``; 0 if it doesn't exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return 0
    files, found = fs.listFiles(p, True), 0
    while files.hasNext():
        found += files.next().getPath().getName().endswith(".parquet")
    return found


def partition_values(spark: SparkSession, path: str, column: str) -> list[int]:
    """Values of a table's partition column that holds whole numbers."""
    fs, p = _fs(spark, path)
    names = [x.getPath().getName() for x in fs.listStatus(p)] if fs.exists(p) else []
    return [int(x.removeprefix(f"{column}=")) for x in names if x.startswith(f"{column}=")]


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the micro-batches that a table holds."""
    return partition_values(spark, path, "batch_id")


def publish(spark: SparkSession, frame: DataFrame, path: str, staging: str, *partition_by: str) -> None:
    """Write ``frame`` below ``staging`` and move it to ``path`` in one step.
    What is at ``path`` already is complete and stays."""
    fs, target = _fs(spark, path)
    if fs.exists(target):
        return
    _, draft = _fs(spark, f"{staging}/{uuid.uuid4().hex}")
    frame.write.partitionBy(*partition_by).parquet(draft.toString())
    fs.mkdirs(target.getParent())
    if not fs.rename(draft, target):
        raise OSError(f"can't move {draft} to {target}")


def measured(frame: DataFrame) -> tuple[DataFrame, int]:
    """``frame``, worked out and kept until it is unpersisted, and its number of rows. Spark then
    knows its size, and joins a large table with it without a shuffle if it is small."""
    frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
    return frame, frame.count()
