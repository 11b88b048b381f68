"""Logs as folders of Parquet files: versioned rewrites, keyed publishing.

A rewritten log (after retention or repartitioning) goes to a new version
folder; a ``_CURRENT`` marker naming it is written only after the new copy is
complete, so readers switch from the old copy to the new one in one step and
never see a half-written log.  Old versions are left for the operator.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources import fs

CURRENT = "_CURRENT"


def current_version(spark: SparkSession, log_dir: str) -> str | None:
    name = fs.read_marker(spark, f"{log_dir}/{CURRENT}")
    return name.strip() if name else None


def read_log(spark: SparkSession, log_dir: str, schema=None) -> DataFrame:
    """Read the current version of a versioned log."""
    version = current_version(spark, log_dir)
    if version is None:
        raise FileNotFoundError(f"no committed version in {log_dir}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{log_dir}/{version}")


def publish_version(df: DataFrame, log_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the log, then point ``_CURRENT`` at it."""
    spark = df.sparkSession
    version = f"v-{uuid.uuid4().hex}"
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{log_dir}/{version}")
    fs.write_marker(spark, f"{log_dir}/{CURRENT}", version)
    return version


def key_partition(key: Column | str, n: int) -> Column:
    """Partition of a record key: a stable hash modulo ``n`` (equal keys, equal partition)."""
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")


def ordered_partitioned_write(df: DataFrame, path: str, part_col: str, order: list[str],
                              tasks: int | None = None) -> None:
    """Write one folder per ``part_col`` value with rows in ``order`` inside it.

    Range partitioning on (part_col, order) gives each task a contiguous slice
    of one partition's order, so a hot key's partition is written by several
    tasks; file names follow task order, which follows row order.
    """
    n = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, F.col(part_col), *[F.col(c) for c in order])
       .sortWithinPartitions(part_col, *order)
       .write.mode("error").partitionBy(part_col).parquet(path))
