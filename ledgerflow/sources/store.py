"""Writing job outputs as Parquet tables and reading them back.

A job writes its result once and returns a DataFrame over the written files,
so the result has a short lineage and later actions do not recompute the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: Sequence[str] | None = None) -> None:
    # "append_overwrite": replace only the partitions being written
    if partition_by:
        # Range partitioning on the folder columns (then a row hash) gives each task a
        # contiguous slice of folders, so a folder gets few files and a large one is
        # split over several tasks.
        spread = F.xxhash64(*[F.col(c) for c in df.columns])
        df = df.repartitionByRange(*[F.col(c) for c in partition_by], spread).sortWithinPartitions(*partition_by)
    writer = df.write.mode("overwrite" if mode == "append_overwrite" else mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if mode == "append_overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_and_read(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return a DataFrame over the written table."""
    write_parquet(df, path, partition_by=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by \
        else df.sparkSession.read.parquet(path).select(*df.columns)
