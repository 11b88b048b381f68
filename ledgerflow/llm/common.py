"""Helpers shared by the corpus operators."""

from __future__ import annotations

from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import new_run_dir
from ledgerflow.sources import fs


def words_of(text: str | None) -> list[bytes]:
    """ASCII-white-space separated words in UTF-8, with A-Z in lower case."""
    return text.encode("utf-8").lower().split() if text else []


def in_slices(batches, rows: int = 1000):
    """The batches of a task in small parts; at its end the process gives back the memory that they took."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start:start + rows]
    pa.default_memory_pool().release_unused()


_made: list[list[str]] = []


@contextmanager
def temporary(spark: SparkSession):
    """Remove at the end what ``stored`` writes meanwhile, but for tables that are to be kept."""
    _made.append([])
    try:
        yield
    finally:
        for path in _made.pop():
            fs.remove_folder(spark, path)


# Shuffle files go as soon as their query has ended, so that the disk holds one step at a time; and texts, which may be
# long, pass between Spark and Python in small batches, whose memory an executor would otherwise keep.
LEAN = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


# A task keeps what it writes in memory until so many bytes are together; whole texts would otherwise pile up to 128 MB a task.
WRITER_BYTES = 8 << 20


@contextmanager
def lean_queries(spark: SparkSession):
    """Run queries with little disk and memory held by each executor; the session's own settings return afterwards."""
    before = {name: spark.conf.get(name, None) for name in LEAN}
    for name, value in LEAN.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def stored(df: DataFrame, job: str, keep: bool = False, codec: str = "snappy") -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    if _made and not keep:
        _made[-1].append(path)
    with lean_queries(spark):
        df.write.option("parquet.block.size", WRITER_BYTES).option("compression", codec).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def finite(vector: str) -> Column:
    """The vector exists and has only finite components."""
    return F.expr(f"{vector} IS NOT NULL AND forall({vector}, x -> x IS NOT NULL AND NOT isnan(x) "
                  f"AND abs(x) < double('infinity'))")


def matrix(vectors, width: int, kind=np.float64) -> np.ndarray:
    """The vectors as rows of one matrix; shorter ones end in zeros."""
    rows = np.zeros((len(vectors), width), dtype=kind)
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    return rows


def quantised(vector: str, scale: int) -> Column:
    """floor(scale * x) of every component as integers, held within 2^27 so that sums of squares fit in 64 bits."""
    return F.expr(f"transform({vector}, x -> CAST(greatest(-134217728, least(134217728, "
                  f"floor(greatest(-1e12, least(1e12, {scale} * CAST(x AS DOUBLE)))))) AS INT))")
