"""Streaming reads and retry-safe micro-batch sinks.

Streams read logs under declared schemas (no inference).  Micro-batch sinks
write each batch to its own folder keyed by batch id, so a retried batch
overwrites its own output instead of appending twice, and a writer never
shares a folder with another writer.  A marker per batch is written last;
readers see only marked batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.schemas import TABLES
from ledgerflow.sources import fs


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None,
                 max_bytes: int | None = None) -> DataFrame:
    """A landed table read as a stream under its declared schema.

    The table is a folder of Parquet files that may grow over time, named
    ``<dir>/<name>`` or ``<dir>/<name>.parquet``, or a single file of the latter name.
    A micro-batch takes up to ``max_files`` files, or as many as fit ``max_bytes`` (at least one).
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    for folder in (f"{tables_dir}/{name}", f"{tables_dir}/{name}.parquet"):
        if fs.is_folder(spark, folder):
            return reader.parquet(folder)
    if not fs.exists(spark, f"{tables_dir}/{name}.parquet"):
        raise FileNotFoundError(f"no table {name} in {tables_dir}")
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def stream_log(spark: SparkSession, log_dir: str, schema, max_files: int | None = None) -> DataFrame:
    """A log folder read as a stream; files written by a streaming file sink are read only once committed."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(log_dir)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Start a query that processes everything available, then stops; progress goes to ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def keep_running(writer, checkpoint: str, every: str = "10 seconds") -> StreamingQuery:
    """Start a query that stays up and takes up new files ``every`` so often, until its handle is told to ``stop()``.

    Started again with the same checkpoint, it goes on where it stopped.
    """
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=every).start()


def caught_up(query: StreamingQuery) -> None:
    """Wait until a running query has processed all that had landed before this call; its failure is raised here."""
    query.processAllAvailable()


def batch_folder(log_dir: str, writer: str, batch_id: int) -> str:
    return f"{log_dir}/writer={writer}/batch={batch_id}"


def write_batch(df: DataFrame, log_dir: str, writer: str, batch_id: int) -> None:
    """Write one micro-batch of one writer; a repeat of the same batch id replaces it."""
    df.write.mode("overwrite").parquet(batch_folder(log_dir, writer, batch_id))
    fs.write_marker(df.sparkSession, f"{log_dir}/_committed/{writer}-{batch_id}")


def batch_sink(log_dir: str, writer: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function appending each batch (optionally transformed) idempotently."""
    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(transform(df) if transform else df, log_dir, writer, batch_id)
    return sink


def read_batches(spark: SparkSession, log_dir: str, schema=None) -> DataFrame:
    """All committed batches of all writers of a log (unmarked folders are ignored)."""
    marks = fs.list_names(spark, f"{log_dir}/_committed")
    paths = []
    for m in marks:
        writer, batch = m.rsplit("-", 1)
        paths.append(batch_folder(log_dir, writer, int(batch)))
    reader = spark.read if schema is None else spark.read.schema(schema)
    if not paths:
        if schema is None:
            raise FileNotFoundError(f"no committed batches in {log_dir}")
        return spark.createDataFrame([], schema)
    return reader.option("basePath", log_dir).parquet(*paths).drop("writer", "batch")
