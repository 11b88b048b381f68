"""Streaming jobs: scan, debit processor, write-through, SQL streams, watermark dedup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.dedup import first_per_key
from ledgerflow.plans.ledger import payment_reason
from ledgerflow.plans.ingest_jobs import poll_into_log
from ledgerflow.schemas import DOGS, PAYMENT_REQUESTS
from ledgerflow.sources.tables import read_table
from ledgerflow.session import new_run_dir
from ledgerflow.streaming.sources import (batch_sink, keep_running, read_batches, run_until_caught_up, stream_log,
                                          stream_table)

DEBIT_COLUMNS = ["source", "seq", "arrived_at", "account", "amount", "account_to_credit", "reference",
                 "description", "type"]


def stream_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the payments log as a stream under its declared schema and land it; progress is checkpointed."""
    run_dir = new_run_dir(spark, "stream_scan")
    s = stream_table(spark, tables_dir, "payment_requests")
    run_until_caught_up(s.writeStream.format("parquet").option("path", f"{run_dir}/log"), f"{run_dir}/checkpoint")
    return spark.read.schema(PAYMENT_REQUESTS).parquet(f"{run_dir}/log")


def to_debits(payments: DataFrame) -> DataFrame:
    """Payments as DEBIT transactions keyed by the record key; ``reason`` says why one is invalid, else null."""
    return payments.select(
        "log_offset", "source", "seq", "arrived_at", "account", "amount",
        F.col("to_account").alias("account_to_credit"), "reference", "description", F.lit("DEBIT").alias("type"),
        payment_reason().alias("reason"))


def debits_of_batch(batch: DataFrame) -> DataFrame:
    """One micro-batch of payments: first landing per (source, seq), valid or not."""
    return to_debits(first_per_key(batch, ["source", "seq"], ["log_offset"]))


def read_landings(spark: SparkSession, log_dir: str) -> DataFrame:
    """The log as one row per (source, seq), the first landing across batches, with its ``reason``."""
    return first_per_key(read_batches(spark, log_dir), ["source", "seq"], ["log_offset"])


def read_debit_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The debits: first landings that are valid, so a valid retry never replaces an invalid first landing."""
    return read_landings(spark, log_dir).where("reason IS NULL").select(*DEBIT_COLUMNS)


def read_quarantine(spark: SparkSession, log_dir: str) -> DataFrame:
    """The first landings that are no valid payment, with the reason."""
    return read_landings(spark, log_dir).where("reason IS NOT NULL")


def start_debit_feed(spark: SparkSession, tables_dir: str, log_dir: str, checkpoint: str,
                     every: str = "10 seconds") -> StreamingQuery:
    """Keep turning new payments into debits until the returned handle is stopped; ``read_debit_log`` reads them."""
    return keep_running(stream_table(spark, tables_dir, "payment_requests").writeStream.foreachBatch(
        batch_sink(log_dir, "debit-processor", debits_of_batch)), checkpoint, every)


def debit_processor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn the payments stream into DEBIT transactions appended to the transactions log.

    Valid and quarantined landings share one log, written per batch id under one
    marker: both become visible together, and a restart from the checkpoint
    neither loses nor repeats a batch.
    """
    run_dir = new_run_dir(spark, "debit_processor")
    log_dir = f"{run_dir}/transactions"
    run_until_caught_up(stream_table(spark, tables_dir, "payment_requests").writeStream.foreachBatch(
        batch_sink(log_dir, "debit-processor", debits_of_batch)), f"{run_dir}/checkpoint")
    return read_debit_log(spark, log_dir)


def write_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persist the debit stream to a stored log, then continue downstream from the stored copy.

    The first query lands debits with the streaming file sink, whose commit
    log makes only finished files visible; the second reads that log as a
    stream and passes the first landing of each (source, seq) on.
    """
    run_dir = new_run_dir(spark, "write_through")
    stored = f"{run_dir}/transactions"
    first = to_debits(stream_table(spark, tables_dir, "payment_requests"))
    run_until_caught_up(first.writeStream.format("parquet").option("path", stored), f"{run_dir}/checkpoint-1")
    schema = spark.read.parquet(stored).schema
    downstream = stream_log(spark, stored, schema)
    run_until_caught_up(downstream.writeStream.foreachBatch(batch_sink(f"{run_dir}/downstream", "write-through")),
                        f"{run_dir}/checkpoint-2")
    return read_debit_log(spark, f"{run_dir}/downstream")


def standing_sql(spark: SparkSession, stream: DataFrame, name: str, statement: str) -> DataFrame:
    """Bind ``stream`` to a SQL name (columns from its schema) and return ``statement`` as a stream."""
    stream.createOrReplaceTempView(name)
    return spark.sql(statement)


DOG_ENVELOPE_SQL = "SELECT 'DOG' AS TYPE, 'CREATE' AS ACTION, NAME AS DATA FROM {source}"


def continuous_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standing query: every dogs row appends ('DOG', 'CREATE', name) to the updates log."""
    run_dir = new_run_dir(spark, "continuous_insert")
    envelopes = standing_sql(spark, stream_table(spark, tables_dir, "dogs"), "dogs_source",
                             DOG_ENVELOPE_SQL.format(source="dogs_source"))
    run_until_caught_up(envelopes.writeStream.format("parquet").option("path", f"{run_dir}/updates"),
                        f"{run_dir}/checkpoint")
    return spark.read.parquet(f"{run_dir}/updates").select("TYPE", "ACTION", "DATA")


def jdbc_to_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poll the dogs table into the sql-dogs log and run the standing envelope query on that log."""
    run_dir = new_run_dir(spark, "jdbc_to_updates")
    poll_into_log(read_table(spark, tables_dir, "dogs"), f"{run_dir}/sql-dogs")
    envelopes = standing_sql(spark, stream_log(spark, f"{run_dir}/sql-dogs/data", DOGS), "sql_dogs",
                             DOG_ENVELOPE_SQL.format(source="sql_dogs"))
    run_until_caught_up(envelopes.writeStream.format("parquet").option("path", f"{run_dir}/updates"),
                        f"{run_dir}/checkpoint")
    return spark.read.parquet(f"{run_dir}/updates").select("TYPE", "ACTION", "DATA")


PAYMENTS_BY_SOURCE_SQL = "SELECT source, COUNT(*) AS n_rows, SUM(amount) AS total FROM payments GROUP BY source"


def sql_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payments log bound to the SQL name ``payments``, with a standing per-source aggregate."""
    run_dir = new_run_dir(spark, "sql_stream")
    result = standing_sql(spark, stream_table(spark, tables_dir, "payment_requests"), "payments",
                          PAYMENTS_BY_SOURCE_SQL)

    def replace(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{run_dir}/result")

    run_until_caught_up(result.writeStream.outputMode("complete").foreachBatch(replace), f"{run_dir}/checkpoint")
    return spark.read.parquet(f"{run_dir}/result").select("source", "n_rows", F.col("total").cast("bigint"))


def stream_dedup_watermark(spark: SparkSession, tables_dir: str, delay: str = "7 days") -> DataFrame:
    """Drop repeated payment records keeping bounded state; rows behind the watermark are dropped."""
    run_dir = new_run_dir(spark, "stream_dedup_watermark")
    s = stream_table(spark, tables_dir, "payment_requests").withWatermark("ts", delay) \
        .dropDuplicatesWithinWatermark(["source", "seq"])
    run_until_caught_up(s.writeStream.format("parquet").option("path", f"{run_dir}/log"), f"{run_dir}/checkpoint")
    return spark.read.schema(PAYMENT_REQUESTS).parquet(f"{run_dir}/log")


# SQL statements of what the stream jobs leave behind once caught up (DuckDB dialect).
STREAM_SCAN_SQL = "SELECT * FROM payment_requests"

DEBIT_PROCESSOR_SQL = """
SELECT source, seq, arrived_at, account, amount, to_account AS account_to_credit, reference, description,
       'DEBIT' AS type
FROM (SELECT *, row_number() OVER (PARTITION BY source, seq ORDER BY log_offset) AS rn FROM payment_requests)
WHERE rn = 1 AND account IS NOT NULL AND amount IS NOT NULL AND to_account IS NOT NULL"""

CONTINUOUS_INSERT_SQL = "SELECT 'DOG' AS TYPE, 'CREATE' AS ACTION, name AS DATA FROM dogs"

JDBC_TO_UPDATES_SQL = """
SELECT 'DOG' AS TYPE, 'CREATE' AS ACTION, name AS DATA FROM dogs
WHERE (ts > TIMESTAMPTZ '2024-04-15 00:00:00+00' OR (ts = TIMESTAMPTZ '2024-04-15 00:00:00+00' AND id > 20))
  AND ts < TIMESTAMPTZ '2024-05-15 00:00:00+00'"""

SQL_STREAM_SQL = """
SELECT source, COUNT(*) AS n_rows, CAST(SUM(amount) AS BIGINT) AS total FROM payment_requests GROUP BY source"""
