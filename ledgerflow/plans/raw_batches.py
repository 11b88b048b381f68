"""Raw records published month by month as payments, transactions, dogs and rejects."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import utc_date
from ledgerflow.session import new_run_dir
from ledgerflow.sources import fs
from ledgerflow.sources.ingest import DOGS_TOPIC, PAYMENT_TOPIC, TRANSACTION_TOPIC, decode_records, parse_dog_lines
from ledgerflow.sources.publish import publish_batch, published
from ledgerflow.sources.store import write_and_read
from ledgerflow.sources.tables import read_table

OUTPUTS = ("payments", "transactions", "dogs", "rejected")


@contextmanager
def sorted_records(raw: DataFrame) -> Iterator[dict[str, DataFrame]]:
    """Each raw record in exactly one of the four outputs; rejects keep their raw key and value, and say why.

    The outputs read records that are decoded and stored once, and removed when the caller is done with them.
    """
    work = new_run_dir(raw.sparkSession, "raw-records")
    try:
        yield _outputs(raw, write_and_read(decode_records(raw), f"{work}/decoded"),
                       write_and_read(parse_dog_lines(raw, keep=("key",)), f"{work}/lines").withColumn("topic", F.lit(DOGS_TOPIC)))
    finally:
        fs.remove_folder(raw.sparkSession, work)


def _outputs(raw: DataFrame, decoded: DataFrame, lines: DataFrame) -> dict[str, DataFrame]:
    ledger = ["log_offset", "topic", "account", "counterparty", "amount", "reference", "description"]
    rejected = ["log_offset", "topic", "key", "value", "reason"]
    strangers = raw.where(~F.col("topic").isin(PAYMENT_TOPIC, TRANSACTION_TOPIC, DOGS_TOPIC))
    return {
        "payments": decoded.where(F.col("valid") & (F.col("topic") == PAYMENT_TOPIC)).select(ledger),
        "transactions": decoded.where(F.col("valid") & (F.col("topic") == TRANSACTION_TOPIC)).select(*ledger, "type"),
        "dogs": lines.where("good").select("log_offset", "topic", "id", "name", "breed", "ts"),
        "rejected": (decoded.where(~F.col("valid")).select(rejected).union(lines.where("NOT good").select(rejected))
                     .union(strangers.withColumn("reason", F.lit("unknown_topic")).select(rejected))),
    }


def month_of(time: str) -> Column:
    """UTC month of a timestamp, such as 2024-05."""
    return F.date_format(utc_date(time), "yyyy-MM")


def months(raw: DataFrame) -> list[str]:
    return sorted(r[0] for r in raw.select(month_of("ts")).distinct().collect())


def publish_raw_records(spark: SparkSession, tables_dir: str, base: str) -> None:
    """Publish every month of raw records that is not yet published, earliest first."""
    raw = read_table(spark, tables_dir, "raw_messages")
    finished = published(spark, base)
    for month in months(raw):
        if month not in finished:
            with sorted_records(raw.where(month_of("ts") == month)) as outputs:
                publish_batch(spark, base, month, outputs)
