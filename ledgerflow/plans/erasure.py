"""Erasing closed accounts from the logs without changing anyone's balance.

Each spelling of a closed account's id is replaced by a random stand-in, the
same in both logs, so that all sums stay as they are.  The stand-ins are drawn,
not computed from the ids, and the table that links the two is removed once the
logs are rewritten: after that, nothing leads back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources import fs
from ledgerflow.sources.logs import CURRENT, current_version
from ledgerflow.sources.store import write_and_read, write_parquet

PAYMENTS, TRANSACTIONS = "payments-inflight", "transactions"
ID_COLUMNS = {PAYMENTS: ["account", "from_account", "to_account"], TRANSACTIONS: ["account", "account_to_credit"]}


def plain_id(account: Column | str) -> Column:
    """An account id without white space around it, in upper case."""
    return F.upper(F.regexp_replace(account, r"(?U)^\s+|\s+$", ""))


def closed_accounts(changelog: DataFrame) -> DataFrame:
    """Plain ids of the accounts whose latest changelog entry deletes their balance."""
    latest = changelog.groupBy("account").agg(F.max_by("balance", "log_offset").alias("balance"))
    return latest.where("balance IS NULL AND account IS NOT NULL").select(plain_id("account").alias("plain")).distinct()


def draw_stand_ins(logs: dict[str, DataFrame], closed: DataFrame, path: str) -> DataFrame:
    """A random stand-in for every spelling of a closed account in the logs; written once, so that it stays the same."""
    spellings = None
    for name, log in logs.items():
        found = log.select(F.explode(F.array_distinct(F.array(*ID_COLUMNS[name]))).alias("id")).distinct()
        spellings = found if spellings is None else spellings.union(found)
    named = spellings.distinct().withColumn("plain", plain_id("id")).join(closed, "plain", "left_semi")
    return write_and_read(named.select("id", F.concat(F.lit("erased-"), F.uuid()).alias("stand_in")), path)


def replace_ids(log: DataFrame, ids: list[str], stand_ins: DataFrame) -> DataFrame:
    """Put stand-ins in place of ids; rows with any have ``erased`` true and no description."""
    columns, erased = log.columns, F.lit(False)
    for name in ids:
        known = stand_ins.select(F.col("id").alias(name), F.col("stand_in").alias(f"_{name}"))
        log = log.join(known, name, "left")
        erased = erased | F.col(f"_{name}").isNotNull()
    log = log.withColumn("erased", erased)
    for name in ids:
        log = log.withColumn(name, F.coalesce(f"_{name}", name))
    return log.withColumn("description", F.when(~F.col("erased"), F.col("description"))).select(*columns, "erased")


def publish_logs(spark: SparkSession, base: str, logs: dict[str, DataFrame]) -> str:
    """Write several logs as one new version; readers switch to it only when all are complete."""
    version = f"v-{uuid.uuid4().hex}"
    for name, rows in logs.items():
        write_parquet(rows, f"{base}/{version}/{name}", mode="error")
    fs.write_marker(spark, f"{base}/{CURRENT}", version)
    return version


def read_logs_of(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Both logs in their current version."""
    version = current_version(spark, base)
    if version is None:
        raise FileNotFoundError(f"no finished logs in {base}")
    return {name: spark.read.parquet(f"{base}/{version}/{name}") for name in ID_COLUMNS}


def erase_closed_accounts(spark: SparkSession, base: str, changelog: DataFrame) -> str:
    """Rewrite both logs under ``base`` without the ids of closed accounts; returns the name of the replaced version.

    The caller removes that version when its last reader is done; until then the ids can still be found in it.
    """
    replaced, logs = current_version(spark, base), read_logs_of(spark, base)
    links = f"{base}/_stand-ins-{uuid.uuid4().hex}"
    try:
        stand_ins = draw_stand_ins(logs, closed_accounts(changelog), links)
        publish_logs(spark, base, {name: replace_ids(log.drop("erased"), ID_COLUMNS[name], stand_ins)
                                   for name, log in logs.items()})
    finally:
        fs.remove_folder(spark, links)
    return replaced
