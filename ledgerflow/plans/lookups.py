"""Balance lookups answered from the settled balance table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans.ledger_sql import SETTLED_CTE
from ledgerflow.plans.reports import _settled
from ledgerflow.plans.settlement import balances_from_settled
from ledgerflow.sources.tables import read_table


def answer_lookups(lookups: DataFrame, balances: DataFrame) -> DataFrame:
    """Left join on the exact account string: every lookup row is kept, unknown accounts get null.

    The balance table has one row per account; Spark broadcasts it only when
    its measured size is under the broadcast threshold, and adaptive execution
    splits a hot looked-up account across tasks otherwise.
    """
    b = balances.select(F.col("account").alias("_acct"), "balance")
    return lookups.join(b, lookups["account"] == b["_acct"], "left").drop("_acct")


def balance_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each balance query answered from the deferred-settlement balances."""
    lookups = read_table(spark, tables_dir, "balance_lookups")
    balances = balances_from_settled(_settled(spark, tables_dir))
    return answer_lookups(lookups, balances).select("lookup_id", "account", "balance")


def lookup_miss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: lookups, null accounts, unknown accounts, answered."""
    lookups = read_table(spark, tables_dir, "balance_lookups")
    known = balances_from_settled(_settled(spark, tables_dir)).select(
        F.col("account").alias("_acct"), F.lit(True).alias("_known"))
    j = lookups.join(known, lookups["account"] == known["_acct"], "left")
    per = j.groupBy("client").agg(
        F.count(F.lit(1)).alias("n_lookups"),
        F.count(F.when(F.col("account").isNull(), True)).alias("n_null_account"),
        F.count(F.when(F.col("account").isNotNull() & F.col("_known").isNull(), True)).alias("n_unknown"))
    return per.withColumn("n_answered", F.col("n_lookups") - F.col("n_null_account") - F.col("n_unknown"))


BALANCE_LOOKUP_SQL = SETTLED_CTE + """
SELECT l.lookup_id, l.account, b.balance FROM balance_lookups l LEFT JOIN balances b ON l.account = b.account"""

LOOKUP_MISS_REPORT_SQL = SETTLED_CTE + """
SELECT client, COUNT(*) AS n_lookups, COUNT(*) FILTER (WHERE l.account IS NULL) AS n_null_account,
       COUNT(*) FILTER (WHERE l.account IS NOT NULL AND b.account IS NULL) AS n_unknown,
       COUNT(*) FILTER (WHERE b.account IS NOT NULL) AS n_answered
FROM balance_lookups l LEFT JOIN balances b ON l.account = b.account GROUP BY client"""
