"""Joint settlement of payments that wait for each other's money.

Each account's reversed debits queue in log order.  Starting from all of them,
every step takes back the debits that their payer could not pay even if all
others still in the set were paid.  What is taken back can never belong to a
payable set, so the set that no step changes any more is the greatest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.running import running_sum
from ledgerflow.plans.ledger import LOG_ORDER
from ledgerflow.plans.settlement import balances_from_settled, settled_ledger
from ledgerflow.session import new_run_dir
from ledgerflow.sources.store import write_and_read, write_parquet


def queued_debits(settled: DataFrame) -> DataFrame:
    """Reversed debits of a positive amount, with ``queued``: the sum of their payer's queue through each of them."""
    waiting = settled.where("phase = 0 AND type = 'DEBIT' AND NOT accepted AND amount > 0")
    return running_sum(waiting, ["account"], LOG_ORDER, "amount", "queued", split="day").select(
        "origin", "source", "seq", "account", "account_to_credit", "amount", "queued")


def clear_together(queue: DataFrame, balances: DataFrame, work_dir: str) -> DataFrame:
    """Mark the greatest set of queued debits that can clear together, and give each payer's balance after it.

    A step keeps one row per payer: its funds, which are its balance plus what the set pays to it.  Its debits stay in
    the set while the queue's sum is within these funds.  Funds only ever fall, so equal totals mean that nothing
    changed.  Steps are written to ``work_dir``; their number is the length of the longest chain of failing payers.
    """
    payers = write_and_read(
        queue.select("account").distinct().join(balances.select("account", "balance"), "account", "left")
        .select("account", F.coalesce("balance", F.lit(0)).cast("bigint").alias("balance")), f"{work_dir}/payers")
    cleared, total, step = queue, None, 0
    while True:
        received = cleared.groupBy(F.col("account_to_credit").alias("account")).agg(F.sum("amount").alias("received"))
        funds = write_and_read(
            payers.join(received, "account", "left")
            .select("account", (F.col("balance") + F.coalesce("received", F.lit(0))).alias("funds")),
            f"{work_dir}/funds-{step}")
        previous, total = total, funds.agg(F.sum(F.col("funds").cast("decimal(38,0)"))).first()[0]
        marked = queue.join(funds, "account").withColumn("cleared", F.col("queued") <= F.col("funds"))
        if total == previous:
            break
        cleared, step = marked.where("cleared"), step + 1
    paid = marked.where("cleared").groupBy("account").agg(F.max("queued").alias("paid"))
    return marked.join(paid, "account", "left").withColumn(
        "new_balance", F.col("funds") - F.coalesce("paid", F.lit(0))).drop("funds", "paid", "queued")


def gridlock_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the reversed payments that clear if they are settled together.

    Appends a debit and a credit for each of them to a transactions log under the run's folder.
    """
    run_dir = new_run_dir(spark, "gridlock_settlement")
    settled = write_and_read(settled_ledger(spark, tables_dir), f"{run_dir}/settled")
    queue = write_and_read(queued_debits(settled), f"{run_dir}/queue")
    result = write_and_read(clear_together(queue, balances_from_settled(settled), run_dir), f"{run_dir}/decisions")
    sides = F.explode(F.array(F.struct(F.col("account"), F.lit("DEBIT").alias("type")),
                              F.struct(F.col("account_to_credit").alias("account"), F.lit("CREDIT").alias("type"))))
    entries = result.where("cleared").select("origin", "source", "seq", "amount", "account_to_credit", sides.alias("side"))
    write_parquet(entries.select("origin", "source", "seq", "side.account", "amount", "account_to_credit", "side.type"),
                  f"{run_dir}/transactions", mode="append")
    return result.select("origin", "source", "seq", "account", "account_to_credit", "amount", "cleared", "new_balance")
