"""Jobs that tell what became of payments and put published balances right.

``payment_status`` settles committed batches only and reports every payment
once.  ``balance_restatements`` finds end-of-day balances that late arrivals
made wrong.  ``misspelt_account_repair`` moves money from misspelt account ids
to the registered accounts that they stand for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions import utc_date
from ledgerflow.operators.dedup import first_per_key
from ledgerflow.plans.ledger import build_ledger, payment_reason, read_logs
from ledgerflow.plans.ledger_sql import LEDGER_CTE, SETTLED_CTE
from ledgerflow.plans.settlement import balances_from_settled, decide, settled_ledger, with_running_balance
from ledgerflow.session import new_run_dir
from ledgerflow.sources.store import write_and_read, write_parquet
from ledgerflow.sources.tables import read_table


def payment_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment once: paid, reversed, invalid, or uncommitted when none of its rows was committed.

    Rows of uncommitted batches are left out before settlement, so they never change another payment's status.
    """
    payments, postings = read_logs(spark, tables_dir)
    markers = read_table(spark, tables_dir, "batch_commits")

    def marked(log: str) -> DataFrame:
        return markers.where(F.col("log") == log).select("source", "batch_id").distinct()

    known = payments.join(marked("payments-inflight").withColumn("committed", F.lit(True)), ["source", "batch_id"], "left")
    known = known.withColumn("rank", F.when(F.col("committed"), 0).otherwise(1))
    ledger = build_ledger(known.where("committed").select(*payments.columns),
                          postings.join(marked("transactions"), ["source", "batch_id"], "left_semi"))
    decided = (decide(with_running_balance(ledger)).where("origin = 'payment'")
               .select("source", "seq", "accepted"))
    status = (F.when(F.col("rank") == 1, "uncommitted").when(payment_reason().isNotNull(), "invalid")
              .when(F.col("accepted"), "paid").otherwise("reversed"))
    return (first_per_key(known, ["source", "seq"], ["rank", "log_offset"]).join(decided, ["source", "seq"], "left")
            .withColumn("status", status)
            .select("source", "seq", "account", "to_account", "amount", "arrived_at", "status",
                    F.when(F.col("status") == "paid", F.col("to_account"))
                    .when(F.col("status") == "reversed", F.col("account")).alias("credited")))


def balance_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which an account's balance by arrival differs from its balance by event time.

    Only rows whose two dates differ can cause this.  They become changes per account and day, which are summed
    before any window, and each stretch between two changes is expanded to its days.
    """
    ledger = build_ledger(*read_logs(spark, tables_dir))
    sides = F.explode(F.array(
        F.struct(utc_date("arrived_at").alias("day"), F.col("signed").alias("reported"), F.lit(0).cast("long").alias("restated")),
        F.struct(utc_date("ts").alias("day"), F.lit(0).cast("long").alias("reported"), F.col("signed").alias("restated"))))
    daily = (ledger.select("account", sides.alias("s")).groupBy("account", "s.day")
             .agg(F.sum("s.reported").alias("reported"), F.sum("s.restated").alias("restated")))
    by_day = Window.partitionBy("account").orderBy("day")
    through = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = daily.select("account", "day", F.lead("day").over(by_day).alias("next_day"),
                             F.sum("reported").over(through).alias("reported"),
                             F.sum("restated").over(through).alias("restated"))
    return (stretches.where("reported <> restated")
            .select("account", F.explode(F.sequence("day", F.date_sub("next_day", 1))).alias("day"), "reported", "restated"))


def _plain(account: str):
    return F.upper(F.regexp_replace(account, r"^\s+|\s+$", ""))


def repair_transfers(balances: DataFrame, holders: DataFrame) -> DataFrame:
    """account, registered, moved and new_balance for every misspelt account that holds money."""
    registered = holders.select("account").distinct()
    matches = (registered.groupBy(_plain("account").alias("plain"))
               .agg(F.count("*").alias("accounts"), F.min("account").alias("registered")).where("accounts = 1"))
    misspelt = (balances.where("balance <> 0").join(registered, "account", "left_anti")
                .withColumn("plain", _plain("account")).join(matches, "plain")
                .select("account", "registered", F.col("balance").alias("moved")))
    gained = misspelt.groupBy("registered").agg(F.sum("moved").alias("gained"))
    held = balances.select(F.col("account").alias("registered"), "balance")
    after = gained.join(held, "registered", "left").select(
        "registered", (F.col("gained") + F.coalesce("balance", F.lit(0))).alias("new_balance"))
    return misspelt.join(after, "registered").select("account", "registered", "moved", "new_balance")


def misspelt_account_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the transfers that empty misspelt accounts, and append them to a transactions log.

    Each transfer is two rows whose signed amounts cancel out, so the sum of all balances stays the same.
    """
    run_dir = new_run_dir(spark, "misspelt_account_repair")
    balances = write_and_read(balances_from_settled(settled_ledger(spark, tables_dir)), f"{run_dir}/balances")
    transfers = write_and_read(repair_transfers(balances, read_table(spark, tables_dir, "account_holders")),
                               f"{run_dir}/transfers")
    rows = F.explode(F.array(
        F.struct(F.col("account").alias("account"), (-F.col("moved")).alias("amount"), F.col("registered").alias("counterparty")),
        F.struct(F.col("registered").alias("account"), F.col("moved").alias("amount"), F.col("account").alias("counterparty"))))
    write_parquet(transfers.select(rows.alias("t")).select(
        "t.account", "t.amount", F.col("t.counterparty").alias("account_to_credit"), F.lit("CREDIT").alias("type")),
        f"{run_dir}/transactions", mode="append")
    return transfers


PAYMENT_STATUS_SQL = SETTLED_CTE.replace("FROM payment_requests", "FROM committed_payments").replace(
    "FROM ledger_postings", "FROM committed_postings").replace("WITH up AS", """
WITH committed_payments AS (
  SELECT * FROM payment_requests WHERE (source, batch_id) IN (
    SELECT (source, batch_id) FROM batch_commits WHERE log = 'payments-inflight')
), committed_postings AS (
  SELECT * FROM ledger_postings WHERE (source, batch_id) IN (
    SELECT (source, batch_id) FROM batch_commits WHERE log = 'transactions')
), up AS""", 1) + """, described AS (
  SELECT source, seq, account, to_account, amount, arrived_at, true AS committed FROM up
  UNION ALL
  SELECT source, seq, account, to_account, amount, arrived_at, false FROM (
    SELECT *, row_number() OVER (PARTITION BY source, seq ORDER BY log_offset) AS n FROM payment_requests
    WHERE (source, seq) NOT IN (SELECT (source, seq) FROM up)) WHERE n = 1
), judged AS (
  SELECT d.*, CASE WHEN NOT committed THEN 'uncommitted'
                   WHEN d.account IS NULL OR d.to_account IS NULL OR d.amount IS NULL THEN 'invalid'
                   WHEN s.accepted THEN 'paid' ELSE 'reversed' END AS status
  FROM described d LEFT JOIN decided s ON s.origin = 'payment' AND s.source = d.source AND s.seq = d.seq
)
SELECT source, seq, account, to_account, amount, arrived_at, status,
       CASE status WHEN 'paid' THEN to_account WHEN 'reversed' THEN account END AS credited
FROM judged"""

BALANCE_RESTATEMENTS_SQL = LEDGER_CTE + """, days AS (
  SELECT CAST(unnest(generate_series(
    (SELECT least(min(ts), min(arrived_at)) FROM ledger)::TIMESTAMP::DATE::TIMESTAMP,
    (SELECT greatest(max(ts), max(arrived_at)) FROM ledger)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS day
), late AS (
  SELECT DISTINCT account FROM ledger WHERE ts::TIMESTAMP::DATE <> arrived_at::TIMESTAMP::DATE
), sums AS (
  SELECT account, day,
         CAST(COALESCE(SUM(signed) FILTER (WHERE arrived_at::TIMESTAMP::DATE <= day), 0) AS BIGINT) AS reported,
         CAST(COALESCE(SUM(signed) FILTER (WHERE ts::TIMESTAMP::DATE <= day), 0) AS BIGINT) AS restated
  FROM ledger JOIN late USING (account) CROSS JOIN days GROUP BY account, day
)
SELECT * FROM sums WHERE reported <> restated"""

MISSPELT_ACCOUNT_REPAIR_SQL = SETTLED_CTE + """, matches AS (
  SELECT upper(trim(account)) AS plain, min(account) AS registered FROM account_holders
  GROUP BY ALL HAVING count(DISTINCT account) = 1
), misspelt AS (
  SELECT b.account, m.registered, b.balance AS moved FROM balances b JOIN matches m ON upper(trim(b.account)) = m.plain
  WHERE b.balance <> 0 AND b.account NOT IN (SELECT account FROM account_holders)
)
SELECT m.account, m.registered, m.moved,
       CAST(COALESCE(b.balance, 0) + SUM(m.moved) OVER (PARTITION BY m.registered) AS BIGINT) AS new_balance
FROM misspelt m LEFT JOIN balances b ON b.account = m.registered"""
