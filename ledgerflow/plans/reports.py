"""Reports over the settled ledger: statements, totals, flows, audits.

Each job reads the landed logs, settles them under deferred timing (a lazy
plan; Catalyst prunes what a report does not use) and aggregates.  Grouped
aggregates combine map-side, so hot accounts cost one partial row per split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions import holder_signed_amount, is_exact, utc_date
from ledgerflow.operators.running import running_sums
from ledgerflow.plans.ledger import ORIGIN_PAYMENT, ORIGIN_POSTING, ORIGIN_RANK, build_ledger, read_logs
from ledgerflow.plans.settlement import balances_from_settled, settle_deferred_ledger
from ledgerflow.session import new_run_dir
from ledgerflow.sources import fs
from ledgerflow.sources.store import write_and_read
from ledgerflow.sources.tables import read_table


def _settled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return settle_deferred_ledger(build_ledger(*read_logs(spark, tables_dir)))


def _debits0(settled: DataFrame) -> DataFrame:
    return settled.where((F.col("phase") == 0) & is_exact("type", "DEBIT"))


def account_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every settled line of every account with its running balance.

    Lines run through the account's input rows in log order, then the credits
    it received in the log order of their debits.  Line numbers and balances
    are running sums, split by (phase, arrival day) so hot accounts spread out.
    """
    settled = _settled(spark, tables_dir).withColumn("_part", F.col("phase") * 1_000_000 + F.col("day"))
    order = ["phase", "arrived_at", "log_offset", "origin_rank"]
    lines = running_sums(settled, ["account"], order, {"line_no": F.lit(1), "balance": "signed"}, split="_part")
    return lines.select("account", "line_no", "origin", "phase", "source", "seq", "type", "amount", "balance")


def daily_settlement_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted and reversed debits per UTC arrival day under deferred settlement."""
    d = _debits0(_settled(spark, tables_dir))
    amt = F.col("amount").cast("bigint")
    return d.groupBy(utc_date("arrived_at").alias("day")).agg(
        F.count(F.when(F.col("accepted"), True)).alias("n_accepted"),
        F.coalesce(F.sum(F.when(F.col("accepted"), amt)), F.lit(0).cast("bigint")).alias("amount_accepted"),
        F.count(F.when(~F.col("accepted"), True)).alias("n_reversed"),
        F.coalesce(F.sum(F.when(~F.col("accepted"), amt)), F.lit(0).cast("bigint")).alias("amount_reversed"),
    )


def reversal_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose debits were reversed for lack of funds."""
    d = _debits0(_settled(spark, tables_dir)).where(~F.col("accepted"))
    return d.groupBy("account").agg(
        F.count(F.lit(1)).alias("n_reversed"), F.sum(F.col("amount").cast("bigint")).alias("reversed_amount"),
        F.min("arrived_at").alias("first_arrived_at"), F.max("arrived_at").alias("last_arrived_at"))


def counterparty_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money that moved: accepted debits per (payer, recipient)."""
    d = _debits0(_settled(spark, tables_dir)).where(F.col("accepted"))
    return d.groupBy(F.col("account").alias("payer"), F.col("account_to_credit").alias("recipient")).agg(
        F.count(F.lit(1)).alias("n_payments"), F.sum(F.col("amount").cast("bigint")).alias("amount"))


def top_accounts_by_volume(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` accounts that paid out most in accepted debits.

    The top-k is taken with orderBy + limit, which Spark runs as a per-split
    top-k merged on the driver (k rows), not a global sort.
    """
    d = _debits0(_settled(spark, tables_dir)).where(F.col("accepted"))
    per = d.groupBy("account").agg(F.sum(F.col("amount").cast("bigint")).alias("amount"),
                                   F.count(F.lit(1)).alias("n_payments"))
    top = per.orderBy(F.col("amount").desc(), F.col("account").asc()).limit(k)
    w = Window.orderBy(F.col("amount").desc(), F.col("account").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "account", "amount", "n_payments")


def overdrawn_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with a negative settled balance and what drove them there."""
    settled = _settled(spark, tables_dir)
    other_posting = ((F.col("phase") == 0) & (F.col("origin") == "posting") & ~is_exact("type", "CREDIT")
                     & ~is_exact("type", "DEBIT"))
    per = settled.groupBy("account").agg(
        F.sum("signed").alias("balance"),
        F.count(F.when(other_posting, True)).alias("n_non_credit_postings"),
        F.count(F.when((F.col("phase") == 1) & (F.col("amount") < 0), True)).alias("n_negative_received"))
    return per.where(F.col("balance") < 0)


def settlement_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's balance broken into deposits, other postings, debits, credits and reversals."""
    settled = _settled(spark, tables_dir)
    amt = F.col("amount").cast("bigint")
    p0, p1 = F.col("phase") == 0, F.col("phase") == 1
    posting = p0 & (F.col("origin") == "posting")

    def total(cond, value=amt):
        return F.coalesce(F.sum(F.when(cond, value)), F.lit(0).cast("bigint"))

    return settled.groupBy("account").agg(
        total(posting & is_exact("type", "CREDIT")).alias("deposits"),
        total(posting & ~is_exact("type", "CREDIT") & ~is_exact("type", "DEBIT"), -amt).alias("other_postings"),
        total(p0 & is_exact("type", "DEBIT")).alias("debits_out"),
        total(p1 & F.col("accepted")).alias("credits_in"),
        total(p1 & ~F.col("accepted")).alias("reversals_in"),
        F.sum("signed").alias("balance"))


def settlement_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count violations of the settled ledger's invariants, one row per check.

    The checks read the ledger several times, so it is settled and stored once; only their counts stay.
    """
    run_dir = new_run_dir(spark, "settlement_audit")
    columns = ["origin", "phase", "source", "seq", "account", "amount", "account_to_credit", "type", "accepted", "signed"]
    try:
        settled = write_and_read(_settled(spark, tables_dir).select(*columns), f"{run_dir}/settled")
        return write_and_read(audit_settled(settled), f"{run_dir}/checks")
    finally:
        fs.remove_folder(spark, f"{run_dir}/settled")


def audit_settled(settled: DataFrame) -> DataFrame:
    key = ["origin", "source", "seq"]
    debits = _debits0(settled).select(*key, F.col("amount").alias("d_amount"), F.col("account").alias("d_account"),
                                      F.col("account_to_credit").alias("d_to"), F.col("accepted").alias("d_ok"),
                                      F.lit(True).alias("has_debit"))
    credits = settled.where(F.col("phase") == 1).select(*key, "amount", "account", F.lit(True).alias("has_credit"))
    j = credits.join(debits, key, "full_outer")
    expected = F.when(F.col("d_ok"), F.col("d_to")).otherwise(F.col("d_account"))
    both = F.col("has_credit") & F.col("has_debit")
    counts = ["credit_amount", "credit_target", "orphan_credit"]
    per_debit = j.groupBy(*key).agg(
        F.max("has_debit").alias("has_debit"), F.count("has_credit").alias("n_credits"),
        F.count(F.when(both & ~F.col("amount").eqNullSafe(F.col("d_amount")), True)).alias("credit_amount"),
        F.count(F.when(both & ~F.col("account").eqNullSafe(expected), True)).alias("credit_target"),
        F.count(F.when(F.col("has_credit") & F.col("has_debit").isNull(), True)).alias("orphan_credit"))
    row = per_debit.agg(
        F.count(F.when(F.col("has_debit") & (F.col("n_credits") != 1), True)).alias("one_credit_per_debit"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts])
    sums = settled.agg(
        F.coalesce(F.sum("signed"), F.lit(0)).alias("total"),
        F.coalesce(F.sum(F.when((F.col("phase") == 0) & ~is_exact("type", "DEBIT"), F.col("signed"))),
                   F.lit(0)).alias("non_debit"))
    c5 = sums.select(F.when(F.col("total") != F.col("non_debit"), 1).otherwise(0).cast("bigint").alias("n"))
    per_check = row.select(F.expr("stack(4, 'one_credit_per_debit', one_credit_per_debit, 'credit_amount', credit_amount, "
                                  "'credit_target', credit_target, 'orphan_credit', orphan_credit) AS (check_name, n_violations)"))
    return (per_check
            .unionByName(c5.select(F.lit("balance_sum").alias("check_name"), F.col("n").alias("n_violations"))))


def account_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: debits paid, times named as recipient, postings, first and last arrival."""
    ledger = build_ledger(*read_logs(spark, tables_dir))
    is_pay = F.col("origin") == "payment"
    roles = F.array(
        F.struct(F.col("account").alias("acct"),
                 F.when(is_pay, F.lit("payer")).otherwise(F.lit("posting")).alias("role")),
        F.struct(F.when(is_pay, F.col("account_to_credit")).alias("acct"), F.lit("recipient").alias("role")))
    rows = (ledger.select("arrived_at", F.explode(roles).alias("r"))
            .where(F.col("r.acct").isNotNull()).select(F.col("r.acct").alias("account"), "r.role", "arrived_at"))
    return rows.groupBy("account").agg(
        F.count(F.when(F.col("role") == "payer", True)).alias("n_paid"),
        F.count(F.when(F.col("role") == "recipient", True)).alias("n_named_recipient"),
        F.count(F.when(F.col("role") == "posting", True)).alias("n_postings"),
        F.min("arrived_at").alias("first_arrived_at"), F.max("arrived_at").alias("last_arrived_at"))


def first_seen_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each account first appeared in log order, and in which role.

    Every task sorts its appearances, so they carry numbers only where these tell the log and the role.
    """
    ledger = build_ledger(*read_logs(spark, tables_dir))
    is_pay = F.col("origin_rank") == ORIGIN_RANK[ORIGIN_PAYMENT]
    names = F.array("account", F.when(is_pay, F.col("account_to_credit")))
    rows = ledger.select("arrived_at", "log_offset", "origin_rank", "source", "seq",
                         F.posexplode(names).alias("role_rank", "name")).where(F.col("name").isNotNull())
    first = rows.groupBy(F.col("name").alias("account")).agg(F.min(F.struct(
        "arrived_at", "log_offset", "origin_rank", "role_rank", "source", "seq")).alias("f"))
    paid = F.col("f.origin_rank") == ORIGIN_RANK[ORIGIN_PAYMENT]
    role = F.when(F.col("f.role_rank") == 1, "recipient").when(paid, "payer").otherwise("posting")
    return first.select("account", F.col("f.arrived_at").alias("first_arrived_at"),
                        F.when(paid, ORIGIN_PAYMENT).otherwise(ORIGIN_POSTING).alias("first_origin"),
                        F.col("f.source").alias("first_source"), F.col("f.seq").alias("first_seq"), role.alias("first_role"))


def _appearances(ledger: DataFrame) -> DataFrame:
    """(account) once per ledger row it appears in, as account or as a payment's recipient."""
    names = F.array_distinct(F.array(
        F.col("account"), F.when(F.col("origin") == "payment", F.col("account_to_credit"))))
    return ledger.select(F.explode(names).alias("account")).where(F.col("account").isNotNull())


def unregistered_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts used in the ledger that the account registry does not know (exact match)."""
    ledger = build_ledger(*read_logs(spark, tables_dir))
    per = _appearances(ledger).groupBy("account").agg(F.count(F.lit(1)).alias("n_rows"))
    holders = read_table(spark, tables_dir, "account_holders").select("account")
    return per.join(holders, "account", "left_anti")


def holder_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled balances summed per principal holder (unregistered accounts under null)."""
    balances = balances_from_settled(_settled(spark, tables_dir))
    holders = read_table(spark, tables_dir, "account_holders").select("account", "principal")
    return balances.join(holders, "account", "left").groupBy("principal").agg(
        F.count(F.lit(1)).alias("n_accounts"), F.sum("balance").alias("balance"))


def regrouped_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold the ledger per principal holder with the holder rule (DEBIT subtracts, all else adds).

    Rows are first summed per account (map-side combined), so the join to the
    registry sees one row per account, not one per ledger row.
    """
    ledger = build_ledger(*read_logs(spark, tables_dir))
    per = ledger.groupBy("account").agg(F.sum(holder_signed_amount()).alias("b"), F.count(F.lit(1)).alias("n"))
    holders = read_table(spark, tables_dir, "account_holders").select("account", "principal")
    return per.join(holders, "account", "left").groupBy("principal").agg(
        F.sum("b").alias("balance"), F.sum("n").alias("n_rows"))
