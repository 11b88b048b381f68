"""Settlement under the three credit timings: deferred, daily epochs, serial.

Under every timing a debit's balance is

    balance_after = (running sum of the account's input rows through the debit)
                  + (credits that have landed on the account before the debit)

The first term is the same for all timings.  The second depends on earlier
decisions: credits go to the recipient when accepted, back to the payer when
not.  Deferred timing lands no credit before any input row.  Daily epochs land
a debit's credit at the end of its arrival day.  Serial timing lands it right
after the debit.

Decisions are found as a fixpoint.  Start from a guess (all accepted), compute
credits from the guess, recompute every decision, and repeat until nothing
changes.  A decision depends only on credits landing before it, so after round
k the first k "layers" of the dependency order are final; any fixpoint is the
sequential answer.  Each round shuffles the accounts still to decide by
account and folds each one in log order together with the credits it receives
(``operators.credit_fold``: own reversals resolve within the fold, so only
cross-account credits wait for the next round); its result is written to the
shared work folder to cut lineage.  Deferred timing needs no rounds:
its decisions are the running sum alone, split by day for hot accounts.

Days with many rows are settled one after the other instead (``settle_by_day``):
a day's decisions depend only on the balances it opens with.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions import is_exact
from ledgerflow.operators.credit_fold import FoldState, fold_segment
from ledgerflow.operators.running import running_sums
from ledgerflow.plans.ledger import LOG_ORDER, build_ledger, read_logs
from ledgerflow.plans.settlement import with_running_balance
from ledgerflow.session import new_run_dir, settings
from ledgerflow.sources import fs
from ledgerflow.sources.store import write_and_read, write_parquet
from ledgerflow.sources.tables import read_table

DEBIT_KEY = ["origin", "source", "seq"]

# What settlement reads of a ledger row.
_SETTLED_FROM = [*DEBIT_KEY, "origin_rank", "log_offset", "arrived_at", "day", "account", "amount", "account_to_credit", "type",
                 "signed"]

# From so many ledger rows a day on, settling one day after the other takes less time than rounds over all days.
ROWS_PER_DAY = 20_000

# Shuffle files go as soon as their query has ended, so that the disk holds one round at a time.
_LEAN = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_log = logging.getLogger(__name__)


class SettlementDidNotConverge(RuntimeError):
    pass


def debits_with_base(ledger: DataFrame, opening: DataFrame | None = None) -> DataFrame:
    """Phase-0 DEBIT rows with ``base`` = running balance of input rows (plus an opening balance)."""
    run = with_running_balance(ledger, "base")
    debits = run.where(is_exact("type", "DEBIT"))
    if opening is not None:
        o = opening.select(F.col("account").alias("_oa"), F.col("balance").alias("_open"))
        debits = debits.join(o, debits["account"] == o["_oa"], "left").withColumn(
            "base", F.col("base") + F.coalesce(F.col("_open"), F.lit(0).cast("bigint"))).drop("_oa", "_open")
    return debits.select(*DEBIT_KEY, "account", "account_to_credit", "amount", "arrived_at", "log_offset",
                         "origin_rank", "day", "base")


_DECISION = T.StructType([
    T.StructField("origin", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("seq", T.LongType()), T.StructField("account", T.StringType()),
    T.StructField("account_to_credit", T.StringType()), T.StructField("amount", T.LongType()),
    T.StructField("day", T.LongType()), T.StructField("pos_t", T.LongType()),
    T.StructField("log_offset", T.LongType()), T.StructField("origin_rank", T.IntegerType()),
    T.StructField("balance_after", T.LongType()), T.StructField("accepted", T.BooleanType())])


def _decisions(decided: DataFrame) -> DataFrame:
    """The columns of ``_DECISION``, with amount and day as 32-bit numbers."""
    return decided.select(*[f.name for f in _DECISION.fields]).withColumns(
        {name: F.col(name).cast("int") for name in ("amount", "day")})


def _fold_accounts(timing: str):
    """Per-partition fold: walk each account's events in order and decide its debits.

    Events: the account's own input rows (kind 1) and credits from other
    accounts' debits accepted in the previous round (kind 0).  An own debit is
    accepted when the balance after it is >= 0; its credit lands on the payer
    when rejected (or when it pays itself): right away under serial timing, at
    the end of its day under epoch timing.  Each decided debit is emitted with
    what the next round needs to place its credit.  An account may continue
    into the next Arrow batch, so its fold state is carried across batches.
    """
    serial = timing == "serial"
    names = [f.name for f in _DECISION.fields]
    dtypes = {"seq": "int64", "amount": "int64", "day": "int64", "pos_t": "int64", "log_offset": "int64",
              "origin_rank": "int32", "balance_after": "int64", "accepted": "bool"}
    carried = ["origin", "source", "seq", "acct", "atc", "amount", "day", "pos_t", "log_offset", "origin_rank"]

    def run(batches):
        acct_now, state = None, FoldState()
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            acct = pdf["acct"].to_numpy(dtype=object)
            t = pdf["t"].to_numpy(dtype=np.int64)
            v = pdf["v"].to_numpy(dtype=np.int64)
            own = ((pdf["kind"] == 1) & pdf["is_debit"].fillna(False).astype(bool)).to_numpy(dtype=bool)
            self_pay = pdf["self_pay"].fillna(False).to_numpy(dtype=bool)
            amount = pdf["amount"].fillna(0).to_numpy(dtype=np.int64)
            starts = np.concatenate(([0], np.flatnonzero(acct[1:] != acct[:-1]) + 1))
            ends = np.append(starts[1:], n)
            bal_after = np.zeros(n, dtype=np.int64)
            ok = np.zeros(n, dtype=bool)
            for a, b in zip(starts.tolist(), ends.tolist()):
                if acct[a] != acct_now:
                    acct_now, state = acct[a], FoldState()
                bal_after[a:b], ok[a:b], state = fold_segment(t[a:b], v[a:b], own[a:b], self_pay[a:b],
                                                              amount[a:b], serial, state)
            if own.any():
                out = pdf.loc[own, carried].rename(columns={"acct": "account", "atc": "account_to_credit"})
                out["balance_after"] = bal_after[own]
                out["accepted"] = ok[own]
                yield out.astype(dtypes)[names]

    return run


def _account_events(ledger: DataFrame, timing: str) -> DataFrame:
    """Own input rows of every account in fold order (static across rounds)."""
    debit = is_exact("type", "DEBIT")
    t = F.lit(0).cast("bigint") if timing == "serial" else F.col("day").cast("bigint")
    return ledger.select(
        F.col("account").alias("acct"), t.alias("t"), F.lit(1).alias("kind"),
        F.unix_micros("arrived_at").alias("pos_t"), "log_offset", "origin_rank", F.lit(0).alias("sub"),
        F.col("signed").alias("v"), debit.alias("is_debit"),
        (debit & (F.col("account_to_credit") == F.col("account"))).alias("self_pay"),
        F.col("amount").cast("bigint").alias("amount"), *DEBIT_KEY,
        F.col("account_to_credit").alias("atc"), F.col("day").cast("bigint").alias("day"))


def _incoming(moved: DataFrame, timing: str) -> DataFrame:
    """Credits (``v``, negative when withdrawn) of debits to other accounts, placed where they land."""
    common = [F.lit(0).alias("kind"), F.lit(False).alias("is_debit"), F.lit(False).alias("self_pay"),
              F.lit(0).cast("bigint").alias("amount"), F.lit(None).cast("string").alias("origin"),
              F.lit(None).cast("string").alias("source"), F.lit(None).cast("bigint").alias("seq"),
              F.lit(None).cast("string").alias("atc"), F.lit(None).cast("bigint").alias("day")]
    if timing == "serial":
        return moved.select(F.col("account_to_credit").alias("acct"), F.lit(0).cast("bigint").alias("t"),
                            "pos_t", "log_offset", "origin_rank", F.lit(1).alias("sub"), "v", *common)
    per_day = moved.groupBy(F.col("account_to_credit").alias("acct"), (F.col("day") + 1).alias("t")) \
        .agg(F.sum("v").alias("v"))
    return per_day.select("acct", "t", F.lit(None).cast("bigint").alias("pos_t"),
                          F.lit(None).cast("bigint").alias("log_offset"), F.lit(None).cast("int").alias("origin_rank"),
                          F.lit(0).alias("sub"), "v", *common)


_MOVED = ["account", "account_to_credit", "day", "pos_t", "log_offset", "origin_rank"]


def settle_fixpoint(ledger: DataFrame, timing: str, max_rounds: int | None = None,
                    start_accepted: bool = True, run_dir: str | None = None) -> DataFrame:
    """Decide every DEBIT of ``ledger`` under ``timing`` ('serial' or 'epochs').

    Round 1 folds every account with credits from a starting guess (every
    debit accepted).  An account's fold depends only on its own rows and the
    credits it receives, so a later round re-folds only the recipients of
    debits whose decision just flipped; when no decision flips, the decisions
    are a fixpoint, which is the sequential answer.  A round writes only the
    decisions of the accounts it folds and the flips among them, which correct
    the credits of the guess; an account's last fold counts.

    Returns one row per DEBIT with account, account_to_credit, amount, day,
    balance_after and accepted, stored under ``run_dir`` (a new folder).
    """
    spark = ledger.sparkSession
    run_dir = run_dir or new_run_dir(spark, f"settle-{timing}")
    with settings(spark, _LEAN):
        own = write_and_read(_account_events(ledger, timing), f"{run_dir}/own")
        guessed = own.where(F.col("is_debit") & (F.col("atc") != F.col("acct")) & F.lit(start_accepted)).select(
            F.col("acct").alias("account"), F.col("atc").alias("account_to_credit"), *_MOVED[2:], F.col("amount").alias("v"))
        order = (["t", "pos_t", "log_offset", "origin_rank", "sub"] if timing == "serial"
                 else ["t", "kind", "pos_t", "log_offset", "origin_rank", "sub"])
        fold = _fold_accounts(timing)
        elsewhere = F.col("account_to_credit") != F.col("account")

        def of_all_rounds(table: DataFrame, name: str) -> DataFrame:
            return spark.read.schema(table.schema).parquet(*[f"{run_dir}/{name}/{i}" for i in range(1, rounds + 1)])

        rounds, flips = 0, None
        while True:
            moved, events = guessed, own
            if flips is not None:
                signed = F.when(F.col("accepted"), F.col("amount")).otherwise(-F.col("amount"))
                to_fold = (flips.where((F.col("round") == rounds) & elsewhere)
                           .select(F.col("account_to_credit").alias("acct")).distinct())
                moved = (moved.unionByName(flips.where(elsewhere).select(*_MOVED, signed.alias("v")))
                         .join(to_fold.toDF("account_to_credit"), "account_to_credit", "left_semi"))
                events = events.join(to_fold, "acct", "left_semi")
            rounds += 1
            events = events.unionByName(_incoming(moved, timing))
            # without a fixed number of partitions, the few accounts of a late round share a few tasks
            new = write_and_read(events.repartition("acct").sortWithinPartitions("acct", *order)
                                 .mapInPandas(fold, _DECISION).withColumn("round", F.lit(rounds)), f"{run_dir}/decided/{rounds}")
            if flips is None:
                changed = new.where(F.col("accepted") != F.lit(start_accepted))
            else:
                before = flips.groupBy(*[F.col(c).alias(f"_{c}") for c in DEBIT_KEY]).agg(
                    F.max_by("accepted", "round").alias("_before"))
                same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in DEBIT_KEY]
                changed = (new.join(before, same, "left")
                           .where(F.col("accepted") != F.coalesce("_before", F.lit(start_accepted))).select(*new.columns))
            changed = write_and_read(changed, f"{run_dir}/flips/{rounds}")
            flips = of_all_rounds(changed, "flips")
            n_flips = changed.where(elsewhere).count()
            _log.info("%s settlement round %d: %d payments to other accounts decided anew", timing, rounds, n_flips)
            if n_flips == 0:
                break
            if max_rounds is not None and rounds >= max_rounds:
                raise SettlementDidNotConverge(f"decisions still changing after {rounds} rounds")
        last = write_and_read(flips.where(elsewhere).groupBy(F.col("account_to_credit").alias("account"))
                              .agg((F.max("round") + 1).alias("_last")), f"{run_dir}/last")
        decided = (of_all_rounds(new, "decided").join(last, "account", "left")
                   .where(F.col("round") == F.coalesce("_last", F.lit(1))))
    for done in ("own", "flips"):
        fs.remove_folder(spark, f"{run_dir}/{done}")
    return _decisions(decided)


def deferred_decisions(debits: DataFrame) -> DataFrame:
    return debits.withColumn("balance_after", F.col("base")).withColumn("accepted", F.col("base") >= 0)


def credits_of(decided: DataFrame) -> DataFrame:
    """One CREDIT per decided debit: to the recipient if accepted, else back to the payer."""
    return decided.select(
        *DEBIT_KEY, F.lit(1).alias("phase"),
        F.when(F.col("accepted"), F.col("account_to_credit")).otherwise(F.col("account")).alias("account"),
        "amount", "account_to_credit", F.lit("CREDIT").alias("type"), F.lit(None).cast("bigint").alias("balance_after"),
        "accepted", "day")


# ---------------------------------------------------------------- daily epochs

def settle_by_day(ledger: DataFrame, run_dir: str) -> DataFrame:
    """Decide every DEBIT under daily epochs, one day after the other; returns what ``settle_fixpoint`` does.

    Sums within a day are taken once for all days.  Each day then adds the balances that its accounts open with, and
    leaves the balances after its credits to the next day, so every row is settled once and no account is held by one task.
    """
    spark = ledger.sparkSession
    names = [f.name for f in _DECISION.fields]
    with settings(spark, _LEAN):
        until_now = (Window.partitionBy("account", "day").orderBy(*LOG_ORDER)
                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        rows = ledger.select(*DEBIT_KEY, "account", "account_to_credit", F.col("amount").cast("bigint").alias("amount"),
                             F.col("day").cast("bigint").alias("day"), F.unix_micros("arrived_at").alias("pos_t"), "log_offset",
                             "origin_rank", "signed", is_exact("type", "DEBIT").alias("is_debit"),
                             F.sum("signed").over(until_now).alias("run"))
        # a day's rows go to a few files, however many tasks there are
        (rows.withColumn("of_day", F.col("day")).repartition("of_day", F.pmod(F.hash("account"), F.lit(8)))
         .write.partitionBy("of_day").parquet(f"{run_dir}/days"))
        days = sorted(int(n.split("=", 1)[1]) for n in fs.list_names(spark, f"{run_dir}/days") if n.startswith("of_day="))
        balances = spark.createDataFrame([], "account string, balance bigint")
        for place, day in enumerate(days):
            today = spark.read.schema(rows.schema).parquet(f"{run_dir}/days/of_day={day}")
            after = F.col("run") + F.coalesce("balance", F.lit(0).cast("bigint"))
            decided = write_and_read(
                today.where("is_debit").join(balances, "account", "left").withColumn("balance_after", after)
                .withColumn("accepted", after >= 0).select(*names), f"{run_dir}/decided/{day}")
            moves = today.select("account", F.col("signed").alias("balance")).unionByName(
                credits_of(decided).select("account", F.col("amount").alias("balance")))
            balances = write_and_read(balances.unionByName(moves).groupBy("account").agg(F.sum("balance").alias("balance")),
                                      f"{run_dir}/balances/{day}")
            if place:
                fs.remove_folder(spark, f"{run_dir}/balances/{days[place - 1]}")
    for done in ("days", "balances"):
        fs.remove_folder(spark, f"{run_dir}/{done}")
    if not days:
        return _decisions(spark.createDataFrame([], _DECISION))
    return _decisions(spark.read.schema(_DECISION).parquet(*[f"{run_dir}/decided/{day}" for day in days]))


def settle_daily(ledger: DataFrame, run_dir: str, max_rounds: int | None = None) -> DataFrame:
    """Decide every DEBIT under daily epochs: day by day if the days are large, else in rounds over all days.

    ``ledger`` is read several times; the decisions are stored under ``run_dir`` (a new folder).
    """
    n_rows, n_days = ledger.agg(F.count("*"), F.countDistinct("day")).first()
    if n_rows >= ROWS_PER_DAY * max(n_days, 1):
        return settle_by_day(ledger, run_dir)
    return write_and_read(settle_fixpoint(ledger, "epochs", max_rounds, run_dir=f"{run_dir}/rounds"), f"{run_dir}/decided")


def closing_balances(ledger: DataFrame, decided: DataFrame) -> DataFrame:
    """(epoch day, account) closing balance for every account touched in that epoch.

    Touched: an input row that day, or a credit landing at that day's end.
    Per (account, day) totals are summed with a cumulative window per account;
    that table has one row per account-day, so hot accounts stay small.
    """
    t0 = ledger.select("account", "day", F.col("signed").alias("v"))
    cr = credits_of(decided).select("account", "day", F.col("amount").cast("bigint").alias("v"))
    per = t0.unionByName(cr).groupBy("account", "day").agg(F.sum("v").alias("v"))
    w = Window.partitionBy("account").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = per.withColumn("balance", F.sum("v").over(w))
    return out.select("day", "account", "balance")


def _with_opening(ledger: DataFrame, opening: DataFrame, day: int) -> DataFrame:
    """Prepend one non-debit row per account carrying its opening balance, dated ``day``."""
    rows = opening.select(
        F.lit("opening").alias("origin"), F.lit(-1).alias("origin_rank"), F.lit(None).cast("string").alias("source"),
        F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("bigint").alias("log_offset"),
        F.lit(None).cast("timestamp").alias("arrived_at"), F.lit(None).cast("timestamp").alias("ts"),
        F.lit(day).cast("int").alias("day"), "account", F.lit(None).cast("int").alias("amount"),
        F.lit(None).cast("string").alias("account_to_credit"), F.lit(None).cast("string").alias("reference"),
        F.lit(None).cast("string").alias("description"), F.lit("OPENING").alias("type"),
        F.col("balance").alias("signed"))
    return ledger.unionByName(rows.select(*ledger.columns))


def settle_epochs_into(ledger: DataFrame, store_dir: str, max_rounds: int | None = None) -> None:
    """Settle the epochs of ``ledger`` not yet committed in ``store_dir``.

    Opening balances come from the stored closing balances of committed
    epochs.  Ledger rows and closing balances are written under their epoch
    (a retried epoch overwrites its own folder), then one commit marker per
    epoch is written, in epoch order, last.  Marked epochs are skipped.

    The ledger and the decisions are stored once meanwhile, as several outputs read them.
    """
    work = new_run_dir(ledger.sparkSession, "settle-work")
    try:
        _settle_pending(ledger, store_dir, work, max_rounds)
    finally:
        fs.remove_folder(ledger.sparkSession, work)


def _settle_pending(ledger: DataFrame, store_dir: str, work: str, max_rounds: int | None) -> None:
    spark = ledger.sparkSession
    marks = [n for n in fs.list_names(spark, f"{store_dir}/_committed") if n.startswith("day=")]
    done = sorted(int(n.split("=", 1)[1]) for n in marks)
    first_pending = None
    if done:
        last = done[-1]
        first_pending = last + 1
        closing = spark.read.parquet(f"{store_dir}/closing").where(F.col("day") <= last)
        opening = closing.groupBy("account").agg(F.max_by("balance", "day").alias("balance"))
        ledger = _with_opening(ledger.where(F.col("day") > last), opening, last)
    ledger = write_and_read(ledger.select(*_SETTLED_FROM), f"{work}/ledger")
    days = sorted(r["day"] for r in ledger.where(F.col("origin") != "opening").select("day").distinct().collect())
    if not days:
        return
    decided = settle_daily(ledger, f"{work}/settled", max_rounds)
    rows = decided.select(*DEBIT_KEY, F.lit(0).alias("phase"), "account", "amount", "account_to_credit",
                          F.lit("DEBIT").alias("type"), "balance_after", "accepted", "day")
    write_parquet(rows.unionByName(credits_of(decided)), f"{store_dir}/ledger", mode="append_overwrite",
                  partition_by=["day"])
    closing = closing_balances(ledger, decided)
    if first_pending is not None:
        closing = closing.where(F.col("day") >= first_pending)
    write_parquet(closing, f"{store_dir}/closing", mode="append_overwrite", partition_by=["day"])
    for day in days:
        fs.write_marker(spark, f"{store_dir}/_committed/day={day}")


def read_committed(spark: SparkSession, store_dir: str, table: str) -> DataFrame:
    """Rows of committed epochs only (folders without a marker are ignored)."""
    marks = [int(n.split("=", 1)[1]) for n in fs.list_names(spark, f"{store_dir}/_committed") if n.startswith("day=")]
    df = spark.read.parquet(f"{store_dir}/{table}")
    return df.where(F.col("day").isin(marks))


def settle_epochs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settle payments day by day: credits land at the end of each UTC arrival day."""
    store = f"{new_run_dir(spark, 'settle_epochs')}/store"
    settle_epochs_into(build_ledger(*read_logs(spark, tables_dir)), store)
    rows = read_committed(spark, store, "ledger").where(F.col("phase") == 0)
    return rows.select(*DEBIT_KEY, F.date_from_unix_date("day").alias("epoch"), "account", "amount",
                       "balance_after", "accepted")


def epoch_closing_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing balance of every account touched in each daily epoch."""
    store = f"{new_run_dir(spark, 'epoch_closing_balances')}/store"
    settle_epochs_into(build_ledger(*read_logs(spark, tables_dir)), store)
    return read_committed(spark, store, "closing").select(
        F.date_from_unix_date("day").alias("epoch"), "account", "balance")


def balance_at_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each balance query answered as of the moment it was asked, under daily settlement.

    Input rows count from their arrival, credits from the midnight after their
    debit's day.  Rows, credits and queries go through one per-account running
    sum ordered by time (values before queries at equal times): an as-of join
    without a join, split by day for hot accounts.
    """
    run_dir = new_run_dir(spark, "balance_at_time")
    ledger = write_and_read(build_ledger(*read_logs(spark, tables_dir)).select(*_SETTLED_FROM), f"{run_dir}/work/ledger")
    decided = settle_daily(ledger, f"{run_dir}/work/settled")
    lookups = read_table(spark, tables_dir, "balance_lookups")
    day_us = 86_400_000_000
    rows = ledger.select("account", F.unix_micros("arrived_at").alias("t"), F.col("signed").alias("v"))
    credits = credits_of(decided).select("account", ((F.col("day") + 1) * F.lit(day_us)).alias("t"),
                                         F.col("amount").cast("bigint").alias("v"))
    values = rows.unionByName(credits).select("account", "t", "v", F.lit(1).alias("n"), F.lit(0).alias("sub"),
                                              F.lit(None).cast("bigint").alias("lookup_id"))
    asks = lookups.where(F.col("account").isNotNull()).select(
        "account", F.unix_micros("asked_at").alias("t"), F.lit(0).cast("bigint").alias("v"), F.lit(0).alias("n"),
        F.lit(1).alias("sub"), "lookup_id")
    events = values.unionByName(asks).withColumn("_day", F.floor(F.col("t") / F.lit(day_us)))
    events = events.withColumn("_tie", F.coalesce(F.col("lookup_id"), F.lit(-1).cast("bigint")))
    ran = running_sums(events, ["account"], ["t", "sub", "_tie"], {"bal": "v", "cnt": "n"}, split="_day")
    answers = ran.where(F.col("sub") == 1).select("lookup_id", F.when(F.col("cnt") > 0, F.col("bal")).alias("balance"))
    answered = write_and_read(lookups.join(answers, "lookup_id", "left").select("lookup_id", "account", "asked_at", "balance"),
                              f"{run_dir}/answers")
    fs.remove_folder(spark, f"{run_dir}/work")
    return answered


# ---------------------------------------------------------------- serial

def settle_serial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settle as if each credit lands right after its debit, before the next input row.

    Writes the settled ledger (input rows and credits) under a fresh run folder.
    """
    run_dir = new_run_dir(spark, "settle_serial")
    ledger = build_ledger(*read_logs(spark, tables_dir))
    decided = settle_fixpoint(ledger, "serial")
    d = decided.select(*DEBIT_KEY, F.lit(0).alias("phase"), "account", "amount", "account_to_credit",
                       F.lit("DEBIT").alias("type"), "balance_after", "accepted", "day")
    stored = write_and_read(d.unionByName(credits_of(decided)), f"{run_dir}/settled")
    return stored.where(F.col("phase") == 0).select(*DEBIT_KEY, "account", "amount", "balance_after", "accepted")


def timing_policy_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per paying account: debits accepted under deferred, daily-epoch and serial timing.

    Only the counts of a timing stay when it is settled, so that the disk holds the decisions of one timing at a time.
    """
    run_dir = new_run_dir(spark, "timing_policy_comparison")
    ledger = write_and_read(build_ledger(*read_logs(spark, tables_dir)).select(*_SETTLED_FROM), f"{run_dir}/ledger")
    ways = {"deferred": lambda work: deferred_decisions(debits_with_base(ledger)),
            "daily": lambda work: settle_daily(ledger, work),
            "serial": lambda work: settle_fixpoint(ledger, "serial", run_dir=work)}
    counts = None
    for name, settle in ways.items():
        per = settle(f"{run_dir}/{name}").groupBy("account").agg(
            F.count(F.lit(1)).alias("n_debits"), F.count(F.when(F.col("accepted"), True)).alias(f"accepted_{name}"))
        per = write_and_read(per if counts is None else per.drop("n_debits"), f"{run_dir}/counts/{name}")
        fs.remove_folder(spark, f"{run_dir}/{name}")
        counts = per if counts is None else counts.join(per, "account")
    fs.remove_folder(spark, f"{run_dir}/ledger")
    return counts
