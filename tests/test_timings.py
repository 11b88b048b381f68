"""Serial and daily-epoch settlement against sequential one-row-at-a-time models."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerflow.plans import timing
from ledgerflow.plans.ledger import LOG_ORDER, build_ledger, read_logs
from ledgerflow.session import work_root
from ledgerflow.sources import fs
from tests.models import epochs_model, ledger_rows, serial_model


def _decisions(df):
    return {(r["origin"], r["source"], int(r["seq"])): (int(r["balance_after"]), bool(r["accepted"]))
            for r in df.collect()}


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_serial_matches_model(spark, request, which):
    tables = request.getfixturevalue(which)
    assert _decisions(timing.settle_serial(spark, tables)) == serial_model(ledger_rows(tables))


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_epochs_and_closing_match_model(spark, request, which):
    tables = request.getfixturevalue(which)
    want, closing = epochs_model(ledger_rows(tables))
    assert _decisions(timing.settle_epochs(spark, tables)) == want
    got = {((r["epoch"] - dt.date(1970, 1, 1)).days, r["account"]): int(r["balance"])
           for r in timing.epoch_closing_balances(spark, tables).collect()}
    assert got == closing


def test_epochs_rerun_skips_committed_and_continues(spark, sf0001, tmp_path):
    """Settling the first half, then everything, equals settling everything at once; a rerun adds nothing."""
    ledger = build_ledger(*read_logs(spark, sf0001))
    days = sorted(r["day"] for r in ledger.select("day").distinct().collect())
    mid = days[len(days) // 2]
    store = str(tmp_path / "store")
    timing.settle_epochs_into(ledger.where(F.col("day") < mid), store)
    timing.settle_epochs_into(ledger, store)
    timing.settle_epochs_into(ledger, store)
    rows = timing.read_committed(spark, store, "ledger").where(F.col("phase") == 0)
    got = {(r["origin"], r["source"], int(r["seq"])): (int(r["balance_after"]), bool(r["accepted"]))
           for r in rows.collect()}
    want, _ = epochs_model(ledger_rows(sf0001))
    assert got == want


def test_epochs_read_the_ledger_once(spark, sf0001, tmp_path):
    ledger = build_ledger(*read_logs(spark, sf0001)).localCheckpoint()
    read = spark.sparkContext.accumulator(0)

    def counted(_):
        read.add(1)
        return True

    each = F.udf(counted, "boolean").asNondeterministic()
    timing.settle_epochs_into(ledger.where(each("seq")), str(tmp_path / "store"))
    assert read.value == ledger.count()


def test_timing_comparison_counts(spark, sf0001):
    rows = ledger_rows(sf0001)
    serial = serial_model(rows)
    daily, _ = epochs_model(rows)
    got = timing.timing_policy_comparison(spark, sf0001).agg(
        F.sum("n_debits"), F.sum("accepted_daily"), F.sum("accepted_serial")).first()
    assert got[0] == len(serial)
    assert got[1] == sum(ok for _, ok in daily.values())
    assert got[2] == sum(ok for _, ok in serial.values())


def test_balance_at_time_brute_force(spark, sf0001):
    from tests.helpers import duck
    rows = ledger_rows(sf0001)
    daily, _ = epochs_model(rows)
    events = {}
    for r in rows:
        t = r["arrived_at"]
        events.setdefault(r["account"], []).append((t, int(r["signed"])))
        if r["type"] == "DEBIT":
            ok = daily[(r["origin"], r["source"], int(r["seq"]))][1]
            land = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=int(r["day"]) + 1)
            events.setdefault(r["account_to_credit"] if ok else r["account"], []).append((land, int(r["amount"])))
    lookups = duck("SELECT lookup_id, account, asked_at FROM balance_lookups", sf0001).to_dict("records")
    got = {int(r["lookup_id"]): r["balance"] for r in timing.balance_at_time(spark, sf0001).collect()}
    for q in lookups:
        acct = q["account"]
        counted = [v for t, v in events.get(acct, []) if t <= q["asked_at"]] if isinstance(acct, str) else []
        want = sum(counted) if counted else None
        assert got[int(q["lookup_id"])] == want, q


def _settled(df):
    return {(r["origin"], r["source"], int(r["seq"])): (int(r["balance_after"]), bool(r["accepted"]))
            for r in df.select(*timing.DEBIT_KEY, "balance_after", "accepted").collect()}


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_one_epoch_is_deferred_and_one_row_per_epoch_is_serial(spark, request, which):
    tables = request.getfixturevalue(which)
    ledger = build_ledger(*read_logs(spark, tables))
    deferred = timing.deferred_decisions(timing.debits_with_base(ledger))
    assert _settled(timing.settle_fixpoint(ledger.withColumn("day", F.lit(0)), "epochs")) == _settled(deferred)
    # small test tables only: a global row number gives every ledger row its own epoch
    each_row = Window.orderBy(*LOG_ORDER)
    one_per_epoch = ledger.withColumn("day", F.row_number().over(each_row))
    assert _settled(timing.settle_fixpoint(one_per_epoch, "epochs")) == _settled(
        timing.settle_fixpoint(ledger, "serial"))


def test_fold_state_carries_across_arrow_batches(spark, sf0001):
    """Accounts cut across many small Arrow batches are decided as with whole batches."""
    ledger = build_ledger(*read_logs(spark, sf0001))
    want = {t: _settled(timing.settle_fixpoint(ledger, t)) for t in ("serial", "epochs")}
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "37")
    try:
        got = {t: _settled(timing.settle_fixpoint(ledger, t)) for t in ("serial", "epochs")}
    finally:
        spark.conf.set(key, before)
    assert got == want


def test_rounds_write_only_the_accounts_they_fold(spark, sf0001):
    """Late rounds store few decisions, and working tables are gone when the settlement is done."""
    runs = f"{work_root(spark)}/ledgerflow/settle-serial"
    before = set(fs.list_names(spark, runs))
    n_debits = timing.settle_fixpoint(build_ledger(*read_logs(spark, sf0001)), "serial").count()
    (run,) = set(fs.list_names(spark, runs)) - before
    assert set(fs.list_names(spark, f"{runs}/{run}")) == {"decided", "last"}
    rounds = len(fs.list_names(spark, f"{runs}/{run}/decided"))
    written = [spark.read.parquet(f"{runs}/{run}/decided/{i + 1}").count() for i in range(rounds)]
    assert written[0] == n_debits and 0 < written[-1] < n_debits / 4


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_large_days_are_settled_one_after_the_other(spark, request, which, tmp_path, monkeypatch):
    """Settling day by day decides every row once and equals the rounds over all days."""
    # a "day" of two weeks keeps the test short
    ledger = build_ledger(*read_logs(spark, request.getfixturevalue(which))).withColumn(
        "day", F.floor(F.col("day") / 14).cast("int")).localCheckpoint()
    want = timing.settle_fixpoint(ledger, "epochs")
    monkeypatch.setattr(timing, "ROWS_PER_DAY", 1)
    got = timing.settle_daily(ledger, str(tmp_path / "work"))
    assert got.schema.simpleString() == want.schema.simpleString()
    assert _settled(got) == _settled(want) and got.count() == want.count()
    assert len(fs.list_names(spark, str(tmp_path / "work/decided"))) == ledger.select("day").distinct().count()


def test_timing_comparison_keeps_only_counts(spark, sf0001):
    runs = f"{work_root(spark)}/ledgerflow/timing_policy_comparison"
    before = set(fs.list_names(spark, runs))
    timing.timing_policy_comparison(spark, sf0001)
    (run,) = set(fs.list_names(spark, runs)) - before
    assert fs.list_names(spark, f"{runs}/{run}") == ["counts"]
