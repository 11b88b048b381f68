"""Streaming restarts and retries, versioned logs, keyed publishing and repartitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerflow.functions import utc_ts
from ledgerflow.operators.fold import keyed_fold
from ledgerflow.operators.running import floored_running_sum
from ledgerflow.plans import settlement, timing, upkeep
from ledgerflow.plans.ledger import LOG_ORDER, build_ledger, read_logs
from ledgerflow.sources.logs import publish_version, read_log
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming import balances as stream_balances
from ledgerflow.streaming import jobs as stream_jobs
from ledgerflow.streaming.jobs import debits_of_batch, read_debit_log
from ledgerflow.streaming.sources import batch_sink, read_batches


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


CUTS = ["2024-03-20 00:00:00", "2024-04-18 00:00:00", "2024-05-10 00:00:00"]


def _land(spark, tables, landing, part):
    """Land one arrival-time slice of each log as one file, as a log writer would, in arrival order."""
    bounds = [None, *CUTS, None]
    lo, hi = bounds[part], bounds[part + 1]
    for name in ("payment_requests", "ledger_postings"):
        df = read_table(spark, tables, name)
        if lo:
            df = df.where(F.col("arrived_at") >= utc_ts(lo))
        if hi:
            df = df.where(F.col("arrived_at") < utc_ts(hi))
        df.coalesce(1).write.mode("append").parquet(f"{landing}/{name}")


def test_balance_stream_survives_restart(spark, sf0001, tmp_path):
    landing, state, ckpt = str(tmp_path / "landing"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    for part in (0, 1):
        _land(spark, sf0001, landing, part)
    stream_balances.run_ledger_stream(spark, landing, state, ckpt, max_files=1)
    for part in (2, 3):
        _land(spark, sf0001, landing, part)
    stream_balances.run_ledger_stream(spark, landing, state, ckpt, max_files=1)
    got = _rows(stream_balances.balance_table(spark, state), ["account", "balance", "n_updates"])
    want = _rows(settlement.account_balances(spark, sf0001), ["account", "balance", "n_rows"])
    assert got == want
    running = stream_balances.read_rows(spark, state).select("origin", "source", "seq", "balance")
    assert _rows(running, running.columns) == _rows(
        settlement.running_balance(spark, sf0001).select("origin", "source", "seq", "balance"), running.columns)


def test_compacted_state_gives_same_balances(spark, sf0001, tmp_path):
    landing, state, ckpt = str(tmp_path / "landing"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    for part in range(4):
        _land(spark, sf0001, landing, part)
    stream_balances.run_ledger_stream(spark, landing, state, ckpt, max_files=1, compact_every=2)
    assert stream_balances._snapshots(spark, state) == [2]
    got = _rows(stream_balances.balance_table(spark, state), ["account", "balance", "n_updates"])
    want = _rows(settlement.account_balances(spark, sf0001), ["account", "balance", "n_rows"])
    assert got == want


def test_retried_ledger_batch_counts_once(spark, sf0001, tmp_path):
    state = str(tmp_path / "state")
    payments, postings = read_logs(spark, sf0001)
    batch = (payments.select(F.lit("payment").alias("origin"), F.lit(1).alias("origin_rank"), "source", "seq",
                             "log_offset", "arrived_at", "ts", "account", "amount",
                             F.col("to_account").alias("account_to_credit"), F.lit("DEBIT").alias("type"))
             .unionByName(postings.select(F.lit("posting").alias("origin"), F.lit(0).alias("origin_rank"), "source",
                                          "seq", "log_offset", "arrived_at", "ts", "account", "amount",
                                          "account_to_credit", "type")))
    stream_balances.process_ledger_batch(batch, 0, state)
    stream_balances.process_ledger_batch(batch, 0, state)
    stream_balances.process_ledger_batch(batch, 1, state)
    got = _rows(stream_balances.balance_table(spark, state), ["account", "balance", "n_updates"])
    want = _rows(settlement.account_balances(spark, sf0001), ["account", "balance", "n_rows"])
    assert got == want


def test_two_writers_and_a_replayed_batch(spark, sf0001, tmp_path):
    log_dir = str(tmp_path / "log")
    payments = read_table(spark, sf0001, "payment_requests")
    even, odd = payments.where(F.col("log_partition") % 2 == 0), payments.where(F.col("log_partition") % 2 == 1)
    batch_sink(log_dir, "even", debits_of_batch)(even, 0)
    batch_sink(log_dir, "odd", debits_of_batch)(odd, 0)
    batch_sink(log_dir, "even", debits_of_batch)(even, 0)
    stored = read_batches(spark, log_dir)
    assert stored.count() == debits_of_batch(even).count() + debits_of_batch(odd).count()
    got = read_debit_log(spark, log_dir)
    assert got.count() == got.select("source", "seq").distinct().count()


def test_unmarked_batch_is_invisible(spark, sf0001, tmp_path):
    log_dir = str(tmp_path / "log")
    payments = read_table(spark, sf0001, "payment_requests").limit(10)
    batch_sink(log_dir, "w", None)(payments, 0)
    # a batch whose data landed but whose marker was never written
    payments.write.mode("overwrite").parquet(f"{log_dir}/writer=w/batch=1")
    assert read_batches(spark, log_dir).count() == 10


def test_versioned_log_switches_after_copy(spark, sf0001, tmp_path):
    log_dir = str(tmp_path / "payments")
    payments = read_table(spark, sf0001, "payment_requests")
    publish_version(payments, log_dir)
    before = read_log(spark, log_dir).count()
    publish_version(upkeep.retain(payments, "2024-04-15 00:00:00"), log_dir)
    after = read_log(spark, log_dir)
    assert before == payments.count()
    assert after.count() == payments.where(F.col("ts") >= utc_ts("2024-04-15 00:00:00")).count()


def test_repartitioned_log_keeps_rows_and_key_order(spark, sf0001):
    out = upkeep.log_repartition(spark, sf0001)
    src = read_table(spark, sf0001, "payment_requests")
    assert _rows(out.drop("new_partition"), src.columns) == _rows(src, src.columns)
    per_key = out.where(F.col("account").isNotNull()).groupBy("account").agg(
        F.countDistinct("new_partition").alias("n"))
    assert per_key.where(F.col("n") > 1).count() == 0
    assert out.agg(F.min("new_partition"), F.max("new_partition")).first()[0] >= 0


def test_keyed_publish_numbers_each_key_in_order(spark, sf0001):
    out = upkeep.keyed_publish(spark, sf0001)
    keys = out.groupBy("key").agg(F.countDistinct("log_partition").alias("parts"), F.count(F.lit(1)).alias("n"),
                                  F.max("key_seq").alias("top"), F.min("key_seq").alias("low"))
    assert keys.where((F.col("parts") != 1) | (F.col("top") != F.col("n")) | (F.col("low") != 1)).count() == 0


def test_general_fold_equals_closed_form(spark, sf0001):
    ledger = build_ledger(*read_logs(spark, sf0001))
    closed = floored_running_sum(ledger, ["account"], LOG_ORDER, "signed", "state", split="day")
    general = keyed_fold(ledger.withColumn("signed", F.col("signed")), "account", LOG_ORDER, "signed",
                         lambda state, v: max(0, state + v), "state")
    cols = ["origin", "source", "seq", "state"]
    assert _rows(closed, cols) == _rows(general, cols)


def test_stream_settlement_equals_epochs_of_its_batches(spark, sf0001, tmp_path):
    """Settling per micro-batch equals epoch settlement whose epochs are those batches."""
    landing, state, ckpt = str(tmp_path / "landing"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    for part in range(4):
        _land(spark, sf0001, landing, part)
    stream_balances.run_ledger_stream(spark, landing, state, ckpt, settle=True, max_files=1)
    debits = stream_balances.read_rows(spark, state).where(F.col("type") == "DEBIT")
    got = _rows(debits.select("origin", "source", "seq", F.col("balance").alias("balance_after"), "accepted"),
                ["origin", "source", "seq", "balance_after", "accepted"])
    ledger = build_ledger(*read_logs(spark, sf0001))
    batch = F.lit(len(CUTS))
    for i, cut in reversed(list(enumerate(CUTS))):
        batch = F.when(F.col("arrived_at") < utc_ts(cut), F.lit(i)).otherwise(batch)
    want = timing.settle_fixpoint(ledger.withColumn("day", batch), "epochs")
    assert got == _rows(want, ["origin", "source", "seq", "balance_after", "accepted"])
    assert len(got) > 0


def test_stream_lookups_answer_from_caught_up_balances(spark, sf0001):
    """Once the ledger stream has caught up, each lookup gets the fold's balance; unknown accounts get null."""
    got = {r["lookup_id"]: r["balance"] for r in stream_balances.stream_balance_lookup(spark, sf0001).collect()}
    balances = settlement.account_balances(spark, sf0001).select(F.col("account").alias("_a"), "balance")
    lookups = read_table(spark, sf0001, "balance_lookups")
    want = {r["lookup_id"]: r["balance"]
            for r in lookups.join(balances, lookups["account"] == balances["_a"], "left").collect()}
    assert got == want
    assert any(v is None for v in want.values()) and any(v is not None for v in want.values())


def test_watermark_dedup_keeps_one_row_per_key_in_one_batch(spark, sf0001):
    got = stream_jobs.stream_dedup_watermark(spark, sf0001)
    payments = read_table(spark, sf0001, "payment_requests")
    keys = payments.select("source", "seq").distinct()
    assert got.count() == keys.count()
    assert got.select("source", "seq").distinct().count() == keys.count()
    assert payments.count() > keys.count()


def test_a_backlog_of_small_files_is_settled_in_few_batches(spark, sf0001, tmp_path):
    landing = str(tmp_path / "landing")
    for part in range(4):
        _land(spark, sf0001, landing, part)
    assert stream_balances.stream_settlement(spark, landing).select("batch").distinct().count() == 1
    stream_balances.run_ledger_stream(spark, landing, str(tmp_path / "state"), str(tmp_path / "ckpt"), max_bytes=1)
    assert len(stream_balances.committed_batches(spark, str(tmp_path / "state"))) == 4
