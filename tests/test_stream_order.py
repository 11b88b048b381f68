"""Running balances of logs that are read unequally far, and ties between the logs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import utc_ts
from ledgerflow.plans import settlement
from ledgerflow.schemas import LEDGER_POSTINGS, PAYMENT_REQUESTS
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming import balances

COLUMNS = ["origin", "source", "seq", "account", "type", "amount", "balance"]


def _rows(df, columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def _land(spark, tables, landing, name, low, high):
    rows = read_table(spark, tables, name)
    rows = rows.where((F.col("arrived_at") >= utc_ts(low)) & (F.col("arrived_at") < utc_ts(high)))
    rows.coalesce(1).write.mode("append").parquet(f"{landing}/{name}")


def test_logs_cut_at_different_times_equal_the_batch_order(spark, sf0001, tmp_path):
    landing, state, checkpoint = (str(tmp_path / name) for name in ("landing", "state", "checkpoint"))
    payments = ["2024-01-01 00:00:00", "2024-04-20 00:00:00", "2024-04-25 12:00:00", "2025-01-01 00:00:00"]
    postings = ["2024-01-01 00:00:00", "2024-03-12 00:00:00", "2024-05-20 06:00:00", "2025-01-01 00:00:00"]
    for low in range(3):
        _land(spark, sf0001, landing, "payment_requests", *payments[low:low + 2])
        _land(spark, sf0001, landing, "ledger_postings", *postings[low:low + 2])
        # Each run starts anew from the checkpoint, as after a stop.
        balances.run_ledger_stream(spark, landing, state, checkpoint, max_files=1, in_order=True)
        if low == 0:
            final = balances.read_rows(spark, state)
            assert final.where(F.col("arrived_at") >= utc_ts(postings[1])).count() == 0 and final.count() > 0
    assert _rows(balances.running_balances(spark, state), COLUMNS) == _rows(
        settlement.running_balance(spark, sf0001), COLUMNS)


def test_a_log_that_runs_backwards_is_an_error(spark, sf0001, tmp_path):
    ledger = [_raw(spark, sf0001, low, high) for low, high in (
        ("2024-04-01 00:00:00", "2025-01-01 00:00:00"), ("2024-01-01 00:00:00", "2024-04-01 00:00:00"))]
    balances.process_ledger_batch(ledger[0], 0, str(tmp_path), in_order=True)
    with pytest.raises(balances.LogOutOfOrder):
        balances.process_ledger_batch(ledger[1], 1, str(tmp_path), in_order=True)


def _raw(spark, tables, low, high):
    common = ["source", "seq", "log_offset", "arrived_at", "ts", "account", "amount"]
    parts = [read_table(spark, tables, name).select(
        F.lit(origin).alias("origin"), F.lit(rank).alias("origin_rank"), *common, F.col(to).alias("account_to_credit"),
        kind.alias("type")) for name, origin, rank, to, kind in (
            ("payment_requests", "payment", 1, "to_account", F.lit("DEBIT")),
            ("ledger_postings", "posting", 0, "account_to_credit", F.col("type")))]
    rows = parts[0].unionByName(parts[1])
    return rows.where((F.col("arrived_at") >= utc_ts(low)) & (F.col("arrived_at") < utc_ts(high)))


def test_a_posting_and_a_payment_at_the_same_place_both_count(spark, tmp_path):
    at = dt.datetime(2024, 5, 1)
    tables = str(tmp_path / "tables")
    payment = {"log_offset": 7, "source": "p", "seq": 1, "account": "A", "from_account": "A", "to_account": "B", "amount": 30}
    posting = {"log_offset": 7, "source": "q", "seq": 1, "account": "A", "amount": 100, "type": "CREDIT"}
    for name, schema, row in (("payment_requests", PAYMENT_REQUESTS, payment), ("ledger_postings", LEDGER_POSTINGS, posting)):
        values = [at if f.name in ("ts", "arrived_at") else row.get(f.name) for f in schema.fields]
        spark.createDataFrame([values], schema).write.parquet(f"{tables}/{name}.parquet")
    assert list(map(tuple, balances.materialized_balances(spark, tables).collect())) == [("A", 70, 2)]
    assert _rows(balances.stream_running_balance(spark, tables), ["origin", "balance"]) == [("payment", 70), ("posting", 100)]
