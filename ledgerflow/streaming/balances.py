"""Balances on a stream: running balances, a materialized balance table, settlement per micro-batch.

The ledger stream is the union of the payments and postings streams.  Each
micro-batch is processed as a batch job (``foreachBatch``):

1. keep the first landing per (origin, source, seq) and drop keys already
   taken by earlier batches;
2. open each touched account at its balance in the balance table;
3. add the batch's running sums (split by day for hot accounts);
4. write the batch's output rows, its seen keys and the new balances of the
   touched accounts under the batch id, then the batch's commit marker, last.

The two logs need not be read equally far.  A running balance is final only
once no earlier row can follow, so with ``in_order`` a batch goes no further than
the log that is behind: rows at or after that frontier wait in the state, and
readers see them with the balance they have so far.

Balances never expire: the table keeps one row per account, and a retried
batch id overwrites its own folders, so nothing is counted twice.  Readers
take, per account, the row of the latest committed batch.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import is_exact, signed_amount, utc_day_number
from ledgerflow.operators.dedup import first_per_key
from ledgerflow.operators.running import running_sums
from ledgerflow.plans.ledger import LOG_ORDER, ORIGIN_RANK, posting_reason
from ledgerflow.session import new_run_dir
from ledgerflow.sources import fs
from ledgerflow.streaming.sources import batch_sink, read_batches, run_until_caught_up, stream_table

KEY = ["origin", "source", "seq"]

# How much of each log a micro-batch takes from a backlog.
BATCH_BYTES = 128 << 20


class LogOutOfOrder(ValueError):
    """A log's file holds rows that arrived before rows read earlier, whose balances are final."""


def ledger_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None,
                  max_bytes: int | None = None) -> DataFrame:
    """Payments (as debits) and postings as one stream of raw ledger rows (not yet validated)."""
    common = ["source", "seq", "log_offset", "arrived_at", "ts", "account", "amount"]
    pay = stream_table(spark, tables_dir, "payment_requests", max_files, max_bytes).select(
        F.lit("payment").alias("origin"), F.lit(ORIGIN_RANK["payment"]).alias("origin_rank"), *common,
        F.col("to_account").alias("account_to_credit"), F.lit("DEBIT").alias("type"))
    post = stream_table(spark, tables_dir, "ledger_postings", max_files, max_bytes).select(
        F.lit("posting").alias("origin"), F.lit(ORIGIN_RANK["posting"]).alias("origin_rank"), *common,
        "account_to_credit", "type")
    return pay.unionByName(post)


def committed_batches(spark: SparkSession, state_dir: str) -> list[int]:
    return sorted(int(n.split("=", 1)[1]) for n in fs.list_names(spark, f"{state_dir}/_committed")
                  if n.startswith("batch="))


def _snapshots(spark: SparkSession, state_dir: str) -> list[int]:
    return sorted(int(n.split("=", 1)[1]) for n in fs.list_names(spark, f"{state_dir}/_snapshots")
                  if n.startswith("batch="))


def _read_committed(spark: SparkSession, state_dir: str, table: str, below: int | None = None) -> DataFrame | None:
    """Rows of ``table`` from committed batches below ``below``: the latest snapshot plus later batches."""
    snaps = [b for b in _snapshots(spark, state_dir) if below is None or b < below]
    start = snaps[-1] if snaps and table in ("balances", "seen") else None
    batches = [b for b in committed_batches(spark, state_dir)
               if (below is None or b < below) and (start is None or b > start)]
    parts = []
    if start is not None:
        parts.append(spark.read.parquet(f"{state_dir}/snapshot/batch={start}/{table}")
                     .withColumn("batch", F.lit(start)))
    if batches:
        paths = [f"{state_dir}/{table}/batch={b}" for b in batches]
        parts.append(spark.read.option("basePath", f"{state_dir}/{table}").parquet(*paths))
    if not parts:
        return None
    out = parts[0]
    for more in parts[1:]:
        out = out.unionByName(more, allowMissingColumns=True)
    return out


def balance_table(spark: SparkSession, state_dir: str, below: int | None = None) -> DataFrame | None:
    """The balance table: one row per account, from its latest committed batch."""
    rows = _read_committed(spark, state_dir, "balances", below)
    if rows is None:
        return None
    return rows.groupBy("account").agg(F.max_by(F.struct("balance", "n_updates"), "batch").alias("b")).select(
        "account", "b.balance", "b.n_updates")


def compact_state(spark: SparkSession, state_dir: str, batch_id: int) -> None:
    """Fold balances and seen keys of batches up to ``batch_id`` into one snapshot.

    Later batches then read the snapshot plus the batches after it, so the
    per-batch cost stops growing with the number of batches.
    """
    base = f"{state_dir}/snapshot/batch={batch_id}"
    balance_table(spark, state_dir, below=batch_id + 1).write.mode("overwrite").parquet(f"{base}/balances")
    _read_committed(spark, state_dir, "seen", below=batch_id + 1).select(*KEY) \
        .write.mode("overwrite").parquet(f"{base}/seen")
    fs.write_marker(spark, f"{state_dir}/_snapshots/batch={batch_id}")


def _last_committed(spark: SparkSession, state_dir: str, below: int | None = None) -> int | None:
    earlier = [b for b in committed_batches(spark, state_dir) if below is None or b < below]
    return earlier[-1] if earlier else None


def _arrivals(spark: SparkSession, state_dir: str, batch: int | None) -> dict[str, int]:
    """Latest arrival (in microseconds) read from each log up to a committed batch."""
    text = fs.read_marker(spark, f"{state_dir}/_committed/batch={batch}") if batch is not None else None
    return json.loads(text) if text else {}


def _frontier(arrivals: dict[str, int]) -> int:
    """Arrival time before which both logs have been read completely."""
    return min((arrivals.get(origin, -2 ** 63) for origin in ORIGIN_RANK))


def _waiting(spark: SparkSession, state_dir: str, batch: int | None) -> DataFrame | None:
    path = f"{state_dir}/waiting/batch={batch}"
    return spark.read.parquet(path) if batch is not None and fs.exists(spark, path) else None


def _split_at_frontier(fresh: DataFrame, batch: DataFrame, batch_id: int, state_dir: str) -> tuple[DataFrame, dict]:
    """Rows whose turn has come, after writing those that have to wait; and the arrivals now read."""
    spark = batch.sparkSession
    last = _last_committed(spark, state_dir, batch_id)
    arrivals = _arrivals(spark, state_dir, last)
    arrival = F.unix_micros("arrived_at")
    if fresh.where(arrival < F.lit(_frontier(arrivals))).limit(1).count():
        raise LogOutOfOrder(f"batch {batch_id} holds rows from before {_frontier(arrivals)} microseconds")
    for row in batch.groupBy("origin").agg(F.max(arrival).alias("latest")).collect():
        arrivals[row["origin"]] = max(row["latest"], arrivals.get(row["origin"], row["latest"]))
    waiting = _waiting(spark, state_dir, last)
    pool = fresh if waiting is None else fresh.unionByName(waiting)
    due = arrival < F.lit(_frontier(arrivals))
    pool.where(~due).write.mode("overwrite").parquet(f"{state_dir}/waiting/batch={batch_id}")
    return pool.where(due), arrivals


def _with_balances(rows: DataFrame, opening: DataFrame | None) -> DataFrame:
    """Valid rows with their balance and update count, from the accounts' opening balances on."""
    valid = rows.where(posting_reason().isNull()).withColumn("signed", signed_amount()) \
        .withColumn("day", utc_day_number("arrived_at"))
    if opening is not None:
        o = opening.select(F.col("account").alias("_oa"), F.col("balance").alias("_ob"),
                           F.col("n_updates").alias("_on"))
        valid = valid.join(o, valid["account"] == o["_oa"], "left").drop("_oa")
    else:
        valid = valid.withColumn("_ob", F.lit(None).cast("bigint")).withColumn("_on", F.lit(None).cast("bigint"))
    ran = running_sums(valid, ["account"], LOG_ORDER, {"_run": "signed", "_cnt": F.lit(1)}, split="day")
    return ran.withColumn("balance", F.col("_run") + F.coalesce("_ob", F.lit(0).cast("bigint"))) \
              .withColumn("n_updates", F.col("_cnt") + F.coalesce("_on", F.lit(0).cast("bigint")))


ROW_COLUMNS = [*KEY, "account", "type", "amount", "balance", "n_updates", *LOG_ORDER]


def process_ledger_batch(batch: DataFrame, batch_id: int, state_dir: str, settle: bool = False,
                         compact_every: int = 50, in_order: bool = False) -> None:
    """Apply one micro-batch of raw ledger rows to the balance state in ``state_dir``.

    Every ``compact_every`` batches the state is compacted into a snapshot.
    """
    spark = batch.sparkSession
    rows = first_per_key(batch, KEY, ["log_offset"])
    seen = _read_committed(spark, state_dir, "seen", below=batch_id)
    if seen is not None:
        rows = rows.join(seen.select(*KEY), KEY, "left_anti")
    rows = rows.persist()
    try:
        due, arrivals = _split_at_frontier(rows, batch, batch_id, state_dir) if in_order else (rows, {})
        opening = balance_table(spark, state_dir, below=batch_id)
        ran = _with_balances(due, opening)
        if settle:
            ran = ran.withColumn("accepted", F.when(is_exact("type", "DEBIT"), F.col("balance") >= 0))
        out = ran.select(*ROW_COLUMNS, *(["account_to_credit", "accepted"] if settle else []))
        out = out.persist()
        out.write.mode("overwrite").parquet(f"{state_dir}/rows/batch={batch_id}")
        latest = out.groupBy("account").agg(F.max_by(F.struct("balance", "n_updates"), F.struct(*LOG_ORDER)).alias("b"))
        latest = latest.select("account", "b.balance", "b.n_updates")
        if settle:
            latest = _with_batch_credits(latest, out, opening)
        latest.write.mode("overwrite").parquet(f"{state_dir}/balances/batch={batch_id}")
        rows.select(*KEY).write.mode("overwrite").parquet(f"{state_dir}/seen/batch={batch_id}")
        fs.write_marker(spark, f"{state_dir}/_committed/batch={batch_id}", json.dumps(arrivals))
        out.unpersist()
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact_state(spark, state_dir, batch_id)
    finally:
        rows.unpersist()


def _with_batch_credits(latest: DataFrame, out: DataFrame, opening: DataFrame | None) -> DataFrame:
    """Closing balances after the batch's credits land (recipients included)."""
    debits = out.where(is_exact("type", "DEBIT"))
    credits = debits.select(F.when(F.col("accepted"), F.col("account_to_credit")).otherwise(F.col("account"))
                            .alias("account"), F.col("amount").cast("bigint").alias("c"))
    per = credits.groupBy("account").agg(F.sum("c").alias("c"))
    merged = latest.join(per, "account", "full_outer")
    if opening is not None:
        o = opening.select(F.col("account").alias("_oa"), F.col("balance").alias("_ob"),
                           F.col("n_updates").alias("_on"))
        merged = merged.join(o, merged["account"] == o["_oa"], "left").drop("_oa")
    else:
        merged = merged.withColumn("_ob", F.lit(None).cast("bigint")).withColumn("_on", F.lit(None).cast("bigint"))
    return merged.select(
        "account",
        (F.coalesce("balance", "_ob", F.lit(0).cast("bigint")) + F.coalesce("c", F.lit(0).cast("bigint")))
        .alias("balance"),
        F.coalesce("n_updates", "_on", F.lit(0).cast("bigint")).alias("n_updates"))


def run_ledger_stream(spark: SparkSession, tables_dir: str, state_dir: str, checkpoint: str,
                      settle: bool = False, max_files: int | None = None, compact_every: int = 50,
                      in_order: bool = False, max_bytes: int | None = None) -> None:
    """Run the ledger stream over everything available and stop (resumable from ``checkpoint``).

    Every batch looks up the seen keys and balances of all earlier ones, so a long backlog of small files is
    better cut by size (``max_bytes``, of each log) than by ``max_files``.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        process_ledger_batch(batch, batch_id, state_dir, settle, compact_every, in_order)
    run_until_caught_up(ledger_stream(spark, tables_dir, max_files, max_bytes).writeStream.foreachBatch(each), checkpoint)


def read_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    rows = _read_committed(spark, state_dir, "rows")
    if rows is None:
        raise FileNotFoundError(f"no committed batches in {state_dir}")
    return rows


def running_balances(spark: SparkSession, state_dir: str) -> DataFrame:
    """All rows read in order so far with their balances; those of waiting rows may still change."""
    last = _last_committed(spark, state_dir)
    settled = read_rows(spark, state_dir).select(*ROW_COLUMNS)
    waiting = _waiting(spark, state_dir, last)
    if waiting is None:
        return settled
    return settled.unionByName(_with_balances(waiting, balance_table(spark, state_dir)).select(*ROW_COLUMNS))


def stream_running_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger row read as a stream, with the account's balance after it (state never expires)."""
    run_dir = new_run_dir(spark, "stream_running_balance")
    run_ledger_stream(spark, tables_dir, f"{run_dir}/state", f"{run_dir}/checkpoint", in_order=True)
    return running_balances(spark, f"{run_dir}/state").select("origin", "source", "seq", "account", "type", "amount",
                                                              "balance")


def materialized_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A balance table kept up to date per micro-batch, upserting only the accounts each batch touches."""
    run_dir = new_run_dir(spark, "materialized_balances")
    run_ledger_stream(spark, tables_dir, f"{run_dir}/state", f"{run_dir}/checkpoint")
    return balance_table(spark, f"{run_dir}/state")


def stream_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole wallet on a stream: each micro-batch settles its debits on the balances left by
    earlier batches, and its credits land at the end of the batch, spendable by later batches."""
    run_dir = new_run_dir(spark, "stream_settlement")
    run_ledger_stream(spark, tables_dir, f"{run_dir}/state", f"{run_dir}/checkpoint", settle=True, max_bytes=BATCH_BYTES)
    return read_rows(spark, f"{run_dir}/state").where(is_exact("type", "DEBIT")).select(
        "origin", "source", "seq", "account", "amount", F.col("balance").alias("balance_after"), "accepted", "batch")


def stream_balance_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer a stream of balance queries against the balance table as it stands when each batch runs.

    The balance table is first brought up to date by the ledger stream; the
    lookups stream then joins each micro-batch to the table's latest rows.
    """
    run_dir = new_run_dir(spark, "stream_balance_lookup")
    state = f"{run_dir}/state"
    run_ledger_stream(spark, tables_dir, state, f"{run_dir}/checkpoint-ledger")

    def answer(batch: DataFrame) -> DataFrame:
        table = balance_table(batch.sparkSession, state)
        b = table.select(F.col("account").alias("_acct"), "balance")
        return batch.join(b, batch["account"] == b["_acct"], "left").select(
            "lookup_id", "account", "asked_at", "client", "balance")

    lookups = stream_table(spark, tables_dir, "balance_lookups")
    run_until_caught_up(lookups.writeStream.foreachBatch(batch_sink(f"{run_dir}/answers", "lookups", answer)),
                        f"{run_dir}/checkpoint-lookups")
    return read_batches(spark, f"{run_dir}/answers")


# SQL statements of the caught-up results (DuckDB dialect).
from ledgerflow.plans.ledger_sql import LEDGER_CTE, RUNNING_BALANCE_SQL

STREAM_RUNNING_BALANCE_SQL = RUNNING_BALANCE_SQL

MATERIALIZED_BALANCES_SQL = LEDGER_CTE + """
SELECT account, CAST(SUM(signed) AS BIGINT) AS balance, COUNT(*) AS n_updates FROM ledger GROUP BY account"""
