"""Folds over a stream with a caller's own step function and one lasting state per key.

The state lives in Spark's state store and has no timeout, so a run that is
stopped and started again goes on where it was.  Keys are folded in parallel;
the rows of one key that arrive in one micro-batch are sorted and applied by one
task, which ``maxFilesPerTrigger`` keeps small.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from ledgerflow.session import new_run_dir
from ledgerflow.streaming.sources import batch_sink, read_batches, run_until_caught_up, stream_table


class RowsOutOfOrder(ValueError):
    """A key's row comes before rows that were already applied."""


def fold_stream(rows: DataFrame, key: str, position: str, values: Sequence[str], initial: tuple, state: str,
                step: Callable[[tuple, tuple], tuple[tuple, tuple | None]], results: str,
                report: Callable[[tuple], tuple | None] = lambda state: None) -> DataFrame:
    """Apply ``step`` to every row of each ``key`` in ``position`` order and return what it gives.

    step(state, row) takes the row's ``values`` and returns the new state and a result row or None.  report(state)
    may add a result row per key and micro-batch for what is still open.  ``state`` and ``results`` are schemas such as
    "total long".  Numbers among ``values`` must not be null.  A position that repeats is applied once.
    """
    kind = rows.schema[key].dataType.simpleString()
    names = [part.split()[0] for part in results.split(",")]

    def run(keys, chunks, kept):
        last, *now = kept.get if kept.exists else (None, *initial)
        now, found = tuple(now), []
        batch = pd.concat(list(chunks), ignore_index=True).drop_duplicates(position).sort_values(position)
        for place, *row in batch[[position, *values]].itertuples(index=False, name=None):
            if last is not None and place <= last:
                if place == last:
                    continue
                raise RowsOutOfOrder(f"{key} {keys[0]!r}: row {place} comes after row {last}")
            now, result = step(now, tuple(row))
            found.append(result)
            last = place
        kept.update((last, *now))
        found = [row for row in [*found, report(now)] if row is not None]
        yield pd.DataFrame([(keys[0], *row) for row in found], columns=[key, *names], dtype=object)

    return rows.select(key, position, *values).groupBy(key).applyInPandasWithState(
        run, f"{key} {kind}, {results}", f"last long, {state}", "update", GroupStateTimeout.NoTimeout)


# State: number of episodes, whether one is open, its first time, its least balance and its rows.  Times are microseconds.
NO_EPISODE = (0, False, 0, 0, 0)
EPISODE_STATE = "episodes long, is_open boolean, started long, lowest long, n_updates long"
EPISODE = "episode_no long, started long, ended long, lowest long, n_updates long"


def overdraft_step(state: tuple, row: tuple) -> tuple[tuple, tuple | None]:
    """A balance below 0 opens or continues an episode; any other row ends the open one."""
    number, is_open, started, lowest, updates = state
    balance, at = row
    if balance < 0:
        if is_open:
            return (number, True, started, min(lowest, balance), updates + 1), None
        return (number + 1, True, at, balance, 1), None
    return (number, False, 0, 0, 0), (number, started, at, lowest, updates) if is_open else None


def open_episode(state: tuple) -> tuple | None:
    number, is_open, started, lowest, updates = state
    return (number, started, None, lowest, updates) if is_open else None


def follow_overdrafts(spark: SparkSession, tables_dir: str, log_dir: str, checkpoint: str,
                      max_files: int | None = None) -> None:
    """Apply everything new in the balance changelog and append the episodes that changed to a log."""
    changes = stream_table(spark, tables_dir, "balance_changelog", max_files).select(
        "account", "log_offset", F.coalesce("balance", F.lit(0)).alias("balance"), F.unix_micros("ts").alias("at"))
    episodes = fold_stream(changes, "account", "log_offset", ["balance", "at"], NO_EPISODE, EPISODE_STATE,
                           overdraft_step, EPISODE, open_episode)
    run_until_caught_up(episodes.writeStream.outputMode("update").foreachBatch(batch_sink(log_dir, "overdrafts")), checkpoint)


def read_overdrafts(spark: SparkSession, log_dir: str) -> DataFrame:
    """Each episode as last reported: with the most rows, and ended if it has ended."""
    latest = F.max_by(F.struct("started", "ended", "lowest", "n_updates"), F.struct("n_updates", F.col("ended").isNotNull()))
    return (read_batches(spark, log_dir).groupBy("account", "episode_no").agg(latest.alias("e"))
            .select("account", "episode_no", F.timestamp_micros("e.started").alias("started_at"),
                    F.timestamp_micros("e.ended").alias("ended_at"), "e.lowest", "e.n_updates"))


def overdraft_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every period in which an account was overdrawn, from the balance changelog read as a stream."""
    run_dir = new_run_dir(spark, "overdraft_episodes")
    follow_overdrafts(spark, tables_dir, f"{run_dir}/episodes", f"{run_dir}/checkpoint")
    return read_overdrafts(spark, f"{run_dir}/episodes")


# What the stream leaves behind once caught up (DuckDB dialect).
OVERDRAFT_EPISODES_SQL = """
WITH marked AS (
  SELECT *, coalesce(balance < 0, false) AS low,
         sum(CASE WHEN coalesce(balance < 0, false) THEN 0 ELSE 1 END)
           OVER (PARTITION BY account ORDER BY log_offset) AS stretch
  FROM balance_changelog),
episodes AS (
  SELECT account, stretch, min(log_offset) AS first_offset, arg_min(ts, log_offset) AS started_at,
         min(balance) AS lowest, count(*) AS n_updates
  FROM marked WHERE low GROUP BY account, stretch)
SELECT e.account, row_number() OVER (PARTITION BY e.account ORDER BY e.first_offset) AS episode_no, e.started_at,
       m.ts AS ended_at, e.lowest, e.n_updates
FROM episodes e LEFT JOIN marked m ON m.account = e.account AND m.stretch = e.stretch + 1 AND NOT m.low"""
