"""Keyed state on streams, runs that stay up, and batches whose outputs become visible together."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerflow.plans.raw_batches import OUTPUTS, publish_raw_records, sorted_records
from ledgerflow.schemas import BALANCE_CHANGELOG
from ledgerflow.session import work_root
from ledgerflow.sources import fs
from ledgerflow.sources.publish import publish_batch, published, read_output
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming import keyed_state
from ledgerflow.streaming.jobs import read_debit_log, start_debit_feed
from ledgerflow.streaming.sources import batch_sink, caught_up, read_batches, run_until_caught_up
from tests.helpers import assert_same


def _land_changes(spark, tables, landing, parts, chosen):
    changes = read_table(spark, tables, "balance_changelog")
    size = changes.agg(F.max("log_offset")).first()[0] // parts + 1
    for part in chosen:
        (changes.where(F.floor(F.col("log_offset") / size) == part).coalesce(1)
         .write.mode("append").parquet(f"{landing}/balance_changelog"))


@pytest.mark.parametrize("parts", [1, 5])
def test_overdrafts_do_not_depend_on_batches_or_restarts(spark, sf0001, tmp_path, parts):
    landing, log_dir, checkpoint = (str(tmp_path / name) for name in ("landing", "log", "checkpoint"))
    for chosen in (range(0, parts // 2 + 1), range(parts // 2 + 1, parts)):
        _land_changes(spark, sf0001, landing, parts, chosen)
        keyed_state.follow_overdrafts(spark, landing, log_dir, checkpoint, max_files=1)
    assert_same(keyed_state.read_overdrafts(spark, log_dir), keyed_state.OVERDRAFT_EPISODES_SQL, sf0001)


def test_overdraft_rule_on_zero_null_and_open_ends(spark, tmp_path):

    balances = [("A", -5), ("A", -9), ("A", 0), ("A", -1), ("B", -2), ("B", None), ("C", 0), ("a", -3), ("A", -1)]
    rows = [(i, 0, account, balance, dt.datetime(2024, 5, 1 + i)) for i, (account, balance) in enumerate(balances)]
    spark.createDataFrame(rows, BALANCE_CHANGELOG).write.parquet(f"{tmp_path}/balance_changelog.parquet")
    got = keyed_state.overdraft_episodes(spark, str(tmp_path)).orderBy("account", "episode_no").collect()
    assert [(r.account, r.episode_no, r.started_at.day, r.ended_at and r.ended_at.day, r.lowest, r.n_updates) for r in got] == [
        ("A", 1, 1, 3, -9, 2), ("A", 2, 4, None, -1, 2), ("B", 1, 5, 6, -2, 1), ("a", 1, 8, None, -3, 1)]


def test_another_step_function_and_initial_state(spark, tmp_path):
    """A caller's own rule: a row is reported when it exceeds the greatest one before it, from 10 on."""
    schema = "name string, place long, size long"
    folder = str(tmp_path / "rows")
    for rows in ([("x", 1, 5), ("x", 2, 12), ("y", 1, 11)], [("x", 4, 13), ("x", 3, 12), ("y", 2, 11)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)

    def records(state, row):
        return ((row[0],), (row[0],)) if row[0] > state[0] else (state, None)

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    found = keyed_state.fold_stream(stream, "name", "place", ["size"], (10,), "best long", records, "record long")
    run_until_caught_up(found.writeStream.outputMode("update").foreachBatch(batch_sink(f"{tmp_path}/log", "records")),
                        f"{tmp_path}/checkpoint")
    assert sorted(map(tuple, read_batches(spark, f"{tmp_path}/log").collect())) == [("x", 12), ("x", 13), ("y", 11)]


def test_feed_takes_up_new_files_and_restarts_without_loss(spark, sf0001, tmp_path):
    landing, log_dir, checkpoint = (str(tmp_path / name) for name in ("landing", "log", "checkpoint"))
    payments = read_table(spark, sf0001, "payment_requests").select("*", F.ntile(3).over(
        Window.orderBy("log_offset")).alias("part"))
    feed, counts = None, []
    for part in (1, 2, 3):
        payments.where(F.col("part") == part).drop("part").write.mode("append").parquet(f"{landing}/payment_requests")
        feed = feed or start_debit_feed(spark, landing, log_dir, checkpoint, every="1 second")
        caught_up(feed)
        assert feed.isActive
        counts.append(read_debit_log(spark, log_dir).count())
        if part == 2:
            feed.stop()
            feed = None
    feed.stop()
    valid = payments.groupBy("source", "seq").agg(F.min_by(
        F.col("account").isNotNull() & F.col("amount").isNotNull() & F.col("to_account").isNotNull(), "log_offset").alias("ok"))
    assert 0 < counts[0] < counts[1] < counts[2] == valid.where("ok").count()


def test_outputs_become_visible_together(spark, tmp_path):
    base = str(tmp_path)
    rows = spark.range(3)
    assert publish_batch(spark, base, "b1", {"left": rows, "right": rows})
    broken = rows.select(F.raise_error(F.lit("made to fail")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        publish_batch(spark, base, "b2", {"left": rows, "right": broken})
    look = published(spark, base)
    assert list(look) == ["b1"] and read_output(spark, look, "left").count() == 3
    assert publish_batch(spark, base, "b2", {"left": rows, "right": rows})
    assert not publish_batch(spark, base, "b2", {"left": rows, "right": rows})
    assert read_output(spark, published(spark, base), "left").count() == 6
    assert read_output(spark, look, "left").count() == 3


def test_every_raw_record_is_in_one_output(spark, odd, tmp_path):
    publish_raw_records(spark, odd, str(tmp_path))
    before = published(spark, str(tmp_path))
    publish_raw_records(spark, odd, str(tmp_path))
    assert published(spark, str(tmp_path)) == before
    offsets = [r[0] for name in OUTPUTS for r in read_output(spark, before, name).select("log_offset").collect()]
    raw = read_table(spark, odd, "raw_messages")
    assert sorted(offsets) == sorted(r[0] for r in raw.select("log_offset").collect())
    rejected = read_output(spark, before, "rejected").join(raw.select("log_offset", F.col("key").alias("k"), F.col("value").alias("v")),
                                                           "log_offset")
    assert rejected.where("NOT (key <=> k AND value <=> v) OR reason IS NULL").count() == 0 and rejected.count() > 0


def test_outputs_read_decoded_records_that_go_afterwards(spark, odd):
    runs = f"{work_root(spark)}/ledgerflow/raw-records"
    before = fs.list_names(spark, runs)
    with sorted_records(read_table(spark, odd, "raw_messages")) as outputs:
        assert not [name for name, rows in outputs.items() if "parse_json" in rows._jdf.queryExecution().toString()]
        assert len(fs.list_names(spark, runs)) == len(before) + 1
    assert fs.list_names(spark, runs) == before
