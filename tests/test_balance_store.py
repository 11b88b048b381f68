"""The balance store held against the logs, on small rows that the tests build."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerflow.operators.history import with_known_entry
from ledgerflow.plans import balance_store
from ledgerflow.plans.quality import restored_balances
from ledgerflow.plans.settlement import balances_from_settled, settled_ledger
from ledgerflow.sources.tables import read_table

START = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def test_known_entry_equals_a_search_through_the_whole_history(spark):
    rng = random.Random(5)

    def moment():
        return START + dt.timedelta(hours=rng.randrange(200))

    history = [(rng.choice(["hot", "hot", "hot", "a", "b", None]), offset, moment(), rng.choice([None, offset * 3]))
               for offset in range(300)]
    lookups = [(i % 190, rng.choice(["hot", "hot", "a", "b", "unknown", None]), moment()) for i in range(200)]
    lookups.append((0, "hot", None))
    found = with_known_entry(
        spark.createDataFrame(lookups, "id int, account string, asked timestamp"),
        spark.createDataFrame(history, "account string, log_offset long, ts timestamp, balance long"),
        "account", asked="asked", written="ts", order="log_offset", range_hours=10)

    def expected(account, asked):
        known = [h for h in history if account and asked and h[0] == account and h[2] <= asked]
        best = max(known, key=lambda h: h[1], default=None)
        return best and (best[1], best[3])

    got = [(r.id, r.account, r.entry and (r.entry.log_offset, r.entry.balance)) for r in found.collect()]
    want = [(i, account, expected(account, asked)) for i, account, asked in lookups]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_later_entries_never_change_a_check(spark, odd):
    payments, changelog = read_table(spark, odd, "payment_requests"), read_table(spark, odd, "balance_changelog")
    debits = payments.where("account IS NOT NULL AND amount IS NOT NULL").limit(200).cache()
    last = debits.agg(F.max("arrived_at")).first()[0]
    later = changelog.withColumn("ts", F.lit(last) + F.expr("INTERVAL 1 SECOND")).withColumn(
        "log_offset", F.col("log_offset") + 10 ** 9)
    before = balance_store.check_funds(debits, changelog)
    after = balance_store.check_funds(debits, changelog.unionByName(later))
    assert before.exceptAll(after).count() == 0 and before.count() == after.count() == 200


def test_a_repaired_store_has_the_settled_balances(spark, odd):
    changelog = read_table(spark, odd, "balance_changelog")
    balances = balances_from_settled(settled_ledger(spark, odd)).select("account", "balance").cache()
    differences = balance_store.store_differences(changelog, balances)
    entries = balance_store.correcting_entries(changelog, differences).cache()
    assert entries.count() == entries.select("log_offset").distinct().count() == differences.count() > 0
    assert entries.where("log_partition IS NULL OR ts IS NULL").count() == 0
    repaired = changelog.select(*entries.columns).unionByName(entries)
    restored = restored_balances(repaired).select("account", "balance")
    assert sorted(map(tuple, restored.collect())) == sorted(map(tuple, balances.collect()))
    assert balance_store.store_differences(repaired, balances).count() == 0


def test_an_empty_store_gets_every_balance(spark):
    changelog = spark.createDataFrame([], "log_offset long, log_partition int, account string, balance long, ts timestamp")
    balances = spark.createDataFrame([("a", 0), ("b", -5)], "account string, balance long")
    entries = balance_store.correcting_entries(changelog, balance_store.store_differences(changelog, balances))
    assert {(r.account, r.balance) for r in entries.collect()} == {("a", 0), ("b", -5)}
    assert entries.where("log_offset < 0 OR ts IS NULL").count() == 0
