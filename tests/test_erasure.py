"""Erasure of closed accounts from both logs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerflow.plans.erasure import (ID_COLUMNS, PAYMENTS, TRANSACTIONS, closed_accounts, erase_closed_accounts, publish_logs,
                                      read_logs_of)
from ledgerflow.plans.ledger import build_ledger, read_logs
from ledgerflow.plans.settlement import balances_from_settled, settle_deferred_ledger
from ledgerflow.sources.tables import read_table


def balances(payments, postings):
    settled = balances_from_settled(settle_deferred_ledger(build_ledger(payments, postings)))
    return {r.account: (r.balance, r.n_accepted, r.n_reversed) for r in settled.collect()}


def test_an_account_is_closed_by_its_latest_entry(spark):
    log = spark.createDataFrame([(1, " acc1\t", None), (2, "ACC2", None), (3, "ACC2", 5), (4, "ACC3", 1), (5, "ACC3", None)],
                                "log_offset long, account string, balance long")
    assert {r.plain for r in closed_accounts(log).collect()} == {"ACC1", "ACC3"}


def test_closed_ids_are_gone_and_all_balances_stay(spark, sf0001, tmp_path):
    base, before = str(tmp_path), dict(zip((PAYMENTS, TRANSACTIONS), read_logs(spark, sf0001)))
    # Closes some accounts that surely occur in the logs, one of them in another spelling.
    busy = [r[0] for r in before[PAYMENTS].where("account IS NOT NULL").groupBy("account").count()
            .orderBy(F.desc("count"), "account").limit(3).collect()]
    changelog = read_table(spark, sf0001, "balance_changelog").select("log_offset", "account", "balance").union(
        spark.createDataFrame([(10 ** 12, busy[0], None), (10 ** 12 + 1, f" {busy[1].lower()} ", None)],
                              "log_offset long, account string, balance long"))
    landed = publish_logs(spark, base, before)
    assert erase_closed_accounts(spark, base, changelog) == landed
    after = read_logs_of(spark, base)

    closed = {r.plain for r in closed_accounts(changelog).collect()}
    assert {busy[0], busy[1]} <= closed
    spellings = {}
    for name, ids in ID_COLUMNS.items():
        old = {r.log_offset: r for r in before[name].collect()}
        rows = after[name].collect()
        assert len(rows) == before[name].count()
        for row in rows:
            was = old[row.log_offset]
            hit = [c for c in ids if was[c] is not None and was[c].strip().upper() in closed]
            assert row.erased == bool(hit)
            assert row.description == (None if hit else was.description)
            assert all(row[c] == was[c] for c in before[name].columns if c not in [*hit, "description"])
            for c in hit:
                assert spellings.setdefault(was[c], row[c]) == row[c] != was[c]
    assert len(set(spellings.values())) == len(spellings) > 1

    expected = {spellings.get(account, account): values for account, values in balances(*before.values()).items()}
    assert balances(*after.values()) == expected
    # Only the markers and the two versions are left: the table that links ids and stand-ins is gone.
    assert sorted(n for n in os.listdir(base) if not n.startswith((".", "v-"))) == ["_CURRENT"]
