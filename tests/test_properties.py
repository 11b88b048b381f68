"""Properties of settlement on small random wallets (all rows made up by the generator)."""

from __future__ import annotations

import tempfile
from collections import defaultdict
from pathlib import Path

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerflow.plans import reports, settlement, timing
from tests.test_golden import make_wallet

ACCOUNTS = ["a", "b", "c", "d"]
step = st.one_of(
    st.tuples(st.just("deposit"), st.sampled_from(ACCOUNTS), st.integers(0, 30)),
    st.tuples(st.just("pay"), st.sampled_from(ACCOUNTS), st.sampled_from(ACCOUNTS), st.integers(0, 20)),
    st.tuples(st.just("post"), st.sampled_from(ACCOUNTS), st.integers(0, 5), st.sampled_from(["FEE", "credit"])),
)


def serial_from_steps(steps):
    bal, out = defaultdict(int), []
    for s in steps:
        if s[0] == "deposit":
            bal[s[1]] += s[2]
        elif s[0] == "post":
            bal[s[1]] -= s[2]
        else:
            bal[s[1]] -= s[3]
            ok = bal[s[1]] >= 0
            out.append((bal[s[1]], ok))
            bal[s[2] if ok else s[1]] += s[3]
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(step, min_size=1, max_size=14))
def test_settlement_properties(spark, steps):
    folder = Path(tempfile.mkdtemp(prefix="wallet-"))
    tables = make_wallet(folder, steps)
    audit = {r["check_name"]: r["n_violations"] for r in reports.settlement_audit(spark, tables).collect()}
    assert set(audit.values()) == {0}
    deposits = sum(s[2] for s in steps if s[0] == "deposit") - sum(s[2] for s in steps if s[0] == "post")
    balances = settlement.wallet_settlement_batch(spark, tables).collect()
    assert sum(r["balance"] for r in balances) == deposits
    serial = [(r["balance_after"], r["accepted"]) for r in timing.settle_serial(spark, tables).orderBy("seq").collect()]
    assert serial == serial_from_steps(steps)


def test_partition_count_does_not_matter(spark, sf0001):
    def run(n):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        return sorted(tuple(r) for r in settlement.wallet_settlement_batch(spark, sf0001).collect())
    try:
        assert run(3) == run(11)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
