"""Approximate jobs stay within their stated error against exact answers."""

from __future__ import annotations

import pandas as pd

from ledgerflow.plans import profiles
from tests.helpers import duck

DEBITS = """
WITH up AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, seq ORDER BY log_offset) AS rn
                           FROM payment_requests) WHERE rn = 1)
SELECT * FROM up WHERE account IS NOT NULL AND amount IS NOT NULL AND to_account IS NOT NULL"""


def test_counterparty_counts(spark, sf001):
    exact = duck(f"SELECT account, COUNT(DISTINCT to_account) AS n FROM ({DEBITS}) GROUP BY account", sf001)
    got = {r["account"]: r["approx_recipients"] for r in profiles.approx_counterparty_counts(spark, sf001).collect()}
    errs = [abs(got[a] - n) for a, n in zip(exact["account"], exact["n"])]
    within = [e <= max(1, 0.05 * n) for e, n in zip(errs, exact["n"])]
    assert sum(within) >= 0.95 * len(within)
    assert all(e <= max(2, 0.15 * n) for e, n in zip(errs, exact["n"]))


def test_amount_quantiles(spark, sf001):
    rows = duck(f"SELECT CAST(timezone('UTC', ts) AS DATE) AS day, amount FROM ({DEBITS})", sf001)
    rows["day"] = pd.to_datetime(rows["day"]).dt.date
    by_day = {d: sorted(g["amount"].tolist()) for d, g in rows.groupby("day")}
    for r in profiles.approx_amount_quantiles(spark, sf001).collect():
        values = by_day[r["day"]]
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x < v for x in values) <= (q + 0.01) * n


def test_daily_active_accounts(spark, sf001):
    from ledgerflow.plans.ledger_sql import LEDGER_CTE
    exact = duck(LEDGER_CTE + " SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS day, COUNT(*) AS n, "
                 "COUNT(DISTINCT account) AS k FROM ledger GROUP BY 1", sf001)
    exact["day"] = pd.to_datetime(exact["day"]).dt.date
    want = {d: (n, k) for d, n, k in zip(exact["day"], exact["n"], exact["k"])}
    for r in profiles.approx_daily_active_accounts(spark, sf001).collect():
        n, k = want[r["day"]]
        assert r["n_rows"] == n
        assert abs(r["approx_accounts"] - k) <= max(1, 0.03 * k)
