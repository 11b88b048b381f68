"""Sequential single-machine models of the settlement timings, used as test oracles.

They walk the ledger one row at a time in log order, exactly as the rules are
stated, and are only meant for small test tables.
"""

from __future__ import annotations

from collections import defaultdict

from ledgerflow.plans.ledger_sql import LEDGER_CTE
from tests.helpers import duck

LEDGER_ROWS_SQL = LEDGER_CTE + """
SELECT origin, source, seq, account, amount, account_to_credit, type, signed,
       CAST(epoch_us(arrived_at) // 86400000000 AS BIGINT) AS day, arrived_at, log_offset, origin_rank
FROM ledger ORDER BY arrived_at, log_offset, origin_rank"""


def ledger_rows(tables_dir: str) -> list[dict]:
    return duck(LEDGER_ROWS_SQL, tables_dir).to_dict("records")


def serial_model(rows: list[dict]) -> dict[tuple, tuple[int, bool]]:
    bal: dict[str, int] = defaultdict(int)
    out = {}
    for r in rows:
        bal[r["account"]] += int(r["signed"])
        if r["type"] == "DEBIT":
            b = bal[r["account"]]
            ok = b >= 0
            out[(r["origin"], r["source"], int(r["seq"]))] = (b, ok)
            bal[r["account_to_credit"] if ok else r["account"]] += int(r["amount"])
    return out


def epochs_model(rows: list[dict]) -> tuple[dict[tuple, tuple[int, bool]], dict[tuple, int]]:
    bal: dict[str, int] = defaultdict(int)
    out, closing = {}, {}
    day, landing, touched = None, [], set()

    def close():
        for acct, amt in landing:
            bal[acct] += amt
            touched.add(acct)
        for acct in touched:
            closing[(day, acct)] = bal[acct]

    for r in rows:
        if r["day"] != day:
            if day is not None:
                close()
            day, landing, touched = r["day"], [], set()
        bal[r["account"]] += int(r["signed"])
        touched.add(r["account"])
        if r["type"] == "DEBIT":
            b = bal[r["account"]]
            ok = b >= 0
            out[(r["origin"], r["source"], int(r["seq"]))] = (b, ok)
            landing.append((r["account_to_credit"] if ok else r["account"], int(r["amount"])))
    if day is not None:
        close()
    return out, closing
