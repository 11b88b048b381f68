"""Hand-made wallets (all rows made up for the tests) with known settlement outcomes."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerflow.plans import settlement, timing
from ledgerflow.schemas import LEDGER_POSTINGS, PAYMENT_REQUESTS

T0 = dt.datetime(2024, 3, 4, 9, 0, tzinfo=dt.timezone.utc)


def _arrow_schema(struct):
    kinds = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "timestamp": pa.timestamp("us", "UTC")}
    return pa.schema([(f.name, kinds[f.dataType.simpleString()]) for f in struct.fields])


def make_wallet(tmp_path, steps: list[tuple]) -> str:
    """steps: ('deposit', account, amount) or ('pay', payer, payee, amount) or ('post', account, amount, type)."""
    pays, posts = [], []
    for i, step in enumerate(steps):
        t = T0 + dt.timedelta(minutes=i)
        head = {"log_offset": i, "log_partition": 0, "seq": i + 1, "batch_id": 1, "ts": t, "arrived_at": t}
        if step[0] == "pay":
            pays.append({**head, "source": "p", "account": step[1], "from_account": step[1], "to_account": step[2],
                         "amount": step[3], "reference": "#1", "description": "made-up payment"})
        else:
            kind = "CREDIT" if step[0] == "deposit" else step[3]
            posts.append({**head, "source": "d", "account": step[1], "amount": step[2], "account_to_credit": None,
                          "reference": "#0", "description": "made-up posting", "type": kind})
    folder = tmp_path / "tables"
    folder.mkdir()
    pq.write_table(pa.Table.from_pylist(pays, _arrow_schema(PAYMENT_REQUESTS)), folder / "payment_requests.parquet")
    pq.write_table(pa.Table.from_pylist(posts, _arrow_schema(LEDGER_POSTINGS)), folder / "ledger_postings.parquet")
    return str(folder)


def _balances(spark, tables):
    return {r["account"]: r["balance"] for r in settlement.wallet_settlement_batch(spark, tables).collect()}


def _after(df):
    return [r["balance_after"] for r in df.orderBy("seq").collect()]


CASES = [
    # name, steps, deferred balances-after, deferred final, serial balances-after
    ("funded", [("deposit", "alice", 10)] + [("pay", "alice", "bob", 1)] * 11,
     list(range(9, -2, -1)), {"alice": 0, "bob": 10}, list(range(9, -2, -1))[:10] + [-1]),
    ("pending_reversal", [("deposit", "alice", 10), ("pay", "alice", "bob", 15), ("pay", "alice", "bob", 5)],
     [-5, -10], {"alice": 10}, [-5, 5]),
    ("chain", [("deposit", "alice", 5), ("pay", "alice", "bob", 5), ("pay", "bob", "carol", 5)],
     [0, -5], {"alice": 0, "bob": 5}, [0, 0]),
    ("self_payment", [("deposit", "alice", 5), ("pay", "alice", "alice", 5)], [0], {"alice": 5}, [0]),
    ("zero", [("pay", "alice", "bob", 0)], [0], {"alice": 0, "bob": 0}, [0]),
    ("negative", [("pay", "alice", "bob", -5)], [5], {"alice": 5, "bob": -5}, [5]),
]


@pytest.mark.parametrize("name,steps,deferred,final,serial", CASES, ids=[c[0] for c in CASES])
def test_golden_wallets(spark, tmp_path, name, steps, deferred, final, serial):
    tables = make_wallet(tmp_path, steps)
    settled = settlement.settle_deferred(spark, tables).where("phase = 0 AND type = 'DEBIT'")
    assert _after(settled) == deferred
    got = {k: v for k, v in _balances(spark, tables).items() if v != 0 or k in final}
    assert got == final
    assert _after(timing.settle_serial(spark, tables)) == serial


def test_unknown_type_and_wide_sums(spark, tmp_path):
    tables = make_wallet(tmp_path, [("deposit", "alice", 2147483647), ("deposit", "alice", 1),
                                    ("post", "alice", 3, "FEE"), ("post", "alice", 2, "credit")])
    assert _balances(spark, tables) == {"alice": 2147483648 - 3 - 2}
