"""Each damage to a settled ledger is reported by the check that guards against it. The rows are made up for the tests."""

from __future__ import annotations

import pytest

from ledgerflow.plans.reports import audit_settled, settlement_audit
from ledgerflow.session import work_root
from ledgerflow.sources import fs

SCHEMA = ("origin string, phase int, source string, seq long, account string, amount int, account_to_credit string, "
          "type string, accepted boolean, signed long")
DEPOSIT = ("posting", 0, "bank", 1, "A", 10, None, "CREDIT", None, 10)
PAID = ("payment", 0, "app", 1, "A", 4, "B", "DEBIT", True, -4)
PAID_CREDIT = ("payment", 1, "app", 1, "B", 4, "B", "CREDIT", True, 4)
REVERSED = ("payment", 0, "app", 2, "A", 90, "B", "DEBIT", False, -90)
REVERSED_CREDIT = ("payment", 1, "app", 2, "A", 90, "B", "CREDIT", False, 90)
ORPHAN = ("payment", 1, "app", 3, "B", 0, "B", "CREDIT", True, 0)
SOUND = [DEPOSIT, PAID, PAID_CREDIT, REVERSED, REVERSED_CREDIT]


def changed(row: tuple, **values) -> tuple:
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    return tuple(values.get(name, value) for name, value in zip(names, row))


@pytest.mark.parametrize("rows, violations", [
    (SOUND, {}),
    ([DEPOSIT, PAID, REVERSED, REVERSED_CREDIT], {"one_credit_per_debit": 1, "balance_sum": 1}),
    ([DEPOSIT, PAID, changed(PAID_CREDIT, amount=5), REVERSED, REVERSED_CREDIT], {"credit_amount": 1}),
    ([DEPOSIT, PAID, PAID_CREDIT, REVERSED, changed(REVERSED_CREDIT, account="B")], {"credit_target": 1}),
    ([*SOUND, ORPHAN], {"orphan_credit": 1}),
    ([DEPOSIT, PAID, changed(PAID_CREDIT, signed=5), REVERSED, REVERSED_CREDIT], {"balance_sum": 1}),
])
def test_damage_is_found(spark, rows, violations):
    found = {r.check_name: r.n_violations for r in audit_settled(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == 5
    assert {name: n for name, n in found.items() if n} == violations


def test_the_ledger_is_settled_once_for_all_checks(spark, sf0001):
    runs = f"{work_root(spark)}/ledgerflow/settlement_audit"
    before = set(fs.list_names(spark, runs))
    found = settlement_audit(spark, sf0001)
    (run,) = set(fs.list_names(spark, runs)) - before
    assert fs.list_names(spark, f"{runs}/{run}") == ["checks"]
    assert "Window" not in found._jdf.queryExecution().toString() and found.where("n_violations = 0").count() == 5
