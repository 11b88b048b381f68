"""Joint settlement compared with a search through all sets of queued payments."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from pyspark.sql import functions as F

from ledgerflow.operators.running import running_sum
from ledgerflow.plans.gridlock import clear_together

QUEUE = "origin string, source string, seq long, account string, account_to_credit string, amount int"


def clear(spark, rows, balances, folder):
    queue = spark.createDataFrame([("payment", "s", i, *row) for i, row in enumerate(rows)], QUEUE)
    queue = running_sum(queue, ["account"], ["seq"], "amount", "queued")
    held = spark.createDataFrame(list(balances.items()), "account string, balance long")
    return {r.seq: r for r in clear_together(queue, held, str(folder)).collect()}


def after(rows, balances, chosen):
    held = Counter(balances)
    for payer, payee, amount in (rows[i] for i in chosen):
        held[payer] -= amount
        held[payee] += amount
    return held


def greatest_payable(rows, balances):
    """Tries every combination of queue prefixes."""
    queues = {}
    for i, (payer, _, _) in enumerate(rows):
        queues.setdefault(payer, []).append(i)
    best = []
    for lengths in itertools.product(*[range(len(q) + 1) for q in queues.values()]):
        chosen = [i for q, n in zip(queues.values(), lengths) for i in q[:n]]
        held = after(rows, balances, chosen)
        if len(chosen) > len(best) and all(held[rows[i][0]] >= 0 for i in chosen):
            best = chosen
    return set(best)


def test_a_ring_without_money_clears_but_an_overdrawn_payer_does_not(spark, tmp_path):
    rows = [("a", "b", 5), ("b", "c", 5), ("c", "a", 5), ("a", "d", 1), ("e", "e", 3), ("f", "f", 3)]
    got = clear(spark, rows, {"a": 0, "b": 0, "c": 0, "e": 0, "f": -1}, tmp_path)
    assert [got[i].cleared for i in range(6)] == [True, True, True, False, True, False]
    assert [got[i].new_balance for i in range(6)] == [0, 0, 0, 0, 0, -1]


@pytest.mark.parametrize("seed", range(4))
def test_equals_the_greatest_payable_set(spark, tmp_path, seed):
    rng = random.Random(seed)
    names = "abcde"
    rows = [(rng.choice(names), rng.choice(names + "x"), rng.randint(1, 9)) for _ in range(11)]
    balances = {name: rng.randint(-3, 6) for name in names}
    got = clear(spark, rows, balances, tmp_path)
    want = greatest_payable(rows, balances)
    assert {i for i, r in got.items() if r.cleared} == want
    held = after(rows, balances, want)
    assert all(r.new_balance == held[r.account] for r in got.values())


def test_no_queue_clears_nothing(spark, tmp_path):
    queue = spark.createDataFrame([], QUEUE).withColumn("queued", F.lit(0).cast("long"))
    held = spark.createDataFrame([("a", 1)], "account string, balance long")
    assert clear_together(queue, held, str(tmp_path)).count() == 0
