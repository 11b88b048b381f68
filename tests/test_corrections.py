"""Laws of the correction jobs, on small rows that the tests build."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerflow.plans.corrections import repair_transfers


def test_a_second_repair_moves_nothing_and_keeps_the_sum(spark):
    balances = spark.createDataFrame(
        [("ACC1", 5), (" acc1", 7), ("ACC1 ", -2), ("acc2", 4), ("acc3", 9), ("ACC9", 1), (" ACC1", 0)],
        "account string, balance long")
    # acc3 is registered in two spellings, so nothing tells which one " Acc3" would mean.
    holders = spark.createDataFrame([("ACC1",), ("ACC2",), ("ACC3",), ("acc3",)], "account string")
    moved = repair_transfers(balances, holders)
    assert {tuple(r) for r in moved.collect()} == {
        (" acc1", "ACC1", 7, 10), ("ACC1 ", "ACC1", -2, 10), ("acc2", "ACC2", 4, 4)}
    after = (balances.union(moved.select("account", -F.col("moved"))).union(moved.select("registered", "moved"))
             .groupBy("account").agg(F.sum("balance").alias("balance")))
    assert repair_transfers(after, holders).count() == 0
    assert after.agg(F.sum("balance")).first()[0] == 24
