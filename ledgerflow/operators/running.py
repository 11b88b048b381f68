"""Running sums and keyed folds in log order, safe for hot keys.

A plain ``sum().over(partitionBy(key).orderBy(...))`` puts every row of one
key into one task.  A treasury account that holds a tenth (or a third) of the
log would then pin one executor.  ``running_sum`` splits each key's log into
ordered ranges (``split`` must not decrease along the order, e.g. the arrival
day): each range is summed in its own task, and the totals of earlier ranges,
a table with one row per (key, range), are added back with a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sums(df: DataFrame, keys: Sequence[str], order: Sequence, values: dict,
                 split: str | None = None) -> DataFrame:
    """Add one per-key running sum column for each ``{out: value}`` pair.

    keys: non-null partition columns; order: sort columns (unique within a key);
    split: optional column that is constant on ordered ranges of each key (it
    must not decrease along ``order``).  With ``split``, each (key, range) is
    windowed in its own task and the totals of earlier ranges are joined back.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    frame = (Window.unboundedPreceding, Window.currentRow)
    tmp = {out: f"_v_{i}" for i, out in enumerate(values)}
    for out, value in values.items():
        value = F.col(value) if isinstance(value, str) else value
        df = df.withColumn(tmp[out], value.cast("bigint"))
    if split is None:
        w = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(*frame)
        for out in values:
            df = df.withColumn(out, F.sum(tmp[out]).over(w))
        return df.drop(*tmp.values())
    w_in = Window.partitionBy(*keys, split).orderBy(*order_cols).rowsBetween(*frame)
    within = df
    for out in values:
        within = within.withColumn(f"{tmp[out]}_in", F.sum(tmp[out]).over(w_in))
    totals = df.groupBy(*keys, split).agg(*[F.sum(tmp[out]).alias(f"{tmp[out]}_t") for out in values])
    w_prior = Window.partitionBy(*keys).orderBy(split).rowsBetween(Window.unboundedPreceding, -1)
    prior = totals.select(*keys, split, *[
        F.coalesce(F.sum(f"{tmp[out]}_t").over(w_prior), F.lit(0).cast("bigint")).alias(f"{tmp[out]}_p")
        for out in values])
    res = within.join(prior, on=[*keys, split], how="inner")
    for out in values:
        res = res.withColumn(out, F.col(f"{tmp[out]}_p") + F.col(f"{tmp[out]}_in"))
    drop = [c for out in values for c in (tmp[out], f"{tmp[out]}_in", f"{tmp[out]}_p")]
    return res.drop(*drop)


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence, value: Column | str,
                out: str, split: str | None = None) -> DataFrame:
    """Add ``out`` = per-key running sum of ``value`` (64-bit) through each row."""
    return running_sums(df, keys, order, {out: value}, split=split)


def floored_running_sum(df: DataFrame, keys: Sequence[str], order: Sequence, value: Column | str,
                        out: str, split: str | None = None) -> DataFrame:
    """Fold ``state = max(0, state + value)`` per key, from 0, in order.

    The floored fold has a closed form: state = S - min(0, min_{j<=i} S_j) with
    S the running sum.  The running minimum is another cumulative window, so the
    fold runs as built-in windows (and splits hot keys the same way).
    """
    df = running_sum(df, keys, order, value, "_s", split=split)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    if split is None:
        w = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        df = df.withColumn("_m", F.min("_s").over(w))
    else:
        w_in = Window.partitionBy(*keys, split).orderBy(*order_cols).rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        df = df.withColumn("_m_in", F.min("_s").over(w_in))
        mins = df.groupBy(*keys, split).agg(F.min("_s").alias("_mt"))
        w_prior = Window.partitionBy(*keys).orderBy(split).rowsBetween(Window.unboundedPreceding, -1)
        prior = mins.select(*keys, split, F.min("_mt").over(w_prior).alias("_m_prior"))
        df = df.join(prior, on=[*keys, split], how="inner")
        df = df.withColumn("_m", F.least(F.col("_m_in"), F.coalesce(F.col("_m_prior"), F.col("_m_in"))))
        df = df.drop("_m_in", "_m_prior")
    return df.withColumn(out, F.col("_s") - F.least(F.lit(0).cast("bigint"), F.col("_m"))).drop("_s", "_m")
