"""Keep one row per key.

Logs are written at least once, so the same record can land several times.
The first landing (least offset) is the one kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("log_offset",)) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order``.

    A ``row_number() == 1`` filter lets Spark insert a partial group limit
    before the shuffle, so copies that share an input split collapse before
    they are exchanged; keys are near-unique, so no single task gets hot.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
