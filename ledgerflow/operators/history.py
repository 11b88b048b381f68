"""As-of joins with a stored history, safe for hot keys.

A range join would pair each lookup with every earlier entry of its key.  Here
lookups and entries are put in one sequence per key and each lookup takes the
best entry so far.  Each key's sequence is cut into time ranges that are
handled by separate tasks; the best entry of all earlier ranges, one row per
key and range, is joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def with_known_entry(lookups: DataFrame, history: DataFrame, key: str, asked: str, written: str, order: str,
                     out: str = "entry", range_hours: int = 24) -> DataFrame:
    """Add to each lookup the entry that was known when it was asked, as a struct ``out``.

    Among the ``history`` rows of the lookup's ``key`` with ``written`` <= ``asked``, that is the one with the greatest
    ``order``, even if another was written at a later time.  Without such a row, and for a null key or time, ``out`` is
    null.  Repeated lookups are all kept.  The columns of ``history`` must be sortable, and ``order`` unique per key.
    """
    rest = [c for c in history.columns if c not in (key, order)]
    entry, lookup = F.struct(order, *rest), F.struct(*lookups.columns)
    no_entry, no_lookup = [F.lit(None).cast(df.select(column.alias("c")).schema["c"].dataType)
                           for df, column in ((history, entry), (lookups, lookup))]
    usable = F.col(key).isNotNull() & F.col(asked).isNotNull()
    entries = history.where(F.col(key).isNotNull() & F.col(written).isNotNull()).select(
        F.col(key).alias("_key"), F.unix_micros(written).alias("_at"), F.lit(0).alias("_side"), entry.alias("_entry"),
        no_lookup.alias("_lookup"))
    questions = lookups.where(usable).select(
        F.col(key).alias("_key"), F.unix_micros(asked).alias("_at"), F.lit(1).alias("_side"), no_entry.alias("_entry"),
        lookup.alias("_lookup"))
    rows = entries.unionByName(questions).withColumn("_range", F.floor(F.col("_at") / (range_hours * MICROS_PER_HOUR)))

    # entries sort before lookups of the same moment
    so_far = Window.partitionBy("_key", "_range").orderBy("_at", "_side").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("_key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (rows.groupBy("_key", "_range").agg(F.max("_entry").alias("_best"))
               .select("_key", "_range", F.max("_best").over(before).alias("_earlier")))
    answered = (rows.withColumn("_recent", F.max("_entry").over(so_far)).where("_side = 1")
                .join(earlier, ["_key", "_range"])
                .select("_lookup.*", F.array_max(F.array("_recent", "_earlier")).alias(out)))
    unusable = lookups.where(~usable).withColumn(out, no_entry)
    return answered.unionByName(unusable)
