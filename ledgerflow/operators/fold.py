"""Sequential per-key folds for rules that no window can express.

Rows are hash-partitioned by key and sorted inside each partition; a Pandas
function then walks each partition's Arrow batches in order, keeping only the
current key's state.  Memory stays bounded however large one key is; a key's
rows are processed in order by one task, which is what a non-associative fold
requires.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def sorted_by_key(df: DataFrame, key: str, order: Sequence, partitions: int | None = None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, key).sortWithinPartitions(key, *order)


def keyed_fold(df: DataFrame, key: str, order: Sequence, value: str, step: Callable[[int, int], int],
               out: str, init: int = 0) -> DataFrame:
    """Apply ``state = step(state, value)`` per key in ``order``; emit the state after each row.

    ``step`` may be any Python function; it need not be associative.
    """
    schema = T.StructType(df.schema.fields + [T.StructField(out, T.LongType(), True)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = object(), init
        for pdf in batches:
            if pdf.empty:
                continue
            keys, values, outs = pdf[key].tolist(), pdf[value].tolist(), []
            for k, v in zip(keys, values):
                if k != current:
                    current, state = k, init
                state = step(state, v)
                outs.append(state)
            pdf[out] = pd.Series(outs, dtype="Int64")
            yield pdf

    return sorted_by_key(df, key, order).mapInPandas(run, schema)
