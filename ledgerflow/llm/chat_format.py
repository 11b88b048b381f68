"""Speaker roles recovered from transcripts, then turns rendered in one canonical form.

A hidden Markov model has the roles as states.  It observes each turn's speaker
marker (such as ``User:``), its length, its lines and how it ends; labelled
turns give its start, transition and emission counts.  Viterbi decoding finds
the likeliest roles of a whole conversation.  A conversation of more than
``STRETCH`` turns need not fit in one task: each stretch is first reduced to the
best score between any role of its first turn and any role of its last.  These
small tables, put together in order, give the roles at the stretches' borders,
between which every stretch is then decoded on its own.

Turns without a number are decoded apart, one stretch per hashed text.  Null texts
count as empty.  Repeated rows are decoded as further turns.  With no labelled
turn every role is null.  Ties go to the role that sorts first.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRETCH = 256
CHAIN = ["conv_id", "chain"]
MARKER = r"(?i)^\s*(?:#+\s*|<\|?)?(system|user|human|assistant|bot|ai|tool)\s*(?:\|?>|:)\s*"


@dataclass(frozen=True)
class RoleModel:
    roles: list[str]
    start: np.ndarray
    step: np.ndarray
    emission: dict[str, np.ndarray]
    unseen: np.ndarray


def _features(text: Column) -> Column:
    whole = F.coalesce(text, F.lit(""))
    return F.array(
        F.concat(F.lit("marker="), F.lower(F.regexp_extract(whole, MARKER, 1))),
        F.concat(F.lit("length="), F.floor(F.log2(F.length(whole) + 1)).cast("string")),
        F.concat(F.lit("lines="), F.least(F.regexp_count(whole, F.lit("\n")), F.lit(8)).cast("string")),
        F.concat(F.lit("end="), F.regexp_extract(whole, r"([?:!.])\s*$", 1)))


def _stretched(turns: DataFrame) -> DataFrame:
    """Add the chain of stretches that a turn belongs to, its stretch there, and its place among equal numbers."""
    numbered, place = F.col("turn").isNotNull(), F.xxhash64("text")
    return (turns.withColumn("chain", F.when(numbered, F.lit(0)).otherwise(1 + F.pmod(place, F.lit(1 << 20))).cast("long"))
            .withColumn("stretch", F.when(numbered, F.floor(F.col("turn") / STRETCH)).otherwise(F.lit(0)).cast("long"))
            .withColumn("place", place))


def fit(turns: DataFrame) -> RoleModel:
    """Count starts, transitions and emissions over all turns (conv_id, turn, text) that have a ``role``."""
    order = Window.partitionBy(*CHAIN, "stretch").orderBy("turn", "place", "role")
    labelled = _stretched(turns.where("role IS NOT NULL"))
    known = (labelled.withColumn("before", F.lag("role").over(order))
             .select("role", "before", _features(F.col("text")).alias("features")))
    at_turn = F.struct("turn", "place", "role")
    borders = (labelled.groupBy(*CHAIN, "stretch").agg(F.min(at_turn).alias("first"), F.max(at_turn).alias("last"))
               .select(F.lag("last.role").over(Window.partitionBy(*CHAIN).orderBy("stretch")).alias("before"),
                       F.col("first.role").alias("role")))
    moves = (known.where("before IS NOT NULL").select("before", "role").union(borders)
             .groupBy("before", "role").count().collect())
    seen = known.select("role", F.explode("features").alias("feature")).groupBy("role", "feature").count().collect()
    roles = sorted({row["role"] for row in moves})
    at = {role: i for i, role in enumerate(roles)}
    start, step, emission = np.ones(len(roles)), np.ones((len(roles), len(roles))), defaultdict(lambda: np.ones(len(roles)))
    totals = Counter()
    for before, role, n in moves:
        totals[role] += n
        if before is None:
            start[at[role]] += n
        else:
            step[at[before], at[role]] += n
    for role, feature, n in seen:
        emission[feature][at[role]] += n
    size = np.array([totals[role] + 2.0 for role in roles])
    return RoleModel(roles, np.log(start / start.sum()) if roles else start,
                     np.log(step / step.sum(axis=1, keepdims=True)) if roles else step,
                     {name: np.log(counts / size) for name, counts in emission.items()}, -np.log(size))


def _seen(model: RoleModel, turns: list[list[str]]) -> list[np.ndarray]:
    return [sum(model.emission.get(name, model.unseen) for name in features) for features in turns]


def viterbi(model: RoleModel, turns: list[list[str]], before: int | None = None, last: int | None = None) -> list[str | None]:
    """The likeliest role of each turn, given the features in order.

    ``before`` is the place of the role just before these turns, ``last`` that of the last turn's role, if known.
    """
    if not model.roles:
        return [None] * len(turns)
    first, *others = _seen(model, turns)
    best, back = (model.start if before is None else model.step[before]) + first, []
    for seen in others:
        ways = best[:, None] + model.step
        back.append(ways.argmax(axis=0))
        best = ways.max(axis=0) + seen
    path = [int(best.argmax()) if last is None else last]
    for pointers in reversed(back):
        path.append(int(pointers[path[-1]]))
    return [model.roles[state] for state in reversed(path)]


def best_ways(model: RoleModel, turns: list[list[str]]) -> np.ndarray:
    """Best score of a stretch for each role of its first turn (row) and of its last (column)."""
    first, *others = _seen(model, turns)
    ways = np.where(np.eye(len(first), dtype=bool), first, -np.inf)
    for seen in others:
        ways = (ways[:, :, None] + model.step).max(axis=1) + seen
    return ways


def border_roles(model: RoleModel, stretches: list[np.ndarray]) -> list[int]:
    """Place of the last turn's role in each stretch on the likeliest path through all of them."""
    best, back = (model.start[:, None] + stretches[0]).max(axis=0), []
    for ways in stretches[1:]:
        onward = best[:, None] + (model.step[:, :, None] + ways).max(axis=1)
        back.append(onward.argmax(axis=0))
        best = onward.max(axis=0)
    path = [int(best.argmax())]
    for pointers in reversed(back):
        path.append(int(pointers[path[-1]]))
    return path[::-1]


def render(role: str, text: str) -> Column:
    """One canonical turn, without the marker that the text began with.

    Control marks in the text are written with a backslash, so that a text cannot pass for a turn of its own.
    """
    body = F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), MARKER, ""))
    body = F.replace(body, F.lit("<|"), F.lit("<\\|"))
    return F.concat(F.lit("<|"), F.coalesce(F.col(role), F.lit("unknown")), F.lit("|>\n"), body, F.lit("\n<|end|>"))


def parse_transcripts(turns: DataFrame, model: RoleModel) -> DataFrame:
    """conv_id, turn, text, role_pred and the rendered turn."""
    turn = F.struct("turn", "place", "text", _features(F.col("text")).alias("features"))
    stretches = (_stretched(turns.select("conv_id", "turn", "text")).groupBy(*CHAIN, "stretch")
                 .agg(F.sort_array(F.collect_list(turn)).alias("turns")))

    @F.pandas_udf("array<double>")
    def reduce(features: pd.Series) -> pd.Series:
        return features.map(lambda stretch: best_ways(model, stretch).ravel())

    def borders(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("stretch")
        last = border_roles(model, [np.reshape(ways, model.step.shape) for ways in rows["ways"]])
        return rows[[*CHAIN, "stretch"]].assign(before=pd.array([None, *last[:-1]], dtype="Int64"), last=last)

    @F.pandas_udf("array<string>")
    def decode(features: pd.Series, before: pd.Series, last: pd.Series) -> pd.Series:
        known = [[None if pd.isna(role) else int(role) for role in side] for side in (before, last)]
        return pd.Series([viterbi(model, *stretch) for stretch in zip(features, *known)])

    bounded = stretches.withColumns({"before": F.lit(None).cast("long"), "last": F.lit(None).cast("long")})
    if model.roles:
        found = (stretches.select(*CHAIN, "stretch", F.col("turns.features").alias("features"))
                 .withColumn("in_chain", F.count("*").over(Window.partitionBy(*CHAIN))).where("in_chain > 1")
                 .select(*CHAIN, "stretch", reduce("features").alias("ways")).groupBy(*CHAIN)
                 .applyInPandas(borders, "conv_id long, chain long, stretch long, before long, last long")
                 .toDF("c", "h", "s", "before", "last"))
        same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("chain") == F.col("h")) & (F.col("stretch") == F.col("s"))
        bounded = stretches.join(found, same, "left")
    roles = decode(F.col("turns.features"), "before", "last")
    return (bounded.withColumn("roles", roles).select("conv_id", F.explode(F.arrays_zip("turns", "roles")).alias("one"))
            .select("conv_id", F.col("one.turns.turn").alias("turn"), F.col("one.turns.text").alias("text"),
                    F.col("one.roles").alias("role_pred"))
            .withColumn("rendered", render("role_pred", "text")))
