"""Hard negatives: rows of another label that score almost as high as a positive.

A row's score is its inner product with an anchor, in integers.  Anchors are
taken in groups of bounded size.  Each group is joined by a minimum spanning
tree: moving from a parent anchor to its child changes a row's score by at most
the edge's length times the row's norm.  Scores thus travel down the tree as
bounds, and only rows whose bounds overlap the wanted window are scored anew.

Per group the table is read twice: first for each anchor's positives (its best
rows of the same label), then for the rows of other labels that lie in the
window below each positive.  Tasks keep only the best rows per anchor, so no
pairs are stored or shuffled.

Rows without an id or label, or whose vector is null or holds a null or
non-finite component, take no part.  Shorter vectors count as ending in zeros.
Ties go to the smaller id.  Repeated rows stay separate candidates, but a
repeated anchor counts once.  Anchors without positives return nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import finite, matrix, quantised, stored

CHUNK = 2048


@dataclass(frozen=True)
class AnchorTree:
    """Anchors, parents before children; ``edge`` is the distance to the parent, the first has none."""
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parent: np.ndarray
    edge: np.ndarray


def spanning_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> AnchorTree:
    """Minimum spanning tree over the anchors by Euclidean distance."""
    points = vectors.astype(np.float64)
    nearest, parent = np.full(len(ids), np.inf), np.full(len(ids), -1)
    order, edge, here = [], [], 0
    for _ in range(len(ids)):
        order.append(here)
        edge.append(nearest[here])
        nearest[here] = np.nan
        gap = np.sqrt(((points - points[here]) ** 2).sum(axis=1))
        closer = gap < nearest
        nearest[closer], parent[closer] = gap[closer], here
        if len(order) < len(ids):
            here = int(np.nanargmin(nearest))
    place = np.argsort(order)
    parents = np.array([-1 if p < 0 else place[p] for p in parent[order]])
    return AnchorTree(ids[order], labels[order], vectors[order], parents, np.array(edge))


class BoundedScores:
    """Lower and upper bounds of all rows' scores at each anchor, exact where they were asked for."""

    def __init__(self, tree: AnchorTree, rows: np.ndarray):
        largest = float(np.abs(rows).max(initial=0)) * float(np.abs(tree.vectors).max(initial=0)) * rows.shape[1]
        kind = np.float64 if largest < 2 ** 53 else np.int64  # both give exact integers
        self.tree, self.rows, self.anchors = tree, rows.astype(kind), tree.vectors.astype(kind)
        self.norms = np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1))
        self.low = np.empty((len(tree.ids), len(rows)))
        self.high = np.empty((len(tree.ids), len(rows)))

    def enter(self, anchor: int) -> None:
        """Derive the anchor's bounds from its parent; anchors are entered in tree order."""
        parent = self.tree.parent[anchor]
        if parent < 0:
            reach = self.norms * np.sqrt((self.tree.vectors[anchor].astype(np.float64) ** 2).sum())
            self.low[anchor], self.high[anchor] = -reach, reach
        else:
            reach = self.norms * self.tree.edge[anchor]
            self.low[anchor], self.high[anchor] = self.low[parent] - reach, self.high[parent] + reach

    def exact(self, anchor: int, allowed: np.ndarray, least: float, most: float) -> tuple[np.ndarray, np.ndarray]:
        """Allowed rows whose bounds overlap least..most, with their scores."""
        slack = 1 + 1e-9 * max(abs(least) if np.isfinite(least) else 0, abs(most) if np.isfinite(most) else 0)
        at = np.flatnonzero(allowed & (self.high[anchor] >= least - slack) & (self.low[anchor] <= most + slack))
        scores = (self.rows[at] @ self.anchors[anchor]).astype(np.int64)
        self.low[anchor, at] = self.high[anchor, at] = scores
        return at, scores


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _merged(kept: dict, key, scores: np.ndarray, ids: np.ndarray, k: int) -> None:
    if key in kept:
        scores, ids = np.concatenate([kept[key][0], scores]), np.concatenate([kept[key][1], ids])
    kept[key] = _best(scores, ids, k)


def _chunks(batches, width: int):
    """Ids, labels and vectors of at most CHUNK rows, so that the bounds of all anchors fit in memory."""
    for batch in batches:
        for start in range(0, len(batch), CHUNK):
            part = batch.iloc[start:start + CHUNK]
            yield part["id"].to_numpy(), part["label"].to_numpy(), matrix(part["v"], width, np.int32)


def _positives(rows: DataFrame, tree: AnchorTree, k: int, width: int) -> DataFrame:
    """The ``k`` best other rows of each anchor's label."""

    def search(batches):
        kept: dict = {}
        for ids, labels, vectors in _chunks(batches, width):
            bounds = BoundedScores(tree, vectors)
            for anchor in range(len(tree.ids)):
                bounds.enter(anchor)
                allowed = (labels == tree.labels[anchor]) & (ids != tree.ids[anchor])
                known = np.concatenate([kept[anchor][0] if anchor in kept else [], bounds.low[anchor, allowed]])
                least = np.partition(known, len(known) - k)[-k] if len(known) >= k else -np.inf
                at, scores = bounds.exact(anchor, allowed, least, np.inf)
                _merged(kept, anchor, scores, ids[at], k)
        found = [(anchor, i, s) for anchor, (scores, ids) in kept.items() for s, i in zip(scores, ids)]
        yield pd.DataFrame(found, columns=["anchor", "positive_id", "positive_score"])

    best = Window.partitionBy("anchor").orderBy(F.desc("positive_score"), "positive_id")
    return (rows.mapInPandas(search, "anchor int, positive_id long, positive_score long")
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k))


def _negatives(rows: DataFrame, tree: AnchorTree, positives: list, k: int, percent: int, width: int) -> DataFrame:
    """The ``k`` best rows of other labels that score from ``percent`` % of a positive up to the positive."""
    windows: dict = {}
    for r in positives:
        if r["positive_score"] >= 0:
            windows.setdefault(r["anchor"], []).append((r["place"], -(-percent * r["positive_score"] // 100), r["positive_score"]))

    def search(batches):
        kept: dict = {}
        for ids, labels, vectors in _chunks(batches, width):
            bounds = BoundedScores(tree, vectors)
            for anchor in range(len(tree.ids)):
                bounds.enter(anchor)
                wanted = windows.get(anchor, [])
                if not wanted:
                    continue
                at, scores = bounds.exact(anchor, labels != tree.labels[anchor], min(w[1] for w in wanted),
                                          max(w[2] for w in wanted))
                for place, least, most in wanted:
                    inside = (scores >= least) & (scores <= most)
                    _merged(kept, (anchor, place), scores[inside], ids[at[inside]], k)
        found = [(*key, i, s) for key, (scores, ids) in kept.items() for s, i in zip(scores, ids)]
        yield pd.DataFrame(found, columns=["anchor", "place", "negative_id", "negative_score"])

    best = Window.partitionBy("anchor", "place").orderBy(F.desc("negative_score"), "negative_id")
    return (rows.mapInPandas(search, "anchor int, place int, negative_id long, negative_score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
         scale: int = 256, group_rows: int = 2048, vec_id: str = "vec_id", label: str = "label",
         vector: str = "embedding") -> DataFrame:
    """anchor_id, positive_id, rank, negative_id and both scores of every anchor that ``is_anchor`` selects.

    Components are compared as floor(``scale`` * x).  Anchors reach the driver one group of ``group_rows`` at a time.
    """
    spark = vectors.sparkSession
    usable = finite(vector) & F.col(vec_id).isNotNull() & F.col(label).isNotNull()
    rows = stored(vectors.where(usable).select(
        F.col(vec_id).alias("id"), F.col(label).cast("long").alias("label"), quantised(vector, scale).alias("v"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks")), "negative-candidates")
    asked, width = rows.agg(F.count_if("asks"), F.max(F.size("v"))).first()
    groups = max(1, -(-asked // group_rows))
    anchors = stored(rows.where("asks").dropDuplicates(["id", "label", "v"])
                     .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(groups))), "negative-anchors")
    found = []
    for group in range(groups):
        asking = anchors.where(F.col("part") == group).orderBy("id").toPandas()
        if asking.empty:
            continue
        tree = spanning_tree(asking["id"].to_numpy(), asking["label"].to_numpy(), matrix(asking["v"], width, np.int32))
        best = _positives(rows, tree, positives, width).collect()
        named = spark.createDataFrame([(r["anchor"], r["place"], int(tree.ids[r["anchor"]]), r["positive_id"],
                                        r["positive_score"]) for r in best],
                                      "anchor int, place int, anchor_id long, positive_id long, positive_score long")
        found.append(stored(_negatives(rows, tree, best, negatives, percent, width).join(named, ["anchor", "place"]).select(
            "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"), "hard-negatives"))
    if not found:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result
