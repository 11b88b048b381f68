"""Near-duplicate vectors through an index of reference points.

Reference points ("pivots") are vectors of the table that lie far apart, picked
from a bounded sample.  Every vector is described by its nearest pivots and
listed under them.  Two vectors are candidates when they share enough pivots;
candidates are verified by their cosine in double precision.

Pivots are ordered by how many vectors name them, rare ones first.  A pair that
shares ``shared`` of ``described`` pivots also shares one among the first
``described - shared + 1`` of each, so only those lists are kept, and a pair is
compared in the first list where it meets.  Long lists are split into blocks,
and each pair of blocks is one group.  A group returns the number of links per
vector and one vector that it hangs together with, never the pairs.

Equal vectors are one node, named by a 64-bit hash, with a number of copies.
Vectors that are null, zero, or hold a null or non-finite component link with
nothing, nor do rows without an id.  Shorter vectors count as ending in zeros.
Repeated rows are returned as often as they came and count as copies.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import finite, matrix, stored, temporary
from ledgerflow.llm.components import components

SAMPLE = 4096
CHUNK = 1024


def spread_out(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` rows of the sample, each the farthest from those before it."""
    picked, nearest = [0], sample @ sample[0]
    while len(picked) < min(count, len(sample)):
        picked.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, sample @ sample[picked[-1]])
    return sample[picked]


def shared_pivots(left: np.ndarray, right: np.ndarray, current: int) -> np.ndarray:
    """Number of pivots that each pair shares, 0 where it already met in a list before ``current``."""
    counts = np.zeros((len(left), len(right)), dtype=np.uint8)
    for pivot in np.intersect1d(left, right)[::-1]:
        both = np.ix_((left == pivot).any(axis=1), (right == pivot).any(axis=1))
        counts[both] = counts[both] + 1 if pivot >= current else 0
    return counts


def smallest_linked(u: np.ndarray, v: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` rows the smallest row that the links (u, v) reach."""
    root = np.arange(n)
    while True:
        lower, low = root.copy(), np.minimum(root[u], root[v])
        np.minimum.at(lower, u, low)
        np.minimum.at(lower, v, low)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _linked_pairs(vectors, near, left, right, current, shared, threshold):
    """Positions of the linked pairs between two sets of rows, a chunk at a time."""
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    for a in range(0, len(left), CHUNK):
        for b in range(a if left is right else 0, len(right), CHUNK):
            rows, others = left[a:a + CHUNK], right[b:b + CHUNK]
            u, v = np.nonzero(shared_pivots(near[rows], near[others], current) >= shared)
            u, v = rows[u], others[v]
            if left is right:
                u, v = u[u < v], v[u < v]
            for start in range(0, len(u), 1 << 16):
                i, j = u[start:start + (1 << 16)], v[start:start + (1 << 16)]
                hit = np.einsum("nd,nd->n", vectors[i], vectors[j]) / (norms[i] * norms[j]) >= threshold
                yield i[hit], j[hit]


def near_vector_classes(vectors: DataFrame, threshold: float = 0.95, described: int = 12, shared: int = 5,
                        list_rows: int = 8192, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """vec_id, n_links, component_id (the smallest vec_id that links reach) and kept, for every row."""
    with temporary(vectors.sparkSession):
        return stored(_classes(vectors, threshold, described, shared, list_rows, vec_id, vector), "pivot-classes", keep=True)


def _classes(vectors: DataFrame, threshold: float, described: int, shared: int, list_rows: int, vec_id: str,
             vector: str) -> DataFrame:
    usable = finite(vector) & F.exists(vector, lambda x: x != 0) & F.col(vec_id).isNotNull()
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("v"),
                          F.when(usable, F.xxhash64(vector)).alias("node"))
    nodes = stored(rows.where("node IS NOT NULL").groupBy("node")
                   .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("v").alias("v")), "pivot-nodes")
    n, width = nodes.agg(F.count("*"), F.max(F.size("v"))).first()
    named = nodes.select("node", "id", "copies", F.lit(0).alias("links"), F.col("node").alias("root"))
    if n > 1:
        linked = _links(nodes, n, width, threshold, described, shared, list_rows)
        roots = components(linked.select(F.col("node").alias("u"), F.col("root").alias("v")))
        named = (named.select("node", "id", "copies")
                 .join(linked.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
                 .join(roots.toDF("node", "root"), "node", "left").withColumn("root", F.coalesce("root", "node")))
    named = stored(named, "pivot-classes")
    smallest = named.groupBy("root").agg(F.min("id").alias("smallest"))
    classes = stored(named.join(smallest, "root").select(
        "node", "smallest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")), "pivot-classes")
    return (rows.select("vec_id", "node").join(classes, "node", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("smallest", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def _links(nodes: DataFrame, n: int, width: int, threshold: float, described: int, shared: int,
           list_rows: int) -> DataFrame:
    """Rows (node, links, root): links counted in one group, and a node that they reach there."""
    sample = matrix([r["v"] for r in nodes.select("v", F.xxhash64("node").alias("h"))
                    .orderBy("h").limit(SAMPLE).collect()], width)
    pivots = spread_out(sample / np.linalg.norm(sample, axis=1, keepdims=True), max(128, min(SAMPLE, n // 256)))
    described = min(described, len(pivots))
    shared = min(shared, described)

    def describe(batches):
        for batch in batches:
            likeness = matrix(batch["v"], width) @ pivots.T
            top = np.argpartition(-likeness, described - 1, axis=1)[:, :described]
            order = np.argsort(-np.take_along_axis(likeness, top, axis=1), axis=1, kind="stable")
            batch["near"] = list(np.take_along_axis(top, order, axis=1).astype(np.int32))
            yield batch[["node", "copies", "v", "near"]]

    kind = nodes.schema["v"].dataType.simpleString()
    told = stored(nodes.mapInPandas(describe, f"node long, copies long, v {kind}, near array<int>"), "pivot-descriptions")
    named = {r["pivot"]: r["count"] for r in told.select(F.explode("near").alias("pivot")).groupBy("pivot").count().collect()}
    place = np.argsort(np.argsort([named.get(p, 0) for p in range(len(pivots))], kind="stable")).tolist()
    ordered = told.withColumn("near", F.array_sort(F.transform("near", lambda p: F.get(F.lit(place), p))))
    listed = ordered.withColumn("list", F.explode(F.slice("near", 1, described - shared + 1)))
    sizes = {r["list"]: r["count"] for r in listed.groupBy("list").count().collect()}
    blocks = [-(-sizes.get(p, 0) // list_rows) for p in range(len(pivots))]
    dealt = (listed.withColumn("blocks", F.get(F.lit(blocks), F.col("list")))
             .withColumn("block", F.pmod(F.xxhash64("node", "list"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids, copies = group["node"].to_numpy(), group["copies"].to_numpy()
        first = (group["block"] == group["low"]).to_numpy()
        left = np.flatnonzero(first)
        right = left if group["low"].iloc[0] == group["high"].iloc[0] else np.flatnonzero(~first)
        links, root = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        for u, v in _linked_pairs(matrix(group["v"], width), np.vstack(group["near"]), left, right,
                                  group["list"].iloc[0], shared, threshold):
            links += np.bincount(u, copies[v], len(ids)).astype(np.int64) + np.bincount(v, copies[u], len(ids)).astype(np.int64)
            # The rows' roots so far stand for the links found before.
            root = smallest_linked(np.concatenate([u, np.arange(len(ids))]), np.concatenate([v, root]), len(ids))
        found = links > 0
        return pd.DataFrame({"node": ids[found], "links": links[found], "root": ids[root[found]]})

    groups = dealt.select("list", "low", "high", "block", "node", "copies", "v", "near").groupBy("list", "low", "high")
    return stored(groups.applyInPandas(compare, "node long, links long, root long"), "pivot-links")
