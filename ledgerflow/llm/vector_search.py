"""Nearest neighbours by cosine from small-world graphs, one graph per shard.

Vectors are dealt into shards of bounded size.  A shard's graph has layers:
each holds a quarter of the layer below and links every vector to near ones in
different directions, as flat neighbour arrays.  A search walks down the layers
and widens on the lowest; the shards' results are merged.  Blocks of queries
meet every shard, so neither side has to fit in one task.

Vectors that are null, zero, or hold a null or non-finite component take no
part.  Vectors of different length are never compared.  Equal vectors are one
graph node that keeps only the smallest ids a result can need, each once.  Scores are
computed in double precision on the original vectors; ties go to the smaller id.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import stored

LINKS = 24


def _spread(likeness: np.ndarray, between: np.ndarray, most: int) -> np.ndarray:
    """Marks neighbours, given nearest first, that are nearer to the row than to any neighbour marked before."""
    marked = np.zeros(likeness.shape, dtype=bool)
    for place in range(likeness.shape[1]):
        covered = (marked & (between[:, place] >= likeness[:, place, None])).any(axis=1)
        marked[:, place] = ~covered & (marked.sum(axis=1) < most)
    return marked


def _links(unit: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Neighbour positions of a layer's rows: the nearest, some in other directions, and links back."""
    n = len(rows)
    found = np.full((n, LINKS), -1, dtype=np.int32)
    wide = min(n - 1, 2 * LINKS)
    if wide < 1:
        return found
    near = np.empty((n, wide), dtype=np.int64)
    for start in range(0, n, 1024):
        likeness = unit[rows[start:start + 1024]] @ unit[rows].T
        likeness[np.arange(len(likeness)), np.arange(start, start + len(likeness))] = -np.inf
        top = np.argpartition(-likeness, wide - 1, axis=1)[:, :wide]
        top = np.take_along_axis(top, np.argsort(-np.take_along_axis(likeness, top, axis=1), axis=1), axis=1)
        others = unit[rows[top]]
        spread = _spread(np.take_along_axis(likeness, top, axis=1), others @ others.transpose(0, 2, 1), LINKS // 2)
        spread[:, :LINKS // 4] = True
        near[start:start + 1024] = np.take_along_axis(top, np.argsort(~spread, axis=1, kind="stable"), axis=1)
    direct = near[:, :LINKS // 2]
    found[:, :direct.shape[1]] = direct
    used = np.full(n, direct.shape[1])
    for source, target in zip(np.repeat(np.arange(n), direct.shape[1]), direct.ravel()):
        if used[target] < LINKS and source not in found[target]:
            found[target, used[target]] = source
            used[target] += 1
    return np.where(found >= 0, rows[found], -1).astype(np.int32)


def build_graph(ids: np.ndarray, vectors: np.ndarray, keep: int) -> dict:
    """Layers of flat neighbour arrays over the distinct vectors of one shard."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    distinct, owner = np.unique(vectors, axis=0, return_inverse=True)
    members = [[] for _ in distinct]
    for node, vec_id in zip(owner.ravel(), ids):
        if len(members[node]) < keep and vec_id not in members[node][-1:]:
            members[node].append(int(vec_id))
    unit = (distinct / np.linalg.norm(distinct, axis=1, keepdims=True)).astype(np.float32)
    rows, layers = np.random.default_rng(7).permutation(len(distinct)), []
    while True:
        links = np.full((len(distinct), LINKS), -1, dtype=np.int32)
        links[rows] = _links(unit, rows)
        layers.append(links)
        if len(rows) <= 64:
            break
        rows = rows[:len(rows) // 4]
    return {"vectors": distinct, "unit": unit, "members": members, "layers": layers, "entries": rows}


def search_graph(graph: dict, queries: np.ndarray, width: int) -> np.ndarray:
    """Positions of up to ``width`` near nodes per query (-1 where there are fewer)."""
    unit, every = graph["unit"], np.arange(len(queries))[:, None]
    queries = (queries / np.linalg.norm(queries, axis=1, keepdims=True)).astype(np.float32)
    nodes = np.broadcast_to(graph["entries"], (len(queries), len(graph["entries"])))
    for depth, links in enumerate(reversed(graph["layers"])):
        beam = width if depth == len(graph["layers"]) - 1 else 8
        likeness = np.einsum("qd,qnd->qn", queries, unit[nodes])
        likeness[nodes < 0] = -np.inf
        seen = np.zeros((len(queries), len(unit) + 1), dtype=bool)
        seen[every, nodes] = True
        seen[:, -1] = True
        done = nodes < 0
        while True:
            order = np.argsort(-likeness, axis=1)[:, :beam]
            nodes, likeness, done = (np.take_along_axis(a, order, axis=1) for a in (nodes, likeness, done))
            open_likeness = np.where(done, -np.inf, likeness)
            best = open_likeness.argmax(axis=1)[:, None]
            if not np.isfinite(np.take_along_axis(open_likeness, best, axis=1)).any():
                break
            active = np.isfinite(np.take_along_axis(open_likeness, best, axis=1))
            np.put_along_axis(done, best, True, axis=1)
            fresh = np.where(active, links[np.take_along_axis(nodes, best, axis=1)[:, 0]], -1)
            fresh = np.where(seen[every, fresh], -1, fresh)
            seen[every, fresh] = True
            value = np.einsum("qd,qnd->qn", queries, unit[fresh])
            value[fresh < 0] = -np.inf
            nodes, likeness = np.hstack([nodes, fresh]), np.hstack([likeness, value])
            done = np.hstack([done, fresh < 0])
    return np.where(np.isfinite(likeness), nodes, -1)


def usable(vector: str) -> Column:
    """The vector exists, is not zero and has only finite components."""
    return F.expr(f"{vector} IS NOT NULL AND forall({vector}, x -> x IS NOT NULL AND NOT isnan(x) "
                  f"AND abs(x) < double('infinity')) AND exists({vector}, x -> x <> 0)")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, width: int = 96, shard_rows: int = 4096,
                       block_rows: int = 512, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id, score of the ``k`` nearest other rows of every row that ``is_query`` selects."""
    rows = (vectors.where(usable(vector) & F.col(vec_id).isNotNull())
            .select(F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("v"),
                    F.size(vector).alias("dims"), F.coalesce(is_query, F.lit(False)).alias("asks")))
    n, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(1, -(-n // shard_rows)), max(1, -(-asked // block_rows))

    def index(rows: pd.DataFrame) -> pd.DataFrame:
        graph = build_graph(rows["id"].to_numpy(), np.vstack(rows["v"]), k + 1)
        return pd.DataFrame({"dims": [rows["dims"].iloc[0]], "shard": [rows["shard"].iloc[0]],
                             "graph": [pickle.dumps(graph)]})

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        asked = (rows["id"].to_numpy(), np.vstack(rows["v"]))
        return pd.DataFrame({"dims": [rows["dims"].iloc[0]], "queries": [pickle.dumps(asked)]})

    graphs = stored(rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
                    .groupBy("dims", "shard").applyInPandas(index, "dims int, shard int, graph binary"), "vector-graphs")
    queries = (rows.where("asks").dropDuplicates(["id", "v"])
               .withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)))
               .groupBy("dims", "block").applyInPandas(gather, "dims int, queries binary")
               .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))

    def search(batches):
        for batch in batches:
            for blob, asked in zip(batch["graph"], batch["queries"]):
                graph, (ids, wanted) = pickle.loads(blob), pickle.loads(asked)
                found = []
                for query_id, query, nodes in zip(ids, wanted, search_graph(graph, wanted, width)):
                    nodes = nodes[nodes >= 0]
                    near = graph["vectors"][nodes]
                    scores = (near * query).sum(axis=1) / (np.sqrt((near * near).sum(axis=1)) * np.sqrt((query * query).sum()))
                    hits = sorted((-score, member) for score, node in zip(scores, nodes)
                                  for member in graph["members"][node] if member != query_id)[:k]
                    found += [(query_id, member, -score) for score, member in hits]
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    # Every block comes once per shard, which Spark's size estimate leaves out: left alone, it may broadcast all of them.
    hits = (queries.hint("merge").join(graphs, ["dims", "shard"]).select("graph", "queries")
            .mapInPandas(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
