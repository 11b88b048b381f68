"""Centroid clustering of integer vectors with lookup tables instead of distances.

Components become integers, so few values occur per dimension.  Blocks of
vectors are stored once as codes of their occurring values.  In every round a
task tabulates, for each dimension, the squared difference between each
occurring value and each centroid; a vector's distances are then gathered from
these tables and summed.  Sums per cluster and dimension come back from the
tasks, so all centroids are exact and every run gives the same result.

Vectors that are null, of another length, or hold a null or non-finite
component are left out.  Equal distances go to the smaller cluster number,
clusters without vectors keep their centroid, and with fewer vectors than
clusters there are fewer clusters.  Repeated rows count as often as they come.
Rows without an id are clustered but never become a first centroid.  An inertia
that does not fit in 64 bits is null.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import finite, quantised, stored


def encode(vectors: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Occurring values of each dimension, and every component's position among them."""
    values, codes = zip(*(np.unique(column, return_inverse=True) for column in vectors.T))
    return list(values), np.stack(codes).astype(np.uint16)


def distances(values: list[np.ndarray], codes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every encoded vector to every centroid, from one table per dimension."""
    total = np.zeros((codes.shape[1], len(centroids)), dtype=np.int64)
    for occurring, code, centre in zip(values, codes, centroids.T):
        table = (occurring.astype(np.int64)[:, None] - centre) ** 2
        total += table[code]
    return total


def cluster(vectors: DataFrame, clusters: int = 8, rounds: int = 10, scale: int = 1024, dims: int = 64, seed: int = 3,
            vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """vec_id, cluster, distance, inertia of the cluster and of all, and a checksum of the final centroid.

    The first centroids are the vectors whose ids come first by the SHA-256 of ``<seed>:<vec_id>``.
    """
    kept = (vectors.where(finite(vector) & (F.size(vector) == dims))
            .select(F.col(vec_id).alias("vec_id"), quantised(vector, scale).alias("v")))
    first = (kept.where("vec_id IS NOT NULL")
             .withColumn("order", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256))
             .orderBy("order", "v").limit(clusters).collect())
    centroids = np.array([r["v"] for r in first], dtype=np.int64).reshape(len(first), dims)

    def pack(batches):
        for batch in batches:
            for start in range(0, len(batch), 1 << 15):
                part = batch.iloc[start:start + (1 << 15)]
                values, codes = encode(np.vstack(part["v"]))
                yield pd.DataFrame({"ids": [part["vec_id"].astype("Int64").tolist()], "vals": [values],
                                    "codes": [codes.tobytes()]})

    blocks = stored(kept.mapInPandas(pack, "ids array<long>, vals array<array<int>>, codes binary"), "table-clusters")

    def unpacked(batches):
        for batch in batches:
            for ids, values, codes in zip(batch["ids"], batch["vals"], batch["codes"]):
                yield ids, list(values), np.frombuffer(codes, dtype=np.uint16).reshape(dims, -1)

    def sums(batches):
        total, count = np.zeros(centroids.shape, dtype=np.int64), np.zeros(len(centroids), dtype=np.int64)
        for _, values, codes in unpacked(batches):
            nearest = distances(values, codes, centroids).argmin(axis=1)
            count += np.bincount(nearest, minlength=len(count))
            for d, (occurring, code) in enumerate(zip(values, codes)):
                np.add.at(total[:, d], nearest, occurring[code])
        yield pd.DataFrame({"cluster": np.repeat(np.arange(len(count)), dims), "dim": np.tile(np.arange(dims), len(count)),
                            "total": total.ravel(), "n": np.repeat(count, dims)})

    for _ in range(rounds if len(centroids) else 0):
        moved = centroids.copy()
        for r in (blocks.mapInPandas(sums, "cluster int, dim int, total long, n long").groupBy("cluster", "dim")
                  .agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect()):
            moved[r["cluster"], r["dim"]] = r["total"] // r["n"]
        if (moved == centroids).all():
            break
        centroids = moved

    def assign(batches):
        for ids, values, codes in unpacked(batches):
            found = distances(values, codes, centroids)
            yield pd.DataFrame({"vec_id": pd.array(ids, dtype="Int64"), "cluster": found.argmin(axis=1),
                                "distance": found.min(axis=1)})

    assigned = stored(blocks.mapInPandas(assign, "vec_id long, cluster int, distance long"), "table-clusters")
    inertia = {r["cluster"]: r["total"] for r in
               assigned.groupBy("cluster").agg(F.try_sum("distance").alias("total")).collect()}
    overall = sum(inertia.values()) if None not in inertia.values() else None
    checksums = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    per_cluster = F.array(*[F.lit(inertia.get(c, 0)) for c in range(len(centroids))]).cast("array<long>")
    return assigned.select("vec_id", "cluster", "distance", F.get(per_cluster, F.col("cluster")).alias("cluster_inertia"),
                           F.lit(overall).cast("long").alias("inertia"),
                           F.get(F.array(*map(F.lit, checksums)).cast("array<string>"), F.col("cluster")).alias("centroid_sha256"))
