"""The vector jobs against plain Python on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from ledgerflow.llm import hard_negatives, pivot_index, queries

SCHEMA = "vec_id long, embedding array<float>, label int, node string, id int, v string, links int"


def _rows(vectors, labels=None):
    """Rows of an embeddings table, with further columns whose names the jobs use inside."""
    return [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v],
             None if labels is None else labels[i], "x", 1, "y", 2) for i, v in enumerate(vectors)]


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """A folder with an embeddings table: groups of near copies, equal vectors, ties and unusable vectors."""
    rng = np.random.default_rng(5)
    base = rng.normal(size=(420, 64)) / 8
    near = np.vstack([base[i] + rng.normal(size=(n, 64)) * size / 8
                      for i, n, size in ((0, 60, 0.08), (1, 40, 0.2), (2, 30, 0.3), (3, 25, 0.33))])
    vectors = [*base, *near, *[base[5]] * 20, [0.0] * 64, None, [None] + [0.5] * 63, [math.nan] * 64, [math.inf] * 64]
    labels = [None if i % 97 == 13 else i % 10 for i in range(len(vectors))]
    folder = str(tmp_path_factory.mktemp("vectors"))
    rows = _rows(vectors, labels)
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return folder, rows


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("no-vectors"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    return folder


def _finite(v):
    return v is not None and all(x is not None and math.isfinite(x) for x in v)


def test_near_vectors_equal_all_pairs(spark, table):
    folder, rows = table
    usable = [(i, np.array(v)) for i, v, *_ in rows if _finite(v) and any(v)]
    unit = np.vstack([v / math.sqrt(float(v @ v)) for _, v in usable])
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    want = {i: (0, i) for i, *_ in rows}
    root = {i: i for i, *_ in rows}
    for _ in usable:
        before = dict(root)
        for a, (i, _) in enumerate(usable):
            for b in np.flatnonzero(linked[a]):
                root[i] = min(root[i], root[usable[b][0]])
        if root == before:
            break
    for a, (i, _) in enumerate(usable):
        want[i] = (int(linked[a].sum()), root[i])
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in queries.near_vectors(spark, folder).collect()}
    assert got == want
    assert sum(n for n, _ in want.values()) > 3000


def test_near_vectors_in_blocks_equal_one_list(spark, table):
    folder, _ = table
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    order = ["vec_id", "n_links", "component_id", "kept"]
    whole = pivot_index.near_vector_classes(vectors).select(order).orderBy("vec_id").collect()
    assert pivot_index.near_vector_classes(vectors, list_rows=16).select(order).orderBy("vec_id").collect() == whole
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in whole)


def test_rows_without_ids_and_repeated_rows_stay(spark):
    v = [1.0] + [0.0] * 63
    rows = [(1, v), (1, v), (None, v), (2, [2.0] + [0.0] * 63), (3, [0.0, 1.0])]
    got = pivot_index.near_vector_classes(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert sorted((r["vec_id"] or 0, r["n_links"], r["component_id"], r["kept"]) for r in got.collect()) == [
        (0, 0, None, True), (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True)]


def _plain_negatives(rows):
    usable = [(i, (label + 1) % 10 if i % 7 == 0 else label, [math.floor(256 * x) for x in v])
              for i, v, label, *_ in rows if _finite(v) and label is not None]
    out = []
    for i, label, v in usable:
        if i % 100:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in usable if j != i)
        for positive, j in [(-s, j) for s, j, other in scored if other == label][:5]:
            window = [(-s, n) for s, n, other in scored if other != label and 80 * positive <= -100 * s <= 100 * positive]
            out += [(i, j, rank, n, positive, s) for rank, (s, n) in enumerate(window[:5], 1)]
    return sorted(out)


def test_hard_negatives_equal_plain_search(spark, table):
    folder, rows = table
    got = queries.hard_negatives_of_anchors(spark, folder).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    want = _plain_negatives(rows)
    assert sorted(map(tuple, got.collect())) == want
    assert want


def test_anchor_groups_do_not_change_the_negatives(spark, table):
    folder, _ = table
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    anchors = vectors["vec_id"] % 9 == 0
    whole = hard_negatives.mine(vectors, anchors)
    split = hard_negatives.mine(vectors, anchors, group_rows=7)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, split.select(whole.columns).collect()))


def test_bounds_hold_and_skip_rows():
    rng = np.random.default_rng(3)
    anchors = (rng.normal(size=8) * 100 + rng.normal(size=(40, 8))).astype(np.int32)
    rows = rng.integers(-100, 100, size=(500, 8), dtype=np.int32)
    tree = hard_negatives.spanning_tree(np.arange(40), np.zeros(40), anchors)
    bounds, scored = hard_negatives.BoundedScores(tree, rows), 0
    for a in range(40):
        bounds.enter(a)
        truth = rows.astype(np.int64) @ tree.vectors[a]
        assert (bounds.low[a] <= truth + 1e-6).all() and (bounds.high[a] >= truth - 1e-6).all()
        at, scores = bounds.exact(a, np.ones(500, dtype=bool), 20000, 30000)
        assert (scores == truth[at]).all()
        assert set(np.flatnonzero((truth >= 20000) & (truth <= 30000))) <= set(at)
        scored += len(at) if a else 0
    assert scored < 39 * 500 / 2


def _plain_clusters(rows):
    kept = {i: [math.floor(1024 * x) for x in v] for i, v, *_ in rows if _finite(v) and len(v) == 64}
    centroids = [kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(10):
        groups = {}
        for v in kept.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(column) // len(groups[n]) for column in zip(*groups[n])] if n in groups else c
                     for n, c in enumerate(centroids)]
    found = {i: nearest(v) for i, v in kept.items()}
    inertia = [sum(d for d, n in found.values() if n == c) for c in range(len(centroids))]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, n, d, inertia[n], sum(inertia), names[n]) for i, (d, n) in found.items())


def test_clusters_equal_plain_rounds(spark, table):
    folder, rows = table
    got = queries.vector_clusters(spark, folder).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
    assert sorted(map(tuple, got.collect())) == _plain_clusters(rows)


@pytest.mark.parametrize("job", [queries.near_vectors, queries.hard_negatives_of_anchors, queries.vector_clusters,
                                 queries.similar_vectors])
def test_empty_tables_give_empty_results(spark, no_rows, job):
    assert job(spark, no_rows).count() == 0
