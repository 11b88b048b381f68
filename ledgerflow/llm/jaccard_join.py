"""Near-duplicate classes by exact Jaccard similarity of word shingles.

Two sets that reach the threshold share a token within their first few tokens
under *every* global token order.  Candidates meet on such a prefix token under
one order, must also share one under the other orders, and are then verified on
the whole sets.  All orders put rare tokens first, so passages that many
documents share do not bring those documents together.  A shared token also
bounds the similarity by its places in the two sets: nothing before the first
one is shared.  Copies that differ too much thus never become candidates.

Only the classes are wanted, so groups of near copies are not expanded into all
pairs: every set is first compared with one leader per token, the set with the
fewest rarer tokens and so the nearest to what the group shares, and then only
sets of still different classes are compared with each other.

Null and empty texts, or texts without words, have no shingles and stay alone.
Equal sets are one node, named by a 64-bit hash.  Rows that repeat are returned
as often as they came.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import in_slices, stored, temporary, words_of
from ledgerflow.llm.components import components

SKETCH_BITS = 24
PIECE_BITS = 12
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0x2545F4914F6CDD1D], dtype=np.uint64)
ORDERS = 3


def _mixed(values: np.ndarray, salt: int = 0) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _ODD[salt]
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles; a shorter text is one shingle."""
    words = words_of(text)
    if not words:
        return np.zeros(0, dtype=np.uint64)
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=1)], dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    total = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        total = _mixed(total + hashes[i:len(words) - width + 1 + i], i % 5)
    return np.unique(total)


def _levels(docs: DataFrame, width: int) -> np.ndarray:
    """Frequency class of the token buckets; 0 for tokens that occur once.

    It only steers the token orders, never which documents are linked.  The table has one byte per bucket at any input
    size and is put together in pieces by the tasks, so that no more than these bytes reach the driver.
    """
    def count(batches):
        for batch in in_slices(batches):
            tokens = [shingle_set(text, width) for text in batch["text"]]
            found, n = np.unique(np.concatenate(tokens), return_counts=True) if tokens else (np.zeros(0), np.zeros(0))
            yield pd.DataFrame({"token": found.astype(np.uint64).view(np.int64), "n": n})

    @F.pandas_udf("binary")
    def piece(entries: pd.Series) -> pd.Series:
        def packed(entry: np.ndarray) -> bytes:
            row = np.zeros(1 << PIECE_BITS, dtype=np.uint8)
            row[entry >> 8] = entry & 255
            return row.tobytes()
        return entries.map(packed)

    bucket = F.shiftrightunsigned("token", 64 - SKETCH_BITS).cast("int")
    # Most tokens are new to a task: adding up before the shuffle would fill its memory and save little.
    frequent = (docs.select("text").mapInPandas(count, "token long, n long").repartition("token")
                .groupBy("token").agg(F.sum("n").alias("n"))
                .where("n > 1").groupBy(bucket.alias("bucket")).agg(F.ceil(F.log2(F.max("n"))).cast("int").alias("level")))
    entry = F.col("bucket").bitwiseAND(F.lit((1 << PIECE_BITS) - 1)) * 256 + F.col("level")
    pieces = stored(frequent.groupBy(F.shiftright("bucket", PIECE_BITS).alias("place"))
                    .agg(F.collect_list(entry).alias("entries")).select("place", piece("entries").alias("levels")),
                    "jaccard-frequencies")
    levels = np.zeros((1 << SKETCH_BITS - PIECE_BITS, 1 << PIECE_BITS), dtype=np.uint8)
    for row in pieces.toLocalIterator():
        levels[row["place"]] = np.frombuffer(row["levels"], dtype=np.uint8)
    return levels.ravel()


def _prefixes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: set size, node, and the set's prefix under each token order.

    The first prefix finds candidates and is in order.  The others only rule candidates out, so 32 bits a token do.
    """
    levels = _levels(docs, width)

    def run(batches):
        for batch in in_slices(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                tokens = shingle_set(text, width)
                if not len(tokens):
                    rows.append((doc_id, 0, None, None, None))
                    continue
                keep = len(tokens) - -(-percent * len(tokens) // 100) + 1
                rank = levels[tokens >> np.uint64(64 - SKETCH_BITS)].astype(np.uint64) << np.uint64(56)
                orders = [rank | (_mixed(tokens, 2 + k) >> np.uint64(8)) for k in range(ORDERS)]
                orders = [np.partition(order, keep - 1)[:keep] for order in orders]
                node = np.uint64(xxhash.xxh3_64_intdigest(tokens.tobytes())).astype(np.int64)
                rows.append((doc_id, len(tokens), node, np.sort(orders[0]).astype(np.int64),
                             [order.astype(np.uint32).view(np.int32) for order in orders[1:]]))
            # Without the object type, a missing node would turn the others into rounded floats.
            out = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "node", "prefix", "others"], dtype=object)
            yield out.astype({"doc_id": "Int64", "n_shingles": "int64", "node": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_shingles long, node long, prefix array<long>, others array<array<int>>")


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (u, v) that also share prefixes under the other orders and reach the threshold."""
    side = nodes.select("node", "others")
    near = (pairs.join(side.toDF("u", "pu"), "u").join(side.toDF("v", "pv"), "v")
            .where(" AND ".join(f"arrays_overlap(pu[{k}], pv[{k}])" for k in range(ORDERS - 1))).select("u", "v"))
    near = stored(near, "jaccard-candidates")

    def sets(batches):
        for batch in in_slices(batches):
            tokens = [shingle_set(text, width) for text in batch["text"]]
            yield pd.DataFrame({"node": [np.uint64(xxhash.xxh3_64_intdigest(t.tobytes())).astype(np.int64)
                                         for t in tokens], "tokens": [t.astype(np.int64) for t in tokens]})

    wanted = near.select(F.col("u").alias("node")).union(near.select("v")).distinct()
    chosen = nodes.join(wanted, "node").select("doc_id").distinct()
    whole = (docs.select("doc_id", "text").join(chosen, "doc_id").select("text")
             .mapInPandas(sets, "node long, tokens array<long>").dropDuplicates(["node"]))
    whole = stored(whole, "jaccard-sets")
    both = near.join(whole.toDF("u", "tu"), "u").join(whole.toDF("v", "tv"), "v")
    shared = F.size(F.array_intersect("tu", "tv"))
    return both.where(100 * shared >= percent * (F.size("tu") + F.size("tv") - shared)).select("u", "v")


def near_duplicate_classes(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links of similarity reach.

    ``docs`` needs ``doc_id`` and ``text``; a null doc_id stays in the result but takes part in no comparison.
    """
    with temporary(docs.sparkSession):
        return stored(_classes(docs, width, percent), "jaccard-classes", keep=True)


def _classes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    sized = stored(_prefixes(docs, width, percent), "jaccard-prefixes")
    first = (sized.where("node IS NOT NULL AND doc_id IS NOT NULL").groupBy("node")
             .agg(F.min("doc_id").alias("doc_id")))
    nodes = stored(sized.join(first, ["node", "doc_id"]).dropDuplicates(["node"]), "jaccard-nodes")
    # Most tokens stand in one prefix only.  One shuffle finds each token's leader and leaves those tokens out.
    of_token = Window.partitionBy("token")
    postings = (nodes.select("node", F.col("n_shingles").alias("n"), F.posexplode("prefix").alias("place", "token"))
                .select("*", F.count("*").over(of_token).alias("sets"),
                        F.min(F.struct("place", "node", "n")).over(of_token).alias("low")).where("sets > 1"))
    postings = stored(postings.select("token", "node", "n", "place", F.col("low.node").alias("v"), F.col("low.n").alias("m"),
                                      F.col("low.place").alias("other_place")), "jaccard-postings")
    pair = F.greatest("node", "v").alias("u"), F.least("node", "v").alias("v")
    # Of the first shared token: at most so many tokens can be shared in all.
    most = "least(n - place, m - other_place)"
    in_reach = f"100 * {most} >= {percent} * (n + m - {most})"

    stars = postings.where(f"node <> v AND {in_reach}").select(*pair).distinct()
    links = stored(_verified(stars, nodes, docs, width, percent), "jaccard-links")
    classes = components(links)

    classed = (postings.select("token", "node", "n", "place").join(classes.toDF("node", "root"), "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    mixed = (classed.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high"))
             .where("low < high").select("token", "low"))
    open_postings = stored(classed.join(mixed, "token"), "jaccard-open")
    others = open_postings.select("token", F.col("node").alias("v"), F.col("n").alias("m"),
                                  F.col("place").alias("other_place"), F.col("root").alias("r"))
    rest = (open_postings.where("root > low").join(others, "token").where(f"r < root AND {in_reach}")
            .select(*pair).distinct().join(stars, ["u", "v"], "left_anti"))
    classes = components(links.union(_verified(rest, nodes, docs, width, percent)))

    rooted = (sized.select("doc_id", "n_shingles", "node").join(classes.toDF("node", "root"), "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    smallest = rooted.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return (rooted.join(smallest, "root", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "doc_id"))
                    .alias("component_id")))
