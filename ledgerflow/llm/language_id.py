"""Language identification by the nearest of several TF-IDF centroids per language.

Texts become hashed counts of three-byte sequences (letters only, lower case),
weighted by TF-IDF and scaled to unit length.  Spherical k-means gives each
language a few centroids; a text takes the language of the most similar one.

Any text reaches some similarity because its sequences fall into buckets that
the centroid uses too, and longer texts reach more.  What counts is therefore
the similarity beyond this chance level, compared with what labelled texts of
the same length, kept out of the learning, usually have.  A text is rejected
when it has too small a part of that.

Every labelled text counts.  Its sequence counts are stored once; each step of
the clustering is a pass over them, in which the tasks add up their vectors, so
that only sums reach the driver.  Vectors are rounded to 30 binary places, which
makes these sums the same in any order.

Null texts and texts without a letter get ``und``, score 0 and are rejected;
so does every text when nothing was labelled.  Ties go to the language that
sorts first.  Result columns replace input columns of the same name.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import in_slices, stored, temporary

BUCKETS = 4096
UNDETERMINED = "und"
CHUNK = 1 << 20
_LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owner: np.ndarray
    usual: np.ndarray


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def gram_counts(text: str) -> np.ndarray:
    """Hashed counts of three-byte sequences of the whole text, read in overlapping chunks."""
    raw = b" " + text.lower().encode("utf-8").translate(_LETTERS) + b" "
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for start in range(0, len(raw) - 2, CHUNK):
        b = np.frombuffer(raw[start:start + CHUNK + 2], dtype=np.uint8).astype(np.uint32)
        grams = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
        grams = grams[grams != 0x202020]
        counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(20), minlength=BUCKETS)
    return counts


def _packed(counts: np.ndarray) -> bytes:
    """The places of the counts that are not 0, then these counts."""
    places = np.flatnonzero(counts)
    return places.astype(np.uint16).tobytes() + counts[places].astype(np.uint32).tobytes()


def _unpacked(grams) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place and count of every count that is not 0 in some rows' packed counts."""
    sizes = [len(row) // 6 for row in grams]
    places = np.concatenate([np.frombuffer(row, np.uint16, n) for row, n in zip(grams, sizes)])
    counts = np.concatenate([np.frombuffer(row, np.uint32, n, 2 * n) for row, n in zip(grams, sizes)])
    return np.repeat(np.arange(len(sizes)), sizes), places, counts


def _vectors(grams, idf: np.ndarray) -> np.ndarray:
    """Unit vectors of packed counts, as multiples of 2^-30."""
    member, places, counts = _unpacked(grams)
    weighted = np.log1p(counts) * idf[places]
    sizes = np.sqrt(np.bincount(member, weighted * weighted))
    rows = np.zeros((len(sizes), BUCKETS))
    rows[member, places] = np.rint(weighted / sizes[member] * 2 ** 30) / 2 ** 30
    return rows


def _sums(rows: DataFrame, slots: int, part) -> np.ndarray:
    """Sums of vectors by slot; ``part`` gives those of some rows."""
    def in_task(batches):
        total = np.zeros((slots, BUCKETS))
        for batch in in_slices(batches, 250):
            total += part(batch)
        yield pd.DataFrame({"slot": np.arange(slots), "total": [row.tobytes() for row in total]})

    def of_tasks(found: pd.DataFrame) -> pd.DataFrame:
        total = sum(map(np.frombuffer, found["total"]))
        return pd.DataFrame({"slot": found["slot"].iloc[:1], "total": [total.tobytes()]})

    schema = "slot int, total binary"
    sums = np.zeros((slots, BUCKETS))
    for row in rows.mapInPandas(in_task, schema).groupBy("slot").applyInPandas(of_tasks, schema).collect():
        sums[row["slot"]] = np.frombuffer(row["total"])
    return sums


def _cluster(rows: DataFrame, groups: int, idf: np.ndarray, k: int, steps: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means within each group; each further seed is the vector least like the group's seeds so far.

    Returns the centres, by group, and the group of each.  A row belongs to all of its ``groups``.
    """
    def likeness(batch: pd.DataFrame, centres: np.ndarray, owner: np.ndarray):
        vectors = _vectors(batch["grams"], idf)
        every = vectors @ centres.T
        member = np.repeat(np.arange(len(batch)), batch["groups"].map(len))
        group = np.concatenate(batch["groups"].to_numpy())
        return vectors, member, group, np.where(owner == group[:, None], every[member], -np.inf)

    def moved(centres: np.ndarray, owner: np.ndarray) -> np.ndarray:
        def part(batch: pd.DataFrame) -> np.ndarray:
            vectors, member, _, near = likeness(batch, centres, owner)
            chosen = np.zeros((len(centres), len(batch)))
            chosen[near.argmax(axis=1), member] = 1
            return chosen @ vectors

        sums = _sums(rows, len(centres), part)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        return np.where(size > 0, sums / np.maximum(size, 1e-12), centres)

    def strangest(centres: np.ndarray, owner: np.ndarray) -> list:
        def part(batches):
            for batch in in_slices(batches, 250):
                _, member, group, near = likeness(batch, centres, owner)
                found = pd.DataFrame({"group": group, "likeness": near.max(axis=1).round(9), "member": member})
                found = found.loc[found.groupby("group")["likeness"].idxmin()]
                yield found[["group", "likeness"]].assign(grams=batch["grams"].to_numpy()[found["member"]])

        return (rows.mapInPandas(part, "group int, likeness double, grams binary").groupBy("group")
                .agg(F.min(F.struct("likeness", "grams"))["grams"].alias("grams")).orderBy("group").collect())

    owner = np.arange(groups)
    centres = moved(np.zeros((groups, BUCKETS)), owner)
    for _ in range(k - 1):
        seeds = strangest(centres, owner)
        centres = np.vstack([centres, _vectors([bytes(seed["grams"]) for seed in seeds], idf)])
        owner = np.append(owner, [seed["group"] for seed in seeds])
    for _ in range(steps):
        before, centres = centres, moved(centres, owner)
        if np.array_equal(before, centres):
            break
    order = np.argsort(owner, kind="stable")
    return centres[order], owner[order]


def _nearest(centroids: np.ndarray, idf: np.ndarray, counts: np.ndarray) -> tuple[int, float, float]:
    """The most similar centroid, its similarity, and the part of it that chance does not explain.

    The chance level is the mean similarity of the same counts dealt to random buckets.
    """
    heights = np.log1p(counts)
    weighted = heights * idf
    size = max(np.linalg.norm(weighted), 1e-12)
    likeness = centroids @ weighted / size
    best = int(np.argmax(likeness))
    chance = min(heights.sum() * (centroids[best] @ idf) / BUCKETS / size, 0.99)
    return best, float(likeness[best]), float((likeness[best] - chance) / (1 - chance))


def _usual_by_length(rows: DataFrame, centroids: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Median similarity beyond chance of texts cut to 1, 2, 4, ... sequences, as far as half of them reach."""
    def cut(batches):
        for batch in in_slices(batches):
            found = []
            for grams in batch["grams"]:
                _, places, counts = _unpacked([grams])
                drawn = np.random.default_rng(zlib.crc32(grams)).permutation(np.repeat(places, counts))
                for power in range(len(drawn).bit_length()):
                    row = np.bincount(drawn[:1 << power], minlength=BUCKETS)
                    found.append((power, _nearest(centroids, idf, row)[2]))
            yield pd.DataFrame(found, columns=["power", "beyond"])

    # Rounded, the values to find the median of are few at any number of texts.
    found = (rows.select("grams").mapInPandas(cut, "power int, beyond double").groupBy("power")
             .agg(F.median(F.round("beyond", 4)).alias("usual"), F.count("*").alias("n")).orderBy("power").collect())
    return np.array([row["usual"] for row in found if 2 * row["n"] >= found[0]["n"]])


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", clusters: int = 3) -> LanguageModel:
    """Learn centroids and usual similarities from all rows with a text and a language."""
    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: _packed(gram_counts(t)) if has_letter(t) else None)

    usable = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    with temporary(labelled.sparkSession):
        # Texts without letters are dropped after storing: a filter before it would count every text twice.
        rows = stored(usable.select(F.col(lang).alias("lang"), (F.pmod(F.xxhash64(text), F.lit(5)) == 4).alias("held_out"),
                                    features(text).alias("grams")), "language-features", codec="zstd").where("grams IS NOT NULL")
        sizes = rows.groupBy("lang").agg(F.count("*").alias("n"), F.count_if("held_out").alias("held_out")).collect()
        if not sizes:
            return LanguageModel([], np.zeros(BUCKETS), np.zeros((0, BUCKETS)), np.zeros(0, dtype=int), np.zeros(1))
        names, n = sorted(row["lang"] for row in sizes), sum(row["n"] for row in sizes)
        parted = 0 < sum(row["held_out"] for row in sizes) < n

        def found_in(batch: pd.DataFrame) -> np.ndarray:
            return np.bincount(_unpacked(batch["grams"])[1], minlength=BUCKETS)

        idf = np.log((1 + n) / (1 + _sums(rows.select("grams"), 1, found_in)[0])) + 1
        # The texts not held out are clustered a second time, by themselves, to see how like them the others are.
        place = F.array_position(F.lit(names), F.col("lang")).cast("int") - 1
        groups = F.when(F.col("held_out") & F.lit(parted), F.array(place)).otherwise(F.array(place, place + len(names)))
        centres, owner = _cluster(rows.select(groups.alias("groups"), "grams"), 2 * len(names), idf, clusters)
        final = owner < len(names)
        usual = _usual_by_length(rows.where("held_out") if parted else rows, centres[~final], idf)
        return LanguageModel(names, idf, centres[final], owner[final], usual)


def nearest_language(model: LanguageModel, text: Column) -> Column:
    """Struct of the predicted language, its cosine similarity, and how much of the usual likeness it has."""
    shared = model

    def one(value: str | None) -> tuple[str, float, float]:
        if not shared.languages or not has_letter(value):
            return UNDETERMINED, 0.0, 0.0
        counts = gram_counts(value)
        best, likeness, beyond = _nearest(shared.centroids, shared.idf, counts)
        usual = np.interp(np.log2(max(counts.sum(), 1)), np.arange(len(shared.usual)), shared.usual)
        return shared.languages[shared.owner[best]], float(np.clip(likeness, 0.0, 1.0)), beyond / max(usual, 1e-6)

    @F.pandas_udf("lang_pred string, score double, part double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([one(t) for t in texts], columns=["lang_pred", "score", "part"])

    return predict(text)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", least_part: float = 0.3) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected``: no letters, or less than ``least_part`` of the usual likeness."""
    found = docs.withColumn("_nearest", nearest_language(model, F.col(text)))
    return (found.withColumn("lang_pred", F.col("_nearest.lang_pred")).withColumn("score", F.col("_nearest.score"))
            .withColumn("rejected", (F.col("lang_pred") == UNDETERMINED) | (F.col("_nearest.part") < least_part))
            .drop("_nearest"))
