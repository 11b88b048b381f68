"""Interpolated modified Kneser-Ney bigram model, counted by Spark and memory-mapped by its workers.

All counts come from the whole training texts.  Pairs of neighbouring tokens are
shuffled once, by their hash: each part sorts its pairs, adds them up and writes
them as one file of sorted 64-bit keys with their counts.  What a part knows of
each token, as the first and as the second of a pair, is summed in a second,
smaller shuffle and written in the same form.  Workers map the files and look
keys up by binary search, so a model may be larger than memory.  The shared
folder must be mounted on every machine.

A text is its words (A-Z in lower case) and one end token; null and empty texts
are the end token alone.  Words never seen share the probability of one unseen
word.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import stored, words_of
from ledgerflow.session import new_run_dir

START, END = (xxhash.xxh3_64_intdigest(mark, seed=9) for mark in (b"start", b"end"))
PAIRS_PER_FILE, TERMS_PER_FILE, CHUNK = 1 << 21, 1 << 20, 1 << 20
# Per token: its count, how many tokens stand before it, and how many follow it 1, 2, 3, 4 and more times.
KNOWN = ("n", "kinds", "f1", "f2", "f3", "f4", "more")


@dataclass(frozen=True)
class NgramModel:
    """``discounts`` are those of pairs seen once, twice and more often; ``ends`` is the number of texts."""
    folder: str
    pair_bits: int
    term_bits: int
    discounts: tuple[float, ...]
    tokens: int
    ends: int
    vocabulary: int
    unseen: float


def token_hashes(text: str | None) -> np.ndarray:
    return np.array([*map(xxhash.xxh3_64_intdigest, words_of(text)), END], dtype=np.uint64)


def _tokens_before(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The token before each one, START at the texts' ``starts``."""
    before = np.concatenate([[np.uint64(START)], tokens[:-1]])
    before[starts] = START
    return before


def _pair_keys(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return ((before << np.uint64(1)) | (before >> np.uint64(63))) ^ tokens


def _added_up(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the distinct keys, in ascending order of the keys, and their summed counts."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0])) if len(keys) else order
    return order[first], np.add.reduceat(n[order], first) if len(keys) else n


def _bits(items: float, per_file: int) -> int:
    """Leading key bits that name a file, so that a file holds about ``per_file`` items."""
    return max(1, int(np.ceil(np.log2(max(1.0, items / per_file)))))


def _save(folder: str, name: str, keys: np.ndarray, values: np.ndarray) -> None:
    """Write both arrays under their final names only when complete, so that a repeated task does no harm."""
    os.makedirs(folder, exist_ok=True)
    for kind, data in (("keys", keys), ("values", values)):
        draft = f"{folder}/{uuid.uuid4().hex}.draft"
        data.tofile(draft)
        os.replace(draft, f"{folder}/{name}.{kind}")


def _count_pairs(docs: DataFrame, text: str, folder: str, bits: int) -> DataFrame:
    """Write the pair files; return what each file says about its tokens."""

    def chunks(batches):
        tokens, size = [], 0
        for batch in batches:
            for value in batch[text]:
                tokens.append(token_hashes(value))
                size += len(tokens[-1])
                if size >= CHUNK:
                    yield tokens
                    tokens, size = [], 0
        if tokens:
            yield tokens

    def count(batches):
        for tokens in chunks(batches):
            every = np.concatenate(tokens)
            before = _tokens_before(every, np.cumsum([0, *map(len, tokens[:-1])]))
            keys = _pair_keys(before, every)
            at, n = _added_up(keys, np.ones(len(keys), dtype=np.uint32))
            edges = np.searchsorted(keys[at] >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
            rows = [(part, before[at[a:b]].tobytes(), every[at[a:b]].tobytes(), n[a:b].astype(np.uint32).tobytes())
                    for part, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if a < b]
            yield pd.DataFrame(rows, columns=["part", "before", "token", "n"])

    def write(batches):
        got = [row for batch in batches for row in batch.itertuples(index=False)]
        for part in {row.part for row in got}:
            mine = [row for row in got if row.part == part]
            before, token = (np.frombuffer(b"".join(getattr(row, name) for row in mine), dtype=np.uint64)
                             for name in ("before", "token"))
            n = np.frombuffer(b"".join(row.n for row in mine), dtype=np.uint32).astype(np.int64)
            keys = _pair_keys(before, token)
            at, n = _added_up(keys, n)
            _save(folder, f"pairs-{part}", keys[at], np.minimum(n, 2 ** 32 - 1).astype(np.uint32))
            terms, place = np.unique(np.concatenate([before[at], token[at]]), return_inverse=True)
            first, second = place[:len(at)], place[len(at):]
            known = [np.bincount(second, n, len(terms)), np.bincount(second, minlength=len(terms))]
            known += [np.bincount(first[n == k], minlength=len(terms)) for k in (1, 2, 3, 4)]
            known.append(np.bincount(first[n > 4], minlength=len(terms)))
            yield pd.DataFrame({"term": terms.view(np.int64)} | {k: v.astype(np.int64) for k, v in zip(KNOWN, known)})

    return (docs.select(text).mapInPandas(count, "part int, before binary, token binary, n binary")
            .repartitionById(1 << bits, "part").mapInPandas(write, "term long, " + ", ".join(f"{k} long" for k in KNOWN)))


def _discounts(n: list[int]) -> tuple[float, ...]:
    """Discounts of counts 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4."""
    if not all(n):
        return 0.5, 0.75, 1.0
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(min(max(k + 1 - (k + 2) * y * n[k + 1] / n[k], 0.05), k + 0.95) for k in range(3))


def train(docs: DataFrame, text: str = "text") -> NgramModel:
    """Count the texts and write the model's files."""
    spark = docs.sparkSession
    place = urlparse(new_run_dir(spark, "ngram-model"))
    if place.scheme not in ("", "file"):
        raise ValueError(f"the model needs a mounted shared folder, not {place.scheme}:")
    folder = place.path
    # About six characters to a word.
    pair_bits = _bits((docs.agg(F.sum(F.length(text))).first()[0] or 0) / 6, PAIRS_PER_FILE)
    parts = stored(_count_pairs(docs, text, folder, pair_bits), "ngram-terms")
    terms = stored(parts.groupBy("term").agg(*[F.sum(k).alias(k) for k in KNOWN]), "ngram-terms")
    words = terms.where("n > 0")
    tokens, vocabulary, kinds, *few = words.agg(F.sum("n"), F.count("*"), F.sum("kinds"), *[
        F.count_if(F.col("kinds") == k) for k in (1, 2, 3, 4)]).first()
    if not tokens:
        return NgramModel(folder, pair_bits, 1, (0.0, 0.0, 0.0), 0, 0, 0, 1.0)
    cut = _discounts(list(terms.agg(*[F.sum(k) for k in KNOWN[2:6]]).first()))
    low = _discounts(few)
    spare = F.when(F.col("kinds") == 1, low[0]).when(F.col("kinds") == 2, low[1]).otherwise(low[2])
    unseen = words.agg(F.sum(spare)).first()[0] / kinds / (vocabulary + 1)
    ends = words.where(F.col("term") == np.uint64(END).astype(np.int64).item()).first()["n"]
    _write_terms(terms, folder, _bits(vocabulary, TERMS_PER_FILE), (F.col("kinds") - spare) / kinds + unseen,
                 F.expr(f"{cut[0]}D * f1 + {cut[1]}D * f2 + {cut[2]}D * (f3 + f4 + more)"))
    return NgramModel(folder, pair_bits, _bits(vocabulary, TERMS_PER_FILE), cut, tokens, ends, vocabulary, unseen)


def _write_terms(terms: DataFrame, folder: str, bits: int, lower: Column, backoff: Column) -> None:
    """Write each token's count, its probability without context, and the weight it leaves to that as a context."""

    def write(batches):
        rows = pd.concat(list(batches), ignore_index=True)
        for part, found in rows.groupby("part"):
            keys = found["term"].to_numpy().view(np.uint64)
            order = np.argsort(keys)
            _save(folder, f"terms-{part}", keys[order], found[["n", "lower", "backoff"]].to_numpy(dtype=np.float64)[order])
        yield pd.DataFrame({"rows": [len(rows)]})

    (terms.select("term", "n", lower.alias("lower"), backoff.alias("backoff"),
                  F.shiftrightunsigned("term", 64 - bits).cast("int").alias("part"))
     .repartitionById(1 << bits, "part").mapInPandas(write, "rows long").agg(F.sum("rows")).collect())


def look_up(model: NgramModel, kind: str, keys: np.ndarray) -> np.ndarray:
    """Values of the keys among the model's ``pairs`` or ``terms``, one row each; 0 for absent ones."""
    bits, width, of = (model.pair_bits, 1, np.uint32) if kind == "pairs" else (model.term_bits, 3, np.float64)
    wanted, back = np.unique(keys, return_inverse=True)
    found = np.zeros((len(wanted), width))
    edges = np.searchsorted(wanted >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    for part, (low, high) in enumerate(zip(edges[:-1], edges[1:])):
        name = f"{model.folder}/{kind}-{part}"
        if low < high and os.path.exists(f"{name}.keys"):
            known = np.memmap(f"{name}.keys", dtype=np.uint64, mode="r")
            values = np.memmap(f"{name}.values", dtype=of, mode="r").reshape(-1, width)
            at = np.minimum(np.searchsorted(known, wanted[low:high]), len(known) - 1)
            found[low:high] = np.where((known[at] == wanted[low:high])[:, None], values[at], 0)
    return found[back]


def chances(model: NgramModel, before: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each token after the one before it, and the tokens' training counts."""
    if not model.tokens:
        return np.ones(len(tokens)), np.zeros(len(tokens))
    n, lower, _ = look_up(model, "terms", tokens).T
    lower = np.where(n > 0, lower, model.unseen)
    total, _, backoff = look_up(model, "terms", before).T
    total = np.where(before == np.uint64(START), model.ends, total)
    seen = look_up(model, "pairs", _pair_keys(before, tokens))[:, 0]
    seen -= np.array([0.0, *model.discounts])[np.minimum(seen, 3).astype(int)]
    return np.where(total > 0, (seen + backoff * lower) / np.maximum(total, 1), lower), n


def score_texts(model: NgramModel, texts: pd.Series) -> pd.DataFrame:
    """Token counts, add-one unigram score and the model's log10 probability of each text."""
    tokens = [token_hashes(t) for t in texts]
    sizes = np.array([len(t) for t in tokens])
    every, starts = np.concatenate(tokens), np.concatenate([[0], np.cumsum(sizes)[:-1]])
    chance, counts = chances(model, _tokens_before(every, starts), every)
    base = np.log10((counts + 1) / (model.tokens + model.vocabulary + 1))
    return pd.DataFrame({"n_tokens": sizes, "n_known": np.add.reduceat((counts > 0).astype(np.int64), starts),
                         "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(np.log10(chance), starts)})


def score(docs: DataFrame, model: NgramModel, text: str = "text") -> DataFrame:
    """Add token counts, both scores and the perplexity; columns of these names are replaced."""

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def scored(texts: pd.Series) -> pd.DataFrame:
        found = [score_texts(model, texts.iloc[start:start + 2048]) for start in range(0, len(texts), 2048)]
        return pd.concat(found, ignore_index=True)

    found = docs.withColumn("_scored", scored(text))
    for name in ("n_tokens", "n_known", "base_score", "score"):
        found = found.withColumn(name, F.col(f"_scored.{name}"))
    return found.drop("_scored").withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
