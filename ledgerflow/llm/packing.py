"""Packing of tokenised documents into fixed-length sequences by length patterns.

Documents become token ids with an end token; only documents longer than a
sequence are cut, the remainder first.  The histogram of piece lengths is
fitted by non-negative least squares over patterns of a few lengths that fill a
sequence; the rounded repeat counts are laid down and what is left is packed by
best fit, a length at a time.  Only the histogram, one count per length, reaches
the driver.

Null and empty texts are one end token.  Repeated rows are packed once each.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import stored

PIECE = {"doc_id": "long", "piece": "int", "start": "long", "length": "long", "ids_crc32": "long"}
# The task that cut a piece, and how many of the same length it had cut before.
PLACE = {"task": "int", "nth": "long"}
# Places where the byte-level split always cuts, so that the text between them can be encoded on its own: before white
# space (one space belongs to the word after it), and between Latin letters and the ASCII mark or digit after them.
SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LETTER, MARK = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f", "!-@\\[-`{-~"
RUNS = re.compile(f" ?[{LETTER}]++(?![^{SPACE}{MARK}])| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
REMEMBERED, ROWS_AT_ONCE = 1 << 18, 1024


class WordIds(dict):
    """Token ids, as packed 32-bit integers, of the words and white space met so far."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.marks = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def _encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, run: str) -> bytes:
        ids = self.older.get(run) or self._encoded(run)
        if len(run) <= 64:
            if len(self) >= REMEMBERED:
                # Words met again move back from the older half; the others are forgotten with it.
                self.older = dict(self)
                self.clear()
            self[run] = ids
        return ids

    def of(self, text: str) -> bytes:
        """Ids of a whole text; texts that spell one of the tokenizer's added tokens are encoded in one piece."""
        if any(mark in text for mark in self.marks):
            return self._encoded(text)
        return b"".join(map(self.__getitem__, RUNS.findall(text)))


_loaded: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """The tokenizer file's word memory of this process; its words must be split at white space, byte-level."""
    if path not in _loaded:
        _loaded[path] = WordIds(path)
    return _loaded[path]


def cut(n_ids: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document; the first takes the remainder."""
    first = n_ids % size or min(n_ids, size)
    return [(0, first)] + [(start, size) for start in range(first, n_ids, size)]


def _as_batch(rows: list[tuple], fields: dict[str, str]) -> pa.RecordBatch:
    """The rows as Arrow columns; token ids are packed bytes and become one list array."""
    arrays = []
    for (name, kind), values in zip(fields.items(), zip(*rows)):
        if name == "ids":
            ends = np.cumsum([0, *(len(part) // 4 for part in values)]).astype(np.int32)
            arrays.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(values), dtype="<i4")))
        else:
            arrays.append(pa.array(values, pa.int64() if kind == "long" else pa.int32()))
    return pa.RecordBatch.from_arrays(arrays, list(fields))


def tokenised_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """One row per piece; ``with_ids`` adds the token ids themselves."""
    fields = PIECE | PLACE | ({"ids": "array<int>"} if with_ids else {})

    def run(batches):
        task, cut_before = TaskContext.get().partitionId(), Counter()
        known, end, rows = word_ids(tokenizer), np.array([end_id], dtype="<u4").tobytes(), []
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc_id, ids = doc_id.as_py(), known.of(text.as_py() or "") + end
                for piece, (start, length) in enumerate(cut(len(ids) // 4, size)):
                    part = ids[4 * start:4 * (start + length)]
                    rows.append((doc_id, piece, start, length, zlib.crc32(part), task, cut_before[length], part)[:len(fields)])
                    cut_before[length] += 1
                    if len(rows) == ROWS_AT_ONCE:
                        yield _as_batch(rows, fields)
                        rows = []
        if rows:
            yield _as_batch(rows, fields)
        # The process lives on and would keep the memory of all batches from the tasks after this one.
        pa.default_memory_pool().release_unused()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, ", ".join(f"{name} {kind}" for name, kind in fields.items()))


def length_patterns(lengths: list[int], size: int) -> list[tuple[int, ...]]:
    """Patterns of two and three present lengths that fill a sequence, or come nearest to it."""
    present, patterns = sorted(lengths, reverse=True), set()
    for first in present:
        rest = [n for n in present if n <= min(first, size - first)]
        if rest:
            patterns.add((first, rest[0]))
        for second in rest[:: max(1, len(rest) // 8)]:
            third = next((n for n in rest if n <= min(second, size - first - second)), None)
            patterns.add((first, second) if third is None else (first, second, third))
    return sorted(patterns)


def fit_repeats(patterns: list[tuple[int, ...]], counts: dict[int, int], steps: int = 300) -> list[int]:
    """Non-negative least squares by projected gradient, rounded down and kept within the histogram."""
    if not patterns:
        return []
    row = {length: i for i, length in enumerate(counts)}
    at = np.array([(row[n], p) for p, pattern in enumerate(patterns) for n in pattern])
    want, x = np.array(list(counts.values()), dtype=float), np.zeros(len(patterns))
    step = 1.0 / (3 * np.bincount(at[:, 0]).max())
    for _ in range(steps):
        gap = np.bincount(at[:, 0], weights=x[at[:, 1]], minlength=len(want)) - want
        x = np.maximum(0, x - step * np.bincount(at[:, 1], weights=gap[at[:, 0]], minlength=len(x)))
    left, repeats = dict(counts), []
    for pattern, wanted in zip(patterns, x):
        fits = min(left[n] // pattern.count(n) for n in pattern)
        repeats.append(min(int(wanted), fits))
        for n in pattern:
            left[n] -= repeats[-1]
    return repeats


def best_fit(left: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack counted lengths, longest first, filling each sequence with the largest length that fits."""
    left, packed = {n: c for n, c in left.items() if c}, []
    while left:
        pattern, room, used = [], size, Counter()
        while True:
            n = max((n for n in left if n <= room and used[n] < left[n]), default=None)
            if n is None:
                break
            pattern.append(n)
            used[n] += 1
            room -= n
        times = min(left[n] // used[n] for n in used)
        packed.append((tuple(pattern), times))
        left = {n: c - times * used[n] for n, c in left.items() if c - times * used[n]}
    return packed


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """(pattern, repeats) that place every counted piece exactly once."""
    whole = [((size,), counts[size])] if counts.get(size) else []
    short = {n: c for n, c in sorted(counts.items()) if n < size}
    full = [p for p in length_patterns(list(short), size) if sum(p) == size]
    repeats = fit_repeats(full, short)
    for pattern, times in zip(full, repeats):
        for n in pattern:
            short[n] -= times
    return whole + [(p, t) for p, t in zip(full, repeats) if t] + best_fit(short, size)


def pack(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Pieces of all documents with their ``sequence_id`` and gapless ``offset``."""
    spark = docs.sparkSession
    pieces = stored(tokenised_pieces(docs, tokenizer, size, end_id, with_ids), "packing")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots, taken, sequence = [], defaultdict(int), 0
    for pattern, times in plan_sequences(counts, size):
        offset = 0
        for n in pattern:
            slots.append((n, taken[n], taken[n] + times, sequence, offset))
            taken[n] += times
            offset += n
        sequence += times
    by_length = defaultdict(list)
    for n, *slot in slots:
        by_length[n].append(tuple(slot))
    # Both tables are small and stored, so Spark knows their size and need not shuffle the pieces to join them.
    slot_table = stored(spark.createDataFrame(
        [(n, s) for n, s in by_length.items()],
        "length long, slots array<struct<low: long, high: long, sequence: long, offset: long>>"), "packing-slots")
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = stored(pieces.groupBy("length", "task").count().select(
        "length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")), "packing-tasks")
    numbered = pieces.join(before, ["length", "task"]).withColumn("number", F.col("before") + F.col("nth"))
    slot = F.filter("slots", lambda s: (s["low"] <= F.col("number")) & (F.col("number") < s["high"]))[0]
    return (numbered.join(slot_table, "length").withColumn("slot", slot)
            .select(*[name for name in pieces.columns if name not in PLACE],
                    (F.col("slot.sequence") + F.col("number") - F.col("slot.low")).alias("sequence_id"),
                    F.col("slot.offset").alias("offset")))
