"""Licence notices in whole texts, exact phrases and misspelt short notices.

A text becomes its words, joined by single spaces.  Phrases are counted where
their words stand one after another.  A short notice may hold a few edits: cut
into one part more than the edits allowed, at least one part is intact, so
exact searches for the parts locate the places that the bounded-error matcher
then verifies.  Only the words that tell licences apart must be intact; where
they are rare, they locate the places themselves.

Null texts count as empty; texts without a find have no labels, null positions
and score 0.  Result columns replace input columns of the same name.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: (wording that may hold edits, words that must follow exactly, wording after them that may hold edits, label)
NOTICES = [
    ("under the", " mit ", "license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy", "", "", "mit"),
    ("licensed under the apache license version", " 2 ", "", "apache-2"),
    ("this work is licensed under", " cc by nc ", "", "cc-by-nc"),
    ("licensed under the gnu general public license version", " 3 ", "", "gpl-3"),
    ("licensed under the gnu general public license version", " 2 ", "", "gpl-2"),
    ("redistribution and use in source and binary forms with or without modification", "", "", "bsd"),
    ("subject to the terms of the mozilla public license v", " 2 ", "", "mpl-2"),
]
LETTERS_PER_EDIT = 15
_SPACED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _edits(wording: str) -> int:
    return max(1, len(wording) // LETTERS_PER_EDIT) if wording else 0


def _prepared(notice: tuple[str, str, str, str]):
    wording, exact, after, label = notice
    edits = _edits(wording)
    step = -(-len(wording) // (edits + 1))
    seeds = [(start, wording[start:start + step].encode()) for start in range(0, len(wording), step)]
    if len(exact.strip()) > 1:
        seeds = [(len(wording), exact.encode())]
    matcher = regex.compile(b"(?b)(?: %b){e<=%d}%b(?:%b){e<=%d}" % (
        wording.encode(), edits, exact.encode(), after.encode(), _edits(after)))
    return seeds, matcher, len(wording) + 1, len(exact + after), edits + _edits(after), label


_PREPARED = [_prepared(notice) for notice in NOTICES]


def _places(line: bytes, part: bytes):
    at = line.find(part)
    while at >= 0:
        yield at
        at = line.find(part, at + 1)


def fuzzy_notices(line: bytes) -> set[tuple[str, int, int, int]]:
    """(label, start, end, edits) of every notice in a line of single-spaced words."""
    found = set()
    for seeds, matcher, size, tail, edits, label in _PREPARED:
        for offset, seed in seeds:
            for at in _places(line, seed):
                low = max(0, at - offset - 1 - edits)
                hit = matcher.search(line, low, min(len(line), low + size + tail + 3 * edits))
                if hit:
                    found.add((label, hit.start(), hit.end(), sum(hit.fuzzy_counts)))
    return found


def scan_text(text: str | None) -> tuple:
    words = (text or "").encode("utf-8").translate(_SPACED).split()
    line = b" " + b" ".join(words) + b" "
    spaces = np.flatnonzero(np.frombuffer(line, dtype=np.uint8) == 32)
    starts, base = [], set()
    for phrase, label in PHRASES.items():
        for at in _places(line, b" %b " % phrase.encode()):
            starts.append(int(spaces.searchsorted(at)))
            base.add(label)
    notices = sorted(fuzzy_notices(line), key=lambda hit: hit[1:])
    spans = [{"label": label, "first_word": int(spaces.searchsorted(start, "right")) - 1, "edits": edits,
              "matched": line[start:end].decode("utf-8", "replace").strip()} for label, start, end, edits in notices]
    score = 1.0 if base else max((1 - hit[3] / (hit[2] - hit[1]) for hit in notices), default=0.0)
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | {hit[0] for hit in notices})), score, spans)


FIELDS = {"n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long", "base_labels": "string",
          "labels": "string", "score": "double",
          "spans": "array<struct<label: string, first_word: long, edits: int, matched: string>>"}


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts and positions of exact phrases, the labels found, a score and the notices' spans."""

    @F.pandas_udf(", ".join(f"{name} {kind}" for name, kind in FIELDS.items()))
    def scan(texts: pd.Series) -> pd.DataFrame:
        return (pd.DataFrame([scan_text(t) for t in texts], columns=list(FIELDS))
                .astype({"first_word": "Int64", "last_word": "Int64"}))

    found = docs.withColumn("_scan", scan(text))
    for name in FIELDS:
        found = found.withColumn(name, F.col(f"_scan.{name}"))
    return found.drop("_scan")
