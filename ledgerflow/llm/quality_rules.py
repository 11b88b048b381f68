"""Quality rules kept as a ledger: measurements and one failure bit per rule.

Every rule is evaluated once per document.  A policy is a named, versioned set
of rules, applied later to the stored bits; ablations count what each rule of a
policy rejects, and what it alone rejects, from the counts per bit pattern.

Null and empty texts have no words and fail ``too_few_words``.  Repeated rows
are judged alike.  Result columns replace input columns of the same name.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 5
SYMBOLS = b"#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "mostly_symbols": "2 * n_symbols > word_chars",
    "mostly_repeated_lines": "2 * n_dup_lines > n_lines",
    "overlong_words": "word_chars > 40 * n_words",
}
POLICIES = {
    "base-1": ["too_few_words", "repeated_passages"],
    "strict-1": list(RULES),
}


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a five-word window that occurs at least twice."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = bytearray(len(words))
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered[start:start + WINDOW] = b"\1" * WINDOW
    return sum(covered)


def measure(text: str | None) -> tuple[int, ...]:
    raw = (text or "").encode("utf-8")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (len(words), len(b"".join(words).decode("utf-8")), len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_words(words))


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements and ``failed_rules``, a bit per rule in the order of ``RULES``."""

    @F.pandas_udf(", ".join(f"{name} long" for name in MEASURES))
    def measures(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=MEASURES)

    found = docs.withColumn("_measures", measures(text))
    for name in MEASURES:
        found = found.withColumn(name, F.col(f"_measures.{name}"))
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return found.withColumn("failed_rules", failed.cast("long")).drop("_measures")


def policy_mask(policy: str) -> int:
    return sum(1 << i for i, rule in enumerate(RULES) if rule in POLICIES[policy])


def passes(policy: str, bits: str = "failed_rules"):
    """Column: the document fails none of the policy's rules."""
    return F.col(bits).bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(ledger: DataFrame) -> DataFrame:
    """Per policy and rule: documents that fail it, and documents that only it rejects."""
    patterns = ledger.groupBy("failed_rules").count()
    rules = [(policy, rule, policy_mask(policy), 1 << i)
             for policy in POLICIES for i, rule in enumerate(RULES) if rule in POLICIES[policy]]
    each = F.explode(F.array(*[F.struct(F.lit(p).alias("policy"), F.lit(r).alias("rule"), F.lit(m).alias("mask"),
                                        F.lit(b).alias("bit")) for p, r, m, b in rules]))
    failing = F.col("failed_rules").bitwiseAND(F.col("r.mask"))
    return (patterns.withColumn("r", each).groupBy("r.policy", "r.rule")
            .agg(F.sum(F.when(failing.bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
                 F.sum(F.when(failing == F.col("r.bit"), F.col("count")).otherwise(0)).alias("failed_alone")))
