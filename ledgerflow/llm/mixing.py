"""Mixing a corpus to target weights per domain, with soft domain membership.

Labelled documents give each domain its word frequencies; every document then
gets a posterior over the domains.  Projected-gradient least squares finds a
non-negative rate per document, so that the expected tokens per domain match
the targets.  Only domain totals reach the driver: a document's rate follows
from its posterior and the few gradients so far.

Words stand between white space, in any script; characters of scripts written
without spaces are words of their own.  Null and empty texts have no tokens and
the prior as posterior.  With no labelled row, documents keep rate 1.  Repeated
rows count as often as they occur.  Result columns replace input columns of
the same name.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]+"
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
BUCKETS = 4096


class TargetsMissed(ValueError):
    """No non-negative rates bring the domains' tokens to their targets."""


def _word_buckets(text: str) -> Column:
    """Bucket numbers of the text's words."""
    spaced = F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), UNSPACED, " $0 ")
    words = F.filter(F.split(spaced, WHITE), lambda w: w != "")
    return F.transform(words, lambda w: F.pmod(F.hash(w), F.lit(BUCKETS)))


def _sum(columns: list[Column]) -> Column:
    total = F.lit(0.0)
    for column in columns:
        total = total + column
    return total


def _word_logs(labelled: DataFrame, domain: str, text: str, names: list[str], rows: int, learn_rows: int) -> list[list[float]]:
    """Log frequency of each bucket per domain, from about ``learn_rows`` labelled documents."""
    share = int(min(1.0, learn_rows / rows) * (1 << 30))
    # Drawn per row and not by a hash of the text, so that a large group of copies is neither all in nor all out.
    chosen = labelled.where(F.rand(7) * (1 << 30) < share)
    counts = {name: [1] * BUCKETS for name in names}
    for r in (chosen.select(F.col(domain).alias("domain"), F.explode(_word_buckets(text)).alias("bucket"))
              .groupBy("domain", "bucket").count().collect()):
        counts[r["domain"]][r["bucket"]] += r["count"]
    return [[math.log(n / sum(counts[name])) for n in counts[name]] for name in names]


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domain: str, text: str = "text", evidence: float = 8.0,
                      learn_rows: int = 20000) -> tuple[DataFrame, list[str]]:
    """Add ``tokens`` and ``posterior``, an array in the order of the returned domain names.

    ``evidence`` bounds how many words speak for a domain, since the words of one text are not independent.  Word
    frequencies come from about ``learn_rows`` labelled rows, domain sizes from all.
    """
    labelled = labelled.where(F.col(domain).isNotNull())
    sizes = {r["domain"]: r["count"] for r in
             labelled.groupBy(F.col(domain).alias("domain")).count().orderBy("domain").collect()}
    names, rows = list(sizes), sum(sizes.values())
    featured = docs.drop("tokens", "posterior").withColumn("_words", _word_buckets(text))
    featured = featured.withColumn("tokens", F.size("_words").cast("double"))
    if not names:
        return featured.drop("_words").withColumn("posterior", F.array().cast("array<double>")), names
    weight = F.least(F.lit(1.0), F.lit(evidence) / F.greatest(F.col("tokens"), F.lit(1.0)))
    logs = []
    for name, known in zip(names, _word_logs(labelled, domain, text, names, rows, learn_rows)):
        table = F.lit(known)
        likelihood = F.aggregate("_words", F.lit(0.0), lambda total, word: total + F.get(table, word))
        logs.append(F.lit(math.log(sizes[name] / rows)) + weight * likelihood)
    scored = featured.withColumn("_logs", F.array(*logs)).drop("_words")
    raised = scored.withColumn("_raised", F.transform("_logs", lambda x: F.exp(x - F.array_max("_logs")))).drop("_logs")
    total = F.aggregate("_raised", F.lit(0.0), lambda a, b: a + b)
    return raised.withColumn("posterior", F.transform("_raised", lambda x: x / total)).drop("_raised"), names


def _rate(gradients: list[list[float]]) -> Column:
    """The projected-gradient iterate of a document after these steps, from rate 1."""
    rate = F.lit(1.0)
    for gradient in gradients:
        rate = F.greatest(F.lit(0.0), rate - _sum([F.col("posterior")[d] * g for d, g in enumerate(gradient)]))
    return rate


def domain_totals(members: DataFrame, names: list[str], rate: Column) -> list[float]:
    """Expected tokens per domain when every document counts ``rate`` times."""
    return [x or 0.0 for x in members.agg(*[
        F.sum(F.col("tokens") * F.col("posterior")[d] * rate) for d in range(len(names))]).first()]


def fit_rates(members: DataFrame, names: list[str], weights: dict[str, float], tolerance: float = 0.002,
              must_meet: bool = True) -> DataFrame:
    """Add ``rate`` to documents with ``tokens`` and ``posterior``.

    ``weights`` are the wanted token shares of the named domains among themselves; other domains keep their tokens.
    The named ones get the least total at which none of them shrinks.  Steps go on until the targets are met or the
    distance to them stops falling: then TargetsMissed is raised, or with ``must_meet`` off the nearest rates are given.
    """
    size = domain_totals(members, names, F.lit(1.0)) if names else []
    budget = max((n / weights[name] for name, n in zip(names, size) if weights.get(name, 0) > 0), default=0.0)
    if not budget:
        return members.withColumn("rate", F.lit(1.0))
    target = [weights[name] * budget if name in weights else n for name, n in zip(names, size)]

    def distance(totals: list[float]) -> float:
        return max(abs(a - t) / max(t, 1.0) for a, t in zip(totals, target))

    now, gradients, best, waited = size, [], distance(size), 0
    while distance(now) > tolerance and waited < 8:
        gradients.append([(a - t) / n if n else 0.0 for a, t, n in zip(now, target, size)])
        now = domain_totals(members, names, _rate(gradients))
        best, waited = (distance(now), 0) if distance(now) < 0.99 * best else (best, waited + 1)
    if must_meet and distance(now) > tolerance:
        raise TargetsMissed(f"tokens per domain {dict(zip(names, now))} miss the targets {dict(zip(names, target))}")
    return members.withColumn("rate", _rate(gradients))


def repeated_by_rate(rated: DataFrame, keep_all: bool = True, key: str = "doc_id") -> DataFrame:
    """Each row as often as its rate says; the fraction is settled by a hash of the key.

    ``keep_all`` keeps one copy of documents whose rate falls below 1.
    """
    place = F.xxhash64(F.col(key), F.lit("mix")) / F.lit(2.0 ** 64) + F.lit(0.5)
    copies = F.greatest(F.floor(F.col("rate") + place).cast("int"), F.lit(1 if keep_all else 0))
    return (rated.withColumn("_copy", F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies))
                                                .otherwise(F.array().cast("array<int>")))).drop("_copy"))
