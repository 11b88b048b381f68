"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir), works on all rows that the stage
before it kept, and is written to the shared work folder before the next one
starts, so a lost executor costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import jaccard_join, language_id, mixing, packing, quality_rules
from ledgerflow.llm.common import stored
from ledgerflow.llm.queries import LANGUAGE_SHARES
from ledgerflow.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are like no learned language."""
    found = language_id.identify(docs, language_id.fit(docs))
    return found.where("NOT rejected").select(*docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail a rule of the strict policy."""
    return quality_rules.rule_ledger(docs).where(quality_rules.passes("strict-1")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near copies: the one with the smallest id, if any has an id.

    Ids may be missing or stand on several texts, so rows are told apart by a hash of all their columns.
    """
    missing = [F.col(name).isNull() for name in docs.columns]
    keyed = docs.withColumn("row_key", F.xxhash64(*docs.columns, *missing))
    classes = (jaccard_join.near_duplicate_classes(keyed.select(F.col("row_key").alias("doc_id"), "text"))
               .select(F.col("doc_id").alias("row_key"), "component_id").distinct())
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key"))
    kept = (keyed.select("row_key", "doc_id").distinct().join(classes, "row_key")
            .groupBy("component_id").agg(first.alias("first")).select("first.row_key"))
    return keyed.join(kept, "row_key", "left_semi").select(*docs.columns).distinct()


def mix_domains(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of small languages until the token shares are as near to their targets as they can be."""
    members, names = mixing.domain_posteriors(docs, docs, "lang")
    rated = mixing.fit_rates(stored(members, "mixing"), names, LANGUAGE_SHARES, must_meet=False)
    return mixing.repeated_by_rate(rated).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them, ids included, into sequences of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(docs, tokenizer, with_ids=True)


STAGES = [
    ("language_id", identify_languages),
    ("quality_rules", apply_quality_rules),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
