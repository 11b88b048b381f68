"""Corpus jobs over the landed tables: each takes (spark, tables_dir) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (chat_format, hard_negatives, jaccard_join, language_id, license_scan, mixing, ngram_model, packing,
                            pivot_index, quality_rules, table_clusters, vector_search, warc)
from ledgerflow.llm.common import stored
from ledgerflow.session import new_run_dir
from ledgerflow.sources.tables import read_table


# Wanted shares of the tokens per language.
LANGUAGE_SHARES = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}


def _part(folds: int):
    """Fold of a document, from the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(-1))


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a fifth of the labelled documents is held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.fit(docs.where(_part(5) != 0))
    found = language_id.identify(docs.drop("lang"), model)
    return found.select("doc_id", (_part(5) == 0).alias("held_out"), "lang_pred", "score", "rejected")


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the strict policy for every document."""
    ledger = quality_rules.rule_ledger(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~quality_rules.passes("base-1")).alias("base_failed"),
                         quality_rules.passes("strict-1").alias("kept"), "failed_rules")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near copies of every document: three-word shingles, similarity 0.9 or more."""
    return jaccard_join.near_duplicate_classes(read_table(spark, tables_dir, "documents"), width=3, percent=90)


def mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate per document that brings the token shares of the languages to LANGUAGE_SHARES."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    members, names = mixing.domain_posteriors(docs, docs, "lang")
    members = stored(members.select("doc_id", "tokens", "posterior"), "mixing")
    return mixing.fit_rates(members, names, LANGUAGE_SHARES)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(read_table(spark, tables_dir, "documents"), tokenizer)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and misspelt notices in every document."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report each capture's payload and record type."""
    path = new_run_dir(spark, "warc")
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)
    captures = warc.assemble_captures(warc.read_records(spark, path))
    return captures.select(F.expr("try_cast(nullif(regexp_extract(metadata.block, 'pageId: (-?[0-9]+)', 1), '') AS BIGINT)")
                           .alias("page_id"), "response.payload_bytes", "response.payload_digest", "response.record_type",
                           F.expr("try_cast(regexp_extract(response.refers_to, 'urn:page:(-?[0-9]+)', 1) AS BIGINT)")
                           .alias("refers_to"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all others."""
    return vector_search.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of the documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = ngram_model.train(docs.where(_part(7) != 2))
    return ngram_model.score(docs, model).select(
        "doc_id", (_part(7) == 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long")
        .alias("train_tokens"), "base_score", "score", "perplexity")


def chat_turns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roles recovered for every conversation turn, and the turn in canonical form."""
    turns = read_table(spark, tables_dir, "conversations")
    learned = F.coalesce(F.crc32(F.col("conv_id").cast("string").cast("binary")) % 5 != 0, F.lit(True))
    return chat_format.parse_transcripts(turns, chat_format.fit(turns.where(learned)))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and classes of all vectors whose cosine is 0.95 or more."""
    return pivot_index.near_vector_classes(read_table(spark, tables_dir, "embeddings"))


def hard_negatives_of_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh label is moved on, as label noise."""
    vectors = read_table(spark, tables_dir, "embeddings").withColumn("label", F.col("label").cast("long"))
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(vectors.withColumn("label", noisy), F.col("vec_id") % 100 == 0)


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of all vectors, with distances, inertia and centroid checksums."""
    return table_clusters.cluster(read_table(spark, tables_dir, "embeddings"))
