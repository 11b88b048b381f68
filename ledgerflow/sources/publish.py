"""Batches of several outputs that become visible together.

A batch first writes all its outputs, each to a folder of its own, and then one
manifest that names these folders.  Readers know only what manifests name, so a
batch is visible in all outputs or in none, and folders left by a failed attempt
are never read.  A reader takes the manifests once and reads every output
through them, so that batches published meanwhile stay out of the whole look.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.sources import fs


def published(spark: SparkSession, base: str) -> dict[str, dict[str, str]]:
    """Manifests of the finished batches: for each batch, the folder of each output."""
    names = [name for name in fs.list_names(spark, f"{base}/_manifests") if not name.startswith("_")]
    return {name: json.loads(fs.read_marker(spark, f"{base}/_manifests/{name}")) for name in names}


def publish_batch(spark: SparkSession, base: str, batch: str, outputs: dict[str, DataFrame]) -> bool:
    """Write the outputs of a batch and make them visible; False, and no change, if the batch is already finished."""
    if fs.exists(spark, f"{base}/_manifests/{batch}"):
        return False
    folders = {}
    for name, rows in outputs.items():
        folders[name] = f"{base}/{name}/{batch}-{uuid.uuid4().hex}"
        rows.write.parquet(folders[name])
    return fs.write_marker_once(spark, f"{base}/_manifests/{batch}", json.dumps(folders))


def read_output(spark: SparkSession, manifests: dict[str, dict[str, str]], output: str) -> DataFrame:
    """One output of the batches in ``manifests``."""
    folders = [batch[output] for batch in manifests.values() if output in batch]
    if not folders:
        raise FileNotFoundError(f"no finished batch holds the output {output}")
    return spark.read.parquet(*folders)
