"""Small file-system steps on the shared store: markers and listings.

Uses the Hadoop FileSystem of the session, so the same code works on local
disks, HDFS and object stores.  Markers are empty files written after the data
they vouch for; readers trust only marked data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.writeUTF(text)
    finally:
        out.close()


def write_marker_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a marker that appears with its whole text or not at all; False if there is one already."""
    fs, p = _fs(spark, path)
    draft = p.getParent().suffix(f"/_draft-{uuid.uuid4().hex}")
    write_marker(spark, str(draft), text)
    if not fs.exists(p) and fs.rename(draft, p):
        return True
    fs.delete(draft, False)
    return False


def read_marker(spark: SparkSession, path: str) -> str | None:
    if not exists(spark, path):
        return None
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return str(stream.readUTF())
    finally:
        stream.close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder with all it holds; only for folders that the caller has made itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    if not exists(spark, path):
        return []
    fs, p = _fs(spark, path)
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))
