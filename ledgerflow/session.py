"""Session settings and the shared work folder.

Jobs that write logs, ledgers, checkpoints or markers put them under a work
root.  The root is the cluster's shared ``spark.checkpoint.dir`` unless the
caller passes ``spark.ledgerflow.workRoot``; the library never falls back to a
machine-local folder.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

WORK_ROOT_CONF = "spark.ledgerflow.workRoot"


def work_root(spark: SparkSession) -> str:
    """Shared folder for the job's outputs, read from the session."""
    root = spark.conf.get(WORK_ROOT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir (or "
            f"{WORK_ROOT_CONF}) to a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``spark.checkpoint.dir`` effective for ``DataFrame.checkpoint``."""
    if spark.sparkContext.getCheckpointDir() is None:
        conf_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not conf_dir:
            raise RuntimeError("spark.checkpoint.dir is not set")
        spark.sparkContext.setCheckpointDir(conf_dir)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for one run of ``job``."""
    return f"{work_root(spark)}/ledgerflow/{job}/{uuid.uuid4().hex}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Run queries with these settings; the session's own ones return afterwards."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def recommended_conf(shuffle_partitions: int = 8) -> dict[str, str]:
    """Settings the jobs are designed for.

    Adaptive execution coalesces small shuffles and splits skewed join
    partitions at run time; timestamps are handled in UTC.
    """
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }


def local_conf(memory: str = "8g") -> dict[str, str]:
    """Extra settings for a single-machine session (driver and executors share one JVM)."""
    return {"spark.driver.memory": memory}


def build_session(master: str = "local[*]", app: str = "ledgerflow",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    conf = {**recommended_conf(shuffle_partitions), **(local_conf() if master.startswith("local") else {}),
            **(extra or {})}
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
