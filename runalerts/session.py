"""Session helpers: recommended configuration, shared scratch folders and size checks."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are tuned for; a cluster adds its own sizing on top.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "runalerts", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended configuration."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    A session that runs on this machine alone gets a fresh local folder when it names none. On a
    cluster other machines could not read that, so there the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("spark.checkpoint.dir must name a folder that all machines of the cluster share")
        configured = tempfile.mkdtemp(prefix="runalerts-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared checkpoint folder (not yet created)."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/runalerts-{label}-{uuid.uuid4().hex}"


def frozen(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder and cut its lineage.

    Later reads see exactly these rows even if the inputs change (for example after a
    ledger append), and a lost executor does not force a recomputation.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fits_broadcast(df: DataFrame, row_limit: int) -> bool:
    """Whether ``df`` has at most ``row_limit`` rows (one counting action)."""
    return df.count() <= row_limit


def maybe_broadcast(df: DataFrame, row_limit: int) -> DataFrame:
    """Broadcast hint for ``df`` when its checked size allows, else ``df`` unchanged.

    For sides read directly from small inputs (a mapping file, a poll table), where
    counting them is as cheap as reading them.
    """
    return F.broadcast(df) if fits_broadcast(df, row_limit) else df


def frozen_broadcast(df: DataFrame, row_limit: int) -> DataFrame:
    """Materialise a side derived from large inputs once, then broadcast it if it is small.

    Counting such a side directly would cost a second pass over its inputs; counting
    its checkpoint only reads the (small) materialised rows, and the join then reads
    the same rows instead of recomputing them.
    """
    fixed = frozen(df)
    return F.broadcast(fixed) if fits_broadcast(fixed, row_limit) else fixed


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can read a local path."""
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of the path's scheme."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def on_mounted_disk(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` lies on a disk that the machines mount, not in a store that only Spark reaches."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getScheme() == "file"
