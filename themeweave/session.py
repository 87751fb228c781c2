"""Spark session settings that the jobs in this library are tuned for."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Tiles of the neighbour join run NumPy matrix products; one BLAS thread per
    # Python worker keeps executor cores from being oversubscribed.
    "spark.executorEnv.OMP_NUM_THREADS": "1",
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
}


def build_session(
    app_name: str = "themeweave",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    os.environ.setdefault("OMP_NUM_THREADS", "1")
    os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder. A local session that names none uses a folder inside its SQL
    warehouse; on a cluster the folder must be shared, so there the setting is required."""
    folder = checkpoint_dir(spark)
    if not folder:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        folder = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint folder for a job's intermediate table."""
    return f"{require_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def keyed_path(spark: SparkSession, name: str, key: str) -> str:
    """The folder under the checkpoint folder where later runs with the same ``key`` find
    what a job keeps under ``name``."""
    return f"{require_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid5(uuid.NAMESPACE_URL, key.rstrip('/')).hex}"


def use_checkpoint_dir_if_unset(spark: SparkSession, folder: str) -> str:
    """Point ``spark.checkpoint.dir`` at ``folder`` only when the session has none."""
    current = checkpoint_dir(spark)
    if current:
        return current
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def compute_partitions(spark: SparkSession) -> int:
    """Partitions for CPU-heavy Python stages: at least two per task slot and never fewer
    than the shuffle partitions, so adaptive execution does not pack them by bytes."""
    slots = spark.sparkContext.defaultParallelism
    return max(2 * slots, int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread_out(df, *keys):
    """``df`` hash-partitioned over ``compute_partitions`` tasks, so that a table stored as
    a few large row groups keeps every core busy. Projections and filters still reach the
    scan below the exchange; nothing runs to decide."""
    return df.repartition(compute_partitions(df.sparkSession), *keys)
