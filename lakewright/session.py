"""Session helpers: a tuned builder and the shared workspace folder.

Jobs write their layer tables under a workspace folder. On a cluster that
folder must be shared storage, so it is derived from ``spark.checkpoint.dir``,
the folder the cluster already names for reliable checkpoints.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "lakewright", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    AQE is on so small dimensions are broadcast from runtime sizes (a checked
    bound) and skewed join partitions are split. Times are UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.conf.get(CHECKPOINT_CONF, None):
        use_checkpoint_dir(spark, checkpoint_dir)
    return spark


def use_checkpoint_dir(spark: SparkSession, path: str) -> None:
    """Name the checkpoint folder for a session that has none yet."""
    spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without one gets a new temporary folder. On a cluster, executors
    could not see each other's files there, so an unset folder is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example hdfs:///tmp/checkpoints) before running a job")
        root = tempfile.mkdtemp(prefix="run-")
        use_checkpoint_dir(spark, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return str(root).rstrip("/")


def new_workspace(spark: SparkSession, label: str = "run") -> str:
    """A fresh folder for one run's layer tables under the checkpoint root."""
    return f"{checkpoint_root(spark)}/lakewright/{label}-{uuid.uuid4().hex[:12]}"
