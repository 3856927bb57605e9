"""Session settings the jobs are designed for, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the plans rely on: AQE re-plans joins from runtime sizes (broadcast
# only what it measured to be small, split skewed partitions), UTC session zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}

TASK_ROWS = 250_000


def builder(master: str = "local[*]", app: str = "tickmart", shuffle_partitions: int | None = None):
    b = SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false")
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or write working tables put them here, never in a
    machine-local temporary folder. When the session names none, a folder under
    the SQL warehouse (shared storage on a cluster) is used and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_tickmart_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def cut(df):
    """Materialise ``df`` in the checkpoint folder and drop its lineage.

    Used before a plan's source tables change (an append, a new version), and
    to keep lost executors from recomputing long lineages.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def spread(df, *keys, rows: int | None = None):
    """``df`` dealt by ``keys`` over tasks of about ``TASK_ROWS`` rows, however large it is.

    Left alone, Spark sizes tasks by compressed bytes, and narrow rows take many times
    those in a task's memory. ``rows`` is the size to plan for, that of ``df`` if not given;
    tables that are joined on ``keys`` need the same.
    """
    tasks = -(-(df.count() if rows is None else rows) // TASK_ROWS)
    return df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), *keys)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        root = fallback
    else:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/tickmart/{name}-{uuid.uuid4().hex[:12]}"
