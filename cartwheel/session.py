"""Session helpers: sensible defaults and the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.cartwheel.warehouse.dir"


def build_session(master: str = "local[*]", app_name: str = "cartwheel",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE stays on so shuffle partitions coalesce and skewed joins split at run
    time; timestamps are interpreted without a zone (the exports carry none).
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for cutting lineage of iterative jobs.

    ``spark.checkpoint.dir`` is read from the session; where it is unset the
    warehouse's ``_checkpoints`` folder is used, which lives on the same
    shared storage as the tables.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        # Spark makes a folder of its own below the one it is given, so this happens once per session.
        root = spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse_root(spark)}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/")


def warehouse_root(spark: SparkSession, root: str | None = None) -> str:
    """Where raw and mart tables live.

    An explicit ``root`` wins, then the ``spark.cartwheel.warehouse.dir`` setting,
    then a ``cartwheel`` folder under ``spark.sql.warehouse.dir``.
    """
    if root:
        return root.rstrip("/")
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "cartwheel")


def run_id() -> str:
    """A unique name for one run's scratch output."""
    return uuid.uuid4().hex
