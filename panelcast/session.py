"""Session helpers shared by every job.

All jobs compute in UTC: timestamps are instants, and every local-time rule names its
zone explicitly.  Jobs that write datasets place them under a work root taken from the
session's ``spark.checkpoint.dir`` (the shared folder the cluster provides), so a lost
executor or a restarted driver finds the same files again.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def pin_utc(spark: SparkSession) -> None:
    """Make the session time zone UTC so TIMESTAMP values print and cast as UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def build_session(app_name: str = "panelcast", master: str | None = None, cores: int = 8,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured for these jobs.

    On a cluster the caller passes no master and the launcher decides; locally the
    session uses ``local[cores]``.  AQE stays on so shuffle partitions coalesce and
    skewed joins split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
        if master.startswith("local"):
            # Local mode runs every task inside the driver JVM.
            builder = builder.config("spark.driver.memory", "12g")
            shuffle_partitions = shuffle_partitions or cores
    if shuffle_partitions:     # else the cluster's own setting holds
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    pin_utc(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint dir).
    When neither is set, a cluster session fails; a local one gets a private folder, created
    and registered as the context's checkpoint dir, so later calls in the same session
    agree.  (``spark.checkpoint.dir`` itself is fixed once the context runs.)
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelcast-ckpt-"))
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root, "panelcast", f"{job}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably in the checkpoint folder and return the re-read plan.

    Used where a long plan is reused several times (feature tables, fold metrics): the
    files survive executor loss, unlike cached blocks.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def save_wide(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint root and return the read-back plan.

    For wide tables that several steps use: a checkpoint stores whole rows uncompressed and
    every reader loads all of them, while from these files each step reads its own columns.
    """
    path = new_work_dir(df.sparkSession, "saved")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
