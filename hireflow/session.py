"""Session and output-location helpers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.hireflow.output.dir"


def build_session(master: str | None = None, app_name: str = "hireflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session configured the way every job expects.

    Times are handled in UTC, AQE re-plans shuffles at run time (partition
    coalescing and skew-join splitting), and Arrow carries pandas batches.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the cluster's checkpoint folder, setting one only when none is named.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as
    is.  Only when it is unset is ``fallback`` installed or, on a local master,
    a fresh folder under the system temp dir; executors on other machines
    couldn't read that one, so a cluster without a setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not fallback and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not configured:
        configured = fallback or os.path.join(
            os.environ.get("TMPDIR", "/tmp"), f"hireflow-ckpt-{uuid.uuid4().hex[:8]}")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their reports, snapshots and tables.

    ``spark.hireflow.output.dir`` wins; otherwise a ``hireflow`` folder beside
    the session's checkpoint data, which on a cluster is shared storage.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    ckpt = ensure_checkpoint_dir(spark)
    base = ckpt.rstrip("/")
    parent = base.rsplit("/", 1)[0] if "/" in base else base
    return f"{parent}/hireflow-output"
