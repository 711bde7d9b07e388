"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Session settings the jobs are designed for: adaptive execution (runtime
# broadcast of small sides, partition coalescing, skew-join splitting), a
# 32 MiB size limit for broadcasting a join side, UTC timestamps, no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.ansi.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "statstar",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage tables write under it.  When the session
    names none (a local test session), a fresh local folder is created and
    set as the checkpoint folder; a cluster must always name a shared one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"spark.checkpoint.dir must name a shared folder on {master}")
    local = tempfile.mkdtemp(prefix="statstar-")
    log.warning("spark.checkpoint.dir is unset; using local folder %s", local)
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared working folder (not created)."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex}")
