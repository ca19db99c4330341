"""Session settings and shared folders for starloom jobs.

The jobs are plain DataFrame code, so any SparkSession works. ``create_session``
applies the settings the jobs are tuned for: adaptive execution with skew-join
splitting, UTC timestamps and ANSI arithmetic. ``checkpoint_dir`` and
``scratch_dir`` locate the shared folder that lineage cuts and intermediate
tables go to.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.ui.enabled": "false",
}


def create_session(app_name: str = "starloom", master: str | None = None,
                   conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one up if it has none.

    The folder named by ``spark.checkpoint.dir`` (or set on the SparkContext) is
    used as is. Only a local-mode session without one gets a fresh temporary
    folder; on a cluster a missing setting is an error, because a folder on one
    machine would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint folder for one run's intermediate data."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_dir(spark).rstrip('/')}/starloom/{purpose}/{stamp}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size range partitioning."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
