"""Session helpers: building a session and finding the shared work folder.

Jobs that must write intermediate tables (loads, exports, streams) write under
the folder the cluster names in ``spark.checkpoint.dir``, which every executor
can reach. Only when it is unset on a local master does this module pick a
fresh local folder, so a laptop run and the tests work without setup.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "vocabgap", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context). If none is set and the master is local, a new local folder is
    created and registered as the checkpoint folder; on a cluster an unset
    folder is an error, because executors could not share a local one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        # Set on the session after the context started: apply it to the context.
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="vocabgap-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint root for one run's table ``name``."""
    return os.path.join(checkpoint_root(spark), "vocabgap", f"{name}-{uuid.uuid4().hex[:12]}")
