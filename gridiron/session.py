"""Session construction and the shared work folder.

Jobs that write (warehouse loads, exports, queue folders, stream checkpoints)
put their output under the folder the cluster names in ``spark.checkpoint.dir``
so that every executor sees it and lineage can be cut there. The folder is
read from the session; callers that run without a cluster (tests, local
tools) set it before calling.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "gridiron", extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution, skew-join splitting and UTC time."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-visible folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present. A session running in local mode
    without it (a laptop or a test) gets a fresh folder of its own, set once on
    the session so later jobs share it.
    """
    folder = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        folder = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="gridiron-"))
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or set ``fallback`` where none is set."""
    folder = spark.conf.get(CHECKPOINT_KEY, None)
    if not folder:
        spark.conf.set(CHECKPOINT_KEY, fallback)
        folder = fallback
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/gridiron-runs/{job}-{uuid.uuid4().hex}"
