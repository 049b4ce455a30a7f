"""Session-level helpers: where durable scratch data (checkpoints, sink tables) lives."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    try:
        master = spark.sparkContext.master
    except Exception:
        return False
    return master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, sink tables and lineage cuts are written below it. On a
    cluster it must be a folder every executor can reach (HDFS, S3, a shared mount), so
    the setting is read from the session and a missing setting is an error. Only a
    single-machine ``local[...]`` session, where every task runs on this machine, gets
    a fresh temporary folder when the setting is absent.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a shared folder before running "
                "jobs that checkpoint or write sink tables"
            )
        root = tempfile.mkdtemp(prefix="eventide-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/eventide/{name}-{uuid.uuid4().hex[:12]}"
