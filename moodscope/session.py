"""Session helpers: a tuned local session and the shared work folder.

Jobs that write tables (results, counters, stream checkpoints) keep them in
the shared folder the cluster names in ``spark.checkpoint.dir``. The folder is
read from the session; only a local session without one gets a fresh
temporary folder, so tests and laptops work without extra setup.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Epoch-millisecond conversions and day boundaries are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the session. Only a local-mode session with none configured gets
    a fresh temporary folder; on a cluster a missing setting is an error,
    because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(such as one on HDFS) before running jobs that write state"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="moodscope-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables, inside the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/moodscope/{name}-{uuid.uuid4().hex[:12]}"
