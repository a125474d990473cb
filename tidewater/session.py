"""Session helpers: the shared working folder for checkpoints and snapshots.

On a cluster, checkpoints and intermediate tables must live on shared storage that every
executor sees and that survives the loss of any one of them. The cluster names that folder
in ``spark.checkpoint.dir``; jobs read it from the session and never fall back to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session, failing when none is configured."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        jsc = spark.sparkContext._jsc.sc()
        opt = jsc.getCheckpointDir()
        root = opt.get() if opt.isDefined() else None
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: jobs that persist state need a shared folder"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's shared folder; set ``fallback`` only where the session has none."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        spark.conf.set(CHECKPOINT_CONF, fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        root = fallback
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
