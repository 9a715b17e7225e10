"""Session-level helpers: shared work folders for checkpoints and sinks.

Streaming checkpoints and materialised tables must live on storage every
executor can reach. The cluster names that place in ``spark.checkpoint.dir``;
every run takes a fresh, uniquely named sub-folder of it. Only a local-mode
session (a laptop or a test) may fall back to a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder on shared storage; "
            "streaming checkpoints and sinks cannot live on one machine's disk"
        )
    root = tempfile.mkdtemp(prefix="tidemark-")
    spark.conf.set(CHECKPOINT_DIR_KEY, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run (checkpoint plus outputs), never reused."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
