"""Where jobs write intermediate tables and outputs.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session). Only a local session without that setting gets a
folder of its own, as in tests. Every run takes a fresh, uniquely named
subfolder, so nothing is ever cleared or overwritten.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="churnkit-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root (not yet created)."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, spark: SparkSession, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    Cuts lineage so that loops and multi-step jobs survive lost executors
    without recomputing from the source, and keeps the data on shared storage.
    """
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
