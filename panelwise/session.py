"""Shared folders for tables and checkpoints, read from the Spark session.

Jobs write tables and checkpoints under the folder the cluster names in
``spark.checkpoint.dir``, which must be visible to every executor (HDFS,
object storage or a shared mount).  Only a local-mode session without that
setting gets a private temporary folder, since there the one machine is the
whole cluster.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (set for local sessions if missing)."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="panelwise-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def workspace(spark: SparkSession, source_root: str, name: str = "panelwise") -> str:
    """A folder for the tables derived from one landing area."""
    digest = hashlib.sha1(source_root.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark).rstrip('/')}/{name}/{digest}"
