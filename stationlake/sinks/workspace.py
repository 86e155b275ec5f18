"""Shared scratch space for staged writes and job state.

Jobs stage intermediate tables under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach.  Only when that
setting is absent on a local session (tests, a laptop) does the library pick
a fresh temporary folder and register it as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set only when absent locally."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = os.path.dirname(current.rstrip("/"))
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="stationlake-")
        sc.setCheckpointDir(root)
    return root


def new_scratch(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint root for one job run."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")
