"""Where jobs keep checkpoints and the tables they write."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Checkpoints, streaming state and job outputs go below it, so they survive
    the loss of an executor.  A local session without the setting gets a
    fresh temporary folder; a cluster session without it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="ratelens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def output_dir(spark: SparkSession, name: str) -> str:
    """The folder below the checkpoint root that all runs of a job share for output they replace."""
    return f"{checkpoint_root(spark)}/ratelens/{name}"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A path no earlier run used, below the checkpoint root, for one job's output."""
    stamp = time.strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/ratelens/{name}-{stamp}-{uuid.uuid4().hex[:10]}"
