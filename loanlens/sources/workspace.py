"""Shared work folders for intermediate and output tables.

Jobs that write tables need a folder every executor can reach.  The folder is
the one the cluster names in `spark.checkpoint.dir` (or the SparkContext's
checkpoint directory); each run writes below its own fresh sub-folder, so a run
never touches output it did not make.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


class WorkspaceNotConfigured(RuntimeError):
    pass


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    ckpt = spark.sparkContext._jsc.sc().getCheckpointDir()
    return ckpt.get() if ckpt.isDefined() else None


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session configuration.

    Only a single-machine (local master) session without one gets a private
    temporary folder; a cluster session without one is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or _context_checkpoint_dir(spark)
    if not path:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise WorkspaceNotConfigured("set spark.checkpoint.dir to a folder shared by all executors")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loanlens-"))
        path = _context_checkpoint_dir(spark)
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point SparkContext checkpoints (iterative MLlib fits) at the shared folder."""
    path = shared_dir(spark)
    if _context_checkpoint_dir(spark) is None:
        spark.sparkContext.setCheckpointDir(f"{path}/rdd-checkpoints")
    return path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder path under the shared folder for one run of `job`."""
    return f"{shared_dir(spark)}/loanlens/{job}/run-{uuid.uuid4().hex}"
