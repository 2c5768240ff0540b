"""Where jobs keep their outputs, state and checkpoints.

Jobs that write (exports, reports, persistent tables, stream checkpoints)
place their folders under the session's shared checkpoint folder, read from
``spark.checkpoint.dir`` (or the SparkContext's checkpoint directory). On a
cluster that folder must be shared storage; only a local-mode session without
one gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for local runs if missing."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc._jsc.sc().getCheckpointDir().get()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return sc._jsc.sc().getCheckpointDir().get()


def job_folder(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder for one named job under the checkpoint root; ``fresh`` adds a unique suffix."""
    base = posixpath.join(checkpoint_root(spark), "tidyframe", name)
    return posixpath.join(base, uuid.uuid4().hex) if fresh else base
