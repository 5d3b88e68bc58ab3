"""Where jobs that write put their output.

Jobs that land tables, write CSV or keep streaming progress need a folder that
every executor and the driver can reach. They use the folder the cluster names
in ``spark.checkpoint.dir``; only a local session (tests, a laptop) falls back
to a fresh temporary folder when none is set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output of this session."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="tripwise-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    return base.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder (not yet created)."""
    return f"{shared_dir(spark)}/tripwise/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable (see ``shared_dir``)."""
    shared_dir(spark)
