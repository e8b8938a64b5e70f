"""Where jobs keep checkpoints, state and output tables.

Everything lives under the session's ``spark.checkpoint.dir``, the shared
folder every executor can reach.  Only a local-mode session without that
setting gets a fresh private folder (as in tests); on a cluster the setting
is required, since a machine-local folder would not survive a lost executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get(_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{_KEY} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="fxflow-")
        spark.conf.set(_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` (state, checkpoints, tables)."""
    return f"{checkpoint_root(spark)}/fxflow/{job}/{uuid.uuid4().hex}"
