"""Session helpers: where jobs write their outputs and checkpoints.

Jobs write reports, quarantines and checkpoints under the shared folder that the
cluster names in ``spark.checkpoint.dir``.  On a local session without that setting
a fresh temporary folder is taken and registered, so tests and notebooks work out
of the box; on a cluster the setting is required.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for outputs and checkpoints, registering one if unset locally."""
    sc = spark.sparkContext
    configured = spark.conf.get(_CONF_KEY, None) or sc.getConf().get(_CONF_KEY, None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-"))
    return sc.getCheckpointDir().rstrip("/")


def input_tag(path: str) -> str:
    """Short stable tag of an input location, so outputs of different inputs never mix."""
    return hashlib.sha1(os.path.abspath(path).encode()).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Output folder of one job over one input location: ``<shared>/quarry/<job>/<tag>``."""
    return f"{shared_dir(spark)}/quarry/{job}/{input_tag(tables_dir)}"
