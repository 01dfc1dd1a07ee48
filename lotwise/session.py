"""Spark session settings and the shared folder for job outputs."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC time, adaptive execution (runtime
# coalescing, skew splitting and size-checked broadcast of small join sides).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "lotwise", master: str | None = None, **conf: str) -> SparkSession:
    """Get or create a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


_FALLBACK_ROOTS: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The folder all executors share for outputs and checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. A local session that names
    none gets one fresh local folder; on a cluster each executor would write to
    its own disk, so there a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        key = id(spark.sparkContext)
        if key not in _FALLBACK_ROOTS:
            _FALLBACK_ROOTS[key] = tempfile.mkdtemp(prefix="lotwise-")
        root = _FALLBACK_ROOTS[key]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_output_folder(spark: SparkSession, name: str) -> str:
    """A folder path under the shared root that does not exist yet."""
    return os.path.join(shared_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
