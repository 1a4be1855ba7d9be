"""Where jobs write their tables when the caller names no place."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. Only
    in local mode, and only when it is unset, a fresh private folder is
    created and registered as the session's checkpoint directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
    folder = tempfile.mkdtemp(prefix="tallyhouse-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark).rstrip('/')}/tallyhouse/{job}-{uuid.uuid4().hex[:12]}"


def lasting_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder that every run of ``job`` over ``data_dir`` shares, for jobs that continue earlier loads."""
    key = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark).rstrip('/')}/tallyhouse/{job}-of-{key}"
