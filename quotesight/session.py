"""Session helpers: the shared working folder jobs write to.

Streaming checkpoints, published batches and backfilled tables must live in a
folder every executor and a restarted driver can reach. The cluster names it
in ``spark.checkpoint.dir``; jobs take sub-folders of it. Only a local session
without that setting gets a fresh temporary folder, so unit tests run
anywhere.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _configured_dir(spark: SparkSession) -> str | None:
    for getter in (
        lambda: spark.conf.get("spark.checkpoint.dir", None),
        lambda: spark.sparkContext.getConf().get("spark.checkpoint.dir"),
        lambda: spark.sparkContext.getCheckpointDir(),
    ):
        try:
            value = getter()
        except Exception:
            value = None
        if value:
            return str(value)
    return None


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Raises on a cluster session that has none configured, because a
    machine-local folder would not survive the loss of an executor or driver.
    """
    configured = _configured_dir(spark)
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="quotesight-")
    try:
        spark.sparkContext.setCheckpointDir(local)
    except Exception:
        spark.conf.set("spark.checkpoint.dir", local)
    return local


def _is_local(spark: SparkSession) -> bool:
    try:
        master = spark.sparkContext.master
    except Exception:
        master = spark.conf.get("spark.master", "") or ""
    return str(master).startswith("local")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/quotesight/{job}-{uuid.uuid4().hex[:12]}"
