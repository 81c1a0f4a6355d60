"""Session settings and shared storage locations for the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Every job reads and writes zone-less wall clocks and UTC instants; months,
    dates and formatted times are only well defined when the session zone is UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context). Only a local-mode session without one gets a fresh temporary folder,
    as in tests; a cluster session without one is an error, since a machine-local
    folder would not survive the loss of an executor. A session without a context
    object (Spark Connect) must name the folder in its configuration.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        return configured.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="opsledger-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def checkpointed(frame: DataFrame) -> DataFrame:
    """``frame`` computed now and kept in the shared folder, free of the plan that made it."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/opsledger/{name}/{uuid.uuid4().hex}"
