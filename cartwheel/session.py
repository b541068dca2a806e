"""Spark session settings and shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI casts (overflow is an error), zone-less
# calendar arithmetic, adaptive execution with skew splitting (also where a
# split needs an extra shuffle downstream, which is paid only when a key is
# hot), and Parquet timestamps read as timestamp_ntz.
SESSION_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cartwheel", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`SESSION_SETTINGS` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in SESSION_SETTINGS.items():
        builder = builder.config(k, v)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    for k, v in SESSION_SETTINGS.items():
        if k != "spark.ui.enabled":
            spark.conf.set(k, v)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs.

    This is ``spark.checkpoint.dir`` as the cluster sets it. Only when it is
    unset (a local session, a test) is a private folder made and registered.
    """
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(conf_dir)
        return conf_dir
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.removeprefix("file:"))
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="cartwheel-")
    sc.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under :func:`shared_dir` for one run of a job."""
    base = shared_dir(spark).removeprefix("file:")
    path = os.path.join(base, "cartwheel-runs", f"{label}-{uuid.uuid4().hex[:12]}")
    if "://" not in base:
        os.makedirs(path, exist_ok=True)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    shared_dir(spark)
