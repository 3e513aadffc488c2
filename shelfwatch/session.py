"""Where jobs keep intermediate and published files.

Lineage is cut with reliable checkpoints in the folder the cluster names in
``spark.checkpoint.dir``.  Published datasets go under ``shelfwatch.output.dir``
when it is set, else under the checkpoint folder.  Only a local-mode session
without either setting gets a private scratch folder, because there the local
disk is the only disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "shelfwatch.output.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder, registered with the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="shelfwatch-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Root folder for published datasets (exports, alerts, archives, tables)."""
    configured = _conf(spark, OUTPUT_DIR_KEY)
    if configured:
        return configured.rstrip("/")
    root = checkpoint_dir(spark).rstrip("/") + "/shelfwatch-output"
    spark.conf.set(OUTPUT_DIR_KEY, root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the output root for one run of one job."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


def session_time_zone(spark: SparkSession | None = None) -> str:
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return "UTC"
    return spark.conf.get("spark.sql.session.timeZone", "UTC") or "UTC"
