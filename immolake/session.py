"""Spark session defaults and the shared working folder.

Jobs that write (staging, snapshots, exports) or cut lineage need a folder every
executor can reach.  On a cluster that is ``spark.checkpoint.dir``; a job never
picks a machine-local folder on its own.  Only a local session without the
setting gets a fresh folder under the system temp directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.immolake.warehouse"


def build_session(master: str | None = None, app_name: str = "immolake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the operators assume: UTC, AQE, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir``.

    When the setting is absent (a local session, as in tests) a fresh folder is
    created and registered as the checkpoint directory.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="immolake-")
        spark.conf.set("spark.checkpoint.dir", path)
    try:
        sc = spark.sparkContext
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
    except Exception:
        pass
    return path


def warehouse_dir(spark: SparkSession) -> str:
    """Root of the listing warehouse: ``spark.immolake.warehouse`` if set, else a
    new folder below the shared folder, fixed for the rest of the session."""
    path = spark.conf.get(WAREHOUSE_CONF, None)
    if not path:
        path = os.path.join(shared_dir(spark), f"warehouse-{uuid.uuid4().hex[:12]}")
        spark.conf.set(WAREHOUSE_CONF, path)
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder below the warehouse for one job run."""
    return os.path.join(warehouse_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
