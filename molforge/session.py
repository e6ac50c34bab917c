"""Spark session helpers shared by the command line jobs and the tests."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))
_SHIPPED: set[str] = set()


def build_session(master: str | None = None, app_name: str = "molforge",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Start (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins at run time: it broadcasts a side only when its
    measured size is under ``spark.sql.autoBroadcastJoinThreshold``, splits skewed
    shuffle partitions (one assay can hold a tenth of all activities) and coalesces
    small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", os.environ.get("MOLFORGE_DRIVER_MEMORY", "8g"))
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the session's executors, wherever they started.

    Every function that creates Python tasks calls this first. The archive is added once
    per Spark application.
    """
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    folder = tempfile.mkdtemp(prefix="molforge-zip-")
    context.addPyFile(shutil.make_archive(os.path.join(folder, "molforge"), "zip", os.path.dirname(_PACKAGE_DIR), "molforge"))
    _SHIPPED.add(context.applicationId)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster names a folder every executor can reach; it is read from the session and
    only set here when absent, which happens in local runs and tests.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        master = spark.sparkContext.getConf().get("spark.master", "")
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        current = tempfile.mkdtemp(prefix="molforge-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def limit_plan_strings(spark: SparkSession, length: int = 200_000) -> None:
    """Cap the text kept for each plan. Structure plans are deep, and the full text of
    every executed plan would otherwise be built on the driver."""
    if spark.conf.get("spark.sql.maxPlanStringLength", None) in (None, "2147483632", "2147483632b"):
        spark.conf.set("spark.sql.maxPlanStringLength", str(length))
