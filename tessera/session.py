"""Session settings and the shared work folder used for written tables."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Settings the library relies on: UTC wall clock, ANSI semantics, adaptive execution.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Wide typed rows (100+ derived columns) make constraint inference blow up in
    # the optimizer; filters are pushed explicitly instead.
    "spark.sql.constraintPropagation.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tessera",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(SESSION_SETTINGS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    settings.setdefault("spark.driver.memory", "8g")
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings cannot change on a running session
            pass


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written tables, stages and stream progress live below it.  When the setting is
    unset and Spark runs in local mode (tests, a laptop), a fresh folder is created
    and registered; on a cluster an unset setting is an error, because a
    machine-local folder is not visible to other executors.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="tessera-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each action inside as soon as it ends, for actions that write their rows.

    Otherwise they stay on the executors' disks until the driver happens to collect garbage.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Send this package to the executors, so that Python tasks can import it anywhere."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = os.path.dirname(os.path.abspath(__file__))
        archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="tessera-"), "tessera"), "zip",
                                      os.path.dirname(package), os.path.basename(package))
        context.addPyFile(archive)
        _shipped.add(context.applicationId)
