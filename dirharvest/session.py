"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, AQE (coalescing and skew-join splitting), Arrow transfer.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A small shuffle still spreads over every core: the Python page readers after it cost far more per
    # byte than JVM stages. Large shuffles are still sized by the advisory partition size.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.speculation": "false",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "dirharvest", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with ``SESSION_SETTINGS`` (plus ``extra``); ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs: ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode, a fresh folder under the system temp folder is taken
    and set as the checkpoint folder; on a cluster an unset value is an error, since a machine-local
    folder would not be seen by the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="run-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def output_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` inside the shared folder."""
    return os.path.join(shared_dir(spark), "dirharvest", f"{job}-{uuid.uuid4().hex[:12]}")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors' Python workers (once per session).

    The package is zipped into the shared folder and added with ``addPyFile``; a cluster where the package
    is installed on every node can skip this.
    """
    if spark.conf.get("spark.dirharvest.shipped", "false") == "true":
        return
    import zipfile

    package_root = os.path.dirname(os.path.abspath(__file__))
    shared = shared_dir(spark)
    if shared.startswith("file:"):
        shared = shared[len("file:"):]
    if "://" in shared:
        # a remote shared folder: build the archive on the driver; addPyFile distributes it
        shared = tempfile.mkdtemp(prefix="run-")
    target = os.path.join(shared, "dirharvest", f"package-{uuid.uuid4().hex[:12]}.zip")
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, dirs, files in os.walk(package_root):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(folder, name)
                    archive.write(path, os.path.relpath(path, os.path.dirname(package_root)))
    spark.sparkContext.addPyFile(target)
    spark.conf.set("spark.dirharvest.shipped", "true")
