"""Session settings and the shared work folder.

All timestamps of the fleet are UTC, so every job pins the session time zone.
Jobs that write (bundles, new table versions, stream checkpoints, lineage cuts)
write below the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "fleetshift",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings a job depends on in an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    It is read from the session; a job never invents one, because a folder
    local to one machine is not visible to the executors of a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session (tests, a laptop) has no shared folder to
        # name; its executors all see the local disk, so a fresh folder works.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors")
    return root.rstrip("/")


def work_path(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of one job, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/fleetshift/{job}/{run_id or uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the context its checkpoint folder so ``DataFrame.checkpoint`` works."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/rdd")


_SHIPPED: set[int] = set()


def ship_code(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for pandas functions).

    Zips the package once per session on the driver and adds it with
    ``addPyFile``; Spark serves the archive to every executor.
    """
    import os
    import zipfile

    key = id(spark.sparkContext)
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="fleetshift-code-"), "fleetshift.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)
