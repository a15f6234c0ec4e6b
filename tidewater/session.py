"""Session construction and the shared work folder.

Jobs that materialise data (staging tables, cleaned tables, stream sinks and
checkpoints) write below the folder named by ``spark.checkpoint.dir``.  On a
cluster that setting must point at shared storage; a local session without it
gets a private temporary folder so that tests and notebooks still work.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "tidewater", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on (UTC clock, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**_DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for materialised data: ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh temporary
    folder is created and registered as the checkpoint folder.  On a cluster a
    missing setting is an error, because a machine-local folder is not visible
    to the executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    folder = tempfile.mkdtemp(prefix="tidewater-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below :func:`work_dir`."""
    return f"{work_dir(spark)}/tidewater/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python file APIs can open the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of ``spark``.

    Grouped pandas functions and streaming state functions run in executor
    Python processes, which import this package.  When it is not installed
    there, a zip of it is added with ``addPyFile`` (once per application), so
    Spark distributes it to every executor.
    """
    sc = spark.sparkContext
    key = "spark.tidewater.shippedFor"
    if spark.conf.get(key, None) == sc.applicationId:
        return
    import zipfile

    package = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="tidewater-pkg-")
    archive = os.path.join(folder, "tidewater.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, names in os.walk(package):
            for name in names:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(archive)
    spark.conf.set(key, sc.applicationId)
