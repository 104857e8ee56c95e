"""Spark session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: UTC wall clock for ISO text, adaptive execution for skewed keys
# and runtime join choice, Arrow for the few Python steps, in batches that stay small where texts are long.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "entwine",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the library's settings; the UI stays off."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(SESSION_SETTINGS)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings["spark.ui.enabled"] = "false"
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_SHIPPED: set[str] = set()

# Folders that this process has written with stored().
_STORED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    The package is zipped on the driver and handed to ``addPyFile``, as ``--py-files`` would.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="entwine-pyfiles-"), "entwine.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for root, dirs, files in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the jobs need to a session made elsewhere, and ship the package."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage, as executors do not see each other's disks;
    without it a ``RuntimeError`` is raised. Only a local session gets a fresh local folder.
    """
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not re.fullmatch(r"local(\[(\*|\d+)(,\s*\d+)?\])?", master):
        raise RuntimeError(f"set spark.checkpoint.dir to a shared folder: the master is {master!r}")
    local = tempfile.mkdtemp(prefix="entwine-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder no other run uses, under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = f"{root}/{purpose}-{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def stored(df: DataFrame, purpose: str = "stored") -> DataFrame:
    """Compute a DataFrame once, into a Parquet folder under the shared checkpoint folder.

    Used where one input feeds several later scans, so the source is read and joined once. Lineage
    ends at the files, so a lost executor costs no recomputation, and joins over the result plan
    with its real size. The shuffle files behind it are removed at once, the folder when the
    application ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    _STORED.add(path)
    return spark.read.schema(df.schema).parquet(path)


def discard(*tables: DataFrame) -> None:
    """Remove tables made by :func:`stored` once everything built on them is stored too.

    Other tables are left alone.
    """
    for table in tables:
        spark = table.sparkSession
        names = {file.rsplit("/", 2)[-2] for file in table.inputFiles()}
        for path in [p for p in _STORED if p.rsplit("/", 1)[-1] in names]:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
            _STORED.remove(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and cut its lineage; see :func:`stored`."""
    return stored(df, "materialized")
