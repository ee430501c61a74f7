"""Session settings and the shared work folder.

Jobs that cut lineage, write intermediate tables, save models or keep
streaming checkpoints do so under the folder the cluster names in
``spark.checkpoint.dir``. On a cluster that folder must be shared storage
(HDFS, object store); on a local master, where nothing may be set, a fresh
scratch folder is created and registered once.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
_made: list[str] = []


def build_session(app_name: str = "labelscope", master: str | None = None, partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, UI off.

    The number of shuffle partitions is left to the cluster unless given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(partitions))
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session. Only when it is unset on
    a local master does this create a scratch folder and register it, so a
    cluster job never falls back to a machine-local path.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running this job on a cluster")
        root = tempfile.mkdtemp(prefix="labelscope-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing path under the checkpoint root, named for its use."""
    path = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    _made.append(path)
    return path


def remove_fresh_folders(spark: SparkSession) -> None:
    """Delete every folder that ``fresh_folder`` named in this process, once results no longer read them."""
    while _made:
        path = spark._jvm.org.apache.hadoop.fs.Path(_made.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def lasting_root(spark: SparkSession) -> str:
    """The shared folder as configured: unlike ``checkpoint_root``, the same for every application."""
    return (spark.conf.get(CHECKPOINT_KEY, None) or checkpoint_root(spark)).rstrip("/")
