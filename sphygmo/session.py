"""Session construction and the shared work folder used to cut lineage."""

from __future__ import annotations

import logging
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "sphygmo") -> SparkSession:
    """Create (or reuse) a session configured for this library.

    On a cluster, pass the cluster's master and leave ``spark.checkpoint.dir``
    to the cluster configuration; the local defaults here suit tests and
    single-machine runs.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session. Where it is unset, a
    local session gets a private folder; a cluster session raises, because a
    folder of the driver's machine is out of its executors' reach.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = context._jsc.sc().getCheckpointDir()
        root = current.get() if current.isDefined() else None
    if not root:
        if not re.match(r"local(\[|$)", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="sphygmo-work-")
        log.warning("spark.checkpoint.dir is unset; using %s", root)
    if not context._jsc.sc().getCheckpointDir().isDefined():
        context.setCheckpointDir(root)
    return root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared work folder once and go on from that copy."""
    work_root(df.sparkSession)
    return df.checkpoint()


def _located(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists in the file system that Spark reads it from."""
    system, where = _located(spark, path)
    return system.exists(where)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path is a single file there."""
    system, where = _located(spark, path)
    return system.exists(where) and system.getFileStatus(where).isFile()


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the work root for one run of one job."""
    return os.path.join(work_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a table in the work area and go on from there. Unlike
    :func:`cut_lineage`, later steps read only the columns that they use."""
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
