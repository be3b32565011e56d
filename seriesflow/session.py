"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "seriesflow", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session with AQE on, the UI off and UTC time."""
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    On a cluster this setting names storage every executor can reach, and it
    must be set. In a local run without it a fresh local folder is created.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="seriesflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job` under the shared checkpoint root."""
    root = checkpoint_root(spark)
    path = os.path.join(root, "work", f"{job}-{uuid.uuid4().hex[:12]}")
    _file_system(spark, path).mkdirs(_hadoop_path(spark, path))
    return path


def job_dir(spark: SparkSession, job: str) -> str:
    """A stable folder for `job` under the checkpoint root, reused across runs
    so that a job can resume from what an earlier run completed."""
    root = checkpoint_root(spark)
    path = os.path.join(root, "jobs", job)
    _file_system(spark, path).mkdirs(_hadoop_path(spark, path))
    return path


def _hadoop_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _file_system(spark: SparkSession, path: str):
    return _hadoop_path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists on whatever file system it names."""
    return bool(_file_system(spark, path).exists(_hadoop_path(spark, path)))


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Leaves a mark in `folder` once everything in it has been written."""
    path = os.path.join(folder, "_COMPLETE")
    _file_system(spark, path).create(_hadoop_path(spark, path), True).close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether `mark_complete` was reached for `folder`."""
    return path_exists(spark, os.path.join(folder, "_COMPLETE"))


def table_identity(spark: SparkSession, path: str) -> str:
    """The names, sizes and times of a table's files, which change with its data."""
    files = _file_system(spark, path).listFiles(_hadoop_path(spark, path), True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}")
    return "|".join(sorted(found))
