"""Session conventions shared by all jobs.

Every job works on instants (``TimestampType``) and derives local wall time per area
with an explicit zone, so the session zone must be UTC for the zone helpers in
``gridsight.functions.clock`` to be exact.  Jobs call :func:`use_utc` on entry.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC (local calendars are computed with explicit zones)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints.

    It is ``spark.checkpoint.dir`` when the session names one.  Only a local-mode session
    without that setting gets a fresh folder under the system temp directory, which it
    then records as its checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="gridsight-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def output_root(spark: SparkSession) -> str:
    """The lasting folder for written tables and models: ``gridsight`` in the session's warehouse."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/gridsight"


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder in the warehouse for one run's written tables."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def delete_checkpoint(spark: SparkSession, rdd: RDD | None) -> None:
    """Delete the files of a checkpointed RDD that nothing reads any more."""
    if rdd and (path := rdd.getCheckpointFile()):
        fs, at = _file_system(spark, path)
        fs.delete(at, True)


@contextmanager
def rows_per_batch(spark: SparkSession, most: int) -> Iterator[None]:
    """Queries run inside hand Python functions at most ``most`` rows at a time.

    Spark and its Python workers both hold a batch, so its size matters where rows carry long texts.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(most, int(before)) if int(before) > 0 else most))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system of a path, and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, at = _file_system(spark, path)
    return fs.exists(at)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file rather than a folder."""
    fs, at = _file_system(spark, path)
    return fs.exists(at) and fs.getFileStatus(at).isFile()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it doesn't exist."""
    fs, at = _file_system(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(at)] if fs.exists(at) else []


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears whole under its name; fail if there is one already."""
    fs, at = _file_system(spark, path)
    if fs.exists(at):
        raise FileExistsError(path)
    _, draft = _file_system(spark, f"{path}.{uuid.uuid4().hex}.draft")
    out = fs.create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(draft, at):
        raise FileExistsError(path)
