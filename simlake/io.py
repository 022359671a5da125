"""Reading input tables and locating the shared work folder for stored tables."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from simlake.session import use_safe_settings


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` that lives under ``root`` as ``name.parquet``."""
    use_safe_settings(spark)
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def work_dir(spark: SparkSession) -> str:
    """Shared folder for stored tables and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without that
    setting gets a fresh private folder, so single-machine use keeps working.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="simlake-")
    spark.sparkContext.setCheckpointDir(d)
    return d


def store_path(spark: SparkSession, job: str, source_root: str, *settings: object) -> str:
    """Folder for the stored tables of ``job`` run over the input at ``source_root``.

    Each input location, with each choice of the job's ``settings``, gets its own folder,
    so rerunning a job over the same input resumes from what it stored before.
    """
    identity = repr((os.path.abspath(source_root), *settings))
    tag = hashlib.sha1(identity.encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/simlake/{job}/{tag}"


def _status(spark: SparkSession, path: str):
    """File status of ``path``, None if nothing is there."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p) if fs.exists(p) else None


def stream_store(spark: SparkSession, job: str, root: str, name: str, *settings: object) -> str:
    """Folder for the stored tables of a streaming ``job`` over table ``name`` under ``root``.

    A landing folder grows, and the job goes on where it stopped. A table stored as one
    file is another input once the file is replaced, and starts anew.
    """
    found = _status(spark, os.path.join(root, f"{name}.parquet"))
    one_file = found is not None and not found.isDirectory()
    version = (found.getLen(), found.getModificationTime()) if one_file else ()
    return store_path(spark, job, root, *version, *settings)


def stream_source(spark: SparkSession, root: str, name: str) -> str:
    """Path to read table ``name`` under ``root`` as a file stream.

    A landing folder ``name.parquet/`` is streamed as it is; a table stored as one file
    is addressed through a glob that matches only that file, since the file stream
    source lists folders or globs.
    """
    use_safe_settings(spark)
    path = os.path.join(root, f"{name}.parquet")
    found = _status(spark, path)
    if found is not None and found.isDirectory():
        return path
    return path[:-1] + "[" + path[-1] + "]"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and continue from the
    stored copy.

    Used for intermediate tables that several parts of one job read: they are computed
    once, the plan of every reader stays small, and a lost executor recomputes from the
    stored copy rather than from the raw input. Each call writes a new folder.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/simlake/intermediate/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
