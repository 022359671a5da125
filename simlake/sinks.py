"""Resumable result stores: append only the keys a store does not hold yet.

A rerun over the same input writes no rows, and stored rows are never rewritten, so a
sweep can be resumed or repeated safely. A lock file next to the data keeps a second
writer out while one is appending.
"""

from __future__ import annotations

import threading
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LOCK_PREFIX = "_writer-"
# A writer renews its lock several times in this span. A lock that is older belongs to a
# writer that died, and no longer blocks.
LOCK_TTL_S = 600


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


@contextmanager
def single_writer(spark: SparkSession, path: str, ttl_s: float = LOCK_TTL_S):
    """Hold an exclusive lock file under ``path`` for the duration of a write.

    Each application writes its own lock file and renews its time as long as the write
    lasts; a live lock of another application refuses the write, one older than ``ttl_s``
    is ignored (and left in place).
    """
    fs, root, jvm = _fs(spark, path)
    fs.mkdirs(root)
    me = f"{LOCK_PREFIX}{spark.sparkContext.applicationId}.lock"

    def others():
        now_ms = jvm.java.lang.System.currentTimeMillis()
        return [st.getPath().getName() for st in fs.listStatus(root)
                if st.getPath().getName().startswith(LOCK_PREFIX) and st.getPath().getName() != me
                and now_ms - st.getModificationTime() < ttl_s * 1000]

    if others():
        raise RuntimeError(f"another writer holds {path}/{others()[0]}")
    lock = jvm.org.apache.hadoop.fs.Path(root, me)
    if not fs.createNewFile(lock):
        raise RuntimeError(f"this application already writes to {path}")
    if others():
        # Two writers started together; both step back rather than write at once.
        fs.delete(lock, False)
        raise RuntimeError(f"another writer started on {path}")
    done = threading.Event()

    def renew():
        while not done.wait(ttl_s / 4):
            fs.setTimes(lock, jvm.java.lang.System.currentTimeMillis(), -1)

    renewal = threading.Thread(target=renew, daemon=True)
    renewal.start()
    try:
        yield
    finally:
        done.set()
        renewal.join()
        fs.delete(lock, False)


def stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows stored at ``path`` (none if nothing was written yet), read with ``schema``."""
    fs, root, _ = _fs(spark, path)
    has_data = fs.exists(root) and any(
        not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(root))
    if not has_data:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def append_new(spark: SparkSession, df: DataFrame, path: str, keys: list[str], partition_by: str) -> DataFrame:
    """Append the rows of ``df`` whose ``keys`` are not stored at ``path`` yet, partitioned
    by ``partition_by``; return the whole store afterwards in ``df``'s column order."""
    schema = df.schema
    with single_writer(spark, path):
        have = stored(spark, path, schema).select(*keys)
        new = df.join(have, keys, "left_anti")
        new.write.mode("append").partitionBy(partition_by).parquet(path)
    return stored(spark, path, schema).select(*df.columns)
