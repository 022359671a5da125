"""Per-run tables kept current by micro-batches, written as immutable versions.

Each micro-batch writes the rows it recomputed into its own ``batch_id=<n>`` folder
(hash-partitioned by run) and records which runs it touched. The current table is,
for every run, the rows of the last batch that touched it, so a run whose new rows
are fewer, or none, replaces its old rows completely. Rewriting a batch folder after a
restart gives the same folder, so replays are harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from simlake.sinks import stored

RUN_BUCKETS = 64
TOUCHED = "touched"


def run_bucket(key: str = "run_id") -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(RUN_BUCKETS)).cast("int")


def write_version(df: DataFrame, table: str, batch_id: int, by: str | None = None) -> DataFrame:
    """Write ``df`` as version ``batch_id`` of ``table`` and return the stored rows.

    ``by`` splits the version into folders by a fixed hash bucket of that key column, so
    readers that look up given keys read only their buckets; small derived tables are
    written as they come.
    """
    path = f"{table}/batch_id={batch_id}"
    if by:
        # A bucket with one very long run is split over several tasks.
        (df.withColumn("run_bucket", run_bucket(by)).hint("rebalance", F.col("run_bucket"))
         .write.mode("overwrite").partitionBy("run_bucket").parquet(path))
    else:
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mark_touched(keys: DataFrame, store: str, batch_id: int, name: str = TOUCHED) -> DataFrame:
    """Record the keys (runs, or runs and sessions) recomputed by batch ``batch_id``."""
    return write_version(keys.distinct(), f"{store}/{name}", batch_id)


def versions(spark: SparkSession, table: str, schema: StructType, keep_bucket: bool = False) -> DataFrame:
    """All stored versions of ``table`` with their batch_id (and run_bucket if asked,
    for filters that should prune folders)."""
    full = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    if keep_bucket:
        full = full.add("run_bucket", IntegerType())
    rows = stored(spark, table, full)
    return rows if keep_bucket else rows.drop("run_bucket")


def versions_of(spark: SparkSession, table: str, schema: StructType, marks: DataFrame, by: str | None = None) -> DataFrame:
    """Stored rows of ``table`` with their batch_id, from the folders alone that ``marks``
    (keys with the batch_id that stored them) name. Other folders aren't even listed, so
    a batch costs what its own runs hold, however much is stored. ``by`` is the key that
    splits the table's versions, if one does."""
    full = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    folder = F.concat(F.lit("batch_id="), "batch_id", *([F.lit("/run_bucket="), run_bucket(by)] if by else []))
    paths = [f"{table}/{r[0]}" for r in marks.select(folder).distinct().collect()]
    if not paths:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", table).parquet(*paths).select(*full.fieldNames())


def current(spark: SparkSession, store: str, table: str, schema: StructType, below: int | None = None,
            keys: tuple[str, ...] = ("run_id",), touched: str = TOUCHED, runs: DataFrame | None = None) -> DataFrame:
    """Rows of ``table`` from the last batch that touched each key (a run, or a run's
    session), counting only batches before ``below``; with ``runs``, only of these."""
    key_schema = StructType([StructField(k, schema[k].dataType) for k in keys])
    marks = versions(spark, f"{store}/{touched}", key_schema)
    if runs is not None:
        marks = marks.join(runs, "run_id", "left_semi")
    rows = versions(spark, f"{store}/{table}", schema) if runs is None else versions_of(spark, f"{store}/{table}", schema, marks)
    if below is not None:
        marks = marks.filter(F.col("batch_id") < below)
        rows = rows.filter(F.col("batch_id") < below)
    last = marks.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, [*keys, "batch_id"], "left_semi").drop("batch_id")
