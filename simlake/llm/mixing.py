"""Mixing sources to target weights, to the word.

Every row gets a hash-random key. The rows of a source are dealt into ranges of the key and
sorted within each range, so no task sorts a whole source. Prefix sums over the sizes of the
ranges, then over the rows of each range, place every row in its source's random order, and
the source is read up to its exact budget, over again from the start where the budget
exceeds its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simlake.io import materialize

# Ranges of the key are its first twelve bits.
RANGE_SHIFT = 64 - 12
FIRST = Window.unboundedPreceding


def _tag(source: Column) -> Column:
    """A source as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def source_targets(sizes: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Adds ``target`` to a table with one row per source, its ``source_size`` and ``weight``.

    The targets share ``share`` times the sum of all sizes by weight. No source is read more
    than ``max_epochs`` times; what it can't take goes to the others by weight. Sources of
    null or zero weight get nothing.
    """
    everything = Window.partitionBy()
    # Sources fill up in the order of limit over weight. At each one, `level` is what a unit
    # of weight gets if all before it are full and no other is.
    order = everything.orderBy("fills_at", "tag")
    limit, weight = F.col("limit"), F.col("weight")
    level = F.try_divide(
        share * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(order.rowsBetween(FIRST, -1)), F.lit(0.0)),
        F.sum(weight).over(order.rowsBetween(0, Window.unboundedFollowing)))
    return (
        sizes.withColumn("weight", F.greatest(F.coalesce(weight.cast("double"), F.lit(0.0)), F.lit(0.0)))
        .withColumn("limit", F.when(weight > 0, F.col("source_size") * float(max_epochs)).otherwise(0.0))
        .withColumn("fills_at", F.coalesce(F.try_divide(limit, weight), F.lit(0.0)))
        .withColumn("level", level)
        .withColumn("full", F.coalesce(F.col("fills_at") <= F.col("level"), F.lit(True)))
        .withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
        .withColumn("target", F.when(F.col("full"), limit).otherwise(weight * F.col("level")))
        .drop("limit", "fills_at", "level", "full")
    )


def mix_sources(df: DataFrame, key: Column, size: Column, source: Column, weights: DataFrame, share: float = 1.0, max_epochs: float = 1.0, seed: int = 17) -> DataFrame:
    """How much of every row a mix of sources by weight reads.

    ``weights`` has columns ``source`` and ``weight``. ``key`` identifies a row; it and
    ``seed`` alone decide the random order, so a rerun gives the same mix. Adds
    ``source_size``, ``target`` (see ``source_targets``), ``start`` (what comes before the
    row in its source's order) and ``taken``, repeats counted; columns of these names in
    ``df`` are replaced. The taken sizes of each source add up to its rounded target, so the
    last row read may be cut.

    A null or negative size counts as 0, null is a source like any other, and repeated keys
    follow each other. An empty table gives no rows. The rows are stored and sorted, so pass
    ids and join texts afterwards.
    """
    df = df.withColumns({"__key": F.xxhash64(F.lit(seed), key), "__size": F.greatest(F.coalesce(size.cast("long"), F.lit(0)), F.lit(0)), "__tag": _tag(source)})
    added = ["source_size", "target", "start", "taken"]
    inner = ["__key", "__size", "__tag"]
    rows = materialize(df.select(F.struct(*[c for c in df.columns if c not in added + inner]).alias("row"), F.col("__key").alias("key"), F.col("__size").alias("size"), F.col("__tag").alias("tag"))
                       .withColumn("range", F.shiftrightunsigned("key", RANGE_SHIFT)))

    ranges = rows.groupBy("tag", "range").agg(F.sum("size").alias("size"))
    in_source = Window.partitionBy("tag")
    ranges = ranges.select(
        "tag", "range", F.sum("size").over(in_source).alias("source_size"),
        F.coalesce(F.sum("size").over(in_source.orderBy("range").rowsBetween(FIRST, -1)), F.lit(0)).alias("range_start"))
    sizes = rows.groupBy("tag").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy(_tag(F.col("source")).alias("tag")).agg(F.max("weight").alias("weight"))
    targets = source_targets(sizes.join(weights, "tag", "left"), share, max_epochs).select("tag", "target")

    before = F.sum("size").over(Window.partitionBy("tag", "range").orderBy("key", "size").rowsBetween(FIRST, -1))
    budget, whole = F.round("target").cast("long"), F.col("source_size")
    return (
        rows.withColumn("before", F.coalesce(before, F.lit(0)))
        .join(ranges.join(targets, "tag"), ["tag", "range"])
        .withColumn("start", F.col("range_start") + F.col("before"))
        .withColumn("epochs", F.when(whole > 0, F.floor(budget / whole)).otherwise(0))
        .withColumn("last", F.greatest(F.lit(0), F.least("size", budget - F.col("epochs") * whole - F.col("start"))))
        .select("row.*", "source_size", "target", "start", (F.col("epochs") * F.col("size") + F.col("last")).alias("taken"))
    )


def readings(mixed: DataFrame, size: Column) -> DataFrame:
    """One row for each time that the mix reads a row: ``epoch`` from 0, and ``length``, how
    much of the row is read then. ``size`` is the size that the rows were mixed by."""
    size = size.cast("long")
    epochs = F.ceil(F.col("taken") / size)
    return mixed.where("taken > 0").select("*", F.explode(F.sequence(F.lit(0).cast("long"), epochs - 1)).alias("epoch")).withColumn("length", F.least(size, F.col("taken") - F.col("epoch") * size))
