"""Uniformly random shards of exact size.

How many rows each input partition sends to each shard is drawn first, from the exact
(hypergeometric) law that a full random permutation would follow. Every partition then
shuffles its own rows and cuts them by those counts, the rows are exchanged once, and
every shard shuffles what it received. The result is a uniform permutation, and shard
sizes differ by at most one row.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_SORT = 1_000_000
BROADCAST_BYTES = 64 << 20


def _hypergeometric_large(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """One hypergeometric draw for populations beyond numpy's limit of 1e9: weights
    around the mode from the exact ratio of neighbouring probabilities."""
    total = good + bad
    low, high = max(0, sample - bad), min(good, sample)
    mode = min(high, max(low, (good + 1) * (sample + 1) // (total + 2)))
    spread = int(40 + 12 * (sample * (good / total) * (bad / total)) ** 0.5)
    up = np.arange(mode, min(high, mode + spread), dtype=float)
    down = np.arange(mode, max(low, mode - spread), -1, dtype=float)
    rise = np.cumprod((good - up) * (sample - up) / ((up + 1) * (bad - sample + up + 1)))
    fall = np.cumprod(down * (bad - sample + down) / ((good - down + 1) * (sample - down + 1)))
    cumulative = np.cumsum(np.concatenate([fall[::-1], [1.0], rise]))
    return mode - len(fall) + int(np.searchsorted(cumulative, rng.random() * cumulative[-1], side="right"))


def _hypergeometric(rng: np.random.Generator, good: np.ndarray, bad: np.ndarray, sample: np.ndarray) -> np.ndarray:
    out = np.zeros(len(good), np.int64)
    small = (good < 10**9) & (bad < 10**9) & (sample < 10**9)
    out[small] = rng.hypergeometric(good[small], bad[small], sample[small])
    for i in np.flatnonzero(~small):
        out[i] = _hypergeometric_large(rng, int(good[i]), int(bad[i]), int(sample[i]))
    return out


def communication_matrix(partition_sizes: list[int], shard_sizes: list[int], seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard, with exactly these row and column
    sums, as a uniform permutation would send them.

    The partitions are halved again and again; at each halving all nodes of a level draw
    together how much of each shard their first half fills.
    """
    rng = np.random.default_rng(seed)
    ends = np.concatenate([[0], np.cumsum(np.asarray(partition_sizes, np.int64))])
    matrix = np.zeros((len(partition_sizes), len(shard_sizes)), np.int64)
    low, high = np.array([0]), np.array([len(partition_sizes)])
    room = np.asarray([shard_sizes], np.int64)
    while len(low):
        leaf = high - low == 1
        matrix[low[leaf]] = room[leaf]
        low, high, room = low[~leaf], high[~leaf], room[~leaf]
        middle = (low + high) // 2
        left, rest = np.zeros_like(room), room.sum(axis=1)
        sample = ends[middle] - ends[low]
        for s in range(room.shape[1]):
            rest = rest - room[:, s]
            left[:, s] = _hypergeometric(rng, room[:, s], rest, sample)
            sample = sample - left[:, s]
        low, high = np.concatenate([low, middle]), np.concatenate([middle, high])
        room = np.concatenate([left, room - left])
    return matrix


def _content_hash(row: str, df: DataFrame, seed: int) -> Column:
    """A pseudo-random key of the row's content; only wholly equal rows tie."""
    hashable = [f.name for f in df.schema.fields if not re.search("map|variant", f.dataType.simpleString())]
    return F.xxhash64(F.lit(seed), *[F.col(row).getField(name) for name in hashable])


def shard_rows(df: DataFrame, n_shards: int, seed: int = 17) -> DataFrame:
    """Deal the rows of ``df`` uniformly at random into shards 0 to ``n_shards`` - 1.

    Adds ``shard`` (int) and ``slot`` (long, gapless from 0 in each shard, the row's place
    in the shard's random order); columns of these names in ``df`` are replaced. Shard
    sizes differ by at most one. Nulls and repeated rows are dealt like any others; an
    empty table gives no rows, and with fewer rows than shards some shards stay empty.

    The rows are checkpointed first: what is counted per partition is then what is dealt,
    also when a lost executor makes Spark compute a partition again.
    """
    spark = df.sparkSession
    df = df.drop("shard", "slot")
    rows = df.select(F.struct("*").alias("row"), F.spark_partition_id().alias("part")).checkpoint()
    counts = {r["part"]: r["rows"] for r in rows.groupBy("part").agg(F.count("*").alias("rows")).collect()}
    total = sum(counts.values())
    if not total:
        return df.select("*", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    sizes = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    parts = sorted(counts)
    matrix = communication_matrix([counts[p] for p in parts], sizes, seed)
    cuts = spark.createDataFrame(list(zip(parts, np.cumsum(matrix, axis=1).tolist(), strict=True)), "part int, cuts array<bigint>")
    if matrix.nbytes <= BROADCAST_BYTES:
        cuts = F.broadcast(cuts)

    # A shard is sorted in several ranges of its random order, so no task sorts a whole shard.
    n_ranges = 8 + total // n_shards // ROWS_PER_SORT
    dealt = (
        rows.withColumn("key", _content_hash("row", df, seed))
        .sortWithinPartitions("key")
        .withColumn("place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
        .join(cuts, "part")
        .withColumn("shard", F.size(F.filter("cuts", lambda end: end <= F.col("place"))).cast("int"))
        .withColumn("key", F.xxhash64(F.lit(seed + 1), "key", "place", "part"))
        .withColumn("range", F.pmod(F.shiftright("key", 20), F.lit(n_ranges)))
        .select("row", "shard", "range", "key")
    )
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "range").agg(F.count("*").alias("rows"))
    starts = starts.select("shard", "range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    return (
        dealt.withColumn("rank", F.row_number().over(Window.partitionBy("shard", "range").orderBy("key")))
        .join(starts, ["shard", "range"])
        .select("row.*", "shard", (F.col("start") + F.col("rank") - 1).alias("slot"))
    )
