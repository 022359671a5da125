"""Pairing every row of a large table with every row of a small one, without a cross join.

The small side is copied once per bucket and the large side is hashed into the buckets,
so the pairing runs as an ordinary equi-join that Spark can shuffle or broadcast as it
sees fit; no single task receives the whole large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def pair_with(large: DataFrame, small: DataFrame, key_cols: list[str], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Every combination of a ``large`` row and a ``small`` row.

    ``key_cols`` are columns of ``large`` hashed to pick a bucket; ``small`` is repeated
    in each of the ``buckets`` buckets.
    """
    b = F.pmod(F.xxhash64(*key_cols), F.lit(buckets)).cast("int")
    left = large.withColumn("_bucket", b)
    right = small.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return left.join(right, "_bucket").drop("_bucket")
