"""Exact nearest neighbours of many queries by a block matrix join.

Queries and candidates are cut into tiles, and every query tile meets every candidate tile
in one task. There a product of int8 codes gives each distance together with a bound on
its error; only pairs whose smallest possible distance can still reach the query's k
nearest are computed again from the original vectors. Heaps keep each tile's k nearest
and merge them over the tiles.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_ROWS = 16_384
CHUNK = 512


def quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes (as float32, whose products of them are exact), the scale of each row and
    the length of what rounding left out."""
    scale = np.abs(x).max(axis=1) / 127
    codes = np.rint(x / scale[:, None])
    return codes.astype(np.float32), scale, np.linalg.norm(x - codes * scale[:, None], axis=1)


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[int, list[float], list[int]]]:
    """For each query the k nearest of the tile (distance, then id), without its own row."""
    codes, scale, lost = quantise(vectors)
    length = np.linalg.norm(vectors, axis=1)
    dims = 1000  # up to so many dimensions float32 sums products of int8 codes exactly
    for start in range(0, len(query_ids), CHUNK):
        own, q = query_ids[start : start + CHUNK], queries[start : start + CHUNK]
        q_codes, q_scale, q_lost = quantise(q)
        q_length = np.linalg.norm(q, axis=1)
        product = np.zeros((len(q), len(ids)))
        for d in range(0, q.shape[1], dims):
            product += q_codes[:, d : d + dims] @ codes[:, d : d + dims].T
        product *= q_scale[:, None] * scale
        square = q_length[:, None] ** 2 + length**2
        bound = 2 * (q_length[:, None] * lost + q_lost[:, None] * (length + lost)) + 1e-9 * square
        low, high = square - 2 * product - bound, square - 2 * product + bound
        own_row = own[:, None] == ids
        high[own_row] = low[own_row] = np.inf
        reach = np.partition(high, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        for i in range(len(q)):
            near = np.flatnonzero((low[i] <= reach[i]) & ~own_row[i])
            if len(near):
                exact = np.sqrt(((vectors[near] - q[i]) ** 2).sum(axis=1))
                best = heapq.nsmallest(k, zip(exact.tolist(), ids[near].tolist(), strict=True))
                yield int(own[i]), [b[0] for b in best], [b[1] for b in best]


def usable(vector: Column) -> Column:
    """Neither null nor zero nor holding a null, NaN or infinite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 10, tile_rows: int = TILE_ROWS) -> DataFrame:
    """The ``k`` nearest candidates of every query by Euclidean distance.

    Both tables have ``id`` (long) and ``vector`` (array of numbers). Returns ``query_id``,
    ``rank`` (from 1), ``id`` and ``distance``, ties by smaller id; all candidates where
    there are fewer than ``k``. A candidate with the query's own id isn't one of its
    neighbours, vectors of another length aren't compared, and rows with a null id or an
    unusable vector take no part. Queries with repeated ids give one result.
    """
    def clean(df: DataFrame) -> DataFrame:
        vector = F.col("vector").cast("array<double>")
        return df.select(F.col("id").cast("long").alias("id"), vector.alias("vector"), F.size("vector").alias("dims")).where(F.col("id").isNotNull() & usable(vector))

    queries, candidates = clean(queries).dropDuplicates(["id"]), clean(candidates)
    n_stripes = math.ceil(max(1, queries.count()) / tile_rows)
    n_tiles = math.ceil(max(1, candidates.count()) / tile_rows)

    def spread(own: int, own_name: str, other: int, other_name: str, df: DataFrame) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.lit(own)).cast("int").alias(own_name)
        return df.select("*", mine, F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(other_name))

    def meet(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(q) and len(c):
            found = list(nearest_in_tile(q["id"].to_numpy(), np.stack(q["vector"].to_numpy()), c["id"].to_numpy(), np.stack(c["vector"].to_numpy()), k))
        return pd.DataFrame(found, columns=["query_id", "distances", "ids"])

    def merge(lists: pd.DataFrame) -> pd.DataFrame:
        runs = [zip(d, i, strict=True) for d, i in zip(lists["distances"], lists["ids"], strict=True)]
        best = [x for x, _ in zip(heapq.merge(*runs), range(k))]
        return pd.DataFrame({"query_id": lists["query_id"].iloc[0], "rank": range(1, len(best) + 1), "id": [b[1] for b in best], "distance": [b[0] for b in best]})

    grid = ["dims", "stripe", "tile"]
    left = spread(n_stripes, "stripe", n_tiles, "tile", queries).groupBy(*grid)
    right = spread(n_tiles, "tile", n_stripes, "stripe", candidates).groupBy(*grid)
    tops = left.cogroup(right).applyInPandas(meet, "query_id long, distances array<double>, ids array<long>")
    return tops.groupBy("query_id").applyInPandas(merge, "query_id long, rank int, id long, distance double")
