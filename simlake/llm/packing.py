"""Pack documents into training sequences of one length.

Every document goes into the fullest sequence that still has room for it and holds neither
its source nor a copy of it, so no sequence is dominated by one site or one text.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CAPACITY = 8192
GROUP_CHARS = 64_000_000


def best_fit(lengths: list[int], sources: list, clusters: list, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place every item: (item, start in the item, size, bin, offset in the bin).

    Items longer than a bin fill whole bins first; what remains is placed by best fit,
    items of the most frequent source first and then longest first. Bins are ordered by
    the room left, and each carries bitmaps of its sources and clusters: the search goes on
    to the next roomier bin until one has neither. A null source or cluster has no conflicts.
    """
    placed, rests, n_bins = [], [], 0
    frequency = {"source": Counter(sources), "cluster": Counter(clusters)}
    bits: dict[tuple[str, object], int] = {}

    def bit(kind: str, value: object) -> int:
        if value is None or frequency[kind][value] < 2:
            return 0
        return bits.setdefault((kind, value), 1 << len(bits))

    for item, length in enumerate(lengths):
        whole = length // capacity
        placed += [(item, i * capacity, capacity, n_bins + i, 0) for i in range(whole)]
        n_bins += whole
        if length % capacity:
            rests.append((-frequency["source"][sources[item]], -(length % capacity), item))
    holders: Counter = Counter()
    room: list[tuple[int, int]] = []
    held: dict[int, int] = {}
    for _, size, item in sorted(rests):
        size, source = -size, bit("source", sources[item])
        mine = source | bit("cluster", clusters[item])
        at = bisect_left(room, (size, -1)) if not source or holders[source] < len(held) else len(room)
        while at < len(room) and held[room[at][1]] & mine:
            at += 1
        if at < len(room):
            left, b = room.pop(at)
        else:
            left, b, n_bins = capacity, n_bins, n_bins + 1
            held[b] = 0
        placed.append((item, lengths[item] - size, size, b, capacity - left))
        held[b] |= mine
        holders[source] += 1
        if left > size:
            insort(room, (left - size, b))
    return placed


def pack(documents: DataFrame, length: Column, source: Column, cluster: Column, capacity: int = CAPACITY, group_chars: int = GROUP_CHARS) -> DataFrame:
    """Rows of ``documents`` with their place in sequences of ``capacity`` characters.

    Adds ``sequence`` (long), ``offset`` in it, ``start`` in the document and ``size``. A
    document longer than a sequence gives several rows that cover it without gap or
    overlap; one without length gives one row of size 0 and no sequence. No sequence holds
    the ends of two documents of equal ``source`` or equal ``cluster``. Documents are
    packed in random groups of about ``group_chars`` characters, each in one task, so the
    only loss against packing all together is one group's last sequences.
    """
    documents = documents.drop("sequence", "offset", "start", "size")
    rows = documents.select(F.struct("*").alias("row"), F.coalesce(length, F.lit(0)).cast("long").alias("length"), source.cast("string").alias("source"), cluster.cast("string").alias("cluster"))
    total = rows.agg(F.sum("length")).first()[0] or 0
    n_groups = math.ceil((total + 1) / group_chars)
    rows = rows.withColumn("group", F.pmod(F.xxhash64("length", "source", "cluster", "row"), F.lit(n_groups)))

    def place(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_pylist()
        placed = best_fit(lengths, group["source"].to_pylist(), group["cluster"].to_pylist(), capacity)
        first = group["group"][0].as_py() << 40
        empty = [i for i, n in enumerate(lengths) if n <= 0]
        item, start, size, sequence, offset = np.array(placed, np.int64).reshape(-1, 5).T
        none = pa.nulls(len(empty), pa.int64())
        zero = pa.array(np.zeros(len(empty), np.int64))
        columns = {
            "row": group["row"].take(pa.array(np.concatenate([item, np.array(empty, np.int64)]))),
            "sequence": pa.concat_arrays([pa.array(sequence + first), none]),
            "offset": pa.concat_arrays([pa.array(offset), none]),
            "start": pa.concat_arrays([pa.array(start), zero]),
            "size": pa.concat_arrays([pa.array(size), zero]),
        }
        return pa.table(columns)

    schema = T.StructType([rows.schema["row"]] + [T.StructField(name, T.LongType()) for name in ("sequence", "offset", "start", "size")])
    return rows.groupBy("group").applyInArrow(place, schema).select("row.*", "sequence", "offset", "start", "size")
