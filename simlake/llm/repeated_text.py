"""Remove every stretch of text that also occurs elsewhere in the corpus.

A stretch of 200 bytes is repeated if the same bytes start anywhere else. To find all of
them without sorting every suffix, suffixes are taken at anchors: places chosen by the
content alone, so that every 200 bytes hold one, at the same place in each copy. Spark
counts the 64 bytes after each anchor, and only suffixes whose beginning occurs again go on.

These are sorted as a distributed merge sort of strings. Every task sorts its suffixes into
runs and sends them front-coded: each suffix as the length of the prefix it shares with the
one before it, and the rest. The receiver merges the runs with a loser tree that remembers
how much each waiting suffix shares with the last one taken, so a known prefix is never
compared again. The shared lengths of neighbours, together with the text before each anchor,
tell exactly which 200-byte strings around it are repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simlake.io import materialize

LENGTH, BEGINNING = 200, 64
REACH = LENGTH - BEGINNING  # an anchor lies at most so far behind the start of its string
RUN_SUFFIXES = 100_000
ANCHORS_PER_BUCKET = 200_000
MIX = np.uint64(0x9E3779B97F4A7C15)
RUN = "bucket int, shared binary, right_sizes binary, rights binary, left_sizes binary, lefts binary, places binary, spans binary"
SPAN = "text_key long, n_bytes long, start long, end long"


def anchors(data: bytes) -> np.ndarray:
    """Positions chosen by a hash of the eight bytes there: for every 200-byte string, the
    leftmost smallest of those that leave room for the 64 bytes counted."""
    if len(data) < LENGTH:
        return np.empty(0, np.int64)
    word = np.frombuffer(data, np.uint8).astype(np.uint64)
    for step in (1, 2, 4):
        word = word[:-step] | word[step:] << np.uint64(8 * step)
    word = word[: len(data) - BEGINNING + 1] * MIX
    word = (word ^ word >> np.uint64(32)) * MIX
    low = (word & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(word), dtype=np.uint64)
    width = 1
    while 2 * width <= REACH + 1:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    rest = REACH + 1 - width
    low = np.minimum(low[: len(low) - rest], low[rest:]) & np.uint64(0xFFFFFFFF)
    return low[np.concatenate([[True], low[1:] != low[:-1]])].astype(np.int64)


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of ``a`` and ``b``, of which ``known`` bytes are known."""
    n = min(len(a), len(b))
    different = int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])
    return n - (different.bit_length() + 7) // 8


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs of (strings, prefix shared with the string before) by a loser tree.

    Yields run, index in the run, and the prefix shared with the string yielded before.
    """
    n = 1 << max(0, len(runs) - 1).bit_length()
    head: list[bytes | None] = [runs[i][0][0] if i < len(runs) and runs[i][0] else None for i in range(n)]
    shared, at = [0] * n, [0] * n

    def play(i: int, j: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        a, b = head[i], head[j]
        if a is None or b is None:
            return (i, j) if b is None else (j, i)
        if shared[i] != shared[j]:  # who shares more with the last string taken comes first
            return (i, j) if shared[i] > shared[j] else (j, i)
        common = common_prefix(a, b, shared[i])
        winner, loser = (i, j) if a[common : common + 1] <= b[common : common + 1] else (j, i)
        shared[loser] = common
        return winner, loser

    losers, level = [0] * n, list(range(n))
    while len(level) > 1:
        played = [play(level[i], level[i + 1]) for i in range(0, len(level), 2)]
        losers[len(played) : 2 * len(played)] = [loser for _, loser in played]
        level = [winner for winner, _ in played]
    top = level[0]
    while head[top] is not None:
        yield top, at[top], shared[top]
        strings, prefixes = runs[top]
        at[top] += 1
        head[top] = strings[at[top]] if at[top] < len(strings) else None
        shared[top] = prefixes[at[top]] if head[top] is not None else 0
        node = (top + n) // 2
        while node:
            top, losers[node] = play(top, losers[node])
            node //= 2


def repeated_around(shared: np.ndarray, rights: np.ndarray, lefts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For sorted suffixes, how far before each anchor its first and last repeated string
    start (first, last); -1 where none is repeated.

    ``shared`` is the prefix shared with the suffix before, ``rights`` the suffix lengths,
    ``lefts`` the reversed text before each anchor. A string that starts o bytes before its
    anchor is repeated if another suffix shares 200 - o bytes after and o bytes before it.
    """
    n = len(shared)
    order = sorted(range(n), key=lefts.__getitem__)
    before = np.array([0] + [common_prefix(lefts[i], lefts[j]) for i, j in zip(order, order[1:], strict=False)])
    nearest_left = np.empty(n, np.int64)
    nearest_left[order] = np.maximum(before, np.append(before[1:], 0))
    nearest_right = np.maximum(shared, np.append(shared[1:], 0))
    sizes = np.fromiter(map(len, lefts), np.int64, n)
    first, last = np.full(n, -1), np.full(n, -1)
    same_left = np.empty(n, np.int64)
    for o in range(REACH + 1):
        open_ = np.flatnonzero((nearest_right >= LENGTH - o) & (nearest_left >= o) & (rights >= LENGTH - o) & (sizes >= o))
        if len(open_):
            same_left[order] = np.cumsum(before < o)
            group = np.cumsum(shared < LENGTH - o)[open_] * (n + 1) + same_left[open_]
            _, group, members = np.unique(group, return_inverse=True, return_counts=True)
            found = open_[members[group] > 1]
            first[found] = o
            last[found] = np.where(last[found] < 0, o, last[found])
    return first, last


def _encode_run(bucket: int, suffixes: list[tuple[bytes, bytes, tuple]]) -> dict:
    """A sorted run as one row: shared prefix lengths and the rest of each suffix."""
    shared = [0] + [common_prefix(a[0], b[0]) for a, b in zip(suffixes, suffixes[1:], strict=False)]
    return {
        "bucket": bucket, "shared": bytes(shared), "right_sizes": bytes(len(s[0]) for s in suffixes),
        "rights": b"".join(s[0][n:] for s, n in zip(suffixes, shared, strict=True)),
        "left_sizes": bytes(len(s[1]) for s in suffixes), "lefts": b"".join(s[1] for s in suffixes),
        "places": np.array([s[2] for s in suffixes], np.int64).tobytes(), "spans": b"",
    }


def _decode_run(row: dict) -> tuple[list[bytes], list[int], list[bytes], np.ndarray]:
    rights, lefts, last, at = [], [], b"", 0
    for n, size in zip(row["shared"], row["right_sizes"], strict=True):
        last = last[:n] + row["rights"][at : at + size - n]
        at += size - n
        rights.append(last)
    at = 0
    for size in row["left_sizes"]:
        lefts.append(row["lefts"][at : at + size])
        at += size
    return rights, list(row["shared"]), lefts, np.frombuffer(row["places"], np.int64).reshape(-1, 3)


def _sorted_runs(n_buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes at the repeated anchors of each text, as sorted runs for each bucket.

    Anchors with equal surroundings in one run are settled here: all of that text is
    repeated, and one suffix without a place stays to be met by others.
    """
    schema = pa.schema([("bucket", pa.int32())] + [(part.split()[0], pa.binary()) for part in RUN.split(", ")[1:]])
    known: dict[tuple[bytes, bytes], tuple[int, int, int]] = {}
    spans: list[tuple[int, int, int, int]] = []
    whole: set[tuple[int, int]] = set()

    def flush() -> pa.RecordBatch:
        buckets: dict[int, list] = {}
        for (right, left), place in known.items():
            buckets.setdefault(xxhash.xxh3_64_intdigest(right[:BEGINNING]) % n_buckets, []).append((right, left, place))
        rows = [_encode_run(b, sorted(suffixes)) for b, suffixes in buckets.items()]
        if spans:
            rows.append(dict.fromkeys(schema.names, b"") | {"bucket": spans[0][0] % n_buckets, "spans": np.array(spans, np.int64).tobytes()})
        known.clear()
        spans.clear()
        return pa.RecordBatch.from_pylist(rows, schema=schema)

    for batch in batches:
        for key, size, text, places in zip(*(c.to_pylist() for c in (batch["text_key"], batch["n_bytes"], batch["row"].field("text"), batch["places"])), strict=True):
            if (key, size) in whole:  # a copy of a text seen before
                spans.append((key, size, 0, size))
                continue
            whole.add((key, size))
            data = text.encode()
            for at in sorted(places):
                right, left = data[at : at + LENGTH], data[max(0, at - REACH) : at][::-1]
                other = known.get((right, left))
                if other is None:
                    known[right, left] = (key, size, at)
                else:
                    for k, n, a in {other, (key, size, at)}:
                        if a >= 0:
                            spans.append((k, n, a - len(left), a + len(right)))
                    known[right, left] = (0, 0, -1)
            if len(known) + len(spans) > RUN_SUFFIXES:
                yield flush()
    yield flush()


def _merge_bucket(group: pa.Table) -> pa.Table:
    """Merge a bucket's runs and return the repeated spans around their anchors."""
    rows = group.to_pylist()
    found = [np.frombuffer(r["spans"], np.int64).reshape(-1, 4) for r in rows if r["spans"]]
    runs = [_decode_run(r) for r in rows if r["shared"]]
    merged = np.array(list(merge_runs([run[:2] for run in runs])), np.int64).reshape(-1, 3)
    # Suffixes that share their first 64 bytes with no neighbour have no repeats.
    near = merged[:, 2] >= BEGINNING
    merged = merged[near | np.append(near[1:], False)] if len(merged) else merged
    if len(merged):
        picks = merged[:, :2].tolist()
        places = np.array([runs[r][3][i] for r, i in picks])
        first, last = repeated_around(merged[:, 2], np.array([len(runs[r][0][i]) for r, i in picks]), [runs[r][2][i] for r, i in picks])
        own = (first >= 0) & (places[:, 2] >= 0)
        at = places[own, 2]
        found.append(np.column_stack([places[own, :2], at - first[own], at - last[own] + LENGTH]))
    spans = np.concatenate([np.empty((0, 4), np.int64), *found])
    return pa.table({name: spans[:, i] for i, name in enumerate(("text_key", "n_bytes", "start", "end"))})


def _cut(text: str, spans: list[dict] | None) -> tuple[bytes, int, int]:
    """The text's remaining bytes, how many were removed, and in how many runs."""
    data = text.encode()
    kept, end, n_runs = [], 0, 0
    if spans is not None:
        for start, stop in sorted((s["start"], s["end"]) for s in spans):
            if start > end or not n_runs:
                n_runs += 1
                kept.append(data[end:start])
            end = max(end, stop)
    kept.append(data[end:])
    rest = b"".join(kept)
    return rest, len(data) - len(rest), n_runs


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Cut from the whole ``text`` of each document every byte covered by a 200-byte string
    that also starts elsewhere, in the same document or another; all copies are cut.

    Adds ``rest`` (binary: the remaining UTF-8 bytes), ``n_removed`` and ``n_spans``
    (maximal removed runs); columns of these names are replaced. Bytes are judged on the
    input, so overlaps count. Null texts are empty; texts under 200 bytes stay whole.
    """
    text = F.coalesce("text", F.lit(""))
    documents = documents.drop("rest", "n_removed", "n_spans")
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64(text).alias("text_key"), F.octet_length(text).cast("long").alias("n_bytes"))
    texts = documents.select(F.xxhash64(text).alias("text_key"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")).where(F.col("n_bytes") >= LENGTH)

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [t.encode() for t in batch["text"].to_pylist()]
            places = [anchors(d) for d in data]
            n = np.fromiter(map(len, places), np.int64, len(places))
            beginnings = np.fromiter((xxhash.xxh3_64_intdigest(d[p : p + BEGINNING]) for d, ps in zip(data, places, strict=True) for p in ps.tolist()), np.uint64)
            yield pa.record_batch({
                "text_key": np.repeat(batch["text_key"].to_numpy(), n), "n_bytes": np.repeat(batch["n_bytes"].to_numpy(), n),
                "beginning": beginnings.view(np.int64), "place": np.concatenate([np.empty(0, np.int64), *places]).astype(np.int32)})

    found = materialize(texts.mapInArrow(find_anchors, "text_key long, n_bytes long, beginning long, place int"))
    n_buckets = 64 + found.count() // ANCHORS_PER_BUCKET
    again = found.groupBy("beginning").agg(F.count("*").alias("times")).where("times > 1").select("beginning")
    places = found.join(again, "beginning").groupBy("text_key", "n_bytes").agg(F.collect_set("place").alias("places"))
    # Whole rows are joined here as well as at the end, so both joins read one shuffle of the texts.
    runs = rows.join(places, ["text_key", "n_bytes"]).mapInArrow(lambda batches: _sorted_runs(n_buckets, batches), RUN)
    spans = runs.groupBy("bucket").applyInArrow(_merge_bucket, SPAN)
    spans = spans.groupBy("text_key", "n_bytes").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    @F.pandas_udf("rest binary, n_removed long, n_spans long")
    def cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_cut(t or "", s) for t, s in zip(text, spans, strict=True)], columns=["rest", "n_removed", "n_spans"])

    return rows.join(spans, ["text_key", "n_bytes"], "left").select("row.*", cut("row.text", "spans").alias("cut")).select(*[F.col(f"`{c}`") for c in documents.columns], "cut.*")


def rest_text(rest: Column) -> Column:
    """Remaining bytes as text, without characters that were cut in half."""
    return F.replace(F.make_valid_utf8(rest.cast("string")), F.lit("\ufffd"), F.lit(""))
