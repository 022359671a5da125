"""Near-duplicate documents by MinHash, confirmed on full word sets.

A document is its set of five-word shingles. Many universal hash functions give the minima
of that set; bands of four minima are the keys under which similar documents meet. In each
meeting one document, the one that most others resemble, is compared with the rest:
first by signature, then exactly. Documents also meet under two bands together, where
crowds that merely share a passage fall apart, so a close pair finds each other inside a
crowd as well. A second round compares more central documents with those that are still
apart from them. Where a larger meeting then still holds several components, every pair
across them is tested, in tiles of two blocks of members that return only the links that
join components. Links join documents into components by alternating large-star and
small-star steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simlake.io import materialize

SHINGLE_WORDS = 5
BANDS, ROWS = 32, 4
# Each band is also combined with so many of the bands after it.
COMBINED = 4
# So many central documents of a meeting are compared with those not yet linked to them.
CENTRES = 8
# Blocks of larger meetings have about so many members, and so many shingles, at most.
BLOCK, BLOCK_SHINGLES = 256, 2_000_000
SIMILARITY_PERCENT = 75
# Of 128 minima two texts of similarity 0.75 share 96 on average; fewer than 68 is over
# five standard deviations away.
MIN_SHARED = 68
_random = np.random.default_rng(20_240_501)
FACTORS = _random.integers(1, 1 << 63, (BANDS * ROWS, 1), np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(0, 1 << 63, (BANDS * ROWS, 1), np.uint64)
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of five words, of all words if fewer."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, (text or "").encode().lower().split()), np.uint64)
    runs = max(1, len(hashes) - SHINGLE_WORDS + 1) if len(hashes) else 0
    mixed = np.zeros(runs, np.uint64)
    for i in range(min(SHINGLE_WORDS, len(hashes))):
        mixed = (mixed ^ hashes[i : i + runs]) * MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the set."""
    low = np.full(BANDS * ROWS, (1 << 32) - 1, np.uint64)
    for start in range(0, len(hashes), 4096):
        low = np.minimum(low, ((FACTORS * hashes[start : start + 4096] + OFFSETS) >> np.uint64(32)).min(axis=1))
    return low


def band_keys(low: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of minima."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in low.reshape(BANDS, ROWS).T.astype(np.uint64):
        keys = (keys ^ row) * MIX
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def fingerprint(text: Column) -> Column:
    """Set size, a 128-bit digest of the whole set, its band keys, and as its signature the
    lowest byte of each minimum."""
    @F.pandas_udf("n_shingles long, set_key binary, bands array<long>, signature array<byte>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = [shingles(t) for t in texts]
            lows = [minima(s) for s in sets]
            yield pd.DataFrame({
                "n_shingles": [len(s) for s in sets], "set_key": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                "bands": [band_keys(low) for low in lows], "signature": [low.astype(np.uint8).view(np.int8) for low in lows]})

    return find(text)


def similar(left: Column, right: Column) -> Column:
    """Whether the full shingle sets reach the similarity."""
    @F.pandas_udf("boolean")
    def confirm(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for lefts, rights in batches:
            found, last, known = [], None, None
            for a, b in zip(lefts, rights, strict=True):
                if a is not last:
                    known = known if a == last else shingles(a)
                    last = a
                other = shingles(b)
                both = len(np.intersect1d(known, other, assume_unique=True))
                found.append(100 * both >= SIMILARITY_PERCENT * (len(known) + len(other) - both))
            yield pd.Series(found, dtype=bool)

    return confirm(left, right)


def possible_pairs(tile: pa.Table, component: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Members of the tile's row of blocks, each with those of its column that may be similar
    by signature and are in another component.

    ``component`` may change between the pairs. Pairs that also meet in an earlier band are
    left to that meeting.
    """
    row, column, place = (tile[name][0].as_py() for name in ("row", "column", "place"))
    block = tile["block"].to_numpy()
    signature, bands = (tile[name].combine_chunks().flatten().to_numpy().reshape(len(block), -1) for name in ("signature", "bands"))
    bands = bands[:, :place]
    for i in np.flatnonzero(block == row):
        others = np.flatnonzero((block == column) & (component != component[i]))
        if row == column:
            others = others[others > i]
        others = others[np.count_nonzero(signature[others] == signature[i], axis=1) >= MIN_SHARED]
        others = others[~(bands[others] == bands[i]).any(axis=1)]
        if len(others):
            yield i, others


def possible_members(tile: pa.Table) -> pa.Table:
    """The tile's rows that stand in any possible pair."""
    found = np.zeros(len(tile), bool)
    for i, others in possible_pairs(tile, tile["component"].to_numpy()):
        found[i] = found[others] = True
    return tile.filter(pa.array(found))


def joining_links(tile: pa.Table) -> pa.Table:
    """Similar pairs by full shingle sets, without those whose components others already join."""
    ids, component = tile["id"].to_numpy(), tile["component"].to_numpy().copy()
    sets = [shingles(t) for t in tile["text"].to_pylist()]
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    different, ranks = np.unique(np.concatenate(sets), return_inverse=True)
    ranks = np.split(ranks, np.cumsum(sizes)[:-1])
    known, links = np.zeros(len(different), bool), []
    for i, others in possible_pairs(tile, component):
        known[ranks[i]] = True
        both = np.array([np.count_nonzero(known[ranks[j]]) for j in others])
        known[ranks[i]] = False
        for j in others[100 * both >= SIMILARITY_PERCENT * (sizes[i] + sizes[others] - both)]:
            if component[j] != component[i]:
                links.append((ids[i], ids[j]))
                component[component == component[j]] = component[i]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def components(links: DataFrame) -> DataFrame:
    """The smallest member reachable from each node of ``links`` (columns ``a``, ``b``):
    ``node`` and ``component``, for every node that has a link.

    Alternates large-star and small-star steps until the links no longer change.
    """
    def star(edges: DataFrame, large: bool) -> DataFrame:
        """Link each node's neighbours (large: the larger ones) to its smallest neighbour."""
        sides = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
        least = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = sides.join(least, "a")
        if large:
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
        return moved.where("a <> b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before, now = None, state(edges)
    while now != before:
        edges = materialize(star(star(edges, large=True), large=False))
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Similarity classes of ``documents`` (``doc_id`` long, ``text``).

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id`` (smallest doc_id reachable over links of similarity 0.75 or more,
    itself included) and ``kept`` (whether that is the row itself). Words are compared in
    ASCII lower case. Texts without words, null texts and rows without an id link with
    nothing. Repeated ids count as one document.
    """
    prints = materialize(documents.select("doc_id", fingerprint(F.col("text")).alias("p")).select("doc_id", "p.*"))
    # Texts with equal sets stand together behind the smallest id among them.
    classes = prints.where("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(F.min(F.struct("doc_id", "bands", "signature", "n_shingles")).alias("first"))
    classes = materialize(classes.select("set_key", F.col("first.doc_id").alias("id"), "first.bands", "first.signature", "first.n_shingles"))

    bands = classes.select("id", F.posexplode("bands").alias("place", "band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    bands = bands.join(shared, "band")
    # A document's shared bands (null where it is alone), and how many others it meets in them.
    met = materialize(bands.groupBy("id").agg(F.sum("members").alias("meets"), F.map_from_entries(F.collect_list(F.struct("place", "band"))).alias("bands")))
    alone = [F.get("keys", F.lit(b)) for b in range(BANDS)]
    pairs = [F.xxhash64(alone[b], alone[(b + k) % BANDS]) for b in range(BANDS) for k in range(1, COMBINED + 1)]
    both = [F.when(alone[b].isNotNull() & alone[(b + k) % BANDS].isNotNull(), pairs[b * COMBINED + k - 1]) for b in range(BANDS) for k in range(1, COMBINED + 1)]
    keys = met.withColumn("keys", F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.try_element_at("bands", b)))
    meetings = keys.select("id", "meets", F.explode(F.array_compact(F.array(*alone, *both))).alias("key"))
    signatures = classes.select("id", "signature")

    def texts_of(ids: DataFrame) -> DataFrame:
        # Always by a shuffle: the ids grow with the corpus, so a broadcast only suits small ones.
        return documents.select(F.col("doc_id").alias("id"), "text").join(ids.distinct().hint("merge"), "id").dropDuplicates(["id"])

    def links(candidates: DataFrame) -> DataFrame:
        """Those of the pairs (a, b) that are similar: by signature, then on full sets."""
        equal = F.size(F.filter(F.zip_with("x", "y", lambda x, y: x == y), lambda same: same))
        near = candidates.distinct().join(signatures.select(F.col("id").alias("a"), F.col("signature").alias("x")), "a").join(signatures.select(F.col("id").alias("b"), F.col("signature").alias("y")), "b")
        near = materialize(near.where(equal >= MIN_SHARED).select("a", "b"))
        texts = texts_of(near.select(F.explode(F.array("a", "b")).alias("id")))
        compared = near.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b").join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        return materialize(compared.where(similar(F.col("text_a"), F.col("text_b"))).select("a", "b"))

    centre = meetings.groupBy("key").agg(F.max(F.struct("meets", (-F.col("id")).alias("order"))).alias("top"), F.count("*").alias("members")).where("members > 1")
    first = links(meetings.join(centre.select("key", (-F.col("top.order")).alias("a")), "key").select("a", F.col("id").alias("b")).where("a <> b"))

    # Where several components meet, more of the central documents are compared with the others.
    grouped = materialize(components(first))
    meetings = meetings.join(grouped.select(F.col("node").alias("id"), "component"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("meets"), "id"))
    centres = meetings.withColumn("rank", rank).where(F.col("rank") <= CENTRES).select("key", F.col("id").alias("a"), F.col("component").alias("other"))
    second = links(meetings.join(centres, "key").where("component <> other").select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")))
    # The components found so far stand for their links, which leaves few steps to take.
    grouped = materialize(components(grouped.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(second)))

    # All pairs of meetings of up to CENTRES + 1 members are compared by now. In larger ones that
    # still hold several components, each pair of blocks is a tile.
    members = met.select("id", F.explode("bands").alias("place", "band")).join(grouped.select(F.col("node").alias("id"), "component"), "id", "left")
    members = members.withColumn("component", F.coalesce("component", "id")).join(classes.select("id", "n_shingles"), "id")
    crowds = members.groupBy("band").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("size"), F.min("component").alias("least"), F.max("component").alias("most"))
    crowds = crowds.where((F.col("members") > CENTRES + 1) & (F.col("least") < F.col("most")))
    n_blocks = F.ceil(F.greatest(F.col("members") / BLOCK, F.col("size") / BLOCK_SHINGLES))
    placed = members.join(crowds.select("band", n_blocks.alias("n_blocks")), "band").withColumn("block", F.pmod(F.xxhash64("id"), "n_blocks"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
    placed = placed.select("id", "component", "place", "band", "block", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("column"))
    tiles = placed.join(classes.select("id", "bands", "signature"), "id")
    # Only members with a possible partner need their texts.
    tiles = materialize(tiles.groupBy("band", "row", "column").applyInArrow(possible_members, tiles.schema))
    third = materialize(tiles.join(texts_of(tiles.select("id")), "id").groupBy("band", "row", "column").applyInArrow(joining_links, "a long, b long"))
    if not third.isEmpty():
        grouped = components(grouped.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(third))

    by_set = classes.select("set_key", "id").join(grouped.select(F.col("node").alias("id"), "component"), "id", "left").select("set_key", F.coalesce("component", "id").alias("component"))
    own = F.when(F.col("n_shingles") > 0, F.col("component"))
    return prints.select("doc_id", "n_shingles", "set_key").join(by_set, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(own, "doc_id")).alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
