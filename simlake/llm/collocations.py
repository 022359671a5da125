"""Frequent phrases whose words belong together.

A sample of the documents proposes frequent words and phrases. One pass over all documents
then counts exactly the proposals and their negative border: every phrase that was not
proposed although all shorter phrases in it were. If part of the border turns out to be
frequent, longer phrases may have been missed, and a further pass counts what those finds
make possible, until a pass finds nothing that the sample had not foreseen.

Proposals reach the tasks as a Bloom filter of bounded size. A phrase that it lets through
by mistake is counted too and dropped for its count, so a full filter costs time only.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simlake.io import materialize

SAMPLED = 1 / 16
# A phrase seen this often in the sample is proposed.
SAMPLE_COUNT = 2
MAX_FILTER_BITS = 1 << 28
# Bytes of text whose phrases are counted together before they leave a task.
CHUNK_BYTES = 4 << 20
# Rows that leave a task at a time; each batch is copied outside the heap.
BATCH_ROWS = 1 << 16
# Lower-cases A-Z, turns what ends a piece of text into line ends, and tabs into spaces.
END, SPACE = b"\n "
LETTERS = np.frombuffer(bytes(range(256)).lower().translate(bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")), np.uint8)
COUNTS = "lang string, phrase string, n_words int, f long"
SEED = 42  # of Spark's xxhash64


def _turn(h, places: int):
    """The bits of ``h`` turned left, for columns and for arrays alike."""
    if isinstance(h, Column):
        return F.shiftleft(h, places).bitwiseOR(F.shiftrightunsigned(h, 64 - places)) if places else h
    return h << np.uint64(places) | h >> np.uint64(64 - places) if places else h


class PhraseFilter:
    """Bloom filter of phrases. A phrase's key combines the hashes of its words, so that
    tasks derive the keys of all phrases of a text from the hashes of its words."""

    def __init__(self, phrases: DataFrame, max_words: int):
        n_bits = min(MAX_FILTER_BITS, 1 << max(16, (16 * phrases.count()).bit_length()))
        word = F.split("phrase", " ")
        key = reduce(Column.bitwiseXOR, [F.when(F.size(word) > i, _turn(F.xxhash64("lang", F.get(word, F.lit(i))), 21 * i % 64)).otherwise(F.lit(0).cast("long")) for i in range(max_words)])
        bit = F.explode(F.array(*[F.shiftrightunsigned(key, shift).bitwiseAND(n_bits - 1) for shift in (0, 32)]))
        cells = phrases.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("cell")).agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).toArrow()
        self.mask = np.uint64(n_bits - 1)
        self.cells = np.zeros(n_bits >> 6, np.uint64)
        self.cells[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)

    def has(self, keys: np.ndarray) -> np.ndarray:
        held = np.ones(len(keys), np.uint64)
        for shift in (0, 32):
            bit = keys >> np.uint64(shift) & self.mask
            held &= self.cells[bit >> np.uint64(6)] >> (bit & np.uint64(63))
        return held.astype(bool)


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The words of all texts as places in an array of distinct words, that array, and
    whether each word but the last stands in the same piece of text as the next."""
    texts = pc.binary_join_element_wise(texts, "", "\n")
    first, last = np.frombuffer(texts.buffers()[1], np.int32)[[texts.offset, texts.offset + len(texts)]]
    text = LETTERS[np.frombuffer(texts.buffers()[2], np.uint8)[first:last]]
    inside = (text != SPACE) & (text != END)
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(text[inside])).dictionary_encode()
    together = np.diff(np.searchsorted(np.flatnonzero(text == END), starts)) == 0
    return words.indices.to_numpy().astype(np.int64), words.dictionary, together


def _phrases(lang: str, texts: pa.Array, allowed: PhraseFilter | None, counted: list[PhraseFilter], max_words: int) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases of all texts."""
    ids, names, together = _words(texts)

    def rows(phrases: pa.Array, n: int, f: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([lang]).take(pa.array(np.zeros(len(f), np.int8))), phrases, pa.array(np.full(len(f), n, np.int32)), pa.array(f.astype(np.int64))], ["lang", "phrase", "n_words", "f"])

    if not counted:
        yield rows(names, 1, np.bincount(ids, minlength=len(names)))
        yield rows(pa.array([""]), 0, np.array([len(ids)]))
    seed = xxhash.xxh64_intdigest(lang.encode(), SEED)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in names.to_pylist()), np.uint64, len(names))
    # Where phrases of n - 1 words start that each filter holds, `allowed` being the first.
    held = [(f.has(hashes) if f else np.ones(len(names), bool))[ids] for f in (allowed, *counted)]
    for n in range(2, max_words + 1):
        fits = [h[:-1] & h[1:] & together[: max(0, len(h) - 1)] for h in held]
        at = np.flatnonzero(fits[0] & ~reduce(np.logical_or, fits[1:], np.zeros(len(fits[0]), bool)))
        phrases, f = _count([ids[at + i] for i in range(n)], len(names))
        yield rows(pc.binary_join_element_wise(*[names.take(pa.array(w)) for w in phrases], " "), n, f)
        if n < max_words:
            held = [_longer(h, fit, ids, hashes, n) for h, fit in zip((allowed, *counted), fits, strict=True)]


def _longer(phrases: PhraseFilter | None, fits: np.ndarray, ids: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """Where a phrase of ``n`` words starts that ``phrases`` holds, looking at places that fit."""
    if phrases is None:
        return fits
    at = np.flatnonzero(fits)
    key = reduce(np.bitwise_xor, [_turn(hashes[ids[at + i]], 21 * i % 64) for i in range(n)])
    held = np.zeros(len(fits), bool)
    held[at[phrases.has(key)]] = True
    return held


def _count(words: list[np.ndarray], n_ids: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct phrases among phrases given as a list of first words, of second words and
    so on, and the count of each."""
    if n_ids ** len(words) < 2**63:
        code, f = np.unique(reduce(lambda code, word: code * n_ids + word, words), return_counts=True)
        return [code // n_ids**i % n_ids for i in reversed(range(len(words)))], f
    code = np.zeros(len(words[0]), np.int64)
    for word in words:
        code = np.unique(code * n_ids + word, return_inverse=True)[1]
    _, first, f = np.unique(code, return_index=True, return_counts=True)
    return [word[first] for word in words], f


def _spans(texts: pa.Array, n_bytes: int) -> Iterator[tuple[int, int]]:
    """Runs of texts of about ``n_bytes`` each."""
    share = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // n_bytes
    ends = [*(np.flatnonzero(np.diff(share)) + 1).tolist(), len(texts)]
    return zip([0, *ends[:-1]], ends, strict=True)


def count_phrases(texts: DataFrame, allowed: PhraseFilter | None, counted: list[PhraseFilter], max_words: int) -> DataFrame:
    """Exact counts of phrases by lang, from a table of lang and text.

    A phrase counts if ``allowed`` holds both phrases that are one word shorter, unless a
    filter of ``counted`` holds them too. The first pass, without ``counted``, also counts
    all single words and, as the empty phrase, their sum.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches):
            for start in range(0, len(rows), BATCH_ROWS):
                yield rows.slice(start, BATCH_ROWS)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(list), 0
        for batch in batches:
            for start, end in _spans(batch["text"], CHUNK_BYTES // 4):
                part = batch.slice(start, end - start)
                for lang in pc.unique(part["lang"]):
                    # The filter copies the texts, so that the batch itself can go.
                    held[lang.as_py()].append(part["text"].filter(pc.equal(part["lang"], lang)))
                size += part["text"].nbytes
                if size >= CHUNK_BYTES:
                    yield from counts(held)
                    held.clear()
                    size = 0
                    pa.default_memory_pool().release_unused()
        yield from counts(held)

    def counts(held: dict[str, list[pa.Array]]) -> Iterator[pa.RecordBatch]:
        for lang, parts in held.items():
            yield from _phrases(lang, pa.concat_arrays(parts), allowed, counted, max_words)

    return texts.mapInArrow(count, COUNTS).groupBy("lang", "phrase", "n_words").agg(F.sum("f").alias("f"))


def frequent_phrases(texts: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """All phrases of up to ``max_words`` words that occur ``min_count`` times or more, with
    their exact counts, and the number of words as the empty phrase: lang, phrase, n_words, f."""
    sample = count_phrases(texts.sample(SAMPLED, seed=1), None, [], max_words - 1)
    proposed = materialize(sample.where((F.col("f") >= min(SAMPLE_COUNT, min_count)) & (F.col("n_words") > 0)).select("lang", "phrase"))
    filters, passes = [PhraseFilter(proposed, max_words - 1)], []
    while True:
        counts = count_phrases(texts, filters[-1], filters[:-1], max_words)
        passes.append(materialize(counts.where((F.col("f") >= min_count) | (F.col("n_words") == 0))))
        known = reduce(DataFrame.union, passes)
        extendable = known.where(F.col("n_words").between(1, max_words - 1)).select("lang", "phrase")
        missed = materialize(extendable.join(proposed, ["lang", "phrase"], "left_anti"))
        if missed.isEmpty():
            return known
        proposed = proposed.union(missed)
        filters.append(PhraseFilter(extendable, max_words - 1))


def collocations(docs: DataFrame, lang: Column, text: Column, min_count: int = 10, max_words: int = 3, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each lang by how much their parts depend on each other.

    Texts are lower-cased (A-Z only) and cut at punctuation and line ends; a phrase is two
    to ``max_words`` words in a row that occur ``min_count`` times or more, ``a``. A phrase
    is cut in two where its parts, occurring ``l`` and ``r`` times, explain it best; its
    score is a million times a * a / (l * r), rounded down. Phrases are left out that occur
    inside a longer one at least half of the time. ``n`` is the number of words of the lang.

    A null lang is ``und``, null and empty texts have no phrases, repeated rows all count,
    and an empty table gives no rows. Returns lang, rank, phrase, a, l, r, n, score.
    """
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), text.alias("text")).where("text is not null")
    known = frequent_phrases(texts, min_count, max_words)
    phrases = known.where("n_words > 1")
    cut = F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))
    cuts = phrases.select("*", cut.alias("k")).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("first"), F.expr("substring_index(phrase, ' ', k - n_words)").alias("rest"))
    parts = known.where("n_words > 0").select("lang", "phrase", "f")
    exact = "cast(f as decimal(20, 0))"
    scored = (
        cuts.join(parts.toDF("lang", "first", "l"), ["lang", "first"])
        .join(parts.toDF("lang", "rest", "r"), ["lang", "rest"])
        .withColumn("score", F.expr(f"1000000 * {exact} * {exact} div (cast(l as decimal(20, 0)) * r)"))
        .groupBy("lang", "phrase", "f").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    inner = F.explode(F.array(F.expr("substring_index(phrase, ' ', n_words - 1)"), F.expr("substring_index(phrase, ' ', 1 - n_words)")))
    longer = phrases.where("n_words > 2").select("lang", inner.alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    ranked = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("f"), "phrase")
    return (
        scored.join(longer, ["lang", "phrase"], "left")
        .where("longer is null or 2 * longer < f")
        .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)
        .join(known.where("n_words = 0").select("lang", F.col("f").alias("n")), "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("f").alias("a"), "cut.l", "cut.r", "n", "cut.score")
    )
