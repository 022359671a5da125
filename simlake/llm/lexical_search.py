"""Ranked search for words in an index stratified by document length.

A document's score for a word depends on how often the word occurs in it and on its
normaliser, a whole number that follows its length. Documents of equal normaliser form a
stratum, and a word's documents are listed by stratum and then by count. A score is
therefore worked out once for each count in a stratum, not for each document, and the
largest count of each word bounds the score of a whole stratum. A search visits strata in
the order of their bounds and stops where no further stratum can reach its best documents.

The index consists of segments of a few million words. A segment is built by one task from
the documents that it reads, so texts are never shuffled, and segments are searched apart.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simlake.io import materialize

# Words are ASCII letters and digits and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SEGMENT_WORDS = 4_000_000
# Text of the queries that are searched for at a time; they reach every task.
BLOCK_BYTES = 8 << 20
# Lower-cases A-Z and turns what is no part of a word into spaces.
LOWERED = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
POSTINGS = "segment long, term string, n_docs long, groups array<struct<norm:long,count:long,docs:array<int>>>, ids array<long>"
GROUPS = pa.list_(pa.struct({"norm": pa.int64(), "count": pa.int64(), "docs": pa.list_(pa.int32())}))
ARROW = pa.schema({"segment": pa.int64(), "term": pa.string(), "n_docs": pa.int64(), "groups": GROUPS, "ids": pa.list_(pa.int64())})


class Index(NamedTuple):
    """``postings`` has a row for each word of a segment, and one with an empty word that
    lists the ids of the segment's documents. ``n_documents`` counts documents with a word,
    ``n_words`` their words with repeats."""

    postings: DataFrame
    n_documents: int
    n_words: int


def _starts(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys start, and the length of ``keys``."""
    return np.concatenate([np.flatnonzero(np.diff(keys, prepend=keys[0] - 1 if len(keys) else 0)), [len(keys)]])


def _lists(ends: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)


def _segment(number: int, ids: list[int], lengths: list[int], words: np.ndarray, terms: list[bytes], n_documents: int, n_words: int) -> pa.RecordBatch:
    """Postings of documents whose ``words`` (places in ``terms``) follow each other."""
    size = np.array(lengths, np.int64)
    norm = 100 - 90 + np.array([90 * n * n_documents // n_words for n in lengths], np.int64)
    order = np.argsort(norm, kind="stable")  # documents are numbered by stratum
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    found, count = np.unique(words * len(ids) + np.repeat(place, size), return_counts=True)
    term, doc = found // len(ids), found % len(ids)
    stratum = np.cumsum(np.diff(norm[order], prepend=norm[order[0]]) > 0)
    group = (term * (stratum[-1] + 1) + stratum[doc]) * (count.max() + 1) + count
    by_group = np.argsort(group, kind="stable")
    group, term, doc, count = group[by_group], term[by_group], doc[by_group], count[by_group]
    groups, rows = _starts(group), _starts(term)
    first = groups[:-1]
    listed = pa.StructArray.from_arrays(
        [pa.array(norm[order[doc[first]]]), pa.array(count[first]), _lists(groups, pa.array(doc.astype(np.int32)))], fields=list(GROUPS.value_type))
    postings = _lists(np.searchsorted(groups, rows), listed)
    names = pa.array(terms, pa.binary()).cast(pa.string()).take(pa.array(term[rows[:-1]]))
    known = pa.array([np.array(ids, np.int64)[order]], ARROW.field("ids").type)
    n = len(names)
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(n + 1, number)), pa.concat_arrays([pa.array([""]), names]), pa.array(np.concatenate([[0], np.diff(rows)])),
        pa.concat_arrays([pa.array([None], GROUPS), postings.cast(GROUPS)]), pa.concat_arrays([known, pa.nulls(n, known.type)])], schema=ARROW)


def build_index(docs: DataFrame, doc_id: Column, text: Column) -> Index:
    """Index the whole ``text`` of every document under its integer ``doc_id``.

    Texts without a word, null and empty ones among them, and rows without an id are not in
    the index. Rows with the same id count as documents of their own. An empty table gives
    an index that finds nothing. Only A-Z are lower-cased.
    """
    docs = docs.select(doc_id.cast("long").alias("id"), text.alias("text")).where("id is not null and text is not null")
    n = F.regexp_count("text", F.lit(WORD)).cast("long")
    n_documents, n_words = docs.select(n.alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, lengths, words, total = [], [], [], 0
        terms: defaultdict[bytes, int] = defaultdict()
        terms.default_factory = terms.__len__
        for batch in batches:
            for doc, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                found = text.as_py().encode().translate(LOWERED).split()
                if not found:
                    continue
                ids.append(doc)
                lengths.append(len(found))
                words.append(np.fromiter(map(terms.__getitem__, found), np.int64, len(found)))
                total += len(found)
                if total >= SEGMENT_WORDS:
                    yield _segment(number, ids, lengths, np.concatenate(words), list(terms), n_documents, n_words)
                    number, ids, lengths, words, total = number + 1, [], [], [], 0
                    terms.clear()
        if ids:
            yield _segment(number, ids, lengths, np.concatenate(words), list(terms), n_documents, n_words)

    return Index(materialize(docs.mapInArrow(index, POSTINGS)), n_documents, n_words)


class _Segment:
    """The postings of one segment for the words of a block of queries."""

    def __init__(self, rows: pa.Table, weights: dict[str, int]):
        ids = rows.filter(pc.equal(rows["term"], ""))["ids"].combine_chunks()
        self.ids = ids.flatten().to_numpy()
        rows = rows.filter(pc.not_equal(rows["term"], ""))
        self.place = {t: i for i, t in enumerate(rows["term"].to_pylist())}
        groups = rows["groups"].combine_chunks()
        self.rows = np.concatenate([[0], np.cumsum(pc.list_value_length(groups).to_numpy())]).astype(np.int64)
        groups = groups.flatten()
        norm, count, docs = (groups.field(i) for i in range(3))
        norm, count = norm.to_numpy(), count.to_numpy()
        self.size = pc.list_value_length(docs).to_numpy().astype(np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.docs = docs.flatten().to_numpy()
        weight = np.repeat(np.array([weights[t] for t in self.place], np.int64), np.diff(self.rows))
        self.score = weight * (1_000_000_000 * count // (1000 * count + 8 * norm))
        strata, self.stratum = np.unique(norm, return_inverse=True)
        self.n_strata = len(strata)
        # The last group of a word in a stratum has its largest count there.
        self.largest = np.ones(len(norm), bool)
        self.largest[:-1] = norm[:-1] != norm[1:]
        self.largest[self.rows[1:] - 1] = True

    def best(self, terms: list[str], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents for these words."""
        places = [self.place[t] for t in terms if t in self.place]
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        if not places:
            return ids, scores
        groups = np.concatenate([np.arange(self.rows[p], self.rows[p + 1]) for p in places])
        top = groups[self.largest[groups]]
        # Sums stay far below 2^53, so floating point holds them exactly.
        bound = np.bincount(self.stratum[top], self.score[top], self.n_strata)
        order, done, visit = np.argsort(-bound, kind="stable"), 0, 8
        while done < len(order) and bound[order[done]] > 0 and (len(ids) < k or bound[order[done]] >= scores[-1]):
            now = np.zeros(self.n_strata, bool)
            now[order[done : done + visit]] = True
            done, visit = done + visit, visit * 4
            held = groups[now[self.stratum[groups]]]
            size = self.size[held]
            at = np.repeat(self.start[held] - np.cumsum(size) + size, size) + np.arange(size.sum())
            total = np.bincount(self.docs[at], np.repeat(self.score[held], size), len(self.ids)).astype(np.int64)
            new = np.flatnonzero(total)
            ids, scores = np.concatenate([ids, self.ids[new]]), np.concatenate([scores, total[new]])
            first = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[first], scores[first]
        return ids, scores


def _search_block(index: Index, wanted: dict[int, list[str]], k: int) -> DataFrame:
    """Each segment's ``k`` best documents for each query, given as its distinct words."""
    spark = index.postings.sparkSession
    terms = spark.createDataFrame(pa.table({"term": pa.array(sorted({""}.union(*wanted.values())), pa.string())}))
    postings = index.postings.join(F.broadcast(terms), "term", "left_semi")
    weight = F.floor(1000 * F.log((2 * F.lit(index.n_documents) + 2) / (2 * F.sum("n_docs") + 1)))
    weights = dict(postings.where("term != ''").groupBy("term").agg(weight).toPandas().itertuples(index=False, name=None))

    def best(rows: pa.Table) -> pa.Table:
        segment = _Segment(rows, weights)
        hits = [np.empty((3, 0), np.int64)]
        for query, terms in wanted.items():
            ids, scores = segment.best(terms, k)
            hits.append(np.stack([np.full(len(ids), query), ids, scores]))
        return pa.table(dict(zip(["query_id", "doc_id", "score"], np.concatenate(hits, axis=1), strict=True)))

    return postings.groupBy("segment").applyInArrow(best, "query_id long, doc_id long, score long")


def search(index: Index, queries: DataFrame, query_id: Column, text: Column, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each query: query_id, rank (from 1), doc_id, score.

    Query ids are integers. A word counts once in a query, and rows with the same id make
    one query. Equal scores go by ascending document id. Documents that hold no word of
    weight are not returned, so a query without words, a null one too, has no rows. Queries
    are searched for in blocks of bounded text, each in one pass over the rows of its words.
    """
    words = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))
    queries = materialize(queries.select(query_id.cast("long").alias("query_id"), words.alias("terms")).where("query_id is not null and size(terms) > 0"))
    n_bytes = queries.agg(F.sum(F.octet_length(F.array_join("terms", " ")))).first()[0]
    n_blocks = 1 + (n_bytes or 0) // BLOCK_BYTES
    found = []
    for block in range(n_blocks):
        wanted = defaultdict(set)
        for row in queries.where(F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)) == block).toLocalIterator():
            wanted[row["query_id"]].update(row["terms"])
        found.append(_search_block(index, {q: sorted(terms) for q, terms in wanted.items()}, k))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    hits = reduce(DataFrame.union, found)
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
