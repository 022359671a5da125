"""One function for each corpus job: (spark, folder of tables) to its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simlake.io import materialize, read_table
from simlake.llm import byte_bpe, collocations, lexical_search, licenses, mixing, near_duplicates, packing, quality_rules, quality_votes, repeated_text, sharding, url_filter, vector_search

N_SHARDS = 40
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Words that mark a host as advertising or spam when they stand alone in its name.
BAD_HOST_WORDS = "ads adult bets casino pills porn spam"
# Documents of a lower quality score count as bad.
MIN_QUALITY = 0.3
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = [5, 2, 1]


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and place in it, shards being uniform and equal in rows."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"))
    return sharding.shard_rows(docs, N_SHARDS).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector of the table."""
    vectors = read_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = vector_search.nearest(vectors.where("id % 100 = 0"), vectors, k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def tokenize_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text.

    ``vocabulary`` is a rank file; by default the multilingual one of ``TOKENIZER_DIR``.
    """
    tokens = byte_bpe.read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    ids = read_table(spark, root, "documents").select("doc_id", byte_bpe.encode_text(F.col("text"), tokens).alias("ids"))
    return ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode_ids(F.col("ids"), tokens), 256).alias("decoded_sha256"))


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url is allowed: by the longest rule, else by the list of spam hosts."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    host, _ = url_filter.url_parts(F.col("url"))
    words = "|".join(BAD_HOST_WORDS.split())
    listed = pages.select(host.alias("key")).where(F.col("key").rlike(f"(^|[.-])({words})([.-]|$)"))
    return url_filter.judge_urls(pages, URL_RULES, listed).select("page_id", "host", "path", "rule", "verdict")


def scan_document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and approximate notices of every document."""
    found = read_table(spark, root, "documents").select("doc_id", licenses.scan_licenses(F.col("text")).alias("found"))
    return found.select(
        "doc_id", "found.n_words", "found.n_base", "found.first_word", "found.last_word",
        F.array_join("found.base_labels", ",").alias("base_labels"), F.array_join("found.labels", ",").alias("labels"), "found.score")


def apply_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repeat counts of every document, and whether it is kept."""
    measured = quality_rules.measure(read_table(spark, root, "documents").select("doc_id", "text", "lang"))
    return quality_rules.judge(materialize(measured.drop("text"))).drop("lang")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document lies in the packed training sequences."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", F.char_length("text").alias("length"), F.xxhash64("text").alias("copies"))
    packed = packing.pack(docs, F.col("length"), F.col("source"), F.col("copies"))
    return packed.select("doc_id", "source", "sequence", "offset", "start", "size")


def held_out(doc_id: Column) -> Column:
    """One document in five is never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_quality_model(spark: SparkSession, root: str) -> quality_votes.VotingModel:
    labels = read_table(spark, root, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return quality_votes.fit(labels, read_table(spark, root, "documents"))


def score_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document from the labelled documents most like it."""
    score = quality_votes.quality_score(F.col("text"), fit_quality_model(spark, root))
    scored = read_table(spark, root, "documents").select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it is the one kept."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents").select("doc_id", "text"))


def remove_repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document also occurs elsewhere, and a digest of what remains."""
    cut = repeated_text.remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return cut.select(
        "doc_id", (F.octet_length("rest") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans", F.sha2("rest", 256).alias("kept_sha256"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources reads of every document.

    Sources weigh 5, 2 and 1 by turns in the order of their names. The mix has half as many
    words again as the documents, and reads none of them more than twice.
    """
    docs = materialize(read_table(spark, root, "documents").select("doc_id", "source", F.regexp_count("text", F.lit(WORD)).cast("long").alias("size")).fillna(0, "size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weights = docs.select("source").distinct().select("source", F.get(F.array(*map(F.lit, SOURCE_WEIGHTS)), (place - 1) % len(SOURCE_WEIGHTS)).alias("weight"))
    mixed = mixing.mix_sources(docs, F.col("doc_id"), F.col("size"), F.col("source"), weights, share=1.5, max_epochs=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def search_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by ranked words."""
    index = lexical_search.build_index(read_table(spark, root, "documents"), F.col("doc_id"), F.col("text"))
    found = lexical_search.search(index, read_table(spark, root, "benchmark"), F.col("item_id"), F.col("text"))
    return found.withColumnRenamed("query_id", "item_id")


def mine_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each lang whose words belong together most."""
    return collocations.collocations(read_table(spark, root, "documents"), F.col("lang"), F.col("text"))
