"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame; its result is
written as Parquet and read again as the next stage's ``docs``. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simlake.io import materialize, read_table
from simlake.llm import jobs, near_duplicates, packing, quality_rules, quality_votes, repeated_text


def drop_bad_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that resemble those labelled as bad."""
    labels = read_table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    score = quality_votes.quality_score(F.col("text"), quality_votes.fit(labels, docs))
    return docs.where(score >= jobs.MIN_QUALITY)


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are short, repeat themselves or read unlike their language."""
    return quality_rules.judge(materialize(quality_rules.measure(docs))).where("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that occur more than once; a document may be left without text."""
    text = repeated_text.rest_text(F.col("rest"))
    return repeated_text.remove_repeats(docs.drop("n_chars")).withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of text of every training sequence, with their place in it."""
    packed = packing.pack(docs, F.char_length("text"), F.col("source"), F.xxhash64("text"))
    piece = F.substr("text", (F.col("start") + 1).cast("int"), F.col("size").cast("int"))
    return packed.select("sequence", "offset", "doc_id", "start", "size", "lang", "source", piece.alias("text"))


STAGES = [
    ("quality classifier", drop_bad_quality),
    ("quality rules", drop_rule_breakers),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, root))
    return docs
