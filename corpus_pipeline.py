"""From raw documents to training tokens, stage by stage.

Each stage takes the documents that the one before it kept, as read back from
Parquet, and returns those that go on, with the columns of ``documents``. The
last one writes token files and returns their index.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import decontamination, ngram_join, quality, token_files
from stockflow.llm.folders import new_folder, stored
from stockflow.llm.queries import END_ID, QUALITY_THRESHOLD, TOKENIZER_FILE, is_contaminated, mixed, read_table


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    weights = quality.train(docs, read_table(spark, sf_dir, "labels"), "quality")
    scored = quality.with_score(docs, weights, result="_quality")
    return scored.where(F.col("_quality") >= QUALITY_THRESHOLD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones.

    A document is an id with a text: rows that repeat both are one document,
    and texts that share an id are judged each. Rows without an id are in no
    group and stay.
    """
    several = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated, keyed = stored(several.select("doc_id"), "repeated-ids"), docs.withColumn("_document", F.col("doc_id"))
    if not repeated.isEmpty():
        again = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
        key = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
        keyed = docs.join(repeated, "doc_id", "left_anti").unionByName(again).withColumn("_document", key)
        keyed = stored(keyed, "documents")
    later = ngram_join.near_duplicates(keyed, id_column="_document").where("doc_id <> component_id")
    later = stored(later.select(F.col("doc_id").alias("_document")), "near-duplicates")
    return keyed.join(later, "_document", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items in 5% of their words or more."""
    found = decontamination.benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark"), result="_overlap")
    return found.where(~is_contaminated(F.col("_overlap.n_hit"), F.col("_overlap.n_words"))).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to the production mix of sources, languages and topics."""
    return mixed(docs).where("mixing.kept").select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write packed token files; returns each document's place, length and checksum."""
    path = new_folder(spark, "tokens")
    token_files.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), END_ID)
    return token_files.document_index(spark, path)


STAGES = [
    ("quality classifier", drop_junk),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix_sources),
    ("token ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the index of the token files."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
