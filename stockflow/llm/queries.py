"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)``, reads whole tables and returns one
row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import decontamination, exact_copies, language_model, mixing, ngram_join, personal_data, quality, repeated_text, secret_scan, token_files
from stockflow.llm.folders import new_folder
from stockflow.llm.repeated_phrases import remove_repeated_phrases

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
#: Documents that score below are junk.
QUALITY_THRESHOLD = 0.3
#: Share of all tokens that the production mix keeps; combinations too small for their target are kept whole.
TOKEN_BUDGET = 0.87


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def fold(id_column: str = "doc_id", folds: int = 5) -> Column:
    """Which of ``folds`` equal parts of the corpus a document falls in."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def sha256_of(parts: Column) -> Column:
    return F.sha2(F.concat_ws(",", parts), 256)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat benchmark items, and whether they make up 5% of it."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    found = decontamination.benchmark_overlap(docs, items, keep=["doc_id"]).select("doc_id", "benchmark_overlap.*")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha256_of(F.col("item_ids")).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
        "spans",
    )


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    return (n_hit > 0) & (20 * n_hit >= n_words)


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as packed token files and index the documents in them."""
    path = new_folder(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), END_ID)
    return token_files.document_index(spark, path)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, by a model that has not seen the held-out fifth."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    weights = quality.train(docs, labels.where(fold() != 0), "quality")
    return quality.with_score(docs, weights, keep=["doc_id"]).select(
        "doc_id",
        (fold() == 0).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def topic() -> Column:
    """A coarse topic: the form a text is written in."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.length(text) - F.length(F.translate(text, "\n", ""))
    return (
        F.when(F.length(text) == 0, "empty")
        .when(lines * 200 > F.length(text), "list")
        .when(text.rlike("(?i)licen[sc]e|copyright"), "legal")
        .otherwise("prose")
    )


def mixed(docs: DataFrame) -> DataFrame:
    """Documents with the production mix: larger groups tempered slightly towards smaller ones."""
    return mixing.mixture(
        docs,
        {"source": F.col("source"), "lang": F.col("lang"), "topic": topic()},
        {"source": 0.9, "lang": 0.9, "topic": 1.0},
        F.ceil(F.octet_length("text") / 4),  # about four bytes a token
        TOKEN_BUDGET,
    )


def mixture_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling weight, probability and decision of each document under the production mix."""
    return mixed(read_table(spark, data_dir, "documents")).select("doc_id", "source", "lang", "mixing.*")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and the one of each group that stays."""
    return exact_copies.exact_copies(read_table(spark, data_dir, "documents"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials, keys and random tokens in each document."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        *[count_of(F.col("known"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mail addresses, IP addresses, card and phone numbers and likely personal data in each document."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    strict = F.filter("spans", lambda s: s["strict"])
    return found.select(
        "doc_id",
        *[count_of(strict, kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        F.sha2(listed(strict), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a model of the corpus without the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    return language_model.score_documents(docs, fold() != 1).withColumn("held_out", fold() == 1)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly equal documents: 90% of their three-word shingles in common."""
    return ngram_join.near_duplicates(read_table(spark, data_dir, "documents"), size=3, percent=90)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that repeat 100 bytes of earlier text."""
    found = repeated_text.repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat 20 words of earlier text, and a digest of the rest."""
    found = remove_repeated_phrases(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
