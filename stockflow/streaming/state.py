"""Durable state of the streaming jobs, kept as written tables.

Each micro-batch appends its raw rows to a *landed* table and then appends
freshly recomputed results for the keys it touched to a *result log*,
tagged with the batch id. The current result of a key is its rows from the
latest batch that touched it. Both tables only grow, so a batch that is
re-run after a failure (the stream checkpoint replays it with the same id)
adds identical copies, which readers collapse: landed rows are cleaned
first-row-wins by ``src_line`` or deduplicated by ``line_id``, and result
rows are deduplicated within their batch.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.session import output_root

BATCH_ID = "batch_id"
BUCKET = "sku_bucket"
DEFAULT_BUCKETS = 32


def sku_bucket(buckets: int = DEFAULT_BUCKETS) -> Column:
    """A stable hash bucket of ``sku_id``, the partition column of landed
    tables, so a batch re-reads only the buckets of the SKUs it touched."""
    return F.pmod(F.xxhash64(F.col("sku_id")), F.lit(buckets)).cast("int")


def state_root(spark: SparkSession, job: str, source: str, root: str | None = None) -> str:
    """Where a streaming job keeps its checkpoint and tables: one folder per
    job and source, so a restart finds its own state again."""
    if root:
        return root.rstrip("/")
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return f"{output_root(spark)}/streams/{job}/{tag}"


def append_rows(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    writer = df.withColumn(BATCH_ID, F.lit(batch_id).cast("long")).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """A state table, or None before the first batch has written it."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def current_results(log: DataFrame, key: list[str], row_key: list[str]) -> DataFrame:
    """Rows of each ``key`` from the latest batch that wrote it, one per
    ``row_key``."""
    latest = log.groupBy(*key).agg(F.max(BATCH_ID).alias(BATCH_ID))
    current = log.join(latest, [*key, BATCH_ID], "left_semi")
    return current.dropDuplicates(row_key).drop(BATCH_ID)


def with_batch_id(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(BATCH_ID, T.LongType())])
