"""Exact copies through an extendible-hash index.

The index holds one small entry per document, in buckets that are ranges of
the hash key. A bucket over its capacity splits in two, one more bit of the
key telling the halves apart, so the directory doubles only where keys are
dense. Texts move only where a key repeats; there they are compared byte by
byte. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.folders import stored

#: Keys per bucket.
CAPACITY = 200_000


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def directory(keys: DataFrame, capacity: int = CAPACITY) -> tuple[DataFrame, int]:
    """Split the key space into buckets of at most ``capacity`` distinct keys.

    Returns a table of ``leaf`` (the key's leading bits) and ``bucket``, and
    how many bits a leaf has. Each leaf belongs to the largest range around it
    that is not overfull, just as repeated splitting would leave it.
    """
    bits = max(1, (keys.count() // capacity).bit_length() + 3)
    leaves = keys.groupBy(leaf_of(F.col("key"), bits).alias("leaf")).agg(F.count(F.lit(1)).alias("n"))
    depths = leaves.select("leaf", "n", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    ranges = depths.withColumn("range", F.expr(f"shiftright(leaf, {bits} - depth)"))
    sizes = ranges.groupBy("depth", "range").agg(F.sum("n").alias("size"))
    fits = (F.col("size") <= capacity) | (F.col("depth") == bits)
    owners = ranges.join(sizes.where(fits), ["depth", "range"]).groupBy("leaf").agg(F.min("depth").alias("depth"))
    return owners.select("leaf", F.expr(f"shiftleft(shiftright(leaf, {bits} - depth), {bits} - depth)").alias("bucket")), bits


def leaf_of(key: Column, bits: int) -> Column:
    """The leading ``bits`` bits of a 64-bit key."""
    return F.shiftrightunsigned(key, 64 - bits)


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find documents with equal texts; the one with the smallest id stays.

    Texts are equal when they are the same bytes after :func:`normalised`.
    Returns one row per document: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``. Null and empty texts are equal. Null ids come
    last; of repeated ids in a group one row is kept. An empty table gives no
    rows. Other columns are not read.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), normalised(F.col(text_column)).alias("text"))
    entries = stored(
        source.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            F.xxhash64("text").alias("key"),
            F.sha2("text", 256).alias("text_sha256"),
        ),
        "exact-copies",
    )
    owners, bits = directory(entries.select("key").distinct())
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    buckets = entries.groupBy("key", "text_sha256").agg(F.min(rank).alias("first"), F.count(F.lit(1)).alias("n"))
    buckets = buckets.withColumn("leaf", leaf_of(F.col("key"), bits)).join(owners, "leaf").drop("leaf")
    index = stored(buckets.repartition("bucket").sortWithinPartitions("bucket", "key"), "exact-copies-index")

    # Bytes are compared by grouping on the text itself, which also keeps texts apart that share a key.
    repeated = index.groupBy("key").agg(F.sum("n").alias("n")).where("n > 1").select("key")
    suspects = entries.join(repeated, "key", "left_semi").select(F.col("doc_id").alias("id")).distinct()
    texts = source.join(suspects, source["doc_id"].eqNullSafe(suspects["id"]), "left_semi")
    compared = texts.groupBy(F.xxhash64("text").alias("key"), "text").agg(F.count(F.lit(1)).alias("equal"))
    compared = compared.select("key", F.sha2("text", 256).alias("text_sha256"), "equal")
    groups = index.join(compared, ["key", "text_sha256"], "left").select(
        "key", "text_sha256", "first", F.coalesce("equal", F.lit(1)).alias("group_size")
    )
    return entries.join(groups, ["key", "text_sha256"]).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        F.col("group_size").cast("long").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )
