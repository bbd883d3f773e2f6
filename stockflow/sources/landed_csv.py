"""Raw tables landed as headered CSV files.

Source systems often export the catalogue, the demand extract and the
stock ledger as CSV. :func:`read_landed_csv` reads such a file (or a folder
of part files) as the matching raw table, so every cleaning job and report
runs on it unchanged:

- the header is checked first: a missing required column or a column the
  star does not know fails the read and names the columns;
- every field is read as text and then cast by name to the declared raw
  type (:func:`conform_schema`), so column order does not matter and an
  absent optional column reads as NULL;
- rows are numbered in source order (files by path, then place in the
  file) as ``src_line``, which decides which copy of a repeated key is the
  first one. A file that carries its own ``src_line`` keeps it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow import schema as S
from stockflow.operators.validation import column_problems

# RFC 4180 quoting, as the star CSV export writes it. With enforceSchema off,
# every part file's header is checked against the column names, so a file
# whose columns come in another order fails instead of being read by position.
LANDED_CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


class LandedColumnsError(ValueError):
    """A landed table lacks required columns or has unknown ones."""


def _check_columns(table: str, columns: list[str]) -> None:
    problems = column_problems({table: columns})
    if problems:
        detail = ", ".join(f"{column} ({problem})" for _, column, problem in problems)
        raise LandedColumnsError(f"{table}: {detail}")


def _from_text(text: Column, dtype: T.DataType, name: str) -> Column:
    """Text to ``dtype``. Integer columns also take whole numbers written
    with a decimal point (``315.0``, as many exporters write integer columns
    that hold NULLs); a real fraction fails like any malformed number."""
    if not isinstance(dtype, T.IntegralType):
        return text.cast(dtype)
    number = text.cast(T.DecimalType(38, 10))
    return (
        F.when(number.isNull(), F.lit(None).cast(dtype))
        .when(number == F.floor(number), number.cast(dtype))
        .otherwise(F.raise_error(F.concat(F.lit(f"not a whole number in {name}: "), text)).cast(dtype))
    )


def conform_schema(df: DataFrame, table: str) -> DataFrame:
    """Fit ``df`` to the declared schema of raw table ``table`` by column
    name.

    Missing required columns and unknown columns fail with their names;
    an absent optional column becomes a typed NULL; every other column is
    cast to its declared type. Column order in ``df`` does not matter.
    """
    _check_columns(table, df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for f in S.RAW_SCHEMAS[table].fields:
        if f.name not in types:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(types[f.name], T.StringType):
            out.append(_from_text(F.col(f.name), f.dataType, f.name).alias(f.name))
        else:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*out)


def with_source_position(df: DataFrame, out: str = S.SOURCE_POSITION) -> DataFrame:
    """Number the rows of a file scan 1, 2, ... in source order: files by
    path, rows by their place in the file.

    Within one input split the rows keep their file order, and the splits
    of one file follow each other in file order. So a row's position is its
    offset inside its split plus the rows of all earlier splits. The split
    sizes come from a table with one row per (file, split): bounded by the
    number of splits, not rows, and broadcast back keyed by the split and a
    64-bit hash of the path (files sharing one split never collide in
    practice), so the paths themselves are not shipped to every task.
    """
    tagged = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.spark_partition_id().alias("_split"),
        F.monotonically_increasing_id().alias("_row_id"),
    )
    pieces = tagged.groupBy("_file", "_split").agg(
        F.min("_row_id").alias("_first_id"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.orderBy("_file", "_first_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        F.xxhash64("_file").alias("_file_key"),
        "_split",
        "_first_id",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
    )
    keyed = tagged.withColumn("_file_key", F.xxhash64("_file"))
    numbered = keyed.join(F.broadcast(offsets), ["_file_key", "_split"], "inner")
    position = F.col("_offset") + (F.col("_row_id") - F.col("_first_id")) + F.lit(1)
    return numbered.select(*df.columns, position.cast("long").alias(out))


def read_landed_csv(spark: SparkSession, path: str, table: str, multi_line: bool = False) -> DataFrame:
    """A landed headered CSV (file or folder of part files) as raw table
    ``table`` (``sku_master``, ``daily_demand`` or ``stock_ledger``).

    ``multi_line`` allows quoted fields with line breaks; such files cannot
    be split, so a large single file is then read by one task. Leave it off
    for splittable reads of big extracts without embedded line breaks.
    """
    options = {**LANDED_CSV_OPTIONS, "multiLine": "true" if multi_line else "false"}
    header = spark.read.options(**options).csv(path).columns
    _check_columns(table, header)
    as_text = T.StructType([T.StructField(name, T.StringType()) for name in header])
    df = spark.read.options(**options).schema(as_text).csv(path)
    if S.SOURCE_POSITION not in header:
        df = with_source_position(df)
    return conform_schema(df, table)
