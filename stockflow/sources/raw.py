"""Readers for the landed raw tables.

Each raw table is read with its declared schema, so nothing is inferred and
columns bind by name. A table whose columns differ from the declared ones
can be checked first with :func:`stockflow.operators.validation.raw_column_check`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow import schema as S


def table_path(data_dir: str, table: str) -> str:
    """Location of a raw table: ``<data_dir>/<table>.parquet``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def raw_columns(spark: SparkSession, data_dir: str, table: str) -> list[str]:
    """Column names of a landed table, read from its file footers only."""
    return spark.read.parquet(table_path(data_dir, table)).columns


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A raw table with its declared schema.

    The schema is given to the reader, so no job is spent inferring it from
    file footers, and columns bind by name: declared columns missing from
    the files read as NULL; extra columns are not read. A file whose column
    has another type fails the read rather than being silently converted.
    """
    declared = S.RAW_SCHEMAS[table]
    return spark.read.schema(declared).parquet(table_path(data_dir, table))


def read_in_order(spark: SparkSession, data_dir: str, tables: list[str]) -> DataFrame:
    """Raw tables of one schema as a single one, the rows of earlier tables
    coming first: the source position becomes (table number, position)."""
    numbered = [
        read_raw(spark, data_dir, table).withColumn(S.SOURCE_POSITION, F.struct(F.lit(i).alias("table"), S.SOURCE_POSITION))
        for i, table in enumerate(tables)
    ]
    return reduce(DataFrame.unionByName, numbered)


def read_sku_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, S.RAW_SKU_MASTER)


def read_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, S.RAW_DAILY_DEMAND)


def read_stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, S.RAW_STOCK_LEDGER)


def read_demand_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, S.RAW_DEMAND_LINES)


def read_reorder_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, S.RAW_REORDER_POLICIES)


def stream_glob(data_dir: str, table: str) -> str:
    """A file-stream source path for one landed table.

    A stream source must name a folder or a glob, so the last character of
    the file name becomes a one-character class: the glob matches that table
    alone, as a file or as a folder of part files.
    """
    path = table_path(data_dir, table)
    return f"{path[:-1]}[{path[-1]}]"
