"""Cleaned inputs of a landed data folder, as lazy DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import cleaning
from stockflow.operators.series import demand_series
from stockflow.sources import raw


def dim_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_dim_sku(raw.read_sku_master(spark, data_dir))


def daily_demand(spark: SparkSession, data_dir: str, dim: DataFrame | None = None) -> DataFrame:
    dim = dim if dim is not None else dim_sku(spark, data_dir)
    return cleaning.clean_daily_demand(raw.read_daily_demand(spark, data_dir), dim)


def ledger(spark: SparkSession, data_dir: str, dim: DataFrame | None = None) -> DataFrame:
    dim = dim if dim is not None else dim_sku(spark, data_dir)
    return cleaning.clean_ledger(raw.read_stock_ledger(spark, data_dir), dim)


def series(spark: SparkSession, data_dir: str, dim: DataFrame | None = None) -> DataFrame:
    """Each known SKU's dense daily demand, own first to last day."""
    return demand_series(daily_demand(spark, data_dir, dim))
