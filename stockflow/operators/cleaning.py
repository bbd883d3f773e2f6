"""Cleaning raw inputs into the star tables.

Rules, in order:

1. Fact dates keep only their calendar day; a value that is not a valid day
   fails the job.
2. Per key (``sku_id`` for the catalogue, ``(sku_id, day)`` for facts) the
   row with the smallest ``src_line`` wins. Values are never summed.
3. Fact rows whose ``sku_id`` is not in the cleaned catalogue are dropped.
   Ids are compared exactly: case and spaces count.
4. Negative demand is raised to 0 and truncated to an integer; NULL demand
   left after steps 1-3 fails the job. Negative ledger stock and stockout
   are raised to 0; NULL stays NULL.

"First row" is one ``min_by(column, src_line)`` aggregate per column: it
combines partially before the shuffle, so repeated rows and hot keys
collapse map-side and no key is ever gathered into one task, and Catalyst
drops the aggregates (and the scanned columns) a report does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow import schema as S
from stockflow.functions.dates import day_or_fail


def first_row_per_key(df: DataFrame, keys: list[str], order: str = S.SOURCE_POSITION) -> DataFrame:
    """Keep the row with the smallest ``order`` per key (ties are copies,
    so taking each column from the smallest ``order`` rebuilds that row)."""
    others = [c for c in df.columns if c not in keys and c != order]
    firsts = [F.min_by(F.col(c), F.col(order)).alias(c) for c in others]
    return df.groupBy(*keys).agg(F.min(order).alias(order), *firsts)


def clean_dim_sku(sku_master: DataFrame) -> DataFrame:
    """The SKU dimension: the first catalogue row per ``sku_id``, typed as
    ``dim_sku``. Text is not trimmed, recased or repaired."""
    first = first_row_per_key(sku_master, ["sku_id"])
    return first.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in S.DIM_SKU_SCHEMA.fields])


def with_day(fact: DataFrame, what: str) -> DataFrame:
    """Replace the ``date`` text by its calendar day, failing on bad values."""
    return fact.withColumn("date", day_or_fail(F.col("date"), what))


def known_skus(fact: DataFrame, dim_sku: DataFrame, check: Column | None = None) -> DataFrame:
    """Dated fact rows whose ``sku_id`` is in the dimension.

    Rows of unknown SKUs are dropped only after their date was checked, and
    ``check`` runs on the rows that stay. Both hold under every plan because
    one condition needs the fact's and the dimension's columns: it can neither
    move below the join nor be left out.
    """
    marked = fact.join(dim_sku.select("sku_id", F.lit(True).alias("_known")), "sku_id", "left")
    known = F.coalesce(F.col("_known"), F.col("date") < F.lit("0001-01-01").cast("date"))
    passed = known if check is None else F.when(known, check).otherwise(F.lit(False))
    return marked.where(passed).drop("_known")


def _non_negative(c: Column) -> Column:
    """Raise negatives to 0 and keep NULL (``greatest`` would turn NULL to 0)."""
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def clean_daily_demand(daily_demand: DataFrame, dim_sku: DataFrame) -> DataFrame:
    """The demand fact: one whole, non-negative demand per known SKU and day."""
    dated = with_day(daily_demand.select("sku_id", "date", "demand_units", S.SOURCE_POSITION), "daily_demand date")
    first = first_row_per_key(dated, ["sku_id", "date"])
    demand = F.col("demand_units")
    missing = F.raise_error(F.lit("NULL demand_units in cleaned daily demand")).cast("boolean")
    kept = known_skus(first, dim_sku, F.when(demand.isNull(), missing).otherwise(F.lit(True)))
    return kept.select("sku_id", "date", _non_negative(demand).cast("int").alias("demand_units"))


def clean_ledger(stock_ledger: DataFrame, dim_sku: DataFrame) -> DataFrame:
    """The loaded ledger: first row per known SKU and day, negative stock
    and stockout raised to 0, typed as ``fact_inventory``. Nothing else is
    repaired, so stored values may disagree with clipped units."""
    cols = [f.name for f in S.FACT_INVENTORY_SCHEMA.fields]
    dated = with_day(stock_ledger.select(*cols, S.SOURCE_POSITION), "stock_ledger date")
    first = first_row_per_key(dated, ["sku_id", "date"])
    kept = known_skus(first, dim_sku)
    clipped = kept.withColumns(
        {
            "on_hand_units": _non_negative(F.col("on_hand_units")),
            "stockout_units": _non_negative(F.col("stockout_units")),
        }
    )
    return clipped.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in S.FACT_INVENTORY_SCHEMA.fields])


def clean_star(sku_master: DataFrame, daily_demand: DataFrame, stock_ledger: DataFrame) -> dict[str, DataFrame]:
    """All three star tables from the three raw tables."""
    dim = clean_dim_sku(sku_master)
    return {
        S.DIM_SKU: dim,
        S.FACT_DAILY_DEMAND: clean_daily_demand(daily_demand, dim),
        S.FACT_INVENTORY: clean_ledger(stock_ledger, dim),
    }
