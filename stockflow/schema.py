"""Star schema, raw input layout and policy defaults.

The star holds one dimension and two facts:

- ``dim_sku``: one row per SKU.
- ``fact_daily_demand``: one row per SKU and day, the units customers wanted.
- ``fact_inventory``: one row per SKU and day, the stock ledger.

Raw inputs are landed before cleaning and carry ``src_line``, the source
position that decides which of several rows for one key is the first.
"""

from __future__ import annotations

from pyspark.sql import types as T

DIM_SKU = "dim_sku"
FACT_DAILY_DEMAND = "fact_daily_demand"
FACT_INVENTORY = "fact_inventory"
STAR_TABLES = (DIM_SKU, FACT_DAILY_DEMAND, FACT_INVENTORY)

# Raw table name for each star table.
RAW_SKU_MASTER = "sku_master"
RAW_DAILY_DEMAND = "daily_demand"
RAW_EQUIPMENT_MASTER = "equipment_master"
RAW_EQUIPMENT_DEMAND = "equipment_demand"
RAW_STOCK_LEDGER = "stock_ledger"
RAW_DEMAND_LINES = "demand_lines"
RAW_REORDER_POLICIES = "reorder_policies"
RAW_FOR_STAR = {
    DIM_SKU: RAW_SKU_MASTER,
    FACT_DAILY_DEMAND: RAW_DAILY_DEMAND,
    FACT_INVENTORY: RAW_STOCK_LEDGER,
}

SOURCE_POSITION = "src_line"

SERIALISED = "serialised"
NON_SERIALISED = "non-serialised"

UNIT = T.DecimalType(12, 2)
COVER = T.DecimalType(12, 1)
MONEY = T.DecimalType(14, 2)
PRICE = T.DecimalType(10, 2)
SHAPE = T.DecimalType(10, 3)

DIM_SKU_SCHEMA = T.StructType(
    [
        T.StructField("sku_id", T.StringType()),
        T.StructField("sku_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("tracking_type", T.StringType()),
        T.StructField("supplier", T.StringType()),
        T.StructField("unit_cost", PRICE),
        T.StructField("unit_price", PRICE),
        T.StructField("lead_time_days", T.IntegerType()),
        T.StructField("base_daily_demand", SHAPE),
        T.StructField("trend_per_year", SHAPE),
        T.StructField("weekly_amplitude", SHAPE),
        T.StructField("noise_cv", SHAPE),
    ]
)

FACT_DAILY_DEMAND_SCHEMA = T.StructType(
    [
        T.StructField("sku_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("demand_units", T.IntegerType()),
    ]
)

# The seven unit columns of the ledger, in ledger order.
LEDGER_UNIT_COLUMNS = (
    "units_sold",
    "stockout_units",
    "on_hand_units",
    "in_transit_units",
    "order_placed_units",
    "received_units",
    "overstock_units",
)
LEDGER_POLICY_COLUMNS = ("reorder_point", "order_up_to_level", "safety_stock")
LEDGER_FLAG_COLUMNS = ("is_stockout", "is_overstock")
LEDGER_MONEY_COLUMNS = ("lost_sales_value", "on_hand_value", "overstock_value")

FACT_INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("sku_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("demand_units", T.IntegerType()),
        *[T.StructField(c, UNIT) for c in LEDGER_UNIT_COLUMNS],
        T.StructField("days_of_cover", COVER),
        *[T.StructField(c, UNIT) for c in LEDGER_POLICY_COLUMNS],
        *[T.StructField(c, T.ShortType()) for c in LEDGER_FLAG_COLUMNS],
        *[T.StructField(c, MONEY) for c in LEDGER_MONEY_COLUMNS],
    ]
)

STAR_SCHEMAS = {
    DIM_SKU: DIM_SKU_SCHEMA,
    FACT_DAILY_DEMAND: FACT_DAILY_DEMAND_SCHEMA,
    FACT_INVENTORY: FACT_INVENTORY_SCHEMA,
}

# Columns without which a raw table cannot be cleaned at all.
REQUIRED_COLUMNS = {
    RAW_SKU_MASTER: ("sku_id", "category", "tracking_type", "unit_cost", "unit_price", "lead_time_days"),
    RAW_DAILY_DEMAND: ("sku_id", "date", "demand_units"),
    RAW_STOCK_LEDGER: ("sku_id", "date", "on_hand_units", "stockout_units"),
}

# Raw tables as landed: star columns in source types (dates as text, demand
# possibly fractional) plus the source position.
RAW_SKU_MASTER_SCHEMA = T.StructType(
    [
        T.StructField("sku_id", T.StringType()),
        T.StructField("sku_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("tracking_type", T.StringType()),
        T.StructField("supplier", T.StringType()),
        T.StructField("unit_cost", T.DoubleType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("lead_time_days", T.LongType()),
        T.StructField("base_daily_demand", T.DoubleType()),
        T.StructField("trend_per_year", T.DoubleType()),
        T.StructField("weekly_amplitude", T.DoubleType()),
        T.StructField("noise_cv", T.DoubleType()),
        T.StructField(SOURCE_POSITION, T.LongType()),
    ]
)

RAW_DAILY_DEMAND_SCHEMA = T.StructType(
    [
        T.StructField("sku_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("demand_units", T.DoubleType()),
        T.StructField(SOURCE_POSITION, T.LongType()),
    ]
)

RAW_STOCK_LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("sku_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("demand_units", T.LongType()),
        *[T.StructField(c, T.DoubleType()) for c in LEDGER_UNIT_COLUMNS],
        T.StructField("days_of_cover", T.DoubleType()),
        *[T.StructField(c, T.DoubleType()) for c in LEDGER_POLICY_COLUMNS],
        *[T.StructField(c, T.LongType()) for c in LEDGER_FLAG_COLUMNS],
        *[T.StructField(c, T.DoubleType()) for c in LEDGER_MONEY_COLUMNS],
        T.StructField(SOURCE_POSITION, T.LongType()),
    ]
)

RAW_DEMAND_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("order_ref", T.StringType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("ordered_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("channel", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

RAW_REORDER_POLICIES_SCHEMA = T.StructType(
    [
        T.StructField("policy_id", T.LongType()),
        T.StructField("policy_set", T.StringType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("reorder_point", T.DoubleType()),
        T.StructField("order_up_to_level", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

RAW_SCHEMAS = {
    RAW_SKU_MASTER: RAW_SKU_MASTER_SCHEMA,
    RAW_DAILY_DEMAND: RAW_DAILY_DEMAND_SCHEMA,
    RAW_EQUIPMENT_MASTER: RAW_SKU_MASTER_SCHEMA,
    RAW_EQUIPMENT_DEMAND: RAW_DAILY_DEMAND_SCHEMA,
    RAW_STOCK_LEDGER: RAW_STOCK_LEDGER_SCHEMA,
    RAW_DEMAND_LINES: RAW_DEMAND_LINES_SCHEMA,
    RAW_REORDER_POLICIES: RAW_REORDER_POLICIES_SCHEMA,
}

# Policy defaults: service factor z for about 95% cycle service, review
# period and buffer in days, and the window lengths in series days.
DEFAULT_Z = 1.65
DEFAULT_REVIEW_DAYS = 7
DEFAULT_POLICY_WINDOW = 120
DEFAULT_RECENT_WINDOW = 28
DEFAULT_OVERSTOCK_BUFFER_DAYS = 21
# Floors: the least mean daily demand a policy assumes, and the least recent
# demand that days of cover divide by.
MIN_AVG_DAILY = 0.001
MIN_RECENT_AVG = 0.1
# ABC cuts on the cumulative revenue share, in percent.
ABC_CUT_A = 80.0
ABC_CUT_B = 95.0
# Calendar of the demand-line backtest, both ends inclusive.
DEFAULT_SPAN_START = "2024-06-01"
DEFAULT_SPAN_END = "2026-06-01"
