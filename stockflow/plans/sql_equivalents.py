"""DuckDB SQL stating what the report and cleaning jobs return.

Each constant is a self-contained query over the raw tables, registered as
views under their own names (``sku_master``, ``daily_demand``,
``stock_ledger``, ``demand_lines``, ``reorder_policies``). They are written
independently of the Spark code, from the same rules, so comparing the two
checks the jobs on a second engine. Cleaning is shared as CTEs.

Percentages use the same exact integer rounding as the jobs; decimal sums
are exact in both engines.
"""

from __future__ import annotations


def _day(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T].*)?$') "
        f"THEN TRY_CAST(substr({col}, 1, 10) AS DATE) END"
    )


def pct(n: str, d: str, digits: int = 1) -> str:
    """``n / d`` rounded half away from zero, for whole-number n and d."""
    m = 10**digits
    return (
        f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 OR ({n}) IS NULL THEN NULL "
        f"ELSE CAST(sign({n}) * sign({d}) * ((2 * {m} * abs({n}) + abs({d})) // (2 * abs({d}))) AS DOUBLE) / {m} END)"
    )


def fill(sold_sum: str, demand_sum: str) -> str:
    """Fill rate from a two-decimal sold sum and a whole demand sum."""
    return pct(f"CAST(({sold_sum}) * 100 AS BIGINT)", f"CAST(({demand_sum}) AS BIGINT)", 1)


def round_even_2(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100)"


CLEAN_DIM_SKU_CTE = """
clean_dim_sku AS (
    SELECT sku_id, sku_name, category, tracking_type, supplier,
           CAST(unit_cost AS DECIMAL(10,2)) AS unit_cost,
           CAST(unit_price AS DECIMAL(10,2)) AS unit_price,
           CAST(lead_time_days AS INTEGER) AS lead_time_days,
           CAST(base_daily_demand AS DECIMAL(10,3)) AS base_daily_demand,
           CAST(trend_per_year AS DECIMAL(10,3)) AS trend_per_year,
           CAST(weekly_amplitude AS DECIMAL(10,3)) AS weekly_amplitude,
           CAST(noise_cv AS DECIMAL(10,3)) AS noise_cv
    FROM sku_master
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY src_line) = 1
)"""

CLEAN_DAILY_DEMAND_CTE = f"""
demand_dated AS (
    SELECT sku_id, {_day('"date"')} AS d_day, demand_units, src_line FROM daily_demand
),
demand_first AS (
    SELECT * FROM demand_dated
    QUALIFY row_number() OVER (PARTITION BY sku_id, d_day ORDER BY src_line) = 1
),
clean_daily_demand AS (
    SELECT sku_id, d_day AS "date",
           CAST(trunc(CASE WHEN demand_units < 0 THEN 0 ELSE demand_units END) AS INTEGER) AS demand_units
    FROM demand_first
    WHERE sku_id IN (SELECT sku_id FROM clean_dim_sku)
)"""

_UNIT = "DECIMAL(12,2)"
_MONEY = "DECIMAL(14,2)"

CLEAN_LEDGER_CTE = f"""
ledger_dated AS (
    SELECT *, {_day('"date"')} AS d_day FROM stock_ledger
),
ledger_first AS (
    SELECT * FROM ledger_dated
    QUALIFY row_number() OVER (PARTITION BY sku_id, d_day ORDER BY src_line) = 1
),
clean_ledger AS (
    SELECT sku_id, d_day AS "date",
           CAST(demand_units AS INTEGER) AS demand_units,
           CAST(units_sold AS {_UNIT}) AS units_sold,
           CAST(CASE WHEN stockout_units < 0 THEN 0 ELSE stockout_units END AS {_UNIT}) AS stockout_units,
           CAST(CASE WHEN on_hand_units < 0 THEN 0 ELSE on_hand_units END AS {_UNIT}) AS on_hand_units,
           CAST(in_transit_units AS {_UNIT}) AS in_transit_units,
           CAST(order_placed_units AS {_UNIT}) AS order_placed_units,
           CAST(received_units AS {_UNIT}) AS received_units,
           CAST(overstock_units AS {_UNIT}) AS overstock_units,
           CAST(days_of_cover AS DECIMAL(12,1)) AS days_of_cover,
           CAST(reorder_point AS {_UNIT}) AS reorder_point,
           CAST(order_up_to_level AS {_UNIT}) AS order_up_to_level,
           CAST(safety_stock AS {_UNIT}) AS safety_stock,
           CAST(is_stockout AS SMALLINT) AS is_stockout,
           CAST(is_overstock AS SMALLINT) AS is_overstock,
           CAST(lost_sales_value AS {_MONEY}) AS lost_sales_value,
           CAST(on_hand_value AS {_MONEY}) AS on_hand_value,
           CAST(overstock_value AS {_MONEY}) AS overstock_value
    FROM ledger_first
    WHERE sku_id IN (SELECT sku_id FROM clean_dim_sku)
)"""

WITH_DIM = f"WITH {CLEAN_DIM_SKU_CTE}\n"
WITH_DEMAND = f"WITH {CLEAN_DIM_SKU_CTE},{CLEAN_DAILY_DEMAND_CTE}\n"
WITH_LEDGER = f"WITH {CLEAN_DIM_SKU_CTE},{CLEAN_LEDGER_CTE}\n"
WITH_ALL = f"WITH {CLEAN_DIM_SKU_CTE},{CLEAN_DAILY_DEMAND_CTE},{CLEAN_LEDGER_CTE}\n"

CLEAN_DIM_SKU_SQL = WITH_DIM + "SELECT * FROM clean_dim_sku"
CLEAN_DAILY_DEMAND_SQL = WITH_DEMAND + "SELECT * FROM clean_daily_demand"
CLEAN_LEDGER_SQL = WITH_LEDGER + "SELECT * FROM clean_ledger"

STAR_ROW_COUNTS_SQL = WITH_ALL + """
SELECT 'dim_sku' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM clean_dim_sku
UNION ALL SELECT 'fact_daily_demand', CAST(count(*) AS BIGINT) FROM clean_daily_demand
UNION ALL SELECT 'fact_inventory', CAST(count(*) AS BIGINT) FROM clean_ledger"""

SERVICE_LEVEL_SQL = WITH_LEDGER + f"""
SELECT {fill('sum(units_sold)', 'sum(demand_units)')} AS service_level_pct FROM clean_ledger"""

_SKU_SERVICE = f"""
sku_service AS (
    SELECT sku_id,
           CAST(sum(demand_units) AS BIGINT) AS total_demand,
           CAST(sum(units_sold) AS DECIMAL(22,2)) AS units_sold,
           {fill('sum(units_sold)', 'sum(demand_units)')} AS service_level_pct,
           CAST(count(*) FILTER (WHERE is_stockout = 1) AS BIGINT) AS stockout_days,
           CAST(sum(lost_sales_value) AS DECIMAL(24,2)) AS total_lost_sales
    FROM clean_ledger GROUP BY sku_id
)"""

SKU_SERVICE_LEVEL_SQL = WITH_LEDGER.rstrip() + "," + _SKU_SERVICE + "\nSELECT * FROM sku_service"

WORST_SERVED_SKUS_SQL = WITH_LEDGER.rstrip() + "," + _SKU_SERVICE + """
SELECT sku_id, service_level_pct, total_demand FROM sku_service
ORDER BY service_level_pct ASC NULLS FIRST, sku_id LIMIT 10"""

_SKU_REVENUE = """
units_by_sku AS (SELECT sku_id, sum(units_sold) AS units FROM clean_ledger GROUP BY ALL),
sku_revenue AS (
    SELECT sku_id, CAST(round(units * unit_price, 0) AS DOUBLE) AS revenue
    FROM clean_dim_sku INNER JOIN units_by_sku USING (sku_id)
)"""

SKU_REVENUE_SQL = WITH_LEDGER.rstrip() + "," + _SKU_REVENUE + "\nSELECT * FROM sku_revenue"

_ABC = _SKU_REVENUE + f""",
abc_running AS (
    SELECT sku_id, revenue,
           sum(revenue) OVER (ORDER BY revenue DESC NULLS LAST) AS running_total,
           sum(revenue) OVER () AS grand_total
    FROM sku_revenue
),
abc AS (
    SELECT sku_id, revenue, running_total, grand_total,
           {pct('CAST(running_total AS BIGINT) * 100', 'CAST(grand_total AS BIGINT)')} AS cum_pct
    FROM abc_running
),
abc_classes AS (
    SELECT *, CASE WHEN cum_pct <= 80 THEN 'A' WHEN cum_pct <= 95 THEN 'B' ELSE 'C' END AS abc_class FROM abc
)"""

ABC_CLASS_SQL = WITH_LEDGER.rstrip() + "," + _ABC + "\nSELECT * FROM abc_classes ORDER BY revenue DESC NULLS LAST, sku_id"

LATEST_STATE_SQL = WITH_LEDGER + """
SELECT * FROM clean_ledger QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY "date" DESC) = 1"""

_PERIOD = """
period_lost AS (
    SELECT sku_id, CAST(round(sum(lost_sales_value), 0) AS DOUBLE) AS total_lost_sales FROM clean_ledger GROUP BY sku_id
)"""

PERIOD_LOST_SALES_SQL = WITH_LEDGER.rstrip() + "," + _PERIOD + "\nSELECT * FROM period_lost"

_ACTIONS = """
ending AS (
    SELECT sku_id, arg_max({'stock': on_hand_units, 'point': reorder_point, 'excess': overstock_value,
                            'out': is_stockout, 'over': is_overstock}, "date") AS last_day,
           CAST(round(sum(lost_sales_value), 0) AS DOUBLE) AS lost
    FROM clean_ledger GROUP BY ALL
),
actions AS (
    SELECT sku_id, sku_name, category, last_day.stock AS on_hand_units, last_day.point AS reorder_point,
           last_day.excess AS overstock_value, lost AS total_lost_sales,
           last_day.out AS is_stockout, last_day.over AS is_overstock,
           if(last_day.out = 1, lost, CAST(last_day.excess AS DOUBLE)) AS impact_value
    FROM ending INNER JOIN clean_dim_sku USING (sku_id)
    WHERE 1 IN (last_day.out, last_day.over)
)"""

ACTION_LIST_SQL = WITH_LEDGER.rstrip() + "," + _ACTIONS + "\nSELECT * FROM actions ORDER BY impact_value DESC NULLS LAST, sku_id"

TOP_LOST_SALES_SQL = WITH_LEDGER.rstrip() + "," + _PERIOD + """
SELECT sku_id, total_lost_sales AS lost FROM period_lost ORDER BY lost DESC NULLS LAST, sku_id LIMIT 5"""

TOP_STOCKOUT_DAYS_SQL = WITH_LEDGER + """
SELECT sku_id, "date", stockout_units, lost_sales_value FROM clean_ledger WHERE is_stockout = 1
ORDER BY lost_sales_value DESC NULLS LAST, sku_id, "date" LIMIT 3"""

TOP_OVERSTOCK_DAYS_SQL = WITH_LEDGER + """
SELECT sku_id, "date", overstock_units, overstock_value FROM clean_ledger WHERE is_overstock = 1
ORDER BY overstock_value DESC NULLS LAST, sku_id, "date" LIMIT 3"""

SKU_MIX_SQL = WITH_DIM + """
SELECT CAST(count(*) AS BIGINT) AS n_skus,
       CAST(count(*) FILTER (WHERE tracking_type = 'serialised') AS BIGINT) AS n_serialised,
       CAST(count(*) - count(*) FILTER (WHERE tracking_type = 'serialised') AS BIGINT) AS n_non_serialised
FROM clean_dim_sku"""

DEMAND_DAYS_SQL = WITH_DEMAND + 'SELECT CAST(count(DISTINCT "date") AS BIGINT) AS n_days FROM clean_daily_demand'

FLAG_RATES_SQL = WITH_LEDGER + f"""
SELECT CAST(count(*) FILTER (WHERE is_stockout = 1) AS BIGINT) AS stockout_days,
       {pct('count(*) FILTER (WHERE is_stockout = 1) * 100', 'count(*)')} AS stockout_pct,
       CAST(count(*) FILTER (WHERE is_overstock = 1) AS BIGINT) AS overstock_days,
       {pct('count(*) FILTER (WHERE is_overstock = 1) * 100', 'count(*)')} AS overstock_pct
FROM clean_ledger"""

MONEY_TOTALS_SQL = WITH_LEDGER + """
SELECT CAST(sum(lost_sales_value) AS DECIMAL(24,2)) AS total_lost_sales,
       CAST(sum(overstock_value) AS DECIMAL(24,2)) AS total_overstock_value
FROM clean_ledger"""

SERIALISED_OVERSTOCK_SHARE_SQL = WITH_LEDGER + f"""
, shares AS (
    SELECT CAST(coalesce(sum(CASE WHEN d.tracking_type = 'serialised' THEN f.overstock_value END), 0) AS DECIMAL(24,2)) AS serialised_value,
           CAST(coalesce(sum(f.overstock_value), 0) AS DECIMAL(24,2)) AS total_value
    FROM clean_ledger f LEFT JOIN clean_dim_sku d ON f.sku_id = d.sku_id
)
SELECT serialised_value, total_value,
       {pct('CAST(serialised_value * 100 AS BIGINT) * 100', 'CAST(total_value * 100 AS BIGINT)', 0)} AS share_pct
FROM shares"""

ABC_SUMMARY_SQL = WITH_LEDGER.rstrip() + "," + _ABC + f""",
classes AS (SELECT * FROM (VALUES ('A'), ('B'), ('C')) t(abc_class)),
per_class AS (SELECT abc_class, count(*) AS n, sum(revenue) AS rev FROM abc_classes GROUP BY abc_class),
totals AS (SELECT count(*) AS n_all, sum(revenue) AS grand FROM abc_classes)
SELECT c.abc_class,
       CAST(coalesce(p.n, 0) AS BIGINT) AS n_skus,
       {pct('coalesce(p.n, 0) * 100', 't.n_all')} AS sku_pct,
       {pct('CAST(coalesce(p.rev, 0) AS BIGINT) * 100', 'CAST(t.grand AS BIGINT)')} AS revenue_pct
FROM classes c LEFT JOIN per_class p ON c.abc_class = p.abc_class, totals t
ORDER BY c.abc_class"""


def _grouped(group_expr: str, group_name: str, join: str, extra: str = "") -> str:
    return f"""
SELECT {group_expr} AS {group_name},
       CAST(count(DISTINCT f.sku_id) AS BIGINT) AS n_skus,{extra}
       {fill('sum(f.units_sold)', 'sum(f.demand_units)')} AS service_level_pct,
       CAST(sum(f.lost_sales_value) AS DECIMAL(24,2)) AS lost_sales,
       CAST(sum(f.overstock_value) AS DECIMAL(24,2)) AS overstock_value,
       CAST(count(*) FILTER (WHERE f.is_stockout = 1) AS BIGINT) AS stockout_days
FROM clean_ledger f {join}
GROUP BY {group_expr}"""


STOCK_CLASS_SUMMARY_SQL = WITH_LEDGER + (
    "SELECT tracking_type, service_level_pct, lost_sales, overstock_value FROM ("
    + _grouped(
        "CASE WHEN d.tracking_type = 'serialised' THEN 'serialised' ELSE 'non-serialised' END",
        "tracking_type",
        "LEFT JOIN clean_dim_sku d ON f.sku_id = d.sku_id",
    )
    + ")"
)

CATEGORY_SUMMARY_SQL = WITH_LEDGER + (
    "SELECT category, n_skus, service_level_pct, lost_sales, overstock_value, stockout_days FROM ("
    + _grouped("d.category", "category", "LEFT JOIN clean_dim_sku d ON f.sku_id = d.sku_id")
    + ")"
)

SUPPLIER_SUMMARY_SQL = WITH_LEDGER + f"""
, per_sku AS (
    SELECT f.sku_id, d.supplier, d.lead_time_days,
           sum(f.units_sold) AS sold, sum(f.demand_units) AS demand,
           sum(f.lost_sales_value) AS lost, sum(f.overstock_value) AS over_value
    FROM clean_ledger f LEFT JOIN clean_dim_sku d ON f.sku_id = d.sku_id
    GROUP BY f.sku_id, d.supplier, d.lead_time_days
)
SELECT supplier, CAST(count(*) AS BIGINT) AS n_skus, avg(lead_time_days) AS avg_lead_time_days,
       {fill('sum(sold)', 'sum(demand)')} AS service_level_pct,
       CAST(sum(lost) AS DECIMAL(24,2)) AS lost_sales, CAST(sum(over_value) AS DECIMAL(24,2)) AS overstock_value
FROM per_sku GROUP BY supplier"""

ABC_SERVICE_LEVEL_SQL = WITH_LEDGER.rstrip() + "," + _ABC + "\n" + (
    "SELECT abc_class, n_skus, service_level_pct, lost_sales, overstock_value FROM ("
    + _grouped("a.abc_class", "abc_class", "JOIN abc_classes a ON f.sku_id = a.sku_id")
    + ")"
)

MONTHLY_SERVICE_LEVEL_SQL = WITH_LEDGER + f"""
SELECT CAST(date_trunc('month', "date") AS DATE) AS month,
       {fill('sum(units_sold)', 'sum(demand_units)')} AS service_level_pct,
       CAST(count(*) FILTER (WHERE is_stockout = 1) AS BIGINT) AS stockout_days,
       CAST(sum(lost_sales_value) AS DECIMAL(24,2)) AS lost_sales,
       CAST(sum(overstock_value) AS DECIMAL(24,2)) AS overstock_value
FROM clean_ledger GROUP BY 1 ORDER BY 1"""

DAILY_STOCK_VALUE_SQL = WITH_LEDGER + """
SELECT "date", CAST(count(*) AS BIGINT) AS n_skus,
       CAST(sum(on_hand_value) AS DECIMAL(24,2)) AS on_hand_value,
       CAST(sum(overstock_value) AS DECIMAL(24,2)) AS overstock_value,
       CAST(count(*) FILTER (WHERE is_stockout = 1) AS BIGINT) AS n_stockout,
       CAST(count(*) FILTER (WHERE is_overstock = 1) AS BIGINT) AS n_overstock
FROM clean_ledger GROUP BY "date" ORDER BY "date\""""

STATUS_EPISODES_SQL = WITH_LEDGER + """
, flagged AS (
    SELECT sku_id, "date", 'stockout' AS kind, lost_sales_value AS value FROM clean_ledger WHERE is_stockout = 1
    UNION ALL
    SELECT sku_id, "date", 'overstock' AS kind, overstock_value AS value FROM clean_ledger WHERE is_overstock = 1
),
islands AS (
    SELECT *, "date" - CAST(row_number() OVER (PARTITION BY sku_id, kind ORDER BY "date") AS INTEGER) AS island FROM flagged
)
SELECT sku_id, kind, min("date") AS start_date, max("date") AS end_date,
       CAST(max("date") - min("date") + 1 AS INTEGER) AS n_days,
       CAST(sum(value) AS DECIMAL(24,2)) AS value
FROM islands GROUP BY sku_id, kind, island"""

REPLENISHMENT_SUMMARY_SQL = WITH_LEDGER + """
, r AS (
    SELECT sku_id,
           CAST(count(*) FILTER (WHERE order_placed_units > 0) AS BIGINT) AS n_orders,
           CAST(coalesce(sum(order_placed_units), 0) AS DECIMAL(22,2)) AS ordered_units,
           CAST(count(*) FILTER (WHERE received_units > 0) AS BIGINT) AS n_receipts,
           CAST(coalesce(sum(received_units), 0) AS DECIMAL(22,2)) AS received_units
    FROM clean_ledger GROUP BY sku_id
)
SELECT *, CASE WHEN n_orders > 0 THEN CAST(ordered_units AS DOUBLE) / n_orders END AS avg_order_units FROM r"""

INVENTORY_TURNS_SQL = WITH_LEDGER + """
, t AS (
    SELECT f.sku_id, CAST(count(*) AS BIGINT) AS n_days,
           CAST(sum(f.units_sold * d.unit_cost) AS DOUBLE) AS cost_of_sales,
           CAST(sum(f.on_hand_value) AS DOUBLE) / count(f.on_hand_value) AS avg_stock_value
    FROM clean_ledger f JOIN clean_dim_sku d ON f.sku_id = d.sku_id GROUP BY f.sku_id
)
SELECT *, CASE WHEN avg_stock_value IS NOT NULL AND avg_stock_value <> 0
               THEN cost_of_sales / avg_stock_value * 365.0 / n_days END AS turns_per_year
FROM t"""

LEDGER_CONSISTENCY_AUDIT_SQL = WITH_LEDGER + """
, w AS (
    SELECT *,
           lag("date") OVER (PARTITION BY sku_id ORDER BY "date") AS prev_date,
           lag(on_hand_units) OVER (PARTITION BY sku_id ORDER BY "date") AS prev_on_hand,
           lag(in_transit_units) OVER (PARTITION BY sku_id ORDER BY "date") AS prev_transit
    FROM clean_ledger
),
c AS (
    SELECT
      count(*) FILTER (WHERE abs(units_sold + stockout_units - demand_units) > 0.015) AS sold_plus_stockout,
      count(*) FILTER (WHERE prev_date = "date" - 1 AND abs(on_hand_units - (prev_on_hand + received_units - units_sold)) > 0.015) AS stock_balance,
      count(*) FILTER (WHERE least(units_sold, stockout_units, on_hand_units, in_transit_units, order_placed_units,
                                   received_units, overstock_units) < 0
                         AND units_sold + stockout_units + on_hand_units + in_transit_units + order_placed_units
                             + received_units + overstock_units IS NOT NULL) AS negative_units,
      count(*) FILTER (WHERE prev_date = "date" - 1 AND abs(in_transit_units - (prev_transit - received_units + order_placed_units)) > 0.015) AS transit_balance,
      count(*) FILTER (WHERE is_stockout = 1 AND is_overstock = 1) AS both_flags
    FROM w
)
SELECT 'sold_plus_stockout' AS rule, CAST(sold_plus_stockout AS BIGINT) AS violations FROM c
UNION ALL SELECT 'stock_balance', CAST(stock_balance AS BIGINT) FROM c
UNION ALL SELECT 'negative_units', CAST(negative_units AS BIGINT) FROM c
UNION ALL SELECT 'transit_balance', CAST(transit_balance AS BIGINT) FROM c
UNION ALL SELECT 'both_flags', CAST(both_flags AS BIGINT) FROM c"""

DEMAND_LEDGER_RECONCILIATION_SQL = WITH_ALL + """
SELECT coalesce(f.sku_id, l.sku_id) AS sku_id, coalesce(f."date", l."date") AS "date",
       f.demand_units AS fact_demand, l.demand_units AS ledger_demand,
       CASE WHEN l.sku_id IS NULL THEN 'fact_only' WHEN f.sku_id IS NULL THEN 'ledger_only' ELSE 'different' END AS status
FROM clean_daily_demand f FULL OUTER JOIN clean_ledger l ON f.sku_id = l.sku_id AND f."date" = l."date"
WHERE l.sku_id IS NULL OR f.sku_id IS NULL OR f.demand_units IS DISTINCT FROM l.demand_units"""

LEDGER_REVALUATION_SQL = WITH_LEDGER + f"""
SELECT f.sku_id,
       CAST(sum(f.lost_sales_value) AS DECIMAL(24,2)) AS stored_lost_sales,
       CAST(sum(f.overstock_value) AS DECIMAL(24,2)) AS stored_overstock_value,
       CAST(sum(CAST({round_even_2('CAST(f.stockout_units AS DOUBLE) * (CAST(d.unit_price AS DOUBLE) - CAST(d.unit_cost AS DOUBLE))')} AS DECIMAL(14,2))) AS DECIMAL(24,2)) AS revalued_lost_sales,
       CAST(sum(CAST({round_even_2('CAST(f.overstock_units AS DOUBLE) * CAST(d.unit_cost AS DOUBLE)')} AS DECIMAL(14,2))) AS DECIMAL(24,2)) AS revalued_overstock_value
FROM clean_ledger f JOIN clean_dim_sku d ON f.sku_id = d.sku_id GROUP BY f.sku_id"""

ACTION_SUMMARY_SQL = WITH_LEDGER.rstrip() + "," + _ACTIONS + """
SELECT CASE WHEN is_stockout = 1 THEN 'stockout' ELSE 'overstock' END AS direction,
       CAST(count(*) AS BIGINT) AS n_skus, sum(impact_value) AS impact_value
FROM actions GROUP BY 1"""

ABC_ACTION_MATRIX_SQL = WITH_LEDGER.rstrip() + "," + _ACTIONS + "," + _ABC.lstrip() + """
SELECT a.abc_class, CASE WHEN x.is_stockout = 1 THEN 'stockout' ELSE 'overstock' END AS direction,
       CAST(count(*) AS BIGINT) AS n_skus, sum(x.impact_value) AS impact_value
FROM actions x JOIN abc_classes a ON x.sku_id = a.sku_id GROUP BY 1, 2"""

SKU_HEALTH_SQL = WITH_LEDGER + """
, latest AS (SELECT * FROM clean_ledger QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY "date" DESC) = 1)
SELECT l.sku_id, l.days_of_cover, CAST(d.lead_time_days + 7 AS INTEGER) AS target_days,
       l.reorder_point, l.is_stockout, l.is_overstock
FROM latest l JOIN clean_dim_sku d ON l.sku_id = d.sku_id"""

CONSTRAINT_AUDIT_SQL = f"""
WITH dd AS (SELECT sku_id, {_day('"date"')} AS d_day, demand_units, src_line FROM daily_demand),
sl AS (SELECT sku_id, {_day('"date"')} AS d_day, src_line FROM stock_ledger),
dim_pk AS (
    SELECT count(*) AS v FROM (
        SELECT src_line, min(src_line) OVER (PARTITION BY sku_id) AS first_line FROM sku_master WHERE sku_id IS NOT NULL
    ) WHERE src_line > first_line
),
dd_pk AS (
    SELECT count(*) AS v FROM (
        SELECT src_line, min(src_line) OVER (PARTITION BY sku_id, d_day) AS first_line FROM dd
        WHERE sku_id IS NOT NULL AND d_day IS NOT NULL
    ) WHERE src_line > first_line
),
sl_pk AS (
    SELECT count(*) AS v FROM (
        SELECT src_line, min(src_line) OVER (PARTITION BY sku_id, d_day) AS first_line FROM sl
        WHERE sku_id IS NOT NULL AND d_day IS NOT NULL
    ) WHERE src_line > first_line
)
SELECT 'dim_sku' AS table_name, 'primary_key' AS rule, CAST((SELECT v FROM dim_pk) AS BIGINT) AS violations
UNION ALL SELECT 'fact_daily_demand', 'primary_key', CAST((SELECT v FROM dd_pk) AS BIGINT)
UNION ALL SELECT 'fact_daily_demand', 'not_null_sku_id', CAST((SELECT count(*) FROM dd WHERE sku_id IS NULL) AS BIGINT)
UNION ALL SELECT 'fact_daily_demand', 'not_null_date', CAST((SELECT count(*) FROM dd WHERE d_day IS NULL) AS BIGINT)
UNION ALL SELECT 'fact_daily_demand', 'not_null_demand_units', CAST((SELECT count(*) FROM dd WHERE demand_units IS NULL) AS BIGINT)
UNION ALL SELECT 'fact_daily_demand', 'foreign_key',
    CAST((SELECT count(*) FROM dd WHERE sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM sku_master WHERE sku_id IS NOT NULL)) AS BIGINT)
UNION ALL SELECT 'fact_inventory', 'primary_key', CAST((SELECT v FROM sl_pk) AS BIGINT)
UNION ALL SELECT 'fact_inventory', 'not_null_sku_id', CAST((SELECT count(*) FROM sl WHERE sku_id IS NULL) AS BIGINT)
UNION ALL SELECT 'fact_inventory', 'not_null_date', CAST((SELECT count(*) FROM sl WHERE d_day IS NULL) AS BIGINT)
UNION ALL SELECT 'fact_inventory', 'foreign_key',
    CAST((SELECT count(*) FROM sl WHERE sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM sku_master WHERE sku_id IS NOT NULL)) AS BIGINT)"""

REJECTED_DEMAND_ROWS_SQL = WITH_DIM + f"""
, raw_rows AS (
    SELECT DISTINCT ON (src_line) src_line, sku_id, "date", demand_units, {_day('"date"')} AS d_day FROM daily_demand
),
judged AS (
    SELECT r.*,
           min(CASE WHEN d_day IS NOT NULL THEN src_line END) OVER (PARTITION BY sku_id, d_day) AS first_line
    FROM raw_rows r
)
SELECT src_line, sku_id, "date", demand_units,
       CASE WHEN d_day IS NULL THEN 'bad_date'
            WHEN src_line > first_line THEN 'duplicate_key'
            WHEN sku_id NOT IN (SELECT sku_id FROM clean_dim_sku) THEN 'orphan_sku' END AS reason
FROM judged
WHERE d_day IS NULL OR src_line > first_line OR sku_id NOT IN (SELECT sku_id FROM clean_dim_sku)"""

DEMAND_LINE_QUARANTINE_SQL = WITH_DIM + """
, per_line AS (
    SELECT line_id, any_value(sku_id) AS sku_id, CAST(count(*) AS BIGINT) AS copies,
           count(*) FILTER (WHERE quantity IS NULL) AS null_qty
    FROM demand_lines GROUP BY line_id
),
judged AS (
    SELECT line_id, sku_id, copies,
           CASE WHEN sku_id IS NULL THEN 'null_sku'
                WHEN sku_id NOT IN (SELECT sku_id FROM clean_dim_sku) THEN 'unknown_sku'
                WHEN null_qty > 0 THEN 'null_quantity'
                WHEN copies > 1 THEN 'resent' END AS reason
    FROM per_line
)
SELECT * FROM judged WHERE reason IS NOT NULL"""

_UTC_DAY = "CAST(epoch_us({ts}) // 86400000000 AS INTEGER)"


def _utc_date(ts: str) -> str:
    return f"(DATE '1970-01-01' + {_UTC_DAY.format(ts=ts)})"


LATE_LINE_REPORT_SQL = f"""
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM demand_lines),
l AS (
    SELECT {_utc_date('ordered_at')} AS "date",
           {_utc_date('received_at')} > {_utc_date('ordered_at')} AS late,
           quantity,
           CAST(epoch_us(received_at) - epoch_us(ordered_at) AS DOUBLE) / 3600000000.0 AS hours
    FROM lines
)
SELECT "date", CAST(count(*) AS BIGINT) AS n_lines, CAST(count(*) FILTER (WHERE late) AS BIGINT) AS n_late,
       coalesce(sum(CASE WHEN late THEN quantity END), 0.0) AS late_quantity, max(hours) AS max_delay_hours
FROM l GROUP BY "date" ORDER BY "date\""""

DEMAND_CALENDAR_SQL = WITH_DIM + f"""
, lines AS (
    SELECT DISTINCT ON (line_id) line_id, sku_id, {_utc_date('ordered_at')} AS d_day, quantity
    FROM demand_lines WHERE sku_id IS NOT NULL
),
totals AS (
    SELECT sku_id, d_day, sum(quantity) AS q FROM lines
    WHERE d_day BETWEEN DATE '2024-06-01' AND DATE '2026-06-01' GROUP BY sku_id, d_day
),
cal AS (
    SELECT s.sku_id, CAST(g.d AS DATE) AS d_day
    FROM clean_dim_sku s, generate_series(DATE '2024-06-01', DATE '2026-06-01', INTERVAL 1 DAY) AS g(d)
    WHERE s.sku_id IS NOT NULL
)
SELECT c.sku_id, c.d_day AS "date", coalesce(t.q, 0.0) AS demand_units
FROM cal c LEFT JOIN totals t ON c.sku_id = t.sku_id AND c.d_day = t.d_day"""

_SERIES = """
, bounds AS (SELECT sku_id, min("date") AS first_day, max("date") AS last_day FROM clean_daily_demand GROUP BY sku_id),
series AS (
    SELECT b.sku_id, CAST(g.d AS DATE) AS "date", coalesce(c.demand_units, 0) AS demand_units
    FROM bounds b, generate_series(b.first_day, b.last_day, INTERVAL 1 DAY) AS g(d)
    LEFT JOIN clean_daily_demand c ON c.sku_id = b.sku_id AND c."date" = CAST(g.d AS DATE)
),
positioned AS (
    SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY "date") AS pos,
              row_number() OVER (PARTITION BY sku_id ORDER BY "date" DESC) AS pos_from_end
    FROM series
)"""


def _policy(position: str, exact: bool = True) -> str:
    num = "BIGINT" if exact else "DOUBLE"
    return f"""
, moments AS (
    SELECT sku_id,
           count(*) FILTER (WHERE {position} <= 120) AS n,
           CAST(sum(demand_units) FILTER (WHERE {position} <= 120) AS {num}) AS s1,
           CAST(sum(CAST(demand_units AS {num}) * demand_units) FILTER (WHERE {position} <= 120) AS {num}) AS s2
    FROM positioned GROUP BY sku_id
),
stats AS (
    SELECT m.sku_id, d.lead_time_days, d.tracking_type,
           greatest(CAST(s1 AS DOUBLE) / n, 0.001) AS avg_daily,
           sqrt(greatest(CAST(n * s2 - s1 * s1 AS DOUBLE), 0.0)) / n AS std_daily
    FROM moments m JOIN clean_dim_sku d ON m.sku_id = d.sku_id
),
policy AS (
    SELECT *, avg_daily * lead_time_days + safety_stock AS reorder_point FROM (
        SELECT *, CASE WHEN lead_time_days IS NOT NULL
                       THEN 1.65 * std_daily * sqrt(CAST(greatest(lead_time_days, 1) AS DOUBLE)) END AS safety_stock
        FROM stats
    )
),
sized AS (
    SELECT sku_id, tracking_type, lead_time_days, avg_daily, std_daily, safety_stock, reorder_point,
           CASE WHEN lead_time_days IS NOT NULL AND tracking_type = 'serialised'
                THEN greatest(reorder_point + avg_daily * 7.0, 1.0) ELSE reorder_point + avg_daily * 7.0 END AS order_up_to_level,
           CAST(lead_time_days + 7 AS INTEGER) AS target_days,
           CAST(lead_time_days + 28 AS INTEGER) AS overstock_days
    FROM policy
)"""


SKU_POLICY_SQL = WITH_DEMAND.rstrip() + _SERIES + _policy("pos") + """
SELECT sku_id, lead_time_days, avg_daily, std_daily, safety_stock, reorder_point, order_up_to_level,
       target_days, overstock_days
FROM sized"""

RECENT_DEMAND_SQL = WITH_DEMAND.rstrip() + _SERIES + """
SELECT sku_id, "date", CAST(demand_units AS INTEGER) AS demand_units,
       avg(CAST(demand_units AS DOUBLE)) OVER (PARTITION BY sku_id ORDER BY "date" ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS recent_avg
FROM series"""

DEMAND_DRIFT_SQL = WITH_DEMAND.rstrip() + _SERIES + """
, a AS (
    SELECT sku_id, CAST(count(*) AS INTEGER) AS n_days,
           CAST(sum(demand_units) FILTER (WHERE pos <= 120) AS DOUBLE) / count(*) FILTER (WHERE pos <= 120) AS first_avg,
           CAST(sum(demand_units) FILTER (WHERE pos_from_end <= 120) AS DOUBLE) / count(*) FILTER (WHERE pos_from_end <= 120) AS last_avg
    FROM positioned GROUP BY sku_id
)
SELECT a.sku_id, n_days, first_avg, last_avg, CASE WHEN first_avg <> 0 THEN last_avg / first_avg END AS drift_ratio
FROM a JOIN clean_dim_sku d ON a.sku_id = d.sku_id"""

REORDER_POINT_REFIT_SQL = WITH_ALL.rstrip() + _SERIES + _policy("pos_from_end") + """
, latest AS (SELECT * FROM clean_ledger QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY "date" DESC) = 1)
SELECT s.sku_id, s.avg_daily, s.std_daily, s.safety_stock, s.reorder_point, s.order_up_to_level,
       CAST(l.reorder_point AS DOUBLE) AS current_reorder_point,
       CAST(l.order_up_to_level AS DOUBLE) AS current_order_up_to_level,
       s.reorder_point - CAST(l.reorder_point AS DOUBLE) AS reorder_point_change
FROM sized s LEFT JOIN latest l ON s.sku_id = l.sku_id"""

def replay_sql(keys: list[str]) -> str:
    """A recursive CTE ``replay`` stepping each (keys, SKU) one day at a
    time. Needs CTEs ``pol`` (keys, sku_id, s, up_to, lead, serial) and
    ``days`` (sku_id, pos from 1, want). Day 0 is the opening state."""
    k = "".join(f"{c}, " for c in keys)
    rk = "".join(f"r.{c}, " for c in keys)
    pk_join = "".join(f" AND p.{c} = r.{c}" for c in keys)
    return f"""
replay AS (
    SELECT {k}sku_id, 0 AS pos,
           CASE WHEN serial THEN round_even(up_to, 0) ELSE up_to END AS stock,
           CAST(NULL AS BIGINT) AS due_pos, CAST(0.0 AS DOUBLE) AS due_qty,
           CAST(0.0 AS DOUBLE) AS sold, CAST(0.0 AS DOUBLE) AS lost,
           CAST(0.0 AS DOUBLE) AS ordered, CAST(0.0 AS DOUBLE) AS received
    FROM pol
    UNION ALL
    SELECT {k}sku_id, pos, stock2,
           CASE WHEN ord > 0 THEN pos + lead WHEN still_open THEN due_pos END,
           CASE WHEN ord > 0 THEN ord WHEN still_open THEN due_qty ELSE 0.0 END,
           sell, want - sell, ord, got
    FROM (
        SELECT *, CASE WHEN NOT still_open AND stock2 <= s
                       THEN CASE WHEN serial THEN ceil(greatest(up_to - stock2, 0.0)) ELSE greatest(up_to - stock2, 0.0) END
                       ELSE 0.0 END AS ord
        FROM (
            SELECT *, stock1 - sell AS stock2 FROM (
                SELECT *, least(stock1, want) AS sell FROM (
                    SELECT {rk}r.sku_id, x.pos, CAST(x.want AS DOUBLE) AS want, p.s, p.up_to, p.lead, p.serial,
                           r.due_pos, r.due_qty,
                           CASE WHEN r.due_pos = x.pos THEN r.due_qty ELSE 0.0 END AS got,
                           r.stock + CASE WHEN r.due_pos = x.pos THEN r.due_qty ELSE 0.0 END AS stock1,
                           coalesce(r.due_pos > x.pos, false) AS still_open
                    FROM replay r
                    JOIN days x ON x.sku_id = r.sku_id AND x.pos = r.pos + 1
                    JOIN pol p ON p.sku_id = r.sku_id{pk_join}
                ) a
            ) b
        ) c
    ) d
)"""


def ledger_columns_sql(demand_type: str = "INTEGER") -> str:
    """The 19 ledger columns from ``replayed`` rows (replay state joined to
    the series, the policy and the catalogue)."""
    r = "greatest(recent_avg, 0.1)"
    over = f"greatest(0.0, stock - CAST(overstock_days AS DOUBLE) * {r})"
    return f"""
    sku_id, "date", CAST(want_units AS {demand_type}) AS demand_units,
    CAST({round_even_2('sold')} AS DECIMAL(12,2)) AS units_sold,
    CAST({round_even_2('lost')} AS DECIMAL(12,2)) AS stockout_units,
    CAST({round_even_2('stock')} AS DECIMAL(12,2)) AS on_hand_units,
    CAST({round_even_2('due_qty')} AS DECIMAL(12,2)) AS in_transit_units,
    CAST({round_even_2('ordered')} AS DECIMAL(12,2)) AS order_placed_units,
    CAST({round_even_2('received')} AS DECIMAL(12,2)) AS received_units,
    CAST({round_even_2(over)} AS DECIMAL(12,2)) AS overstock_units,
    CAST(round_even(stock / {r} * 10, 0) / 10 AS DECIMAL(12,1)) AS days_of_cover,
    CAST({round_even_2('reorder_point')} AS DECIMAL(12,2)) AS reorder_point,
    CAST({round_even_2('order_up_to_level')} AS DECIMAL(12,2)) AS order_up_to_level,
    CAST({round_even_2('safety_stock')} AS DECIMAL(12,2)) AS safety_stock,
    CAST(CASE WHEN lost > 0 THEN 1 ELSE 0 END AS SMALLINT) AS is_stockout,
    CAST(CASE WHEN {over} > 0 THEN 1 ELSE 0 END AS SMALLINT) AS is_overstock,
    CAST({round_even_2(round_even_2('lost') + ' * (CAST(unit_price AS DOUBLE) - CAST(unit_cost AS DOUBLE))')} AS DECIMAL(14,2)) AS lost_sales_value,
    CAST({round_even_2(round_even_2('stock') + ' * CAST(unit_cost AS DOUBLE)')} AS DECIMAL(14,2)) AS on_hand_value,
    CAST({round_even_2(round_even_2(over) + ' * CAST(unit_cost AS DOUBLE)')} AS DECIMAL(14,2)) AS overstock_value"""


_FITTED_REPLAY = _SERIES + _policy("pos") + """,
recent AS (
    SELECT sku_id, "date", pos, demand_units,
           avg(CAST(demand_units AS DOUBLE)) OVER (PARTITION BY sku_id ORDER BY "date" ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS recent_avg
    FROM positioned
),
days AS (SELECT sku_id, pos, demand_units AS want FROM positioned),
pol AS (
    SELECT sku_id, reorder_point AS s, order_up_to_level AS up_to, lead_time_days AS lead,
           coalesce(tracking_type = 'serialised', false) AS serial
    FROM sized
),""" + replay_sql([]) + """,
replayed AS (
    SELECT r.*, x."date", x.demand_units AS want_units, x.recent_avg, z.reorder_point, z.order_up_to_level,
           z.safety_stock, z.overstock_days, d.unit_cost, d.unit_price
    FROM replay r
    JOIN recent x ON x.sku_id = r.sku_id AND x.pos = r.pos
    JOIN sized z ON z.sku_id = r.sku_id
    JOIN clean_dim_sku d ON d.sku_id = r.sku_id
    WHERE r.pos >= 1
)"""

_RECURSIVE_DEMAND = "WITH RECURSIVE " + WITH_DEMAND[len("WITH "):].rstrip()

POLICY_REPLAY_SQL = _RECURSIVE_DEMAND + _FITTED_REPLAY + """
SELECT sku_id, "date", CAST(want_units AS INTEGER) AS demand_units, sold AS units_sold, lost AS stockout_units,
       stock AS on_hand_units, due_qty AS in_transit_units, ordered AS order_placed_units, received AS received_units
FROM replayed"""

LEDGER_BACKTEST_SQL = _RECURSIVE_DEMAND + _FITTED_REPLAY + "\nSELECT" + ledger_columns_sql() + "\nFROM replayed"

_POLICY_SETS = _SERIES + """,
recent AS (
    SELECT sku_id, "date", pos, demand_units,
           avg(CAST(demand_units AS DOUBLE)) OVER (PARTITION BY sku_id ORDER BY "date" ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS recent_avg
    FROM positioned
),
days AS (SELECT sku_id, pos, demand_units AS want FROM positioned),
chosen AS (
    SELECT policy_set, sku_id, reorder_point, order_up_to_level FROM reorder_policies
    QUALIFY row_number() OVER (PARTITION BY policy_set, sku_id ORDER BY created_at DESC, policy_id ASC) = 1
),
sized AS (
    SELECT c.policy_set, c.sku_id, c.reorder_point, c.order_up_to_level, CAST(NULL AS DOUBLE) AS safety_stock,
           CAST(d.lead_time_days + 28 AS INTEGER) AS overstock_days, d.lead_time_days, d.tracking_type
    FROM chosen c JOIN clean_dim_sku d ON c.sku_id = d.sku_id
    WHERE c.reorder_point IS NOT NULL AND c.order_up_to_level IS NOT NULL AND c.order_up_to_level >= c.reorder_point
      AND c.sku_id IN (SELECT sku_id FROM days)
),
pol AS (
    SELECT policy_set, sku_id, reorder_point AS s, order_up_to_level AS up_to, lead_time_days AS lead,
           coalesce(tracking_type = 'serialised', false) AS serial
    FROM sized
),""" + replay_sql(["policy_set"]) + """,
replayed AS (
    SELECT r.*, x."date", x.demand_units AS want_units, x.recent_avg, z.reorder_point, z.order_up_to_level, z.safety_stock, z.overstock_days,
           d.unit_cost, d.unit_price
    FROM replay r
    JOIN recent x ON x.sku_id = r.sku_id AND x.pos = r.pos
    JOIN sized z ON z.sku_id = r.sku_id AND z.policy_set = r.policy_set
    JOIN clean_dim_sku d ON d.sku_id = r.sku_id
    WHERE r.pos >= 1
),
ledger AS (SELECT policy_set, """ + ledger_columns_sql() + """ FROM replayed),
pairs AS (
    SELECT policy_set, sku_id, CAST(sum(demand_units) AS BIGINT) AS total_demand,
           CAST(sum(units_sold) AS DOUBLE) AS units_sold,
           """ + fill("sum(units_sold)", "sum(demand_units)") + """ AS service_level_pct,
           CAST(count(*) FILTER (WHERE is_stockout = 1) AS BIGINT) AS n_stockout_days,
           CAST(count(*) FILTER (WHERE is_overstock = 1) AS BIGINT) AS n_overstock_days,
           CAST(sum(lost_sales_value) AS DOUBLE) AS lost_sales_value,
           CAST(sum(overstock_value) AS DOUBLE) AS overstock_value
    FROM ledger GROUP BY policy_set, sku_id
)"""

POLICY_SET_BACKTEST_SQL = _RECURSIVE_DEMAND + _POLICY_SETS + "\nSELECT * FROM pairs"

POLICY_SET_RANKING_SQL = _RECURSIVE_DEMAND + _POLICY_SETS + """
, sets AS (
    SELECT policy_set, CAST(count(*) AS BIGINT) AS n_skus,
           sum(CAST(units_sold AS DECIMAL(22,2))) AS sold, CAST(sum(total_demand) AS BIGINT) AS demand,
           sum(CAST(lost_sales_value AS DECIMAL(24,2))) AS lost, sum(CAST(overstock_value AS DECIMAL(24,2))) AS over_value
    FROM pairs GROUP BY policy_set
)
SELECT policy_set, n_skus, """ + fill("sold", "demand") + """ AS service_level_pct,
       CAST(lost AS DOUBLE) AS lost_sales_value, CAST(over_value AS DOUBLE) AS overstock_value,
       CAST(lost + over_value AS DOUBLE) AS money_at_stake
FROM sets ORDER BY money_at_stake, policy_set"""

POLICY_SET_LEDGER_SQL = _RECURSIVE_DEMAND + _POLICY_SETS + "\nSELECT * FROM ledger"

POLICY_SET_ACTION_LIST_SQL = _RECURSIVE_DEMAND + _POLICY_SETS + """,
set_ending AS (
    SELECT policy_set, sku_id, arg_max({'stock': on_hand_units, 'point': reorder_point, 'excess': overstock_value,
                            'out': is_stockout, 'over': is_overstock}, "date") AS last_day,
           CAST(round(sum(lost_sales_value), 0) AS DOUBLE) AS lost
    FROM ledger GROUP BY ALL
)
SELECT policy_set, sku_id, sku_name, category, last_day.stock AS on_hand_units, last_day.point AS reorder_point,
       last_day.excess AS overstock_value, lost AS total_lost_sales,
       last_day.out AS is_stockout, last_day.over AS is_overstock,
       if(last_day.out = 1, lost, CAST(last_day.excess AS DOUBLE)) AS impact_value
FROM set_ending INNER JOIN clean_dim_sku USING (sku_id)
WHERE 1 IN (last_day.out, last_day.over)
ORDER BY policy_set, impact_value DESC NULLS LAST, sku_id"""

_SWEEP = _SERIES + """,
moments AS (
    SELECT sku_id,
           count(*) FILTER (WHERE pos <= 120) AS n,
           CAST(sum(demand_units) FILTER (WHERE pos <= 120) AS BIGINT) AS s1,
           CAST(sum(CAST(demand_units AS BIGINT) * demand_units) FILTER (WHERE pos <= 120) AS BIGINT) AS s2
    FROM positioned GROUP BY sku_id
),
grid AS (SELECT * FROM (VALUES (1.28), (1.65), (2.05), (2.33)) a(z), (VALUES (7), (14)) b(review_days)),
stats AS (
    SELECT g.z, g.review_days, m.sku_id, d.lead_time_days, d.tracking_type,
           greatest(CAST(s1 AS DOUBLE) / n, 0.001) AS avg_daily,
           sqrt(greatest(CAST(n * s2 - s1 * s1 AS DOUBLE), 0.0)) / n AS std_daily
    FROM moments m JOIN clean_dim_sku d ON m.sku_id = d.sku_id, grid g
),
policy AS (
    SELECT *, avg_daily * lead_time_days + safety_stock AS reorder_point FROM (
        SELECT *, CASE WHEN lead_time_days IS NOT NULL
                       THEN CAST(z AS DOUBLE) * std_daily * sqrt(CAST(greatest(lead_time_days, 1) AS DOUBLE)) END AS safety_stock
        FROM stats
    )
),
sized AS (
    SELECT CAST(z AS DOUBLE) AS z, review_days, sku_id, tracking_type, lead_time_days, safety_stock, reorder_point,
           CASE WHEN lead_time_days IS NOT NULL AND tracking_type = 'serialised'
                THEN greatest(reorder_point + avg_daily * CAST(review_days AS DOUBLE), 1.0)
                ELSE reorder_point + avg_daily * CAST(review_days AS DOUBLE) END AS order_up_to_level,
           CAST(lead_time_days + review_days + 21 AS INTEGER) AS overstock_days
    FROM policy
),
recent AS (
    SELECT sku_id, "date", pos, demand_units,
           avg(CAST(demand_units AS DOUBLE)) OVER (PARTITION BY sku_id ORDER BY "date" ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS recent_avg
    FROM positioned
),
days AS (SELECT sku_id, pos, demand_units AS want FROM positioned),
pol AS (
    SELECT z, review_days, sku_id, reorder_point AS s, order_up_to_level AS up_to, lead_time_days AS lead,
           coalesce(tracking_type = 'serialised', false) AS serial
    FROM sized
),""" + replay_sql(["z", "review_days"]) + """,
replayed AS (
    SELECT r.*, x."date", x.demand_units AS want_units, x.recent_avg, q.reorder_point, q.order_up_to_level, q.safety_stock, q.overstock_days,
           d.unit_cost, d.unit_price
    FROM replay r
    JOIN recent x ON x.sku_id = r.sku_id AND x.pos = r.pos
    JOIN sized q ON q.sku_id = r.sku_id AND q.z = r.z AND q.review_days = r.review_days
    JOIN clean_dim_sku d ON d.sku_id = r.sku_id
    WHERE r.pos >= 1
),
ledger AS (SELECT z, review_days, """ + ledger_columns_sql() + """ FROM replayed)"""

POLICY_PARAMETER_SWEEP_SQL = _RECURSIVE_DEMAND + _SWEEP + """
SELECT z, review_days, """ + fill("sum(units_sold)", "sum(demand_units)") + """ AS service_level_pct,
       CAST(sum(lost_sales_value) AS DOUBLE) AS total_lost_sales,
       CAST(sum(overstock_value) AS DOUBLE) AS total_overstock_value,
       CAST(count(*) FILTER (WHERE is_stockout = 1) AS BIGINT) AS stockout_days,
       CAST(count(*) FILTER (WHERE is_overstock = 1) AS BIGINT) AS overstock_days
FROM ledger GROUP BY z, review_days ORDER BY z, review_days"""

LINE_DAILY_TOTALS_SQL = f"""
WITH lines AS (
    SELECT DISTINCT ON (line_id) line_id, sku_id, {_utc_date('ordered_at')} AS d_day, quantity
    FROM demand_lines WHERE sku_id IS NOT NULL
)
SELECT sku_id, d_day AS "date", CAST(count(*) AS BIGINT) AS n_lines, sum(quantity) AS demand_units
FROM lines GROUP BY sku_id, d_day"""


_LINES_SERIES = f"""
, lines AS (
    SELECT DISTINCT ON (line_id) line_id, sku_id, {_utc_date('ordered_at')} AS d_day, quantity
    FROM demand_lines WHERE sku_id IS NOT NULL
),
totals AS (
    SELECT sku_id, d_day, sum(quantity) AS q FROM lines
    WHERE d_day BETWEEN DATE '2024-06-01' AND DATE '2026-06-01' GROUP BY sku_id, d_day
),
series AS (
    SELECT s.sku_id, CAST(g.d AS DATE) AS "date",
           CASE WHEN coalesce(t.q, 0.0) < 0 THEN 0.0 ELSE coalesce(t.q, 0.0) END AS demand_units
    FROM clean_dim_sku s
    CROSS JOIN generate_series(DATE '2024-06-01', DATE '2026-06-01', INTERVAL 1 DAY) AS g(d)
    LEFT JOIN totals t ON t.sku_id = s.sku_id AND t.d_day = CAST(g.d AS DATE)
    WHERE s.sku_id IS NOT NULL
),
positioned AS (
    SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY "date") AS pos FROM series
)"""

_LINES_REPLAY = _LINES_SERIES + _policy("pos", exact=False) + """,
recent AS (
    SELECT sku_id, "date", pos, demand_units,
           avg(demand_units) OVER (PARTITION BY sku_id ORDER BY "date" ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS recent_avg
    FROM positioned
),
days AS (SELECT sku_id, pos, demand_units AS want FROM positioned),
pol AS (
    SELECT sku_id, reorder_point AS s, order_up_to_level AS up_to, lead_time_days AS lead,
           coalesce(tracking_type = 'serialised', false) AS serial
    FROM sized
),""" + replay_sql([]) + """,
replayed AS (
    SELECT r.*, x."date", x.demand_units AS want_units, x.recent_avg, z.reorder_point, z.order_up_to_level,
           z.safety_stock, z.overstock_days, d.unit_cost, d.unit_price
    FROM replay r
    JOIN recent x ON x.sku_id = r.sku_id AND x.pos = r.pos
    JOIN sized z ON z.sku_id = r.sku_id
    JOIN clean_dim_sku d ON d.sku_id = r.sku_id
    WHERE r.pos >= 1
),
clean_ledger AS (SELECT """ + ledger_columns_sql("DOUBLE") + """ FROM replayed)"""

_RECURSIVE_DIM = "WITH RECURSIVE " + WITH_DIM[len("WITH "):].rstrip()

LINES_LEDGER_SQL = _RECURSIVE_DIM + _LINES_REPLAY + "\nSELECT * FROM clean_ledger"

LINES_BACKTEST_SQL = _RECURSIVE_DIM + _LINES_REPLAY + "," + _ACTIONS.lstrip() + """
SELECT * FROM actions ORDER BY impact_value DESC NULLS LAST, sku_id"""

ORDER_SHORTFALLS_SQL = _RECURSIVE_DIM + _LINES_REPLAY + f""",
counted AS (
    SELECT DISTINCT ON (line_id) line_id, order_ref, sku_id, ordered_at, {_utc_date('ordered_at')} AS d_day, quantity
    FROM demand_lines WHERE sku_id IN (SELECT sku_id FROM clean_dim_sku)
),
returned AS (SELECT sku_id, d_day, -sum(quantity) AS units FROM counted WHERE quantity < 0 GROUP BY ALL),
queue AS (
    SELECT *, sum(quantity) OVER (PARTITION BY sku_id, d_day ORDER BY ordered_at, line_id) AS running
    FROM counted WHERE quantity > 0 AND d_day BETWEEN DATE '2024-06-01' AND DATE '2026-06-01'
),
served AS (
    SELECT q.order_ref, p.unit_price - p.unit_cost AS margin,
           least(q.quantity, q.running - p.sold - coalesce(r.units, 0.0)) AS miss
    FROM queue q
    JOIN replayed p ON p.sku_id = q.sku_id AND p."date" = q.d_day
    LEFT JOIN returned r ON r.sku_id = q.sku_id AND r.d_day = q.d_day
)
SELECT order_ref, count(*) AS n_lines, count(*) FILTER (WHERE miss >= 0.005) AS n_short_lines,
       sum(miss) FILTER (WHERE miss >= 0.005) AS short_units,
       sum(miss * margin) FILTER (WHERE miss >= 0.005) AS lost_sales_value
FROM served GROUP BY order_ref HAVING n_short_lines > 0"""

ALL = {
    "clean_dim_sku": CLEAN_DIM_SKU_SQL,
    "clean_daily_demand": CLEAN_DAILY_DEMAND_SQL,
    "clean_ledger": CLEAN_LEDGER_SQL,
    "star_load": STAR_ROW_COUNTS_SQL,
    "star_csv_export": STAR_ROW_COUNTS_SQL,
    "constraint_audit": CONSTRAINT_AUDIT_SQL,
    "rejected_demand_rows": REJECTED_DEMAND_ROWS_SQL,
    "service_level": SERVICE_LEVEL_SQL,
    "sku_service_level": SKU_SERVICE_LEVEL_SQL,
    "worst_served_skus": WORST_SERVED_SKUS_SQL,
    "sku_revenue": SKU_REVENUE_SQL,
    "abc_class": ABC_CLASS_SQL,
    "latest_state": LATEST_STATE_SQL,
    "period_lost_sales": PERIOD_LOST_SALES_SQL,
    "action_list": ACTION_LIST_SQL,
    "top_lost_sales": TOP_LOST_SALES_SQL,
    "top_stockout_days": TOP_STOCKOUT_DAYS_SQL,
    "top_overstock_days": TOP_OVERSTOCK_DAYS_SQL,
    "sku_mix": SKU_MIX_SQL,
    "demand_days": DEMAND_DAYS_SQL,
    "flag_rates": FLAG_RATES_SQL,
    "money_totals": MONEY_TOTALS_SQL,
    "serialised_overstock_share": SERIALISED_OVERSTOCK_SHARE_SQL,
    "abc_summary": ABC_SUMMARY_SQL,
    "stock_class_summary": STOCK_CLASS_SUMMARY_SQL,
    "category_summary": CATEGORY_SUMMARY_SQL,
    "supplier_summary": SUPPLIER_SUMMARY_SQL,
    "abc_service_level": ABC_SERVICE_LEVEL_SQL,
    "monthly_service_level": MONTHLY_SERVICE_LEVEL_SQL,
    "daily_stock_value": DAILY_STOCK_VALUE_SQL,
    "status_episodes": STATUS_EPISODES_SQL,
    "replenishment_summary": REPLENISHMENT_SUMMARY_SQL,
    "inventory_turns": INVENTORY_TURNS_SQL,
    "ledger_consistency_audit": LEDGER_CONSISTENCY_AUDIT_SQL,
    "demand_ledger_reconciliation": DEMAND_LEDGER_RECONCILIATION_SQL,
    "ledger_revaluation": LEDGER_REVALUATION_SQL,
    "action_summary": ACTION_SUMMARY_SQL,
    "abc_action_matrix": ABC_ACTION_MATRIX_SQL,
    "sku_health": SKU_HEALTH_SQL,
    "demand_line_quarantine": DEMAND_LINE_QUARANTINE_SQL,
    "late_line_report": LATE_LINE_REPORT_SQL,
    "demand_calendar": DEMAND_CALENDAR_SQL,
    "sku_policy": SKU_POLICY_SQL,
    "recent_demand": RECENT_DEMAND_SQL,
    "demand_drift": DEMAND_DRIFT_SQL,
    "reorder_point_refit": REORDER_POINT_REFIT_SQL,
    "policy_replay": POLICY_REPLAY_SQL,
    "ledger_backtest": LEDGER_BACKTEST_SQL,
    "streaming_ledger": LEDGER_BACKTEST_SQL,
    "streaming_sku_service_level": SKU_SERVICE_LEVEL_SQL,
    "streaming_daily_demand": LINE_DAILY_TOTALS_SQL,
    "policy_set_backtest": POLICY_SET_BACKTEST_SQL,
    "policy_set_ranking": POLICY_SET_RANKING_SQL,
    "policy_set_ledger": POLICY_SET_LEDGER_SQL,
    "policy_set_action_list": POLICY_SET_ACTION_LIST_SQL,
    "policy_parameter_sweep": POLICY_PARAMETER_SWEEP_SQL,
    "lines_ledger": LINES_LEDGER_SQL,
    "lines_backtest": LINES_BACKTEST_SQL,
    "order_shortfalls": ORDER_SHORTFALLS_SQL,
}
