"""Report jobs over a landed data folder.

Each job takes ``(spark, data_dir)``, cleans what it reads (first row per
key, known SKUs only) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import approx, audits, reports, summaries
from stockflow.operators.croston import croston_demand_rate as _croston
from stockflow.operators.policy import demand_drift as _drift
from stockflow.operators.validation import catalogue_conflicts as _conflicts
from stockflow.plans import inputs
from stockflow.sources import raw


def _ledger_and_dim(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    dim = inputs.dim_sku(spark, data_dir)
    return inputs.ledger(spark, data_dir, dim), dim


def service_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse fill rate over the loaded ledger."""
    return reports.service_level(inputs.ledger(spark, data_dir))


def sku_service_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill rate, demand and lost sales per SKU."""
    return reports.sku_service_level(inputs.ledger(spark, data_dir))


def worst_served_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten SKUs with the lowest fill rate, idle SKUs first."""
    return reports.worst_served_skus(inputs.ledger(spark, data_dir))


def sku_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per SKU, units sold times price."""
    led, dim = _ledger_and_dim(spark, data_dir)
    return reports.sku_revenue(led, dim)


def abc_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """ABC class by cumulative revenue share."""
    led, dim = _ledger_and_dim(spark, data_dir)
    return reports.abc_class(reports.sku_revenue(led, dim))


def latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each SKU's own latest ledger row."""
    return reports.latest_state(inputs.ledger(spark, data_dir))


def period_lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-period lost sales per SKU."""
    return reports.period_lost_sales(inputs.ledger(spark, data_dir))


def action_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs flagged on their latest day, by falling money at stake."""
    led, dim = _ledger_and_dim(spark, data_dir)
    return reports.action_list(led, dim)


def top_lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five SKUs with the largest lost sales."""
    return reports.top_lost_sales(inputs.ledger(spark, data_dir))


def top_stockout_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three stockout SKU-days with the highest lost sales."""
    return reports.top_stockout_days(inputs.ledger(spark, data_dir))


def top_overstock_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three overstock SKU-days with the highest overstock value."""
    return reports.top_overstock_days(inputs.ledger(spark, data_dir))


def sku_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue SKUs, serialised and not."""
    return summaries.sku_mix(inputs.dim_sku(spark, data_dir))


def demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct days of the cleaned demand fact."""
    return summaries.demand_days(inputs.daily_demand(spark, data_dir))


def flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stockout and overstock SKU-days, counts and shares."""
    return summaries.flag_rates(inputs.ledger(spark, data_dir))


def money_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total lost sales and total overstock value."""
    return summaries.money_totals(inputs.ledger(spark, data_dir))


def serialised_overstock_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of overstock value in serialised SKUs."""
    led, dim = _ledger_and_dim(spark, data_dir)
    return summaries.serialised_overstock_share(led, dim)


def abc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKU and revenue share per ABC class."""
    led, dim = _ledger_and_dim(spark, data_dir)
    return summaries.abc_summary(reports.abc_class(reports.sku_revenue(led, dim)))


def stock_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service level and money, serialised against non-serialised."""
    led, dim = _ledger_and_dim(spark, data_dir)
    return summaries.stock_class_summary(led, dim)


def action_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action SKUs and impact per direction."""
    led, dim = _ledger_and_dim(spark, data_dir)
    return summaries.action_summary(reports.action_list(led, dim))


def abc_action_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions per ABC class and direction."""
    led, dim = _ledger_and_dim(spark, data_dir)
    return summaries.abc_action_matrix(reports.abc_class(reports.sku_revenue(led, dim)), reports.action_list(led, dim))


def sku_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest cover against target, reorder point and flags."""
    led, dim = _ledger_and_dim(spark, data_dir)
    return summaries.sku_health(reports.latest_state(led), dim)


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service level and money per category."""
    led, dim = _ledger_and_dim(spark, data_dir)
    return summaries.category_summary(led, dim)


def supplier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service level and money per supplier, with mean lead time."""
    led, dim = _ledger_and_dim(spark, data_dir)
    return summaries.supplier_summary(led, dim)


def abc_service_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service level and money per ABC class."""
    led, dim = _ledger_and_dim(spark, data_dir)
    return summaries.abc_service_level(led, reports.abc_class(reports.sku_revenue(led, dim)))


def monthly_service_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service level and money per calendar month."""
    return summaries.monthly_service_level(inputs.ledger(spark, data_dir))


def daily_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse stock value and flagged SKUs per day."""
    return summaries.daily_stock_value(inputs.ledger(spark, data_dir))


def status_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive stockout or overstock days."""
    return summaries.status_episodes(inputs.ledger(spark, data_dir))


def replenishment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and receipts per SKU."""
    return summaries.replenishment_summary(inputs.ledger(spark, data_dir))


def inventory_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised stock turns per SKU."""
    led, dim = _ledger_and_dim(spark, data_dir)
    return summaries.inventory_turns(led, dim)


def ledger_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows breaking each stock-keeping law."""
    return audits.ledger_consistency_audit(inputs.ledger(spark, data_dir))


def demand_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKU-days where demand fact and ledger disagree."""
    dim = inputs.dim_sku(spark, data_dir)
    return audits.demand_ledger_reconciliation(inputs.daily_demand(spark, data_dir, dim), inputs.ledger(spark, data_dir, dim))


def ledger_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored against revalued lost sales and overstock per SKU."""
    led, dim = _ledger_and_dim(spark, data_dir)
    return audits.ledger_revaluation(led, dim)


def cover_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and p90 of latest days of cover per category."""
    led, dim = _ledger_and_dim(spark, data_dir)
    return approx.cover_quantiles_approx(reports.latest_state(led), dim)


def stockout_skus_per_month_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct stocked-out SKUs per month."""
    return approx.stockout_skus_per_month_approx(inputs.ledger(spark, data_dir))


def catalogue_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs listed more than once, and the columns that disagree."""
    return _conflicts(raw.read_sku_master(spark, data_dir))


def demand_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """First against last 120-day mean demand per SKU."""
    return _drift(inputs.series(spark, data_dir))


def croston_demand_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Croston intermittent-demand rate per serialised SKU."""
    dim = inputs.dim_sku(spark, data_dir)
    return _croston(inputs.series(spark, data_dir, dim), dim)
