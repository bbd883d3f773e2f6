"""Ingest jobs: column checks, cleaning, constraint audits, quarantine
tables, the star load, CSV export and ad-hoc SQL over the star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow import schema as S
from stockflow.operators import cleaning, reports, validation
from stockflow.operators.lines import demand_line_quarantine as _line_quarantine
from stockflow.operators.lines import late_line_report as _late_lines
from stockflow.operators.summaries import table_row_counts
from stockflow.plans import inputs
from stockflow.session import new_run_id, output_root
from stockflow.sources import raw
from stockflow.sources.landed_csv import read_landed_csv
from stockflow.sources.published import commit_run, latest_run, publish, put_in_place, read_published, write_run

STAR_RAW_TABLES = (S.RAW_SKU_MASTER, S.RAW_DAILY_DEMAND, S.RAW_STOCK_LEDGER)


class StarLoadError(RuntimeError):
    """A load refused to publish because its input breaks a rule."""


def raw_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing required and unknown columns of the three raw tables."""
    columns = {t: raw.raw_columns(spark, data_dir, t) for t in STAR_RAW_TABLES}
    return validation.raw_column_check(spark, columns)


def clean_dim_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned SKU dimension."""
    return inputs.dim_sku(spark, data_dir)


def clean_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned daily demand fact."""
    return inputs.daily_demand(spark, data_dir)


def clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned loaded ledger."""
    return inputs.ledger(spark, data_dir)


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, NOT NULL and foreign-key violations of the raw inputs."""
    return validation.constraint_audit(
        raw.read_sku_master(spark, data_dir), raw.read_daily_demand(spark, data_dir), raw.read_stock_ledger(spark, data_dir)
    )


def rejected_demand_rows(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Publish the raw demand rows that cleaning drops as a quarantine
    table, with the reason, and return it."""
    root = out_root or f"{output_root(spark)}/quarantine/daily_demand"
    rejected = validation.rejected_demand_rows(raw.read_daily_demand(spark, data_dir), inputs.dim_sku(spark, data_dir))
    run_id = publish({"rejected_demand_rows": rejected}, root)
    return read_published(spark, root, "rejected_demand_rows", schema=rejected.schema, run_id=run_id)


def demand_line_quarantine(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Publish the order lines that cannot count toward demand, or were
    re-sent, as a quarantine table, and return it."""
    root = out_root or f"{output_root(spark)}/quarantine/demand_lines"
    problems = _line_quarantine(raw.read_demand_lines(spark, data_dir), inputs.dim_sku(spark, data_dir))
    run_id = publish({"demand_line_quarantine": problems}, root)
    return read_published(spark, root, "demand_line_quarantine", schema=problems.schema, run_id=run_id)


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per order day that reached the feed after that day ended."""
    return _late_lines(raw.read_demand_lines(spark, data_dir))


def _fail_on_problems(problems: DataFrame, what: str) -> None:
    found = problems.where(F.col("violations") > 0).collect() if "violations" in problems.columns else problems.collect()
    if found:
        detail = "; ".join(", ".join(str(v) for v in row) for row in found)
        raise StarLoadError(f"{what}: {detail}")


def publish_star(sku_master: DataFrame, daily_demand: DataFrame, stock_ledger: DataFrame, root: str) -> DataFrame:
    """Clean three raw tables and publish them together as the star under
    ``root``.

    The new run is written first (not yet visible), the written tables are
    audited for NULL keys, NULL demand, repeated keys and orphan SKUs, and
    only then committed. On any violation the job fails and the earlier
    star stays current. Returns the row count of each published table.
    """
    spark = sku_master.sparkSession
    star = cleaning.clean_star(sku_master, daily_demand, stock_ledger)
    sort = {S.FACT_DAILY_DEMAND: ["sku_id", "date"], S.FACT_INVENTORY: ["sku_id", "date"], S.DIM_SKU: ["sku_id"]}
    run_id = write_run(star, root, sort_within=sort)
    written = {name: read_published(spark, root, name, schema=S.STAR_SCHEMAS[name], run_id=run_id) for name in S.STAR_TABLES}
    _fail_on_problems(validation.star_integrity_audit(written), "star integrity")
    commit_run(spark, root, run_id)
    return table_row_counts(written)


def star_load(spark: SparkSession, data_dir: str, star_root: str | None = None) -> DataFrame:
    """Check the columns of the three landed raw tables, clean them and
    publish them together as the star (see :func:`publish_star`).

    A rerun, also after a stop part way through, publishes the same three
    tables. Returns the row count of each published table.
    """
    root = star_root or f"{output_root(spark)}/star"
    _fail_on_problems(raw_column_check(spark, data_dir), "raw columns")
    return publish_star(
        raw.read_sku_master(spark, data_dir), raw.read_daily_demand(spark, data_dir), raw.read_stock_ledger(spark, data_dir), root
    )


def star_load_csv(spark: SparkSession, csv_dir: str, star_root: str | None = None, multi_line: bool = False) -> DataFrame:
    """The star load for raw tables landed as headered CSV:
    ``<csv_dir>/<table>.csv`` (a file or a folder of part files) for
    ``sku_master``, ``daily_demand`` and ``stock_ledger``.

    Each file's header is checked before anything is read, rows are
    numbered in file order to decide which copy of a key is first, and the
    rest is :func:`publish_star`.
    """
    root = star_root or f"{output_root(spark)}/star"
    base = csv_dir.rstrip("/")
    landed = {t: read_landed_csv(spark, f"{base}/{t}.csv", t, multi_line=multi_line) for t in STAR_RAW_TABLES}
    return publish_star(landed[S.RAW_SKU_MASTER], landed[S.RAW_DAILY_DEMAND], landed[S.RAW_STOCK_LEDGER], root)


def read_star(spark: SparkSession, star_root: str) -> dict[str, DataFrame]:
    """The three tables of the current star under ``star_root``, all from one load."""
    run_id = latest_run(spark, star_root)
    return {name: read_published(spark, star_root, name, schema=S.STAR_SCHEMAS[name], run_id=run_id) for name in S.STAR_TABLES}


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def star_csv_export(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the cleaned star as three headered CSV folders,
    ``<out_root>/<table>``, and return the rows written per table.

    The export is written next to ``out_root`` and read back first; only then
    does it take the place of the earlier one, all three folders at once (see
    :func:`put_in_place`). So ``out_root`` always holds one whole export, also
    after a failed run. Fields are quoted RFC 4180 style, spaces kept, so text
    with commas, quotes, line breaks or non-ASCII characters reads back
    unchanged with :func:`read_star_csv`.
    """
    root = (out_root or f"{output_root(spark)}/star_csv").rstrip("/")
    star = cleaning.clean_star(
        raw.read_sku_master(spark, data_dir), raw.read_daily_demand(spark, data_dir), raw.read_stock_ledger(spark, data_dir)
    )
    return export_star_csv(spark, star, root)


def export_star_csv(spark: SparkSession, star: dict[str, DataFrame], root: str) -> DataFrame:
    """Write star tables as CSV and put them in place at ``root``."""
    new = f"{root}.new/{new_run_id()}"
    for name, df in star.items():
        df.write.format("csv").options(**CSV_OPTIONS).save(f"{new}/{name}")
    written = table_row_counts({name: read_star_csv(spark, new, name) for name in star}).collect()
    put_in_place(spark, new, root)
    return spark.createDataFrame(written, "table_name string, n_rows long")


# The writer puts NULL as an empty field and an empty string as "". On read,
# Spark would map both to NULL, so a quoted empty field is read as this
# marker first and then turned back into an empty string.
_EMPTY_MARK = "\u0000"


def read_star_csv(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One exported star table read back with its star schema; NULL reads
    back as NULL and an empty string as an empty string."""
    schema = S.STAR_SCHEMAS[table]
    df = spark.read.schema(schema).options(**{**CSV_OPTIONS, "emptyValue": _EMPTY_MARK}).csv(f"{root.rstrip('/')}/{table}")
    return df.select(
        *[
            F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if f.dataType.typeName() == "string"
            else F.col(f.name)
            for f in schema.fields
        ]
    )


DEFAULT_ADHOC_SQL = """
SELECT d.category,
       COUNT(DISTINCT f.sku_id) AS n_skus,
       SUM(f.units_sold) AS units_sold,
       SUM(f.demand_units) AS demand_units,
       SUM(f.lost_sales_value) AS lost_sales_value
FROM fact_inventory f
JOIN dim_sku d ON f.sku_id = d.sku_id
GROUP BY d.category
ORDER BY lost_sales_value DESC, d.category
"""


def query_tables(spark: SparkSession, star: dict[str, DataFrame], sql: str) -> DataFrame:
    """Answer a SQL text in which the tables of ``star`` go by their names."""
    for name, df in star.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def adhoc_sql(spark: SparkSession, data_dir: str, sql: str = DEFAULT_ADHOC_SQL) -> DataFrame:
    """Answer a SQL query over the cleaned star, whose tables are visible
    as the temporary views ``dim_sku``, ``fact_daily_demand`` and
    ``fact_inventory``."""
    dim = inputs.dim_sku(spark, data_dir)
    star = {
        S.DIM_SKU: dim,
        S.FACT_DAILY_DEMAND: inputs.daily_demand(spark, data_dir, dim),
        S.FACT_INVENTORY: inputs.ledger(spark, data_dir, dim),
    }
    return query_tables(spark, star, sql)


DEMAND_AND_SALES_SQL = """
SELECT sku.category,
       CAST(date_trunc('month', demand.date) AS date) AS month,
       SUM(demand.demand_units) AS demand_units,
       CAST(SUM(stock.units_sold) AS decimal(22, 2)) AS units_sold
FROM fact_daily_demand AS demand
JOIN dim_sku AS sku ON sku.sku_id = demand.sku_id
LEFT JOIN fact_inventory AS stock ON stock.sku_id = demand.sku_id AND stock.date = demand.date
GROUP BY ALL
"""


def published_star_sql(
    spark: SparkSession, data_dir: str, sql: str = DEMAND_AND_SALES_SQL, star_root: str | None = None
) -> DataFrame:
    """Publish the star, then answer a SQL text from the published tables.

    For further questions to the same star, pass :func:`read_star` to
    :func:`query_tables`: nothing is cleaned again. By default, true demand
    is compared with what was sold, per category and month.
    """
    root = star_root or f"{output_root(spark)}/star"
    star_load(spark, data_dir, root)
    return query_tables(spark, read_star(spark, root), sql)


def load_sanity_report(spark: SparkSession, data_dir: str, star_root: str | None = None) -> DataFrame:
    """Load the star, then report on what was loaded: rows per table, the
    three worst stockout and overstock days, and the overall service level.

    One row per line of the report: ``section``, ``position``, ``item``
    (table or SKU), ``date``, ``units`` and ``value``.
    """
    root = star_root or f"{output_root(spark)}/star"
    star_load(spark, data_dir, root)
    star = read_star(spark, root)
    ledger = star[S.FACT_INVENTORY]
    counts = table_row_counts(star).select(
        F.lit("table_rows").alias("section"),
        F.lit(None).cast("int").alias("position"),
        F.col("table_name").alias("item"),
        F.lit(None).cast("date").alias("date"),
        F.lit(None).cast("double").alias("units"),
        F.col("n_rows").cast("double").alias("value"),
    )

    def ranked(df: DataFrame, section: str, units: str, value: str) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"),
            F.row_number().over(_rank_window(value)).cast("int").alias("position"),
            F.col("sku_id").alias("item"),
            "date",
            F.col(units).cast("double").alias("units"),
            F.col(value).cast("double").alias("value"),
        )

    stockouts = ranked(reports.top_stockout_days(ledger), "top_stockout_day", "stockout_units", "lost_sales_value")
    overstock = ranked(reports.top_overstock_days(ledger), "top_overstock_day", "overstock_units", "overstock_value")
    level = reports.service_level(ledger).select(
        F.lit("service_level").alias("section"),
        F.lit(None).cast("int").alias("position"),
        F.lit("service_level_pct").alias("item"),
        F.lit(None).cast("date").alias("date"),
        F.lit(None).cast("double").alias("units"),
        F.col("service_level_pct").alias("value"),
    )
    return counts.unionByName(stockouts).unionByName(overstock).unionByName(level)


def _rank_window(value: str) -> Window:
    """Order of a three-row top-k result, for numbering its rows."""
    return Window.orderBy(F.col(value).desc_nulls_last(), F.col("sku_id"), F.col("date"))
