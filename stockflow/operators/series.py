"""Daily demand series per SKU.

Policy windows and lead times count days, so every operator downstream
needs one row per SKU per day. Two ways to get there:

- :func:`demand_series` fills the gaps of each SKU's own history, from its
  first to its last demand day, with 0.
- :func:`demand_calendar` turns raw order lines into daily totals over a
  fixed span, for every catalogue SKU, idle days as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.dates import utc_day


def spread_by_sku(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Hash-partition rows by ``sku_id`` into a fixed number of partitions
    (``spark.sql.shuffle.partitions`` by default).

    Series are small in bytes but costly per row downstream (windows and the
    Python replay), so the partition count must not shrink with the byte
    size, as adaptive coalescing would make it. Windows, lookups and the
    replay all reuse this one partitioning, so it costs no extra shuffle.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, "sku_id")


def demand_series(demand: DataFrame, value: str = "demand_units") -> DataFrame:
    """One row per SKU and day from the SKU's first to its last demand day.

    Each demand row also emits the missing days up to the next demand row,
    with 0 demand: one window pass over the SKU's rows and no join, so the
    result keeps the SKU partitioning the window needed.
    """
    w = Window.partitionBy("sku_id").orderBy("date")
    spread = spread_by_sku(demand.select("sku_id", "date", value))
    with_next = spread.withColumn("_next", F.lead("date").over(w))
    last_day = F.coalesce(F.date_sub(F.col("_next"), 1), F.col("date"))
    filled = with_next.select(
        "sku_id",
        F.col("date").alias("_row_date"),
        F.col(value).alias("_value"),
        F.explode(F.sequence(F.col("date"), last_day)).alias("date"),
    )
    zero = F.lit(0).cast(demand.schema[value].dataType)
    return filled.select(
        "sku_id",
        "date",
        F.when(F.col("date") == F.col("_row_date"), F.col("_value")).otherwise(zero).alias(value),
    )


#: Order lines per partition where copies are dropped; bounds the memory of a task.
LINES_PER_PARTITION = 500_000


def line_partitions(lines: DataFrame) -> int:
    """How many partitions the order lines need. Counting them reads no column."""
    return max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), lines.count() // LINES_PER_PARTITION + 1)


def dated_lines(lines: DataFrame, start: str | None = None, end: str | None = None, columns: tuple[str, ...] = ()) -> DataFrame:
    """The order lines that count towards demand, re-sent copies included:
    ``line_id``, ``sku_id``, the UTC order day ``date``, ``quantity`` and ``columns``.

    Lines with NULL ``sku_id`` are left out. The day is the day of
    ``ordered_at``, however late the line arrived.
    """
    day = utc_day(F.col("ordered_at"))
    dated = lines.where(F.col("sku_id").isNotNull())
    # The plain range, a day wider for any session time zone, reaches the scan; the day decides.
    if start is not None:
        first = F.lit(start).cast("date")
        dated = dated.where((F.col("ordered_at") >= F.date_sub(first, 1).cast("timestamp")) & (day >= first))
    if end is not None:
        last = F.lit(end).cast("date")
        dated = dated.where((F.col("ordered_at") < F.date_add(last, 2).cast("timestamp")) & (day <= last))
    return dated.select("line_id", "sku_id", day.alias("date"), "quantity", *columns)


def lines_daily_totals(
    lines: DataFrame, start: str | None = None, end: str | None = None, partitions: int | None = None
) -> DataFrame:
    """The :func:`dated_lines` summed per ``sku_id`` and UTC order day.

    Each ``line_id`` counts once (re-sent copies are exact copies). NULL
    quantities add nothing but the line still counts in ``n_lines``. Lines are
    dealt by ``line_id`` and summed before they meet by SKU, so a SKU holding a
    large share of all lines costs no single task more than others.
    ``partitions`` (:func:`line_partitions`) fixes how many tasks share them:
    left to their size in bytes, which compression makes small, too many lines
    would meet in one task.
    """
    dated = dated_lines(lines, start, end)
    once = (dated.repartition(partitions, "line_id") if partitions else dated).distinct()
    return once.groupBy("sku_id", "date").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("demand_units"),
    )


def demand_calendar(lines: DataFrame, dim_sku: DataFrame, start: str, end: str) -> DataFrame:
    """Daily demand per catalogue SKU from order lines over ``[start, end]``.

    One row per SKU of ``dim_sku`` per day of the span; ``demand_units`` is
    the sum of quantity of that SKU's lines ordered on that UTC day (ids
    match exactly), 0 if there are none. Negative quantities subtract.
    """
    totals = lines_daily_totals(lines, start, end, line_partitions(lines)).select("sku_id", "date", "demand_units")
    days = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))
    calendar = dim_sku.select("sku_id").where(F.col("sku_id").isNotNull()).select(
        "sku_id", F.explode(days).alias("date")
    )
    return calendar.join(totals, ["sku_id", "date"], "left").select(
        "sku_id", "date", F.coalesce(F.col("demand_units"), F.lit(0.0)).alias("demand_units")
    )
