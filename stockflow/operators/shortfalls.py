"""Which customer orders a stockout leaves short.

A SKU's stock of a day goes to its order lines first come, first served, so a
line's units are a range of the day's running demand and it misses what of that
range lies beyond the supply. The running total is taken over minutes first and
then within each minute, so the lines of a busy SKU and day are spread out.
Lines are dealt by SKU and minute once; every later step finds them there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.operators.series import line_partitions

#: Smaller misses are rounding, not shortfalls.
LEAST_MISS = 0.005


_MINUTE = ("sku_id", "date", "_minute")


def short_minutes(lines: DataFrame, supply: DataFrame) -> DataFrame:
    """The minutes that cannot be served in full, with the units wanted earlier
    that day as ``_before`` and the day's supply as ``_supplied``.

    ``lines`` has one row per order line with its ``_minute``; ``supply`` has
    the ``units_sold`` of a SKU and day, and its other columns are kept. Units
    returned on a day serve all lines of that day. Minutes of a SKU and day
    without supply rows are left out.
    """
    quantity = F.col("quantity")
    minutes = lines.groupBy(*_MINUTE).agg(
        F.coalesce(F.sum(F.when(quantity > 0, quantity)), F.lit(0.0)).alias("_wanted"),
        F.coalesce(F.sum(F.when(quantity < 0, -quantity)), F.lit(0.0)).alias("_returned"),
    )
    day = Window.partitionBy("sku_id", "date")
    earlier = day.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    placed = minutes.join(supply, ["sku_id", "date"]).withColumns(
        {
            "_before": F.coalesce(F.sum("_wanted").over(earlier), F.lit(0.0)),
            "_supplied": F.col("units_sold") + F.sum("_returned").over(day),
        }
    )
    return placed.where("_before + _wanted > _supplied").drop("_wanted", "_returned", "units_sold")


def order_shortfalls(lines: DataFrame, replayed: DataFrame, dim_sku: DataFrame) -> DataFrame:
    """One row per order that misses units under the replayed policy.

    ``lines`` are the order lines behind the replay with ``line_id``,
    ``order_ref``, ``sku_id``, ``date``, ``ordered_at`` and ``quantity``; exact
    copies count once. ``replayed`` has each SKU and day's unrounded
    ``units_sold`` and ``stockout_units``. Lines are served in order of
    ``ordered_at``, then ``line_id``. Returns the order's lines, those short,
    the units missed and their margin, NULL if no missed unit has a cost and a
    price.
    """
    known = lines.where("date IS NOT NULL").join(F.broadcast(dim_sku.select("sku_id")), "sku_id", "left_semi")
    known = known.withColumn("_minute", F.pmod(F.floor(F.unix_seconds("ordered_at") / 60), F.lit(1440)).cast("int"))  # of the UTC day
    once = known.repartition(line_partitions(lines), *_MINUTE).distinct()
    margin = (F.col("unit_price") - F.col("unit_cost")).cast("double").alias("_margin")
    supply = replayed.where("stockout_units > 0").select("sku_id", "date", "units_sold").join(dim_sku.select("sku_id", margin), "sku_id")
    served = Window.partitionBy(*_MINUTE).orderBy("ordered_at", "line_id").rowsBetween(Window.unboundedPreceding, 0)
    # Conditions instead of filters: both uses of the lines then read the same shuffle.
    wanted = F.when(F.col("quantity") > 0, F.col("quantity"))
    placed = once.join(short_minutes(once, supply), [*_MINUTE], "left").withColumn("_end", F.col("_before") + F.sum(wanted).over(served))
    missed = F.least(wanted, F.col("_end") - F.col("_supplied"))
    judged = wanted.isNotNull() & F.col("_supplied").isNotNull() & F.col("order_ref").isNotNull()  # LEAST skips NULLs
    short = F.when(judged & (missed >= LEAST_MISS), missed)
    orders = placed.select("order_ref", wanted.alias("_wanted"), short.alias("_missed"), "_margin").groupBy("order_ref").agg(
        F.count("_wanted").alias("n_lines"),
        F.count("_missed").alias("n_short_lines"),
        F.sum("_missed").alias("short_units"),
        F.sum(F.col("_missed") * F.col("_margin")).alias("lost_sales_value"),
    )
    return orders.where("n_short_lines > 0")
