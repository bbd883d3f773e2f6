"""Validation of raw inputs and of cleaned star tables.

These operators report problems as rows instead of repairing them, so a
load can refuse to publish and a data team can see what the source sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow import schema as S
from stockflow.functions.dates import day_or_null

_PROBLEM_SCHEMA = "table_name string, column_name string, problem string"


def column_problems(columns_by_table: dict[str, list[str]]) -> list[tuple[str, str, str]]:
    """Missing required and unknown columns of raw tables, by name.

    Known columns are those of the matching star table plus ``src_line``.
    Names match exactly; order does not matter.
    """
    problems = []
    for raw_table, columns in columns_by_table.items():
        star = next(star for star, raw in S.RAW_FOR_STAR.items() if raw == raw_table)
        known = {f.name for f in S.STAR_SCHEMAS[star].fields} | {S.SOURCE_POSITION}
        present = set(columns)
        for name in S.REQUIRED_COLUMNS[raw_table]:
            if name not in present:
                problems.append((raw_table, name, "missing"))
        for name in columns:
            if name not in known:
                problems.append((raw_table, name, "unknown"))
    return problems


def raw_column_check(spark: SparkSession, columns_by_table: dict[str, list[str]]) -> DataFrame:
    """One row per missing required or unknown column; no rows if all pass.

    Works on table schemas only (file footers), never on values.
    """
    return spark.createDataFrame(column_problems(columns_by_table), _PROBLEM_SCHEMA)


def _per_key(df: DataFrame, keys: list[str], not_null: list[str] = ()) -> DataFrame:
    """Per key: its rows ``n``, those of the smallest ``src_line`` ``n_first``
    and the NULLs of each column in ``not_null``.

    Two aggregation steps, both combining map-side: rows per (key, src_line),
    then per key.
    """
    nulls = [F.count_if(F.col(c).isNull()).alias(c) for c in not_null]
    per_line = df.groupBy(*keys, S.SOURCE_POSITION).agg(F.count(F.lit(1)).alias("n"), *nulls)
    first = F.min(F.struct(F.col(S.SOURCE_POSITION), F.col("n")))
    return per_line.groupBy(*keys).agg(F.sum("n").alias("n"), first["n"].alias("n_first"), *[F.sum(c).alias(c) for c in not_null])


def _total(value: Column, where: Column | None = None) -> Column:
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def _rule_rows(counts: DataFrame, table: str, rules: list[str]) -> DataFrame:
    """Turn a one-row frame of counts into (table_name, rule, violations) rows."""
    stacked = ", ".join(f"'{r}', cast({r} as bigint)" for r in rules)
    return counts.selectExpr(f"'{table}' as table_name", f"stack({len(rules)}, {stacked}) as (rule, violations)")


def _one_rule(counts: DataFrame, table: str, rule: str) -> DataFrame:
    return counts.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col("violations").cast("long"))


def constraint_audit(sku_master: DataFrame, daily_demand: DataFrame, stock_ledger: DataFrame) -> DataFrame:
    """Primary-key, NOT NULL and foreign-key violations of the raw inputs,
    counted per star table and rule before any cleaning.

    A fact date that is not a valid day counts as NULL. Repeated rows count
    each time. Always ten rows, zero counts included.
    """
    skus = _per_key(sku_master.select("sku_id", S.SOURCE_POSITION), ["sku_id"])
    listed = skus.where(F.col("sku_id").isNotNull()).select("sku_id", F.lit(True).alias("listed"))
    later = F.col("n") - F.col("n_first")

    def fact_rules(raw: DataFrame, table: str, not_null: list[str]) -> DataFrame:
        """All rules from one scan: per key, then per SKU, which meets the catalogue."""
        dated = raw.select("sku_id", day_or_null(F.col("date")).alias("day"), S.SOURCE_POSITION, *not_null)
        per_sku = _per_key(dated, ["sku_id", "day"], not_null).groupBy("sku_id").agg(
            _total(later, F.col("sku_id").isNotNull() & F.col("day").isNotNull()).alias("later"),
            _total(F.col("n"), F.col("day").isNull()).alias("undated"),
            *[F.sum(c).alias(c) for c in not_null],
            F.sum("n").alias("n"),
        )
        counts = per_sku.join(listed, "sku_id", "left").agg(
            _total(F.col("later")).alias("primary_key"),
            _total(F.col("n"), F.col("sku_id").isNull()).alias("not_null_sku_id"),
            _total(F.col("undated")).alias("not_null_date"),
            *[_total(F.col(c)).alias(f"not_null_{c}") for c in not_null],
            _total(F.col("n"), F.col("sku_id").isNotNull() & F.col("listed").isNull()).alias("foreign_key"),
        )
        return _rule_rows(counts, table, counts.columns)

    dim_rules = _rule_rows(skus.agg(_total(later, F.col("sku_id").isNotNull()).alias("primary_key")), S.DIM_SKU, ["primary_key"])
    demand = fact_rules(daily_demand, S.FACT_DAILY_DEMAND, ["demand_units"])
    return dim_rules.unionByName(demand).unionByName(fact_rules(stock_ledger, S.FACT_INVENTORY, []))


def rejected_demand_rows(daily_demand: DataFrame, dim_sku: DataFrame) -> DataFrame:
    """Raw demand rows that cleaning drops, with the first reason that
    applies: ``bad_date``, ``duplicate_key`` or ``orphan_sku``.

    One row per ``src_line``; rows that cleaning keeps, clipped or not,
    never appear.
    """
    raw = daily_demand.select("sku_id", "date", "demand_units", S.SOURCE_POSITION).withColumn(
        "_day", day_or_null(F.col("date"))
    )
    lines = raw.dropDuplicates([S.SOURCE_POSITION])
    first_lines = (
        lines.where(F.col("_day").isNotNull())
        .groupBy("sku_id", "_day")
        .agg(F.min(S.SOURCE_POSITION).alias("_first_line"))
    )
    known = dim_sku.select(F.col("sku_id"), F.lit(True).alias("_known"))
    judged = (
        lines.join(first_lines, ["sku_id", "_day"], "left")
        .join(known, "sku_id", "left")
        .withColumn(
            "reason",
            F.when(F.col("_day").isNull(), F.lit("bad_date"))
            .when(F.col(S.SOURCE_POSITION) > F.col("_first_line"), F.lit("duplicate_key"))
            .when(F.col("_known").isNull(), F.lit("orphan_sku")),
        )
    )
    return judged.where(F.col("reason").isNotNull()).select(
        S.SOURCE_POSITION, "sku_id", "date", "demand_units", "reason"
    )


CATALOGUE_COLUMNS = [f.name for f in S.DIM_SKU_SCHEMA.fields]


def catalogue_conflicts(sku_master: DataFrame) -> DataFrame:
    """SKUs listed more than once in the raw catalogue, and the catalogue
    columns whose values disagree between the copies (NULLs equal NULLs).

    Equality is tested by min = max and by counting NULLs, aggregates that
    combine map-side, so a heavily repeated SKU costs no more than others.
    """
    value_cols = [c for c in CATALOGUE_COLUMNS if c != "sku_id"]
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.min(S.SOURCE_POSITION).alias("first_src_line")]
    for c in value_cols:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_n_{c}")]
    grouped = sku_master.where(F.col("sku_id").isNotNull()).groupBy("sku_id").agg(*aggs).where(F.col("n_rows") > 1)
    changed = [
        F.when(
            ((F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("n_rows"))) | (F.col(f"_min_{c}") != F.col(f"_max_{c}")),
            F.lit(c),
        )
        for c in value_cols
    ]
    return grouped.select(
        "sku_id",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("first_src_line").cast("long").alias("first_src_line"),
        F.filter(F.array(*changed), lambda x: x.isNotNull()).alias("changed_columns"),
    )


def star_integrity_audit(star: dict[str, DataFrame]) -> DataFrame:
    """Violations in cleaned star tables that a load must refuse: NULL key
    parts, repeated keys, fact SKUs missing from the dimension and NULL
    fact demand. One row per (table_name, rule), zero counts included."""
    dim = star[S.DIM_SKU]
    dim_counts = dim.groupBy("sku_id").agg(F.count(F.lit(1)).alias("n"))
    out = _rule_rows(
        dim_counts.agg(
            F.coalesce(F.sum(F.when(F.col("sku_id").isNull(), F.col("n"))), F.lit(0)).alias("null_key"),
            F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n") - 1)), F.lit(0)).alias("repeated_key"),
        ),
        S.DIM_SKU,
        ["null_key", "repeated_key"],
    )
    dim_ids = dim.where(F.col("sku_id").isNotNull()).select("sku_id")
    for table in (S.FACT_DAILY_DEMAND, S.FACT_INVENTORY):
        fact = star[table]
        counts = fact.groupBy("sku_id", "date").agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("demand_units").isNull()).alias("n_null_demand"),
        )
        rules = ["null_key", "repeated_key"] + (["null_demand"] if table == S.FACT_DAILY_DEMAND else [])
        summary = counts.agg(
            F.coalesce(F.sum(F.when(F.col("sku_id").isNull() | F.col("date").isNull(), F.col("n"))), F.lit(0)).alias("null_key"),
            F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n") - 1)), F.lit(0)).alias("repeated_key"),
            F.coalesce(F.sum("n_null_demand"), F.lit(0)).alias("null_demand"),
        )
        orphans = fact.where(F.col("sku_id").isNotNull()).join(dim_ids, "sku_id", "left_anti").agg(
            F.count(F.lit(1)).alias("violations")
        )
        out = out.unionByName(_rule_rows(summary, table, rules)).unionByName(_one_rule(orphans, table, "orphan_sku"))
    return out
