"""Rollups of the server's monthly values by org unit hierarchy, period and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count,
    expr,
    split,
    when,
)

from tallybridge.functions.labels import option_combo_key
from tallybridge.functions.numbers import exact_sum, safe_divide
from tallybridge.functions.periods import is_monthly
from tallybridge.operators.cells import deduplicate_server_cells
from tallybridge.operators.hierarchy import traverse_ancestors


def filter_monthly_rows(server_values: DataFrame) -> DataFrame:
    """Return rows with a non-null value and a monthly period, including duplicates."""
    return server_values.filter(col("value").isNotNull() & is_monthly("period"))


def monthly_cells(server_values: DataFrame) -> DataFrame:
    """Return the non-null monthly values, deduplicated to one row per cell."""
    return deduplicate_server_cells(filter_monthly_rows(server_values))


def compute_monthly_totals(server_values: DataFrame) -> DataFrame:
    """Compute ``total`` and ``n_values`` across all combos, per org unit, element and month."""
    return (
        monthly_cells(server_values)
        .groupBy("org_unit", "data_element", "period")
        .agg(exact_sum("value").alias("total"), count("*").alias("n_values"))
    )


def rollup_by_hierarchy(server_values: DataFrame, org_units: DataFrame) -> DataFrame:
    """Compute each org unit's totals over itself and all its descendants.

    Totals are joined to the unit's ancestor path as a single array and partially aggregated per ancestor
    before the shuffle, so the root receives one row per task rather than one per value.
    """
    paths_df = traverse_ancestors(org_units, "level").selectExpr(
        "org_unit", "arrays_zip(ids, carried) AS path"
    )
    return (
        compute_monthly_totals(server_values)
        .join(paths_df.hint("merge"), "org_unit")
        .selectExpr(
            "inline_outer(path) AS (org_unit, level)",
            "data_element",
            "period",
            "total",
            "n_values",
        )
        .groupBy("org_unit", "data_element", "period", "level")
        .agg(F.sum("total").alias("total"), F.sum("n_values").alias("n_values"))
    )


def rollup_by_quarter_and_year(server_values: DataFrame) -> DataFrame:
    """Compute each org unit's totals per calendar quarter and year, with the number of months reported."""
    series_keys = ["org_unit", "data_element"]
    month_expr = "int(right(period, 2))"
    quarterly_df = (
        monthly_cells(server_values)
        .groupBy(
            *series_keys,
            expr("left(period, 4) AS year"),
            expr(f"({month_expr} + 2) DIV 3 AS quarter"),
        )
        .agg(
            exact_sum("value").alias("total"),
            expr(f"bit_count(bit_or(shiftleft(1, {month_expr}))) AS n_months"),
        )
    )
    periods_expr = "stack(2, year || 'Q' || quarter, 'quarter', year, 'year') AS (period, period_type)"
    return (
        quarterly_df.selectExpr(*series_keys, periods_expr, "total", "n_months")
        .groupBy(*series_keys, "period", "period_type")
        .agg(F.sum("total").alias("total"), expr("int(sum(n_months)) AS n_months"))
    )


def rollup_by_category_option(
    server_values: DataFrame, option_combos: DataFrame
) -> DataFrame:
    """Compute each element's monthly total and share per category option, such as one sex."""
    group_keys = ["data_element", "period"]
    values_df = monthly_cells(server_values)
    combo_totals_df = values_df.groupBy(*group_keys, "category_option_combo").agg(
        exact_sum("value").alias("total")
    )
    tokens = array_distinct(array_remove(split(option_combo_key("combo"), ","), ""))
    options_df = option_combos.select("category_option_combo", tokens.alias("options"))
    # Every value is also counted under a null option, which therefore holds the element's grand total.
    option_totals_df = (
        combo_totals_df.join(options_df, "category_option_combo", "left")
        .selectExpr(
            *group_keys,
            "explode(array_append(coalesce(options, array()), NULL)) AS category_option",
            "total",
        )
        .groupBy(*group_keys, "category_option")
        .agg(F.sum("total").alias("total"))
    )
    grand_total = F.max(when(col("category_option").isNull(), col("total"))).over(
        Window.partitionBy(group_keys)
    )
    return (
        option_totals_df.withColumn("whole", grand_total)
        .filter("category_option IS NOT NULL")
        .select(
            *group_keys,
            "category_option",
            "total",
            safe_divide("total", "whole").alias("share"),
        )
    )
