"""Outlier detection within each time series of stored values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, struct

from tallybridge.analytics.rollups import filter_monthly_rows
from tallybridge.functions.numbers import median_of_sorted

# Makes the median absolute deviation of normally distributed data comparable to its standard deviation.
_MODIFIED_Z_SCALE = 0.6745


def detect_outliers(server_values: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return values whose absolute modified z-score per org unit, element and combo exceeds the threshold.

    A series has at most one value per calendar month, so it is collected into a small array. The
    same aggregation deduplicates rows, so only one shuffle is needed.
    """
    grouped_series = filter_monthly_rows(server_values).groupBy(
        "org_unit", "data_element", "category_option_combo"
    )
    return (
        grouped_series.agg(collect_set(struct("period", "value")).alias("months"))
        .withColumn("ordered", expr("CAST(sort_array(months.value) AS ARRAY<DOUBLE>)"))
        .withColumn("median", median_of_sorted("ordered"))
        .withColumn(
            "deviations",
            expr("sort_array(transform(ordered, value -> abs(value - median)))"),
        )
        .withColumn("mad", median_of_sorted("deviations"))
        .selectExpr("*", "inline_outer(months)")
        .withColumn(
            "score", expr(f"try_divide({_MODIFIED_Z_SCALE}D * (value - median), mad)")
        )
        # Without coalesce, Spark infers a not-null filter on mad and pushes it down, repeating all the sorting.
        .filter(expr("coalesce(abs(score), -1)") > threshold)
        .select(
            "org_unit",
            "period",
            "data_element",
            "category_option_combo",
            "value",
            "median",
            "mad",
            "score",
        )
    )
