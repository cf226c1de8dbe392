"""Indicators and trends per district."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, first, lit, when

from tallybridge.analytics.rollups import monthly_cells
from tallybridge.functions.numbers import exact_sum, safe_divide
from tallybridge.functions.periods import period_to_month_index
from tallybridge.operators.dimensions import OrgLevels, select_wards
from tallybridge.operators.scaling import with_distributed_rank


def compute_indicator_rates(
    server_values: DataFrame,
    org_units: DataFrame,
    numerator: str | None,
    denominator: str | None,
) -> DataFrame:
    """Compute the ratio of two data elements' ward totals per district and month, ranked in descending order."""
    element_col = col("data_element")

    def sum_element(element_id: str | None) -> Column:
        return exact_sum(
            when(element_col == lit(element_id), col("value")).otherwise(0)
        )

    rates_df = (
        monthly_cells(server_values.filter(element_col.isin(numerator, denominator)))
        .join(select_wards(org_units), "org_unit")
        .groupBy("district", "period")
        .agg(
            sum_element(numerator).alias("numerator"),
            sum_element(denominator).alias("denominator"),
        )
        .withColumn(
            "rate",
            when(col("denominator") > 0, safe_divide("numerator", "denominator")),
        )
    )
    ranked_df = with_distributed_rank(rates_df, ["period"], [desc("rate")], "rate_rank")
    return ranked_df.withColumn(
        "rate_rank", expr("IF(rate IS NULL, NULL, int(rate_rank))")
    )


def compute_monthly_trends(
    server_values: DataFrame, org_units: DataFrame, levels: OrgLevels = OrgLevels()
) -> DataFrame:
    """Compute monthly district totals with lags and a 3-month rolling mean. Missing months never count as zero."""
    level = col("level")
    district = when(level == levels.district, col("lookup")).when(
        level > levels.district, levels.district_above()
    )
    districts_df = org_units.select("org_unit", district.alias("district")).filter(
        "district IS NOT NULL"
    )
    totals_df = (
        monthly_cells(server_values)
        .join(districts_df, "org_unit")
        .groupBy("district", "data_element", "period")
        .agg(exact_sum("value").alias("total"))
        .withColumn("month", period_to_month_index("period"))
    )
    series_window = Window.partitionBy("district", "data_element").orderBy("month")
    rolling_window = series_window.rangeBetween(-2, 0)
    return totals_df.withColumns(
        {
            "previous_month": first("total").over(series_window.rangeBetween(-1, -1)),
            "previous_year": first("total").over(series_window.rangeBetween(-12, -12)),
            "mean_3m": F.sum("total").over(rolling_window).cast("double")
            / count("*").over(rolling_window),
        }
    ).drop("month")
