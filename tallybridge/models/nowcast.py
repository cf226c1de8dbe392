"""Estimate a district's final monthly total while its reports are still arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, struct

from tallybridge.functions.expressions import quoted
from tallybridge.functions.numbers import exact_sum
from tallybridge.functions.periods import period_to_month_index, month_index_to_period
from tallybridge.sources.views import View

# Exponential decay per month, giving a half-life of about six months.
_DECAY_FACTOR = 0.89


def nowcast(
    view: View, measure: str, first_period: str, cutoff_days: int = 7
) -> DataFrame:
    """Return the ``early_total`` at the cut-off and an ``estimate`` of the final total per district and period.

    The cut-off is ``cutoff_days`` days after month end. A district's row count is roughly stable from
    month to month, so the number of missing rows is the expected count minus the received count, and
    each is imputed with the mean of the received rows. The expected count is an exponentially weighted
    average over all earlier months. A late-arriving row is only counted from the first cut-off after it
    landed, so no data from after a cut-off leaks into that estimate.
    """
    # Deduplicate on the remaining columns too, so exact duplicates are dropped but corrections are kept.
    other_columns = struct(
        *(quoted(name) for name in view.types if name not in ("district", "landed_at"))
    )
    reports = (
        view.rows.select(
            "district",
            "landed_at",
            view.period.alias("period"),
            view.value(measure).alias("value"),
            other_columns,
        )
        .dropna(subset=["district", "period", "value"])
        .distinct()
        .withColumn("due", period_to_month_index("period"))
        .withColumn("shifted", expr(f"date(landed_at) - {cutoff_days}"))
        .withColumn(
            "month", expr("greatest(due, year(shifted) * 12 + month(shifted) - 1)")
        )
        .withColumn("early", expr("IF(month = due, value, NULL)"))
    )
    monthly_stats = reports.groupBy("district", "month").agg(
        exact_sum("early").alias("early_total"),
        F.max("early").alias("largest"),
        count("early").alias("n_early"),
        count("*").alias("n_landed"),
        F.min("due").alias("first_due"),
    )
    cumulative_window = Window.partitionBy("district").orderBy("month")
    history = collect_list(
        expr("struct(month, n_early, n_landed - n_early AS n_late)")
    ).over(cumulative_window)
    weighted_rows_sql = f"""aggregate(history, 0D, (total, past) -> total
        + pow({_DECAY_FACTOR}, month - past.month) * (past.n_late + IF(past.month < month, past.n_early / {_DECAY_FACTOR}D, 0)))"""
    weighted_months = (
        1
        - F.pow(
            _DECAY_FACTOR, col("month") - F.min("first_due").over(cumulative_window)
        )
    ) / (1 - _DECAY_FACTOR)
    # Avoid amplifying data entry errors: exclude the largest value from the mean, and cap the mean
    # at twice its running median.
    trimmed_mean_sql = "IF(n_early > 1, double(early_total - largest) / (n_early - 1), double(early_total))"
    running_median = expr("percentile(mean, 0.5)").over(cumulative_window)
    # Treat a shortfall well within normal month-to-month variation as noise rather than missing rows.
    n_missing_sql = "IF(n_usual - n_early > sqrt(n_usual) / 2, n_usual - n_early, 0)"
    return (
        monthly_stats.withColumn("mean", expr(trimmed_mean_sql))
        .withColumns(
            {
                "history": history,
                "n_months": weighted_months,
                "usual_mean": running_median,
            }
        )
        .withColumn("n_usual", expr(f"try_divide({weighted_rows_sql}, n_months)"))
        .withColumn(
            "to_come", expr(f"{n_missing_sql} * least(mean, 2 * abs(usual_mean))")
        )
        .withColumn("period", month_index_to_period(col("month")))
        .filter((col("n_early") > 0) & (col("period") >= first_period))
        .selectExpr(
            "district",
            "period",
            "early_total",
            "double(early_total) + to_come AS estimate",
        )
    )
