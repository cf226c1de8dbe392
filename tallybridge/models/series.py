"""Forecast and impute monthly totals as a per-series level times a pooled seasonal factor.

A series is one data element at one org unit. A single series is too short and noisy to estimate
seasonality, so seasonal factors are pooled per element and shrunk toward the global factors when
an element has little data. Levels are medians, which are robust to data entry errors. Windows are
partitioned by series, so each partition has at most one row per calendar month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lead,
    row_number,
    sequence,
)

from tallybridge.analytics.rollups import compute_monthly_totals
from tallybridge.functions.periods import (
    period_to_month_index,
    parse_month,
    month_index_to_period,
)
from tallybridge.operators.scaling import (
    Checkpointed,
    lookup_join,
    checkpoint_with_stats,
)
from tallybridge.session import checkpoint

SERIES_KEY = ["org_unit", "data_element"]

# A series' weight in the seasonal estimate is its median total, capped at this value.
_FULL_WEIGHT_TOTAL = 100
# Cap on the ratio of a monthly total to its series' median.
_MAX_SEASONAL_RATIO = 2.5
# Prior strength: the weight at which an element's own seasonality counts as much as the global one.
_ELEMENT_PRIOR = 1_000
_GLOBAL_PRIOR = 10
_MIN_SEASONAL_FACTOR = 0.05


def forecast(server_values: DataFrame, last_period: str, horizon: int = 3) -> DataFrame:
    """Forecast each series for ``horizon`` months after ``last_period``, using only data up to that period."""
    last_month = parse_month(f"{last_period[:4]}-{last_period[4:]}-01")
    first_month = last_month.year * 12 + last_month.month
    history = _compute_weighted_ratios(
        server_values.filter(col("period") <= last_period)
    ).withColumn("season", col("month") % 12)
    seasonal_sums = _aggregate_seasonal_ratios(history)
    levels = (
        _with_seasonal_factor(history, seasonal_sums)
        .groupBy(SERIES_KEY)
        .agg(
            expr("int(count(*)) AS n_history"),
            expr("median(double(total) / factor) AS level"),
        )
    )
    future_df = levels.selectExpr(
        "*", f"explode(sequence({first_month}, {first_month + horizon - 1})) AS month"
    )
    return _with_seasonal_factor(
        future_df.withColumn("season", col("month") % 12), seasonal_sums
    ).select(
        *SERIES_KEY,
        month_index_to_period(col("month")).alias("period"),
        "n_history",
        expr("greatest(level * factor, 0D) AS forecast"),
    )


def impute_monthly_totals(server_values: DataFrame) -> DataFrame:
    """Compute a leave-one-out estimate for every month between a series' first and last observation.

    A month's own total is never used, so the error on observed months fairly reflects that on missing ones.
    """
    history = _compute_weighted_ratios(server_values).withColumn("season", col("month"))
    series_window = Window.partitionBy(SERIES_KEY)
    month_grid = (
        history.filter("n_known > 1")
        .withColumn(
            "until",
            coalesce(lead("month").over(series_window.orderBy("month")) - 1, "month"),
        )
        .withColumn("season", explode(sequence("month", "until")))
        .selectExpr(
            *SERIES_KEY,
            "season",
            "IF(season = month, total, NULL) AS actual",
            "IF(season = month, vote, 0) AS vote",
            "IF(season = month, weight, 0) AS weight",
        )
    )
    seasonal_df = _with_seasonal_factor(
        month_grid, _aggregate_seasonal_ratios(history), without_own=True
    )
    deseasonalised_df = seasonal_df.withColumn("level", expr("double(actual) / factor"))
    return _with_leave_one_out_median(deseasonalised_df).select(
        *SERIES_KEY,
        month_index_to_period(col("season")).alias("period"),
        "actual",
        expr("greatest(others * factor, 0D) AS estimate"),
    )


def _with_leave_one_out_median(df: DataFrame) -> DataFrame:
    """Add ``others``, the median ``level`` of the series' other rows. Requires at least two levels per series.

    Excluding one row shifts the median by at most one position, so only the three middle values are needed.
    """
    ordered_window = Window.partitionBy(SERIES_KEY).orderBy(asc_nulls_last("level"))
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    middle_level = expr("IF(place BETWEEN n DIV 2 AND n DIV 2 + 2, level, NULL)")

    def nth_other_level_sql(rank: str) -> str:
        return f"middle[{rank} + int(place <= {rank}) - n DIV 2]"

    n_others = "(n - int(level IS NOT NULL))"
    lower = nth_other_level_sql(f"({n_others} + 1) DIV 2")
    upper = nth_other_level_sql(f"{n_others} DIV 2 + 1")
    return (
        df.withColumns(
            {
                "place": row_number().over(ordered_window),
                "n": count("level").over(unbounded_window),
            }
        )
        .withColumn("middle", collect_list(middle_level).over(unbounded_window))
        .withColumn("others", expr(f"({lower} + {upper}) / 2"))
    )


def _compute_weighted_ratios(server_values: DataFrame) -> DataFrame:
    """Return each monthly total with ``vote``, its weighted ratio to the series' median total.

    The ratios are decimals, so their sums are independent of row order and a row's contribution can
    be subtracted exactly for leave-one-out estimates.
    """
    series_window = Window.partitionBy(SERIES_KEY)
    clipped_ratio_sql = (
        f"least(greatest(try_divide(double(total), typical), 0), {_MAX_SEASONAL_RATIO})"
    )
    return checkpoint(
        compute_monthly_totals(server_values)
        .withColumns(
            {
                "typical": expr("median(double(total))").over(series_window),
                "n_known": count("*").over(series_window),
            }
        )
        .withColumn(
            "weight",
            expr(
                f"CAST(least(greatest(typical, 0), {_FULL_WEIGHT_TOTAL}) AS DECIMAL(8, 4))"
            ),
        )
        .select(
            *SERIES_KEY,
            period_to_month_index("period").alias("month"),
            "total",
            "n_known",
            "weight",
            expr(f"CAST(weight * {clipped_ratio_sql} AS DECIMAL(8, 4)) AS vote"),
        )
    )


def _aggregate_seasonal_ratios(
    weighted_ratios: DataFrame,
) -> tuple[Checkpointed, Checkpointed]:
    """Sum the weighted ratios and weights by element and season, and globally by season."""
    sum_aggs = [
        F.sum("vote").alias("element_vote"),
        F.sum("weight").alias("element_weight"),
    ]
    element_sums = checkpoint_with_stats(
        weighted_ratios.groupBy("data_element", "season").agg(*sum_aggs)
    )
    global_sums = element_sums.rows.groupBy("season").agg(
        F.sum("element_vote").alias("common_vote"),
        F.sum("element_weight").alias("common_weight"),
    )
    return element_sums, element_sums.bounding(global_sums)


def _with_seasonal_factor(
    df: DataFrame, seasonal_sums: Sequence[Checkpointed], without_own: bool = False
) -> DataFrame:
    """Add the seasonal ``factor`` for each row's data element and ``season``."""

    def total_sql(prefix: str, name: str) -> str:
        return f"double(coalesce({prefix}_{name}, 0) - {name if without_own else 0})"

    def smoothed_mean_sql(prefix: str, prior: str, prior_weight: int) -> str:
        return f"({total_sql(prefix, 'vote')} + {prior_weight} * {prior}) / ({total_sql(prefix, 'weight')} + {prior_weight})"

    element_sums, global_sums = seasonal_sums
    joined_df = lookup_join(
        lookup_join(df, element_sums, ["data_element", "season"], "left"),
        global_sums,
        ["season"],
        "left",
    )
    factor_sql = smoothed_mean_sql(
        "element", smoothed_mean_sql("common", "1", _GLOBAL_PRIOR), _ELEMENT_PRIOR
    )
    return joined_df.selectExpr(
        *df.columns, f"greatest({factor_sql}, {_MIN_SEASONAL_FACTOR}) AS factor"
    )
