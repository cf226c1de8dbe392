"""Approximate aggregations using mergeable sketches, whose size does not grow with a group's row count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, hll_sketch_agg, percentile_approx

from tallybridge.analytics.rollups import monthly_cells, filter_monthly_rows
from tallybridge.operators.scaling import lookup_join, checkpoint_with_stats

# 2**14 registers give a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def estimate_reporting_units(server_values: DataFrame) -> DataFrame:
    """Estimate distinct org units per element for each month, year and ``all`` by merging monthly HLL sketches."""
    grouped_by_month = filter_monthly_rows(server_values).groupBy(
        "data_element", "period"
    )
    return (
        grouped_by_month.agg(
            hll_sketch_agg("org_unit", _HLL_LG_CONFIG_K).alias("units")
        )
        .selectExpr(
            "data_element",
            "explode(array(period, left(period, 4), 'all')) AS span",
            "units",
        )
        .groupBy("data_element", "span")
        .agg(expr("greatest(hll_sketch_estimate(hll_union_agg(units)), 1L) AS n_units"))
    )


def estimate_value_quantiles(
    server_values: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate p05, p50 and p95 per element and combo, with a rank error of at most ``1 / accuracy``."""
    group_keys = ["data_element", "category_option_combo"]
    values_df = monthly_cells(server_values)
    estimates = percentile_approx("value", list(_QUANTILES.values()), accuracy)
    quantiles = checkpoint_with_stats(
        values_df.groupBy(group_keys).agg(
            count("*").alias("n_values"),
            *(estimates[i].alias(name) for i, name in enumerate(_QUANTILES)),
        ),
        n_huge=expr(f"count_if(p05 <= {-(2**53)} OR p95 >= {2**53})"),
    )
    if not quantiles.totals["n_huge"]:
        return quantiles.rows
    # The sketch stores doubles, which lose precision for integers this large, so look up the original values.
    exact_aggs = (
        expr(f"min(value) FILTER (WHERE double(value) = double({name})) AS {name}")
        for name in _QUANTILES
    )
    return (
        lookup_join(values_df, quantiles, group_keys)
        .groupBy(*group_keys, "n_values")
        .agg(*exact_aggs)
    )


def estimate_delivery_latency(receipts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate p50 and p99 request latency per dataset and day, with a rank error of at most ``1 / accuracy``."""
    timed_df = receipts.filter("elapsed_ms IS NOT NULL")
    requests_df = timed_df.selectExpr(
        "receipt_id", "data_set", "date(sent_at) AS sent_on", "elapsed_ms"
    ).distinct()
    estimates = percentile_approx("elapsed_ms", [0.5, 0.99], accuracy)
    return requests_df.groupBy("data_set", "sent_on").agg(
        count("*").alias("n_requests"),
        estimates[0].alias("p50_ms"),
        estimates[1].alias("p99_ms"),
    )
