"""Anomaly scoring and ranking for ward reports.

The score is the sum of three signals, each expressed as a negative log probability.
A high score is a reason to check the paper register, not proof of misreporting.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    median,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, NumericType

from tallybridge.functions.labels import option_combo_key, fill_default_label
from tallybridge.operators.dimensions import build_place_lookup
from tallybridge.operators.mapping import is_helper_column
from tallybridge.operators.scaling import (
    lookup_join,
    with_distributed_rank,
    checkpoint_with_stats,
)
from tallybridge.session import run_concurrently
from tallybridge.sources.views import View, union_views

_REPORT_KEY = ["place", "period"]
# Log deviations are clipped to this magnitude when estimating the seasonal baseline and covariance.
_MAX_DEVIATION = 1.0
# Regularizes the covariance so that small changes in a constant measure do not get extreme scores.
_MIN_VARIANCE = 0.0025


def score_report_anomalies(views: Sequence[View], org_units: DataFrame) -> DataFrame:
    """Score each report (an org unit's rows for one view and period) and rank the reports per view.

    ``shape_score`` is high if the totals are outliers, individually or jointly, for the ward and
    month; ``copy_score`` if all values duplicate another report and this is unlikely to be chance;
    and ``heaping_score`` if too many counts end in 0 or 5. ``reason`` names the largest of the three.
    Only the latest row per label is scored, so corrections supersede earlier rows.
    """
    view_scores = run_concurrently(
        org_units.sparkSession, [partial(_score_view, view) for view in views]
    )
    reason_sql = """CASE greatest(shape_score, copy_score, heaping_score)
        WHEN shape_score THEN 'unusual_totals' WHEN copy_score THEN 'copied' ELSE 'heaped_digits' END"""
    reports = (
        reduce(DataFrame.union, view_scores)
        .join(build_place_lookup(org_units), "place")
        .selectExpr(
            "db_view",
            "org_unit",
            "period",
            "shape_score",
            "copy_score",
            "heaping_score",
            "shape_score + copy_score + heaping_score AS score",
            f"{reason_sql} AS reason",
        )
    )
    return with_distributed_rank(
        reports, ["db_view"], [desc("score"), "org_unit", "period"], "suspect_rank"
    )


def _score_view(view: View) -> DataFrame:
    numeric_measures = (
        name for name in view.measures if isinstance(view.types[name], NumericType)
    )
    measures = [
        name for name in numeric_measures if not is_helper_column(view.map_key(name))
    ]
    deviation_cols = [f"deviation_{idx}" for idx in range(len(measures))]
    reports, n_reports, *_ = checkpoint_with_stats(_summarize_reports(view, measures))

    clipped = {
        name: f"least(greatest({name}, {-_MAX_DEVIATION}D), {_MAX_DEVIATION}D)"
        for name in deviation_cols
    }
    seasonal_means = reports.groupBy("period").agg(
        *(expr(f"avg({clipped[name]}) AS season_{name}") for name in deviation_cols)
    )
    adjusted = lookup_join(reports, seasonal_means, ["period"]).withColumns(
        {
            name: expr(f"IF(total_{idx} IS NULL, 0, {name} - season_{name})")
            for idx, name in enumerate(deviation_cols)
        }
    )
    moments = adjusted.selectExpr(
        *(
            f"coalesce(avg({a} * {b}), 0)"
            for a in clipped.values()
            for b in clipped.values()
        )
    )
    covariance = np.reshape(
        moments.first(), (len(measures), -1)
    ) + _MIN_VARIANCE * np.eye(len(measures))
    precision = np.linalg.inv(covariance).tolist()
    squared_mahalanobis = " + ".join(
        f"{weight}D * {a} * {b}"
        for a, row in zip(deviation_cols, precision)
        for b, weight in zip(deviation_cols, row)
    )

    duplicates = reports.groupBy("fingerprint").count().filter("count > 1")
    return lookup_join(adjusted, duplicates, ["fingerprint"], "left").select(
        lit(view.name).alias("db_view"),
        *_REPORT_KEY,
        expr(f"bround(({squared_mahalanobis}) / 2, 6) AS shape_score"),
        expr(f"bround({_duplicate_score_sql(n_reports)}, 6) AS copy_score"),
        expr(f"bround({_heaping_score_sql()}, 6) AS heaping_score"),
    )


def _summarize_reports(view: View, measures: list[str]) -> DataFrame:
    """Compute each report's log-total deviations from the ward medians, fingerprint and digit heaping counts."""
    value_cols = [f"value_{idx}" for idx in range(len(measures))]
    integer_cols = [
        value_col
        for value_col, name in zip(value_cols, measures)
        if isinstance(view.types[name], IntegralType)
    ]

    def count_matches_sql(columns: list[str], condition: str) -> str:
        return " + ".join(
            ["0L", *(f"count_if({condition.format(column)})" for column in columns)]
        )

    rows = union_views(
        [view],
        lambda _: [
            view.value(name).alias(value_col)
            for name, value_col in zip(measures, value_cols)
        ],
    )
    rows = rows.dropna(subset=_REPORT_KEY).withColumn(
        "label", when(col("period").isNotNull(), fill_default_label("label"))
    )
    combo_keys = (
        rows.select("label")
        .distinct()
        .withColumn("combo_key", option_combo_key("label"))
    )
    latest_row = F.max(struct("landed_at", *value_cols)).alias("line")
    lines = (
        lookup_join(rows, combo_keys, ["label"])
        .groupBy(*_REPORT_KEY, "combo_key")
        .agg(latest_row)
    )
    information_sql = " + ".join(
        f"coalesce(sum(log1p(abs(double({value_col})))), 0)" for value_col in value_cols
    )
    totals = (
        lines.select(*_REPORT_KEY, "combo_key", "line.*")
        .groupBy(_REPORT_KEY)
        .agg(
            *(
                expr(f"log1p(sum(abs(double({value_col})))) AS total_{idx}")
                for idx, value_col in enumerate(value_cols)
            ),
            expr(
                f"bit_xor(xxhash64(combo_key, string(array({', '.join(value_cols)})))) AS fingerprint"
            ),
            expr(f"({information_sql}) / 2 AS information"),
            expr(f"{count_matches_sql(integer_cols, '{} >= 10')} AS n_large"),
            expr(
                f"{count_matches_sql(integer_cols, '{0} >= 10 AND {0} % 5 = 0')} AS n_heaped"
            ),
        )
    )
    ward_window = Window.partitionBy("place")
    totals = totals.withColumn("n_own", count("*").over(ward_window))
    return totals.withColumn(
        "n_own_copies", count("*").over(Window.partitionBy("place", "fingerprint"))
    ).withColumns(
        {
            f"deviation_{idx}": coalesce(
                col(f"total_{idx}") - median(f"total_{idx}").over(ward_window), lit(0.0)
            )
            for idx in range(len(measures))
        }
    )


def _duplicate_score_sql(n_reports: int) -> str:
    """Build SQL for the negative log of a duplicate report's expected number of chance matches, floored at 0.

    Even at identical rates, a genuine count v recurs with probability at most about 1 / sqrt(1 + v),
    and ``information`` sums the negative logs of these probabilities. The candidates are the ward's
    own reports for a match within the ward, and all reports otherwise.
    """
    n_candidates = f"IF(n_own_copies > 1, n_own, {n_reports})"
    return f"IF(count IS NULL, 0D, greatest(information - ln({n_candidates}), 0D))"


def _heaping_score_sql() -> str:
    """Build SQL for the negative log Chernoff bound on the share of counts ending in 0 or 5, expected to be 20%."""
    heaped_share = "try_divide(n_heaped, n_large)"
    kl_divergence = f"{heaped_share} * ln({heaped_share} / 0.2) + coalesce((1 - {heaped_share}) * ln((1 - {heaped_share}) / 0.8), 0)"
    return f"IF({heaped_share} > 0.2, n_large * ({kl_divergence}), 0D)"
