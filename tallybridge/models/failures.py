"""Predict upload failure probabilities from the receipt log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tallybridge.operators.receipts import get_distinct_attempts
from tallybridge.operators.scaling import lookup_join, checkpoint_with_stats

_DATASET_PRIOR = 100.0
_UNIT_PRIOR_RANGE = (2.0, 1_000.0)


def predict_failure_probabilities(receipts: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the ``failed`` flag and failure ``probability`` of each request sent on or after ``cutoff_date``.

    Fits a beta-binomial model on earlier requests. An org unit's failure rate is shrunk toward the rate
    of the dataset being sent, more strongly for units with few requests. Unseen units get the dataset's rate.
    """
    is_training = col("sent_at") < lit(cutoff_date).cast("timestamp_ntz")
    count_aggs = [F.sum("n").alias("n"), F.sum("n_failed").alias("n_failed")]
    unit_data_set_counts = checkpoint_with_stats(
        get_distinct_attempts(receipts.filter(is_training))
        .groupBy("org_unit", "data_set")
        .agg(count("*").alias("n"), expr("count_if(NOT ok) AS n_failed"))
    )
    unit_counts = checkpoint_with_stats(
        unit_data_set_counts.rows.groupBy("org_unit").agg(*count_aggs),
        n=expr("coalesce(sum(n), 0)"),
        n_failed=expr("coalesce(sum(n_failed), 0)"),
        squares=expr(
            "double(coalesce(sum(CAST(n_failed / n * n_failed AS DECIMAL(28, 6))), 0))"
        ),
    )
    global_rate = (unit_counts.totals["n_failed"] + 0.5) / (unit_counts.totals["n"] + 1)
    prior_strength = _estimate_prior_strength(unit_counts.n_rows, **unit_counts.totals)
    data_set_priors = (
        unit_data_set_counts.rows.groupBy("data_set")
        .agg(*count_aggs)
        .selectExpr(
            "data_set",
            f"(n_failed + {_DATASET_PRIOR * global_rate}D) / (n + {_DATASET_PRIOR}D) AS prior",
        )
    )
    scoring_df = get_distinct_attempts(receipts.filter(~is_training))
    joined_df = lookup_join(
        lookup_join(scoring_df, data_set_priors, ["data_set"], "left"),
        unit_counts,
        ["org_unit"],
        "left",
    )
    probability_sql = f"(coalesce(n_failed, 0) + {prior_strength}D * coalesce(prior, {global_rate}D)) / (coalesce(n, 0) + {prior_strength}D)"
    return joined_df.selectExpr(
        "receipt_id", "NOT ok AS failed", f"{probability_sql} AS probability"
    )


def _estimate_prior_strength(
    n_units: int, n: int, n_failed: int, squares: float
) -> float:
    """Estimate the prior's effective sample size as the ratio of within-unit to between-unit variance.

    ``squares`` is the sum of ``n_failed**2 / n`` over all units.
    """
    min_strength, max_strength = _UNIT_PRIOR_RANGE
    if n_units < 2 or n == n_units:
        return max_strength
    within_var = (n_failed - squares) / (n - n_units)
    between_var = (squares - n_failed**2 / n - (n_units - 1) * within_var) / n
    return (
        max_strength
        if between_var <= 0
        else min(max(within_var / between_var, min_strength), max_strength)
    )
