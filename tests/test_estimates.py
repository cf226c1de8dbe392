"""Tests for sampling, sketches and models: error bounds, holdout accuracy and data leakage."""

import math
from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tallybridge.models import failures, series, suspects
from tallybridge.models.nowcast import nowcast
from tallybridge.plans import analytics, checks, estimates, upload_log
from tallybridge.plans.sql import load_statement
from tallybridge.quality.coverage import sample_reports
from tallybridge.sources.catalog import Catalog
from tallybridge.sources.schemas import CELL_KEY_COLUMNS
from tallybridge.sources.views import View
from tests.compare import assert_same_rows, connect

MONTHLY_CELLS_SUBQUERY = f"({load_statement('monthly_cells')})"


def fetch_rows(data_dir, query):
    return connect(data_dir).sql(query).fetchall()


def compute_monthly_totals(data_dir):
    totals = {}
    query = f"SELECT org_unit, data_element, period, sum(value) FROM {MONTHLY_CELLS_SUBQUERY} GROUP BY ALL"
    for *key, period, total in fetch_rows(data_dir, query):
        totals.setdefault(tuple(key), {})[period] = total
    return totals


def compute_error_ratio(cases):
    """Return the ratio of estimate to baseline absolute error, given (actual, estimate, baseline) tuples."""
    actual, estimate, baseline = np.array(cases, dtype=float).T
    return np.abs(estimate - actual).sum() / np.abs(baseline - actual).sum()


def assert_quantiles(result, groups, quantiles, tolerance):
    groups = {tuple(key): values for *key, values in groups}
    assert sorted(row[:3] for row in result) == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for row in result:
        values = groups[row[:2]]
        for quantile, estimate in zip(quantiles, row[3:]):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) / len(values)
                <= quantile + tolerance
            )
            assert (
                sum(value <= estimate for value in values) / len(values)
                >= quantile - tolerance
            )


@pytest.fixture(params=["medium_data", "odd_data"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "plan",
    [
        estimates.forecast_monthly_values,
        estimates.impute_missing_months,
        estimates.nowcast_district_totals,
        estimates.predict_upload_failure,
        estimates.cluster_ward_profiles,
        estimates.score_suspect_reports,
        analytics.approx_reporting_units,
        analytics.approx_value_quantiles,
        upload_log.approx_delivery_latency,
        checks.verification_sample,
        checks.suggest_place_matches,
        checks.suggest_label_matches,
        checks.duplicate_ward_clusters,
    ],
)
def test_output_is_finite_for_edge_cases_and_empty_for_empty_input(
    spark, odd_data, no_data, plan
):
    result = plan(spark, odd_data)
    double_columns = [name for name, dtype in result.dtypes if dtype == "double"]
    rows = result.collect()
    assert rows and all(
        math.isfinite(row[name]) for row in rows for name in double_columns
    )
    assert plan(spark, no_data).isEmpty()


def test_approx_distinct_unit_counts_are_within_tolerance(spark, data):
    spans_query = f"SELECT *, unnest([period, period[1:4], 'all']) AS span FROM {MONTHLY_CELLS_SUBQUERY}"
    exact = fetch_rows(
        data,
        f"SELECT data_element, span, count(DISTINCT org_unit) FROM ({spans_query}) GROUP BY ALL",
    )
    estimated = {
        row[:2]: row.n_units
        for row in analytics.approx_reporting_units(spark, data).collect()
    }
    assert estimated == pytest.approx({row[:2]: row[2] for row in exact}, rel=0.05)


def test_value_quantiles_are_observed_values_within_rank_tolerance(spark, data):
    groups = fetch_rows(
        data,
        f"SELECT data_element, category_option_combo, list(value) FROM {MONTHLY_CELLS_SUBQUERY} GROUP BY ALL",
    )
    assert_quantiles(
        analytics.approx_value_quantiles(spark, data).collect(),
        groups,
        [0.05, 0.5, 0.95],
        0.01,
    )


def test_latency_quantiles_are_observed_values_within_rank_tolerance(spark, data):
    receipts_query = (
        "SELECT DISTINCT * FROM upload_receipts WHERE elapsed_ms IS NOT NULL"
    )
    groups = fetch_rows(
        data,
        f"SELECT data_set, sent_at::DATE, list(elapsed_ms) FROM ({receipts_query}) GROUP BY ALL",
    )
    assert_quantiles(
        upload_log.approx_delivery_latency(spark, data).collect(),
        groups,
        [0.5, 0.99],
        0.002,
    )


def test_sample_has_up_to_five_reports_per_district_and_month(spark, data):
    query = """SELECT district, strftime(reported_month, '%Y%m'), list(DISTINCT shehia) FROM ward_visits
        WHERE district || shehia IS NOT NULL AND day(reported_month) = 1 GROUP BY ALL"""
    wards = {row[:2]: row[2] for row in fetch_rows(data, query)}
    sample = checks.verification_sample(spark, data).collect()
    expected = [
        (*key, i + 1, len(names))
        for key, names in wards.items()
        for i in range(min(5, len(names)))
    ]
    assert_same_rows([(*row[:3], row.n_reports) for row in sample], expected)
    assert len(
        {(*row[:2], row.shehia) for row in sample if row.shehia in wards[row[:2]]}
    ) == len(sample)


def test_sample_is_uniform_and_ignores_duplicates(spark):
    visits = spark.range(20_000).selectExpr(
        "'North' AS district",
        "string(id % 20) AS shehia",
        "add_months('2000-01-01', int(id DIV 20)) AS reported_month",
    )
    sample = sample_reports(View("visits", visits)).collect()
    assert all(
        200 < count < 300 for count in Counter(row.shehia for row in sample).values()
    )
    assert_same_rows(
        sample_reports(
            View("visits", visits.filter("shehia = '7'").union(visits).repartition(3))
        ),
        sample,
    )
    assert set(sample_reports(View("visits", visits), seed=1).collect()) != set(sample)


def test_forecasts_outperform_last_value_baseline(spark, medium_data):
    totals = compute_monthly_totals(medium_data)
    training_periods = {
        key: [period for period in months if period <= "202309"]
        for key, months in totals.items()
    }
    rows = estimates.forecast_monthly_values(spark, medium_data).collect()
    forecast_periods = ("202310", "202311", "202312")
    expected = [
        (*key, period, len(periods))
        for key, periods in training_periods.items()
        if periods
        for period in forecast_periods
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    eval_pairs = [
        (totals[row[:2]], row) for row in rows if row.period in totals[row[:2]]
    ]
    cases = [
        (months[row.period], row.forecast, months[max(training_periods[row[:2]])])
        for months, row in eval_pairs
    ]
    assert compute_error_ratio(cases) < 0.7


def test_forecasts_do_not_leak_future_months(any_session, small_data):
    server_values = Catalog(any_session, small_data)["server_values"]
    altered_values = server_values.withColumn(
        "value", expr("IF(period > '202309', 12345, value)")
    ).repartition(5)
    assert set(series.forecast(server_values, "202309").collect()) == set(
        series.forecast(altered_values, "202309").collect()
    )


def test_imputation_outperforms_leave_one_out_mean(spark, medium_data):
    totals = compute_monthly_totals(medium_data)
    all_periods = [
        f"{year}{month:02}" for year in (2022, 2023) for month in range(1, 13)
    ]
    rows = estimates.impute_missing_months(spark, medium_data).collect()
    expected = [
        (*key, period, months.get(period))
        for key, months in totals.items()
        for period in all_periods
        if len(months) > 1 and min(months) <= period <= max(months)
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    eval_pairs = [
        (totals[row[:2]].values(), row) for row in rows if row.actual is not None
    ]
    cases = [
        (row.actual, row.estimate, (sum(values) - row.actual) / (len(values) - 1))
        for values, row in eval_pairs
    ]
    assert compute_error_ratio(cases) < 0.7


@pytest.mark.parametrize(
    "values",
    [[7, 1], [5, None, 9, 1], [4, 4, None, None, 8, 1], [9, 2, 2, None, 30, 5]],
)
def test_single_series_is_imputed_with_leave_one_out_median(spark, values):
    rows = [
        ("unit", f"20230{i + 1}", "element", "combo", value)
        for i, value in enumerate(values)
    ]
    imputed = (
        series.impute_monthly_totals(
            spark.createDataFrame(rows, [*CELL_KEY_COLUMNS, "value"])
        )
        .orderBy("period")
        .collect()
    )
    other_values = [
        [value for value in values[:i] + values[i + 1 :] if value]
        for i in range(len(values))
    ]
    assert [row.estimate for row in imputed] == pytest.approx(
        list(map(np.median, other_values))
    )


def test_imputation_does_not_leak_target_month_total(any_session, small_data):
    server_values = Catalog(any_session, small_data)["server_values"]
    before = series.impute_monthly_totals(server_values).filter("actual > 0").first()
    target_filter = " AND ".join(
        f"{name} = '{before[name]}'" for name in ("org_unit", "data_element", "period")
    )
    after = (
        series.impute_monthly_totals(
            server_values.withColumn(
                "value", expr(f"IF({target_filter}, 99999, value)")
            )
        )
        .filter(target_filter)
        .first()
    )
    assert after.actual != before.actual and after.estimate == before.estimate


def test_nowcasts_outperform_early_total_baseline(spark, medium_data):
    query = """SELECT district, strftime(reported_month, '%Y%m'),
            sum(n_visits) FILTER (landed_at < reported_month + INTERVAL '1 month 7 days') AS early, sum(n_visits)
        FROM (SELECT DISTINCT * FROM ward_visits)
        WHERE district IS NOT NULL AND day(reported_month) = 1 AND reported_month >= '2023-07-01'
        GROUP BY ALL HAVING early IS NOT NULL"""
    final_totals = {row[:3]: row[3] for row in fetch_rows(medium_data, query)}
    rows = estimates.nowcast_district_totals(spark, medium_data).collect()
    assert_same_rows([row[:3] for row in rows], final_totals)
    assert (
        compute_error_ratio(
            [(final_totals[row[:3]], row.estimate, row.early_total) for row in rows]
        )
        < 0.7
    )


def test_nowcasts_ignore_rows_arriving_at_or_after_cutoff(strained, small_data):
    visits = Catalog(strained, small_data)["ward_visits"]
    visits_at_cutoff = visits.withColumn(
        "landed_at", expr("TIMESTAMP_NTZ'2023-09-08 00:00:00'")
    )
    full_result, pre_cutoff_result = (
        nowcast(View("visits", df), "n_visits", "202307")
        .filter("period <= '202308'")
        .collect()
        for df in (
            visits.union(visits_at_cutoff),
            visits.filter("landed_at < TIMESTAMP_NTZ'2023-09-08 00:00:00'"),
        )
    )
    assert full_result and set(full_result) == set(pre_cutoff_result)


def test_failure_probabilities_outperform_base_rate(spark, medium_data):
    attempts = fetch_rows(
        medium_data,
        f"SELECT receipt_id, NOT ok, sent_at < '2023-10-01' FROM ({load_statement('attempts')})",
    )
    base_rate = np.mean([failed for _, failed, is_training in attempts if is_training])
    rows = estimates.predict_upload_failure(spark, medium_data).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [attempt[:2] for attempt in attempts if not attempt[2]],
    )
    assert all(0 <= row.probability <= 1 for row in rows)
    baseline_error = sum((base_rate - row.failed) ** 2 for row in rows)
    assert (
        sum((row.probability - row.failed) ** 2 for row in rows) < 0.9 * baseline_error
    )


def test_failure_probabilities_ignore_future_responses_and_cover_unseen_units(
    spark, small_data
):
    def predict_probabilities(receipts):
        return {
            row.receipt_id: row.probability
            for row in failures.predict_failure_probabilities(
                receipts, date(2023, 10, 1)
            ).collect()
        }

    def overwrite_holdout_values(column):
        return receipts.withColumn(
            column, expr(f"IF(sent_at >= '2023-10-01', 'other', {column})")
        )

    receipts = Catalog(spark, small_data)["upload_receipts"]
    assert predict_probabilities(
        overwrite_holdout_values("body")
    ) == predict_probabilities(receipts)
    assert all(
        0 < probability < 0.5
        for probability in predict_probabilities(
            overwrite_holdout_values("org_unit")
        ).values()
    )


def test_peer_groups_are_a_near_optimal_k_means_solution(spark, medium_data):
    query = f"""SELECT org_unit, sum(n_screened) / sum(n_visits), sum(n_positive) / sum(n_screened),
            sum(n_treated) / sum(n_positive)
        FROM (SELECT DISTINCT * FROM ward_visits)
        JOIN ({load_statement("org_lookup_keys")}) ON lookup_key = district || '.' || shehia
        WHERE 0 <= n_treated AND n_treated <= n_positive AND n_positive <= n_screened AND n_screened <= n_visits
        GROUP BY ALL HAVING sum(n_positive) > 0"""
    rows = estimates.cluster_ward_profiles(spark, medium_data).collect()
    assert_same_rows([row[:4] for row in rows], fetch_rows(medium_data, query))
    points = np.array([row[1:4] for row in rows])
    labels = np.array([row.peer_group for row in rows])

    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_cost_from_random_init(seed):
        trial_labels = np.random.default_rng(seed).integers(4, size=len(points))
        for _ in range(30):
            trial_labels = compute_squared_distances(trial_labels).argmin(axis=1)
        return compute_squared_distances(trial_labels).min(axis=1).sum()

    assert (
        set(labels) == {0, 1, 2, 3}
        and np.mean(compute_squared_distances(labels).argmin(axis=1) == labels) >= 0.99
    )
    assert compute_squared_distances(labels).min(axis=1).sum() <= 1.02 * min(
        map(compute_cost_from_random_init, range(50))
    )


def compute_anomaly_scores(spark, counts):
    """Score synthetic counts indexed by ward, month, label and measure. One row also gets an incorrect earlier version."""
    rows = [
        (
            "North",
            f"w{ward}",
            date(2023, month + 1, 1),
            f"group {label}",
            datetime(2024, 1, 2),
            *measures,
        )
        for (ward, month, label), measures in zip(
            np.ndindex(counts.shape[:3]), counts.reshape(-1, 3).tolist()
        )
    ]
    rows.append((*rows[0][:3], "GROUP 0", datetime(2024, 1, 1), 10**6, 0, 0))
    key_schema = "district STRING, shehia STRING, reported_month DATE, disaggregation_value STRING, landed_at TIMESTAMP_NTZ"
    view = View(
        "visits", spark.createDataFrame(rows, f"{key_schema}, a INT, b INT, c INT")
    )
    org_units = spark.range(len(counts)).selectExpr(
        "'w' || id AS org_unit",
        "'w' || id AS lookup",
        "8 AS level",
        "array_repeat(struct('North' AS name), 5) AS ancestors",
    )
    return suspects.score_report_anomalies([view], org_units)


@pytest.mark.parametrize("n_wards", [100, 1_500])
def test_coincidentally_matching_reports_are_not_flagged_as_copied(spark, n_wards):
    counts = np.random.default_rng(0).poisson([6, 3, 1], (n_wards, 12, 1, 3))
    assert len(np.unique(counts.reshape(-1, 3), axis=0)) < 6 * n_wards
    assert (
        compute_anomaly_scores(spark, counts).filter("reason = 'copied'").count()
        < 0.01 * 12 * n_wards
    )


def test_injected_anomalies_rank_highest_with_correct_reason(spark):
    # Generate synthetic reports for 30 wards, then inject anomalies into three of them.
    rng = np.random.default_rng(0)
    counts = rng.poisson(
        rng.uniform(20, 200, (30, 1, 1, 1)) * np.array([1, 0.6, 0.3]), (30, 12, 8, 3)
    )
    counts[3, 4, :, 1] *= 10
    counts[7, 6] = counts[7, 5]
    counts[9, 2] = (counts[9, 2] + 2) // 5 * 5
    scores = compute_anomaly_scores(spark, counts)
    assert sorted(row.suspect_rank for row in scores.collect()) == list(range(1, 361))
    assert_same_rows(
        scores.filter("suspect_rank <= 4").select("org_unit", "period", "reason"),
        [
            ("w3", "202305", "unusual_totals"),
            ("w7", "202306", "copied"),
            ("w7", "202307", "copied"),
            ("w9", "202303", "heaped_digits"),
        ],
    )
