"""Forecasts, imputation, risk scores and peer group clustering."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybridge.models import failures, peers, series, suspects
from tallybridge.models.nowcast import nowcast
from tallybridge.sources.catalog import Catalog, Inputs


def forecast_monthly_values(
    spark: SparkSession, data: Inputs, last_period: str = "202309", horizon: int = 3
) -> DataFrame:
    """Forecast monthly totals per org unit and element for the months after ``last_period``."""
    return series.forecast(
        Catalog.of(spark, data)["server_values"], last_period, horizon
    )


def impute_missing_months(spark: SparkSession, data: Inputs) -> DataFrame:
    """Impute the months that an org unit did not report, including reported months for comparison."""
    return series.impute_monthly_totals(Catalog.of(spark, data)["server_values"])


def nowcast_district_totals(
    spark: SparkSession, data: Inputs, first_period: str = "202307"
) -> DataFrame:
    """Estimate each district's final visit count as of one week after month end."""
    return nowcast(
        Catalog.of(spark, data).view("ward_visits"), "n_visits", first_period
    )


def predict_upload_failure(
    spark: SparkSession, data: Inputs, learn_before: date = date(2023, 10, 1)
) -> DataFrame:
    """Predict the failure probability of each request from ``learn_before`` onward, training on earlier requests."""
    return failures.predict_failure_probabilities(
        Catalog.of(spark, data)["upload_receipts"], learn_before
    )


def cluster_ward_profiles(
    spark: SparkSession, data: Inputs, n_groups: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster wards into peer groups by their screening, positivity and treatment rates."""
    tables = Catalog.of(spark, data)
    return peers.with_peer_groups(
        peers.build_ward_profiles(tables.view("ward_visits"), tables["org_units"]),
        n_groups,
        seed,
    )


def score_suspect_reports(spark: SparkSession, data: Inputs) -> DataFrame:
    """Rank all ward reports by signs of data entry errors, copying or fabricated values."""
    tables = Catalog.of(spark, data)
    ward_views = [view for view in tables.views() if "shehia" in view.place_columns]
    return suspects.score_report_anomalies(ward_views, tables["org_units"])
