"""Rollups, indicators and distributions of the values stored on the server."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybridge.analytics import districts, rollups, sketches
from tallybridge.analytics.outliers import detect_outliers
from tallybridge.operators.mapping import get_targets, resolve_mappings
from tallybridge.session import create_scratch_dir
from tallybridge.sources.catalog import Catalog, Inputs
from tallybridge.sources.table import Table


def hierarchy_rollup(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Rebuild the analytics table of monthly totals for each org unit, including its descendants."""
    tables = Catalog.of(spark, data)
    table = Table(
        spark, f"{output or create_scratch_dir(spark, 'analytics')}/totals", "period"
    )
    table.replace(
        rollups.rollup_by_hierarchy(tables["server_values"], tables["org_units"])
    )
    return table.read()


def period_rollups(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute quarterly and yearly totals per org unit and element."""
    return rollups.rollup_by_quarter_and_year(Catalog.of(spark, data)["server_values"])


def disaggregation_totals(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute each element's monthly total per category option, such as one sex or one age band."""
    tables = Catalog.of(spark, data)
    return rollups.rollup_by_category_option(
        tables["server_values"], tables["option_combos"]
    )


def district_indicator_rates(
    spark: SparkSession,
    data: Inputs,
    numerator: str = "ward_visits__n_positive",
    denominator: str = "ward_visits__n_screened",
) -> DataFrame:
    """Compute the ratio of two elements, given by mapping key, per district and month, and rank the districts."""
    tables = Catalog.of(spark, data)
    targets = get_targets(
        resolve_mappings(tables["element_map"]), [numerator, denominator]
    )
    elements = (
        targets[key].data_element if key in targets else None
        for key in (numerator, denominator)
    )
    return districts.compute_indicator_rates(
        tables["server_values"], tables["org_units"], *elements
    )


def district_trends(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compare district totals month over month, year over year and against a three-month moving average."""
    tables = Catalog.of(spark, data)
    return districts.compute_monthly_trends(
        tables["server_values"], tables["org_units"]
    )


def value_outliers(
    spark: SparkSession, data: Inputs, threshold: float = 3.5
) -> DataFrame:
    """Find stored values that are outliers within their own series, such as data entry errors."""
    return detect_outliers(Catalog.of(spark, data)["server_values"], threshold)


def approx_reporting_units(spark: SparkSession, data: Inputs) -> DataFrame:
    """Estimate the number of distinct org units reporting each element per month, per year and overall."""
    return sketches.estimate_reporting_units(Catalog.of(spark, data)["server_values"])


def approx_value_quantiles(spark: SparkSession, data: Inputs) -> DataFrame:
    """Estimate quantiles per element and option combo, for use as plausibility limits on incoming values."""
    return sketches.estimate_value_quantiles(Catalog.of(spark, data)["server_values"])
