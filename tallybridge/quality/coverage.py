"""Reporting completeness, timeliness and gaps, and sampling for verification against paper records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    lead,
    lit,
    row_number,
    when,
    xxhash64,
)

from tallybridge.functions.expressions import string_array_literal
from tallybridge.functions.periods import (
    WeeklySchedule,
    period_to_month_index,
    month_index_to_period,
)
from tallybridge.operators import dimensions
from tallybridge.operators.scaling import lookup_join, checkpoint_with_stats
from tallybridge.session import checkpoint
from tallybridge.sources.views import View, union_views


def count_late_rows(
    views: Sequence[View], schedule: WeeklySchedule = WeeklySchedule()
) -> DataFrame:
    """Count rows that landed by the first run, by a later run or after the last, per view, district and period."""
    source_rows = union_views(
        views, lambda view: [view.optional("district").alias("district")]
    ).filter("period IS NOT NULL")
    with_run_times = source_rows.withColumns(
        {
            "first_run": schedule.first_run("period"),
            "last_run": schedule.last_run("period"),
        }
    )
    return with_run_times.groupBy("db_view", "district", "period").agg(
        expr("count_if(landed_at <= first_run) AS n_first_run"),
        expr(
            "count_if(landed_at > first_run AND landed_at <= last_run) AS n_later_runs"
        ),
        expr("count_if(landed_at > last_run) AS n_missed"),
        expr("max(landed_at) AS last_landed_at"),
    )


def compute_completeness(
    view: View, org_units: DataFrame, schedule: WeeklySchedule = WeeklySchedule()
) -> DataFrame:
    """Compute reporting completeness and on-time counts per district and period for a ward-level view."""
    source_rows = union_views([view]).filter("period IS NOT NULL")
    first_arrivals = source_rows.groupBy("place", "period").agg(
        F.min("landed_at").alias("landed_at")
    )
    reports = checkpoint_with_stats(first_arrivals, periods=collect_set("period"))
    ward_counts = (
        dimensions.select_wards(org_units)
        .groupBy("district", expr("district || '.' || lookup AS place"))
        .count()
    )
    is_on_time = col("landed_at") <= schedule.first_run("period")
    reported = (
        reports.rows.join(ward_counts, "place")
        .groupBy("district", "period")
        .agg(
            F.sum("count").alias("n_reported"),
            F.sum(when(is_on_time, col("count"))).alias("n_on_time"),
        )
    )
    periods = string_array_literal(reports.totals["periods"])
    district_totals = ward_counts.groupBy("district").agg(
        F.sum("count").alias("n_expected")
    )
    expected = district_totals.withColumn("period", explode(periods))
    counts = expected.join(reported, ["district", "period"], "left").fillna(
        0, ["n_reported", "n_on_time"]
    )
    return counts.withColumn("completeness", expr("n_reported / n_expected"))


def find_reporting_gaps(views: Sequence[View], org_units: DataFrame) -> DataFrame:
    """Find ranges of unreported months between an org unit's first report and its view's latest period.

    Each org unit has a single lookup key, so gaps are computed per place and then joined to org units.
    """
    reports = (
        union_views(views)
        .filter("period IS NOT NULL")
        .select("db_view", "place", "period")
        .distinct()
    )
    reported_months = checkpoint(
        reports.select(
            "db_view", "place", period_to_month_index("period").alias("month")
        )
    )
    latest_months = reported_months.groupBy("db_view").agg(
        F.max("month").alias("latest")
    )
    next_reported_month = lead("month").over(
        Window.partitionBy("db_view", "place").orderBy("month")
    )
    gaps = (
        lookup_join(reported_months, latest_months, ["db_view"])
        .withColumn("following", next_reported_month)
        .withColumn("last", expr("coalesce(following - 1, latest)"))
        .filter("last > month")
    )
    return gaps.join(dimensions.build_place_lookup(org_units), "place").select(
        "db_view",
        "org_unit",
        month_index_to_period(col("month") + 1).alias("first_period"),
        month_index_to_period(col("last")).alias("last_period"),
        expr("last - month AS n_months"),
        expr("following IS NULL AS ongoing"),
    )


def sample_reports(view: View, sample_size: int = 5, seed: int = 0) -> DataFrame:
    """Uniformly sample ``sample_size`` wards per district and period from a ward-level view.

    Reports are ranked by a seeded hash, so the sample is deterministic across retries and row
    orderings. Spark keeps only the top-ranked rows per group before the shuffle.
    """
    group_cols = ["district", "period"]
    reports = checkpoint(
        view.rows.select("district", "shehia", view.period.alias("period"))
        .dropna()
        .distinct()
    )
    window = Window.partitionBy(group_cols).orderBy(
        xxhash64(lit(seed), "district", "period", "shehia"), "shehia"
    )
    sampled = reports.withColumn("draw_no", row_number().over(window)).filter(
        col("draw_no") <= sample_size
    )
    totals = reports.groupBy(group_cols).agg(count("*").alias("n_reports"))
    return sampled.join(totals, group_cols).select(
        *group_cols, "draw_no", "shehia", "n_reports"
    )
