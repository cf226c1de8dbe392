"""Data quality reports on the mapping sheet, source views, org units and server values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallybridge.operators import cells, hierarchy
from tallybridge.operators.conversion import load_reports
from tallybridge.operators.mapping import resolve_mappings
from tallybridge.quality import audits, coverage, figures, rejects, suggestions
from tallybridge.quality.figures import ValidationRule
from tallybridge.session import create_scratch_dir
from tallybridge.sources.catalog import Catalog, Inputs
from tallybridge.sources.table import Table

# In each rule, the first count is a subset of the second and must not exceed it in the same row.
RULES = (
    ValidationRule("ward_visits", "n_screened", "n_visits"),
    ValidationRule("ward_visits", "n_positive", "n_screened"),
    ValidationRule("ward_visits", "n_treated", "n_positive"),
    ValidationRule("ward_antenatal", "n_birth_plans", "n_pregnancies"),
    ValidationRule("area_supervision", "n_supervised", "n_workers"),
    ValidationRule("district_referrals", "n_completed", "n_issued"),
)


def quarantine_rejects(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Quarantine every record that the conversion drops or cannot deliver, with its rejection reason."""
    tables = Catalog.of(spark, data)
    mapping = resolve_mappings(tables["element_map"])
    table = Table(spark, f"{output or create_scratch_dir(spark, 'quarantine')}/rejects")
    table.replace(
        rejects.find_rejects(
            tables.views(), mapping, tables["org_units"], tables["option_combos"]
        )
    )
    return table.read()


def reconcile_run_counts(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count the usable values in each mapped column and show where the rest were dropped."""
    tables = Catalog.of(spark, data)
    mapping = resolve_mappings(tables["element_map"])
    return rejects.reconcile_counts(
        tables.views(), mapping, tables["org_units"], tables["option_combos"]
    )


def audit_element_map(spark: SparkSession, data: Inputs) -> DataFrame:
    """List the problems in each mapping sheet row that should be fixed before a run."""
    tables = Catalog.of(spark, data)
    return audits.find_sheet_problems(
        tables["element_map"], tables["category_combos"], tables.views()
    )


def ambiguous_lookup_keys(spark: SparkSession, data: Inputs) -> DataFrame:
    """Find lookup keys that fan one value out to multiple org units or option combos."""
    tables = Catalog.of(spark, data)
    return audits.find_ambiguous_keys(
        tables.views(), tables["org_units"], tables["option_combos"]
    )


def conflicting_values(spark: SparkSession, data: Inputs) -> DataFrame:
    """Find cells for which an upload would contain more than one value."""
    return cells.find_conflicting_cells(load_reports(Catalog.of(spark, data)))


def combo_mismatches(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count values whose option combo is not part of their element's disaggregation."""
    tables = Catalog.of(spark, data)
    return audits.count_mismatched_combos(
        load_reports(tables),
        tables["element_map"],
        tables["option_combos"],
        tables["category_combos"],
    )


def stale_server_values(spark: SparkSession, data: Inputs) -> DataFrame:
    """Find server values that are missing from the source views and that no upload will delete."""
    tables = Catalog.of(spark, data)
    return audits.find_stale_values(
        load_reports(tables),
        tables["server_values"],
        resolve_mappings(tables["element_map"]),
    )


def orphan_server_values(spark: SparkSession, data: Inputs) -> DataFrame:
    """Find IDs in the server values that match no org unit, option combo or mapping sheet row."""
    tables = Catalog.of(spark, data)
    return audits.find_orphan_values(
        tables["server_values"],
        tables["org_units"],
        tables["option_combos"],
        tables["element_map"],
    )


def audit_org_ancestors(spark: SparkSession, data: Inputs) -> DataFrame:
    """Find org units whose stored level or ancestors, which ward keys depend on, contradict the parent links."""
    return hierarchy.find_ancestry_problems(Catalog.of(spark, data)["org_units"])


def profile_view_columns(spark: SparkSession, data: Inputs) -> DataFrame:
    """Profile every measure by month to detect columns that became empty or invalid, or were never mapped."""
    tables = Catalog.of(spark, data)
    return figures.profile_columns(
        tables.views(), resolve_mappings(tables["element_map"])
    )


def validation_rule_breaches(
    spark: SparkSession, data: Inputs, rules: Sequence[ValidationRule] = RULES
) -> DataFrame:
    """Find source rows in which a count exceeds the total it is a subset of."""
    return figures.find_rule_violations(Catalog.of(spark, data).views(), rules)


def suggest_place_matches(spark: SparkSession, data: Inputs) -> DataFrame:
    """Suggest the most likely ward for each misspelled place name."""
    tables = Catalog.of(spark, data)
    return suggestions.suggest_wards(tables.views(), tables["org_units"])


def suggest_label_matches(spark: SparkSession, data: Inputs) -> DataFrame:
    """Suggest the closest option combo for each unmatched label."""
    tables = Catalog.of(spark, data)
    return suggestions.suggest_labels(tables.views(), tables["option_combos"])


def duplicate_ward_clusters(spark: SparkSession, data: Inputs) -> DataFrame:
    """Find clusters of wards that are probably duplicates with different spellings."""
    return suggestions.find_duplicate_wards(Catalog.of(spark, data)["org_units"])


def missed_late_rows(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count rows that arrive too late for the weekly runs, to show which months need restating."""
    return coverage.count_late_rows(Catalog.of(spark, data).views())


def reporting_completeness(
    spark: SparkSession, data: Inputs, view: str = "ward_visits"
) -> DataFrame:
    """Compute the share of each district's wards that reported in each month, and how many were on time."""
    tables = Catalog.of(spark, data)
    return coverage.compute_completeness(tables.view(view), tables["org_units"])


def reporting_gaps(spark: SparkSession, data: Inputs) -> DataFrame:
    """Find runs of consecutive months in which an org unit reported no data in a view."""
    tables = Catalog.of(spark, data)
    return coverage.find_reporting_gaps(tables.views(), tables["org_units"])


def verification_sample(
    spark: SparkSession,
    data: Inputs,
    size: int = 5,
    seed: int = 0,
    view: str = "ward_visits",
) -> DataFrame:
    """Randomly sample wards per district and month for verification against the paper registers."""
    return coverage.sample_reports(Catalog.of(spark, data).view(view), size, seed)
