"""Lookups that resolve place names, labels and category names to server IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybridge.functions.labels import option_combo_key
from tallybridge.operators import dimensions, hierarchy
from tallybridge.sources.catalog import Catalog, Inputs
from tallybridge.sources.views import union_views


def org_lookup_keys(spark: SparkSession, data: Inputs) -> DataFrame:
    """Build the name-based lookup key for each district, supervisory area and ward."""
    return dimensions.build_org_keys(Catalog.of(spark, data)["org_units"])


def normalize_option_combos(spark: SparkSession, data: Inputs) -> DataFrame:
    """Build the normalized join key for every view label and option combo name."""
    tables = Catalog.of(spark, data)
    labels_df = (
        union_views(tables.views())
        .select("label")
        .union(tables["option_combos"].select("combo"))
    )
    return (
        labels_df.dropna().distinct().withColumn("combo_key", option_combo_key("label"))
    )


def resolve_category_combos(spark: SparkSession, data: Inputs) -> DataFrame:
    """Resolve each mapping sheet row's disaggregation to its category combos."""
    tables = Catalog.of(spark, data)
    matches_df = dimensions.with_category_combos(
        tables["element_map"], tables["category_combos"]
    )
    return matches_df.select("sheet_row", "category_combo", "element_id", "combo_key")


def resolve_org_units(spark: SparkSession, data: Inputs) -> DataFrame:
    """Resolve every place in the views to its org units, with the row count for each match."""
    tables = Catalog.of(spark, data)
    return dimensions.match_view_places(tables.views(), tables["org_units"])


def resolve_option_combos(spark: SparkSession, data: Inputs) -> DataFrame:
    """Resolve every label in the views to its option combos, with the row count for each match."""
    tables = Catalog.of(spark, data)
    return dimensions.match_view_labels(tables.views(), tables["option_combos"])


def org_hierarchy_closure(spark: SparkSession, data: Inputs) -> DataFrame:
    """Build a closure table from the parent links, pairing each org unit with itself and its ancestors."""
    return hierarchy.build_closure_table(Catalog.of(spark, data)["org_units"])
