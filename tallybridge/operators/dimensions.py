"""Dimension lookups that resolve manually entered place names and labels to server IDs."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, count, get, lit, when

from tallybridge.functions.labels import (
    DEFAULT_LABEL,
    category_combo_key,
    option_combo_key,
    fill_default_label,
)
from tallybridge.operators.scaling import SkewedKeys, Checkpointed, lookup_join
from tallybridge.sources.views import View, union_views


class OrgLevels(NamedTuple):
    """The 1-based hierarchy levels of the org unit types that submit reports."""

    district: int = 5
    area: int = 7
    ward: int = 8

    def district_above(self) -> Column:
        """Return a unit's district name from ``ancestors``, or null if the array is too short."""
        return get("ancestors", self.district - 1)["name"]


def build_org_keys(org_units: DataFrame, levels: OrgLevels = OrgLevels()) -> DataFrame:
    """Build the join key that matches view rows to each district, area and ward.

    Ward names repeat across districts, so a ward's key is ``district.ward``. Keys are neither
    trimmed nor case-folded, and need not be unique.
    """
    qualified_name = concat(levels.district_above(), lit("."), "lookup")
    key = when(col("level") == levels.ward, qualified_name).otherwise(col("lookup"))
    return org_units.filter(col("level").isin(*levels)).select(
        "org_unit", "level", key.alias("lookup_key")
    )


def build_place_lookup(
    org_units: DataFrame, levels: OrgLevels = OrgLevels()
) -> DataFrame:
    """Build the lookup from ``place`` to ``org_unit``."""
    return (
        build_org_keys(org_units, levels)
        .selectExpr("lookup_key AS place", "org_unit")
        .filter("place IS NOT NULL")
    )


def select_wards(org_units: DataFrame, levels: OrgLevels = OrgLevels()) -> DataFrame:
    """Return ``org_unit``, ``district`` and ``lookup`` for wards with a known district."""
    wards = org_units.filter(col("level") == levels.ward)
    return wards.select(
        "org_unit", levels.district_above().alias("district"), "lookup"
    ).filter("district IS NOT NULL")


def with_combo_key(option_combos: DataFrame) -> DataFrame:
    return option_combos.withColumn("combo_key", option_combo_key("combo"))


def build_combo_lookup(option_combos: DataFrame) -> DataFrame:
    """Build the lookup from ``combo_key`` to ``category_option_combo``."""
    return with_combo_key(option_combos).select("combo_key", "category_option_combo")


def match_labels(labels: DataFrame, option_combos: DataFrame) -> DataFrame:
    """Add ``combo_key`` and left join each ``label`` to every matching ``category_option_combo``.

    Deriving the key evaluates several regular expressions, so deduplicate the labels first.
    """
    keyed = labels.withColumn("combo_key", option_combo_key("label"))
    return keyed.join(build_combo_lookup(option_combos), "combo_key", "left")


def build_label_lookup(rows: DataFrame, option_combos: DataFrame) -> DataFrame:
    """Build the lookup from each distinct ``label`` to its option combos, treating null as ``default``."""
    labels = rows.select(fill_default_label("label").alias("label")).distinct()
    return match_labels(labels, option_combos).select("label", "category_option_combo")


def with_option_combos(
    rows: DataFrame,
    labels: Checkpointed,
    crowd: SkewedKeys | None = None,
    n_values: int = 0,
) -> DataFrame:
    """Replace ``label`` with each matching ``category_option_combo`` from :func:`build_label_lookup`, or null.

    Rows without a ``period`` are dropped. ``n_values`` sizes the shuffle partitions if the lookup cannot be broadcast.
    """
    return lookup_join(
        _with_default_label(rows), labels, ["label"], "left", crowd, n_values
    ).drop("label")


def with_combos_by_key(rows: DataFrame, combos: Checkpointed) -> DataFrame:
    """Like :func:`with_option_combos`, but using :func:`build_combo_lookup`, for streams whose labels are not known upfront."""
    keyed = _with_default_label(rows).withColumn("combo_key", option_combo_key("label"))
    return lookup_join(keyed, combos, ["combo_key"], "left").drop("label", "combo_key")


def _with_default_label(rows: DataFrame) -> DataFrame:
    # Referencing the period prevents constant folding of the label in views without labels, preserving the hash join.
    has_period = col("period").isNotNull()
    return rows.filter(has_period).withColumn(
        "label", coalesce("label", when(has_period, DEFAULT_LABEL))
    )


def match_view_places(views: Sequence[View], org_units: DataFrame) -> DataFrame:
    """Count rows per view and place, and left join each place to every matching org unit."""
    counts = (
        union_views(views).groupBy("db_view", "place").agg(count("*").alias("n_rows"))
    )
    return counts.join(build_place_lookup(org_units), "place", "left").select(
        "db_view", "place", "org_unit", "n_rows"
    )


def match_view_labels(views: Sequence[View], option_combos: DataFrame) -> DataFrame:
    """Count rows per view and label, and left join each label to every matching option combo."""
    counts = (
        union_views(views)
        .groupBy("db_view", fill_default_label("label").alias("label"))
        .agg(count("*").alias("n_rows"))
    )
    matches = match_labels(counts, option_combos)
    return matches.select(
        "db_view", "label", "category_option_combo", "combo_key", "n_rows"
    )


def with_category_combos(sheet: DataFrame, category_combos: DataFrame) -> DataFrame:
    """Add ``combo_key`` and left join each sheet row to every ``category_combo`` matching its disaggregation."""
    combos = category_combos.select(
        category_combo_key("combo_name").alias("combo_key"), "category_combo"
    )
    keyed = sheet.withColumn(
        "combo_key", category_combo_key(fill_default_label("disaggregation"))
    )
    return keyed.join(combos, "combo_key", "left")
