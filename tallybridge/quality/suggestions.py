"""Fuzzy matching to suggest corrections for misspelled ward and combo names and to detect duplicate wards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from tallybridge.operators import dimensions
from tallybridge.operators.components import connected_components
from tallybridge.operators.scaling import lookup_join, cross_join_paged
from tallybridge.operators.spelling import (
    fuzzy_match_names,
    normalize_name,
    build_single_edit_edges,
)
from tallybridge.session import checkpoint
from tallybridge.sources.views import View, union_views


def suggest_wards(views: Sequence[View], org_units: DataFrame) -> DataFrame:
    """For each unmatched place in the ward views, suggest the closest ward in its district within edit distance 2."""
    ward_views = [view for view in views if "shehia" in view.place_columns]
    place_counts = (
        union_views(ward_views, lambda view: [col("district"), col("shehia")])
        .groupBy("district", "shehia")
        .count()
    )
    unmatched = checkpoint(
        place_counts.withColumn("place", ward_views[0].place)
        .filter("place IS NOT NULL")
        .join(dimensions.build_place_lookup(org_units), "place", "left_anti")
        .withColumns(
            {"area": normalize_name("district"), "name": normalize_name("shehia")}
        )
    )
    known_wards = (
        dimensions.select_wards(org_units)
        .groupBy(
            normalize_name("district").alias("area"),
            normalize_name("lookup").alias("name"),
        )
        .agg(F.min("org_unit").alias("org_unit"))
    )
    candidates = fuzzy_match_names(
        unmatched.select("area", "name").distinct(), known_wards, "area"
    )
    best_matches = candidates.groupBy("area", "name").agg(
        F.min(struct("distance", "org_unit")).alias("best")
    )
    return unmatched.join(best_matches, ["area", "name"], "left").selectExpr(
        "district", "shehia", "count AS n_rows", "best.org_unit", "best.distance"
    )


def suggest_labels(views: Sequence[View], option_combos: DataFrame) -> DataFrame:
    """For each unmatched label key, suggest the option combo whose key has the smallest Levenshtein distance."""
    unmatched = dimensions.match_view_labels(views, option_combos).filter(
        "category_option_combo IS NULL"
    )
    key_counts = unmatched.groupBy("combo_key").agg(F.sum("n_rows").alias("n_rows"))
    best_match_sql = """
        min(array_min(transform(combos, known -> struct(
            levenshtein(combo_key, known.combo_key) AS distance,
            known.category_option_combo AS category_option_combo,
            known.combo AS combo
        )))) AS best"""
    return (
        cross_join_paged(key_counts, dimensions.with_combo_key(option_combos), "combos")
        .groupBy("combo_key", "n_rows")
        .agg(expr(best_match_sql))
        .select(
            "combo_key",
            "n_rows",
            "best.category_option_combo",
            "best.combo",
            "best.distance",
        )
    )


def find_duplicate_wards(org_units: DataFrame) -> DataFrame:
    """Cluster wards within a district whose names are transitively connected by single edits.

    Wards with the same normalized name are first collapsed into one graph node, however many there are.
    """
    key_cols = ["district", "name"]
    wards = dimensions.select_wards(org_units).withColumn(
        "name", normalize_name("lookup")
    )
    nodes = checkpoint(
        wards.groupBy(key_cols).agg(
            F.min("org_unit").alias("id"), count("*").alias("n_wards")
        )
    )
    components = connected_components(
        build_single_edit_edges(nodes, "district")
    ).withColumnRenamed("node", "id")
    cluster_members = checkpoint(
        nodes.join(components.hint("merge"), "id", "left")
        .filter("component IS NOT NULL OR n_wards > 1")
        .selectExpr(*key_cols, "n_wards", "coalesce(component, id) AS cluster_id")
    )
    cluster_sizes = cluster_members.groupBy("cluster_id").agg(
        F.sum("n_wards").alias("cluster_size")
    )
    clustered = lookup_join(
        wards, lookup_join(cluster_members, cluster_sizes, ["cluster_id"]), key_cols
    )
    return clustered.select("org_unit", "district", "cluster_id", "cluster_size")
