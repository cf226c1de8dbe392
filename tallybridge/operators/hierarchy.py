"""Derive the org unit hierarchy from parent links, independently of the stored levels and ancestors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from tallybridge.operators.scaling import lookup_join, checkpoint_with_stats


def traverse_ancestors(org_units: DataFrame, value_column: str) -> DataFrame:
    """Compute each unit's ancestor path by following its parent links.

    ``ids`` lists the units on the path, starting with the unit itself, and ``carried`` holds their
    ``value_column`` values. ``ending`` is root, missing_parent or cycle. Uses pointer jumping: each
    iteration appends the next unit's current path, so paths double in length and a depth of d
    takes about log2(d) joins.
    """
    paths = org_units.selectExpr(
        "org_unit",
        "array(org_unit) AS ids",
        f"array({value_column}) AS carried",
        "parent_id AS next",
        "IF(parent_id IS NULL, 'root', NULL) AS ending",
    )
    while True:
        checkpointed = checkpoint_with_stats(paths, n_open=count("next"))
        paths = checkpointed.rows
        if not checkpointed.totals["n_open"]:
            return paths.drop("next")
        next_paths = checkpointed.bounding(
            paths.selectExpr("org_unit AS next", "struct(*) AS onward")
        )
        # A path that revisits a unit only repeats from there, so its distinct IDs are the complete path.
        extended_paths = (
            lookup_join(paths.filter("next IS NOT NULL"), next_paths, ["next"], "left")
            .withColumn(
                "passed", expr("coalesce(array_distinct(concat(ids, onward.ids)), ids)")
            )
            .withColumn("is_cycle", expr("size(passed) < size(ids) + size(onward.ids)"))
            .selectExpr(
                "org_unit",
                "passed",
                "coalesce(slice(concat(carried, onward.carried), 1, size(passed)), carried)",
                "IF(is_cycle, NULL, onward.next)",
                "CASE WHEN onward IS NULL THEN 'missing_parent' WHEN is_cycle THEN 'cycle' ELSE onward.ending END",
            )
        )
        paths = (
            paths.filter("next IS NULL").union(extended_paths).repartition("org_unit")
        )


def build_closure_table(org_units: DataFrame) -> DataFrame:
    """Return one row per unit and ancestor (including the unit itself), with the distance and the ancestor's level."""
    return (
        traverse_ancestors(org_units, "level")
        .selectExpr(
            "org_unit", "posexplode(arrays_zip(ids, carried)) AS (distance, above)"
        )
        .selectExpr(
            "org_unit",
            "above.ids AS ancestor_id",
            "distance",
            "above.carried AS ancestor_level",
        )
    )


def find_ancestry_problems(org_units: DataFrame) -> DataFrame:
    """Return the units whose ancestor path does not reach a root or does not match their stored level or ancestors."""
    paths = traverse_ancestors(org_units, "lookup").selectExpr(
        "org_unit", "ending", "reverse(slice(carried, 2, size(carried))) AS path"
    )
    problem_sql = """
        CASE WHEN ending != 'root' THEN ending
             WHEN level != size(path) + 1 THEN 'wrong_level'
             WHEN NOT ancestors.name <=> path THEN 'wrong_ancestors' END"""
    return (
        org_units.join(paths.hint("merge"), "org_unit")
        .selectExpr("org_unit", "level", f"{problem_sql} AS problem", "path")
        .filter("problem IS NOT NULL")
    )
