"""Merge duplicate org units by reassigning their values and child units to a surviving unit."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from tallybridge.operators.hierarchy import traverse_ancestors
from tallybridge.operators.scaling import (
    Checkpointed,
    lookup_join,
    checkpoint_with_stats,
)
from tallybridge.session import checkpoint
from tallybridge.sources.schemas import CELL_KEY_COLUMNS


class MergedValues(NamedTuple):
    """Merge result: one row per cell, plus the rows discarded in conflicts, with the winning unit in ``lost_to``."""

    cells: DataFrame
    losers: DataFrame


def resolve_survivors(merges: DataFrame, org_units: DataFrame) -> Checkpointed:
    """Resolve ``org_unit`` to ``survivor`` pairs into the final survivor of each merged unit.

    Merge chains are resolved transitively. Duplicate rows are ignored, as are rows whose survivor is null or
    the unit itself. Raises ``ValueError`` if a unit has multiple survivors, the merges form a cycle, or a chain
    ends at a unit that does not exist.
    """
    edges = merges.filter("org_unit != survivor").groupBy("org_unit")
    edges = checkpoint(
        edges.agg(
            F.min("survivor").alias("parent_id"), F.max("survivor").alias("rival")
        )
    )
    roots = (
        edges.selectExpr("parent_id AS org_unit")
        .distinct()
        .join(edges, "org_unit", "left_anti")
    )
    roots = roots.join(org_units, "org_unit", "left_semi")
    error_expr = """org_unit || CASE
        WHEN carried[0] THEN ' has several survivors'
        WHEN ending = 'cycle' THEN ' is merged in a circle'
        WHEN ending = 'missing_parent' THEN ' would end up in a unit that does not exist' END"""
    chains = traverse_ancestors(
        edges.unionByName(roots, allowMissingColumns=True), "parent_id != rival"
    )
    chains = chains.selectExpr(
        "org_unit", "element_at(ids, -1) AS survivor", f"{error_expr} AS problem"
    )
    resolved = checkpoint_with_stats(
        chains.filter("org_unit != survivor OR problem IS NOT NULL"),
        problem=F.min("problem"),
    )
    if resolved.totals["problem"]:
        raise ValueError(
            f"The list of merges cannot be carried out: {resolved.totals['problem']}"
        )
    return resolved.bounding(resolved.rows.drop("problem"))


def merged_values(server_values: DataFrame, survivors: Checkpointed) -> MergedValues:
    """Reassign stored values to the survivors. Conflicts on a cell are resolved by picking one row, never by summing.

    Non-null values take precedence, then the latest ``last_updated``, then the lowest source unit ID, which is
    kept as ``from_org_unit``. ``n_sources`` counts the candidate rows. Conflict resolution applies only to units
    involved in a merge; all other rows are just deduplicated.
    """
    survivor_lookup = survivors.rows.union(
        survivors.rows.select("survivor", "survivor")
    ).distinct()
    joined = lookup_join(
        server_values, checkpoint_with_stats(survivor_lookup), ["org_unit"], "left"
    )
    unaffected = (
        joined.filter("survivor IS NULL")
        .select(*CELL_KEY_COLUMNS, "value", "last_updated")
        .distinct()
    )
    reassigned = (
        joined.filter("survivor IS NOT NULL")
        .distinct()
        .withColumnRenamed("org_unit", "from_org_unit")
    )
    reassigned = checkpoint(reassigned.withColumnRenamed("survivor", "org_unit"))

    age_expr = "TIMESTAMP_NTZ'1970-01-01 00:00:00' - last_updated"
    best_row = expr(
        f"min(struct(value IS NULL, {age_expr}, from_org_unit, value, last_updated)) AS best"
    )
    winners = reassigned.groupBy(CELL_KEY_COLUMNS).agg(
        best_row, count("*").alias("n_sources")
    )
    winners = checkpoint(
        winners.select(
            *CELL_KEY_COLUMNS,
            "best.value",
            "best.last_updated",
            "best.from_org_unit",
            "n_sources",
        )
    )
    conflicts = winners.filter("n_sources > 1").selectExpr(
        *CELL_KEY_COLUMNS, "from_org_unit AS lost_to"
    )
    discarded = lookup_join(reassigned, conflicts, CELL_KEY_COLUMNS).filter(
        "from_org_unit != lost_to"
    )
    return MergedValues(
        winners.union(unaffected.selectExpr("*", "org_unit", "1L")), discarded
    )


def merge_org_units(org_units: DataFrame, survivors: Checkpointed) -> DataFrame:
    """Drop the merged org units and update parent links and ancestor lists to point to the survivors.

    Ancestor lists are rebuilt only below a changed link, starting from the stored list of the parent that the
    topmost changed link points to. Levels are unchanged, as are the lists of units whose links form a cycle.
    """
    remaining = org_units.join(survivors.rows, "org_unit", "left_anti")
    new_parents = _resolve_new_parents(org_units, survivors).withColumn(
        "is_relinked", lit(True)
    )
    relinked = remaining.join(new_parents, "org_unit", "left")
    relinked = checkpoint(
        relinked.withColumn("parent_id", expr("IF(is_relinked, new_parent, parent_id)"))
    )

    paths = traverse_ancestors(relinked, "struct(lookup, is_relinked)").filter(
        "ending != 'cycle'"
    )
    n_below_expr = "size(ids) + 1 - nullif(int(array_position(reverse(carried.is_relinked), true)), 0)"
    paths = paths.withColumn("n_below", expr(n_below_expr)).filter(
        "n_below IS NOT NULL"
    )
    paths = paths.selectExpr(
        "org_unit",
        "get(ids, n_below) AS anchor",
        "slice(carried.lookup, 2, n_below) AS names",
    )
    anchors = relinked.join(
        paths.selectExpr("anchor AS org_unit").distinct(), "org_unit"
    )
    rebuilt_paths = lookup_join(
        paths, anchors.selectExpr("org_unit AS anchor", "ancestors"), ["anchor"], "left"
    ).selectExpr(
        "org_unit",
        "concat(ifnull(ancestors, array()), transform(reverse(names), it -> struct(it AS name))) AS path",
    )
    updated = relinked.join(rebuilt_paths, "org_unit", "left").withColumn(
        "ancestors", coalesce("path", "ancestors")
    )
    return updated.select(org_units.columns)


def _resolve_new_parents(org_units: DataFrame, survivors: Checkpointed) -> DataFrame:
    """Return the ``new_parent`` of each unit whose parent changes.

    A survivor that is a descendant of units merged into it would become its own ancestor, so it takes the
    position of the topmost of those units instead.
    """
    units = lookup_join(
        org_units.select("org_unit", "parent_id"), survivors, ["org_unit"], "left"
    )
    topmost_merged_expr = (
        "try_element_at(filter(carried, above -> above.survivor = org_unit), -1)"
    )
    parents = traverse_ancestors(units, "struct(survivor, parent_id)").selectExpr(
        "org_unit",
        "carried[0].parent_id AS old_parent",
        f"ifnull({topmost_merged_expr}, carried[0]).parent_id AS parent_id",
    )
    parent_survivors = survivors.bounding(
        survivors.rows.withColumnRenamed("org_unit", "parent_id")
    )
    parents = lookup_join(parents, parent_survivors, ["parent_id"], "left")
    parents = parents.withColumn("new_parent", coalesce("survivor", "parent_id"))
    return parents.filter("new_parent IS DISTINCT FROM old_parent").select(
        "org_unit", "new_parent"
    )
