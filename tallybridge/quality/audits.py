"""Consistency checks across the mapping sheet, the source views and the server."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    sort_array,
    transform,
    when,
)

from tallybridge.functions.expressions import string_array_literal
from tallybridge.functions.labels import option_combo_key, fill_default_label
from tallybridge.operators import dimensions
from tallybridge.operators.cells import deduplicate_server_cells
from tallybridge.operators.mapping import HELPER_MARKER, map_key, resolve_mappings
from tallybridge.operators.reports import LINE_KEY, Reports, get_line_grouping_keys
from tallybridge.operators.scaling import lookup_join, checkpoint_with_stats
from tallybridge.sources.schemas import CELL_KEY_COLUMNS
from tallybridge.sources.views import View, union_views


def find_sheet_problems(
    sheet: DataFrame, category_combos: DataFrame, views: Sequence[View]
) -> DataFrame:
    """Validate the mapping sheet, returning one row per sheet row and problem.

    Blank rows are skipped, and no view data is read.
    """
    non_blank = sheet.dropna(
        how="all", subset=[name for name in sheet.columns if name != "sheet_row"]
    )
    matches = dimensions.with_category_combos(non_blank, category_combos)
    combo_counts = matches.groupBy(
        "sheet_row", "db_view", "db_column", "element_id", "dataset_id"
    ).agg(count("category_combo").alias("n_combos"))
    resolved_mappings = resolve_mappings(sheet).select(
        "map_key", "data_element", "data_set"
    )

    db_view = col("db_view")
    db_column = col("db_column")
    is_measure = coalesce(
        *(when(db_view == view.name, db_column.isin(view.measures)) for view in views)
    )
    checks = {
        "no_element": expr("element_id IS NULL"),
        "no_dataset": expr("dataset_id IS NULL"),
        "unknown_disaggregation": expr("n_combos = 0"),
        "ambiguous_disaggregation": expr("n_combos > 1"),
        "unknown_view": db_column.isNotNull() & is_measure.isNull(),
        "unknown_column": db_column.isNotNull() & ~is_measure,
        "dropped": db_column.isNotNull()
        & (db_view.contains(HELPER_MARKER) | db_column.contains(HELPER_MARKER)),
        "overruled": expr(
            "data_set IS NOT NULL AND NOT (data_element <=> element_id AND data_set <=> dataset_id)"
        ),
    }
    problems = array_compact(
        array(*(when(condition, problem) for problem, condition in checks.items()))
    )
    joined = combo_counts.withColumn("map_key", map_key()).join(
        resolved_mappings, "map_key", "left"
    )
    return joined.select("sheet_row", explode(problems).alias("problem"), "element_id")


def find_ambiguous_keys(
    views: Sequence[View], org_units: DataFrame, option_combos: DataFrame
) -> DataFrame:
    """Find lookup keys shared by multiple org units or option combos, and count the rows that use them."""
    key_cols = ["dimension", "lookup_key"]
    unit_keys = dimensions.build_place_lookup(org_units).selectExpr(
        "'org_unit' AS dimension", "place AS lookup_key", "org_unit AS id"
    )
    combo_keys = option_combos.select(
        lit("option_combo"), option_combo_key("combo"), "category_option_combo"
    )
    ids_by_key = (
        unit_keys.union(combo_keys)
        .groupBy(key_cols)
        .agg(sort_array(collect_list("id")).alias("ids"))
    )

    source_rows = union_views(views)
    place_counts = (
        source_rows.groupBy("place")
        .count()
        .selectExpr("'org_unit' AS dimension", "place AS lookup_key", "count")
    )
    label_key = option_combo_key(fill_default_label("label"))
    label_counts = (
        source_rows.groupBy("label")
        .count()
        .select(lit("option_combo"), label_key, "count")
    )
    usage_counts = (
        place_counts.union(label_counts)
        .groupBy(key_cols)
        .agg(F.sum("count").alias("n_rows"))
    )
    return (
        ids_by_key.filter("size(ids) > 1")
        .join(usage_counts, key_cols, "left")
        .fillna(0, "n_rows")
    )


def count_mismatched_combos(
    reports: Reports,
    sheet: DataFrame,
    option_combos: DataFrame,
    category_combos: DataFrame,
) -> DataFrame:
    """Count values whose option combo does not belong to the disaggregation declared in the mapping sheet.

    Validity depends only on a value's column and combo, so valid values are filtered out before any shuffle.
    """
    active_mappings = sheet.filter(
        col("sheet_row").isin([target.sheet_row for target in reports.targets])
    )
    allowed_pairs = (
        dimensions.with_category_combos(active_mappings, category_combos)
        .join(option_combos, "category_combo")
        .select(map_key().alias("db_column"), "category_option_combo")
    )
    columns_by_combo = allowed_pairs.groupBy("category_option_combo").agg(
        collect_set("db_column").alias("columns")
    )
    map_keys = string_array_literal(target.map_key for target in reports.targets)
    validity_mask = transform(map_keys, lambda key: array_contains("columns", key))
    mask_lookup = checkpoint_with_stats(
        columns_by_combo.select("category_option_combo", validity_mask.alias("fits"))
    )

    def filter_mismatched(df: DataFrame) -> DataFrame:
        mismatched_values = expr(
            "transform(figures, (figure, at) -> IF(get(fits, first_slot + at), NULL, figure))"
        )
        masked = lookup_join(
            df, mask_lookup, ["category_option_combo"], "left"
        ).withColumn("figures", mismatched_values)
        return masked.filter("array_max(figures) IS NOT NULL").drop("fits")

    mismatched = (
        reports.deliverable()
        .narrowed(filter_mismatched)
        .by_place()
        .distinct()
        .figures()
    )
    unit_counts = mismatched.groupBy(
        *get_line_grouping_keys(mismatched), "db_column", "data_element"
    ).count()
    return unit_counts.groupBy(
        "db_column", "category_option_combo", "period", "data_element"
    ).agg(F.sum("count").alias("n_values"), count("org_unit").alias("n_org_units"))


def find_stale_values(
    reports: Reports, server_values: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Find server values of mapped elements that have no source value, within the periods the views cover.

    This avoids unpivoting the views: each wide row is reduced to the indices of its non-null slots.
    """
    filled_slots_sql = "array_compact(transform(figures, (figure, at) -> IF(figure IS NULL, NULL, first_slot + at)))"
    source_slots = checkpoint_with_stats(
        reports.rows.selectExpr(*LINE_KEY, f"{filled_slots_sql} AS filled").distinct(),
        periods=expr("collect_set(IF(size(filled) > 0, period, NULL))"),
    )
    map_keys = string_array_literal(target.map_key for target in reports.targets)
    slot_index = (array_position(map_keys, col("map_key")) - 1).cast("int")
    element_slots = mapping.groupBy("data_element").agg(
        collect_set(slot_index).alias("slots")
    )

    stored_values = server_values.filter(
        col("value").isNotNull()
        & col("period").isin(list(source_slots.totals["periods"]))
    )
    cells = deduplicate_server_cells(
        lookup_join(stored_values, element_slots, ["data_element"]),
        "last_updated",
        "slots",
    ).alias("cell")
    join_condition = " AND ".join(
        [
            *(f"cell.{name} = source.{name}" for name in LINE_KEY),
            "arrays_overlap(slots, filled)",
        ]
    )
    stale = cells.join(
        source_slots.rows.alias("source").hint("merge"),
        expr(join_condition),
        "left_anti",
    )
    return stale.select(*CELL_KEY_COLUMNS, "value", "last_updated")


def find_orphan_values(
    server_values: DataFrame,
    org_units: DataFrame,
    option_combos: DataFrame,
    sheet: DataFrame,
) -> DataFrame:
    """Find org unit, combo and element IDs that server cells reference but the metadata or mapping sheet lacks."""
    references = deduplicate_server_cells(server_values, "last_updated").selectExpr(
        """stack(3, 'unknown_org', org_unit, 'unknown_combo', category_option_combo, 'unknown_element', data_element)
            AS (problem, missing_id)""",
        "last_updated",
    )
    known_ids = (
        org_units.selectExpr("'unknown_org' AS problem", "org_unit AS missing_id")
        .union(option_combos.selectExpr("'unknown_combo'", "category_option_combo"))
        .union(sheet.selectExpr("'unknown_element'", "element_id"))
    )
    key_cols = ["problem", "missing_id"]
    referenced_ids = references.groupBy(key_cols).agg(
        count("*").alias("n_cells"), F.max("last_updated").alias("last_updated")
    )
    return referenced_ids.join(known_ids, key_cols, "left_anti")


def with_stored_counts(elements: DataFrame, server_values: DataFrame) -> DataFrame:
    """Add ``n_stored``, the number of non-null server cells for each ``data_element``."""
    cells = (
        server_values.filter("value IS NOT NULL").select(CELL_KEY_COLUMNS).distinct()
    )
    counts = cells.groupBy("data_element").agg(count("*").alias("n_stored"))
    return (
        elements.join(counts, "data_element", "left")
        .select(*elements.columns, "n_stored")
        .fillna(0, "n_stored")
    )
