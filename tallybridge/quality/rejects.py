"""Reject reporting and count reconciliation for source rows and values that are never uploaded."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    isnull,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from tallybridge.functions.expressions import quoted, string_array_literal
from tallybridge.functions.labels import fill_default_label
from tallybridge.operators import dimensions
from tallybridge.operators.mapping import (
    HELPER_MARKER,
    is_helper_column,
    get_view_targets,
)
from tallybridge.operators.reports import estimate_value_count
from tallybridge.operators.scaling import (
    Checkpointed,
    get_broadcast_limit,
    lookup_join,
    checkpoint_with_stats,
)
from tallybridge.session import run_concurrently
from tallybridge.sources.views import View, union_views

_REJECTS_TYPE = "ARRAY<STRUCT<reason: STRING, db_column: STRING, bad_text: STRING>>"
_ROW_CHECKS = {
    "bad_period": "period IS NULL",
    "unknown_org": "known_place IS NULL",
    "unknown_combo": "known_label IS NULL",
}


def _with_lookup_flags(
    views: Sequence[View],
    mapping: DataFrame,
    org_units: DataFrame,
    option_combos: DataFrame,
    extra_columns: Callable[[View, list[str]], list[Column]],
) -> DataFrame:
    """Union the views and add ``known_place`` and ``known_label`` flags (true or null) without duplicating rows.

    ``extra_columns`` takes a view and its mapped measures and returns additional columns to select.
    """
    known_places = (
        dimensions.build_place_lookup(org_units)
        .selectExpr("place", "true AS known_place")
        .distinct()
    )
    matched_labels = dimensions.build_label_lookup(
        union_views(views), option_combos
    ).filter("category_option_combo IS NOT NULL")
    known_labels = matched_labels.selectExpr(
        "label AS label_or_default", "true AS known_label"
    ).distinct()
    targets, place_lookup, label_lookup = run_concurrently(
        mapping.sparkSession,
        [
            lambda: get_view_targets(mapping, views),
            lambda: checkpoint_with_stats(known_places),
            lambda: checkpoint_with_stats(known_labels),
        ],
    )
    df = union_views(
        views,
        lambda view: extra_columns(
            view, [name for name in view.measures if view.map_key(name) in targets]
        ),
    )
    df = lookup_join(
        df.withColumn("label_or_default", fill_default_label("label")),
        label_lookup,
        ["label_or_default"],
        "left",
    )
    return _with_known_place(df, views, place_lookup)


def _with_known_place(
    df: DataFrame, views: Sequence[View], place_lookup: Checkpointed
) -> DataFrame:
    """Add the ``known_place`` flag to the unioned view rows.

    If the place lookup is too large to broadcast, join on the hashes of the unknown places, which are fewer and
    smaller. This is exact unless one collides with a known place in the views. On a collision, or if the hashes
    are also too large to broadcast, fall back to the full lookup.
    """
    broadcast_limit = get_broadcast_limit(df.sparkSession)
    if place_lookup.n_bytes <= broadcast_limit:
        return lookup_join(df, place_lookup, ["place"], "left")
    place_hash = xxhash64("place").alias("_key")
    source_places = (
        union_views(views)
        .select("place")
        .distinct()
        .join(place_lookup.rows.hint("merge"), "place", "left")
    )
    hash_counts = source_places.groupBy(place_hash).agg(
        count("*").alias("n_named"), count("known_place").alias("n_known")
    )
    unknown_hashes = checkpoint_with_stats(
        hash_counts.filter("n_known < n_named").drop("n_named"),
        n_alike=F.sum("n_known"),
    )
    if unknown_hashes.n_bytes > broadcast_limit or unknown_hashes.totals["n_alike"]:
        n_values = estimate_value_count(
            union_views(views).count(), max(len(view.measures) for view in views)
        )
        return lookup_join(df, place_lookup, ["place"], "left", n_values=n_values)
    joined = lookup_join(df.select("*", place_hash), unknown_hashes, ["_key"], "left")
    return joined.withColumn("known_place", when(isnull("n_known"), True)).drop(
        "_key", "n_known"
    )


def find_rejects(
    views: Sequence[View],
    mapping: DataFrame,
    org_units: DataFrame,
    option_combos: DataFrame,
) -> DataFrame:
    """Return one row per source row and failed check: bad_period, unknown_org, unknown_combo or bad_value."""

    def check_value(view: View, measure: str) -> Column:
        raw_text = (
            col(quoted(measure))
            if isinstance(view.types[measure], StringType)
            else lit(None)
        )
        reject = struct(
            lit("bad_value"),
            lit(view.map_key(measure)),
            raw_text.cast("string").alias("text"),
        )
        return when(~view.is_empty(measure) & view.value(measure).isNull(), reject)

    def build_diagnostic_columns(
        view: View, mapped_measures: list[str]
    ) -> list[Column]:
        checks = [
            check_value(view, measure)
            for measure in mapped_measures
            if not is_helper_column(view.map_key(measure))
        ]
        bad_values = array(*checks).cast(_REJECTS_TYPE)
        return [
            view.optional(view.month_column).alias("month_text"),
            bad_values.alias("bad_values"),
        ]

    row_checks_sql = ", ".join(
        f"IF({condition}, struct('{reason}' AS reason, string(NULL) AS db_column, string(NULL) AS bad_text), NULL)"
        for reason, condition in _ROW_CHECKS.items()
    )
    context_cols = ["db_view", "place", "month_text", "label", "landed_at"]
    return (
        _with_lookup_flags(
            views, mapping, org_units, option_combos, build_diagnostic_columns
        )
        .selectExpr(
            *context_cols,
            f"explode(concat(array({row_checks_sql}), bad_values)) AS reject",
        )
        .filter("reject IS NOT NULL")
        .select(*context_cols, "reject.*")
    )


def reconcile_counts(
    views: Sequence[View],
    mapping: DataFrame,
    org_units: DataFrame,
    option_combos: DataFrame,
) -> DataFrame:
    """Count values per mapped column, period and outcome (usable, or the reason for exclusion).

    Rows are first aggregated by a status pattern with one character per value (e: empty, b: bad,
    v: valid), so only the few distinct patterns are unpivoted.
    """
    map_keys_by_view: dict[str, list[str]] = {}

    def build_status_pattern(view: View, mapped_measures: list[str]) -> list[Column]:
        map_keys_by_view[view.name] = [
            view.map_key(measure) for measure in mapped_measures
        ]
        status_codes = (
            when(view.is_empty(name), "e")
            .when(view.value(name).isNull(), "b")
            .otherwise("v")
            for name in mapped_measures
        )
        return [concat(*status_codes).alias("pattern")]

    flagged = _with_lookup_flags(
        views, mapping, org_units, option_combos, build_status_pattern
    )
    map_keys = coalesce(
        *(
            when(col("db_view") == name, string_array_literal(keys))
            for name, keys in map_keys_by_view.items()
        )
    )
    outcome_sql = f"""
        CASE WHEN contains(db_column, '{HELPER_MARKER}') THEN 'dropped'
             WHEN period IS NULL THEN 'bad_period'
             WHEN known_place IS NULL THEN 'unknown_org'
             WHEN substr(pattern, at + 1, 1) = 'e' THEN 'empty'
             WHEN substr(pattern, at + 1, 1) = 'b' THEN 'bad_value'
             WHEN known_label IS NULL THEN 'unknown_combo'
             ELSE 'usable' END AS outcome"""
    return (
        flagged.groupBy("db_view", "period", "known_place", "known_label", "pattern")
        .count()
        .select("*", posexplode(map_keys).alias("at", "db_column"))
        .groupBy("db_column", "period", expr(outcome_sql))
        .agg(F.sum("count").alias("n_figures"))
    )
