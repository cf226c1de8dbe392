"""Convert wide view rows to integer data values keyed by place, month, option combo and data element.

Each measure belongs to exactly one view, so views are unioned and never joined to each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit

from tallybridge.functions.labels import fill_default_label
from tallybridge.operators import dimensions, scaling
from tallybridge.operators.dimensions import OrgLevels
from tallybridge.operators.mapping import (
    HELPER_MARKER,
    ColumnTarget,
    get_published_targets,
    resolve_mappings,
)
from tallybridge.operators.reports import (
    Reports,
    UnresolvedReports,
    estimate_value_count,
)
from tallybridge.operators.scaling import SkewedKeys, checkpoint_with_stats
from tallybridge.session import run_concurrently, empty_dataframe
from tallybridge.sources.catalog import Catalog
from tallybridge.sources.views import View, union_views

VALUE_COLUMNS = [
    "org_unit",
    "category_option_combo",
    "period",
    "db_column",
    "value",
    "data_set",
    "data_element",
]

# Possible shuffle keys for view rows: the label lookup, the place lookup, and grouping into reports.
_SHUFFLE_KEYS = (["label"], ["place"], ["place", "period"])


def pack_views(
    views: Sequence[View], mapping: DataFrame, helper_marker: str | None = HELPER_MARKER
) -> tuple[DataFrame, list[ColumnTarget]]:
    """Return the union of the views, packed into ``first_slot`` and ``figures``, and the target of each slot.

    Unpublished columns are pruned, and views with no published columns are not scanned.
    """
    targets = get_published_targets(mapping, views, helper_marker)
    published_keys = {target.map_key for target in targets}
    measures = {
        view.name: [
            name for name in view.measures if view.map_key(name) in published_keys
        ]
        for view in views
    }
    return pack_measures(views, measures), targets


def pack_measures(
    views: Sequence[View], measures: Mapping[str, Sequence[str]], first_slot: int = 0
) -> DataFrame:
    """Pack each view's ``measures`` like :func:`pack_views`, numbering slots from ``first_slot``. Missing measures are null."""
    offsets = accumulate(
        (len(measures[view.name]) for view in views), initial=first_slot
    )
    first_slots = {view.name: offset for view, offset in zip(views, offsets)}

    def build_packed_columns(view: View) -> list[Column]:
        figures = array(
            *(
                view.value(name) if name in view.types else lit(None)
                for name in measures[view.name]
            )
        )
        return [
            lit(first_slots[view.name]).alias("first_slot"),
            figures.cast("ARRAY<BIGINT>").alias("figures"),
        ]

    pruned_views = [
        view if measures[view.name] else View(view.name, view.rows.filter("false"))
        for view in views
    ]
    return union_views(pruned_views, build_packed_columns).drop("db_view")


def resolve_reports(
    views: Sequence[View],
    mapping: DataFrame,
    org_units: DataFrame,
    option_combos: DataFrame,
    levels: OrgLevels = OrgLevels(),
    helper_marker: str | None = HELPER_MARKER,
    count_periods: bool = False,
) -> Reports:
    """Join the view rows to org units and option combos.

    Rows without a period or a known place are dropped. A name that matches several units or combos
    yields one row per match. The lookups are materialized eagerly; the rows are evaluated lazily.
    """
    places = dimensions.build_place_lookup(org_units, levels)
    return resolve_reports_by_lookup(
        views, mapping, places, option_combos, helper_marker, count_periods
    )


def resolve_reports_by_lookup(
    views: Sequence[View],
    mapping: DataFrame,
    places: DataFrame,
    option_combos: DataFrame,
    helper_marker: str | None = HELPER_MARKER,
    count_periods: bool = False,
) -> Reports:
    """Like :func:`resolve_reports`, with a custom ``place`` to ``org_unit`` lookup whose other columns are joined too.

    A single scan of the key columns counts the rows and finds the labels and all skewed keys. With ``count_periods``
    it also estimates each period's size, which avoids a scan of all columns if the reports are later partitioned by period.
    """
    spark = mapping.sparkSession
    views = views or [
        View("none", empty_dataframe(spark, "district STRING, reported_month DATE"))
    ]
    key_rows = (
        union_views(views)
        .filter("period IS NOT NULL")
        .select(fill_default_label("label").alias("label"), "place", "period")
    )
    key_counts = scaling.profile_keys(
        key_rows,
        "label",
        *_SHUFFLE_KEYS[1:],
        counted="period" if count_periods else None,
    )
    key_profile = dimensions.match_labels(key_counts, option_combos)
    skewed_kinds = expr(
        f"collect_set(IF(n_rows >= {scaling.get_skew_threshold(spark)}, kind, NULL))"
    )
    aggregates = {
        "kinds": skewed_kinds,
        "n_labelled": expr("bigint(sum(IF(kind = 0, n_rows, 0)))"),
    }
    if count_periods:
        aggregates["periods"] = expr(
            "collect_set(IF(kind = -1, struct(label, bigint(n_rows)), NULL))"
        )
    (rows, targets), units, key_profile = run_concurrently(
        spark,
        [
            lambda: pack_views(views, mapping, helper_marker),
            lambda: checkpoint_with_stats(places),
            lambda: checkpoint_with_stats(key_profile, **aggregates),
        ],
    )
    published_keys = {target.map_key for target in targets}
    max_measures = max(
        len(published_keys.intersection(map(view.map_key, view.measures)))
        for view in views
    )
    n_figures = estimate_value_count(
        key_profile.totals["n_labelled"] or 0, max_measures
    )
    period_sizes = {
        period: estimate_value_count(n_rows, max_measures)
        for period, n_rows in key_profile.totals.get("periods", ())
    }
    broadcast_limit = scaling.get_broadcast_limit(spark)

    def get_skewed_keys(kind: int, n_lookup_bytes: float = float("inf")) -> SkewedKeys:
        if kind not in key_profile.totals["kinds"] or n_lookup_bytes <= broadcast_limit:
            return SkewedKeys()
        return scaling.skewed_keys_from_counts(
            key_profile.rows.filter(col("kind") == kind), _SHUFFLE_KEYS[kind]
        )

    # Exclude mistyped labels from the lookup, as their number grows with the data. The left join gives them a null combo.
    matched_labels = (
        key_profile.rows.filter("kind = 0")
        .select("label", "category_option_combo")
        .dropna()
    )
    labels = (
        key_profile.bounding(matched_labels)
        if key_profile.n_bytes <= broadcast_limit
        else checkpoint_with_stats(matched_labels)
    )
    rows_with_combos = dimensions.with_option_combos(
        rows, labels, get_skewed_keys(0, labels.n_bytes), n_figures
    )
    unresolved = UnresolvedReports(
        rows_with_combos, units, get_skewed_keys(1, units.n_bytes)
    )
    reports = Reports(
        unresolved.joined(n_figures),
        targets,
        get_skewed_keys(2),
        n_figures,
        period_sizes=period_sizes,
    )
    return (
        reports
        if units.n_bytes <= broadcast_limit
        else replace(reports, unplaced=unresolved)
    )


def load_reports(
    tables: Catalog,
    months: Iterable[date | str] | None = None,
    count_periods: bool = False,
) -> Reports:
    """Load reports from the views listed in the catalog's mapping sheet, for the given months (default: all)."""
    mapping = resolve_mappings(tables["element_map"])
    views = tables.views(months)
    return resolve_reports(
        views,
        mapping,
        tables["org_units"],
        tables["option_combos"],
        count_periods=count_periods,
    )


def count_rows_by_period(views: Sequence[View]) -> dict[str, int]:
    """Return the row count of each period in the views, sorted by period. There is at most one entry per calendar month."""
    return dict(
        sorted(
            row
            for row in union_views(views).groupBy("period").count().collect()
            if row.period
        )
    )


def data_values(reports: Reports) -> DataFrame:
    """Return the distinct data values. Conflicting values for a cell are all kept, not summed."""
    return reports.by_place().distinct().figures().select(VALUE_COLUMNS)
