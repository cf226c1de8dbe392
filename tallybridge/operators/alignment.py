"""Join all views into a wide table keyed by org unit, option combo and period."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, pmod

from tallybridge.functions.expressions import quoted
from tallybridge.operators import dimensions
from tallybridge.operators.mapping import HELPER_MARKER, is_helper_column
from tallybridge.operators.scaling import (
    Checkpointed,
    get_skew_threshold,
    lookup_join,
    row_salt,
    checkpoint_with_stats,
)
from tallybridge.session import run_concurrently
from tallybridge.sources.views import View, union_views

# A struct join key is compared null-safely field by field, so rows with an unknown (null) combo still match.
_JOIN_KEY_EXPR = "struct(org_unit, category_option_combo, period) AS key"


def align_views(
    views: Sequence[View],
    org_units: DataFrame,
    option_combos: DataFrame,
    helper_marker: str | None = HELPER_MARKER,
) -> DataFrame:
    """Full outer join the views, keeping measure values unchanged in columns named ``view__column``.

    Duplicate keys fan out into every combination of their rows. The table is for comparing values across
    views and is not used by the conversion. List the largest view first, because it is joined last.
    """
    units, labels = run_concurrently(
        org_units.sparkSession,
        [
            lambda: checkpoint_with_stats(dimensions.build_place_lookup(org_units)),
            lambda: checkpoint_with_stats(
                dimensions.build_label_lookup(union_views(views), option_combos)
            ),
        ],
    )
    sides = [_with_join_key(view, units, labels, helper_marker) for view in views]
    measures = [quoted(name) for side in sides for name in side.columns[1:]]
    skew_grids = checkpoint_with_stats(_plan_skew_grids(sides))
    joined = (
        _join_skewed_keys(sides, skew_grids)
        if skew_grids.n_rows
        else _full_outer_join(sides, ["key"])
    )
    return joined.selectExpr("key.*", *measures)


def _with_join_key(
    view: View, units: Checkpointed, labels: Checkpointed, helper_marker: str | None
) -> DataFrame:
    map_keys = {measure: view.map_key(measure) for measure in view.measures}
    aliases = {
        measure: name
        for measure, name in map_keys.items()
        if not is_helper_column(name, helper_marker)
    }
    rows = union_views(
        [view],
        lambda _: [
            col(quoted(measure)).alias(name) for measure, name in aliases.items()
        ],
    )
    rows = lookup_join(dimensions.with_option_combos(rows, labels), units, ["place"])
    return rows.selectExpr(_JOIN_KEY_EXPR, *map(quoted, aliases.values()))


def _full_outer_join(sides: Sequence[DataFrame], on: list[str]) -> DataFrame:
    return reduce(lambda joined, side: joined.join(side, on, "full"), reversed(sides))


def _plan_skew_grids(sides: Sequence[DataFrame]) -> DataFrame:
    """Compute the number of slices (salt buckets) per join side for each key whose output exceeds the skew threshold.

    A side without the key has 0 slices. Slices are evenly sized so that a *tile*, the join of
    one slice from each side, produces roughly the target number of rows per task.
    """
    threshold = get_skew_threshold(sides[0].sparkSession)
    keys = reduce(
        DataFrame.union,
        (side.selectExpr("key", f"{idx} AS side") for idx, side in enumerate(sides)),
    )
    counts_sql = ", ".join(f"count_if(side = {idx})" for idx in range(len(sides)))
    combinations_sql = " * ".join(
        f"greatest(counts[{idx}], 1D)" for idx in range(len(sides))
    )
    is_large_side = f"n -> n > pow({threshold}, 1 / {len(sides)})"
    small_sides_product = f"combinations / reduce(filter(counts, {is_large_side}), 1D, (product, n) -> product * n)"
    return (
        keys.groupBy("key")
        .agg(expr(f"array({counts_sql}) AS counts"))
        .withColumn("combinations", expr(combinations_sql))
        .filter(f"combinations > {threshold}")
        .withColumn(
            "edge",
            expr(
                f"pow({threshold} / ({small_sides_product}), 1 / size(filter(counts, {is_large_side})))"
            ),
        )
        .selectExpr("key", "transform(counts, n -> ceil(n / edge)) AS slices")
    )


def _join_skewed_keys(
    sides: Sequence[DataFrame], skew_grids: Checkpointed
) -> DataFrame:
    """Salt the rows of skewed keys, replicate each to every tile that uses its slice, and join on key and tile.

    A tile ID is a mixed-radix number with one digit per side, the index of that side's slice.
    ``own`` is the row's salt and fixes its side's digit; ``i`` enumerates the combinations of the other digits.
    """
    salted_sides = []
    for idx, side in enumerate(sides):
        slice_counts = [
            f"greatest(get(slices, {side_idx}), 1L)" for side_idx in range(len(sides))
        ]
        stride = " * ".join(["1L", *slice_counts[:idx]])
        n_replicas = " * ".join(["1L", *slice_counts[:idx], *slice_counts[idx + 1 :]])
        tile_id = f"(i DIV ({stride}) * {slice_counts[idx]} + own) * ({stride}) + i % ({stride})"
        salted_sides.append(
            lookup_join(side, skew_grids, ["key"], "left")
            .withColumn("own", pmod(row_salt(side), expr(slice_counts[idx])))
            .selectExpr("*", f"explode(sequence(0, {n_replicas} - 1)) AS i")
            .selectExpr(
                *map(quoted, side.columns),
                f"{tile_id} AS tile",
                f"size(array_remove(slices, 0L)) AS sides_{idx}",
            )
        )
    # Salting can leave a slice empty. Drop its tiles, which would otherwise look as if the view lacked the key.
    expected_count_cols = [f"sides_{idx}" for idx in range(len(sides))]
    n_present = " + ".join(f"int({name} IS NOT NULL)" for name in expected_count_cols)
    return _full_outer_join(salted_sides, ["key", "tile"]).filter(
        f"{n_present} >= coalesce({', '.join(expected_count_cols)}, 0)"
    )
