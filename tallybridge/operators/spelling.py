"""Fuzzy matching of names within two edits, without comparing every pair of names in a district.

Each name is expanded into signatures (blocking keys) such that any two close names share at least one.
Only names with a common signature are compared. An edit inserts, deletes or replaces a code point.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    levenshtein,
    lower,
    trim,
    xxhash64,
)

from tallybridge.operators.scaling import lookup_join, checkpoint_with_stats
from tallybridge.session import checkpoint

MAX_EDIT_DISTANCE = 2

# The number of two-character deletions is quadratic in the name length, so longer names are
# split into three segments and matched on those instead.
_MAX_SHORT_NAME_LENGTH = 48
# A block with at most this many names on one side produces a roughly linear number of candidate pairs.
_MAX_SMALL_BLOCK_SIZE = 8


def normalize_name(name: Column | str) -> Column:
    return lower(trim(name))


def fuzzy_match_names(
    query_df: DataFrame, reference_df: DataFrame, group_col: str
) -> DataFrame:
    """Match each ``name`` in ``query_df`` to all names in ``reference_df`` in the same group and within two edits.

    Returns the group column, ``name``, ``distance`` and the other columns of ``reference_df``. Matches may be
    duplicated. Both inputs should be distinct by group and name.
    """
    scored_df = generate_candidate_pairs(query_df, reference_df, group_col).withColumn(
        "distance", levenshtein("name", "known_name", MAX_EDIT_DISTANCE)
    )
    return scored_df.filter("distance >= 0").drop("known_name")


def generate_candidate_pairs(
    query_df: DataFrame, reference_df: DataFrame, group_col: str
) -> DataFrame:
    """Return pairs of a query ``name`` and a ``known_name`` that share a signature, which includes all close pairs.

    When many long names on both sides share a segment, that segment is removed from them. This preserves the edit
    distance of a close pair, so signatures are generated again from the remainders until no block is oversized.
    """
    initial_cols = {"rest": col("name"), "signature": xxhash64(group_col)}
    reference_df = lookup_join(
        reference_df, query_df.select(group_col).distinct(), [group_col], "left_semi"
    )
    probe_df = query_df.withColumns(initial_cols)
    index_df = reference_df.withColumns(initial_cols)
    length = F.length("rest")
    probe_parts = []
    index_parts = []
    while True:
        index_df, _, _, metrics = checkpoint_with_stats(
            index_df, n_long=count_if(length > _MAX_SHORT_NAME_LENGTH)
        )
        short_names_df = index_df.filter(length <= _MAX_SHORT_NAME_LENGTH)
        matching_probe_df = lookup_join(
            probe_df,
            short_names_df.select("signature").distinct(),
            ["signature"],
            "left_semi",
        )
        probe_parts.append(
            _deletion_signatures(
                matching_probe_df.filter(
                    length <= _MAX_SHORT_NAME_LENGTH + MAX_EDIT_DISTANCE
                )
            )
        )
        index_parts.append(_deletion_signatures(short_names_df))
        if not metrics["n_long"]:
            break
        segment_dfs = [
            checkpoint(
                _segment_signatures(
                    probe_df.filter(
                        length > _MAX_SHORT_NAME_LENGTH - MAX_EDIT_DISTANCE
                    ),
                    MAX_EDIT_DISTANCE,
                )
            ),
            checkpoint(
                _segment_signatures(index_df.filter(length > _MAX_SHORT_NAME_LENGTH), 0)
            ),
        ]
        large_block_dfs = (
            df.groupBy("signature")
            .count()
            .filter(col("count") > _MAX_SMALL_BLOCK_SIZE)
            .select("signature")
            for df in segment_dfs
        )
        oversized_blocks = checkpoint_with_stats(
            reduce(DataFrame.intersect, large_block_dfs)
        )
        for df, parts in zip(segment_dfs, (probe_parts, index_parts)):
            parts.append(
                lookup_join(df, oversized_blocks, ["signature"], "left_anti").drop(
                    "rest"
                )
            )
        if not oversized_blocks.n_rows:
            break
        probe_df, index_df = (
            lookup_join(df, oversized_blocks, ["signature"], "left_semi")
            for df in segment_dfs
        )
    probe_df, index_df = (
        reduce(DataFrame.unionByName, parts) for parts in (probe_parts, index_parts)
    )
    index_df = index_df.withColumnRenamed("name", "known_name")
    return probe_df.join(index_df.hint("merge"), ["signature", group_col]).drop(
        "signature"
    )


def _deletion_signatures(names_df: DataFrame) -> DataFrame:
    """Generate a signature for each way of deleting up to two characters. Names within two edits always share one.

    Deleting any character from a run of identical ones gives the same result, so only one per run is tried.
    """
    return (
        names_df.selectExpr("*", "explode(sequence(0, length(rest))) AS i")
        .filter("i = 0 OR substr(rest, i, 1) != substr(rest, i + 1, 1)")
        .selectExpr("*", "left(rest, i) || substr(rest, i + 2) AS shorter")
        .selectExpr("*", "explode(sequence(i, length(shorter))) AS j")
        .filter("j = i OR substr(shorter, j, 1) != substr(shorter, j + 1, 1)")
        .withColumn(
            "signature",
            expr("xxhash64(signature, left(shorter, j) || substr(shorter, j + 2))"),
        )
        .select(names_df.drop("rest").columns)
    )


def _segment_signatures(names_df: DataFrame, max_shift: int) -> DataFrame:
    """Generate signatures for each third of a name. Two edits leave one intact, shifted by up to ``max_shift``."""
    start = "third * size DIV 3"
    width = "(third + 1) * size DIV 3 - third * size DIV 3"
    segment_cols = {
        "signature": expr(
            f"xxhash64(signature, size, third, substr(rest, at + 1, {width}))"
        ),
        "rest": expr(f"left(rest, at) || substr(rest, at + 1 + {width})"),
    }
    return (
        names_df.selectExpr(
            "*",
            f"explode(sequence(length(rest) - {max_shift}, length(rest) + {max_shift})) AS size",
        )
        .selectExpr("*", "explode(array(0, 1, 2)) AS third")
        .selectExpr(
            "*",
            f"explode(sequence(greatest({start} - {max_shift}, 0), {start} + {max_shift})) AS at",
        )
        .filter(
            f"abs(at - {start}) + abs(length(rest) - size - at + {start}) <= {max_shift}"
        )
        .withColumns(segment_cols)
        .select(names_df.columns)
        .distinct()
    )


def build_single_edit_edges(names_df: DataFrame, group_col: str) -> DataFrame:
    """Build ``a``-``b`` edges between ``id`` values whose connected components are those of the single-edit graph.

    Names must be distinct. A signature is a name with a wildcard, either replacing a character or inserted
    between two. Names with the same signature are all one edit apart, so linking each to the minimum ID is
    enough. They differ only at the wildcard, which bounds their number by the size of the alphabet.
    """
    wildcard_expr = f"concat_ws(':', length({group_col}), at, {group_col}, left(name, at) || substr(name, at + 1 + width))"
    signatures_df = (
        names_df.selectExpr("*", "explode(sequence(0, length(name))) AS at")
        .selectExpr("*", "explode(sequence(0, int(at < length(name)))) AS width")
        .selectExpr(group_col, "id AS a", f"unhex(md5({wildcard_expr})) AS signature")
    )
    return signatures_df.select(
        group_col, "a", F.min("a").over(Window.partitionBy("signature")).alias("b")
    )
