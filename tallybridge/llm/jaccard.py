"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Similar documents are partitioned into groups of bounded size, and the matrix stores the union of each
group's shingles. A document's overlap with that union is an upper bound on its overlap with any
member, so it is compared only with groups whose bound meets the threshold. See Li, Yu and Koudas,
LES3: Learning-based Exact Set Similarity Search (2021). The grouping affects only performance, never
the result.

Shingles are compared by 64-bit hash. Those unique to one document cannot match and are omitted from
the matrix; they only count towards the set size. Sets of equal size that differ only in such
shingles have the same links, so they are deduplicated before comparison.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    min_by,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallybridge.llm import frames
from tallybridge.llm.census import DuplicateFinder, DuplicateGroups
from tallybridge.llm.links import (
    LINK_SUMMARY_SCHEMA,
    LinkAccumulator,
    assign_components,
)
from tallybridge.llm.parcels import PACKED_RECORDS_SCHEMA, ShuffleRoute
from tallybridge.llm.texts import (
    TextBuffer,
    to_binary_array,
    counts_to_offsets,
    map_slices,
    mix64,
    ragged_indices,
)

# A shingle's level is floor(log2(document frequency)), so level 0 means it occurs in only one document.
_LEVEL_DTYPE = np.dtype([("doc_id", "<i8"), ("place", "<u4"), ("level", "u1")])
_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "label": pa.int64(),
        "tokens": pa.list_(pa.int64()),
        "n_probes": pa.int32(),
        "hits_needed": pa.int32(),
    }
)
_EXTRA_PROBES = 8
# Fixed weight added to each document's shingle count, so that groups of tiny documents stay small too.
_DOCUMENT_WEIGHT = 512
# The groups of a large near-duplicate cluster are all compared pairwise, so grow them before adding more.
_SALT_GROWTH_THRESHOLD = 12
_QUERY_BATCH_SIZE = 1024
_COLUMN_BATCH_SIZE = 2048


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    group_shingles: int = 100_000,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Adds ``n_shingles``,
    ``component_id`` (the minimum id in the connected component), and ``n_links`` (the number of other
    rows linked directly). Pairs are aggregated within the task that finds them and never shuffled.
    ``group_shingles`` controls the group size and does not affect results.

    A text with fewer than ``shingle_words`` words forms a single shingle. A row with a null id, null
    text or no words has no links and uses its own id as its component. The threshold is inclusive.
    Duplicate rows link to each other, and different texts with the same id share their links. Empty
    input returns no rows. Long texts are compared on all their shingles, so task memory grows in
    proportion to text length.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    profiles = _build_profiles(
        frames.select_keyed_texts(docs), shingle_words, min_similarity
    )
    grouped_sets = _group_distinct_sets(profiles, group_shingles)
    tiles = _build_comparison_tiles(
        grouped_sets, _find_candidate_groups(grouped_sets), group_shingles
    )
    link_summaries = tiles.groupBy("group", "piece").applyInArrow(
        lambda tile: _compare_tile(tile, min_similarity), LINK_SUMMARY_SCHEMA
    )
    copies_are_linked = _meets_jaccard_threshold(
        size("tokens").cast("long"), 2 * col("n_shingles"), min_similarity
    )
    nodes = grouped_sets.select(
        "node",
        "digest",
        when(copies_are_linked, col("copies") - 1).otherwise(0).alias("n_inner"),
    )
    components = assign_components(
        nodes, frames.checkpoint_to_parquet(link_summaries, "tallies")
    )

    doc_sets = profiles.select(*frames.ROW_KEY, "n_shingles", "digest").distinct()
    sets_with_components = doc_sets.where("digest IS NOT NULL").join(
        components, "digest", "left"
    )
    return frames.join_results(
        docs,
        sets_with_components.unionByName(
            doc_sets.where("digest IS NULL"), allowMissingColumns=True
        ),
        lambda result: {
            "n_shingles": result.n_shingles,
            "component_id": coalesce(result.component_id, result.doc_id),
            "n_links": coalesce(result.n_links, lit(0)),
        },
    )


def _build_profiles(texts: DataFrame, shingle_words: int, least: Fraction) -> DataFrame:
    """Compute each row's set size, plus a search plan if it shares enough shingles to reach similarity ``least``."""
    finder = DuplicateFinder(texts)
    packed_levels = finder.repeats(
        partial(_fingerprint_shingles, shingle_words),
        partial(_emit_shingle_levels, finder.route),
        PACKED_RECORDS_SCHEMA,
        40,
    )
    levels = finder.route.gather(
        packed_levels,
        _LEVEL_DTYPE,
        _route_levels,
        _group_levels_by_document,
        "doc_id long, levels binary",
    )
    texts_with_levels = texts.join(
        frames.checkpoint_to_parquet(levels, "shingle-levels"), "doc_id", "left"
    )
    profiles = map_slices(
        texts_with_levels,
        partial(_profile_batch, shingle_words, least),
        from_arrow_schema(_PROFILE_SCHEMA),
    )
    return frames.checkpoint_to_parquet(profiles, "shingle-sets")


def _group_distinct_sets(profiles: DataFrame, group_shingles: int) -> DataFrame:
    """Deduplicate candidate sets by digest, returning one ``node`` each with its ``copies`` count and ``group``."""
    distinct_sets = (
        profiles.where("label IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("node"),
            count("*").alias("copies"),
            F.min("label").alias("label"),
            min_by(
                struct("n_shingles", "tokens", "n_probes", "hits_needed"), "doc_id"
            ).alias("set"),
        )
    )
    weight = col("set.n_shingles") + _DOCUMENT_WEIGHT
    salted_sets = frames.salt_by_weight(
        distinct_sets,
        ["label"],
        weight,
        group_shingles,
        ["digest"],
        _SALT_GROWTH_THRESHOLD,
    )
    grouped_sets = salted_sets.select(
        "digest", "node", "copies", xxhash64("label", "piece").alias("group"), "set.*"
    )
    return frames.checkpoint_to_parquet(grouped_sets, "grouped-sets")


def _find_candidate_groups(grouped_sets: DataFrame) -> DataFrame:
    """For each pair of groups, list as ``visitors`` the sets in ``own`` that must be compared with ``group``.

    Each set probes the matrix with its rarest shingles. Its overlap with a group is at most its hits
    plus its unprobed shingles, so it needs ``hits_needed`` hits to reach the threshold. Both sets of
    a matching pair pass this filter, so it is applied only to the one with the lower group id. Sets
    in a group have mostly the same probes, so lookups are deduplicated per group.
    """
    token_groups = grouped_sets.select(
        "group", explode("tokens").alias("token")
    ).distinct()
    queries = grouped_sets.selectExpr(
        "group AS own",
        "struct(digest, n_shingles, hits_needed, slice(tokens, 1, n_probes) AS probes) AS query",
    )
    lookups = queries.select("own", explode("query.probes").alias("token")).distinct()
    token_matches = lookups.join(
        frames.checkpoint_to_parquet(token_groups, "token-groups"), "token"
    ).where("own < group")
    hits = token_matches.groupBy("own", "group").agg(
        collect_list("token").alias("hits")
    )
    qualifying_queries = F.filter(
        "queries",
        lambda query: size(array_intersect("hits", query.probes)) >= query.hits_needed,
    )
    query_sets = transform(
        qualifying_queries, lambda query: query.dropFields("hits_needed", "probes")
    ).alias("visitors")
    candidate_groups = hits.join(
        queries.groupBy("own").agg(collect_list("query").alias("queries")), "own"
    )
    return frames.checkpoint_to_parquet(
        candidate_groups.select("own", "group", query_sets), "opened-groups"
    ).where("size(visitors) > 0")


def _build_comparison_tiles(
    grouped_sets: DataFrame, candidate_groups: DataFrame, group_shingles: int
) -> DataFrame:
    """Build one tile for each group's self-join, and one for each bounded bucket of queries against that group."""
    columns = ["node", "copies", "n_shingles", "tokens"]
    weight = expr(
        f"aggregate(visitors, 0L, (total, set) -> total + set.n_shingles + {_DOCUMENT_WEIGHT})"
    )
    salted_candidates = frames.salt_by_weight(
        candidate_groups,
        ["group"],
        weight,
        group_shingles,
        ["own"],
        _SALT_GROWTH_THRESHOLD,
    )
    queries = salted_candidates.selectExpr(
        "group", "piece", "explode(visitors.digest) AS digest"
    )
    replicated_members = grouped_sets.join(
        salted_candidates.select("group", "piece").distinct(), "group"
    )
    return (
        grouped_sets.selectExpr(
            "group", "-1L AS piece", "false AS is_visitor", *columns
        )
        .union(replicated_members.selectExpr("group", "piece", "false", *columns))
        .union(
            queries.join(grouped_sets.drop("group"), "digest").selectExpr(
                "group", "piece", "true", *columns
            )
        )
    )


def compute_shingle_sets(
    column: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, concatenated into one array, and the count per text."""
    texts = TextBuffer(column, lower=True)
    words = texts.words()
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    row, position = ragged_indices(counts)
    hashes = texts.phrase_hashes(words, words.bounds[row] + position, widths[row])
    for start, end in pairwise(counts_to_offsets(counts).tolist()):
        hashes[start:end].sort()
    is_first_occurrence = (position == 0) | (hashes != np.roll(hashes, 1))
    return hashes[is_first_occurrence], np.bincount(
        row[is_first_occurrence], minlength=len(counts)
    )


def _fingerprint_shingles(
    shingle_words: int, column: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, counts = compute_shingle_sets(column, shingle_words)
    return *ragged_indices(counts), hashes


def _emit_shingle_levels(route: ShuffleRoute, repeats: DuplicateGroups) -> dict:
    """Emit the frequency level of each shared shingle, partitioned by document id."""
    levels = np.empty(len(repeats.marks), _LEVEL_DTYPE)
    levels["doc_id"], levels["place"] = repeats.marks["doc_id"], repeats.marks["place"]
    levels["level"] = np.repeat(
        np.log2(np.maximum(repeats.estimates, 2)), repeats.sizes
    )
    return _route_levels(
        route.starting_with(repeats.marks["key"][repeats.starts]), levels
    )


def _route_levels(route: ShuffleRoute, levels: np.ndarray) -> dict:
    return route.send(levels, mix64(levels["doc_id"]))


def _group_levels_by_document(records: np.ndarray) -> dict:
    """Pack each document's levels as one byte per shingle, in set order, up to its last shared shingle."""
    doc_ids, row = np.unique(records["doc_id"], return_inverse=True)
    positions = records["place"].astype(np.int64)
    counts = np.zeros(len(doc_ids), np.int64)
    np.maximum.at(counts, row, positions + 1)
    offsets = counts_to_offsets(counts)
    levels = np.zeros(offsets[-1], np.uint8)
    np.maximum.at(levels, offsets[row] + positions, records["level"].copy())
    return {"doc_id": doc_ids, "levels": to_binary_array(levels, offsets)}


def _profile_batch(
    shingle_words: int, least: Fraction, batch: pa.RecordBatch
) -> pa.RecordBatch:
    hashes, counts = compute_shingle_sets(batch["text"], shingle_words)
    profiles = batch.select(["doc_id", "text_hash", "levels"]).to_pylist()
    for profile, tokens in zip(
        profiles, np.split(hashes.view(np.int64), counts_to_offsets(counts)[1:-1])
    ):
        levels = np.frombuffer(profile["levels"] or b"", np.uint8)[: len(tokens)]
        profile["n_shingles"] = len(tokens)
        max_misses = np.count_nonzero(levels) - math.ceil(least * len(tokens))
        if len(tokens) and max_misses >= 0:
            shared_tokens = tokens[: len(levels)][levels > 0]
            profile["digest"] = hashlib.sha256(
                np.append(shared_tokens, len(tokens))
            ).digest()[:16]
            profile |= _build_search_plan(shared_tokens, levels[levels > 0], max_misses)
    return pa.RecordBatch.from_pylist(profiles, _PROFILE_SCHEMA)


def _build_search_plan(tokens: np.ndarray, levels: np.ndarray, max_misses: int) -> dict:
    """Return a set's shared shingles (rarest first), its probe and required hit counts, and its group label.

    The label is the minimum hash among shingles of about median frequency, so near-duplicates get the
    same label despite rare edits or common boilerplate. Extra probes tighten the overlap bound, and
    are used as long as they are only slightly more frequent than the required ones.
    """
    order = np.argsort(levels, kind="stable")
    tokens = tokens[order]
    levels = levels[order].astype(int)
    label = tokens[np.abs(levels - levels[len(levels) // 2]) <= 1].min()
    n_probes = min(
        max_misses + 1 + _EXTRA_PROBES,
        np.searchsorted(levels, levels[max_misses] + 1, "right"),
    )
    return {
        "label": label,
        "tokens": tokens,
        "n_probes": n_probes,
        "hits_needed": n_probes - max_misses,
    }


def _meets_jaccard_threshold(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, least: Fraction
) -> Column | np.ndarray:
    return overlap * (least.denominator + least.numerator) >= size_sum * least.numerator


def _compare_tile(tile: pa.Table, least: Fraction) -> pa.Table:
    """Summarize the links between a tile's query sets and group members, or among the members if it has no queries."""
    is_query = tile["is_visitor"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    members = np.flatnonzero(~is_query)
    queries = np.flatnonzero(is_query) if is_query.any() else members[:-1]
    token_sets = tile["tokens"].combine_chunks()
    row, (token_ids, _) = pc.list_parent_indices(token_sets).to_numpy(), pd.factorize(
        token_sets.flatten().to_numpy()
    )
    is_shared = np.bincount(token_ids) > 1
    row = row[is_shared[token_ids]]
    column = (np.cumsum(is_shared) - 1)[token_ids[is_shared[token_ids]]]

    accumulator = LinkAccumulator(tile["node"].to_numpy(), tile["copies"].to_numpy())
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries[start : start + _QUERY_BATCH_SIZE]
        is_link = _meets_jaccard_threshold(
            _compute_overlaps(row, column, batch, members),
            sizes[batch, None] + sizes[members],
            least,
        )
        query_idx, member_idx = np.nonzero(
            is_link & (is_query[batch, None] | (batch[:, None] < members))
        )
        accumulator.add(batch[query_idx], members[member_idx])
    return pa.table(accumulator.columns())


def _compute_overlaps(
    row: np.ndarray, column: np.ndarray, queries: np.ndarray, members: np.ndarray
) -> np.ndarray:
    """Count the columns shared by each (query, member) pair via incidence matrix products. Both lists must be ascending."""

    def iter_incidence_blocks(selected_rows: np.ndarray) -> Iterator[np.ndarray]:
        is_selected = np.isin(row, selected_rows)
        row_idx = np.searchsorted(selected_rows, row[is_selected])
        column_idx = column[is_selected]
        n_columns = column.max(initial=-1) + 1
        for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
            block = np.zeros(
                (len(selected_rows), min(_COLUMN_BATCH_SIZE, n_columns - start)),
                np.float32,
            )
            in_block = (column_idx >= start) & (column_idx < start + _COLUMN_BATCH_SIZE)
            block[row_idx[in_block], column_idx[in_block] - start] = 1
            yield block

    overlaps = np.zeros((len(queries), len(members)), np.int64)
    for left, right in zip(
        iter_incidence_blocks(queries), iter_incidence_blocks(members)
    ):
        overlaps += (left @ right.T).astype(np.int32)
    return overlaps
