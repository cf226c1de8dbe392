"""Exact byte-level substring deduplication using a depth-limited radix sort of the corpus's suffixes.

Suffixes are sorted only by their first ``length`` bytes (their *window*), most significant digit
first. The groups still tied after the last digit are exactly the repeated windows.

The leading digit partitions the sort across the cluster. It consists of the window's *anchor*
(its minimizer: the substring of about a third of its length with the smallest hash) and the anchor's
offset. Equal windows have equal anchors. Long runs of adjacent suffixes also share an anchor, so they
are shuffled as one *segment* of text. A suffix alone in its bucket needs no further sorting, so most
segments' bytes are never shuffled. The remaining digits are the window's own bytes, eight at a time.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallybridge.llm import frames
from tallybridge.llm.census import DuplicateFinder, DuplicateGroups
from tallybridge.llm.texts import (
    SPANS_SCHEMA,
    TextBuffer,
    to_binary_array,
    counts_to_offsets,
    map_slices,
    merge_spans,
    mix64,
    ragged_indices,
    find_runs,
    make_text_udf,
)
from tallybridge.operators.scaling import get_skew_threshold

# A segment's location: the anchor offset in its first window, its window count, and its start offset
# in the text. Viewed as a single int64, locations sort by start offset.
_LOCATION_DTYPE = np.dtype(
    [("anchor_at", "<u2"), ("n_windows", "<u2"), ("start", "<u4")]
)
_SEGMENT_SCHEMA = pa.schema(
    dict.fromkeys(
        ["doc_id", "text_hash", "start", "n_windows", "anchor", "anchor_at"], pa.int64()
    )
    | {"bytes": pa.binary()}
)
_REMOVAL_SCHEMA = "doc_id long, text_hash long, start long, end long"
_SEGMENTS_PER_BUCKET = 20_000
_SEGMENT_BATCH_SIZE = 200_000
_WINDOW_BATCH_SIZE = 1 << 15
_MIN_HOT_ANCHOR_SEGMENTS = 1_000
_MAX_HOT_ANCHORS = 250_000


def remove_repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document. Matches
    are found in the original input, may overlap, and never span documents. Adds ``n_bytes``,
    ``n_removed``, ``removed_spans`` (maximal byte ranges) and ``kept_bytes``, which is binary because
    a span boundary can split a multi-byte character.

    A null text is treated as empty, and texts shorter than ``length`` are unchanged. Rows with a null
    id cannot be ordered and are excluded from matching. Rows that share an id are ordered by start
    offset only, so a repeated row is not treated as its own duplicate. Empty input produces empty
    output. Very long texts are processed in full and need task memory proportional to their size.
    """
    if not 8 <= length < 1 << 16:
        raise ValueError("length must be between 8 and 65535 bytes")
    repeated_spans = _find_repeated_spans(frames.select_keyed_texts(docs), length)
    docs_with_spans = frames.join_results(
        docs, repeated_spans, frames.fields("removed_spans")
    )
    remove_spans_udf = make_text_udf(
        _remove_spans,
        f"n_bytes long, n_removed long, removed_spans {SPANS_SCHEMA}, kept_bytes binary",
    )
    output_fields = frames.fields("n_bytes", "n_removed", "removed_spans", "kept_bytes")
    return frames.with_derived_columns(
        docs_with_spans,
        remove_spans_udf(col("text").cast("string"), "removed_spans"),
        output_fields,
    )


def _find_repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    spark = texts.sparkSession
    shared_segments = DuplicateFinder(texts).repeats(
        partial(_fingerprint_segments, length),
        _find_shared_segments,
        "doc_id long, place long, anchor long, total long",
    )
    shared_segments = frames.checkpoint_to_parquet(shared_segments, "shared-segments")
    n_segments = shared_segments.count()
    hot_anchors = spark.sparkContext.broadcast(
        _find_hot_anchors(shared_segments, n_segments)
    )

    locations = (
        shared_segments.repartition("doc_id")
        .groupBy("doc_id")
        .agg(sort_array(collect_set("place")).alias("places"))
    )
    # Checkpoint so the text shuffle is released before the segment shuffle, and retried tasks produce the same slices.
    texts_with_locations = frames.checkpoint_to_parquet(
        texts.join(locations, "doc_id"), "placed-texts", compression="zstd"
    )
    schema = from_arrow_schema(_SEGMENT_SCHEMA)
    segments = map_slices(
        texts_with_locations,
        lambda batch: _extract_segments(batch, length, hot_anchors.value),
        schema,
    )
    bucket = pmod(
        "anchor",
        lit(frames.compute_bucket_count(spark, n_segments, _SEGMENTS_PER_BUCKET)),
    )
    removals = (
        segments.withColumn("bucket", bucket)
        .groupBy("bucket")
        .applyInArrow(
            lambda table: _find_duplicate_ranges(table, length), _REMOVAL_SCHEMA
        )
    )
    spans = collect_list(struct("start", "end")).alias("removed_spans")
    return frames.checkpoint_to_parquet(
        removals.repartition("doc_id").groupBy(*frames.ROW_KEY).agg(spans),
        "repeated-bytes",
    )


def _find_hot_anchors(shared_segments: DataFrame, n_segments: int) -> np.ndarray:
    """Return the most frequent anchors with too many segments for one task. The selection never affects results."""
    spark = shared_segments.sparkSession
    threshold = min(
        get_skew_threshold(spark),
        max(
            _MIN_HOT_ANCHOR_SEGMENTS, n_segments // frames.get_shuffle_partitions(spark)
        ),
    )
    top_anchors = (
        shared_segments.where(col("total") > threshold)
        .orderBy(desc("total"))
        .limit(_MAX_HOT_ANCHORS)
    )
    return np.array(
        [row.anchor for row in top_anchors.select("anchor").collect()], np.int64
    )


def _get_anchor_length(length: int) -> int:
    return max(1, length // 24) * 8


def _fingerprint_segments(
    length: int, column: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group consecutive windows that share an anchor into segments. Return their rows, locations and anchor hashes."""
    texts = TextBuffer(column)
    anchor_length = _get_anchor_length(length)
    anchor_positions = np.empty(max(0, len(texts.data) - length + 1), np.uint32)
    for first_window in range(0, len(anchor_positions), _WINDOW_BATCH_SIZE):
        chunk = anchor_positions[first_window : first_window + _WINDOW_BATCH_SIZE]
        chunk[:] = _find_anchor_positions(texts, first_window, len(chunk), length)
    starts = np.union1d(
        find_runs(anchor_positions)[0],
        texts.bounds[texts.bounds < len(anchor_positions)],
    )
    row_idx = np.searchsorted(texts.bounds, starts, "right") - 1
    n_windows = np.minimum(
        np.diff(starts, append=len(anchor_positions)),
        texts.bounds[row_idx + 1] - length + 1 - starts,
    )
    starts, row_idx, n_windows = (
        values[n_windows > 0] for values in (starts, row_idx, n_windows)
    )
    anchor_positions = anchor_positions[starts].astype(np.int64)
    locations = np.empty(len(starts), _LOCATION_DTYPE)
    locations["start"], locations["n_windows"], locations["anchor_at"] = (
        starts - texts.bounds[row_idx],
        n_windows,
        anchor_positions - starts,
    )
    return (
        row_idx,
        locations.view(np.int64),
        texts.hashes(anchor_positions, anchor_positions + anchor_length),
    )


def _find_anchor_positions(
    texts: TextBuffer, first_window: int, n_windows: int, length: int
) -> np.ndarray:
    """Return the anchor position (leftmost minimum-hash substring) of each window, starting at ``first_window``."""
    anchor_length = _get_anchor_length(length)
    n_candidates = length - anchor_length + 1
    n_positions = n_windows + n_candidates - 1
    octets = texts.octets[
        first_window : first_window + n_positions + anchor_length - 8
    ].copy()
    multipliers = mix64(np.arange(anchor_length // 8)) | np.uint64(1)
    hashes = sum(
        octets[8 * i : 8 * i + n_positions] * multiplier
        for i, multiplier in enumerate(multipliers)
    )
    sliding_min = hashes & np.uint64(0xFFFFFFFF << 32) | np.arange(
        first_window, first_window + n_positions, dtype=np.uint64
    )
    n_covered = 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
        n_covered += step
    return sliding_min.astype(np.uint32)


def _find_shared_segments(repeats: DuplicateGroups) -> dict:
    """Return every segment with a repeated anchor. One segment per anchor also carries the anchor hash and count."""
    occurrences = repeats.marks
    totals = np.zeros(len(occurrences), np.int64)
    totals[repeats.starts] = repeats.totals
    anchors = pa.array(occurrences["key"].astype(np.int64), mask=totals == 0)
    return {
        "doc_id": occurrences["doc_id"].copy(),
        "place": occurrences["place"].copy(),
        "anchor": anchors,
        "total": totals,
    }


def _extract_segments(
    batch: pa.RecordBatch, length: int, hot_anchors: np.ndarray
) -> pa.RecordBatch:
    """Extract the shared segments and their bytes, ready to be partitioned by ``anchor``.

    Duplicates of earlier segments in the same slice will always be removed, so each run of them is
    emitted as one row with null bytes. To reduce skew, a segment with a hot anchor is split into
    single windows, each using all of its bytes as the anchor.
    """
    texts = TextBuffer(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    text_hashes = batch["text_hash"].to_numpy()

    def build_segments(
        positions: np.ndarray,
        n_windows: np.ndarray,
        anchor_offsets: np.ndarray | None = None,
        anchor_length: int = length,
    ) -> pa.RecordBatch:
        row_idx = np.searchsorted(texts.bounds, positions, "right") - 1
        start = positions - texts.bounds[row_idx]
        if anchor_offsets is None:
            anchor = mix64(doc_ids[row_idx] ^ start << 32)
            content = pa.nulls(len(positions), pa.binary())
            anchor_offsets = np.zeros_like(positions)
        else:
            anchor = texts.hashes(
                positions + anchor_offsets, positions + anchor_offsets + anchor_length
            )
            content = texts.excerpts(positions, positions + n_windows + length - 1)
        columns = (
            doc_ids[row_idx],
            text_hashes[row_idx],
            start,
            n_windows,
            anchor.view(np.int64),
            anchor_offsets,
            content,
        )
        return pa.record_batch(list(columns), schema=_SEGMENT_SCHEMA)

    locations = batch["places"].flatten().to_numpy().view(_LOCATION_DTYPE)
    row_idx = pc.list_parent_indices(batch["places"]).to_numpy()
    starts = texts.bounds[row_idx] + locations["start"]
    # Rows that share an id receive each other's locations, which may be out of bounds for their own text.
    valid_idx = np.flatnonzero(
        starts + locations["n_windows"] + length - 1 <= texts.bounds[row_idx + 1]
    )
    output_batches = []
    for chunk_idx in np.array_split(
        valid_idx, len(valid_idx) // _SEGMENT_BATCH_SIZE + 1
    ):
        positions, n_windows = starts[chunk_idx], locations["n_windows"][
            chunk_idx
        ].astype(np.int64)
        segments = build_segments(
            positions,
            n_windows,
            locations["anchor_at"][chunk_idx].astype(np.int64),
            _get_anchor_length(length),
        )
        is_duplicate = _flag_duplicate_segments(segments)
        is_hot = np.isin(segments["anchor"].to_numpy(), hot_anchors) & ~is_duplicate
        segment_idx, window_idx = ragged_indices(n_windows * is_hot)
        run_starts, _ = find_runs(
            positions[is_duplicate] - counts_to_offsets(n_windows[is_duplicate])[:-1]
        )
        output_batches += [
            segments.filter(~is_duplicate & ~is_hot),
            build_segments(
                positions[segment_idx] + window_idx,
                np.ones_like(window_idx),
                np.zeros_like(window_idx),
            ),
            build_segments(
                positions[is_duplicate][run_starts],
                np.add.reduceat(n_windows[is_duplicate], run_starts),
            ),
        ]
    return pa.concat_batches(output_batches)


def _compute_corpus_offsets(segments: pa.RecordBatch) -> np.ndarray:
    """Return a corpus-order sort key for each segment's first byte. Keys increase by 1 per byte within a text."""
    _, doc_ranks = np.unique(segments["doc_id"].to_numpy(), return_inverse=True)
    return doc_ranks << 32 | segments["start"].to_numpy()


def _flag_duplicate_segments(segments: pa.RecordBatch) -> np.ndarray:
    content_ids = segments["bytes"].dictionary_encode().indices.to_numpy()
    corpus_offsets = _compute_corpus_offsets(segments)
    min_offsets = np.full(len(content_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_offsets, content_ids, corpus_offsets)
    return corpus_offsets > min_offsets[content_ids]


def _find_duplicate_ranges(table: pa.Table, length: int) -> pa.Table:
    """Return the byte ranges of the bucket's windows that duplicate an earlier window."""

    def build_removals(
        segments: pa.RecordBatch, window_offset: np.ndarray | int, n_windows: np.ndarray
    ) -> pa.RecordBatch:
        start = segments["start"].to_numpy() + window_offset
        key_columns = {name: segments[name] for name in ("doc_id", "text_hash")}
        return pa.record_batch(
            key_columns | {"start": start, "end": start + n_windows + length - 1}
        )

    segments = pa.concat_batches(table.to_batches())
    known_duplicates = segments.filter(segments["bytes"].is_null())
    segments = segments.filter(segments["bytes"].is_valid())
    is_duplicate = _flag_duplicate_segments(segments)
    duplicates, segments = pa.concat_batches(
        [known_duplicates, segments.filter(is_duplicate)]
    ), segments.filter(~is_duplicate)

    texts = TextBuffer(segments["bytes"])
    _, anchor_ids, anchor_counts = np.unique(
        segments["anchor"].to_numpy(), return_inverse=True, return_counts=True
    )
    segment_idx, window_idx = ragged_indices(
        segments["n_windows"].to_numpy() * (anchor_counts[anchor_ids] > 1)
    )
    leading_digit = (anchor_ids * length + segments["anchor_at"].to_numpy())[
        segment_idx
    ] - window_idx
    suffixes, group_starts = find_equal_windows(
        texts, texts.bounds[segment_idx] + window_idx, leading_digit, length
    )

    corpus_offsets = (
        _compute_corpus_offsets(segments)[segment_idx[suffixes]] + window_idx[suffixes]
    )
    min_offsets = np.repeat(
        np.minimum.reduceat(corpus_offsets, group_starts),
        np.diff(group_starts, append=len(corpus_offsets)),
    )
    duplicate_idx = np.sort(suffixes[corpus_offsets > min_offsets])
    run_starts, n_windows = find_runs(
        duplicate_idx + segment_idx[duplicate_idx] - np.arange(len(duplicate_idx))
    )
    window_removals = build_removals(
        segments.take(segment_idx[duplicate_idx[run_starts]]),
        window_idx[duplicate_idx[run_starts]],
        n_windows,
    )
    return pa.Table.from_batches(
        [
            build_removals(duplicates, 0, duplicates["n_windows"].to_numpy()),
            window_removals,
        ]
    )


def find_equal_windows(
    texts: TextBuffer, starts: np.ndarray, leading_digit: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix sort the suffixes at ``starts`` by ``leading_digit`` and then by their first ``depth`` bytes.

    Returns the indices of the suffixes that are still tied with another, ordered by group, and the
    start offset of each group. Each pass sorts only the groups that its digit splits.
    """
    suffixes = np.argsort(leading_digit, kind="stable")
    is_group_start = np.zeros(len(suffixes), bool)
    is_group_start[find_runs(leading_digit[suffixes])[0]] = True
    positions = starts[suffixes]
    for byte_offset in range(0, depth, 8):
        digit = texts.octets[positions + min(byte_offset, depth - 8)]
        if len(
            split_points := np.flatnonzero(
                (digit[1:] != digit[:-1]) & ~is_group_start[1:]
            )
        ):
            group_ids = np.cumsum(is_group_start)
            unsorted_idx = np.flatnonzero(
                np.isin(group_ids, group_ids[split_points], kind="table")
            )
            sorted_idx = unsorted_idx[
                np.lexsort((digit[unsorted_idx].byteswap(), group_ids[unsorted_idx]))
            ]
            suffixes[unsorted_idx], positions[unsorted_idx], digit[unsorted_idx] = (
                suffixes[sorted_idx],
                positions[sorted_idx],
                digit[sorted_idx],
            )
            is_group_start[1:] |= digit[1:] != digit[:-1]
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        suffixes = suffixes[is_tied]
        positions = positions[is_tied]
        is_group_start = is_group_start[is_tied]
    return suffixes, np.flatnonzero(is_group_start)


def _remove_spans(column: pa.Array, spans: pa.Array) -> dict:
    texts = TextBuffer(column)
    merged_spans, n_removed, is_kept = merge_spans(spans, texts.bounds)
    kept_bytes = to_binary_array(
        texts.data[is_kept], texts.bounds - counts_to_offsets(n_removed)
    )
    return {
        "n_bytes": np.diff(texts.bounds),
        "n_removed": n_removed,
        "removed_spans": merged_spans,
        "kept_bytes": kept_bytes,
    }
