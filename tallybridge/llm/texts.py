"""Vectorized splitting, hashing and slicing for a batch of texts stored in one contiguous byte array."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

# Tasks process this much text at a time, which bounds memory usage regardless of Spark's batch size.
SLICE_BYTES = 3 << 20

# Lookup tables of word bytes: everything except ASCII whitespace, or ASCII alphanumerics plus all non-ASCII bytes.
NON_WHITESPACE_TABLE = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC_TABLE = bytes(
    value > 127 or bytes([value]).isalnum() for value in range(256)
)

SPANS_SCHEMA = "array<struct<start: long, end: long>>"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64) + np.uint64(_GOLDEN_GAMMA)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each element's parent list index and its position within that list."""
    parent_idx = np.repeat(np.arange(len(counts)), counts)
    return parent_idx, np.arange(len(parent_idx)) - np.repeat(
        counts_to_offsets(counts)[:-1], counts
    )


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )
    return starts, np.diff(starts, append=len(values))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass
class WordSpans:
    """Byte ranges of words. The words of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


class TextBuffer:
    """The concatenated UTF-8 bytes of a column. Nulls are treated as empty, and ``lower`` only affects ASCII letters."""

    def __init__(self, column: pa.Array | pa.ChunkedArray, lower: bool = False):
        column = column.cast(pa.large_binary()).fill_null(b"")
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        raw = (data[offsets[0] : offsets[-1]].to_pybytes() if data else b"") + bytes(8)
        self.raw = raw.lower() if lower else raw
        self.bounds = offsets - offsets[0]
        self.data = np.frombuffer(self.raw, np.uint8)[:-8]
        self.octets = np.ndarray(len(self.data) + 1, "<u8", self.raw, strides=(1,))

    def words(self, word_byte_table: bytes = NON_WHITESPACE_TABLE) -> WordSpans:
        is_word_byte = np.frombuffer(self.raw.translate(word_byte_table), bool)[:-8]
        is_continuation = np.zeros(len(is_word_byte) + 1, bool)
        is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        is_continuation[self.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
        return WordSpans(
            starts,
            np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1,
            np.searchsorted(starts, self.bounds),
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range."""
        lengths = ends - starts
        hashes = mix64(self._leading(starts, lengths)) + lengths.astype(np.uint64)
        long_range_idx = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_range_idx] - 1) // 8
        range_idx, chunk_idx = ragged_indices(n_extra_chunks)
        range_idx = long_range_idx[range_idx]
        byte_offsets = 8 * chunk_idx + 8
        chunk_hashes = mix64(
            self._leading(
                starts[range_idx] + byte_offsets, lengths[range_idx] - byte_offsets
            )
        ) + byte_offsets.astype(np.uint64)
        hashes[long_range_idx] += np.add.reduceat(
            mix64(chunk_hashes), counts_to_offsets(n_extra_chunks)[:-1]
        )
        return mix64(hashes)

    def phrase_hashes(
        self, words: WordSpans, first_word: np.ndarray, n_words: np.ndarray | int
    ) -> np.ndarray:
        """Return a 64-bit rolling hash of each word sequence, ignoring the separators between words."""
        total_words = len(words.starts)
        powers, inverse_powers = (
            np.cumprod(
                np.full(total_words, pow(_GOLDEN_GAMMA, exponent, 1 << 64), np.uint64)
            )
            for exponent in (1, -1)
        )
        prefix_sums = np.zeros(total_words + 1, np.uint64)
        np.cumsum(self.hashes(words.starts, words.ends) * powers, out=prefix_sums[1:])
        return mix64(
            (prefix_sums[first_word + n_words] - prefix_sums[first_word])
            * inverse_powers[first_word]
        )

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        raw = self.raw
        return pa.array(
            [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )

    def _leading(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self.octets[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def merge_spans(
    spans: pa.Array, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Merge each row's overlapping or adjacent spans (:data:`SPANS_SCHEMA`), given relative to its entry in ``offsets``.

    Returns the merged spans per row, the number of covered positions per row, and a mask of the
    positions in the batch that no span covers.
    """
    flat_spans, row_idx = spans.flatten(), pc.list_parent_indices(spans).to_numpy()
    # Pad each row with one unused position so that spans from adjacent rows are never merged.
    padded_offsets = offsets + np.arange(len(offsets))
    starts, ends = (
        np.sort(flat_spans.field(name).to_numpy() + padded_offsets[row_idx])
        for name in ("start", "end")
    )
    has_gap = np.ones(len(starts) + 1, bool)
    has_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[has_gap[:-1]]
    ends = ends[has_gap[1:]]
    row_idx = np.searchsorted(padded_offsets, starts, "right") - 1
    merged_spans = pa.StructArray.from_arrays(
        [starts - padded_offsets[row_idx], ends - padded_offsets[row_idx]],
        ["start", "end"],
    )
    span_offsets = np.searchsorted(starts, padded_offsets)
    run_lengths = np.diff(
        np.column_stack([starts - row_idx, ends - row_idx]).ravel(),
        prepend=0,
        append=offsets[-1],
    )
    is_uncovered = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    return (
        to_list_array(merged_spans, span_offsets),
        np.diff(counts_to_offsets(ends - starts)[span_offsets]),
        is_uncovered,
    )


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row ranges with about :data:`SLICE_BYTES` of text each. Individual texts are never split."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, count in zip(*find_runs(counts_to_offsets(lengths)[:-1] // SLICE_BYTES)):
        yield slice(start, start + count)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to slices of ``df`` sized by the ``text`` column. Each call may return any number of rows."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield func(batch[row_slice])
        # Release unused buffers, since the Python worker may stay idle alongside the JVM for a long time.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_slices, schema)


def make_text_udf(func: Callable[..., dict], schema: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on slices of a text column and any other columns to get struct fields."""

    def process_slices(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_slices(columns[0])
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(
            [pa.record_batch(result).to_struct_array() for result in results]
        )

    # Mark as nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    return arrow_udf(process_slices, schema).asNondeterministic()
