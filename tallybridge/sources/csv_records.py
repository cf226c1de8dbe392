"""Parallel reader for CSV files of any size whose quoted fields may contain line breaks.

A line starts either outside or inside a quoted field. In a well-formed file, the parity of the preceding quotes
determines which. However, a quote in the middle of an unquoted field, as in ``5" tall``, does not open a quoted
field, so each line is evaluated for both initial states: it preserves the state, flips it, or resets it to a
fixed value. Byte ranges of lines compose in the same way; see :mod:`tallybridge.sources.ranges`.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, first, last, lit

from tallybridge.sources.ranges import (
    preceding_ranges_window,
    list_ranges,
    map_ranges,
    read_bytes,
    summarize_ranges,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUOTED, _BARE = '(?:[^"]|"")*', '(?:[^",][^,]*)?'
_UNCLOSED_FIELD_PATTERN = f'(?:(?:"{_QUOTED}")?{_BARE},)*"{_QUOTED}'
# Match lines that end inside quotes. The first pattern assumes the line starts outside quotes, the second inside.
_ENDS_IN_QUOTES_PATTERNS = (
    rf"^(?:\xEF\xBB\xBF)?{_UNCLOSED_FIELD_PATTERN}\z",
    rf'^{_QUOTED}(?:"{_BARE},{_UNCLOSED_FIELD_PATTERN})?\z',
)
_HEADER_FIELD_PATTERN = re.compile(r'(?:"((?:[^"]++|"")*+)")?([^,]*+),')
_SPLIT_SUMMARY_SCHEMA = (
    "header ARRAY<STRING>, header_end BIGINT, if_outside BOOLEAN, if_quoted BOOLEAN"
)


def plan_splits(
    spark: SparkSession, path: str, file_filter: Column | None = None
) -> DataFrame:
    """Return the splits of the files under a path, with each file's ``header`` and the state :func:`read_records` needs."""
    window = preceding_ranges_window()
    is_quoted = (
        col("n_swaps") + coalesce(last("settled", True).over(window), lit(0))
    ) % 2 == 1
    header_cols = (
        coalesce(name, first(name).over(window)).alias(name)
        for name in ("header", "header_end")
    )
    return (
        summarize_ranges(
            list_ranges(spark, path, file_filter),
            _summarize_split,
            _SPLIT_SUMMARY_SCHEMA,
        )
        .withColumn(
            "n_swaps", expr("count_if(if_outside AND NOT if_quoted)").over(window)
        )
        .withColumn(
            "settled",
            expr("IF(if_outside = if_quoted, int(if_quoted) + n_swaps, NULL)"),
        )
        .select("file", "start", "end", is_quoted.alias("is_quoted"), *header_cols)
    )


def read_records(splits_df: DataFrame, tag: Column) -> DataFrame:
    """Return the text of each ``record`` with its split's integer ``tag``, skipping headers and blank lines."""
    ranges_df = splits_df.select(
        tag.alias("tag"), "file", "start", "end", "is_quoted", "header_end"
    )
    return map_ranges(
        ranges_df, _read_split_records, "tag INT, record BINARY"
    ).selectExpr("tag", "string(record) AS record")


def _iter_line_blocks(file: str, start: int) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """Yield (offset, bytes, line boundaries) for blocks of complete lines that begin at or after ``start``.

    Both LF and CR terminate a line, so CRLF produces an extra blank line.
    """
    offset = max(start - 1, 0)
    pending = []
    n_lines_to_skip = int(start > 0)
    for chunk in chain(read_bytes(file, offset), [b"\n"]):
        if not (last_line_end := max(chunk.rfind(b"\n"), chunk.rfind(b"\r")) + 1):
            pending.append(chunk)
            continue
        block = b"".join([*pending, chunk[:last_line_end]])
        pending = [chunk[last_line_end:]]
        data = np.frombuffer(block, np.uint8)
        yield offset, block, np.append(
            0, np.flatnonzero((data == ord("\n")) | (data == ord("\r"))) + 1
        )[n_lines_to_skip:]
        offset, n_lines_to_skip = offset + len(block), 0


def _to_binary_array(block: bytes, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(block)],
    )


def _compute_quote_states(block: bytes, bounds: np.ndarray) -> np.ndarray:
    """Return whether each line boundary is inside quotes. Row 0 assumes the first is outside, row 1 inside."""
    lines = _to_binary_array(block, bounds)
    if_outside, if_quoted = (
        np.asarray(pc.match_substring_regex(lines, pattern))
        for pattern in _ENDS_IN_QUOTES_PATTERNS
    )
    flip_parity = np.append(False, np.cumsum(if_outside & ~if_quoted) % 2 == 1)
    last_reset = np.maximum.accumulate(
        np.arange(len(bounds)) * np.append(True, if_outside == if_quoted)
    )
    return np.array(
        [
            np.append(initial, if_quoted)[last_reset]
            ^ flip_parity[last_reset]
            ^ flip_parity
            for initial in (False, True)
        ]
    )


def _iter_record_blocks(
    file: str, start: int, is_quoted: bool
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield (boundary offsets in the file, record bytes) for blocks of records that begin at or after ``start``."""
    pending, skip_partial_record = [], is_quoted
    for offset, block, bounds in _iter_line_blocks(file, start):
        states = _compute_quote_states(block, bounds)[int(is_quoted)]
        record_bounds = bounds[~states]
        is_quoted = states[-1]
        if not len(record_bounds):
            pending += [] if skip_partial_record else [block]
            continue
        if pending:
            yield _concat_record_parts(
                [*pending, block[: record_bounds[0]]], offset + record_bounds[0]
            )
        yield offset + record_bounds, pc.binary_slice(
            _to_binary_array(block, record_bounds), 0, -1
        )
        pending = [block[record_bounds[-1] :]] if is_quoted else []
        skip_partial_record = False
    if pending:
        yield _concat_record_parts(pending, offset + len(block))


def _concat_record_parts(parts: list[bytes], end: int) -> tuple[np.ndarray, pa.Array]:
    record = b"".join(parts)
    return np.array([end - len(record), end]), pa.array(
        [record[:-1]], pa.large_binary()
    )


def _summarize_split(file: str, start: int, end: int | None) -> dict:
    """Return a split's final quote state for each initial state, plus the header if it is the file's first split."""
    summary = {} if start else _read_header(file)
    end_states = np.array([0, 1])
    for offset, block, bounds in () if end is None else _iter_line_blocks(file, start):
        end_states = _compute_quote_states(
            block, bounds[: np.searchsorted(bounds, end - offset) + 1]
        )[end_states, -1].astype(int)
        if offset + bounds[-1] >= end:
            break
    return summary | {
        "if_outside": bool(end_states[0]),
        "if_quoted": bool(end_states[1]),
    }


def _read_header(file: str) -> dict:
    """Return the fields and end offset of the first record, which may be of any length and span multiple lines."""
    for bounds, records in _iter_record_blocks(file, 0, False):
        for end, record in zip(bounds[1:].tolist(), records):
            if text := record.as_py().decode("utf-8-sig", "replace"):
                fields = [
                    quoted.replace('""', '"') + unquoted
                    for quoted, unquoted in _HEADER_FIELD_PATTERN.findall(f"{text},")
                ]
                return {"header": fields, "header_end": end}
    return {"header": [], "header_end": 0}


def _read_split_records(
    tag: int, file: str, start: int, end: int | None, is_quoted: bool, header_end: int
) -> Iterator[dict]:
    end = end or np.inf
    for bounds, records in _iter_record_blocks(file, start, is_quoted):
        split_records = records.filter(
            (bounds[:-1] >= header_end) & (bounds[:-1] < end) & (np.diff(bounds) > 1)
        )
        yield {
            "tag": np.full(len(split_records), tag, np.int32),
            "record": split_records.cast(pa.binary()),
        }
        if bounds[-1] >= end:
            return
