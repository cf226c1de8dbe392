"""Parallel reader that extracts the raw objects from arrays in JSON documents of any size.

A document such as ``{"dataSets": [{...}, {...}], ...}`` is never fully parsed or loaded into memory. Parallel
tasks scan it in chunks for quotes and brackets only; see :mod:`tallybridge.sources.ranges`. Run time is
linear in the document size, and each task holds one chunk and one object in memory.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, raise_error

from tallybridge.functions.documents import parse_json_fields
from tallybridge.functions.expressions import prevent_inlining
from tallybridge.sources.ranges import (
    preceding_ranges_window,
    list_ranges,
    map_ranges,
    read_bytes,
    summarize_ranges,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_IS_STRUCTURAL_BYTE = bytes(value in b'"{}[]' for value in range(256))
_DEPTH_DELTAS = np.array([(value in b"{[") - (value in b"}]") for value in range(256)])
_MEMBER_PATTERN = re.compile(rb'("(?:[^"\\]++|\\.)*+")\s*+:\s*+(\S)')
# Nesting depths inside the root object and inside one of its arrays, respectively.
_AMONG_MEMBERS, _AMONG_ITEMS = 1, 2
_SPLIT_SUMMARY_SCHEMA = "n_quotes BIGINT, ways ARRAY<STRUCT<descent: BIGINT, top_depth: BIGINT, top_string: BIGINT>>"


def read_items(
    spark: SparkSession, path: str, members: Collection[str], fields: str
) -> DataFrame:
    """Read the objects in the top-level arrays named in ``members``, from one document or a directory of them.

    Each row has the array name as ``member``, the raw JSON as ``body`` and an ``item`` struct of the ``fields``,
    declared as ``name: TYPE, ...``. Non-object array entries are skipped. Reading fails if a document is not
    an object or is truncated, or if an extracted object is not valid JSON.
    """
    window = preceding_ranges_window()
    splits_df = (
        summarize_ranges(
            list_ranges(spark, path), _summarize_range, _SPLIT_SUMMARY_SCHEMA
        )
        .withColumn("in_string", coalesce(F.sum("n_quotes").over(window), lit(0)) % 2)
        .withColumn("way", expr("ways[in_string]"))
        .withColumn("depth", coalesce(F.sum("way.descent").over(window), lit(0)))
        .withColumn(
            "name_at",
            expr(f"IF(depth + way.top_depth = {_AMONG_MEMBERS}, way.top_string, NULL)"),
        )
        .select(
            "file",
            "start",
            "end",
            "in_string",
            "depth",
            F.max("name_at").over(window).alias("name_at"),
        )
    )
    raw_items_df = map_ranges(
        splits_df,
        partial(_read_list_items, frozenset(members)),
        "member STRING, body BINARY",
    )
    item = coalesce(
        parse_json_fields("body", fields), raise_error(f"{path} is not valid JSON")
    )
    return raw_items_df.selectExpr("member", "string(body) AS body").withColumn(
        "item", prevent_inlining(item)
    )


@dataclass
class _ScanState:
    """Tracks the nesting depth of a scan and whether it is inside a string."""

    in_string: int
    depth: int

    def advance(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Consume quotes and brackets. For each, return whether it opens a string, its depth delta and the new depth."""
        is_quote = tokens == ord('"')
        in_string = (self.in_string + np.cumsum(is_quote)) % 2 == 1
        deltas = np.where(in_string, 0, _DEPTH_DELTAS[tokens])
        depths = self.depth + np.cumsum(deltas)
        self.in_string, self.depth = (
            self.in_string + int(is_quote.sum())
        ) % 2, self.depth + int(deltas.sum())
        return is_quote & in_string, deltas, depths


def _find_unescaped_offset(file: str, offset: int | None) -> int | None:
    """Return the first offset at or after ``offset`` that does not follow a backslash, so a scan can start there."""
    for chunk in read_bytes(file, offset - 1) if offset else ():
        stripped = chunk.lstrip(b"\\")
        offset += len(chunk) - len(stripped)
        if stripped:
            break
    return offset


def _scan_chunks(
    file: str, start: int, end: int | None
) -> Iterator[tuple[int, bytes, np.ndarray, np.ndarray]]:
    """Yield each chunk's offset and bytes, with the positions and values of its brackets and unescaped quotes."""
    pending_escape = b""
    for chunk in read_bytes(file, start, end):
        masked = (
            (pending_escape + chunk)
            .replace(b"\\\\", b"__")
            .replace(b'\\"', b"__")[len(pending_escape) :]
        )
        positions = np.flatnonzero(
            np.frombuffer(masked.translate(_IS_STRUCTURAL_BYTE), bool)
        )
        yield start, chunk, positions, np.frombuffer(masked, np.uint8)[positions]
        start = start + len(chunk)
        pending_escape = b"\\" * masked.endswith(b"\\")


def _summarize_range(file: str, start: int, end: int | None) -> dict:
    """Summarize a byte range for both initial states: outside a string and inside one.

    Each summary holds the net depth change and the offset of the last string at the minimum depth. If that
    string turns out to be a key of the root object, it names the array that subsequent ranges start in.
    """
    if end is None:
        return {}
    states, summaries = [_ScanState(0, 0), _ScanState(1, 0)], [{}, {}]
    for offset, _, positions, tokens in _scan_chunks(
        file, _find_unescaped_offset(file, start), _find_unescaped_offset(file, end)
    ):
        for state, summary in zip(states, summaries):
            opens_string, _, depths = state.advance(tokens)
            if opens_string.any() and (
                min_depth := int(depths[opens_string].min())
            ) <= summary.get("top_depth", min_depth):
                summary.update(
                    top_depth=min_depth,
                    top_string=offset
                    + int(positions[opens_string & (depths == min_depth)][-1]),
                )
    summaries = [
        summary | {"descent": state.depth} for state, summary in zip(states, summaries)
    ]
    return {"n_quotes": states[0].in_string, "ways": summaries}


def _read_list_items(
    members: Collection[str],
    file: str,
    start: int,
    end: int | None,
    in_string: int,
    depth: int,
    name_at: int | None,
) -> Iterator[dict]:
    """Yield the requested objects that start in a range, one batch per chunk. The last may end beyond the range."""
    start = _find_unescaped_offset(file, start)
    end = _find_unescaped_offset(file, end)
    state = _ScanState(in_string, depth)
    get_list_name = lru_cache(1)(partial(_read_list_name, file))
    item_parts = None
    for offset, chunk, positions, tokens in _scan_chunks(file, start, None):
        if state.depth == 0 and chunk.lstrip(b"\xef\xbb\xbf \t\r\n")[:1] not in (
            b"{",
            b"",
        ):
            raise ValueError(f"{file} is not valid JSON, or no object")
        opens_string, deltas, depths = state.advance(tokens)
        is_name = opens_string & (depths == _AMONG_MEMBERS)
        closes_item = (deltas < 0) & (depths == _AMONG_ITEMS)
        is_relevant = (
            is_name
            | closes_item
            | ((tokens == ord("{")) & (deltas > 0) & (depths == _AMONG_ITEMS + 1))
        )
        names, bodies, item_start = [], [], 0
        for position, delta in zip(
            positions[is_relevant].tolist(), deltas[is_relevant].tolist()
        ):
            if item_parts is not None:
                names.append(get_list_name(name_at))
                bodies.append(b"".join([*item_parts, chunk[item_start : position + 1]]))
                item_parts = None
            elif end is not None and offset + position >= end:
                break
            elif delta == 0:
                name_at = offset + position
            elif delta > 0 and get_list_name(name_at) in members:
                item_parts, item_start = [], position
        yield {"member": names, "body": bodies}
        if item_parts is not None:
            item_parts.append(chunk[item_start:])
        elif end is not None and offset + len(chunk) >= end:
            return
    if state.in_string or state.depth:
        raise ValueError(f"{file} is not valid JSON, for it is cut short")


def _read_list_name(file: str, name_at: int | None) -> str | None:
    """Return the member name at offset ``name_at``, or None if the member's value is not an array."""
    buffer = b""
    for chunk in () if name_at is None else read_bytes(file, name_at):
        if match := _MEMBER_PATTERN.match(buffer := buffer + chunk):
            return json.loads(match[1]) if match[2] == b"[" else None
    raise ValueError(f"{file} is not valid JSON, for a member has no name")
