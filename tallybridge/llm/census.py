"""Find duplicate fingerprints in a corpus.

A corpus has about as many fingerprints as words, so shuffling one row per fingerprint would move several
times the size of the text. Instead, they are packed into batches, and hot keys are pre-aggregated before
each shuffle hop.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tallybridge.llm.frames import compute_bucket_count
from tallybridge.llm.parcels import PACKED_RECORDS_SCHEMA, ShuffleRoute
from tallybridge.llm.texts import (
    SLICE_BYTES,
    counts_to_offsets,
    map_slices,
    mix64,
    find_runs,
)

_FINGERPRINT_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("doc_id", "<i8"),
        ("place", "<i8"),
        ("weight", "<u4"),
        ("hop", "u1"),
    ]
)
_LOCAL_HOT_KEY_THRESHOLD = 6

Fingerprinter = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass
class DuplicateGroups:
    """Groups of two or more records that share a fingerprint. Group ``i`` is the next ``sizes[i]`` records in ``marks``.

    Each record has a ``key``, a ``doc_id`` and a position (``place``). A fingerprint that is hot within a
    text slice, or later within a shuffle lane, forms a *salted group* there with a total of 0. Only the
    records of its earliest document are also forwarded to the main group. This prevents task skew while
    still grouping each record with one from an earlier document, if any exists. ``n_parts`` holds the number
    of partitions before each hop: text slices for the first hop, shuffle lanes for the rest.
    """

    marks: np.ndarray
    sizes: np.ndarray
    n_parts: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return counts_to_offsets(self.sizes)[:-1]

    @property
    def totals(self) -> np.ndarray:
        """Corpus-wide occurrence count of each main group's fingerprint."""
        return np.add.reduceat(self.marks["weight"].astype(np.int64), self.starts)

    @property
    def estimates(self) -> np.ndarray:
        """Totals for main groups, and counts extrapolated from the group's own partition for salted groups."""
        return np.where(
            self.totals > 0,
            self.totals,
            self.sizes * self.n_parts[self.marks["hop"][self.starts]],
        )


class DuplicateFinder:
    """Find duplicate fingerprints in documents with a non-null id and text, sizing each bucket to fit in one task."""

    def __init__(self, texts: DataFrame):
        self.texts = texts.select("doc_id", "text").dropna()
        n_bytes = self.texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        self.n_slices = n_bytes // SLICE_BYTES + 1
        self.route = ShuffleRoute.to(
            texts.sparkSession,
            compute_bucket_count(texts.sparkSession, n_bytes, SLICE_BYTES),
        )

    def repeats(
        self,
        fingerprint_fn: Fingerprinter,
        reduce_fn: Callable[[DuplicateGroups], dict],
        schema: str,
        key_bits: int = 64,
    ) -> DataFrame:
        """Apply ``reduce_fn`` to each bucket's :class:`DuplicateGroups` and return the resulting columns.

        ``fingerprint_fn`` maps texts to three arrays: sorted row indices, positions and fingerprints.
        Lowering ``key_bits`` reduces the shuffle size at the cost of a few false positives from hash collisions.
        """
        route = self.route
        partition_counts = np.array(
            [self.n_slices, *map(route.n_lanes, range(1, route.n_hops))]
        )

        def forward_records(current_route: ShuffleRoute, records: np.ndarray) -> dict:
            records = _isolate_hot_keys(records, current_route)
            routing_keys = records["key"].copy()
            if current_route.is_last:
                records["key"] >>= np.uint64(64 - key_bits)
            return current_route.send(records, routing_keys)

        def fingerprint_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            row_indices, positions, keys = fingerprint_fn(batch["text"])
            records = np.zeros(len(row_indices), _FINGERPRINT_DTYPE)
            records["key"], records["place"], records["weight"] = keys, positions, 1
            records["doc_id"] = batch["doc_id"].to_numpy()[row_indices]
            return pa.record_batch(
                forward_records(
                    route.starting_with(batch["doc_id"].to_numpy()), records
                )
            )

        def reduce_bucket(records: np.ndarray) -> dict:
            keys = np.ascontiguousarray(records["key"])
            order = np.argsort(keys)
            _, sizes = find_runs(keys[order])
            return reduce_fn(
                DuplicateGroups(
                    records.take(order[np.repeat(sizes > 1, sizes)]),
                    sizes[sizes > 1],
                    partition_counts,
                )
            )

        # Sort for determinism, so that a retried task produces the same slices and packed records.
        packed_df = map_slices(
            self.texts.sortWithinPartitions("doc_id"),
            fingerprint_batch,
            PACKED_RECORDS_SCHEMA,
        )
        return route.gather(
            packed_df, _FINGERPRINT_DTYPE, forward_records, reduce_bucket, schema
        )


def _isolate_hot_keys(records: np.ndarray, route: ShuffleRoute) -> np.ndarray:
    """Salt locally hot fingerprints. Zero-weight records were already counted and do not count towards the threshold."""
    keys = np.ascontiguousarray(records["key"])
    sorted_keys = np.sort(keys[records["weight"] > 0])
    starts, sizes = find_runs(sorted_keys)
    hot_keys = pa.array(sorted_keys[starts[sizes >= _LOCAL_HOT_KEY_THRESHOLD]])
    hot_indices = np.flatnonzero(
        pc.is_in(pa.array(keys), hot_keys).to_numpy(zero_copy_only=False)
    )
    hot_indices = hot_indices[np.argsort(keys[hot_indices], kind="stable")]
    keys = keys[hot_indices]
    doc_ids = records["doc_id"][hot_indices]
    starts, sizes = find_runs(keys)
    min_doc_ids = np.repeat(np.minimum.reduceat(doc_ids, starts), sizes)
    totals = np.add.reduceat(records["weight"][hot_indices].astype(np.int64), starts)
    records["weight"][hot_indices] = 0
    representatives = records.take(hot_indices[doc_ids == min_doc_ids])
    representatives["weight"][find_runs(representatives["key"])[0]] = np.minimum(
        totals, np.iinfo(np.uint32).max
    )
    records["key"][hot_indices] = route.diverted(
        keys, mix64(keys ^ (mix64(min_doc_ids) + np.uint64(route.hop)))
    )
    records["hop"][hot_indices] = route.hop
    return np.concatenate(
        [records.view(np.uint8), representatives.view(np.uint8)]
    ).view(_FINGERPRINT_DTYPE)
