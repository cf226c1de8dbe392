"""Shuffle small records in packed form, with one binary row (a *parcel*) per sender and bucket.

Bucket size is bounded, so the number of buckets grows with the corpus, and a sender writing to all
of them would end up with one record per parcel. Records are therefore routed through a multi-pass
radix partitioning: each *hop* is a shuffle that partitions on one more digit of the record's hash.
A *lane* is a group of initial senders whose records have been merged by the hops so far.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallybridge.llm.texts import mix64, find_runs

PACKED_RECORDS_SCHEMA = "bucket long, parcel binary"
FANOUT_CONF_KEY = "spark.tallybridge.parcelFanout"
# At this fan-out, a text slice still yields more than a dozen words per parcel.
DEFAULT_FANOUT = 32_768


@dataclass(frozen=True)
class ShuffleRoute:
    """Routing state for a shuffle into ``fanout ** n_hops`` buckets, for a sender in ``lane`` after ``hop`` hops."""

    fanout: int
    n_hops: int
    hop: int = 0
    lane: int = 0

    @classmethod
    def to(cls, spark: SparkSession, n_buckets: int) -> ShuffleRoute:
        """Create the route that reaches ``n_buckets`` in the fewest hops, given the session's maximum fan-out."""
        max_fanout = max(2, int(spark.conf.get(FANOUT_CONF_KEY, str(DEFAULT_FANOUT))))
        n_hops = next(n for n in count(1) if max_fanout**n >= n_buckets)
        return cls(min(max_fanout, math.ceil(n_buckets ** (1 / n_hops))), n_hops)

    @property
    def is_last(self) -> bool:
        return self.hop + 1 == self.n_hops

    def n_lanes(self, hop: int) -> int:
        return self.fanout ** (self.n_hops - hop)

    def diverted(self, hashes: np.ndarray, new_hashes: np.ndarray) -> np.ndarray:
        """Return ``new_hashes`` with the low-order digits used by earlier hops copied from ``hashes``."""
        modulus = np.uint64(self.fanout**self.hop)
        return new_hashes - new_hashes % modulus + hashes % modulus

    def starting_with(self, sender_keys: np.ndarray) -> ShuffleRoute:
        """Return an initial sender's route, deriving its lane from an order-independent hash of ``sender_keys``."""
        return replace(self, lane=int(mix64(sender_keys).sum()))

    def send(self, records: np.ndarray, hashes: np.ndarray) -> dict[str, pa.Array]:
        """Partition records by hash for the next hop, as at most ``fanout`` rows of :data:`PACKED_RECORDS_SCHEMA`."""
        buckets_per_lane = self.fanout ** (self.hop + 1)
        first_bucket = self.lane % self.n_lanes(self.hop + 1) * buckets_per_lane
        return _pack_records(
            records, np.uint64(first_bucket) + hashes % np.uint64(buckets_per_lane)
        )

    def gather(
        self,
        packed_df: DataFrame,
        record_dtype: np.dtype,
        forward_fn: Callable[[ShuffleRoute, np.ndarray], dict],
        reduce_fn: Callable[[np.ndarray], dict],
        schema: str,
    ) -> DataFrame:
        """Run the shuffle and apply ``reduce_fn`` to each final bucket, which holds all records for its hashes.

        ``packed_df`` contains the parcels for the first hop. Before each later hop, ``forward_fn`` must
        pass a bucket's records to :meth:`send`, and may pre-aggregate them first.
        """

        def make_forwarder(hop: int) -> Callable[[pa.Table], pa.Table]:
            def forward_bucket(bucket: pa.Table) -> pa.Table:
                route = replace(
                    self, hop=hop, lane=bucket["bucket"][0].as_py() // self.fanout**hop
                )
                return pa.table(
                    forward_fn(route, _unpack_records(bucket, record_dtype))
                )

            return forward_bucket

        for hop in range(1, self.n_hops):
            packed_df = packed_df.groupBy("bucket").applyInArrow(
                make_forwarder(hop), PACKED_RECORDS_SCHEMA
            )
        return packed_df.groupBy("bucket").applyInArrow(
            lambda bucket: pa.table(reduce_fn(_unpack_records(bucket, record_dtype))),
            schema,
        )


def _pack_records(records: np.ndarray, buckets: np.ndarray) -> dict[str, pa.Array]:
    """Serialise records into :data:`PACKED_RECORDS_SCHEMA` columns, with one row per bucket.

    Each parcel is byte-transposed (the first byte of every record, then the second, and so on), which
    lets shuffle compression eliminate most of an ID. Byte positions that are always zero are omitted.
    """
    sorted_keys = np.sort(buckets.astype(np.int64) << 32 | np.arange(len(buckets)))
    starts, sizes = find_runs(sorted_keys >> 32)
    byte_matrix = (
        records.take(sorted_keys & 0xFFFFFFFF)
        .view(np.uint8)
        .reshape(-1, records.itemsize)
    )
    nonzero_mask = np.bitwise_or.reduce(byte_matrix, axis=0) > 0
    header = np.packbits(nonzero_mask).tobytes()
    payloads = [
        header + byte_matrix[start : start + size].T[nonzero_mask].tobytes()
        for start, size in zip(starts, sizes)
    ]
    return {
        "bucket": pa.array(sorted_keys[starts] >> 32),
        "parcel": pa.array(payloads, pa.binary()),
    }


def _unpack_records(packed_table: pa.Table, record_dtype: np.dtype) -> np.ndarray:
    """Deserialise all parcels into one record array. At least one record field must always be nonzero."""
    header_bytes = (record_dtype.itemsize + 7) // 8
    byte_matrices = []
    for payload in packed_table["parcel"]:
        data = np.frombuffer(payload.as_buffer(), np.uint8)
        nonzero_positions = np.flatnonzero(np.unpackbits(data[:header_bytes]))
        byte_planes = data[header_bytes:].reshape(len(nonzero_positions), -1)
        byte_matrix = np.zeros((byte_planes.shape[1], record_dtype.itemsize), np.uint8)
        byte_matrix.T[nonzero_positions] = byte_planes
        byte_matrices.append(byte_matrix)
    return np.concatenate(byte_matrices).view(record_dtype).ravel()
