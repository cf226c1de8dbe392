"""Send a DataFrame of requests from the executors, with rate limiting.

Sending is a side effect, so it runs only in the action that writes the receipts, and callers
only read the persisted result. Delivery is at-least-once: a lost executor or an interrupted job may
resend requests, but no request is lost and none gets two receipts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallybridge.delivery import lanes, senders
from tallybridge.delivery.lanes import NO_THROTTLING, ThrottledWorker, Pace
from tallybridge.delivery.receipt_log import ReceiptLog
from tallybridge.delivery.senders import DryRunSender, Sender
from tallybridge.operators.scaling import Checkpointed, Transform, checkpoint_with_stats
from tallybridge.session import MAX_OPEN_FILES, park, with_settings
from tallybridge.sources.table import rebalance_by_partition

# Pickle by value so executors can run the built-in senders without this library installed.
cloudpickle.register_pickle_by_value(senders)
cloudpickle.register_pickle_by_value(lanes)

_OUTCOME_SCHEMA = (
    "sent_at TIMESTAMP_NTZ, elapsed_ms INT, http_status INT, body STRING, error STRING"
)
_IDS_PER_TASK = 1 << 33
# A worker holds several copies of each Arrow batch in memory, and a single request can be megabytes in size.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


@dataclass(frozen=True)
class Courier:
    """Dispatches requests through a sender, with a concurrency limit and periodic commits.

    Request size is unlimited unless ``max_body_bytes`` is set.
    If ``pace`` is not set, a real sender uses the default throttle policy and a dry run is unthrottled.
    """

    sender: Sender = field(default_factory=DryRunSender)
    max_in_flight: int = 16
    requests_per_commit: int = 1_000_000
    max_body_bytes: int | None = None
    pace: Pace | None = None

    def deliver(
        self,
        requests_df: DataFrame,
        receipt_log: ReceiptLog,
        batch: Sequence[str],
        order_by: Sequence[str] = (),
        attach_bodies: Callable[[Checkpointed], DataFrame] = lambda outbox: outbox.rows,
    ) -> DataFrame:
        """Send the requests, append a receipt for each to the log, and return those receipts.

        Requests have ``method``, ``path`` and ``body`` columns; any other columns are copied to
        the receipts. Requests with the same ``batch`` key are sent together, sorted by ``order_by``.
        An optional ``not_before`` column sets a lower bound on ``sent_at``, regardless of the clock.
        Requests are checkpointed before sending; large bodies can be omitted from the checkpoint and
        added afterwards by ``attach_bodies``.
        """
        receipt_log.reserve(self.sender.rehearses)
        outbox = checkpoint_with_stats(
            self.sender.prepare(requests_df).withColumn("_batch", xxhash64(*batch))
        )
        n_workers = max(1, min(self.max_in_flight, outbox.n_rows))
        waves = self._waves(
            attach_bodies(outbox), col("_batch"), outbox.n_rows, rebalance=True
        )
        return self._send(
            (wave_df.repartition(n_workers, "_batch") for wave_df in waves),
            receipt_log,
            order_by,
            n_workers,
            outbox.n_rows,
        )

    def deliver_from(
        self,
        source_df: DataFrame,
        build_requests: Transform,
        receipt_log: ReceiptLog,
        batch: Sequence[str],
        order_by: Sequence[str],
    ) -> DataFrame:
        """Like :meth:`deliver`, but build one request per ``batch`` and ``order_by`` key from persisted rows.

        ``build_requests`` runs in the task that sends the requests, so bodies are never shuffled or written to disk.
        """
        receipt_log.reserve(self.sender.rehearses)
        n_rows, n_requests = source_df.select(
            count("*"), approx_count_distinct(xxhash64(*batch, *order_by))
        ).first()
        n_workers = max(1, min(self.max_in_flight, n_requests))
        batch_id = xxhash64(*batch)

        def build_partitioned_requests(wave_df: DataFrame) -> DataFrame:
            requests_df = self.sender.prepare(
                build_requests(wave_df.repartition(n_workers, *batch))
            )
            # Spark optimizes away this second shuffle unless sender.prepare changed the partitioning.
            return requests_df.withColumn("_batch", batch_id).repartition(
                n_workers, *batch
            )

        waves = self._waves(source_df, batch_id, n_requests, rebalance=False)
        return self._send(
            map(build_partitioned_requests, waves),
            receipt_log,
            order_by,
            n_workers,
            n_rows,
        )

    def _waves(
        self, df: DataFrame, batch_id: Column, n_requests: int, rebalance: bool
    ) -> list[DataFrame]:
        """Split a large delivery into separately committed waves, so a failure loses at most one wave's receipts.

        Rows read from large files do not need ``rebalance``, provided a task can write to all waves at once.
        """
        n_waves = math.ceil(n_requests / self.requests_per_commit)
        if n_waves <= 1:
            return [df]
        bucketed_df = df.withColumn(
            "_wave", pmod(F.hash(batch_id, lit("wave")), lit(n_waves))
        )
        staged_df = park(
            (
                rebalance_by_partition(bucketed_df, "_wave")
                if rebalance or n_waves >= MAX_OPEN_FILES
                else bucketed_df
            ),
            "_wave",
        )
        return [
            staged_df.filter(col("_wave") == wave_id).drop("_wave")
            for wave_id in range(n_waves)
        ]

    def _send(
        self,
        waves: Iterable[DataFrame],
        receipt_log: ReceiptLog,
        order_by: Sequence[str],
        n_workers: int,
        max_requests: int,
    ) -> DataFrame:
        """Send the waves sequentially. Each must already have one partition per worker."""
        next_id, committed_dfs = receipt_log.next_id(), []
        for wave_df in waves:
            receipts_df = self._receipts(wave_df, order_by, n_workers, next_id)
            next_id += max_requests * n_workers
            committed_dfs.append(receipt_log.append(receipts_df, next_id))
        return reduce(DataFrame.union, committed_dfs)

    def _receipts(
        self,
        requests_df: DataFrame,
        order_by: Sequence[str],
        n_workers: int,
        first_id: int,
    ) -> DataFrame:
        """Build the receipts DataFrame. Each worker task sends its requests one at a time and assigns receipt ids."""
        sorted_df = requests_df.sortWithinPartitions("_batch", *order_by)
        passthrough_df = requests_df.drop(
            *(name for name in requests_df.columns if name.startswith("_"))
        )
        passthrough_df = (
            passthrough_df.withColumnRenamed("body", "request_body")
            if self.sender.keeps_requests
            else passthrough_df.drop("body")
        )
        throttle_policy = self.pace or (
            NO_THROTTLING if self.sender.rehearses else Pace()
        )
        send_partition = partial(
            lanes.send_in_order,
            ThrottledWorker(
                self.sender, throttle_policy, n_workers, self.max_body_bytes
            ),
            passthrough_df.columns,
        )
        sent_df = sorted_df.mapInArrow(
            send_partition,
            StructType([*passthrough_df.schema, *StructType.fromDDL(_OUTCOME_SCHEMA)]),
        )
        if "not_before" in sent_df.columns:
            sent_df = sent_df.withColumn(
                "sent_at", greatest("sent_at", "not_before")
            ).drop("not_before")
        row_index = monotonically_increasing_id() % _IDS_PER_TASK
        receipt_id = first_id + row_index * n_workers + spark_partition_id()
        return with_settings(
            sent_df.select(receipt_id.alias("receipt_id"), "*"), _SMALL_ARROW_BATCH_CONF
        )
