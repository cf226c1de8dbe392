"""A lane: the task that sends its share of the requests one at a time, as fast as the server allows.

A rate limiter spaces the requests. The gap doubles whenever the server says that it is overloaded, and
shrinks again with every request that gets through. A circuit breaker notices an outage: the lane then only
probes now and then, and once its patience is used up it writes off its requests without waiting. Each of
those still gets a receipt, so that resuming sends it.

Like the senders, this module is shipped to the executors and must not import the rest of the library.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa

from tallybridge.delivery.senders import CONNECTION_ERRORS, Response, Request, Sender

OUTCOME_SCHEMA = pa.schema(
    [
        ("sent_at", pa.timestamp("us")),
        ("elapsed_ms", pa.int32()),
        ("http_status", pa.int32()),
        ("body", pa.string()),
        ("error", pa.string()),
    ]
)
# The HTTP codes that ask for fewer requests, and those of a gateway whose server does not answer.
OVERLOADED_STATUS_CODES = (429, 503)
UNREACHABLE_STATUS_CODES = (502, 503, 504)

_BACKOFF_DECAY_FACTOR = 0.8


class ServerDown(ConnectionError):
    """A request was not sent, because those before it showed that the server would not take it."""


@dataclass(frozen=True)
class Pace:
    """How a delivery spares the server. Times are in seconds.

    ``requests_per_second`` is for all lanes together. An overloaded server widens a lane's gap between
    requests, from ``first_gap`` up to ``widest_gap``. After ``failures_to_trip`` failed tries in a row the
    lane sends just one request every ``cool_down``, and waits for that only during the outage's first
    ``patience``. Nor does it sit out a longer ``Retry-After``, though it sends nothing until then.
    """

    requests_per_second: float = float("inf")
    first_gap: float = 0.1
    widest_gap: float = 10.0
    failures_to_trip: float = 5
    cool_down: float = 10.0
    patience: float = 60.0

    def __post_init__(self) -> None:
        if not (self.requests_per_second > 0 and self.failures_to_trip >= 1):
            raise ValueError(
                "requests_per_second and failures_to_trip must be positive"
            )


NO_THROTTLING = Pace(first_gap=0, failures_to_trip=float("inf"))


class ThrottledWorker:
    """One of ``n_lanes`` that share a pace. ``clock`` has the functions ``monotonic`` and ``sleep``."""

    def __init__(
        self,
        sender: Sender,
        pace: Pace,
        n_lanes: int = 1,
        max_body_bytes: int | None = None,
        clock=time,
    ):
        self.sender = sender
        self.pace = pace
        self.max_body_bytes = max_body_bytes
        self.clock = clock
        self._least_gap = self._gap = n_lanes / pace.requests_per_second
        self._next_try = float("-inf")
        self._n_failures = 0
        self._tripped_at: float | None = None

    def deliver(self, request: Request) -> dict[str, Any]:
        """Send one request and describe the outcome of its last try. A failure is an outcome like any other."""
        if (
            self.max_body_bytes
            and len((request["body"] or "").encode()) > self.max_body_bytes
        ):
            return _build_error_outcome(
                ValueError(
                    f"not sent, because the body exceeds {self.max_body_bytes} bytes"
                )
            )
        outcome = None
        for n_earlier in range(self.sender.retries + 1):
            if not self._await_turn():
                break
            outcome, may_pass = self._try(request)
            if not may_pass or self._tripped_at is not None:
                break
            if n_earlier < self.sender.retries:
                self._hold_off(self.sender.pause * 2**n_earlier)
        return outcome or _build_error_outcome(
            ServerDown("not sent, because the server is down or refuses all requests")
        )

    def _await_turn(self) -> bool:
        """Wait until the next try is allowed; False, at once, if that would outlast the lane's patience."""
        wait = self._next_try - self.clock.monotonic()
        if wait > 0:
            if (
                self._tripped_at is not None
                and self._next_try > self._tripped_at + self.pace.patience
            ):
                return False
            self.clock.sleep(wait)
        return True

    def _try(self, request: Request) -> tuple[dict[str, Any], bool]:
        """The outcome, and whether it is a failure that may pass."""
        sent_at = _utc_now()
        started = self.clock.monotonic()
        try:
            reply = Response(*self.sender.send(request))
            outcome, is_down = {
                "http_status": reply.http_status,
                "body": reply.body,
            }, reply.http_status in UNREACHABLE_STATUS_CODES
        except Exception as error:
            self.sender.close()
            reply, outcome, is_down = (
                Response(None, None),
                _build_error_outcome(error),
                isinstance(error, CONNECTION_ERRORS),
            )
        elapsed_ms = int((self.clock.monotonic() - started) * 1000)

        is_overloaded = reply.http_status in OVERLOADED_STATUS_CODES
        # Being told to slow down is no failure for as long as the lane can still do so.
        self._count(is_down or (is_overloaded and self._gap >= self.pace.widest_gap))
        wider = min(max(2 * self._gap, self.pace.first_gap), self.pace.widest_gap)
        self._gap = max(
            wider if is_overloaded else self._gap * _BACKOFF_DECAY_FACTOR,
            self._least_gap,
        )
        self._next_try = max(self._next_try, started + self._gap)
        if reply.retry_after and (is_down or is_overloaded):
            self._hold_off(reply.retry_after)
            if reply.retry_after > self.pace.patience:
                self._trip()
        return (
            outcome | {"sent_at": sent_at, "elapsed_ms": elapsed_ms},
            is_down or is_overloaded,
        )

    def _count(self, has_failed: bool) -> None:
        self._n_failures = self._n_failures + 1 if has_failed else 0
        if not has_failed:
            self._tripped_at = None
        elif self._n_failures >= self.pace.failures_to_trip:
            self._trip()

    def _trip(self) -> None:
        self._tripped_at = (
            self.clock.monotonic() if self._tripped_at is None else self._tripped_at
        )
        self._hold_off(self.pace.cool_down)

    def _hold_off(self, seconds: float) -> None:
        self._next_try = max(self._next_try, self.clock.monotonic() + seconds)


def send_in_order(
    lane: ThrottledWorker, kept: list[str], chunks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Send a task's requests one at a time; yield their ``kept`` columns and their outcomes."""
    batch = None
    try:
        for chunk in chunks:
            outcomes = []
            for request in chunk.to_pylist():
                if request["_batch"] != batch:
                    lane.sender.close()
                    batch = request["_batch"]
                outcomes.append(lane.deliver(request))
            requests = chunk.rename_columns({"body": "request_body"}).select(kept)
            replies = pa.RecordBatch.from_pylist(outcomes, OUTCOME_SCHEMA)
            yield pa.record_batch(
                [*requests.columns, *replies.columns], [*kept, *OUTCOME_SCHEMA.names]
            )
    finally:
        lane.sender.close()


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _build_error_outcome(error: Exception) -> dict[str, Any]:
    return {
        "error": f"{type(error).__name__}: {error}",
        "sent_at": _utc_now(),
        "elapsed_ms": 0,
    }
