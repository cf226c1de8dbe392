"""Transports for sending requests to the server.

This module is shipped to the executors along with the sender, so it must not import the rest
of the library.
"""

from __future__ import annotations

import http.client
import time
from collections.abc import Mapping
from email.utils import mktime_tz, parsedate_tz
from typing import Any, NamedTuple
from urllib.parse import quote, urlsplit

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct

Request = Mapping[str, Any]

# Exceptions that indicate an unreachable server, as opposed to a problem with a single request.
CONNECTION_ERRORS = (OSError, http.client.HTTPException)


class Response(NamedTuple):
    """A server response. ``retry_after`` is the delay in seconds that the server requests before a retry."""

    http_status: int | None
    body: str | None
    retry_after: float | None = None


class Sender:
    """Base class for request transports. Each task uses its own copy of the sender."""

    # Whether receipts also store the request body, as request_body.
    keeps_requests = False
    # Whether this is a dry-run sender. Such a sender is not throttled, and cannot share a log with a real one.
    rehearses = False
    # Maximum number of retries for transient failures, and the initial backoff in seconds.
    retries, pause = 0, 1.0

    def prepare(self, requests: DataFrame) -> DataFrame:
        """Add any columns that :meth:`send` needs. Their names must start with an underscore."""
        return requests

    def send(self, request: Request) -> Response:
        """Send the request's ``body`` to its ``path`` using its ``method``. Raise if there is no response."""
        raise NotImplementedError

    def close(self) -> None:
        """Release any resources opened for a batch of requests."""


class HttpSender(Sender):
    """Sends JSON over HTTP, using one connection per batch.

    Connection errors and overload responses are retried with exponential backoff. This is safe
    for uploads and metadata, which are idempotent; use ``retries=0`` for requests that are not.
    """

    def __init__(
        self,
        base_url: str,
        headers: Mapping[str, str] | None = None,
        timeout: float = 300.0,
        retries: int = 2,
        pause: float = 1.0,
    ):
        self.url = urlsplit(base_url)
        if self.url.scheme not in ("http", "https") or not self.url.hostname:
            raise ValueError("The server's address must be an http or https URL")
        if self.url.username:
            raise ValueError(
                "Pass credentials as an Authorization header, not in the URL"
            )
        self.headers = {"Content-Type": "application/json", **(headers or {})}
        self.timeout = timeout
        self.retries = retries
        self.pause = pause
        self._connection = None

    def connect(self) -> http.client.HTTPConnection:
        connection_cls = (
            http.client.HTTPSConnection
            if self.url.scheme == "https"
            else http.client.HTTPConnection
        )
        return connection_cls(self.url.hostname, self.url.port, timeout=self.timeout)

    def send(self, request: Request) -> Response:
        self._connection = self._connection or self.connect()
        target = self.url.path.rstrip("/") + quote(request["path"], safe="/?=&,:")
        if self.url.query:
            target += ("&" if "?" in target else "?") + self.url.query
        body = None if request["body"] is None else request["body"].encode()
        self._connection.request(request["method"], target, body, self.headers)
        response = self._connection.getresponse()
        text = response.read().decode(errors="replace")
        return Response(
            response.status,
            text,
            _parse_retry_after(response.getheader("Retry-After", "").strip()),
        )

    def close(self) -> None:
        if self._connection is not None:
            self._connection.close()
            self._connection = None


def _parse_retry_after(retry_after: str) -> float | None:
    """Parse a ``Retry-After`` header (seconds or a date) into seconds. Return None for anything else."""
    if retry_after.isdecimal():
        return float(retry_after)
    try:
        return max(mktime_tz(parsedate_tz(retry_after)) - time.time(), 0.0)
    except (TypeError, ValueError, OverflowError):
        return None


class DryRunSender(Sender):
    """Returns success without sending anything, and records the requests for inspection."""

    keeps_requests = rehearses = True

    def send(self, request: Request) -> Response:
        return Response(200, '{"status":"OK"}')


class ReplaySender(Sender):
    """Simulates an upload by replaying the latest logged response for each payload."""

    keeps_requests = rehearses = True
    PAYLOAD = ["data_set", "org_unit", "period"]

    def __init__(self, receipts: DataFrame):
        self.receipts = receipts

    def __getstate__(self) -> dict:
        """Exclude the receipts from pickling; :meth:`prepare` has already joined their responses to the requests."""
        return {}

    def prepare(self, requests: DataFrame) -> DataFrame:
        if not set(self.PAYLOAD) <= set(requests.columns):
            return requests
        latest_response = max_by(
            struct("http_status", "body", "error"), "receipt_id"
        ).alias("_recorded")
        return requests.join(
            self.receipts.groupBy(self.PAYLOAD).agg(latest_response),
            self.PAYLOAD,
            "left",
        )

    def send(self, request: Request) -> Response:
        recorded = request.get("_recorded") or {}
        response = Response(recorded.get("http_status"), recorded.get("body"))
        if response == Response(None, None):
            raise ConnectionError(recorded.get("error") or "no reply was recorded")
        return response
