"""Tests for worker throttling, using a fake server and a fake clock that advances only on sleep."""

import time
from email.utils import formatdate
from itertools import pairwise
from types import SimpleNamespace

import pytest

from tallybridge.delivery.lanes import ThrottledWorker, Pace
from tallybridge.delivery.senders import HttpSender, Response, Sender

REQUEST = {"method": "POST", "path": "/", "body": "{}"}
ACCEPTED_REPLY = Response(200, "")


class FakeServer(Sender):
    """Fake sender and clock that records attempt times and responds based on the time and prior attempt count."""

    def __init__(self, handler, retries=2):
        self.answer = handler
        self.retries = retries
        self.now = 0.0
        self.tries = []

    def monotonic(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds

    def send(self, request):
        self.tries.append(self.now)
        return self.answer(self.now, len(self.tries) - 1)

    def deliver(self, n_requests, policy=Pace(), n_lanes=1):
        self.lane = ThrottledWorker(self, policy, n_lanes, clock=self)
        outcomes = (self.lane.deliver(REQUEST) for _ in range(n_requests))
        return [
            outcome.get("http_status") or outcome["error"].partition(":")[0]
            for outcome in outcomes
        ]

    def gaps(self):
        return [later - earlier for earlier, later in pairwise(self.tries)]


def refuse(*_):
    raise ConnectionRefusedError


def test_requests_to_healthy_server_are_throttled_only_with_rate_limit():
    unlimited, limited = (FakeServer(lambda *_: ACCEPTED_REPLY) for _ in range(2))
    assert (
        unlimited.deliver(50)
        == limited.deliver(50, Pace(requests_per_second=8), n_lanes=4)
        == [200] * 50
    )
    assert unlimited.now == 0 and limited.gaps() == pytest.approx([0.5] * 49)


def test_worker_respects_retry_after_then_ramps_up_gradually():
    server = FakeServer(
        lambda _, n_prior_attempts: (
            Response(429, "", 7) if n_prior_attempts == 1 else ACCEPTED_REPLY
        )
    )
    assert server.deliver(40) == [200] * 40
    first_delay, retry_delay, *later_delays = server.gaps()
    assert (
        (first_delay, retry_delay) == (0, 7)
        and later_delays == sorted(later_delays, reverse=True)
        and later_delays[0] > 100 * later_delays[-1] > 0
    )


def test_worker_adapts_to_server_rate_limit():
    accepted_times = [-1.0]

    def accept_once_per_second(now, _):
        if now < accepted_times[-1] + 1:
            return Response(429, "")
        accepted_times.append(now)
        return ACCEPTED_REPLY

    server = FakeServer(accept_once_per_second)
    assert server.deliver(200) == [200] * 200
    assert server.now < 2 * 200 and len(server.tries) < 1.4 * 200


@pytest.mark.parametrize(
    "answer", [refuse, lambda *_: Response(502, ""), lambda *_: Response(429, "")]
)
def test_delivery_fails_fast_during_outage_with_outcome_for_every_request(answer):
    server = FakeServer(answer)
    outcomes = server.deliver(10_000)
    assert len(server.tries) < 20 and server.now < 3 * Pace.patience
    assert outcomes[20:] == ["ServerDown"] * 9_980


def test_worker_backs_off_and_recovers_from_short_outage():
    server = FakeServer(lambda now, _: refuse() if now < 30 else ACCEPTED_REPLY)
    outcomes = server.deliver(100)
    assert (
        outcomes[4:] == [200] * 96
        and sum(timestamp < 30 for timestamp in server.tries) == 7
    )


def test_worker_fails_fast_until_long_retry_after_elapses():
    server = FakeServer(
        lambda _, n_prior_attempts: (
            ACCEPTED_REPLY if n_prior_attempts else Response(503, "", 3_600)
        )
    )
    assert server.deliver(3) == [503, "ServerDown", "ServerDown"] and server.now == 0
    server.sleep(3_600)
    assert [server.lane.deliver(REQUEST)["http_status"] for _ in range(3)] == [200] * 3


@pytest.mark.parametrize(
    "answer",
    [lambda *_: Response(409, ""), lambda *_: Response(500, ""), lambda *_: 1 / 0],
)
def test_request_level_errors_are_not_retried_or_treated_as_outage(answer):
    server = FakeServer(answer)
    assert "ServerDown" not in server.deliver(30) and server.tries == [0] * 30


def test_sender_without_retries_sends_each_request_at_most_once():
    server = FakeServer(lambda *_: Response(504, ""), retries=0)
    assert server.deliver(30).count(504) == len(server.tries) < 30


@pytest.mark.parametrize(
    "header, seconds", [(" 12 ", 12), (500, 500), (-500, 0), ("", None), ("soon", None)]
)
def test_retry_after_is_parsed_as_seconds_or_http_date(header, seconds):
    header = (
        header
        if isinstance(header, str)
        else formatdate(time.time() + header, usegmt=True)
    )
    response = SimpleNamespace(
        status=429, read=bytes, getheader={"Retry-After": header}.get
    )
    sender = HttpSender("https://server.invalid")
    sender.connect = lambda: SimpleNamespace(
        request=lambda *_: None, getresponse=lambda: response
    )
    assert sender.send(REQUEST).retry_after == pytest.approx(seconds, abs=3)
