"""Tests for request delivery, using fake senders and connections. No socket is opened.

All addresses, credentials and phone numbers are fictitious.
"""

import io
import json
import logging
import os
import re
import time
from contextlib import redirect_stdout
from datetime import datetime
from types import SimpleNamespace
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark import TaskContext

from tallybridge.delivery import metadata_sync, text_messages
from tallybridge.delivery.dispatch import Courier
from tallybridge.delivery.fetching import IncompleteFetchError, Server
from tallybridge.delivery.lanes import NO_THROTTLING, ThrottledWorker
from tallybridge.delivery.receipt_log import ReceiptLog
from tallybridge.delivery.senders import DryRunSender, HttpSender, Response
from tallybridge.operators import payloads
from tallybridge.operators.conversion import load_reports
from tallybridge.operators.scaling import BROADCAST_LIMIT_SETTING, checkpoint_with_stats
from tallybridge.plans import metadata, publishing
from tallybridge.sources.catalog import Catalog
from tallybridge.sources.table import Table
from tests import tables
from tests.compare import assert_same_rows
from tests.tables import APRIL, MARCH, OK


@pytest.fixture
def wire(tmp_path):
    """Provide a factory for senders that record each request to a file, so tests can inspect what was sent."""
    path = tmp_path / "wire.jsonl"
    path.touch()

    def make_sender(handler=lambda request: Response(200, OK)):
        class RecordingSender(DryRunSender):
            def send(self, request):
                started = time.time()
                try:
                    return handler(request)
                finally:
                    with path.open("a") as file:
                        file.write(
                            json.dumps(
                                request | {"span": [started, time.time()]}, default=str
                            )
                            + "\n"
                        )

        return RecordingSender()

    return SimpleNamespace(
        sender=make_sender,
        sent=lambda: [json.loads(line) for line in path.read_text().splitlines()],
    )


def make_numbered_requests(spark, count):
    return spark.range(count).selectExpr(
        "id", "'POST' AS method", "'/' AS path", "string(id) AS body"
    )


def test_publish_month_writes_receipts_and_summary(spark, worked_example, tmp_path):
    expected = [
        ("ds1", "202304", "Community", 4, 1, 1),
        ("ds2", "202304", "Referrals", 2, 1, 1),
    ]
    for _ in range(2):
        assert_same_rows(
            publishing.publish_month(
                spark, worked_example, APRIL, output=str(tmp_path)
            ),
            expected,
        )
    receipts = ReceiptLog(spark, f"{tmp_path}/receipts").read()
    assert receipts.count() == receipts.select("receipt_id").distinct().count() == 8
    assert {row.org_unit for row in receipts.filter("error IS NOT NULL").collect()} == {
        "dist1"
    }
    assert Table(
        spark, f"{tmp_path}/summaries", "period", "json"
    ).read().first().message == (
        "*Uploaded results for `2023-04-01`*\n\n\n"
        "Community\n\t•\tSuccess: 1\n\t•\tError: 1\n\nReferrals\n\t•\tSuccess: 1\n\t•\tError: 1\n"
    )


def test_reading_receipts_does_not_resend_requests(spark, worked_example, wire):
    result = publishing.deliver_payloads(
        spark, worked_example, APRIL, courier=Courier(wire.sender())
    )
    assert result.count() == len(result.collect()) == len(wire.sent()) == 4


def test_max_in_flight_limits_concurrency(spark, tmp_path, wire):
    dispatcher = Courier(
        wire.sender(lambda request: time.sleep(0.05) or Response(200, OK)),
        max_in_flight=2,
    )
    dispatcher.deliver(
        make_numbered_requests(spark, 40), ReceiptLog(spark, f"{tmp_path}/log"), ["id"]
    )
    spans = [request["span"] for request in wire.sent()]
    assert (
        max(
            sum(start <= timestamp < end for start, end in spans)
            for timestamp, _ in spans
        )
        <= 2
    )


def test_task_retry_resends_requests_without_duplicating_receipts(
    spark, tmp_path, wire
):
    def crash_on_first_attempt(request):
        if request["id"] == 7 and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return Response(200, OK)

    dispatcher = Courier(wire.sender(crash_on_first_attempt))
    receipts = dispatcher.deliver(
        make_numbered_requests(spark, 10),
        ReceiptLog(spark, f"{tmp_path}/log"),
        ["path"],
        ["id"],
    )
    assert [request["id"] for request in wire.sent()] == [*range(7), *range(10)]
    assert sorted(row.id for row in receipts.collect()) == list(range(10))


def test_large_delivery_commits_receipts_in_batches(spark, tmp_path, wire):
    log = ReceiptLog(spark, f"{tmp_path}/log")
    receipts = Courier(wire.sender(), 2, requests_per_commit=20).deliver(
        make_numbered_requests(spark, 50), log, ["id"]
    )
    assert sorted(request["id"] for request in wire.sent()) == list(range(50))
    assert receipts.select("receipt_id").distinct().count() == 50
    assert len(list(tmp_path.glob("log/entry=*"))) == 3


def test_resume_skips_accepted_payloads_despite_future_dated_receipts(
    spark, tmp_path, wire
):
    example = tables.make_worked_example()
    example["upload_receipts"][1]["sent_at"] = datetime(2999, 1, 1)
    data_dir = tables.write(tmp_path, example)
    dispatcher = Courier(wire.sender())
    first_run = publishing.resume_delivery(spark, data_dir, str(tmp_path), dispatcher)
    assert_same_rows(
        first_run.select("org_unit", "period", "reason", "earlier_attempts"),
        [
            ("ward2", "202304", "failed", 1),
            ("dist1", "202304", "never_sent", 0),
            ("ward1", "202303", "never_sent", 0),
        ],
    )
    assert publishing.resume_delivery(
        spark, data_dir, str(tmp_path), dispatcher
    ).isEmpty()
    assert len(wire.sent()) == 3


def test_dry_run_cannot_suppress_real_delivery(spark, worked_example, tmp_path, wire):
    real_sender = wire.sender()
    real_sender.rehearses = False
    assert (
        publishing.resume_delivery(spark, worked_example, f"{tmp_path}/trial").count()
        == 3
    )
    with pytest.raises(ValueError, match="log of rehearsals"):
        publishing.resume_delivery(
            spark, worked_example, f"{tmp_path}/trial", Courier(real_sender)
        )
    assert (
        publishing.resume_delivery(
            spark, worked_example, f"{tmp_path}/real", Courier(real_sender)
        ).count()
        == 3
    )
    with pytest.raises(ValueError, match="log of real deliveries"):
        publishing.resume_delivery(spark, worked_example, f"{tmp_path}/real")


def test_builds_payloads_only_for_pending_keys(any_session, small_data):
    reports = load_reports(Catalog(any_session, small_data), [APRIL])
    pending_keys = checkpoint_with_stats(
        payloads.get_payload_keys(reports).filter("hash(data_set, org_unit) % 3 = 0")
    )
    expected = payloads.payloads(reports).join(
        pending_keys.rows, pending_keys.rows.columns
    )
    assert pending_keys.n_rows > 10
    assert_same_rows(payloads.build_payloads_for_keys(reports, pending_keys), expected)


def test_metadata_sync_runs_phases_in_order_and_reports_failures(
    spark, worked_example, tmp_path, wire, caplog
):
    dispatcher = Courier(
        wire.sender(
            lambda request: Response(
                409 if request["path"].endswith("el2") else 204, ""
            )
        )
    )
    with caplog.at_level(logging.WARNING):
        receipts = metadata_sync.sync(
            Catalog(spark, worked_example), str(tmp_path), dispatcher
        )
    sent = wire.sent()
    assert [request["phase"] for request in sent] == [
        1,
        2,
        2,
        2,
        2,
        2,
        3,
    ] and receipts.count() == 7
    assert json.loads(sent[0]["body"])["dataElements"] == [
        {
            "name": "Minutes",
            "shortName": "Min",
            "description": "",
            "id": "el2",
            "valueType": "INTEGER",
        },
        {
            "name": "Referred",
            "shortName": "",
            "description": "",
            "id": "el3",
            "valueType": "INTEGER",
        },
    ]
    (dataset,) = json.loads(sent[-1]["body"])["dataSets"]
    assert [element["dataElement"]["id"] for element in dataset["dataSetElements"]] == [
        "el1",
        "el2",
        "el5",
    ]
    assert "HTTP status 409" in caplog.text and "HTTP status 204" not in caplog.text
    assert_same_rows(
        Table(spark, f"{tmp_path}/unusable_datasets").read(), [("ds2", "missing")]
    )


def test_bundles_stay_within_size_limit(spark):
    documents = [
        (f"d{size}", json.dumps({"name": "é" * size}, ensure_ascii=False))
        for size in range(0, 480, 7)
    ] * 2
    requests = metadata_sync.bundles(
        spark.createDataFrame(documents, "target_id STRING, body STRING"),
        "dataSets",
        1000,
    )
    bodies = [row.body for row in requests.collect()]
    assert max(len(body.encode()) for body in bodies) <= 1000 and len(bodies) < len(
        documents
    )
    sizes = [
        len(document["name"])
        for body in bodies
        for document in json.loads(body)["dataSets"]
    ]
    assert sorted(sizes) == sorted([*range(0, 480, 7)] * 2)


def test_size_limit_applies_only_to_metadata_requests(
    spark, worked_example, tmp_path, wire, monkeypatch
):
    oversized_request = {"body": "x" * (metadata_sync.MAX_BODY_BYTES + 1)}
    assert (
        ThrottledWorker(
            DryRunSender(), NO_THROTTLING, max_body_bytes=Courier().max_body_bytes
        ).deliver(oversized_request)["http_status"]
        == 200
    )
    monkeypatch.setattr(metadata_sync, "MAX_BODY_BYTES", 3)
    receipts = metadata_sync.sync(
        Catalog(spark, worked_example), str(tmp_path), Courier(wire.sender())
    ).collect()
    assert (
        len(receipts) == 7
        and all("not sent" in row.error for row in receipts)
        and wire.sent() == []
    )


@pytest.mark.parametrize(
    "steps", [["publish", "resume"], ["resume", "publish", "resume"]]
)
def test_resume_after_publish_uses_both_receipt_logs(
    spark, worked_example, tmp_path, steps
):
    resumed = []
    for step in steps:
        if step == "publish":
            publishing.publish_month(
                spark, worked_example, MARCH, output=str(tmp_path), courier=Courier()
            )
        else:
            resumed += publishing.resume_delivery(
                spark, worked_example, str(tmp_path)
            ).collect()
    expected = [("ward2", "202304", 1), ("dist1", "202304", 0)] + [
        ("ward1", "202303", 0)
    ] * (steps[0] == "resume")
    assert_same_rows(
        [(row.org_unit, row.period, row.earlier_attempts) for row in resumed], expected
    )
    ids = [
        row.receipt_id
        for row in ReceiptLog(spark, f"{tmp_path}/receipts").read().collect()
    ]
    assert len(ids) == len(set(ids)) == 4 + len(expected)


@pytest.mark.parametrize("broadcast_bytes", ["256m", "-1"])
def test_request_bodies_are_shuffled_once(
    spark, small_data, monkeypatch, broadcast_bytes
):
    session = spark.newSession()
    plans = []
    original_append = ReceiptLog.append
    session.conf.set(BROADCAST_LIMIT_SETTING, broadcast_bytes)

    def capture_plan_and_append(log, rows, next_id):
        with redirect_stdout(io.StringIO()) as plan:
            rows.explain("formatted")
        plans.append(plan.getvalue())
        return original_append(log, rows, next_id)

    monkeypatch.setattr(ReceiptLog, "append", capture_plan_and_append)
    publishing.deliver_payloads(session, small_data)
    assert "StructsToJson" in plans[0] or "to_json" in plans[0]
    assert len(re.findall(r"\) Exchange\nInput .*\bbody#", plans[0])) == 1


def make_fake_server(lost_page=None):
    """Return a request handler simulating a server whose metadata changed after the worked example was exported."""
    example = tables.make_worked_example()
    wards = [unit for unit in example["org_units"] if unit["level"] == 8]
    resources = {
        "organisationUnits": [
            unit | {"id": f"new-{unit['org_unit']}"} for unit in wards
        ],
        "categoryOptionCombos": [{"id": "new-combo", "displayName": "default"}],
        "categoryCombos": [{"id": "new-cadre", "name": "Cadre"}],
    }

    def handle_request(request):
        url = urlsplit(request["path"])
        resource = url.path.removeprefix("/api/")
        page = int(parse_qs(url.query).get("page", [0])[0])
        if request["method"] != "GET":
            return Response(200, OK)
        if resource in resources:
            pager = {
                "total": len(resources[resource]),
                "pageCount": len(resources[resource]),
            }
            body = json.dumps(
                {"pager": pager, resource: [resources[resource][page - 1]]}
            )
            return Response(503 if page == lost_page else 200, body)
        return (
            Response(200, '{"id":"ds1","edited":1e400}')
            if resource == "dataSets/ds1"
            else Response(500, "{}")
        )

    return handle_request


def test_fetches_lookups_from_server_and_rejects_incomplete_results(
    spark, worked_example, wire
):
    client = Server(spark, Courier(wire.sender(make_fake_server())), page_size=1)
    payloads_df = publishing.build_payloads(
        spark, client.with_lookups(Catalog(spark, worked_example))
    )
    assert_same_rows(
        payloads_df.select("org_unit", "period"),
        [("new-ward1", "202303"), ("new-ward2", "202304")],
    )
    for page in (1, 2):
        with pytest.raises(IncompleteFetchError):
            Server(
                spark,
                Courier(wire.sender(make_fake_server(lost_page=page))),
                page_size=1,
            ).org_units()


def test_datasets_are_fetched_immediately_before_update(
    spark, worked_example, tmp_path, wire
):
    dispatcher = Courier(wire.sender(make_fake_server()))
    metadata_sync.sync(
        Catalog(spark, worked_example),
        str(tmp_path),
        dispatcher,
        Server(spark, dispatcher),
    )
    sent = wire.sent()
    assert [request["method"] for request in sent] == [
        "GET",
        "POST",
        *["PATCH"] * 5,
        "GET",
        "GET",
        "POST",
    ]
    assert '"edited":1e400' in sent[-1]["body"] and any(
        "new-cadre" in request["body"] for request in sent[2:7]
    )
    assert_same_rows(
        Table(spark, f"{tmp_path}/unusable_datasets").read(), [("ds2", "unreadable")]
    )


def test_seeding_sends_items_in_dependency_order(spark, odd_data, wire):
    items = metadata.seed_empty_server(
        spark, odd_data, courier=Courier(wire.sender())
    ).collect()
    loaded_at, n_sent = {}, 0
    for request in wire.sent():
        ((resource, documents),) = json.loads(request["body"]).items()
        assert request["path"] == (
            "/api/dataValueSets" if resource == "dataValues" else "/api/metadata"
        )
        for document in documents:
            dependencies = [
                document.get(name)
                for name in ("orgUnit", "dataElement", "categoryOptionCombo")
            ]
            dependencies.append(document.get("parent", {}).get("id"))
            assert all(
                loaded_at[dependency] <= request["span"][0]
                for dependency in dependencies
                if dependency
            )
            loaded_at[document.get("id")], n_sent = request["span"][1], n_sent + 1
    assert n_sent == sum(item.wave is not None for item in items)
    waves = {item.item_id: item.wave for item in items if item.kind != "value"}
    expected = {
        "root": 1,
        "w1": 5,
        "w7": None,
        "self": None,
        "stray": None,
        "e1": 2,
        "e4": None,
        "s1": None,
        "s2": 1,
    }
    assert expected.items() <= waves.items()


def test_seeding_aborts_after_rejected_wave(spark, odd_data, wire):
    with pytest.raises(RuntimeError, match="Wave 1"):
        metadata.seed_empty_server(
            spark,
            odd_data,
            courier=Courier(wire.sender(lambda request: Response(409, ""))),
        )
    assert {request["wave"] for request in wire.sent()} == {"1"}


class ScriptedConnection:
    """Fake HTTP connection that replays the given status codes and exceptions in order."""

    def __init__(self, *outcomes):
        self.outcomes, self.requests = list(outcomes), []

    def request(self, *args):
        self.requests.append(args)

    def getresponse(self):
        outcome = self.outcomes.pop(0)
        if isinstance(outcome, Exception):
            raise outcome
        return SimpleNamespace(
            status=outcome, read=lambda: b"caf\xc3\xa9", getheader={}.get
        )

    def close(self):
        pass


@pytest.mark.parametrize(
    "outcomes, expected",
    [
        ([409], {"http_status": 409, "body": "café"}),
        ([TimeoutError(), 503, 200], {"http_status": 200}),
        ([503, 503, 503], {"http_status": 503}),
        ([OSError(), OSError(), OSError("down")], {"error": "OSError: down"}),
    ],
)
def test_http_retries_only_transient_failures(outcomes, expected):
    connection = ScriptedConnection(*outcomes)
    sender = HttpSender(
        "https://server.invalid/base/", {"Authorization": "made-up"}, pause=0
    )
    sender.connect = lambda: connection
    outcome = ThrottledWorker(sender, NO_THROTTLING).deliver(
        {"method": "POST", "path": "/api/x?set=a b", "body": "é"}
    )
    assert expected.items() <= outcome.items()
    headers = {"Content-Type": "application/json", "Authorization": "made-up"}
    assert connection.requests == [
        ("POST", "/base/api/x?set=a%20b", "é".encode(), headers)
    ] * len(outcomes)


@pytest.mark.parametrize(
    "address",
    ["server.invalid", "ftp://server.invalid", "https://user:secret@server.invalid"],
)
def test_http_sender_rejects_invalid_urls(address):
    with pytest.raises(ValueError):
        HttpSender(address)


def test_text_messages_are_deduplicated_and_failures_are_retried(spark, tmp_path, wire):
    (tmp_path / "list.csv").write_text(
        'name,message,phone\nA,"Hi,\nall",0700 000-001\nA,"Hi,\nall",00999700000001\n'
        "B,Hi,+999700000002\nC,Hi,12\nD, ,0700000003\n"
    )
    messages = text_messages.read_messages(spark, f"{tmp_path}/list.csv")
    log = ReceiptLog(spark, f"{tmp_path}/log")
    rejected = [("12", "Hi", 1, "bad_number"), ("+999700000003", " ", 1, "no_text")]

    flaky_dispatcher = Courier(
        wire.sender(
            lambda request: Response(500 if request["phone"].endswith("2") else 201, "")
        )
    )
    expected = [
        ("+999700000001", "Hi,\nall", 2, "sent"),
        ("+999700000002", "Hi", 1, "failed"),
    ]
    assert_same_rows(
        text_messages.send_messages(messages, 999, flaky_dispatcher, log),
        expected + rejected,
    )
    expected = [
        ("+999700000001", "Hi,\nall", 2, "already_sent"),
        ("+999700000002", "Hi", 1, "sent"),
    ]
    assert_same_rows(
        text_messages.send_messages(messages, 999, Courier(wire.sender()), log),
        expected + rejected,
    )
    assert len(wire.sent()) == 3
