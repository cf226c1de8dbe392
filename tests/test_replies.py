"""Fuzz tests comparing reply parsing with Python's JSON parser on synthetic, randomly corrupted replies."""

import json
import random

import pytest
from pyspark.sql.functions import isnotnull

from tallybridge.functions.documents import json_object_to_map
from tallybridge.operators import receipts
from tests.compare import assert_same_rows

VALID_REPLIES = [
    '{"status":"OK","response":{"status":"SUCCESS",'
    '"importCount":{"imported":10,"updated":0,"ignored":203},"conflicts":[]}}',
    '{"status":"OK","response":{"importCount":{"imported":11,"updated":0,"ignored":-2},"conflicts":[{"a":"b"}]}}',
    '{"response":{"importCount":{"imported":1}},"id":["x",{}],"status":"OK"}',
    '{"status":"OK","response":{"a":1,"a":2,"importCount":{"imported":5,"imported":6,"updated":[]}}}',
    '{"id":"x","response":[true,null],"status":{"a":[1]}}',
]


@pytest.fixture(scope="module")
def bodies():
    rng = random.Random(0)

    def corrupt(text):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + rng.choice(["", *'{}[]",:\\ 1.e'])
                + text[pos + rng.randint(0, 2) :]
            )
        return text

    truncated = [
        text[:length] for text in VALID_REPLIES for length in range(len(text) + 1)
    ]
    return truncated + [corrupt(text) for text in VALID_REPLIES * 10_000]


def parse_json_object(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def member(value, expected_type, *path):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value if type(value) is expected_type else None


def test_parsing_corrupted_replies_matches_strict_json_parser(spark, bodies):
    receipts_df = spark.createDataFrame(
        [(body, 200, body) for body in set(bodies)],
        "receipt_id STRING, http_status INT, body STRING",
    )
    expected = []
    for body in set(bodies):
        reply = parse_json_object(body)
        status = member(reply, str, "status")
        counts = [
            member(reply, int, "response", "importCount", name)
            for name in ("imported", "updated", "ignored")
        ]
        expected.append((body, 200, reply is not None, status, status == "OK", *counts))
    assert_same_rows(
        receipts.outcomes(receipts_df).select("receipt_id", "ok"),
        [(row[0], row[4]) for row in expected],
    )
    assert_same_rows(
        receipts_df.select("body", isnotnull(json_object_to_map("body"))),
        [(row[0], row[2]) for row in expected],
    )
    assert_same_rows(receipts.parse_replies(receipts_df), expected)
