"""Tests for exact WARC round trips and for third-party or corrupt archives, using synthetic input."""

import base64
import gzip
import hashlib
import zlib
from pathlib import Path

from tallybridge.llm import warc
from tests.compare import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(record_id, block):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:x:{record_id}>\r\nX-Note: one\r\n two\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_pages_round_trip_and_duplicates_become_revisits_of_last_copy(
    any_session, tmp_path
):
    warc_like = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né🙂"
    rows = [
        (1, "http://a.example/é x\r\nWARC-Type: no", warc_like),
        *[(2, None, warc_like)] * 2,
        (None, "", warc_like),
    ]
    rows += [
        (3, "u", None),
        (4, "u", ""),
        (5, "u", "ab"),
        (6, "u", "ab"),
        (-7, "u", "<p>" * 1_000_000),
    ]
    pages = (
        any_session.createDataFrame(rows, PAGES_SCHEMA)
        .selectExpr("*", "1 AS payload", "2 AS original")
        .coalesce(2)
    )
    raw_archives = warc.write_pages(
        pages, f"file://{tmp_path}/first", min_revisit_bytes=3, archive_bytes=600
    )
    records = warc.read_records(
        warc.read_index(warc.normalise_archives(raw_archives, f"{tmp_path}/second"))
    ).collect()

    payloads = [
        row.payload.decode()
        for row in records
        if row.headers["warc-type"] == "response"
    ]
    assert sorted(payloads) == sorted(
        html or "" for page_id, _, html in rows if page_id != 1
    )
    (revisit,) = (row for row in records if row.headers["warc-type"] == "revisit")
    assert revisit.headers["warc-refers-to"] == f"<{warc.PAGE_URN}2>"
    assert (
        revisit.headers["warc-target-uri"]
        == "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20no"
    )
    assert (revisit.payload, revisit.http_headers["content-length"]) == (
        b"",
        str(len(warc_like.encode())),
    )
    assert all(row.is_intact is (None if row is revisit else True) for row in records)


def test_payloads_are_verified_against_declared_digests(spark, tmp_path):
    sha1, sha256 = (
        base64.b32encode(hashlib.new(algo, b"body").digest()).decode()
        for algo in ("sha1", "sha256")
    )
    expected = {
        f"sha1:{sha1}": True,
        f"SHA-256:{sha256.rstrip('=')}": True,
        f"md5:{hashlib.md5(b'body').hexdigest()}": True,
        f"sha1:{hashlib.sha1(b'other').hexdigest()}": False,
        "unheard-of:1234": None,
    }
    records = (
        f"WARC/1.1\r\nWARC-Payload-Digest: {digest}\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
        for digest in expected
    )
    (tmp_path / "archive").write_bytes(gzip.compress("".join(records).encode()))
    manifest = warc.normalise_archives(
        spark.createDataFrame([(f"{tmp_path}/archive",)], "path string"),
        f"{tmp_path}/out",
    )
    records_df = warc.read_records(warc.read_index(manifest))
    assert_same_rows(
        records_df.selectExpr(
            "headers['warc-payload-digest']", "is_intact", "payload_sha1"
        ),
        [(*outcome, sha1) for outcome in expected.items()],
    )


def test_normalise_writes_one_gzip_member_per_record_and_reports_corruption(
    spark, tmp_path
):
    records = [make_warc_record(i, bytes(range(256)) * i) for i in range(20)]
    warc_bytes = b"".join(records)
    archives = {
        "monolith": (gzip.compress(warc_bytes), 20, False),
        "cut-anywhere": (
            gzip.compress(warc_bytes[:1000]) + gzip.compress(warc_bytes[1000:]),
            20,
            False,
        ),
        "empty": (b"", 0, False),
        "short-record": (gzip.compress(warc_bytes[:-100]), 19, True),
        "junk-after": (gzip.compress(records[0] + b"junk"), 1, True),
        "not-gzip": (warc_bytes, 0, True),
    }
    for name, (content, _, _) in archives.items():
        (tmp_path / name).write_bytes(content)
    paths = spark.createDataFrame(
        [(str(tmp_path / name),) for name in [*archives, "empty"]] + [(None,)],
        "path string",
    )
    manifest = warc.normalise_archives(paths, f"{tmp_path}/out")
    assert_same_rows(
        [
            (Path(row.origin).name, row.n_records, bool(row.error))
            for row in manifest.collect()
        ],
        [
            (name, n_records, is_corrupt)
            for name, (_, n_records, is_corrupt) in archives.items()
        ],
    )

    index = warc.read_index(manifest)
    assert index.count() == 60
    for entry in index.collect():
        decompressor = zlib.decompressobj(31)
        member = Path(entry.path).read_bytes()[
            entry.offset : entry.offset + entry.length
        ]
        assert decompressor.decompress(member) == records[int(entry.record_id[7:-1])]
        assert decompressor.eof and not decompressor.unused_data
    fetched = warc.read_records(index.filter("record_id = '<urn:x:19>'")).collect()
    assert [(row.headers["x-note"], row.payload) for row in fetched] == [
        ("one two", bytes(range(256)) * 19)
    ] * 2
