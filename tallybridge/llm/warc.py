"""Write WARC archives, make monolithic gzip files seekable, and read records by index.

An archive compressed as a single gzip stream is not splittable, so one task must read it sequentially.
Normalisation decompresses it once, rewrites each record as a separate gzip member, and stores the
offsets in a sidecar index. This allows parallel random access to the records.

Tasks write to hidden temporary files on shared storage and rename them on completion. Each job then
writes a manifest of its output, so files left by failed or retried tasks are never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import posixpath
import string
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from tallybridge.llm.frames import get_shuffle_partitions
from tallybridge.operators.scaling import lookup_join

PAGE_URN = "urn:tallybridge:page:"

# WARC 1.1 profile for a revisit record whose payload is identical to another record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_CHUNK_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_BYTES_PER_TASK = 128 << 20
_BATCH_ROWS = 10_000

_ARCHIVE_SCHEMA = pa.schema({"path": pa.string(), "n_records": pa.int64()})
_NORMALISED_SCHEMA = pa.schema(
    [*_ARCHIVE_SCHEMA, ("origin", pa.string()), ("error", pa.string())]
)
_LOCATION_SCHEMA = pa.schema(
    {"path": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_INDEXED_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
}
_INDEX_SCHEMA = pa.schema(
    [*_LOCATION_SCHEMA, *((name, pa.string()) for name in _INDEXED_HEADERS)]
)
_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_PAYLOAD_SCHEMA = pa.schema(
    {"payload": pa.binary(), "payload_sha1": pa.string(), "is_intact": pa.bool_()}
)
_RECORD_SCHEMA = pa.schema(
    [
        *_LOCATION_SCHEMA,
        ("headers", _HEADERS_TYPE),
        ("http_headers", _HEADERS_TYPE),
        *_PAYLOAD_SCHEMA,
    ]
)


def write_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to monolithic gzip archives in a new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id
    is written as a response record and the rest as revisit records. Archives roll over at
    ``archive_bytes`` (uncompressed). Returns the manifest, with each archive's ``path`` and ``n_records``.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and characters not allowed in
    a header are percent-encoded. A page with a null id is written as a response and never referenced.
    Duplicate rows each get a record, and no revisit refers to its own id. Other columns are ignored.
    Empty input produces no archives.
    """
    payloads = pages.selectExpr(
        "bigint(page_id)",
        "string(url)",
        "binary(coalesce(string(html), '')) AS payload",
    )
    payloads = payloads.toDF("page_id", "url", "payload").withColumn(
        "content", unhex(sha2("payload", 256))
    )
    originals = (
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.min("page_id").alias("least"))
        .where("least < original")
    )
    records = lookup_join(
        payloads, originals.drop("least"), ["content"], "left"
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        "IF(page_id < original, original, NULL) AS refers_to",
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_archives, folder, archive_bytes, date)
    return _write_manifest(
        records.mapInArrow(write_partition, from_arrow_schema(_ARCHIVE_SCHEMA)), folder
    )


def normalise_archives(
    archives: DataFrame, folder: str, compression_level: int = 3
) -> DataFrame:
    """Rewrite the archive at each ``path`` to a new folder, with one gzip member per record and an index.

    Record bytes are preserved regardless of the source's member boundaries, and only one record is held
    in memory at a time. The index is written to ``<path>.idx`` as JSON Lines. Returns the manifest:
    ``path``, ``n_records``, ``origin`` and ``error``. For a corrupt archive, ``error`` says why reading
    stopped, and the records read up to that point are kept. Null and duplicate paths are skipped.
    """
    paths = archives.select("path").dropna().distinct()

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (source_path,) in _iter_rows(batches):
            yield pa.RecordBatch.from_pylist(
                [_normalise_file(source_path, folder, compression_level)],
                _NORMALISED_SCHEMA,
            )

    partitioned_paths = paths.repartition(max(paths.count(), 1))
    return _write_manifest(
        partitioned_paths.mapInArrow(
            normalise_partition, from_arrow_schema(_NORMALISED_SCHEMA)
        ),
        folder,
    )


def read_index(archives: DataFrame) -> DataFrame:
    """Read ``path``, ``offset``, ``length``, ``record_id``, ``record_type`` and ``url`` for each normalised record."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (path,) in _iter_rows(batches):
            with io.BufferedReader(_open_input_file(f"{path}.idx")) as lines:
                while entries := [
                    json.loads(line) | {"path": path}
                    for line in islice(lines, _BATCH_ROWS)
                ]:
                    yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)

    return archives.select("path").mapInArrow(
        read_partition, from_arrow_schema(_INDEX_SCHEMA)
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the records listed in ``index``, range-partitioned evenly regardless of archive size.

    Returns the location columns, ``headers`` and ``http_headers`` (with lowercase names), and ``payload``:
    the HTTP body, or the whole content block for a non-HTTP record. ``payload_sha1`` is the base32 digest
    of the payload as read, and ``is_intact`` says whether the payload matches the record's declared digest.
    It is null for revisit records and when the digest is missing or uses an unsupported algorithm.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, n_bytes = [], 0
        for path, locations in groupby(
            _iter_rows(batches), lambda location: location[0]
        ):
            with _open_input_file(path) as archive:
                for _, offset, length in locations:
                    record = zlib.decompress(
                        archive.read_at(length, offset), _GZIP_WBITS
                    )
                    records.append(
                        {"path": path, "offset": offset, "length": length}
                        | _parse_record(record)
                    )
                    if (n_bytes := n_bytes + len(record)) >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                        records, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    # Size partitions by record bytes. By default, Spark would size them by the index rows instead.
    total_bytes = index.agg(F.sum("length")).first()[0] or 0
    n_partitions = max(
        total_bytes // _BYTES_PER_TASK + 1, get_shuffle_partitions(index.sparkSession)
    )
    partitioned_index = index.select(_LOCATION_SCHEMA.names).repartitionByRange(
        n_partitions, "path", "offset"
    )
    return partitioned_index.sortWithinPartitions("path", "offset").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _write_manifest(manifest: DataFrame, folder: str) -> DataFrame:
    manifest.write.parquet(f"{folder}/manifest")
    return manifest.sparkSession.read.schema(manifest.schema).parquet(
        f"{folder}/manifest"
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow filesystem and path."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), uri.removeprefix("file:").removeprefix("//")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _open_input_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_file(path)


@contextmanager
def _atomic_write(uri: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``uri`` on success."""
    filesystem, path = _resolve_uri(uri)
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(posixpath.dirname(path))
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as out:
        yield out
    filesystem.move(temp_path, path)


def _write_archives(
    folder: str, archive_bytes: int, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (_build_page_record(date, *page) for page in _iter_rows(batches))
    for first_record in records:
        path = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz"
        n_records = 0
        n_bytes = 0
        compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WBITS)
        with _atomic_write(path) as out:
            for record in chain([first_record], records):
                out.write(compressor.compress(record))
                n_records, n_bytes = n_records + 1, n_bytes + len(record)
                if n_bytes >= archive_bytes:
                    break
            out.write(compressor.flush())
        yield pa.RecordBatch.from_pylist(
            [{"path": path, "n_records": n_records}], _ARCHIVE_SCHEMA
        )


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
) -> bytes:
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _BLANK_LINE + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": (
            f"<{uuid.uuid4().urn}>" if page_id is None else f"<{PAGE_URN}{page_id}>"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{_sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": f"<{PAGE_URN}{refers_to}>",
        }
    warc_header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return b"".join([warc_header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _normalise_file(source_path: str, folder: str, compression_level: int) -> dict:
    stem = posixpath.basename(source_path).removesuffix(".gz").removesuffix(".warc")
    path = (
        f"{folder}/{stem}-{hashlib.sha1(source_path.encode()).hexdigest()[:16]}.warc.gz"
    )
    manifest_row = {"path": path, "origin": source_path, "n_records": 0}
    offset = 0
    with (
        _open_input_file(source_path) as source,
        _atomic_write(f"{path}.idx") as index,
        _atomic_write(path) as out,
    ):
        try:
            for headers, member in _iter_gzip_members(
                gzip.GzipFile(fileobj=source, mode="rb"), compression_level
            ):
                entry = {
                    column: headers.get(name)
                    for column, name in _INDEXED_HEADERS.items()
                }
                index.write(
                    json.dumps(
                        {"offset": offset, "length": len(member)} | entry
                    ).encode()
                    + b"\n"
                )
                offset += out.write(member)
                manifest_row["n_records"] += 1
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as exc:
            manifest_row["error"] = f"{type(exc).__name__}: {exc}"
    return manifest_row


def _iter_gzip_members(
    stream: BinaryIO, compression_level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Read a decompressed WARC stream and yield each record's headers and its bytes as a gzip member."""
    while line := stream.readline(_CHUNK_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"A record cannot begin with {line[:20]!r}")
        raw_headers = bytearray(line)
        while line.strip(b"\r\n"):
            raw_headers += (line := stream.readline(_CHUNK_BYTES))
        headers = _parse_headers(raw_headers)
        if not headers.get("content-length", "").isdecimal():
            raise ValueError("A record has no valid Content-Length")
        compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
        parts = [compressor.compress(raw_headers)]
        remaining = int(headers["content-length"])
        while remaining:
            if not (chunk := stream.read(min(remaining, _CHUNK_BYTES))):
                raise EOFError("The archive ends inside a record")
            parts.append(compressor.compress(chunk))
            remaining -= len(chunk)
        yield headers, b"".join(
            [*parts, compressor.compress(_BLANK_LINE), compressor.flush()]
        )


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse the header fields after the start line, unfolding continuation lines. Duplicates keep the last value."""
    fields, name = {}, None
    for line in raw_headers.decode(errors="replace").split("\n")[1:]:
        if name and line.startswith((" ", "\t")):
            fields[name] += f" {line.strip()}"
        elif ":" in line:
            name, value = line.split(":", 1)
            fields[name := name.lower()] = value.strip()
    return fields


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    stream = io.BytesIO(message)
    while stream.readline().strip(b"\r\n"):
        pass
    return _parse_headers(message[: stream.tell()]), stream.read()


def _parse_record(record: bytes) -> dict:
    headers, body = _split_headers_and_body(record)
    block = body[: int(headers["content-length"])]
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = _split_headers_and_body(block) if is_http else ({}, block)
    digest_fields = {
        "payload_sha1": _sha1_base32(payload),
        "is_intact": _verify_payload_digest(headers, payload),
    }
    return {
        "headers": headers,
        "http_headers": http_headers,
        "payload": payload,
    } | digest_fields


def _sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _verify_payload_digest(headers: dict[str, str], payload: bytes) -> bool | None:
    """Check the payload against its declared digest, which crawlers write as base32 (padded or not) or hex."""
    algorithm, _, expected_digest = (
        headers.get("warc-payload-digest", "").lower().replace("-", "").partition(":")
    )
    if algorithm not in _DIGEST_ALGORITHMS or headers.get("warc-type") == "revisit":
        return None
    digest = hashlib.new(algorithm, payload).digest()
    return expected_digest.rstrip("=") in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )
