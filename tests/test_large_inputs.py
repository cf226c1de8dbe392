"""Tests for parallel reads of files and database views. All data is synthetic, including the malformed inputs."""

import csv
import gzip
import io
import json
import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, spark_partition_id
from tallybridge.sources import csv_records, exports, ranges
from tallybridge.sources.database import Database
from tests.compare import assert_same_rows
from tests.tables import APRIL, MARCH


def session_with_split_size(spark, n_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(n_bytes))
    return session


def make_edge_case_text(rng, characters):
    return "".join(rng.choices(characters, k=rng.choice([0, 1, 3, 9, 40])))


def make_edge_case_value(rng, depth=0):
    factories = [
        lambda: make_edge_case_text(rng, '\\\\""{}[],: \né📱'),
        lambda: 2**60,
        lambda: None,
    ]
    if depth < 3:
        factories.append(
            lambda: [
                make_edge_case_value(rng, depth + 1) for _ in range(rng.randrange(3))
            ]
        )
        factories.append(
            lambda: {
                name: make_edge_case_value(rng, depth + 1)
                for name in ("dataSets", '"\\')
            }
        )
    return rng.choice(factories)()


@pytest.mark.parametrize(
    "range_bytes, chunk_bytes", [(3, 64), (101, 7), (1 << 20, 1 << 20)]
)
def test_reads_exported_documents_across_split_boundaries(
    spark, tmp_path, monkeypatch, range_bytes, chunk_bytes
):
    monkeypatch.setattr(ranges, "CHUNK_BYTES", chunk_bytes)
    rng, expected = random.Random(0), []

    def make_document_array(doc_type, n_documents):
        documents = [
            {"a": make_edge_case_value(rng), "id": f"d{len(expected) + n}"}
            for n in range(n_documents)
        ]
        bodies = [
            json.dumps(doc, indent=rng.choice([None, 1]), ensure_ascii=False)
            for doc in documents
        ]
        expected.extend(
            (doc["id"], doc_type, body)
            for doc, body in zip(documents, bodies)
            if doc_type
        )
        return (
            "[ "
            + " ,\n".join([*bodies, '"text"', '[{"id":"nested"}]', "7", '{"no":"id"}'])
            + "]"
        )

    def make_export():
        return (
            f'\ufeff {{"note":"dataSets","other":{make_document_array(None, 3)},"data\\u0053ets" :\n{make_document_array("dataSet", 12)},'
            f'"system":{{"dataSets":{make_document_array(None, 2)}}},"dataElements":{make_document_array("dataElement", 12)},"last":"{{["}}\n'
        ).encode()

    (tmp_path / "a b+[1].json").write_bytes(make_export())
    (tmp_path / "packed.json.gz").write_bytes(gzip.compress(make_export()))
    (tmp_path / "no list.json").write_text(
        '{"dataSets": {"x": {"id": "member"}}, "dataElements": []}'
    )
    assert_same_rows(
        exports.read_documents(
            session_with_split_size(spark, range_bytes), str(tmp_path)
        ),
        expected,
    )


def test_large_export_is_split_across_tasks_and_preserves_bodies(spark, tmp_path):
    bodies = {
        f"e{n}": f'{{"id":"e{n}", "name":"Visits \\"{n}\\" }}", "n":1e400, "of":[{{}}]}}'
        for n in range(200_000)
    }
    (tmp_path / "export.json").write_text(
        f'{{"dataElements":[{",".join(bodies.values())}]}}'
    )
    actual = (
        exports.read_documents(spark, str(tmp_path))
        .withColumn("task", spark_partition_id())
        .toArrow()
        .to_pydict()
    )
    assert (
        len(actual["body"]) == len(bodies)
        and dict(zip(actual["doc_id"], actual["body"])) == bodies
    )
    assert len(set(actual["task"])) > 1


@pytest.mark.parametrize(
    "text",
    [
        '{"dataSets":[{"id":"a"},{"id":"b"}',
        '{"dataSets":[{"id":"a",}]}',
        "<p>Sorry</p>",
    ],
)
def test_rejects_malformed_export(spark, tmp_path, text):
    (tmp_path / "export.json").write_text(text)
    with pytest.raises(Exception, match="not valid JSON"):
        exports.read_documents(
            session_with_split_size(spark, 9), str(tmp_path)
        ).collect()


@pytest.mark.parametrize(
    "range_bytes, chunk_bytes", [(5, 64), (101, 7), (1 << 20, 1 << 20)]
)
def test_reads_csv_records_across_split_boundaries(
    spark, tmp_path, monkeypatch, range_bytes, chunk_bytes
):
    monkeypatch.setattr(ranges, "CHUNK_BYTES", chunk_bytes)
    rng = random.Random(1)
    header = ['two\n"lines"', "b", "", "é"]
    expected = []
    for name, line_ending in {
        "unix.csv": "\n",
        "dos.csv": "\r\n",
        "old.csv": "\r",
        "packed.csv.gz": "\n",
    }.items():
        rows = [
            [make_edge_case_text(rng, '"",\n\r\\a é📱') for _ in header]
            for _ in range(20)
        ]
        with io.StringIO() as buffer:
            csv.writer(buffer, lineterminator=line_ending).writerows(
                [header, *rows[:10]]
            )
            buffer.write(f'{line_ending}5" tall,"a"b"c,d,e{line_ending}')
            csv.writer(buffer, lineterminator=line_ending).writerows(rows[10:])
            data = f"\ufeff{buffer.getvalue()}".removesuffix(line_ending).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(data) if name.endswith(".gz") else data
        )
        expected += [*rows, ['5" tall', 'ab"c', "d", "e"]]

    splits_df = csv_records.plan_splits(
        session_with_split_size(spark, range_bytes), str(tmp_path)
    )
    assert_same_rows(splits_df.select("header").distinct(), [(header,)])
    records = csv_records.read_records(splits_df, lit(0)).collect()
    assert_same_rows([next(csv.reader([record])) for _, record in records], expected)


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    """Create an in-memory Derby database embedded in Spark's JVM. Most rows arrive promptly, with a tail of late ones."""
    derby_home = tmp_path_factory.mktemp("derby")
    rng = random.Random(2)
    spark.sql(
        f"SELECT reflect('java.lang.System', 'setProperty', 'derby.system.home', '{derby_home}')"
    ).collect()
    rows = [
        (
            f"d{n}",
            month,
            n - 50,
            Decimal(n) / 4,
            datetime(2023, month.month, 28) + timedelta(rng.expovariate(0.2)),
        )
        for n, month in enumerate([MARCH, APRIL] * 200)
    ]
    rows += [("x", APRIL, None, None, None)] * 3 + [("x", None, 1, None, None), rows[1]]
    schema = "district STRING, reported_month DATE, n BIGINT, packs DECIMAL(8, 2), landed_at TIMESTAMP_NTZ"
    url = "jdbc:derby:memory:ranges;create=true"
    writer = spark.createDataFrame(rows, schema).coalesce(1).write
    writer.option("createTableColumnTypes", "district VARCHAR(20)").jdbc(url, "visits")
    return url, rows


def collect_with_task_counts(view):
    rows = view.rows.withColumn("task", spark_partition_id()).collect()
    return [row[:-1] for row in rows], Counter(row.task for row in rows)


@pytest.mark.parametrize("column", [None, "n", "packs"])
@pytest.mark.parametrize("months", [None, [APRIL]])
def test_jdbc_partitions_are_balanced_and_read_each_row_once(
    spark, database, column, months
):
    url, rows = database
    source = Database(
        spark, url, n_connections=4, split_columns={"visits": column} if column else {}
    )
    actual, partition_sizes = collect_with_task_counts(
        source.view("visits").in_months(months)
    )
    assert_same_rows(
        actual, [row for row in rows if months is None or row[1] in months]
    )
    assert len(partition_sizes) == 4 and max(partition_sizes.values()) < 0.4 * len(
        actual
    )


def test_view_supports_date_partitioning_and_empty_months(spark, database):
    url, rows = database
    view = Database(spark, url, split_columns={"visits": "reported_month"}).view(
        "visits"
    )
    actual, partition_sizes = collect_with_task_counts(view)
    assert_same_rows(actual, rows)
    assert len(partition_sizes) == 2 and view.extract("2020-01-01").rows.isEmpty()


def test_predicates_with_overlaps_or_gaps_read_each_row_once(spark, database):
    url, rows = database
    actual, partition_sizes = collect_with_task_counts(
        Database(
            spark, url, splits={"visits": ['"n" < 100', '"n" < 9 OR "n" > 200']}
        ).view("visits")
    )
    assert_same_rows(actual, rows)
    assert len(partition_sizes) == 3
