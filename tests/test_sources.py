"""Tests for reading views, exports and archives, and for monthly staging. The malformed files are synthetic."""

import json
import random
from datetime import date, datetime

import pytest

from tallybridge.operators.conversion import data_values, load_reports
from tallybridge.operators.extraction import extract_month
from tallybridge.operators.mapping import resolve_mappings
from tallybridge.sources import exports, payload_archive, schemas
from tallybridge.sources.catalog import Catalog
from tallybridge.sources.csv_archive import read_extracts
from tallybridge.sources.database import Database
from tallybridge.sources.staging import Staging
from tallybridge.sources.table import Table
from tallybridge.sources.views import View
from tests import tables
from tests.compare import assert_same_rows, get_executed_plan
from tests.tables import APRIL, MARCH


def test_staging_round_trips_arbitrary_text(strained, tmp_path):
    rng = random.Random(0)
    texts = [None, "", "NA", "null", "x" * 200_000]
    texts += [
        "".join(rng.choices(' \t\r\n,"\\\x00#﻿é📱a', k=rng.randint(1, 6)))
        for _ in range(3000)
    ]
    landed_at = datetime(2023, 3, 12, 2, 30, 0, 123456)
    rows = [
        (district, APRIL, landed_at, rng.choice([1e-300, -0.1, float("-inf")]), remark)
        for district, remark in zip(texts, texts[::-1])
    ]
    schema = "district STRING, reported_month DATE, landed_at TIMESTAMP_NTZ, `a.b ``c` DOUBLE, remark STRING"
    staging = Staging(strained, str(tmp_path))
    staging.stage(View("a-b/../c", strained.createDataFrame(rows, schema)))
    assert_same_rows(staging.view("a-b/../c").rows, rows)


def test_restaging_overwrites_one_month_even_with_empty_input(
    spark, worked_example, tmp_path
):
    visits = Catalog(spark, worked_example).view("ward_visits")
    staging = Staging(spark, str(tmp_path))
    staging.stage(visits)
    staging.stage(visits, [APRIL])
    assert_same_rows(staging.view("ward_visits").rows, visits.rows)
    staging.stage(View("ward_visits", visits.rows.where("false")), [APRIL])
    assert_same_rows(staging.view("ward_visits").rows, visits.in_months([MARCH]).rows)


def test_failed_restage_leaves_one_visible_partition_per_month(
    spark, worked_example, tmp_path
):
    visits = Catalog(spark, worked_example).view("ward_visits")
    staging = Staging(spark, str(tmp_path))
    staging.stage(visits)
    with pytest.raises(Exception, match="stop"):
        staging.stage(
            View(
                visits.name,
                visits.rows.where("IF(district = 'West', raise_error('stop'), true)"),
            )
        )
    visible_partitions = sorted(
        path.name for path in tmp_path.glob("views/ward_visits/[!_]*/[!_.]*")
    )
    assert visible_partitions == ["staged_period=202303", "staged_period=202304"]
    assert_same_rows(staging.view("ward_visits").rows, visits.rows)


def test_staged_months_with_different_schemas_are_unioned_by_name(spark, tmp_path):
    staging = Staging(spark, str(tmp_path))
    for month, measures in [(MARCH, "1 AS a, 2 AS b"), (APRIL, "20 AS b, 30 AS c")]:
        df = spark.sql(
            f"SELECT 'North' AS district, DATE'{month}' AS reported_month, {measures}"
        )
        staging.stage(View("changing", df), [month])
    assert_same_rows(
        staging.view("changing").rows.select("a", "b", "c"),
        [(1, 2, None), (None, 20, 30)],
    )
    assert staging.view("changing", [APRIL]).measures == ["b", "c"]


def test_extraction_saves_mapping_and_ignores_other_staged_files(
    spark, worked_example, tmp_path
):
    catalog = Catalog(spark, worked_example)
    staging = Staging(spark, str(tmp_path))
    staging.stage(catalog.view("ward_visits"), [MARCH])
    staging.stage(View("unmapped", catalog["ward_visits"]))
    mapping_df = resolve_mappings(catalog["element_map"])
    staged_views = extract_month(catalog, mapping_df, APRIL, staging)
    counts = {name: view.rows.count() for name, view in staged_views.items()}
    assert counts == {"area_supervision": 1, "district_referrals": 2, "ward_visits": 6}
    assert_same_rows(staging.mapping(APRIL), mapping_df)
    header = (
        next(tmp_path.glob("views/district_referrals/*/*/*.csv"))
        .read_text()
        .splitlines()[0]
    )
    assert header.split(",") == [
        *catalog["district_referrals"].columns,
        "reported_month",
    ]


def test_view_filters_are_pushed_down_to_database(spark, tmp_path):
    # Use an in-memory Derby database embedded in Spark's JVM, so no server is needed.
    spark.sql(
        f"SELECT reflect('java.lang.System', 'setProperty', 'derby.system.home', '{tmp_path}')"
    ).collect()
    url = "jdbc:derby:memory:views;create=true"
    rows = [("North", APRIL, 1), ("South", APRIL, 2), ("North", MARCH, 3)]
    writer = spark.createDataFrame(
        rows, "district STRING, issued_month DATE, n INT"
    ).write
    writer.option("createTableColumnTypes", "district VARCHAR(20)").jdbc(
        url, "referrals"
    )
    (tmp_path / "referral_sums.sql").write_text(
        'SELECT "issued_month", SUM("n") AS "n" FROM referrals GROUP BY "issued_month"'
    )
    database = Database(
        spark,
        url,
        splits={"referrals": ['"n" < 2', '"n" >= 2']},
        definitions=str(tmp_path),
    )

    april_df = database.view("referrals").extract(APRIL).rows
    assert_same_rows(april_df, [("North", APRIL, 1, APRIL), ("South", APRIL, 2, APRIL)])
    plan = get_executed_plan(april_df)
    assert "*EqualTo(issued_month,2023-04-01)" in plan and "numPartitions=3" in plan
    assert_same_rows(
        database.view("sql_referral_sums").extract(APRIL).rows, [(APRIL, 3, APRIL)]
    )
    assert database.view("absent") is None
    assert database.view("referrals; DROP TABLE referrals") is None


def test_catalog_reads_exports_in_place_of_tables(spark, worked_example, tmp_path):
    example = tables.make_worked_example()
    for name in schemas.VIEW_SCHEMAS:
        (tmp_path / f"{name}.parquet").symlink_to(f"{worked_example}/{name}.parquet")
    units = [unit | {"orgUnit": unit["org_unit"]} for unit in example["org_units"]]
    (tmp_path / "org_units.json").mkdir()
    for page, page_units in enumerate([units[:2], units[2:]]):
        (tmp_path / "org_units.json" / f"{page}.json").write_text(
            json.dumps({"organisationUnits": page_units}, indent=1)
        )
    combos = [
        {"id": row["category_option_combo"], "displayName": row["combo"]}
        for row in example["option_combos"]
    ]
    (tmp_path / "option_combos.json").write_text(
        json.dumps({"categoryOptionCombos": combos})
    )
    (tmp_path / "category_combos.json").write_text(
        '{"categoryCombos":[{"categoryCombo":"cc0","comboName":"default"}]}'
    )
    (tmp_path / "element_template.json").write_text('[\n{"a": null},\n{"b": [1]}\n]')
    (tmp_path / "metadata_docs.json").write_text(
        '{"dataSets":[{"id":"ds1","n":9007199254740993}]}'
    )
    sheet = (
        Catalog(spark, worked_example)["element_map"].orderBy("sheet_row").toPandas()
    )
    sheet.iloc[:, :0:-1].assign(comment='a "b"\nc').to_csv(
        tmp_path / "element_map.csv", index=False
    )

    export_catalog = Catalog(spark, str(tmp_path))
    parquet_catalog = Catalog(spark, worked_example)
    assert_same_rows(export_catalog["element_map"], parquet_catalog["element_map"])
    assert_same_rows(
        data_values(load_reports(export_catalog)),
        data_values(load_reports(parquet_catalog)),
    )
    assert_same_rows(export_catalog["category_combos"], [("cc0", "default")])
    assert_same_rows(
        export_catalog["element_template"], [(1, '{"a": null}'), (2, '{"b": [1]}')]
    )
    assert_same_rows(
        export_catalog["metadata_docs"],
        [("ds1", "dataSet", '{"id":"ds1","n":9007199254740993}')],
    )


def test_rejects_sheet_missing_required_column(spark, worked_example):
    with pytest.raises(ValueError, match="element_id"):
        exports.enforce_sheet_schema(
            Catalog(spark, worked_example)["element_map"].drop("element_id")
        )


def test_empty_archive_returns_empty_view(spark, tmp_path):
    archive = read_extracts(
        spark,
        str(tmp_path),
        "ward_visits",
        ["n_visits"],
        schemas.VIEW_SCHEMAS["ward_visits"],
    )
    assert archive.view.rows.isEmpty() and archive.set_aside.isEmpty()


def test_malformed_payload_lines_are_quarantined(spark):
    entry = {"dataElement": "e", "categoryOptionCombo": "c", "value": 2**63 - 1}
    payload = {
        "orgUnit": "o",
        "period": "0123",
        "dataSet": "s",
        "dataValues": [entry, entry],
    }
    valid = json.dumps(payload)
    malformed = [
        valid[:-5],
        valid + "x",
        "",
        "{}",
        json.dumps(payload | {"dataValues": [entry, entry | {"value": "many"}]}),
    ]
    lines_df = spark.createDataFrame(
        [(line,) for line in [valid, *malformed]], "value STRING"
    )
    assert_same_rows(
        payload_archive.parse_archived_values(lines_df),
        [("s", "o", "0123", "e", "c", 2**63 - 1)] * 2,
    )
    assert_same_rows(
        payload_archive.get_malformed_lines(lines_df), [(line,) for line in malformed]
    )


def test_staging_round_trips_extreme_dates(spark, tmp_path):
    rows = [
        ("North", date(1, 1, 1), datetime(1582, 10, 10)),
        ("North", date(9999, 12, 1), datetime(1899, 1, 1)),
    ]
    staging = Staging(spark, str(tmp_path))
    staging.stage(
        View(
            "old",
            spark.createDataFrame(
                rows, "district STRING, reported_month DATE, landed_at TIMESTAMP_NTZ"
            ),
        )
    )
    assert_same_rows(staging.view("old").rows, rows)
