"""Tests for the CLI, run in the shared test Spark session."""

import json

import pytest

from tallybridge.cli import main
from tallybridge.delivery.receipt_log import ReceiptLog
from tallybridge.operators.mapping import resolve_mappings
from tallybridge.sources.catalog import Catalog
from tallybridge.sources.staging import Staging
from tallybridge.sources.table import Table
from tests import tables
from tests.compare import assert_same_rows


@pytest.fixture
def run(spark, worked_example, tmp_path):
    return lambda *args: main(
        [*args, "--data", worked_example, "--output", f"{tmp_path}/out"]
    )


def test_dry_run_writes_receipts_to_separate_log(spark, run, tmp_path, capsys):
    assert run("publish", "2023-04-01") == 0
    assert "Community" in capsys.readouterr().out
    assert ReceiptLog(spark, f"{tmp_path}/out/rehearsal/receipts").read().count() == 4
    assert not ReceiptLog(spark, f"{tmp_path}/out/receipts").exists()


def test_report_does_not_overwrite_existing_output(spark, run, tmp_path):
    run("report", "org_lookup_keys")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        run("report", "resolve_org_units")
    assert spark.read.parquet(f"{tmp_path}/out").columns == [
        "org_unit",
        "level",
        "lookup_key",
    ]


def test_follow_retries_reads_receipts_from_landing_directory(
    run, worked_example, tmp_path, capsys
):
    (tmp_path / "upload_receipts").symlink_to(
        f"{worked_example}/upload_receipts.parquet"
    )
    run("follow", "retries", "--landing", str(tmp_path))
    stdout = capsys.readouterr().out
    assert "ward2" in stdout and "ward1" not in stdout


def test_invalid_month_is_usage_error(run, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("publish", "2023-04-15")
    assert "first day" in capsys.readouterr().err and not (tmp_path / "out").exists()


def test_commands_convert_any_view_in_mapping_sheet(spark, tmp_path, caplog):
    example = tables.make_worked_example()
    example["element_map"] = tables.make_rows(
        "sheet_row db_view db_column element_id",
        (1, "sql_visits", "n", "el1"),
        (2, "staffing", "n_workers", "el2"),
        (3, "nowhere", "n", "el3"),
        dataset_id="ds9",
    )
    data_dir = tables.write(tmp_path, example)
    output_dir = f"{tmp_path}/out"
    (tmp_path / "visits.sql").write_text(
        "SELECT district, reported_month, count(*) AS n FROM ward_visits GROUP BY ALL"
    )
    (tmp_path / "staffing.parquet").symlink_to(tmp_path / "area_supervision.parquet")
    for args in (
        ["resume"],
        ["publish", "2023-04-01"],
        ["restate", "2023-04-01"],
        ["backfill"],
    ):
        main(
            [
                *args,
                "--data",
                data_dir,
                "--output",
                output_dir,
                "--definitions",
                data_dir,
            ]
        )

    expected = [("dist1", "el1", 3), ("area1", "el2", 2)]
    for name in ("data_values", "server_values"):
        april_df = Table(spark, f"{output_dir}/{name}", "period").read(["202304"])
        assert_same_rows(april_df.select("org_unit", "data_element", "value"), expected)
    receipts = (
        ReceiptLog(spark, f"{output_dir}/rehearsal/receipts")
        .read()
        .filter("data_set = 'ds9' AND period = '202304'")
    )
    entries = [
        (row.org_unit, *json.loads(row.request_body)["dataValues"])
        for row in receipts.collect()
    ]
    assert_same_rows(
        [
            (org_unit, entry["dataElement"], entry["value"])
            for org_unit, entry in entries
        ],
        2 * expected,
    )
    assert "'nowhere', which is found nowhere" in caplog.text


def test_converts_directory_of_extracts(run, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    extract = tmp_path / "in" / "district_referrals-2023-04-01.csv"
    extract.write_text("district,issued_month,n_issued\nNorth,2023-04-01,55.0")
    run("convert-extracts", f"{tmp_path}/in")
    assert " 55|" in capsys.readouterr().out


def test_remap_compares_against_previous_run_snapshot(
    spark, run, worked_example, tmp_path
):
    previous_mapping = resolve_mappings(
        Catalog(spark, worked_example)["element_map"].filter("element_id != 'el3'")
    )
    Staging(spark, f"{tmp_path}/out/staging").snapshot_mapping(
        previous_mapping, "2023-04-01"
    )
    run("remap", "--earlier-run", "2023-04-01")
    changes = Table(spark, f"{tmp_path}/out/mapping_changes", "period").read()
    assert_same_rows(
        changes.select("org_unit", "change", "data_element"),
        [("dist1", "added", "el3")],
    )


def test_backfill_includes_rows_not_matched_by_jdbc_partition_predicates(
    spark, run, tmp_path
):
    # Use an in-memory Derby database embedded in the Spark JVM, so no server is needed.
    spark.sql(
        f"SELECT reflect('java.lang.System', 'setProperty', 'derby.system.home', '{tmp_path}')"
    ).collect()
    url = "jdbc:derby:memory:field;create=true"
    source_df = spark.range(3).selectExpr(
        "'North' AS district", "DATE'2023-04-01' AS issued_month", "id AS n_issued"
    )
    source_df.write.option("createTableColumnTypes", "district VARCHAR(20)").jdbc(
        url, "district_referrals"
    )
    run(
        "backfill",
        "--split",
        "district_referrals",
        '"n_issued" = 0',
        '"n_issued" = 2',
        "--database",
        url,
    )
    output_df = Table(spark, f"{tmp_path}/out/data_values", "period").read()
    assert_same_rows(
        output_df.filter("data_element = 'el3'").select("value"), [(0,), (1,), (2,)]
    )
    with pytest.raises(ValueError, match="time column district"):
        run(
            "backfill",
            "--split-by",
            "district_referrals",
            "district",
            "--database",
            url,
        )
