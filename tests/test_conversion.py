"""Tests for conversion results against a hand-calculated month, and for the conversion's physical plan."""

import re
from datetime import datetime

import pytest

from tallybridge.delivery.dispatch import Courier
from tallybridge.functions.periods import resolve_reporting_month
from tallybridge.operators import cells, payloads
from tallybridge.operators.conversion import data_values, load_reports, resolve_reports
from tallybridge.operators.dimensions import OrgLevels, build_org_keys
from tallybridge.operators.mapping import resolve_mappings
from tallybridge.operators.scaling import BROADCAST_LIMIT_SETTING
from tallybridge.plans import resolve_month
from tallybridge.sources.catalog import Catalog
from tallybridge.sources.table import Table
from tallybridge.sources.views import View
from tests import tables
from tests.compare import assert_same_rows, get_executed_plan
from tests.tables import APRIL, LANDED_AT, MARCH

APRIL_VALUES = [
    ("ward1", "oc1", "202304", "ward_visits__kits_issued", 4, "ds1", "el1"),
    ("ward1", "oc1", "202304", "ward_visits__avg_minutes", 3, "ds1", "el2"),
    ("ward2", "oc0", "202304", "ward_visits__kits_issued", 0, "ds1", "el1"),
    ("ward2", "oc0", "202304", "ward_visits__avg_minutes", -2, "ds1", "el2"),
    ("dist1", "oc0", "202304", "district_referrals__n_issued", 5, "ds2", "el3"),
    ("area1", "oc0", "202304", "area_supervision__n_workers", 2, "ds2", "el4"),
]
MARCH_VALUES = [
    ("ward1", "oc0", "202303", "ward_visits__kits_issued", 9, "ds1", "el1"),
    ("ward1", "oc0", "202303", "ward_visits__avg_minutes", 1, "ds1", "el2"),
]


def write_example_with_visits(data_dir, *rows):
    example = tables.make_worked_example()
    defaults = {
        "district": "South",
        "shehia": "Mji",
        "reported_month": APRIL,
        "landed_at": LANDED_AT,
    }
    example["ward_visits"] += [defaults | row for row in rows]
    return tables.write(data_dir, example)


def test_worked_example_payload(spark, worked_example):
    payloads_df = payloads.payloads(
        load_reports(Catalog(spark, worked_example), [APRIL])
    )
    bodies = {row.org_unit: row.body for row in payloads_df.collect()}
    assert sorted(bodies) == ["area1", "dist1", "ward1", "ward2"]
    assert bodies["ward1"] == (
        '{"orgUnit":"ward1","period":"202304","dataSet":"ds1","completeData":true,"overwrite":true,"dataValues":['
        '{"dataElement":"el1","categoryOptionCombo":"oc1","value":4},'
        '{"dataElement":"el2","categoryOptionCombo":"oc1","value":3}]}'
    )


def test_conflicting_values_are_retained_and_unknown_labels_are_excluded_from_payloads(
    spark, tmp_path
):
    data_dir = write_example_with_visits(
        tmp_path,
        {"kits_issued": "5"},
        {"kits_issued": "6", "disaggregation_value": "Unknown"},
    )
    reports = load_reports(Catalog(spark, data_dir), [APRIL])
    kits = data_values(reports).filter("org_unit = 'ward2' AND data_element = 'el1'")
    assert_same_rows(
        kits.select("category_option_combo", "value"),
        [("oc0", 0), ("oc0", 5), (None, 6)],
    )
    assert payloads.payloads(reports).filter("org_unit = 'ward2'").first().n_values == 3


def test_latest_value_is_current_and_null_does_not_overwrite_it(spark, tmp_path):
    timestamps = {day: datetime(2023, 5, day) for day in range(1, 7)}
    updates = [(1, "9"), (3, "2"), (3, "7"), (4, "7"), (5, "0"), (6, None)]
    data_dir = write_example_with_visits(
        tmp_path,
        *({"landed_at": timestamps[day], "kits_issued": kits} for day, kits in updates)
    )
    reports = load_reports(Catalog(spark, data_dir))
    cell_filter = "org_unit = 'ward2' AND data_element = 'el1'"
    assert_same_rows(
        cells.latest_values(reports).filter(cell_filter).select("value", "landed_at"),
        [(0, timestamps[5])],
    )
    assert_same_rows(
        cells.revision_history(reports)
        .filter(cell_filter)
        .select("version", "value", "valid_from", "valid_to"),
        [
            (1, 9, timestamps[1], timestamps[2]),
            (2, 0, timestamps[2], timestamps[3]),
            (3, 7, timestamps[3], timestamps[5]),
            (4, 0, timestamps[5], None),
        ],
    )


def test_helper_columns_are_excluded_unless_marker_is_disabled(
    spark, worked_example, caplog
):
    catalog = Catalog(spark, worked_example)
    view = View(
        "extra",
        spark.sql(
            "SELECT 'North' AS district, DATE'2023-04-01' AS reported_month, 7 AS `drop.out`"
        ),
    )
    sheet = spark.sql(
        "SELECT 1 sheet_row, 'extra' db_view, 'drop.out' db_column, 'el9' element_id, 'ds1' dataset_id"
    )
    inputs = (
        [view],
        resolve_mappings(sheet),
        catalog["org_units"],
        catalog["option_combos"],
    )
    assert data_values(resolve_reports(*inputs)).isEmpty()
    assert "extra__drop.out is mapped but not published" in caplog.text
    assert data_values(resolve_reports(*inputs, helper_marker=None)).first().value == 7


def test_reporting_levels_are_configurable(spark, worked_example):
    keys = build_org_keys(
        Catalog(spark, worked_example)["org_units"],
        OrgLevels(district=4, area=5, ward=6),
    )
    assert_same_rows(keys, [("dist1", 5, "North"), ("zone1", 6, "County.East")])


def test_batches_contain_ten_org_units_in_id_order(any_session):
    keys = any_session.range(50).selectExpr(
        "string(id % 2) data_set", "'202304' period", "string(999 - id) org_unit"
    )
    batches = (
        payloads.with_batch_numbers(keys).filter("data_set = '0'").orderBy("org_unit")
    )
    assert [row.batch_no for row in batches.collect()] == [0] * 10 + [1] * 10 + [2] * 5


def test_month_defaults_to_fixed_date_only_without_output_or_dispatcher():
    assert (
        resolve_month(None, None, None) == APRIL
        and resolve_month(MARCH, "output") == MARCH
    )
    assert (
        resolve_month(None, "output")
        == resolve_month(None, None, Courier())
        == resolve_reporting_month()
    )


@pytest.mark.parametrize("broadcast_bytes", ["256m", "-1"])
def test_building_payloads_scans_views_twice(spark, small_data, broadcast_bytes):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, broadcast_bytes)
    catalog = Catalog(session, small_data)
    rows_read = spark.sparkContext.accumulator(0)
    visits = catalog["ward_visits"]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    payloads.payloads(
        load_reports(
            catalog.with_tables(
                ward_visits=visits.mapInArrow(count_rows, visits.schema)
            )
        )
    ).collect()
    assert rows_read.value == 2 * visits.count()


@pytest.mark.parametrize(
    "result",
    [data_values, payloads.payloads, cells.latest_values, cells.revision_history],
)
def test_plan_has_one_pruned_scan_per_view_and_one_shuffle(spark, small_data, result):
    plan = get_executed_plan(result(load_reports(Catalog(spark, small_data), [APRIL])))
    assert plan.count("FileScan parquet") == 4
    assert len(re.findall(r"\bExchange ", plan)) == 1
    assert (
        "EqualTo(reported_month,2023-04-01)" in plan
        and "StringStartsWith(reported_month,2023-04-01)" in plan
    )
    assert not re.search(
        "n_dropouts|median_days|SortMergeJoin|Python|Cartesian|NestedLoop", plan
    )
