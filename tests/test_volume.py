"""Tests for the shuffle, sort and storage behavior that determines whether jobs scale to large views."""

import gzip
import io
import json
import re
from contextlib import redirect_stdout
from itertools import product
from threading import Lock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from tallybridge.delivery import lanes
from tallybridge.delivery.dispatch import Courier
from tallybridge.delivery.receipt_log import ReceiptLog
from tallybridge.functions.numbers import truncate_to_long
from tallybridge.operators import cells, dimensions, payloads
from tallybridge.operators.conversion import (
    data_values,
    resolve_reports_by_lookup,
    load_reports,
)
from tallybridge.operators.mapping import resolve_mappings
from tallybridge.operators.reports import Reports
from tallybridge.operators.scaling import (
    BROADCAST_LIMIT_SETTING,
    SKEW_THRESHOLD_SETTING,
    VALUES_PER_TASK_SETTING,
    gather,
)
from tallybridge.plans import checks, publishing
from tallybridge.plans.sql import load_statement
from tallybridge.session import checkpoint
from tallybridge.sources.catalog import Catalog
from tallybridge.sources.csv_archive import read_extracts
from tallybridge.sources.table import Table
from tests import tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.sites import make_late_visit
from tests.tables import APRIL, LANDED_AT, MARCH

WARDS = [f"w{number}" for number in range(200)]
# Jobs write from several threads, which share one stdout.
STDOUT_LOCK = Lock()


def make_many_ward_tables():
    """Return the worked example with extra wards, each reporting two values for two months."""
    example = tables.make_worked_example()
    north_ancestors = tables.make_ancestors("North")
    visit_defaults = {
        "district": "North",
        "kits_issued": "3",
        "avg_minutes": 2.0,
        "landed_at": LANDED_AT,
    }
    example["org_units"] += tables.make_rows(
        "org_unit lookup", *zip(WARDS, WARDS), level=8, ancestors=north_ancestors
    )
    example["ward_visits"] += tables.make_rows(
        "shehia reported_month", *product(WARDS, [MARCH, APRIL]), **visit_defaults
    )
    return example


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return tables.write(tmp_path_factory.mktemp("wards"), make_many_ward_tables())


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the query plan of every DataFrame written or checkpointed during the test."""
    captured_plans = []

    def spy_on(cls, method_name):
        original_method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            captured_plans.append(
                get_plan(self._df if cls is DataFrameWriter else self)
            )
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    spy_on(DataFrameWriter, "save")
    spy_on(DataFrameWriter, "parquet")
    spy_on(type(spark.range(0)), "checkpoint")
    return captured_plans


def get_plan(df):
    with STDOUT_LOCK, redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_shuffles(plans, column):
    """Count the shuffles in the query plans whose input includes the column."""
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", "".join(plans)))


@pytest.fixture(scope="module")
def small_tasks(spark):
    """Return a session that targets 100 values per task."""
    session = spark.newSession()
    session.conf.set(VALUES_PER_TASK_SETTING, "100")
    return session


def max_partition_size(df):
    return max(
        row["count"]
        for row in checkpoint(df).groupBy(spark_partition_id()).count().collect()
    )


def test_archive_is_compressed_and_serialized_lines_are_not_shuffled(
    spark, data, tmp_path, plans
):
    archive_df = publishing.read_payload_archive(spark, data, str(tmp_path))
    files = tmp_path.glob("payloads/*/period=202303/part-*")
    lines = [
        line
        for file in files
        for line in gzip.decompress(file.read_bytes()).splitlines()
    ]
    assert [json.loads(line)["period"] for line in lines] == ["202303"] * (
        len(WARDS) + 1
    )
    assert count_shuffles(plans, "value") == 0
    assert_matches_sql(archive_df, load_statement("read_payload_archive"), data)


def test_large_lookup_join_and_payloads_have_bounded_partition_sizes(spark, data):
    session = spark.newSession()
    session.conf.set(VALUES_PER_TASK_SETTING, "100")
    session.conf.set(BROADCAST_LIMIT_SETTING, "4k")
    reports = load_reports(Catalog(session, data))
    payloads_df = payloads.payloads(reports)
    assert (
        max_partition_size(reports.rows) <= 50 and max_partition_size(payloads_df) <= 50
    )
    assert_matches_sql(payloads_df, load_statement("build_payloads"), data)


def test_merge_preserves_stored_rows_with_duplicate_or_null_keys(spark):
    schema = "org_unit STRING, period STRING, data_element STRING, category_option_combo STRING, value BIGINT"
    full_key = ("w0", "202304", "el1", "oc0")
    partial_key = ("w0", "202304", "el1", None)
    stored_df = spark.createDataFrame(
        [(*full_key, 1), (*full_key, None), (*partial_key, 2), (*partial_key, 3)],
        schema,
    )
    merged_df = cells.merge_cells(
        stored_df, spark.createDataFrame([(*full_key, 1)], schema)
    )
    assert_same_rows(
        merged_df.select("value", "action"),
        [(1, "unchanged"), (1, "updated"), (2, "kept"), (3, "kept")],
    )


def test_delta_payloads_shuffle_reports_only_once(small_tasks, data):
    deltas_df = publishing.delta_payloads(small_tasks, data)
    assert count_shuffles([get_plan(deltas_df)], "figures") == 1
    assert_matches_sql(deltas_df, load_statement("delta_payloads"), data)


def test_combo_mismatches_use_enough_partitions_and_reshuffle_only_counts(
    small_tasks, data
):
    mismatches_df = checks.combo_mismatches(small_tasks, data)
    plan = get_plan(mismatches_df)
    (n_partitions,) = re.findall(
        r"hashpartitioning\(org_unit#\d+, period#\d+, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert (
        int(n_partitions) * 100 >= 4 * len(WARDS)
        and count_shuffles([plan], "org_unit") == 1
    )
    assert_matches_sql(mismatches_df, load_statement("combo_mismatches"), data)


def test_parsed_extracts_support_column_pruning(spark, tmp_path):
    (tmp_path / "old.csv").write_text(
        "n,reported_month,district\n3,2023-04-01,North\nmany,2023-04-01,South\n,,West\n"
    )
    extracts = read_extracts(spark, str(tmp_path), "counts", ["n"])
    assert "ReadSchema: struct<district:string>" in get_plan(
        extracts.view.rows.select("district")
    )
    assert_same_rows(
        extracts.view.rows.select("district", "n"),
        [("North", 3), ("South", None), ("West", None)],
    )
    assert extracts.n_unreadable == {"counts__n": 1}


def test_plain_numeric_strings_are_truncated_without_decimal_cast(spark):
    expected = {
        "33.0": 33,
        "-3.7": -3,
        "-0.5": 0,
        "7.": 7,
        f"{'9' * 18}.{'9' * 30}": 10**18 - 1,
        "1.5e1": 15,
    }
    expected |= dict.fromkeys(["1.2.3", "-", "3.0\n"])
    input_df = spark.createDataFrame([(text,) for text in expected], "text STRING")
    truncated_df = input_df.select(
        "text", truncate_to_long("text", input_df.schema["text"].dataType)
    )
    assert "substring_index" in get_plan(truncated_df)
    assert dict(truncated_df.collect()) == expected


def test_lane_receives_large_requests_in_small_batches(spark, tmp_path, monkeypatch):
    original_send = lanes.send_in_order
    sizes_path = tmp_path / "sizes"

    def record_sizes_and_send(lane, passthrough_columns, batches):
        batches = list(batches)
        sizes_path.write_text(json.dumps([batch.nbytes for batch in batches]))
        return original_send(lane, passthrough_columns, batches)

    monkeypatch.setattr(lanes, "send_in_order", record_sizes_and_send)
    requests_df = spark.range(20).selectExpr(
        "id", "'POST' AS method", "'/' AS path", "repeat('x', 1000000) || id AS body"
    )
    receipts_df = Courier(max_in_flight=1).deliver(
        requests_df, ReceiptLog(spark, f"{tmp_path}/log"), ["id"]
    )
    assert receipts_df.filter("http_status = 200").count() == 20
    assert max(json.loads(sizes_path.read_text())) < 6_000_000


@pytest.fixture
def large_lookups(spark):
    """Return a session with small tasks and a broadcast limit below the size of the ward lookup."""
    session = spark.newSession()
    session.conf.set(VALUES_PER_TASK_SETTING, "100")
    session.conf.set(BROADCAST_LIMIT_SETTING, "4k")
    return session


@pytest.mark.parametrize("crowd", ["2", "50000"])
@pytest.mark.parametrize(
    "more",
    [
        [("North.w1", "w0")],
        [("North.w0", "w0"), ("North.w0", "twin"), ("North.w1", None)],
    ],
)
def test_broadcast_and_shuffle_joins_match_for_duplicate_and_null_org_units(
    spark, large_lookups, data, more, crowd
):
    def build_data_values(session):
        catalog = Catalog(session, data)
        lookup_df = dimensions.build_place_lookup(catalog["org_units"])
        lookup_df = lookup_df.union(
            session.createDataFrame(more, "place STRING, org_unit STRING")
        )
        mapping = resolve_mappings(catalog["element_map"])
        return data_values(
            resolve_reports_by_lookup(
                catalog.views(), mapping, lookup_df, catalog["option_combos"]
            )
        )

    large_lookups.conf.set(SKEW_THRESHOLD_SETTING, crowd)
    assert_same_rows(build_data_values(large_lookups), build_data_values(spark))


def test_combo_mismatches_filter_out_valid_combos_before_deduplication(
    large_lookups, data, monkeypatch
):
    original_distinct = Reports.distinct
    distinct_inputs = []
    monkeypatch.setattr(
        Reports,
        "distinct",
        lambda reports: distinct_inputs.append(reports) or original_distinct(reports),
    )
    mismatches_df = checks.combo_mismatches(large_lookups, data)
    assert count_shuffles([get_plan(mismatches_df)], "figures") == 1
    group_keys = ["db_column", "category_option_combo", "period"]
    all_groups_df = (
        load_reports(Catalog(large_lookups, data))
        .deliverable()
        .figures()
        .select(group_keys)
        .distinct()
    )
    assert 0 < mismatches_df.count() < all_groups_df.count()
    assert_same_rows(
        distinct_inputs[0].figures().select(group_keys).distinct(),
        mismatches_df.select(group_keys),
    )
    assert_matches_sql(mismatches_df, load_statement("combo_mismatches"), data)


def test_label_join_uses_enough_partitions_when_broadcast_is_disabled(
    large_lookups, data
):
    large_lookups.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    plan = get_plan(cells.revision_history(load_reports(Catalog(large_lookups, data))))
    partition_counts = re.findall(r"hashpartitioning\(label#\d+, (\d+)\)", plan)
    assert min(map(int, partition_counts)) * 100 >= 4 * len(WARDS)


@pytest.fixture(scope="module")
def long_history(tmp_path_factory):
    """Write tables with two extra years of reports, one duplicated ward and one ward with many corrections."""
    example = make_many_ward_tables()
    months = [
        APRIL.replace(*year_month) for year_month in product([2020, 2021], range(1, 13))
    ]
    visit_defaults = {
        "district": "North",
        "kits_issued": "3",
        "avg_minutes": 2.0,
        "landed_at": LANDED_AT,
    }
    example["org_units"] += tables.make_rows(
        "org_unit lookup",
        ("twin", "w0"),
        level=8,
        ancestors=tables.make_ancestors("North"),
    )
    example["ward_visits"] += tables.make_rows(
        "shehia reported_month", *product(WARDS, months), **visit_defaults
    )
    for month, hour in product(months, range(5)):
        correction = {
            "kits_issued": str(hour // 2),
            "landed_at": LANDED_AT.replace(hour=hour),
        }
        example["ward_visits"] += tables.make_rows(
            "shehia reported_month", ("w1", month), **visit_defaults | correction
        )
    return tables.write(tmp_path_factory.mktemp("years"), example)


def count_report_shuffles(plan):
    """Count the shuffles whose input is at (place, period) granularity or finer."""
    return len(
        re.findall(r"\) Exchange\nInput (?=.*\b_place#)(?=.*\b(?:period|_part)#)", plan)
    )


def test_combo_mismatches_join_each_org_unit_once_across_periods(large_lookups, data):
    mismatches_df = checks.combo_mismatches(large_lookups, data)
    plan = get_plan(mismatches_df)
    assert count_report_shuffles(plan) == 1 and "NestedLoop" not in plan
    assert_matches_sql(mismatches_df, load_statement("combo_mismatches"), data)


def test_size_hints_balance_skewed_periods_and_preserve_unlisted_rows(small_tasks):
    period_sizes = {"202301": 400, "202302": 3200, "202303": 400}
    rows = [
        (period, f"w{number}")
        for period, size in period_sizes.items()
        for number in range(size)
    ]
    rows += [(None, "w0"), ("202304", "w0"), ("202301", None)] * 2
    keys = ["period", "org_unit"]
    partitioned_df = gather(
        small_tasks.createDataFrame(rows, keys),
        keys,
        len(rows),
        in_order=True,
        sizes=period_sizes,
    )
    assignments = partitioned_df.select(
        *keys, spark_partition_id().alias("task")
    ).collect()
    assert_same_rows([row[:2] for row in assignments], rows)
    assert (
        len(set(assignments)) == len(set(rows))
        and max_partition_size(partitioned_df) <= 150
    )
    partition_ids = [
        task
        for _, task in sorted(
            (row.period, row.task) for row in assignments if row.period in period_sizes
        )
    ]
    assert partition_ids == sorted(partition_ids)


def test_archive_is_partitioned_by_period_without_range_sampling(
    small_tasks, data, tmp_path, plans
):
    archive_df = publishing.read_payload_archive(small_tasks, data, str(tmp_path))
    assert "rangepartitioning" not in "".join(plans)
    assert (count_shuffles(plans, "figures"), count_shuffles(plans, "org_unit")) == (
        1,
        1,
    )
    files = archive_df.inputFiles()
    assert len(files) <= len({re.search(r"/part-(\d+)", file)[1] for file in files}) + 1
    assert_matches_sql(archive_df, load_statement("read_payload_archive"), data)


def test_archive_with_period_counts_preserves_duplicate_skewed_and_incomplete_rows(
    large_lookups, tmp_path
):
    example = make_many_ward_tables()
    edge_cases = (
        {"shehia": None},
        {"reported_month": None},
        {"disaggregation_value": "202304"},
        {"kits_issued": None},
    )
    for overrides in edge_cases:
        example["ward_visits"] += (
            make_late_visit(**{"disaggregation_value": None} | overrides)["ward_visits"]
            * 3
        )
    data_dir = tables.write(tmp_path, example)
    large_lookups.conf.set(SKEW_THRESHOLD_SETTING, "3")
    archive_df = publishing.read_payload_archive(large_lookups, data_dir)
    assert_matches_sql(archive_df, load_statement("read_payload_archive"), data_dir)
