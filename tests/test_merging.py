"""Tests for merging wards, using a synthetic district small enough to verify by hand."""

from datetime import datetime

import pytest

from tallybridge.cli import main
from tallybridge.operators.hierarchy import find_ancestry_problems
from tallybridge.operators.merging import resolve_survivors
from tallybridge.sources.table import Table
from tests import tables
from tests.compare import assert_same_rows

EARLY = datetime(2023, 1, 1)
LATE = datetime(2023, 6, 1)


def units(*paths):
    """Build a consistent org unit hierarchy from ID paths. Each unit's name is its uppercased ID."""
    rows = (
        (
            path[-1],
            path[-1].upper(),
            len(path),
            [None, *path][-2],
            [{"name": unit.upper()} for unit in path[:-1]],
        )
        for path in map(str.split, paths)
    )
    return tables.make_rows("org_unit lookup level parent_id ancestors", *rows)


@pytest.fixture(scope="module")
def merged(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("merging")
    values = tables.make_rows(
        "org_unit period value last_updated",
        *[
            ("a", "latest", 1, EARLY),
            ("b", "latest", 2, LATE),
            ("b", "latest", 2, LATE),
            ("c", "latest", 3, EARLY),
        ],
        *[("a", "null", None, LATE), ("c", "null", 0, EARLY)],
        *[("c", "tie", 5, LATE), ("b", "tie", 4, LATE)],
        *[
            ("b", "alone", None, EARLY),
            ("unknown", "alone", 7, EARLY),
            ("unknown", "alone", 7, EARLY),
        ],
        data_element="e",
        category_option_combo="k",
    )
    unit_paths = [
        "r",
        "r n",
        "r s",
        "r n a",
        "r s b",
        "r s c",
        "r s b v",
        "r s b v h",
        "r n p",
        "r n p q",
        "r n p q z",
    ]
    data_dir = tables.write(
        base_dir, {"org_units": units(*unit_paths), "server_values": values}
    )
    (base_dir / "reviewed.csv").write_text(
        "org_unit,survivor\nc,b\nb,a\nb,a\na,a\np,z\ns,\n"
    )
    main(
        [
            "merge-wards",
            "--reviewed",
            f"{base_dir}/reviewed.csv",
            "--data",
            data_dir,
            "--output",
            f"{base_dir}/out",
        ]
    )
    return lambda *table_args: Table(
        spark, f"{base_dir}/out/{table_args[0]}", *table_args[1:]
    ).read()


def test_merge_keeps_one_row_per_key_and_records_superseded_values(merged):
    merged_df = merged("merged_values", "period").select(
        "org_unit", "period", "value", "from_org_unit", "n_sources"
    )
    resolved_conflicts = [
        ("a", "latest", 2, "b", 3),
        ("a", "null", 0, "c", 2),
        ("a", "tie", 4, "b", 2),
    ]
    assert_same_rows(
        merged_df,
        [
            *resolved_conflicts,
            ("a", "alone", None, "b", 1),
            ("unknown", "alone", 7, "unknown", 1),
        ],
    )
    superseded_df = merged("outvoted_values").select(
        "period", "from_org_unit", "lost_to"
    )
    assert_same_rows(
        superseded_df,
        [
            ("latest", "a", "b"),
            ("latest", "c", "b"),
            ("null", "a", "c"),
            ("tie", "c", "b"),
        ],
    )


def test_reparents_units_to_survivor_even_if_it_descends_from_its_duplicate(merged):
    expected = units(
        "r", "r n", "r s", "r n a", "r n a v", "r n a v h", "r n z", "r n z q"
    )
    expected = {row["org_unit"]: row for row in expected}
    expected["z"]["level"], actual_df = 5, merged("merged_org_units")
    assert {row.org_unit: row.asDict(True) for row in actual_df.collect()} == expected
    assert_same_rows(
        find_ancestry_problems(actual_df).select("org_unit", "problem"),
        [("z", "wrong_level")],
    )


@pytest.mark.parametrize(
    "merges, problem",
    [
        (["ab", "ac"], "several survivors"),
        (["ab", "ba"], "circle"),
        (["ab", "bx"], "does not exist"),
    ],
)
def test_rejects_invalid_merge_list(spark, merges, problem):
    merges_df = spark.createDataFrame(
        list(map(tuple, merges)), "org_unit STRING, survivor STRING"
    ).coalesce(1)
    with pytest.raises(ValueError, match=problem):
        resolve_survivors(
            merges_df, spark.sql("SELECT explode(array('a', 'b', 'c')) AS org_unit")
        )
