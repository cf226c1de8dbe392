"""Tests comparing fuzzy matching with brute force. Synthetic names use a small alphabet to produce many near matches."""

import random
from collections import Counter
from functools import cache

import duckdb
import pytest

from tallybridge.operators import spelling
from tallybridge.plans import checks
from tallybridge.plans.sql import load_statement
from tests import tables
from tests.compare import assert_same_rows, connect

ALPHABET = "abAé📱 "


@cache
def edits(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def normalize_name(name):
    return name.strip(" ").lower()


@pytest.fixture(scope="module")
def names(tmp_path_factory):
    rng = random.Random(0)
    base_names = [
        "".join(rng.choices(ALPHABET, k=length))
        for length in (0, 1, 3, 5, 8, 8, 12, 47, 48, 49, 50, 70)
    ]

    def make_misspelled_place(max_edits):
        name = rng.choice(base_names)
        for _ in range(rng.randint(0, max_edits)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", *ALPHABET])
                + name[pos + rng.randint(0, 1) :]
            )
        return rng.choice(["North", "North", " north", "South"]), name

    wards = {
        f"u{number}": make_misspelled_place(2)
        for number in rng.sample(range(1000), 150)
    }
    visits = [make_misspelled_place(3) for _ in range(250)] + [
        ("Nowhere", "ab"),
        ("North", None),
        (None, "ab"),
    ]
    units = [
        (unit, name, tables.make_ancestors(district))
        for unit, (district, name) in wards.items()
    ] + [("cut", "ab", [])]
    rows_by_table = {
        "org_units": tables.make_rows("org_unit lookup ancestors", *units, level=8),
        "ward_visits": tables.make_rows("district shehia", *visits[::2]),
        "ward_antenatal": tables.make_rows("district shehia", *visits[1::2]),
    }
    return tables.write(tmp_path_factory.mktemp("names"), rows_by_table), wards, visits


def test_place_suggestions_match_brute_force(any_session, names):
    data_dir, wards, visits = names
    expected = []
    for (district, name), n_rows in Counter(visits).items():
        if None not in (district, name) and (district, name) not in wards.values():
            candidates = [
                (edits(normalize_name(name), normalize_name(ward_name)), unit)
                for unit, (ward_district, ward_name) in wards.items()
                if normalize_name(ward_district) == normalize_name(district)
            ]
            distance, unit = min(
                (pair for pair in candidates if pair[0] <= 2), default=(None, None)
            )
            expected.append((district, name, n_rows, unit, distance))
    assert {row[-1] for row in expected} == {None, 0, 1, 2}
    assert_same_rows(checks.suggest_place_matches(any_session, data_dir), expected)


def test_candidate_pairs_stay_bounded_for_long_names_with_common_prefix(spark):
    rng = random.Random(1)
    known_names = [
        f"dispensary of the lower river {''.join(rng.choices('abcdefgh', k=30))}"
        for _ in range(1_000)
    ]

    def misspell(name):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(name))
            name = name[:pos] + rng.choice(["", "z"]) + name[pos + rng.randint(0, 1) :]
        return name

    query_names = sorted(set(map(misspell, known_names)))
    join_sides = (
        [("North", name) for name in side] for side in (query_names, known_names)
    )
    dfs = [
        spark.createDataFrame(side, "area STRING, name STRING") for side in join_sides
    ]
    pairs = (
        spelling.generate_candidate_pairs(*dfs, "area")
        .select("name", "known_name")
        .distinct()
        .collect()
    )
    brute_force_sql = "SELECT a, b FROM unnest($1) AS wanted(a), unnest($2) AS known(b) WHERE levenshtein(a, b) <= 2"
    assert set(
        duckdb.execute(brute_force_sql, [query_names, known_names]).fetchall()
    ) <= set(pairs) and len(pairs) <= 2 * len(known_names)


def test_duplicate_ward_clusters_match_brute_force(any_session, names):
    data_dir, wards, _ = names
    clusters = {unit: {unit} for unit in wards}
    for unit, (district, name) in wards.items():
        for other_unit, (other_district, other_name) in wards.items():
            if (
                unit < other_unit
                and district == other_district
                and edits(normalize_name(name), normalize_name(other_name)) <= 1
            ):
                merged_cluster = clusters[unit] | clusters[other_unit]
                clusters |= dict.fromkeys(merged_cluster, merged_cluster)
    expected = [
        (unit, wards[unit][0], min(cluster), len(cluster))
        for unit, cluster in clusters.items()
        if len(cluster) > 1
    ]
    assert_same_rows(checks.duplicate_ward_clusters(any_session, data_dir), expected)


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_suggests_closest_combo_for_each_unmatched_label(spark, request, data):
    data_dir = request.getfixturevalue(data)
    database = connect(data_dir)
    combos = database.sql(load_statement("keyed_combos")).fetchall()
    unmatched_counts = Counter()
    for _, _, combo, key, n_rows in database.sql(
        load_statement("resolve_option_combos")
    ).fetchall():
        if combo is None:
            unmatched_counts[key] += n_rows
    expected = []
    for key, n_rows in unmatched_counts.items():
        distance, combo, name = min(
            (edits(key, combo_key), combo, name) for combo, name, _, combo_key in combos
        )
        expected.append((key, n_rows, combo, name, distance))
    assert expected
    assert_same_rows(checks.suggest_label_matches(spark, data_dir), expected)
