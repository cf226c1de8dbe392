"""Tests for benchmark decontamination against a brute-force n-gram search."""

import random

import pytest

from tallybridge.llm.decontamination import find_contamination
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_text, make_corpus_with_duplicates

RESULT_COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]
ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("session, width", [("spark", 13), ("strained", 3)])
def test_hits_match_brute_force(request, session, width):
    spark, rng, rows = (
        request.getfixturevalue(session),
        random.Random(width),
        make_corpus_with_duplicates(seed=width, n_originals=12),
    )
    long_texts = [
        text.split() for _, text in rows if len(brute_force.split_words(text)) > 60
    ]
    items = [
        (item_id, " ".join(rng.choice(long_texts)[start : start + length]))
        for item_id, (start, length) in enumerate(
            [(0, 13), (5, 40), (9, 1), (3, 2), (0, 5), (7, 8), (-15, 14)] * 2
        )
    ]
    items += [
        (20, None),
        (21, "?!"),
        (22, "ha " * 20),
        (None, "TWO, words"),
        (23, generate_text(rng, 30)),
        items[0],
    ]
    rows += [
        rows[0],
        (None, items[1][1]),
        (7, items[0][1].replace(" ", "; ")),
        (7, items[0][1].rsplit(" ", 1)[0]),
    ]
    result = find_contamination(
        documents(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA), width
    )
    assert_same_rows(
        result.select(RESULT_COLUMNS),
        brute_force.detect_contamination(rows, items, width),
    )


def test_five_percent_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    rows = [(1, "Zé " + "x " * 19), (2, "Zé " + "x " * 20), (3, "ZÉ")]
    result = find_contamination(
        documents(spark, rows),
        spark.createDataFrame([(10, "zé"), (9, "Zé!")], ITEMS_SCHEMA),
    )
    expected = [
        (1, 20, 1, ["10", "9"], True),
        (2, 21, 1, ["10", "9"], False),
        (3, 1, 0, [], False),
    ]
    assert_same_rows(result.select(RESULT_COLUMNS), expected)


def test_empty_benchmark_produces_no_hits(spark):
    result = find_contamination(
        documents(spark, [(1, "a b")]), spark.createDataFrame([], ITEMS_SCHEMA)
    )
    assert_same_rows(result.select(RESULT_COLUMNS), [(1, 2, 0, [], False)])
