"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import pytest

from tallybridge.llm.jaccard import jaccard_join
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import documents, make_corpus_with_duplicates

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "n_links"]


@pytest.mark.parametrize(
    "session, width, threshold, group_shingles",
    [("spark", 4, 0.85, 100_000), ("strained", 2, 0.7, 1_500)],
)
def test_links_match_brute_force(request, session, width, threshold, group_shingles):
    rows = make_corpus_with_duplicates(seed=width)
    result = jaccard_join(
        documents(request.getfixturevalue(session), rows),
        width,
        threshold,
        group_shingles,
    )
    assert_same_rows(
        result.select(RESULT_COLUMNS),
        brute_force.cluster_by_jaccard(rows, width, threshold),
    )


def test_handles_threshold_ties_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "a b c d"),
        (2, "A b c d e"),
        (3, "a b c x y"),
        (4, "p q"),
        (4, "p q"),
        (None, "a b c d"),
    ]
    result = jaccard_join(documents(spark, rows), shingle_words=1, threshold=0.8)
    expected = [
        (1, 4, 1, 1),
        (2, 5, 1, 1),
        (3, 5, 3, 0),
        (4, 2, 4, 1),
        (4, 2, 4, 1),
        (None, 4, None, 0),
    ]
    assert_same_rows(result.select(RESULT_COLUMNS), expected)


def test_threshold_applies_to_sets_differing_only_in_unique_shingles(spark):
    rows = [
        (1, "a b c d x1"),
        (2, "a b c d x2"),
        (3, "e f g h x3"),
        (4, "e f g h x4"),
        (5, "e f g h"),
    ]
    rows += [(6, "i j k l m n o p x5"), (7, "i j k l m n o p x6")]
    result = jaccard_join(documents(spark, rows), shingle_words=1, threshold=0.8)
    expected = [
        (1, 5, 1, 0),
        (2, 5, 2, 0),
        (3, 5, 3, 1),
        (4, 5, 3, 1),
        (5, 4, 3, 2),
        (6, 9, 6, 1),
        (7, 9, 6, 1),
    ]
    assert_same_rows(result.select(RESULT_COLUMNS), expected)
