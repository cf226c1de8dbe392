"""Tests for removing repeated byte sequences and passages."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallybridge.llm.substrings import SuffixAutomaton, remove_repeated_passages
from tallybridge.llm.suffixes import find_equal_windows, remove_repeated_bytes
from tallybridge.llm.texts import TextBuffer
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_text, make_corpus_with_duplicates

BYTE_RESULT_COLUMNS = ["doc_id", "n_bytes", "n_removed", "removed_spans", "kept_bytes"]
WORD_RESULT_COLUMNS = ["doc_id", "n_words", "n_removed", "removed_spans", "kept_text"]


@pytest.mark.parametrize(
    "session, length", [("spark", 100), ("strained", 100), ("strained", 21)]
)
def test_bytes_match_brute_force(request, session, length):
    rows = make_corpus_with_duplicates(seed=length)
    result = remove_repeated_bytes(
        documents(request.getfixturevalue(session), rows), length
    )
    assert_same_rows(
        result.select(BYTE_RESULT_COLUMNS), brute_force.repeated_bytes(rows, length)
    )


@pytest.mark.parametrize(
    "session, min_words, shard_words", [("spark", 13, 100_000), ("strained", 4, 600)]
)
def test_passages_match_brute_force(request, session, min_words, shard_words):
    rows = make_corpus_with_duplicates(seed=min_words)
    result = remove_repeated_passages(
        documents(request.getfixturevalue(session), rows), min_words, shard_words
    )
    assert_same_rows(
        result.select(WORD_RESULT_COLUMNS),
        brute_force.repeated_passages(rows, min_words),
    )


def test_removes_all_occurrences_from_first_document_of_multi_document_partition(spark):
    rng = random.Random(0)
    passage = generate_text(rng, 13)
    first = [(1, passage)]
    second = [
        (2, " ".join(f"{passage} {generate_text(rng, 150)}" for _ in range(8))),
        (3, passage),
    ]
    result = remove_repeated_passages(
        documents(spark, first).union(documents(spark, second).repartition(1))
    )
    assert_same_rows(
        result.select(WORD_RESULT_COLUMNS),
        brute_force.repeated_passages(first + second, 13),
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_rows_with_null_or_equal_ids_are_not_deduplicated_against_each_other(
    spark, remove
):
    rng = random.Random(0)
    text = generate_text(rng, 300)
    other_text = generate_text(rng, 40)
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (1, other_text),
        (2, text),
        (2, text),
        (2, "short"),
        (None, other_text),
    ]
    result = remove(documents(spark, rows)).selectExpr(
        "doc_id", "text", "n_removed > 0"
    )
    assert_same_rows(
        result, [(doc_id, body, (doc_id, body) == (2, text)) for doc_id, body in rows]
    )


@given(st.text("ab", max_size=80), st.integers(8, 20))
def test_find_equal_windows_groups_only_repeated_windows_in_sorted_order(text, depth):
    starts = np.arange(max(0, len(text) - depth + 1))
    suffixes, group_starts = find_equal_windows(
        TextBuffer(pa.array([text])), starts, np.zeros_like(starts), depth
    )
    windows = [text[pos : pos + depth] for pos in starts]
    assert [windows[pos] for pos in suffixes] == sorted(
        window for window in windows if windows.count(window) > 1
    )
    assert [windows[pos] for pos in suffixes[group_starts]] == sorted(
        {windows[pos] for pos in suffixes}
    )


@given(
    st.lists(st.text("abc", max_size=12), max_size=5),
    st.text("abcd", max_size=12),
    st.integers(0, 5),
)
def test_matching_statistics_count_only_earlier_documents(passages, query, doc_id):
    packed = SuffixAutomaton.build(
        (i, " ".join(passage).encode()) for i, passage in enumerate(passages)
    )
    prior_text = "|".join(passages[:doc_id])
    expected = [
        max(n for n in range(end + 1) if query[end - n : end] in prior_text)
        for end in range(1, len(query) + 1)
    ]
    assert (
        SuffixAutomaton(packed).matching_statistics(" ".join(query).encode(), doc_id)
        == expected
    )
