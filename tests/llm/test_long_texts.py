"""Tests for the text operators on a synthetic document larger than a task's batch size (SLICE_BYTES)."""

import random

import pytest

from tallybridge.llm.decontamination import find_contamination
from tallybridge.llm.jaccard import jaccard_join
from tallybridge.llm.mixing import mix_sources, materialize_schedule
from tallybridge.llm.substrings import remove_repeated_passages
from tallybridge.llm.suffixes import remove_repeated_bytes
from tallybridge.llm.texts import SLICE_BYTES
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import documents

N_WORDS = 200_000
_rng = random.Random(0)
WORDS = [_rng.randbytes(8).hex() for _ in range(N_WORDS)]
LONG = " ".join(WORDS)
ENDING = " ".join(WORDS[-20:])


@pytest.fixture
def docs(spark):
    assert len(LONG) - len(ENDING) > SLICE_BYTES
    return documents(spark, [(1, ENDING), (2, LONG), (3, None)])


def test_links_near_duplicate_but_not_shared_prefix(spark):
    rows = [(1, LONG), (2, " ".join(WORDS[20_000:])), (3, " ".join(WORDS[:100_000]))]
    result = jaccard_join(documents(spark, rows)).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )
    assert_same_rows(result, brute_force.cluster_by_jaccard(rows, 5, 0.8))


def test_removes_repeated_bytes_at_end_of_document(docs):
    result = remove_repeated_bytes(docs, length=100).select(
        "doc_id", "n_bytes", "n_removed"
    )
    assert_same_rows(
        result, [(1, len(ENDING), 0), (2, len(LONG), len(ENDING)), (3, 0, 0)]
    )


def test_removes_repeated_passage_at_end_of_document(docs):
    deduplicated_texts = dict(
        remove_repeated_passages(docs).select("doc_id", "kept_text").collect()
    )
    assert deduplicated_texts == {1: ENDING, 2: " ".join(WORDS[:-20]), 3: ""}


def test_finds_benchmark_item_at_end_of_document(spark, docs):
    result = find_contamination(
        docs, spark.createDataFrame([(7, ENDING)], "item_id long, text string")
    )
    assert_same_rows(
        result.select("doc_id", "n_words", "n_hit"),
        [(1, 20, 20), (2, N_WORDS, 20), (3, 0, 0)],
    )


def test_single_epoch_mixture_contains_every_word(docs):
    docs = docs.selectExpr("*", "'web' AS source")
    chunks = (
        materialize_schedule(docs, mix_sources(docs, weights=[1]).schedule)
        .filter("doc_id = 2")
        .collect()
    )
    assert sorted(word for chunk in chunks for word in chunk.text.split()) == sorted(
        WORDS
    )
