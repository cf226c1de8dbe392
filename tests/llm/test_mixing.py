"""Tests for source mixing: per-source targets, block sizes and schedule order."""

import math
import random
from collections import Counter

import pytest

from tallybridge.llm.mixing import mix_sources, materialize_schedule
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import generate_text

SCHEMA = "doc_id long, text string, source string"
BLOCK_SIZE = 16


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = rng.choices(["B", "a", "z", "é", None], [1, 10, 3, 2, 2], k=200)
    rows = [
        (doc_id, generate_text(rng, rng.choice([1, 5, 30, 200])), source)
        for doc_id, source in enumerate(sources)
    ]
    return [*rows, rows[0], (None, "no id", "a"), (500, None, "a"), (501, " ", "empty")]


@pytest.fixture(scope="module")
def mixture(spark, rows):
    return mix_sources(
        spark.createDataFrame(rows, SCHEMA), (5, 2, 1), 1.5, 2, BLOCK_SIZE
    )


def compute_source_sizes(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(brute_force.split_words(text))
    return sizes


def test_sampled_word_counts_match_source_targets(mixture, rows):
    weights = {"B": 5, "a": 2, "empty": 1, "z": 5, "é": 2, None: 1}
    sizes = compute_source_sizes(rows)
    documents = mixture.documents.collect()
    targets = brute_force.targets(sizes, weights, 1.5, 2)
    assert len(documents) == len(rows)
    sampled_counts = Counter()
    for row in documents:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken <= 2 * row.size
        sampled_counts[row.source] += row.taken
    assert sampled_counts == {
        source: math.floor(target) for source, target in targets.items()
    }


def test_slots_follow_van_der_corput_order_with_equal_block_sizes(mixture):
    slot_sizes, slot_sources = Counter(), {}
    for chunk in mixture.schedule.orderBy("slot", "position").collect():
        assert (
            chunk.position == slot_sizes[chunk.slot]
            and slot_sources.setdefault(chunk.slot, chunk.source) == chunk.source
        )
        slot_sizes[chunk.slot] += chunk.end - chunk.start
    assert list(slot_sources) == list(range(len(slot_sources)))
    last_slots = {source: slot for slot, source in slot_sources.items()}
    assert all(
        n_words == BLOCK_SIZE or slot in last_slots.values()
        for slot, n_words in slot_sizes.items()
    )

    sorted_sources = sorted(
        slot_sources.values(), key=lambda source: (source is None, source)
    )
    n_bits = (len(sorted_sources) - 1).bit_length()
    bit_reversed_indices = (int(f"{i:0{n_bits}b}"[::-1], 2) for i in range(2**n_bits))
    assert list(slot_sources.values()) == [
        sorted_sources[i] for i in bit_reversed_indices if i < len(sorted_sources)
    ]


def test_schedule_is_independent_of_partitioning(mixture, strained, rows):
    repartitioned = mix_sources(
        strained.createDataFrame(rows[::-1], SCHEMA).repartition(3),
        (5, 2, 1),
        1.5,
        2,
        BLOCK_SIZE,
    )
    assert_same_rows(repartitioned.schedule, mixture.schedule)


def test_materialized_chunks_contain_all_words_of_weighted_sources(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "'mine' AS start", "'mine' AS _key"
    )
    schedule = mix_sources(
        docs, {"a": 1, None: 3, "z": 0}, volume=10, max_epochs=2, block_words=BLOCK_SIZE
    ).schedule
    chunks = materialize_schedule(docs, schedule).collect()
    assert all(
        len(chunk.text.split()) == chunk.n_words and chunk.start == chunk._key == "mine"
        for chunk in chunks
    )
    weighted_docs = [
        (doc_id, text)
        for doc_id, text, source in rows
        if text and source in ("a", None)
    ]
    expected = [
        (doc_id, word) for doc_id, text in weighted_docs for word in text.split()
    ]
    assert_same_rows(
        [(chunk.doc_id, word) for chunk in chunks for word in chunk.text.split()],
        2 * expected,
    )
