"""Tests for language identification: marginal likelihoods over segmentations and accuracy on held-out texts."""

import base64
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybridge.llm import queries
from tallybridge.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    read_vocabulary,
)
from tallybridge.llm.lattices import Lattices, Trie
from tallybridge.llm.texts import TextBuffer
from tests.llm.corpora import documents, generate_text

VOCABULARY = [b"ab", b"aba", b"ba", b"bb", b"abab", b"bbbb"]
PIECES = sorted([*VOCABULARY, *(bytes([value]) for value in range(256))])
# Synthetic languages. "xa" and "xb" use the same letters, so only multi-character tokens distinguish them.
LANGUAGES = {
    "xa": "the ing and er on".split(),
    "xb": "eth nig dan re no".split(),
    "xc": "語 言 日本 中".split(),
}


def enumerate_segmentations(word):
    if not word:
        return [[]]
    prefixes = (word[:end] for end in range(1, len(word) + 1) if word[:end] in PIECES)
    return [
        [PIECES.index(prefix), *rest]
        for prefix in prefixes
        for rest in enumerate_segmentations(word[len(prefix) :])
    ]


@settings(deadline=None, max_examples=30)
@given(
    st.lists(
        st.text("abé", min_size=1, max_size=7).map(str.encode), min_size=1, max_size=4
    )
)
def test_forward_backward_matches_sum_over_all_segmentations(words):
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    lattices = Lattices(Trie.of(VOCABULARY), TextBuffer(pa.array(words)))
    likelihoods = [
        sum(
            probabilities[segmentation].prod(axis=0)
            for segmentation in enumerate_segmentations(word)
        )
        for word in words
    ]
    assert lattices.log_likelihoods(probabilities) == pytest.approx(np.log(likelihoods))

    expected = np.zeros(probabilities.shape)
    for word, likelihood in zip(words, likelihoods):
        for segmentation in enumerate_segmentations(word):
            np.add.at(
                expected[:, 1],
                segmentation,
                3 * math.prod(probabilities[segmentation, 1]) / likelihood[1],
            )
    ones = np.ones(len(words), int)
    assert lattices.expected_counts(probabilities, ones, 3 * ones) == pytest.approx(
        expected
    )


def reference_forward_backward(word, token_ids, probabilities, max_token_bytes):
    """Return the log likelihood and expected token counts for one word in one language, computed byte by byte."""
    spans = (
        (start, end)
        for start in range(len(word))
        for end in range(start + 1, min(start + max_token_bytes, len(word)) + 1)
    )
    edges = [
        (start, end, token_ids[word[start:end]])
        for start, end in spans
        if word[start:end] in token_ids
    ]
    forward = [0] + [-math.inf] * len(word)
    backward = [-math.inf] * len(word) + [0]
    counts = Counter()
    for start, end, token_id in edges:
        forward[end] = np.logaddexp(
            forward[end], forward[start] + math.log(probabilities[token_id])
        )
    for start, end, token_id in reversed(edges):
        suffix_log_prob = backward[end] + math.log(probabilities[token_id])
        backward[start] = np.logaddexp(backward[start], suffix_log_prob)
        counts[token_id] += math.exp(forward[start] + suffix_log_prob - forward[-1])
    return forward[-1], counts


@pytest.mark.parametrize("legs_at_once", [7, 10_000])
def test_forward_backward_matches_reference_for_any_word_length(
    monkeypatch, legs_at_once
):
    monkeypatch.setattr("tallybridge.llm.lattices._LEGS_AT_ONCE", legs_at_once)
    rng = random.Random(0)
    vocabulary = [
        *VOCABULARY,
        b"b" * 70,
        *(token.encode() for token in LANGUAGES["xc"]),
    ]
    token_ids = {
        token: token_id for token_id, token in enumerate(sorted({*PIECES, *vocabulary}))
    }
    words = [
        "".join(rng.choices("ab", k=length)).encode()
        for length in (1, 31, 32, 33, 64, 65, 1_000)
    ]
    words += [b"b" * 300, "".join(rng.choices(LANGUAGES["xc"], k=400)).encode()]
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(token_ids)), 2).T
    lattices = Lattices(Trie.of(vocabulary), TextBuffer(pa.array(words)))
    language_ids = np.arange(len(words)) % 2

    reference = [
        [
            reference_forward_backward(word, token_ids, column, 70)
            for column in probabilities.T
        ]
        for word in words
    ]
    assert lattices.log_likelihoods(probabilities) == pytest.approx(
        np.array([[result[0] for result in row] for row in reference])
    )
    expected = np.zeros(probabilities.shape)
    for row, column in zip(reference, language_ids):
        expected[list(row[column][1]), column] += 2 * np.array(
            list(row[column][1].values())
        )
    assert lattices.expected_counts(
        probabilities, language_ids, np.full(len(words), 2)
    ) == pytest.approx(expected)


def test_report_matches_reference_training_and_scoring(spark, tmp_path):
    rng = random.Random(2)
    langs = [*LANGUAGES, "xa"] * 12
    texts = [
        generate_text(rng, 1 + doc_id % 3, [*LANGUAGES[lang], "A"])
        for doc_id, lang in enumerate(langs)
    ]
    texts[2] = texts[6] = "".join(rng.choices(LANGUAGES["xc"], k=60))
    pq.write_table(
        pa.table({"doc_id": range(48), "text": texts, "lang": langs}),
        tmp_path / "documents.parquet",
    )
    token_ids = {
        token: token_id
        for token_id, token in enumerate(
            {*read_vocabulary(), *(bytes([value]) for value in range(256))}
        )
    }
    words = [[b" " + word for word in text.encode().lower().split()] for text in texts]
    train_ids = [
        doc_id for doc_id in range(48) if zlib.crc32(str(doc_id).encode()) % 4 != 2
    ]

    def compute_log_joint(lang):
        lang_doc_ids, probabilities = [
            doc_id for doc_id in train_ids if langs[doc_id] == lang
        ], np.full(len(token_ids), 1 / len(token_ids))
        for _ in range(3):
            counts = sum(
                (
                    reference_forward_backward(word, token_ids, probabilities, 50)[1]
                    for doc_id in lang_doc_ids
                    for word in words[doc_id]
                ),
                Counter(),
            )
            probabilities = np.full(len(token_ids), 0.01 / len(token_ids))
            probabilities[list(counts)] += (
                0.99 * np.array(list(counts.values())) / counts.total()
            )
        log_likelihoods = [
            sum(
                reference_forward_backward(word, token_ids, probabilities, 50)[0]
                for word in doc_words
            )
            for doc_words in words
        ]
        return np.log(len(lang_doc_ids)) + log_likelihoods

    log_joints = np.array([compute_log_joint(lang) for lang in LANGUAGES])
    result = (
        queries.predicted_languages(spark, str(tmp_path)).orderBy("doc_id").collect()
    )
    assert [row.lang_pred for row in result] == [
        [*LANGUAGES][best] for best in log_joints.argmax(axis=0)
    ]
    assert [row.score for row in result] == pytest.approx(
        np.exp(log_joints.max(axis=0) - np.logaddexp.reduce(log_joints))
    )


def test_missing_vocabulary_and_too_many_labels_raise_clear_errors(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        read_vocabulary()
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(
            spark.range(3).selectExpr("id AS doc_id", "'a' AS text", "id AS lang"),
            [],
            max_languages=2,
        )


def test_classifies_held_out_and_edge_case_texts(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, generate_text(rng, 8, LANGUAGES[lang]), lang)
        for doc_id, lang in enumerate([*LANGUAGES] * 200)
    ]
    train_rows = [
        *rows[:300],
        (None, "the", "xa"),
        (900, None, "xd"),
        (901, "the", None),
        (902, "", "xa"),
    ]
    docs = spark.createDataFrame(train_rows, "doc_id long, text string, lang string")
    model = fit_language_model(docs, read_vocabulary(), texts_per_language=60)
    assert model.languages == [*LANGUAGES]

    expected = {text: lang for _, text, lang in rows[300:]}
    expected |= {
        None: "und",
        "": "und",
        "12 + 3 🙂": "und",
        "THE" * 100_000: "xa",
        "the " * 50 + "日本" * 5_000: "xc",
    }
    result = identify_languages(
        documents(spark, list(enumerate(expected))), model
    ).collect()
    assert {row.text: row.lang_pred for row in result} == expected
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in result
    )


def test_unseen_scripts_and_base64_are_out_of_distribution(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, 20, LANGUAGES[lang]), lang)
        for doc_id, lang in enumerate([*LANGUAGES] * 40)
    ]
    model = fit_language_model(
        spark.createDataFrame(rows[:60], "doc_id long, text string, lang string"),
        read_vocabulary(),
    )
    outliers = [
        generate_text(rng, 20, "да не по ра ст".split()),
        base64.b64encode(rng.randbytes(300)).decode(),
        "",
        None,
    ]
    expected = {text: True for _, text, _ in rows[60:]} | dict.fromkeys(outliers, False)
    result = identify_languages(documents(spark, list(enumerate(expected))), model)
    assert dict(result.select("text", "is_familiar").collect()) == expected


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs = documents(spark, [(1, "abba")])
    for n_documents, expected in [({"q": 1, "p": 1}, ("p", 0.5)), ({}, ("und", 0.0))]:
        model = LanguageModel.uniform(VOCABULARY, n_documents)
        assert identify_languages(docs, model).select(
            "lang_pred", "score"
        ).collect() == [expected]
