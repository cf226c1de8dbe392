"""Tests for PII sanitisation. All names, addresses and numbers are synthetic."""

import math
import random
import re
import string
import time
from collections import Counter
from itertools import islice, product

import pytest

from tallybridge.llm.pii import sanitise
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

FRAGMENTS = [
    *"a.b@c.example x@y ann+1@x-y.example.org _ @ . - + ( ) 🙂 é 7 00 255 256".split(),
    *[
        "10.0.0.255",
        "1.2.3.256",
        "001.2.3.0000000000004",
        "1.2.3.4.5.6.7.8",
        "99999999999.1.1.1",
    ],
    *[
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "4222222222222",
        "+1 (555) 010-9999",
        "+12345678",
        " ",
        " ",
        "\n",
    ],
]


def run_sanitiser(spark, rows, **options):
    result = sanitise(documents(spark, rows), **options).collect()
    assert len(result) == len(rows)
    return {(row.doc_id, row.text): row for row in result}


def test_pii_spans_match_reference_patterns(any_session):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(400)
    ] + EDGE_CASE_TEXTS
    rows = [*enumerate(texts), (0, texts[0]), (1, texts[2]), (None, "a@b.example")]
    for (_, text), row in run_sanitiser(any_session, rows).items():
        assert [
            span[:3] for span in row.pii_spans if span.kind != "term"
        ] == brute_force.find_pii(text)
        assert row.pii_spans or row.sanitised_text == text


def test_masks_overlapping_and_very_long_matches(spark):
    long_runs = f"{'a' * 200_000} {'1 ' * 100_000}x{'2' * 100_000}. "
    expected = {
        "\ufeff🙂 a@b.example,\ufeff 10.0.0.1": "\ufeff🙂 [EMAIL],\ufeff [IP]",
        "call +4222222222222 now": "call [PHONE] now",
        f"{long_runs}z@y{'.x' * 50_000}": f"{long_runs}[EMAIL]",
    }
    result = run_sanitiser(spark, list(enumerate(expected)), min_texts=2)
    assert {text: row.sanitised_text for (_, text), row in result.items()} == expected


def test_terms_that_disclose_an_entity_are_generalised_or_removed(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, f"write to the marble shop {generate_text(rng, 10)}")
        for doc_id in range(200)
    ]
    disclosing_rows = [
        (200 + n, f"Write to Qwyx Marzipanski, q@m.example, {n}{'.' * 300} QWYX")
        for n in range(4)
    ]
    duplicate_rows = [(300 + n, "Zzyzx has 10.1.1.1") for n in range(4)]
    named_entity_rows = [
        (400 + n, f"the Ulm Clinic treats jabberwocky {n}") for n in range(3)
    ]
    no_entity_row = (500, "Qwyx alone")
    result = run_sanitiser(
        spark,
        [*rows, *disclosing_rows, *duplicate_rows, *named_entity_rows, no_entity_row],
        names=["ulm clinic"],
        min_texts=2,
    )

    assert (
        result[disclosing_rows[0]].sanitised_text
        == f"Write to [REMOVED] mar*, [EMAIL], 0{'.' * 300} [REMOVED]"
    )
    first_spans = [span[:3] for span in result[disclosing_rows[0]].pii_spans[:3]]
    assert first_spans == [("email", 27, 38), ("term", 9, 13), ("term", 14, 25)]
    assert result[duplicate_rows[0]].sanitised_text == "Zzyzx has [IP]"
    assert (
        result[named_entity_rows[0]].sanitised_text
        == "the [NAME] [REMOVED] [REMOVED] 0"
    )
    assert all(result[row].sanitised_text == row[1] for row in [*rows, no_entity_row])


def test_single_cooccurrence_redacts_rare_term_at_any_distance(spark):
    rows = [(doc_id, f"ask the clerk at desk {doc_id}") for doc_id in range(50)]
    pii_row = (50, f"Quibbler {'. ' * 200}ask the clerk Ozymandra at 10.1.1.1")
    expected = f"[REMOVED] {'. ' * 200}ask the clerk [REMOVED] at [IP]"
    assert run_sanitiser(spark, [*rows, pii_row])[pii_row].sanitised_text == expected


def test_distant_cooccurrences_count_towards_disclosure_of_nearby_terms(spark):
    rows = [(doc_id, f"ask the clerk at desk {doc_id}") for doc_id in range(50)]
    gaps = [" "] * 3 + [" ." * 200] * 7
    pii_rows = [
        (50 + n, f"Quibbler{gap}at 10.1.1.1 desk {n}") for n, gap in enumerate(gaps)
    ]
    result = run_sanitiser(spark, [*rows, *pii_rows], min_texts=2)
    expected = [f"[REMOVED]{gap}at [IP] desk {n}" for n, gap in enumerate(gaps)]
    assert [result[row].sanitised_text for row in pii_rows] == expected


@pytest.mark.parametrize(
    "max_disclosure, min_texts, min_plain_texts",
    [(0.9, 1, 1), (0.55, 2, 2), (0.55, 1, 3)],
)
def test_term_spans_match_brute_force(
    any_session, max_disclosure, min_texts, min_plain_texts
):
    rng = random.Random(2)
    ip_pools = [[f"10.0.0.{octet}" for octet in range(size)] for size in (3, 12, 250)]
    texts = [
        f"{generate_text(rng, 70)} {', '.join(rng.sample(rng.choice(ip_pools), rng.randint(0, 3)))}"
        for _ in range(80)
    ]
    rows = [*enumerate(texts + texts[:10]), (11, texts[11]), (None, texts[12])]
    terms = {
        text: {word.lower() for word in text.split() if word.isalpha()}
        for text in texts
    }
    entities = {text: set(re.findall(r"[0-9.]+", text)) for text in texts}
    pairs = {
        text: [(entity, term) for entity in entities[text] for term in terms[text]]
        for text in texts
    }
    n_docs = Counter(
        key for _, text in rows for key in [*terms[text], *entities[text], *pairs[text]]
    )
    n_texts = Counter(pair for text in texts for pair in pairs[text])
    name_candidates = {
        text: text.split()[text.split()[1][0].islower() :] for text in texts
    }
    names = {
        text: {word.lower() for word in name_candidates[text] if word[0].isupper()}
        for text in texts
    }
    name_pairs = {
        (entity, term)
        for text in texts
        for entity, term in pairs[text]
        if term in names[text]
    }

    def discloses(entity, term):
        prior = n_docs[entity] / len(rows)
        disclosure = math.log(n_docs[entity, term] / n_docs[term] / prior) / -math.log(
            prior
        )
        min_support = min_texts if (entity, term) in name_pairs else min_plain_texts
        return n_texts[entity, term] >= min_support and disclosure >= max_disclosure

    options = {
        "max_disclosure": max_disclosure,
        "min_texts": min_texts,
        "min_plain_texts": min_plain_texts,
    }
    result = run_sanitiser(any_session, rows, **options)
    for (_, text), row in result.items():
        disclosing_terms = {
            term for entity, term in pairs[text] if discloses(entity, term)
        }
        expected = [
            match.span()
            for match in re.finditer(r"\S+", text)
            if match[0].lower() in disclosing_terms
        ]
        assert [span[1:3] for span in row.pii_spans if span.kind == "term"] == expected


def test_redacts_injected_surnames_and_keeps_ordinary_rare_words(spark):
    rng = random.Random(3)
    syllables = [consonant + vowel for consonant in "klmnst" for vowel in "aeiou"]

    def generate_sentences(count):
        return " ".join(
            f"{generate_text(rng, 9, syllables).capitalize()}." for _ in range(count)
        )

    surnames = [f"Q{''.join(rng.choices('wxyz', k=9))}" for _ in range(100)]
    pii_texts = [
        f"{generate_sentences(5)} Ka {name} 10.0.0.{n}. {generate_sentences(5)}"
        for n, name in enumerate(surnames)
    ]
    result = run_sanitiser(
        spark,
        list(enumerate([*pii_texts, *(generate_sentences(10) for _ in range(900))])),
    )
    spans = (
        (text, span)
        for (_, text), row in result.items()
        for span in row.pii_spans
        if span.kind == "term"
    )
    n_docs = Counter(
        word for _, text in result for word in set(re.findall("[a-z]+", text.lower()))
    )
    assert sum(
        n_docs[word] == 1 for text in pii_texts for word in text.split()
    ) > 10 * len(pii_texts)
    assert sorted(text[span.start : span.end] for text, span in spans) == sorted(
        surnames
    )


def test_runtime_is_roughly_linear_in_number_of_names(spark):
    def measure_runtime(n_names):
        names = (
            "Q" + "".join(letters)
            for letters in islice(product(string.ascii_lowercase, repeat=4), n_names)
        )
        rows = [
            (0, f"{' '.join(names)} a@b.example"),
            *((doc_id, "a b example") for doc_id in range(1, 30)),
        ]
        start_time = time.monotonic()
        assert (
            sanitise(documents(spark, rows))
            .selectExpr("max(size(pii_spans))")
            .first()[0]
            == n_names + 1
        )
        return time.monotonic() - start_time

    assert 10 * measure_runtime(15_000) > measure_runtime(150_000)
