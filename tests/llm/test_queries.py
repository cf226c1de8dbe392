"""Tests for the reports on sample and empty tables, and for operators on inputs with colliding column names."""

import base64
import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tallybridge.llm import queries
from tallybridge.llm.decontamination import find_contamination
from tallybridge.llm.jaccard import jaccard_join
from tallybridge.llm.language import LanguageModel, identify_languages
from tallybridge.llm.pii import sanitise
from tallybridge.llm.sql import load_statement
from tallybridge.llm.substrings import remove_repeated_passages
from tallybridge.llm.suffixes import remove_repeated_bytes
from tallybridge.llm.toxicity import fit_severity, score_severity
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import documents, read_sample_rows, make_corpus_with_duplicates

QUERIES = [
    queries.toxic_severity,
    queries.near_duplicate_documents,
    queries.source_mix,
    queries.archived_pages,
    queries.near_duplicate_embeddings,
    queries.personal_data,
    queries.benchmark_contamination,
    queries.repeated_bytes,
    queries.repeated_passages,
    queries.predicted_languages,
]
# Document operators, each keyed by one of its output columns.
OPERATORS = {
    "severity": lambda docs: score_severity(
        docs, fit_severity(docs, docs.selectExpr("doc_id", "doc_id AS grade"))
    ),
    "component_id": jaccard_join,
    "pii_spans": sanitise,
    "n_hit": lambda docs: find_contamination(
        docs, docs.withColumnRenamed("doc_id", "item_id")
    ),
    "kept_bytes": remove_repeated_bytes,
    "kept_text": remove_repeated_passages,
    "score": lambda docs: identify_languages(
        docs, LanguageModel.uniform([], {"en": 1})
    ),
}


def sha256(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module")
def texts(small_data):
    return read_sample_rows(small_data, "documents", "doc_id", "text")


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    data_dir, (ids, texts) = tmp_path_factory.mktemp("odd-corpus"), zip(
        *make_corpus_with_duplicates(seed=3)
    )
    tables = {
        "documents": {"doc_id": ids, "text": texts},
        "pages": {"page_id": ids, "url": texts, "html": texts},
        "benchmark": {"item_id": [None, 1, *range(1, 24)], "text": texts[-25:]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_documents",
        "archived_pages",
        "benchmark_contamination",
        "repeated_passages",
    ],
)
def test_reports_match_sql_on_edge_case_tables(spark, odd_corpus, name):
    assert_matches_sql(
        getattr(queries, name)(spark, odd_corpus), load_statement(name), odd_corpus
    )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("result", OPERATORS)
def test_extra_columns_pass_through_unless_overwritten_by_output(spark, result):
    extra_cols = "_found _value _doc_id _text_hash text_hash digest start count words row label a.b".split()
    docs = documents(spark, [(1, "a@b.example"), (2, None)])
    docs = docs.select(
        "*", *(lit("mine").alias(name) for name in [*extra_cols, result])
    )
    rows = OPERATORS[result](docs).collect()
    assert [
        [row[name] == "mine" for name in [*extra_cols, result]] for row in rows
    ] == [[True] * len(extra_cols) + [False]] * 2


def test_near_duplicates(spark, small_data, texts):
    assert_same_rows(
        queries.near_duplicate_documents(spark, small_data),
        brute_force.cluster_by_jaccard(texts, 4, 0.85),
    )


def test_repeated_bytes(spark, small_data, texts):
    expected = [
        (*counts, len(spans), sha256(kept_bytes))
        for *counts, spans, kept_bytes in brute_force.repeated_bytes(texts, 100)
    ]
    assert_same_rows(queries.repeated_bytes(spark, small_data), expected)


def test_repeated_passages(spark, small_data, texts):
    expected = [
        (*counts, sha256(kept_text))
        for *counts, _, kept_text in brute_force.repeated_passages(texts, 13)
    ]
    assert_same_rows(queries.repeated_passages(spark, small_data), expected)


def test_contamination(spark, small_data, texts):
    reference_rows = brute_force.detect_contamination(
        texts, read_sample_rows(small_data, "benchmark", "item_id", "text"), 13
    )
    expected = [
        (*counts, len(items), sha256(",".join(items)), flag)
        for *counts, items, flag in reference_rows
    ]
    assert_same_rows(queries.benchmark_contamination(spark, small_data), expected)


def test_personal_data(spark, small_data, texts):
    result = {
        row.doc_id: row for row in queries.personal_data(spark, small_data).collect()
    }
    for doc_id, text in texts:
        spans = [
            f"{pii_type}:{start}:{end}"
            for pii_type, start, end in brute_force.find_pii(text)
        ]
        counts = [
            sum(span.startswith(pii_type) for span in spans)
            for pii_type in ("email", "ip", "card", "phone")
        ]
        assert result[doc_id][1:6] == (*counts, sha256(",".join(spans)))
        assert result[doc_id].spans.startswith(",".join(spans))


def test_source_mix(spark, small_data):
    rows = read_sample_rows(small_data, "documents", "doc_id", "text", "source")
    sizes = Counter()
    sampled_words = Counter()
    for _, text, source in rows:
        sizes[source] += len(brute_force.split_words(text))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets = brute_force.targets(sizes, weights, 1.5, 2)
    result = queries.source_mix(spark, small_data).collect()
    expected = [
        (doc_id, len(brute_force.split_words(text)), sizes[source], targets[source])
        for doc_id, text, source in rows
    ]
    assert_same_rows([row[:4] for row in result], expected)
    for row in result:
        sampled_words[row.source] += row.taken
    assert sampled_words == {
        source: math.floor(target) for source, target in targets.items()
    }


def test_archived_pages(spark, small_data, tmp_path):
    pages = read_sample_rows(small_data, "pages", "page_id", "url", "html")
    pages += [
        (1_000, None, pages[0][2]),
        (-1, None, pages[0][2]),
        (1_001, None, None),
        (1_002, "u", ""),
    ]
    pq.write_table(
        pa.table(list(zip(*pages)), ["page_id", "url", "html"]),
        tmp_path / "pages.parquet",
    )
    payloads = {page_id: (html or "").encode() for page_id, _, html in sorted(pages)}
    max_page_ids = {payload: page_id for page_id, payload in payloads.items()}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if max_page_ids[payload] == page_id
            else ("revisit", max_page_ids[payload])
        )
        for page_id, payload in payloads.items()
    ]
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)), expected)


def test_held_out_languages(spark, medium_data):
    labels = dict(read_sample_rows(medium_data, "documents", "doc_id", "lang"))
    result = queries.predicted_languages(spark, medium_data)
    held_out = result.filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) >= 0.97


def test_held_out_toxicity(spark, medium_data):
    docs, labels = (
        queries.read_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    model = fit_severity(
        docs, labels.filter("doc_id % 3 != 0").selectExpr("doc_id", "toxic AS grade")
    )
    held_out = labels.filter("doc_id % 3 = 0").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    confusion_matrix = Counter(
        score_severity(docs, model)
        .join(held_out, "doc_id")
        .select("truth", "toxic")
        .collect()
    )
    assert (
        confusion_matrix[True, True]
        > confusion_matrix[True, False] + confusion_matrix[False, True]
    )
