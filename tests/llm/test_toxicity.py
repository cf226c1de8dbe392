"""Tests for ordinal regression: parameter recovery and held-out accuracy. All insults are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallybridge.llm import queries
from tallybridge.llm.toxicity import (
    SeverityModel,
    fit_cumulative_link,
    fit_severity,
    score_severity,
)
from tests.llm.corpora import documents, generate_text

LABELS_SCHEMA = "doc_id long, grade double"
INSULTS_BY_GRADE = {0: "", 1: "blorp", 2: "blorp GRAXEN", 4: "blorp graxen zzuthul"}


def test_fit_recovers_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    x = rng.random((20_000, 5)) * (rng.random((20_000, 5)) < [0.3, 0.3, 0.3, 0.3, 1])
    weights = np.array([3, -2, 0, 1, 2])
    thresholds = np.array([0, 1.5, 2])
    ranks = np.searchsorted(thresholds, x @ weights + rng.logistic(size=len(x)))
    row_idx, col_idx = np.nonzero(x)
    fitted = fit_cumulative_link(
        row_idx, col_idx, x[row_idx, col_idx], 5, ranks, penalty=1
    )
    assert np.concatenate(fitted) == pytest.approx([*thresholds, *weights], abs=0.15)


def test_predicts_four_grades_on_held_out_texts(spark):
    rng = random.Random(0)
    grades = [*INSULTS_BY_GRADE] * 200

    def make_text(grade):
        return " ".join(
            [
                generate_text(rng, rng.randint(5, 60)),
                *(
                    word + generate_text(rng, 1)
                    for word in INSULTS_BY_GRADE[grade].split()
                ),
            ]
        )

    rows = [(doc_id, make_text(grade)) for doc_id, grade in enumerate(grades)]
    docs = documents(
        spark,
        [
            *rows,
            rows[0],
            (None, "x"),
            (900, None),
            (901, "?!"),
            (902, generate_text(rng, 50_000)),
        ],
    )
    labels = [(doc_id, float(grades[doc_id])) for doc_id in range(600)]
    labels += [
        (1, 0.0),
        (2, None),
        (3, float("nan")),
        (None, 4.0),
        (900, 4.0),
        (5_000, 9.0),
    ]
    model = fit_severity(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_rows=500
    )
    assert (
        model.grades.tolist() == [*INSULTS_BY_GRADE]
        and (np.diff(model.thresholds) > 0).all()
    )

    scored = {row.doc_id: row for row in score_severity(docs, model).collect()}
    held_out = [(scored[doc_id], grades[doc_id]) for doc_id in range(600, 800)]
    assert (
        np.mean(
            [row.grade == grade and row.toxic == (grade > 0) for row, grade in held_out]
        )
        >= 0.98
    )
    assert np.mean([abs(row.severity - grade) for row, grade in held_out]) < 0.1
    assert (scored[900].severity, scored[901].severity, scored[902].toxic) == (
        0,
        0,
        False,
    )


@pytest.mark.parametrize("labels, severity", [([], 0), ([(1, 3.0), (2, 3.0)], 3)])
def test_prediction_is_constant_with_fewer_than_two_grades(spark, labels, severity):
    docs = documents(spark, [(1, "a b"), (2, "a c")])
    model = fit_severity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert (
        score_severity(docs, model).select("severity", "toxic").collect()
        == [(severity, False)] * 2
    )


def compute_reference_severities(texts, is_toxic, penalty=0.5):
    """Fit the same model on a dense matrix of all terms by accelerated proximal gradient, and return its scores."""
    stems = [
        [f"{word[:n]}-" for word in text.split() for n in range(4, 9) if n < len(word)]
        for text in texts
    ]
    counts = [
        Counter(text.split() + doc_stems) + Counter({" ": len(text.split())})
        for text, doc_stems in zip(texts, stems)
    ]
    x = np.log1p(
        [[row[term] for term in sorted(set().union(*counts))] for row in counts]
    )
    x = np.column_stack([np.ones(len(x)), x - x.mean(axis=0)])
    step_size = 4 / np.linalg.norm(x, 2) ** 2
    weights = np.zeros(x.shape[1])
    lookahead = weights
    shrinkage = step_size * penalty * (np.arange(len(weights)) > 0)
    for iteration in range(5_000):
        updated = lookahead - step_size * x.T @ (
            1 / (1 + np.exp(-x @ lookahead)) - is_toxic
        )
        prev_weights = weights
        weights = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    return 1 / (1 + np.exp(-x @ weights))


def test_fit_reaches_optimum_over_all_terms_regardless_of_term_batch_size(
    spark, tmp_path
):
    rng = random.Random(1)
    is_toxic = np.arange(150) % 3 == 0
    insults = [
        rng.choice(["blorps", "blorped", "graxen", "zzuthul", ""]) * int(toxic)
        for toxic in is_toxic
    ]
    texts = [
        f"{generate_text(rng, rng.randint(3, 25), 'ka lo mi ne'.split())} {insult}"
        for insult in insults
    ]
    pq.write_table(
        pa.table({"doc_id": range(150), "text": texts}), tmp_path / "documents.parquet"
    )
    pq.write_table(
        pa.table({"doc_id": range(150), "toxic": is_toxic.astype(int)}),
        tmp_path / "labels.parquet",
    )
    docs, labels = (
        queries.read_table(spark, str(tmp_path), name)
        for name in ("documents", "labels")
    )
    small_batch_model = fit_severity(
        docs, labels.selectExpr("doc_id", "toxic AS grade"), terms_at_once=8
    )
    expected = pytest.approx(compute_reference_severities(texts, is_toxic), abs=0.01)
    assert len(small_batch_model.terms) > 8
    for result in (
        queries.toxic_severity(spark, str(tmp_path)),
        score_severity(docs, small_batch_model),
    ):
        assert [row.severity for row in result.orderBy("doc_id").collect()] == expected


def test_probability_tie_resolves_to_lower_grade(spark):
    model = SeverityModel(
        np.array([0.0, 1.0]), np.zeros(1), np.zeros(0, np.int64), np.zeros(1)
    )
    assert score_severity(documents(spark, [(1, "ka")]), model).first()[2:] == (
        0.5,
        0,
        False,
    )
