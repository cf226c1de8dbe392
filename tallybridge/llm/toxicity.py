"""Toxicity severity scoring using cumulative-link ordinal regression on sparse features.

All grades share one weight vector and are separated by ordered thresholds:

    P(grade <= k | x)  =  sigmoid(threshold[k] - weights . x)

See McCullagh, Regression Models for Ordinal Data (1980). The features are log-scaled word counts,
word prefix counts and document length. Prefixes catch inflected and compound slurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from tallybridge.llm import frames
from tallybridge.llm.texts import (
    ALPHANUMERIC_TABLE,
    TextBuffer,
    counts_to_offsets,
    to_list_array,
    map_slices,
    make_text_udf,
)

_PREFIX_LENGTHS = (4, 5, 6, 7, 8)
_SWEEPS_PER_CYCLE = 10
_MAX_NEW_FEATURES_PER_CYCLE = 100
# Convergence tolerance: the minimum relative decrease in the objective needed to keep iterating.
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class SeverityModel:
    """Fitted ordinal model. ``weights`` has one entry per feature hash in ``terms``, then one for document length."""

    grades: np.ndarray
    thresholds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    penalty: float = 0.5,
    terms_at_once: int = 2_000,
) -> SeverityModel:
    """Fit the model on documents that have a numeric ``grade`` in ``labels`` (higher is more severe).

    Trains on the full text of up to ``max_rows`` labelled documents, sampled by hash. ``penalty`` is
    the L1 regularisation strength. The vocabulary is not capped: Spark aggregates the gradient of
    every term, terms whose gradient exceeds the penalty are added to the active set, and the model is
    refitted until the objective converges. ``terms_at_once`` only limits the terms added per iteration.

    Rows without an id, a text or a finite grade are skipped. Duplicate ids use the maximum grade and
    text. With only one distinct grade the model always predicts that grade; with none it predicts 0.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text").dropna()
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "double(grade) AS grade"
    ).where("abs(grade) < double('inf')")
    valid_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id")).limit(max_rows)
    train_df = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.max("text").alias("text"))
    )
    train_df = frames.checkpoint_to_parquet(train_df, "graded-texts")

    model, objective = _fit_terms(train_df, np.zeros(0, np.int64), penalty)
    while len(model.grades) > 1 and len(
        new_terms := _select_candidate_terms(train_df, model, penalty, terms_at_once)
    ):
        prev_objective, (model, objective) = objective, _fit_terms(
            train_df, new_terms, penalty, model
        )
        if _has_converged(prev_objective, objective):
            break
    return model


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``severity`` (expected grade), ``grade`` (median grade) and ``toxic`` columns.

    A text is toxic if its probability of exceeding the lowest grade is above 0.5; ties resolve to the
    lower grade. Null texts and texts with no words get the lowest grade with probability 1. Scores
    depend only on the text, so duplicate rows get the same result. Empty input gives empty output.
    Long texts are not truncated; time and memory are linear in text length.
    """
    score_udf = make_text_udf(
        partial(_predict_severity, model),
        "severity double, grade double, toxic boolean",
    )
    return frames.with_derived_columns(
        docs,
        score_udf(col("text").cast("string")),
        frames.fields("severity", "grade", "toxic"),
    )


def _fit_terms(
    train_df: DataFrame,
    new_terms: np.ndarray,
    penalty: float,
    model: SeverityModel | None = None,
) -> tuple[SeverityModel, float]:
    """Fit on ``new_terms`` plus the terms of a previous ``model``, and return the new model and its objective."""
    terms = np.concatenate([new_terms, model.terms]) if model else new_terms
    features = map_slices(
        train_df,
        partial(_featurize_batch, terms),
        "doc_id long, grade double, at array<int>, x array<float>",
    )
    features = features.toArrow().sort_by("doc_id")
    grades, ranks = np.unique(features["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return (
            SeverityModel(
                grades if len(grades) else np.zeros(1),
                np.zeros(0),
                terms[:0],
                np.zeros(1),
            ),
            0.0,
        )
    col_idx, x = features["at"].combine_chunks(), features["x"].combine_chunks()
    row_idx, col_idx, x = (
        values.to_numpy()
        for values in (pc.list_parent_indices(col_idx), col_idx.flatten(), x.flatten())
    )
    warm_start = (
        (model.thresholds, np.concatenate([np.zeros(len(new_terms)), model.weights]))
        if model
        else None
    )
    thresholds, weights = fit_cumulative_link(
        row_idx, col_idx, x, len(terms) + 1, ranks, penalty, warm_start
    )
    scores = np.bincount(row_idx, x * weights[col_idx], len(ranks))
    active_idx = np.flatnonzero(weights[:-1])
    objective = (
        _negative_log_likelihood(_cuts(thresholds), ranks, scores)
        + penalty * np.abs(weights).sum()
    )
    return (
        SeverityModel(
            grades, thresholds, terms[active_idx], weights[[*active_idx, -1]]
        ),
        objective,
    )


def _select_candidate_terms(
    train_df: DataFrame, model: SeverityModel, penalty: float, n_terms: int
) -> np.ndarray:
    """Return the top ``n_terms`` inactive terms whose gradient exceeds the penalty, ranked by Newton step gain."""
    derivatives = map_slices(
        train_df,
        partial(_compute_term_derivatives, model),
        "term long, slope double, curvature double",
    )
    derivatives = derivatives.groupBy("term").agg(
        *(F.sum(name).cast("float").alias(name) for name in ("slope", "curvature"))
    )
    excess = F.abs("slope") - penalty
    candidates = derivatives.where(
        (excess > 0) & ~col("term").isin(model.terms.tolist())
    )
    top_terms = candidates.orderBy(
        desc(excess * excess / (col("curvature") + 1)), "term"
    ).limit(n_terms)
    return np.array([row.term for row in top_terms.collect()], np.int64)


def _extract_terms(
    column: pa.Array,
) -> tuple[np.ndarray, np.ndarray, Iterator[np.ndarray]]:
    """Tokenise the texts and return each token's row index and vocabulary id, plus the vocabulary's term hashes.

    The iterator yields one hash array for whole words, then one per prefix length. A hash of 0 means no term.
    """
    texts = TextBuffer(column, lower=True)
    words = texts.words(ALPHANUMERIC_TABLE)
    word_ids, word_hashes = pd.factorize(
        texts.hashes(words.starts, words.ends).view(np.int64)
    )
    starts, ends = np.empty((2, len(word_hashes)), np.int64)
    starts[word_ids], ends[word_ids] = words.starts, words.ends

    def iter_term_hashes() -> Iterator[np.ndarray]:
        yield word_hashes
        for length in _PREFIX_LENGTHS:
            prefix_hashes = ~texts.hashes(
                starts, np.minimum(starts + length, ends)
            ).view(np.int64)
            yield np.where(starts + length < ends, prefix_hashes, 0)

    return np.repeat(np.arange(len(column)), words.counts), word_ids, iter_term_hashes()


def _compute_term_derivatives(
    model: SeverityModel, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Compute this batch's contribution to the first and second loss derivatives with respect to each term weight."""
    ranks = np.searchsorted(model.grades, batch["grade"].to_numpy())
    gradients, hessians = _compute_loss_derivatives(
        _cuts(model.thresholds), ranks, _compute_linear_scores(model, batch["text"])[0]
    )
    row_idx, word_ids, hash_arrays = _extract_terms(batch["text"])
    partial_sums = []
    for term_hashes in hash_arrays:
        term_ids, terms = pd.factorize(term_hashes)
        packed_keys, counts = np.unique(
            row_idx << 32 | term_ids[word_ids], return_counts=True
        )
        doc_idx, term_idx, x = (
            packed_keys >> 32,
            packed_keys & 0xFFFFFFFF,
            np.log1p(counts),
        )
        contributions = {
            "slope": gradients[doc_idx] * x,
            "curvature": hessians[doc_idx] * x * x,
        }
        sums = {
            name: np.bincount(term_idx, values, len(terms)).astype(float)
            for name, values in contributions.items()
        }
        partial_sums.append(pa.record_batch({"term": terms} | sums).filter(terms != 0))
    return pa.concat_batches(partial_sums)


def _build_sparse_features(
    terms: np.ndarray, column: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature matrix in COO format (row indices, column indices, values), sorted by row."""
    row_idx, word_ids, hash_arrays = _extract_terms(column)
    vocabulary = pd.Index(terms)
    packed_keys = [row_idx << 32 | len(terms)]
    for term_hashes in hash_arrays:
        col_idx = vocabulary.get_indexer(term_hashes)[word_ids]
        packed_keys.append(row_idx[col_idx >= 0] << 32 | col_idx[col_idx >= 0])
    packed_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    return packed_keys >> 32, packed_keys & 0xFFFFFFFF, np.log1p(counts)


def _featurize_batch(terms: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
    row_idx, col_idx, x = _build_sparse_features(terms, batch["text"])
    offsets = np.searchsorted(row_idx, np.arange(len(batch) + 1))
    features = {
        "at": to_list_array(col_idx.astype(np.int32), offsets),
        "x": to_list_array(x.astype(np.float32), offsets),
    }
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "grade": batch["grade"]} | features
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _cuts(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])


def _negative_log_likelihood(
    cuts: np.ndarray, ranks: np.ndarray, scores: np.ndarray
) -> float:
    """Compute the negative log likelihood, avoiding catastrophic cancellation far from the thresholds."""
    tails = np.logaddexp(0, cuts[ranks] - scores) + np.logaddexp(
        0, scores - cuts[ranks + 1]
    )
    return (tails - np.log(-np.expm1(-np.diff(cuts)))[ranks]).sum()


def _compute_loss_derivatives(
    cuts: np.ndarray, ranks: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and second derivatives of each row's loss with respect to its score."""
    lower, upper = (_sigmoid(cuts[ranks + offset] - scores) for offset in (0, 1))
    return 1 - lower - upper, lower * (1 - lower) + upper * (1 - upper)


def _has_converged(prev_objective: float, objective: float) -> bool:
    return not prev_objective - objective > _TOLERANCE * max(objective, 1)


def fit_cumulative_link(
    row: np.ndarray,
    column: np.ndarray,
    x: np.ndarray,
    n_columns: int,
    ranks: np.ndarray,
    penalty: float,
    warm_start: tuple[np.ndarray, np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit thresholds and weights on a sparse COO matrix. The labels in ``ranks`` must be contiguous from 0.

    Runs coordinate descent with Newton steps over the active set, starting from ``warm_start`` if given.
    Each cycle adds the inactive features whose gradient exceeds the penalty the most, and fitting stops
    when the objective converges. Columns present in most rows are mean-centred during the fit; otherwise
    their updates and the threshold updates would cancel each other out.
    """
    order = np.argsort(column, kind="stable")
    offsets = counts_to_offsets(np.bincount(column, minlength=n_columns))[1:-1]
    rows_by_col = np.split(row[order], offsets)
    values_by_col = np.split(x[order].astype(float), offsets)
    means = np.zeros(n_columns)
    for j in (j for j in range(n_columns) if 2 * len(rows_by_col[j]) > len(ranks)):
        dense = np.bincount(rows_by_col[j], values_by_col[j], len(ranks))
        rows_by_col[j], means[j], values_by_col[j] = (
            np.arange(len(ranks)),
            dense.mean(),
            dense - dense.mean(),
        )

    cdf = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    thresholds, weights = (
        (warm_start[0], warm_start[1].copy())
        if warm_start
        else (np.log(cdf / (1 - cdf)), np.zeros(n_columns))
    )
    cuts = _cuts(thresholds - means @ weights)
    scores = np.bincount(row, x * weights[column], len(ranks)) - means @ weights

    def compute_derivatives(j: int) -> tuple[float, float]:
        gradients, hessians = _compute_loss_derivatives(
            cuts, ranks[rows_by_col[j]], scores[rows_by_col[j]]
        )
        return gradients @ values_by_col[j], hessians @ values_by_col[j] ** 2 + 1e-9

    objective = np.inf
    while True:
        gradients = _compute_loss_derivatives(cuts, ranks, scores)[0]
        inactive_gradients = np.abs(
            np.bincount(column, gradients[row] * x, n_columns) - means * gradients.sum()
        ) * (weights == 0)
        new_features = [
            j
            for j in np.argsort(-inactive_gradients)[:_MAX_NEW_FEATURES_PER_CYCLE]
            if inactive_gradients[j] > penalty
        ]
        active_set = [*np.flatnonzero(weights), *new_features]
        for _ in range(_SWEEPS_PER_CYCLE):
            for j in active_set:
                gradient, hessian = compute_derivatives(j)
                unpenalised = weights[j] - gradient / hessian
                soft_thresholded = np.sign(unpenalised) * max(
                    abs(unpenalised) - penalty / hessian, 0
                )
                if step := min(max(soft_thresholded - weights[j], -0.5), 0.5):
                    weights[j] += step
                    scores[rows_by_col[j]] += step * values_by_col[j]
            _update_thresholds(cuts, ranks, scores)
        prev_objective = objective
        objective = (
            _negative_log_likelihood(cuts, ranks, scores)
            + penalty * np.abs(weights).sum()
        )
        if _has_converged(prev_objective, objective):
            return cuts[1:-1] + means @ weights, weights


def _update_thresholds(cuts: np.ndarray, ranks: np.ndarray, scores: np.ndarray) -> None:
    """Apply one Newton step to each threshold in place, clipped to preserve their order."""
    for k in range(1, len(cuts) - 1):
        p_lower, p_upper = (
            _sigmoid(cuts[k] - scores[ranks == rank]) for rank in (k - 1, k)
        )
        gaps = np.diff(cuts[k - 1 : k + 2])
        gap_gradients = 1 / np.expm1(gaps)
        class_counts = np.array([len(p_lower), len(p_upper)])
        gradient = (
            (p_lower - 1).sum()
            + p_upper.sum()
            + (class_counts * gap_gradients) @ [-1, 1]
        )
        hessian = (
            p_lower @ (1 - p_lower)
            + p_upper @ (1 - p_upper)
            + class_counts @ (gap_gradients + gap_gradients**2)
            + 1e-9
        )
        cuts[k] += np.clip(
            -gradient / hessian, -min(gaps[0] / 2, 1), min(gaps[1] / 2, 1)
        )


def _compute_linear_scores(
    model: SeverityModel, column: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's linear score and a mask of the texts that have at least one feature."""
    row_idx, col_idx, x = _build_sparse_features(model.terms, column)
    return (
        np.bincount(row_idx, x * model.weights[col_idx], len(column)),
        np.bincount(row_idx, minlength=len(column)) > 0,
    )


def _predict_severity(model: SeverityModel, column: pa.Array) -> dict:
    scores, has_words = _compute_linear_scores(model, column)
    p_above = _sigmoid(scores[:, None] - model.thresholds) * has_words[:, None]
    rank = (p_above > 0.5).sum(axis=1)
    return {
        "severity": model.grades[0] + p_above @ np.diff(model.grades),
        "grade": model.grades[rank],
        "toxic": rank > 0,
    }
