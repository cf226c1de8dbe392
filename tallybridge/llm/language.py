"""Language identification with unigram models over a fixed vocabulary, marginalised over segmentations.

Each language has its own probability distribution over the pieces of one public tokenizer's
vocabulary. The likelihood of a text is the sum, over all segmentations into pieces, of the product
of the piece probabilities. The forward algorithm computes that sum, and expectation maximisation
(EM) fits the probabilities; the tokenizer's own segmentation is never used.

Text is split into words, with A to Z lowercased and each word prefixed by one space. Pieces never
cross word boundaries, so the likelihood factorises and a task computes it once per distinct word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, pmod, when, xxhash64

from tallybridge.llm import frames
from tallybridge.llm.lattices import Lattices, Trie
from tallybridge.llm.texts import TextBuffer, map_slices, make_text_udf
from tallybridge.llm.tokens import resolve_tokenizer_path
from tallybridge.operators.scaling import lookup_join, checkpoint_with_stats

UNDETERMINED = "und"

_UNIFORM_SMOOTHING_WEIGHT = 0.01


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """Read a SentencePiece model's pieces, by default the 32,000 of ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``."""
    model = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(path, "piece_bpe_32k.model")
    )
    return [
        model.id_to_piece(piece_id).replace("\u2581", " ").encode()
        for piece_id in range(model.get_piece_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    ]


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``probabilities`` has one row per trie piece and one column per language."""

    languages: list[str]
    priors: np.ndarray
    probabilities: np.ndarray
    trie: Trie

    @classmethod
    def uniform(
        cls, vocabulary: Iterable[bytes], doc_counts: dict[str, int]
    ) -> LanguageModel:
        """Create the initial model for training, with uniform piece probabilities and priors from document counts."""
        trie = Trie.of(vocabulary)
        languages = sorted(doc_counts)
        priors = np.array(
            [doc_counts[language] / sum(doc_counts.values()) for language in languages]
        )
        return cls(
            languages,
            priors,
            np.full((trie.n_pieces, len(languages)), 1 / trie.n_pieces),
            trie,
        )

    def shared(self, spark: SparkSession) -> Callable[[], LanguageModel]:
        """Broadcast the model and return a getter for tasks. Its size is vocabulary size times language count."""
        broadcast = spark.sparkContext.broadcast(
            (self.languages, self.priors, self.probabilities, *self.trie)
        )
        return lambda: LanguageModel(*broadcast.value[:3], Trie(*broadcast.value[3:]))


def fit_language_model(
    docs: DataFrame,
    vocabulary: Iterable[bytes],
    texts_per_language: int = 10_000,
    n_iterations: int = 3,
    max_languages: int = 1_000,
) -> LanguageModel:
    """Fit a model for each language in ``lang`` on ``text``, ignoring rows where either is null.

    Languages with more than ``texts_per_language`` rows are downsampled by hash to about that many
    full texts. Priors are computed from all labelled rows. If no row is usable, the model has no
    languages. The model is broadcast to every task, so more than ``max_languages`` distinct labels
    raise a ``ValueError``.
    """
    labelled = docs.selectExpr(
        "doc_id", "string(lang) AS lang", "string(text) AS text"
    ).dropna(subset=["lang", "text"])
    doc_counts = checkpoint_with_stats(labelled.groupBy("lang").count())
    if doc_counts.n_rows > max_languages:
        raise ValueError(
            f"lang has {doc_counts.n_rows} different values, and max_languages is {max_languages}"
        )
    model = LanguageModel.uniform(vocabulary, dict(doc_counts.rows.collect()))
    if not model.languages:
        return model
    is_sampled = pmod(xxhash64("doc_id", "text"), "count") < texts_per_language
    sample = lookup_join(labelled, doc_counts, ["lang"]).where(is_sampled)
    language_id = (array_position(lit(model.languages), col("lang")) - 1).alias(
        "language"
    )
    word_counts = map_slices(
        sample.select(language_id, "text"),
        _count_words,
        "language long, word binary, n long",
    )
    word_counts = frames.checkpoint_to_parquet(
        word_counts.groupBy("language", "word").agg(F.sum("n").alias("n")),
        "word-counts",
    )

    for _ in range(n_iterations):
        get_model = model.shared(docs.sparkSession)
        expected_counts = word_counts.mapInArrow(
            lambda batches: _compute_expected_counts(get_model(), batches),
            "piece long, language long, n double",
        )
        totals = expected_counts.groupBy("piece", "language").sum("n").toArrow()
        piece_ids, language_ids, n = (values.to_numpy() for values in totals.columns)
        counts = np.full(model.probabilities.shape, np.finfo(float).tiny)
        counts[piece_ids, language_ids] += n
        smoothed = (1 - _UNIFORM_SMOOTHING_WEIGHT) * counts / counts.sum(
            axis=0
        ) + _UNIFORM_SMOOTHING_WEIGHT / len(counts)
        model = replace(model, probabilities=smoothed)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and ``score``, its posterior probability.

    The posterior is normalised over the trained languages only. ``is_familiar`` is true if the best
    of them also gives the text a higher likelihood than a uniform distribution over pieces does.
    It is false for scripts unseen in training and for encoded data.

    Only ``text`` is read. If it is null or contains no letters, or the model has no languages, the
    result is ``und`` with score 0 and ``is_familiar`` false. Ties go to the first language by name.
    Duplicate rows get the same result, and empty input gives empty output. The likelihood is exact
    for text of any length, even without spaces, and takes linear time and memory.
    """
    if not model.languages:
        return docs.withColumns(
            {
                "lang_pred": lit(UNDETERMINED),
                "score": lit(0.0),
                "is_familiar": lit(False),
            }
        )
    get_model = model.shared(docs.sparkSession)
    classify = make_text_udf(
        lambda column: _predict_language(get_model(), column),
        "lang_pred string, score double, is_familiar boolean",
    )
    text = col("text").cast("string")
    output_fields = frames.fields("lang_pred", "score", "is_familiar")
    return frames.with_derived_columns(
        docs, classify(when(text.rlike(r"\p{L}"), text)), output_fields
    )


def _extract_distinct_words(
    column: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct space-prefixed words, and the word index and row index of each occurrence."""
    texts = TextBuffer(column, lower=True)
    words = texts.words()
    word_ids, distinct_hashes = pd.factorize(texts.hashes(words.starts, words.ends))
    representatives = np.empty(len(distinct_hashes), np.int64)
    representatives[word_ids] = np.arange(len(word_ids))
    prefixed = pc.binary_join_element_wise(
        b" ",
        texts.excerpts(words.starts[representatives], words.ends[representatives]),
        b"",
    )
    return prefixed, word_ids, np.repeat(np.arange(len(column)), words.counts)


def _count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    words, word_ids, row_ids = _extract_distinct_words(batch["text"])
    packed_keys, counts = np.unique(
        batch["language"].to_numpy()[row_ids] << 32 | word_ids, return_counts=True
    )
    return pa.record_batch(
        {
            "language": packed_keys >> 32,
            "word": words.take(packed_keys & 0xFFFFFFFF),
            "n": counts,
        }
    )


def _compute_expected_counts(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(model.probabilities.shape)
    for batch in batches:
        lattices = Lattices(model.trie, TextBuffer(batch["word"]))
        counts += lattices.expected_counts(
            model.probabilities, batch["language"].to_numpy(), batch["n"].to_numpy()
        )
    piece_ids, language_ids = np.nonzero(counts)
    yield pa.record_batch(
        {
            "piece": piece_ids,
            "language": language_ids,
            "n": counts[piece_ids, language_ids],
        }
    )


def _predict_language(model: LanguageModel, column: pa.Array) -> dict:
    words, word_ids, row_ids = _extract_distinct_words(column)
    uniform = np.full(len(model.probabilities), 1 / len(model.probabilities))
    word_loglik = Lattices(model.trie, TextBuffer(words)).log_likelihoods(
        np.column_stack([model.probabilities, uniform])
    )
    *language_loglik, baseline_loglik = (
        np.bincount(row_ids, values[word_ids], len(column))
        for values in word_loglik.T.copy()
    )
    log_joint = np.column_stack(language_loglik) + np.log(model.priors)
    score = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
    has_text = column.is_valid().to_numpy(zero_copy_only=False)
    return {
        "lang_pred": pa.array([UNDETERMINED, *model.languages]).take(
            np.where(has_text, log_joint.argmax(axis=1) + 1, 0)
        ),
        "score": np.where(has_text, score, 0.0),
        "is_familiar": np.max(language_loglik, axis=0) > baseline_loglik,
    }
