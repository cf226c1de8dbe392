"""Five-stage pipeline that turns raw documents into a training mix. Each stage reads the previous stage's full output.

The input folder contains ``documents.parquet`` and ``benchmark.parquet``. Every stage except the last
preserves its input columns. Texts are evaluated without truncation, and empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct, when

from tallybridge.functions.expressions import quoted
from tallybridge.llm.decontamination import find_contamination
from tallybridge.llm.frames import checkpoint_to_parquet
from tallybridge.llm.jaccard import jaccard_join
from tallybridge.llm.language import (
    fit_language_model,
    identify_languages,
    read_vocabulary,
)
from tallybridge.llm.mixing import mix_sources, materialize_schedule
from tallybridge.llm.pii import sanitise
from tallybridge.llm.queries import read_table

MIN_LANGUAGE_SCORE = 0.5
MIN_RELABEL_SCORE = 0.999


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Drop texts with no letters or a language score below ``MIN_LANGUAGE_SCORE``, and correct ``lang``.

    The model is fitted on the labelled documents. Out-of-distribution texts are also dropped, labelled or
    not. A label is replaced if it is missing or the prediction scores at least ``MIN_RELABEL_SCORE``. If no
    document is labelled, only texts without letters are dropped. Null and empty texts are always dropped,
    and duplicate rows are kept or dropped together. ``vocabulary`` is the path to a SentencePiece model.
    """
    model = fit_language_model(docs, read_vocabulary(vocabulary))
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    identified_df = identify_languages(_pack_extra_columns(docs), model).filter(
        col("score") >= MIN_LANGUAGE_SCORE
    )
    retained_label = when(col("score") < MIN_RELABEL_SCORE, col("others.lang"))
    return _unpack_extra_columns(
        identified_df.filter("is_familiar"),
        docs,
        lang=coalesce(retained_label, "lang_pred"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles).

    Rows with no id or no words never match and are all kept. Any other duplicate row is kept once.
    """
    clustered_df = jaccard_join(
        _pack_extra_columns(docs), shingle_words=5, threshold=0.8
    )
    canonical_df = clustered_df.filter("doc_id <=> component_id")
    if (
        docs.groupBy("doc_id")
        .count()
        .filter("count > 1 AND doc_id IS NOT NULL")
        .isEmpty()
    ):
        return _unpack_extra_columns(canonical_df, docs)
    # Exact duplicates match each other and share the lowest id, so they all pass the filter above.
    deduplicated_df = canonical_df.filter("n_links > 0").dropDuplicates(
        ["doc_id", "text"]
    )
    return _unpack_extra_columns(
        canonical_df.filter("n_links = 0").union(deduplicated_df), docs
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark by 5% or more, measured with 13-word n-grams.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    flagged_df = find_contamination(
        _pack_extra_columns(docs),
        read_table(spark, sf_dir, "benchmark"),
        window_words=13,
        min_percent=5,
    )
    return _unpack_extra_columns(flagged_df.filter("NOT contaminated"), docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in each text. No rows are dropped, and null and empty texts are unchanged."""
    return _refresh_char_count(
        _unpack_extra_columns(
            sanitise(_pack_extra_columns(docs)), docs, text=col("sanitised_text")
        )
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the text chunks of the training mix, to be read in ``slot`` and ``position`` order.

    Sources are weighted 5, 2 and 1 in turn and share a budget of 150% of the input words, over at most two epochs.
    Null and empty texts yield no chunks, and duplicate rows count as separate documents. Each chunk inherits its
    document's columns; its ``slot``, ``position``, ``epoch`` and ``n_words`` overwrite any with the same names.
    """
    mixture = mix_sources(docs, weights=(5, 2, 1), volume=1.5, max_epochs=2)
    return _refresh_char_count(materialize_schedule(docs, mixture.schedule))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Run all stages on the documents, checkpointing each result to Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    stage_options = {"language_id": {"vocabulary": vocabulary}}
    for name, stage in STAGES:
        docs = checkpoint_to_parquet(
            stage(spark, docs, sf_dir, **stage_options.get(name, {})), name
        )
    return docs


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, packing non-text columns into ``others`` so operators cannot overwrite them."""
    extra_columns = (quoted(name) for name in docs.columns if name != "text")
    return docs.select("doc_id", "text", struct(*extra_columns).alias("others"))


def _unpack_extra_columns(
    packed_df: DataFrame, docs: DataFrame, **overrides: Column
) -> DataFrame:
    """Restore the columns of ``docs`` from ``packed_df``, applying any column ``overrides``."""
    overrides.setdefault("text", col("text"))
    return packed_df.select(
        *(overrides.get(name, col("others")[name]).alias(name) for name in docs.columns)
    )


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
