"""Predefined reports. Each applies one operator to a full table in the input folder and summarises the result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    length,
    regexp_extract,
    sha2,
    size,
    substring_index,
    transform,
    when,
)

from tallybridge.llm import warc
from tallybridge.llm.decontamination import find_contamination
from tallybridge.llm.embeddings import find_near_duplicate_vectors
from tallybridge.llm.jaccard import jaccard_join
from tallybridge.llm.language import (
    fit_language_model,
    identify_languages,
    read_vocabulary,
)
from tallybridge.llm.mixing import mix_sources
from tallybridge.llm.packing import pack_documents
from tallybridge.llm.pii import BASE_ENTITY_TYPES, sanitise
from tallybridge.llm.substrings import remove_repeated_passages
from tallybridge.llm.suffixes import remove_repeated_bytes
from tallybridge.llm.tokens import read_tokenizer
from tallybridge.llm.toxicity import fit_severity, score_severity
from tallybridge.session import create_scratch_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's expected severity with a model trained on the ``toxic`` column of the labels table."""
    docs = read_table(spark, folder, "documents")
    model = fit_severity(
        docs, read_table(spark, folder, "labels").selectExpr("doc_id", "toxic AS grade")
    )
    return score_severity(docs, model).select("doc_id", "severity", "grade", "toxic")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component at a Jaccard threshold of 0.85 on four-word shingles."""
    components = jaccard_join(
        read_table(spark, folder, "documents"), shingle_words=4, threshold=0.85
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words sampled from each document for a mixture 150% the size of the corpus, capped at two epochs."""
    mixture = mix_sources(
        read_table(spark, folder, "documents"),
        weights=(5, 2, 1),
        volume=1.5,
        max_epochs=2,
    )
    return mixture.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, make them seekable, and summarise the records read back through the index."""
    output = output or create_scratch_dir(spark, "warc")
    monolithic_archives = warc.write_pages(
        read_table(spark, folder, "pages"), f"{output}/monolithic", min_revisit_bytes=0
    )
    archives = warc.normalise_archives(monolithic_archives, f"{output}/seekable")
    if corrupt_archive := archives.filter("error IS NOT NULL").first():
        raise OSError(f"{corrupt_archive.origin} is damaged: {corrupt_archive.error}")

    def extract_page_id(header: str) -> Column:
        return regexp_extract(
            col("headers")[header], f"^<{warc.PAGE_URN}(.+)>$", 1
        ).try_cast("long")

    is_revisit = col("headers")["warc-type"] == "revisit"
    declared_bytes = col("http_headers")["content-length"].cast("long")
    declared_digest = substring_index(col("headers")["warc-payload-digest"], ":", -1)
    return warc.read_records(warc.read_index(archives)).select(
        extract_page_id("warc-record-id").alias("page_id"),
        when(is_revisit, declared_bytes)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(col("payload_sha1"))
        .alias("payload_digest"),
        expr("headers['warc-type'] AS record_type"),
        extract_page_id("warc-refers-to").alias("refers_to"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count and connected component within its label, at a cosine threshold of 0.93."""
    components = find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.93, within="label"
    )
    return components.select("vec_id", "n_links", "component_id", "kept")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII in each document: counts by kind, a digest of the pattern match spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitise(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_ENTITY_TYPES
        ),
        sha2(format_spans(filter_spans(*BASE_ENTITY_TYPES)), 256).alias("base_sha256"),
        format_spans("pii_spans").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark, with a digest of the matched item IDs."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(
        docs, benchmark, window_words=13, min_percent=5
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings and report the bytes removed per document, with a digest of the remainder."""
    return remove_repeated_bytes(
        read_table(spark, folder, "documents"), length=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents and report the words removed, with a digest of the remainder."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder, "documents"), min_words=13
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def predicted_languages(
    spark: SparkSession, folder: str, vocabulary: str | None = None
) -> DataFrame:
    """Predict each document's language, excluding a 25% ``held_out`` split from model training."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", expr("crc32(string(doc_id)) % 4 <=> 2")
    )
    model = fit_language_model(docs.filter("NOT held_out"), read_vocabulary(vocabulary))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "is_familiar"
    )


def build_packed_sequences(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Split documents into checksummed sequences of at most 2,048 tokens. Each is a single piece, so ``offset`` is 0."""
    sequences = pack_documents(
        read_table(spark, folder, "documents"),
        read_tokenizer(tokenizer),
        2048,
        end_id=1,
    )
    return sequences.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "batch",
    )
