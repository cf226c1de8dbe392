"""Build unpadded, single-document training sequences using power-of-two decomposition.

A 2,700-token document is split into pieces of 2,048, 512, 128, 8 and 4 tokens: as many maximum-length
pieces as fit, followed by the binary decomposition of the remainder. Each piece is one sequence.
Sequences of the same length form a *bucket*, which is divided into batches with equal token counts.
See Pouransari et al., Dataset Decomposition: Faster LLM Training with Variable Sequence Length
Curriculum (2024).

Token IDs are written once and never shuffled. Each task numbers its own pieces, and only the per-task
counts are aggregated to assign global sequence IDs.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, spark_partition_id, when

from tallybridge.llm import frames
from tallybridge.llm.texts import (
    to_binary_array,
    counts_to_offsets,
    ragged_indices,
    iter_slices,
)
from tallybridge.llm.tokens import Encoder
from tallybridge.operators.scaling import lookup_join, checkpoint_with_stats
from tallybridge.session import get_conf_bytes

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, nth long"
)
_TASK_BYTES = 128 << 20
_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    max_length: int = 2048,
    end_id: int = 1,
    batch_tokens: int = 1 << 19,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the result into power-of-two-length sequences.

    ``tokenizer`` is a definition from :func:`~tallybridge.llm.tokens.read_tokenizer`. Returns one row per
    sequence with its ``doc_id``, the document's token count (``doc_tokens``), its ``start`` offset in the
    document, its ``length``, and its token ``ids`` as little-endian uint32 values. ``sequence_id`` is
    contiguous from 0, longest bucket first. ``batch`` is the batch index within the bucket; every batch
    has ``batch_tokens`` tokens except possibly the last. Adjacent pieces are spread across batches, and
    the assignment is deterministic for a given input partitioning.

    A null or empty text produces only ``end_id``. Long texts are never truncated, so each text must fit
    in memory. Every row is treated as a separate document, including duplicates and rows with a null ID.
    Other columns are ignored, and empty input produces empty output.
    """
    if (
        max_length < 1
        or max_length & (max_length - 1)
        or batch_tokens < 1
        or batch_tokens % max_length
    ):
        raise ValueError(
            "max_length must be a power of two, and batch_tokens a multiple of it"
        )
    # Safe to broadcast: the vocabulary size does not grow with the corpus.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        yield from _tokenize_into_pieces(
            Encoder(tokenizer_broadcast.value), max_length, end_id, batches
        )
        pa.default_memory_pool().release_unused()

    texts = _coalesce_small_partitions(
        docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    )
    pieces = frames.checkpoint_to_parquet(
        texts.mapInArrow(tokenize_partition, _PIECE_SCHEMA).withColumn(
            "task", spark_partition_id()
        ),
        "pieces",
        "zstd",
    )
    return _assign_sequence_ids(pieces, max_length).select(
        "sequence_id",
        "length",
        expr(f"place DIV ({batch_tokens} DIV length) AS batch"),
        "doc_id",
        "start",
        "doc_tokens",
        "ids",
    )


def decompose(n_tokens: np.ndarray, max_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of every piece, in token order."""
    lengths = max_length >> np.arange(max_length.bit_length())
    n_pieces = n_tokens[:, None] // lengths
    n_pieces[:, 1:] %= 2
    doc_indices, length_indices = np.divmod(
        ragged_indices(n_pieces.ravel())[0], len(lengths)
    )
    return doc_indices, lengths[length_indices]


def _coalesce_small_partitions(texts: DataFrame) -> DataFrame:
    """Coalesce small partitions, keeping one per core, since each task reloads the vocabulary and rebuilds its word cache."""
    spark = texts.sparkSession
    coalesce_factor = _TASK_BYTES // get_conf_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )
    if coalesce_factor <= 1:
        return texts
    return texts.coalesce(
        max(
            texts.rdd.getNumPartitions() // coalesce_factor,
            spark.sparkContext.defaultParallelism,
        )
    )


def _tokenize_into_pieces(
    encoder: Encoder, max_length: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the pieces for one task. ``nth`` is a piece's index among the task's pieces of the same length."""
    counts_by_length = {1 << power: 0 for power in range(max_length.bit_length())}
    for texts in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        ids, doc_offsets = encoder.encode(texts["text"])
        ids = np.insert(ids, doc_offsets[1:], end_id).astype("<u4", copy=False)
        n_tokens = np.diff(doc_offsets) + 1
        doc_indices, piece_lengths = decompose(n_tokens, max_length)
        piece_offsets = counts_to_offsets(piece_lengths)
        local_ranks = np.empty_like(piece_lengths)
        for length, n_seen in counts_by_length.items():
            indices = np.flatnonzero(piece_lengths == length)
            local_ranks[indices], counts_by_length[length] = n_seen + np.arange(
                len(indices)
            ), n_seen + len(indices)
        yield pa.record_batch(
            {
                "doc_id": texts["doc_id"].take(doc_indices),
                "start": piece_offsets[:-1] - counts_to_offsets(n_tokens)[doc_indices],
                "length": piece_lengths,
                "doc_tokens": n_tokens[doc_indices],
                "ids": to_binary_array(
                    ids.view(np.uint8), ids.itemsize * piece_offsets
                ),
                "nth": local_ranks,
            }
        )


def _assign_sequence_ids(pieces: DataFrame, max_length: int) -> DataFrame:
    """Add each piece's position within its bucket (``place``) and its global ``sequence_id``.

    Pieces are ranked in read order, then permuted using a stride coprime to the bucket size. This
    assigns every position exactly once and moves adjacent pieces far apart.
    """
    lengths = [max_length >> power for power in range(max_length.bit_length())]
    task_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("task")
    ) - col("count")
    offsets = checkpoint_with_stats(
        pieces.groupBy("length", "task").count().withColumn("before", task_offset),
        **{
            f"n_{length}": expr(f"coalesce(sum(IF(length = {length}, count, 0)), 0)")
            for length in lengths
        },
    )
    bucket_sizes = [offsets.totals[f"n_{length}"] for length in lengths]
    strides = [
        next(
            step
            for step in count(int(n * _INVERSE_GOLDEN_RATIO))
            if math.gcd(step, n) == 1
        )
        for n in bucket_sizes
    ]

    def lookup_by_bucket(values: list[int]) -> Column:
        return coalesce(
            *(
                when(col("length") == length, value)
                for length, value in zip(lengths, values)
            )
        )

    rank = (col("before") + col("nth")).cast("decimal(19, 0)")
    with_offsets = lookup_join(pieces, offsets, ["length", "task"])
    with_positions = with_offsets.withColumn(
        "place",
        (rank * lookup_by_bucket(strides) % lookup_by_bucket(bucket_sizes)).cast(
            "long"
        ),
    )
    return with_positions.withColumn(
        "sequence_id", lookup_by_bucket([0, *accumulate(bucket_sizes)]) + col("place")
    )
