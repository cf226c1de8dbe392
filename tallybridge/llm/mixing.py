"""Mix sources according to target weights, in a low-discrepancy order.

Each source's documents are shuffled once per epoch and split into blocks with equal word counts.
The blocks fill the slots of a single schedule. Slots are assigned with the van der Corput sequence:
its points are mapped through the sources' cumulative shares, and a source's n-th slot gets its n-th
block. Every contiguous range of the schedule therefore matches the target mix to within a few blocks,
whereas a random order would deviate by the square root of the range's length.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallybridge.llm import frames
from tallybridge.llm.frames import ROW_KEY
from tallybridge.llm.texts import (
    TextBuffer,
    counts_to_offsets,
    to_list_array,
    make_text_udf,
)
from tallybridge.operators.scaling import (
    Checkpointed,
    lookup_join,
    checkpoint_with_stats,
)

Weights = Mapping[str | None, float] | Sequence[float]

_CELLS_PER_CHUNK = 256


class Mixture(NamedTuple):
    """The result of :func:`mix_sources`.

    ``documents`` has one row per input row: ``doc_id``, ``source``, ``size`` in words, ``source_size``,
    the source's ``target``, ``taken`` (words scheduled, including repeats) and ``first_slot``.
    ``schedule`` has one row per document piece in a block: ``slot``, ``position`` within the slot,
    ``source``, ``epoch``, the row key, and the document's word range from ``start`` to ``end`` (exclusive).
    """

    documents: DataFrame
    schedule: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: float = 1,
    block_words: int = 2048,
    seed: int = 0,
) -> Mixture:
    """Schedule ``volume`` times the corpus word count, allocated by weight across the values of ``source``.

    ``weights`` is either a mapping from source to weight, where unlisted sources get zero, or a list
    cycled over the sources in code point order. Each target is capped at ``max_epochs`` times the
    source's size, and the excess is redistributed to the other sources by weight. Each source
    contributes exactly its target, rounded down, so its last block may be short and its last document
    truncated. The result depends on the seed but not on partitioning.

    Words are delimited by ASCII whitespace. A null source is treated as its own source and sorts last.
    Null or empty text has size 0 and is never scheduled. Every row is a separate document, including
    duplicates and rows without an id. Other columns are ignored, and empty input gives empty output.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(*weight_values, volume, max_epochs) < 0
        or block_words < 1
    ):
        raise ValueError(
            "Weights are needed; they, volume and max_epochs cannot be negative, nor blocks empty"
        )
    count_words = make_text_udf(
        lambda column: {"size": TextBuffer(column).words().counts}, "size long"
    )
    size = count_words(col("text").cast("string"))["size"].alias("size")
    doc_sizes = docs.select(
        *frames.row_key_columns(),
        _source_join_key(),
        size,
        monotonically_increasing_id().alias("row"),
    )
    doc_sizes = frames.checkpoint_to_parquet(doc_sizes, "sizes")
    sources = _compute_source_targets(
        doc_sizes, weights, volume, max_epochs, block_words
    )
    docs_with_targets = lookup_join(doc_sizes, sources, ["key"]).withColumn(
        "source", col("key.source")
    )
    epoch_docs = frames.checkpoint_to_parquet(
        _build_shuffled_epochs(docs_with_targets, seed), "passes"
    )

    schedule = _split_at_block_boundaries(epoch_docs, block_words).join(
        _assign_slots(sources), ["source_number", "block"]
    )
    doc_usage = schedule.groupBy("row").agg(
        expr("sum(end - start) AS taken"), F.min("slot").alias("first_slot")
    )
    documents = docs_with_targets.join(doc_usage, "row", "left").fillna({"taken": 0})
    return Mixture(
        documents.select(
            "doc_id", "source", "size", "source_size", "target", "taken", "first_slot"
        ),
        schedule.select(
            "slot", "position", "source", "epoch", *ROW_KEY, "start", "end"
        ),
    )


def materialize_schedule(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return one document row per scheduled piece, with ``text`` sliced to that piece.

    Adds ``slot``, ``position``, ``epoch`` and ``n_words``. Ordering by ``slot`` and ``position`` gives
    the training stream. Each text goes through one shuffle, regardless of how often it is used.
    """
    key_col = frames.unique_column_name(docs, "_key")
    pieces_col = frames.unique_column_name(docs, "_pieces")
    pieces = schedule.groupBy(struct(*ROW_KEY, _source_join_key()).alias(key_col)).agg(
        collect_list(struct("slot", "position", "epoch", "start", "end")).alias(
            pieces_col
        )
    )
    scheduled_docs = (
        docs.withColumn(key_col, struct(*frames.row_key_columns(), _source_join_key()))
        .dropDuplicates([key_col])
        .join(pieces, key_col)
    )
    piece_texts = make_text_udf(_extract_piece_texts, "texts array<string>")(
        col("text").cast("string"), pieces_col
    )
    scheduled_docs = frames.with_derived_columns(
        scheduled_docs,
        piece_texts,
        lambda value: {
            pieces_col: arrays_zip(
                col(pieces_col).alias("piece"), value.texts.alias("text")
            )
        },
    )

    def build_output_columns(entry: Column) -> dict[str, Column]:
        schedule_columns = frames.fields("slot", "position", "epoch")(entry.piece)
        return {
            "text": entry.text,
            **schedule_columns,
            "n_words": entry.piece.end - entry.piece.start,
        }

    return frames.with_derived_columns(
        scheduled_docs, explode(pieces_col), build_output_columns
    ).drop(pieces_col)


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("key")


def _exclusive_running_sum(value: Column | str, window: Window) -> Column:
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def _compute_source_targets(
    doc_sizes: DataFrame,
    weights: Weights,
    volume: float,
    max_epochs: float,
    block_words: int,
) -> Checkpointed:
    """Return one row per source, with its ``target`` and its range of ``n_blocks`` cells starting at ``first_cell``.

    Targets are allocated by water-filling: sources reach their caps in order of cap per unit of weight.
    For each source, assuming that all earlier ones are capped gives a candidate number of words per unit
    of weight for the rest, and the largest candidate is the correct one.
    The unpartitioned windows here only process one pre-aggregated row per source.
    """
    name_window = Window.orderBy(col("key.source").asc_nulls_last())
    cap_window = Window.orderBy(try_divide("cap", "weight"), "source_number")
    global_window = Window.partitionBy()
    if isinstance(weights, Mapping):
        cases = (
            when(col("key.source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        weight = coalesce(*cases, lit(0.0))
    else:
        weight = lit([float(value) for value in weights])[
            col("source_number") % len(weights)
        ]
    remaining_words = F.sum("source_size").over(global_window) * float(
        volume
    ) - _exclusive_running_sum("cap", cap_window)
    remaining_weight = F.sum("weight").over(global_window) - _exclusive_running_sum(
        "weight", cap_window
    )
    sources = (
        doc_sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"), count("*").alias("n_documents"))
        .withColumn("source_number", row_number().over(name_window) - 1)
        .withColumn("weight", weight)
        .withColumn(
            "cap",
            when(col("weight") > 0, col("source_size") * float(max_epochs)).otherwise(
                0.0
            ),
        )
        .withColumn("level", try_divide(remaining_words, remaining_weight))
        .withColumn(
            "target", least("cap", F.max("level").over(global_window) * col("weight"))
        )
        .withColumn("quota", floor("target"))
        .withColumn("n_blocks", expr(f"(quota + {block_words} - 1) DIV {block_words}"))
        .withColumn("first_cell", _exclusive_running_sum("n_blocks", name_window))
    )
    return checkpoint_with_stats(
        sources.drop("weight", "cap", "level"), n_cells=F.sum("n_blocks")
    )


def _build_shuffled_epochs(docs_with_targets: DataFrame, seed: int) -> DataFrame:
    """Return one row per use of a document, with its ``offset`` in the source's word stream and ``n_taken`` words.

    Each source is hashed into buckets (``lane``), with roughly as many buckets as documents per bucket.
    Offsets are a two-level prefix sum, within and then across buckets, so window partitions only grow
    with the square root of a source's document count.
    """
    bucket_keys = ["source_number", "epoch", "lane"]
    bucketed = (
        docs_with_targets.filter("size > 0 AND quota > 0")
        .withColumn(
            "epoch", expr("explode(sequence(0, int((quota - 1) DIV source_size)))")
        )
        .withColumn("draw", xxhash64(lit(seed), "epoch", *ROW_KEY))
        .withColumn("lane", expr("pmod(draw, 4 * ceil(sqrt(n_documents)))"))
    )
    bucket_offset = _exclusive_running_sum(
        "size", Window.partitionBy("source_number", "epoch").orderBy("lane")
    )
    buckets = (
        bucketed.groupBy(bucket_keys)
        .agg(F.sum("size").alias("size"))
        .select(*bucket_keys, bucket_offset.alias("lane_offset"))
    )
    offset_in_bucket = _exclusive_running_sum(
        "size", Window.partitionBy(bucket_keys).orderBy("draw", *ROW_KEY, "row")
    )
    return (
        bucketed.join(buckets, bucket_keys)
        .withColumn(
            "offset", expr("epoch * source_size + lane_offset") + offset_in_bucket
        )
        .filter("offset < quota")
        .selectExpr(
            "row",
            *ROW_KEY,
            "source",
            *bucket_keys[:2],
            "offset",
            "least(size, quota - offset) AS n_taken",
        )
    )


def _split_at_block_boundaries(epoch_docs: DataFrame, block_words: int) -> DataFrame:
    blocks_sql = f"explode(sequence(offset DIV {block_words}, (offset + n_taken - 1) DIV {block_words}))"
    return epoch_docs.withColumn("block", expr(blocks_sql)).selectExpr(
        "*",
        f"greatest(offset - block * {block_words}, 0) AS position",
        f"greatest(block * {block_words} - offset, 0) AS start",
        f"least((block + 1) * {block_words} - offset, n_taken) AS end",
    )


def _assign_slots(sources: Checkpointed) -> DataFrame:
    """Assign a ``slot`` to each ``block`` of each source.

    The first ``2 ** n_bits`` van der Corput points fall one each into ``2 ** n_bits`` equal cells, and each
    source is assigned a range with one cell per block. A point's slot is the number of earlier points
    in any source's range, and its block is the number of earlier points in its own source's range.
    """
    n_cells = sources.totals["n_cells"] or 0
    n_bits = max(n_cells - 1, 1).bit_length()
    chunks_sql = f"sequence(first_cell DIV {_CELLS_PER_CHUNK}, (first_cell + n_blocks) DIV {_CELLS_PER_CHUNK})"
    intervals = sources.rows.selectExpr(
        "source_number",
        "first_cell",
        "first_cell + n_blocks AS end_cell",
        f"explode({chunks_sql}) AS stretch",
    )
    cells = sources.rows.sparkSession.range(n_cells).selectExpr(
        "id AS cell", f"id DIV {_CELLS_PER_CHUNK} AS stretch"
    )
    source_cells = cells.join(intervals, "stretch").filter(
        "first_cell <= cell AND cell < end_cell"
    )
    block = _count_earlier_points("end_cell", n_bits) - _count_earlier_points(
        "first_cell", n_bits
    )
    return source_cells.select(
        "source_number",
        block.alias("block"),
        _count_earlier_points(f"{n_cells}L", n_bits).alias("slot"),
    )


def _count_earlier_points(limit: str, n_bits: int) -> Column:
    """Count the van der Corput points that precede the one in ``cell`` and fall in cells below ``limit``.

    A point's cell is its bit-reversed index. Each set bit of the cell therefore corresponds to the
    earlier points whose cells have the same lower bits and that bit unset. Those cells are evenly
    spaced, so slots can be ranked without a sort.
    """
    terms = (
        f"getbit(cell, {bit}) * shiftright({limit} - cell % {1 << bit}L + {(2 << bit) - 1}L, {bit + 1})"
        for bit in range(n_bits)
    )
    return expr(" + ".join(terms))


def _extract_piece_texts(column: pa.Array, pieces: pa.Array) -> dict:
    texts = TextBuffer(column)
    words = texts.words()
    first_word = words.bounds[pc.list_parent_indices(pieces).to_numpy()]
    flat_pieces = pieces.flatten()
    starts = first_word + flat_pieces.field("start").to_numpy()
    ends = first_word + flat_pieces.field("end").to_numpy()
    excerpts = texts.excerpts(words.starts[starts], words.ends[ends - 1]).cast(
        pa.string()
    )
    return {
        "texts": to_list_array(
            excerpts, counts_to_offsets(pc.list_value_length(pieces).to_numpy())
        )
    }
