"""Cross-document passage deduplication using suffix automaton matching statistics.

Texts are split into overlapping *blocks*, so every word window is fully contained in one block. The
blocks holding the first occurrence of a repeated window form the reference set, which is partitioned
into shards of bounded size. Each shard's suffix automaton is built once and sent to every task that
matches blocks against it. Matching every block against every shard would be quadratic, so window
fingerprints route each block to its candidate shards. Fingerprints are only used for routing: the
automata find the matches and their positions by comparing the actual words.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    struct,
    xxhash64,
)

from tallybridge.llm import frames
from tallybridge.llm.census import DuplicateFinder, DuplicateGroups
from tallybridge.llm.texts import (
    SPANS_SCHEMA,
    TextBuffer,
    to_binary_array,
    counts_to_offsets,
    map_slices,
    merge_spans,
    ragged_indices,
    make_text_udf,
)
from tallybridge.operators.scaling import get_broadcast_limit, checkpoint_with_stats

_WINDOWS_PER_BLOCK = 128
# This many consecutive blocks of a document share a shard, so a duplicate block rarely needs a second shard.
_BLOCKS_PER_GROUP = 32
_ROUTE_SCHEMA = "doc_id long, block long, source_id long, source_block long"
_BLOCK_SCHEMA = "shard long, is_reference boolean, doc_id long, text_hash long, first_word long, words binary"
_MATCH_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "text_hash", "start", "end")]
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, shard_words: int = 100_000
) -> DataFrame:
    """Remove every sequence of ``min_words`` or more words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace without normalization, and matching uses the original input. Adds
    ``n_words``, ``n_removed``, ``removed_spans`` (maximal ranges of word indices) and ``kept_text``, the
    remaining words joined by single spaces. ``shard_words`` sets the automaton size and does not affect results.

    A null text has no words, and texts with fewer than ``min_words`` words keep all of them. Rows with
    a null id are excluded from matching. Rows that share an id are not matched against each other, so
    a repeated row is not treated as its own duplicate. Empty input produces empty output. Very long
    texts are matched in overlapping blocks across multiple tasks without missing any match.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    blocks_per_shard = max(1, shard_words // (_WINDOWS_PER_BLOCK + min_words))
    blocks = _route_blocks_to_shards(
        frames.select_keyed_texts(docs), min_words, blocks_per_shard
    )
    matches = _with_automata(blocks, blocks_per_shard).mapInArrow(
        partial(_match_blocks, min_words),
        "doc_id long, text_hash long, start long, end long",
    )
    spans = collect_list(struct("start", "end")).alias("removed_spans")
    repeated_spans = frames.checkpoint_to_parquet(
        matches.groupBy(*frames.ROW_KEY).agg(spans), "repeated-passages"
    )
    docs_with_spans = frames.join_results(
        docs, repeated_spans, frames.fields("removed_spans")
    )
    remove_spans_udf = make_text_udf(
        _remove_spans,
        f"n_words long, n_removed long, removed_spans {SPANS_SCHEMA}, kept_text string",
    )
    output_fields = frames.fields("n_words", "n_removed", "removed_spans", "kept_text")
    return frames.with_derived_columns(
        docs_with_spans,
        remove_spans_udf(col("text").cast("string"), "removed_spans"),
        output_fields,
    )


def _route_blocks_to_shards(
    texts: DataFrame, min_words: int, blocks_per_shard: int
) -> DataFrame:
    """Return each shard's reference blocks and the query blocks to match against them."""
    routes = DuplicateFinder(texts).repeats(
        partial(_fingerprint_windows, min_words), _build_block_routes, _ROUTE_SCHEMA
    )
    routes = frames.checkpoint_to_parquet(routes.distinct(), "routes")
    n_sources = routes.agg(
        approx_count_distinct(xxhash64("source_id", "source_block"))
    ).first()[0]
    n_shards = frames.compute_bucket_count(
        texts.sparkSession, n_sources, blocks_per_shard
    )
    shard = expr(
        f"pmod(xxhash64(source_id, source_block DIV {_BLOCKS_PER_GROUP}), {n_shards})"
    )
    assignments = routes.select(
        shard.alias("shard"),
        expr(
            "stack(2, doc_id, block, false, source_id, source_block, true) AS (doc_id, block, is_reference)"
        ),
    )
    doc_assignments = assignments.groupBy("doc_id").agg(
        expr("collect_set(struct(block, shard, is_reference)) AS duties")
    )
    blocks = map_slices(
        texts.join(doc_assignments, "doc_id"),
        partial(_extract_blocks, min_words),
        _BLOCK_SCHEMA,
    )
    return frames.checkpoint_to_parquet(blocks, "blocks")


def _with_automata(blocks: DataFrame, blocks_per_shard: int) -> DataFrame:
    """Group query blocks into bounded lists (``visitors``) and join each list to its shard's ``automaton``.

    The automata are broadcast if their measured size is within the limit. Otherwise each is replicated
    once per list, up to the number of tasks. Building and matching are both CPU-heavy relative to their
    input size, so the partition count is set explicitly to stop Spark from coalescing partitions.
    """
    n_tasks = frames.get_shuffle_partitions(blocks.sparkSession)
    reference_blocks = (
        blocks.filter("is_reference")
        .select("shard", "doc_id", "words")
        .repartition(n_tasks, "shard")
    )
    automata = checkpoint_with_stats(
        reference_blocks.groupBy("shard").applyInArrow(
            _build_shard_automaton, "shard long, automaton binary"
        )
    )
    query_blocks = frames.salt_by_weight(
        blocks.filter("NOT is_reference"),
        ["shard"],
        lit(1),
        2 * blocks_per_shard,
        ["doc_id", "first_word"],
    )
    query_groups = (
        query_blocks.withColumn("copy", col("piece") % n_tasks)
        .repartition(n_tasks, "shard", "copy")
        .groupBy("shard", "copy", "piece")
        .agg(
            collect_list(struct(*frames.ROW_KEY, "first_word", "words")).alias(
                "visitors"
            )
        )
    )
    if automata.n_bytes <= get_broadcast_limit(blocks.sparkSession):
        return query_groups.join(broadcast(automata.rows), "shard")
    replicas = automata.rows.join(
        query_blocks.select("shard", "n_pieces").distinct(), "shard"
    ).selectExpr(
        "shard",
        "automaton",
        f"explode(sequence(0, least(n_pieces, {n_tasks}) - 1)) AS copy",
    )
    return query_groups.join(replicas.hint("merge"), ["shard", "copy"])


def _fingerprint_windows(
    min_words: int, column: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    texts = TextBuffer(column)
    words = texts.words()
    row_idx, window_idx = ragged_indices(np.maximum(words.counts - min_words + 1, 0))
    return (
        row_idx,
        window_idx // _WINDOWS_PER_BLOCK,
        texts.phrase_hashes(words, words.bounds[row_idx] + window_idx, min_words),
    )


def _build_block_routes(repeats: DuplicateGroups) -> dict:
    """For each window fingerprint seen in an earlier document, return its block and the first block containing it."""
    doc_id = repeats.marks["doc_id"]
    block = repeats.marks["place"]

    def group_min(values: np.ndarray) -> np.ndarray:
        return np.repeat(np.minimum.reduceat(values, repeats.starts), repeats.sizes)

    source_id = group_min(doc_id)
    is_later_doc = doc_id > source_id
    source_block = group_min(np.where(is_later_doc, np.iinfo(np.int64).max, block))
    routes = {
        "doc_id": doc_id,
        "block": block,
        "source_id": source_id,
        "source_block": source_block,
    }
    return {name: values[is_later_doc] for name, values in routes.items()}


def _extract_blocks(min_words: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = TextBuffer(batch["text"])
    words = texts.words()
    assignments = batch["duties"].flatten()
    row_idx = pc.list_parent_indices(batch["duties"]).to_numpy()
    first_word = assignments.field("block").to_numpy() * _WINDOWS_PER_BLOCK
    # Rows that share an id receive each other's block assignments, which may be out of bounds for their own text.
    in_bounds = first_word < words.counts[row_idx]
    assignments = assignments.filter(in_bounds)
    row_idx = row_idx[in_bounds]
    first_word = first_word[in_bounds]
    last_word = (
        np.minimum(
            first_word + _WINDOWS_PER_BLOCK + min_words - 1, words.counts[row_idx]
        )
        - 1
    )
    return pa.record_batch(
        {
            "shard": assignments.field("shard"),
            "is_reference": assignments.field("is_reference"),
            "doc_id": batch["doc_id"].take(row_idx),
            "text_hash": batch["text_hash"].take(row_idx),
            "first_word": first_word,
            "words": texts.excerpts(
                words.starts[words.bounds[row_idx] + first_word],
                words.ends[words.bounds[row_idx] + last_word],
            ),
        }
    )


def _build_shard_automaton(blocks: pa.Table) -> pa.Table:
    automaton = SuffixAutomaton.build(
        sorted(zip(blocks["doc_id"].to_pylist(), blocks["words"].to_pylist()))
    )
    return pa.table({"shard": blocks["shard"][:1], "automaton": [automaton]})


def _match_blocks(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for serialized, query_blocks in zip(batch["automaton"], batch["visitors"]):
            automaton = SuffixAutomaton(serialized.as_py())
            blocks = zip(
                *(column.to_pylist() for column in query_blocks.values.flatten())
            )
            matches = [
                {
                    "doc_id": doc_id,
                    "text_hash": text_hash,
                    "start": first_word + start,
                    "end": first_word + end,
                }
                for doc_id, text_hash, first_word, words in blocks
                for start, end in automaton.maximal_matches(words, doc_id, min_words)
            ]
            yield pa.RecordBatch.from_pylist(matches, _MATCH_SCHEMA)


class SuffixAutomaton:
    """Word-level suffix automaton over a set of passages, tracking the first document containing each substring.

    See Blumer et al., The Smallest Automaton Recognizing the Subwords of a Text (1985).
    """

    def __init__(self, serialized: bytes):
        """Deserialize an automaton returned by :meth:`build`."""
        (
            vocabulary,
            out_degrees,
            symbols,
            target_deltas,
            links,
            depths,
            first_doc_ids,
        ) = pickle.loads(zstandard.decompress(serialized))
        self.symbols = {
            word: symbol for symbol, word in enumerate(vocabulary.split(b" "))
        }
        states = np.repeat(np.arange(len(out_degrees)), out_degrees)
        self.stride = len(self.symbols) + 1
        self.moves = dict(
            zip(
                (states * self.stride + symbols).tolist(),
                (states + target_deltas).tolist(),
            )
        )
        self.links = links.tolist()
        self.depths = depths.tolist()
        self.owners = first_doc_ids.tolist()

    @staticmethod
    def build(passages: Iterable[tuple[int, bytes]]) -> bytes:
        """Build and serialize an automaton from ``(doc_id, text)`` pairs, which must be sorted by id."""
        symbols = {b"": 0}
        transitions = [{}]
        links = [-1]
        depths = [0]
        first_doc_ids = [0]
        last = 0
        for doc_id, text in passages:
            for word in (*text.split(), b""):
                symbol = symbols.setdefault(word, len(symbols))
                state, last = last, len(transitions)
                transitions.append({})
                links.append(0)
                depths.append(depths[state] + 1)
                first_doc_ids.append(doc_id)
                while (
                    state >= 0
                    and (target := transitions[state].setdefault(symbol, last)) == last
                ):
                    state = links[state]
                if state < 0:
                    continue
                if depths[target] == depths[state] + 1:
                    links[last] = target
                    continue
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                links.append(links[target])
                depths.append(depths[state] + 1)
                first_doc_ids.append(first_doc_ids[target])
                links[target] = links[last] = clone
                while state >= 0 and transitions[state][symbol] == target:
                    transitions[state][symbol] = clone
                    state = links[state]

        out_degrees = np.fromiter(map(len, transitions), np.int32)
        labels = np.fromiter(chain.from_iterable(transitions), np.int32)
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int32
        )
        target_deltas = targets - np.repeat(
            np.arange(len(transitions), dtype=np.int32), out_degrees
        )
        state_arrays = (
            np.array(links, np.int32),
            np.array(depths, np.int32),
            np.array(first_doc_ids, np.int64),
        )
        return zstandard.compress(
            pickle.dumps(
                (b" ".join(symbols), out_degrees, labels, target_deltas, *state_arrays)
            ),
            1,
        )

    def matching_statistics(self, text: bytes, doc_id: int) -> list[int]:
        """For each word, return the length of the longest match ending there, against documents before ``doc_id``."""
        symbols = self.symbols
        transitions = self.moves
        stride = self.stride
        first_doc_ids = self.owners
        lengths = []
        state = length = 0
        for word in text.split():
            symbol = symbols.get(word, stride - 1)
            while True:
                target = transitions.get(state * stride + symbol)
                if target and first_doc_ids[target] < doc_id:
                    state, length = target, length + 1
                    break
                if not state:
                    break
                state = self.links[state]
                length = self.depths[state]
            lengths.append(length)
        return lengths

    def maximal_matches(
        self, text: bytes, doc_id: int, min_words: int
    ) -> list[tuple[int, int]]:
        """Return the matching ranges of at least ``min_words`` words that are not contained in a longer match."""
        lengths = self.matching_statistics(text, doc_id)
        return [
            (end - length, end)
            for end, (length, next_length) in enumerate(
                zip(lengths, [*lengths[1:], 0]), 1
            )
            if next_length <= length and length >= min_words
        ]


def _remove_spans(column: pa.Array, spans: pa.Array) -> dict:
    texts = TextBuffer(column)
    words = texts.words()
    merged_spans, n_removed, is_kept = merge_spans(spans, words.bounds)
    words_and_gaps = to_binary_array(
        texts.data,
        np.append(np.column_stack([words.starts, words.ends]), len(texts.data)),
    )
    kept_words = pa.ListArray.from_arrays(
        pa.array(words.bounds - counts_to_offsets(n_removed), pa.int32()),
        words_and_gaps.take(2 * np.flatnonzero(is_kept)),
    )
    kept_text = pc.binary_join(kept_words, b" ").cast(pa.string())
    return {
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed_spans": merged_spans,
        "kept_text": kept_text,
    }
