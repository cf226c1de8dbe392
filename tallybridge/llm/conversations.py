"""Repair chat logs with missing, duplicate, truncated or mislabeled turns.

No task has to collect an entire conversation. Turns are range-partitioned and sorted with a digest in place of
their text, checked for faults by aggregation, and split into *sections* of bounded length. For conversations with
several sections, only a small summary of each is collected to resolve the boundary states; see
:mod:`tallybridge.llm.alignment`. Sections are then aligned independently, once per distinct pattern of roles and
faults. The texts are joined back to the edits in the final step.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    left,
    length,
    lit,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract_all,
    right,
    rtrim,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tallybridge.llm import alignment, frames
from tallybridge.llm.alignment import (
    BLANK,
    DUPLICATE,
    END_STATE,
    SOUND,
    START_STATE,
    TRUNCATED,
    ChunkTransition,
    SectionTransition,
)
from tallybridge.operators.scaling import lookup_join

_WHITESPACE = " \t\n\x0b\x0c\r"
_TIEBREAK_CHARS = 48
_CHUNK_CACHE_SIZE = 1 << 13
_PATTERN_COLUMNS = ["roles", "faults", "before", "after"]
_PATH_SCHEMA = "array<struct<before: string, after: string, n_earlier: long>>"
_PLAN_SCHEMA = "cost long, stretches array<struct<at: long, roles: string, before: string, audit: string, n_earlier: long>>"


class RepairResult(NamedTuple):
    """Per-conversation diagnostics and the repaired turns.

    ``conversations`` has one row per ``conv_id``, with the number of missing turn numbers (``gaps``), the counts
    of ``blank``, ``duplicate`` and ``truncated`` turns, the number of invalid role transitions (``illegal``), and
    the repair's ``cost`` and edit script (``audit``). ``turns`` has the repaired ``conv_id``, zero-based ``turn``,
    ``role`` and ``text``, plus the ``edit`` that produced each turn and its ``original_turn``.
    """

    conversations: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame, turns_per_chunk: int = 16, turns_per_section: int = 2048
) -> RepairResult:
    """Repair each conversation into an optional system turn followed by complete user/assistant pairs.

    Each turn gets the first fault that applies: blank if it is all ASCII whitespace, duplicate if the same role
    and text appeared earlier, or truncated if it does not end in ``.``, ``!`` or ``?``. Roles are matched by initial.
    Keeping a turn is free, relabeling it as user or assistant costs 2, inserting an empty turn costs 2 and deleting
    a turn costs 3. Blank and duplicate turns must be deleted, and retaining a truncated turn costs 1 extra. The
    minimum-cost repair is applied, with ties going to the smallest edit script in ASCII order.
    ``turns_per_chunk`` and ``turns_per_section`` do not affect the result.

    Rows are ordered by ``turn``, nulls first, with ties broken by role, text prefix and then text digest.
    A null role or text is treated as a single space, and rows with a null ``conv_id`` form one conversation.
    A repeated row counts as a duplicate. Texts and conversations of any length are evaluated in full; only
    the ``audit`` column, with one letter per edit, must fit in a single row, and only if it is read.
    Other columns are ignored, and empty input produces empty output.
    """
    if min(turns_per_chunk, turns_per_section) < 1:
        raise ValueError("Stretches and sections hold at least one turn")
    normalized = turns.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "ifnull(string(role), ' ') AS role",
        "ifnull(string(text), ' ') AS text",
    ).withColumn("content", struct("conv_id", unhex(sha2("text", 256)).alias("digest")))
    ordered_turns = _assign_turn_positions(normalized)
    sections = frames.checkpoint_to_parquet(
        _split_into_sections(ordered_turns, turns_per_section), "turn-sections"
    )
    plans = frames.checkpoint_to_parquet(
        _with_edit_plans(
            _with_boundary_states(sections, turns_per_chunk), turns_per_chunk
        ),
        "repair-plans",
    )
    return RepairResult(
        _summarize_conversations(plans), _apply_edits(plans, ordered_turns, normalized)
    )


def compute_transcript_digests(turns: DataFrame) -> DataFrame:
    """Return each repaired conversation's ``conv_id`` and the ``sha256`` of its newline-joined ``role:text`` lines.

    Hashing is sequential, so the lines are sorted and streamed through the hasher instead of being collected.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, pending_ids = None, []
        for batch in batches:
            digests = []
            for is_first, line in zip(
                batch["is_first"].to_pylist(), batch["line"].to_pylist()
            ):
                if is_first:
                    digests += [hasher.hexdigest()] if hasher else []
                    hasher = hashlib.sha256(line)
                else:
                    hasher.update(b"\n" + line)
            conv_ids = pa.concat_arrays(
                [*pending_ids, batch["conv_id"].filter(batch["is_first"])]
            )
            pending_ids = [conv_ids[-1:]]
            yield pa.record_batch(
                {"conv_id": conv_ids[:-1], "sha256": pa.array(digests, pa.string())}
            )
        if hasher:
            yield pa.record_batch(
                {"conv_id": pending_ids[0], "sha256": [hasher.hexdigest()]}
            )

    sorted_turns = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    lines = sorted_turns.selectExpr(
        "conv_id", "turn = 0 AS is_first", "binary(role || ':' || text) AS line"
    )
    return lines.mapInArrow(
        hash_partition, lines.selectExpr("conv_id", "string(NULL) AS sha256").schema
    )


def _assign_turn_positions(turns: DataFrame) -> DataFrame:
    """Drop the text, sort the turns and add an increasing ``position``, consecutive within each ``range`` partition."""
    last_char = right(rtrim("text", lit(_WHITESPACE)), lit(1))
    fault = (
        when(last_char == "", BLANK)
        .when(last_char.isin(".", "!", "?"), SOUND)
        .otherwise(TRUNCATED)
    )
    derived_columns = {
        "fault": fault,
        "opening": left("text", lit(_TIEBREAK_CHARS)),
        "origin": spark_partition_id(),
    }
    turn_metadata = frames.checkpoint_to_parquet(
        turns.withColumns(derived_columns).drop("text"), "turn-digests"
    )
    # Including the source partition id lets even identical rows spread across several range partitions.
    sort_keys = ["conv_id", "turn", "role", "opening", "content", "origin"]
    sorted_turns = (
        turn_metadata.repartitionByRange(*sort_keys)
        .sortWithinPartitions(sort_keys)
        .drop("opening", "origin")
    )
    with_positions = sorted_turns.withColumns(
        {"range": spark_partition_id(), "position": monotonically_increasing_id()}
    )
    return frames.checkpoint_to_parquet(with_positions, "ordered-turns")


def _split_into_sections(ordered_turns: DataFrame, turns_per_section: int) -> DataFrame:
    """Group consecutive turns into sections, each with a ``first`` position and ``roles`` and ``faults`` strings."""
    by_content = ordered_turns.filter(col("fault") != BLANK).groupBy("content", "role")
    duplicates = (
        by_content.agg(F.min("position").alias("said_at"), count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    fault = when(col("position") > col("said_at"), DUPLICATE).otherwise(col("fault"))
    role_initial = expr("IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '?')")
    turn = struct(
        "position", role_initial.alias("initial"), fault.alias("fault"), "turn"
    )
    offset = expr("position - min(position) OVER (PARTITION BY conv_id, range)")
    return (
        lookup_join(ordered_turns, duplicates, ["content", "role"], "left")
        .select(
            "conv_id",
            "range",
            floor(offset / turns_per_section).alias("section"),
            turn.alias("turn"),
        )
        .groupBy("conv_id", "range", "section")
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .withColumn("numbers", array_distinct(array_compact("turns.turn")))
        .selectExpr(
            "conv_id",
            "turns[0].position AS first",
            "array_join(turns.initial, '') AS roles",
            "array_join(turns.fault, '') AS faults",
            "struct(array_min(numbers) AS least, array_max(numbers) AS most, size(numbers) AS n) AS numbers",
        )
    )


def _with_boundary_states(sections: DataFrame, turns_per_chunk: int) -> DataFrame:
    """Add each section's ``before`` and ``after`` states and output turn offset (``n_earlier``) in the optimal repair."""
    keyed = sections.withColumn("conversation", struct("conv_id"))
    multi_section_keys = (
        keyed.groupBy("conversation").count().filter("count > 1").drop("count")
    )
    sections_to_resolve = _repartition_sections(
        lookup_join(keyed, multi_section_keys, ["conversation"], "left_semi"), "first"
    )
    transitions_udf = arrow_udf(
        lambda roles, faults: _compute_transitions_batch(
            turns_per_chunk, roles, faults
        ),
        "string",
    )
    by_conversation = sections_to_resolve.withColumn(
        "passages", transitions_udf("roles", "faults")
    ).groupBy("conv_id")
    transitions = by_conversation.agg(
        sort_array(collect_list(struct("first", "passages"))).alias("all")
    )
    paths = transitions.select(
        "all.first",
        arrow_udf(_find_best_paths_batch, _PATH_SCHEMA)("all.passages").alias("leg"),
    )
    boundary_states = paths.select(inline(arrays_zip("first", "leg"))).select(
        "first", "leg.*"
    )
    return lookup_join(sections, boundary_states, ["first"], "left").fillna(
        {"before": START_STATE, "after": END_STATE, "n_earlier": 0}
    )


def _with_edit_plans(sections: DataFrame, turns_per_chunk: int) -> DataFrame:
    """Add each section's ``cost`` and its chunks (``stretches``) with their selected edit scripts."""
    plan_udf = arrow_udf(
        lambda *pattern_columns: _build_edit_plans_batch(
            turns_per_chunk, *pattern_columns
        ),
        _PLAN_SCHEMA,
    )
    patterns = _repartition_sections(
        sections.select(_PATTERN_COLUMNS).distinct(), xxhash64(*_PATTERN_COLUMNS)
    )
    return lookup_join(
        sections,
        patterns.withColumn("plan", plan_udf(*_PATTERN_COLUMNS)).select(
            *_PATTERN_COLUMNS, "plan.*"
        ),
        _PATTERN_COLUMNS,
    )


def _repartition_sections(
    sections: DataFrame, partition_key: Column | str
) -> DataFrame:
    """Set an explicit partition count. Sections are small but CPU-intensive, so AQE would coalesce them into too few tasks."""
    return sections.repartition(
        frames.get_shuffle_partitions(sections.sparkSession), partition_key
    )


def _summarize_conversations(plans: DataFrame) -> DataFrame:
    """Aggregate sections into one row per conversation. Checking section boundaries needs only their first and last roles."""

    def count_invalid_transitions(roles: Column) -> Column:
        return length(roles) - 1 - regexp_count(roles, lit("[sa](?=u)|u(?=a)"))

    def collect_ordered(value: Column) -> Column:
        return sort_array(collect_list(struct("first", value.alias("value"))))["value"]

    boundary_roles = expr("left(roles, 1) || right(roles, 1)")
    fault_codes = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
    return plans.groupBy("conv_id").agg(
        _count_missing_turns(collect_ordered(col("numbers"))).alias("gaps"),
        *(
            F.sum(regexp_count("faults", lit(code))).alias(name)
            for name, code in fault_codes.items()
        ),
        (
            F.sum(
                count_invalid_transitions(col("roles"))
                - count_invalid_transitions(boundary_roles)
            )
            + count_invalid_transitions(array_join(collect_ordered(boundary_roles), ""))
        ).alias("illegal"),
        F.sum("cost").alias("cost"),
        array_join(collect_ordered(array_join("stretches.audit", "")), "").alias(
            "audit"
        ),
    )


def _count_missing_turns(section_stats: Column) -> Column:
    """Count the turn numbers missing within and between consecutive sections. Return null on 64-bit overflow."""

    def accumulate_gaps(acc: Column, section: Column) -> Column:
        min_turn, max_turn = (
            section[bound].cast("decimal(20, 0)") for bound in ("least", "most")
        )
        n_missing = (
            max_turn
            - min_turn
            + 1
            - section.n
            + greatest(min_turn - acc.most - 1, lit(0))
        )
        return struct(
            (acc.gaps + n_missing).cast("decimal(20, 0)").alias("gaps"),
            section.most.alias("most"),
        )

    initial_value = expr(
        "struct(CAST(0 AS DECIMAL(20, 0)) AS gaps, bigint(NULL) AS most)"
    )
    return aggregate(
        F.filter(section_stats, lambda section: section.n > 0),
        initial_value,
        accumulate_gaps,
    ).gaps.try_cast("long")


def _iter_chunk_transitions(
    turns_per_chunk: int, *columns: list[str]
) -> Iterator[list[list[ChunkTransition]]]:
    """Yield the candidate transitions of each section's chunks, given the roles and faults columns.

    If a third column gives each section's start state, its first chunk is aligned from that state only.
    """
    get_transitions = lru_cache(_CHUNK_CACHE_SIZE)(alignment.options)
    for roles, faults, *before in zip(*columns):
        chunk_slices = (
            slice(offset, offset + turns_per_chunk)
            for offset in range(0, len(roles), turns_per_chunk)
        )
        first_chunk, *other_chunks = (
            (roles[chunk_slice], faults[chunk_slice]) for chunk_slice in chunk_slices
        )
        yield [
            get_transitions(*first_chunk, *before),
            *(get_transitions(*chunk) for chunk in other_chunks),
        ]


def _compute_transitions_batch(
    turns_per_chunk: int, roles: pa.Array, faults: pa.Array
) -> pa.Array:
    sections = _iter_chunk_transitions(
        turns_per_chunk, roles.to_pylist(), faults.to_pylist()
    )
    return pa.array(
        [
            json.dumps(alignment.compute_section_transitions(chunks))
            for chunks in sections
        ],
        pa.string(),
    )


def _find_best_paths_batch(conversations: pa.Array) -> pa.Array:
    def resolve_boundary_states(sections: list[str]) -> list[dict]:
        path = alignment.route(
            [
                [SectionTransition(*fields) for fields in json.loads(section)]
                for section in sections
            ]
        )
        steps_with_offsets = zip(path, alignment.compute_turn_offsets(path))
        return [
            {"before": step.before, "after": step.after, "n_earlier": turn_offset}
            for step, turn_offset in steps_with_offsets
        ]

    return pa.array(
        [resolve_boundary_states(sections) for sections in conversations.to_pylist()]
    )


def _build_edit_plans_batch(
    turns_per_chunk: int, *pattern_columns: pa.Array
) -> pa.Array:
    def build_plan(roles: str, path: list[ChunkTransition]) -> dict:
        chunks = [
            {
                "at": start,
                "roles": roles[start : start + turns_per_chunk],
                "before": step.before,
                "audit": step.audit,
                "n_earlier": turn_offset,
            }
            for start, step, turn_offset in zip(
                range(0, len(roles), turns_per_chunk),
                path,
                alignment.compute_turn_offsets(path),
            )
        ]
        return {"cost": sum(step.cost for step in path), "stretches": chunks}

    roles, faults, before, after = (column.to_pylist() for column in pattern_columns)
    paths = map(
        alignment.chain,
        _iter_chunk_transitions(turns_per_chunk, roles, faults, before),
        before,
        after,
    )
    return pa.array(list(map(build_plan, roles, paths)))


def _apply_edits(
    plans: DataFrame, ordered_turns: DataFrame, turns: DataFrame
) -> DataFrame:
    """Apply the edit scripts. Each edit's source and output positions are derived from the preceding edits in its chunk."""
    edits = (
        plans.select(
            "conv_id", "first", "n_earlier", explode("stretches").alias("chosen")
        )
        .select(
            "*",
            posexplode(regexp_extract_all("chosen.audit", lit("."), 0)).alias(
                "step", "edit"
            ),
        )
        .filter("edit != 'D'")
        .withColumn("n_read", expr("length(replace(left(chosen.audit, step), 'I'))"))
        .withColumn("n_written", expr("length(replace(left(chosen.audit, step), 'D'))"))
    )
    n_leading_deletes = length("chosen.audit") - length(ltrim("chosen.audit", lit("D")))
    first_edit_and_role = concat(
        *(
            substring(column, n_leading_deletes + 1, 1)
            for column in ("chosen.audit", "chosen.roles")
        )
    )
    flip_parity = (col("chosen.before") == "u") | (
        (col("chosen.before") == START_STATE) & (first_edit_and_role == "Ks")
    )
    speaker = when(
        (col("n_written") + flip_parity.cast("int")) % 2 == 0, "user"
    ).otherwise("assistant")
    positioned_edits = edits.select(
        "conv_id",
        expr("n_earlier + chosen.n_earlier + n_written AS turn"),
        "edit",
        speaker.alias("speaker"),
        expr("first + chosen.at + n_read AS position"),
    )
    original_turns = ordered_turns.selectExpr(
        "position", "turn AS original_turn", "role", "content"
    )
    texts = turns.select("content", "text").dropDuplicates(["content"])
    retained_turns = (
        positioned_edits.filter("edit != 'I'")
        .join(original_turns, "position")
        .join(texts, "content")
    )
    role_sql = "IF(edit = 'K', role, speaker) AS role"
    retained_turns = retained_turns.selectExpr(
        "conv_id", "turn", role_sql, "text", "edit", "original_turn"
    )
    return retained_turns.union(
        positioned_edits.filter("edit = 'I'").selectExpr(
            "conv_id", "turn", "speaker", "''", "edit", "NULL"
        )
    )
