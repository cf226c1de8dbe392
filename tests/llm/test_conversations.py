"""Tests for conversation repair against a brute-force reference. All chat turns are synthetic."""

import hashlib
import itertools
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybridge.llm.alignment import (
    END_STATE,
    align,
    chain,
    options,
    compute_section_transitions,
    compute_baseline_cost,
    route,
)
from tallybridge.llm.conversations import (
    repair_conversations,
    compute_transcript_digests,
)
from tests.compare import assert_same_rows
from tests.llm import brute_force

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "assistant"] * 4 + ["system", "agent", "tool", "User", "", None]
TEXTS = [
    None,
    "",
    " \t\x0b",
    "\xa0",
    "Yes.",
    "Yes.",
    "Why? \n",
    "and then",
    "Done!\xa0",
    "語。",
    "a:b\nc.",
]
TURN_STRATEGY = st.tuples(st.sampled_from("uuaas?"), st.sampled_from("----tbd"))


def edits(roles, faults, chunk_size):
    chosen = chain(
        [
            options(roles[i : i + chunk_size], faults[i : i + chunk_size])
            for i in range(0, len(roles), chunk_size)
        ]
    )
    return sum(option.cost for option in chosen), "".join(
        option.audit for option in chosen
    )


@pytest.mark.parametrize(
    "roles, faults, expected",
    [
        ("suaua", "-----", (0, "KKKKK")),
        ("u", "-", (2, "KI")),
        ("u", "t", (3, "D")),
        ("s", "-", (3, "D")),
        ("uuua", "----", (2, "KRKK")),
        ("uua", "---", (2, "KIKK")),
        ("ua", "-b", (5, "KDI")),
    ],
)
def test_edits_match_known_examples(roles, faults, expected):
    assert edits(roles, faults, 16) == expected


def test_edits_match_brute_force_for_all_conversations_up_to_three_turns():
    for n_turns in (1, 2, 3):
        for turns in itertools.product(
            itertools.product("sua?", "-tb"), repeat=n_turns
        ):
            roles, faults = map("".join, zip(*turns))
            assert (
                edits(roles, faults, 1)
                == edits(roles, faults, 3)
                == brute_force.find_min_cost_edits(roles, faults)[:2]
            )


@settings(deadline=None, max_examples=150)
@given(st.lists(TURN_STRATEGY, min_size=1, max_size=24), st.integers(1, 24))
def test_banding_and_chunking_preserve_optimal_edits(turns, chunk_size):
    roles, faults = map("".join, zip(*turns))
    assert (
        edits(roles, faults, chunk_size)
        == brute_force.find_min_cost_edits(roles, faults)[:2]
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(
            st.lists(TURN_STRATEGY, min_size=1, max_size=3), min_size=1, max_size=3
        ),
        min_size=1,
        max_size=4,
    )
)
def test_sections_aligned_from_boundary_states_give_optimal_edits(sections):
    aligned = [
        [options(*map("".join, zip(*chunk))) for chunk in section]
        for section in sections
    ]
    transitions = route([compute_section_transitions(section) for section in aligned])
    assert transitions[-1].after == END_STATE
    chosen = [
        option
        for section, transition in zip(aligned, transitions)
        for option in chain(section, transition.before, transition.after)
    ]
    roles, faults = map(
        "".join,
        zip(*(turn for section in sections for chunk in section for turn in chunk)),
    )
    actual = sum(option.cost for option in chosen), "".join(
        option.audit for option in chosen
    )
    assert actual == brute_force.find_min_cost_edits(roles, faults)[:2]


@given(
    st.lists(TURN_STRATEGY, min_size=1, max_size=12),
    st.sampled_from(["", "s", "a"]),
    st.integers(0, 25),
)
def test_baseline_cost_never_prunes_optimal_alignment(turns, prefix, length):
    (roles, faults), target = map("".join, zip(*turns)), (prefix + "ua" * 13)[:length]
    assert align(
        roles, faults, target, compute_baseline_cost(roles, faults, target)
    ) == align(roles, faults, target)


def test_alignment_cost_upper_bound_is_inclusive():
    best = align("aauauuau", "--t---t-", "uauauau")
    assert align("aauauuau", "--t---t-", "uauauau", best[0]) == best
    assert align("aauauuau", "--t---t-", "uauauau", best[0] - 1)[0] == float("inf")


@pytest.mark.parametrize(
    "session, lengths", [("spark", (16, 2048)), ("strained", (3, 7))]
)
def test_repairs_malformed_and_skewed_conversations(request, session, lengths):
    rng = random.Random(0)
    turn_numbers = [None, -3, *range(9), 2**40]
    rows = [
        (
            rng.randrange(80),
            rng.choice(turn_numbers),
            rng.choice(ROLES),
            rng.choice(TEXTS),
        )
        for _ in range(500)
    ]
    rows += [
        (90, n, rng.choice(ROLES[n % 2 : 10 : 2]), f"Line {n % 250}{'.' * (n % 9)}")
        for n in range(300)
    ]
    rows += [(91, 0, "user", "Again?")] * 200 + [
        (92, 0, "user", "long " * 800_000),
        (92, 1, "assistant", "Quite."),
    ]
    rows += [
        (None, 0, "user", "Who?"),
        (None, None, "system", "Be brief."),
        (93, None, "user", "Hello."),
    ]
    conflicting_columns = (
        f"'mine' AS {name}"
        for name in ("cost", "audit", "position", "content", "fault", "edit")
    )
    df = request.getfixturevalue(session).createDataFrame(
        rng.sample(rows, len(rows)), SCHEMA
    )
    repair = repair_conversations(df.selectExpr("*", *conflicting_columns), *lengths)

    grouped = defaultdict(list)
    for conv_id, turn, *role_and_text in rows:
        grouped[conv_id].append(
            (turn, *(" " if value is None else value for value in role_and_text))
        )
    expected = {
        conv_id: brute_force.repair_conversation(turns)
        for conv_id, turns in grouped.items()
    }
    assert_same_rows(
        repair.conversations,
        [(conv_id, *counts) for conv_id, (counts, _) in expected.items()],
    )
    turns = [
        (conv_id, n, *turn)
        for conv_id, (_, turns) in expected.items()
        for n, turn in enumerate(turns)
    ]
    assert_same_rows(repair.turns.select("conv_id", "turn", "role", "text"), turns)
    transcripts = {
        conv_id: "\n".join(map(":".join, turns))
        for conv_id, (_, turns) in expected.items()
        if turns
    }
    digests = [
        (conv_id, hashlib.sha256(text.encode()).hexdigest())
        for conv_id, text in transcripts.items()
    ]
    assert_same_rows(compute_transcript_digests(repair.turns), digests)


def test_transcript_digests_span_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    turns = session.createDataFrame(
        [(size, n, "user", str(n)) for size in (1, 2, 5) for n in range(size)], SCHEMA
    )
    transcripts = {
        size: "\n".join(f"user:{n}" for n in range(size)) for size in (1, 2, 5)
    }
    expected = [
        (size, hashlib.sha256(text.encode()).hexdigest())
        for size, text in transcripts.items()
    ]
    assert_same_rows(compute_transcript_digests(turns), expected)


def test_empty_input_returns_no_rows(spark):
    repair = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert (
        repair.conversations.collect()
        == compute_transcript_digests(repair.turns).collect()
        == []
    )
