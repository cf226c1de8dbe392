"""Find the minimum-cost edits that make a conversation's roles alternate, using Wagner-Fischer alignment.

The role initials of a valid conversation match ``(s?(ua)+)?``, so there is exactly one valid string of
each length. The turns are aligned against each feasible target length. The best cost found so far is an
upper bound that narrows the diagonal band of the next alignment and prunes target lengths;
see Ukkonen, Algorithms for Approximate String Matching (1985). The *edit script* (the ``audit`` field) has
one letter per edit: Keep, Relabel, Insert or Delete. Cost ties go to the smallest script in ASCII order.

Turns are aligned in short *chunks*, once for each pair of start and end states. The chunks' edit scripts
are then chained, so the running time is linear in the number of turns. Chaining is associative, so a
*section* of many chunks can be reduced to a constant-size summary and chained in the same way.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from itertools import accumulate, product
from math import inf
from typing import NamedTuple

SOUND = "-"
BLANK = "b"
DUPLICATE = "d"
TRUNCATED = "t"
REROLE_COST = 2
INSERT_COST = 2
DELETE_COST = 3
TRUNCATED_COST = 1

# A repaired conversation's state is the initial of its last role, or START_STATE before the first turn.
START_STATE = "^"
# Sentinel for whichever final state gives the best repair.
END_STATE = "$"
# Insertions needed to complete a conversation that ends in each state.
_CLOSING_EDITS = {START_STATE: "", "s": "II", "u": "I", "a": ""}
# Lower bounds on the cost of a turn under any edit, and on the extra cost of each off-diagonal step.
_MIN_COST_BY_FAULT = {
    SOUND: 0,
    BLANK: DELETE_COST,
    DUPLICATE: DELETE_COST,
    TRUNCATED: TRUNCATED_COST,
}
_OFF_DIAGONAL_COST = min(INSERT_COST, DELETE_COST - TRUNCATED_COST)


class ChunkTransition(NamedTuple):
    """A chunk's optimal edit script and its cost, from state ``before`` to state ``after``."""

    before: str
    after: str
    cost: int
    audit: str

    @property
    def n_written(self) -> int:
        return len(self.audit) - self.audit.count("D")


class SectionTransition(NamedTuple):
    """A constant-size transition for a whole section. ``audit`` holds only the edit script's rank within the section."""

    before: str
    after: str
    cost: int
    audit: int
    n_written: int


def align(
    roles: str, faults: str, target: str, max_cost: float = inf
) -> tuple[float, str]:
    """Return the minimum cost and edit script from the turns to ``target``. Costs above ``max_cost`` become infinite.

    Insertions after the last turn are deferred to the next chunk. ``dp[i][j]`` is the cost of aligning the
    suffixes from turn ``i`` and target position ``j``, so the traceback can pick the smallest edit at each step.
    """
    min_cost = sum(
        cost * faults.count(fault) for fault, cost in _MIN_COST_BY_FAULT.items()
    )
    slack = min(max_cost - min_cost, _OFF_DIAGONAL_COST * len(roles + target))
    length_diff = len(target) - faults.count(SOUND) - faults.count(TRUNCATED)
    band_margin = (slack // _OFF_DIAGONAL_COST - abs(length_diff)) // 2
    if band_margin < 0:
        return inf, ""
    is_usable = [fault in (SOUND, TRUNCATED) for fault in faults]

    def iter_edits(i: int, j: int) -> Iterator[tuple[float, str]]:
        """Yield each edit allowed at ``(i, j)`` with the cost of the best path that starts with it."""
        yield DELETE_COST + dp[i + 1].get(j, inf), "D"
        if j < len(target):
            keep_cost = (
                _MIN_COST_BY_FAULT[faults[i]] + dp[i + 1].get(j + 1, inf)
                if is_usable[i]
                else inf
            )
            if roles[i] == target[j]:
                yield keep_cost, "K"
            if target[j] != "s":
                yield INSERT_COST + dp[i].get(j + 1, inf), "I"
                yield REROLE_COST + keep_cost, "R"

    dp = [{} for _ in roles] + [{len(target): 0}]
    diagonal = sum(is_usable)
    for i in reversed(range(len(roles))):
        diagonal -= is_usable[i]
        band_start = diagonal + min(length_diff, 0) - band_margin
        band_end = diagonal + max(length_diff, 0) + band_margin
        for j in reversed(range(max(band_start, 0), min(band_end, len(target)) + 1)):
            dp[i][j] = min(iter_edits(i, j))[0]

    if (cost := dp[0].get(0, inf)) == inf or cost > max_cost:
        return inf, ""
    edit_script, i, j = "", 0, 0
    while i < len(roles):
        edit_script += min(iter_edits(i, j))[1]
        i, j = i + (edit_script[-1] != "I"), j + (edit_script[-1] != "D")
    return cost, edit_script


def compute_baseline_cost(roles: str, faults: str, target: str) -> float:
    """Compute an initial upper bound for :func:`align` by pairing usable turns with target roles from the end."""
    usable_turns = [
        (role, fault)
        for role, fault in zip(roles, faults)
        if fault in (SOUND, TRUNCATED)
    ]
    pairs = list(zip(reversed(usable_turns), reversed(target)))
    if target[:1] == "s" and not any(
        role == target_role == "s" for (role, _), target_role in pairs
    ):
        return inf
    paired_cost = sum(
        _MIN_COST_BY_FAULT[fault] + REROLE_COST * (role != target_role)
        for (role, fault), target_role in pairs
    )
    return (
        paired_cost
        + DELETE_COST * (len(roles) - len(pairs))
        + INSERT_COST * (len(target) - len(pairs))
    )


def options(
    roles: str, faults: str, entries: Collection[str] = tuple(_CLOSING_EDITS)
) -> list[ChunkTransition]:
    """Return a chunk's optimal transition from each start state in ``entries`` to each reachable end state.

    The start, system and assistant states are all followed by a user turn, so they share their alignments.
    """
    n_usable = len(faults) - faults.count(BLANK) - faults.count(DUPLICATE)
    # Two consecutive insertions could both be dropped, so an optimal target has at most twice as many roles as turns.
    target_lengths = sorted(
        range(2 * len(roles) + 2), key=lambda length: abs(length - n_usable)
    )
    alternating_roles = "ua" * len(target_lengths)
    states_by_template = {
        alternating_roles: (START_STATE, "s", "a"),
        alternating_roles[1:]: ("u",),
    }
    if "s" in roles:
        states_by_template[f"s{alternating_roles}"] = (START_STATE,)
    best: dict[tuple[str, str], tuple[float, str]] = defaultdict(lambda: (inf, ""))
    for template, allowed_states in states_by_template.items():
        if not (
            start_states := [state for state in allowed_states if state in entries]
        ):
            continue
        for target in (template[:length] for length in target_lengths):
            state_pairs = [(before, (before + target)[-1]) for before in start_states]
            max_cost = max(best[states][0] for states in state_pairs)
            candidate = align(
                roles,
                faults,
                target,
                (
                    compute_baseline_cost(roles, faults, target)
                    if max_cost == inf
                    else max_cost
                ),
            )
            for states in state_pairs:
                best[states] = min(best[states], candidate)
    return [
        ChunkTransition(*states, cost, edit_script)
        for states, (cost, edit_script) in best.items()
        if cost < inf
    ]


def chain(
    stretches: Sequence[Sequence[ChunkTransition]],
    before: str = START_STATE,
    after: str = END_STATE,
) -> list[ChunkTransition]:
    """Select one transition per chunk to form the cheapest path between two states, breaking ties by edit script.

    If ``after`` is :data:`END_STATE`, the last transition includes the insertions that complete the conversation.
    """
    *prefix, last = _find_best_path(stretches, before, after)
    closing_edits = _CLOSING_EDITS[last.after] if after == END_STATE else ""
    return [
        *prefix,
        last._replace(
            cost=last.cost + INSERT_COST * len(closing_edits),
            audit=last.audit + closing_edits,
        ),
    ]


def compute_section_transitions(
    stretches: Sequence[Sequence[ChunkTransition]],
) -> list[SectionTransition]:
    """Summarize the optimal path through a section's chunks from each start state to each reachable end state."""
    paths = filter(
        None,
        (
            _find_best_path(stretches, *states)
            for states in product(_CLOSING_EDITS, repeat=2)
        ),
    )
    return [
        SectionTransition(
            path[0].before,
            path[-1].after,
            sum(step.cost for step in path),
            rank,
            sum(step.n_written for step in path),
        )
        for rank, path in enumerate(
            sorted(paths, key=lambda path: [step.audit for step in path])
        )
    ]


def route(sections: Sequence[Sequence[SectionTransition]]) -> list[SectionTransition]:
    """Select each section's transition in a conversation's optimal repair. The last one ends in :data:`END_STATE`."""
    *prefix, last = _find_best_path(sections, START_STATE, END_STATE)
    return [*prefix, last._replace(after=END_STATE)]


def compute_turn_offsets(
    path: Sequence[ChunkTransition | SectionTransition],
) -> list[int]:
    """Return the number of repaired turns that precede each step of the path."""
    return list(accumulate((step.n_written for step in path[:-1]), initial=0))


def _find_best_path(
    segments: Sequence[Sequence[ChunkTransition | SectionTransition]],
    state: str,
    after: str,
) -> list:
    """Return the optimal path from ``state`` to ``after``, one transition per segment, or an empty list if unreachable.

    All edit scripts of a segment end with its last turn, so none is a prefix of another. The first
    segment in which two paths differ therefore determines their lexicographic order.
    """
    closing_costs = {
        final_state: INSERT_COST * len(edits)
        for final_state, edits in _CLOSING_EDITS.items()
    }
    suffix_costs = [
        (
            closing_costs
            if after == END_STATE
            else dict.fromkeys(_CLOSING_EDITS, inf) | {after: 0}
        )
    ]
    for segment in reversed(segments):
        costs = dict.fromkeys(_CLOSING_EDITS, inf)
        for step in segment:
            costs[step.before] = min(
                costs[step.before], step.cost + suffix_costs[-1][step.after]
            )
        suffix_costs.append(costs)
    if suffix_costs[-1][state] == inf:
        return []

    path = []
    for segment in segments:
        min_cost = suffix_costs.pop()[state]
        candidates = (
            step
            for step in segment
            if step.before == state
            and step.cost + suffix_costs[-1][step.after] == min_cost
        )
        path.append(min(candidates, key=lambda step: step.audit))
        state = path[-1].after
    return path
