"""Brute-force reference implementations of the operators, over lists of ``(doc_id, text)``."""

import math
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, groupby


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").encode().lower().decode()


def find_true_runs(flags):
    spans, start = [], 0
    for flag, run in groupby(flags):
        length = len(list(run))
        if flag:
            spans.append((start, start + length))
        start += length
    return spans


def connected_components(ids, edges):
    """Map each id to its component id (the smallest reachable id) and its degree."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return {node: (component_ids[node], len(neighbours[node])) for node in ids}


def cluster_by_jaccard(rows, shingle_size, threshold):
    """Cluster documents by Jaccard similarity. Return ``(doc_id, n_shingles, component_id, n_links)`` rows."""
    shingles = {}
    min_similarity = Fraction(str(threshold))
    for doc_id, text in rows:
        words = split_words(lower(text))
        shingles[doc_id] = {
            " ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingles.items(), 2)
        if (overlap := len(left & right))
        and overlap >= min_similarity * (len(left) + len(right) - overlap)
    ]
    return [
        (doc_id, len(shingles[doc_id]), *component)
        for doc_id, component in connected_components(shingles, edges).items()
    ]


def repeated_bytes(rows, min_length):
    """Remove repeated byte sequences. Return ``(doc_id, n_bytes, n_removed, removed_spans, kept_bytes)`` rows."""
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removed = [False] * len(data)
        for i in range(len(data) - min_length + 1):
            if data[i : i + min_length] in seen:
                removed[i : i + min_length] = [True] * min_length
            seen.add(data[i : i + min_length])
        kept_bytes = bytes(
            value for value, is_removed in zip(data, removed) if not is_removed
        )
        result.append(
            (doc_id, len(data), sum(removed), find_true_runs(removed), kept_bytes)
        )
    return result


def repeated_passages(rows, ngram_size):
    """Remove n-grams seen in earlier documents. Return ``(doc_id, n_words, n_removed, removed_spans, kept_text)`` rows."""
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        words = split_words(text)
        ngrams = [
            tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
        ]
        removed = [False] * len(words)
        for i, ngram in enumerate(ngrams):
            if ngram in seen:
                removed[i : i + ngram_size] = [True] * ngram_size
        seen.update(ngrams)
        kept_text = " ".join(
            word for word, is_removed in zip(words, removed) if not is_removed
        )
        result.append(
            (doc_id, len(words), sum(removed), find_true_runs(removed), kept_text)
        )
    return result


def detect_contamination(rows, benchmark_items, ngram_size):
    """Find n-gram overlap with benchmark items. Return ``(doc_id, n_words, n_hit, item_ids, contaminated)`` rows."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        words = tokenize(text)
        for i in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram[tuple(words[i : i + ngram_size])].add(item_id)
    result = []
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if (ngram := tuple(words[i : i + length])) in item_ids_by_ngram:
                    matched_positions.update(range(i, i + length))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        result.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_ids)),
                is_contaminated,
            )
        )
    return result


def find_pii(text):
    """Return ``(kind, start, end)`` for each valid PII pattern match."""

    def extract_digits(match):
        return [int(character) for character in match if character.isdigit()]

    def passes_luhn(digits):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def targets(sizes, weights, volume, max_epochs):
    """Compute each source's target size by repeatedly capping at ``max_epochs`` and redistributing the excess."""
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        size_per_weight = (volume * sum(sizes.values()) - sum(capped.values())) / (
            sum(weights[source] for source in uncapped) or 1
        )
        if not (
            over_cap := [
                source
                for source in uncapped
                if size_per_weight * weights[source] > max_epochs * sizes[source]
            ]
        ):
            return capped | {
                source: size_per_weight * weights[source] for source in uncapped
            }
        capped |= {source: max_epochs * sizes[source] for source in over_cap}
    return capped


def hard_negatives(
    rows, is_anchor, n_positives=5, n_negatives=5, percent_range=(80, 100), scale=256
):
    """Mine hard negatives by scoring every ``(vec_id, embedding, label)`` row against every anchor with exact integers."""
    valid_rows = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            row = (str(label), [math.floor(scale * x) for x in vector])
            if sum(x * x for x in row[1]) < 2**63:
                valid_rows[vec_id] = max(row, valid_rows.get(vec_id, row))
    triplets, (low, high) = [], percent_range
    for anchor in filter(is_anchor, valid_rows):
        label, vector = valid_rows[anchor]
        scores = {
            other: sum(x * y for x, y in zip(vector, valid_rows[other][1]))
            for other in valid_rows
            if other != anchor
        }
        ranked_ids = sorted(scores, key=lambda other: (-scores[other], other))
        for positive in [
            other for other in ranked_ids if valid_rows[other][0] == label
        ][:n_positives]:
            candidates = (
                other
                for other in ranked_ids
                if low * scores[positive]
                <= 100 * scores[other]
                <= high * scores[positive]
            )
            negatives = [
                other for other in candidates if valid_rows[other][0] != label
            ][:n_negatives]
            triplets += [
                (anchor, positive, rank, negative, scores[positive], scores[negative])
                for rank, negative in enumerate(negatives, 1)
            ]
    return triplets


def classify_turn_faults(turns):
    """Return the first fault of each ``(role, text)`` turn: blank (b), duplicate (d), truncated (t) or none (-)."""
    faults, seen = "", set()
    for role, text in turns:
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults += (
            "b"
            if not last_char
            else "d" if (role, text) in seen else "-" if last_char in ".!?" else "t"
        )
        seen.add((role, text))
    return faults


def find_min_cost_edits(role_codes, faults):
    """Return the minimum ``(cost, audit, repaired role codes)`` by trying every edit on every valid prefix."""
    paths = {"": (0, "")}

    def extend_paths(paths, edit, codes, cost):
        for prefix, (prefix_cost, audit) in paths.items():
            for code in codes:
                if not code or (prefix[-1:], code) in {
                    ("", "s"),
                    ("", "u"),
                    ("s", "u"),
                    ("u", "a"),
                    ("a", "u"),
                }:
                    yield (prefix_cost + cost, audit + edit), prefix + code

    def select_cheapest(*candidates):
        return {
            prefix: path
            for path, prefix in sorted(
                (entry for group in candidates for entry in group), reverse=True
            )
        }

    def expand_insertions(paths):
        stages = [paths]
        for _ in range(3):
            stages.append(select_cheapest(extend_paths(stages[-1], "I", "ua", 2)))
        return stages

    for role_code, fault in zip(role_codes, faults):
        edits = [("D", [""], 3)]
        if fault in "-t":
            edits += [
                ("K", [role_code or "?"], fault == "t"),
                ("R", "ua", 2 + (fault == "t")),
            ]
        paths = select_cheapest(
            *(
                extend_paths(stage, *edit)
                for stage in expand_insertions(paths)
                for edit in edits
            )
        )
    solutions = (
        (*path, prefix)
        for stage in expand_insertions(paths)
        for prefix, path in stage.items()
    )
    return min(
        solution for solution in solutions if re.fullmatch("(s?(ua)+)?", solution[2])
    )


def repair_conversation(rows):
    """Repair ``(turn, role, text)`` rows. Return the fault counts, cost and audit string, and the repaired turns."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turns = [row[1:] for row in rows]
    turn_numbers = {row[0] for row in rows} - {None}
    role_codes = [role[:1] for role, _ in turns]
    faults = classify_turn_faults(turns)
    cost, audit, repaired_codes = find_min_cost_edits(role_codes, faults)
    turn_iter = iter(turns)
    code_iter = iter(repaired_codes)
    repaired = []
    for edit in audit:
        role, text = (None, "") if edit == "I" else next(turn_iter)
        if edit != "D":
            new_role = {"u": "user", "a": "assistant"}.get(next(code_iter))
            repaired.append((role if edit == "K" else new_role, text))
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        a + b not in ("su", "ua", "au") for a, b in zip(role_codes, role_codes[1:])
    )
    return (
        n_gaps,
        *map(faults.count, "bdt"),
        n_invalid_transitions,
        cost,
        audit,
    ), repaired
