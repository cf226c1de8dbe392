"""Redact PII and the terms that could re-identify it, using only DataFrame operations.

Regular expressions detect the protected *entities*: email addresses, IP addresses, card numbers and
phone numbers. Masking an entity is not enough if the same text contains a rare term, such as a
surname, that identifies it. Corpus statistics are therefore used to measure how much a term ``t``
reveals about an entity ``c``. The *disclosure* score is

    PMI(c; t) / IC(c)  =  log(P(c | t) / P(c)) / -log P(c)

which is 0 for an unrelated term and 1 for one that identifies the entity. See Sanchez and Batet,
C-sanitized: A Privacy Model for Document Redaction and Sanitization (2016).
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_position,
    array_remove,
    arrays_zip,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    create_map,
    decode,
    encode,
    every,
    exists,
    explode,
    first,
    forall,
    greatest,
    isnotnull,
    length,
    lit,
    log,
    lower,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
)

from tallybridge.llm import frames
from tallybridge.llm.frames import ROW_KEY
from tallybridge.operators.scaling import lookup_join

_LETTER_PATTERN = r"[\p{L}\p{M}]"
_NON_LETTERS_PATTERN = r"[^\p{L}\p{M}]+"
_CAPITALIZED_WORD_PATTERN = rf"(?<!{_LETTER_PATTERN})\p{{Lu}}{_LETTER_PATTERN}*+"
_SENTENCE_START_PATTERN = rf"(?:^|[.!?\n])[^\p{{L}}\p{{M}}\p{{N}}.!?\n]*+\p{{Lu}}{_LETTER_PATTERN}*+(?=[ ,]++\p{{Ll}})"
_STEM_LENGTH = 3


class EntityType(NamedTuple):
    """Rules for matching, validating and normalising one type of entity."""

    pattern: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]
    # Cheap prefilter regex. It must match every text that ``pattern`` matches.
    hint: str


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_valid_ipv4(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_valid_card_number(match: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    reversed_digits = reverse(regexp_extract_all(match, lit("[0-9]"), 0))
    luhn_sum = aggregate(
        transform(reversed_digits, apply_luhn_weight),
        lit(0),
        lambda total, value: total + value,
    )
    return length(_extract_digits(match)).between(13, 19) & (luhn_sum % 10 == 0)


# The possessive quantifiers and lookbehinds do not change what matches. They keep matching time
# linear and stack depth constant on very long runs of letters or digits.
BASE_ENTITY_TYPES = {
    "email": EntityType(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        lower,
        "@",
    ),
    "ip": EntityType(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_valid_ipv4,
        lower,
        r"\.[0-9]",
    ),
    "card": EntityType(
        r"[0-9](?:[ -]?[0-9])++", _is_valid_card_number, _extract_digits, "[0-9]"
    ),
    "phone": EntityType(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: length(_extract_digits(match)).between(9, 15),
        _extract_digits,
        r"\+",
    ),
}


def sanitise(
    docs: DataFrame,
    names: Sequence[str] = (),
    max_disclosure: float = 0.9,
    min_texts: int = 1,
    min_plain_texts: int = 3,
) -> DataFrame:
    """Mask PII, and generalise or remove the terms that disclose it.

    ``names`` lists additional entities to protect, matched case-insensitively as whole words. A term
    co-occurs with an entity if both appear in the same text. It discloses the entity if they co-occur
    in at least ``min_texts`` distinct texts and its disclosure score is at least ``max_disclosure``.
    In every document that mentions the entity, such a term is truncated to its stem (a short prefix)
    if the stem is common enough to be safe, and removed otherwise. Other documents are unchanged.

    Most texts contain words that are unique in the corpus and so falsely appear to identify their
    entities. An ordinary word must therefore also co-occur with an entity in at least ``min_plain_texts``
    texts. A term is exempt if one of those texts capitalises it like a name, excluding the first word
    of a sentence that continues in lower case. Duplicate texts count once towards both thresholds.

    Adds ``sanitised_text`` and ``pii_spans``, which holds the ``kind``, ``start``, ``end`` (in code
    points, end exclusive) and ``replacement`` of each match. Spans are sorted by kind (the order of
    :data:`BASE_ENTITY_TYPES`, then ``name`` and ``term``) and then by start. Spans of different kinds
    may overlap, but a term never overlaps an entity.

    A null or empty text is returned unchanged with no spans. Every row counts as a document and is
    evaluated on its own text, including duplicates and rows with a null ID. Empty input produces
    empty output. Processing time is linear in text length, apart from sorting the matches.
    """
    entity_types = dict(BASE_ENTITY_TYPES)
    if names_pattern := "|".join(
        map(re.escape, sorted(filter(None, names), key=len, reverse=True))
    ):
        entity_types["name"] = EntityType(
            f"(?iu)(?<!{_LETTER_PATTERN})(?:{names_pattern})(?!{_LETTER_PATTERN})",
            isnotnull,
            lower,
            "",
        )
    texts = frames.select_keyed_texts(docs)
    pii_texts = _find_texts_with_entities(texts, entity_types)
    mentions = frames.checkpoint_to_parquet(
        _extract_mentions(pii_texts, entity_types), "mentions"
    )
    occurrences = texts.select(explode(_extract_terms()).alias("term"))
    vocabulary = frames.checkpoint_to_parquet(
        occurrences.groupBy("term").agg(count("*").alias("n_term")), "vocabulary"
    )
    prior = col("n_entity") / max(texts.count(), 1)
    # Above this document frequency, a term cannot reach the threshold even if it is in all of the entity's documents.
    max_n_term = ceil(col("n_entity") * F.pow(prior, max_disclosure - 1.0))
    min_support = when(col("is_name"), min_texts).otherwise(
        max(min_texts, min_plain_texts)
    )
    pairs = _count_co_occurrences(
        pii_texts,
        _group_entities_by_text(mentions, min_texts),
        vocabulary,
        max_n_term,
        min_support,
    )
    disclosing_terms = _find_disclosing_terms(pairs, vocabulary, prior, max_disclosure)

    entity_spans = mentions.selectExpr(
        *ROW_KEY, "kind", "start", "end", "concat('[', upper(kind), ']') AS replacement"
    )
    spans_by_doc = _group_spans_by_document(
        entity_spans.unionByName(
            _find_term_spans(pii_texts, mentions, disclosing_terms)
        ),
        [*entity_types, "term"],
    )
    text = col("text").cast("string")
    return frames.join_results(
        docs,
        frames.checkpoint_to_parquet(spans_by_doc, "personal-data"),
        lambda result: {
            "pii_spans": coalesce(result.spans, array()),
            "sanitised_text": when(result.spans.isNull(), text).otherwise(
                _apply_redactions(text, result.edits, result.tail)
            ),
        },
    )


def _find_texts_with_entities(
    texts: DataFrame, entity_types: dict[str, EntityType]
) -> DataFrame:
    """Return the deduplicated rows that mention an entity, with each row's occurrence count in ``copies``."""
    predicates = (
        col("text").rlike(entity_type.hint)
        & exists(
            regexp_extract_all("text", lit(entity_type.pattern), 0),
            entity_type.is_valid,
        )
        for entity_type in entity_types.values()
    )
    grouped = texts.filter(reduce(operator.or_, predicates)).groupBy(*ROW_KEY)
    return frames.checkpoint_to_parquet(
        grouped.agg(first("text").alias("text"), count("*").alias("copies")), "holders"
    )


def _locate_matches(
    texts: DataFrame, patterns: dict[str, str], *extra_cols: Column | str
) -> DataFrame:
    """Return the ``kind``, ``start`` and ``end`` of each match in ``text``, plus ``extra_cols``, which may use ``match``.

    Offsets are running sums of gap and match lengths. Texts are repartitioned before their matches are exploded.
    """
    pattern_map = create_map(
        *(lit(part) for entry in patterns.items() for part in entry)
    )
    gap_lengths = transform(split("text", col("pattern")), lambda gap: length(gap))
    matches = arrays_zip(
        regexp_extract_all("text", col("pattern"), 0).alias("match"),
        gap_lengths.alias("gap"),
    )
    cumulative_window = (
        Window.partitionBy(*ROW_KEY, "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        texts.repartition(*ROW_KEY)
        .select("*", explode(pattern_map).alias("kind", "pattern"))
        .withColumn("matches", matches)
        .select("*", posexplode_outer("matches").alias("number", "found"))
        .withColumn("match", col("found.match"))
        .filter("match IS NOT NULL")
        .select(
            *ROW_KEY,
            "kind",
            "number",
            "found.gap",
            length("match").alias("length"),
            *extra_cols,
        )
        .withColumn("end", F.sum(col("gap") + col("length")).over(cumulative_window))
        .withColumn("start", col("end") - col("length"))
        .drop("number", "gap", "length")
    )


def _extract_mentions(
    pii_texts: DataFrame, entity_types: dict[str, EntityType]
) -> DataFrame:
    match = col("match")
    canonical_values = (
        when(
            (col("kind") == name) & entity_type.is_valid(match),
            entity_type.canonical(match),
        )
        for name, entity_type in entity_types.items()
    )
    entity = concat("kind", lit(":"), coalesce(*canonical_values)).alias("entity")
    patterns = {name: entity_type.pattern for name, entity_type in entity_types.items()}
    return _locate_matches(pii_texts, patterns, "copies", entity).dropna(
        subset="entity"
    )


def _extract_terms() -> Column:
    """Return an array of the distinct lowercased terms in ``text``."""
    words = split(lower(regexp_replace("text", _NON_LETTERS_PATTERN, " ")), " ")
    return array_remove(array_distinct(words), "")


def _explode_terms_with_name_flag(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per distinct ``term``, with ``is_name`` set if it is capitalised like a name."""
    capitalised_words = regexp_extract_all(
        regexp_replace("text", _SENTENCE_START_PATTERN, " "),
        lit(_CAPITALIZED_WORD_PATTERN),
        0,
    )
    with_names = texts.withColumn(
        "names", array_distinct(transform(capitalised_words, lambda word: lower(word)))
    )
    terms_by_flag = create_map(
        lit(True), col("names"), lit(False), array_except(_extract_terms(), "names")
    )
    with_flags = with_names.select(
        "*", explode(terms_by_flag).alias("is_name", "terms")
    )
    return with_flags.withColumn("term", explode("terms")).drop(
        "text", "names", "terms"
    )


def _group_entities_by_text(mentions: DataFrame, min_texts: int) -> DataFrame:
    """Return (text, entity) pairs with the text's ``copies`` and the entity's document frequency, ``n_entity``.

    Entities in fewer than ``min_texts`` distinct texts are dropped. Entities that occur in exactly the same
    texts are disclosed by the same terms, so only the first is kept as a representative. This avoids a cross
    product of addresses and names for a contact directory, even if the corpus has several versions of it.
    """
    text_entities = (
        mentions.select(*ROW_KEY, "copies", "entity")
        .distinct()
        .groupBy("text_hash", "entity")
    )
    text_entities = frames.checkpoint_to_parquet(
        text_entities.agg(F.sum("copies").alias("copies")), "text-mentions"
    )
    entity_stats = text_entities.groupBy("entity").agg(
        F.sum("copies").alias("n_entity"),
        count("*").alias("n_texts"),
        bit_xor("text_hash").alias("which_texts"),
    )
    frequent_entities = lookup_join(
        text_entities, entity_stats.filter(col("n_texts") >= min_texts), ["entity"]
    )
    representatives = frequent_entities.groupBy(
        "text_hash", "copies", "n_entity", "which_texts"
    ).agg(F.min("entity").alias("entity"))
    return frames.checkpoint_to_parquet(
        representatives.drop("which_texts"), "text-entities"
    )


def _count_co_occurrences(
    pii_texts: DataFrame,
    entities: DataFrame,
    vocabulary: DataFrame,
    max_n_term: Column,
    min_support: Column,
) -> DataFrame:
    """Return individual and joint document counts for ``entity`` and ``term`` pairs in at least ``min_support`` texts.

    Terms with a document frequency below ``min_support`` or above the entity's ``max_n_term`` are filtered
    out, most of them before terms are joined to entities.
    """
    upper_bounds = entities.groupBy("text_hash").agg(F.max(max_n_term).alias("bound"))
    texts = (
        pii_texts.select("text_hash", "text")
        .dropDuplicates(["text_hash"])
        .join(upper_bounds, "text_hash")
    )
    terms = lookup_join(_explode_terms_with_name_flag(texts), vocabulary, ["term"])
    return (
        terms.filter(col("n_term").between(min_support, col("bound")))
        .join(entities, "text_hash")
        .filter(col("n_term") <= max_n_term)
        .groupBy("entity", "n_entity", "term", "n_term")
        .agg(
            F.sum("copies").alias("n_both"),
            count("*").alias("n_texts"),
            F.max("is_name").alias("is_name"),
        )
        .filter(col("n_texts") >= min_support)
    )


def _find_disclosing_terms(
    pairs: DataFrame, vocabulary: DataFrame, prior: Column, max_disclosure: float
) -> DataFrame:
    """Return the pairs whose term discloses the entity, with a replacement ``stem`` (null if none is safe).

    A stem occurs in at least as many documents as its most frequent word, which bounds its disclosure score.
    """
    stem = substring("term", 1, _STEM_LENGTH).alias("stem")
    stem_counts = vocabulary.groupBy(stem).agg(F.max("n_term").alias("n_stem"))

    def is_disclosing(joint_count_col: str, term_count_col: str) -> Column:
        return (
            try_divide(
                log(col(joint_count_col) / col(term_count_col) / prior), log(1 / prior)
            )
            >= max_disclosure
        )

    disclosing_terms = frames.checkpoint_to_parquet(
        pairs.filter(is_disclosing("n_both", "n_term")).select("*", stem),
        "disclosing-terms",
    )
    disclosing_terms = lookup_join(disclosing_terms, stem_counts, ["stem"])
    is_safe = (col("stem") != col("term")) & ~is_disclosing("n_entity", "n_stem")
    return disclosing_terms.select(
        "entity", "term", when(is_safe, col("stem")).alias("stem")
    )


def _find_term_spans(
    pii_texts: DataFrame, mentions: DataFrame, disclosing_terms: DataFrame
) -> DataFrame:
    """Return a span for each occurrence of a term in a document that mentions an entity the term discloses.

    Words are joined to their replacements, so the cost stays linear in document length even with many of both.
    """
    row_key = struct(*ROW_KEY).alias("row")
    disclosed_entities = disclosing_terms.select("entity").distinct()
    disclosed_mentions = lookup_join(
        mentions.select(row_key, "entity"), disclosed_entities, ["entity"], "left_semi"
    )
    affected_texts = frames.checkpoint_to_parquet(
        pii_texts.select("*", row_key).join(disclosed_mentions, "row", "left_semi"),
        "exposed-texts",
    )
    generalised_term = when(
        every(col("stem").isNotNull()), concat(F.max("stem"), lit("*"))
    )
    replacements = (
        lookup_join(
            affected_texts.select("row", explode(_extract_terms()).alias("term")),
            disclosing_terms,
            ["term"],
        )
        .join(disclosed_mentions, ["row", "entity"], "left_semi")
        .groupBy("row", "term")
        .agg(coalesce(generalised_term, lit("[REMOVED]")).alias("replacement"))
    )
    word_spans = _locate_matches(
        affected_texts, {"term": f"{_LETTER_PATTERN}+"}, lower("match").alias("term")
    )
    return (
        word_spans.select("*", row_key)
        .join(replacements, ["row", "term"])
        .drop("row", "term")
    )


def _group_spans_by_document(spans: DataFrame, kind_order: list[str]) -> DataFrame:
    """Collect each document's ``spans`` sorted by kind, its text ``edits``, and the end offset of the last edit (``tail``)."""
    rank = array_position(lit(kind_order), col("kind"))
    sort_keys = [col("start"), -col("end"), col("rank")]
    preceding_window, following_window = (
        Window.partitionBy(*ROW_KEY)
        .orderBy(*keys)
        .rowsBetween(Window.unboundedPreceding, -1)
        for keys in (sort_keys, [key.desc() for key in sort_keys])
    )
    prev_max_end = coalesce(F.max("end").over(preceding_window), lit(0))
    has_no_overlap = (prev_max_end <= col("start")) & (
        coalesce(F.min("start").over(following_window), "end") >= col("end")
    )
    valid_spans = (
        spans.withColumn("rank", rank)
        .withColumn("is_clear", has_no_overlap)
        .filter("is_clear OR kind != 'term'")
    )
    span = struct("kind", "start", "end", "replacement").alias("span")
    sorted_spans = sort_array(collect_list(struct("rank", span)))["span"]
    edit = when(col("end") > col("resume"), struct("resume", "start", "replacement"))
    return (
        valid_spans.withColumn("resume", prev_max_end)
        .groupBy(*ROW_KEY)
        .agg(
            sorted_spans.alias("spans"),
            sort_array(collect_list(edit)).alias("edits"),
            F.max("end").alias("tail"),
        )
    )


def _encode_utf32(text: Column) -> Column:
    """Encode the text as fixed-width UTF-32, so that taking a substring does not rescan from the start."""
    return encode(text, "UTF-32")


def _substring_utf32(code_points: Column, start: Column, end: Column) -> Column:
    byte_slice = substring(
        code_points,
        (4 * start + 1).cast("int"),
        (4 * greatest(end - start, lit(0))).cast("int"),
    )
    # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
    return decode(concat(lit("\ufeff".encode("utf-32-be")), byte_slice), "UTF-32")


def _apply_redactions(text: Column, edits: Column, tail_start: Column) -> Column:
    def apply_edits(code_points: Column) -> Column:
        segments = transform(
            edits,
            lambda edit: concat(
                _substring_utf32(code_points, edit.resume, edit.start), edit.replacement
            ),
        )
        return concat_ws(
            "", segments, _substring_utf32(code_points, tail_start, length(text))
        )

    return transform(array(_encode_utf32(text)), apply_edits)[0]
