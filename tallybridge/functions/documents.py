"""Strict JSON object parsing, and field updates that preserve all other fields verbatim."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    btrim,
    concat,
    create_map,
    expr,
    from_json,
    get,
    lit,
    map_concat,
    map_entries,
    map_filter,
    map_from_entries,
    map_keys,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    schema_of_variant,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from tallybridge.functions.expressions import bind_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomly generated per process and never sent anywhere, so it cannot appear in the input.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_TOKEN_PATTERN = rf'[\[\]{{}},]|(?:{_STRING_PATTERN}|[^"\[\]{{}},]++)++'
_KEY_PATTERN = rf"^({_STRING_PATTERN})\s*+:\s*+"


def parse_json_fields(text: Column | str, *fields: str) -> Column:
    """Parse the given fields (``name: TYPE``) of a JSON object, or return null if the text is not a complete object.

    ``from_json`` stops after the first value and returns partial results for truncated input. The text
    is therefore parsed as the first element of an array, and is valid only if a sentinel directly follows.
    Malformed content inside a declared field may go undetected, but leaves that field null.
    """
    wrapped = concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":true}}]'))
    items = from_json(
        wrapped,
        f"ARRAY<STRUCT<{', '.join([*fields, f'{_END_SENTINEL}: STRING'])}>>",
        _STRICT_JSON_OPTIONS,
    )
    return bind_once(
        items,
        lambda arr: when(
            (size(arr) == 2) & get(arr, 1)[_END_SENTINEL].isNotNull(), arr[0]
        ),
    )


def is_valid_json_object(text: Column | str) -> Column:
    """Check whether the text is exactly one valid JSON object."""
    return parse_json_fields(text).isNotNull()


def json_object_to_map(text: Column | str) -> Column:
    """Convert a JSON object to a map of keys to raw JSON values, or null if it is not a complete object.

    Values are never parsed, so no precision or content is lost. For duplicate keys, the last value is kept.
    """

    def parse_entry(field: Column) -> Column:
        key = unquote_json(regexp_extract(field, _KEY_PATTERN, 1))
        return struct(
            key.alias("key"), regexp_replace(field, _KEY_PATTERN, "").alias("value")
        )

    def deduplicate_by_key(entries: Column) -> Column:
        return bind_once(
            entries["key"],
            lambda keys: F.filter(
                entries, lambda entry, i: array_position(keys, entry.key) > i
            ),
        )

    reversed_entries = bind_once(
        reverse(transform(_split_top_level(text), parse_entry)), deduplicate_by_key
    )
    return when(is_valid_json_object(text), map_from_entries(reverse(reversed_entries)))


def split_json_array(value: Column) -> Column:
    """Split a valid JSON array into the raw JSON of its elements. Return null for non-array values."""
    return when(value.startswith("["), _split_top_level(value))


def _split_top_level(text: Column | str) -> Column:
    """Split the contents of a valid JSON object or array on its top-level commas."""

    def scan_token(state: Column, token: Column) -> Column:
        depth = state.depth + when(token.isin("{", "["), 1).when(
            token.isin("}", "]"), -1
        ).otherwise(0)
        is_boundary = ((depth == 1) & (token == ",")) | (depth + state.depth == 1)
        boundaries = when(is_boundary, concat(state.cuts, array(state.at))).otherwise(
            state.cuts
        )
        return struct(
            (state.at + 1).alias("at"), depth.alias("depth"), boundaries.alias("cuts")
        )

    def split_tokens(tokens: Column) -> Column:
        def join_between(start: Column, end: Column) -> Column:
            return btrim(
                array_join(F.slice(tokens, start + 1, end - start - 1), ""),
                lit(" \t\r\n"),
            )

        initial_state = expr(
            "struct(1 AS at, 0 AS depth, CAST(array() AS ARRAY<INT>) AS cuts)"
        )
        return aggregate(
            tokens,
            initial_state,
            scan_token,
            lambda acc: zip_with(
                acc.cuts, F.slice(acc.cuts, 2, size(acc.cuts)), join_between
            ),
        )

    return F.filter(
        bind_once(regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), split_tokens),
        lambda part: part != "",
    )


def with_json_fields(document: Column, fields: dict[str, Column]) -> Column:
    """Add or replace the given fields in a map produced by :func:`json_object_to_map`."""
    other_fields = map_filter(document, lambda key, _: ~key.isin(*fields))
    pairs = [
        part
        for key, value in fields.items()
        for part in (lit(key), to_json_value(value))
    ]
    return map_concat(create_map(*pairs), other_fields)


def map_to_json_object(document: Column | str) -> Column:
    """Serialize a map produced by :func:`json_object_to_map` back to JSON."""
    fields = transform(
        map_entries(document),
        lambda entry: concat(to_json_value(entry.key), lit(":"), entry.value),
    )
    return concat(lit("{"), array_join(fields, ","), lit("}"))


def member_names(document: Column | str) -> Column:
    return sort_array(map_keys(document))


def to_json_value(value: Column) -> Column:
    return regexp_replace(to_json(array(value)), r"^\[|\]\z", "")


def unquote_json(json: Column) -> Column:
    """Decode a JSON string literal. JSON null becomes SQL null, and other values remain JSON text."""
    return get(from_json(concat(lit("["), json, lit("]")), "ARRAY<STRING>"), 0)


def is_object(value: Column) -> Column:
    return schema_of_variant(value).startswith("OBJECT")


def as_string(value: Column) -> Column:
    """Return the variant as a string if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def variant_to_long(value: Column) -> Column:
    """Return the variant as a long if it is a JSON integer that fits in 64 bits, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))
