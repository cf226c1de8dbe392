"""Parse the server's upload responses. The outcome depends on the body, never on the HTTP status code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, regexp_extract, rlike, when

from tallybridge.functions.documents import (
    as_string,
    parse_json_fields,
    is_valid_json_object,
)
from tallybridge.functions.expressions import bind_once

ACCEPTED_STATUS = "OK"
IMPORT_COUNT_FIELDS = ("imported", "updated", "ignored")

# Fast path for the standard success response, with a capture group for each import count. A regex match is
# several times cheaper than JSON parsing. Any body that does not match exactly falls back to the parser.
_IMPORT_COUNTS_PATTERN = ",".join(
    rf'"{name}":(0|[1-9][0-9]{{0,17}})' for name in IMPORT_COUNT_FIELDS
)
_STANDARD_SUCCESS_PATTERN = rf'^\{{"status":"OK","response":\{{"status":"SUCCESS","importCount":\{{{_IMPORT_COUNTS_PATTERN}\}},"conflicts":\[]}}}}\z'


def is_standard_success(body: Column | str) -> Column:
    return rlike(body, lit(_STANDARD_SUCCESS_PATTERN))


def extract_import_count(body: Column | str, field_name: str) -> Column:
    """Extract an import count from a body that satisfies :func:`is_standard_success`."""
    return regexp_extract(
        body, _STANDARD_SUCCESS_PATTERN, IMPORT_COUNT_FIELDS.index(field_name) + 1
    ).try_cast("bigint")


def parse_response(body: Column | str) -> Column:
    """Parse the body into a struct with ``status`` as a variant. Return null if it is not a complete JSON object."""

    def null_if_malformed(parsed: Column) -> Column:
        # Only a null field can mask malformed JSON, so a typical response is not parsed a second time.
        return when(parsed["status"].isNotNull() | is_valid_json_object(body), parsed)

    return bind_once(parse_json_fields(body, "status: VARIANT"), null_if_malformed)


def extract_response_field(
    body: Column | str, field_name: str, data_type: str
) -> Column:
    """Extract one field of the ``response`` object from a well-formed body, ignoring all other fields."""
    return from_json(body, f"response STRUCT<{field_name}: {data_type}>")["response"][
        field_name
    ]


def extract_response_status(body: Column | str) -> Column:
    """Return the top-level ``status`` if it is a string, otherwise null."""
    return bind_once(parse_json_fields(body, "status: VARIANT")["status"], as_string)


def is_accepted(body: Column | str) -> Column:
    """Check whether the status is exactly ``OK``. Return false for missing or unparseable responses."""
    status = when(is_standard_success(body), ACCEPTED_STATUS).otherwise(
        parse_json_fields(body, "status: STRING")["status"]
    )
    return status.eqNullSafe(ACCEPTED_STATUS)
