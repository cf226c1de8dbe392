"""Normalized join keys for free-text disaggregation labels and category names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    lit,
    lower,
    regexp_replace,
    sort_array,
    split,
    transform,
    translate,
)

DEFAULT_LABEL = "default"

# Enable Unicode character classes (U), and treat only a line feed as a line terminator (d).
_REGEX_FLAGS = "(?Ud)"
_WHITESPACE_PATTERN = r"[\s\x1c-\x1f]"
_WORD_CHAR_PATTERN = r"[\p{L}\p{N}_]"

# Rules for equivalent spellings, applied in order: drop a redundant "default" next to real
# options, normalize age bands, then normalize trimesters.
_NORMALIZATION_RULES = (
    (r"default(.+)|(.+)default", "$1$2"),
    (
        rf"(\d+)\D+(\d+)?{_WHITESPACE_PATTERN}*(year|mon|week|day){_WORD_CHAR_PATTERN}+",
        "$1-$2$3",
    ),
    (r"(\d+)\D*(trimester).*", "$1_$2"),
)
# Delimiter between category names.
_CATEGORY_SEPARATOR = rf"{_WHITESPACE_PATTERN}*(?:,|and){_WHITESPACE_PATTERN}*"


def option_combo_key(label: Column | str) -> Column:
    """Build the join key for a list of category values, normalizing case, order and age-band spelling.

    ``15 to 19 Years, Female`` and ``Female, 15-19 years`` both give ``15-19year,female``.
    Empty tokens are dropped before trimming, so a whitespace-only token is kept as an
    empty string. Existing data depends on these exact keys, quirks included.
    """
    text = lower(label)
    for pattern, replacement in _NORMALIZATION_RULES:
        text = regexp_replace(text, _REGEX_FLAGS + pattern, replacement)
    tokens = array_remove(split(text, ","), "")
    trim_pattern = rf"{_REGEX_FLAGS}^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+\z"
    stripped = transform(tokens, lambda token: regexp_replace(token, trim_pattern, ""))
    return array_join(sort_array(stripped), ",")


def category_combo_key(names: Column | str) -> Column:
    """The key of a list of category names: ``Sex and Age Group`` gives ``age_group,sex``.

    A lower-case ``and`` separates names even inside a word, and names are sorted before they
    are lower-cased.
    """
    tokens = sort_array(split(names, _REGEX_FLAGS + _CATEGORY_SEPARATOR))
    return lower(translate(array_join(tokens, ","), " ", "_"))


def fill_default_label(label: Column | str) -> Column:
    """Replace a null label with the default combo's label. Empty strings are left unchanged."""
    return coalesce(label, lit(DEFAULT_LABEL))
