"""String matching and formatting helpers. Case-insensitive matching applies to ASCII characters only."""

import re
from collections.abc import Iterable
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring_index,
)

MISSING_PLACEHOLDER = "N/A"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the pattern matches the entire string, including any trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def _build_phrase_pattern(phrases: Iterable[str]) -> str:
    return "(?i:" + ("|".join(map(re.escape, phrases)) or "(?!)") + ")"


def contains_any(text: Column, phrases: Iterable[str]) -> Column:
    """Return whether the text contains any of the phrases, ignoring case. Null text returns false."""
    return coalesce(text.rlike(_build_phrase_pattern(phrases)), lit(False))


def find_words(text: Column, words: Iterable[str]) -> Column:
    """Extract all ASCII alphanumeric tokens that match ``words``, ignoring case and keeping duplicates."""
    pattern = f"(?<![A-Za-z0-9]){_build_phrase_pattern(words)}(?![A-Za-z0-9])"
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def extract_labelled_value(text: Column, label: str) -> Column:
    """Extract the trimmed value of the first line starting with ``label:``, ignoring case. Null if empty or missing."""
    value = regexp_extract(text, f"(?idm)^{re.escape(label)}:(.*)", 1)
    return nullif(btrim(value, lit(" \t\r")), lit(""))


def file_name(uri: Column | str) -> Column:
    """Return the last segment of a path."""
    return substring_index(uri, "/", -1)


def file_stem(uri: Column | str) -> Column:
    """Return the last segment of a path without its extension."""
    return regexp_replace(file_name(uri), r"\.[^.]*\z", "")


def fill_template(template: str, null_value: str = MISSING_PLACEHOLDER) -> Column:
    """Replace each ``{column}`` placeholder with that column's value, or with ``null_value`` if it is null."""
    parts = []
    for literal, column, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if column is not None:
            parts.append(coalesce(col(column).cast("string"), lit(null_value)))
    return concat(*parts)
