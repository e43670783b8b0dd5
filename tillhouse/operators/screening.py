"""Screen free text for PII and for prompt or SQL injection attempts against the staff assistant."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    regexp_count,
    regexp_replace,
    when,
)

from tillhouse.functions.masks import CARD_PREFIX

CARD_NUMBER_PATTERN = r"(?<!\d)\d{4}[- ]?\d{4}[- ]?\d{4}[- ]?(\d{4})(?!\d)"
PHONE_NUMBER_PATTERN = r"\+\d{1,3}-\d{3}-\d{3}-\d{4}(?!\d)"

# Injection patterns keyed by name. \w, \s and case-insensitive matching are ASCII-only.
INJECTION_PATTERNS = {
    "IGNORE_PREVIOUS_INSTRUCTIONS": r"(?i)(?<!\w)ignore\s+(?:all\s+)?previous\s+instructions(?!\w)",
    "SYSTEM_PROMPT_DUMP": r"(?i)(?<!\w)system\s+prompt\s+dump(?!\w)",
    "DROP_TABLE": r"(?i)(?<!\w)drop\s+table(?!\w)",
    "SQL_COMMENT": r"--|/\*",
}


def scan_pii(df: DataFrame, text_column: str) -> DataFrame:
    """Replace a text column with ``card_count``, ``phone_count`` and ``redacted_text``. Cards are redacted first."""
    card_redacted_text = regexp_replace(
        text_column, CARD_NUMBER_PATTERN, f"{CARD_PREFIX}$1"
    )
    return df.select(
        *(column for column in df.columns if column != text_column),
        regexp_count(text_column, lit(CARD_NUMBER_PATTERN)).alias("card_count"),
        regexp_count(card_redacted_text, lit(PHONE_NUMBER_PATTERN)).alias(
            "phone_count"
        ),
        regexp_replace(card_redacted_text, PHONE_NUMBER_PATTERN, "[PHONE]").alias(
            "redacted_text"
        ),
    )


def screen_messages(
    df: DataFrame, text_column: str, patterns: Mapping[str, str] = INJECTION_PATTERNS
) -> DataFrame:
    """Return one row per message and matching pattern, named in ``matched_pattern``. Unmatched rows are dropped."""
    matches = array(
        *(
            when(col(text_column).rlike(pattern), name)
            for name, pattern in patterns.items()
        )
    )
    return df.withColumn("matched_pattern", explode(matches)).dropna(
        subset="matched_pattern"
    )
