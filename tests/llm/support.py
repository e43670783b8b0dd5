"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Column names that the operators use internally, plus one that requires quoting.
COLLIDING_COLUMNS = (
    "key",
    "row",
    "kept",
    "score",
    "digest",
    "data",
    "group",
    "findings",
    "path",
    "_key_hash",
    "a.b",
)


def generate_text(seed: object, n_words: int) -> str:
    """Generate random words from a vocabulary large enough that texts with different seeds barely overlap."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("aeiounrstlkmbé", k=rng.randint(3, 7)))
        for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], seed: object = 0) -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"other{seed}x{position}"
    return " ".join(words)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, a very long text, duplicate rows, a duplicate id, and min/max int64 ids."""
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "nul\0 \U0001f600\u00a0日本語\x85\x1c",
        "a" * 3000,
        generate_text("long", 250_000),
    ]
    return [
        *enumerate(texts, first_id),
        *[(first_id + 20, generate_text("repeated", 60))] * 3,
        (first_id + 21, generate_text("shared id", 60)),
        (first_id + 21, generate_text("shared id too", 60)),
        (None, generate_text("no id", 60)),
        (None, None),
        (-(2**63), generate_text("least", 60)),
        (2**63 - 1, generate_text("greatest", 60)),
    ]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add columns with colliding names, which operators must tolerate and leave unchanged."""
    return df.select("*", *(lit(name).alias(name) for name in COLLIDING_COLUMNS))


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` tuples, coalesced to three partitions."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    docs = create_df(
        spark, "doc_id long, text string, lang string, source string", padded_rows
    )
    return with_colliding_columns(docs.coalesce(3))
