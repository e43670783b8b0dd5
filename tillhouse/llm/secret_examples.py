"""Synthetic labelled findings for bootstrapping the secret filter when no reviewed findings are available.

All values are generated from hashes and dictionary words. None is a real credential.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    base64,
    col,
    concat,
    concat_ws,
    elt,
    initcap,
    inline,
    left,
    lit,
    pmod,
    regexp_replace,
    repeat,
    reverse,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from tillhouse.llm.secret_scan import (
    CREDENTIAL_WORDS,
    HARMLESS_WORDS,
    PASSWORD_WORDS,
    PLACEHOLDER_WORDS,
    SecretFilter,
    build_corpus_dictionary,
    train_secret_filter,
)
from tillhouse.sources.workspace import stage

_ASSIGNMENT_OPERATORS = ("=", " = ", ": ", '="', ' = "', " = '", '": "')
_PRODUCTION_PATHS = (
    "",
    "crawl",
    "forum/thread",
    "src/client.py",
    "deploy/.env",
    "config/app.yaml",
)
_SAMPLE_PATHS = ("tests/test_login.py", "docs/setup.md", "examples/demo.js")


def _random_index(salt: str, n_choices: int) -> Column:
    return pmod(xxhash64("id", lit(salt)), lit(n_choices)).cast("int")


def _random_literal(salt: str, choices: Sequence[str]) -> Column:
    return split(lit("\t".join(choices)), "\t")[_random_index(salt, len(choices))]


def _random_column(salt: str, *choices: Column | str) -> Column:
    return elt(_random_index(salt, len(choices)) + 1, *choices)


def _generate_synthetic_values(
    spark: SparkSession, dictionary: Sequence[str], n_rows: int
) -> DataFrame:
    """Generate rows with one value in each candidate format, plus random dictionary words."""
    vocabulary = split(lit(" ".join(dictionary)), " ")
    digest = sha2(col("id").cast("string"), 512)
    word_indices = transform(
        sequence(lit(0), lit(11)), lambda i: pmod(F.hash("id", i), size(vocabulary))
    )
    base_values = spark.range(n_rows, numPartitions=1).select(
        "id",
        transform(word_indices, lambda i: vocabulary[i]).alias("words"),
        left(digest, 16 + 8 * _random_index("hex", 7)).alias("hex"),
        left(base64(unhex(digest)), 20 + _random_index("base64", 40)).alias("base64"),
        regexp_replace(
            digest, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
        ).alias("uuid"),
        _random_literal("placeholder", PLACEHOLDER_WORDS).alias("hint"),
        _random_literal("assignment", _ASSIGNMENT_OPERATORS).alias("assignment"),
    )
    words = col("words")
    concatenated = array_join("parts", "")
    passphrase = concat(
        initcap(words[3]),
        words[4],
        _random_index("year", 3000),
        _random_literal("mark", ["", "!", "#"]),
    )
    mixed_token = _random_column(
        "mixed",
        "base64",
        translate("base64", "+/", "-_"),
        upper(translate("base64", "+/", "Q7")),
    )
    compound = _random_column(
        "compound",
        "wordlike",
        upper("wordlike"),
        initcap("wordlike"),
        array_join(transform("parts", initcap), ""),
        *(array_join("parts", separator) for separator in "_-/"),
        concat_ws("/", array_join("parts", "-"), _random_index("page", 10**5)),
    )
    return (
        base_values.withColumn(
            "parts", F.slice(words, 4, 4 + _random_index("parts", 3))
        )
        # A reversed compound is mostly out of vocabulary, which simulates a rare or foreign word.
        .withColumn(
            "wordlike", _random_column("word", concatenated, reverse(concatenated))
        )
        .withColumns(
            {
                "compound": compound,
                "hexadecimal": _random_column(
                    "hexadecimal", "hex", upper("hex"), "uuid"
                ),
                "mixed": mixed_token,
                "password": _random_column(
                    "password",
                    left("base64", 8 + _random_index("password length", 8)),
                    passphrase,
                ),
                "number": left(
                    translate("hex", "abcdef", "012345"),
                    16 + _random_index("digits", 6),
                ),
                "placeholder": _random_column(
                    "filler",
                    repeat(_random_literal("fill", "xX0"), 24),
                    concat_ws("_", "hint", "parts"),
                ),
                "live_path": _random_literal("path", _PRODUCTION_PATHS),
                "sample_path": _random_literal("path", _SAMPLE_PATHS),
                "any_path": _random_literal("path", _PRODUCTION_PATHS + _SAMPLE_PATHS),
            }
        )
        .withColumn(
            "key",
            _random_column(
                "key",
                "hexadecimal",
                "mixed",
                concat_ws("_", words[3].substr(1, 3), "mixed"),
            ),
        )
    )


def generate_synthetic_findings(
    spark: SparkSession, dictionary: Sequence[str], n_rows: int = 6000
) -> DataFrame:
    """Generate labelled findings in the schema that ``train_secret_filter`` expects.

    Positive examples are keys, tokens and passwords. Negative examples are checksums, numbers, long words, names and
    placeholders. Ordinary text is sampled from ``dictionary``.
    """
    words, space = col("words"), lit(" ")

    def build_assignment_prefix(name: Column) -> Column:
        return concat(words[0], space, name, "assignment")

    credential_prefix, password_prefix, harmless_prefix = (
        build_assignment_prefix(_random_literal("name", names))
        for names in (CREDENTIAL_WORDS, PASSWORD_WORDS, HARMLESS_WORDS)
    )
    prose_prefix = concat(words[0], space, words[1], space)
    neutral_prefix = _random_column(
        "unnamed", prose_prefix, build_assignment_prefix(words[2])
    )
    templates = [
        ("live_path", credential_prefix, "key", True),
        ("any_path", credential_prefix, "hexadecimal", True),
        ("any_path", lit("Authorization: Bearer "), "key", True),
        ("live_path", password_prefix, "password", True),
        ("live_path", neutral_prefix, "mixed", True),
        ("sample_path", password_prefix, "password", False),
        ("sample_path", concat("hint", space, credential_prefix), "key", False),
        (
            "any_path",
            harmless_prefix,
            _random_column("digest", "hexadecimal", "base64", "number"),
            False,
        ),
        (
            "any_path",
            neutral_prefix,
            _random_column("bare", "hexadecimal", "number"),
            False,
        ),
        ("any_path", neutral_prefix, "compound", False),
        ("any_path", prose_prefix, "compound", False),
        (
            "any_path",
            credential_prefix,
            _random_column("stand-in", "placeholder", "compound"),
            False,
        ),
    ]
    schema = (
        "struct<path: string, before: string, candidate: string, is_secret: boolean>"
    )
    findings = array(
        *(
            struct(*fields, lit(is_secret)).cast(schema)
            for *fields, is_secret in templates
        )
    )
    sampled_finding = inline(
        F.slice(findings, _random_index("kind", len(templates)) + 1, 1)
    )
    values = _generate_synthetic_values(spark, dictionary or ["word"], n_rows)
    return values.select(sampled_finding, concat(space, words[11]).alias("after"))


def train_default_filter(docs: DataFrame) -> SecretFilter:
    """Train a filter on synthetic findings, using a dictionary built from the target corpus."""
    dictionary = build_corpus_dictionary(docs)
    return train_secret_filter(
        stage(generate_synthetic_findings(docs.sparkSession, dictionary)), dictionary
    )
