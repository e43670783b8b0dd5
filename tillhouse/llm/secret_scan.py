"""Find and redact credentials. A broad regex matches candidates, and a random forest filters out false positives.

Scanning is one projection of built-in functions: no Python runs on the executors, and no text is shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    desc,
    explode,
    greatest,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.functions.evaluation import let, evaluate_once
from tillhouse.llm.forest import Forest, train_forest
from tillhouse.llm.frames import document_id, running_sums
from tillhouse.sources.workspace import stage

REDACTION_MARKER = "[SECRET]"
# Keywords that indicate passwords, credentials in general, harmless look-alikes and placeholders, respectively.
PASSWORD_WORDS = ("password", "passwd", "pwd", "passphrase")
CREDENTIAL_WORDS = (
    *PASSWORD_WORDS,
    "secret",
    "token",
    "key",
    "auth",
    "bearer",
    "credential",
)
HARMLESS_WORDS = (
    "commit",
    "checksum",
    "digest",
    "hash",
    "sha1",
    "sha256",
    "md5",
    "etag",
    "uuid",
    "integrity",
    "image",
)
PLACEHOLDER_WORDS = (
    "example",
    "sample",
    "dummy",
    "fake",
    "your",
    "placeholder",
    "changeme",
)

_LONG_TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{16,}+={0,2}"
_PASSWORD_PATTERN = rf"""(?<=[=:"']|[=:] )(?<=(?i:{"|".join(PASSWORD_WORDS)})["']? ?[=:] ?["']?)(?!\[SECRET])[^\s"']{{6,}}+"""
CANDIDATE_PATTERN = f"{_PASSWORD_PATTERN}|{_LONG_TOKEN_PATTERN}"
_CONTEXT_CHARS = 40
_SAMPLE_PATH_PATTERN = (
    r"(?i)(^|[^a-z])(tests?|specs?|docs?|examples?|samples?|fixtures?|readme)([^a-z]|$)"
)
_CONFIG_PATH_PATTERN = r"(?i)config|settings|deploy|\.(env|ya?ml|toml|ini|properties)$"


@dataclass(frozen=True)
class SecretFilter:
    """A trained random forest and the dictionary used to compute its features."""

    forest: Forest
    dictionary: Sequence[str]


def build_corpus_dictionary(docs: DataFrame, size: int = 2000) -> list[str]:
    """Return the most frequent words of 3 to 12 letters (a-z) in the corpus, breaking ties alphabetically."""
    words = docs.select(explode(split("text", " ")).alias("word")).filter(
        col("word").rlike(r"^[a-z]{3,12}\z")
    )
    return [
        row.word
        for row in words.groupBy("word")
        .count()
        .orderBy(desc("count"), "word")
        .limit(size)
        .collect()
    ]


def _build_trie_pattern(words: Sequence[str]) -> str:
    """Build a longest-match regex for ``words``, structured as a trie so its cost doesn't grow with the word count."""
    branches = [
        (char if char.isalnum() else f"\\{char}")
        + _build_trie_pattern([word[1:] for word in group])
        for char, group in groupby(sorted(filter(None, words)), lambda word: word[0])
    ]
    return f"(?:{'|'.join(branches)}){'?' if '' in words else ''}" if branches else ""


def extract_finding_features(
    path: Column,
    before: Column,
    candidate: Column,
    after: Column,
    dictionary: Sequence[str],
) -> dict[str, Column]:
    """Extract classifier features from a candidate, its path and the surrounding text."""
    length = greatest(F.length(candidate), lit(1))
    leading = lower(right(before, lit(_CONTEXT_CHARS)))
    trailing = lower(left(after, lit(_CONTEXT_CHARS)))

    def compute_match_ratio(pattern: str, text: Column = candidate) -> Column:
        return 1 - F.length(regexp_replace(text, pattern, "")) / length

    def is_preceded_by(keywords: Sequence[str]) -> Column:
        return leading.rlike(
            rf"(?:{'|'.join(keywords)})(?:s|[_-]\w{{1,12}})?\W{{0,6}}\z"
        )

    return {
        "length": length,
        "class_transitions": (
            regexp_count(candidate, lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")) - 1
        )
        / length,
        "digit_transitions": regexp_count(
            candidate, lit("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])")
        )
        / length,
        "repeat_transitions": compute_match_ratio(r"(.)(?=\1)"),
        "digits": compute_match_ratio("[0-9]"),
        "capitals": compute_match_ratio("[A-Z]"),
        "vowels": compute_match_ratio("[aeiouAEIOU]"),
        "hexadecimal": candidate.rlike("^[0-9a-fA-F-]+$"),
        "dictionary_coverage": compute_match_ratio(
            _build_trie_pattern(dictionary), lower(candidate)
        ),
        "sample_path": path.rlike(_SAMPLE_PATH_PATTERN),
        "settings_path": path.rlike(_CONFIG_PATH_PATTERN),
        "named_as_credential": is_preceded_by(CREDENTIAL_WORDS),
        "named_as_harmless": is_preceded_by(HARMLESS_WORDS),
        "assigned": leading.rlike(r"""[=:]\s*["']?\z"""),
        "near_placeholder": concat(leading, lower(candidate), trailing).rlike(
            "|".join(PLACEHOLDER_WORDS)
        ),
    }


def _feature_array(*columns: Column, dictionary: Sequence[str]) -> Column:
    features = extract_finding_features(
        *(coalesce(column, lit("")) for column in columns), dictionary
    )
    return array(*(feature.cast("double") for feature in features.values()))


def train_secret_filter(
    findings: DataFrame,
    dictionary: Sequence[str],
    max_findings: int = 100_000,
    n_trees: int = 15,
    depth: int = 8,
    model_path: str | None = None,
) -> SecretFilter:
    """Train a filter on labelled findings with ``path``, ``before``, ``candidate``, ``after`` and ``is_secret``.

    Unlabelled findings are skipped, and at most ``max_findings`` of the rest are sampled by hash. Null strings are
    treated as empty. Raises ``ValueError`` if no finding has a label.
    """
    input_columns = ["path", "before", "candidate", "after"]
    labelled = findings.select(
        *input_columns, col("is_secret").cast("boolean").cast("double").alias("label")
    )
    sampled = (
        labelled.dropna(subset="label")
        .orderBy(xxhash64(*labelled.columns))
        .limit(max_findings)
    )
    training_data = stage(
        sampled.select(
            _feature_array(*map(col, input_columns), dictionary=dictionary).alias(
                "features"
            ),
            "label",
        )
    )
    if training_data.isEmpty():
        raise ValueError("no finding has a verdict")
    return SecretFilter(
        train_forest(training_data, n_trees, depth, model_path), dictionary
    )


def _scan(
    docs: DataFrame,
    passthrough: Column | str,
    model: SecretFilter,
    path_column: str | None,
    threshold: float,
) -> DataFrame:
    """Return the ``passthrough`` columns, aliased by position to avoid collisions, plus ``findings`` and ``redacted``."""
    path = col(path_column).cast("string") if path_column else lit("")
    aliases = [f"column_{i}" for i, _ in enumerate(docs.select(passthrough).columns)]
    with_candidates = (
        docs.select(passthrough, "text", path)
        .toDF(*aliases, "text", "path")
        .withColumn(
            "candidates",
            evaluate_once(
                regexp_extract_all(coalesce("text", lit("")), lit(CANDIDATE_PATTERN), 0)
            ),
        )
    )
    candidates = col("candidates")
    gaps = col("gaps")
    scores = col("scores")

    def score_candidate(candidate: Column, i: Column) -> Column:
        features = _feature_array(
            col("path"), gaps[i], candidate, gaps[i + 1], dictionary=model.dictionary
        )
        return let(features, model.forest.probability)

    def build_finding(end: Column, i: Column) -> Column:
        start = end - F.length(candidates[i])
        is_secret = (scores[i] >= threshold).alias("is_secret")
        return struct(
            start.alias("start"), end.alias("end"), scores[i].alias("score"), is_secret
        )

    def redact_candidate(candidate: Column, i: Column) -> Column:
        return concat(
            when(scores[i] >= threshold, REDACTION_MARKER).otherwise(candidate),
            gaps[i + 1],
        )

    with_gaps = with_candidates.withColumn(
        "gaps",
        evaluate_once(when(F.size(candidates) > 0, split("text", CANDIDATE_PATTERN))),
    )
    scored = with_gaps.withColumn(
        "scores", evaluate_once(transform(candidates, score_candidate))
    )
    ends = running_sums(
        transform(
            candidates, lambda candidate, i: F.length(gaps[i]) + F.length(candidate)
        )
    )
    redacted = concat(gaps[0], array_join(transform(candidates, redact_candidate), ""))
    return scored.select(
        *aliases,
        transform(ends, build_finding).alias("findings"),
        when(array_max(scores) >= threshold, redacted)
        .otherwise(col("text"))
        .alias("redacted"),
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretFilter,
    path_column: str | None = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return each ``doc_id`` with its ``findings`` and ``redacted`` text.

    A finding holds a candidate's character range from ``start`` to ``end`` (exclusive), its ``score``, and an
    ``is_secret`` flag set when the score is at least ``threshold``. A null text has no findings and stays null.
    A null path is treated as empty.
    """
    return _scan(docs, document_id(), model, path_column, threshold).toDF(
        "doc_id", "findings", "redacted"
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretFilter,
    path_column: str | None = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each detected secret in ``text`` with ``REDACTION_MARKER``, preserving all rows and columns."""
    scanned = _scan(docs, "*", model, path_column, threshold)
    output_columns = (
        "redacted" if name.lower() == "text" else alias
        for name, alias in zip(docs.columns, scanned.columns)
    )
    return scanned.select(*output_columns).toDF(*docs.columns)
