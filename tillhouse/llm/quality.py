"""Quality rules with adaptive thresholds, computed from the corpus per language and source.

Distributions vary by group: German words are longer than English ones, and forums use more symbols than newspapers.
A document therefore fails a rule only if it is an outlier relative to the quartiles of its own group.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    map_from_entries,
    size,
    struct,
    try_divide,
    when,
)

from tillhouse.llm import sketches
from tillhouse.llm.arrays import (
    flatten_binary_array,
    offsets_to_row_indices,
    ranges,
    row_counts,
    row_sums,
)
from tillhouse.llm.frames import document_id, map_slices, sanitized_text
from tillhouse.llm.words import TokenizedTexts, split_words
from tillhouse.operators.relational import skew_join
from tillhouse.sources.workspace import stage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
# The characters that count as symbols.
SYMBOLS = b"#*$%&|<>"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)
_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))


@dataclass(frozen=True)
class QualityRule:
    """A ratio of two counts that must not be unusually high or, if ``two_sided``, unusually low.

    ``slack`` is the minimum distance between a threshold and its quartile. Without it, a group in which most
    documents score zero would reject every document with a nonzero score.
    """

    name: str
    numerator: str
    denominator: str
    slack: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio, or null for a text without words."""
        return try_divide(self.numerator, self.denominator)


DEFAULT_RULES = (
    QualityRule("word_length", "word_chars", "n_words", slack=1.5, two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words", slack=0.1),
    QualityRule("capitals", "n_capitals", "word_chars", slack=0.2),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", slack=0.3),
    QualityRule("repeated_words", "n_repeat_words", "n_words", slack=0.3),
)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines per text."""
    lines = pc.split_pattern(texts, "\n")
    is_nonblank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.values)).to_numpy() > 0
    )
    keys = (
        offsets_to_row_indices(lines.offsets.to_numpy()) << 32
        | lines.values.dictionary_encode().indices.to_numpy()
    )[is_nonblank]
    return np.bincount(keys >> 32, minlength=len(texts)), np.bincount(
        np.unique(keys) >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    codes, offsets = words.shingle_codes(REPEAT_WINDOW)
    _, inverse, counts = np.unique(
        offsets_to_row_indices(offsets) << 32 | codes,
        return_inverse=True,
        return_counts=True,
    )
    starts = ranges(words.bounds[:-1], np.diff(offsets))[counts[inverse] > 1]
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return row_counts(is_repeated, words.bounds)


def _compute_batch_counts(batch: pa.RecordBatch) -> list:
    words = split_words(batch["text"])
    data, offsets = flatten_binary_array(batch["text"])
    n_lines, n_distinct_lines = _count_lines(batch["text"])
    return [
        *batch.drop_columns("text").columns,
        np.diff(words.bounds),
        row_sums(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes], words.bounds
        ),
        row_counts(np.frombuffer(data.tobytes().translate(_IS_SYMBOL), bool), offsets),
        n_lines - n_distinct_lines,
        _count_repeated_words(words),
        n_lines,
        row_counts((data >= ord("A")) & (data <= ord("Z")), offsets),
    ]


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``lang``, ``source``, count metrics and ``base_failed`` flag.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words in
    trigrams that occur more than once. A text fails the base check if it is too short for meaningful ratios
    (including null and empty texts) or consists mostly of repeats.
    """
    texts = docs.select(
        document_id(),
        col("lang").cast("string"),
        col("source").cast("string"),
        sanitized_text(),
    )
    schema = ", ".join(
        [
            "doc_id long, lang string, source string",
            *(f"{name} long" for name in COUNT_COLUMNS),
        ]
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return map_slices(texts, _compute_batch_counts, schema).withColumn(
        "base_failed", base_failed
    )


def build_rule_sketches(
    metrics: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``rule`` from the documents that pass the base check."""
    values = array(
        *(
            struct(lit(rule.name).alias("rule"), rule.value().alias("value"))
            for rule in rules
        )
    )
    rule_values = metrics.filter(~col("base_failed")).select(
        "lang", "source", inline(values)
    )
    return sketches.sketch(rule_values, ["lang", "source", "rule"], "value")


def compute_adaptive_thresholds(
    rule_sketches: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    spreads: float = 3.0,
    min_documents: int = 100,
) -> DataFrame:
    """Compute ``low`` and ``high`` thresholds per language, source and rule, ``spreads`` IQRs beyond the quartiles.

    A group with fewer than ``min_documents`` falls back to the merged sketch for its language or, if that is also
    too small, for the corpus. A null language or source forms its own group.
    """
    thresholds = rule_sketches.select("lang", "source", "rule").distinct()
    levels = {
        "own": ["lang", "source", "rule"],
        "language": ["lang", "rule"],
        "corpus": ["rule"],
    }
    for level, keys in levels.items():
        estimates = sketches.estimate_quantiles(
            sketches.merge(rule_sketches, keys), keys, lower=0.25, upper=0.75
        )
        eligible = (
            estimates
            if level == "corpus"
            else estimates.filter(col("n_values") >= min_documents)
        )
        level_quartiles = eligible.select(
            struct(*keys).alias("group"), struct("lower", "upper").alias(level)
        )
        thresholds = skew_join(
            thresholds.withColumn("group", struct(*keys)),
            level_quartiles,
            "group",
            "left",
        )
    quartiles = coalesce(*levels)
    min_margin = coalesce(
        *(when(col("rule") == rule.name, float(rule.slack)) for rule in rules)
    )
    margin = greatest(spreads * (quartiles["upper"] - quartiles["lower"]), min_margin)
    low = when(
        col("rule").isin([rule.name for rule in rules if rule.two_sided]),
        quartiles["lower"] - margin,
    )
    return thresholds.select(
        "lang",
        "source",
        "rule",
        low.alias("low"),
        (quartiles["upper"] + margin).alias("high"),
    )


def apply_thresholds(
    metrics: DataFrame,
    thresholds: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
) -> DataFrame:
    """Add ``kept`` and ``failed_rules`` columns. A value passes if it equals a threshold or its group has none."""
    group_key = struct("lang", "source").alias("group")
    limits_by_rule = map_from_entries(
        collect_list(struct("rule", struct("low", "high")))
    )
    limits = thresholds.groupBy(group_key).agg(limits_by_rule.alias("limits"))

    def check_rule(rule: QualityRule) -> Column:
        limit = col("limits")[rule.name]
        return when(
            (rule.value() < limit["low"]) | (rule.value() > limit["high"]), rule.name
        )

    failed_rules = array_compact(array(*map(check_rule, rules)))
    is_valid = ~col("base_failed") & (size(failed_rules) == 0)
    joined = skew_join(metrics.select("*", group_key), limits, "group", "left")
    return joined.select(
        *metrics.columns, is_valid.alias("kept"), failed_rules.alias("failed_rules")
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    spreads: float = 3.0,
    min_documents: int = 100,
) -> DataFrame:
    """Compute quality metrics, then derive thresholds from the corpus and apply them. Texts are read only once."""
    metrics = stage(compute_quality_metrics(docs))
    thresholds = compute_adaptive_thresholds(
        stage(build_rule_sketches(metrics, rules)), rules, spreads, min_documents
    )
    return apply_thresholds(metrics, thresholds, rules)
