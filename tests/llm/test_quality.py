"""Tests for text quality metrics, quantile sketches and adaptive thresholds."""

import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import corpus, make_edge_case_rows, generate_text
from tests.support import (
    assert_same_rows,
    collect_multiset,
    create_df,
    sample_dir,
    collect_tuples,
)
from tillhouse.llm import sketches
from tillhouse.llm.jobs import adaptive_quality
from tillhouse.llm.quality import evaluate_quality

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_metrics_reference(doc_id, text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_on_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            [
                "a a a a",
                "a b c\n\n\na b c\na b c \n \n ",
                "<b>|#\x0b$\x0c%",
                "a b",
                "a b",
            ]
        ),
    ]
    assert collect_multiset(
        evaluate_quality(corpus(spark, rows)), *BASE_COLUMNS
    ) == Counter(compute_metrics_reference(*row) for row in rows)


def test_job_matches_reference_metrics_and_quality_labels(spark):
    sf_dir = sample_dir("sf0.01")
    results = collect_tuples(adaptive_quality(spark, sf_dir), *BASE_COLUMNS, "kept")
    documents = pq.read_table(f"{sf_dir}/documents.parquet").to_pylist()
    assert sorted(row[:-1] for row in results) == sorted(
        compute_metrics_reference(d["doc_id"], d["text"]) for d in documents
    )
    labels = {
        row["doc_id"]: bool(row["quality"])
        for row in pq.read_table(f"{sf_dir}/labels.parquet").to_pylist()
    }
    assert not any(failed and kept for *_, failed, kept in results)
    label_matches = [
        kept == labels[doc_id]
        for doc_id, *_, failed, kept in results
        if doc_id in labels and not failed
    ]
    assert np.mean(label_matches) > 0.98


def test_thresholds_are_per_group_with_language_fallback_for_small_groups(spark):
    def make_text(seed, n_symbols):
        return generate_text(seed, 80).replace(" ", "* ", n_symbols)

    baseline = [(make_text(n, 40), "en", "forum") for n in range(12)] + [
        (make_text(n, 0), "en", None) for n in range(60)
    ]
    baseline += [(make_text(n, 40), "de", "forum") for n in range(12)]
    group_keys = [
        ("en", "forum"),
        ("en", None),
        ("en", "new"),
        ("de", "new"),
        (None, None),
    ]
    rows = [(100 + n, *row) for n, row in enumerate(baseline)] + [
        (n, make_text(n, 40), *key) for n, key in enumerate(group_keys)
    ]
    results = sorted(
        collect_tuples(
            evaluate_quality(corpus(spark, rows), min_documents=10),
            "doc_id",
            "failed_rules",
        )
    )
    assert [failed_rules for _, failed_rules in results] == [
        [],
        ["symbols"],
        ["symbols"],
        [],
        [],
        *[[]] * len(baseline),
    ]


def test_sketches_merge_exactly_and_bound_relative_error(spark):
    values = np.concatenate(
        [np.zeros(300), np.random.default_rng(0).lognormal(0, 4, 2000)]
    )
    df = create_df(
        spark,
        "all int, day int, value double",
        [(0, n % 7, v) for n, v in enumerate([*values, None])],
    )
    merged_df = sketches.merge(sketches.sketch(df, ["all", "day"], "value"), ["all"])
    assert_same_rows(merged_df, sketches.sketch(df, ["all"], "value"))
    [estimated] = collect_tuples(
        sketches.estimate_quantiles(merged_df, ["all"], a=0.1, b=0.5, c=0.99),
        "a",
        "b",
        "c",
    )
    exact = np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert estimated == pytest.approx(tuple(exact), rel=sketches.RELATIVE_ERROR)


def test_empty_input(spark):
    assert collect_tuples(evaluate_quality(corpus(spark, []))) == []
