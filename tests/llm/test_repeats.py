"""Tests for exact substring deduplication, checked against a brute-force sliding-window reference."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import corpus, make_edge_case_rows, generate_text
from tests.support import (
    collect_multiset,
    create_df,
    records,
    sample_dir,
    collect_tuples,
)
from tillhouse.llm import prefix_doubling
from tillhouse.llm.anchors import find_anchored_runs
from tillhouse.llm.jobs import read_corpus_table, repeated_passages
from tillhouse.llm.repeats import remove_repeats


def remove_repeats_reference(rows, length):
    """Yield each row's id, size in bytes, removed spans and remaining bytes."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[start : start + length], doc_id)
    for doc_id, data in encoded_rows:
        removal_mask = bytearray(len(data))
        for start in range(0 if doc_id is None else len(data) - length + 1):
            if first_doc_by_window[data[start : start + length]] < doc_id:
                removal_mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_reference(spark, rows, length, n_shares):
    actual = Counter(
        (
            row["doc_id"],
            row["n_bytes"],
            tuple(tuple(span.values()) for span in row["removed"]),
            row["remaining"],
        )
        for row in records(remove_repeats(corpus(spark, rows), length, n_shares))
    )
    assert actual == Counter(remove_repeats_reference(rows, length))


def test_handles_edge_cases_long_duplicates_and_threshold_boundary(spark):
    passage = generate_text("passage", 30).replace("é", "e")
    long_text = generate_text("copied", 50_000)
    rows = [
        (1, f"<{passage}> twice <{passage}>"),
        (2, long_text),
        (3, f"!{long_text}"),
        (4, "a" * 50),
        (5, "a" * 49),
    ]
    rows += [(10 + size, f"{size}{passage[:size]}{size}") for size in (49, 50, 51)]
    rows += [
        (70, passage[:50] + passage[70:120]),
        (71, passage[:30]),
        (72, passage[30:60]),
        (None, passage),
    ]
    rows += [
        (80, "é" * 30 + "è"),
        (81, "é" * 30 + "ê"),
        (90, f"1{long_text[::-1][:60]}"),
        (90, f"2{long_text[::-1][:60]}"),
    ]
    rows += [
        (100 + i, f"{generate_text(i, 3)} {passage[::-1]} {i}") for i in range(300)
    ]
    assert_matches_reference(spark, rows + make_edge_case_rows(), 50, n_shares=2)


@pytest.mark.parametrize("length", [16, 19])
def test_handles_dense_matches_in_binary_alphabet(spark, length):
    rng = random.Random(length)
    rows = [
        (rng.randrange(150), "".join(rng.choices("ab", k=rng.randrange(400))))
        for _ in range(200)
    ]
    assert_matches_reference(spark, rows, length, n_shares=1)


def test_job_matches_reference_on_sample_data(spark):
    sf_dir = sample_dir("sf0.001")
    expected = Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining in remove_repeats_reference(
            collect_tuples(read_corpus_table(spark, sf_dir), "doc_id", "text"), 50
        )
    )
    original_conf = spark.conf.getAll
    assert collect_multiset(repeated_passages(spark, sf_dir)) == expected
    assert spark.conf.getAll == original_conf


def test_each_window_has_one_content_defined_anchor():
    data = (
        np.random.default_rng(0)
        .choice([97, 98], 30_000, p=[0.93, 0.07])
        .astype(np.uint8)
    )
    bounds = np.array([0, 0, 49, 99, 20_000, 30_000])
    anchor_by_window, seen_offsets = {}, []
    for row, start, n_windows, anchor in zip(*find_anchored_runs(data, bounds, 50)):
        for offset in range(bounds[row] + start, bounds[row] + start + n_windows):
            seen_offsets.append(offset)
            assert (
                anchor_by_window.setdefault(
                    data[offset : offset + 50].tobytes(), anchor
                )
                == anchor
            )
    assert seen_offsets == [49, *range(99, 19_951), *range(20_000, 29_951)]


def test_find_first_occurrences_handles_hash_collisions(monkeypatch):
    original_hash = prefix_doubling._pair_hashes
    monkeypatch.setattr(
        prefix_doubling, "_pair_hashes", lambda *pair: original_hash(*pair) >> 61 << 61
    )
    left, right = np.random.default_rng(0).integers(12, size=(2, 500)).astype(np.uint64)
    pairs = list(zip(left, right))
    assert prefix_doubling.find_first_occurrences(left, right).tolist() == list(
        map(pairs.index, pairs)
    )


def test_prefix_doubling_stops_once_all_suffixes_are_unique(spark, monkeypatch):
    prefix_lengths = []
    original_sort = prefix_doubling._sort_share
    monkeypatch.setattr(
        prefix_doubling,
        "_sort_share",
        lambda *args: prefix_lengths.append(args[1].length) or original_sort(*args),
    )
    rows = [(bytes([i]), i, generate_text(i, 100).encode()) for i in range(3)]
    strings_df = create_df(spark, "digest binary, holder long, data binary", rows)
    assert prefix_doubling.find_repeated_spans(
        strings_df, length=300, n_shares=1
    ).isEmpty()
    assert prefix_lengths == [16]


def test_empty_input(spark):
    assert collect_tuples(remove_repeats(corpus(spark, []))) == []
