"""Tests for near-duplicate grouping, checked against connected components from an all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import corpus, make_edge_case_rows, generate_text, replace_words
from tests.support import assert_same_rows, collect_multiset, sample_dir, collect_tuples
from tillhouse.llm import minhash, near_duplicates
from tillhouse.llm.arrays import mix64
from tillhouse.llm.jobs import near_duplicate_groups, read_corpus_table
from tillhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)


def shingles(text):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def group_near_duplicates_reference(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared and 4 * n_shared >= 3 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    component_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return Counter(
        (row[0], len(shingle_set), component_id, row[0] == component_id)
        for row, shingle_set, component_id in zip(rows, shingle_sets, component_ids)
    )


def test_minhash_signatures_match_definition_and_estimate_jaccard_similarity():
    hashes = mix64(np.arange(4000, dtype=np.uint64))
    universe_size = 2**minhash.UNIVERSE_BITS
    signatures = minhash.compute_signatures(
        np.concatenate([hashes[:3000], hashes[1000:]]),
        np.array([0, 3000, 3000, 6000]),
        1024,
    )
    first_perm, second_perm = minhash.permutations(0)
    elements = first_perm[hashes[:3000] >> 64 - minhash.UNIVERSE_BITS]
    assert signatures[0].tolist() == [
        second_perm[(elements + shift) % universe_size].min()
        for shift in range(1, 1025)
    ]
    assert (signatures[1] == universe_size).all()
    assert (signatures[0] == signatures[2]).mean() == pytest.approx(0.5, abs=0.05)


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    words = generate_text("threshold", 44).split()
    chain = generate_text("chain", 400).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:34])),
        (3, " ".join(words[11:])),
        (None, " ".join(words)),
    ]
    rows += [
        (10, "One"),
        (11, "one two"),
        (12, " ONE\ttwo\n"),
        (13, "É"),
        (14, "é"),
        (15, ""),
        (16, "a " * 9),
    ]
    rows += [
        (17, "a " * 5),
        (18, "a " * 4),
        (19, make_edge_case_rows()[6][1] + " more"),
    ]
    rows += [(200 - step, " ".join(chain[10 * step :][:100])) for step in range(30)]
    assert collect_multiset(
        group_near_duplicates(corpus(spark, rows + make_edge_case_rows()))
    ) == group_near_duplicates_reference(rows + make_edge_case_rows())


def test_finds_cross_block_edges_missed_by_pivots(spark, monkeypatch):
    def force_single_bucket(nodes, original_fn=near_duplicates._crowded_buckets):
        return original_fn(
            nodes.drop("buckets").selectExpr("*", "array(0L) AS buckets")
        )

    monkeypatch.setattr(near_duplicates, "_crowded_buckets", force_single_bucket)
    monkeypatch.setattr(near_duplicates, "_BLOCK_WEIGHT", 1500)
    rng = random.Random(0)
    base_texts = [generate_text(seed, 60) for seed in range(4)]
    texts = [
        replace_words(
            rng.choice(base_texts), rng.sample(range(60), rng.randint(1, 3)), n
        )
        for n in range(120)
    ]
    rows = list(
        enumerate(
            [
                base_texts[0].rsplit(" ", 1)[0],
                *texts,
                *(f"{base_texts[0]} more{n}" for n in range(30)),
            ]
        )
    )
    expected = group_near_duplicates_reference(rows)
    assert 10 < len({component_id for _, _, component_id, _ in expected}) < 110
    assert collect_multiset(group_near_duplicates(corpus(spark, rows))) == expected


def test_comparison_count_is_linear_for_large_groups_and_shared_boilerplate(
    spark, monkeypatch
):
    comparison_counts = []
    original_confirm = near_duplicates._confirm

    def spy_confirm(pairs, *args):
        comparison_counts.append(pairs.distinct().count())
        return original_confirm(pairs, *args)

    def spy_link_in_tiles(tiles, *args, original_fn=near_duplicates._link_in_tiles):
        comparison_counts.append(tiles.count())
        return original_fn(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", spy_confirm)
    monkeypatch.setattr(near_duplicates, "_link_in_tiles", spy_link_in_tiles)
    original = generate_text("original", 200)
    boilerplate = generate_text("boilerplate", 60)
    texts = [replace_words(original, [n % 200], n) for n in range(1000)] + [
        original
    ] * 1000
    texts += [f"{generate_text(n, 20)} {boilerplate}" for n in range(1000)]
    group_sizes = collect_multiset(
        group_near_duplicates(corpus(spark, enumerate(texts))), "component_id"
    )
    assert group_sizes == {(0,): 2000, **dict.fromkeys(zip(range(2000, 3000)), 1)}
    n_pivot_pairs, n_tile_rows = comparison_counts
    assert n_pivot_pairs < SimilarityConfig().bands * 2000 and n_tile_rows == 0


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text("text", 100)
    other_text = generate_text("other", 100)
    expected_rows = [(1, text), (1, other_text), (5, None), (6, ""), (None, "no id")]
    duplicate_rows = [
        (1, text),
        (2, f"{text} more"),
        (None, other_text),
        (None, "no id"),
    ]
    assert_same_rows(
        drop_near_duplicates(corpus(spark, duplicate_rows + expected_rows)),
        corpus(spark, expected_rows),
    )


def test_job_matches_reference_on_sample_data(spark):
    rows = collect_tuples(
        read_corpus_table(spark, sample_dir("sf0.01")), "doc_id", "text"
    )
    assert collect_multiset(
        near_duplicate_groups(spark, sample_dir("sf0.01"))
    ) == group_near_duplicates_reference(rows)


def test_empty_input(spark):
    assert collect_tuples(group_near_duplicates(corpus(spark, []))) == []
