"""Tests for spaced-seed decontamination, checked against a brute-force comparison of all alignments."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.support import corpus, make_edge_case_rows, generate_text, replace_words
from tests.support import (
    assert_same_rows,
    collect_multiset,
    create_df,
    sample_dir,
    collect_tuples,
)
from tillhouse.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from tillhouse.llm.jobs import benchmark_contamination

TABLES = (("benchmark", "item_id"), ("documents", "doc_id"))


def create_benchmark_df(spark, *texts):
    return create_df(spark, "item_id long, text string", enumerate(texts))


def find_overlaps_reference(text, item):
    words, item_words = text.split(), item.split()
    for shift in range(-len(item_words), len(words)):
        matches = [
            i
            for i, word in enumerate(words)
            if 0 <= i - shift < len(item_words) and word == item_words[i - shift]
        ]
        windows = [[i for i in matches if start <= i < start + 16] for start in matches]
        if accepted := [window for window in windows if len(window) >= 13]:
            yield shift, accepted[0][0], accepted[-1][-1], max(map(len, accepted))


def test_overlaps_match_brute_force_reference(spark):
    rng = random.Random(0)
    items = [
        generate_text("a", 40),
        generate_text("b", 16),
        " ".join(rng.choices(["yes", "no"], k=30)),
    ]
    texts = []
    for i in range(150):
        passage = " ".join(items[i % 3].split()[rng.randrange(4) :])
        edited = replace_words(
            passage, rng.sample(range(len(passage.split())), rng.randrange(11))
        )
        texts.append(f"{generate_text(i, i % 4)} {edited} {generate_text(-i, i % 5)}")
    expected = Counter(
        (doc_id, item_id, *overlap)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for overlap in find_overlaps_reference(text, item)
    )
    overlaps_df = find_overlaps(
        corpus(spark, enumerate(texts)), create_benchmark_df(spark, *items)
    )
    assert (
        collect_multiset(
            overlaps_df,
            "key.doc_id",
            "item_id",
            "shift",
            "first_word",
            "last_word",
            "n_matches",
        )
        == expected
    )
    assert 50 < len({doc_id for doc_id, *_ in expected}) < 140


def test_flags_passages_with_three_substitutions_but_not_four(spark):
    item = generate_text("item", 16)
    edits = [*combinations(range(16), 3), *combinations(range(16), 4)]
    docs = corpus(
        spark, enumerate(replace_words(item, positions) for positions in edits)
    )
    flags = dict(
        collect_tuples(
            flag_contamination(docs, create_benchmark_df(spark, item)),
            "doc_id",
            "contaminated",
        )
    )
    assert flags == {
        doc_id: len(positions) == 3 for doc_id, positions in enumerate(edits)
    }


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = generate_text("item", 20)
    short_item = generate_text("short", 8)
    halves = " ".join(item.split()[:10]), " ".join(item.split()[10:])
    contaminated_rows = [
        (1, item.upper().replace(" ", "—“")),
        (None, item),
        (2, f"{generate_text(2, 200_000)} {item}"),
        *[(3, short_item)] * 2,
    ]
    clean_rows = [
        *make_edge_case_rows(),
        (3, "same id"),
        (4, halves[0]),
        (5, halves[1]),
        (6, replace_words(short_item, [3])),
    ]
    docs = corpus(spark, contaminated_rows + clean_rows)
    benchmark_df = create_benchmark_df(spark, item, item, short_item, "one", "", None)
    flagged_df = flag_contamination(docs, benchmark_df)
    assert collect_multiset(
        flagged_df.filter("contaminated"),
        "doc_id",
        "n_overlaps",
        "item_id",
        "first_word",
        "last_word",
    ) == {
        (1, 2, 0, 0, 19): 1,
        (None, 2, 0, 0, 19): 1,
        (2, 2, 0, 200_000, 200_019): 1,
        (3, 1, 2, 0, 7): 2,
    }
    assert_same_rows(drop_contaminated(docs, benchmark_df), corpus(spark, clean_rows))


def test_job_flags_verbatim_overlaps_but_not_unrelated_documents(spark):
    def extract_ngrams(text, n):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[start : start + n]) for start in range(len(words) - n + 1)}

    sf_dir = sample_dir("sf0.01")
    items, texts = (
        dict(
            collect_tuples(spark.read.parquet(f"{sf_dir}/{name}.parquet"), key, "text")
        )
        for name, key in TABLES
    )

    def find_docs_sharing_ngrams(n):
        benchmark_ngrams = set().union(
            *(extract_ngrams(item, n) for item in items.values())
        )
        return {
            doc_id
            for doc_id, text in texts.items()
            if extract_ngrams(text, n) & benchmark_ngrams
        }

    flagged_ids = {
        doc_id
        for doc_id, contaminated, *_ in collect_tuples(
            benchmark_contamination(spark, sf_dir)
        )
        if contaminated
    }
    assert (
        set()
        < find_docs_sharing_ngrams(13)
        <= flagged_ids
        <= find_docs_sharing_ngrams(4)
    )


def test_empty_tables(spark):
    assert (
        collect_tuples(
            flag_contamination(
                corpus(spark, []), create_benchmark_df(spark, generate_text(1, 20))
            )
        )
        == []
    )
    assert collect_tuples(
        flag_contamination(
            corpus(spark, [(1, generate_text(1, 20))]), create_benchmark_df(spark)
        ),
        "n_overlaps",
    ) == [(0,)]


@pytest.mark.parametrize(
    "settings", [{"masks": ("0110",)}, {"masks": ()}, {"window": 9}]
)
def test_rejects_invalid_masks(settings):
    with pytest.raises(ValueError):
        SpacedSeeds(**settings)
