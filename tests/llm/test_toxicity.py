"""Tests for block-max index exactness and k-NN toxicity scoring accuracy on held-out labels."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import corpus, make_edge_case_rows, generate_text, replace_words
from tests.support import (
    assert_same_rows,
    collect_multiset,
    create_df,
    records,
    sample_dir,
    collect_tuples,
)
from tillhouse.llm.arrays import sizes_to_offsets
from tillhouse.llm.block_max import BlockMaxIndex, SparseRows
from tillhouse.llm.jobs import toxicity_scores
from tillhouse.llm.toxicity import KnnConfig, drop_toxic, fit_platt, score_toxicity


def random_unit_vectors(rng, count):
    dense = rng.integers(1, 4, (count, 40)) * (
        rng.random((count, 40)) < 1 / np.arange(2, 42)
    )
    dense = dense[np.lexsort(dense.T[::-1])]
    dense = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
    return dense, SparseRows(
        dense.nonzero()[1], dense[dense > 0], sizes_to_offsets((dense > 0).sum(axis=1))
    )


def test_index_finds_exact_neighbours_while_pruning_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    scored_counts = []
    original_score = BlockMaxIndex._score
    (examples, sparse_examples), (queries, sparse_queries) = random_unit_vectors(
        rng, 2000
    ), random_unit_vectors(rng, 300)
    monkeypatch.setattr(
        BlockMaxIndex,
        "_score",
        lambda *args: scored_counts.append(len(args[-1])) or original_score(*args),
    )
    rows, cosines = BlockMaxIndex(sparse_examples, 40, block_size=16).nearest(
        sparse_queries, 5
    )
    exact_cosines = np.round(queries @ examples.T, 9)
    top_k = np.argsort(-exact_cosines, axis=1, kind="stable")[:, :5]
    np.testing.assert_allclose(
        cosines, np.take_along_axis(exact_cosines, top_k, axis=1), atol=1e-9
    )
    np.testing.assert_array_equal(rows, np.where(cosines > 0, top_k, -1))
    assert sum(scored_counts) < 0.4 * 300 * 2000 / 16


def test_platt_scaling_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    log_odds = rng.normal(0, 3, 20_000)
    toxic = rng.random(20_000) < 1 / (1 + np.exp(1 - 0.5 * log_odds))
    assert tuple(fit_platt(log_odds, toxic)) == pytest.approx((0.5, -1), abs=0.05)


def test_held_out_scores_are_accurate_and_calibrated_without_label_leakage(
    spark, tmp_path
):
    data_dir = sample_dir("sf0.1")
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    is_held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels.doc_id]
    )
    # Invert the held-out labels so that any label leakage fails the accuracy checks.
    labels.assign(toxic=labels.toxic ^ is_held_out).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    scores = toxicity_scores(spark, str(tmp_path)).toPandas()
    test_set = scores[scores.held_out].merge(labels)
    assert (len(scores), len(test_set)) == (10_000, is_held_out.sum())
    assert test_set.predicted[test_set.toxic == 1].mean() > 0.85
    assert test_set.predicted[test_set.toxic == 0].mean() < 0.01
    assert test_set.score.mean() == pytest.approx(test_set.toxic.mean(), abs=0.02)


@pytest.fixture
def examples(spark):
    """Return 40 documents and their labels. Every fourth document contains a synthetic toxic term."""
    rows = [
        (n, generate_text(n, 30) + (" zorkface" if n % 4 == 0 else ""))
        for n in range(40)
    ]
    return rows, [(n, int(n % 4 == 0)) for n in range(40)]


def test_handles_edge_case_documents_and_labels(spark, examples):
    rows, labels = examples
    toxic_rows = [
        (100, "ZORKFACE!"),
        (None, "zorkheads"),
        (101, f"{generate_text(101, 200_000)} zorkface"),
        *[(102, "zorkface")] * 2,
    ]
    benign_rows = [*make_edge_case_rows(), (102, "same id")]
    labels_df = create_df(
        spark,
        "doc_id long, toxic int",
        [*labels, (0, 0), (1, None), (None, 1), (555, 1)],
    )
    scored = records(
        score_toxicity(
            corpus(spark, toxic_rows + benign_rows),
            labels_df,
            labelled_docs=corpus(spark, rows),
        )
    )
    flagged = [row for row in scored if row["score"] >= 0.5]
    assert len(scored) == len(toxic_rows + benign_rows) and len(flagged) == len(
        toxic_rows
    )
    assert all(
        (row["evidence"][0]["example"], row["evidence"][0]["toxic_share"]) == (0, 1)
        for row in flagged
    )
    assert all(
        0 < row["score"] < 0.05 and not row["evidence"]
        for row in scored
        if row not in flagged
    )
    expected_rows = [row for row in rows if row[0] % 4] + benign_rows
    assert_same_rows(
        drop_toxic(corpus(spark, rows + toxic_rows + benign_rows), labels_df),
        corpus(spark, expected_rows),
    )


def test_toxic_near_duplicates_do_not_inflate_benign_text_score(spark, examples):
    rows, labels = examples
    benign_text = generate_text("copied", 200)
    near_duplicates = [
        (100 + n, f"{replace_words(benign_text, [n], n)} zorkface") for n in range(60)
    ]
    labels_df = create_df(
        spark,
        "doc_id long, toxic int",
        labels + [(doc_id, 1) for doc_id, _ in near_duplicates],
    )
    scores = score_toxicity(
        corpus(spark, [*rows, *near_duplicates, (999, benign_text)]),
        labels_df,
        KnnConfig(max_examples=95),
    )
    assert dict(collect_tuples(scores, "doc_id", "score"))[999] < 0.1


def test_empty_tables(spark):
    empty_labels_df = create_df(spark, "doc_id long, toxic int", [])
    assert collect_tuples(score_toxicity(corpus(spark, []), empty_labels_df)) == []
    [(score,)] = collect_multiset(
        score_toxicity(corpus(spark, [(1, "text"), (2, None)]), empty_labels_df),
        "score",
    )
    assert score == pytest.approx(0.125)
