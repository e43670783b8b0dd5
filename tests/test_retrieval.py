"""Tests for embeddings, exact and approximate search, and retrieval guardrails. All documents are synthetic."""

import hashlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    collect_multiset,
    append_to_table,
    create_df,
    records,
    run_sql,
    sample_dir,
    count_scanned_rows,
    collect_tuples,
    utc,
)
from tillhouse.operators.documents import URI, extract_warranties
from tillhouse.operators.embeddings import DEFAULT_EMBEDDER, Embedder, embed_text
from tillhouse.operators.retrieval import RetrievalGuardrail, retrieve_with_guardrail
from tillhouse.operators.search import BLOCK_VALUES, find_nearest_neighbours
from tillhouse.operators.vector_index import VectorIndex
from tillhouse.plans.documents import read_manuals, warranty_extraction_load
from tillhouse.plans.retrieval import (
    approximate_vector_search,
    embedding_audit,
    guarded_manual_retrieval,
    manual_index_search,
    refresh_warranty_embeddings,
    warranty_embedding_sync,
    warranty_semantic_search,
    write_chunk_index,
)
from tillhouse.plans.retrieval_sql import (
    GUARDED_MANUAL_RETRIEVAL,
    MANUAL_SEARCHES,
    WARRANTY_SEMANTIC_SEARCH,
)

INVALID_VECTORS = [
    None,
    [],
    [1.0],
    [0.0] * 3,
    [1.0, None, 1.0],
    [1.0, float("nan"), 1.0],
    [1.0, float("-inf"), 1.0],
]


def distance(left, right):
    return (
        round(1 - np.dot(left, right) / np.linalg.norm(left) / np.linalg.norm(right), 9)
        + 0.0
    )


def test_default_embedder_counts_hashed_ascii_tokens(spark):
    expected = np.zeros(768)
    for token in ("err", "fan", "12", "fan", "caf"):
        expected[int(hashlib.md5(token.encode()).hexdigest()[:8], 16) % 768] += 1
    embedded_df = embed_text(
        create_df(spark, "text string", zip(["ERR-FAN-12 fan_café", "日本", None])),
        "text",
    )
    assert collect_tuples(embedded_df, "vector") == [
        (list(expected),),
        ([0] * 768,),
        (None,),
    ]


@pytest.mark.parametrize("block_values", [BLOCK_VALUES, 30], ids=["broadcast", "tiled"])
def test_exact_search_matches_brute_force_with_ties_filters_and_invalid_vectors(
    spark, block_values
):
    rng = np.random.default_rng(1)
    corpus = [
        (doc_id, rng.choice(["a", "b", None]), rng.choice([-1.0, 1.0, 2.0], 3).tolist())
        for doc_id in range(70)
    ]
    corpus.append((70, "rare", [1.0, 0.0, 0.0]))
    queries = [
        (query_id, kind_filter, rng.normal(size=3).tolist())
        for query_id, kind_filter in enumerate(["a", None, "rare", "none"] * 6)
    ]
    expected = {}
    for query_id, kind_filter, vector in queries:
        candidates = sorted(
            (distance(vector, doc_vector), doc_id)
            for doc_id, kind, doc_vector in corpus
            if kind_filter in (None, kind)
        )
        expected |= {
            (query_id, rank, *hit): 1
            for rank, hit in enumerate(candidates[:4], start=1)
        }

    invalid_rows = [
        (-i, None, vector) for i, vector in enumerate(INVALID_VECTORS, start=1)
    ]
    hits_df = find_nearest_neighbours(
        create_df(
            spark,
            "query int, wanted string, vector array<double>",
            queries + invalid_rows,
        ),
        create_df(
            spark, "id int, kind string, vector array<double>", corpus + invalid_rows
        ).repartition(3),
        k=4,
        dimensions=3,
        scope=("wanted", "kind"),
        block_values=block_values,
    )
    assert collect_multiset(hits_df, "query", "hit_rank", "distance", "id") == expected


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_approximate_neighbour_distances_are_within_tolerance_of_exact(spark, sample):
    table = pq.read_table(f"{sample_dir(sample)}/embeddings.parquet")
    row_index_by_id = {
        vec_id: i for i, vec_id in enumerate(table["vec_id"].to_pylist())
    }
    unit_vectors = np.array(table["embedding"].to_pylist())
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    distances = 1 - unit_vectors @ unit_vectors.T
    np.fill_diagonal(distances, np.inf)

    hits = sorted(collect_tuples(approximate_vector_search(spark, sample_dir(sample))))
    assert [hit[:2] for hit in hits] == [
        (vec_id, rank) for vec_id in sorted(row_index_by_id) for rank in (1, 2, 3)
    ]
    hit_distances = np.array([hit[3] for hit in hits])
    np.testing.assert_allclose(
        hit_distances,
        [distances[row_index_by_id[hit[0]], row_index_by_id[hit[2]]] for hit in hits],
        atol=1e-9,
    )
    assert (np.diff(hit_distances.reshape(-1, 3)) > 0).all()
    assert hit_distances.mean() <= 1.05 * np.sort(distances, axis=1)[:, :3].mean()


def test_index_handles_duplicate_vectors_and_is_reusable(spark, tmp_path):
    vectors = [[1.0, 0.0, 0.0]] * 300 + [[-1.0, 0.0, 0.0]] + INVALID_VECTORS
    append_to_table(
        tmp_path,
        "embeddings",
        [
            {"vec_id": vec_id, "embedding": vector}
            for vec_id, vector in enumerate(vectors)
        ],
    )
    hits = sorted(
        collect_tuples(
            approximate_vector_search(
                spark, str(tmp_path), output_dir=str(tmp_path / "out"), dimensions=3
            )
        )
    )
    assert len(hits) == 301 * 3
    assert hits[3:6] == [(1, 1, 0, 0.0), (1, 2, 2, 0.0), (1, 3, 3, 0.0)]
    assert hits[-1] == (300, 3, 2, 2.0)

    query_df = create_df(
        spark, "query string, vector array<double>", [("west", [-5.0, 0.0, 0.0])]
    )
    assert collect_tuples(
        VectorIndex(spark, str(tmp_path / "out/vector_index"), 3).search(query_df, 1)
    ) == [("west", 300, 0.0, 1)]


def test_query_scans_only_probed_cells_and_index_is_not_rebuilt(
    spark, configure, tmp_path, monkeypatch
):
    configure(
        {"parquet.page.row.count.limit": "20", "parquet.page.size.row.check.min": "20"}
    )
    rows = list(enumerate(np.random.default_rng(0).normal(size=(10_000, 4)).tolist()))
    vectors_df = create_df(spark, "id int, vector array<double>", rows)
    index = VectorIndex(spark, str(tmp_path), 4).build(vectors_df, ["id"])
    scanned_dfs = []
    original_entries_in = VectorIndex._entries_in
    monkeypatch.setattr(
        VectorIndex,
        "_entries_in",
        lambda *args: scanned_dfs.append(original_entries_in(*args)) or scanned_dfs[-1],
    )
    hits_df = index.search(
        create_df(spark, "query int, vector array<double>", rows[7:8]), k=1, probes=4
    )
    assert collect_tuples(hits_df) == [(7, 7, 0.0, 1)]
    assert count_scanned_rows(scanned_dfs[0]) < 1200

    files = set(tmp_path.rglob("*.parquet"))
    index.build(vectors_df.repartition(2), ["id"])
    assert set(tmp_path.rglob("*.parquet")) == files


def test_index_search_is_near_exact_and_embeds_only_queries_when_reusing_index(
    spark, tmp_path
):
    data_dir = sample_dir("sf0.01")
    output_dir = str(tmp_path)
    passages = manual_index_search(spark, data_dir, output_dir=output_dir).toPandas()
    chunks = (
        spark.read.parquet(f"{output_dir}/manual_chunks")
        .toPandas()
        .set_index([URI, "chunk_index"])
    )
    unit_vectors = np.stack(chunks.vector).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    approx_score_sums = np.zeros(2)
    exact_score_sums = np.zeros(2)
    n_rows = 0
    for query, category in zip(
        *run_sql(MANUAL_SEARCHES, data_dir).to_pydict().values()
    ):
        hits = passages[
            (passages["query"] == query) & passages.category.isin([category])
        ].sort_values("hit_rank")
        [vector] = DEFAULT_EMBEDDER.encode([query])
        scored_chunks = chunks.assign(
            cosine=unit_vectors @ vector / (np.linalg.norm(vector) or 1)
        )
        candidate_scores = scored_chunks.cosine[
            ((chunks.equipment_covered == category) | (category is None)) & vector.any()
        ]
        assert list(hits.hit_rank) == ([1, 2, 3][: len(candidate_scores)] or [0])
        expected_scores = [
            candidate_scores[chunk_key]
            for chunk_key in zip(hits[URI].dropna(), hits.chunk_index)
        ]
        np.testing.assert_allclose(
            hits.similarity.dropna(), sorted(expected_scores, reverse=True), atol=1e-9
        )
        assert set(hits.is_grounded) == {hits.similarity.max() >= 0.7}
        approx_score_sums[int(category is None)] += sum(expected_scores)
        exact_score_sums[int(category is None)] += candidate_scores.nlargest(3).sum()
        n_rows += len(hits)
    assert (
        n_rows == len(passages)
        and (approx_score_sums >= 0.97 * exact_score_sums).all()
        and exact_score_sums.all()
    )

    (uri, _), chunk = next(
        chunks[chunks.section == "FRU SERVICE PROCEDURES"].iterrows()
    )
    query_rows = [
        (chunk.chunk_content, chunk.equipment_covered),
        (chunk.chunk_content, "no such model"),
    ]
    stored_paths = {
        "stored_chunks": f"{output_dir}/manual_chunks",
        "stored_index": f"{output_dir}/manual_index",
    }
    query_only_embedder = Embedder(
        768,
        lambda texts, vector_by_text={query_rows[0][0]: chunk.vector}: [
            vector_by_text[text] for text in texts
        ],
    )
    searches_df = create_df(spark, "query string, category string", query_rows)
    manual_index_search(
        spark,
        "unused",
        output_dir=output_dir,
        searches=searches_df,
        k=1,
        embedder=query_only_embedder,
        **stored_paths,
    )
    answers = dict(
        collect_tuples(
            spark.read.parquet(f"{output_dir}/search_answers"), "is_grounded", "answer"
        )
    )
    cited_answer = f"{chunk.chunk_content}\n[{uri.replace('obj://', RetrievalGuardrail().link_prefix)}, section {chunk.section}]"
    assert answers == {True: cited_answer, False: RetrievalGuardrail().refusal}


def test_stored_warranty_search_does_not_reembed_certificates(spark, tmp_path):
    def encode_queries_only(texts, encode=DEFAULT_EMBEDDER.encode):
        return encode([text for text in texts if not text.startswith("PRODUCT ID")])

    data_dir = sample_dir("sf0.001")
    stored_paths = {"stored_warranties": f"{tmp_path}/warranties"}
    warranty_extraction_load(spark, data_dir, output_dir=str(tmp_path))
    warranty_embedding_sync(spark, "unused", output_dir=str(tmp_path), **stored_paths)
    stored_paths["stored_embeddings"] = f"{tmp_path}/warranty_embeddings"
    hits_df = warranty_semantic_search(
        spark, data_dir, embedder=Embedder(768, encode_queries_only), **stored_paths
    )
    assert_same_rows(hits_df, run_sql(WARRANTY_SEMANTIC_SEARCH, data_dir))


@pytest.mark.parametrize("usable", [0, 1, 3])
def test_index_returns_all_neighbours_when_fewer_than_k_exist(spark, tmp_path, usable):
    vectors = np.eye(3)[:usable].tolist() + INVALID_VECTORS
    append_to_table(
        tmp_path,
        "embeddings",
        [
            {"vec_id": vec_id, "embedding": vector}
            for vec_id, vector in enumerate(vectors)
        ],
    )
    assert approximate_vector_search(
        spark, str(tmp_path), dimensions=3
    ).count() == usable * (usable - 1)


def test_embedding_audit_checks_only_dimensions_and_writes_totals(spark, tmp_path):
    append_to_table(
        tmp_path,
        "embeddings",
        [
            {"vec_id": vec_id, "embedding": vector}
            for vec_id, vector in enumerate(INVALID_VECTORS)
        ],
    )
    audit_df = embedding_audit(
        spark, str(tmp_path), output_dir=str(tmp_path / "out"), dimensions=3
    )
    assert [state for (state,) in collect_tuples(audit_df, "state")] == [
        "pending",
        "pending",
        "wrong_size",
        *["completed"] * 4,
    ]
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "out/embedding_totals"))
    ) == [(7, 4, 2, 1, 3)]


def test_retrieval_falls_back_from_vector_search_to_error_code_then_declines(spark):
    texts = {
        "a": ["printer jam", "see ERR-FAN-123 for dust and heat", "the end"],
        "b": ["ERR-FAN-12 again", "printer jam"],
    }
    rows = [
        (f"obj://{name}", *chunk)
        for name, chunks in texts.items()
        for chunk in enumerate(chunks)
    ]
    chunks_df = embed_text(
        create_df(spark, f"{URI} string, chunk_index int, chunk_content string", rows),
        "chunk_content",
    )
    queries = [
        "Printer JAM",
        "what does my lane mean by ERR-FAN-12",
        "what does my lane mean by err-fan-12",
        "",
    ]
    answers = {
        row["query"]: row
        for row in records(
            retrieve_with_guardrail(
                create_df(spark, "query string", zip(queries)), chunks_df
            )
        )
    }
    assert [
        (answers[query]["outcome"], answers[query]["score"], answers[query]["answer"])
        for query in queries
    ] == [
        ("vector", 1.0, "\n".join(texts["a"][:2])),
        ("keyword", 0.95, "\n".join(texts["a"])),
        ("declined", None, RetrievalGuardrail().refusal),
        ("declined", None, RetrievalGuardrail().refusal),
    ]
    assert answers["Printer JAM"]["citation_url"] == "https://files.invalid/a"


def test_dimension_mismatch_does_not_overwrite_stored_chunk_index(spark, tmp_path):
    data_dir = sample_dir("sf0.001")
    index_path = str(tmp_path / "index")
    manuals_df = read_manuals(spark, data_dir, None)
    write_chunk_index(manuals_df, index_path)
    with pytest.raises(Exception, match="no vector of 3 numbers"):
        write_chunk_index(
            manuals_df, index_path, Embedder(3, lambda texts: [[1.0, 2.0]] * len(texts))
        )
    answers_df = guarded_manual_retrieval(spark, data_dir, stored_chunks=index_path)
    assert_same_rows(answers_df, run_sql(GUARDED_MANUAL_RETRIEVAL, data_dir))


def test_refresh_embeds_only_new_changed_and_pending_products(spark, tmp_path):
    def run_refresh(vector_value, certificates, failing_on="nothing"):
        def encode(texts):
            if any(failing_on in text for text in texts):
                raise RuntimeError("model failure staged by the test")
            return [[vector_value]] * len(texts)

        rows = [
            {
                "uri": f"obj://docs/warranties/{name}.pdf",
                "updated": utc("2026-01-01"),
                "text": f"Product ID: {text}",
            }
            for name, text in certificates.items()
        ]
        embeddings_df = refresh_warranty_embeddings(
            extract_warranties(create_df(spark, "document_objects", rows)),
            str(tmp_path / "t"),
            Embedder(1, encode),
        )
        return {
            uri[22:-4]: tuple(rest)
            for uri, *rest in collect_tuples(
                embeddings_df, URI, "action", "status", "vector_norm"
            )
        }

    first_run = run_refresh(
        1.0,
        {"a": "same", "b": "edited\nold", "c": "moved", "d": "flaky", "e": "gone"},
        failing_on="flaky",
    )
    assert first_run == dict.fromkeys("abce", ("inserted", "OK", 1.0)) | {
        "d": ("inserted", "PENDING", None)
    }

    current_certificates = {
        "a": "same",
        "b": "edited\nnew",
        "c2": "moved",
        "d": "flaky",
        "f": "fresh",
    }
    second_run = run_refresh(2.0, current_certificates)
    assert second_run == {
        **dict.fromkeys(["a", "c2", "e"], ("unchanged", "OK", 1.0)),
        **dict.fromkeys("bd", ("updated", "OK", 2.0)),
        "f": ("inserted", "OK", 2.0),
    }
    assert run_refresh(3.0, current_certificates) == {
        name: ("unchanged", *row[1:]) for name, row in second_run.items()
    }
