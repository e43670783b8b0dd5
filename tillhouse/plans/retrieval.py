"""Jobs that embed documents and search them using the queries that staff submit to the assistant."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit, substring, when

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.vectors import norm, peak_index
from tillhouse.operators.documents import (
    CONTENT,
    URI,
    chunk_manuals,
    get_latest_documents,
)
from tillhouse.operators.embeddings import (
    DEFAULT_EMBEDDER,
    VECTOR,
    Embedder,
    summarize_vector_audit,
    audit_vectors,
    embed_text,
    compute_embedding_changes,
)
from tillhouse.operators.relational import repartition_across_cores, top_k_per_group
from tillhouse.operators.retrieval import (
    CHUNK_KEYS,
    RetrievalGuardrail,
    build_cited_answers,
    retrieve_with_guardrail,
    retrieve_indexed_passages,
    semantic_search,
)
from tillhouse.operators.telemetry import extract_events
from tillhouse.operators.vector_index import VectorIndex
from tillhouse.plans.documents import read_manuals, read_warranties
from tillhouse.sources.incremental import UpsertTable
from tillhouse.sources.readers import read_source, read_table
from tillhouse.sources.workspace import materialize, output_folder, stage
from tillhouse.sources.writers import table_exists, write_table

PREVIEW_CHARS = 140
WARRANTY_EMBEDDINGS_SCHEMA = f"""product_id string, {URI} string, {CONTENT} string, {VECTOR} array<float>, status string,
    action string, refresh bigint"""


def _vector_stats_columns() -> list[Column]:
    vector = col(VECTOR)
    return [
        array_size(vector).alias("dimensions"),
        norm(vector).alias("vector_norm"),
        peak_index(vector).alias("peak_index"),
    ]


def _read_logged_searches(
    spark: SparkSession, data_dir: str, tool: str, *options: str
) -> DataFrame:
    tool_calls = extract_events(
        read_table(spark, data_dir, "agent_events"),
        "TOOL_COMPLETED",
        "tool_name",
        "query",
        *options,
    )
    return (
        tool_calls.filter(col("tool_name") == tool)
        .dropna(subset="query")
        .select("query", *options)
        .distinct()
    )


def _read_embeddings(spark: SparkSession, data_dir: str, id_column: str) -> DataFrame:
    return read_table(spark, data_dir, "embeddings").select(
        col("vec_id").alias(id_column), col("embedding").alias(VECTOR)
    )


def _overwrite_embeddings(embeddings: DataFrame, path: str) -> DataFrame:
    """Write the embeddings, staging them first if the table exists, because an overwrite clears it before writing."""
    return write_table(
        (
            stage(embeddings)
            if table_exists(embeddings.sparkSession, path)
            else embeddings
        ),
        path,
    )


def write_chunk_index(
    manuals: DataFrame, path: str, embedder: Embedder = DEFAULT_EMBEDDER
) -> DataFrame:
    """Chunk and embed extracted manuals, and overwrite the chunk table unless any chunk fails to embed."""
    return _overwrite_embeddings(
        embed_text(
            repartition_across_cores(chunk_manuals(manuals), *CHUNK_KEYS),
            "chunk_content",
            embedder,
        ),
        path,
    )


def _read_or_build_chunks(
    spark: SparkSession,
    data_dir: str,
    stored: str | None,
    folder: str,
    embedder: Embedder,
) -> DataFrame:
    if stored:
        return read_source(spark, stored)
    return write_chunk_index(
        read_manuals(spark, data_dir, None), f"{folder}/manual_chunks", embedder
    )


def _get_warranty_embeddings_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, WARRANTY_EMBEDDINGS_SCHEMA, ["product_id"])


def refresh_warranty_embeddings(
    warranties: DataFrame, path: str, embedder: Embedder = DEFAULT_EMBEDDER
) -> DataFrame:
    """Upsert the embedding of each product's latest certificate, and return the action applied to each vector."""
    table = _get_warranty_embeddings_table(warranties.sparkSession, path)
    batch_id = table.last_batch() + 1
    certificates = get_latest_documents(warranties, "product_id").select(
        "product_id", URI, CONTENT
    )
    changes = compute_embedding_changes(
        materialize(certificates), table.read(batch_id), "product_id", CONTENT, embedder
    )
    table.upsert(changes.withColumn("refresh", lit(batch_id).cast("long")), batch_id)
    action = when(col("refresh") == batch_id, col("action")).otherwise("unchanged")
    return table.read().select(
        "product_id", URI, action.alias("action"), "status", *_vector_stats_columns()
    )


def manual_chunk_index_build(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    stored_manuals: str | None = None,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> DataFrame:
    """Split the manuals into overlapping chunks, embed them, and write the chunk table used for retrieval."""
    path = f"{output_folder(spark, output_dir)}/manual_chunks"
    index = write_chunk_index(
        read_manuals(spark, data_dir, stored_manuals), path, embedder
    )
    return index.select(*CHUNK_KEYS, "chunk_content", *_vector_stats_columns())


def warranty_embedding_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    stored_warranties: str | None = None,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> DataFrame:
    """Refresh the warranty embeddings under ``output_dir``, embedding only new, changed or pending certificates."""
    path = f"{output_folder(spark, output_dir)}/warranty_embeddings"
    return refresh_warranty_embeddings(
        read_warranties(spark, data_dir, stored_warranties), path, embedder
    )


def guarded_manual_retrieval(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    stored_chunks: str | None = None,
    min_similarity: float = 0.70,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> DataFrame:
    """Answer each logged troubleshooting query with a cited manual passage, or decline it, and store the answers.

    ``stored_chunks`` must be a chunk table built with the same embedder. If omitted, the table is built first.
    """
    folder = output_folder(spark, output_dir)
    chunks, queries = run_concurrently(
        spark,
        lambda: _read_or_build_chunks(spark, data_dir, stored_chunks, folder, embedder),
        lambda: materialize(_read_logged_searches(spark, data_dir, "search_manuals")),
    )
    answers = retrieve_with_guardrail(
        queries, chunks, embedder, RetrievalGuardrail(min_similarity)
    )
    return write_table(answers, f"{folder}/manual_answers").drop("answer")


def manual_index_search(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    stored_chunks: str | None = None,
    stored_index: str | None = None,
    searches: DataFrame | None = None,
    k: int = 3,
    min_similarity: float = 0.70,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> DataFrame:
    """Retrieve the top manual passages using the vector index, and store a cited answer or a refusal per search.

    ``searches`` needs ``query`` and ``category`` columns. It defaults to the logged queries plus the reported
    incidents, each scoped to its terminal model. The chunks and index are built first unless their paths are provided.
    """
    folder = output_folder(spark, output_dir)
    guardrail = RetrievalGuardrail(min_similarity)
    chunks = _read_or_build_chunks(spark, data_dir, stored_chunks, folder, embedder)
    index = VectorIndex(
        spark, stored_index or f"{folder}/manual_index", embedder.dimensions
    )
    if not stored_index:
        index.build(chunks, CHUNK_KEYS, "equipment_covered")
    if searches is None:
        incidents = extract_events(
            read_table(spark, data_dir, "agent_events"),
            "TERMINAL_INCIDENT",
            "text",
            "terminal_model",
        )
        incident_searches = (
            incidents.select("text", "terminal_model")
            .dropna()
            .toDF("query", "category")
        )
        searches = incident_searches.unionByName(
            _read_logged_searches(spark, data_dir, "search_manuals"),
            allowMissingColumns=True,
        )
    distinct_searches = materialize(searches.select("query", "category").distinct())
    passages = write_table(
        retrieve_indexed_passages(
            distinct_searches, chunks, index, k, embedder, guardrail
        ),
        f"{folder}/search_passages",
    )
    write_table(build_cited_answers(passages, guardrail), f"{folder}/search_answers")
    return passages.drop("section")


def manual_semantic_search(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    stored_manuals: str | None = None,
    stored_embeddings: str | None = None,
    k: int = 3,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> DataFrame:
    """Find the ``k`` nearest manuals for each logged troubleshooting query, using document-level embeddings.

    ``stored_embeddings`` is the table written by a previous run. If omitted, the manuals are embedded first.
    """
    metadata_columns = ["document_title", "equipment_covered"]
    if stored_embeddings:
        candidates = read_source(spark, stored_embeddings)
    else:
        manuals = repartition_across_cores(
            read_manuals(spark, data_dir, stored_manuals), URI
        ).filter(col(CONTENT).rlike(r"\S"))
        snippet = substring(CONTENT, 1, PREVIEW_CHARS).alias("content_snippet")
        embeddings = embed_text(manuals, CONTENT, embedder).select(
            URI, *metadata_columns, snippet, VECTOR
        )
        candidates = _overwrite_embeddings(
            embeddings, f"{output_folder(spark, output_dir)}/manual_embeddings"
        )
    hits = semantic_search(
        _read_logged_searches(spark, data_dir, "search_manuals"),
        candidates,
        [URI],
        k,
        embedder,
    )
    return hits.select(
        "query", "hit_rank", URI, "distance", *metadata_columns, "content_snippet"
    )


def warranty_semantic_search(
    spark: SparkSession,
    data_dir: str,
    *,
    stored_warranties: str | None = None,
    stored_embeddings: str | None = None,
    k: int = 3,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> DataFrame:
    """Find the ``k`` nearest warranties for each logged query, filtered by its category if it has one.

    Given ``stored_embeddings`` from ``warranty_embedding_sync``, only missing or stale embeddings are computed.
    """
    certificates = get_latest_documents(
        read_warranties(spark, data_dir, stored_warranties), "product_id"
    )
    if stored_embeddings:
        existing_embeddings = (
            _get_warranty_embeddings_table(spark, stored_embeddings)
            .read()
            .select("product_id", CONTENT, VECTOR)
        )
        certificates = materialize(
            certificates.join(existing_embeddings, ["product_id", CONTENT], "left")
        )
    else:
        certificates = certificates.withColumn(VECTOR, lit(None).cast("array<float>"))
    to_embed = repartition_across_cores(
        certificates.filter(col(VECTOR).isNull()), "product_id"
    )
    embeddings = embed_text(to_embed, CONTENT, embedder).unionByName(
        certificates.filter(col(VECTOR).isNotNull())
    )
    warranty_columns = [
        "product_id",
        "product_name",
        "brand",
        "warranty_duration_months",
        "service_level",
    ]
    preview = substring(CONTENT, 1, PREVIEW_CHARS).alias("content_preview")
    candidates = materialize(
        embeddings.select(*warranty_columns, preview, URI, "category", VECTOR)
    )
    searches = _read_logged_searches(
        spark, data_dir, "search_warranties", "search_category"
    )
    hits = semantic_search(
        searches,
        candidates,
        ["product_id"],
        k,
        embedder,
        ("search_category", "category"),
    )
    return hits.select(
        *searches.columns,
        "hit_rank",
        "distance",
        *warranty_columns,
        "content_preview",
        URI,
    )


def approximate_vector_search(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    k: int = 3,
    dimensions: int = 64,
) -> DataFrame:
    """Find each stored vector's approximate nearest neighbours, rebuilding the index only if the vectors changed."""
    index = VectorIndex(
        spark, f"{output_folder(spark, output_dir)}/vector_index", dimensions
    )
    index.build(_read_embeddings(spark, data_dir, "neighbor_id"), ["neighbor_id"])
    hits = index.search(_read_embeddings(spark, data_dir, "vec_id"), k + 1)
    non_self_hits = hits.filter(col("vec_id") != col("neighbor_id"))
    nearest = top_k_per_group(
        non_self_hits, ["vec_id"], ["distance", "neighbor_id"], k, "hit_rank"
    )
    return nearest.select("vec_id", "hit_rank", "neighbor_id", "distance")


def embedding_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    dimensions: int = 64,
) -> DataFrame:
    """Classify each stored vector as completed, pending or the wrong size, and write the summary counts."""
    audit = audit_vectors(
        _read_embeddings(spark, data_dir, "vec_id"), VECTOR, dimensions
    )
    write_table(
        summarize_vector_audit(audit),
        f"{output_folder(spark, output_dir)}/embedding_totals",
    )
    return audit
