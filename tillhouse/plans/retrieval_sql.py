"""DuckDB SQL equivalents of the embedding and search jobs, using sparse vectors as rows and brute-force search."""

from tillhouse.plans.documents_sql import CURRENT_WARRANTIES, MANUALS
from tillhouse.plans.shared_sql import EVENTS, json_string


def _vector_components_sql(texts_sql: str) -> str:
    """Build SQL for the non-zero vector components and ``norm`` of each distinct text, keyed by its hash ``body``."""
    return f"""(
    SELECT *, sqrt(sum(weight * weight) OVER (PARTITION BY body)) AS norm
    FROM (
        SELECT body, ('0x' || md5(lower(word))[:8])::BIGINT % 768 AS place, count(*) AS weight
        FROM (
            SELECT md5(text) AS body, unnest(regexp_extract_all(text, '[A-Za-z0-9]+')) AS word
            FROM (SELECT DISTINCT text FROM ({texts_sql}) AS source(text)))
        GROUP BY ALL))"""


def with_vector_stats(source_sql: str, text_column: str) -> str:
    """Build SQL that adds the dimensions, norm and peak index of a text column's embedding to each row."""
    return f"""
    WITH embedded AS ({source_sql})
    SELECT embedded.*, 768 AS dimensions, coalesce(norm, 0) AS vector_norm, coalesce(place, 0)::INT AS peak_index
    FROM embedded LEFT JOIN (
        SELECT * FROM {_vector_components_sql(f"SELECT {text_column} FROM embedded")}
        QUALIFY row_number() OVER (PARTITION BY body ORDER BY weight DESC, place) = 1) ON body = md5({text_column})"""


def _cosine_similarity_sql(
    searches_sql: str,
    candidates_sql: str,
    text_column: str,
    join_condition: str = "true",
) -> str:
    """Build SQL that joins searches to candidates and computes their ``cosine`` similarity, excluding zero vectors."""
    return f"""(
    WITH searches AS ({searches_sql}), candidates AS (SELECT *, md5({text_column}) AS digest FROM {candidates_sql}),
    asked AS {_vector_components_sql("SELECT query FROM searches")}, offered AS {_vector_components_sql(f"SELECT {text_column} FROM candidates")},
    shared AS (
        SELECT asked.body AS asked_body, offered.body AS offered_body,
            sum(asked.weight * offered.weight) / (asked.norm * offered.norm) AS cosine
        FROM asked JOIN offered USING (place) GROUP BY asked.body, offered.body, asked.norm, offered.norm)
    SELECT searches.*, candidates.* EXCLUDE ({text_column}), {text_column}[:140] AS preview, coalesce(cosine, 0) AS cosine
    FROM searches JOIN candidates ON {join_condition}
    LEFT JOIN shared ON asked_body = md5(query) AND offered_body = digest
    WHERE md5(query) IN (SELECT body FROM asked) AND digest IN (SELECT body FROM offered))"""


def _logged_searches_sql(tool: str, extra_columns_sql: str = "") -> str:
    return f"""
    SELECT DISTINCT {json_string("args.query")} AS query {extra_columns_sql} FROM {EVENTS}
    WHERE event_type = 'TOOL_COMPLETED' AND {json_string("tool_name")} = '{tool}' AND query IS NOT NULL"""


_CHUNKS = f"""
SELECT source_pdf_uri, (start // 400)::INT AS chunk_index, substring(content, start + 1, 500) AS chunk_content
FROM (
    SELECT source_pdf_uri, extracted_full_content AS content,
        unnest(range(0, length(extracted_full_content), 400)) AS start
    FROM {MANUALS})"""

MANUAL_SEARCHES = f"""{_logged_searches_sql("search_manuals", ", NULL AS category")}
UNION SELECT {json_string("text")} AS query, {json_string("terminal_model")} AS category FROM {EVENTS}
WHERE event_type = 'TERMINAL_INCIDENT' AND query IS NOT NULL AND category IS NOT NULL"""

MANUAL_CHUNK_INDEX_BUILD = with_vector_stats(_CHUNKS, "chunk_content")

WARRANTY_EMBEDDING_SYNC = f"""
SELECT product_id, source_pdf_uri, 'inserted' AS action, 'OK' AS status, dimensions, vector_norm, peak_index
FROM ({with_vector_stats(CURRENT_WARRANTIES, "extracted_full_content")})"""

MANUAL_SEMANTIC_SEARCH = f"""
SELECT query, row_number() OVER (PARTITION BY query ORDER BY round(1 - cosine, 9), source_pdf_uri)::INT AS hit_rank,
    source_pdf_uri, round(1 - cosine, 9) AS distance, document_title, equipment_covered, preview AS content_snippet
FROM {_cosine_similarity_sql(_logged_searches_sql("search_manuals"), MANUALS, "extracted_full_content")}
QUALIFY hit_rank <= 3"""

_WARRANTY_SEARCHES = _logged_searches_sql(
    "search_warranties", f", {json_string('args.category')} AS search_category"
)
_SAME_CATEGORY = "search_category IS NULL OR search_category = category"

WARRANTY_SEMANTIC_SEARCH = f"""
SELECT query, search_category,
    row_number() OVER (PARTITION BY query, search_category ORDER BY round(1 - cosine, 9), product_id)::INT AS hit_rank,
    round(1 - cosine, 9) AS distance, product_id, product_name, brand, warranty_duration_months, service_level,
    preview AS content_preview, source_pdf_uri
FROM {_cosine_similarity_sql(_WARRANTY_SEARCHES, CURRENT_WARRANTIES, "extracted_full_content", _SAME_CATEGORY)}
QUALIFY hit_rank <= 3"""

GUARDED_MANUAL_RETRIEVAL = rf"""
WITH queries AS ({_logged_searches_sql("search_manuals")}), chunks AS ({_CHUNKS}),
accepted AS (
    SELECT query, 1 AS preference, 'vector' AS outcome, round(cosine, 9) AS score, source_pdf_uri, chunk_index
    FROM {_cosine_similarity_sql("SELECT * FROM queries", "chunks", "chunk_content")} WHERE round(cosine, 9) >= 0.70
    UNION ALL
    SELECT query, 2, 'keyword', 0.95, source_pdf_uri, chunk_index
    FROM (SELECT query, nullif(regexp_extract(query, 'ERR-[A-Z]+-[0-9]+'), '') AS code FROM queries)
    JOIN chunks ON contains(chunk_content, code)),
best AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY query ORDER BY preference, score DESC, source_pdf_uri, chunk_index) = 1)
SELECT query, coalesce(outcome, 'declined') AS outcome, score, source_pdf_uri, chunk_index,
    (SELECT string_agg(chunk_content, E'\n' ORDER BY chunk_index) FROM chunks
        WHERE chunks.source_pdf_uri = best.source_pdf_uri AND abs(chunks.chunk_index - best.chunk_index) <= 1)
        AS context,
    regexp_replace(source_pdf_uri, '^obj://', 'https://files.invalid/') AS citation_url
FROM queries LEFT JOIN best USING (query)"""

EMBEDDING_AUDIT = """
SELECT vec_id, len(embedding)::INT AS dimensions,
    CASE coalesce(len(embedding), 0) WHEN 64 THEN 'completed' WHEN 0 THEN 'pending' ELSE 'wrong_size' END AS state,
    round(embedding[1]::DOUBLE, 4) AS first_component, round(embedding[-1]::DOUBLE, 4) AS last_component
FROM embeddings"""
