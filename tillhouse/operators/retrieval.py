"""Semantic document search and retrieval from manuals with a relevance guardrail."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    format_string,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_substr,
    sequence,
    sort_array,
    struct,
    substr,
    substring_index,
    when,
)

from tillhouse.operators.documents import URI
from tillhouse.operators.embeddings import (
    DEFAULT_EMBEDDER,
    VECTOR,
    Embedder,
    embed_text,
)
from tillhouse.operators.relational import skew_join
from tillhouse.operators.search import Scope, find_nearest_neighbours
from tillhouse.operators.vector_index import VectorIndex
from tillhouse.sources.workspace import materialize

CHUNK_KEYS = [URI, "chunk_index"]
ERROR_CODE_PATTERN = r"ERR-[A-Z]+-[0-9]+"


@dataclass(frozen=True)
class RetrievalGuardrail:
    """Settings for the similarity threshold, keyword match score, refusal message and citation URLs."""

    min_similarity: float = 0.70
    keyword_score: float = 0.95
    refusal: str = (
        "No approved manual covers this question. Please ask the service desk."
    )
    store_prefix: str = "obj://"
    link_prefix: str = "https://files.invalid/"

    def citation(self) -> Column:
        """Convert a document's object store URI to a staff-facing URL. Other URIs are returned unchanged."""
        url = concat(
            lit(self.link_prefix), substr(URI, lit(len(self.store_prefix) + 1))
        )
        return when(col(URI).startswith(self.store_prefix), url).otherwise(col(URI))


def semantic_search(
    queries: DataFrame,
    documents: DataFrame,
    key_columns: Sequence[str],
    k: int,
    embedder: Embedder = DEFAULT_EMBEDDER,
    scope: Scope | None = None,
) -> DataFrame:
    """Return the ``k`` nearest embedded documents, with their columns, for each distinct row with ``query`` text."""
    corpus = documents.select(*key_columns, *(scope[1:] if scope else ()), VECTOR)
    hits = find_nearest_neighbours(
        embed_text(queries, "query", embedder), corpus, k, embedder.dimensions, scope
    )
    return skew_join(
        hits.select(*queries.columns, "hit_rank", "distance", *key_columns),
        documents.drop(VECTOR),
        key_columns,
    )


def stitch_context(hits: DataFrame, chunks: DataFrame, radius: int = 1) -> DataFrame:
    """Concatenate each matched chunk and its neighbours in the same document, in order, into ``context``."""
    context_indices = explode(sequence(col("hit") - radius, col("hit") + radius))
    context_keys = (
        hits.select(URI, col("chunk_index").alias("hit"))
        .distinct()
        .withColumn("chunk_index", context_indices)
    )
    sorted_content = sort_array(collect_list(struct("chunk_index", "chunk_content")))[
        "chunk_content"
    ]
    contexts = (
        context_keys.join(chunks, CHUNK_KEYS)
        .groupBy(URI, "hit")
        .agg(array_join(sorted_content, "\n").alias("context"))
    )
    return contexts.withColumnRenamed("hit", "chunk_index")


def _first_chunk_per_code(chunks: DataFrame) -> DataFrame:
    """Return the first chunk that contains each error ``code``.

    A chunk with ERR-FAN-12 also contains ERR-FAN-1. Exploding codes into their prefixes turns a substring search
    of every chunk for every query into an equi-join.
    """
    codes = chunks.select(
        *CHUNK_KEYS,
        explode(regexp_extract_all("chunk_content", lit(ERROR_CODE_PATTERN), 0)).alias(
            "found"
        ),
    )
    prefix_lengths = sequence(
        length(substring_index("found", "-", 2)) + 2, length("found")
    )
    prefixes = codes.withColumn("length", explode(prefix_lengths)).withColumn(
        "code", left("found", "length")
    )
    return prefixes.groupBy("code").agg(F.min(struct(*CHUNK_KEYS)).alias("by_keyword"))


def retrieve_with_guardrail(
    queries: DataFrame,
    chunks: DataFrame,
    embedder: Embedder = DEFAULT_EMBEDDER,
    guardrail: RetrievalGuardrail = RetrievalGuardrail(),
) -> DataFrame:
    """Answer each distinct ``query`` from embedded chunks, with a citation, or decline it.

    Use the nearest chunk if it meets the similarity threshold, falling back to the first chunk with the query's
    error code. ``outcome`` records the match type, and ``answer`` is the ``context`` or the refusal message.
    """
    embedded_queries = embed_text(queries, "query", embedder)
    top_hits = find_nearest_neighbours(
        embedded_queries, chunks.select(*CHUNK_KEYS, VECTOR), 1, embedder.dimensions
    )
    similarity = F.round(1 - col("distance"), 9)
    scored_hits = top_hits.select(
        "query", similarity.alias("score"), struct(*CHUNK_KEYS).alias("by_vector")
    )
    candidates = queries.join(
        scored_hits.filter(col("score") >= guardrail.min_similarity), "query", "left"
    )
    with_error_code = candidates.withColumn(
        "code", regexp_substr("query", lit(ERROR_CODE_PATTERN))
    )
    has_vector_match = col("by_vector").isNotNull()
    has_keyword_match = col("by_keyword").isNotNull()
    outcomes = materialize(
        skew_join(
            with_error_code, _first_chunk_per_code(chunks), "code", "left"
        ).select(
            "query",
            when(has_vector_match, "vector")
            .when(has_keyword_match, "keyword")
            .otherwise("declined")
            .alias("outcome"),
            coalesce("score", when(has_keyword_match, guardrail.keyword_score)).alias(
                "score"
            ),
            *(
                coalesce("by_vector", "by_keyword")[column].alias(column)
                for column in CHUNK_KEYS
            ),
        )
    )
    return skew_join(
        outcomes, stitch_context(outcomes, chunks), CHUNK_KEYS, "left"
    ).select(
        *outcomes.columns,
        "context",
        guardrail.citation().alias("citation_url"),
        coalesce("context", lit(guardrail.refusal)).alias("answer"),
    )


def retrieve_indexed_passages(
    queries: DataFrame,
    chunks: DataFrame,
    index: VectorIndex,
    k: int,
    embedder: Embedder = DEFAULT_EMBEDDER,
    guardrail: RetrievalGuardrail = RetrievalGuardrail(),
) -> DataFrame:
    """Return the top ``k`` indexed chunks for each distinct ``query`` and ``category`` (null searches all manuals).

    ``is_grounded`` is true if the top hit meets the similarity threshold. A query with no hits gets one row of rank 0.
    """
    search_key = struct("query", "category").alias("search")
    hits = index.search(
        embed_text(queries, "query", embedder),
        k,
        scope=("category", "equipment_covered"),
    )
    ranked_hits = hits.select(
        search_key,
        "hit_rank",
        *CHUNK_KEYS,
        F.round(1 - col("distance"), 9).alias("similarity"),
    )
    passages = skew_join(
        ranked_hits, chunks.select(*CHUNK_KEYS, "chunk_content", "section"), CHUNK_KEYS
    )
    max_similarity = F.max("similarity").over(Window.partitionBy("search"))
    return (
        queries.select(search_key)
        .join(passages, "search", "left")
        .select(
            "search.*",
            coalesce("hit_rank", lit(0)).alias("hit_rank"),
            *CHUNK_KEYS,
            "chunk_content",
            "similarity",
            (max_similarity >= guardrail.min_similarity)
            .eqNullSafe(True)
            .alias("is_grounded"),
            "section",
        )
    )


def build_cited_answers(
    passages: DataFrame, guardrail: RetrievalGuardrail = RetrievalGuardrail()
) -> DataFrame:
    """Build one ``answer`` per query and category from the output of ``retrieve_indexed_passages``.

    A grounded answer lists each passage with its citation URL and section. Other queries get the refusal message.
    """
    cited_passage = format_string(
        "%s\n[%s, section %s]", "chunk_content", guardrail.citation(), "section"
    )
    sorted_passages = sort_array(
        collect_list(struct("hit_rank", cited_passage.alias("cited")))
    )["cited"]
    answer = when(col("is_grounded"), array_join(sorted_passages, "\n\n")).otherwise(
        guardrail.refusal
    )
    return passages.groupBy("query", "category", "is_grounded").agg(
        answer.alias("answer")
    )
