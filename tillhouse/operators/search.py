"""Exact k-nearest-neighbour search by cosine distance.

Vector pairs are never materialized as rows. Each task multiplies a query block by a corpus block and
emits only its top ``k`` matches per query.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillhouse.functions.vectors import is_valid_vector
from tillhouse.operators.embeddings import VECTOR
from tillhouse.operators.relational import get_parallelism, top_k_per_group
from tillhouse.sources.workspace import materialize

# An equality filter given as (query column, corpus column). A null query value matches every corpus row.
Scope = tuple[str, str]

# Maximum vector components per block: 32 MB as stored, and twice that during processing.
BLOCK_VALUES = 2**23
# Round distances to nine decimals so that equidistant rows tie regardless of summation order.
_DISTANCE_SCALE = 10**9
_MAX_DISTANCES_PER_SLICE = 2**21
_EXCLUDED = np.iinfo(np.int64).max


def to_normalized_matrix(block: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the vectors of a non-empty block as a matrix of L2-normalized rows."""
    matrix = np.array(pc.list_flatten(block[VECTOR]), np.float64).reshape(
        block.num_rows, -1
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def iter_row_slices(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Yield row slices sized so that each slice of the distance matrix fits in a few megabytes."""
    step = max(1, _MAX_DISTANCES_PER_SLICE // num_columns)
    return (slice(start, start + step) for start in range(0, num_rows, step))


def _out_of_scope_mask(
    query_values: pa.ChunkedArray, corpus_values: pa.ChunkedArray
) -> np.ndarray:
    unique_values = corpus_values.unique()
    query_codes, corpus_codes = (
        np.array(pc.index_in(values, unique_values).fill_null(-1))
        for values in (query_values, corpus_values)
    )
    return np.array(query_values.is_valid())[:, None] & (
        query_codes[:, None] != corpus_codes
    )


def _top_k_in_block(
    queries: pa.Table, corpus: pa.Table, k: int, scope: Scope | None
) -> pa.Table:
    corpus = corpus.sort_by(
        [(name, "ascending") for name in corpus.column_names if name != VECTOR]
    )
    corpus_size = max(corpus.num_rows, 1)
    top_k_keys = np.full((queries.num_rows, min(k, corpus.num_rows)), _EXCLUDED)
    if top_k_keys.size:
        query_matrix = to_normalized_matrix(queries)
        corpus_matrix = to_normalized_matrix(corpus)
        for row_slice in iter_row_slices(len(query_matrix), corpus_size):
            scaled_distances = np.floor(
                (1 - query_matrix[row_slice] @ corpus_matrix.T) * _DISTANCE_SCALE + 0.5
            ).astype(np.int64)
            # Pack the distance and row index into one integer, so selecting the smallest also breaks ties by ID.
            sort_keys = scaled_distances * corpus_size + np.arange(corpus_size)
            if scope:
                sort_keys[
                    _out_of_scope_mask(queries[scope[0]][row_slice], corpus[scope[1]])
                ] = _EXCLUDED
            top_k_keys[row_slice] = np.partition(
                sort_keys, top_k_keys.shape[1] - 1, axis=1
            )[:, :k]
    match_mask = top_k_keys != _EXCLUDED
    scaled_distances, corpus_indices = np.divmod(top_k_keys[match_mask], corpus_size)
    matched_queries = queries.drop_columns(VECTOR).take(match_mask.nonzero()[0])
    hits = corpus.drop_columns(VECTOR).take(corpus_indices)
    names = [*matched_queries.column_names, *hits.column_names, "distance"]
    return pa.table(
        [
            *matched_queries.columns,
            *hits.columns,
            pa.array(scaled_distances / _DISTANCE_SCALE),
        ],
        names=names,
    )


def _get_key_columns(df: DataFrame) -> list[str]:
    return [
        column
        for column in df.columns
        if column != VECTOR and not column.startswith("_")
    ]


def _build_match_schema(queries: DataFrame, corpus: DataFrame) -> StructType:
    fields = [
        df.schema[column] for df in (queries, corpus) for column in _get_key_columns(df)
    ]
    return StructType(fields).add("distance", "double").toNullable()


def _rank_matches(
    matches: DataFrame, queries: DataFrame, corpus: DataFrame, k: int
) -> DataFrame:
    sort_columns = ["distance", *map(asc_nulls_last, _get_key_columns(corpus))]
    return top_k_per_group(
        matches, _get_key_columns(queries), sort_columns, k, "hit_rank"
    )


def _broadcast_search(
    queries: DataFrame, corpus: DataFrame, k: int, scope: Scope | None
) -> DataFrame:
    broadcast_queries = corpus.sparkSession.sparkContext.broadcast(queries.toArrow())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_in_block(
                broadcast_queries.value, pa.table(batch), k, scope
            ).to_batches()

    return _rank_matches(
        corpus.mapInArrow(search_partition, _build_match_schema(queries, corpus)),
        queries,
        corpus,
        k,
    )


def search_in_tiles(
    queries: DataFrame, corpus: DataFrame, k: int, scope: Scope | None = None
) -> DataFrame:
    """Return the ``k`` nearest corpus rows within the same ``_cell`` for each query.

    Both inputs specify the block counts per cell in ``_query_blocks`` and ``_corpus_blocks``. Each query block
    is cogrouped with each corpus block in its cell, which limits every group to two blocks.
    """
    tile_keys = ["_cell", "_query_block", "_corpus_block"]

    def group_by_tile(
        df: DataFrame, hash_column: str, replica_column: str
    ) -> GroupedData:
        block_columns = {
            hash_column: pmod(xxhash64(*_get_key_columns(df)), col(f"{hash_column}s")),
            replica_column: explode(
                sequence(lit(0), col(f"{replica_column}s").cast("long") - 1)
            ),
        }
        # Re-alias the columns to avoid ambiguous references when both inputs come from the same table.
        tiled_df = df.withColumns(block_columns).select(
            *(
                col(name).alias(name)
                for name in [*tile_keys, *_get_key_columns(df), VECTOR]
            )
        )
        return tiled_df.repartition(
            get_parallelism(df.sparkSession), *tile_keys
        ).groupBy(*tile_keys)

    def search_tile(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        return _top_k_in_block(
            query_block.drop_columns(tile_keys),
            corpus_block.drop_columns(tile_keys),
            k,
            scope,
        )

    query_groups = group_by_tile(queries, "_query_block", "_corpus_block")
    corpus_groups = group_by_tile(corpus, "_corpus_block", "_query_block")
    return _rank_matches(
        query_groups.cogroup(corpus_groups).applyInArrow(
            search_tile, _build_match_schema(queries, corpus)
        ),
        queries,
        corpus,
        k,
    )


def find_nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    dimensions: int,
    scope: Scope | None = None,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the ``k`` nearest corpus rows per query, with ``distance`` (1 - cosine similarity) and ``hit_rank``.

    Each input has a ``vector`` column and key columns, whose names must not overlap with the other input's.
    Ties are broken by the corpus key columns, in order. Invalid vectors, including zero vectors, are ignored.

    If the queries fit in one block, they are broadcast to avoid shuffling the corpus. Otherwise the search runs
    in tiles.
    """
    if k < 1:
        raise ValueError(f"k must be positive, got {k}")
    is_valid = is_valid_vector(col(VECTOR), dimensions)
    queries = materialize(queries.filter(is_valid))
    corpus = corpus.filter(is_valid)
    rows_per_block = max(1, block_values // dimensions)
    num_query_blocks = math.ceil(queries.count() / rows_per_block)
    if num_query_blocks <= 1:
        return _broadcast_search(queries, corpus, k, scope)

    corpus = materialize(corpus)
    num_corpus_blocks = max(1, math.ceil(corpus.count() / rows_per_block))
    tile_layout = {
        "_cell": lit(0),
        "_query_blocks": lit(num_query_blocks),
        "_corpus_blocks": lit(num_corpus_blocks),
    }
    return search_in_tiles(
        queries.withColumns(tile_layout), corpus.withColumns(tile_layout), k, scope
    )
