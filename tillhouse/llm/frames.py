"""DataFrame steps that the text operators share."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    get,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    sha2,
    size,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import sizes_to_offsets, find_run_offsets
from tillhouse.operators.relational import skew_join
from tillhouse.shipping import ship_package

# A task works on this much text at a time, which bounds its memory and keeps its arrays in cache.
SLICE_BYTES = 2**20
_ROW_BYTES = 64
DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def document_id() -> Column:
    """``doc_id`` as a long."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """``text``, empty for null, and with replacement characters for bytes that aren't UTF-8."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def document_key() -> Column:
    """A ``key`` that joins results back to their rows. It is never null, and tells apart texts that share an id."""
    return struct(document_id(), xxhash64("text").alias("text_hash")).alias("key")


def content_digest(content: Column | str) -> Column:
    """128 bits that stand for a text or for bytes in comparisons across the corpus."""
    return unhex(substring(sha2(content, 256), 1, 32))


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents, with all their columns, whose ``key`` isn't among the rejected."""
    keyed = docs.select(struct("*").alias("row"), document_key())
    return skew_join(
        keyed, rejected.select("key").distinct(), "key", "left_anti"
    ).select("row.*")


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that only its last row takes a slice past ``max_bytes`` of text and lists."""
    for batch in batches:
        sizes = np.full(batch.num_rows, _ROW_BYTES)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                sizes += pc.binary_length(column).fill_null(0).to_numpy()
            elif pa.types.is_list(column.type):
                sizes += 8 * pc.list_value_length(column).fill_null(
                    0
                ).to_numpy().astype(np.int64)
        for start, end in pairwise(
            find_run_offsets(sizes_to_offsets(sizes)[:-1] // max_bytes)
        ):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` for a function that yields plain lists of columns, which are cast to the schema."""
    ship_package(df.sparkSession)
    declared = StructType.fromDDL(schema)
    layout = to_arrow_schema(declared)

    def typed(column: Sequence, kind: pa.DataType) -> pa.Array:
        return (
            column.cast(kind)
            if isinstance(column, pa.Array)
            else pa.array(column, kind)
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in compute(batches):
            yield pa.record_batch(
                list(map(typed, columns, layout.types)), schema=layout
            )

    return df.mapInArrow(run, declared)


def map_slices(
    df: DataFrame, compute: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """The columns that ``compute`` makes of each bounded slice of the rows."""
    return map_batches(df, lambda batches: map(compute, slice_batches(batches)), schema)


def running_sums(values: Column) -> Column:
    """The running sums of an array of integers, by adding shifted copies so that a long array isn't quadratic."""

    def add_shifted(sums: Column, level: Column) -> Column:
        shift = F.pow(lit(2), level).cast("int")
        return transform(
            sums,
            lambda value, index: value + coalesce(get(sums, index - shift), lit(0)),
        )

    levels = sequence(lit(0), log2(greatest(size(values), lit(1))).cast("int"))
    return aggregate(levels, values, add_shifted)
