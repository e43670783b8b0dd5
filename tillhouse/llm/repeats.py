"""Exact substring deduplication: remove passages that also occur in an earlier document (after Lee et al., 2022)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    inline,
    least,
    length,
    lit,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.anchors import find_shared_regions
from tillhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    flatten_binary_array,
    find_overlap_group_offsets,
    offsets_to_row_indices,
)
from tillhouse.llm.frames import content_digest, document_key, map_slices
from tillhouse.llm.packets import freeing_shuffles
from tillhouse.llm.prefix_doubling import (
    MAX_STRING_BYTES,
    SEED_BYTES,
    find_repeated_spans,
)
from tillhouse.operators.relational import get_parallelism, skew_join
from tillhouse.sources.workspace import ScratchTables


def _extract_excerpts(
    texts: DataFrame, regions: DataFrame, min_bytes: int
) -> DataFrame:
    """Extract each region's ``data`` and ``start``. Long regions become chunks overlapping by ``min_bytes - 1``."""
    texts_with_regions = skew_join(texts, regions, "text_id")
    stride = lit(MAX_STRING_BYTES - min_bytes + 1)

    def split_region(region: Column) -> Column:
        def extract_chunk(start: Column) -> Column:
            data = substring(
                "data", start + 1, least(region["end"] - start, lit(MAX_STRING_BYTES))
            )
            return struct(
                start.alias("start"),
                data.alias("data"),
                region["likeness"].alias("likeness"),
            )

        return transform(
            sequence(region["start"], region["end"] - min_bytes, stride), extract_chunk
        )

    chunks = texts_with_regions.select(
        "key", inline(flatten(transform("regions", split_region)))
    )
    # On a ``text_id`` hash collision, each text also gets the other's regions, which may be out of bounds.
    return chunks.withColumns(
        {"digest": content_digest("data"), "size": length("data")}
    ).filter(f"size >= {min_bytes}")


def _deduplicate_excerpts(excerpts: DataFrame) -> DataFrame:
    """Deduplicate excerpts, set ``holder`` to the smallest document ID, and cluster similar excerpts together."""
    # ``likeness`` is a minimum, so it is lower for longer excerpts. Hash it to avoid skewing the range partitions.
    deduplicated = excerpts.groupBy("digest", "data").agg(
        F.min("key.doc_id").alias("holder"),
        xxhash64(F.min("likeness")).alias("likeness"),
    )
    sort_keys = ["likeness", "digest"]
    return deduplicated.repartitionByRange(
        get_parallelism(excerpts.sparkSession), *sort_keys
    ).sortWithinPartitions(*sort_keys)


def _collect_spans_per_text(
    excerpts: DataFrame, repeated_spans: DataFrame
) -> DataFrame:
    """Collect the spans to remove: an excerpt's repeated spans in its first document, and all of it in later ones."""
    holders = (
        excerpts.groupBy("digest")
        .agg(F.min("key.doc_id").alias("holder"))
        .join(repeated_spans, "digest", "left")
    )
    joined = skew_join(
        excerpts.select("key", "start", "size", "digest"), holders, "digest"
    )
    full_span = array(struct(lit(0).alias("start"), col("size").alias("end")))
    span = explode(
        when(col("key.doc_id") > col("holder"), full_span).otherwise(col("spans"))
    ).alias("span")
    absolute_span = struct(
        *(
            (col("start") + col("span")[field]).alias(field)
            for field in ("start", "end")
        )
    )
    return (
        joined.select("key", "start", span)
        .groupBy("key")
        .agg(collect_set(absolute_span).alias("spans"))
    )


def _remove_spans(batch: pa.RecordBatch) -> list:
    data, offsets = flatten_binary_array(batch["data"])
    spans, rows = batch["spans"].flatten(), offsets_to_row_indices(
        batch["spans"].offsets.to_numpy()
    )
    starts, ends = (
        np.sort(rows << 32 | spans.field(field).to_numpy())
        for field in ("start", "end")
    )
    group_offsets = find_overlap_group_offsets(starts, ends)
    (rows, starts), ends = (
        np.divmod(starts[group_offsets[:-1]], 2**32),
        ends[group_offsets[1:] - 1] % 2**32,
    )
    boundaries = np.concatenate(
        [
            [0],
            np.column_stack([starts, ends]).ravel() + offsets[rows].repeat(2),
            [len(data)],
        ]
    )
    remaining = data[
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]
    span_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
    return [
        batch["doc_id"],
        np.diff(offsets),
        to_list_array(to_struct_array(start=starts, end=ends), span_offsets),
        to_binary_array(
            remaining, offsets - sizes_to_offsets(ends - starts)[span_offsets]
        ),
    ]


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, n_shares: int = 3
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_bytes``, the maximal byte ranges ``removed``, and the ``remaining`` bytes.

    A byte is removed if it lies in a window of ``min_bytes`` bytes that also occurs in a document with a smaller ID.
    Matching uses the original texts, so the first document with a passage keeps every occurrence of it. Rows with
    the same ID are not deduplicated against each other, and rows with a null ID are excluded from matching. A span
    can split a multibyte character, so the remaining bytes may not be valid UTF-8. For ``n_shares``, see
    ``find_repeated_spans``.
    """
    if not 2 * SEED_BYTES <= min_bytes <= MAX_STRING_BYTES // 2:
        raise ValueError(
            f"min_bytes must be from {2 * SEED_BYTES} to {MAX_STRING_BYTES // 2}"
        )
    texts = docs.select(
        document_key(), coalesce("text", lit("")).cast("binary").alias("data")
    )
    texts_with_id = texts.filter(col("key.doc_id").isNotNull()).withColumn(
        "text_id", xxhash64("key")
    )
    scratch = ScratchTables(docs.sparkSession)
    with freeing_shuffles(docs.sparkSession):
        regions = scratch.keep("regions", find_shared_regions(texts_with_id, min_bytes))
        excerpts = scratch.keep(
            "excerpts", _extract_excerpts(texts_with_id, regions, min_bytes)
        )
        repeated_spans = find_repeated_spans(
            _deduplicate_excerpts(excerpts), min_bytes, n_shares
        )
        spans = scratch.keep("spans", _collect_spans_per_text(excerpts, repeated_spans))
    scratch.discard("regions", "excerpts")
    texts_with_spans = skew_join(texts, spans, "key", "left")
    texts_with_spans = texts_with_spans.select(
        "key.doc_id", "data", coalesce("spans", array()).alias("spans")
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: int, end: int>>, remaining binary"
    return map_slices(texts_with_spans, _remove_spans, schema)
