"""Prune text that cannot contain a duplicate substring, so that only candidate regions need suffix sorting.

Each window selects an anchor substring based only on its content, so identical windows select identical anchors. A
window whose anchor appears in no other text is therefore unique. With mod-minimizer sampling (Groot Koerkamp and
Pibiri, 2024), adjacent windows usually select the same anchor, so far fewer anchors than windows are shuffled. Hash
collisions can cause false positives but never false negatives.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    to_struct_array,
    sliding_uint64,
    flatten_binary_array,
    find_overlap_group_offsets,
    offsets_to_row_indices,
    find_run_offsets,
    mix64,
)
from tillhouse.llm.frames import map_batches, slice_batches
from tillhouse.llm.packets import (
    PACKET_SCHEMA,
    choose_bucket_count,
    hash_to_bucket,
    exchange,
    pack,
    to_records,
)

# A run of consecutive windows in one text with the same anchor. ``shared`` flags anchors already known to be shared.
_RUN_DTYPE = np.dtype(
    [
        ("text", "<i8"),
        ("shared", "?"),
        ("windows", "u1"),
        ("start", "<i4"),
        ("anchor", "<u4"),
    ]
)
_GRAM_BYTES = 6
_STRIDES_PER_WINDOW = 3
_SLICE_BYTES = 2**17
_SLICES_PER_GROUP = 48
# Treat an anchor this frequent as shared even within a single text, as its runs would otherwise skew one bucket.
_FREQUENT_ANCHOR_THRESHOLD = 64


def _stride(window_size: int) -> int:
    return min((window_size - _GRAM_BYTES + 1) // _STRIDES_PER_WINDOW, 255)


def _find_minimizers(
    packed_bytes: np.ndarray, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group sliding windows of ``span`` n-grams by minimizer. Returns the run offsets and minimizer positions."""
    min_hashes = (packed_bytes << 64 - 8 * _GRAM_BYTES) * GOLDEN_GAMMA
    min_hashes &= np.uint64(0xFFFFFFFF00000000)
    min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
    width = 1
    while width < span:
        step = min(width, span - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    run_offsets = find_run_offsets(min_hashes)
    return run_offsets, (min_hashes[run_offsets[:-1]] & 0xFFFFFFFF).view(np.int64)


def find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, ...]:
    """Group windows into runs with the same anchor. Returns each run's row, start, window count and anchor hash."""
    stride = _stride(window_size)
    packed_bytes = sliding_uint64(data)
    run_offsets, minimizer_positions = _find_minimizers(
        packed_bytes, _STRIDES_PER_WINDOW * stride
    )
    # An anchor starts within its window's first stride, a whole number of strides before the minimizer.
    anchors = (
        minimizer_positions[:, None] - stride * np.arange(_STRIDES_PER_WINDOW)[::-1]
    )
    starts, ends = np.maximum(anchors - stride + 1, run_offsets[:-1, None]), np.minimum(
        anchors + 1, run_offsets[1:, None]
    )
    anchors, starts, ends = (
        values[starts < ends] for values in (anchors, starts, ends)
    )
    rows = np.searchsorted(offsets, anchors, "right") - 1
    starts, ends = np.maximum(starts, offsets[rows]), np.minimum(
        ends, offsets[rows + 1] - window_size + 1
    )
    anchors, starts, ends, rows = (
        values[starts < ends] for values in (anchors, starts, ends, rows)
    )
    last_offset = window_size - stride + 1 - 8
    hashes = packed_bytes[anchors + last_offset]
    for byte_offset in range(0, last_offset, 8):
        hashes = mix64(hashes) + packed_bytes[anchors + byte_offset]
    return rows, starts - offsets[rows], ends - starts, mix64(hashes)


def _deduplicate_texts(batch: pa.RecordBatch) -> pa.RecordBatch:
    _, first_indices = np.unique(batch["text_id"].to_numpy(), return_index=True)
    return batch if len(first_indices) == len(batch) else batch.take(first_indices)


def _find_shared_runs(runs: np.ndarray) -> np.ndarray:
    """Return the indices of runs with a shared anchor, sorted by anchor."""
    sort_keys = np.sort(
        runs["anchor"].astype(np.uint64) << 32 | np.arange(len(runs), dtype=np.uint64)
    )
    order = (sort_keys & 0xFFFFFFFF).view(np.int64)
    group_offsets = find_run_offsets(sort_keys >> 32)
    text_ids = runs["text"][order]
    group_ids = offsets_to_row_indices(group_offsets)
    has_match = runs["shared"][order] | (
        text_ids != text_ids[group_offsets[:-1]][group_ids]
    )
    is_shared = np.diff(group_offsets) >= _FREQUENT_ANCHOR_THRESHOLD
    is_shared[group_ids[has_match]] = True
    return order[is_shared[group_ids]]


def _merge_runs_into_regions(runs: np.ndarray, window_size: int) -> Iterator[list]:
    """Merge each text's adjacent runs into byte ranges."""
    text_ids, text_indices = np.unique(runs["text"], return_inverse=True)
    order = np.argsort(text_indices << 32 | runs["start"])
    runs = runs.take(order)
    text_indices = text_indices[order]
    starts = text_indices << 32 | runs["start"]
    region_offsets = find_overlap_group_offsets(starts, starts + runs["windows"])
    first_runs = runs.take(region_offsets[:-1])
    last_runs = runs.take(region_offsets[1:] - 1)
    regions = to_struct_array(
        start=first_runs["start"],
        end=last_runs["start"] + last_runs["windows"] + (window_size - 1),
        likeness=np.minimum.reduceat(runs["anchor"], region_offsets[:-1]),
    )
    yield [
        text_ids,
        to_list_array(regions, find_run_offsets(text_indices[region_offsets[:-1]])),
    ]


def find_shared_regions(texts: DataFrame, window_size: int) -> DataFrame:
    """For each ``text_id``, find ranges of ``data`` covering every ``window_size``-byte substring shared between texts.

    Each entry in ``regions`` has a ``start``, an ``end`` and a ``likeness``, a MinHash of its anchors that similar
    regions tend to share. Texts with no regions are omitted. Rows with the same ``text_id`` must have the same data.
    """
    n_bytes = texts.agg(F.sum(length("data"))).first()[0] or 0
    n_buckets = choose_bucket_count(
        texts.sparkSession, 1.5 * n_bytes / _stride(window_size)
    )

    def extract_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        rows, starts, window_counts, hashes = find_anchored_runs(
            *flatten_binary_array(batch["data"]), window_size
        )
        is_shared = np.zeros(len(rows), bool)
        return (
            to_records(
                _RUN_DTYPE,
                batch["text_id"].to_numpy()[rows],
                is_shared,
                window_counts,
                starts,
                hashes,
            ),
            hashes,
        )

    def partition_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Bucket runs by anchor. For anchors already shared within the task, rehash all but one run to avoid skew."""
        run_batches = map(
            extract_runs, slice_batches(map(_deduplicate_texts, batches), _SLICE_BYTES)
        )
        while group := list(islice(run_batches, _SLICES_PER_GROUP)):
            runs, hashes = map(np.concatenate, zip(*group))
            shared_indices = _find_shared_runs(runs)
            runs["shared"][shared_indices] = True
            duplicates = shared_indices[1:][
                hashes[shared_indices[1:]] == hashes[shared_indices[:-1]]
            ]
            hashes[duplicates] = mix64(
                (runs["text"][duplicates] + (duplicates >> 10)).view(np.uint64)
            )
            yield pack(runs, hash_to_bucket(hashes, n_buckets))

    def emit_shared_runs(runs: np.ndarray) -> Iterator[list]:
        shared_runs = runs.take(np.sort(_find_shared_runs(runs)))
        yield pack(
            shared_runs,
            hash_to_bucket(mix64(shared_runs["text"].astype(np.uint64)), n_buckets),
        )

    # A run's bucket depends on the neighbouring rows, so sort the input to keep task retries deterministic.
    run_packets = map_batches(
        texts.select("text_id", "data").sortWithinPartitions("text_id"),
        partition_runs,
        PACKET_SCHEMA,
    )
    shared_packets = exchange(
        run_packets, n_buckets, _RUN_DTYPE, emit_shared_runs, PACKET_SCHEMA
    )
    schema = "text_id long, regions array<struct<start: int, end: int, likeness: long>>"
    return exchange(
        shared_packets,
        n_buckets,
        _RUN_DTYPE,
        lambda runs: _merge_runs_into_regions(runs, window_size),
        schema,
    )
