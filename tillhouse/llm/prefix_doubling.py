"""Distributed prefix doubling (Manber and Myers, 1993), with unique suffixes discarded (Dementiev et al., 2008).

The initial rank of each position is its first eight bytes. Each iteration pairs that rank with the rank at a growing
offset, sorts the pairs across the cluster and reranks them, doubling the prefix length that a rank represents.
Positions with a unique pair are discarded. The loop ends when none remain or the prefixes reach the target length.

Finding repeats only requires equality, so pairs are sorted by hash, which partitions them evenly without sampling.
The new rank is the minimum position with the same pair. Pairs are always compared in full to handle hash collisions.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    sliding_uint64,
    flatten_binary_array,
    find_overlap_group_offsets,
    ranges,
    find_run_offsets,
    mix64,
)
from tillhouse.llm.frames import map_batches, slice_batches
from tillhouse.llm.packets import (
    PACKET_SCHEMA,
    RECORDS_PER_BUCKET,
    choose_bucket_count,
    hash_to_bucket,
    exchange,
    pack,
    pack_batched,
    to_records,
)
from tillhouse.operators.relational import union_all
from tillhouse.sources.readers import create_local_df
from tillhouse.sources.workspace import ScratchTables

SEED_BYTES = 8
BLOCK_BYTES = 2**18
MAX_STRING_BYTES = 2**17
# A position stores the block ID in its high bits and the index within the block in its low bits.
_INDEX_BITS = 19
_BLOCK_NUMBER_BITS = 20
_PAIR_FIELDS = [("position", "<i8"), ("left", "<u8"), ("right", "<u8")]
_RESULT_DTYPE = np.dtype([("position", "<i8"), ("link", "<i8")])


@dataclass(frozen=True)
class _DoublingStep:
    """A step that extends ranked prefixes from ``known`` to ``length`` bytes.

    The last step finds the minimum ``holder`` per pair instead of a new rank.
    """

    known: int
    length: int
    is_last: bool

    @property
    def layout(self) -> np.dtype:
        """The dtype of a pair record. Its last field is the one to minimize over equal pairs."""
        return np.dtype(
            [*_PAIR_FIELDS, ("holder", "<i8")] if self.is_last else _PAIR_FIELDS[::-1]
        )


def _compress(values: np.ndarray) -> bytes:
    return zstandard.compress(values.astype("<i8", copy=False).data, 1)


def _decompress(compressed: pa.Scalar) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(compressed.as_buffer()), "<i8")


def _pair_hashes(left: np.ndarray, right: np.ndarray, attempt: int = 0) -> np.ndarray:
    hashes = mix64(left + np.uint64(attempt)) if attempt else left * GOLDEN_GAMMA
    hashes ^= hashes >> 29
    hashes += right
    hashes *= GOLDEN_GAMMA
    hashes ^= hashes >> 32
    hashes *= GOLDEN_GAMMA
    return hashes


def find_first_occurrences(
    left: np.ndarray, right: np.ndarray, attempt: int = 1
) -> np.ndarray:
    """Return the index of each pair's first occurrence. Hash collisions are retried with a different seed."""
    bits = len(left).bit_length()
    keys = np.sort(
        _pair_hashes(left, right, attempt) >> bits << bits
        | np.arange(len(left), dtype=np.uint64)
    )
    order = (keys & (1 << bits) - 1).view(np.int64)
    run_offsets = find_run_offsets(keys >> bits)
    first = np.empty(len(left), np.int64)
    first[order] = np.repeat(order[run_offsets[:-1]], np.diff(run_offsets))
    collisions = np.flatnonzero((left[first] != left) | (right[first] != right))
    if len(collisions):
        first[collisions] = collisions[
            find_first_occurrences(left[collisions], right[collisions], attempt + 1)
        ]
    return first


def _min_per_group(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    group_min = values.copy()
    np.minimum.at(group_min, first, values)
    return group_min[first]


def _is_duplicated(first: np.ndarray) -> np.ndarray:
    is_duplicate = first != np.arange(len(first))
    is_duplicate[first[is_duplicate]] = True
    return is_duplicate


class _Block:
    """A block of concatenated strings, with the rank pairs of its active positions for one step.

    Ranks are delta-encoded as links: 0 for a discarded position, otherwise ``position - rank + 1``.
    The delta is constant within a repeated span, so links compress far better than ranks.
    """

    def __init__(self, row: pa.StructScalar, step: _DoublingStep) -> None:
        self.row = row
        self.base = row["block"].as_py() << _INDEX_BITS
        self.bounds = sizes_to_offsets(row["sizes"].values.to_numpy())
        offset = step.length - step.known
        is_active = np.ones(self.bounds[-1], bool)
        is_active[
            ranges(
                self.bounds[1:] - step.length + 1,
                np.full(len(self.bounds) - 1, step.length - 1),
            )
        ] = False
        if step.known == SEED_BYTES:
            ranks = sliding_uint64(np.frombuffer(row["ranks"].as_buffer(), np.uint8))
        else:
            links = _decompress(row["ranks"])
            ranks = (np.arange(self.base + 1, self.base + 1 + len(links)) - links).view(
                np.uint64
            )
            is_active[:-offset] &= (links[:-offset] != 0) & (links[offset:] != 0)
        self.indices = np.flatnonzero(is_active)
        self.left, self.right = ranks[self.indices], ranks[offset:][self.indices]

    def holders(self, indices: np.ndarray) -> np.ndarray:
        """Return the ``holder`` of the string containing each index."""
        return np.repeat(self.row["holders"].values.to_numpy(), np.diff(self.bounds))[
            indices
        ]

    def answered_links(self, first: np.ndarray) -> np.ndarray:
        """Return the link that the global sort assigned to each pair's first occurrence in this block, or 0."""
        links = np.zeros(self.bounds[-1], np.int64)
        for compressed in self.row["answers"].values or []:
            deltas, values = _decompress(compressed).reshape(2, -1)
            links[np.cumsum(deltas)] = values
        return links[self.indices[first]]


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], step: _DoublingStep
) -> Iterator[_Block]:
    return (_Block(row, step) for batch in batches for row in batch.to_struct_array())


def _map_blocks(
    blocks: DataFrame, step: _DoublingStep, func: Callable[[_Block], list], schema: str
) -> DataFrame:
    return map_batches(
        blocks, lambda batches: map(func, _iter_blocks(batches, step)), schema
    )


def _build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for block_id, batch in enumerate(
        slice_batches(batches, BLOCK_BYTES),
        TaskContext.get().partitionId() << _BLOCK_NUMBER_BITS,
    ):
        data, offsets = flatten_binary_array(batch["data"])
        list_columns = (
            to_list_array(values, [0, len(batch)])
            for values in (batch["digest"], batch["holder"], np.diff(offsets))
        )
        yield [[block_id], *list_columns, [data.tobytes()], [len(data)]]


def _sort_share(
    blocks: DataFrame, step: _DoublingStep, share: int, n_shares: int, n_pairs: float
) -> DataFrame:
    """Sort one shard of the pairs and return, per ``block``, the results (``answers``) for cross-block duplicates.

    Each block deduplicates its pairs before the shuffle, so even the most frequent pair causes little skew.
    """
    n_buckets = choose_bucket_count(blocks.sparkSession, n_pairs)
    # Every sort bucket writes to every result bucket. Grouping results is cheap, so use only as many as the volume needs.
    n_result_buckets = min(n_buckets, math.ceil(4 * n_pairs / RECORDS_PER_BUCKET))

    def deduplicate_pairs(block: _Block) -> tuple[np.ndarray, np.ndarray]:
        buckets = (
            hash_to_bucket(_pair_hashes(block.left, block.right), n_shares * n_buckets)
            - share * n_buckets
        )
        selected = np.flatnonzero(buckets.view(np.uint64) < n_buckets)
        fields = {
            "position": block.base + block.indices[selected],
            "left": block.left[selected],
            "right": block.right[selected],
        }
        first = find_first_occurrences(fields["left"], fields["right"])
        if step.is_last:
            fields["holder"] = _min_per_group(
                block.holders(block.indices[selected]), first
            )
        distinct = np.flatnonzero(first == np.arange(len(first)))
        pairs = to_records(
            step.layout, *(fields[name][distinct] for name in step.layout.names)
        )
        return pairs, buckets[selected[distinct]]

    def rank_pairs(pairs: np.ndarray) -> Iterator[list]:
        first = find_first_occurrences(pairs["left"].copy(), pairs["right"].copy())
        values = pairs[step.layout.names[-1]].copy()
        group_min = _min_per_group(values, first)
        duplicates = np.flatnonzero(
            group_min < values if step.is_last else _is_duplicated(first)
        )
        links = (
            np.ones(len(duplicates))
            if step.is_last
            else values[duplicates] - group_min[duplicates] + 1
        )
        positions = pairs["position"][duplicates]
        result_buckets = hash_to_bucket(
            mix64((positions >> _INDEX_BITS).view(np.uint64)), n_result_buckets
        )
        yield pack(to_records(_RESULT_DTYPE, positions, links), result_buckets)

    def group_by_block(results: np.ndarray) -> Iterator[list]:
        results = results.take(np.argsort(results["position"]))
        block_ids, indices = np.divmod(results["position"], 1 << _INDEX_BITS)
        for start, end in pairwise(find_run_offsets(block_ids)):
            deltas = np.diff(indices[start:end], prepend=0)
            yield [
                [block_ids[start]],
                [_compress(np.concatenate([deltas, results["link"][start:end]]))],
            ]

    packets = map_batches(
        blocks,
        lambda batches: pack_batched(
            map(deduplicate_pairs, _iter_blocks(batches, step))
        ),
        PACKET_SCHEMA,
    )
    ranked = exchange(packets, n_buckets, step.layout, rank_pairs, PACKET_SCHEMA)
    return exchange(
        ranked,
        n_result_buckets,
        _RESULT_DTYPE,
        group_by_block,
        "block long, answers binary",
    )


def _rerank(block: _Block) -> list:
    first = find_first_occurrences(block.left, block.right)
    global_links = block.answered_links(first)
    links = np.zeros(block.bounds[-1], np.int64)
    is_active = (global_links != 0) | _is_duplicated(first)
    links[block.indices] = is_active * (
        block.indices - block.indices[first] + np.maximum(global_links, 1)
    )
    passthrough_columns = (
        pa.repeat(block.row[name], 1)
        for name in ("block", "digests", "holders", "sizes")
    )
    return [*passthrough_columns, [_compress(links)], [is_active.sum()]]


def _extract_spans(block: _Block, length: int) -> list:
    first = find_first_occurrences(block.left, block.right)
    holders = block.holders(block.indices)
    starts = block.indices[
        (block.answered_links(first) != 0) | (_min_per_group(holders, first) < holders)
    ]
    # Merge only overlapping windows, not adjacent ones, so that spans never cross string boundaries.
    group_offsets = find_overlap_group_offsets(starts, starts + length - 1)
    starts, ends = starts[group_offsets[:-1]], starts[group_offsets[1:] - 1] + length
    span_offsets = np.searchsorted(starts, block.bounds)
    string_starts = np.repeat(block.bounds[:-1], np.diff(span_offsets))
    spans = to_list_array(
        to_struct_array(start=starts - string_starts, end=ends - string_starts),
        span_offsets,
    )
    return [block.row["digests"].values, spans]


def find_repeated_spans(
    strings: DataFrame, length: int, n_shares: int = 3
) -> DataFrame:
    """Return, per ``digest``, the ``spans`` covered by ``length``-byte windows that also occur in an earlier string.

    A string is earlier if its ``holder`` (owning document ID) is smaller. Each string's ``data`` must be between
    ``length`` and ``MAX_STRING_BYTES`` bytes long. Strings without spans may be omitted. Clustering similar rows
    reduces the number of pairs shuffled. Each step sorts its pairs in ``n_shares`` sequential shards, which lowers
    peak disk usage without affecting the result.
    """
    scratch = ScratchTables(strings.sparkSession)
    prefix_length = SEED_BYTES
    schema = "block long, digests array<binary>, holders array<long>, sizes array<int>, ranks binary, n_active long"
    result_schema = "digest binary, spans array<struct<start: int, end: int>>"
    blocks = scratch.keep("blocks-0", map_batches(strings, _build_blocks, schema))
    for iteration in count(1):
        n_active = blocks.agg(F.sum("n_active")).first()[0]
        if not n_active:
            spans = create_local_df(strings.sparkSession, [], result_schema)
            break
        step = _DoublingStep(
            prefix_length,
            min(2 * prefix_length, length),
            is_last=2 * prefix_length >= length,
        )
        n_pairs = n_active / n_shares
        shards = [
            _sort_share(blocks.drop("digests"), step, shard_id, n_shares, n_pairs)
            for shard_id in range(n_shares)
        ]
        results = union_all(
            scratch.keep(f"answers-{shard_id}", shard)
            for shard_id, shard in enumerate(shards)
        )
        results_by_block = results.groupBy("block").agg(
            collect_list("answers").alias("answers")
        )
        joined = blocks.join(results_by_block, "block", "left")
        if step.is_last:
            spans = scratch.keep(
                "spans",
                _map_blocks(
                    joined, step, partial(_extract_spans, length=length), result_schema
                ),
            )
            break
        blocks, prefix_length = (
            scratch.keep(
                f"blocks-{iteration % 2}", _map_blocks(joined, step, _rerank, schema)
            ),
            step.length,
        )
    scratch.discard(
        "blocks-0", "blocks-1", *(f"answers-{shard_id}" for shard_id in range(n_shares))
    )
    return spans
