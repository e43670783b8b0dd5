"""Detect benchmark contamination in training text, tolerating a few word substitutions.

A spaced seed hashes the words where its mask is 1 and ignores those where it is 0 (Ma, Tromp and Li, 2002). Corpus
seeds are joined to benchmark seeds, and each hit is verified by comparing the surrounding words. The corpus itself
is never shuffled: a size-bounded Bloom filter prunes seeds map-side, so only likely hits reach the join.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, shiftright, struct

from tillhouse.llm.arrays import GOLDEN_GAMMA, to_list_array, flatten_list_array, mix64
from tillhouse.llm.frames import (
    document_key,
    map_slices,
    sanitized_text,
    exclude_documents,
)
from tillhouse.llm.words import split_normalized_words
from tillhouse.operators.relational import skew_join
from tillhouse.sources.workspace import stage

# The Bloom filter grows with the benchmark up to 32 MiB. Beyond that, the only cost is more false positives to join.
_MAX_ADDRESS_BITS = 28
_FILTER_BITS_PER_SEED = 256
_PADDING_WORD = 0
_ALIGNMENT_COLUMNS = ["key", "item_id", "shift"]
_BLOOM_MULTIPLIERS = mix64(np.arange(1, 5, dtype=np.uint64)) | np.uint64(1)


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seed masks and the size of the ``window`` of aligned words used to verify a hit.

    The default masks are guaranteed to match a 16-word window with up to three substitutions.
    """

    masks: tuple[str, ...] = ("11101011", "11001000111")
    window: int = 16

    def __post_init__(self) -> None:
        if not self.masks or any(
            set(mask) - {"0", "1"} or mask[:1] + mask[-1:] != "11"
            for mask in self.masks
        ):
            raise ValueError(
                "masks consist of zeros and ones, and start and end with a one"
            )
        if not max(map(len, self.masks)) <= self.window <= 26:
            raise ValueError("the window must hold every mask, and at most 26 words")

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a hit within its window."""
        return self.window - min(map(len, self.masks))

    def tolerance(self, length: int) -> int:
        """Return the maximum substitutions in ``length`` words that still guarantee a hit, or -1 if no mask fits."""
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(length - len(mask) + 1)
        ]
        position_bits = [1 << position for position in range(length)]

        def can_miss(n_substitutions: int) -> bool:
            return any(
                all(seed & sum(bits) for seed in shifted_masks)
                for bits in combinations(position_bits, n_substitutions)
            )

        return next(filter(can_miss, count())) - 1


def _bloom_bit_indices(
    hashes: np.ndarray, multiplier: np.uint64, address_bits: int
) -> np.ndarray:
    return (hashes * multiplier >> 64 - address_bits).view(np.int64)


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    address_bits = min(
        (_FILTER_BITS_PER_SEED * max(seeds.count(), 1)).bit_length(), _MAX_ADDRESS_BITS
    )

    def compute_bit_indices(batch: pa.RecordBatch) -> list:
        hashes = batch["seed"].to_numpy().view(np.uint64)
        return [
            np.concatenate(
                [
                    _bloom_bit_indices(hashes, multiplier, address_bits)
                    for multiplier in _BLOOM_MULTIPLIERS
                ]
            )
        ]

    set_bits = map_slices(seeds.select("seed"), compute_bit_indices, "address long")
    blocks = set_bits.groupBy(shiftright("address", 6)).agg(
        expr("bit_or(shiftleft(1L, int(address & 63)))")
    )
    block_indices, bits = (column.to_numpy() for column in blocks.toArrow().columns)
    bitmap = np.zeros(2 ** (address_bits - 6), "<i8")
    bitmap[block_indices] = bits
    return bitmap.view(np.uint8)


def _probe_bloom_filter(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that might be in the Bloom filter."""
    candidate_indices = np.arange(len(hashes))
    for multiplier in _BLOOM_MULTIPLIERS:
        bit_indices = _bloom_bit_indices(
            hashes, multiplier, len(bitmap).bit_length() + 2
        )
        hits = np.flatnonzero(
            bitmap[bit_indices >> 3] >> (bit_indices.astype(np.uint8) & 7) & 1
        )
        candidate_indices = candidate_indices[hits]
        hashes = hashes[hits]
    return candidate_indices


def _extract_seeds(
    texts: DataFrame, seed_config: SpacedSeeds, bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Return each ``seed`` passing the filter, with its ``start``, ``context`` and its text's ``key`` and ``n_words``."""

    def apply_masks(batch: pa.RecordBatch) -> list:
        words = split_normalized_words(batch["text"])
        n_words = len(words.codes)
        word_hashes = np.concatenate(
            [words.hashes(), np.zeros(seed_config.window, np.uint64)]
        )
        seeds_per_mask = []
        for mask_index, mask in enumerate(seed_config.masks):
            selected_hashes = (
                word_hashes[offset : offset + n_words]
                for offset, bit in enumerate(mask)
                if bit == "1"
            )
            hashes = reduce(
                lambda acc, x: acc * GOLDEN_GAMMA + x, selected_hashes
            ) + np.uint64(mask_index)
            starts = (
                np.arange(n_words)
                if bloom_filter is None
                else _probe_bloom_filter(hashes, bloom_filter.value)
            )
            rows = np.searchsorted(words.bounds, starts, "right") - 1
            in_bounds = starts + len(mask) <= words.bounds[rows + 1]
            seeds_per_mask.append(
                (hashes[starts[in_bounds]], starts[in_bounds], rows[in_bounds])
            )
        hashes, starts, rows = map(np.concatenate, zip(*seeds_per_mask))
        row_starts = words.bounds[rows]
        row_ends = words.bounds[rows + 1]
        context_indices = starts[:, None] + np.arange(
            -seed_config.lead, seed_config.window
        )
        out_of_bounds = (context_indices < row_starts[:, None]) | (
            context_indices >= row_ends[:, None]
        )
        context_hashes = np.where(
            out_of_bounds, _PADDING_WORD, word_hashes[context_indices].view(np.int64)
        ).ravel()
        contexts = to_list_array(
            context_hashes, np.arange(len(starts) + 1) * context_indices.shape[1]
        )
        return [
            hashes.view(np.int64),
            batch["key"].take(rows),
            row_ends - row_starts,
            starts - row_starts,
            contexts,
        ]

    key_type = texts.schema["key"].dataType.simpleString()
    return map_slices(
        texts,
        apply_masks,
        f"seed long, key {key_type}, n_words int, start int, context array<long>",
    )


def _verify_hits(hits: DataFrame, seed_config: SpacedSeeds) -> DataFrame:
    """Keep hits in a window with enough matching words, returning the first and last match and the match count."""
    min_matches = np.array(
        [
            length - seed_config.tolerance(length)
            for length in range(seed_config.window + 1)
        ]
    )

    def verify_batch(batch: pa.RecordBatch) -> list:
        doc_words, item_words = (
            flatten_list_array(batch[name])[0].reshape(len(batch), -1)
            for name in ("context", "item_context")
        )
        windows = sliding_window_view(
            (doc_words == item_words) & (doc_words != _PADDING_WORD),
            seed_config.window,
            axis=1,
        )
        match_counts = windows.sum(axis=2)
        accepted = (
            match_counts
            >= min_matches[
                np.minimum(batch["n_words"].to_numpy(), seed_config.window), None
            ]
        )
        is_match = np.zeros(doc_words.shape, bool)
        for start in range(seed_config.lead + 1):
            is_match[:, start : start + seed_config.window] |= (
                windows[:, start] & accepted[:, start, None]
            )
        context_starts = batch["start"].to_numpy() - seed_config.lead
        is_verified = accepted.any(axis=1)
        endpoints = context_starts + is_match.argmax(
            axis=1
        ), context_starts + is_match.cumsum(axis=1).argmax(axis=1)
        alignment = batch.select(_ALIGNMENT_COLUMNS).filter(is_verified).columns
        return [
            *alignment,
            *(metric[is_verified] for metric in (*endpoints, match_counts.max(axis=1))),
        ]

    metrics_schema = "first_word int, last_word int, n_matches int"
    return map_slices(
        hits,
        verify_batch,
        f"{hits.select(*_ALIGNMENT_COLUMNS).schema.toNullable().toDDL()}, {metrics_schema}",
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seed_config: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per alignment at which a document overlaps a benchmark item (``item_id``, ``text``).

    An overlap is a window whose substitution count is within the masks' tolerance, so there are no false negatives.
    Items shorter than the window are compared in full, and items shorter than every mask never match. Case and
    punctuation are ignored. Returns the document's ``key``, the ``item_id``, the ``shift`` from item to document
    word positions, the matching ``first_word`` and ``last_word`` positions, and the best window's ``n_matches``.
    """
    item_seeds = stage(
        _extract_seeds(
            benchmark.select(col("item_id").alias("key"), sanitized_text()).distinct(),
            seed_config,
        )
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds)
    )
    candidates = _extract_seeds(
        docs.select(document_key(), sanitized_text()), seed_config, bloom_filter
    ).drop("n_words")
    hits = skew_join(
        candidates,
        item_seeds.toDF("seed", "item_id", "n_words", "item_start", "item_context"),
        "seed",
    )
    verified = _verify_hits(
        hits.withColumn("shift", col("start") - col("item_start")), seed_config
    )
    agg_funcs = {"first_word": F.min, "last_word": F.max, "n_matches": F.max}
    return verified.groupBy(*_ALIGNMENT_COLUMNS).agg(
        *(func(name).alias(name) for name, func in agg_funcs.items())
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seed_config: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return each ``doc_id`` with ``contaminated``, ``n_overlaps``, and its longest overlap's item and word range.

    Ties are broken by lowest item id, then by earliest position.
    """
    sort_key = struct(
        (col("first_word") - col("last_word")).alias("order"),
        "item_id",
        "first_word",
        "last_word",
    )
    overlaps = find_overlaps(docs, benchmark, seed_config)
    overlap_stats = overlaps.groupBy("key").agg(
        F.count("*").alias("n_overlaps"), F.min(sort_key).alias("longest")
    )
    return skew_join(docs.select(document_key()), overlap_stats, "key", "left").select(
        "key.doc_id",
        col("n_overlaps").isNotNull().alias("contaminated"),
        coalesce("n_overlaps", lit(0)).alias("n_overlaps"),
        "longest.item_id",
        "longest.first_word",
        "longest.last_word",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seed_config: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop documents that overlap any benchmark item."""
    return exclude_documents(docs, find_overlaps(docs, benchmark, seed_config))
