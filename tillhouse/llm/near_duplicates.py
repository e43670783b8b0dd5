"""Near-duplicate detection: MinHash LSH finds candidates, and exact Jaccard on full shingle sets verifies them.

Large buckets are never expanded into all pairs. Each member is first compared with a single pivot, which connects
a group of near duplicates in linear time. Only members that are still in different groups need further comparison.
Most of those are pruned by counting the shingles they share with any other group. The rest are compared block by
block within tasks, which emit only enough edges to merge the groups.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm import minhash
from tillhouse.llm.arrays import to_list_array, offsets_to_row_indices, find_run_offsets
from tillhouse.llm.frames import (
    DOCUMENT_KEY_TYPE,
    content_digest,
    document_key,
    map_slices,
    sanitized_text,
)
from tillhouse.llm.packets import freeing_shuffles
from tillhouse.llm.words import TokenizedTexts, split_words
from tillhouse.operators.relational import first_per_key, skew_join
from tillhouse.operators.traversal import connected_components
from tillhouse.sources.workspace import stage

# Target weight per block of texts. A text's weight is its shingle count plus a fixed overhead.
_BLOCK_WEIGHT = 2**17
_TEXT_WEIGHT = 128
_SHINGLES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, Jaccard threshold and LSH settings for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``min_percent`` percent. With the default bands, the false negative rate at the threshold is 5 per million.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 32
    band_width: int = 4
    seed: int = 0

    def reached(
        self, overlap: np.ndarray | Column, total_size: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Check the Jaccard threshold for two sets, given their intersection size and the sum of their sizes."""
        return 100 * overlap >= self.min_percent * (total_size - overlap)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts))


def _build_shingle_sets(
    words: TokenizedTexts, similarity: SimilarityConfig
) -> np.ndarray:
    """Return sorted, distinct integers with the row index in the high 32 bits and a shingle code in the low 32."""
    codes, bounds = words.shingle_codes(similarity.shingle_words)
    packed = np.sort(offsets_to_row_indices(bounds) << 32 | codes)
    return packed[find_run_offsets(packed)[:-1]]


def _compute_lsh_buckets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``key``, text ``digest``, ``n_shingles``, LSH ``buckets`` and a unique ``node`` id."""

    def compute_buckets(batch: pa.RecordBatch) -> list:
        words = _tokenize(batch["text"])
        sizes = np.bincount(
            _build_shingle_sets(words, similarity) >> 32, minlength=len(batch)
        )
        length = similarity.bands * similarity.band_width
        signatures = minhash.compute_signatures(
            *words.shingle_hashes(similarity.shingle_words), length, similarity.seed
        )
        buckets = minhash.compute_band_keys(signatures, similarity.bands).ravel()
        return [
            batch["key"],
            batch["digest"],
            sizes,
            to_list_array(buckets, np.arange(len(batch) + 1) * similarity.bands),
        ]

    texts = docs.select(
        document_key(),
        content_digest(sanitized_text()).alias("digest"),
        sanitized_text(),
    )
    bucketed = map_slices(
        texts,
        compute_buckets,
        f"key {DOCUMENT_KEY_TYPE}, digest binary, n_shingles long, buckets array<long>",
    )
    return stage(bucketed.withColumn("node", monotonically_increasing_id()))


def _size_sort_key(node_col: str, size_col: str) -> Column:
    """Build a sort key that orders texts by shingle count, breaking ties pseudorandomly by node hash."""
    return shiftleft(size_col, 34) + shiftrightunsigned(xxhash64(node_col), 30)


def _crowded_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one node, each with its bucket's ``pivot``.

    The pivot is the smallest text, since texts that share only boilerplate are more similar to it than to each other.
    """
    members = nodes.select("node", "n_shingles", explode("buckets").alias("bucket"))
    smallest_node = min_by("node", _size_sort_key("node", "n_shingles"))
    pivots = (
        members.groupBy("bucket")
        .agg(smallest_node.alias("pivot"), count("*").alias("size"))
        .filter("size > 1")
    )
    return stage(skew_join(members, pivots.drop("size"), "bucket"))


def _fetch_node_texts(
    docs: DataFrame, nodes: DataFrame, candidates: DataFrame
) -> DataFrame:
    keys = nodes.select("node", "key").join(candidates, "node", "left_semi")
    texts = first_per_key(
        docs.select(document_key(), sanitized_text()), ["key"], ["key"]
    )
    return stage(texts.join(keys, "key").drop("key"))


def _confirm(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the node pairs ``(a, b)`` whose exact Jaccard similarity meets the threshold, with the size of ``b``."""

    def verify_pairs(batch: pa.RecordBatch) -> list:
        n_pairs = len(batch)
        shingles = _build_shingle_sets(
            _tokenize(pa.concat_arrays([batch["text_a"], batch["text_b"]])), similarity
        )
        a_shingles, b_shingles = np.bincount(
            shingles >> 32, minlength=2 * n_pairs
        ).reshape(2, n_pairs)
        shingles[a_shingles.sum() :] -= n_pairs << 32
        shingles.sort()
        overlap = np.bincount(
            shingles[1:][shingles[1:] == shingles[:-1]] >> 32, minlength=n_pairs
        )
        is_match = similarity.reached(overlap, a_shingles + b_shingles)
        return [
            *batch.select(["a", "b"]).filter(is_match).columns,
            b_shingles[is_match],
        ]

    text_pairs = pairs.toDF("a", "b").distinct()
    for side in "ab":
        text_pairs = skew_join(
            text_pairs,
            texts.select(col("node").alias(side), col("text").alias(f"text_{side}")),
            side,
        )
    return stage(
        map_slices(text_pairs, verify_pairs, "a long, b long, b_shingles long")
    )


def _assign_pivot_groups(non_pivots: DataFrame, edges: DataFrame) -> DataFrame:
    """Set ``group`` to each node's smallest matching pivot, or to its own id. A group never spans components."""
    pivot_groups = edges.groupBy(col("a").alias("node")).agg(
        min_by("b", _size_sort_key("b", "b_shingles")).alias("group")
    )
    return skew_join(non_pivots, pivot_groups, "node", "left").withColumn(
        "group", coalesce("group", "node")
    )


def _filter_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets with multiple groups, adding the bucket's minimum shingle count as ``least_shingles``."""
    is_mixed = (F.min("group") < F.max("group")).alias("is_mixed")
    buckets = members.groupBy("bucket").agg(
        is_mixed, F.min("n_shingles").alias("least_shingles")
    )
    return stage(
        skew_join(members, buckets.filter("is_mixed").drop("is_mixed"), "bucket")
    )


def _prune_by_upper_bound(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members whose Jaccard upper bound meets the threshold.

    The bound assumes that a single text contains every shingle the member shares with other groups.
    """

    def hash_shingles(batch: pa.RecordBatch) -> list:
        hashes, bounds = _tokenize(batch["text"]).shingle_hashes(
            similarity.shingle_words
        )
        return [
            batch["node"],
            batch["group"],
            to_list_array(hashes.view(np.int64), bounds),
        ]

    member_texts = texts.join(
        members.groupBy("node").agg(F.min("group").alias("group")), "node"
    )
    shingled = map_slices(
        member_texts, hash_shingles, "node long, group long, shingles array<long>"
    )
    exploded = shingled.select("node", "group", explode("shingles").alias("shingle"))
    shared_shingles = (
        exploded.groupBy("shingle")
        .agg((F.min("group") < F.max("group")).alias("foreign"))
        .filter("foreign")
    )
    overlap_counts = skew_join(
        members,
        skew_join(exploded, shared_shingles, "shingle", "left_semi")
        .groupBy("node")
        .count(),
        "node",
    )
    is_candidate = similarity.reached(
        col("count"), col("n_shingles") + col("least_shingles")
    )
    return stage(
        overlap_counts.filter(is_candidate).select(
            "bucket", "node", "group", "n_shingles"
        )
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate members across tiles so that every cross-group pair in a bucket shares at least one ``tile``.

    Each bucket is hash-partitioned into blocks, and a tile is a pair of blocks. Members of the bucket's heaviest
    group are not compared with each other, so checking a few other nodes against a huge group takes one pass over it.
    """
    weights = members.groupBy("bucket", "group").agg(
        F.sum(col("n_shingles") + _TEXT_WEIGHT).alias("weight")
    )
    buckets = weights.groupBy("bucket").agg(
        F.max(struct("weight", "group"))["group"].alias("main_group"),
        ceil(F.max("weight") / _BLOCK_WEIGHT).alias("main_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / _BLOCK_WEIGHT).alias("other_blocks"),
    )
    is_non_main = col("group") != col("main_group")
    n_main_blocks = col("main_blocks")
    n_other_blocks = col("other_blocks")
    # Block ids count down from 0 for the main group and up from 0 for the rest, so a small bucket is a single tile.
    block = when(is_non_main, pmod(xxhash64("node"), n_other_blocks)).otherwise(
        -pmod(xxhash64("node"), n_main_blocks)
    )
    paired_blocks = sequence(
        when(is_non_main, 1 - n_main_blocks).otherwise(0), n_other_blocks - 1
    )
    tiles = transform(
        paired_blocks,
        lambda other: xxhash64("bucket", least(block, other), greatest(block, other)),
    )
    joined = skew_join(members, buckets.filter(n_other_blocks > 0), "bucket")
    return joined.select(
        "node", "group", is_non_main.alias("is_outsider"), explode(tiles).alias("tile")
    )


def _label_components(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with the minimum index in its connected component, given edges from ``a`` to ``b``."""
    labels = np.arange(n_nodes)
    while np.any(labels[a] != labels[b]):
        np.minimum.at(
            labels, np.concatenate([a, b]), np.concatenate([labels[b], labels[a]])
        )
        labels = labels[labels]
    return labels


def _link_in_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges that merge the groups of similar texts in each tile. Matrix products count the shared shingles."""

    def find_edges(tile: pa.Table) -> pa.Table:
        group_ids, row_groups = np.unique(tile["group"].to_numpy(), return_inverse=True)
        non_main_rows = np.flatnonzero(tile["is_outsider"].to_numpy())
        rows, codes = np.divmod(
            _build_shingle_sets(_tokenize(tile["text"].combine_chunks()), similarity),
            2**32,
        )
        sizes = np.bincount(rows)
        group_by_code = np.zeros(codes.max() + 1, np.int64)
        group_by_code[codes] = row_groups[rows]
        is_cross_group = (
            np.bincount(codes, group_by_code[codes] != row_groups[rows]) > 0
        )
        rows = rows[is_cross_group[codes]]
        columns = (np.cumsum(is_cross_group) - 1)[codes[is_cross_group[codes]]]
        chunk_ids, columns = np.divmod(columns, _SHINGLES_PER_PRODUCT)
        overlap = np.zeros((len(non_main_rows), len(sizes)), np.int64)
        for chunk_id in np.unique(chunk_ids):
            incidence = np.zeros((len(sizes), columns.max() + 1), np.float32)
            incidence[rows[chunk_ids == chunk_id], columns[chunk_ids == chunk_id]] = 1
            overlap += (incidence[non_main_rows] @ incidence.T).astype(np.int64)
        a, b = similarity.reached(overlap, sizes[non_main_rows, None] + sizes).nonzero()
        component_ids = group_ids[
            _label_components(
                row_groups[non_main_rows[a]], row_groups[b], len(group_ids)
            )
        ]
        return pa.table({"a": group_ids, "b": component_ids}).filter(
            group_ids != component_ids
        )

    return (
        skew_join(tiles, texts, "node")
        .groupBy("tile")
        .applyInArrow(find_edges, "a long, b long")
    )


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and an arbitrary id for its duplicate ``group``."""
    bucketed = _compute_lsh_buckets(docs, similarity)
    nodes = stage(
        first_per_key(bucketed.filter("n_shingles > 0"), ["digest"], ["node"])
    )
    members = _crowded_buckets(nodes)
    texts = _fetch_node_texts(docs, nodes, members)
    non_pivots = members.filter(col("node") != col("pivot"))
    edges = _confirm(non_pivots.select("node", "pivot"), texts, similarity)
    candidates = _prune_by_upper_bound(
        _filter_multi_group_buckets(
            _assign_pivot_groups(non_pivots.drop("pivot"), edges)
        ),
        texts,
        similarity,
    )
    components = connected_components(
        edges.select("a", "b").union(
            _link_in_tiles(_assign_tiles(candidates), texts, similarity)
        )
    )
    digest_groups = nodes.join(components, "node", "left").select(
        "digest", coalesce("component", "node").alias("group")
    )
    grouped = skew_join(bucketed, digest_groups, "digest", "left")
    return grouped.select("key", "n_shingles", coalesce("group", "node").alias("group"))


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles``, ``component_id`` (its component's minimum id) and ``kept``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle counts as a single
    shingle, and a text with no words matches nothing. ``kept`` is true when a row's id equals its ``component_id``,
    which is null only if every id in the component is null.
    """
    grouped = stage(_assign_duplicate_groups(docs, similarity))
    component_ids = grouped.groupBy("group").agg(
        F.min("key.doc_id").alias("component_id")
    )
    is_canonical = col("key.doc_id").eqNullSafe(col("component_id")).alias("kept")
    return skew_join(grouped, component_ids, "group").select(
        "key.doc_id", "n_shingles", "component_id", is_canonical
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to exactly one row per group, keeping the lowest id and breaking ties by lowest text hash."""
    with freeing_shuffles(docs.sparkSession):
        canonical = first_per_key(
            _assign_duplicate_groups(docs, similarity),
            ["group"],
            [asc_nulls_last("key.doc_id"), "key"],
        )
    keyed = docs.select(struct("*").alias("row"), document_key())
    deduplicated = first_per_key(keyed, ["key"], [xxhash64(col("row").cast("string"))])
    return deduplicated.join(
        canonical.select("key").distinct(), "key", "left_semi"
    ).select("row.*")
