"""A two-level inverted-file (IVF) index for approximate nearest neighbour search (Sivic and Zisserman, 2003).

Vectors are clustered into about sqrt(n) cells, grouped into about sqrt(sqrt(n)) regions. Only the region centroids
are broadcast (about a thousand for a trillion vectors). Cell centroids are stored in a regular table.
Each query is compared with the cell centroids of its nearest regions, then with the vectors of its nearest cells.
Returned distances are exact; only candidate selection is approximate.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode_outer,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.vectors import is_valid_vector
from tillhouse.operators.embeddings import VECTOR
from tillhouse.operators.relational import (
    compute_fingerprint,
    first_per_key,
    skew_join,
    top_k_per_group,
)
from tillhouse.operators.search import (
    BLOCK_VALUES,
    Scope,
    iter_row_slices,
    search_in_tiles,
    to_normalized_matrix,
)
from tillhouse.sources.folders import exists, write_file
from tillhouse.sources.workspace import ScratchTables, stage
from tillhouse.sources.writers import write_table

# Maximum k for a search, and therefore the most duplicates of one vector that can ever be returned.
MAX_HITS = 1000
# Maximum number of cell IDs pushed down to the scan. Beyond this, filtering by region alone is about as selective.
_MAX_NAMED_CELLS = 1000


def _with_nearest_cells(
    vectors: DataFrame, centroids: pa.Table, cells_per_vector: int
) -> DataFrame:
    """Explode each row into one row per nearest centroid, identified by ``_cell``."""
    if not centroids.num_rows:
        return vectors.limit(0).withColumn("_cell", lit(0).cast("long"))
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(
        (np.array(centroids["_cell"]), to_normalized_matrix(centroids))
    )
    k = min(cells_per_vector, centroids.num_rows)

    @arrow_udf("array<bigint>")
    def find_nearest_cells(column: pa.Array) -> pa.Array:
        (cells, unit_centroids), unit_vectors = (
            centroids_bc.value,
            to_normalized_matrix(pa.table({VECTOR: column})),
        )
        distance_blocks = (
            -(unit_vectors[rows] @ unit_centroids.T)
            for rows in iter_row_slices(len(unit_vectors), len(cells))
        )
        nearest = np.concatenate(
            [
                cells[np.argpartition(block, k - 1, axis=1)[:, :k]]
                for block in distance_blocks
            ]
        )
        return pa.FixedSizeListArray.from_arrays(nearest.ravel(), k).cast(
            pa.list_(pa.int64())
        )

    return vectors.withColumn("_cell", explode_outer(find_nearest_cells(VECTOR)))


def _compute_cell_centroids(assignments: DataFrame, dimensions: int) -> DataFrame:
    """Compute the mean direction of each cell. Tasks pre-aggregate their rows, so only partial sums are shuffled."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, cell_indices = np.unique(
                np.array(batch["_cell"]), return_inverse=True
            )
            sums = np.zeros((len(cells), dimensions))
            np.add.at(sums, cell_indices, to_normalized_matrix(batch))
            yield pa.record_batch({"_cell": cells, "sums": list(sums)})

    partials = assignments.select("_cell", VECTOR).mapInArrow(
        compute_partial_sums, "_cell bigint, sums array<double>"
    )
    components = (
        partials.select("_cell", posexplode("sums"))
        .groupBy("_cell", "pos")
        .agg(F.sum("col").alias("total"))
    )
    vector = sort_array(collect_list(struct("pos", "total")))["total"]
    return components.groupBy("_cell").agg(vector.alias(VECTOR))


def _train_regions(
    distinct_vectors: DataFrame, n_regions: int, dimensions: int
) -> pa.Table:
    """Train region centroids with one k-means iteration. Seeds are sampled randomly, so dense areas get more."""
    sample = (
        distinct_vectors.orderBy("digest").limit(n_regions).select(VECTOR).toArrow()
    )
    seeds = sample.append_column("_cell", pa.array(np.arange(sample.num_rows)))
    means = _compute_cell_centroids(
        _with_nearest_cells(distinct_vectors, seeds, 1), dimensions
    )
    centroids = means.filter(is_valid_vector(col(VECTOR), dimensions)).toArrow()
    return centroids if centroids.num_rows else seeds


def _assign_category_cell(category: str, n_regions: int) -> dict[str, Column]:
    """Return expressions that assign all vectors of a category to one cell, in a region with a negative ID."""
    cell = xxhash64(col(category).cast("string"))
    return {"cell": cell, "region": -1 - pmod(cell, lit(max(n_regions, 1)))}


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index stored under ``path`` as the tables ``regions``, ``cells`` and ``entries``."""

    spark: SparkSession
    path: str
    dimensions: int

    def build(
        self, vectors: DataFrame, key: Sequence[str], category: str | None = None
    ) -> "VectorIndex":
        """Index the rows with a valid ``vector``, unless the index is already up to date. ``key`` must be unique.

        Rows with a non-null ``category`` column are also indexed by category, to support scoped searches.
        """
        columns = [*key, *filter(None, [category]), VECTOR]
        valid_vectors = vectors.select(*columns).filter(
            is_valid_vector(col(VECTOR), self.dimensions)
        )
        # The regions folder is overwritten first, so an interrupted rebuild leaves no stale success marker.
        marker = (
            f"{self.path}/regions/_built-{compute_fingerprint(valid_vectors, category)}"
        )
        if exists(self.spark, marker):
            return self

        scratch = ScratchTables(self.spark)
        hashed = valid_vectors.withColumn("digest", xxhash64(VECTOR))
        assignments, n_regions = self._file_in_cells(hashed, scratch)
        ranked = top_k_per_group(hashed, ["digest"], key, MAX_HITS, "_copy")
        entries = ranked.join(assignments.drop(VECTOR), "digest")
        if category:
            category_entries = top_k_per_group(
                hashed.dropna(subset=category),
                [category, "digest"],
                key,
                MAX_HITS,
                "_copy",
            )
            entries = entries.unionByName(
                category_entries.withColumns(_assign_category_cell(category, n_regions))
            )
        entries = entries.select(
            *columns,
            "_copy",
            col("cell").alias("_cell"),
            col("region").alias("_region"),
        )
        run_concurrently(
            self.spark,
            lambda: write_table(
                entries,
                f"{self.path}/entries",
                partition_by=["_region"],
                cluster_by=["_cell"],
            ),
            lambda: write_table(
                self._centroids(assignments),
                f"{self.path}/cells",
                cluster_by=["region"],
            ),
            # Store the schema separately, since an empty partitioned table has no files to infer it from.
            lambda: write_table(entries.limit(0), f"{self.path}/layout"),
        )
        write_file(self.spark, marker)
        scratch.discard("distinct", "in_regions", "filed")
        return self

    def search(
        self,
        queries: DataFrame,
        k: int,
        probes: int | None = None,
        scope: Scope | None = None,
    ) -> DataFrame:
        """Approximate ``find_nearest_neighbours`` by searching only each query's ``probes`` nearest cells.

        More probes improve recall. A query scoped to a category gets an exact search over that category's vectors.
        Only the partitions and pages of the probed cells are read.
        """
        if not 1 <= k <= MAX_HITS:
            raise ValueError(f"k must be from 1 to {MAX_HITS}, got {k}")
        regions = self.spark.read.parquet(f"{self.path}/regions").toArrow()
        # Stored cells and regions are never empty, so probing k of them guarantees at least k entries.
        probes = max(k, probes or 4 * regions.num_rows.bit_length())
        valid_queries = queries.filter(is_valid_vector(col(VECTOR), self.dimensions))
        keyed_queries = stage(
            valid_queries.select(
                struct("*").alias("query"),
                monotonically_increasing_id().alias("number"),
            )
        )
        is_scoped = col("query")[scope[0]].isNotNull() if scope else lit(False)

        unscoped = keyed_queries.filter(~is_scoped).select("number", f"query.{VECTOR}")
        cells = self.spark.read.parquet(f"{self.path}/cells").withColumn(
            "_cell", col("region")
        )
        routed = stage(_with_nearest_cells(unscoped, regions, max(k, probes // 2)))
        probed = self._nearest(routed, cells, probes).select("number", "cell", "region")
        if scope:
            scoped = keyed_queries.filter(is_scoped).withColumns(
                _assign_category_cell(f"query.{scope[0]}", regions.num_rows)
            )
            probed = probed.unionByName(scoped.drop("query"))
        probed = stage(probed)
        cell_queries = probed.join(keyed_queries, "number").select(
            "query.*", col("cell").alias("_cell")
        )
        return self._nearest(
            cell_queries, self._entries_in(probed).filter(col("_copy") <= k), k, scope
        )

    def _file_in_cells(
        self, hashed: DataFrame, scratch: ScratchTables
    ) -> tuple[DataFrame, int]:
        """Write the regions. Return each distinct vector with its ``region`` and ``cell``, and the region count."""
        distinct_vectors = scratch.keep(
            "distinct",
            first_per_key(hashed.select("digest", VECTOR), ["digest"], ["digest"]),
        )
        n_cells = math.isqrt(distinct_vectors.count())
        centroids = _train_regions(
            distinct_vectors, math.ceil(math.sqrt(n_cells)), self.dimensions
        )
        with_region = scratch.keep(
            "in_regions", _with_nearest_cells(distinct_vectors, centroids, 1)
        )
        min_digests = dict(with_region.groupBy("_cell").agg(F.min("digest")).collect())
        regions = centroids.filter(
            np.isin(centroids["_cell"].to_numpy(), list(min_digests))
        )
        write_table(self.spark.createDataFrame(regions), f"{self.path}/regions")

        is_seed = (pmod("digest", lit(max(n_cells, 1))) == 0) | col("digest").isin(
            list(min_digests.values())
        )
        seeds = with_region.filter(is_seed).withColumnRenamed("digest", "cell")
        nearest = self._nearest(with_region, seeds, 1).select("digest", "cell")
        assignments = with_region.withColumnRenamed("_cell", "region").join(
            nearest, "digest"
        )
        return scratch.keep("filed", assignments), regions.num_rows

    def _centroids(self, assignments: DataFrame) -> DataFrame:
        """Compute each cell's centroid, falling back to a member vector if the cell's vectors cancel out."""
        means = _compute_cell_centroids(
            assignments.withColumnRenamed("cell", "_cell"), self.dimensions
        ).toDF("cell", "mean")
        centroid = when(
            is_valid_vector(col("mean"), self.dimensions), col("mean")
        ).otherwise(col(VECTOR))
        representatives = first_per_key(assignments, ["cell"], ["digest"])
        return representatives.join(means, "cell").select(
            "cell", "region", centroid.alias(VECTOR)
        )

    def _entries_in(self, probed: DataFrame) -> DataFrame:
        regions = [region for (region,) in probed.select("region").distinct().collect()]
        cells = [
            cell
            for (cell,) in probed.select("cell").distinct().take(_MAX_NAMED_CELLS + 1)
        ]
        schema = self.spark.read.parquet(f"{self.path}/layout").schema
        entries = (
            self.spark.read.schema(schema)
            .parquet(f"{self.path}/entries")
            .filter(col("_region").isin(regions))
        )
        return (
            entries.filter(col("_cell").isin(cells))
            if len(cells) <= _MAX_NAMED_CELLS
            else entries
        )

    def _nearest(
        self, queries: DataFrame, corpus: DataFrame, k: int, scope: Scope | None = None
    ) -> DataFrame:
        """Run ``search_in_tiles``, deriving the block counts of each ``_cell`` from its query and corpus row counts."""
        n_blocks = ceil(count("*") / max(1, BLOCK_VALUES // self.dimensions))
        layout = queries.groupBy("_cell").agg(n_blocks.alias("_query_blocks"))
        layout = layout.join(
            corpus.groupBy("_cell").agg(n_blocks.alias("_corpus_blocks")), "_cell"
        )
        return search_in_tiles(
            skew_join(queries, layout, "_cell"),
            skew_join(corpus, layout, "_cell"),
            k,
            scope,
        )
