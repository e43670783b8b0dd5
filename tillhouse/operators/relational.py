"""Relational operators that preserve parallelism on skewed keys."""

import hashlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    isnull,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tillhouse.functions.timestamps import period_start
from tillhouse.sources.workspace import materialize

# Up to this rank, Spark applies the window group limit within each map task, before the shuffle.
_MAP_SIDE_RANK_LIMIT = 1000
MAX_BROADCAST_BYTES = 64 * 2**20
_BROADCAST_ROW_OVERHEAD = 64


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilize the cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_across_cores(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition across all cores before a step that is expensive for its input size, such as fan-out or inference."""
    # Hash the key to force a shuffle. If the partitioning already matched, the planner would skip it and coalesce.
    partition_exprs = [xxhash64(*unique_key)] if unique_key else []
    return df.repartition(get_parallelism(df.sparkSession), *partition_exprs)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def filter_by_values(df: DataFrame, **values: object) -> DataFrame:
    """Keep rows where each named column equals the given value. Filters set to ``None`` are ignored."""
    for column, value in values.items():
        if value is not None:
            df = df.filter(col(column) == lit(value))
    return df


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, splitting hot keys across tasks. Outer and semi joins split only ``left``.

    Spark broadcasts a side if it is small enough. Otherwise adaptive query execution (AQE) splits skewed partitions,
    but only if both sides come directly from a shuffle and nothing downstream reuses the join's partitioning.
    An adjacent aggregation or join on the same key prevents this. Adding the key's hash as a join key gives the
    join its own partitioning, so the skew optimization always applies.
    """
    keys = [on] if isinstance(on, str) else list(on)
    hash_columns = keys
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        # Equal values of different types hash differently, so cast both sides to their common type before hashing.
        common_schema = left.select(*keys).union(right.select(*keys)).schema
        hash_columns = [col(field.name).cast(field.dataType) for field in common_schema]
    left, right = (
        side.withColumn("_key_hash", xxhash64(*hash_columns)) for side in (left, right)
    )
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    on: Sequence[str],
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner-join a large table to the distinct keys in ``keys_df``. Duplicate rows may be dropped.

    The keys are materialized and sized first, because Spark would otherwise start shuffling the table before knowing
    their size. Keys that fit in ``max_bytes`` are broadcast to avoid that shuffle. Otherwise the table is deduplicated
    before the join, since duplicate rows compress too well for AQE to detect them as skew.
    """
    keys_df = materialize(keys_df)
    row_bytes = octet_length(struct("*").cast("string")) + _BROADCAST_ROW_OVERHEAD
    if (keys_df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes:
        return df.join(broadcast(keys_df), list(on))
    return skew_join(df.distinct(), keys_df, on)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_column``.

    Each upstream partition emits at most ``k`` rows per group, so no single task processes an entire skewed group.
    """

    def rank_and_limit(input_df: DataFrame, *partition_keys: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order_by)
        )
        return input_df.withColumn(rank_column, row_number).filter(
            col(rank_column) <= k
        )

    if k > _MAP_SIDE_RANK_LIMIT:
        salt = pmod(xxhash64(*df.columns), lit(get_parallelism(df.sparkSession)))
        df = rank_and_limit(df.withColumn("_salt", salt), *keys, "_salt").drop(
            "_salt", rank_column
        )
    return rank_and_limit(df, *keys)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given sort order."""
    return top_k_per_group(df, keys, order_by, 1, "_position").drop("_position")


def dedup_latest(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_columns`` values. Nulls rank lowest.

    Version columns missing from ``df`` are skipped. In that case a row hash breaks ties, so the result is
    deterministic across runs and task retries.
    """
    existing_columns = {column.lower() for column in df.columns}
    order_by = [
        desc_nulls_last(column)
        for column in version_columns
        if column.lower() in existing_columns
    ]
    if len(order_by) < len(version_columns):
        order_by.append(xxhash64(*df.columns))
    return first_per_key(df, keys, order_by)


def top_n_with_rank(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_column: str
) -> DataFrame:
    """Return the top ``n`` rows with a leading 1-based rank column. Only those rows move to a single partition."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias(rank_column), "*")
    )


def get_latest_rows(
    df: DataFrame,
    time_column: str,
    tiebreakers: Sequence[str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the ``n`` latest distinct rows, ranked by ``top_n_with_rank``.

    These rows must fall within the last ``n`` non-empty minutes, so only those minutes are deduplicated.
    """
    minutes = df.select(
        period_start(time_column, timedelta(minutes=1)).alias("minute")
    ).distinct()
    cutoff = minutes.orderBy(desc("minute")).limit(n).agg(F.min("minute")).scalar()
    order_by = [desc(time_column), *map(asc_nulls_last, tiebreakers)]
    return top_n_with_rank(
        df.filter(col(time_column) >= cutoff).distinct(), order_by, n, rank_column
    )


def null_safe_anti_join(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that are not in ``other``, using null-safe equality on all columns."""
    left, right = (
        side.select(struct(*df.columns).alias("_row")) for side in (df, other)
    )
    return left.join(right, "_row", "left_anti").select("_row.*")


def add_exclusive_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[..., Column],
    values: Mapping[str, Column],
    initial: int | None = 0,
) -> DataFrame:
    """Add a column for each entry in ``values``, applying ``agg_func`` over the preceding rows with the same keys.

    Requires a ``slice`` column that splits the sort order into ranges of bounded size. Running totals are computed
    within each slice and carried forward using one row per slice, so no single task processes all rows of a hot key.
    """
    frame_bounds = (Window.unboundedPreceding, -1)
    key_window = Window.partitionBy(*keys).orderBy("slice").rowsBetween(*frame_bounds)
    slice_window = (
        Window.partitionBy(*keys, "slice")
        .orderBy(asc_nulls_first("_is_row"), *order_by)
        .rowsBetween(*frame_bounds)
    )
    slice_totals = df.groupBy(*keys, "slice").agg(
        *(agg_func(value).alias(name) for name, value in values.items())
    )
    prior_totals = slice_totals.select(
        *keys,
        "slice",
        *(agg_func(name).over(key_window).alias(name) for name in values)
    )
    combined = df.withColumns({**values, "_is_row": lit(True)}).unionByName(
        prior_totals, allowMissingColumns=True
    )
    with_totals = combined.withColumns(
        {
            name: coalesce(agg_func(name).over(slice_window), lit(initial))
            for name in values
        }
    )
    return with_totals.filter("_is_row").drop("_is_row")


def compute_fingerprint(df: DataFrame, *settings: object) -> str:
    """Hash the rows, regardless of order, together with ``settings`` to detect whether a stored result is stale."""
    row_hash = xxhash64(*df.columns, array(*map(isnull, df.columns)))
    totals = df.agg(count("*"), F.sum(row_hash.cast("decimal(38,0)"))).first()
    return hashlib.sha256(repr((*totals, *settings)).encode()).hexdigest()[:32]
