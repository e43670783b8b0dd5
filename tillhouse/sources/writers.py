"""Write tables with optional partitioning and clustering, or overwrite individual partitions."""

import secrets
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from tillhouse.sources import folders
from tillhouse.sources.readers import is_path, read_source

WRITE_MODES = ("overwrite", "append", "ignore", "error")


def table_exists(spark: SparkSession, target: str) -> bool:
    """Return whether a table exists at a path or in the catalog, ignoring temporary files from failed writes."""
    return (
        folders.has_data(spark, target)
        if is_path(target)
        else spark.catalog.tableExists(target)
    )


def _repartition_and_sort(
    df: DataFrame,
    partition_by: Sequence[str],
    cluster_by: Sequence[str],
    by_range: bool = False,
) -> DataFrame:
    """Repartition and sort for well-sized output files. Both shuffle strategies split large partitions across tasks."""
    if by_range:
        df = df.repartitionByRange(*partition_by, *cluster_by, xxhash64(*df.columns))
    elif partition_by:
        df = df.hint("rebalance", *partition_by)
    return df.sortWithinPartitions(*partition_by, *cluster_by) if cluster_by else df


def write_table(
    df: DataFrame,
    target: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    by_range: bool = False,
    dry_run: bool = False,
) -> DataFrame:
    """Write to a Parquet path or a catalog table, and return the resulting table.

    Files are sorted by ``cluster_by``, so filters on those columns skip row groups and pages. ``by_range`` also
    range-partitions the data so filters skip whole files, at the cost of a sampling pass. A dry run writes nothing
    and returns ``df``.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, got {mode!r}")
    if dry_run:
        return df
    if mode in ("ignore", "error") and not table_exists(df.sparkSession, target):
        mode = "append"
    output_df = _repartition_and_sort(df, partition_by, cluster_by, by_range)
    writer = output_df.write.mode(mode).option("partitionOverwriteMode", "static")
    # With the default attempt ID, this write would also commit task files left behind by a crashed write.
    writer = writer.option(
        "mapreduce.job.application.attempt.id", secrets.randbelow(2**31 - 1) + 1
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if is_path(target):
        writer.parquet(target)
    else:
        writer.saveAsTable(target)
    return read_source(df.sparkSession, target, df.schema)


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    cluster_by: Sequence[str] = (),
    by_range: bool = False,
    **static_partitions: int | str,
) -> None:
    """Dynamically overwrite the partitions present in ``df``, leaving all others unchanged.

    ``static_partitions`` adds trailing partition columns that have a constant value for the whole write.
    """
    literals = {name: lit(value) for name, value in static_partitions.items()}
    output_df = _repartition_and_sort(
        df, partition_by, cluster_by, by_range
    ).withColumns(literals)
    writer = output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(*partition_by, *static_partitions).parquet(path)


def truncate_day_partitions(
    df: DataFrame, path: str, day_column: str, days: Iterable[date]
) -> None:
    """Truncate the given daily partitions, which a dynamic partition overwrite cannot do."""
    for day in days:
        df.drop(day_column).limit(0).write.mode("overwrite").parquet(
            f"{path}/{day_column}={day.isoformat()}"
        )
