"""Read tables in batch, as streams, and within time ranges."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillhouse.sources.schemas import SCHEMAS

DEFAULT_LOOKBACK = timedelta(days=30)


class UnboundedScanError(ValueError):
    """Raised when a table that requires a time range is read without one."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Stream new files from an append-only input table. A backlog is processed in size-limited micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    # The file source rejects a single-file path, but accepts a glob that matches either a file or a folder.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def is_path(location: str) -> bool:
    """Return whether a location is a path. Anything without a slash is treated as a catalog table name."""
    return "/" in location


def read_source(
    spark: SparkSession, source: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet path or a catalog table. If a schema is given, select exactly its columns, in order."""
    if schema is None:
        return spark.read.parquet(source) if is_path(source) else spark.table(source)
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    df = (
        spark.read.schema(struct_type).parquet(source)
        if is_path(source)
        else spark.table(source)
    )
    return df.select(*struct_type.names)


def cast_declared_columns(
    df: DataFrame, name: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Cast columns to the types in the input table's declared schema, skipping those in ``exclude``."""
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    casts = {
        field.name: col(field.name).cast(field.dataType)
        for field in StructType.fromDDL(SCHEMAS[name])
        if field.name not in exclude
        and actual_types.get(field.name, field.dataType) != field.dataType
    }
    return df.withColumns(casts)


def in_range(column: str, start: date | None = None, end: date | None = None) -> Column:
    """Build an inclusive range predicate that can be pushed down to the scan. Either bound may be omitted."""
    lower = lit(True) if start is None else col(column) >= lit(start)
    upper = lit(True) if end is None else col(column) <= lit(end)
    return lower & upper


def bounded_scan(
    df: DataFrame,
    time_column: str,
    day_column: str,
    as_of: datetime,
    start: datetime | None = None,
    end: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Filter a day-partitioned table to an inclusive time range, pruning partitions outside it.

    ``day_column`` holds the UTC date of ``time_column``. If neither bound is given, the range starts 30 days before
    ``as_of``, or ``UnboundedScanError`` is raised if ``strict`` is set.
    """
    if start is None and end is None:
        if strict:
            raise UnboundedScanError(f"a range on {time_column} is required")
        start = as_of - DEFAULT_LOOKBACK
    first_day, last_day = (
        bound and bound.astimezone(UTC).date() for bound in (start, end)
    )
    return df.filter(
        in_range(day_column, first_day, last_day) & in_range(time_column, start, end)
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small or empty DataFrame as a local relation, so the optimizer knows its size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not rows:
        return spark.createDataFrame([], struct_type).limit(0)
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=struct_type.names), struct_type
    )
