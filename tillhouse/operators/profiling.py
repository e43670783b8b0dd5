"""Exact and approximate column profiling for whole tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    DecimalType,
    LongType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from tillhouse.functions.arithmetic import zero_if_null
from tillhouse.functions.timestamps import utc_midnight
from tillhouse.operators.quantiles import compute_exact_percentiles
from tillhouse.operators.relational import get_parallelism, union_all
from tillhouse.sources.readers import create_local_df
from tillhouse.sources.workspace import materialize

COLUMN_KEYS = ["table_name", "column_name"]
QUARTILES = {"q1": 25, "median": 50, "q3": 75}
# These settings give distinct counts a standard error below 1% and quartiles a rank error of at most 0.1%.
SKETCH_BITS = 14
QUARTILE_ACCURACY = 1000


def _is_scalar(field: StructField) -> bool:
    return not isinstance(field.dataType, (ArrayType, MapType, StructType, VariantType))


def _quoted_col(field: StructField) -> Column:
    return col(f"`{field.name}`")


def _cell(field: StructField) -> Column:
    """Convert a value of any type to a struct with a common schema.

    ``text`` distinguishes values that ``number`` and ``time`` cannot represent exactly.
    """
    value = _quoted_col(field)
    text = lit(None)
    number = lit(None)
    time = lit(None)
    match field.dataType:
        case LongType() | DecimalType():
            text, number = value, value
        case NumericType():
            number = value
        case DateType():
            time = utc_midnight(value)
        case TimestampType():
            time = value
        case TimestampNTZType():
            time = concat(value.cast("string"), lit("Z"))
        case BinaryType():
            text = F.hex(value)
        case _:
            text = value if _is_scalar(field) else when(value.isNotNull(), "")
    return struct(
        lit(field.name).alias("column_name"),
        text.cast("string").alias("text"),
        number.cast("double").alias("number"),
        time.cast("timestamp").alias("time"),
    )


def _count_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    unpivoted = union_all(
        df.select(lit(name).alias("table_name"), inline(array(*map(_cell, df.schema))))
        for name, df in tables.items()
    )
    return unpivoted.groupBy(*unpivoted.columns).agg(count("*").alias("frequency"))


def _list_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    rows = [
        (name, field.name, _is_scalar(field), isinstance(field.dataType, StringType))
        for name, df in tables.items()
        for field in df.schema
    ]
    spark = next(iter(tables.values())).sparkSession
    return create_local_df(
        spark,
        rows,
        "table_name string, column_name string, is_scalar boolean, is_text boolean",
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the exact null count, distinct count, min/max, quartiles and mode of each column, where applicable.

    Each table is scanned once to build per-column value counts, from which all statistics are derived.
    """
    value_counts = materialize(_count_values(tables))
    is_null = col("text").isNull() & col("number").isNull() & col("time").isNull()
    mode_sort_key = struct((-col("frequency")).alias("negated_count"), "text")
    stats = value_counts.groupBy(*COLUMN_KEYS).agg(
        F.sum("frequency").alias("rows"),
        F.sum(when(is_null, col("frequency"))).alias("nulls"),
        count_if(~is_null).alias("values"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
        F.min(when(col("text").isNotNull(), mode_sort_key)).alias("top"),
    )
    numeric_counts = value_counts.dropna(subset="number").select(
        *COLUMN_KEYS, col("number").alias("value"), "frequency"
    )
    quartiles = compute_exact_percentiles(numeric_counts, COLUMN_KEYS, QUARTILES)
    profile = (
        _list_columns(tables)
        .join(stats, COLUMN_KEYS, "left")
        .join(quartiles, COLUMN_KEYS, "left")
    )
    return profile.select(
        *COLUMN_KEYS,
        zero_if_null("rows").alias("row_count"),
        zero_if_null("nulls").alias("null_count"),
        (zero_if_null("nulls") / col("rows")).alias("null_ratio"),
        when(col("is_scalar"), zero_if_null("values")).alias("distinct_count"),
        "min_value",
        *QUARTILES,
        "max_value",
        "min_time",
        "max_time",
        when(col("is_text"), col("top.text")).alias("top_value"),
        when(col("is_text"), -col("top.negated_count")).alias("top_count"),
    )


def summarize_profiles(profiles: DataFrame) -> DataFrame:
    """Summarize stored profiles as rows scanned and columns profiled per ``scan_id`` and table."""
    return profiles.groupBy("scan_id", "table_name").agg(
        F.max("row_count").alias("rows_scanned"), count("*").alias("columns_profiled")
    )


def estimate_profile(df: DataFrame) -> DataFrame:
    """Profile each scalar column with exact row and null counts and approximate distinct counts and quartiles.

    Builds fixed-size sketches in a single pass and shuffles only those aggregates.
    """

    def build_column_stats(field: StructField) -> Column:
        value = _quoted_col(field)
        quartiles = lit(None).cast("array<double>")
        if isinstance(field.dataType, NumericType):
            fractions = [percent / 100 for percent in QUARTILES.values()]
            quartiles = percentile_approx(
                value.cast("double"), fractions, QUARTILE_ACCURACY
            )
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(value)).alias("null_count"),
            hll_sketch_estimate(sketch).alias("approx_distinct"),
            *(
                get(quartiles, index).alias(name)
                for index, name in enumerate(QUARTILES)
            ),
        )

    # Build one set of sketches per core rather than per file split, so the final merge stays small at any table size.
    coalesced = df.coalesce(get_parallelism(df.sparkSession))
    return coalesced.agg(
        array(*map(build_column_stats, filter(_is_scalar, df.schema))).alias("all")
    ).select(inline("all"))
