"""Mergeable quantile sketches, stored as counts in logarithmic buckets (DDSketch; Masson, Rim and Lee, 2019).

A sketch has at most a few thousand rows regardless of input size. Merging sums the counts, so the result doesn't
depend on how the data was partitioned, and sketches from separate runs can be merged incrementally.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, ceil, coalesce, col, lit, ln, when

RELATIVE_ERROR = 0.005
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return the ``count`` of non-null values per key and ``bucket``. Non-positive values go in the null bucket."""
    bucket = when(
        col(value_column) > 0, ceil(ln(value_column) / math.log(_BUCKET_GROWTH_FACTOR))
    )
    return (
        df.filter(col(value_column).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches into one per key, for example to roll up finer groups or combine separate runs."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return ``n_values`` per key, plus an approximate quantile column for each named probability.

    Each quantile is the smallest value whose cumulative fraction is at least that probability.
    """
    window = Window.partitionBy(*keys)
    cumulative_counts = sketches.withColumns(
        {
            "reached": F.sum("count").over(window.orderBy(asc_nulls_first("bucket"))),
            "n_values": F.sum("count").over(window),
        }
    )
    bucket_value = coalesce(
        2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1),
        lit(0.0),
    )
    quantiles = (
        F.min(
            when(col("reached") >= probability * col("n_values"), bucket_value)
        ).alias(name)
        for name, probability in probabilities.items()
    )
    return cumulative_counts.groupBy(*keys, "n_values").agg(*quantiles)
