"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.sources.workspace import materialize


def compute_exact_percentiles(
    counts: DataFrame, keys: Sequence[str], percents: Mapping[str, int]
) -> DataFrame:
    """Compute ``value_count`` and exact nearest-rank percentiles for each group.

    ``counts`` must have one row per group and distinct non-null ``value``, with its ``frequency``. Spark's built-in
    exact percentile holds a whole group in one task's memory. This function range-partitions the values instead and
    combines only the per-range totals to find which range contains each percentile and how many values precede it.
    """
    keyed = counts.select(struct(*keys).alias("group"), "value", "frequency")
    partitioned = materialize(
        keyed.repartitionByRange("group", "value").withColumn(
            "range", spark_partition_id()
        )
    )

    def reaches_percentile(cumulative_count: Column, percent: int) -> Column:
        return cumulative_count * 100 >= col("value_count") * percent

    group_window = Window.partitionBy("group")
    range_totals = (
        partitioned.groupBy("group", "range")
        .agg(F.sum("frequency").alias("held"))
        .withColumn(
            "before", F.sum("held").over(group_window.orderBy("range")) - col("held")
        )
        .withColumn("value_count", F.sum("held").over(group_window))
    )
    start_offset = col("before")
    end_offset = col("before") + col("held")
    has_percentile = array_max(
        array(
            *(
                reaches_percentile(end_offset, p) & ~reaches_percentile(start_offset, p)
                for p in percents.values()
            )
        )
    )

    range_window = Window.partitionBy("group", "range").orderBy("value")
    candidates = partitioned.join(
        range_totals.filter(has_percentile), ["group", "range"]
    )
    ranked = candidates.withColumn(
        "at_or_below", start_offset + F.sum("frequency").over(range_window)
    )
    percentiles = ranked.groupBy("group", "value_count").agg(
        *(
            F.min(when(reaches_percentile(col("at_or_below"), p), col("value"))).alias(
                name
            )
            for name, p in percents.items()
        )
    )
    return percentiles.select("group.*", "value_count", *percents)
