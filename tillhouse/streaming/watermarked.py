"""Streaming operators that use watermarks to bound Spark's state store, at the cost of dropping very late rows."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from tillhouse.functions.arithmetic import MONEY_TYPE, zero_if_null
from tillhouse.functions.timestamps import to_micros
from tillhouse.operators.cashier_windows import ALLOWED_LATENESS, CASHIER, HOUR, MINUTE


def _format_interval(duration: timedelta) -> str:
    return f"{to_micros(duration)} microseconds"


def dedup_replays(
    messages_df: DataFrame,
    watermark_delay: timedelta,
    time_column: str = "publish_time",
) -> DataFrame:
    """Deduplicate messages by store and transaction ID within ``watermark_delay`` of the first occurrence."""
    watermarked_df = messages_df.withWatermark(
        time_column, _format_interval(watermark_delay)
    )
    return watermarked_df.dropDuplicatesWithinWatermark(["store_id", "transaction_id"])


def late_tolerant_stats(
    checkouts: DataFrame,
    length: timedelta = HOUR,
    slide: timedelta = MINUTE,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Compute per-cashier totals over sliding event-time windows. Use ``update`` mode for early, cumulative results.

    A checkout is included unless it is more than ``lateness`` behind the latest event time seen.
    """
    projected_df = checkouts.select(
        "transaction_id",
        *CASHIER,
        "event_timestamp",
        "discount",
        "manual_discount_flag",
    )
    watermarked_df = projected_df.withWatermark(
        "event_timestamp", _format_interval(lateness)
    )
    deduplicated_df = watermarked_df.dropDuplicates(
        ["transaction_id", "event_timestamp"]
    )
    totals_df = deduplicated_df.groupBy(
        window("event_timestamp", _format_interval(length), _format_interval(slide)),
        *CASHIER,
    ).agg(
        count("*").alias("txn_count"),
        count_if("manual_discount_flag").alias("override_count"),
        zero_if_null(F.sum("discount")).cast(MONEY_TYPE).alias("discount_total"),
    )
    return totals_df.select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        *totals_df.columns[1:],
        (col("override_count") / (length / HOUR)).alias("overrides_per_hour"),
    )
