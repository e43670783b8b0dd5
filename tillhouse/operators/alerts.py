"""Raise alerts on scored checkouts, and report on the alert table."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    isnan,
    lit,
    try_divide,
    unix_millis,
    when,
)

from tillhouse.functions.arithmetic import exact_mean
from tillhouse.operators.relational import top_n_with_rank

ALERT_THRESHOLD = 0.7
ALERT_SCHEMA = """alert_id string, store_id string, alert_type string, alert_source string, transaction_id string,
    cashier_id string, discount_pct double, risk_score double, alert_ts timestamp"""


@dataclass(frozen=True)
class AlertKind:
    """Labels that identify one model's alerts in the alert table."""

    alert_type: str
    source: str
    id_prefix: str


ORDER_ANOMALY = AlertKind("order_anomaly", "order_anomaly_model", "ALT-ANOMALY")
PROMO_ABUSE = AlertKind("cashier_promo_abuse", "cashier_abuse_model", "ALT-ABUSE")


def discount_share() -> Column:
    """Return a checkout's discount as a fraction of its subtotal, or null if the subtotal is null or zero."""
    return try_divide(
        col("discount").cast("double"), col("subtotal_amount").cast("double")
    )


def valid_risk_score() -> Column:
    """Return ``risk_score`` with NaN replaced by null, since Spark treats NaN as greater than any threshold."""
    return when(~isnan("risk_score"), col("risk_score"))


def as_alerts(scored: DataFrame, kind: AlertKind) -> DataFrame:
    """Map every checkout to the alert schema, regardless of its score.

    The alert id is derived from the event time and transaction id, so reruns and backfills produce identical alerts.
    """
    event_millis = unix_millis("event_timestamp").cast("string")
    return scored.select(
        concat_ws("-", lit(kind.id_prefix), event_millis, "transaction_id").alias(
            "alert_id"
        ),
        "store_id",
        lit(kind.alert_type).alias("alert_type"),
        lit(kind.source).alias("alert_source"),
        "transaction_id",
        "cashier_id",
        discount_share().alias("discount_pct"),
        "risk_score",
        col("event_timestamp").alias("alert_ts"),
    )


def build_alerts(
    scored: DataFrame, kind: AlertKind, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return one alert per checkout whose ``risk_score`` is at or above the threshold."""
    return as_alerts(scored.filter(valid_risk_score() >= threshold), kind)


def _deduplicate_alerts_since(alerts: DataFrame, since: datetime) -> DataFrame:
    """Return alerts at or after ``since``, deduplicated on all columns because alert ids can collide."""
    return alerts.filter(col("alert_ts") >= lit(since)).distinct()


def top_offenders(alerts: DataFrame, since: datetime, n: int) -> DataFrame:
    """Return the top ``n`` cashiers by promo-abuse alerts at or after ``since``, breaking ties by higher mean risk."""
    offenders = (
        _deduplicate_alerts_since(alerts, since)
        .filter(col("alert_type") == PROMO_ABUSE.alert_type)
        .groupBy("store_id", "cashier_id")
        .agg(
            count("*").alias("alert_count"),
            exact_mean(col("risk_score"), 4).alias("avg_risk_score"),
            F.max("risk_score").alias("max_risk_score"),
            F.max("alert_ts").alias("latest_alert_ts"),
        )
    )
    sort_keys = [
        desc("alert_count"),
        desc("avg_risk_score"),
        "store_id",
        asc_nulls_last("cashier_id"),
    ]
    return top_n_with_rank(offenders, sort_keys, n, "offender_rank")


def override_rate(alerts: DataFrame, since: datetime) -> DataFrame:
    """Return the fraction of each cashier's alerts at or after ``since`` that are promo abuse."""
    abuse_count = count_if(col("alert_type") == PROMO_ABUSE.alert_type)
    return (
        _deduplicate_alerts_since(alerts, since)
        .groupBy("store_id", "cashier_id")
        .agg(count("*").alias("alert_count"), abuse_count.alias("promo_abuse_count"))
        .withColumn("override_rate", col("promo_abuse_count") / col("alert_count"))
    )


def count_alerts(alerts: DataFrame, recent_since: datetime) -> DataFrame:
    """Count alerts per store, type and source: in total (``alert_count``) and since the cutoff (``recent_count``)."""
    recent_count = count_if(col("alert_ts") >= lit(recent_since))
    grouped = alerts.distinct().groupBy("store_id", "alert_type", "alert_source")
    return grouped.agg(
        count("*").alias("alert_count"), recent_count.alias("recent_count")
    )
