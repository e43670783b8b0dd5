"""Jobs that populate and query the keyed serving tables used by store applications."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.row_keys import SALT_BUCKETS
from tillhouse.operators.checkouts import deduplicate_checkouts
from tillhouse.operators.inventory import (
    SAFETY_STOCK,
    get_current_stock,
    compute_opening_availability,
    get_receipts_for_day,
)
from tillhouse.operators.scoring import RiskModel, cashier_formula, order_formula
from tillhouse.operators.serving import (
    SERVED_ALERT_TYPES,
    alert_serving_rows,
    enrich_transactions,
    prefix_lookup,
    recent_flagged,
    salt_spread,
    transaction_serving_rows,
    with_salted_key,
)
from tillhouse.plans.defaults import AS_OF, BUSINESS_DAY
from tillhouse.sources.readers import read_table, stream_table, in_range
from tillhouse.sources.workspace import output_folder
from tillhouse.sources.writers import write_table
from tillhouse.streaming.export import AlertExport, EnrichedTable, TransactionExport
from tillhouse.streaming.live_path import LivePath
from tillhouse.streaming.stock import AvailableToPromise, OversellAlerts


def _alert_columns(*fields: str) -> list[str]:
    return [
        name
        for kind in SERVED_ALERT_TYPES
        for name in (f"is_{kind}", *(f"{kind}_{field}" for field in fields))
    ]


def enriched_transaction_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stream new checkouts and alerts into one keyed table, without one alert type overwriting the other."""
    folder = output_folder(spark, output_dir)
    run_concurrently(
        spark,
        lambda: TransactionExport(spark, folder).catch_up(
            stream_table(spark, data_dir, "pos_transactions")
        ),
        lambda: AlertExport(spark, folder).catch_up(
            stream_table(spark, data_dir, "anomaly_alerts")
        ),
    )
    alert_columns = _alert_columns("alert_id", "risk_score", "alert_ts")
    enriched = EnrichedTable(spark, folder).read()
    return enriched.select(
        "row_key",
        "has_transaction",
        "event_timestamp",
        "cashier_id",
        "total",
        *alert_columns,
    )


def checkout_stream_to_serving(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    order_model: RiskModel = order_formula,
    cashier_model: RiskModel = cashier_formula,
) -> DataFrame:
    """Stream raw messages, score them with both models and write the results to the enriched serving table."""
    job = LivePath(spark, output_folder(spark, output_dir), order_model, cashier_model)
    job.catch_up(stream_table(spark, data_dir, "pos_messages"))
    return job.enriched.read().select(
        "row_key", "event_timestamp", "cashier_id", *_alert_columns("risk_score")
    )


def available_to_promise_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    day: date = BUSINESS_DAY,
    reserve: int = SAFETY_STOCK,
) -> DataFrame:
    """Maintain available-to-promise per store and item: on-hand + the day's receipts - streamed sales - reserve."""
    receipts = get_receipts_for_day(
        read_table(spark, data_dir, "supply_edges"),
        read_table(spark, data_dir, "batch_lot_nodes"),
        day,
    )
    job = AvailableToPromise(spark, output_folder(spark, output_dir), day)
    job.restock(
        compute_opening_availability(
            read_table(spark, data_dir, "store_inventory"), receipts, reserve
        )
    )
    job.catch_up(stream_table(spark, data_dir, "pos_transactions"))
    return job.read()


def oversell_alert_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    day: date = BUSINESS_DAY,
    reserve: int = SAFETY_STOCK,
) -> DataFrame:
    """Stream the day's receipts and sales, and alert on each sale that exceeds available-to-promise stock."""
    stock = get_current_stock(read_table(spark, data_dir, "store_inventory"))
    lots = read_table(spark, data_dir, "batch_lot_nodes")
    job = OversellAlerts(output_folder(spark, output_dir), day, stock, lots, reserve)
    job.follow_stock()
    job.catch_up(
        job.merged(
            *(
                stream_table(spark, data_dir, name)
                for name in ("pos_transactions", "supply_edges")
            )
        )
    )
    return job.alerts.read()


def serving_prefix_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    stored_folder: str | None = None,
    prefix: str = "STORE_017#TXN-20260910-",
    since: datetime | None = None,
    n: int = 20,
) -> DataFrame:
    """Return the first ``n`` enriched rows whose row key starts with the literal ``prefix``.

    ``stored_folder`` is the export streams' output directory. If omitted, rows are computed from the source tables.
    """
    value_columns = ["event_timestamp", "cashier_id", "total"]
    output_columns = ["row_key", "has_transaction", *value_columns, *_alert_columns()]
    if stored_folder is not None:
        return (
            EnrichedTable(spark, stored_folder)
            .lookup(prefix, since, n)
            .select(*output_columns)
        )
    # The prefix implies this predicate, which, unlike a row key filter, can be pushed down to the scans.
    store_filter = col("store_id").startswith(prefix.split("#")[0])
    checkouts = read_table(spark, data_dir, "pos_transactions").filter(store_filter)
    alerts = read_table(spark, data_dir, "anomaly_alerts").filter(store_filter)
    serving_rows = deduplicate_checkouts(
        transaction_serving_rows(checkouts), "row_key", *value_columns
    )
    return prefix_lookup(
        serving_rows, alert_serving_rows(alerts), prefix, since, n
    ).select(*output_columns)


def recent_flagged_transactions(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF, minutes: int = 10
) -> DataFrame:
    """Return recent checkouts flagged by either alert type, with both risk scores."""
    since = as_of - timedelta(minutes=minutes)
    value_columns = [
        "event_timestamp",
        "cashier_id",
        "promo_code_applied",
        "manual_discount_flag",
    ]
    recent_checkouts = read_table(spark, data_dir, "pos_transactions").filter(
        in_range("event_timestamp", since)
    )
    serving_rows = deduplicate_checkouts(
        transaction_serving_rows(recent_checkouts), "row_key", *value_columns
    )
    enriched = enrich_transactions(
        serving_rows, alert_serving_rows(read_table(spark, data_dir, "anomaly_alerts"))
    )
    return recent_flagged(enriched, since).select(
        "row_key", "transaction_id", *value_columns, *_alert_columns("risk_score")
    )


def salted_serving_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    entity_type: str = "CASHIER",
    entity_column: str = "cashier_id",
    buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Write checkouts with salted, reverse-timestamp row keys to avoid key range hotspots from high-volume stores."""
    checkouts = read_table(spark, data_dir, "pos_transactions")
    salted_checkouts = with_salted_key(
        checkouts, entity_type, entity_column, "event_timestamp", buckets
    )
    output_path = f"{output_folder(spark, output_dir)}/salted_checkouts"
    serving_rows = deduplicate_checkouts(salted_checkouts, "salt", "row_key", "total")
    return write_table(
        serving_rows,
        output_path,
        partition_by=["salt"],
        cluster_by=["row_key"],
        by_range=True,
    )


def salt_balance(
    spark: SparkSession, data_dir: str, *, buckets: int = SALT_BUCKETS
) -> DataFrame:
    """Measure the skew of stores and checkouts across salt buckets."""
    return salt_spread(
        deduplicate_checkouts(
            read_table(spark, data_dir, "pos_transactions"), "store_id"
        ),
        buckets,
    )
