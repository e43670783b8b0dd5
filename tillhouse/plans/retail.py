"""Reports for store managers, the service desk and loss prevention."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, broadcast, col, desc_nulls_last, lit

from tillhouse.functions import masks
from tillhouse.operators.alerts import count_alerts, override_rate, top_offenders
from tillhouse.operators.checkouts import deduplicate_checkouts
from tillhouse.operators.documents import (
    URI,
    Extractor,
    labelled_lines,
    get_latest_documents,
    with_value_aliases,
)
from tillhouse.operators.inventory import POSITION_KEYS, build_inventory_baseline
from tillhouse.operators.relational import (
    get_latest_rows,
    top_k_per_group,
    filter_by_values,
)
from tillhouse.operators.sales import (
    join_lines_to_warranty_terms,
    compute_gross_margin,
    compute_net_revenue,
    match_returns_to_purchases,
    triage_returns,
    with_store_revenue,
    with_warranty_status,
)
from tillhouse.plans.defaults import AS_OF, BUSINESS_DAY, LEDGER_START
from tillhouse.plans.documents import read_warranties, warranty_extraction_load
from tillhouse.plans.inventory import conform_raw_transactions
from tillhouse.sources.readers import read_source, read_table
from tillhouse.sources.workspace import output_folder


def _get_latest_warranty_terms(warranties: DataFrame, *columns: str) -> DataFrame:
    return get_latest_documents(warranties, "product_id").select("product_id", *columns)


def store_net_revenue(
    spark: SparkSession, data_dir: str, *, day: date = BUSINESS_DAY, n: int = 20
) -> DataFrame:
    """Rank stores by net revenue for one business day, including returns."""
    checkouts = filter_by_values(
        read_table(spark, data_dir, "pos_transactions"), business_date=day
    )
    store_revenue = compute_net_revenue(checkouts, ["store_id"])
    return store_revenue.orderBy(
        desc_nulls_last("net_transaction_revenue"), "store_id"
    ).limit(n)


def payment_breakdown(
    spark: SparkSession, data_dir: str, *, day: date | None = None
) -> DataFrame:
    """Aggregate net revenue by business day and payment method for checkouts with a positive total."""
    checkouts = filter_by_values(
        read_table(spark, data_dir, "pos_transactions"), business_date=day
    )
    return compute_net_revenue(
        checkouts, ["business_date", "payment_method"], positive_only=True
    )


def store_snapshot(
    spark: SparkSession, data_dir: str, *, day: date = BUSINESS_DAY
) -> DataFrame:
    """Return units on hand per store and item, joined to the store's gross revenue for ``day``."""
    baseline = build_inventory_baseline(
        read_table(spark, data_dir, "store_inventory"),
        read_table(spark, data_dir, "store_nodes"),
    )
    checkouts = filter_by_values(
        read_table(spark, data_dir, "pos_transactions"), business_date=day
    )
    return with_store_revenue(baseline, checkouts).select(
        *POSITION_KEYS,
        "store_name",
        col("on_hand").alias("units_on_hand"),
        "gross_revenue",
        "transaction_count",
    )


def gross_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, cost of goods and gross margin per store and product category."""
    checkouts = read_table(spark, data_dir, "pos_transactions")
    return compute_gross_margin(
        checkouts,
        read_table(spark, data_dir, "store_inventory"),
        ["store_id", "category"],
    )


def warranty_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    transaction_id: str = "TXN-20260910-100000000",
    stored_warranties: str | None = None,
) -> DataFrame:
    """Return the line items of one transaction with each product's warranty terms.

    Only those products' certificates are read from ``stored_warranties``, or fully extracted if it is not provided.
    """
    header_columns = [
        "business_date",
        "customer_loyalty_tier",
        "store_id",
        "payment_method",
    ]
    warranty_columns = [
        "warranty_duration_months",
        "service_level",
        "coverage_scope_details",
        "exclusions_and_limitations",
        "official_retailer_guarantee_and_sla",
        "support_url",
    ]
    receipt = read_table(spark, data_dir, "pos_transactions").filter(
        col("transaction_id") == transaction_id
    )
    product_ids = [
        item_id
        for (item_ids,) in receipt.select("items.item_id").take(1)
        for item_id in item_ids or []
        if item_id
    ]
    warranties = read_warranties(spark, data_dir, stored_warranties).filter(
        col("product_id").isin(product_ids)
    )
    lines = join_lines_to_warranty_terms(
        receipt,
        _get_latest_warranty_terms(warranties, *warranty_columns),
        header_columns,
        "item_name",
        "unit_price",
    )
    product_name = col("item_name").alias("product_name")
    return lines.select(
        "transaction_id",
        "line_no",
        *header_columns,
        "product_id",
        product_name,
        "unit_price",
        *warranty_columns,
    )


def warranty_status(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = BUSINESS_DAY,
    customer_id: str | None = None,
    store_id: str | None = None,
    payment_method: str | None = None,
    stored_warranties: str | None = None,
) -> DataFrame:
    """Return each purchased line item's warranty status as of ``day``, with the source certificate URI."""
    header_columns = ["customer_id", "business_date", "store_id", "payment_method"]
    checkouts = read_table(spark, data_dir, "pos_transactions")
    filtered_checkouts = filter_by_values(
        checkouts,
        customer_id=customer_id,
        store_id=store_id,
        payment_method=payment_method,
    )
    warranties = read_warranties(spark, data_dir, stored_warranties)
    terms = _get_latest_warranty_terms(
        warranties, "warranty_duration_months", "support_url", URI
    )
    status_columns = [
        "warranty_duration_months",
        "elapsed_months",
        "warranty_status",
        "support_url",
        URI,
    ]
    lines = with_warranty_status(
        join_lines_to_warranty_terms(filtered_checkouts, terms, header_columns), day
    )
    return lines.select(
        "transaction_id", "line_no", *header_columns, "product_id", *status_columns
    )


def return_warranty_triage(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    stored_warranties: str | None = None,
    extractor: Extractor = with_value_aliases(
        labelled_lines, "warranty_duration_months", {"one year": "12"}
    ),
) -> DataFrame:
    """Check every returned item against the customer's purchases and the stored warranty terms.

    Without ``stored_warranties``, the certificates are first extracted and stored under ``output_dir``.
    """
    if stored_warranties is None:
        folder = output_folder(spark, output_dir)
        warranty_extraction_load(
            spark, data_dir, output_dir=folder, extractor=extractor
        )
        stored_warranties = f"{folder}/warranties"
    terms = _get_latest_warranty_terms(
        read_source(spark, stored_warranties), "warranty_duration_months", URI
    )
    triaged = triage_returns(
        match_returns_to_purchases(read_table(spark, data_dir, "pos_transactions")),
        terms,
    )
    purchase_id = col("purchase.transaction_id").alias("purchase_transaction_id")
    verdict_columns = ["elapsed_months", "warranty_duration_months", URI, "verdict"]
    return triaged.select(
        "transaction_id",
        "line_no",
        "customer_id",
        "item_id",
        purchase_id,
        *verdict_columns,
    )


def top_promo_offenders(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    days: int = 7,
    n: int = 20,
) -> DataFrame:
    """Rank cashiers by promo-abuse alert count over the last ``days`` days."""
    return top_offenders(
        read_table(spark, data_dir, "anomaly_alerts"), as_of - timedelta(days), n
    )


def top_offender_audit(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Return the top promo offender's checkouts across all stores, with card numbers masked."""
    offender = top_promo_offenders(spark, data_dir, as_of=as_of, days=days, n=1).select(
        "cashier_id", "alert_count"
    )
    # The ranking is limited to one row, so it is safe to broadcast.
    offender_checkouts = read_table(spark, data_dir, "pos_transactions").join(
        broadcast(offender), "cashier_id"
    )
    masked_card = masks.card_number(col("card_number")).alias("masked_card_number")
    return deduplicate_checkouts(
        offender_checkouts,
        *offender.columns,
        "store_id",
        "event_timestamp",
        "payment_method",
        "discount",
        "total",
        masked_card,
    )


def cashier_override_rate(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Compute each cashier's ratio of promo-abuse alerts to all alerts over the last ``days`` days."""
    return override_rate(
        read_table(spark, data_dir, "anomaly_alerts"), as_of - timedelta(days)
    )


def cashier_checkout_log(
    spark: SparkSession,
    data_dir: str,
    *,
    cashier_id: str | None = None,
    start: date | None = LEDGER_START,
    until: date | None = BUSINESS_DAY,
    n: int = 10,
) -> DataFrame:
    """Return each cashier's earliest ``n`` conformed checkouts for auditing."""
    transactions = conform_raw_transactions(
        spark, data_dir, start=start, until=until
    ).dropna(subset="cashier_id")
    order_by = [asc_nulls_last("event_ts"), "transaction_id"]
    earliest = top_k_per_group(
        filter_by_values(transactions, cashier_id=cashier_id),
        ["cashier_id"],
        order_by,
        n,
        "log_position",
    )
    detail_columns = [
        "event_ts",
        "store_id",
        "pos_terminal_id",
        "payment_method",
        "total_amount_usd",
    ]
    return earliest.select(
        "cashier_id", "log_position", "transaction_id", *detail_columns
    )


def alert_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    store_id: str | None = None,
) -> DataFrame:
    """Count alerts per store, type and source, overall and in the last 24 hours."""
    alerts = filter_by_values(
        read_table(spark, data_dir, "anomaly_alerts"), store_id=store_id
    )
    return count_alerts(alerts, as_of - timedelta(hours=24)).withColumnRenamed(
        "recent_count", "last_24h_count"
    )


def latest_activity(spark: SparkSession, data_dir: str, *, n: int = 5) -> DataFrame:
    """Return the latest checkouts and alerts as a freshness check on both feeds."""
    detail_columns = ["transaction_id", "store_id", "cashier_id"]

    def get_latest_feed_rows(
        df: DataFrame, feed: str, id_column: str, time_column: str
    ) -> DataFrame:
        latest = get_latest_rows(
            df, time_column, [id_column, *detail_columns], n, "recency"
        )
        record_columns = [
            col(id_column).alias("record_id"),
            col(time_column).alias("event_ts"),
        ]
        return latest.select(
            lit(feed).alias("feed"), "recency", *record_columns, *detail_columns
        )

    checkouts = read_table(spark, data_dir, "pos_transactions").select(
        "event_timestamp", *detail_columns
    )
    alerts = get_latest_feed_rows(
        read_table(spark, data_dir, "anomaly_alerts"), "alerts", "alert_id", "alert_ts"
    )
    return get_latest_feed_rows(
        checkouts, "transactions", "transaction_id", "event_timestamp"
    ).unionByName(alerts)
