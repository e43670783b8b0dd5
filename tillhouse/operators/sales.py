"""Revenue, margin, warranty coverage and returns analysis for checkouts, plus the relational sales model."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    inline,
    lit,
    posexplode,
    struct,
    try_divide,
    try_multiply,
    when,
)

from tillhouse.functions import masks
from tillhouse.functions.arithmetic import (
    MONEY_TYPE,
    from_cents,
    to_cents,
    zero_if_null,
)
from tillhouse.functions.timestamps import months_elapsed, utc_date
from tillhouse.operators.checkouts import (
    basket,
    explode_checkout_lines,
    deduplicate_checkouts,
)
from tillhouse.operators.inventory import POSITION_KEYS, get_current_stock
from tillhouse.operators.relational import skew_join, add_exclusive_running_totals

# Placeholder customer ID shared by all guest checkouts.
GUEST = "GUEST"


def compute_net_revenue(
    checkouts: DataFrame, group_columns: Sequence[str], positive_only: bool = False
) -> DataFrame:
    """Compute the transaction count, net revenue (subtotal - discount + tax) and units sold per group.

    A checkout with a null amount is counted but adds no revenue. ``positive_only`` excludes returns
    and voided checkouts, matching the business glossary definition.
    """
    if positive_only:
        checkouts = checkouts.filter(col("total") > 0)
    net_revenue = (col("subtotal_amount") - col("discount") + col("tax_amount")).alias(
        "net"
    )
    return (
        deduplicate_checkouts(checkouts, *group_columns, net_revenue, "total_quantity")
        .groupBy(*group_columns)
        .agg(
            count("*").alias("total_transactions"),
            F.sum("net").cast(MONEY_TYPE).alias("net_transaction_revenue"),
            F.sum("total_quantity").alias("total_units_sold"),
        )
    )


def with_store_revenue(baseline: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Add the store's ``gross_revenue`` and ``transaction_count`` to each position, or 0 if it has no checkouts."""
    store_revenue = (
        deduplicate_checkouts(checkouts, "store_id", "total")
        .groupBy("store_id")
        .agg(
            F.sum("total").alias("gross_revenue"), count("*").alias("transaction_count")
        )
    )
    return (
        skew_join(baseline, store_revenue, "store_id", "left")
        .withColumn("gross_revenue", zero_if_null("gross_revenue").cast(MONEY_TYPE))
        .withColumn("transaction_count", zero_if_null("transaction_count"))
    )


def compute_gross_margin(
    checkouts: DataFrame, inventory: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compute revenue, cost of goods and gross margin, grouped by any of ``store_id``, ``item_id`` and ``category``.

    Unit cost comes from each position's latest inventory count. Lines with no cost, price or quantity are excluded.
    Lines are pre-aggregated, so the join processes one row per position and category instead of one per line.
    """
    line_fields = ["item_id", "category", "quantity", "unit_price", "item_discount"]
    lines = explode_checkout_lines(checkouts, ["store_id"], line_fields).dropna(
        subset=["quantity", "unit_price"]
    )
    paid_cents = col("quantity") * to_cents(col("unit_price")) - zero_if_null(
        to_cents(col("item_discount"))
    )
    position_sales = lines.groupBy(*POSITION_KEYS, "category").agg(
        F.sum(paid_cents).alias("paid"), F.sum("quantity").alias("units")
    )
    unit_costs = (
        get_current_stock(inventory)
        .select(*POSITION_KEYS, to_cents(col("cost_price_usd")).alias("unit_cost"))
        .dropna()
    )
    revenue = F.sum("paid")
    cost = F.sum(col("units") * col("unit_cost"))
    return (
        position_sales.join(unit_costs, POSITION_KEYS)
        .groupBy(*group_columns)
        .agg(
            from_cents(revenue).alias("revenue"),
            from_cents(cost).alias("cost_of_goods"),
            try_divide(revenue - cost, revenue).alias("gross_margin"),
        )
    )


def join_lines_to_warranty_terms(
    checkouts: DataFrame, terms: DataFrame, columns: Sequence[str], *line_fields: str
) -> DataFrame:
    """Join each checkout line to its product's warranty terms. ``terms`` must have one row per ``product_id``."""
    lines = explode_checkout_lines(
        checkouts, columns, ["item_id", *line_fields]
    ).withColumnRenamed("item_id", "product_id")
    return skew_join(lines, terms, "product_id")


def with_warranty_status(lines: DataFrame, as_of_date: date) -> DataFrame:
    """Add ``elapsed_months`` since the purchase and ``warranty_status``. A null duration is treated as expired."""
    is_covered = col("elapsed_months") <= col("warranty_duration_months")
    with_elapsed_months = lines.withColumn(
        "elapsed_months", months_elapsed(col("business_date"), lit(as_of_date))
    )
    return with_elapsed_months.withColumn(
        "warranty_status", when(is_covered, "COVERED").otherwise("EXPIRED")
    )


def match_returns_to_purchases(checkouts: DataFrame) -> DataFrame:
    """As-of join each returned line to the customer's latest strictly earlier ``purchase`` of the same item.

    Purchases and returns are unioned into one timeline per customer and item to avoid a many-to-many join.
    """
    header_columns = ["customer_id", "event_timestamp", "business_date"]
    join_keys = ["customer_id", "item_id"]
    return_checkouts = checkouts.filter(array_min("items.quantity") < 0)
    returns = explode_checkout_lines(
        return_checkouts, header_columns, ["item_id", "quantity"]
    ).filter(col("quantity") < 0)
    is_traceable = (
        (col("customer_id") != GUEST) & col("item_id").isNotNull()
    ).eqNullSafe(True)
    traceable_returns = returns.filter(is_traceable)
    lines = checkouts.select(
        "transaction_id", *header_columns, inline(basket("item_id", "quantity"))
    )
    return_keys = traceable_returns.select(*join_keys).distinct()
    purchases = skew_join(
        lines.filter(is_traceable & (col("quantity") > 0)),
        return_keys,
        join_keys,
        "left_semi",
    )
    timeline = purchases.distinct().unionByName(
        traceable_returns, allowMissingColumns=True
    )
    purchase = when(
        col("quantity") > 0,
        struct("event_timestamp", "transaction_id", "business_date"),
    )
    # Returns have negative quantities, so they sort first on timestamp ties and match only strictly earlier purchases.
    sort_columns = ["event_timestamp", "quantity"]
    with_date_slice = timeline.withColumn("slice", utc_date("event_timestamp"))
    with_purchase = add_exclusive_running_totals(
        with_date_slice,
        join_keys,
        sort_columns,
        F.max,
        {"purchase": purchase},
        initial=None,
    ).drop("slice")
    return with_purchase.filter(col("quantity") < 0).unionByName(
        returns.filter(~is_traceable), allowMissingColumns=True
    )


def triage_returns(returns: DataFrame, terms: DataFrame) -> DataFrame:
    """Add each returned item's warranty ``terms``, the ``elapsed_months`` since its purchase, and a ``verdict``."""
    item_terms = terms.withColumnRenamed("product_id", "item_id").withColumn(
        "has_certificate", lit(True)
    )
    elapsed_months = months_elapsed(col("purchase.business_date"), col("business_date"))
    verdict = (
        when(col("purchase").isNull(), "NO_PURCHASE")
        .when(col("has_certificate").isNull(), "NO_CERTIFICATE")
        .when(elapsed_months <= col("warranty_duration_months"), "COVERED")
        .otherwise("EXPIRED")
    )
    joined = skew_join(returns, item_terms, "item_id", "left")
    return joined.withColumns(
        {"elapsed_months": elapsed_months, "verdict": verdict}
    ).drop("has_certificate")


def build_sales_records(events: DataFrame) -> DataFrame:
    """Map typed strict events to the sales schema, adding the UTC date and masking the card number."""
    return events.select(
        "store_id",
        "transaction_id",
        "pos_terminal_id",
        "cashier_id",
        "customer_id",
        "transaction_timestamp",
        col("gross_total").alias("gross_amount"),
        col("total_discount").alias("discount_amount"),
        col("payment.tender_type").alias("payment_method"),
        masks.card_number(col("payment.card_number")).alias("card_number_masked"),
        utc_date("transaction_timestamp").alias("transaction_date"),
        "basket",
    )


def explode_line_items(records: DataFrame) -> DataFrame:
    """Explode the baskets from ``build_sales_records`` into lines numbered from 1. Values that overflow become null."""
    header_columns = ["store_id", "transaction_id", "transaction_date"]
    quantity = col("line.quantity")
    price = col("line.unit_price")
    return records.select(
        *header_columns, posexplode("basket").alias("offset", "line")
    ).select(
        *header_columns,
        (col("offset") + 1).alias("line_item_id"),
        "line.product_id",
        quantity.try_cast("int").alias("quantity"),
        price,
        try_multiply(quantity, price).try_cast(MONEY_TYPE).alias("line_total"),
    )
