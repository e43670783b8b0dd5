"""Compute stock positions and join them with daily sales. A position is one item in one store."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    get,
    greatest,
    ifnull,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from tillhouse.functions.arithmetic import exact_sum, zero_if_null
from tillhouse.functions.timestamps import period_number
from tillhouse.operators.checkouts import explode_checkout_lines
from tillhouse.operators.relational import (
    dedup_latest,
    skew_join,
    repartition_across_cores,
    add_exclusive_running_totals,
)

POSITION_KEYS = ["store_id", "item_id"]
DAILY_POSITION_KEYS = ["business_date", *POSITION_KEYS]
SALES_LINE_FIELDS = ("item_id", "quantity")
SAFETY_STOCK = 3


def total_on_hand() -> Column:
    """Return shelf plus backroom stock, or null if either quantity is null."""
    return col("shelf_qty").cast("long") + col("backroom_qty")


def get_current_stock(inventory: DataFrame) -> DataFrame:
    """Return the latest snapshot per position, with an ``on_hand`` total that treats null quantities as 0."""
    on_hand = zero_if_null("shelf_qty").cast("long") + zero_if_null("backroom_qty")
    return dedup_latest(inventory, POSITION_KEYS, ["snapshot_id"]).withColumn(
        "on_hand", on_hand
    )


def build_inventory_baseline(
    inventory: DataFrame, stores: DataFrame, city_column: str = "city"
) -> DataFrame:
    """Return the current stock of every position in a known store, with the store's name and ``city_column``."""
    stock_columns = [
        "unit_price_usd",
        "opening_qty",
        "shelf_qty",
        "backroom_qty",
        "on_hand",
    ]
    store_lookup = stores.groupBy("store_id").agg(
        F.max(struct("store_name", col(city_column).alias("city"))).alias("is")
    )
    return skew_join(
        get_current_stock(inventory).select(*POSITION_KEYS, *stock_columns),
        store_lookup.select("store_id", "is.*"),
        "store_id",
    )


def aggregate_daily_sales(transactions: DataFrame) -> DataFrame:
    """Aggregate net ``units`` per date, store and item, with store ``revenue`` on rows with a null ``item_id``.

    One aggregation computes both, so the transactions are scanned once.
    """
    null_item = lit(None).cast("string")
    null_amount = lit(None).cast("double")

    def make_entry(item: Column, quantity: Column, amount: Column) -> Column:
        return struct(
            item.alias("item_id"),
            quantity.cast("long").alias("quantity"),
            amount.alias("amount"),
        )

    revenue_entries = array(make_entry(null_item, lit(0), col("total_amount_usd")))
    line_entries = transform(
        "items", lambda line: make_entry(line["item_id"], line["quantity"], null_amount)
    )
    entries = transactions.select(
        "business_date",
        "store_id",
        inline(concat(revenue_entries, ifnull(line_entries, array()))),
    )
    return entries.groupBy(*DAILY_POSITION_KEYS).agg(
        F.sum("quantity").alias("units"), exact_sum(col("amount"), 2).alias("revenue")
    )


def get_daily_store_revenue(sales: DataFrame) -> DataFrame:
    """Return gross revenue per date and store from the output of ``aggregate_daily_sales``."""
    revenue = zero_if_null("revenue").alias("intraday_gross_revenue_usd")
    return sales.filter(col("item_id").isNull()).select(
        "business_date", "store_id", revenue
    )


def aggregate_daily_revenue(transactions: DataFrame) -> DataFrame:
    """Compute the same result as ``get_daily_store_revenue`` directly from transactions, without reading line items."""
    revenue = zero_if_null(exact_sum(col("total_amount_usd"), 2)).alias(
        "intraday_gross_revenue_usd"
    )
    return transactions.groupBy("business_date", "store_id").agg(revenue)


def get_daily_sku_units(sales: DataFrame) -> DataFrame:
    """Return units sold per date, store and item from ``aggregate_daily_sales``, net of returns and floored at 0."""
    units = greatest("units", lit(0)).alias("daily_units")
    return sales.filter(col("item_id").isNotNull()).select(*DAILY_POSITION_KEYS, units)


def get_trading_days(sales: DataFrame) -> DataFrame:
    """Return one row with the sorted ``days`` on which any store traded. The array size is bounded by the calendar."""
    return sales.agg(sort_array(collect_set("business_date")).alias("days"))


def _collect_daily_entries(
    daily_values: DataFrame, days: DataFrame, keys: list[str], measure: str
) -> DataFrame:
    """Collect a measure into one sorted, sparse array of (day index, value) entries per key."""
    indexed = skew_join(
        daily_values,
        days.select(posexplode("days").alias("day", "business_date")),
        "business_date",
    )
    entries = sort_array(collect_list(struct("day", col(measure).alias("value"))))
    return indexed.groupBy(*keys).agg(entries.alias(measure))


def _to_dense_daily_array(entries: Column) -> Column:
    """Convert sparse entries from ``_collect_daily_entries`` to an array indexed by day, filling gaps with zeros."""

    def pad_entry(entry: Column, index: Column) -> Column:
        previous_day = coalesce(get(entries, index - 1)["day"], lit(-1))
        return concat(
            array_repeat(lit(0), entry["day"] - previous_day - 1), array(entry["value"])
        )

    return flatten(transform(entries, pad_entry))


def build_position_grid(baseline: DataFrame, sales: DataFrame) -> DataFrame:
    """Return one row per position and date on which any store traded, with daily revenue and units (0 if no sales).

    Only positions and sales are shuffled. The final join adds store revenue, then positions are exploded by date with
    no further shuffle. Each row costs two array lookups, regardless of the number of dates.
    """
    revenue_column = "intraday_gross_revenue_usd"
    units_column = "daily_units"
    days = get_trading_days(sales)
    stock_with_units = repartition_across_cores(
        baseline.join(
            _collect_daily_entries(
                get_daily_sku_units(sales), days, POSITION_KEYS, units_column
            ),
            POSITION_KEYS,
            "left",
        ),
        *POSITION_KEYS,
    )
    store_revenue = _collect_daily_entries(
        get_daily_store_revenue(sales), days, ["store_id"], revenue_column
    )
    positions = skew_join(
        stock_with_units,
        store_revenue.withColumn(
            revenue_column, _to_dense_daily_array(col(revenue_column))
        ),
        "store_id",
        "left",
    )
    grid = positions.withColumn(
        units_column, _to_dense_daily_array(col(units_column))
    ).select("*", posexplode(days.scalar()).alias("day", "business_date"))
    return grid.withColumns(
        {
            name: zero_if_null(get(name, "day"))
            for name in (revenue_column, units_column)
        }
    ).drop("day")


def compute_inventory_metrics(grid: DataFrame, trading_hours: int = 12) -> DataFrame:
    """Compute the glossary's stock metrics. Unlike in the ledger, cover assumes uniform demand over trading hours."""
    on_hand = total_on_hand()
    cover_hours = try_divide(trading_hours * on_hand, "daily_units")
    return grid.select(
        *DAILY_POSITION_KEYS,
        on_hand.alias("total_on_hand"),
        try_divide(100.0 * col("shelf_qty"), on_hand).alias("shelf_stock_ratio"),
        cover_hours.alias("cover_hours"),
        when(cover_hours <= 6, "CRITICAL_BURN_SPIKE")
        .when(cover_hours <= 12, "MONITOR_VELOCITY")
        .alias("risk_band"),
    )


def units_sold(checkouts: DataFrame) -> DataFrame:
    """Return net ``units_sold`` per position, deduplicating redelivered checkouts."""
    lines = explode_checkout_lines(checkouts, ["store_id"], SALES_LINE_FIELDS)
    return lines.groupBy(*POSITION_KEYS).agg(
        zero_if_null(F.sum("quantity")).alias("units_sold")
    )


def get_shipments_for_day(edges: DataFrame, day: date) -> DataFrame:
    """Return one day's shipments with their ``edge_id``, lot, receiving store and quantity."""
    shipments = edges.filter(
        (col("label") == "SHIPPED") & (col("edge_date") == lit(day))
    )
    return shipments.select(
        "edge_id", "batch_id", col("target_id").alias("store_id"), "quantity_shipped"
    )


def get_receipts_for_day(edges: DataFrame, lots: DataFrame, day: date) -> DataFrame:
    """Return the units each position receives from shipments on the given day."""
    items = skew_join(
        get_shipments_for_day(edges, day),
        lots.select("batch_id", "item_id"),
        "batch_id",
    )
    return items.groupBy(*POSITION_KEYS).agg(
        F.sum("quantity_shipped").alias("receipts")
    )


def compute_opening_availability(
    inventory: DataFrame, receipts: DataFrame, safety_stock: int = SAFETY_STOCK
) -> DataFrame:
    """Compute each position's opening available-to-promise quantity: on-hand stock plus receipts, less safety stock."""
    received = zero_if_null("receipts")
    return (
        get_current_stock(inventory)
        .join(receipts, POSITION_KEYS, "left")
        .select(
            *POSITION_KEYS,
            col("on_hand").alias("base_on_hand"),
            received.alias("receipts"),
            lit(0).cast("long").alias("units_sold"),
            (col("on_hand") + received - safety_stock).alias("available_to_promise"),
        )
    )


def deduct_sales(availability: DataFrame, sales: DataFrame) -> DataFrame:
    """Deduct new ``units_sold`` from ``available_to_promise``, ignoring positions not in ``availability``."""
    new_sales = sales.withColumnRenamed("units_sold", "further")
    units = zero_if_null("further")
    return (
        availability.join(new_sales, POSITION_KEYS, "left")
        .withColumn("units_sold", col("units_sold") + units)
        .withColumn("available_to_promise", col("available_to_promise") - units)
        .drop("further")
    )


def find_oversold_sales(
    movements: DataFrame, stock: DataFrame, safety_stock: int = SAFETY_STOCK
) -> DataFrame:
    """Return sales that exceed their position's available-to-promise quantity, with the ``available_after`` balance.

    A movement is a position's net ``units`` in one transaction, or units ``received`` if it has no transaction.
    Receipts have no time of day, so all of them are applied before the first sale.
    """
    is_sale = col("transaction_id").isNotNull()
    receipts = movements.groupBy(*POSITION_KEYS).agg(
        zero_if_null(F.sum("received")).alias("receipts")
    )
    opening_stock = stock.select(
        *POSITION_KEYS, col("on_hand").alias("base_on_hand")
    ).join(receipts, POSITION_KEYS)
    sales = movements.filter(is_sale).withColumn(
        "slice", period_number("event_timestamp", timedelta(minutes=10))
    )
    running_totals = add_exclusive_running_totals(
        sales,
        POSITION_KEYS,
        ["event_timestamp", "transaction_id"],
        F.sum,
        {"sold": col("units")},
    )
    available = (
        col("base_on_hand")
        + col("receipts")
        - safety_stock
        - col("sold")
        - col("units")
    )
    sale_columns = [
        "transaction_id",
        "item_id",
        "store_id",
        "event_timestamp",
        "units",
        "base_on_hand",
        "receipts",
    ]
    balances = skew_join(running_totals, opening_stock, POSITION_KEYS).select(
        *sale_columns, available.alias("available_after")
    )
    return balances.filter((col("units") > 0) & (col("available_after") < 0))
