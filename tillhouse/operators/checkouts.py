"""Deduplicate redelivered checkouts and conform checkouts from the raw landing table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_size,
    arrays_zip,
    coalesce,
    col,
    lit,
    posexplode,
    regexp_replace,
    regexp_substr,
    when,
)
from pyspark.sql.types import StringType

from tillhouse.functions.arithmetic import zero_if_null
from tillhouse.functions.json_fields import allow_duplicate_keys, parse_array
from tillhouse.functions.timestamps import parse_date, parse_timestamp, utc_date
from tillhouse.operators.relational import dedup_latest
from tillhouse.sources.readers import in_range

# Schema of a line item in a raw basket.
RAW_LINE_TYPES = {
    "line_seq": "int",
    "item_id": "string",
    "item_name": "string",
    "category": "string",
    "quantity": "int",
    "unit_price": "double",
    "unit_price_usd": "double",
    "total_item_price": "double",
    "item_discount": "double",
    "item_net_amount": "double",
}
RAW_LINE_FIELDS = tuple(RAW_LINE_TYPES)
INGESTION_ORDER = ("ingested_at", "message_id")
_MISSING_DATE_SENTINEL = date(1970, 1, 1)


def deduplicate_checkouts(checkouts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per checkout with ``transaction_id`` and the given columns.

    Redeliveries are exact duplicates, so a distinct over the selected columns is enough. It removes duplicates
    map-side before the shuffle and lets the scan prune all other columns.
    """
    return checkouts.select("transaction_id", *columns).distinct()


def id_date() -> Column:
    """Extract the date embedded in ``transaction_id``, falling back to a sentinel date.

    The result depends only on the id, so all messages for a checkout land in the same partition regardless of
    publish time or payload.
    """
    digits = regexp_substr("transaction_id", lit(r"(?<!\d)20\d{6}(?!\d)"))
    parsed_date = regexp_replace(digits, r"(....)(..)(..)", "$1-$2-$3").try_cast("date")
    return coalesce(parsed_date, lit(_MISSING_DATE_SENTINEL))


def basket(*fields: str) -> Column:
    """Project ``items`` to the given line item fields, in a form that allows nested column pruning."""
    return arrays_zip(*(col(f"items.{field}").alias(field) for field in fields)).alias(
        "items"
    )


def explode_checkout_lines(
    checkouts: DataFrame, columns: Sequence[str], line_fields: Sequence[str]
) -> DataFrame:
    """Return one row per line item of each distinct checkout, with a 1-based ``line_no``."""
    baskets = deduplicate_checkouts(checkouts, *columns, basket(*line_fields))
    lines = baskets.select(
        "transaction_id", *columns, posexplode("items").alias("offset", "line")
    )
    return lines.select(
        "transaction_id", (col("offset") + 1).alias("line_no"), *columns, "line.*"
    )


def _is_string_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.select(column).schema[0].dataType, StringType)


def parse_items(
    raw: DataFrame, line_fields: Sequence[str] = RAW_LINE_FIELDS
) -> DataFrame:
    """Parse ``items`` from JSON into typed line items with the given fields. An array column is left unchanged."""
    if not _is_string_column(raw, "items"):
        return raw
    allow_duplicate_keys(raw.sparkSession)
    return raw.withColumn(
        "items",
        parse_array(
            col("items"), {field: RAW_LINE_TYPES[field] for field in line_fields}
        ),
    )


def parse_timestamps(raw: DataFrame) -> DataFrame:
    """Add ``event_ts`` and parse ``business_date``, falling back to the UTC date of the event."""
    raw_ts = col("event_timestamp")
    raw_date = col("business_date")
    with_event_ts = raw.withColumn(
        "event_ts",
        (
            parse_timestamp(raw_ts)
            if _is_string_column(raw, "event_timestamp")
            else raw_ts
        ),
    )
    parsed_date = (
        parse_date(raw_date) if _is_string_column(raw, "business_date") else raw_date
    )
    return with_event_ts.withColumn(
        "business_date", coalesce(parsed_date, utc_date("event_ts"))
    )


def get_latest_transactions(
    versions: DataFrame, start: date | None = None, until: date | None = None
) -> DataFrame:
    """Return the latest version of each transaction, if it has a store and a date in the inclusive range.

    Deduplication runs before filtering, so a transaction is dropped entirely if its latest version has no store
    or an out-of-range date.
    """
    latest = dedup_latest(
        versions.filter(col("transaction_id").isNotNull()),
        ["transaction_id"],
        INGESTION_ORDER,
    )
    return latest.dropna(subset=["store_id", "business_date"]).filter(
        in_range("business_date", start, until)
    )


def conform_transactions(
    raw: DataFrame,
    start: date | None = None,
    until: date | None = None,
    line_fields: Sequence[str] = RAW_LINE_FIELDS,
) -> DataFrame:
    """Parse and deduplicate raw landing rows into one typed, dated row per transaction.

    Baskets are parsed before the shuffle, so ``line_fields`` are shuffled rather than JSON text. A version outside
    the date range can still supersede one inside it, but its basket is never used and is left unparsed.
    """
    versions = parse_timestamps(raw).withColumn(
        "items", when(in_range("business_date", start, until), col("items"))
    )
    return get_latest_transactions(parse_items(versions, line_fields), start, until)


def with_basket_totals(transactions: DataFrame) -> DataFrame:
    """Add ``line_count`` and net ``units``. Both are 0 if the basket is missing or malformed."""
    units = aggregate(
        "items.quantity",
        lit(0).cast("long"),
        lambda total, quantity: total + zero_if_null(quantity),
    )
    return transactions.withColumns(
        {"line_count": zero_if_null(array_size("items")), "units": zero_if_null(units)}
    )


def build_history_rows(checkouts: DataFrame) -> DataFrame:
    """Return one history row per checkout, with its UTC ``transaction_date``."""
    history = deduplicate_checkouts(
        checkouts,
        "store_id",
        "pos_terminal_id",
        "cashier_id",
        "customer_id",
        col("event_timestamp").alias("transaction_timestamp"),
        col("subtotal_amount").alias("gross_amount"),
        col("discount").alias("discount_amount"),
        "card_number",
        "payment_method",
    )
    return history.withColumn("transaction_date", utc_date("transaction_timestamp"))
