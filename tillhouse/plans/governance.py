"""Jobs that apply role-based access control and scan assistant conversations for PII and prompt injection."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.functions import masks
from tillhouse.operators.checkouts import deduplicate_checkouts
from tillhouse.operators.governance import (
    Access,
    ColumnPolicy,
    Principal,
    RowGrant,
    apply_column_policy,
    apply_access_policies,
    expand_rows_by_principal,
    tag_audit,
    tag_columns,
)
from tillhouse.operators.inventory import DAILY_POSITION_KEYS
from tillhouse.operators.ledger import REVENUE
from tillhouse.operators.relational import union_all
from tillhouse.operators.screening import INJECTION_PATTERNS, scan_pii, screen_messages
from tillhouse.operators.telemetry import extract_events
from tillhouse.plans.defaults import BUSINESS_DAY, LEDGER_START
from tillhouse.plans.inventory import ledger_rows
from tillhouse.sources.readers import read_source, read_table
from tillhouse.sources.workspace import output_folder
from tillhouse.sources.writers import write_table

CHECKOUT_LOG_COLUMNS = (
    "message_id",
    "transaction_id",
    "store_id",
    "cashier_id",
    "customer_id",
    "customer_name",
    "payment_method",
    "total_amount",
    "total_amount_usd",
)
CHECKOUT_LOG_TAGS = {
    "customer_name": "customer_name",
    "customer_id": "customer_id",
    "total_amount": "financial_amount",
    "total_amount_usd": "financial_amount",
    "store_id": "store_metadata",
}
_LOG_MASKS = {
    "customer_name": masks.hashed,
    "customer_id": masks.last_four,
    "financial_amount": masks.type_default,
    "store_metadata": masks.type_default,
}
CHECKOUT_LOG_POLICY = ColumnPolicy(
    masks=_LOG_MASKS,
    grants={
        "data_lead": dict.fromkeys(_LOG_MASKS, Access.RAW),
        "analyst": dict.fromkeys(_LOG_MASKS, Access.MASKED),
    },
)

CARD_POLICY = ColumnPolicy(
    masks={"card_number": masks.card_number},
    grants={"auditor": {"card_number": Access.RAW}},
    default=Access.MASKED,
)
CHECKOUT_PRINCIPALS = (
    Principal("auditor"),
    Principal("store_manager", "STORE_017"),
    Principal("associate"),
)
CHECKOUT_GRANTS = (
    RowGrant("auditor", all_rows=True),
    RowGrant("store_manager", own_store=True),
)

_ANALYST_STORES = ("STORE_048", "STORE_009")
LEDGER_PRINCIPALS = (
    Principal("data_lead"),
    Principal("analyst"),
    Principal("store_manager", "STORE_017"),
    Principal("area_manager", "STORE_009"),
    Principal("restricted"),
)
LEDGER_GRANTS = (
    RowGrant("data_lead", all_rows=True),
    RowGrant("analyst", stores=_ANALYST_STORES),
    RowGrant("store_manager", own_store=True),
    RowGrant("area_manager", stores=_ANALYST_STORES),
    RowGrant("area_manager", own_store=True),
)


def governed_checkout_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    role: str = "analyst",
    columns: Sequence[str] = CHECKOUT_LOG_COLUMNS,
    policy: ColumnPolicy = CHECKOUT_LOG_POLICY,
) -> DataFrame:
    """Write the checkout log with sensitivity tags and a tag audit, and return it under the role's column policy."""
    folder = output_folder(spark, output_dir)
    checkout_log = read_table(spark, data_dir, "bronze_pos_events").select(
        *CHECKOUT_LOG_COLUMNS
    )
    write_table(tag_columns(checkout_log, CHECKOUT_LOG_TAGS), f"{folder}/checkout_log")
    published = read_source(spark, f"{folder}/checkout_log")
    write_table(
        tag_audit(spark, {"checkout_log": published}).coalesce(1), f"{folder}/tag_audit"
    )
    return apply_column_policy(published, role, policy, columns)


def role_based_checkout_view(
    spark: SparkSession,
    data_dir: str,
    *,
    readers: Sequence[Principal] = CHECKOUT_PRINCIPALS,
    grants: Sequence[RowGrant] = CHECKOUT_GRANTS,
    policy: ColumnPolicy = CARD_POLICY,
) -> DataFrame:
    """Return the checkouts visible to each principal, with card numbers raw or masked according to role."""
    columns = ["store_id", "cashier_id", "event_timestamp", "total", "card_number"]
    checkouts = deduplicate_checkouts(
        read_table(spark, data_dir, "pos_transactions"), *columns
    )
    tagged = tag_columns(checkouts, {"card_number": "card_number"})
    return union_all(
        apply_access_policies(tagged, principal, grants, policy).select(
            lit(principal.role).alias("role"), "*"
        )
        for principal in readers
    )


def ledger_row_access(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = LEDGER_START,
    until: date | None = BUSINESS_DAY,
    stored_ledger: str | None = None,
    readers: Sequence[Principal] = LEDGER_PRINCIPALS,
    grants: Sequence[RowGrant] = LEDGER_GRANTS,
) -> DataFrame:
    """Apply row-level security to the ledger for each principal. Principals without a grant get no rows."""
    ledger = ledger_rows(
        spark, data_dir, start=start, until=until, stored_ledger=stored_ledger
    )
    return expand_rows_by_principal(
        ledger.select(*DAILY_POSITION_KEYS, "store_name", "city", REVENUE),
        readers,
        grants,
    )


def _read_text_events(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return extract_events(
        read_table(spark, data_dir, "agent_events"), kind, "text"
    ).dropna(subset="text")


def response_pii_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and redact card and phone numbers in the assistant's logged responses."""
    return scan_pii(
        _read_text_events(spark, data_dir, "AGENT_COMPLETED").select(
            "event_id", "session_id", "text"
        ),
        "text",
    )


def prompt_injection_screen(
    spark: SparkSession,
    data_dir: str,
    *,
    patterns: Mapping[str, str] = INJECTION_PATTERNS,
) -> DataFrame:
    """Scan logged user messages for prompt injection, returning one violation per message and matched pattern."""
    violations = screen_messages(
        _read_text_events(spark, data_dir, "USER_MESSAGE"), "text", patterns
    )
    return violations.select("event_id", "matched_pattern", "event_ts", "session_id")
