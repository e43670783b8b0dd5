"""Data quality scans of the core tables. Each appends to a results table so that quality can be tracked over time."""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.operators.profiling import (
    estimate_profile,
    summarize_profiles,
    profile_tables,
)
from tillhouse.operators.quality import RowRule, evaluate_rules
from tillhouse.sources.readers import read_table
from tillhouse.sources.workspace import output_folder
from tillhouse.sources.writers import write_table

CORE_TABLES = ("pos_transactions", "anomaly_alerts", "store_inventory")
CHECKOUT_RULES = (
    RowRule.not_null("transaction_id_present", "transaction_id"),
    RowRule("total_adds_up", "total = subtotal_amount - discount + tax_amount"),
    RowRule("lines_within_units", "item_count <= total_quantity"),
)


def _append_scan(results: DataFrame, target: str, started_at: datetime) -> DataFrame:
    """Append scan results under a new ``scan_id`` and return the written rows."""
    scan_id = f"scan-{started_at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    scan_rows = results.withColumns(
        {"scan_id": lit(scan_id), "scan_started": lit(started_at)}
    )
    return write_table(scan_rows, target, "append", partition_by=["scan_id"]).filter(
        col("scan_id") == scan_id
    )


def table_profile_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tables: Sequence[str] = CORE_TABLES,
) -> DataFrame:
    """Compute exact column profiles for the given tables and write them along with a summary per table."""
    output_path = output_folder(spark, output_dir)
    started_at = datetime.now(UTC)
    profile = profile_tables(
        {name: read_table(spark, data_dir, name) for name in tables}
    )
    written = _append_scan(profile, f"{output_path}/column_profiles", started_at)
    write_table(
        summarize_profiles(written), f"{output_path}/profile_summaries", "append"
    )
    return written.select(*profile.columns)


def approximate_table_profile(
    spark: SparkSession, data_dir: str, *, table: str = "pos_transactions"
) -> DataFrame:
    """Estimate distinct counts and quartiles of a table's scalar columns, at a fraction of an exact profile's cost."""
    return estimate_profile(read_table(spark, data_dir, table))


def transaction_quality_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Sequence[RowRule] = CHECKOUT_RULES,
) -> DataFrame:
    """Evaluate the completeness and integrity rules on all checkouts and write one result per rule."""
    started_at = datetime.now(UTC)
    rule_results = evaluate_rules(
        read_table(spark, data_dir, "pos_transactions"), rules
    )
    written = _append_scan(
        rule_results, f"{output_folder(spark, output_dir)}/rule_verdicts", started_at
    )
    return written.select(*rule_results.columns)
