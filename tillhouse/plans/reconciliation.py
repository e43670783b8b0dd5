"""Build the ledger table, either as a nightly full refresh or incrementally by date as new checkouts land."""

import logging
import math
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from tillhouse.concurrency import run_concurrently
from tillhouse.operators.checkouts import (
    INGESTION_ORDER,
    basket,
    conform_transactions,
    id_date,
    parse_items,
    parse_timestamps,
)
from tillhouse.operators.inventory import (
    DAILY_POSITION_KEYS,
    SALES_LINE_FIELDS,
    aggregate_daily_sales,
    build_inventory_baseline,
)
from tillhouse.operators.ledger import (
    LEDGER_SCHEMA,
    LEDGER_TYPES,
    STATUS,
    LedgerRules,
    reconcile_inventory,
    with_row_change,
)
from tillhouse.operators.quality import TableShapeError, check_shape
from tillhouse.operators.relational import dedup_latest, compute_fingerprint
from tillhouse.sources.folders import exists, write_file
from tillhouse.sources.incremental import UpsertTable
from tillhouse.sources.readers import (
    cast_declared_columns,
    read_source,
    table_path,
    in_range,
)
from tillhouse.sources.workspace import materialize
from tillhouse.sources.writers import (
    truncate_day_partitions,
    overwrite_partitions,
    table_exists,
    write_table,
)
from tillhouse.streaming.job import StreamJob

log = logging.getLogger(__name__)

DATE_COLUMN = "business_date"
_LAYOUT = {"partition_by": [DATE_COLUMN], "cluster_by": ["store_id", "item_id"]}


@dataclass(frozen=True)
class LedgerSources:
    """The ledger's three sources, each a Parquet path or a catalog table, and the name of the store city column."""

    checkouts: str
    inventory: str
    stores: str
    city_column: str = "city"

    @classmethod
    def in_folder(cls, data_dir: str) -> "LedgerSources":
        """Build the sources from the default table names under ``data_dir``."""
        return cls(
            *(
                table_path(data_dir, name)
                for name in ("bronze_pos_events", "store_inventory", "store_nodes")
            )
        )

    def raw_checkouts(self, spark: SparkSession) -> DataFrame:
        """Read the landing table. Its basket, timestamp and date columns may be strings or already typed."""
        flexible_type_columns = ("items", "event_timestamp", "business_date")
        return cast_declared_columns(
            read_source(spark, self.checkouts),
            "bronze_pos_events",
            flexible_type_columns,
        )

    def baseline(self, spark: SparkSession) -> DataFrame:
        """Return the current stock for each inventory position in a known store."""
        inventory = cast_declared_columns(
            read_source(spark, self.inventory), "store_inventory"
        )
        stores = cast_declared_columns(read_source(spark, self.stores), "store_nodes")
        return build_inventory_baseline(inventory, stores, self.city_column)

    def baseline_and_sales(
        self, spark: SparkSession, start: date | None, until: date | None
    ) -> list[DataFrame]:
        """Materialize the inventory baseline and daily sales concurrently."""
        return run_concurrently(
            spark,
            lambda: materialize(self.baseline(spark)),
            lambda: materialize_daily_sales(self.raw_checkouts(spark), start, until),
        )


def materialize_daily_sales(
    raw_checkouts: DataFrame, start: date | None, until: date | None
) -> DataFrame:
    """Aggregate and materialize daily sales, since the result is small and the position grid reads it three times."""
    return materialize(
        aggregate_daily_sales(
            conform_transactions(raw_checkouts, start, until, SALES_LINE_FIELDS)
        )
    )


@dataclass(frozen=True)
class ReconciliationRun:
    """The result of a reconciliation run: the ledger and its row counts by status."""

    ledger: DataFrame
    rows_per_status: dict[str, int]


def run_reconciliation(
    spark: SparkSession,
    sources: LedgerSources,
    target: str,
    start: date | None = None,
    until: date | None = None,
    mode: str = "overwrite",
    dry_run: bool = False,
    rules: LedgerRules = LedgerRules(),
) -> ReconciliationRun:
    """Compute, validate and write the ledger, then verify the written row count.

    ``append`` inserts only the positions and dates missing from the target. Every mode except ``error`` is
    therefore idempotent, so an interrupted run is safe to retry.
    """
    baseline, sales = sources.baseline_and_sales(spark, start, until)
    ledger = reconcile_inventory(baseline, sales, rules)
    expected_rows = math.prod(
        run_concurrently(
            spark, baseline.count, sales.select(DATE_COLUMN).distinct().count
        )
    )
    check_shape(ledger, list(LEDGER_TYPES), expected_rows)

    if mode in ("append", "ignore") and not dry_run and table_exists(spark, target):
        existing = read_source(spark, target, LEDGER_SCHEMA)
        expected_rows = existing.count()
        if mode == "append":
            ledger = materialize(
                ledger.join(existing, DAILY_POSITION_KEYS, "left_anti").select(
                    *LEDGER_TYPES
                )
            )
            expected_rows += ledger.count()

    written = write_table(ledger, target, mode, dry_run=dry_run, **_LAYOUT)
    rows_per_status = dict(written.groupBy(STATUS).count().collect())
    if sum(rows_per_status.values()) != expected_rows:
        raise TableShapeError(
            f"{target} holds {sum(rows_per_status.values())} rows, not {expected_rows}"
        )
    log.info(
        "%s rows per status: %s", "dry run" if dry_run else target, rows_per_status
    )
    return ReconciliationRun(written, rows_per_status)


@dataclass(frozen=True)
class IncrementalLedger:
    """A ledger table that ingests new checkouts by recomputing only the affected date partitions.

    It maintains two state tables: the latest version of each transaction, partitioned by business date, and a
    narrow index from transaction ID to that date. Neither depends on the baseline, the rules or the date range. If
    any of those has changed since the ledger was written, the ledger is fully rebuilt from the stored transactions.
    """

    folder: str
    baseline: DataFrame
    start: date | None = None
    until: date | None = None
    rules: LedgerRules = LedgerRules()

    @property
    def spark(self) -> SparkSession:
        return self.baseline.sparkSession

    @property
    def ledger_path(self) -> str:
        return f"{self.folder}/inventory_ledger"

    @cached_property
    def transactions(self) -> UpsertTable:
        """The table of valid transactions, partitioned by business date."""
        schema = f"""transaction_id string, store_id string, total_amount_usd double,
            items array<struct<item_id string, quantity int>>, {DATE_COLUMN} date"""
        return UpsertTable(
            self.spark,
            f"{self.folder}/transactions",
            schema,
            ["transaction_id", DATE_COLUMN],
            [DATE_COLUMN],
        )

    @cached_property
    def locations(self) -> UpsertTable:
        """The index of each transaction's latest version and business date, partitioned by the date in its ID."""
        schema = f"transaction_id string, ingested_at timestamp, message_id bigint, {DATE_COLUMN} date, id_date date"
        return UpsertTable(
            self.spark,
            f"{self.folder}/transaction_dates",
            schema,
            ["transaction_id"],
            ["id_date"],
        )

    def read(self) -> DataFrame:
        """Read the stored ledger."""
        return read_source(self.spark, self.ledger_path, LEDGER_SCHEMA)

    def load(self, raw_checkouts: DataFrame) -> None:
        """Run a full load from all raw checkouts so far, overwriting the ledger and its state tables."""
        latest_versions = materialize(self._newest_in(raw_checkouts))
        run_concurrently(
            self.spark,
            lambda: self.transactions.overwrite(
                _filter_valid_transactions(latest_versions)
            ),
            lambda: self.locations.overwrite(latest_versions),
            lambda: self._write_all_dates(_filter_valid_transactions(latest_versions)),
        )

    def follow_settings(self) -> None:
        """Rebuild the ledger unless it was written with the current baseline, rules and date range."""
        if not exists(self.spark, self._settings_marker):
            self._write_all_dates(self.transactions.read())

    def apply(self, batch: DataFrame) -> DataFrame:
        """Merge a batch of raw checkouts and return the ledger with each row's change type in ``row_change``.

        The ``locations`` index is written last, and until then the batch is still treated as new. It is therefore
        safe to retry after a failure at any point.
        """
        self.follow_settings()
        batch_id = self.locations.last_batch() + 1
        incoming = materialize(self._newest_in(batch))
        existing = self.locations.with_keys_of(incoming, batch_id).select(
            "transaction_id",
            struct(*INGESTION_ORDER).alias("known_version"),
            col(DATE_COLUMN).alias("known_day"),
        )
        is_newer = col("known_version").isNull() | (
            struct(*INGESTION_ORDER) > col("known_version")
        )
        updates = materialize(
            incoming.join(existing, "transaction_id", "left").filter(is_newer)
        )
        superseded = updates.select(
            "transaction_id", col("known_day").alias(DATE_COLUMN)
        )
        self.transactions.replace(
            self.transactions.with_keys_of(superseded, batch_id),
            _filter_valid_transactions(updates),
            batch_id,
        )

        affected_dates = _collect_business_dates(
            updates.select(DATE_COLUMN)
            .union(superseded.select(DATE_COLUMN))
            .filter(in_range(DATE_COLUMN, self.start, self.until))
        )
        is_affected_date = col(DATE_COLUMN).isin(affected_dates)
        previous_rows = materialize(self.read().filter(is_affected_date))
        sales = self._sales(self.transactions.read(days=affected_dates))
        ledger = reconcile_inventory(self.baseline, sales, self.rules)
        overwrite_partitions(ledger, self.ledger_path, **_LAYOUT)
        truncate_day_partitions(
            ledger,
            self.ledger_path,
            DATE_COLUMN,
            set(_collect_business_dates(previous_rows))
            - set(_collect_business_dates(sales)),
        )
        self.locations.upsert(updates, batch_id)

        updated_ledger = self.read()
        unaffected_rows = updated_ledger.filter(~is_affected_date).withColumn(
            "row_change", lit("unchanged")
        )
        return with_row_change(
            updated_ledger.filter(is_affected_date), previous_rows
        ).unionByName(unaffected_rows)

    @cached_property
    def _settings_marker(self) -> str:
        return f"{self.ledger_path}/_settings-{compute_fingerprint(self.baseline, self.start, self.until, self.rules)}"

    def _write_all_dates(self, transactions: DataFrame) -> None:
        ledger = reconcile_inventory(
            self.baseline, self._sales(transactions), self.rules
        )
        write_table(ledger, self.ledger_path, **_LAYOUT)
        write_file(self.spark, self._settings_marker)

    def _sales(self, transactions: DataFrame) -> DataFrame:
        return materialize(
            aggregate_daily_sales(
                transactions.filter(in_range(DATE_COLUMN, self.start, self.until))
            )
        )

    @staticmethod
    def _newest_in(raw_checkouts: DataFrame) -> DataFrame:
        parsed = parse_timestamps(
            parse_items(
                raw_checkouts.dropna(subset="transaction_id"), SALES_LINE_FIELDS
            )
        )
        value_columns = [
            "store_id",
            "total_amount_usd",
            basket(*SALES_LINE_FIELDS),
            DATE_COLUMN,
            id_date().alias("id_date"),
        ]
        return dedup_latest(
            parsed.select("transaction_id", *INGESTION_ORDER, *value_columns),
            ["transaction_id"],
            INGESTION_ORDER,
        )


class LedgerRefreshJob(StreamJob):
    """Streams the landing table into an incremental ledger. The checkpoint tracks which files have been processed."""

    name = "ledger_refresh"

    def __init__(self, ledger: IncrementalLedger) -> None:
        super().__init__(ledger.spark, ledger.folder)
        self.ledger = ledger

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            self.ledger.load(batch)
        else:
            self.ledger.apply(batch)


def _filter_valid_transactions(latest_versions: DataFrame) -> DataFrame:
    """Drop transactions whose latest version lacks a store or business date; such a version acts as a delete."""
    return latest_versions.dropna(subset=["store_id", DATE_COLUMN])


def _collect_business_dates(df: DataFrame) -> list[date]:
    """Collect the distinct non-null business dates. At one row per day, the result is small enough for the driver."""
    return [day for (day,) in df.select(DATE_COLUMN).dropna().distinct().collect()]
