"""Inventory reconciliation jobs, from raw checkouts and stock counts to the stockout ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillhouse.operators.checkouts import (
    conform_transactions,
    get_latest_transactions,
    parse_items,
    parse_timestamps,
    with_basket_totals,
)
from tillhouse.operators.depletion import DemandModel, build_depletion_curve
from tillhouse.operators.inventory import (
    DAILY_POSITION_KEYS,
    SALES_LINE_FIELDS,
    aggregate_daily_sales,
    get_daily_sku_units,
    get_daily_store_revenue,
    aggregate_daily_revenue,
    build_inventory_baseline,
    compute_inventory_metrics,
    build_position_grid,
)
from tillhouse.operators.ledger import (
    LEDGER_SCHEMA,
    REVENUE,
    LedgerRules,
    collect_top_store_days,
    sort_by_urgency,
    reconcile_inventory,
    build_ledger_for_store_days,
    build_rows_with_cover,
    get_top_stockout_risks,
    summarize_by_status,
)
from tillhouse.plans.defaults import BUSINESS_DAY, LEDGER_START
from tillhouse.plans.reconciliation import (
    IncrementalLedger,
    LedgerRefreshJob,
    LedgerSources,
    run_reconciliation,
    materialize_daily_sales,
)
from tillhouse.sources.readers import (
    create_local_df,
    read_source,
    read_table,
    stream_table,
    in_range,
)
from tillhouse.sources.workspace import materialize, output_folder


def _read_raw_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return LedgerSources.in_folder(data_dir).raw_checkouts(spark)


def _build_grid(
    spark: SparkSession, data_dir: str, start: date | None, until: date | None
) -> DataFrame:
    return build_position_grid(
        stock_baseline(spark, data_dir),
        materialize_daily_sales(_read_raw_checkouts(spark, data_dir), start, until),
    )


def nightly_inventory_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    start: date | None = LEDGER_START,
    until: date | None = BUSINESS_DAY,
    mode: str = "overwrite",
    dry_run: bool = False,
    slot_minutes: int = 5,
    horizon_days: int = 1,
    critical_hours: float = 6.0,
    monitor_hours: float = 12.0,
) -> DataFrame:
    """Build, validate and write the ledger of cover hours per inventory position and business date."""
    rules = LedgerRules(
        DemandModel(slot_minutes, horizon_days), critical_hours, monitor_hours
    )
    target = f"{output_folder(spark, output_dir)}/inventory_ledger"
    result = run_reconciliation(
        spark,
        LedgerSources.in_folder(data_dir),
        target,
        start,
        until,
        mode,
        dry_run,
        rules,
    )
    return sort_by_urgency(result.ledger)


def ledger_refresh_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    start: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Incrementally refresh the ledger under ``output_dir`` from the files that landed since the last run.

    The result matches a full refresh, even if the stock counts or the date range have changed.
    """
    baseline = materialize(stock_baseline(spark, data_dir))
    ledger = IncrementalLedger(output_folder(spark, output_dir), baseline, start, until)
    LedgerRefreshJob(ledger).catch_up(
        stream_table(spark, data_dir, "bronze_pos_events")
    )
    ledger.follow_settings()
    return ledger.read()


def ledger_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = LEDGER_START,
    until: date | None = BUSINESS_DAY,
    stored_ledger: str | None = None,
) -> DataFrame:
    """Read ``stored_ledger`` if given; otherwise compute the rows that the nightly job would write."""
    if stored_ledger is not None:
        return read_source(spark, stored_ledger, LEDGER_SCHEMA).filter(
            in_range("business_date", start, until)
        )
    return reconcile_inventory(
        stock_baseline(spark, data_dir),
        materialize_daily_sales(_read_raw_checkouts(spark, data_dir), start, until),
    )


def conform_raw_transactions(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = LEDGER_START,
    until: date | None = BUSINESS_DAY,
) -> DataFrame:
    """Deduplicate raw checkouts to the latest version of each transaction, with typed columns and a business date."""
    transactions = conform_transactions(
        _read_raw_checkouts(spark, data_dir), start, until, ["quantity"]
    )
    return with_basket_totals(transactions).select(
        "transaction_id",
        "message_id",
        "store_id",
        "pos_terminal_id",
        "cashier_id",
        "payment_method",
        "event_ts",
        "business_date",
        "total_amount_usd",
        "line_count",
        "units",
    )


def store_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = LEDGER_START,
    until: date | None = BUSINESS_DAY,
) -> DataFrame:
    """Sum gross revenue by store and business date."""
    return get_daily_store_revenue(
        materialize_daily_sales(_read_raw_checkouts(spark, data_dir), start, until)
    )


def item_daily_units(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = LEDGER_START,
    until: date | None = BUSINESS_DAY,
) -> DataFrame:
    """Sum units sold by store, item and business date, net of returns."""
    return get_daily_sku_units(
        materialize_daily_sales(_read_raw_checkouts(spark, data_dir), start, until)
    )


def stock_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stock count for each inventory position in a known store."""
    inventory = read_table(spark, data_dir, "store_inventory")
    return build_inventory_baseline(
        inventory, read_table(spark, data_dir, "store_nodes")
    )


def inventory_position_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = LEDGER_START,
    until: date | None = BUSINESS_DAY,
) -> DataFrame:
    """Join daily store revenue and item demand to the inventory baseline."""
    grid = _build_grid(spark, data_dir, start, until)
    return grid.select(
        *DAILY_POSITION_KEYS, "store_name", "city", "on_hand", REVENUE, "daily_units"
    )


def depletion_audit_trail(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = BUSINESS_DAY,
    slot_minutes: int = 5,
    horizon_days: int = 1,
    hash_passes: int = 1,
) -> DataFrame:
    """Return one day's depletion projection by time slot, with a hash per slot so that an auditor can verify it."""
    curve = build_depletion_curve(
        _build_grid(spark, data_dir, day, day),
        DemandModel(slot_minutes, horizon_days),
        hash_passes,
    )
    return curve.select(
        *DAILY_POSITION_KEYS,
        "slot",
        "hour",
        "slot_demand",
        "burned",
        "projected_on_hand",
        "is_out",
        "audit_hash",
    )


def ledger_status_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = LEDGER_START,
    until: date | None = BUSINESS_DAY,
    stored_ledger: str | None = None,
) -> DataFrame:
    """Aggregate the ledger by status to produce the acceptance metrics for a run."""
    return summarize_by_status(
        ledger_rows(
            spark, data_dir, start=start, until=until, stored_ledger=stored_ledger
        )
    )


def stockout_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = LEDGER_START,
    until: date | None = BUSINESS_DAY,
    stored_ledger: str | None = None,
    hours: float = 20.0,
    n: int = 20,
) -> DataFrame:
    """Return the inventory positions at risk of stockout in the highest-revenue stores.

    Without a stored ledger, revenue is aggregated first so that baskets are parsed only for the stores and dates
    that can affect the result.
    """
    if stored_ledger is not None:
        ledger = ledger_rows(
            spark, data_dir, start=start, until=until, stored_ledger=stored_ledger
        )
        return get_top_stockout_risks(ledger, hours, n)
    baseline = stock_baseline(spark, data_dir)
    versions = parse_timestamps(_read_raw_checkouts(spark, data_dir))
    daily_revenue = aggregate_daily_revenue(
        get_latest_transactions(versions, start, until)
    )
    top_store_days = collect_top_store_days(baseline, daily_revenue, n)
    if not top_store_days:
        return get_top_stockout_risks(
            build_rows_with_cover(
                baseline,
                materialize_daily_sales(
                    _read_raw_checkouts(spark, data_dir), start, until
                ),
            ),
            hours,
            n,
        )
    store_filter, date_filter = (
        col(name).isin({row[name] for row in top_store_days})
        for name in ("store_id", "business_date")
    )
    parsed = parse_items(
        versions.withColumn("items", when(store_filter & date_filter, col("items"))),
        SALES_LINE_FIELDS,
    )
    sales = aggregate_daily_sales(
        get_latest_transactions(parsed).filter(store_filter & date_filter)
    )
    ledger = build_ledger_for_store_days(
        baseline.filter(store_filter),
        create_local_df(spark, top_store_days, daily_revenue.schema),
        sales,
    )
    return get_top_stockout_risks(ledger, hours, n)


def inventory_glossary_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = LEDGER_START,
    until: date | None = BUSINESS_DAY,
) -> DataFrame:
    """Compute on-hand stock, shelf ratio and cover hours for each position, as defined in the business glossary."""
    return compute_inventory_metrics(_build_grid(spark, data_dir, start, until))
