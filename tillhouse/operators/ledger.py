"""The reconciliation ledger: hours of cover and a status for every position on every trading day."""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    rint,
    struct,
    when,
)

from tillhouse.functions.arithmetic import ratio_half_up, zero_if_null
from tillhouse.operators.depletion import (
    HOURS_PER_DAY,
    DemandModel,
    find_first_stockout_slot,
)
from tillhouse.operators.inventory import (
    DAILY_POSITION_KEYS,
    POSITION_KEYS,
    get_daily_sku_units,
    get_daily_store_revenue,
    build_position_grid,
    total_on_hand,
    get_trading_days,
)
from tillhouse.operators.quality import Measure, build_parity_report
from tillhouse.operators.relational import skew_join
from tillhouse.sources.workspace import materialize

# The ledger's columns in their published order, and its three statuses.
LEDGER_TYPES = {
    "business_date": "date",
    "store_id": "string",
    "store_name": "string",
    "city": "string",
    "item_id": "string",
    "unit_price_usd": "double",
    "opening_qty": "int",
    "shelf_qty": "int",
    "backroom_qty": "int",
    "intraday_gross_revenue_usd": "double",
    "est_cover_hours_remaining": "double",
    "reconciliation_status": "string",
}
CRITICAL = "CRITICAL BURN SPIKE - STOCKOUT RISK"
MONITOR = "MONITOR VELOCITY"
STATUS_NORMAL = "RECONCILED NORMAL HEALTH"

LEDGER_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in LEDGER_TYPES.items()
)
REVENUE = "intraday_gross_revenue_usd"
COVER = "est_cover_hours_remaining"
STATUS = "reconciliation_status"
_MAX_TOP_STORE_DAYS = 1000


@dataclass(frozen=True)
class LedgerRules:
    """The demand model, and the hours of cover up to which a position is critical or monitored."""

    demand: DemandModel = DemandModel()
    critical_hours: float = 6.0
    monitor_hours: float = 12.0


def classify_positions(positions: DataFrame, rules: LedgerRules) -> DataFrame:
    """Turn grid rows that have an ``out_slot`` into ledger rows.

    Cover ends where the first out slot starts. Stock that outlasts the horizon is divided by mean hourly demand.
    """
    cover = coalesce(
        ratio_half_up(col("out_slot"), lit(rules.demand.slots_per_hour), 1),
        ratio_half_up(HOURS_PER_DAY * col("on_hand"), col("daily_units"), 1),
    )
    status = when(col(COVER) <= rules.critical_hours, CRITICAL).when(
        col(COVER) <= rules.monitor_hours, MONITOR
    )
    return (
        positions.withColumn(COVER, cover)
        .withColumn(STATUS, status.otherwise(STATUS_NORMAL))
        .select(*LEDGER_TYPES)
    )


def reconcile_inventory(
    baseline: DataFrame, sales: DataFrame, rules: LedgerRules = LedgerRules()
) -> DataFrame:
    """The ledger of a stock baseline under ``daily_sales``, in no particular order."""
    return classify_positions(
        find_first_stockout_slot(build_position_grid(baseline, sales), rules.demand),
        rules,
    )


def build_rows_with_cover(
    baseline: DataFrame, sales: DataFrame, rules: LedgerRules = LedgerRules()
) -> DataFrame:
    """The ledger rows whose cover isn't null, found without laying out the whole grid.

    Those are the days on which a position sold something, and all days of one that is out before its first sale.
    """
    is_out = col("on_hand") <= rules.demand.safety_stock
    selling = baseline.filter(~is_out).join(
        get_daily_sku_units(sales).filter(col("daily_units") > 0), POSITION_KEYS
    )
    out = baseline.filter(is_out).withColumn(
        "business_date", explode(get_trading_days(sales).scalar())
    )
    positions = selling.unionByName(out, allowMissingColumns=True)
    priced = skew_join(
        positions, get_daily_store_revenue(sales), ["business_date", "store_id"], "left"
    )
    return classify_positions(
        find_first_stockout_slot(
            priced.withColumn(REVENUE, zero_if_null(REVENUE)), rules.demand
        ),
        rules,
    )


def sort_by_urgency(ledger: DataFrame) -> DataFrame:
    """The ledger in reading order: newest date first, then least cover.

    Most rows of a date tie on cover. Sorting by position as well lets the sort split them over tasks.
    """
    return ledger.orderBy(
        desc("business_date"), asc_nulls_last(COVER), "store_id", "item_id"
    )


def summarize_by_status(ledger: DataFrame) -> DataFrame:
    """Rows, revenue and mean cover per status, largest first. A store's revenue counts once per item row."""
    cents = rint(col(REVENUE) * 100).cast("long")
    tenths = rint(col(COVER) * 10).cast("long")
    totals = ledger.groupBy(STATUS).agg(
        count("*").alias("record_count"),
        (F.sum(cents.cast("decimal(18,0)")) / 100)
        .cast("double")
        .alias("total_revenue_usd"),
        ratio_half_up(F.sum(tenths), count(COVER) * 10, 1).alias("avg_cover_hours"),
    )
    return totals.orderBy(desc("record_count"), STATUS)


def compare_ledgers(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """The ``status_summary`` of two ledgers side by side, for signing off a rerun or a migration."""
    measures = [
        Measure("record_count", "count"),
        Measure("total_revenue_usd", "revenue_usd"),
        Measure("avg_cover_hours", "cover_hours", additive=False),
    ]
    # The report reads each summary twice, for its rows and for its totals.
    summaries = (
        materialize(summarize_by_status(ledger)) for ledger in (actual, expected)
    )
    return build_parity_report(*summaries, [STATUS], measures)


def collect_top_store_days(
    baseline: DataFrame, takings: DataFrame, n: int, rules: LedgerRules = LedgerRules()
) -> list[Row]:
    """The few rows of ``daily_takings`` in whose store-days the ``n`` rows of ``running_out`` must lie.

    A position that is out before its first sale is at risk on every day, whatever the baskets hold. Once the
    store-days with most revenue have ``n`` such rows between them, none with less revenue can make the list. If
    the leading ones have too few, revenue rules nothing out and no rows are given.
    """
    out = (
        baseline.filter(col("on_hand") <= rules.demand.safety_stock)
        .groupBy("store_id")
        .count()
    )
    ranked = skew_join(takings, out, "store_id", "left").orderBy(desc(REVENUE))
    best = ranked.select(struct(*takings.columns), zero_if_null("count")).take(
        _MAX_TOP_STORE_DAYS
    )
    certain = accumulate(rows for _, rows in best)
    floor = next(
        (day[REVENUE] for (day, _), rows in zip(best, certain) if rows >= n), 0
    )
    leaders = [day for day, _ in best if day[REVENUE] >= floor]
    return leaders if floor > 0 and len(leaders) < _MAX_TOP_STORE_DAYS else []


def build_ledger_for_store_days(
    baseline: DataFrame,
    takings: DataFrame,
    sales: DataFrame,
    rules: LedgerRules = LedgerRules(),
) -> DataFrame:
    """The ledger rows of the store-days in some ``daily_takings``."""
    positions = skew_join(baseline, takings, "store_id").join(
        get_daily_sku_units(sales), DAILY_POSITION_KEYS, "left"
    )
    return classify_positions(find_first_stockout_slot(positions, rules.demand), rules)


def get_top_stockout_risks(ledger: DataFrame, hours: float, n: int) -> DataFrame:
    """The ``n`` rows with most store revenue at stake among those with less than ``hours`` of cover."""
    at_risk = ledger.filter(col(COVER) < hours).select(
        "business_date",
        "store_id",
        "store_name",
        "city",
        "item_id",
        "shelf_qty",
        "backroom_qty",
        total_on_hand().alias("total_on_hand_inventory"),
        REVENUE,
        COVER,
        STATUS,
    )
    return at_risk.orderBy(
        desc(REVENUE), COVER, desc("business_date"), "store_id", "item_id"
    ).limit(n)


def with_row_change(ledger: DataFrame, earlier: DataFrame) -> DataFrame:
    """Add ``row_change``: whether each row is ``inserted``, ``updated`` or ``unchanged`` since an earlier ledger."""
    figures = struct(REVENUE, COVER, STATUS)
    before = earlier.select(*DAILY_POSITION_KEYS, figures.alias("before"))
    change = when(col("before").isNull(), "inserted").when(
        col("before") == figures, "unchanged"
    )
    compared = ledger.join(before, DAILY_POSITION_KEYS, "left")
    return compared.select(
        *ledger.columns, change.otherwise("updated").alias("row_change")
    )
