"""Streaming inventory jobs: available-to-promise stock, oversell alerts, and resales of recalled units."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from tillhouse.concurrency import cached, run_concurrently
from tillhouse.functions.arithmetic import zero_if_null
from tillhouse.functions.timestamps import utc_date
from tillhouse.operators.checkouts import basket, explode_checkout_lines
from tillhouse.operators.inventory import (
    POSITION_KEYS,
    SAFETY_STOCK,
    SALES_LINE_FIELDS,
    deduct_sales,
    find_oversold_sales,
    get_shipments_for_day,
    units_sold,
)
from tillhouse.operators.recalls import (
    find_resold_recalled_units,
    get_serial_numbered_lines,
)
from tillhouse.operators.relational import compute_fingerprint, skew_join
from tillhouse.sources.folders import exists, write_file
from tillhouse.sources.incremental import AppendTable, UpsertTable
from tillhouse.streaming.job import StreamJob


class AvailableToPromise(StreamJob):
    """Maintains available-to-promise stock per inventory position for one business day.

    Stock counts and receipts are stored separately from streamed sales and joined on read,
    so either side can be updated at any time.
    """

    name = "available_to_promise"

    def __init__(
        self, spark: SparkSession, base_path: str, business_date: date
    ) -> None:
        super().__init__(spark, f"{base_path}/{self.name}/{business_date.isoformat()}")
        self.day = business_date
        sold_schema = "store_id string, item_id string, units_sold bigint"
        opening_schema = """store_id string, item_id string, base_on_hand bigint, receipts bigint, units_sold bigint,
            available_to_promise bigint"""
        self.opening = UpsertTable(
            spark, f"{self.folder}/opening", opening_schema, POSITION_KEYS
        )
        self.sold = UpsertTable(
            spark, f"{self.folder}/sold", sold_schema, POSITION_KEYS
        )
        self.deducted = AppendTable(
            spark,
            f"{self.folder}/deducted",
            "transaction_id string",
            ["transaction_id"],
        )

    def restock(self, opening_df: DataFrame) -> None:
        """Update the stored ``compute_opening_availability`` result, writing only the positions that changed."""
        next_batch_id = self.opening.last_batch() + 1
        self.opening.replace(
            self.opening.read(next_batch_id), opening_df, next_batch_id
        )

    def read(self) -> DataFrame:
        """Return the current available-to-promise quantity for each position."""
        return deduct_sales(self.opening.read(), self.sold.read())

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        daily_checkouts_df = stream_df.filter(col("business_date") == lit(self.day))
        return daily_checkouts_df.select(
            "transaction_id", "store_id", basket(*SALES_LINE_FIELDS)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self.deducted.unseen(batch_df, batch_id)) as new_checkouts_df:
            new_sales_df = units_sold(new_checkouts_df).dropna(subset=POSITION_KEYS)
            combined_df = new_sales_df.unionByName(
                self.sold.with_keys_of(new_sales_df, batch_id)
            )
            totals_df = combined_df.groupBy(*POSITION_KEYS).agg(
                F.sum("units_sold").alias("units_sold")
            )
            run_concurrently(
                self.spark,
                lambda: self.deducted.append(
                    new_checkouts_df.hint("rebalance"), batch_id
                ),
                lambda: self.sold.upsert(totals_df, batch_id),
            )


class OversellAlerts(StreamJob):
    """Flags sales that exceed their position's stock on one business day, using checkout and shipment streams.

    Each micro-batch recomputes only the affected positions, so a late sale or receipt updates or retracts their alerts.
    """

    name = "oversell_alerts"

    def __init__(
        self,
        base_path: str,
        business_date: date,
        stock_df: DataFrame,
        lots: DataFrame,
        safety_stock: int = SAFETY_STOCK,
    ) -> None:
        super().__init__(
            stock_df.sparkSession,
            f"{base_path}/{self.name}/{business_date.isoformat()}",
        )
        self.day = business_date
        self.reserve = safety_stock
        self.stock = self.scratch.keep(
            "stock", stock_df.select(*POSITION_KEYS, "on_hand")
        )
        self.lots = lots.select("batch_id", "item_id")
        sale_schema = "transaction_id string, item_id string, store_id string, event_timestamp timestamp, units bigint"
        self.movements = AppendTable(
            self.spark,
            f"{self.folder}/movements",
            f"{sale_schema}, received int, origin string",
            [*POSITION_KEYS, "origin"],
        )
        alert_schema = f"{sale_schema}, base_on_hand bigint, receipts bigint, available_after bigint"
        self.alerts = UpsertTable(
            self.spark,
            f"{self.folder}/alerts",
            alert_schema,
            [*POSITION_KEYS, "transaction_id"],
        )

    def merged(self, checkouts_df: DataFrame, edges_df: DataFrame) -> DataFrame:
        """Union the day's sales and shipments into one stream so they share a checkpoint."""
        daily_checkouts_df = checkouts_df.filter(col("business_date") == lit(self.day))
        sales_df = daily_checkouts_df.select(
            "transaction_id", "store_id", "event_timestamp", basket(*SALES_LINE_FIELDS)
        )
        return sales_df.unionByName(
            get_shipments_for_day(edges_df, self.day), allowMissingColumns=True
        )

    def follow_stock(self) -> None:
        """Recompute alerts for all positions unless they already reflect the current stock counts and safety stock."""
        marker_path = (
            f"{self.alerts.path}/_stock-{compute_fingerprint(self.stock, self.reserve)}"
        )
        if not exists(self.spark, marker_path):
            if self.movements.segments():
                self.alerts.overwrite(
                    find_oversold_sales(self.movements.read(), self.stock, self.reserve)
                )
            write_file(self.spark, marker_path)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self._movements_in(batch_df)) as movements_df:
            self.movements.append(
                self.movements.unseen(movements_df, batch_id), batch_id
            )
            positions_df = movements_df.select(*POSITION_KEYS)
            with cached(
                find_oversold_sales(
                    self.movements.matching(positions_df), self.stock, self.reserve
                )
            ) as alerts_df:
                self.alerts.replace(
                    self.alerts.matching(positions_df, batch_id), alerts_df, batch_id
                )

    def _movements_in(self, batch_df: DataFrame) -> DataFrame:
        lines_df = explode_checkout_lines(
            batch_df, ["store_id", "event_timestamp"], SALES_LINE_FIELDS
        )
        sales_df = lines_df.groupBy(
            "transaction_id", *POSITION_KEYS, "event_timestamp"
        ).agg(
            zero_if_null(F.sum("quantity")).alias("units"),
            concat(lit("sale "), "transaction_id").alias("origin"),
        )
        receipts_df = skew_join(batch_df, self.lots, "batch_id").select(
            *POSITION_KEYS,
            col("quantity_shipped").alias("received"),
            concat(lit("edge "), "edge_id").alias("origin"),
        )
        return sales_df.unionByName(receipts_df, allowMissingColumns=True).dropna(
            subset=POSITION_KEYS
        )


class RecallIntercept(StreamJob):
    """Records every checkout line that resells a unit whose serial number is under recall."""

    name = "recall_intercept"

    def __init__(
        self, spark: SparkSession, base_path: str, recalled_serials_df: DataFrame
    ) -> None:
        super().__init__(spark, base_path)
        self.recalled_serials = recalled_serials_df
        schema = """transaction_id string, line_no int, serial_number string, batch_id string,
            event_timestamp timestamp, store_id string, pos_terminal_id string, event_date date"""
        self.intercepts = AppendTable(
            spark,
            f"{base_path}/intercepts",
            schema,
            ["transaction_id", "line_no"],
            ["event_date"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_serial_numbered_lines(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        resold_df = find_resold_recalled_units(batch_df, self.recalled_serials)
        with cached(
            resold_df.withColumn("event_date", utc_date("event_timestamp"))
        ) as intercepts_df:
            self.intercepts.append(
                self.intercepts.unseen(intercepts_df, batch_id), batch_id
            )
