"""Score checkouts despite model failures, queueing failed records for offline rescoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.concurrency import run_concurrently
from tillhouse.operators.alerts import (
    ORDER_ANOMALY,
    PROMO_ABUSE,
    AlertKind,
    as_alerts,
    build_alerts,
)
from tillhouse.operators.relational import null_safe_anti_join, union_all
from tillhouse.operators.scoring import (
    ORDER_INPUTS,
    UNSCORED,
    RiskModel,
    cashier_formula,
    order_formula,
    score_orders,
    with_outcome,
)
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.risk import CashierScoring, queue_entries, with_alert_date

# Table batch IDs are spaced this far apart to reserve IDs for offline rescoring between micro-batches.
_STEPS_PER_BATCH = 2**20


class AuditedScoring(StreamJob):
    """Scores each checkout with both models and adds failures to a retry queue for offline rescoring.

    Streaming and offline scoring share one alerts table. If a late checkout changes a rescored entry's features and
    the online model fails on it again, the entry returns to pending. Run offline rescoring between stream runs.
    """

    name = "audited_scoring"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        order_model: RiskModel = order_formula,
        cashier_model: RiskModel = cashier_formula,
    ) -> None:
        super().__init__(spark, folder)
        self.order_model = order_model
        self.cashiers = CashierScoring(spark, folder, cashier_model)
        self.alerts, self.queue = self.cashiers.alerts, self.cashiers.queue

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*dict.fromkeys([*self.cashiers.inputs, *ORDER_INPUTS]))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        table_batch_id = batch_id * _STEPS_PER_BATCH
        scores = self.cashiers.rescore(batch_df, batch_df.limit(0), table_batch_id)
        new_checkouts_df = batch_df.distinct().join(
            scores.old, "transaction_id", "left_anti"
        )
        scores_by_kind = {
            ORDER_ANOMALY: self.scratch.keep(
                "orders", score_orders(new_checkouts_df, self.order_model)
            ),
            PROMO_ABUSE: null_safe_anti_join(scores.new, scores.old),
        }
        entries_df = union_all(
            queue_entries(df, kind) for kind, df in scores_by_kind.items()
        )
        failed_df = entries_df.filter(col("status") == UNSCORED)
        run_concurrently(
            self.spark,
            lambda: self.cashiers.store(scores, table_batch_id),
            lambda: self._revise_alerts(scores_by_kind, table_batch_id),
            lambda: self.queue.replace(
                self.queue.with_keys_of(entries_df, table_batch_id),
                failed_df,
                table_batch_id,
            ),
        )

    def rescore_queue(
        self,
        order_model: RiskModel = order_formula,
        cashier_model: RiskModel = cashier_formula,
    ) -> None:
        """Rescore pending entries and raise their alerts. The queue is written last, so this is safe to retry."""
        table_batch_id = max(self.queue.last_batch(), self.alerts.last_batch(), 0) + 1
        pending = self.queue.read(table_batch_id).filter(col("status") == UNSCORED)

        def rescore(kind: AlertKind, model: RiskModel) -> DataFrame:
            inputs = pending.filter(col("model") == kind.source).drop(
                "risk_score", "failure"
            )
            return queue_entries(with_outcome(inputs, model), kind)

        models = {ORDER_ANOMALY: order_model, PROMO_ABUSE: cashier_model}
        rescored = self.scratch.keep(
            "retried", union_all(rescore(kind, model) for kind, model in models.items())
        )
        self._revise_alerts(
            {kind: rescored.filter(col("model") == kind.source) for kind in models},
            table_batch_id,
        )
        self.queue.replace(pending, rescored, table_batch_id)

    def _revise_alerts(
        self, scores_by_kind: dict[AlertKind, DataFrame], table_batch_id: int
    ) -> None:
        """Upsert or delete alerts to match the checkouts' latest scores, whether raised online or offline."""
        candidates_df, alerts_df = (
            with_alert_date(
                union_all(to_alerts(df, kind) for kind, df in scores_by_kind.items())
            )
            for to_alerts in (as_alerts, build_alerts)
        )
        self.alerts.replace(
            self.alerts.with_keys_of(candidates_df, table_batch_id),
            alerts_df,
            table_batch_id,
        )
