"""Streaming and batch jobs that detect order anomalies and cashier discount abuse."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.row_keys import join_key
from tillhouse.operators.alerts import (
    ALERT_THRESHOLD,
    PROMO_ABUSE,
    build_alerts,
    override_rate,
)
from tillhouse.operators.cashier_windows import (
    CASHIER,
    FEATURES,
    WINDOW_INPUTS,
    live_rates,
    sliding_override_stats,
    trailing_hour_features,
)
from tillhouse.operators.checkouts import deduplicate_checkouts
from tillhouse.operators.scoring import (
    CASHIER_INPUTS,
    ORDER_INPUTS,
    UNSCORED,
    RiskModel,
    audit_status,
    cashier_formula,
    gated_scoring,
    latest_scores,
    order_alerts,
    order_formula,
    score_cashiers,
    window_formula,
)
from tillhouse.operators.serving import first_under_prefixes
from tillhouse.operators.training import (
    CASHIER_MODEL_SPEC,
    ORDER_MODEL_SPEC,
    ModelSpec,
    as_risk_model,
    fit_model,
    evaluate_predictions,
)
from tillhouse.plans.defaults import AS_OF, HOLDOUT_START
from tillhouse.sources.readers import (
    create_local_df,
    read_table,
    stream_table,
    in_range,
)
from tillhouse.sources.workspace import materialize, output_folder
from tillhouse.sources.writers import write_table
from tillhouse.streaming.audit import AuditedScoring
from tillhouse.streaming.risk import (
    CashierScoring,
    OrderAnomalyAlerts,
    OverrideWindows,
    alert_table,
    with_alert_date,
)


def order_anomaly_alert_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model: RiskModel = order_formula,
) -> DataFrame:
    """Score each streamed checkout, and write the high-risk ones to the alert table."""
    job = OrderAnomalyAlerts(spark, output_folder(spark, output_dir), model)
    job.catch_up(stream_table(spark, data_dir, "pos_transactions"))
    return job.raised().drop("alert_date")


def cashier_abuse_scoring_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model: RiskModel = cashier_formula,
) -> DataFrame:
    """Score each streamed checkout on its cashier's trailing-hour features, and update the serving and alert tables."""
    job = CashierScoring(spark, output_folder(spark, output_dir), model)
    job.catch_up(stream_table(spark, data_dir, "pos_transactions"))
    scores = job.scores.read()
    return scores.select(
        "transaction_id",
        "row_key",
        *CASHIER,
        "event_timestamp",
        *FEATURES,
        "risk_score",
        "audit_status",
    )


def override_window_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model: RiskModel = window_formula,
) -> DataFrame:
    """Aggregate each cashier's overrides and discounts per one-hour sliding window, allowing six minutes of lateness."""
    job = OverrideWindows(spark, output_folder(spark, output_dir), model)
    job.catch_up(stream_table(spark, data_dir, "pos_transactions"))
    metric_columns = [
        "txn_count",
        "override_count",
        "discount_total",
        "overrides_per_hour",
    ]
    return job.cache.read().select(
        "window_start", "window_end", *CASHIER, *metric_columns
    )


def rolling_cashier_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the six trailing-hour cashier features for every checkout."""
    checkouts = deduplicate_checkouts(
        read_table(spark, data_dir, "pos_transactions"), *WINDOW_INPUTS
    )
    return trailing_hour_features(checkouts).select(
        "transaction_id", *CASHIER, "event_timestamp", *FEATURES
    )


def sliding_override_backfill(
    spark: SparkSession, data_dir: str, *, minutes: int = 60, slide_minutes: int = 1
) -> DataFrame:
    """Aggregate each cashier's overrides and discounts per sliding window, including all late-arriving data."""
    checkouts = deduplicate_checkouts(
        read_table(spark, data_dir, "pos_transactions"), *WINDOW_INPUTS
    )
    windows = sliding_override_stats(
        checkouts, timedelta(minutes=minutes), timedelta(minutes=slide_minutes)
    )
    return windows.drop("subtotal_total", "incomplete_count")


def consolidated_alert_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    order_model: RiskModel = order_formula,
    cashier_model: RiskModel = cashier_formula,
) -> DataFrame:
    """Score the full history with both models, and overwrite the alert table shared with the streaming jobs."""
    checkouts = read_table(spark, data_dir, "pos_transactions")
    abuse_alerts = build_alerts(
        score_cashiers(
            deduplicate_checkouts(checkouts, *CASHIER_INPUTS), cashier_model
        ),
        PROMO_ABUSE,
    )
    alerts = alert_table(spark, output_folder(spark, output_dir))
    alerts.overwrite(
        with_alert_date(order_alerts(checkouts, order_model).unionByName(abuse_alerts))
    )
    return alerts.read().drop("alert_date")


def audited_scoring_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    live_models: tuple[RiskModel, RiskModel] = (order_formula, cashier_formula),
    offline_models: tuple[RiskModel, RiskModel] = (order_formula, cashier_formula),
) -> DataFrame:
    """Score streamed checkouts with order and cashier models, retry failures offline, and return the audit queue."""
    job = AuditedScoring(spark, output_folder(spark, output_dir), *live_models)
    job.catch_up(stream_table(spark, data_dir, "pos_transactions"))
    job.rescore_queue(*offline_models)
    queue_columns = [
        "transaction_id",
        "model",
        *CASHIER,
        "event_timestamp",
        "status",
        "risk_score",
    ]
    return job.queue.read().select(
        *queue_columns, (col("risk_score") >= ALERT_THRESHOLD).alias("is_alert")
    )


def cashier_cache_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    stored_folder: str | None = None,
    prefix: str | None = None,
    as_of: datetime = AS_OF,
    hours: int = 168,
) -> DataFrame:
    """Look up the latest serving-table row for a key prefix or, by default, for every cashier with an alert.

    ``stored_folder`` is the output folder of the cashier scoring stream. If omitted, that stream is run first.
    """
    job = CashierScoring(spark, output_folder(spark, stored_folder))
    if stored_folder is None:
        job.catch_up(stream_table(spark, data_dir, "pos_transactions"))
    if prefix is None:
        cashier_alerts = read_table(spark, data_dir, "anomaly_alerts").dropna(
            subset="cashier_id"
        )
        key_prefixes = cashier_alerts.select(
            join_key(*CASHIER, lit("")).alias("key_prefix")
        )
    else:
        key_prefixes = create_local_df(spark, [(prefix,)], "key_prefix string")
    since = as_of - timedelta(hours=hours)
    is_recent = in_range("event_date", since.astimezone(UTC).date()) & in_range(
        "stats.last_event_ts", since
    )
    lookup_results = first_under_prefixes(
        job.serving.read().filter(is_recent), key_prefixes
    )
    stats_columns = (
        f"stats.{name}" for name in ("last_event_ts", *FEATURES, "risk_score")
    )
    return lookup_results.select(
        "key_prefix", "found", "row_key", *stats_columns, "flags.audit_status"
    )


def gated_window_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model: RiskModel = window_formula,
) -> DataFrame:
    """Score suspicious sliding windows over the full history, and queue scoring failures for audit."""
    folder = output_folder(spark, output_dir)
    checkouts = deduplicate_checkouts(
        read_table(spark, data_dir, "pos_transactions"), *WINDOW_INPUTS
    )
    scored = gated_scoring(sliding_override_stats(checkouts), model)
    result_columns = ["override_count", "discount_total", "anomaly_score", "status"]
    window_scores = write_table(
        scored.select("window_start", *CASHIER, *result_columns, "failure"),
        f"{folder}/window_scores",
    )
    write_table(
        window_scores.filter(col("status") == UNSCORED), f"{folder}/window_audit_queue"
    )
    return window_scores.drop("failure")


def latest_cashier_state(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    model: RiskModel = cashier_formula,
) -> DataFrame:
    """Return each cashier's features, risk score and audit status as of their latest checkout."""
    latest = latest_scores(
        read_table(spark, data_dir, "pos_transactions"), as_of, model
    )
    return latest.select(
        *CASHIER, "row_key", "last_event_ts", *FEATURES, "risk_score", "audit_status"
    )


def live_vs_baseline(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Compare each cashier's promo rate in their last active hour with their promo-abuse alert ratio."""
    override_rates = override_rate(
        read_table(spark, data_dir, "anomaly_alerts"), as_of - timedelta(days)
    )
    baseline = override_rates.select(
        *CASHIER, col("override_rate").alias("baseline_rate")
    )
    joined_rates = live_rates(
        read_table(spark, data_dir, "pos_transactions"), as_of
    ).join(baseline, CASHIER, "left")
    return joined_rates.withColumn(
        "gap_points", 100 * (col("live_promo_rate") - col("baseline_rate"))
    )


def _train_and_evaluate(
    examples: DataFrame, spec: ModelSpec, holdout_start: date, model_path: str
) -> DataFrame:
    """Fit on data before ``holdout_start``, save the model and its evaluation metrics, and return holdout scores."""
    is_holdout = col("business_date") >= lit(holdout_start)
    model = fit_model(examples.filter(~is_holdout), spec)

    def evaluate_holdout() -> DataFrame:
        predictions = as_risk_model(model)(examples.filter(is_holdout))
        scores = materialize(
            predictions.select(
                "transaction_id", col(spec.label).alias("label"), "risk_score"
            )
        )
        write_table(evaluate_predictions(scores), f"{model_path}_quality")
        return scores

    return run_concurrently(
        examples.sparkSession,
        evaluate_holdout,
        lambda: model.write().overwrite().save(model_path),
    )[0]


def train_order_anomaly_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Train the order model on audited checkouts, save it as ``order_anomaly_model``, and score the holdout set."""
    checkouts = read_table(spark, data_dir, "pos_transactions")
    examples = deduplicate_checkouts(
        checkouts, "business_date", ORDER_MODEL_SPEC.label, *ORDER_INPUTS
    )
    scores = _train_and_evaluate(
        examples,
        ORDER_MODEL_SPEC,
        holdout_start,
        f"{output_folder(spark, output_dir)}/order_anomaly_model",
    )
    return scores.withColumn("is_alert", col("risk_score") >= ALERT_THRESHOLD)


def train_cashier_abuse_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Train the cashier model on audited checkouts, save it as ``cashier_abuse_model``, and score the holdout set."""
    checkouts = read_table(spark, data_dir, "pos_transactions")
    deduplicated = deduplicate_checkouts(
        checkouts, "business_date", CASHIER_MODEL_SPEC.label, *CASHIER_INPUTS
    )
    examples = materialize(trailing_hour_features(deduplicated))
    scores = _train_and_evaluate(
        examples,
        CASHIER_MODEL_SPEC,
        holdout_start,
        f"{output_folder(spark, output_dir)}/cashier_abuse_model",
    )
    return scores.withColumn("audit_status", audit_status())
