"""Jobs that analyze the staff assistant's event log: token usage, latency, errors and answer quality."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.operators.telemetry import (
    TABLE_FIELDS,
    MetricRule,
    estimate_daily_latency,
    extract_events,
    flatten_events,
    evaluate_score_thresholds,
    compare_latency_to_targets,
    latency_per_tool,
    most_used_tools,
    build_telemetry_views,
    compute_threshold_alerts,
    tokens_per_model,
)
from tillhouse.sources.readers import read_table
from tillhouse.sources.workspace import output_folder
from tillhouse.sources.writers import write_table

LATENCY_TARGETS_MS = {
    "cache_lookup": 1000,
    "manual_qa": 6000,
    "sql_analytics": 6000,
    "warranty_triage": 20000,
    "cashier_risk": 20000,
}
# Minimum mean score per metric for an evaluation run to pass.
QUALITY_GATES = {
    "tool_use_quality": 0.80,
    "grounding": 0.80,
    "groundedness": 0.85,
    "faithfulness": 0.90,
    "sql_correctness": 0.95,
}
METRIC_RULES = (
    MetricRule(
        "rag_rejections",
        "search_manuals",
        timedelta(hours=1),
        "sum",
        "if(declined, 1, 0)",
        15,
        40,
    ),
    MetricRule(
        "scoring_error_pct",
        "score_order",
        timedelta(minutes=3),
        "mean",
        "if(event_type = 'TOOL_ERROR', 100, 0)",
        1,
        3,
    ),
    MetricRule(
        "cache_p99_ms", "read_cache", timedelta(minutes=5), "p99", "total_ms", 25, 60
    ),
    MetricRule(
        "max_scanned_gb",
        "run_report",
        timedelta(minutes=1),
        "max",
        "bytes_scanned / 1e9",
        100,
        500,
    ),
)


def _read_agent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "agent_events")


def _read_typed_events(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return extract_events(
        _read_agent_events(spark, data_dir), kind, *TABLE_FIELDS[kind]
    )


def telemetry_typed_tables(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Flatten the nested log into a typed table and register a ``telemetry_<kind>`` temporary view per event type."""
    output_path = f"{output_folder(spark, output_dir)}/telemetry"
    events = flatten_events(_read_agent_events(spark, data_dir))
    typed_table = write_table(
        events, output_path, partition_by=["view_name"], cluster_by=["event_ts"]
    )
    for kind, view in build_telemetry_views(typed_table).items():
        view.createOrReplaceTempView(f"telemetry_{kind}")
    return typed_table


def token_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request and token counts per language model."""
    return tokens_per_model(_read_typed_events(spark, data_dir, "LLM_RESPONSE"))


def tool_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completed call count and latency per tool, slowest first."""
    return latency_per_tool(_read_typed_events(spark, data_dir, "TOOL_COMPLETED"))


def tool_share(spark: SparkSession, data_dir: str, *, n: int = 3) -> DataFrame:
    """Return the top ``n`` tools by call count, with their percentage of all completed calls."""
    return most_used_tools(_read_typed_events(spark, data_dir, "TOOL_COMPLETED"), n)


def approximate_tool_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tool's daily P50, P95 and P99 latency."""
    return estimate_daily_latency(_read_typed_events(spark, data_dir, "TOOL_COMPLETED"))


def latency_slo(
    spark: SparkSession,
    data_dir: str,
    *,
    targets_ms: Mapping[str, int] = LATENCY_TARGETS_MS,
) -> DataFrame:
    """Compare each workload's exact P50, P95 and P99 latency with its target."""
    return compare_latency_to_targets(
        _read_typed_events(spark, data_dir, "AGENT_COMPLETED"), targets_ms
    )


def error_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with an error status or a non-null error message."""
    errors = _read_agent_events(spark, data_dir).filter(
        (col("status") == "ERROR") | col("error_message").isNotNull()
    )
    return errors.select(
        "event_id", "event_ts", "session_id", "event_type", "agent", "error_message"
    )


def assistant_threshold_alerts(
    spark: SparkSession, data_dir: str, *, rules: Sequence[MetricRule] = METRIC_RULES
) -> DataFrame:
    """Check declined searches, scoring errors, cache latency and scan size against alert thresholds per window."""
    fields = ("tool_name", "total_ms", "declined", "bytes_scanned")
    return compute_threshold_alerts(
        extract_events(
            _read_agent_events(spark, data_dir),
            ["TOOL_COMPLETED", "TOOL_ERROR"],
            *fields,
        ),
        rules,
    )


def eval_scorecard(
    spark: SparkSession, data_dir: str, *, gates: Mapping[str, float] = QUALITY_GATES
) -> DataFrame:
    """Compute the mean score per evaluation run and metric, and apply the quality gates."""
    return evaluate_score_thresholds(
        extract_events(
            _read_agent_events(spark, data_dir),
            "EVAL_SCORE",
            "run_id",
            "metric",
            "score",
        ),
        gates,
    )
