"""Typed tables and service metrics built from the staff assistant's event log."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    create_map,
    desc,
    desc_nulls_last,
    expr,
    inline,
    lit,
    lower,
    percentile_approx,
    struct,
    try_element_at,
    when,
)

from tillhouse.functions import json_fields as js
from tillhouse.functions.arithmetic import exact_mean, ratio_half_up
from tillhouse.functions.timestamps import period_start, utc_date
from tillhouse.operators.quantiles import compute_exact_percentiles

EVENT_COLUMNS = (
    "event_id",
    "event_ts",
    "session_id",
    "agent",
    "status",
    "error_message",
)
LATENCY_PERCENTILES = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}

# Maps each column to its path in the event's JSON content and the parser for its expected JSON type.
CONTENT_FIELDS = {
    "model_version": ("model_version", js.as_string),
    "usage_prompt_tokens": ("usage.prompt_tokens", js.as_integer),
    "usage_completion_tokens": ("usage.completion_tokens", js.as_integer),
    "usage_total_tokens": ("usage.total_tokens", js.as_integer),
    "tool_name": ("tool_name", js.as_string),
    "workload": ("workload", js.as_string),
    "total_ms": ("total_ms", js.as_integer),
    "text": ("text", js.as_string),
    "query": ("args.query", js.as_string),
    "search_category": ("args.category", js.as_string),
    "declined": ("declined", js.as_boolean),
    "bytes_scanned": ("bytes_scanned", js.as_integer),
    "run_id": ("run_id", js.as_string),
    "metric": ("metric", js.as_string),
    "score": ("score", js.as_number),
    "store_id": ("store_id", js.as_string),
    "pos_terminal_id": ("pos_terminal_id", js.as_string),
    "terminal_model": ("terminal_model", js.as_string),
    "incident_code": ("incident_code", js.as_string),
}
# Content columns for each event type that is published as a table.
TABLE_FIELDS = {
    "LLM_REQUEST": ("model_version",),
    "LLM_RESPONSE": (
        "model_version",
        "usage_prompt_tokens",
        "usage_completion_tokens",
        "usage_total_tokens",
    ),
    "TOOL_COMPLETED": ("tool_name", "total_ms"),
    "TOOL_ERROR": ("tool_name", "total_ms"),
    "AGENT_COMPLETED": ("workload", "total_ms"),
}


def extract_events(
    event_log: DataFrame, event_types: str | Sequence[str], *fields: str
) -> DataFrame:
    """Filter events by type and extract content fields as columns. Missing or wrongly typed fields become null."""
    events = event_log.filter(
        col("event_type").isin(
            [event_types] if isinstance(event_types, str) else list(event_types)
        )
    )
    content = col("_content")
    field_columns = {
        name: parse(js.member(content, path))
        for name, (path, parse) in CONTENT_FIELDS.items()
        if name in fields
    }
    return (
        js.with_json(events, "content", "_content")
        .withColumns(field_columns)
        .drop("content", "_content")
    )


def flatten_events(event_log: DataFrame) -> DataFrame:
    """Flatten all published event types and add ``view_name``. Columns that don't apply to a row's type are null."""
    types_by_field = {
        name: [
            event_type for event_type, fields in TABLE_FIELDS.items() if name in fields
        ]
        for name in CONTENT_FIELDS
    }
    types_by_field = {
        name: event_types for name, event_types in types_by_field.items() if event_types
    }
    return extract_events(event_log, list(TABLE_FIELDS), *types_by_field).select(
        EVENT_COLUMNS[0],
        lower("event_type").alias("view_name"),
        *EVENT_COLUMNS[1:],
        *(
            when(col("event_type").isin(event_types), col(name)).alias(name)
            for name, event_types in types_by_field.items()
        ),
    )


def build_telemetry_views(flattened_events: DataFrame) -> dict[str, DataFrame]:
    """Split the output of ``flatten_events`` into one DataFrame per event type, with only that type's columns."""
    return {
        event_type.lower(): flattened_events.filter(
            col("view_name") == event_type.lower()
        ).select(*EVENT_COLUMNS, *fields)
        for event_type, fields in TABLE_FIELDS.items()
    }


def tokens_per_model(responses: DataFrame) -> DataFrame:
    """Aggregate requests and tokens per model. Totals come from the log and may exceed input plus output tokens."""
    return responses.groupBy("model_version").agg(
        count("*").alias("request_count"),
        F.sum("usage_prompt_tokens").alias("total_input_tokens"),
        F.sum("usage_completion_tokens").alias("total_output_tokens"),
        F.sum("usage_total_tokens").alias("total_tokens"),
    )


def latency_per_tool(calls: DataFrame) -> DataFrame:
    """Compute the call count and mean, max and min latency per tool, sorted by descending mean latency."""
    latencies = calls.groupBy("tool_name").agg(
        count("*").alias("invocation_count"),
        ratio_half_up(F.sum("total_ms"), count("total_ms"), 2).alias("avg_latency_ms"),
        F.max("total_ms").alias("max_latency_ms"),
        F.min("total_ms").alias("min_latency_ms"),
    )
    return latencies.orderBy(
        desc_nulls_last("avg_latency_ms"), asc_nulls_last("tool_name")
    )


def most_used_tools(calls: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` tools by call count, each with its percentage of all tool calls."""
    counts = calls.groupBy("tool_name").agg(count("*").alias("invocations"))
    percentage = ratio_half_up(100 * col("invocations"), col("all_calls"), 2)
    with_total = counts.withColumn(
        "all_calls", counts.agg(F.sum("invocations")).scalar()
    )
    with_percentage = with_total.select(
        *counts.columns, percentage.alias("percentage_distribution")
    )
    return with_percentage.orderBy(
        desc("invocations"), asc_nulls_last("tool_name")
    ).limit(n)


def _lookup_setting(
    settings: Mapping[str, float], key_column: str, data_type: str
) -> Column:
    settings_map = create_map(
        *(lit(part) for entry in settings.items() for part in entry)
    )
    return try_element_at(settings_map.cast(f"map<string,{data_type}>"), key_column)


def compare_latency_to_targets(
    responses: DataFrame, targets_ms: Mapping[str, int]
) -> DataFrame:
    """Compute exact latency percentiles per workload and flag whether p95 and p99 are below its target, if any."""
    valid_responses = responses.dropna(subset=["workload", "total_ms"])
    counts = valid_responses.groupBy("workload", col("total_ms").alias("value")).agg(
        count("*").alias("frequency")
    )
    target = _lookup_setting(targets_ms, "workload", "bigint")
    return compute_exact_percentiles(counts, ["workload"], LATENCY_PERCENTILES).select(
        "workload",
        col("value_count").alias("call_count"),
        *LATENCY_PERCENTILES,
        target.alias("target_ms"),
        (col("p95_ms") < target).alias("p95_within_target"),
        (col("p99_ms") < target).alias("p99_within_target"),
    )


def estimate_daily_latency(calls: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Approximate latency percentiles per tool and UTC day, with relative rank error up to about ``1 / accuracy``."""
    quantiles = [percent / 100 for percent in LATENCY_PERCENTILES.values()]
    estimates = percentile_approx("total_ms", quantiles, accuracy)
    return (
        calls.dropna(subset=["tool_name", "total_ms"])
        .groupBy("tool_name", utc_date("event_ts").alias("event_date"))
        .agg(
            count("*").alias("call_count"),
            *(
                estimates[index].alias(name)
                for index, name in enumerate(LATENCY_PERCENTILES)
            ),
        )
    )


def evaluate_score_thresholds(
    scores: DataFrame, thresholds: Mapping[str, float]
) -> DataFrame:
    """Compute the mean score per evaluation run and metric, and whether it meets the metric's threshold, if any."""
    mean = col("mean_score")
    threshold = _lookup_setting(thresholds, "metric", "double")
    mean_scores = (
        scores.dropna(subset=["run_id", "metric"])
        .groupBy("run_id", "metric")
        .agg(
            count("score").alias("scored_cases"),
            exact_mean(col("score"), 9).alias("mean_score"),
        )
    )
    passed = when(threshold.isNotNull(), (mean >= threshold).eqNullSafe(True))
    return mean_scores.withColumns(
        {"five_point_score": 5 * mean, "threshold": threshold, "passed": passed}
    )


def classify_alert_level(
    value: Column, warning: Column | float, critical: Column | float
) -> Column:
    """Return ``critical`` or ``warning`` if the value strictly exceeds that threshold, else ``ok`` (also for nulls)."""
    return (
        when(value > critical, "critical")
        .when(value > warning, "warning")
        .otherwise("ok")
    )


@dataclass(frozen=True)
class MetricRule:
    """An alert rule: a SQL expression aggregated over one tool's calls in tumbling windows, and its thresholds."""

    metric: str
    tool: str
    window: timedelta
    statistic: Literal["sum", "mean", "max", "p99"]
    value: str
    warning: float
    critical: float


def _build_observations(calls: DataFrame, rules: Sequence[MetricRule]) -> DataFrame:
    """Return one row for each call and each rule that applies to its tool."""
    observations = (
        struct(
            lit(rule.tool).alias("rule_tool"),
            lit(rule.metric).alias("metric"),
            lit(rule.statistic).alias("statistic"),
            period_start("event_ts", rule.window).alias("window_start"),
            expr(rule.value).cast("double").alias("value"),
        )
        for rule in rules
    )
    return calls.select("tool_name", inline(array(*observations))).filter(
        col("tool_name") == col("rule_tool")
    )


def compute_threshold_alerts(
    calls: DataFrame, rules: Sequence[MetricRule]
) -> DataFrame:
    """Compute each rule's metric value and alert level for every window in which its tool was called."""
    window_keys = ["metric", "window_start"]
    counts = (
        _build_observations(calls, rules)
        .groupBy(*window_keys, "statistic", "value")
        .agg(count("*").alias("frequency"))
    )
    weighted_sum = F.sum(col("value") * col("frequency"))
    aggregates = counts.groupBy(*window_keys, "statistic").agg(
        weighted_sum.alias("sum"),
        (weighted_sum / F.sum(when(col("value").isNotNull(), col("frequency")))).alias(
            "mean"
        ),
        F.max("value").alias("max"),
    )
    percentiles = compute_exact_percentiles(
        counts.filter(col("statistic") == "p99").dropna(subset="value"),
        window_keys,
        {"p99": 99},
    )
    value = coalesce(
        *(when(col("metric") == rule.metric, col(rule.statistic)) for rule in rules)
    )
    warning = _lookup_setting(
        {rule.metric: rule.warning for rule in rules}, "metric", "double"
    )
    critical = _lookup_setting(
        {rule.metric: rule.critical for rule in rules}, "metric", "double"
    )
    level = classify_alert_level(value, warning, critical)
    return aggregates.join(percentiles, window_keys, "left").select(
        *window_keys, value.alias("metric_value"), level.alias("level")
    )
