"""DuckDB SQL equivalents of the telemetry jobs."""

from tillhouse.plans.shared_sql import (
    EVENTS,
    divide_half_up,
    json_boolean,
    json_integer,
    json_number,
    json_string,
)

TELEMETRY_TYPED_TABLES = f"""
SELECT event_id, lower(event_type) AS view_name, event_ts, session_id, agent, status, error_message,
    CASE WHEN event_type LIKE 'LLM%' THEN {json_string("model_version")} END AS model_version,
    CASE WHEN event_type = 'LLM_RESPONSE' THEN {json_integer("usage.prompt_tokens")} END AS usage_prompt_tokens,
    CASE WHEN event_type = 'LLM_RESPONSE' THEN {json_integer("usage.completion_tokens")} END AS usage_completion_tokens,
    CASE WHEN event_type = 'LLM_RESPONSE' THEN {json_integer("usage.total_tokens")} END AS usage_total_tokens,
    CASE WHEN event_type LIKE 'TOOL%' THEN {json_string("tool_name")} END AS tool_name,
    CASE WHEN event_type = 'AGENT_COMPLETED' THEN {json_string("workload")} END AS workload,
    CASE WHEN event_type NOT LIKE 'LLM%' THEN {json_integer("total_ms")} END AS total_ms
FROM {EVENTS} WHERE event_type IN ('LLM_REQUEST', 'LLM_RESPONSE', 'TOOL_COMPLETED', 'TOOL_ERROR', 'AGENT_COMPLETED')"""


def _typed_view_sql(view_name: str) -> str:
    return f"(SELECT * FROM ({TELEMETRY_TYPED_TABLES}) WHERE view_name = '{view_name}')"


def _percentile_sql(expr: str, percentile: int) -> str:
    return f"list({expr} ORDER BY {expr} NULLS LAST)[(count({expr}) * {percentile} + 99) // 100]"


TOKEN_USAGE = f"""
SELECT model_version, count(*) AS request_count, sum(usage_prompt_tokens)::BIGINT AS total_input_tokens,
    sum(usage_completion_tokens)::BIGINT AS total_output_tokens, sum(usage_total_tokens)::BIGINT AS total_tokens
FROM {_typed_view_sql("llm_response")} GROUP BY ALL"""

TOOL_LATENCY = f"""
SELECT tool_name, count(*) AS invocation_count, {divide_half_up("sum(total_ms)", "count(total_ms)", 2)} AS avg_latency_ms,
    max(total_ms) AS max_latency_ms, min(total_ms) AS min_latency_ms
FROM {_typed_view_sql("tool_completed")} GROUP BY ALL"""

TOOL_SHARE = f"""
SELECT *, {divide_half_up("100 * invocations", "sum(invocations) OVER ()", 2)} AS percentage_distribution
FROM (SELECT tool_name, count(*) AS invocations FROM {_typed_view_sql("tool_completed")} GROUP BY ALL)
ORDER BY invocations DESC, tool_name NULLS LAST LIMIT 3"""

LATENCY_SLO = f"""
SELECT workload, count(*) AS call_count, {_percentile_sql("total_ms", 50)} AS p50_ms,
    {_percentile_sql("total_ms", 95)} AS p95_ms, {_percentile_sql("total_ms", 99)} AS p99_ms,
    CASE WHEN workload = 'cache_lookup' THEN 1000 WHEN workload IN ('manual_qa', 'sql_analytics') THEN 6000
        WHEN workload IN ('warranty_triage', 'cashier_risk') THEN 20000 END::BIGINT AS target_ms,
    p95_ms < target_ms AS p95_within_target, p99_ms < target_ms AS p99_within_target
FROM {_typed_view_sql("agent_completed")} WHERE workload IS NOT NULL AND total_ms IS NOT NULL GROUP BY 1"""

ERROR_EVENTS = """
SELECT event_id, event_ts, session_id, event_type, agent, error_message FROM agent_events
WHERE status = 'ERROR' OR error_message IS NOT NULL"""


def _metric_alert_sql(
    metric: str,
    tool: str,
    window_seconds: int,
    agg_expr: str,
    warning: int,
    critical: int,
) -> str:
    return f"""
    SELECT '{metric}' AS metric, to_timestamp(epoch_us(event_ts) // {window_seconds}000000 * {window_seconds}) AS window_start,
        ({agg_expr})::DOUBLE AS metric_value,
        CASE WHEN metric_value > {critical} THEN 'critical' WHEN metric_value > {warning} THEN 'warning' ELSE 'ok' END
            AS level
    FROM {EVENTS} WHERE event_type IN ('TOOL_COMPLETED', 'TOOL_ERROR') AND {json_string("tool_name")} = '{tool}'
    GROUP BY 1, 2"""


ASSISTANT_THRESHOLD_ALERTS = " UNION ALL ".join(
    [
        _metric_alert_sql(
            "rag_rejections",
            "search_manuals",
            3600,
            f"count(*) FILTER ({json_boolean('declined')})",
            15,
            40,
        ),
        _metric_alert_sql(
            "scoring_error_pct",
            "score_order",
            180,
            "100 * count_if(event_type = 'TOOL_ERROR') / count(*)",
            1,
            3,
        ),
        _metric_alert_sql(
            "cache_p99_ms",
            "read_cache",
            300,
            _percentile_sql(json_integer("total_ms"), 99),
            25,
            60,
        ),
        _metric_alert_sql(
            "max_scanned_gb",
            "run_report",
            60,
            f"max({json_integer('bytes_scanned')}) / 1e9",
            100,
            500,
        ),
    ]
)

EVAL_SCORECARD = f"""
SELECT {json_string("run_id")} AS run_id, {json_string("metric")} AS metric,
    count({json_number("score")}) AS scored_cases, round(avg({json_number("score")}), 9) AS mean_score,
    5 * mean_score AS five_point_score,
    CASE metric WHEN 'tool_use_quality' THEN 0.80 WHEN 'grounding' THEN 0.80 WHEN 'groundedness' THEN 0.85
        WHEN 'faithfulness' THEN 0.90 WHEN 'sql_correctness' THEN 0.95 END::DOUBLE AS threshold,
    CASE WHEN threshold IS NOT NULL THEN coalesce(mean_score >= threshold, false) END AS passed
FROM {EVENTS} WHERE event_type = 'EVAL_SCORE' AND run_id IS NOT NULL AND metric IS NOT NULL GROUP BY 1, 2"""
