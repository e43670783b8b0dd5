"""Tests for percentiles, profiling, data quality rules, parity checks and the telemetry metrics built on them."""

import json
import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    collect_multiset,
    append_to_table,
    create_df,
    records,
    sample_dir,
    collect_tuples,
    utc,
)
from tillhouse.operators.profiling import estimate_profile, profile_tables
from tillhouse.operators.quality import (
    Measure,
    RowRule,
    evaluate_rules,
    build_parity_report,
)
from tillhouse.operators.quantiles import compute_exact_percentiles
from tillhouse.plans import quality, telemetry


def assert_rank_within_tolerance(estimate, values, quantile, tolerance):
    values = np.array(values, float)
    assert estimate in values
    assert (values <= estimate).mean() >= quantile - tolerance
    assert (values < estimate).mean() <= quantile + tolerance


def make_log_event(event_type, content, event_ts="2026-09-10 12:00"):
    return {
        "event_type": event_type,
        "event_ts": utc(event_ts),
        "content": json.dumps(content),
    }


def test_exact_percentiles_across_multiple_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    groups = {
        "wide": [rng.randrange(-900, 900) for _ in range(2000)],
        "tied": [5] * 99 + [6],
        None: [3],
        "even": [1, 2],
    }
    counts = [
        (name, *entry)
        for name, values in groups.items()
        for entry in Counter(values).items()
    ]
    percentiles = {f"p{percent}": percent for percent in (1, 25, 50, 99, 100)}
    actual_df = compute_exact_percentiles(
        create_df(spark, "name string, value int, frequency bigint", counts),
        ["name"],
        percentiles,
    )
    expected = {
        name: [
            len(values),
            *(
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles.values()
            ),
        ]
        for name, values in groups.items()
    }
    assert {name: stats for name, *stats in collect_tuples(actual_df)} == expected


def test_profile_distinguishes_large_integers_and_case_variants(spark):
    rows = [
        (2**60, "a", None, [1]),
        (2**60 + 1, "A", None, None),
        (None, "a ", None, []),
    ]
    df = create_df(
        spark, "`big.id` bigint, word string, blank int, nested array<int>", rows
    )
    stats = collect_multiset(
        profile_tables({"t": df}),
        "column_name",
        "null_count",
        "distinct_count",
        "median",
        "top_value",
    )
    expected = [
        ("big.id", 1, 2, 2.0**60, None),
        ("word", 0, 3, None, "A"),
        ("blank", 3, 0, None, None),
    ]
    assert stats == dict.fromkeys([*expected, ("nested", 1, None, None, None)], 1)
    estimates = collect_tuples(
        estimate_profile(df), "column_name", "null_count", "approx_distinct", "median"
    )
    assert estimates == [row[:4] for row in expected]


def test_approximate_profile_is_within_tolerance(spark):
    table = pq.read_table(
        f"{sample_dir('sf0.1')}/pos_transactions.parquet"
    ).drop_columns("items")
    profile = records(quality.approximate_table_profile(spark, sample_dir("sf0.1")))
    assert [row["column_name"] for row in profile] == table.column_names
    for row, column in zip(profile, table.columns):
        assert (row["row_count"], row["null_count"]) == (len(column), column.null_count)
        assert row["approx_distinct"] == pytest.approx(
            len(column.drop_null().unique()), rel=0.05, abs=1
        )
        for name, quantile in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            if pa.types.is_integer(column.type) or pa.types.is_decimal(column.type):
                assert_rank_within_tolerance(
                    row[name], column.drop_null().to_pylist(), quantile, 0.01
                )
            else:
                assert row[name] is None


def test_rules_treat_null_as_failure_and_respect_pass_threshold(spark):
    rules = [
        RowRule("positive", "x > 0"),
        RowRule("mostly", "x > 0", pass_percent=75),
        RowRule.not_null("filled", "x"),
    ]
    results_df = evaluate_rules(create_df(spark, "x int", zip([1, 2, 3, None])), rules)
    outcomes = collect_tuples(
        results_df, "rule_column", "passed_percent", "rule_passed"
    )
    assert outcomes == [(None, 75, False), (None, 75, True), ("x", 75, False)]


def test_each_scan_is_appended_with_unique_scan_id(spark, tmp_path):
    for _ in range(2):
        assert (
            quality.transaction_quality_scan(
                spark, sample_dir("sf0.001"), output_dir=str(tmp_path)
            ).count()
            == 3
        )
        profile_df = quality.table_profile_scan(
            spark,
            sample_dir("sf0.001"),
            output_dir=str(tmp_path),
            tables=["store_nodes"],
        )
        assert profile_df.count() == 8
    assert list(
        collect_multiset(
            spark.read.parquet(str(tmp_path / "rule_verdicts")),
            "scan_id",
            "scan_started",
        ).values()
    ) == [3, 3]
    summaries_df = spark.read.parquet(str(tmp_path / "profile_summaries"))
    assert collect_multiset(
        summaries_df, "table_name", "rows_scanned", "columns_profiled"
    ) == {("store_nodes", 512, 8): 2}


def test_parity_report_is_null_safe_and_includes_unmatched_keys(spark):
    schema = "shop string, day int, amount double, mean double"
    actual_df = create_df(
        spark, schema, [("a", 1, 0.1, None), (None, 1, 0.2, 2.0), ("b", 1, 0.0, 1.0)]
    )
    expected_df = create_df(spark, schema, [("a", 1, 0.1, 1.0), (None, 1, 0.2, 2.0)])
    report_df = build_parity_report(
        actual_df,
        expected_df,
        ["shop", "day"],
        [Measure("amount", "sum"), Measure("mean", "mean", False)],
    )
    assert set(collect_tuples(report_df)) == {
        ("a", "1", 0.1, 0.1, None, 1.0, False),
        (None, "1", 0.2, 0.2, 2.0, 2.0, True),
        ("b", "1", 0.0, None, 1.0, None, False),
        ("TOTALS", "TOTALS", 0.3, 0.3, None, None, True),
    }


def test_daily_latency_percentiles_are_within_rank_tolerance(spark, tmp_path):
    rng = random.Random(4)
    latencies = defaultdict(list)
    events = [
        make_log_event("TOOL_COMPLETED", {"tool_name": "a", "total_ms": "7"}),
        make_log_event("TOOL_COMPLETED", {"total_ms": 7}),
    ]
    for tool, event_ts, call_count in (
        ("a", "2026-09-09 23:59:59", 30_000),
        ("a", "2026-09-10", 101),
        ("A", "2026-09-10", 1),
    ):
        for latency in (int(rng.lognormvariate(6, 1)) for _ in range(call_count)):
            events.append(
                make_log_event(
                    "TOOL_COMPLETED", {"tool_name": tool, "total_ms": latency}, event_ts
                )
            )
            latencies[tool, utc(event_ts).date()].append(latency)
    for part in range(4):
        append_to_table(tmp_path, "agent_events", events[part::4])

    estimates = collect_tuples(
        telemetry.approximate_tool_percentiles(spark, str(tmp_path))
    )
    assert {row[:2]: row[2] for row in estimates} == {
        group: len(values) for group, values in latencies.items()
    }
    for tool, day, _, *percentiles in estimates:
        for estimate, quantile in zip(percentiles, (0.5, 0.95, 0.99)):
            assert_rank_within_tolerance(
                estimate, latencies[tool, day], quantile, 0.005
            )


def test_typed_views_return_null_for_type_mismatches_and_malformed_json(
    spark, tmp_path
):
    events = [
        make_log_event("TOOL_ERROR", {"tool_name": "a", "total_ms": 1.5}),
        make_log_event("TOOL_ERROR", {"tool_name": 1, "total_ms": 2}),
    ]
    # This JSON is intentionally truncated.
    events.append(
        {"event_type": "TOOL_ERROR", "content": '{"tool_name": "a", "total_ms": 3, "ar'}
    )
    append_to_table(
        tmp_path,
        "agent_events",
        [
            *events,
            make_log_event("LLM_REQUEST", {"tool_name": "a"}),
            make_log_event("tool_error", {}),
        ],
    )
    flattened_df = telemetry.telemetry_typed_tables(spark, str(tmp_path))
    assert collect_multiset(
        flattened_df.filter("view_name <> 'tool_error'"), "tool_name"
    ) == {(None,): 1}
    errors_df = spark.table("telemetry_tool_error")
    assert collect_multiset(errors_df, "tool_name", "total_ms") == {
        ("a", None): 1,
        (None, 2): 1,
        (None, None): 1,
    }
    assert "tool_name" not in spark.table("telemetry_llm_request").columns


def test_eval_thresholds_are_inclusive_and_alert_thresholds_are_exclusive(
    spark, tmp_path
):
    scores = [
        ("grounding", 0.7),
        ("grounding", 0.9),
        ("faithfulness", "high"),
        ("style", 0.1),
    ]
    events = [
        make_log_event("EVAL_SCORE", {"run_id": "r", "metric": metric, "score": score})
        for metric, score in scores
    ]
    for minutes, latency in ((0, 25), (5, 60), (10, 61), (15, None)):
        event_ts = (utc("2026-09-10") + timedelta(minutes=minutes)).isoformat()
        events.append(
            make_log_event(
                "TOOL_COMPLETED",
                {"tool_name": "read_cache", "total_ms": latency},
                event_ts,
            )
        )
    append_to_table(tmp_path, "agent_events", events)
    scorecard = sorted(
        collect_tuples(
            telemetry.eval_scorecard(spark, str(tmp_path)),
            "metric",
            "five_point_score",
            "passed",
        )
    )
    assert scorecard == [
        ("faithfulness", None, False),
        ("grounding", 4.0, True),
        ("style", 0.5, None),
    ]
    levels = collect_tuples(
        telemetry.assistant_threshold_alerts(spark, str(tmp_path)).orderBy(
            "window_start"
        ),
        "level",
    )
    assert levels == [("ok",), ("warning",), ("critical",), ("ok",)]
