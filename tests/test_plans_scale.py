"""Tests that physical plans scale to a large cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from tests.support import get_executed_plan, sample_dir, collect_tuples
from tillhouse.operators.relational import (
    filter_by_keys,
    skew_join,
    repartition_across_cores,
    top_k_per_group,
)
from tillhouse.plans import inventory, retail, risk, serving, supply, telemetry

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which one third of the rows have key 0."""
    return spark.range(90_000, numPartitions=12).withColumn(
        "key", expr("if(id % 3 = 0, 0, id % 1000)")
    )


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(configure, skewed):
    configure(FORCE_SHUFFLE_CONF)
    totals_df = skewed.groupBy("key").agg(F.sum("id").alias("total"))
    share = F.sum(col("id") / col("total"))
    assert "skew=true" not in get_executed_plan(
        skewed.join(totals_df, "key").groupBy("key").agg(share)
    )
    assert "skew=true" in get_executed_plan(
        skew_join(skewed, totals_df, "key").groupBy("key").agg(share)
    )


@pytest.mark.parametrize("max_bytes, is_broadcast", [(10_000, True), (100, False)])
def test_filter_by_keys_broadcasts_only_within_size_limit(
    spark, configure, skewed, max_bytes, is_broadcast
):
    configure(FORCE_SHUFFLE_CONF)
    filtered_df = filter_by_keys(
        skewed.select("key"), spark.range(-5, 5).toDF("key"), ["key"], max_bytes
    )
    assert ("Broadcast" in get_executed_plan(filtered_df)) == is_broadcast
    assert set(collect_tuples(filtered_df)) == set(zip(range(5)))


def test_top_k_applies_partial_group_limit_before_shuffle(skewed):
    plan = get_executed_plan(top_k_per_group(skewed, ["key"], ["id"], 3, "rank"))
    assert re.search(
        r"Exchange hashpartitioning\(key.*\n.*WindowGroupLimit .*Partial", plan
    )


def test_top_k_is_exact_for_large_k(skewed):
    hot_key_df = top_k_per_group(skewed, ["key"], ["id"], 1500, "rank").filter(
        "key = 0"
    )
    assert sorted(collect_tuples(hot_key_df, "id")) == collect_tuples(
        skewed.filter("key = 0").orderBy("id").limit(1500), "id"
    )


def test_repartition_balances_rows_already_partitioned_by_key(spark):
    assert (
        largest_task_share(
            repartition_across_cores(spark.range(1000).repartition(3).distinct(), "id")
        )
        < 0.2
    )


@pytest.mark.parametrize("other_type", ["int", "decimal(9,2)", "double"])
def test_skew_join_coerces_key_types_like_regular_join(spark, other_type):
    keys_df = spark.range(5)
    assert (
        skew_join(keys_df.select(col("id").cast(other_type)), keys_df, "id").count()
        == 5
    )


def test_inventory_grid_explodes_after_last_shuffle_without_date_lookups(
    spark, configure
):
    configure(FORCE_SHUFFLE_CONF)
    plan = get_executed_plan(
        inventory.inventory_position_grid(spark, sample_dir("sf0.001"))
    )
    assert re.search("Generate posexplode.*[Ss]ubquery", plan).start() < plan.index(
        "Exchange"
    )
    assert "element_at" not in plan


@pytest.mark.parametrize(
    "job",
    [
        inventory.ledger_rows,
        inventory.depletion_audit_trail,
        retail.warranty_status,
        risk.rolling_cashier_features,
        serving.salt_balance,
        supply.supplier_blast_radius,
        supply.supplier_disruption_impact,
        telemetry.tool_share,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_cartesian_product_python_udf_or_forced_broadcast(
    spark, configure, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search(
        "Cartesian|Broadcast|EvalPython",
        get_executed_plan(job(spark, sample_dir("sf0.001"))),
    )


@pytest.mark.parametrize(
    "job, pushed, unread",
    [
        (retail.store_net_revenue, "EqualTo(business_date,2026-09-10)", "items"),
        (
            retail.warranty_lookup,
            "EqualTo(transaction_id,TXN-20260910-100000000)",
            "serial_number",
        ),
        (
            serving.recent_flagged_transactions,
            "GreaterThanOrEqual(event_timestamp",
            "items",
        ),
        (
            supply.vip_recall_triage,
            "GreaterThanOrEqual(risk_score,0.75)",
            "contact_email",
        ),
        (
            supply.supplier_blast_radius,
            "EqualTo(target_id,CUST_00001)",
            "serial_number",
        ),
        (supply.lot_quarantine_list, "EqualTo(label,SOLD)", "phone_number"),
        (telemetry.token_usage, "EqualTo(event_type,LLM_RESPONSE)", "error_message"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, configure, job, pushed, unread
):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    scans = "\n".join(
        re.findall(
            "PushedFilters.*", get_executed_plan(job(spark, sample_dir("sf0.001")))
        )
    )
    assert pushed in scans
    assert unread not in scans


def test_json_is_parsed_once_when_filtering_on_multiple_fields(spark):
    plan = get_executed_plan(telemetry.eval_scorecard(spark, sample_dir("sf0.001")))
    assert plan.split("== Initial Plan ==")[0].count("parseJson") == 1
