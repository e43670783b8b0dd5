"""Raw message ingestion jobs. Streaming jobs process all available input, and resume given the same ``output_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, explode, lit, split

from tillhouse.concurrency import run_concurrently
from tillhouse.operators.messages import (
    VERSION_2_TYPES,
    conform_events,
    validate_events,
)
from tillhouse.operators.relational import first_per_key, union_all
from tillhouse.operators.sales import explode_line_items, build_sales_records
from tillhouse.sources.evolution import VersionedTable
from tillhouse.sources.readers import read_table, stream_table
from tillhouse.sources.schemas import CHECKOUT_TYPES
from tillhouse.sources.workspace import output_folder, stage
from tillhouse.sources.writers import write_table
from tillhouse.streaming.ingest import (
    CHECKOUT_KEY,
    PUBLISH_ORDER,
    ContractGate,
    IngestHealth,
    MedallionIngest,
    ReplayFilter,
)


def checkout_medallion_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stream live messages into the bronze, silver, gold and dead-letter tables, and return each message's route."""
    job = MedallionIngest(spark, output_folder(spark, output_dir))
    job.catch_up(stream_table(spark, data_dir, "pos_messages"))
    message_columns = ["message_id", "publish_date"]
    checkout_columns = [
        "transaction_id",
        "store_id",
        "event_timestamp",
        "business_date",
        "total",
    ]
    line_count = array_size("items").alias("line_count")
    conformed = job.gold.read().select(
        *message_columns, lit("conformed").alias("route"), *checkout_columns, line_count
    )
    rejected = job.dead_letters.read().select(
        *message_columns, lit("dead_letter").alias("route")
    )
    return conformed.unionByName(rejected, allowMissingColumns=True)


def checkout_contract_gate(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate streamed strict events against the contract, and return each message's result and rejection reasons."""
    job = ContractGate(spark, output_folder(spark, output_dir))
    job.catch_up(stream_table(spark, data_dir, "pos_messages"))
    valid = job.events.read().select(
        "message_id",
        lit(True).alias("is_valid"),
        lit("").alias("reasons"),
        "transaction_id",
    )
    rejected = job.dead_letters.read().select(
        "message_id", lit(False).alias("is_valid"), "reasons"
    )
    return valid.unionByName(rejected, allowMissingColumns=True)


def dedup_replayed_checkouts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stream both topics and deduplicate messages by store and transaction."""
    job = ReplayFilter(spark, output_folder(spark, output_dir))
    job.catch_up(stream_table(spark, data_dir, "pos_messages"))
    return job.messages.read().select(
        "store_id", "transaction_id", "message_id", "publish_time"
    )


def ingest_health_stream(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Monitor the rejection rate and delivery lag of each topic in two-minute windows."""
    job = IngestHealth(spark, output_folder(spark, output_dir))
    job.catch_up(stream_table(spark, data_dir, "pos_messages"))
    return job.report()


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected messages by topic and reason, to identify which fields the terminals send incorrectly."""
    messages = read_table(spark, data_dir, "pos_messages")
    rejected = union_all(
        validator(messages)
        .filter(~col("is_valid"))
        .select("message_id", "topic", "publish_time", "reasons")
        for validator in (conform_events, validate_events)
    )
    reasons = rejected.distinct().withColumn("reason", explode(split("reasons", ",")))
    return reasons.groupBy("topic", "reason").agg(
        count("*").alias("message_count"),
        F.min("publish_time").alias("first_seen"),
        F.max("publish_time").alias("last_seen"),
    )


def merge_schema_versions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write checkouts of both schema versions to one table. Columns added in version 2 are null in version 1 rows."""
    messages = read_table(spark, data_dir, "pos_messages")
    is_v2 = col("schema_version").eqNullSafe(2)
    table = VersionedTable(
        spark, f"{output_folder(spark, output_dir)}/versioned_checkouts"
    )
    for version, predicate, columns in (
        (1, ~is_v2, CHECKOUT_TYPES),
        (2, is_v2, CHECKOUT_TYPES | VERSION_2_TYPES),
    ):
        conformed = conform_events(messages.filter(predicate).distinct()).filter(
            "is_valid"
        )
        table.write(
            conformed.select("message_id", *(f"event.{column}" for column in columns)),
            version,
            "overwrite",
        )
    return table.read().select(
        "message_id",
        "schema_version",
        "transaction_id",
        "store_id",
        "event_timestamp",
        "total",
        *VERSION_2_TYPES,
    )


def sales_line_item_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load valid strict events into a transactions table (with masked card numbers) and a line items table."""
    valid = validate_events(read_table(spark, data_dir, "pos_messages")).filter(
        "is_valid"
    )
    records = stage(
        build_sales_records(
            first_per_key(
                valid.select(*PUBLISH_ORDER, "event.*"), CHECKOUT_KEY, PUBLISH_ORDER
            )
        )
    )
    folder = output_folder(spark, output_dir)
    layout = {"partition_by": ["transaction_date"], "cluster_by": CHECKOUT_KEY}
    line_items, transactions = run_concurrently(
        spark,
        lambda: write_table(
            explode_line_items(records), f"{folder}/sales_line_items", **layout
        ),
        lambda: write_table(
            records.drop("basket"), f"{folder}/sales_transactions", **layout
        ),
    )
    return line_items.join(transactions, [*CHECKOUT_KEY, "transaction_date"]).drop(
        "transaction_date", "pos_terminal_id"
    )
