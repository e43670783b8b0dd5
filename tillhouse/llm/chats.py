"""Deduplicate chat logs and render them as training text.

Many services log a snapshot of the conversation under a new id after every turn. Training on all snapshots would
overrepresent the early turns, so conversations that are a prefix of another are dropped before rendering.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    floor,
    isnull,
    length,
    lit,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.frames import content_digest, running_sums
from tillhouse.operators.relational import (
    first_per_key,
    skew_join,
    add_exclusive_running_totals,
)
from tillhouse.sources.workspace import stage

UNKNOWN_ROLE = "unknown"
_TURN_KEY_COLUMNS = ["conv_id", "turn", "digest"]
# A prefix is identified by its length and two independent 64-bit hashes.
_HASH_COLUMNS = ("hash_a", "hash_b")


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``opening``, role, ``separator``, text and ``closing``."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def _clean_turns(turns: DataFrame) -> DataFrame:
    """Drop rows with no ``conv_id``, fill nulls, add a content digest and convert ``turn`` to a nulls-last sort key."""
    role = coalesce("role", lit(UNKNOWN_ROLE))
    text = coalesce("text", lit(""))
    return turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        struct(
            isnull("turn").alias("unnumbered"), coalesce("turn", lit(0)).alias("number")
        ).alias("turn"),
        content_digest(concat_ws(":", length(role), role, text)).alias("digest"),
        role.alias("role"),
        text.alias("text"),
    )


def _assign_turn_positions(turns: DataFrame) -> DataFrame:
    """Return the distinct turn keys, each with its ``position`` in the conversation."""
    partitioned = (
        turns.select(*_TURN_KEY_COLUMNS)
        .distinct()
        .repartitionByRange(*_TURN_KEY_COLUMNS)
    )
    staged = stage(partitioned.withColumn("slice", spark_partition_id()))
    return stage(
        add_exclusive_running_totals(
            staged,
            ["conv_id"],
            ["turn", "digest"],
            F.sum,
            {"position": lit(1).cast("long")},
        )
    )


def _find_maximal_conversations(turn_positions: DataFrame) -> DataFrame:
    """Return the minimum ``conv_id`` and ``n_copies`` of each conversation that is not a proper prefix of another.

    Prefixes are compared by a rolling hash: the cumulative XOR of the hashes of each turn's position and content.
    """
    turn_hashes = {
        name: xxhash64(lit(name), "position", "digest") for name in _HASH_COLUMNS
    }
    rolling_hashes = add_exclusive_running_totals(
        turn_positions, ["conv_id"], ["position"], bit_xor, turn_hashes
    )
    prefixes = rolling_hashes.select(
        col("position").alias("length"), *_HASH_COLUMNS
    ).distinct()
    hash_aggs = (
        bit_xor(turn_hash).alias(name) for name, turn_hash in turn_hashes.items()
    )
    conversations = turn_positions.groupBy("conv_id").agg(
        count("*").alias("length"), *hash_aggs
    )
    deduplicated = conversations.groupBy("length", *_HASH_COLUMNS).agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    return deduplicated.join(prefixes, ["length", *_HASH_COLUMNS], "left_anti").select(
        "conv_id", "n_copies"
    )


def _compute_training_spans(turns: Column) -> Column:
    def build_span(turn: Column, end: Column) -> Column:
        return when(
            turn["trained"].isNotNull(),
            struct((end - turn["trained"]).alias("start"), end.alias("end")),
        )

    end_offsets = running_sums(transform(turns, lambda turn: length(turn["text"])))
    return array_compact(zip_with(turns, end_offsets, build_span))


def render_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_row: int = 4096
) -> DataFrame:
    """Render the maximal conversations in a chat log with ``conv_id``, ``turn``, ``role`` and ``text`` columns.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies``, ``text`` and ``trained_spans``, the character ranges
    of the trained role's messages, including their closing delimiters. Conversations are split into parts of at most
    ``turns_per_row`` turns, so a long conversation does not have to fit in a single row.

    Conversations are deduplicated by their sequence of roles and texts, not by turn numbers, keeping the lowest id.
    Duplicate rows count once. Turns with the same number are ordered by content hash, and null turn numbers sort
    last. A null role becomes ``unknown``, null text becomes an empty string, and rows with a null ``conv_id`` are
    dropped. Other columns are ignored.
    """
    cleaned = _clean_turns(turns)
    turn_positions = _assign_turn_positions(cleaned)
    selected_turns = skew_join(
        turn_positions, _find_maximal_conversations(turn_positions), "conv_id"
    )
    body = concat("text", lit(template.closing))
    rendered_turn = struct(
        "position",
        concat(lit(template.opening), "role", lit(template.separator), body).alias(
            "text"
        ),
        when(col("role") == template.trained_role, length(body)).alias("trained"),
    )
    parts = (
        first_per_key(cleaned, _TURN_KEY_COLUMNS, ["role"])
        .join(selected_turns, _TURN_KEY_COLUMNS)
        .groupBy(
            "conv_id", floor(col("position") / turns_per_row).alias("part"), "n_copies"
        )
        .agg(sort_array(collect_list(rendered_turn)).alias("turns"))
    )
    return parts.select(
        "conv_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        "n_copies",
        array_join("turns.text", "").alias("text"),
        _compute_training_spans(col("turns")).alias("trained_spans"),
    )
