"""Tests for chat snapshot deduplication and rendering. All chat turns are synthetic."""

import random
from collections import Counter

from tests.llm.support import with_colliding_columns
from tests.support import (
    collect_multiset,
    create_df,
    records,
    sample_dir,
    collect_tuples,
)
from tillhouse.llm.chats import ChatTemplate, render_conversations
from tillhouse.llm.jobs import maximal_conversations

SIMPLE_TEMPLATE = ChatTemplate(opening="<", separator=">", closing=";")


def create_chat_log_df(spark, rows):
    return with_colliding_columns(
        create_df(spark, "conv_id long, turn long, role string, text string", rows)
    )


def test_renders_only_maximal_conversations(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    turns = [("user", "hi"), ("assistant", "hi"), ("user", "bye")]
    chats = [tuple(rng.choices(turns, k=rng.randint(1, 4))) for _ in range(90)]
    chats += [tuple(rng.choices(turns, k=400))]
    chats += [chats[-1][:399], chats[-1][:398] + (("user", "other"),)]
    rows = [
        (conv_id, conv_id + 3 * i, *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    expected = {
        (
            chats.index(chat),
            len(chat),
            n_copies,
            "".join(f"<{role}>{text};" for role, text in chat),
        ): 1
        for chat, n_copies in Counter(chats).items()
        if not any(
            len(other) > len(chat) and other[: len(chat)] == chat for other in chats
        )
    }
    log_df = create_chat_log_df(spark, rng.sample(rows, len(rows)) + rows[::5])
    assert (
        collect_multiset(
            render_conversations(log_df, SIMPLE_TEMPLATE),
            "conv_id",
            "n_turns",
            "n_copies",
            "text",
        )
        == expected
    )


def test_handles_nulls_ties_and_long_conversations(spark):
    rows = [
        (1, None, "assistant", "läst"),
        (1, 5, None, None),
        (1, -1, "assistant", "x" * 10**6),
    ]
    rows += [
        (conv_id, 0, "user", text)
        for conv_id, texts in ((2, "ab"), (3, "ba"))
        for text in texts
    ]
    rows += [(4, 0, "us", "era"), (5, 0, "use", "ra"), (None, 0, "user", "")]
    parts = {
        (row["conv_id"], row["part"]): row
        for row in records(
            render_conversations(create_chat_log_df(spark, rows), SIMPLE_TEMPLATE, 2)
        )
    }
    assert set(parts) == {(1, 0), (1, 1), (2, 0), (4, 0), (5, 0)}
    assert parts[1, 0]["text"] == f"<assistant>{'x' * 10**6};<unknown>;"
    assert (parts[1, 1]["text"], parts[1, 1]["trained_spans"]) == (
        "<assistant>läst;",
        [{"start": 11, "end": 16}],
    )
    assert (
        parts[2, 0]["n_turns"],
        parts[2, 0]["n_copies"],
        parts[2, 0]["trained_spans"],
    ) == (2, 2, [])


def test_job_trained_spans_match_assistant_turns(spark):
    assistant_turns_df = spark.read.parquet(
        f"{sample_dir('sf0.01')}/conversations.parquet"
    ).filter("role = 'assistant'")
    span_texts = Counter(
        (
            chat["conv_id"],
            chat["text"][span["start"] : span["end"]].removesuffix(
                ChatTemplate().closing
            ),
        )
        for chat in records(maximal_conversations(spark, sample_dir("sf0.01")))
        for span in chat["trained_spans"]
    )
    assert span_texts == collect_multiset(assistant_turns_df, "conv_id", "text")


def test_empty_input(spark):
    assert collect_tuples(render_conversations(create_chat_log_df(spark, []))) == []
