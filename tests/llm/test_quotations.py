"""Tests for quote-based reply threading. All conversations are synthetic."""

from textwrap import fill, indent

from pyspark.sql import functions as F

from clinifeed.llm.queries import format_chats
from clinifeed.llm.quotations import format_conversations, link_quotations
from clinifeed.llm.tables import conversations
from tests.support import to_multiset, make_df, values

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def quote(text):
    return indent(text, "> ", lambda line: True)


def test_links_replies_to_quoted_messages_and_strips_quotes(spark):
    tea_question = "Which tea keeps best in a damp cellar? I have tried three."
    bus_question = "When is the last bus?"
    answer = (
        f"Ann wrote:\n\n{quote(fill(tea_question.upper(), 17))}\nA pressed black tea."
    )
    code_message = f"Try this:\n```\n>>> {bus_question}\n```"
    rows = [
        (1, 0, "ann", tea_question),
        (1, 1, "bo", bus_question),
        (1, 2, "cy", answer.replace("\n", "\r\n")),
        (1, 3, "di", f"At ten.\n >{bus_question}"),
        (1, 4, "ann", f"{quote(answer)}\nThank you."),
        (1, 5, "eve", code_message),
        (1, 6, "bo", f"> Nobody said this.\n> > {bus_question}\nStill waiting."),
        (1, 7, "cy", "> Only written afterwards.\nOdd."),
        (1, 8, "di", "Only written afterwards."),
        (2, 9, "eve", f"> {bus_question}\nWrong room."),
    ]
    linked_df = link_quotations(make_df(spark, rows, SCHEMA))
    columns = (
        "conv_id",
        "position",
        "turn",
        "reply_to",
        "quote_level",
        "thread",
        "depth",
        "text",
    )
    assert values(linked_df, *columns) == [
        (1, 1, 0, None, None, 0, 0, tea_question),
        (1, 2, 2, 0, 1, 0, 1, "A pressed black tea."),
        (1, 3, 4, 2, 1, 0, 2, "Thank you."),
        (1, 4, 1, None, None, 1, 0, bus_question),
        (1, 5, 3, 1, 1, 1, 1, "At ten."),
        (1, 6, 6, 1, 2, 1, 1, "Still waiting."),
        (1, 7, 5, None, None, 5, 0, code_message),
        (1, 8, 7, None, None, 7, 0, "Odd."),
        (1, 9, 8, None, None, 8, 0, "Only written afterwards."),
        (2, 1, 9, None, None, 9, 0, "Wrong room."),
    ]


def test_long_interleaved_reply_chains_are_ordered_by_thread_and_split_into_parts(
    spark,
):
    rows = [(1, n, "user", f"> remark {n - 2}\nremark {n}") for n in range(24)]
    parts_df = format_conversations(
        link_quotations(make_df(spark, rows, SCHEMA)), part_messages=10
    )
    assert values(parts_df, "part", "n_messages", "n_replies") == [
        (0, 10, 9),
        (1, 10, 9),
        (2, 4, 4),
    ]
    actual = values(parts_df.select(F.inline("messages")), "position", "turn", "depth")
    turns = [*range(0, 24, 2), *range(1, 24, 2)]
    assert actual == [
        (position, turn, turn // 2) for position, turn in enumerate(turns, 1)
    ]


def test_handles_nulls_ties_duplicates_long_texts_and_column_name_collisions(spark):
    long_text = "\n".join(f"long line {n}" for n in range(10_000))
    rows = [(None, None, None, None), (None, 5, "user", "hi"), (None, 5, "user", "hi")]
    rows += [
        (1, 0, "a", long_text),
        (1, 0, "b", ""),
        (1, None, "c", f"{quote(long_text)}\nI agree."),
    ]
    colliding_columns = dict.fromkeys(
        ("id", "message", "depth", "position"), F.lit("given")
    )
    linked_df = link_quotations(
        make_df(spark, rows, SCHEMA).withColumns(colliding_columns)
    )
    null_id_conv, tied_turns_conv = (
        format_conversations(linked_df).orderBy("conv_id").collect()
    )
    assert (
        null_id_conv.text
        == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>unknown\n<|im_end|>"
    )
    replies = {(message.text, message.reply_to) for message in tied_turns_conv.messages}
    assert replies == {(long_text, None), ("", None), ("I agree.", 0)}


def test_empty_input_returns_no_conversations(spark):
    assert (
        format_conversations(link_quotations(make_df(spark, [], SCHEMA))).collect()
        == []
    )


def test_conversations_without_quotes_preserve_text_and_order(spark, typical_data):
    messages_df = format_chats(spark, typical_data).select(
        "conv_id", F.inline("messages")
    )
    actual_df = messages_df.selectExpr("conv_id", "position - 1", "role", "text")
    assert to_multiset(actual_df.collect()) == to_multiset(
        conversations(spark, typical_data).collect()
    )


def test_assigns_positions_across_blocks_in_large_conversation_with_skewed_quotes(
    spark,
):
    text_expr = "CASE WHEN id = 0 THEN 'the question' WHEN id % 2 = 0 THEN '> the question' END AS text"
    messages_df = spark.range(24_000).selectExpr(
        "1 AS conv_id", "id AS turn", "'user' AS role", text_expr
    )
    turns = [*range(0, 24_000, 2), *range(1, 24_000, 2)]
    assert values(link_quotations(messages_df), "position", "turn") == list(
        enumerate(turns, 1)
    )
