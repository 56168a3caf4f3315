"""Quote extraction and reply threading tests. All chat turns are synthetic."""

from __future__ import annotations

import json
import random
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from flowprofile.llm import jobs
from flowprofile.llm.quotes import (
    format_conversations,
    link_replies,
    extract_quoted_blocks,
)
from flowprofile.runtime import create_local_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import generate_text


def messages(spark, rows):
    df = create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)
    return df.withColumns(
        {
            name: lit("extra")
            for name in ("node", "parent", "level", "position", "depth")
        }
    )


def test_extracts_nested_quote_levels(spark):
    text = "Ann wrote:\n> > deep one\n> > deep two\n>\n> near\n>>>deepest\nown > text"
    blocks_df = extract_quoted_blocks(messages(spark, [(1, 0, "user", text)])).select(
        "level", "text"
    )
    assert collect_rows(blocks_df) == [
        (2, "deep one\ndeep two"),
        (1, "near"),
        (3, "deepest"),
    ]


def test_links_replies_into_expected_threads(spark):
    rows = [
        (1, 0, "ann", "Is the bridge open? I must cross it on Monday morning."),
        (1, 1, "bob", "Does anyone sell apples?"),
        (
            1,
            2,
            "cy",
            "On Friday, Ann wrote:\r\n\r\n> I MUST cross it\r\n> on Monday morning!\r\nTake the ferry.",
        ),
        (
            1,
            3,
            "ann",
            "> > I must cross it on Monday morning.\n> Take the ferry.\nThanks.",
        ),
        (1, 4, "dee", "> Does anyone sell apples?\nI do.\n> Thanks.\nAnd pears."),
        (1, 5, "eve", "> > Is the bridge open?\n> A message that was deleted.\nIt is."),
        (1, 6, "fay", "> Said only later.\nOdd."),
        (1, 7, "gus", "Said only later."),
        (2, 0, "hal", "> Take the ferry.\nThat was in another conversation."),
    ]
    expected = [
        (
            1,
            0,
            0,
            "ann",
            None,
            0,
            "Is the bridge open? I must cross it on Monday morning.",
        ),
        (1, 1, 2, "cy", 0, 1, "Take the ferry."),
        (1, 2, 3, "ann", 2, 2, "Thanks."),
        (1, 3, 5, "eve", 0, 1, "It is."),
        (1, 4, 1, "bob", None, 0, "Does anyone sell apples?"),
        (1, 5, 4, "dee", 1, 1, "I do.\nAnd pears."),
        (1, 6, 6, "fay", None, 0, "Odd."),
        (1, 7, 7, "gus", None, 0, "Said only later."),
        (2, 0, 0, "hal", None, 0, "That was in another conversation."),
    ]
    assert_same_rows(collect_rows(link_replies(messages(spark, rows))), expected)


def test_large_conversation_with_deep_reply_chain_and_high_fan_out(spark):
    rng, n_turns = random.Random(0), 600
    parents = {
        n: n - 1 if n < 70 else rng.choice([0, None, rng.randrange(n)])
        for n in range(1, n_turns)
    }
    replies, rows = defaultdict(list), []
    for turn in range(n_turns):
        parent = parents.get(turn)
        replies[parent].append(turn)
        rows.append(
            (
                1,
                turn,
                "user",
                ("" if parent is None else f"> {generate_text(parent, 9)}\n")
                + generate_text(turn, 9),
            )
        )

    def traverse_preorder(parent: int | None) -> list[int]:
        return [
            turn
            for reply in replies[parent]
            for turn in (reply, *traverse_preorder(reply))
        ]

    parts = (
        format_conversations(link_replies(messages(spark, rows)), part_messages=250)
        .orderBy("part")
        .collect()
    )
    assert [len(part.messages) for part in parts] == [250, 250, 100]
    expected = [
        ("user", generate_text(turn, 9), turn, parents.get(turn))
        for turn in traverse_preorder(None)
    ]
    assert [tuple(message) for part in parts for message in part.messages] == expected


def test_handles_nulls_ties_duplicates_and_very_long_quotes(spark):
    lines = [generate_text(i, 6) for i in range(20_000)]
    rows = [
        (None, 0, "a", "\n".join(lines)),
        (None, 1, None, "\n".join(f"> {line}" for line in lines)),
        (1, None, "a", None),
        (1, 0, "a", ""),
        *[(1, 1, "a", "tied one"), (1, 1, "a", "tied two")] * 2,
    ]
    linked = collect_rows(
        link_replies(messages(spark, rows)).orderBy("conv_id", "position")
    )
    assert linked[:2] == [
        (None, 0, 0, "a", None, 0, rows[0][3]),
        (None, 1, 1, None, 0, 1, ""),
    ]
    assert linked[2:4] == [
        (1, 0, None, "a", None, 0, None),
        (1, 1, 0, "a", None, 0, ""),
    ]
    assert ([row[1] for row in linked[4:]], {row[6] for row in linked[4:]}) == (
        [2, 3],
        {"tied one", "tied two"},
    )


def test_job_keeps_conversations_without_quotes_in_turn_order(spark, tiny):
    source_rows = set(collect_rows(pq.read_table(f"{tiny}/conversations.parquet")))
    chats = jobs.reply_ordered_chats(spark, tiny).orderBy("conv_id", "part").collect()
    actual = [
        (chat.conv_id, m["turn"], m["role"], m["content"])
        for chat in chats
        for m in json.loads(chat.messages)
    ]
    assert actual == sorted(source_rows)


def test_empty_table(spark):
    assert format_conversations(link_replies(messages(spark, []))).collect() == []
