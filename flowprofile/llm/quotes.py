"""Reconstruct reply threads from quoted text and strip the quotes from each message.

A quote is a block of lines prefixed with one ``>`` per nesting level. Quoted and unquoted passages are
normalised and hashed, and the hash is used as the join key to find each quote's source message. The source
side is aggregated to one row per passage, so frequently repeated passages do not cause a join explosion. Only
DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    btrim,
    col,
    collect_list,
    explode,
    floor,
    isnull,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    xxhash64,
)

from flowprofile.llm.joins import aggregate_for_skew_join
from flowprofile.llm.threads import with_depth_first_order

_QUOTE_MARKER = r"[ \t]*+>[ \t>]*+"
# Consecutive non-empty quoted lines with the same marker.
_QUOTED_BLOCK = rf"(?md)^({_QUOTE_MARKER}).++(?:\n\1(?![ \t>]).++)*+"
# A quoted line with its optional attribution line ("Ann wrote:").
_QUOTED_LINE = rf"(?md)^(?:.*\b(?:wrote|writes|said):[ \t]*+\n++)?{_QUOTE_MARKER}.*+\n?"


def link_replies(messages: DataFrame) -> DataFrame:
    """Arrange messages (``conv_id``, ``turn``, ``role``, ``text``) in reply order and strip their quotes.

    A passage's source is the first message in the conversation that contains it unquoted. Passages are lines and
    sentences, compared by their lower-cased letters and digits, so matching tolerates trimming and rewrapping.
    A message's parent is the earlier message it quotes at the shallowest level, with ties broken by quoted length
    and then by recency. A message with no such quote starts a thread. Threads are ordered by turn and traversed
    depth-first, so each message is followed by its replies.

    Returns one row per distinct message: ``conv_id``, ``position`` (consecutive from 0), ``turn``, ``role``,
    ``reply_to`` (a turn, or null), ``depth`` and the trimmed ``text``. Duplicate rows are dropped. Null turns sort
    first and ties are ordered deterministically. Rows with a null ``conv_id`` form one conversation. Null text
    stays null, and quote-only text becomes empty.
    """
    node = struct(
        "conv_id", "turn", xxhash64("role", isnull("role"), "text").alias("content")
    )
    normalised = messages.select(
        node.alias("node"), "role", regexp_replace("text", r"\r\n?", "\n").alias("text")
    )
    unquoted_text = btrim(regexp_replace("text", _QUOTED_LINE, ""), lit(" \t\n"))
    unquoted = normalised.withColumn("text", unquoted_text)

    links = (
        normalised.select("node")
        .distinct()
        .join(
            _find_parents(extract_quoted_blocks(normalised), unquoted), "node", "left"
        )
    )
    threaded = unquoted.dropDuplicates(["node"]).join(
        with_depth_first_order(links), "node"
    )
    reply_to = col("parent.turn").alias("reply_to")
    return threaded.select(
        "node.conv_id", "position", "node.turn", "role", reply_to, "depth", "text"
    )


def format_conversations(linked: DataFrame, part_messages: int = 64) -> DataFrame:
    """Group the output of ``link_replies`` into rows of ``conv_id``, ``part`` and ``messages`` in reply order.

    Each message is a struct of ``role``, ``content``, ``turn`` and ``reply_to``. Conversations longer than
    ``part_messages`` are split into multiple parts to bound the row size.
    """
    message = struct("role", col("text").alias("content"), "turn", "reply_to").alias(
        "message"
    )
    parts = linked.groupBy(
        "conv_id", floor(col("position") / part_messages).alias("part")
    )
    return parts.agg(
        sort_array(collect_list(struct("position", message)))["message"].alias(
            "messages"
        )
    )


def extract_quoted_blocks(messages: DataFrame) -> DataFrame:
    """Return one row per quoted block, with its 1-based nesting ``level`` and its ``text`` without quote markers."""
    block = col("text")
    blocks = messages.withColumn(
        "text", explode(regexp_extract_all(block, lit(_QUOTED_BLOCK), 0))
    )
    level = regexp_count(regexp_extract(block, _QUOTE_MARKER, 0), lit(">"))
    return blocks.withColumns(
        {"level": level, "text": regexp_replace(block, f"(?md)^{_QUOTE_MARKER}", "")}
    )


def _find_parents(quotes: DataFrame, unquoted: DataFrame) -> DataFrame:
    """Return the ``parent`` of each ``node`` that quotes an earlier message."""
    join_keys = ["passage"]
    sources = aggregate_for_skew_join(
        _explode_passages(unquoted.drop("role")),
        join_keys,
        F.min("node").alias("parent"),
    )
    matched = _explode_passages(quotes.drop("role")).join(sources, join_keys)
    candidates = matched.where("parent < node AND parent.conv_id <=> node.conv_id")
    quoted_lengths = candidates.groupBy("node", "level", "parent").agg(
        F.sum("length").alias("length")
    )
    return quoted_lengths.groupBy("node").agg(
        F.max(struct(-col("level"), "length", "parent"))["parent"].alias("parent")
    )


def _explode_passages(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into distinct lines and sentences, each reduced to a ``length`` and a conversation-scoped hash."""
    # Line and sentence splitting share one regex pass. Removing spaces first leaves it few matches to replace.
    normalised = lower(
        regexp_replace(replace("text", lit(" ")), r"[^\p{L}\p{N}.!?\n]+", "")
    )
    texts = texts.withColumn(
        "text", replace(replace(normalised, lit("!"), lit(".")), lit("?"), lit("."))
    )
    lines = split(replace("text", lit(".")), "\n")
    sentences = split(replace(replace("text", lit("\n\n"), lit(".")), lit("\n")), r"\.")
    passages = texts.withColumn("text", explode(array_union(lines, sentences))).where(
        "text != ''"
    )
    passage_columns = {
        "passage": xxhash64("node.conv_id", "text"),
        "length": length("text"),
    }
    return passages.withColumns(passage_columns).drop("text")
