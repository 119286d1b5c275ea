"""Conversations rebuilt from messages that quote one another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.llm.graphs import stage

_MARKS = r"^(?:[ \t]?>)+"
CONTEXT_LEVELS = 3
_SLICES = 1000


def _lines(messages: DataFrame) -> DataFrame:
    """(message_id, lines): the lines with a word, each with its quote level and its text without case and spacing."""
    def line(text: Column) -> Column:
        level = F.length(F.translate(F.regexp_extract(text, _MARKS, 0), " \t", ""))
        plain = F.trim(F.regexp_replace(F.lower(F.regexp_replace(text, _MARKS, "")), r"\s+", " "))
        return F.struct(level.alias("level"), plain.alias("plain"))
    lines = F.filter(F.transform(F.split("text", "\n"), line), lambda x: x["plain"] != "")
    return messages.select("message_id", lines.alias("lines")).where("size(lines) > 0")


def _passages(lines: DataFrame) -> DataFrame:
    """(message_id, passage, whole, level, length) of all that a message says (level 0) or quotes.

    A passage is one line, or all lines down to some depth below the level at
    which they are said or quoted; ``whole`` then is that depth, and else 0.
    """
    def block(first: int, depth: int) -> Column:
        inside = F.filter("lines", lambda x: x["level"].between(first, first + depth - 1))
        content = F.transform(inside, lambda x: F.struct((x["level"] - first).alias("level"), x["plain"].alias("plain")))
        there = F.exists("lines", lambda x: x["level"] == first + depth - 1)
        return F.when(there, F.struct(F.xxhash64(content).alias("passage"), F.lit(depth).alias("whole"),
                                      F.lit(first).alias("level"), F.lit(0).alias("length")))
    blocks = F.array(*[block(first, depth) for first in (0, 1) for depth in range(1, CONTEXT_LEVELS + 1)])
    single = F.transform("lines", lambda x: F.struct(
        F.xxhash64(x["plain"]).alias("passage"), F.lit(0).alias("whole"), x["level"].alias("level"),
        F.length(x["plain"]).alias("length")))
    return lines.select("message_id", F.inline(F.concat(F.array_compact(blocks), single)))


def _latest_holders(passages: DataFrame) -> DataFrame:
    """(passage, message_id, holder): for each quoted passage, the latest earlier message that says it.

    Messages are dealt into slices of time, so that a passage found in very
    many of them is spread over tasks. A slice without a holder before the
    quote takes the last one of the slices before.
    """
    low, high = passages.agg(F.percentile_approx("message_id", [0.01, 0.99])).first()[0] or (0, 0)
    part = F.coalesce(F.width_bucket("message_id", F.lit(float(low)), F.lit(float(high)), F.lit(_SLICES)), F.lit(0))
    says = F.when(F.col("level") == 0, F.col("message_id"))
    rows = (passages.groupBy("passage", "message_id")
            .agg(F.max(says).alias("says"), F.max(F.col("level") > 0).alias("quotes")).withColumn("slice", part))
    before = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    earlier = (rows.groupBy("passage", "slice").agg(F.max("says").alias("last"))
               .withColumn("earlier", F.max("last").over(before("passage").orderBy("slice"))).drop("last"))
    near = rows.withColumn("near", F.max("says").over(before("passage", "slice").orderBy("message_id"))).where("quotes")
    return (near.join(earlier, ["passage", "slice"])
            .select("passage", "message_id", F.coalesce("near", "earlier").alias("holder")).where("holder is not null"))


def reply_links(messages: DataFrame) -> DataFrame:
    """(message_id, parent_id) of the messages that quote an earlier one.

    The parent is the latest earlier message whose whole text is quoted, along
    with what that message quotes itself; the more levels agree, the better.
    Where only a part is quoted, each line belongs to the latest earlier
    message that says it, and the parent is the one with most text at the
    lowest level that leads to any.
    """
    passages = stage(_passages(_lines(messages)), "quoted-passages")
    quoted = passages.where("level > 0").join(_latest_holders(passages), ["passage", "message_id"])
    votes = quoted.groupBy("message_id", "whole", "level", "holder").agg(F.sum("length").alias("length"))
    best = votes.groupBy("message_id").agg(
        F.max(F.struct("whole", (-F.col("level")).alias("near"), "length", "holder")).alias("best"))
    return best.select("message_id", F.col("best.holder").alias("parent_id"))


def _roots(links: DataFrame) -> DataFrame:
    """(message_id, conversation_id, depth) of every reply; each round doubles how far up a reply has looked."""
    rows = stage(links.select("message_id", F.col("parent_id").alias("up"), F.lit(1).alias("depth")), "replies")
    while True:
        above = rows.select(F.col("message_id").alias("id"), F.col("up").alias("next"), F.col("depth").alias("more"))
        step = rows.join(above, F.col("up") == F.col("id"), "left")
        if step.where("id is not null").isEmpty():
            return rows.withColumnRenamed("up", "conversation_id")
        rows = stage(step.select("message_id", F.coalesce("next", "up").alias("up"),
                                 (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "replies")


def link_conversations(messages: DataFrame) -> DataFrame:
    """Conversations in reply order, without quotes.

    Takes ``message_id``, which grows with time, and ``text``. Returns for each
    message ``message_id``, ``conversation_id`` (its first message),
    ``parent_id``, ``depth`` and ``text`` with all quoted lines removed. The
    reply order of a conversation is that of (depth, message_id): every message
    comes after the one that it answers.

    Of several messages with the same text, a reply belongs to the latest one
    before it, unless deeper quotes tell them apart.

    Messages that quote nothing known begin a conversation. Null texts stay
    null. Rows that repeat an id share its links; rows without one stand
    alone, with null links. Other columns are not read.
    """
    messages = messages.select(F.col("message_id").cast("long"), "text")
    links = stage(reply_links(messages.where("message_id is not null")), "links")
    tree = links.join(_roots(links), "message_id").withColumnRenamed("message_id", "reply_id")
    own = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~line.rlike(_MARKS)), "\n")
    return messages.join(tree, F.col("message_id") == F.col("reply_id"), "left").select(
        "message_id", F.coalesce("conversation_id", "message_id").alias("conversation_id"), "parent_id",
        F.coalesce("depth", F.lit(0)).alias("depth"), F.trim(own).alias("text"))
