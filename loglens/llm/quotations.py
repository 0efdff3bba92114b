"""Conversations rebuilt from quotations.

Replies in mail and forums repeat what they answer, line by line behind `>`, and
deeper quotes repeat earlier messages again. Every message is split into passages
with their quote level. The digest of each normalized quoted passage is looked up
among the passages that messages wrote themselves, together with the deeper quote
that stands with it in both, which tells what a message replies to even where many
messages have the same text. Messages linked in this way form a conversation, in reply order and
with each text stripped of its quotes. Everything runs on Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.tables import packed, unpacked, written
from loglens.operators.ordered import carry_forward, running_sum

QUOTE = r"^(?:[ \t]*>)+"
# Lines that announce a quotation, such as "On Monday, Ada wrote:".
ATTRIBUTION = r"(?i)\b(?:wrote|schrieb|a écrit|escribió)[^:]*:\s*$"
MARK = "\u0001"


def lines(text: Column) -> Column:
    """Array of (level, body) per line; the level is the number of leading quote marks."""

    def parsed(line: Column) -> Column:
        prefix = F.regexp_extract(line, QUOTE, 0)
        level = F.length(prefix) - F.length(F.replace(prefix, F.lit(">"), F.lit("")))
        return F.struct(level.alias("level"), F.regexp_replace(line, QUOTE, "").alias("body"))

    return F.transform(F.split(F.coalesce(text, F.lit("")), r"\r\n|\r|\n"), parsed)


def own_text(parsed: Column) -> Column:
    """The message without quoted lines and without the lines that announce them."""

    def written_here(all_lines: Column) -> Column:
        def stays(line: Column, i: Column) -> Column:
            announced = F.coalesce(F.get(all_lines, i + 1)["level"] > 0, F.lit(False)) & line["body"].rlike(ATTRIBUTION)
            return F.when((line["level"] == 0) & ~announced, line["body"])

        return F.array_join(F.transform(all_lines, stays), "\n")

    return F.regexp_replace(F.transform(F.array(parsed), written_here)[0], r"^\s+|\s+$", "")


def answered(found: Column) -> Column:
    """The passages with `context`: the digest of the longest passage quoted one level deeper in the same message."""

    def extended(every: Column) -> Column:
        def longest(level: Column) -> Column:
            return F.array_max(F.transform(F.filter(every, lambda p: p["level"] == level), lambda p: F.struct(p["size"], p["digest"])))["digest"]

        levels = F.array_distinct(F.transform(every, lambda p: p["level"]))
        by_level = F.map_from_arrays(levels, F.transform(levels, longest))
        return F.transform(F.array(by_level), lambda contexts: F.transform(every, lambda p: p.withField("context", contexts[p["level"] + 1])))[0]

    return F.transform(F.array(found), extended)[0]


def passages(parsed: Column) -> Column:
    """Array of (level, digest, size, context): lines of one level up to a blank line, in lower case with single spaces."""

    def marked(all_lines: Column) -> Column:
        def continued(line: Column, i: Column) -> Column:
            before = F.get(all_lines, i - 1)
            same = (before["level"] == line["level"]) & (F.trim(before["body"]) != "") & ~before["body"].rlike(ATTRIBUTION)
            start = F.concat(F.lit("\n"), line["level"].cast("string"), F.lit(MARK))
            return F.concat(F.when(F.coalesce(same, F.lit(False)), F.lit(" ")).otherwise(start), line["body"])

        return F.array_join(F.transform(all_lines, continued), "")

    def digested(passage: Column) -> Column:
        content = F.trim(F.regexp_replace(F.lower(F.substring_index(passage, MARK, -1)), r"\s+", " "))
        return F.struct(
            F.substring_index(passage, MARK, 1).try_cast("int").alias("level"), F.unhex(F.sha2(content, 256)).alias("digest"), F.length(content).alias("size")
        )

    found = F.transform(F.split(F.transform(F.array(parsed), marked)[0], "\n"), digested)
    return answered(F.filter(found, lambda passage: passage["level"].isNotNull() & (passage["size"] > 0)))


def answers(found: DataFrame) -> DataFrame:
    """`id, reply_to` of every message in `found` (`id, level, digest, context`) that quotes an earlier one.

    Each quoted passage is looked up with its context and without, and the latest
    earlier message that wrote it is carried to it in the order of ids. That scan
    is split into ranges of (passage, id), so a passage that very many messages
    share is no burden. An answered message wrote all that is quoted from it, so
    none of these latest messages is earlier than it: the earliest of them is closest.
    """
    in_context = F.when(F.col("context").isNotNull(), F.concat("digest", "context"))
    mentions = found.where("digest is not null").select("id", "level", F.explode(F.array_compact(F.array("digest", in_context))).alias("passage"))
    in_order = written(mentions.repartitionByRange("passage", "id").withColumn("part", F.spark_partition_id()), "mentions")
    marked = in_order.withColumns({"own": F.col("level") == 0, "writer": F.when(F.col("level") == 0, F.col("id"))})
    return (
        carry_forward(marked, ["passage"], ["id", "own"], F.col("part"), "writer", "original")
        .where("level > 0 and original is not null")
        .groupBy("id")
        .agg(F.max_by("original", F.struct(-F.col("level"), F.octet_length("passage"), -F.col("original"))).alias("reply_to"))
    )


def beginnings(replies: DataFrame) -> DataFrame:
    """`id, start`: for every reply, the message that its conversation starts from.

    A message answers one earlier message, so the links form trees. Each round
    replaces the message reached so far by the one reached from there, which
    doubles the distance: a conversation of n messages takes about log2(n) rounds.
    Only messages that have not reached a start yet take part in the next round.
    """
    answering = replies.select(F.col("id").alias("reply_to"), F.lit(True).alias("answers"))
    reached = replies.join(answering, "reply_to", "left").select(
        "id", F.col("reply_to").alias("start"), F.coalesce("answers", F.lit(False)).alias("under_way")
    )
    reached = written(reached, "beginnings")
    arrived, under_way = reached.where("not under_way"), reached.where("under_way")
    while not under_way.isEmpty():
        onward = arrived.unionByName(under_way).select(F.col("id").alias("start"), F.col("start").alias("beyond"), F.col("under_way").alias("further"))
        moved = written(
            under_way.select("id", "start").join(onward, "start").select("id", F.col("beyond").alias("start"), F.col("further").alias("under_way")),
            "beginnings",
        )
        arrived, under_way = arrived.unionByName(moved.where("not under_way")), moved.where("under_way")
    return arrived.select("id", "start")


def places(ids: DataFrame, replies: DataFrame) -> DataFrame:
    """`id, reply_to, conversation, position` of every message in `ids` (`id, n_rows`).

    Messages are numbered within ranges of (conversation, id) that split even a
    conversation that holds most messages.
    """
    placed = ids.join(replies, "id", "left").join(beginnings(replies), "id", "left").select(
        "id", "n_rows", "reply_to", F.coalesce("start", "id").alias("conversation")
    )
    in_order = written(placed.repartitionByRange("conversation", "id").withColumn("part", F.spark_partition_id()), "places")
    return running_sum(in_order, ["conversation"], "id", F.col("part"), "n_rows", "position").drop("part", "n_rows")


def link_quotations(messages: DataFrame, message_id: str = "message_id", text: str = "text") -> DataFrame:
    """Every row of `messages` with `conversation_id, position, reply_to, own_text`.

    Ids grow with time. A message replies to the latest earlier message that wrote
    what it quotes: the least deeply quoted passages found count, and of those the
    ones whose original quotes the same text below them, if there are any. `conversation_id` is the id of the
    message that the conversation starts from, `position` counts its messages
    from 1 in the order of their ids, so that each follows what it replies to.
    `own_text` is the text without quotations. A message that quotes nothing
    known starts a conversation. Rows with equal ids share the place of the last of them; a null text
    is empty; a null id stands for no message, so all results but the text are null.
    """
    rows = messages.select(
        packed(messages).alias("doc"), F.col(f"`{message_id}`").cast("long").alias("id"), lines(F.col(f"`{text}`")).alias("lines")
    )
    found = written(
        rows.where("id is not null").select("id", F.posexplode_outer(passages(F.col("lines"))).alias("nth", "passage")).select("id", "nth", "passage.*"), "passages"
    )
    replies = written(answers(found), "replies")
    ids = found.where("coalesce(nth, 0) = 0").groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"))
    placed = rows.select("doc", "id", own_text(F.col("lines")).alias("own")).join(places(ids, replies), "id", "left")
    return unpacked(
        placed, "doc", messages.columns,
        conversation_id=F.col("conversation"), position=F.col("position"), reply_to=F.col("reply_to"), own_text=F.col("own"),
    )
