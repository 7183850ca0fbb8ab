"""Conversations in reply order, rebuilt from quotations.

A reply quotes what it answers: lines that begin with ``>`` marks, one for each level. Messages
repeat each other, so a quoted passage is looked up together with the passage quoted below it, then
with single lines from there, then alone, and last line by line. Each time the latest earlier
message that wrote it counts. The first of these that finds a message at the lowest level gives the
one replied to. Messages linked in this way form a conversation, listed in order of sending and
without the quoted lines.

Everything is DataFrame operations. What very many messages share is sorted over all tasks, and each
task learns the latest writer that the tasks before it have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionlake.llm.common import components, if_small, stored

#: No repeated group: the matcher would recurse once for each mark.
MARKS = r"^[\s>]*>"
ATTRIBUTION = r"^\s*(On .* wrote|.* schrieb|.* a écrit|.* escribió)\s*:\s*$"


def _normalised(line: Column) -> Column:
    """Text that line breaks, case, quotation marks and spacing cannot change."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, MARKS, "")), r"\s+", " "))


def _keyed(lines: DataFrame) -> DataFrame:
    """(message_id, level, closeness, hash, size): what each message writes, at level 0, and quotes.

    The closer a match, the more of the message replied to it takes in.
    """
    lines = lines.where("plain != ''")
    whole = F.array_join(F.sort_array(F.collect_list(F.struct("at", "plain")))["plain"], "\n")
    passages = lines.groupBy("message_id", "level").agg(whole.alias("whole")).select("message_id", "level", F.xxhash64("whole").alias("passage"), F.length("whole").alias("size"))
    passages = stored(passages, "passages")
    levels = passages.groupBy("message_id").agg(F.map_from_entries(F.collect_list(F.struct("level", "passage"))).alias("levels"))
    beside = lambda step: F.try_element_at("levels", F.col("level") + step)
    key = lambda closeness, *parts: F.struct(F.lit(closeness).alias("closeness"), F.xxhash64(F.lit(closeness), *parts).alias("hash"))
    of_passage = passages.join(levels, "message_id").select("message_id", "level", "size", F.inline(F.array(
        key(3, "passage", F.coalesce(beside(1), F.lit(0))), key(1, "passage"))))
    single = lines.groupBy("message_id", "level", "hash").agg(F.max(F.length("plain")).alias("size"))
    of_line = single.select("message_id", "level", "size", F.inline(F.array(key(0, "hash"))))
    below = single.where("level > 0").join(levels, "message_id").withColumn("above", beside(-1)).where("above is not null")
    below = below.select("message_id", (F.col("level") - 1).alias("level"), "size", F.inline(F.array(key(2, "above", "hash"))))
    return of_passage.unionByName(of_line).unionByName(below)


def _owners(keyed: DataFrame) -> DataFrame:
    """The quotations in ``keyed`` with ``owner``, the latest earlier message that wrote the same."""
    rows = keyed.withColumn("writer", F.when(F.col("level") == 0, F.col("message_id")))
    rows = rows.repartitionByRange("hash", "message_id").sortWithinPartitions("hash", "message_id")
    rows = stored(rows.withColumn("_part", F.spark_partition_id()), "quotations", compression="zstd")
    # Few hashes lie on a border between tasks: at most one for each border.
    ends = rows.groupBy("_part").agg(F.min("hash").alias("low"), F.max("hash").alias("high"))
    across = ends.select(F.explode(F.array("low", "high")).alias("hash")).distinct()
    tops = rows.join(F.broadcast(across), "hash").groupBy("hash", "_part").agg(F.max("writer").alias("_top"))
    before = F.max("_top").over(Window.partitionBy("hash").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    carried = stored(tops.select("hash", "_part", before.alias("_before")).where("_before is not null"), "carried-writers")
    earlier = Window.partitionBy("_part", "hash").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_near", F.max("writer").over(earlier)).where("level > 0")
    return rows.join(if_small(carried), ["hash", "_part"], "left").withColumn("owner", F.coalesce("_near", "_before")).where("owner is not null")


def link_replies(messages: DataFrame) -> DataFrame:
    """(conversation_id, position, message_id, parent_id, quote_levels, text).

    ``messages`` has (message_id, text), with distinct ids that grow with the time of sending; rows
    with a null id are left out, and a null text is empty. A conversation is named by its first
    message. ``position`` counts from 0; ``parent_id`` is null for messages that quote no earlier one.
    """
    lines = messages.where("message_id is not null").select("message_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("at", "line"))
    level = F.length(F.regexp_replace(F.regexp_extract("line", MARKS, 0), r"\s", ""))
    lines = lines.select("message_id", "at", "line", level.alias("level"), _normalised(F.col("line")).alias("plain"))
    lines = stored(lines.withColumn("hash", F.xxhash64("plain")), "message-lines", compression="zstd")
    found = _owners(_keyed(lines)).groupBy("message_id", "level", "closeness", "owner").agg(F.sum("size").alias("size"))
    best = F.max_by("owner", F.struct(-F.col("level"), "closeness", "size", "owner"))
    parents = stored(found.groupBy("message_id").agg(best.alias("parent_id")), "parents")
    roots = components(parents.select(F.col("message_id").alias("a"), F.col("parent_id").alias("b")))

    own = F.when((F.col("level") == 0) & ~F.col("line").rlike(ATTRIBUTION), F.struct("at", "line"))
    texts = lines.groupBy("message_id").agg(F.sort_array(F.collect_list(own)).alias("own"), F.max("level").alias("quote_levels"))
    texts = texts.select("message_id", "quote_levels", F.trim(F.array_join("own.line", "\n")).alias("text"))
    linked = texts.join(parents, "message_id", "left").join(roots.withColumnRenamed("node", "message_id"), "message_id", "left")
    linked = linked.withColumn("conversation_id", F.coalesce("component", "message_id"))

    # Positions: rows are sorted over all tasks, and each task's share of a conversation is counted.
    ordered = linked.repartitionByRange("conversation_id", "message_id").sortWithinPartitions("conversation_id", "message_id")
    ordered = stored(ordered.withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.spark_partition_id()), "ordered-messages", compression="zstd")
    shares = ordered.groupBy("conversation_id", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("conversation_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    position = F.col("_row") - F.col("_first") + F.col("_before")
    return ordered.join(shares, ["conversation_id", "_part"]).select(
        "conversation_id", position.alias("position"), "message_id", "parent_id", "quote_levels", "text")
