"""Helpers shared by the text and embedding operators."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.session import shared_dir

#: Characters that separate tokens: space, tab, line feed, vertical tab, form feed, return.
ASCII_SPACE = "\t-\r "


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def whole_texts(documents: DataFrame) -> DataFrame:
    """(doc_id, text) of every row; a null text counts as empty."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def stored(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back.

    The result is computed once, survives lost executors and starts a short lineage.
    """
    path = f"{shared_dir(df.sparkSession, purpose)}/table"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows of one or two numbers that may be broadcast: about 100 MB.
MAX_BROADCAST_ROWS = 2_000_000


def if_small(df: DataFrame) -> DataFrame:
    """A stored table of a few numbers per row, marked for broadcast if its row count allows."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for links (a, b): the smallest node that each one can reach.

    Every node points to the smallest one around it, and pointers are followed to their ends. The
    links are then drawn anew between those ends, where fewer are left each time, until none is.
    Nodes without links are absent.
    """
    edges = stored(edges.select("a", "b").where("a != b").distinct(), "links")
    levels = []
    while not edges.isEmpty():
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
        ends = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "labels")
        final, moving = [ends.where("node = component")], ends.where("node != component")
        while not moving.isEmpty():  # only pointers that have not reached an end are looked up again
            up = reduce(DataFrame.union, final[1:], moving).select(F.col("node").alias("component"), F.col("component").alias("_up"))
            after = moving.join(if_small(up), "component", "left").select("node", F.coalesce("_up", "component").alias("component"), F.col("_up").isNotNull().alias("moved"))
            after = stored(after, "labels")
            final.append(after.where("not moved").drop("moved"))
            moving = after.where("moved").drop("moved")
        ends = reduce(DataFrame.union, final)
        levels.append(ends)
        moved = if_small(ends.where("node != component"))
        for side in ("a", "b"):
            edges = edges.join(moved.select(F.col("node").alias(side), F.col("component").alias("_end")), side, "left").withColumn(side, F.coalesce("_end", side)).drop("_end")
        edges = stored(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct(), "links")
    if not levels:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = levels.pop()
    while levels:
        labels = stored(relabelled(levels.pop(), labels), "labels")
    return labels


def relabelled(labels: DataFrame, joined: DataFrame) -> DataFrame:
    """The (node, component) of ``labels`` after the components named in ``joined`` got new names."""
    new = joined.where("node != component").select(F.col("node").alias("component"), F.col("component").alias("_new"))
    return labels.join(if_small(new), "component", "left").select("node", F.coalesce("_new", "component").alias("component"))


def tokenizer_dir(path: str | None = None) -> str:
    """The folder of vocabulary files: an argument, or the TOKENIZER_DIR environment variable."""
    found = path or os.environ.get("TOKENIZER_DIR")
    if not found:
        raise ValueError("name the folder of tokenizer files or set TOKENIZER_DIR")
    return found


def by_size(texts: list[str], limit: int) -> Iterator[range]:
    """Index ranges over ``texts`` of about ``limit`` characters each, at least one text long."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= limit:
            yield range(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield range(start, len(texts))
