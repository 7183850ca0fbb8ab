"""Exact top-k search by inner product with a uniform threshold, in three phases.

1. Every block of rows lists, for each query, the scores of the k rows that look best by the first
   half of the components. The k-th best of all listed scores is a safe cutoff: at least k rows
   reach it.
2. With the cutoffs at hand, every block collects the rows whose first half, plus the most that
   the second half can add, reaches the cutoff. No other row can be among the best.
3. Their scores are resolved exactly, and the k best are kept.

Queries and rows are dealt into groups of bounded size, and each group of queries meets each group
of rows in a task of its own. No task holds all of either, and none of it is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionlake.llm.common import read_table, stored
from motionlake.llm.vectors import blocks, is_finite, unpack

QUERY_BLOCK, ROW_BLOCK = 512, 4096
QUERY_GROUP_BYTES, ROW_GROUP_BYTES = 1 << 24, 1 << 25


def _halves(q: np.ndarray, r: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores by the first half of the components, and the most that the rest can add."""
    half = (q.shape[1] + 1) // 2
    rest = np.sqrt((q[:, half:] ** 2).sum(1)), np.sqrt((r[:, half:] ** 2).sum(1))
    return q[:, :half] @ r[:, :half].T, np.outer(*rest) * (1 + 1e-9) + 1e-6


def _local_scores(row: dict, k: int) -> Iterator[tuple[int, list[float]]]:
    (query_ids, q), (ids, r) = unpack(row, "query_ids", "query_values", "<f8"), unpack(row, "ids", "values", "<f8")
    partial, _ = _halves(q, r)
    partial[query_ids[:, None] == ids] = -np.inf
    best = np.argpartition(-partial, min(k, len(ids)) - 1, axis=1)[:, :k]
    scores = np.einsum("qd,qkd->qk", q, r[best])
    for i, query in enumerate(query_ids.tolist()):
        yield query, scores[i][ids[best[i]] != query].tolist()


def _sufficient(row: dict, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    (query_ids, q), (ids, r) = unpack(row, "query_ids", "query_values", "<f8"), unpack(row, "ids", "values", "<f8")
    cutoff = dict(zip(row["known"], row["cutoffs"]))
    cutoff = np.array([cutoff.get(x, -np.inf) for x in query_ids.tolist()])
    partial, rest = _halves(q, r)
    at, other = np.nonzero((partial + rest >= cutoff[:, None]) & (query_ids[:, None] != ids))
    scores = np.concatenate([np.einsum("nd,nd->n", q[at[i:i + 65536]], r[other[i:i + 65536]]) for i in range(0, len(at), 65536)] or [np.zeros(0)])
    enough = scores >= cutoff[at]
    at, other, scores = at[enough], other[enough], scores[enough]
    order = np.lexsort((ids[other], -scores, at))
    at, other, scores = at[order], other[order], scores[order]
    place = np.arange(len(at)) - np.searchsorted(at, at)
    first = place < k  # of one block, only the k best can be among the k best of all
    yield query_ids[at[first]], ids[other[first]], scores[first]


def _groups(blocks: DataFrame, values: str, limit: int) -> int:
    """How many groups of about ``limit`` bytes the blocks fill, at least one."""
    return max(1, -(-(blocks.agg(F.sum(F.length(values))).first()[0] or 0) // limit))


def _dealt(blocks: DataFrame, block: str, n: int, group: str, n_others: int, other: str) -> DataFrame:
    """The blocks in ``n`` groups, once for each of the ``n_others`` groups that they meet."""
    own = F.pmod(F.xxhash64(block), F.lit(n)).cast("int")
    return blocks.withColumn(group, own).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_others - 1))))


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best rows for every query, ties to the smaller id.

    Both tables have (vec_id, vector) with integral components whose products stay below 2**53. A
    row is no result for a query with its own id. With fewer rows, all are listed.
    """
    rows = stored(blocks(vectors, ROW_BLOCK, "<f8"), "row-blocks")
    asked = stored(blocks(queries, QUERY_BLOCK, "<f8"), "query-blocks").select(
        F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("values").alias("query_values"))
    n_queries = _groups(asked, "query_values", QUERY_GROUP_BYTES)
    n_rows = max(_groups(rows, "values", ROW_GROUP_BYTES), 2 * vectors.sparkSession.sparkContext.defaultParallelism // n_queries)
    spread = _dealt(rows, "block", n_rows, "row_group", n_queries, "query_group")

    def pairs(asked: DataFrame) -> DataFrame:
        dealt = _dealt(asked, "query_block", n_queries, "query_group", n_rows, "row_group")
        return spread.join(dealt.hint("merge"), ["query_group", "row_group"])

    def list_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[float]] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                for query, scores in _local_scores(batch.slice(i, 1).to_pylist()[0], k):
                    best[query] = sorted(best.get(query, []) + scores, reverse=True)[:k]
        yield pa.record_batch([pa.array(best.keys(), pa.int64()), pa.array(best.values(), pa.list_(pa.float64()))], ["query_id", "scores"])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                for columns in _sufficient(batch.slice(i, 1).to_pylist()[0], k):
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    lists = pairs(asked).mapInArrow(list_scores, "query_id long, scores array<double>")
    merged = F.sort_array(F.flatten(F.collect_list("scores")), asc=False)
    cutoffs = lists.groupBy("query_id").agg(merged.alias("scores")).where(F.size("scores") >= k).select("query_id", F.col("scores")[k - 1].alias("cutoff"))
    placed = stored(cutoffs, "cutoffs")
    owner = asked.mapInArrow(_owners, "query_block long, query_id long").join(placed.hint("merge"), "query_id")
    owner = owner.groupBy("query_block").agg(F.collect_list("query_id").alias("known"), F.collect_list("cutoff").alias("cutoffs"))
    limited = asked.join(owner.hint("merge"), "query_block", "left")
    found = pairs(limited.withColumn("known", F.coalesce("known", F.array().cast("array<long>")))
                  .withColumn("cutoffs", F.coalesce("cutoffs", F.array().cast("array<double>"))))
    found = found.mapInArrow(collect, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def _owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, ids in zip(batch.column("query_block").to_pylist(), batch.column("query_ids").to_pylist()):
            found = np.frombuffer(ids, "<i8")
            yield pa.record_batch([pa.array(np.full(len(found), block)), pa.array(found)], ["query_block", "query_id"])


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others, in 1/64 steps."""
    table = read_table(spark, data_dir, "embeddings").where(is_finite("embedding"))
    steps = table.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double")).alias("vector"))
    return top_k(steps, steps.where(F.col("vec_id") % 20 == 0), 20)
