"""Best-fit packing of documents' token ids into sequences of a fixed capacity.

Documents become pieces of at most ``capacity`` tokens (only longer documents are cut, so that
all but their first piece are full). All pieces of one length are placed together, longest first: a
sweep finds the successor gap, the smallest one that still holds the length, fills as many gaps of that
size as there are pieces, updates what is left of the gaps and goes on with the next larger gap; new
sequences are opened when no gap is left.

Which piece gets which gap is settled by the piece's rank among the pieces of its length. So the
sweep itself needs only how many pieces and gaps there are of each size, which is bounded by the
capacity and not by the data, and every executor derives the place of its own pieces from it.
"""

from __future__ import annotations

import bisect
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motionlake.llm.byte_bpe import encode_column, encoder
from motionlake.llm.common import if_small, read_table, stored, tokenizer_dir, whole_texts

VOCABULARY = "byte_bpe_50k.json"
CAPACITY = 2048
END_ID = 0


#: The task that a row passed, and its place among the task's rows of the same length.
NUMBERS = [T.StructField("_part", T.LongType()), T.StructField("_nth", T.LongType())]


def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add :data:`NUMBERS` to the batches of one task, which have a ``length``."""
    part, seen = TaskContext.get().partitionId(), Counter()
    for batch in batches:
        sizes, which, counts = np.unique(batch.column("length").to_numpy(), return_inverse=True, return_counts=True)
        order = np.argsort(which, kind="stable")
        nth = np.empty(len(batch), np.int64)
        nth[order] = np.arange(len(batch)) - np.repeat(np.cumsum(counts) - counts, counts)
        nth += np.array([seen[size] for size in sizes.tolist()], np.int64)[which]
        seen.update(dict(zip(sizes.tolist(), counts.tolist())))
        yield pa.record_batch([*batch.columns, pa.array(np.full(len(batch), part)), pa.array(nth)],
                              [*batch.schema.names, *(f.name for f in NUMBERS)])


def cut_pieces(texts: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, ids) and :data:`NUMBERS` of every document: its ids with the end
    id, in order.

    The first piece of a longer document takes the remainder, so the others are full. An empty
    document is one piece that holds the end id.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary)
        for batch in batches:
            for doc_ids, packed in encode_column(batch, bpe, end):
                sizes = np.array([len(ids) // 4 for ids in packed])
                counts = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), counts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                first = sizes[row] - (counts[row] - 1) * capacity
                start = np.where(piece == 0, 0, first + (piece - 1) * capacity)
                length = np.where(piece == 0, first, capacity)
                ids = [packed[r][4 * s:4 * (s + n)] for r, s, n in zip(row.tolist(), start.tolist(), length.tolist())]
                yield pa.record_batch([doc_ids.take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                                       pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                                      ["doc_id", "piece", "start", "length", "ids"])

    # Numbered in the same pass, so that no second worker has to hold the ids.
    return texts.select("doc_id", "text").mapInArrow(
        lambda batches: numbered(cut(batches)), "doc_id long, piece int, start long, length long, ids binary, _part long, _nth long")


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, as runs of ranks.

    A run (length, rank, count, sequence, per_sequence, offset) says: the ``count`` pieces of
    this length from ``rank`` on lie in the sequences from ``sequence`` on, ``per_sequence``
    side by side in each, from ``offset`` on.
    """
    runs = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs (first sequence, sequences)
    sizes: list[int] = []  # the keys of gaps in order
    opened = 0

    def leave(size: int, first: int, count: int) -> None:
        if size and count:
            if size not in gaps:
                bisect.insort(sizes, size)
                gaps[size] = []
            gaps[size].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at == len(sizes):
                size, first, count = capacity, opened, -(-left // (capacity // length))
                opened += count
            else:
                size = sizes[at]
                first, count = gaps[size].pop()
                if not gaps[size]:
                    del gaps[size], sizes[at]
            each = size // length
            placed = min(left, each * count)
            runs.append((length, rank, placed, first, each, capacity - size))
            full, rest = divmod(placed, each)
            leave(size - each * length, first, full)
            if rest:
                leave(size - rest * length, first + full, 1)
            leave(size, first + full + (rest > 0), count - full - (rest > 0))
            rank += placed
            left -= placed
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``capacity``.

    Sequences hold their pieces without gaps between them. Other columns are kept; the input
    may have neither of the two new ones. No rows give no rows.

    Rows are numbered where they are and never shuffled: tasks only exchange how many pieces of each
    length they hold.
    """
    names = [f.name for f in NUMBERS]
    if not set(names) <= set(pieces.columns):
        pieces = pieces.mapInArrow(numbered, T.StructType([*pieces.schema.fields, *NUMBERS]))
    kept = stored(pieces, "packing", compression="zstd")
    groups = stored(kept.groupBy("length", "_part").agg(F.count("*").alias("_count")), "packing-groups")
    totals = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("_count").alias("n")).collect()}
    if any(not 0 < n <= capacity for n in totals):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    runs = pieces.sparkSession.createDataFrame(best_fit(totals, capacity), T.StructType([
        T.StructField(n, T.LongType()) for n in ("length", "_rank", "_placed", "_sequence", "_each", "_offset")]))
    from_run = F.struct("_rank", "_placed", "_sequence", "_each", "_offset")
    runs = runs.groupBy("length").agg(F.collect_list(from_run).alias("_runs"))
    by_part = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    before = F.sum("_count").over(by_part) - F.col("_count")
    places = stored(groups.select("length", "_part", before.alias("_before")), "packing-places")
    placed = kept.join(if_small(places), ["length", "_part"]).join(F.broadcast(runs), "length")
    rank = F.col("_before") + F.col("_nth")
    placed = placed.withColumn("_at", rank).withColumn(
        "_run", F.element_at(F.filter("_runs", lambda r: (r["_rank"] <= F.col("_at")) & (F.col("_at") < r["_rank"] + r["_placed"])), 1))
    step = F.col("_at") - F.col("_run._rank")
    return placed.select(
        *[c for c in pieces.columns if c not in names], (F.col("_run._sequence") + F.floor(step / F.col("_run._each"))).alias("sequence_id"),
        (F.col("_run._offset") + (step % F.col("_run._each")) * F.col("length")).alias("offset"))


def pack_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens: one row per piece with its place."""
    vocabulary = os.path.join(tokenizer_dir(tokenizers), VOCABULARY)
    pieces = cut_pieces(whole_texts(read_table(spark, data_dir, "documents")), vocabulary)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
