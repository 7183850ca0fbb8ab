"""What each text filter of a pipeline removes, and what other filters would have removed anyway.

Five filters look at whole texts: too few words (A), too few distinct words (B), too many capitals
(C), markup signs (D), and a text that a document with a smaller id has too (E). The audit gives, for
every part of the corpus and every order of the filters, what each step removes and keeps.

A table-driven transducer reads the UTF-8 bytes of many texts at once. The class of a byte and the
state before it (inside or outside a word) tell which events it brings about: a word begins or ends, a
code point, a capital, a sign. Words are spans between such events. They are hashed, and spans
with equal hashes are compared byte by byte before they count as one word.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.llm.common import by_size, read_table, stored

FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
SIGNS = b"#$%&*|"

#: Classes of bytes. A tail continues the code point that an earlier byte began.
SPACE, CAPITAL, SIGN, TAIL, OTHER = range(5)
#: Events, as bits.
BEGIN, END, POINT, UPPER, MARK = 1, 2, 4, 8, 16
#: Bytes handled at a time; one longer word makes a longer block.
BLOCK = 1 << 20


def byte_classes() -> np.ndarray:
    table = np.full(256, OTHER, np.uint8)
    table[[0x20, *range(0x09, 0x0E)]] = SPACE
    table[ord("A"):ord("Z") + 1] = CAPITAL
    table[list(SIGNS)] = SIGN
    table[0x80:0xC0] = TAIL
    return table


def transitions() -> np.ndarray:
    """Events by state and class: row 0 for bytes outside a word, row 1 inside one."""
    table = np.array([[0, BEGIN, BEGIN, BEGIN, BEGIN], [END, 0, 0, 0, 0]], np.uint8)
    return table | np.array([POINT, POINT | UPPER, POINT | MARK, 0, POINT], np.uint8)


CLASS_OF = byte_classes()
EVENTS = transitions()
FACTOR = 0x9E3779B97F4A7C15


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse, modulo 2 ** 64."""
    first = np.ones(1, np.uint64)
    return tuple(np.concatenate([first, np.cumprod(np.full(n, f, np.uint64))]) for f in (FACTOR, pow(FACTOR, -1, 1 << 64)))


def _events(data: np.ndarray) -> np.ndarray:
    """The events of bytes that begin outside a word."""
    kinds = CLASS_OF[data]
    inside = np.zeros(len(data), np.uint8)
    inside[1:] = kinds[:-1] != SPACE
    return EVENTS[inside, kinds]


def _distinct(data: np.ndarray, begin: np.ndarray, end: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Distinct words of each text. ``text`` tells which one a span belongs to."""
    powers, inverse = _powers(1 << max(20, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=sums[1:])
    hashes = (sums[end] - sums[begin]) * inverse[begin]
    slots = text.astype(np.uint64) << np.uint64(42) | hashes >> np.uint64(22)
    order = np.argsort(slots, kind="stable")
    same = np.flatnonzero(slots[order][1:] == slots[order][:-1])
    left, right = order[same], order[same + 1]
    size = end - begin
    differ = size[left] != size[right]
    # Spans in the same slot are compared in full.
    length = np.where(differ, 0, size[left])
    place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    unequal = data[np.repeat(begin[left], length) + place] != data[np.repeat(begin[right], length) + place]
    clashes = set(text[left[differ]].tolist()) | set(text[np.repeat(left, length)[unequal]].tolist())
    found = np.bincount(text, minlength=n_texts) - np.bincount(text[left], minlength=n_texts)
    for i in clashes:  # different words in one slot: count this text's spans themselves
        own = text == i
        found[i] = len({data[b:e].tobytes() for b, e in zip(begin[own], end[own])})
    return found


def _measure_block(texts: list[bytes]) -> np.ndarray:
    """(words, distinct words, code points, capitals, signs) of each text; a row for each."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    last = np.cumsum([len(x) + 1 for x in texts])
    events = _events(data)
    begin, end = np.flatnonzero(events & BEGIN), np.flatnonzero(events & END)
    text = np.searchsorted(last, begin, "right")
    count = lambda event: np.add.reduceat((events & event) != 0, np.append(0, last[:-1]), dtype=np.int64)
    return np.column_stack([np.bincount(text, minlength=len(texts)), _distinct(data, begin, end, text, len(texts)),
                            count(POINT) - 1, count(UPPER), count(MARK)])


def _measure_long(text: bytes) -> np.ndarray:
    """As :func:`_measure_block` for one long text, block by block. Blocks end with a word."""
    totals, words, at = np.zeros(5, np.int64), set(), 0
    while at < len(text):
        data = np.frombuffer(text, np.uint8, min(BLOCK, len(text) - at), at)
        stop = at + len(data)
        while stop < len(text) and CLASS_OF[text[stop]] != SPACE:
            stop += 1
        part = text[at:stop] + b" "
        events = _events(np.frombuffer(part, np.uint8))
        begin, end = np.flatnonzero(events & BEGIN).tolist(), np.flatnonzero(events & END).tolist()
        words.update(part[b:e] for b, e in zip(begin, end))
        totals += [len(begin), 0, np.count_nonzero(events & POINT) - 1, np.count_nonzero(events & UPPER), np.count_nonzero(events & MARK)]
        at = stop
    totals[1] = len(words)
    return totals


def measure(texts: list[bytes]) -> np.ndarray:
    """(words, distinct words, code points, capitals, signs) of UTF-8 texts; a row for each."""
    parts = [np.zeros((0, 5), np.int64)]
    for block in by_size(texts, BLOCK):
        # Only the last text of a block can be a long one.
        long = len(texts[block[-1]]) > BLOCK
        short = texts[block.start:block.stop - long]
        if short:
            parts.append(_measure_block(short))
        if long:
            parts.append(_measure_long(texts[block[-1]])[None])
    return np.concatenate(parts)


def failed_filters(measures: np.ndarray) -> list[str]:
    """The letters of the filters A to D that each text fails."""
    words, distinct, points, capitals, signs = measures.T
    fails = {"A": words < LEAST_WORDS, "B": 100 * distinct < LEAST_DISTINCT_PERCENT * words,
             "C": 100 * capitals > MOST_CAPITALS_PERCENT * points, "D": signs > 0}
    return ["".join(x) for x in zip(*(np.where(f, letter, "").tolist() for letter, f in fails.items()))]


def judge(documents: DataFrame, part: str) -> DataFrame:
    """(doc_id, part, fails): the letters of all filters that each document fails.

    A null text is empty and a null part is the empty string. Of rows with the same text, those with
    the smallest ``doc_id`` pass filter E.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            fails = failed_filters(measure(texts))
            digests = pa.array([hashlib.sha256(x).digest() for x in texts], pa.binary())
            yield pa.record_batch([batch.column("doc_id"), batch.column("part"), digests, pa.array(fails, pa.string())],
                                  ["doc_id", "part", "digest", "fails"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                            F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    rows = stored(rows.mapInArrow(run, "doc_id long, part string, digest binary, fails string"), "judged-texts")
    # Copies meet their first document by digest and id, so that a text with many copies is no hot key.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("_first", F.lit(True))
    repeated = F.when(F.col("_first").isNull(), "E").otherwise("")
    return rows.join(first, ["digest", "doc_id"], "left").select("doc_id", "part", F.concat("fails", repeated).alias("fails"))


def audit(documents: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """One row for each value of the column ``part``, order of the filters and step.

    ``documents`` has (doc_id, text) and ``part``; ``labels`` (doc_id, quality, toxic) may cover some
    of them. Columns: part, filter_order, step, kept (after the step), removed (by it), redundant (would
    fail, but is gone already), unique_fails (fails nothing else), good_lost and toxic_lost (removed
    documents with these labels) and shapley (removed by this filter, summed over all orders). No
    documents give no rows.
    """
    judged = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    # At most 32 groups for each part from here on.
    groups = judge(documents, part).join(judged, "doc_id", "left").groupBy("part", "fails").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    orders = ["".join(p) for p in permutations(FILTERS)]
    steps = groups.withColumn("filter_order", F.explode(F.lit(orders))).withColumn("step", F.explode(F.lit(list(range(1, len(FILTERS) + 1)))))
    passed = lambda n: F.expr(f"translate(fails, left(filter_order, {n}), '') = fails")
    own = F.substr("filter_order", "step", F.lit(1))
    fails, before = F.contains("fails", own), passed("step - 1")
    total = lambda condition, value="n": F.sum(F.when(condition, F.col(value)).otherwise(0)).cast("long")
    share = F.when(fails, F.col("n") * F.lit(len(orders)) / F.length("fails")).otherwise(0)
    return steps.groupBy("part", "filter_order", F.col("step").cast("int").alias("step")).agg(
        total(passed("step")).alias("kept"), total(fails & before).alias("removed"), total(fails & ~before).alias("redundant"),
        total(F.col("fails") == own).alias("unique_fails"), total(fails & before, "good").alias("good_lost"),
        total(fails & before, "toxic").alias("toxic_lost"), F.round(F.sum(share)).cast("long").alias("shapley"))


def audit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the filters on all documents by language."""
    return audit(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
