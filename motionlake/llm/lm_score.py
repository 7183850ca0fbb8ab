"""Log probabilities of texts by online logistic context mixing.

A text is read as its lower-cased words with one border after each. The model codes these bytes bit
by bit. Five predictors know how often training texts had the next bit after the same 1, 2, 3, 4 or
6 bytes, which reach across words. Their log odds are combined by weights that a gate selects from
the bit's place and from how many predictors know their context; the weights are refined online
while the counts are read.

Contexts are exact, and their counts grow with the corpus. They are dealt out by the three nearest
bytes, so that one row has all that is known about a longer context; what is known about shorter
ones is small and goes to every task. Texts are handled in chunks: each distinct run of seven
bytes in a chunk is priced once, and its price is sent back to the chunk. A large chunk repeats
most of its runs and words, so chunks take in several partitions of the input where these are
small. Their texts are kept compressed, in pieces, and only one piece at a time is unpacked.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionlake.llm.common import by_size, read_table, stored, whole_texts
from motionlake.llm.shingles import Words

ORDERS = (1, 2, 3, 4, 6)
REACH = max(ORDERS)
START, END = bytes(REACH), b"\n"
CHUNK_BYTES, PIECE_BYTES = 48_000_000, 2_000_000
STEP, BLOCK, PART = 8192, 1 << 17, 1 << 19  # runs per step of learning, per block of work, and per part of a chunk
RATE = 0.5
GATES = 8 * (len(ORDERS) + 1)


def held_out(doc_id: int | None) -> bool:
    """Every tenth document, by a checksum of its id, is kept from training."""
    return zlib.crc32(str("" if doc_id is None else doc_id).encode()) % 10 == 0


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        upto = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + PIECE_BYTES, side="right")))
        yield batch.slice(at, upto - at)
        at = upto


def _chunks(texts: DataFrame) -> DataFrame:
    """Texts in pieces, some to a chunk: their words joined by single blanks, a line for each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, held = TaskContext.get().partitionId() << 32, 0
        for part in (p for batch in batches for p in _portions(batch)):
            raw = [(x or "").encode() for x in part.column("text").to_pylist()]
            lines = END.join(b" ".join(x.lower().split()) for x in raw)
            if held and held + len(lines) > 2 * CHUNK_BYTES:
                chunk, held = chunk + 1, 0
            held += len(lines)
            columns = chunk, part.column("doc_id").to_pylist(), [len(x) for x in raw], len(lines), pa.compress(lines, "zstd", asbytes=True)
            yield pa.record_batch([pa.array([c], k) for c, k in zip(columns, (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary()))],
                                  ["chunk", "doc_ids", "lengths", "size", "texts"])

    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return (texts.select("doc_id", "text").coalesce(size // CHUNK_BYTES + 1)
            .mapInArrow(run, "chunk long, doc_ids array<long>, lengths array<long>, size long, texts binary"))


def _pieces(rows: pa.RecordBatch | pa.Table) -> Iterator[tuple[list[int | None], list[bytes]]]:
    """The ids and texts of each piece."""
    for ids, size, texts in zip(rows["doc_ids"], rows["size"], rows["texts"]):
        yield ids.as_py(), pa.decompress(texts.as_buffer(), size.as_py(), "zstd", asbytes=True).split(END)


def _runs(texts: list[bytes]) -> np.ndarray:
    """For every byte of the texts and for their ends: the bytes before, the nearest in the highest
    place, and then the byte itself, as one number."""
    data = np.frombuffer(b"".join(x for text in texts for x in (START, text, END)), np.uint8)
    runs = data[REACH:].astype(np.int64)
    for back in range(1, REACH + 1):
        runs |= data[REACH - back:len(data) - back].astype(np.int64) << (8 * (REACH + 1 - back))
    begins = np.cumsum([0] + [len(text) + REACH + 1 for text in texts[:-1]])
    inside = np.ones(len(data), bool)
    inside[(begins[:, None] + np.arange(REACH)).ravel()] = False
    return runs[inside[REACH:]]


def _first(values: np.ndarray) -> np.ndarray:
    """Where each stretch of equal values begins."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)


def _packed(values: np.ndarray, firsts: np.ndarray) -> pa.Array:
    """Four-byte numbers as one binary value per stretch."""
    return pa.Array.from_buffers(pa.binary(), len(firsts), [None, pa.py_buffer((np.append(firsts, len(values)) * 4).astype(np.int32)), pa.py_buffer(values)])


def _unpacked(column: pa.Array | pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _distinct_runs(texts: list[bytes], kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct runs of some texts, and how often those not ``kept`` from training have them."""
    runs, at = np.empty(sum(map(len, texts)) + len(texts), np.int64), 0
    for part in by_size(texts, BLOCK):
        some = texts[part.start:part.stop]
        found = _runs(some) * 2 + np.repeat(kept[part.start:part.stop], [len(x) + 1 for x in some])
        runs[at:at + len(found)] = found
        at += len(found)
    runs.sort()
    trained = (runs & 1 == 0).view(np.uint8)
    runs >>= 1
    first = _first(runs)
    return runs[first], np.add.reduceat(trained, first, dtype=np.int64)


def _merged(runs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct runs with their counts added up."""
    order = np.argsort(runs, kind="stable")  # quick for a few sorted stretches
    runs = runs[order]
    first = _first(runs)
    return runs[first], np.add.reduceat(counts[order], first)


def _places(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each of some numbers is among the sorted ``known`` ones. They are looked up in order of
    size: places far apart, one after another, take several times as long."""
    order = np.argsort(wanted)
    places = np.empty(len(wanted), np.int64)
    places[order] = np.searchsorted(known, wanted[order])
    return places


def _merged_parts(found: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Several sorted lists of runs and counts as one, in parts of about ``PART`` runs that end where
    the three nearest bytes change. Only one part is in memory twice."""
    marks = np.sort(np.concatenate([runs[::STEP] for runs, _ in found])) >> 32
    borders = np.unique(marks[PART // STEP::PART // STEP]) << 32
    cuts = [[0, *np.searchsorted(runs, borders), len(runs)] for runs, _ in found]
    for i in range(len(borders) + 1):
        part = [(runs[cut[i]:cut[i + 1]], counts[cut[i]:cut[i + 1]]) for (runs, counts), cut in zip(found, cuts)]
        yield _merged(*map(np.concatenate, zip(*part)))


def _count_runs(chunks: DataFrame) -> DataFrame:
    """Each chunk's distinct runs with their training counts: a row for each three nearest bytes."""
    def rows(chunk: int, runs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        near = runs >> 32
        first = _first(near)
        return pa.record_batch([pa.array(np.full(len(first), chunk)), pa.array(near[first]), _packed(runs.astype("<u4"), first), _packed(counts.astype("<u4"), first)],
                               ["of_chunk", "near", "runs", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = ((chunk, piece) for batch in batches for chunk, piece in zip(batch["chunk"].to_pylist(), _pieces(batch)))
        for chunk, of_chunk in groupby(pieces, itemgetter(0)):
            found = []
            for _, (doc_ids, texts) in of_chunk:
                runs, counts = _distinct_runs(texts, np.array([held_out(d) for d in doc_ids]))
                found.append((runs, counts.astype("<u4")))
                # Lists of like size are joined, so that few runs are kept twice and none is moved often.
                while len(found) > 1 and len(found[-2][0]) < 2 * len(found[-1][0]):
                    found[-2:] = [tuple(map(np.concatenate, zip(*_merged_parts(found[-2:]))))]
            for part in _merged_parts(found):
                yield rows(chunk, *part)

    return chunks.select("chunk", "doc_ids", "size", "texts").mapInArrow(run, "of_chunk long, near long, runs binary, counts binary")


def _evidence(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For (context, byte) pairs as numbers: how often each of the byte's eight bits came after the
    context and the bits before it, and how often the other bit did. An array (bit, 2, pair)."""
    found, place = np.unique(pairs, return_inverse=True)
    total, seen = np.bincount(place, counts, len(found)), []
    for k in range(9):
        first = _first(found >> (8 - k))
        seen.append(np.repeat(np.add.reduceat(total, first), np.diff(np.append(first, len(found)))))
    return np.stack([np.stack([seen[k + 1], seen[k] - seen[k + 1]]) for k in range(8)]).astype(np.float32)[..., place]


class Short:
    """What is known about contexts of one and two bytes: at most 2**24 pairs, whatever the corpus."""

    def __init__(self, dealt: DataFrame):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _together(batches):
                runs, counts, _ = _all_runs(table)
                pairs, place = np.unique(runs >> 40 << 8 | runs & 255, return_inverse=True)
                yield pa.record_batch([pa.array(pairs), pa.array(np.bincount(place, counts).astype(np.int64))], ["pair", "n"])

        table = dealt.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow().sort_by("pair")
        self.pairs, self.counts = table["pair"].to_numpy(), table["n"].to_numpy()

    def evidence(self) -> np.ndarray:
        return np.stack([_evidence(self.pairs >> 16 << 8 | self.pairs & 255, self.counts), _evidence(self.pairs, self.counts)])


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """What chunks have after the same three bytes, a row for each chunk, in portions of about
    ``BLOCK`` runs; rows with the same ``near`` stay together."""
    kept, held = [], 0
    for batch in batches:
        for near, found in zip(batch["near"], batch["found"]):
            rows = pa.RecordBatch.from_struct_array(found.values)
            kept.append(rows.append_column("near", pa.array(np.full(len(rows), near.as_py()))))
            held += pc.sum(pc.binary_length(rows["runs"])).as_py() // 4
            if held >= BLOCK:
                yield pa.Table.from_batches(kept)
                kept, held = [], 0
    if kept:
        yield pa.Table.from_batches(kept)


def _all_runs(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct runs of some rows, their counts, and the runs of each row one after another."""
    near = np.repeat(table["near"].to_numpy(), pc.binary_length(table["runs"]).to_numpy() // 4)
    runs = near << 32 | _unpacked(table["runs"], "<u4")
    return *_merged(runs, _unpacked(table["counts"], "<u4").astype(np.int64)), runs


def _known(runs: np.ndarray, counts: np.ndarray, short: Short, brief: np.ndarray) -> np.ndarray:
    """The evidence on distinct runs: an array (order, bit, 2, run)."""
    long = [_evidence(runs >> 8 * (REACH + 1 - order) << 8 | runs & 255, counts) for order in ORDERS[2:]]
    return np.concatenate([brief[..., np.searchsorted(short.pairs, runs >> 40 << 8 | runs & 255)], np.stack(long)])


def _predict(seen: np.ndarray, weights: np.ndarray, k: int, own: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability of the bit that came, the predictors' log odds for it and the gates. ``own`` is 1
    for runs that the counts include, which are left out again."""
    came, other = seen[:, k, 0] - own, seen[:, k, 1]
    odds = np.log((came + 0.4) / (other + 0.4))
    gate = k * (len(ORDERS) + 1) + (came + other > 1).sum(0)
    return 1 / (1 + np.exp(-np.clip((weights[gate].T * odds).sum(0), -12, 12))), odds, gate


def _learn_weights(dealt: DataFrame, short: Short) -> np.ndarray:
    """Refine the gated weights online in every partition, and average them by what each has read."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, read, brief = np.full((GATES, len(ORDERS)), 0.3), np.zeros(GATES), short.evidence()
        for table in _together(batches):
            runs, counts, _ = _all_runs(table)
            seen = _known(runs, counts, short, brief)
            mixed_up = np.random.default_rng(0).permutation(np.flatnonzero(counts))  # neighbours are alike
            for at in range(0, len(mixed_up), STEP):
                some = mixed_up[at:at + STEP]
                n, known = counts[some], seen[..., some]
                for k in range(8):
                    chance, odds, gate = _predict(known, weights, k, 1)
                    came = np.bincount(gate, n, GATES)
                    slope = np.stack([np.bincount(gate, (1 - chance) * o * n, GATES) for o in odds], axis=1)
                    weights += RATE * slope / np.maximum(came, 50)[:, None]
                    read += came
        yield pa.record_batch([pa.array((weights * read[:, None]).ravel()), pa.array(np.repeat(read, len(ORDERS))), pa.array(np.arange(weights.size))], ["w", "n", "at"])

    rows = dealt.mapInArrow(run, "w double, n double, at long").groupBy("at").agg(F.sum("w").alias("w"), F.sum("n").alias("n")).collect()
    weights = np.full(GATES * len(ORDERS), 0.3)
    for row in rows:
        if row["n"]:
            weights[row["at"]] = row["w"] / row["n"]
    return weights.reshape(GATES, len(ORDERS))


def _price_runs(dealt: DataFrame, short: Short, weights: np.ndarray) -> DataFrame:
    """The log10 probability of each run's last byte after the others, for every chunk that has it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        brief = short.evidence()
        for table in _together(batches):
            runs, counts, each = _all_runs(table)
            seen = _known(runs, counts, short, brief)
            price = sum(np.log10(_predict(seen, weights, k, 0)[0]) for k in range(8)).astype("<f4")[np.searchsorted(runs, each)]
            sizes = pc.binary_length(table["runs"]).to_numpy() // 4
            columns = [table[c].combine_chunks() for c in ("of_chunk", "near", "runs")]
            yield pa.record_batch([*columns, _packed(price, np.cumsum(sizes) - sizes)], ["of_chunk", "near", "runs", "prices"])

    return dealt.mapInArrow(run, "of_chunk long, near long, runs binary, prices binary")


def _count_words(chunks: DataFrame) -> DataFrame:
    """Each chunk's distinct words, as hashes, with their training counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, known = None, None
        for batch in batches:
            for of_chunk, (doc_ids, texts) in zip(batch["chunk"].to_pylist(), _pieces(batch)):
                words = Words(pa.array(texts, pa.binary()))
                trained = np.repeat([not held_out(d) for d in doc_ids], np.diff(words.firsts))
                hashes, place = np.unique(words.hashes.view(np.int64), return_inverse=True)
                found = hashes, np.bincount(place[trained], minlength=len(hashes))
                if of_chunk == chunk:
                    known = _merged(*map(np.concatenate, zip(known, found)))
                    continue
                if known:
                    yield pa.record_batch([pa.array(np.full(len(known[0]), chunk)), *map(pa.array, known)], ["of_chunk", "hash", "n"])
                chunk, known = of_chunk, found
        if known:
            yield pa.record_batch([pa.array(np.full(len(known[0]), chunk)), *map(pa.array, known)], ["of_chunk", "hash", "n"])

    return chunks.select("chunk", "doc_ids", "size", "texts").mapInArrow(run, "of_chunk long, hash long, n long")


def score(texts: DataFrame) -> DataFrame:
    """Score rows (doc_id, text), learning from those that are not held out.

    Gives doc_id, held_out, n_tokens, n_known, train_tokens, base_score (unigram log10 probability
    with additive smoothing), score (the model's log10 probability) and bits_per_byte. A text's
    tokens are its lower-cased words and one end. Null counts as empty: only the end is scored.
    """
    chunks = stored(_chunks(texts), "chunks", compression="zstd")
    of_word = Window.partitionBy("hash")
    words = _count_words(chunks).select("of_chunk", "hash", F.sum("n").over(of_word).alias("count"),
                                        (F.row_number().over(of_word.orderBy("of_chunk")) == 1).alias("first"))
    words = stored(words, "words", compression="zstd")
    found = words.where("first and count > 0").agg(F.count("*").alias("distinct"), F.sum("count").alias("tokens")).first()
    ends = chunks.select(F.explode("doc_ids").alias("doc_id")).where(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 != 0).count()
    tokens, distinct = (found["tokens"] or 0) + ends, found["distinct"] + (ends > 0)

    dealt = _count_runs(chunks).groupBy("near").agg(F.sort_array(F.collect_list(F.struct("of_chunk", "runs", "counts"))).alias("found"))
    dealt = stored(dealt.sortWithinPartitions("near"), "runs", compression="zstd")
    short = Short(dealt)
    prices = _price_runs(dealt, short, _learn_weights(dealt, short))
    known = words.select("of_chunk", "hash", "count")
    known = known.unionByName(prices, allowMissingColumns=True)
    base = lambda c: np.log10((c + 0.1) / (tokens + 0.1 * (distinct + 1)))

    def add_up(chunk: pa.Table, looked_up: pa.Table) -> pa.Table:
        of_word = pc.is_valid(looked_up["hash"])
        counts = looked_up.filter(of_word).select(["hash", "count"]).sort_by("hash")
        priced = looked_up.filter(pc.invert(of_word)).select(["near", "runs", "prices"]).sort_by("near")
        hashes, counts = counts["hash"].to_numpy(), counts["count"].to_numpy()
        runs = np.repeat(priced["near"].to_numpy(), pc.binary_length(priced["runs"]).to_numpy() // 4) << 32 | _unpacked(priced["runs"], "<u4")
        order = np.argsort(runs, kind="stable")  # a chunk read by two tasks has two sorted stretches
        runs, prices = runs[order], _unpacked(priced["prices"], "<f4")[order]

        def add_up_piece(doc_ids: list[int | None], texts: list[bytes], lengths: list[int]) -> pa.Table:
            sizes, own, low, seen = [], [], [], []
            for part in by_size(texts, BLOCK):
                some = texts[part.start:part.stop]
                each = prices[_places(runs, _runs(some))].astype(np.float64)
                own.append(np.add.reduceat(each, np.cumsum([0] + [len(x) + 1 for x in some[:-1]])))
                words = Words(pa.array(some, pa.binary()))
                n = np.diff(words.firsts)
                count, doc = counts[_places(hashes, words.hashes.view(np.int64))] if len(hashes) else np.zeros(0), np.repeat(np.arange(len(some)), n)
                sizes.append(n)
                low.append(np.bincount(doc, base(count), len(some)))
                seen.append(np.bincount(doc, count > 0, len(some)))
            sizes, own, low, seen = map(np.concatenate, (sizes, own, low, seen))
            return pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "held_out": pa.array(map(held_out, doc_ids), pa.bool_()), "n_tokens": sizes + 1,
                             "n_known": np.rint(seen).astype(np.int64) + (ends > 0), "train_tokens": np.full(len(sizes), tokens, np.int64),
                             "base_score": low + base(ends), "score": own,
                             "bits_per_byte": -own / math.log10(2) / np.maximum(lengths, 1)})

        return pa.concat_tables(add_up_piece(*piece, lengths.as_py()) for piece, lengths in zip(_pieces(chunk), chunk["lengths"]))

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
    return chunks.groupBy("chunk").cogroup(known.groupBy("of_chunk")).applyInArrow(add_up, schema)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of nine tenths of them."""
    return score(whole_texts(read_table(spark, data_dir, "documents")))
