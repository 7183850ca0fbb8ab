"""Alignment of two tokenizers' tokens over the bytes they share.

Each text is encoded by a byte-level vocabulary (A) and by a piece vocabulary (B), both with a blank
before the text, so that both cover the same bytes. Where a token of A and one of B end at the same
byte, a group ends. Tokens are linked where their bytes overlap. How many documents link a pair of ids
tells how one vocabulary's tokens usually appear in the other.

The work inside a task is Arrow's: lists of ids are flattened with their parent indices, running sums
of token lengths give each token's end, and a full outer hash join of both sides on (document, end)
gives one row for each link, as a link begins where the one before ends. Pairs are counted with
``Table.group_by`` in each task, and Spark adds up the counts.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from motionlake.llm.byte_bpe import ByteBpe, byte_letters
from motionlake.llm.common import by_size, read_table, stored, tokenizer_dir, whole_texts

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
BLANK = "▁"
#: A pair of ids as one number: A's id times this plus B's id.
PAIR = 1 << 15
#: Characters whose tokens are aligned together.
BLOCK_CHARS = 1_000_000
#: Pairs of ids that are sent to every worker at a time (12 bytes each). More take further passes.
MAX_PAIRS = 5_000_000
#: Remembered parts of texts per Python worker (about 150 MB); beyond it the memory starts afresh.
MAX_REMEMBERED = 600_000
#: Distinct pairs that a task counts before it brings equal ones together.
MAX_PARTIAL = 4_000_000


class PlainByteBpe(ByteBpe):
    """Byte-level BPE that takes the strings of special tokens as ordinary text."""

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.coder.encode_ordinary(text), np.uint32)


class PieceBpe:
    """Ids of a piece vocabulary for texts with a blank before them.

    No piece has a blank after another character, so a text is cut before every run of blanks, and each
    distinct part is encoded once. Texts whose tokens do not give back their bytes have no ids.
    """

    def __init__(self, path: str):
        self.coder = SentencePieceProcessor(model_file=path)
        pieces = [self.coder.id_to_piece(i) for i in range(self.coder.vocab_size())]
        if any(re.search(f"[^{BLANK}]{BLANK}", p) for p in pieces):
            raise ValueError("a piece of the vocabulary continues after a word's end")
        self.bytes = [bytes([int(p[3:5], 16)]) if self.coder.is_byte(i) else p.replace(BLANK, " ").encode() for i, p in enumerate(pieces)]
        self.lengths = np.array([len(b) for b in self.bytes], np.int64)
        self.known: dict[str, bytes | None] = {}

    def _learn(self, parts: list[str]) -> None:
        """Encode new parts; each begins with a blank, which the library adds itself."""
        for part, ids in zip(parts, self.coder.encode([p[1:] for p in parts], num_threads=1)):
            ids = ids or [self.coder.piece_to_id(BLANK)]
            same = b"".join([self.bytes[i] for i in ids]) == part.encode()
            self.known[part] = np.array(ids, "<u4").tobytes() if same else None

    def encode_batch(self, texts: list[str]) -> Iterator[bytes | None]:
        cut = [re.findall(" +[^ ]*", " " + text) if "  " in text or text[:1] == " " or text[-1:] == " "
               else [" " + w for w in text.split(" ")] for text in texts]
        if len(self.known) > MAX_REMEMBERED:
            self.known.clear()
        if new := set().union(*cut).difference(self.known):
            self._learn(list(new))
        for parts in cut:
            ids = list(map(self.known.__getitem__, parts))
            yield None if None in ids else b"".join(ids)


def byte_lengths(path: str) -> np.ndarray:
    """The number of bytes of each id in a byte-level vocabulary file."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    letters, lengths = byte_letters(), np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, i in vocabulary.items():
        lengths[i] = len(token) if letters.keys() >= set(token) else len(token.encode())
    return lengths


@functools.cache
def coders(a: str, b: str) -> tuple[PlainByteBpe, np.ndarray, PieceBpe]:
    return PlainByteBpe(a), byte_lengths(a), PieceBpe(b)


def _ends(ids: list[bytes], lengths: np.ndarray, name: str) -> pa.Table:
    """(document, end, <name>): every token's document in the block and its end byte there."""
    sizes = np.cumsum([0] + [len(x) // 4 for x in ids])
    lists = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
    document, token = pc.list_parent_indices(lists), pc.list_flatten(lists)
    running = pc.cumulative_sum(pc.take(pa.array(lengths), token))
    before = np.concatenate([[0], running.to_numpy()])[sizes[:-1]]  # all bytes before each document
    return pa.table({"document": document, "end": pc.subtract(running, pc.take(pa.array(before), document)), name: token})


def _joined(values: pa.Array, ends: np.ndarray, separator: str) -> pa.Array:
    """Successive strings joined into one for each of ``ends``."""
    offsets = pa.array(np.append(0, ends), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, values), separator)


def align_block(a_ids: list[bytes], b_ids: list[bytes], a_lengths: np.ndarray, b_lengths: np.ndarray) -> pa.Table:
    """(n_a, n_b, n_groups, n_links, groups, pairs, times) for texts given by their packed ids.

    Both sides of a text cover the same bytes. ``groups`` lists the ids as ``a,a|b;a|b,b``. ``pairs``
    are the text's distinct linked pairs and ``times`` how often each occurs, as packed integers.
    """
    n = len(a_ids)
    sides = _ends(a_ids, a_lengths, "a"), _ends(b_ids, b_lengths, "b")
    links = sides[0].join(sides[1], ["document", "end"], join_type="full outer", use_threads=False)
    links = links.sort_by([("document", "ascending"), ("end", "ascending")]).combine_chunks()
    document = links["document"].to_numpy()
    ends_a, ends_b = (links[s].is_valid().to_numpy() for s in "ab")
    ends_both = ends_a & ends_b
    per_text = lambda where: np.bincount(document[where], minlength=n)

    text = [_joined(pc.cast(side[s], pa.string()).combine_chunks(), np.cumsum(ends)[ends_both], ",")
            for side, s, ends in zip(sides, "ab", (ends_a, ends_b))]
    n_groups = per_text(ends_both)
    groups = _joined(pc.binary_join_element_wise(*text, "|"), np.cumsum(n_groups), ";")

    # A token covers every link up to its end.
    pair = pc.add(pc.multiply(pc.fill_null_backward(links["a"]), PAIR), pc.fill_null_backward(links["b"]))
    counted = pa.table({"document": links["document"], "pair": pair}).group_by(["document", "pair"], use_threads=False).aggregate([([], "count_all")])
    counted = counted.sort_by([("document", "ascending"), ("pair", "ascending")])
    cuts = np.cumsum(np.bincount(counted["document"].to_numpy(), minlength=n))[:-1]
    packed = [[x.tobytes() for x in np.split(counted[c].to_numpy().astype("<i4"), cuts)] for c in ("pair", "count_all")]
    return pa.table({"n_a": per_text(ends_a), "n_b": per_text(ends_b), "n_groups": n_groups, "n_links": np.bincount(document, minlength=n),
                     "groups": groups, "pairs": pa.array(packed[0], pa.binary()), "times": pa.array(packed[1], pa.binary())})


def link_tokens(texts: DataFrame, a: str, b: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, groups_sha256, pairs, times) for rows (doc_id, text).

    Texts that are empty or whose tokens do not give back their bytes have no tokens: zeros and an
    empty digest.
    """
    names = ["n_a", "n_b", "n_groups", "n_links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_coder, a_lengths, b_coder = coders(a, b)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for block in by_size(texts, BLOCK_CHARS):
                part = texts[block.start:block.stop]
                b_ids = [ids if text else None for text, ids in zip(part, b_coder.encode_batch(part))]
                a_ids = a_coder.encode_batch([" " + text for text in part])
                a_ids = [b"" if known is None else ids for ids, known in zip(a_ids, b_ids)]
                found = align_block(a_ids, [ids or b"" for ids in b_ids], a_lengths, b_coder.lengths)
                digests = [hashlib.sha256(x.as_py().encode()).hexdigest() if len(ids) else "" for x, ids in zip(found["groups"], a_ids)]
                yield pa.record_batch([batch.column("doc_id")[block.start:block.stop], *(found[c].combine_chunks() for c in names),
                                       pa.array(digests, pa.string()), *(found[c].combine_chunks() for c in ("pairs", "times"))],
                                      ["doc_id", *names, "groups_sha256", "pairs", "times"])

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in names) + ", groups_sha256 string, pairs binary, times binary"
    return texts.select("doc_id", "text").mapInArrow(run, schema)


def _unpacked(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4")


def count_pairs(linked: DataFrame) -> DataFrame:
    """(pair, n, best): in how many rows of ``linked`` each pair occurs, and whether no other pair
    with the same id of A occurs in more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = pa.table({"pair": pa.array([], pa.int32()), "n": pa.array([], pa.int64())})
        waiting = []

        def merge() -> pa.Table:
            total = pa.concat_tables([merged, *waiting]).group_by("pair", use_threads=False).aggregate([("n", "sum")])
            return pa.table({"pair": total["pair"], "n": total["n_sum"]})

        for batch in batches:
            pairs = _unpacked(batch.column("pairs"))
            waiting.append(pa.table({"pair": pairs, "n": np.ones(len(pairs), np.int64)}))
            if sum(map(len, waiting)) > MAX_PARTIAL:
                merged, waiting = merge(), []
        yield from merge().to_batches()

    partial = linked.select("pairs").mapInArrow(run, "pair int, n long")
    totals = partial.groupBy("pair").agg(F.sum("n").alias("n"))
    of_same_token = Window.partitionBy(F.floor(F.col("pair") / PAIR))
    return totals.select("pair", "n", (F.col("n") == F.max("n").over(of_same_token)).alias("best"))


def _add_counts(linked: DataFrame, counts: DataFrame) -> DataFrame:
    """Add to ``n_best`` and ``count_sum`` what the pairs in ``counts`` are worth to each row."""
    table = counts.orderBy("pair").toArrow()
    shared = linked.sparkSession.sparkContext.broadcast((table["pair"].to_numpy(), table["n"].to_numpy() * np.where(table["best"].to_numpy(), -1, 1)))
    schema = linked.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, worth = shared.value
        worth = np.append(worth, 0)  # for pairs that are not in this table
        for batch in batches:
            pairs, times = _unpacked(batch.column("pairs")), _unpacked(batch.column("times"))
            row = np.repeat(np.arange(len(batch)), np.array([len(x) // 4 for x in batch.column("pairs").to_pylist()], np.int64))
            at = np.searchsorted(known, pairs)
            at[np.append(known, -1)[at] != pairs] = len(known)
            # A count of the highest for its token has a minus sign; sums stay far below 2 ** 53.
            sums = np.bincount(row, np.abs(worth[at]) * times, len(batch)).astype(np.int64)
            best = np.bincount(row, (worth[at] < 0) * times, len(batch)).astype(np.int64)
            new = {"n_best": best, "count_sum": sums}
            yield pa.record_batch([pc.add(batch.column(c), pa.array(new[c])) if c in new else batch.column(c) for c in schema.names], schema.names)

    return linked.mapInArrow(run, schema)


def align_tokens(texts: DataFrame, a: str, b: str, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for rows (doc_id, text).

    ``a`` and ``b`` are vocabulary files. ``n_best`` counts links whose pair occurs in as many texts as
    any pair with the same token of A, ``count_sum`` adds up in how many texts the pair of each link
    occurs. Rows with the same ``doc_id`` are texts of their own. No rows give no rows.
    """
    linked = stored(link_tokens(texts, a, b), "linked-tokens", compression="zstd")
    counts = stored(count_pairs(linked), "pair-counts")
    passes = max(1, -(-counts.count() // max_pairs))
    linked = linked.withColumn("n_best", F.lit(0).cast("long")).withColumn("count_sum", F.lit(0).cast("long"))
    for k in range(passes):
        linked = _add_counts(stored(linked, "counted-links", compression="zstd") if k else linked,
                             counts.where(F.pmod("pair", F.lit(passes)) == k))
    return linked.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def align_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Align both vocabularies' tokens in every document."""
    folder = tokenizer_dir(tokenizers)
    return align_tokens(whole_texts(read_table(spark, data_dir, "documents")),
                        os.path.join(folder, BYTE_VOCABULARY), os.path.join(folder, PIECE_VOCABULARY))
