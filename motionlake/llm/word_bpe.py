"""BPE encoding by dynamic programming over a word's prefixes, and decoding.

BPE merges the most frequent pair first, yet its result can be found from left to right. For
every prefix of a word exactly one token can end that prefix's encoding. An automaton over the
vocabulary lists the tokens that are suffixes of the prefix; a token is the right one if its
encoding is compatible with the last token of the prefix before it, that is, no merge would
cross their border. Following the stored last tokens back from the word's end gives its ids.

Words repeat, so each distinct word is solved once per Python worker and remembered.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.llm.byte_bpe import byte_letters
from motionlake.llm.common import read_table, tokenizer_dir, whole_texts

VOCABULARY = "word_bpe_49k.json"
#: The splitting rule: contractions, words, single digits, signs; white space is dropped.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: The mark of a word's end in the vocabulary, and the one character that stands for it here.
WORD_END, END_CHAR = "</w>", "\n"
#: Remembered words per Python worker (about 250 MB); beyond it the memory starts afresh.
MAX_REMEMBERED = 500_000
PRINTABLE = re.compile("[!-~]+")
UNUSUAL = re.compile(r"<\||[\x1c-\x1f]")
NEVER = 1 << 60


class WordBpe:
    """Encodes and decodes as the tokenizers library does with the same vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        vocab: dict[str, int] = spec["model"]["vocab"]
        self.text_of = {i: t for t, i in (vocab | self.special).items()}
        self.letter = {b: c for c, b in byte_letters().items()}
        self.automaton = ahocorasick.Automaton()
        for token, i in vocab.items():
            if token not in self.special:
                shown = token.replace(WORD_END, END_CHAR)
                self.automaton.add_word(shown, (len(shown), i))
        self.automaton.make_automaton()
        self.rank: dict[tuple[int, int], int] = {}
        parts: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(spec["model"]["merges"]):
            pair = vocab[left], vocab[right]
            self.rank[pair] = rank
            parts[vocab[left + right]] = (*pair, rank)
        self.right_edge = {i: self._edge(i, parts, 1) for i in self.text_of}
        self.left_edge = {i: self._edge(i, parts, 0) for i in self.text_of}
        self.fits: dict[tuple[int, int], bool] = {}
        self.words: dict[str, tuple[int, ...]] = {}
        self.known: dict[str, tuple[bytes, str]] = {}

    @staticmethod
    def _edge(token: int, parts: dict[int, tuple[int, int, int]], side: int) -> list[tuple[int, int]]:
        """The tokens that stand at one edge while ``token`` is merged together, each with the
        rank of the merge that takes it up."""
        edge = [(token, NEVER)]
        while token in parts:
            rank = parts[token][2]
            token = parts[token][side]
            edge.append((token, rank))
        return edge

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are side by side: no merge across their border
        comes before the merges that take up the tokens at the border. Equal pairs merge from
        the left."""
        found = self.fits[left, right] = not any(
            (rank := self.rank.get((a, b), NEVER)) < until_a and rank <= until_b and rank < NEVER
            for a, until_a in self.right_edge[left] for b, until_b in self.left_edge[right])
        return found

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Ids of one word given as byte letters."""
        text = word + END_CHAR
        last = [-1] * (len(text) + 1)  # by prefix: the token that ends its encoding
        back = [0] * (len(text) + 1)  # by prefix: the prefix before that token
        fits = self.fits
        for end, (size, token) in self.automaton.iter(text):
            end += 1
            if last[end] >= 0:
                continue
            start = end - size
            if start:
                before = last[start]
                if before < 0:
                    continue
                fit = fits.get((before, token))
                if not (self.compatible(before, token) if fit is None else fit):
                    continue
            last[end] = token
            back[end] = start
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at = back[at]
        return tuple(reversed(ids))

    @staticmethod
    def plain(text: str) -> str:
        """Composed and lower-cased character by character: a final sigma is no exception."""
        return (text if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ")).lower()

    def encode_plain(self, plain: str) -> list[int]:
        ids: list[int] = []
        for word in WORDS.findall(plain):
            found = self.words.get(word)
            if found is None:
                letters = word if PRINTABLE.fullmatch(word) else "".join(map(self.letter.get, word.encode()))
                found = self.words[word] = self.encode_word(letters)
            ids += found
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a text; the string of a special token becomes that token."""
        ids: list[int] = []
        for part in self.special_cut.split(text):
            ids += [self.special[part]] if part in self.special else self.encode_plain(self.plain(part))
        return ids

    def decode(self, ids) -> str:
        """The tokens' texts, word ends shown, with a blank between them."""
        return " ".join(map(self.text_of.__getitem__, ids))

    def _both(self, ids: list[int]) -> tuple[bytes, str]:
        return array("I", ids).tobytes(), self.decode(ids)

    def round_trip_batch(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """Packed ids and decoded text of each text. Tokens never span white space, so the
        blank-separated parts of a text are handled apart, unless it holds special tokens or
        the separators that only Python takes for white space."""
        for text in texts:
            if UNUSUAL.search(text):
                yield self._both(self.encode(text))
                continue
            if len(self.known) > MAX_REMEMBERED:
                for memory in (self.known, self.words, self.fits):
                    memory.clear()
            parts = self.plain(text).split()
            for part in set(parts).difference(self.known):
                self.known[part] = self._both(self.encode_plain(part))
            found = list(map(self.known.__getitem__, parts))
            yield b"".join([x[0] for x in found]), " ".join([x[1] for x in found if x[0]])


@functools.cache
def coder(path: str) -> WordBpe:
    return WordBpe(path)


def encode_and_decode(texts: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids, decoded) for rows (doc_id, text).

    ``ids`` holds little-endian unsigned 32-bit integers; ``decoded`` is the text that the ids
    decode to. A text without tokens gives empty ids and an empty text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder(vocabulary)
        for batch in batches:
            done = texts_done = 0
            texts = batch.column("text").to_pylist()
            rows: list[tuple[bytes, str]] = []
            for row in bpe.round_trip_batch(texts):
                rows.append(row)
                done += len(row[0])
                if done > 16_000_000 or texts_done + len(rows) == len(texts):
                    yield pa.record_batch([batch.column("doc_id")[texts_done:texts_done + len(rows)],
                                           pa.array([r[0] for r in rows], pa.binary()),
                                           pa.array([r[1] for r in rows], pa.string())], ["doc_id", "ids", "decoded"])
                    texts_done, done, rows = texts_done + len(rows), 0, []

    return texts.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, decoded string")


def encode_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document: token count and digests of the ids and the decoded text."""
    coded = encode_and_decode(whole_texts(read_table(spark, data_dir, "documents")),
                              os.path.join(tokenizer_dir(tokenizers), VOCABULARY))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
