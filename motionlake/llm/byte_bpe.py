"""Token ids of whole texts under a byte-level BPE vocabulary file of the tokenizers library.

Natural text repeats its words, so texts are cut at blanks and every distinct word of a portion of
texts is encoded once; a text's ids are then the joined ids of its words. This is exact while no
two white-space characters meet, because the vocabulary's splitting rule then always cuts before a
blank. Other texts are encoded in one go.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from motionlake.llm.common import by_size

#: The splitting rule of byte-level BPE: contractions, words, numbers, signs, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Two white-space characters in a row, as Unicode has them.
ADJACENT_SPACE = r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]{2}"
#: Texts of about so many characters share the ids of their distinct words.
BATCH_CHARS = 16_000_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable Latin-1
    characters stand for themselves, the other bytes follow from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does: a special
    token's own string in a text becomes that token."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self.special = special
        self.end = next(iter(special))
        self.coder = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def _whole(self, text: str) -> np.ndarray:
        return self.coder.encode_to_numpy(text, allowed_special="all")

    def _words(self, words: pa.Array, blank: str) -> tuple[np.ndarray, np.ndarray]:
        """The joined ids of distinct words, and how many each one has. All are encoded in one
        call, set apart by a special token."""
        ids = self.coder.encode_to_numpy((self.end + blank).join(["", *words.to_pylist(), ""]), allowed_special="all")
        borders = np.flatnonzero(ids == self.special[self.end])
        sizes = np.diff(borders) - 1
        kept = np.ones(len(ids), bool)
        kept[borders] = False
        kept[borders[-1]:] = False  # the blank after the last border
        return ids[kept], sizes

    def _plain(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of texts without special tokens and adjacent white space."""
        cut = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        words, starts = cut.flatten(), cut.offsets.to_numpy()
        first, later = words.take(pa.array(starts[:-1])).dictionary_encode(), words.dictionary_encode()
        ids, sizes = (np.concatenate(x) for x in zip(self._words(later.dictionary, " "), self._words(first.dictionary, "")))
        word = later.indices.to_numpy().astype(np.int64)
        word[starts[:-1]] = first.indices.to_numpy() + len(later.dictionary)
        size, place = sizes[word], np.cumsum(sizes) - sizes
        ends = np.append(0, np.cumsum(size))
        for low in range(0, len(texts), 1024):  # bounds what is spread out at a time
            high = min(low + 1024, len(texts))
            some = slice(starts[low], starts[high])
            shift = place[word[some]] - (ends[:-1][some] - ends[starts[low]])
            packed = ids[np.repeat(shift, size[some]) + np.arange(ends[starts[high]] - ends[starts[low]])].astype("<u4").tobytes()
            borders = ((ends[starts[low:high + 1]] - ends[starts[low]]) * 4).tolist()
            yield from (packed[a:b] for a, b in zip(borders, borders[1:]))

    def encode_batch(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        for part in by_size(texts, BATCH_CHARS):
            some = texts[part.start:part.stop]
            spaced = pc.match_substring_regex(pa.array(some, pa.large_string()), ADJACENT_SPACE).to_pylist()
            whole = [wide or any(s in text for s in self.special) for wide, text in zip(spaced, some)]
            plain = self._plain([text for text, alone in zip(some, whole) if not alone])
            for text, alone in zip(some, whole):
                yield self._whole(text).astype("<u4").tobytes() if alone else next(plain)


@functools.cache
def encoder(path: str) -> ByteBpe:
    return ByteBpe(path)


def encode_column(batch: pa.RecordBatch, bpe: ByteBpe, end: bytes, limit: int = 32_000_000) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """(doc ids, packed token ids) of a batch, in portions of about ``limit`` bytes of ids."""
    texts, at, ids, size = batch.column("text").to_pylist(), 0, [], 0
    for packed in bpe.encode_batch(texts):
        ids.append(packed + end)
        size += len(packed)
        if size > limit:
            yield batch.column("doc_id")[at:at + len(ids)], ids
            at, ids, size = at + len(ids), [], 0
    if ids:
        yield batch.column("doc_id")[at:], ids


def with_ids(texts: DataFrame, vocabulary: str, end_id: int | None = None) -> DataFrame:
    """(doc_id, ids) for rows (doc_id, text): whole texts as packed 32-bit ids.

    ``end_id`` is appended to each text's ids. A text without tokens gives empty ids, or the
    end id alone.
    """
    end = b"" if end_id is None else np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary)
        for batch in batches:
            for doc_ids, ids in encode_column(batch, bpe, end):
                yield pa.record_batch([doc_ids, pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return texts.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")
