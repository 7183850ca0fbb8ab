"""Token alignment compared with the libraries and with loops over all pairs of tokens. All texts are
made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from motionlake.llm import token_alignment
from motionlake.llm.byte_bpe import byte_letters

ODD = ["", None, " ", "  ", "a", " a", "a ", "a  b   c ", "\n\n x\t\ty", "naïve 名前 🙂 <|endoftext|> it's <s> <0x41>", "with ▁ inside",
       "x" * 3000, " wide　blanks ", "\x00 null", "é ﬁ Ⅳ", "\r\n", "a", "1234567890 12,50"]


def files() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (token_alignment.BYTE_VOCABULARY, token_alignment.PIECE_VOCABULARY))


def some_texts(n: int) -> list[str]:
    draw = random.Random(6)
    syllables = ["the", "ing", "ö", "ch", "éa", "ti", "on", ".", "ñ", " ", "\n", "A", "9"]
    return [" ".join("".join(draw.choices(syllables, k=draw.randint(1, 5))) for _ in range(draw.randint(1, 60))) for _ in range(n)]


def direct(texts: list[str | None]) -> dict[int, tuple]:
    byte, piece = Tokenizer.from_file(files()[0]), SentencePieceProcessor(model_file=files()[1])
    byte.encode_special_tokens = True
    letters = byte_letters()

    def piece_bytes(i: int) -> bytes:
        return bytes([int(piece.id_to_piece(i)[3:5], 16)]) if piece.is_byte(i) else piece.id_to_piece(i).replace("▁", " ").encode()

    def ends(tokens: list[bytes]) -> list[int]:
        return [sum(map(len, tokens[:i + 1])) for i in range(len(tokens))]

    linked, rows = {}, {}
    for i, text in enumerate(texts):
        rows[i] = (0, 0, 0, 0, 0, 0, "")
        if not text:
            continue
        a, b = byte.encode(" " + text, add_special_tokens=False).ids, piece.encode(text)
        a_bytes, b_bytes = [bytes(letters[c] for c in byte.id_to_token(t)) for t in a], list(map(piece_bytes, b))
        if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            continue
        ae, be = ends(a_bytes), ends(b_bytes)
        linked[i] = [(x, y) for x, e, xs in zip(a, ae, a_bytes) for y, f, ys in zip(b, be, b_bytes) if e - len(xs) < f and f - len(ys) < e]
        groups, last = [], 0
        for end in sorted(set(ae) & set(be)):
            groups.append("|".join(",".join(str(t) for t, e in zip(ids, es) if last < e <= end) for ids, es in ((a, ae), (b, be))))
            last = end
        rows[i] = (len(a), len(b), len(groups), len(linked[i]), 0, 0, hashlib.sha256(";".join(groups).encode()).hexdigest())
    count = Counter(p for pairs in linked.values() for p in set(pairs))
    highest = defaultdict(int)
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    for i, pairs in linked.items():
        rows[i] = (*rows[i][:4], sum(count[p] == highest[p[0]] for p in pairs), sum(count[p] for p in pairs), rows[i][6])
    return rows


@pytest.mark.parametrize("max_pairs", [token_alignment.MAX_PAIRS, 150])
def test_alignment_equals_loops_over_tokens(spark, max_pairs):
    texts = ODD + some_texts(25)
    docs = token_alignment.whole_texts(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, pairs int"))
    rows = token_alignment.align_tokens(docs, *files(), max_pairs).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == direct(texts)


def test_no_documents_give_no_rows(spark):
    assert token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files()).count() == 0
