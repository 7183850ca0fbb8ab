"""The filter audit compared with a direct simulation. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np
import pytest

from motionlake.llm import filter_audit

ODD = ["", " \t\n\x0b\f\r", "a", "É É É  x", "AB c", "x" * 5000, "\x1c\x00 \x85", "名前 名前 #", "the\nthe  the\tThe"]


def direct(text: str) -> list[int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return [len(words), len(set(words)), len(text), len(re.findall("[A-Z]", text)), len(re.findall(r"[#$%&*|]", text))]


def some_texts(n: int) -> list[str]:
    draw = random.Random(3)
    names = [f"wörd{i}" for i in range(150)] + ["ABCDEF", "a|b"]
    return [" ".join(draw.choices(names[:draw.choice([60, 150, 150, 152])], k=draw.choice([20, 110, 140]))) for _ in range(n)]


def test_transducer_equals_regular_expressions(monkeypatch):
    texts = ODD + some_texts(50)
    expected = [direct(x) for x in texts]
    assert filter_audit.measure([x.encode() for x in texts]).tolist() == expected
    monkeypatch.setattr(filter_audit, "BLOCK", 64)  # most texts are now long ones
    assert filter_audit.measure([x.encode() for x in texts]).tolist() == expected
    assert filter_audit.measure([]).shape == (0, 5)


def test_equal_hashes_of_different_words_are_told_apart(monkeypatch):
    monkeypatch.setattr(filter_audit, "_powers", lambda n: (np.zeros(n + 1, np.uint64),) * 2)  # every word hashes to 0
    texts = ODD + some_texts(10)
    assert filter_audit.measure([x.encode() for x in texts]).tolist() == [direct(x) for x in texts]


def simulate(rows, labels):
    parts = {}
    fails = {}
    for doc_id, text, part in rows:
        w, d, n, c, s = direct(text or "")
        fails[doc_id] = {"A": w < 100, "B": 100 * d < 80 * w, "C": 100 * c > 10 * n, "D": s > 0,
                         "E": any((t or "") == (text or "") and i < doc_id for i, t, _ in rows)}
        parts.setdefault(part or "", []).append(doc_id)
    out = {}
    for part, ids in parts.items():
        removed_in_all = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if fails[i][f]}
                redundant = sum(fails[i][f] for i in ids if i not in left)
                left -= gone
                removed_in_all[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), redundant, sum(fails[i][f] and sum(fails[i].values()) == 1 for i in ids),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(removed_in_all[order[step - 1]])
    return out


@pytest.mark.parametrize("empty", [False, True])
def test_audit_equals_simulation(spark, empty):
    texts = [] if empty else ODD + [None] + some_texts(30)
    texts += texts[::3]
    rows = [(i, t, ["en", "de", None, ""][i % 4]) for i, t in enumerate(texts)]
    labels = {i: (i % 2, None if i % 5 else 1) for i in range(0, len(rows), 3)}
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, n long, fails string")
    found = filter_audit.audit(docs, spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int"))
    assert {(r[0], r[1], r[2]): list(r[3:]) for r in found.collect()} == simulate(rows, labels)
