"""The corpus pipeline on a small folder of odd documents. All texts, insults and keys are made up for
the tests."""

from __future__ import annotations

import random
import tempfile

import numpy as np
import pytest

import corpus_pipeline
from motionlake.llm import packing, secrets

DOCS = "doc_id long, text string, lang string, n_chars int, length long, sequence_id string, _row int"
LABELS = "doc_id long, quality int, toxic int"


def prose(draw: random.Random, n: int) -> str:
    words = ["".join(draw.choices("abcdefghilmnorstu", k=draw.randint(2, 9))) for _ in range(n)]
    return " ".join(words).capitalize() + "."


def folder_of(spark, texts, labels=()) -> str:
    """Columns of the documents clash with names that the stages use themselves."""
    folder = tempfile.mkdtemp(prefix="corpus-")
    rows = [(i, t, "en" if i else None, len(t or ""), 5, "x", i) for i, t in texts]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), LABELS).write.parquet(f"{folder}/labels.parquet")
    return folder


def stages(spark, folder):
    docs = corpus_pipeline.read_table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES:
        after = corpus_pipeline.stored(stage(spark, docs, folder), f"test-{name}")
        yield name, docs, after
        docs = after


def test_stages_drop_and_mask_what_they_should(spark):
    draw = random.Random(7)
    clean = [prose(draw, 60) for _ in range(80)]
    junk = [" ".join(w + "$$$" for w in prose(draw, 40).split()) for _ in range(10)]
    abuse = [prose(draw, 20) + " you idiot, you worthless moron " + prose(draw, 10) for _ in range(10)]
    near = clean[0].replace(clean[0].split()[30], "other", 1)
    key = "api_key = 8fK2mQ9xL4vT7bN1"
    long = prose(draw, 6000)
    # A repeated id, a null id, an exact and a near copy, a secret, empty texts and a long one.
    texts = [*enumerate(clean + junk + abuse), (5, prose(draw, 50)), (None, prose(draw, 50)), (200, clean[1]), (201, near),
             (202, prose(draw, 40) + " " + key), (203, None), (204, ""), (205, long)]
    labels = [(i, int(not 80 <= i < 90), int(i >= 90)) for i in range(0, 100, 2)]
    found = {name: (before, after) for name, before, after in stages(spark, folder_of(spark, texts, labels))}
    lists = {name: sorted((r["text"] for r in after.collect()), key=str) for name, (_, after) in found.items() if name != "packing"}

    kept = [t for _, t in texts if t and t not in junk + abuse]
    assert lists["quality"] == sorted(kept)
    once = sorted(set(kept))
    assert len(lists["near_duplicates"]) == len(once) - 1 and {clean[0], near} - set(lists["near_duplicates"])
    assert not any(key in t for t in lists["secrets"]) and sum(secrets.MASK in t for t in lists["secrets"]) == 1
    for name in lists:
        assert found[name][1].columns == found[name][0].columns
    pieces = found["packing"][1].collect()
    assert all(len(r["ids"]) == 4 * r["length"] <= 4 * packing.CAPACITY for r in pieces)
    ends = sum(int((np.frombuffer(r["ids"], "<u4") == packing.END_ID).sum()) for r in pieces)
    assert ends >= len(lists["secrets"]) and sum(r["doc_id"] == 205 for r in pieces) > 1


@pytest.mark.parametrize("texts", [[], [(1, None), (2, "")]])
def test_nothing_worth_keeping_gives_no_rows(spark, texts):
    assert corpus_pipeline.run(spark, folder_of(spark, texts)).count() == 0
