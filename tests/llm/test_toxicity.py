"""The clause grammar on single sentences and against its parts, and learning from labels. All texts,
insults and labels are made up for the tests."""

from __future__ import annotations

import itertools
import random

import pytest

from motionlake.llm import toxicity

MODEL = toxicity.ToxicityModel()


def test_composed_table_equals_one_transducer_after_the_other():
    parts = [toxicity.reported_speech(), toxicity.negation(), toxicity.threats(), toxicity.aimed_insults()]
    for symbols in itertools.product("IHTNRQo", repeat=5):
        stages = symbols
        for table in parts:
            state, out = 0, []
            for s in stages:
                state, s = table.get((state, s), (state, s))
                out.append(s)
            stages = out
        expected = [stages.count(m) for m in toxicity.MATCHES]
        assert toxicity.matches("".join(symbols)) == (expected if {"I", "H"} & set(symbols) else [0] * len(expected))


@pytest.mark.parametrize("text, kind", [
    ("You are an idiot.", "A"), ("What an idiot!", "I"), ("I will kill you", "KH"), ("You are not an idiot", "n"),
    ('She said: "idiot"', "i"), ("he called the man an idiot", "i"), ("It will kill the weeds. You know", "H")])
def test_clauses_are_told_apart(text, kind):
    assert [m for m, n in zip(toxicity.MATCHES, MODEL.matches(text)) if n] == list(kind)


def test_only_meant_insults_and_threats_are_toxic():
    toxic = ["You idiot", "I will find and kill you", "an idiot and a moron", "du bist ein Idiot\nja"]
    others = ["", None, " \n\t", "You are not an idiot", "He wrote that they were called idiot by others", "the clown", "word " * 50_000]
    assert min(map(MODEL.score, toxic)) >= 0.5 > max(map(MODEL.score, others))


def test_labels_teach_new_insults(spark):
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 9))) for _ in range(300)]
    texts = []
    for i in range(500):
        text = draw.choices(words, k=40)
        if i % 5 == 0:
            text[3], text[20] = ("zwokel" + draw.choice(["er", "in", "ast", "um"]) for _ in range(2))
        texts.append(" ".join(text))
    texts[1:9:5] = [None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0) if i % 7 else None) for i in range(400)] + [(5, 1), (5, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    assert all((model.score(texts[i]) >= 0.5) == (i % 5 == 0) for i in range(400, 500))
    assert docs.select(toxicity.toxicity("text", model)).count() == 500
    for few_docs, few_labels in ((docs.limit(0), labels), (docs, labels.limit(0)), (docs, labels.where("toxic = 0"))):
        assert toxicity.fit(few_docs, few_labels).score("some words") < 0.5
