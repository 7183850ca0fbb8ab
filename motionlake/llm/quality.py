"""Quality classifier trained from weak labels.

Simple heuristics vote on each document: rejected (1), acceptable (-1) or no opinion (0). Defects
are covered by overlapping heuristics, and labelled rows, where given, are one more voter.
Expectation-maximisation estimates from their agreement how accurate each voter is, which turns
the votes into a probability for every document. These probabilities train a linear scorer over
hashed features: word beginnings and votes. It generalises to what no heuristic knows, such as
abusive words of other languages that occur in labelled rows.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.llm.common import read_table, stored

#: Common English insults.
INSULTS = frozenset("""asshole bastard bitch clown crap cretin damn disgusting dumbass fool freak garbage idiot imbecile
jerk loser moron pathetic pig scum shit slut stupid trash ugly vermin worthless""".split())
SIGN = re.compile(r"[^\w\s]")
RUN_OF_SIGNS = re.compile(r"([^\w\s])\1+(?=\s|$)")
BARE_SIGNS = re.compile(r"(?:^|(?<=\s))[^\w\s]+(?=\s|$)")
CAPITAL = re.compile(r"[A-Z]")
EDGES = ".,;:!?\"'()"

VOTERS = ("signs", "decorated words", "bare signs", "capitals", "shouted words", "stutter", "repetition",
          "insult", "insults", "plain", "label")
#: Accuracy of labelled rows.
TRUSTED = 0.9999
#: Documents that the linear scorer is fitted on, at most about as many.
SAMPLE_DOCS = 16_000
#: A document is rejected from this probability on.
REJECT_FROM = 0.5
BUCKETS = 1 << 18
BEGINNINGS = 4, 6
#: Word beginnings whose bucket a Python worker remembers.
MAX_REMEMBERED = 250_000
STEPS = 250
PENALTY = 1e-5
#: Chi-square of a feature that tells rejected documents from others.
LEAST_CHI2 = 30


def votes(text: str) -> list[int]:
    """The vote of each heuristic on a text. An empty text is rejected."""
    words = text.split()
    if not words:
        return [1] * 3 + [0] * 6 + [0]
    n, size = len(words), len(text)
    shares = [
        (len(SIGN.findall(text)) / size, 0.08, 0.12),
        (len(RUN_OF_SIGNS.findall(text)) / n, 0.1, 0.3),
        (len(BARE_SIGNS.findall(text)) / n, 0.1, 0.25),
        (len(CAPITAL.findall(text)) / size, 0.2, 0.4),
        (sum(map(str.isupper, words)) / n, 0.2, 0.6),
        (sum(map(eq, words, words[1:])) / n, 0.1, 0.3),
        (1 - len(zlib.compress(text.encode(), 1)) / size if size > 300 else 0, 0.7, 0.8),
    ]
    known = INSULTS.intersection(words)
    rude = len(known) if known else len(INSULTS.intersection(w.strip(EDGES).lower() for w in set(words)))
    cast = [int(share >= most) for share, _, most in shares] + [int(rude >= 1), int(rude >= 2)]
    plain = not rude and all(share < little for share, little, _ in shares)
    return cast + [-1 if plain else 0]


class _Buckets(dict):
    def __missing__(self, key: str) -> int:
        if len(self) > MAX_REMEMBERED:
            self.clear()
        self[key] = found = zlib.crc32(key.encode()) % (BUCKETS - 64) + 64
        return found


_BUCKETS = _Buckets()


def features(text: str, cast: list[int]) -> np.ndarray:
    """The hashed features that a text has: its words' beginnings, and votes against it."""
    words = set(text.lower().split())
    beginnings = {w[:size] for size in BEGINNINGS for w in words}
    found = set(map(_BUCKETS.__getitem__, beginnings))
    return np.array(sorted(found.union(i + 1 for i, v in enumerate(cast) if v > 0)), dtype="<i4")


def estimate_accuracies(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[np.ndarray, float]:
    """Weight of each voter and the prior log odds, from how often each pattern of votes occurs.

    A voter with accuracy a has weight log(a / (1 - a)); silence says nothing. The last voter,
    the labels, is trusted and anchors the others.
    """
    cast = np.array([p for p, _ in patterns], dtype=float)
    count = np.array([n for _, n in patterns], dtype=float)
    accuracy, prior = np.full(cast.shape[1], 0.9), 0.15
    accuracy[-1] = TRUSTED
    for _ in range(rounds):
        weight = np.log(accuracy / (1 - accuracy))
        bad = 1 / (1 + np.exp(-(np.log(prior / (1 - prior)) + cast @ weight)))
        right = ((cast > 0) * bad[:, None] + (cast < 0) * (1 - bad[:, None])) * count[:, None]
        voted = (cast != 0) * count[:, None]
        accuracy = np.clip((right.sum(0) + 9) / (voted.sum(0) + 10), 0.6, 0.995)
        accuracy[-1] = TRUSTED
        prior = float(np.clip((bad * count).sum() / count.sum(), 0.01, 0.5))
    return np.log(accuracy / (1 - accuracy)), float(np.log(prior / (1 - prior)))


def fit_linear(rows: list[np.ndarray], target: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression over rows of feature numbers, by Adam on the whole sample.

    Only evidence against a document counts, so a long one cannot outweigh a defect by being long.
    Features whose share of rejected documents may be chance take no part, as the fit would learn
    single documents by heart from them.
    """
    index = np.concatenate(rows) if rows else np.zeros(0, int)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    rate = np.clip(target.mean() if len(rows) else 0.5, 1e-3, 1 - 1e-3)
    seen, bad = np.bincount(index, minlength=BUCKETS), np.bincount(index, target[row], BUCKETS)
    telling = np.maximum(bad - seen * rate, 0) ** 2 > LEAST_CHI2 * rate * (1 - rate) * np.maximum(seen, 1)
    index, row = index[telling[index]], row[telling[index]]
    # Both kinds of documents weigh the same in all.
    worth = target / max(target.sum(), 1e-9) + (1 - target) / max((1 - target).sum(), 1e-9)
    weights = np.zeros(BUCKETS + 1)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        margin = np.bincount(row, weights[index], len(rows)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - target) * worth / 2
        slope = np.bincount(index, error[row], BUCKETS + 1) + PENALTY * weights
        slope[-1] = error.sum()
        mean += 0.1 * (slope - mean)
        spread += 0.01 * (slope ** 2 - spread)
        weights -= 0.08 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-9)
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return weights[:-1].astype(np.float32), float(weights[-1])


@dataclass
class QualityModel:
    """Linear weights per feature bucket, and what the votes were worth."""

    weights: np.ndarray
    bias: float
    voters: dict[str, float]

    def score(self, text: str | None) -> float:
        """Probability that a text should be rejected. Null counts as empty, and both as rejected."""
        if not text or text.isspace():
            return 1.0
        margin = float(self.weights[features(text, votes(text))].sum()) + self.bias
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def _cast(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cast = [bytes(v + 1 for v in votes(x)) for x in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(cast, pa.binary())], ["doc_id", "cast"])

    return texts.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, cast binary")


def fit(documents: DataFrame, labels: DataFrame | None = None, sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """Learn from all documents' votes and a sample of about ``sample_docs`` documents.

    ``labels`` (doc_id, quality, toxic) may cover some documents: poor or toxic ones are votes
    against them. Half of the sample, if there are as many, has labels. Labels meet the votes, not the
    texts, and only the sample's texts are fetched. Rows without ``doc_id`` count but are not sampled.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cast = _cast(texts)
    if labels is None:
        cast = cast.withColumn("label", F.lit(0))
    else:
        judged = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 1).otherwise(-1)).alias("label"))
        cast = cast.join(judged, "doc_id", "left").withColumn("label", F.coalesce("label", F.lit(0)))
    cast = stored(cast, "quality-votes")
    # At most 3 ** voters patterns, however many documents there are.
    patterns = [(tuple(v - 1 for v in r["cast"]) + (r["label"],), r["n"])
                for r in cast.groupBy("cast", "label").agg(F.count("*").alias("n")).collect()]
    if not patterns:
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0, {})
    weight, prior = estimate_accuracies(patterns)
    judged_docs = sum(n for p, n in patterns if p[-1])
    other_docs = sum(n for p, n in patterns if not p[-1])
    share_judged = min(1.0, max(sample_docs / 2, sample_docs - other_docs) / max(judged_docs, 1))
    share_other = min(1.0, (sample_docs - share_judged * judged_docs) / max(other_docs, 1))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    chosen = cast.where(draw < F.when(F.col("label") != 0, share_judged).otherwise(share_other)).select("doc_id", "label").distinct()
    sample = texts.join(F.broadcast(chosen), "doc_id")  # about sample_docs ids

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cast = [votes(x) for x in batch.column("text").to_pylist()]
            found = [features(x, c).tobytes() for x, c in zip(batch.column("text").to_pylist(), cast)]
            odds = [float(np.dot(weight, [*c, label]) + prior) for c, label in zip(cast, batch.column("label").to_pylist())]
            yield pa.record_batch([pa.array(found, pa.binary()), pa.array(odds, pa.float64())], ["found", "odds"])

    rows = sample.select("text", "label").mapInArrow(described, "found binary, odds double").toArrow()
    odds = rows["odds"].to_numpy()
    linear, bias = fit_linear([np.frombuffer(x, "<i4") for x in rows["found"].to_pylist()], 1 / (1 + np.exp(-odds)))
    return QualityModel(linear, bias, dict(zip(VOTERS, weight.tolist())))


def reject_probability(text: Column | str, model: QualityModel) -> Column:
    """Probability that a text should be rejected, for every row."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([model.score(x) for x in batch.to_pylist()], pa.float64())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "double")(F.col(text) if isinstance(text, str) else text)


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document: probability of being junk or abuse, and whether it is kept."""
    documents = read_table(spark, data_dir, "documents")
    model = fit(documents, read_table(spark, data_dir, "labels"))
    scored = documents.select("doc_id", reject_probability("text", model).alias("reject_score"))
    return scored.withColumn("kept", F.col("reject_score") < REJECT_FROM)
