"""Toxicity of texts by a weighted grammar over clauses.

Each word becomes a symbol: insult, harm, target, negation, reporting or other. Four small transducers
then rewrite the symbols of a clause. One marks what is only reported, one what is negated, one finds
threats (harm and then a target), and one insults that are aimed at somebody. They are composed into
one table, which reads a text once and counts what its clauses say.

Labelled documents teach two things: word beginnings that occur in toxic documents alone, which count
as insults too, so that the grammar knows languages and words that no list here has; and what each
kind of match is worth. A match weighs less if it is reported or negated.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.llm.common import read_table, stored

INSULTS = frozenset("""asshole bastard bitch clown cretin disgusting dumbass fool idiot imbecile loser moron pathetic
scum slut stupid trash ugly vermin worthless abruti connard crétin imbécile salope arschloch depp idiot miststück
schlampe trottel cabrón estúpido idiota imbécil puta""".split())
HARM = frozenset("""beat burn crush destroy hang hurt kill murder punch shoot stab strangle détruire frapper tuer
erschießen schlagen töten umbringen golpear matar""".split())
TARGETS = frozenset("""you your yours yourself u he him she her they them their everyone people tu toi vous lui eux du dich
dir euch ihr ihn tú ti usted ustedes ellos""".split())
NEGATIONS = frozenset("""not no never nobody isn't aren't don't won't didn't wasn't pas jamais ne nicht kein keine nie
nunca jamás""".split())
REPORTING = frozenset("""said says say called calls wrote writes claimed quoted allegedly dit disait écrit appelle sagte
sagt nannte schrieb dijo dice escribió llamó""".split())
WORDS = {"I": INSULTS, "H": HARM, "T": TARGETS, "N": NEGATIONS, "R": REPORTING}
QUOTES = "\"“”„«»"
SENTENCE_ENDS = ".!?;"
EDGES = re.compile(r"^\W+|\W+$")

#: What clauses can say, and its weight before labels are seen. Insults may be aimed at somebody (A),
#: plain (I), followed by a target (F), reported (i) or negated (n). Harm (H) that somebody is
#: then named for is a threat (K) too.
MATCHES = {"A": 7.0, "I": 5.0, "F": 1.0, "i": 1.5, "n": 1.0, "K": 6.5, "H": 0.3}
BIAS = -4.0
#: How firmly the weights stay at those values, in documents.
PRIOR_DOCS = 1.0

#: Labelled documents to learn from, about as many toxic and other ones at most.
SAMPLE_TOXIC, SAMPLE_OTHER = 2000, 6000
#: Lengths of beginnings. Something has to follow: the beginning alone may be a harmless word.
BEGINNINGS = 4, 5, 6, 7, 8
#: Chance that any word beginning is taken for an insult by coincidence.
MISTAKE = 0.01
#: Least share of toxic documents among those with a learned beginning. One match alone decides nothing.
LEAST_PURE = 0.5
#: Words remembered per Python worker.
MAX_REMEMBERED = 1_000_000

Transducer = dict[tuple[int, str], tuple[int, str]]
SYMBOLS = "IHTNRQ.o"


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that feeds the output of ``first`` to ``second``. Both begin in state 0; where
    one has no entry it stays in its state and passes the symbol on."""
    states, table = {(0, 0): 0}, {}
    waiting = [(0, 0)]
    while waiting:
        a, b = waiting.pop()
        for symbol in SYMBOLS:
            next_a, middle = first.get((a, symbol), (a, symbol))
            next_b, out = second.get((b, middle), (b, middle))
            if (next_a, next_b) not in states:
                states[next_a, next_b] = len(states)
                waiting.append((next_a, next_b))
            table[states[a, b], symbol] = states[next_a, next_b], out
    return table


def reported_speech() -> Transducer:
    """After a reporting word or between quotation marks, insults are reported and harm is not meant."""
    table = {(0, "R"): (1, "o"), (0, "Q"): (2, "o"), (1, "Q"): (2, "o"), (2, "Q"): (0, "o")}
    for state in (1, 2):
        table |= {(state, "I"): (state, "i"), (state, "H"): (state, "o"), (state, "."): (0, ".")}
    return table


def negation(reach: int = 3) -> Transducer:
    """A negation takes back insults and harm among the next ``reach`` words."""
    table = {(state, "N"): (reach, "o") for state in range(reach + 1)}
    for state in range(1, reach + 1):
        table |= {(state, s): (state - 1, s) for s in "ToRQ"}
        table |= {(state, "I"): (state - 1, "n"), (state, "i"): (state - 1, "n"), (state, "H"): (state - 1, "o"), (state, "."): (0, ".")}
    return table


def threats() -> Transducer:
    """Harm and then a target in the same clause is a threat."""
    return {(0, "H"): (1, "H"), (1, "T"): (0, "K"), (1, "."): (0, ".")}


def aimed_insults() -> Transducer:
    """An insult in a clause that has named a target is aimed; a target may also follow the insult."""
    return {(0, "T"): (1, "o"), (0, "K"): (1, "K"), (0, "I"): (2, "I"), (1, "I"): (1, "A"), (1, "."): (0, "."),
            (2, "T"): (1, "F"), (2, "K"): (1, "K"), (2, "."): (0, ".")}


GRAMMAR = compose(compose(compose(reported_speech(), negation()), threats()), aimed_insults())


def matches(symbols: str) -> list[int]:
    """How often the clauses of a text, given as symbols, say each of :data:`MATCHES`."""
    found = dict.fromkeys(MATCHES, 0)
    for clause in symbols.split("."):
        if "I" in clause or "H" in clause:
            state = 0
            for symbol in clause:
                state, out = GRAMMAR[state, symbol]
                if out in found:
                    found[out] += 1
    return list(found.values())


def _words(text: str) -> list[str]:
    return text.lower().replace("\n", " . ").split()


class Lexicon(dict):
    """The symbols of each word, found when a word first occurs."""

    def __init__(self, learned: frozenset[str]):
        super().__init__()
        self.learned = learned

    def __missing__(self, word: str) -> str:
        if len(self) > MAX_REMEMBERED:
            self.clear()
        core = EDGES.sub("", word)
        symbol = next((s for s, known in WORDS.items() if core in known), "o")
        if symbol == "o" and not self.learned.isdisjoint(stems(core)):
            symbol = "I"
        at = word.find(core) if core else len(word)
        before, after = word[:at], word[at + len(core):]
        quotes = lambda part: "Q" * sum(part.count(q) for q in QUOTES)
        found = quotes(before) + (symbol if core else "") + quotes(after) + ("." if any(c in SENTENCE_ENDS for c in before + after) else "")
        self[word] = found
        return found


def stems(word: str) -> list[str]:
    """A word and, with a star, its beginnings."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) > n)]


@dataclass
class ToxicityModel:
    """Learned word beginnings, and the weight of each kind of match."""

    learned: frozenset[str] = frozenset()
    weights: tuple[float, ...] = tuple(MATCHES.values())
    bias: float = BIAS
    lexicon: Lexicon = field(init=False, repr=False)

    def __post_init__(self):
        self.lexicon = Lexicon(self.learned)

    def __reduce__(self):
        return ToxicityModel, (self.learned, self.weights, self.bias)

    def matches(self, text: str | None) -> list[int]:
        return matches("".join(map(self.lexicon.__getitem__, _words(text or ""))))

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic. Null counts as empty."""
        margin = self.bias + sum(w * math.log1p(n) for w, n in zip(self.weights, self.matches(text)) if n)
        return 1 / (1 + math.exp(-max(-500.0, margin)))


def _support(sample: DataFrame, among: frozenset[str] | None = None) -> dict[str, int]:
    """In how many different places each stem occurs, one for each text at most.

    A place is a word with its neighbours, so copies of a text do not count again. ``among`` limits
    the stems.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column("text").to_pylist():
                words, places = [EDGES.sub("", w) for w in _words(text)], {}
                for i, word in enumerate(words):
                    if len(word) >= BEGINNINGS[0]:
                        places.setdefault(word, set()).add(i)
                found: dict[str, int] = {}
                for word, at in places.items():
                    wanted = [s for s in stems(word) if among is None or s in among]
                    if wanted:
                        place = min(zlib.crc32(" ".join(words[max(0, i - 1):i + 2]).encode()) for i in at)
                        for stem in wanted:
                            found[stem] = min(place, found.get(stem, place))
                yield pa.record_batch([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["stem", "place"])

    places = sample.select("text").mapInArrow(run, "stem string, place long").distinct()
    least = 1 if among else 3
    return {r["stem"]: r["n"] for r in places.groupBy("stem").agg(F.count("*").alias("n")).where(F.col("n") >= least).collect()}


def learn_insults(sample: DataFrame) -> frozenset[str]:
    """Stems that occur in toxic documents far more often than chance allows.

    ``sample`` has (text, toxic) and is small enough for its stems to be collected.
    """
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return frozenset()
    rate = sizes[1] / (sizes[0] + sizes[1])
    toxic = _support(sample.where("toxic = 1"))
    other = _support(sample.where("toxic = 0"), frozenset(toxic))

    def telling(stem: str) -> bool:
        n, share = toxic[stem] + other.get(stem, 0), toxic[stem] / (toxic[stem] + other.get(stem, 0))
        if share < max(LEAST_PURE, rate):
            return False
        surprise = share * math.log(share / rate) + (1 - share) * math.log((1 - share) / (1 - rate)) if share < 1 else -math.log(rate)
        return n * surprise > math.log(len(toxic) / MISTAKE)

    found = set(filter(telling, toxic))
    # A beginning that is nearly always the same word teaches that word alone.
    single = {s for w in found if w[-1] != "*" for s in stems(w)[1:] if toxic.get(s, 0) <= 1.2 * toxic[w]}
    return frozenset(found - single)


def fit_weights(counts: np.ndarray, toxic: np.ndarray) -> tuple[tuple[float, ...], float]:
    """Logistic regression on the logarithms of match counts, held near the given weights."""
    prior = np.array([*MATCHES.values(), BIAS])
    rows = np.column_stack([np.log1p(counts), np.ones(len(counts))])
    weights = prior.copy()
    for _ in range(30):  # Newton's method
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (chance - toxic) + PRIOR_DOCS * (weights - prior)
        bend = (rows * (chance * (1 - chance))[:, None]).T @ rows + PRIOR_DOCS * np.eye(len(prior))
        step = np.linalg.solve(bend, slope)
        weights -= step * min(1.0, 2 / max(np.abs(step).max(), 1e-9))
    return tuple(np.maximum(weights[:-1], 0).tolist()), float(weights[-1])


def fit(documents: DataFrame, labels: DataFrame, sample_toxic: int = SAMPLE_TOXIC, sample_other: int = SAMPLE_OTHER) -> ToxicityModel:
    """Learn from documents with labels (doc_id, toxic), about as many as the two limits say.

    Rows without a label teach nothing. Without labels the given word lists and weights apply.
    """
    judged = stored(labels.where("toxic is not null").groupBy("doc_id").agg(F.max((F.col("toxic") == 1).cast("int")).alias("toxic")), "toxicity-labels")
    sizes = {r["toxic"]: r["n"] for r in judged.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    share = F.when(F.col("toxic") == 1, sample_toxic / max(sizes.get(1, 0), 1)).otherwise(sample_other / max(sizes.get(0, 0), 1))
    chosen = judged.where(draw < share)  # the limits make it small enough to broadcast
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sample = stored(texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "toxicity-sample", compression="zstd")
    learned = learn_insults(sample)
    model = ToxicityModel(learned)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.matches(x) for x in batch.column("text").to_pylist()]
            yield pa.record_batch([pa.array(found, pa.list_(pa.int64())), batch.column("toxic")], ["found", "toxic"])

    rows = sample.mapInArrow(run, "found array<long>, toxic int").toArrow()
    if not len(rows):
        return model
    return ToxicityModel(learned, *fit_weights(np.array(rows["found"].to_pylist()), rows["toxic"].to_numpy()))


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Probability that a text is toxic, for every row."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([model.score(x) for x in batch.to_pylist()], pa.float64())

    # The annotations above are strings here, so the kind of function is named.
    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "double")(F.col(text) if isinstance(text, str) else text)


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept apart to measure the model: about one in five is."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")), F.lit(5)) == 0


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, learning from the labels of those not held out."""
    documents = read_table(spark, data_dir, "documents")
    model = fit(documents, read_table(spark, data_dir, "labels").where(~held_out("doc_id")))
    scored = documents.select(F.col("doc_id").cast("long").alias("doc_id"), held_out("doc_id").alias("held_out"), toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
