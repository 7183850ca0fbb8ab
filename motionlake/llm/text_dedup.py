"""Near-duplicate documents by MinHash bands, odd sketches and a check on the full sets.

A document is the set of its word shingles. Its MinHash samples serve twice: bands of them bring
similar documents into a common bucket, and an odd sketch folds them into 512 parity bits. The
number of bits in which two sketches differ estimates a high similarity closely, so most false
candidates go without a look at their sets. Links are confirmed on the full shingle sets.

Large groups are never paired up. Documents with equal sets count as one. In each bucket every
document is first compared with one leader, twice with different ones. What is then left are
buckets that hold several components. Their documents are joined by their rarest shingles: of two
sets with the wanted similarity, the rarest tenth of the smaller one and the rarest fifth of the
larger one have a shingle in common. There the odd sketches are those of the whole sets: they never
differ in more bits than the sets differ in shingles, so they rule out pairs without losing a link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionlake.llm.common import components, if_small, read_table, relabelled, stored, whole_texts
from motionlake.llm.shingles import mixed, shingle_sets

BANDS, BAND_SIZE = 32, 5
SAMPLES = BANDS * BAND_SIZE
SKETCH_WORDS = 8
SKETCH_BITS = 64 * SKETCH_WORDS
SCALE = mixed(np.arange(1, SAMPLES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
SHIFT = mixed(np.arange(1001, SAMPLES + 1001, dtype=np.uint64)).astype(np.uint32)
#: Similarity that an estimate may fall below the wanted one: five standard deviations.
MARGIN = 0.2
LEADER_ROUNDS = 3
#: Rarer shingles kept beside each one, to tell whether a pair has met before.
LOOK_BACK = 12


def sample_set(hashes: np.ndarray) -> np.ndarray:
    """The MinHash samples of a set: its least element under each of many orders."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(least, (short[at:at + 2048, None] * SCALE + SHIFT).min(axis=0), out=least)
    return least


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """One row of 64-bit words for each row of samples: the parity of how many fall on each bit."""
    place = mixed(samples.astype(np.uint64) * np.uint64(SAMPLES) + np.arange(SAMPLES, dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    return parities(np.repeat(np.arange(len(samples)), SAMPLES), place.ravel(), len(samples))


def parities(row: np.ndarray, place: np.ndarray, rows: int) -> np.ndarray:
    """For each row, as 64-bit words: whether an odd number of its places is equal to each bit."""
    odd = np.bincount(row * SKETCH_BITS + place.astype(np.int64), minlength=rows * SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view("<i8").reshape(-1, SKETCH_WORDS)


def list_column(rows: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(rows.view(np.int64).ravel()), rows.shape[1]).cast(pa.list_(pa.int64()))


def most_differing_bits(similarity: float) -> int:
    """Differing sketch bits to expect of two sets whose similarity is ``MARGIN`` below."""
    apart = 2 * SAMPLES * (1 - max(similarity - MARGIN, 0))
    return int(np.ceil(SKETCH_BITS / 2 * (1 - np.exp(-2 * apart / SKETCH_BITS))))


def fingerprints(texts: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands, sketch) for rows (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, samples = [], [], []
            for found in shingle_sets(batch.column("text"), words):
                sizes.append(len(found))
                keys.append(hashlib.md5(found.tobytes()).digest())
                samples.append(sample_set(found))
            if not sizes:
                continue
            table = np.array(samples)
            bands = np.zeros((len(table), BANDS), np.uint64)
            for k in range(BAND_SIZE):
                bands = mixed(bands * np.uint64(31) + table[:, k::BAND_SIZE] + np.arange(BANDS, dtype=np.uint64))
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                                   list_column(bands), list_column(odd_sketches(table))],
                                  ["doc_id", "n_shingles", "set_key", "bands", "sketch"])

    return texts.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch array<long>")


def differing_bits(one: str, other: str) -> Column:
    return sum((F.bit_count(F.col(f"{one}.sketch")[k].bitwiseXOR(F.col(f"{other}.sketch")[k])) for k in range(SKETCH_WORDS)), F.lit(0))


def full_sets(doc_ids: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """(doc_id, hashes, sketch): the whole shingle sets of the named documents and their odd sketches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [x.view(np.int64) for x in shingle_sets(part.column("text"), words)]
                ends = np.cumsum([0, *map(len, found)])
                hashes = np.concatenate(found)
                sketch = parities(np.repeat(np.arange(len(found)), np.diff(ends)), hashes & (SKETCH_BITS - 1), len(found))
                yield pa.record_batch([part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes)),
                                       list_column(sketch)], ["doc_id", "hashes", "sketch"])

    wanted = stored(doc_ids.distinct(), "candidates")
    sets = texts.join(if_small(wanted), "doc_id", "left_semi").select("doc_id", "text")
    return stored(sets.mapInArrow(run, "doc_id long, hashes array<long>, sketch array<long>"), "shingle-sets")


def confirm(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have 100 * intersection >= percent * union."""
    sets = full_sets(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")), texts, words)
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("hashes").alias(f"_{name}"))
    both = pairs.join(side("b"), "b").join(side("a"), "a")
    shared = F.size(F.array_intersect("_a", "_b"))
    return both.where(100 * shared >= percent * (F.size("_a") + F.size("_b") - shared)).select("a", "b")


def pairs_by_rare_shingles(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """All pairs (a, b) of ``members`` (doc_id, component) in different components that can reach
    the similarity, and few others."""
    sets = full_sets(members.select("doc_id"), texts, words).join(members, "doc_id")
    each = sets.select("doc_id", F.explode("hashes").alias("hash"))
    common = each.groupBy("hash").agg(F.count("*").alias("docs")).where("docs > 1")
    own = Window.partitionBy("doc_id").orderBy("docs", "hash")
    # Shingles of one document only are its rarest, but no other document has them.
    last = F.count("*").over(Window.partitionBy("doc_id")) - F.row_number().over(own)
    before = F.collect_list("hash").over(own.rowsBetween(-LOOK_BACK, -1))
    each = each.join(common, "hash").select("doc_id", "hash", last.alias("after"), before.alias("before"))
    each = each.join(sets.select("doc_id", "component", "sketch", F.size("hashes").alias("n")), "doc_id").withColumn("place", F.col("n") - F.col("after"))
    each = each.where(F.col("place") <= F.col("n") - F.ceil(percent * F.col("n") / 100.0) + 1)
    each = stored(each.select("doc_id", "component", "sketch", "n", "hash", "place", "before"), "rare-shingles")
    small = each.where(F.col("place") <= F.col("n") - F.ceil(2 * percent * F.col("n") / (100.0 + percent)) + 1)
    x, y = small.alias("x"), each.alias("y")
    ordered = (F.col("x.n") < F.col("y.n")) | ((F.col("x.n") == F.col("y.n")) & (F.col("x.doc_id") != F.col("y.doc_id")))
    sizes = F.col("x.n") + F.col("y.n")
    # A pair is wanted at its first common shingle only: none stands before it, and all others must follow.
    first = ~F.arrays_overlap("x.before", "y.before")
    follow = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place")) + 1
    met = x.join(y, (F.col("x.hash") == F.col("y.hash")) & (F.col("x.component") != F.col("y.component")) & ordered
                 & ((100 + percent) * follow >= percent * sizes)
                 & ((100 + percent) * differing_bits("x", "y") <= (100 - percent) * sizes) & first)
    return met.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()


def near_duplicates(texts: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for rows (doc_id, text) with distinct ids.

    Documents whose shingle sets have at least ``percent`` per cent of their union in common are
    linked; a component is named by its smallest ``doc_id``, the document that is kept. Documents
    without words are linked with nothing.
    """
    marks = stored(fingerprints(texts, words), "fingerprints")
    some = marks.where("n_shingles > 0")
    classes = stored(some.groupBy("set_key").agg(F.min("doc_id").alias("first_id")), "set-classes")
    first = some.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    member = first.select("doc_id", F.explode("bands").alias("band"))
    shared = member.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    member = stored(member.join(shared, "band"), "buckets")
    sketches = first.select("doc_id", "sketch")
    limit = most_differing_bits(percent / 100)

    checked = None
    groups = member.select(F.col("doc_id").alias("node")).distinct().withColumn("component", F.col("node"))
    for turn in range(LEADER_ROUNDS + 1):
        placed = member.join(groups.withColumnRenamed("node", "doc_id"), "doc_id")
        leader = F.min_by(F.struct("doc_id", "component"), F.xxhash64("doc_id", F.lit(turn)) if turn else F.col("doc_id"))
        mixed_buckets = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), leader.alias("led"))
        mixed_buckets = mixed_buckets.where("low != high").select("band", F.col("led.doc_id").alias("leader"), F.col("led.component").alias("_leading"))
        placed = stored(placed.join(mixed_buckets, "band"), "mixed-buckets")
        if placed.isEmpty():
            break
        if turn < LEADER_ROUNDS:
            pairs = placed.where("component != _leading").select("doc_id", "leader")
            if not turn:  # most copies meet one leader in many buckets; later, those left over try the leaders of all
                pairs = pairs.groupBy("doc_id").agg(F.min("leader").alias("leader"))
            pairs = pairs.select(F.least("leader", "doc_id").alias("a"), F.greatest("leader", "doc_id").alias("b")).distinct()
        else:
            pairs = pairs_by_rare_shingles(placed.select("doc_id", "component").distinct(), texts, words, percent)
        one, other = sketches.alias("x"), sketches.alias("y")
        pairs = pairs.join(one, F.col("a") == F.col("x.doc_id")).join(other, F.col("b") == F.col("y.doc_id")).where(differing_bits("x", "y") <= limit)
        pairs = pairs.select("a", "b")
        pairs = stored(pairs if checked is None else pairs.join(checked, ["a", "b"], "left_anti"), "pairs")
        if pairs.isEmpty():
            continue
        found = stored(confirm(pairs, texts, words, percent), "confirmed")
        checked = pairs if checked is None else checked.union(pairs)
        for side in ("a", "b"):
            found = found.join(groups.withColumnRenamed("node", side), side).withColumn(side, F.col("component")).drop("component")
        groups = stored(relabelled(groups, components(found)), "groups")
    named = classes.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
    named = named.select("set_key", F.coalesce("component", "first_id").alias("component_id"))
    # Documents without words share a key that no class has.
    result = marks.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: pairs of words, similarity 0.8 or more."""
    return near_duplicates(whole_texts(read_table(spark, data_dir, "documents")), words=2)
