"""Near-duplicate embeddings by NN-descent.

A graph of nearest neighbours starts from leaves: vectors are sorted by the signs of random
projections, so that successive ones are alike, and compared within short runs. Then neighbours of
neighbours are compared, which improves the lists of both. Every compared pair at the wanted
cosine links its vectors into one component, whether or not it finds room in a list.

A list full of duplicates is saturated and may hide others. Such vectors are searched again with
larger lists: next to their best neighbours in their own component they keep as many outside it.
This goes on until no list is saturated. Then a sample is compared with all vectors. While it shows
links that the search missed, the search is repeated from other projections.

Both kinds of repetition join components, so there is an end to them. The links within each
component are counted at last, block by block.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.llm.common import components, if_small, read_table, stored
from motionlake.llm.vectors import is_finite, matrix, unpack

NEIGHBOURS = 8
TREES, LEAF, SIGNS = 8, 256, 20
DESCENTS = 2
AUDITED = 512
LISTS = "vec_id long, near array<struct<own: boolean, cosine: double, other: long>>, roots array<long>"
NEAR = pa.list_(pa.struct([("own", pa.bool_()), ("cosine", pa.float64()), ("other", pa.int64())]))
log = logging.getLogger(__name__)


def _roots(linked: np.ndarray) -> np.ndarray:
    """The first vector that each one reaches by links, as a position."""
    root = np.arange(len(linked))
    while True:
        lower = np.minimum(root, np.where(linked, root, len(root)).min(1))
        if (lower == root).all():
            return root
        root = lower


def _compared(batch: pa.RecordBatch, least: float) -> pa.RecordBatch:
    """Each vector's nearest ones among those given, inside and outside its own component, and
    the vector that new links lead it to."""
    ids, component = batch.column("vec_id").to_numpy(), batch.column("component").to_numpy()
    unit = matrix(batch.column("vector"), np.float64)
    cosine = unit @ unit.T
    np.fill_diagonal(cosine, -2)
    own = component[:, None] == component
    k = min(NEIGHBOURS, len(ids) - 1)
    picks = []
    for inside in (False, True):
        if inside and own.sum() == len(ids):
            continue  # no two are of one component
        masked = np.where(own == inside, cosine, -2)
        top = np.argpartition(-masked, k - 1, axis=1)[:, :k]
        picks.append((top, np.take_along_axis(masked, top, 1), np.full(top.shape, inside)))
    top, value, inside = (np.concatenate(x, axis=1) for x in zip(*picks))
    real = value > -2
    entries = pa.StructArray.from_arrays([pa.array(inside[real]), pa.array(value[real]), pa.array(ids[top[real]])], ["own", "cosine", "other"])
    near = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(real.sum(1))), pa.int32()), entries)
    linked = (cosine >= least) & ~own
    root = _roots(linked) if linked.any() else np.arange(len(ids))
    moved = root != np.arange(len(ids))
    roots = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(moved)), pa.int32()), pa.array(ids[root[moved]]))
    return pa.record_batch([pa.array(ids), near.cast(NEAR), roots], ["vec_id", "near", "roots"])


def _leaves(units: DataFrame, least: float, seed: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = matrix(batch.column("vector"), np.float64)
            for tree in range(TREES):
                planes = np.random.default_rng([seed, tree]).standard_normal((unit.shape[1], SIGNS))
                code = ((unit @ planes) > 0) @ (1 << np.arange(SIGNS)[::-1])
                yield pa.record_batch([pa.array(code + (tree << SIGNS)), *(batch.column(c) for c in columns)], ["code", *columns])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, LEAF):
                part = batch.slice(at, LEAF)
                if part.num_rows > 1:
                    yield _compared(part, least)

    columns = ["vec_id", "component", "vector"]
    coded = units.select(columns).mapInArrow(sign, "code long, vec_id long, component long, vector array<double>")
    return coded.repartitionByRange("code", "vec_id").sortWithinPartitions("code", "vec_id").mapInArrow(compare, LISTS)


def _merged(lists: DataFrame) -> DataFrame:
    """One list for each vector: every neighbour once, the best inside and outside its component."""
    by_id = F.transform(F.flatten(F.collect_list("near")), lambda x: F.struct(x["other"].alias("other"), x["cosine"].alias("cosine"), x["own"].alias("own")))
    grouped = lists.groupBy("vec_id").agg(F.sort_array(by_id).alias("all"), F.array_distinct(F.flatten(F.collect_list("roots"))).alias("roots"))
    # The same pair's cosine can differ in its last digit, so neighbours are told apart by id alone.
    once = F.filter("all", lambda x, i: (i == 0) | (x["other"] != F.col("all")[F.greatest(i - 1, F.lit(0))]["other"]))
    grouped = grouped.select("vec_id", "roots", F.transform(once, lambda x: F.struct(x["own"].alias("own"), x["cosine"].alias("cosine"), x["other"].alias("other"))).alias("all"))

    def best(side: Column) -> Column:
        return F.slice(F.sort_array(side, asc=False), 1, NEIGHBOURS)

    near = F.concat(best(F.filter("all", lambda x: ~x["own"])), best(F.filter("all", lambda x: x["own"])))
    return grouped.select("vec_id", near.alias("near"), "roots")


def _descend(lists: DataFrame, units: DataFrame, least: float) -> DataFrame:
    """Compare the neighbours of every vector, in both directions, with each other."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centre = batch.column("centre").to_numpy()
            borders = np.flatnonzero(np.diff(centre)) + 1
            for first, last in zip([0, *borders.tolist()], [*borders.tolist(), len(centre)]):
                for at in range(first, last, LEAF):  # a popular vector's many neighbours come in portions
                    upto = min(last, at + LEAF)
                    if upto - at > 1:
                        yield _compared(batch.slice(at, upto - at), least)

    edge = lists.select("vec_id", F.explode("near.other").alias("other"))
    around = edge.select(F.col("vec_id").alias("centre"), F.col("other").alias("vec_id"))
    around = around.union(edge.select("other", "vec_id")).union(lists.select("vec_id", "vec_id")).distinct()
    placed = around.join(units, "vec_id").repartition("centre").sortWithinPartitions("centre", "vec_id")
    return _merged(placed.select("centre", "vec_id", "component", "vector").mapInArrow(compare, LISTS).union(lists))


def _count_links(groups: DataFrame, units: DataFrame, least: float) -> DataFrame:
    """(vec_id, others): how many copies of other vectors each member of a component links with."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = batch.column("component").to_numpy()
            borders = np.flatnonzero(np.diff(group)) + 1
            for first, last in zip([0, *borders.tolist()], [*borders.tolist(), len(group)]):
                for at in range(first, last, 1024):
                    part = batch.slice(at, min(1024, last - at))
                    numbers = (part.column(c).to_numpy().astype("<i8").tobytes() for c in ("vec_id", "copies"))
                    row = [int(group[first])], *([x] for x in numbers), [matrix(part.column("vector"), np.float64).tobytes()]
                    yield pa.record_batch([pa.array(x) for x in row], ["component", "ids", "copies", "values"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                (ids, one), (others, two) = unpack(row, "ids", "values", "<f8"), unpack(row, "other_ids", "other_values", "<f8")
                linked = (one @ two.T >= least) & (ids[:, None] != others)
                yield pa.record_batch([pa.array(ids), pa.array(linked @ np.frombuffer(row["other_copies"], "<i8"))], ["vec_id", "others"])

    members = groups.join(units, "vec_id").repartitionByRange("component", "vec_id").sortWithinPartitions("component", "vec_id")
    packed = members.select("component", "vec_id", "copies", "vector").mapInArrow(pack, "component long, ids binary, copies binary, values binary")
    packed = stored(packed, "component-blocks")
    others = packed.select("component", *(F.col(c).alias(f"other_{c}") for c in ("ids", "copies", "values")))
    return packed.join(others, "component").mapInArrow(count, "vec_id long, others long").groupBy("vec_id").agg(F.sum("others").alias("others"))


def _audit(units: DataFrame, least: float, seed: int) -> DataFrame:
    """(a, b, n): how many links of a sample of ``AUDITED`` vectors, compared with all, lead from
    component a to component b."""
    sample = units.orderBy(F.xxhash64("vec_id", F.lit(seed))).select("vec_id", "component", "vector").limit(AUDITED).toArrow().combine_chunks()
    ids, component = (sample.column(c).to_numpy() for c in ("vec_id", "component"))
    drawn = np.array(sample.column("vector").to_pylist(), np.float64)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = drawn @ matrix(batch.column("vector"), np.float64).T >= least
            a, b = np.nonzero(linked & (ids[:, None] != batch.column("vec_id").to_numpy()))
            pairs, n = np.unique(np.stack([component[a], batch.column("component").to_numpy()[b]]), axis=1, return_counts=True)
            yield pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1]), pa.array(n)], ["a", "b", "n"])

    return units.select("vec_id", "component", "vector").mapInArrow(compare, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def _components(units: DataFrame, least: float) -> tuple[DataFrame, float]:
    """(vec_id, component) of all linked vectors, and the share of audited links that was found
    before an audit showed them."""
    groups = units.select("vec_id", F.col("vec_id").alias("component")).limit(0)
    again, search, found, missed = None, 0, 0, 0
    while True:
        known = units.join(if_small(groups), "vec_id", "left").withColumn("component", F.coalesce("component", "vec_id"))
        active = known if again is None else known.join(if_small(again), "vec_id", "left_semi")
        lists = stored(_merged(_leaves(active, least, search)), "neighbours")
        for _ in range(DESCENTS):
            lists = stored(_descend(lists, active, least), "neighbours")
        search += 1
        links = lists.select(F.col("vec_id").alias("a"), F.explode("roots").alias("b"))
        groups = components(links.union(groups.select("vec_id", "component"))).withColumnRenamed("node", "vec_id")
        full = F.size(F.filter("near", lambda x: ~x["own"] & (x["cosine"] >= least))) >= NEIGHBOURS
        again = stored(lists.where(full).select("vec_id"), "saturated")
        if not again.isEmpty():
            continue
        known = units.join(if_small(groups), "vec_id", "left").withColumn("component", F.coalesce("component", "vec_id"))
        audit = stored(_audit(known, least, search), "audit")
        new, old = audit.agg(F.sum(F.when(F.col("a") != F.col("b"), F.col("n"))), F.sum(F.when(F.col("a") == F.col("b"), F.col("n")))).first()
        found, missed = found + (old or 0), missed + (new or 0)
        log.info("search %d: %d audited links found, %d missed", search, old or 0, new or 0)
        if not new:
            return groups, found / (found + missed) if found else 1.0
        groups = components(audit.select("a", "b").union(groups.select("vec_id", "component"))).withColumnRenamed("node", "vec_id")
        again = None


def near_duplicates(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept, recall) for rows (vec_id, vector) with distinct ids.

    Vectors with a cosine of at least ``least`` are linked. Null and zero vectors and those with
    null or non-finite components are linked with nothing. ``recall`` is the same in all rows: the
    share of a random sample's links that the search found by itself. Links that it missed there
    are in the result too.
    """
    finite = vectors.where(is_finite("vector")).select("vec_id", F.transform("vector", lambda x: x.cast("double")).alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    finite = finite.withColumn("norm", norm).where("norm > 0").select("vec_id", F.transform("vector", lambda x: x / F.col("norm")).alias("vector"))
    classes = stored(finite.groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "vector-classes")
    units = classes.select(F.col("first_id").alias("vec_id"), "vector", "copies")
    groups, recall = _components(units.select("vec_id", "vector"), least)
    counts = _count_links(groups, units, least)
    known = units.select("vec_id", "copies").join(groups, "vec_id", "left").join(counts, "vec_id", "left")
    known = known.select(F.col("vec_id").alias("first_id"), (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                         F.coalesce("component", "vec_id").alias("component_id"))
    member = finite.join(classes.select("vector", "first_id"), "vector").select("vec_id", "first_id").join(known, "first_id").drop("first_id")
    component = F.coalesce("component_id", "vec_id")
    return vectors.select("vec_id").join(member, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"),
        F.lit(recall).alias("recall"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all embeddings at a cosine of 0.9 or more."""
    return near_duplicates(read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector")))
