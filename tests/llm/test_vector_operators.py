"""Top-k search and near-duplicate embeddings, compared with brute force."""

from __future__ import annotations

import numpy as np

from motionlake.llm import topk, vector_dedup

VECTORS = "vec_id long, vector array<double>"


def test_top_k_equals_brute_force(spark):
    table = np.random.default_rng(4).integers(-5, 6, (90, 6)).astype(float)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], VECTORS)
    got = topk.top_k(vectors, vectors.where("vec_id % 20 = 0"), 7).orderBy("query_id", "rank").collect()
    wanted = []
    for q in range(0, 90, 20):
        best = sorted((-int(table[q] @ table[i]), i) for i in range(90) if i != q)[:7]
        wanted += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    assert [tuple(r) for r in got] == wanted
    assert topk.top_k(vectors.limit(0), vectors.limit(0), 7).count() == 0
    assert topk.top_k(vectors.where("vec_id < 4"), vectors.where("vec_id = 0"), 7).count() == 3


def test_top_k_broadcasts_neither_rows_nor_queries(spark, monkeypatch):
    """Queries grow with the table, so neither side may pass through the driver. Small groups make
    several of each meet."""
    monkeypatch.setattr(topk, "QUERY_GROUP_BYTES", 200)
    monkeypatch.setattr(topk, "ROW_GROUP_BYTES", 500)
    table = np.random.default_rng(5).integers(-5, 6, (200, 6)).astype(float)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], VECTORS).repartition(8)
    found = topk.top_k(vectors, vectors.where("vec_id % 5 = 0"), 3)
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in found.collect()}
    best = {q: sorted((-int(table[q] @ table[i]), i) for i in range(200) if i != q)[:3] for q in range(0, 200, 5)}
    assert got == {(q, rank + 1): i for q, some in best.items() for rank, (_, i) in enumerate(some)}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_near_duplicates_equal_brute_force(spark):
    draw = np.random.default_rng(6)
    centres = draw.standard_normal((60, 16))
    table = np.concatenate([centres, centres[draw.integers(0, 8, 80)] + 0.05 * draw.standard_normal((80, 16)), centres[:3], centres[:2] * 2])
    rows = [(i, v.tolist()) for i, v in enumerate(table)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    got = {r["vec_id"]: r for r in vector_dedup.near_duplicates(spark.createDataFrame(rows, VECTORS)).collect()}
    unit = table / np.linalg.norm(table, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.9) & ~np.eye(len(table), dtype=bool)
    label = np.arange(len(table))
    for _ in label:
        label = np.array([min([label[i], *label[linked[i]]]) for i in range(len(label))])
    assert [(got[i]["n_links"], got[i]["component_id"]) for i in range(len(table))] == list(zip(linked.sum(1).tolist(), label.tolist()))
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (900, 901, 902))


def test_links_between_tight_groups_are_found(spark, monkeypatch):
    """Each group is two tight dozens at a cosine of about 0.93: a vector's nearest neighbours are
    all in its own dozen, and only a search beyond them joins the two."""
    monkeypatch.setattr(vector_dedup, "AUDITED", 8)
    draw = np.random.default_rng(11)
    one = draw.standard_normal((100, 32))
    one /= np.linalg.norm(one, axis=1)[:, None]
    side = draw.standard_normal((100, 32))
    side -= (side * one).sum(1)[:, None] * one
    side /= np.linalg.norm(side, axis=1)[:, None]
    two = 0.93 * one + np.sqrt(1 - 0.93 ** 2) * side
    table = np.repeat(np.stack([one, two], axis=1).reshape(200, 32), 12, axis=0) + 0.002 * draw.standard_normal((2400, 32))
    got = vector_dedup.near_duplicates(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], VECTORS)).collect()
    assert {(r["vec_id"], r["component_id"], r["n_links"]) for r in got} == {(i, i // 24 * 24, 23) for i in range(2400)}


def test_no_vectors_and_no_links(spark):
    none = spark.createDataFrame([], VECTORS)
    assert vector_dedup.near_duplicates(none).count() == 0
    apart = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, None)], VECTORS)
    assert [r["n_links"] for r in vector_dedup.near_duplicates(apart).collect()] == [0, 0, 0]
