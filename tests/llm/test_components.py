"""Connected components of small graphs built here, against a plain search."""

from __future__ import annotations

import random

from motionlake.llm.common import components


def plain_components(edges):
    label = {node: node for edge in edges for node in edge}
    for _ in label:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_of_chains_stars_loops_and_random_links(spark):
    draw = random.Random(2)
    chain = draw.sample(range(1000, 1060), 60)
    edges = list(zip(chain, chain[1:])) + [(2000, 1100 + i) for i in range(40)] + [(i + 1, i) for i in range(50)]
    edges += [(draw.randint(3000, 3080), draw.randint(3000, 3080)) for _ in range(50)]
    edges = [(a, b) for a, b in edges if a != b] + edges[:5]
    rows = components(spark.createDataFrame(edges + [(9, 9)], "a long, b long")).collect()
    assert len(rows) == len({r["node"] for r in rows})
    assert {r["node"]: r["component"] for r in rows} == plain_components(edges)


def test_no_links_give_no_components(spark):
    assert components(spark.createDataFrame([], "a long, b long")).isEmpty()
