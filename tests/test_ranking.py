"""PageRank and the best rows of a key, against plain solutions."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators.ranking import page_rank, top_per_key
from kestrel.operators.triangles import triangle_counts
from kestrel.plans import links

EDGES = "src string, dst string"


def exact_ranks(edges):
    names = sorted({name for edge in edges for name in edge})
    place = {name: k for k, name in enumerate(names)}
    many = len(names)
    step = np.zeros((many, many))
    for a, b in set(edges):
        if a != b:
            step[place[b], place[a]] = 1
    sent = step.sum(axis=0)
    step = np.where(sent > 0, step / np.maximum(sent, 1), 1 / many)
    ranks = np.linalg.solve(np.eye(many) - 0.85 * step, np.full(many, 0.15 / many))
    return dict(zip(names, ranks))


def hub_and_loners():
    rng = random.Random(9)
    names = [f"n{k}" for k in range(150)]
    edges = [(rng.choice(names), rng.choice(names)) for _ in range(300)]
    edges += [(name, "hub") for name in names[:100]] + [("self", "self"), ("x", "y"), ("y", "x"), ("x", "y")]
    return edges


@pytest.mark.parametrize("edges", [hub_and_loners(), [("a", "b"), ("b", "c"), ("c", "d"), ("d", "a"), ("d", "e")], [("a", "a")]])
def test_page_rank_equals_the_dense_solution(spark, edges):
    found = {r["account"]: r["page_rank"] for r in page_rank(spark.createDataFrame(edges, EDGES)).collect()}
    want = exact_ranks(edges)
    assert found.keys() == want.keys()
    assert all(abs(found[name] / want[name] - 1) <= 0.001 for name in want)
    assert abs(sum(found.values()) - 1) < 1e-9


def test_page_rank_of_no_links(spark):
    assert page_rank(spark.createDataFrame([], EDGES)).collect() == []


def test_account_page_rank_over_tables(spark, sf001):
    from kestrel.plans.common import valid_edges

    edges = [(r["src"], r["dst"]) for r in valid_edges(spark, sf001).select("src", "dst").collect()]
    found = {r["account"]: r["page_rank"] for r in links.account_page_rank(spark, sf001).collect()}
    want = exact_ranks(edges)
    assert found.keys() == want.keys()
    assert all(abs(found[name] / want[name] - 1) <= 0.001 for name in want)


def test_rows_of_a_key_are_cut_before_they_are_shuffled(spark):
    rows = spark.range(100_000).select((F.col("id") % 2).alias("k"), F.col("id"))
    best = top_per_key(rows, "k", [F.desc("id")], 2)
    assert [r["id"] for r in best.orderBy("k", "rank").collect()] == [99_998, 99_996, 99_999, 99_997]
    plan = best._jdf.queryExecution().executedPlan().toString()
    exchange = plan.index("Exchange hashpartitioning")
    assert "WindowGroupLimit" in plan[exchange:] and "Partial" in plan[exchange:]


def test_triangles_of_a_hub(spark):
    ring = [(f"n{k}", f"n{(k + 1) % 400}") for k in range(400)]
    edges = ring + [("hub", f"n{k}") for k in range(400)] + [("n1", "n0"), ("n5", "n5")]
    found = {r["account"]: tuple(r)[1:] for r in triangle_counts(spark.createDataFrame(edges, EDGES)).collect()}
    assert found["hub"][:2] == (400, 400)
    assert found["n7"] == (3, 2, pytest.approx(2 / 3))
