"""Exact top-k search against a scan of all vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import top_products as search

SCHEMA = "vec_id long, vector array<double>, score double, shard int"


def expected(rows, k, every):
    kept = {}
    for vec_id, vector in rows:
        if vec_id is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        whole = [math.floor(1024 * x) for x in vector]
        kept[vec_id] = min(kept.get(vec_id, whole), whole)
    found = []
    for query in kept:
        if query % every == 0:
            scores = sorted((-sum(x * y for x, y in zip(kept[query], kept[other])), other) for other in kept if other != query)
            found += [(query, rank + 1, other, -score) for rank, (score, other) in enumerate(scores[:k])]
    return sorted(found)


def test_top_products_equal_a_scan(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD", 300)
    rng = np.random.default_rng(3)
    rows = [(k, v.tolist()) for k, v in enumerate(rng.normal(size=(900, 6)))]
    rows += [(k, [0.5, 0.25, 0.0, 0.0, 0.0, 2.0]) for k in range(2000, 2400)]  # one very common vector
    rows += [(3000, None), (3001, [1.0, None]), (3002, [math.inf] * 6), (3003, [math.nan]), (3004, []), (None, [1.0])]
    rows += [(3100, [0.0] * 6), (3100, [9.0]), (3200, [3.0]), (7, rows[7][1]), (3300, [float(2**30), 1.0])]
    table = spark.createDataFrame([(*row, None, 1) for row in rows], SCHEMA)
    found = search.top_products(table, F.col("id") % 20 == 0, k=10).collect()
    assert sorted(map(tuple, found)) == expected(rows, 10, 20)


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])], [(0, [1.0]), (1, [-1.0]), (2, None)]])
def test_few_vectors(spark, rows):
    table = spark.createDataFrame([(*row, None, None) for row in rows], SCHEMA)
    found = search.top_products(table, F.col("id") % 1 == 0, k=3).collect()
    assert sorted(map(tuple, found)) == expected(rows, 3, 1)


def test_blocks_below_the_bar_are_skipped():
    rng = np.random.default_rng(4)
    vectors = np.repeat(np.eye(16, dtype=np.int64) * 1000, 64, axis=0) + rng.integers(0, 20, (1024, 16))
    shard = search.Shard(np.arange(1024), vectors, block=64)
    scores, ids = shard.best(np.array([5]), vectors[[5]], np.array([0]), 3)
    every = vectors[5] @ vectors.T
    every[5] = -1
    assert scores[0].tolist() == np.sort(every)[::-1][:3].tolist()
    assert shard.scored == 64  # one of sixteen blocks
