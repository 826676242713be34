"""Nearest neighbours against brute force, and the pipeline as a whole."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kestrel.llm import neighbours
from kestrel.llm.neighbours import nearest_neighbours
from kestrel.scratch import stored
from tests.llm.rows import ODD, odd


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(1500, 16)).round(3)
    vectors[700:760] = vectors[100]  # sixty copies of one vector
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)]
    bad = [(2000, None, "x"), (2100, [0.0] * 16, "x"), (2200, [float("nan")] * 16, "x"), (2300, [None] * 16, "x"), (None, [1.0] * 16, "x")]
    table = spark.createDataFrame(rows + bad, "vec_id long, vector array<double>, rank string")
    found = nearest_neighbours(table, F.col("id") % 100 == 0).collect()
    hits = 0
    for query in range(0, 1500, 100):
        gaps = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        gaps[query] = np.inf
        wanted = np.lexsort((np.arange(1500), gaps))[:10].tolist()
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [r[0] for r in own] == list(range(1, 11))
        np.testing.assert_allclose([r[2] for r in own], [gaps[r[1]] for r in own])
        hits += len(set(wanted) & {r[1] for r in own})
        if query in (100, 700):
            assert [r[1] for r in own] == wanted
    assert len(found) == 150 and hits >= 0.9 * 150
    few = spark.createDataFrame(rows[:3] + bad, table.schema)
    assert [tuple(r)[:2] for r in nearest_neighbours(few, F.col("id") == 0).collect()] == [(0, 1), (0, 2)]
    assert nearest_neighbours(few.where("false"), F.col("id") == 0).count() == 0


def test_search_widens_until_neighbours_are_found(spark):
    vectors = np.random.default_rng(8).normal(size=(1200, 32))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, vector array<double>")
    found = nearest_neighbours(table, F.col("id") % 40 == 0, graph_links=5, reach=6).collect()
    gaps = np.sqrt(((vectors[::40, None] - vectors) ** 2).sum(axis=2))
    true = {(40 * k, int(other)) for k, row in enumerate(gaps) for other in np.argsort(row)[1:11]}
    assert len(true & {(r["query_id"], r["vec_id"]) for r in found}) >= 0.9 * len(true)


def test_search_takes_as_many_jobs_however_hard_it_is(spark, monkeypatch):
    """Within a cluster all vectors are about as far apart, so a query has to look at many."""
    monkeypatch.setattr(neighbours, "SHARD", 500)
    rng = np.random.default_rng(9)
    vectors = np.repeat(rng.normal(size=(4, 48)) * 3, 400, axis=0) + rng.normal(size=(1600, 48))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, vector array<double>")
    context = spark.sparkContext
    context.setJobGroup("search", "search")
    try:
        found = nearest_neighbours(table, F.col("id") % 20 == 0, graph_links=8, reach=6).collect()
        jobs = len(context.statusTracker().getJobIdsForGroup("search"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    gaps = np.sqrt(((vectors[::20, None] - vectors) ** 2).sum(axis=2))
    true = {(20 * k, int(other)) for k, row in enumerate(gaps) for other in np.argsort(row)[1:11]}
    assert len(true & {(r["query_id"], r["vec_id"]) for r in found}) >= 0.9 * len(true)
    assert jobs <= 40


def test_stages_on_odd_documents(spark):
    docs = stored(odd(spark, [*ODD, (9, "mail me: a@b.co", "en", None, None, None)]))
    texts = []
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stored(stage(spark, docs, ""))
        if name != "packing":
            assert docs.columns == columns
            texts.append(sorted(r["text"] for r in docs.collect()))
    lettered = [r[1] for r in ODD if any(c.isalpha() for c in r[1] or "")]
    assert texts[0] == sorted([*lettered, "mail me: a@b.co"])
    assert len(texts[1]) == len({"".join(t.split()) for t in texts[0]}) and len(texts[2]) == len(texts[1])
    assert "mail me: <email>" in texts[3]
    assert docs.where("piece = 0").count() == len(texts[3])


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_copies_are_dropped_when_the_cluster_grows_between_jobs(spark, stage):
    """Made-up texts in several files, which are first read as one split and then as many."""
    texts = [" ".join(f"w{k}x{i}" for i in range(20)) for k in range(40)]
    rows = [(k, text, "en", None, None, None) for k, text in enumerate(texts + texts[:20])]
    docs = stored(odd(spark, rows).repartition(6, "doc_id"))
    try:
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        left = stage(spark, docs, "")
        spark.conf.set("spark.sql.files.minPartitionNum", "64")
        assert sorted((r["doc_id"], r["text"]) for r in left.collect()) == list(enumerate(texts))
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
