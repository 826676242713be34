"""Tagged-record joins on a worked example with duplicate parents, orphans and other tags."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from kestrel.operators import records as R


def recs(spark):
    # (line_id, tag, key, payload); key '01' differs from '1'
    data = [
        (1, "P", "1", "a"), (2, "C", "1", "x"), (3, "C", "1", "x"),
        (4, "C", "01", "y"),
        (5, "P", "2", "b"),
        (6, "P", "3", "c"), (7, "P", "3", "d"), (8, "C", "3", "z"),
        (9, "P", "4", "e"), (10, "other", "4", "w"),
    ]
    df = spark.createDataFrame(data, "line_id long, tag string, key string, payload string")
    return R.tagged_records(df.select("line_id", F.array("tag", "key", "payload").alias("fields")))


def payloads(rows, a, b):
    return Counter((r[a][2], r[b][2]) for r in rows)


def test_last_parent_join(spark):
    got = R.join_tagged(recs(spark), "P").collect()
    assert payloads(got, "parent", "child") == Counter({("a", "x"): 2, ("d", "z"): 1, ("e", "w"): 1})


def test_first_parent_flat_join(spark):
    got = R.join_tagged_flat(recs(spark), "P").collect()
    assert Counter((r.fields[2], r.fields[5]) for r in got) == Counter(
        {("a", "x"): 2, ("c", "d"): 1, ("c", "z"): 1, ("e", "w"): 1}
    )
    assert all(len(r.fields) == 6 for r in got)


def test_orphans_and_duplicates(spark):
    df = recs(spark)
    assert {(r.key, r.tag) for r in R.orphan_children(df, "P").collect()} == {("01", "C")}
    dup = R.duplicate_parents(df, "P").collect()
    assert [(r.key, r.n_parents, r.first_line_id, r.last_line_id) for r in dup] == [("3", 2, 6, 7)]


def test_roles_follow_exact_tag(spark):
    df = R.with_role(recs(spark), "P")
    roles = {r.line_id: r.role for r in df.collect()}
    assert roles[1] == "parent" and roles[10] == "child" and roles[4] == "child"
