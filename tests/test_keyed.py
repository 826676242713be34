"""Keyed upserts, patches and re-keyed views."""

from __future__ import annotations

import datetime as dt

from kestrel.operators import keyed as K

BASE = [(1, "a", 10, 0), (2, "b", 20, 0)]
SCHEMA = "id int, name string, n int, seq int"


def test_upsert_later_write_wins(spark):
    base = spark.createDataFrame(BASE, SCHEMA)
    rows = spark.createDataFrame([(1, "x", 11, 1), (1, "y", 12, 2), (3, "c", 30, 3)], SCHEMA)
    got = sorted(tuple(r) for r in K.upsert(base, rows, ["id"], ["seq"], ["name", "n"]).collect())
    assert got == [(1, "y", 12), (2, "b", 20), (3, "c", 30)]


def test_upsert_is_idempotent_and_order_free(spark):
    base = spark.createDataFrame(BASE, SCHEMA)
    rows = spark.createDataFrame([(1, "y", 12, 2), (1, "x", 11, 1)], SCHEMA)
    once = K.upsert(base, rows, ["id"], ["seq"])
    twice = K.upsert(once, rows, ["id"], ["seq"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_patch_sets_null_and_creates_keys(spark):
    base = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "id int, name string, n int")
    changes = spark.createDataFrame([(1, "x", 1), (2, None, 2), (3, "c", 3)], "id int, name string, seq int")
    got = sorted(tuple(r) for r in K.patch(base, changes, ["id"], ["seq"], ["name"]).collect())
    assert got == [(1, "x", 10), (2, None, 20), (3, "c", None)]


def test_latest_by_key_breaks_time_ties_by_id(spark):
    t = dt.datetime(2026, 1, 1)
    # a late write (older time, higher id) loses to the newer one; equal times go to the higher id
    df = spark.createDataFrame(
        [(1, "k", "new", t), (2, "k", "late", t - dt.timedelta(days=1)), (3, "j", "p", t), (4, "j", "q", t)],
        "write_id long, key string, v string, written_at timestamp",
    )
    got = {r.key: r.v for r in K.latest_by_key(df, ["key"], ["written_at", "write_id"], ["v"]).collect()}
    assert got == {"k": "new", "j": "q"}


def test_rekey_and_totals(spark):
    books = spark.createDataFrame(
        [("b1", {"x": "X", "y": "Y"}), ("b2", {"x": "X"}), ("b3", {})], "book_id string, authors map<string,string>"
    )
    credits = K.rekey_by_map(books, "authors", "author_id", ["book_id"])
    assert sorted(tuple(r) for r in credits.collect()) == [("x", "b1"), ("x", "b2"), ("y", "b1")]
    members = spark.createDataFrame([("x",), ("y",), ("z",)], "author_id string")
    got = sorted(tuple(r) for r in K.member_totals(members, credits, "author_id", "total").collect())
    assert got == [("x", 2), ("y", 1), ("z", 0)]


def test_rekey_by_year_uses_the_local_year(spark):
    from kestrel.functions import local_text_to_instant

    df = spark.createDataFrame([("b1", "2000-01-01"), ("b2", "1999-12-31 23:59:59"), ("b3", None)], "id string, p string")
    df = df.withColumn("ts", local_text_to_instant("p"))
    got = sorted(tuple(r) for r in K.rekey_by_year(df, "ts", ["id"]).collect())
    assert got == [(1999, "b2"), (2000, "b1")]
