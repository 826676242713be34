"""Histories, partition-wise loads and tables laid out for look-ups."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from kestrel.operators.history import as_of, with_neighbour, with_running_total
from kestrel.operators.text import search_index
from kestrel.plans import hotels, library, text
from kestrel.sinks.catalog import create_table, write_sorted

DAY = dt.datetime(2026, 1, 1)
WRITES = "write_id long, hotel_id long, name string, address map<string,string>, rooms array<map<string,string>>, written_at timestamp"


def writes(n, seed=1, hotels_=6, minutes=60 * 24 * 40):
    """Made-up hotel writes, many at the same minute."""
    rng = random.Random(seed)
    return [
        (k, rng.randrange(hotels_), rng.choice(["A", "B", None]), rng.choice([{"city": "X", "zip": "1"}, {}, None]),
         rng.choice([[{"num": "1"}], [], None]), DAY + dt.timedelta(minutes=rng.randrange(minutes) // 700 * 700))
        for k in range(n)
    ]


def test_every_instant_has_one_version(spark):
    rows = writes(200)
    history = hotels.hotel_history(spark.createDataFrame(rows, WRITES)).cache()
    assert history.count() == 200
    for instant in [DAY - dt.timedelta(1), DAY, *[r[-1] for r in rows[:3]], DAY + dt.timedelta(days=17, minutes=3), DAY + dt.timedelta(99)]:
        found = {r["hotel_id"]: r["write_id"] for r in as_of(history, instant).collect()}
        past = [r for r in sorted(rows, key=lambda r: (r[-1], r[0])) if r[-1] <= instant]
        assert found == {r[1]: r[0] for r in past}
        assert as_of(history, instant).count() == len(found)


def test_neighbours_and_totals_cross_days(spark):
    rows = [("a", DAY + dt.timedelta(hours=h), h) for h in (1, 2, 30, 31, 200)] + [("b", DAY, 7)]
    df = spark.createDataFrame(rows, "k string, at timestamp, n int")
    after = {r["n"]: r["v"] for r in with_neighbour(df, "k", "at", "n", F.col("n"), "v").collect()}
    assert after == {1: 2, 2: 30, 30: 31, 31: 200, 200: None, 7: None}
    before = {r["n"]: r["v"] for r in with_neighbour(df, "k", "at", "n", F.col("n"), "v", after=False).collect()}
    assert before == {1: None, 2: 1, 30: 2, 31: 30, 200: 31, 7: None}
    total = {r["n"]: r["v"] for r in with_running_total(df, "k", "at", "n", F.col("n"), "v").collect()}
    assert total == {1: 1, 2: 3, 30: 33, 31: 64, 200: 264, 7: 7}


def files_of(spark, table):
    return set(spark.table(table).inputFiles())


def test_a_load_leaves_other_partitions_alone(spark):
    create_table(spark, "loads.hotels", hotels.STORED_SCHEMA, partition_by=["part"])
    first = spark.createDataFrame(writes(100, hotels_=40), WRITES)
    assert {r["change"] for r in hotels.load_hotels(first, "loads.hotels", 8).collect()} == {"new"}
    before, rows = files_of(spark, "loads.hotels"), spark.table("loads.hotels").count()

    late = spark.createDataFrame([(900, 3, "New", None, None, DAY + dt.timedelta(days=90)), (901, 4, "Late", None, None, DAY - dt.timedelta(9))], WRITES)
    found = {r["hotel_id"]: r["change"] for r in hotels.load_hotels(late, "loads.hotels", 8).collect()}
    assert found == {3: "changed", 4: "same"}
    after = files_of(spark, "loads.hotels")
    touched = {f"part={r[0]}" for r in late.select(F.pmod(F.xxhash64("hotel_id"), F.lit(8))).collect()}
    assert {f for f in before | after if f not in before & after} and all(
        any(f"/{part}/" in f for part in touched) for f in before ^ after
    )
    again = {r["hotel_id"]: r["change"] for r in hotels.load_hotels(late, "loads.hotels", 8).collect()}
    assert again == {3: "same", 4: "same"}
    assert spark.table("loads.hotels").count() == rows


def rows_scanned(df):
    """Rows that the scans of a finished query gave to the rest of its plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    plan = plan.finalPhysicalPlan() if "AdaptiveSparkPlan" in plan.nodeName() else plan
    leaves = plan.collectLeaves()
    found = 0
    for k in range(leaves.size()):
        leaf = leaves.apply(k)
        leaf = leaf.plan() if "QueryStage" in leaf.nodeName() else leaf
        inner = leaf.collectLeaves()
        found += sum(inner.apply(i).metrics().apply("numOutputRows").value() for i in range(inner.size()))
    return found


def test_a_sorted_table_is_read_in_part(spark):
    rows = spark.range(200_000).select(F.format_string("k%05d", F.pmod(F.hash("id"), F.lit(2000))).alias("key"), "id")
    table = write_sorted(rows, "layout.sorted_rows", ["key", "id"])
    one = table.where("key = 'k00777'")
    want = rows.where("key = 'k00777'").count()
    assert one.count() == want
    assert rows_scanned(one) < 60_000  # one file of several


def test_search_reads_only_the_buckets_of_its_words(spark, sf01):
    index = text.word_index_table(spark, sf01, "search_test.word_index")
    found = search_index(index, ["HER", "they", "her"], text.INDEX_BUCKETS)
    docs = text.document_word_tokens(spark, sf01).where("word in ('her', 'they')")
    want = docs.groupBy("doc").agg(F.count_distinct("word").alias("w"), F.count("*").alias("n")).where("w = 2").select("doc", "n")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))
    assert rows_scanned(search_index(index, ["HER", "they"], text.INDEX_BUCKETS)) < index.count() / 5
    assert search_index(index, [], text.INDEX_BUCKETS).collect() == []
    assert search_index(index, ["her,"], text.INDEX_BUCKETS).collect() == []


def test_refreshing_credits_again_changes_nothing(spark):
    books = spark.createDataFrame(
        [("b1", "T", {"a": "Old", "b": "Same", "c": None}), ("b2", None, {}), ("b3", "U", None), ("b4", "V", {"x": "Unknown"})],
        "book_id string, title string, authors map<string,string>",
    )
    names = spark.createDataFrame([("a", "New"), ("b", "Same"), ("c", "Found"), ("x", None)], "author_id string, name string")
    once = library.refreshed_credits(books, names)
    found = {r["book_id"]: (r["authors"], r["n_renamed"]) for r in once.collect()}
    assert found == {"b1": ({"a": "New", "b": "Same", "c": "Found"}, 2), "b2": ({}, 0), "b3": (None, 0), "b4": ({"x": "Unknown"}, 0)}
    again = library.refreshed_credits(once.drop("n_renamed"), names)
    assert {r["book_id"]: (r["authors"], r["n_renamed"]) for r in again.collect()} == {k: (v[0], 0) for k, v in found.items()}


@pytest.mark.parametrize("job, tables", [
    (hotels.hotel_history_job, ["hotel_history.versions", "hotel_history.rejected_writes"]),
    (library.book_credits_refresh_job, ["library_credits.books", "library_credits.rejected_author_changes"]),
])
def test_jobs_store_their_tables(spark, data_root, job, tables):
    found = job(spark, f"{data_root}/odd")
    assert spark.table(tables[0]).count() == found.count()
    assert spark.table(tables[1]).count() > 0
