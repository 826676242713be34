"""Streaming jobs on small landed files, with a restart between landings."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from collections import Counter

import pytest

from kestrel.streaming import catalog, links, sources, text

LINE_SCHEMA = "line_id bigint, source_file string, line string"


def folders(scratch):
    base = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    return os.path.join(base, "landing"), os.path.join(base, "out"), os.path.join(base, "ckpt")


def land(spark, rows, schema, landing):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def link_rows(pairs, start):
    out = []
    for i, p in enumerate(pairs):
        line = p if isinstance(p, str) else json.dumps(list(p))
        out.append((start + i, "links/a.json", line + "\r"))
    return out


def test_one_way_links_follow_later_lines(spark, scratch):
    # made-up link lines, one of them deliberately not JSON
    landing, out, ckpt = folders(scratch)
    land(spark, link_rows([("a", "b"), ("c", "d"), ("c", "d"), "not json"], 0), LINE_SCHEMA, landing)
    first = links.reciprocity_stream(spark, landing, out, ckpt, "one_way")
    assert Counter(map(tuple, first.collect())) == Counter({("a", "b"): 1, ("c", "d"): 2})
    # after the restart, b -> a makes a -> b two-way and x -> x is never one-way
    land(spark, link_rows([("b", "a"), ("x", "x")], 10), LINE_SCHEMA, landing)
    second = links.reciprocity_stream(spark, landing, out, ckpt, "one_way")
    assert Counter(map(tuple, second.collect())) == Counter({("c", "d"): 2})
    rejected = spark.read.parquet(os.path.join(out, "rejected")).collect()
    assert [r.line for r in rejected] == ["not json\r"]


def test_lone_pairs_disappear_on_a_second_line(spark, scratch):
    landing, out, ckpt = folders(scratch)
    land(spark, link_rows([("b", "a"), ("x", "x")], 0), LINE_SCHEMA, landing)
    assert {tuple(r) for r in links.reciprocity_stream(spark, landing, out, ckpt, "lone").collect()} == {("a", "b"), ("x", "x")}
    land(spark, link_rows([("a", "b")], 5), LINE_SCHEMA, landing)
    assert {tuple(r) for r in links.reciprocity_stream(spark, landing, out, ckpt, "lone").collect()} == {("x", "x")}


def test_word_counts_neither_lose_nor_repeat(spark, scratch):
    landing, out, ckpt = folders(scratch)
    land(spark, [(0, "f", "a b"), (1, "f", "")], LINE_SCHEMA, landing)
    text.word_count_stream(spark, landing, out, ckpt)
    land(spark, [(2, "f", "a  a\r")], LINE_SCHEMA, landing)
    got = dict(text.word_count_stream(spark, landing, out, ckpt).collect())
    assert got == {"a": 3, "b": 1, "": 2}
    again = dict(text.word_count_stream(spark, landing, out, ckpt).collect())
    assert again == got


@pytest.mark.parametrize("size, batches", [(None, 1), (1, 5)])
def test_micro_batches_take_files_by_their_size(spark, scratch, monkeypatch, size, batches):
    if size:
        monkeypatch.setattr(sources, "BATCH_BYTES", size)
    landing, out, ckpt = folders(scratch)
    for k in range(5):
        land(spark, [(k, "f", "a b")], LINE_SCHEMA, landing)
    assert dict(text.word_count_stream(spark, landing, out, ckpt).collect()) == {"a": 5, "b": 5}
    commits = os.listdir(os.path.join(ckpt, "progress", "commits"))
    assert len([name for name in commits if name.isdigit()]) == batches


def written_bytes(folder):
    return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet"))


def test_word_index_stream(spark, scratch):
    landing, out, ckpt = folders(scratch)
    land(spark, [(0, "t", json.dumps(["d2", "red x"])), (1, "t", '["d9"]')], LINE_SCHEMA, landing)
    text.word_index_stream(spark, landing, out, ckpt)
    land(spark, [(2, "t", json.dumps(["d1", "red"]))], LINE_SCHEMA, landing)
    got = {r.word: r.docs for r in text.word_index_stream(spark, landing, out, ckpt).collect()}
    assert got == {"red": ["d1", "d2"], "x": ["d2"]}


def rec(i, *fields):
    return (i, "r", json.dumps(list(fields)))


HOTEL_SCHEMA = "write_id bigint, hotel_id bigint, name string, address map<string,string>, rooms array<map<string,string>>, written_at timestamp"


def test_hotel_upserts_ignore_late_and_redelivered_writes(spark, scratch):
    landing, out, ckpt = folders(scratch)
    t = dt.datetime(2026, 3, 1)
    land(spark, [(1, 7, "Old", {"city": "A"}, [], t), (2, None, "Keyless", None, None, t)], HOTEL_SCHEMA, landing)
    catalog.hotel_writes_stream(spark, landing, HOTEL_SCHEMA, out, ckpt)
    late = (3, 7, "Late", {"city": "B"}, None, t - dt.timedelta(days=5))
    newer = (4, 7, None, {"city": "C"}, [{"num": "1"}], t + dt.timedelta(days=1))
    land(spark, [late, newer, newer], HOTEL_SCHEMA, landing)
    rows = catalog.hotel_writes_stream(spark, landing, HOTEL_SCHEMA, out, ckpt).collect()
    assert [(r.hotel_id, r.name, r.address, [dict(x) for x in r.rooms]) for r in rows] == [(7, None, {"city": "C"}, [{"num": "1"}])]
    assert spark.read.parquet(os.path.join(out, "rejected")).count() == 1


CHANGE_SCHEMA = "change_id bigint, author_id string, name string, changed_at timestamp"


def test_author_changes_patch_the_starting_table(spark, scratch):
    landing, out, ckpt = folders(scratch)
    t = dt.datetime(2026, 2, 1)
    authors = spark.createDataFrame([("a1", "Ann"), ("a2", "Bo")], "author_id string, name string")
    land(spark, [(1, "a1", None, t), (2, "a3", "New", t)], CHANGE_SCHEMA, landing)
    catalog.author_changes_stream(spark, authors, landing, CHANGE_SCHEMA, out, ckpt)
    land(spark, [(3, "a1", "Older", t - dt.timedelta(days=1)), (4, None, "x", t)], CHANGE_SCHEMA, landing)
    got = dict(catalog.author_changes_stream(spark, authors, landing, CHANGE_SCHEMA, out, ckpt).collect())
    assert got == {"a1": None, "a2": "Bo", "a3": "New"}
