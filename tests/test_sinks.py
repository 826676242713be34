"""Text writers and catalog tables: exact lines back, no overwrites, run stamps."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import pytest

from kestrel.sinks import create_table, load_lines_table, materialize, overwrite_table
from kestrel.sinks.text import run_stamped_path, write_arrays, write_lines, write_pairs
from kestrel.sources import read_lines


def fresh(scratch):
    return tempfile.mkdtemp(prefix="sink-", dir=scratch)


def test_pair_styles_round_trip(spark, scratch):
    df = spark.createDataFrame([("a, b", 1), ("(x)", 22)], "k string, v long")
    want = {
        "tab": {"a, b\t1", "(x)\t22"},
        "tuple": {"(a, b,1)", "((x),22)"},
        "colon": {"a, b: 1", "(x): 22"},
    }
    for style, lines in want.items():
        path = write_pairs(df, os.path.join(fresh(scratch), "out"), "k", "v", style=style)
        assert {r.line for r in read_lines(spark, path).collect()} == lines


def test_json_arrays_and_no_overwrite(spark, scratch):
    df = spark.createDataFrame([(["a", 'b"'],)], "f array<string>")
    path = write_arrays(df, "f", os.path.join(fresh(scratch), "out"))
    assert [r.line for r in read_lines(spark, path).collect()] == ['["a","b\\""]']
    with pytest.raises(Exception):
        write_lines(df.selectExpr("to_json(f) AS line"), path)


def test_run_stamp_format(spark, scratch):
    at = dt.datetime(2027, 1, 9, 15, 4, 5, tzinfo=dt.timezone.utc)
    assert run_stamped_path("/x/OUT", at) == "/x/OUT_2027-01-09.15-04-05"
    assert re.fullmatch(r".*/OUT_\d{4}-\d{2}-\d{2}\.\d{2}-\d{2}-\d{2}", run_stamped_path("/x/OUT"))
    df = spark.createDataFrame([("l",)], "line string")
    target = write_lines(df, os.path.join(fresh(scratch), "OUT"), run_at=at)
    assert target.endswith("OUT_2027-01-09.15-04-05") and os.path.isdir(target)


def test_crlf_and_missing_final_newline(spark, scratch):
    folder = fresh(scratch)
    with open(os.path.join(folder, "a.txt"), "wb") as f:
        f.write(b"x\r\ny\r\nz")
    assert sorted(r.line for r in read_lines(spark, folder).collect()) == ["x", "y", "z"]


def test_catalog_tables(spark):
    lines = spark.createDataFrame([("one",), ("two",)], "line string")
    assert load_lines_table(lines, "sinktest.lines").count() == 2
    assert load_lines_table(lines.limit(1), "sinktest.lines").count() == 1
    edges = spark.createDataFrame([("a", "b")], "src string, dst string")
    assert materialize(edges, "sinktest.edges").count() == 1
    with pytest.raises(Exception):
        materialize(edges, "sinktest.edges")
    overwrite_table(edges, "sinktest.edges")
    t = create_table(
        spark, "sinktest.hotels", "id int, address map<string,string>, rooms array<map<string,string>>",
        spark.createDataFrame([(1, {"city": "c"}, [{"num": "1"}, {"num": "2"}])], "id long, address map<string,string>, rooms array<map<string,string>>"),
    )
    row = t.first()
    assert row.id == 1 and row.address == {"city": "c"} and [r["num"] for r in row.rooms] == ["1", "2"]
    assert dict((f.name, f.dataType.simpleString()) for f in t.schema)["id"] == "int"


def test_line_files_keep_carriage_returns(spark, scratch):
    from kestrel.sources import read_line_files

    folder = fresh(scratch)
    with open(os.path.join(folder, "a.json"), "wb") as f:
        f.write(b'["a","b"]\r\n["c","d"]\r\nlast')
    rows = sorted((r.line_id, r.line, r.source_file.endswith("a.json")) for r in read_line_files(spark, folder).collect())
    assert [(line, ok) for _, line, ok in rows] == [('["a","b"]\r', True), ('["c","d"]\r', True), ("last", True)]


def test_load_text_files_replaces_the_table(spark, scratch):
    from kestrel.sinks import load_text_files

    folder = fresh(scratch)
    with open(os.path.join(folder, "words.txt"), "w") as f:
        f.write("hello bingo\nhello\n")
    assert sorted(r.line for r in load_text_files(spark, folder, "sinktest.words").collect()) == ["hello", "hello bingo"]
    assert os.path.exists(os.path.join(folder, "words.txt"))
