"""Column functions: decoding, tokenizers, renderers, local times, nested values."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from kestrel.functions import (
    decode_string_array,
    delimiter_tokens,
    encode_records,
    format_postings,
    is_string_array,
    json_array,
    json_element,
    local_text_to_instant,
    local_year,
    map_has_value,
    pair_label,
    sorted_map,
    space_tokens,
    split_field,
    strip_one_cr,
    whitespace_tokens,
    word_tokens,
)


def one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


# Lines made up for the test; many are malformed on purpose (truncated, single-quoted, mixed types).
DECODE_CASES = [
    ('["a","b"]', ["a", "b"]),
    ('["a","b"]\r', ["a", "b"]),
    (' [ "a" ,\t"b" ] ', ["a", "b"]),
    ('["a","b","c"]', ["a", "b", "c"]),
    ('["\\u00f8","b\\"q\\\\"]', ["ø", 'b"q\\']),
    ('["a"]', None),
    ("", None),
    ("\r", None),
    ('["a",', None),
    ('{"a":1}', None),
    ("['a','b']", None),
    ('["a",1.50]', None),
    ('["a",null]', None),
    ('["a",["b"]]', None),
    ('["a",true]', None),
    ("[]", None),
    ('["a","b"]x', None),
    ('["a\tb","c"]', None),
    ('["a\\x","b"]', None),
]


@pytest.mark.parametrize("line,expected", DECODE_CASES)
def test_decode_string_array(spark, line, expected):
    row = one_col(spark, [line]).select(
        is_string_array(strip_one_cr("s")).alias("ok"), decode_string_array(strip_one_cr("s")).alias("f")
    ).first()
    assert row.ok == (expected is not None)
    assert row.f == expected


def test_decode_keeps_number_text_of_strings(spark):
    row = one_col(spark, ['["order","144659.20","0.50"]']).select(decode_string_array("s").alias("f")).first()
    assert row.f == ["order", "144659.20", "0.50"]


def test_strip_one_cr_removes_only_one(spark):
    row = one_col(spark, ["a\r\r"]).select(strip_one_cr("s").alias("x")).first()
    assert row.x == "a\r"


# Input, then whitespace, space, delimiter and word tokens.
TOKEN_CASES = [
    ("", [], [""], [""], []),
    ("  ", [], [], ["", "", ""], []),
    (" a  b ", ["a", "b"], ["", "a", "", "b"], ["", "a", "", "b", ""], ["a", "b"]),
    ("Red red, café", ["Red", "red,", "café"], ["Red", "red,", "café"], ["Red", "red", "", "café"], ["red"]),
    ("a\tb\u000bc", ["a", "b\u000bc"], ["a\tb\u000bc"], ["a", "b", "c"], ["a"]),
    ("x_1 Y2\nz", ["x_1", "Y2", "z"], ["x_1", "Y2\nz"], ["x_1", "Y2", "z"], ["x_1", "y2", "z"]),
    ("it's \"q\"", ["it's", '"q"'], ["it's", '"q"'], ["it", "s", "", "q", ""], []),
    ("a ", ["a"], ["a"], ["a", ""], ["a"]),
]


@pytest.mark.parametrize("text,ws,sp,de,wo", TOKEN_CASES)
def test_tokenizers(spark, text, ws, sp, de, wo):
    row = one_col(spark, [text]).select(
        whitespace_tokens("s").alias("ws"),
        space_tokens("s").alias("sp"),
        delimiter_tokens("s").alias("de"),
        word_tokens("s").alias("wo"),
    ).first()
    assert (row.ws, row.sp, row.de, row.wo) == (ws, sp, de, wo)


def test_split_field_keeps_empty_pieces(spark):
    df = one_col(spark, ['["a", "b"]', '["a","b"]', "x"])
    got = [r.p for r in df.select(F.struct(split_field("s", '[",]', 1), split_field("s", '[",]', 4)).alias("p")).collect()]
    assert [tuple(p) for p in got] == [("a", "b"), ("a", "b"), (None, None)]


def test_json_element_by_path(spark):
    # made-up lines; those that give two nulls are malformed on purpose
    cases = {
        '["a",17]': ("a", "17"),
        '["a",null]': ("a", None),
        '["a",["x"]]': ("a", '["x"]'),
        "['a','b']": (None, None),
        '{"0":"a"}': (None, None),
        '["a"]': ("a", None),
        '["a","b"]x': (None, None),
        '["a","b"] ["c"]': (None, None),
        '["a","b"],["c"]': (None, None),
        '["a","b"]]': (None, None),
        '["a","b"]}': (None, None),
        "": (None, None),
        " [1.50, 1e2] ": ("1.50", "1e2"),
        '[[7,"8"],-0.10]': ('[7,"8"]', "-0.10"),
        '["1.50 \\" 2","x 3"]': ('1.50 " 2', "x 3"),
        '[[1.50,"a 2.0"],{"k": 1.0, "5": [-0e0]}]': ('[1.50,"a 2.0"]', '{"5":[-0e0],"k":1.0}'),
        "[01,2]": (None, None),
        "[1.,2]": (None, None),
        "[12345678901234567890123456789012345678901234567890,true]": (
            "12345678901234567890123456789012345678901234567890", "true",
        ),
    }
    df = one_col(spark, list(cases)).withColumn("a", json_array("s"))
    rows = df.select("s", json_element("a", 0).alias("x"), json_element("a", 1).alias("y")).collect()
    assert {r.s: (r.x, r.y) for r in rows} == cases


def test_renderers(spark):
    df = spark.createDataFrame([("a", "b", ["d1", "d2"], ["p", 'q"'], ["c"])], "a string, b string, docs array<string>, p array<string>, c array<string>")
    row = df.select(
        pair_label("a", "b").alias("u"),
        pair_label("a", "b", " ").alias("d"),
        format_postings("docs", "trailing").alias("t"),
        format_postings("docs", "plain").alias("pl"),
        format_postings("docs", "bracketed").alias("br"),
        encode_records("p", "c").alias("two"),
        encode_records("p", "c", flat=True).alias("flat"),
    ).first()
    assert row.u == "a - b" and row.d == "a b"
    assert (row.t, row.pl, row.br) == ("d1, d2, ", "d1, d2", "[d1, d2]")
    assert row.two == '["p","q\\""]["c"]'
    assert row.flat == '["p","q\\"","c"]'


TIME_CASES = [
    ("2000-01-01", dt.datetime(1999, 12, 31, 21, 0), 2000),
    ("2000-01-01 00:00:00", dt.datetime(1999, 12, 31, 21, 0), 2000),
    ("2000-01-01 00:00:00+0000", dt.datetime(2000, 1, 1, 0, 0), 2000),
    ("1963-04-27 05:00:00+0100", dt.datetime(1963, 4, 27, 4, 0), 1963),
    ("1999-12-31 22:30:00+0000", dt.datetime(1999, 12, 31, 22, 30), 2000),
    ("2022-02-30", None, None),
    ("2022/05/23", None, None),
    ("unknown", None, None),
    ("2000-1-01", None, None),
    (None, None, None),
]


@pytest.mark.parametrize("text,instant,year", TIME_CASES)
def test_local_text_to_instant(spark, text, instant, year):
    df = one_col(spark, [text]).select(local_text_to_instant("s").alias("ts"))
    row = df.select("ts", local_year("ts").alias("y")).first()
    assert row.ts == instant
    assert row.y == year


def test_local_times_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = one_col(spark, ["2000-01-01"]).select(
            F.unix_seconds(local_text_to_instant("s")).alias("secs"), local_year(local_text_to_instant("s")).alias("y")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.secs == 946674000 and row.y == 2000


def test_map_helpers(spark):
    df = spark.createDataFrame(
        [({"street": "Varnholm", "city": "X"},), ({"city": "Varnholm "},), ({"Varnholm": "y"},), (None,)],
        "m map<string,string>",
    )
    assert [r.h for r in df.select(map_has_value("m", "Varnholm").alias("h")).collect()] == [True, False, False, False]
    row = df.select(F.map_keys(sorted_map("m")).alias("k")).first()
    assert row.k == ["city", "street"]


def test_validity_handles_long_lines(spark):
    # made-up long lines: many escapes in one string, and many elements
    many_escapes = '["doc", "' + "\\u043b" * 50_000 + '"]'
    many_elements = json.dumps(["x"] * 50_000)
    rows = one_col(spark, [many_escapes, many_elements]).select(decode_string_array("s").alias("f")).collect()
    assert len(rows[0].f[1]) == 50_000 and len(rows[1].f) == 50_000


def test_decode_lines_can_fail_on_bad_input(spark):
    from kestrel.sources import decode_lines

    good = spark.createDataFrame([('["a","b"]\r',)], "line string")
    assert decode_lines(good, on_error="fail").first().fields == ["a", "b"]
    # a deliberately truncated line, made up for the test
    bad = spark.createDataFrame([('["a","b"]',), ('["a",',)], "line string")
    with pytest.raises(Exception, match="invalid line"):
        decode_lines(bad, on_error="fail").collect()
    with pytest.raises(ValueError):
        decode_lines(good, on_error="ignore")
