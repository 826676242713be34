"""Random inputs checked against independent Python definitions."""

from __future__ import annotations

import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kestrel.functions import decode_string_array, delimiter_tokens, space_tokens, whitespace_tokens, word_tokens

SETTINGS = settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def py_valid_array(s: str):
    try:
        v = json.loads(s)
    except ValueError:
        return None
    if isinstance(v, list) and len(v) >= 2 and all(isinstance(x, str) for x in v):
        return v
    return None


def java_space_split(s: str) -> list[str]:
    # String.split(" "): split at every space, then drop trailing empty strings;
    # an input with no match returns the input itself.
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


# Made-up fragments that combine into valid and deliberately broken JSON lines.
json_pieces = st.sampled_from(['"a"', '"b c"', '"\\u00e9"', '"\\""', '"\\\\"', "1", "null", "[]", "{}", ",", " ", "[", "]", '"', "\\", "\t", "'x'", "true", '"\\n"'])
json_like = st.lists(json_pieces, max_size=9).map("".join)
arrays = st.lists(st.text(alphabet="ab \t,\"'\\é\n", max_size=5), min_size=0, max_size=4).map(
    lambda xs: json.dumps(xs, ensure_ascii=False)
)


@SETTINGS
@given(lines=st.lists(st.one_of(json_like, arrays), min_size=1, max_size=20))
def test_validity_matches_python_json(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "s string")
    got = [r.f for r in df.select(decode_string_array("s").alias("f")).collect()]
    assert got == [py_valid_array(x) for x in lines]


texts = st.text(alphabet="ab ,\t\n\r\f\u000b\"'_Z9é.", max_size=12)


@SETTINGS
@given(values=st.lists(texts, min_size=1, max_size=20))
def test_tokenizers_match_python_definitions(spark, values):
    df = spark.createDataFrame([(x,) for x in values], "s string")
    rows = df.select(
        whitespace_tokens("s").alias("w"), space_tokens("s").alias("sp"),
        delimiter_tokens("s").alias("d"), word_tokens("s").alias("wo"),
    ).collect()
    for text, r in zip(values, rows):
        ws = [t for t in re.split(r"[ \t\n\r\f]+", text) if t]
        assert r.w == ws
        assert r.sp == java_space_split(text)
        assert r.d == re.split(r"[ \t\n\x0b\f\r,\"']", text)
        assert r.wo == [t for t in (x.lower() for x in ws) if re.fullmatch(r"[a-z0-9_]+", t)]
