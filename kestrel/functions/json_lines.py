"""Decoding of raw lines that hold one JSON array of strings.

A line is *valid* when, after removing one trailing CR, it is a JSON array
(white space around it allowed) of at least two elements, all of them strings.
Validity is decided by one regular expression written as an unrolled loop with
possessive quantifiers, so it never backtracks and runs in linear time on long
lines. Decoding then uses ``from_json`` with an ``array<string>`` schema: on a
line the pattern accepts, every element is a JSON string, so ``from_json`` can
neither coerce numbers nor turn nested arrays into text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space: space, tab, LF and CR.
_WS = r"[ \t\n\r]*+"
# A JSON string: no raw quote, backslash or control character; escapes are
# \" \\ \/ \b \f \n \r \t or \uXXXX.
_STRING = r'"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+"'

STRING_ARRAY_PATTERN = (
    r"\A" + _WS + r"\[" + _WS + _STRING
    + "(?:" + _WS + "," + _WS + _STRING + r")++"
    + _WS + r"\]" + _WS + r"\z"
)

# Stands before numbers that are kept as text; Unicode has set this code point aside for such use within a program.
_MARK = "\ufdd0"
# The next number outside of strings (group 2) and what stands before it (group 1).
_NEXT_NUMBER = (
    r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![0-9.eE+-])"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(line) -> Column:
    """The line without one trailing CR (lines of CRLF files keep it)."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def is_string_array(text) -> Column:
    """True when ``text`` is a JSON array of at least two strings."""
    return F.coalesce(_col(text).rlike(STRING_ARRAY_PATTERN), F.lit(False))


def decode_string_array(text) -> Column:
    """The decoded ``array<string>`` of a valid line, null for any other line."""
    c = _col(text)
    return F.when(is_string_array(c), F.from_json(c, "array<string>"))


def json_array(text) -> Column:
    """The text parsed as a VARIANT when it is one JSON array and nothing else, else null.

    Its numbers, at any depth, are kept as written: as marked strings, which ``json_element``
    turns back. The parser stops at the end of the first value and ignores what follows. A line
    with more after its array breaks at least one of two wrappings, in brackets or in braces.
    """
    c = F.regexp_replace(_col(text), _NEXT_NUMBER, f'$1"{_MARK}$2"')
    in_list = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"z":'), c, F.lit("}")))
    value = F.try_variant_get(in_list, "$[0]", "variant")
    is_array = in_object.isNotNull() & F.schema_of_variant(value).startswith("ARRAY")
    return F.when(F.coalesce(is_array, F.lit(False)), value)


def json_element(array_variant, i: int) -> Column:
    """Element ``i`` by JSON path of an array parsed by ``json_array``.

    A string element gives its decoded value, a number its text as written (``1.50``), an array
    or object compact JSON text with its numbers as written; a missing element, JSON null or a
    non-array gives null.
    """
    element = F.try_variant_get(array_variant, f"$[{int(i)}]", "string")
    return F.regexp_replace(element, f'"?{_MARK}([0-9.eE+-]++)"?', "$1")
