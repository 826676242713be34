"""Shared pieces of the DuckDB reference SQL: line validity and decoding.

The reference SQL states each job's result independently of the Spark code, so
that tests can compare the two. It runs on DuckDB over the raw tables
registered as views under their own names. RE2 has no possessive quantifiers,
so the validity pattern here is the plain form of the one used in Spark; RE2
runs in linear time without them.
"""

_WS = r"[ \t\n\r]*"
_STRING = r'"[^"\\\x00-\x1f]*(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*)*"'
VALID_ARRAY_RE2 = r"\A" + _WS + r"\[" + _WS + _STRING + "(?:" + _WS + "," + _WS + _STRING + ")+" + _WS + r"\]" + _WS + r"\z"


def lines_cte(table: str, name: str = "v") -> str:
    """``name(line_id, source_file, line, s, valid)`` where ``s`` lacks one trailing CR."""
    return (
        f"{name} AS (\n"
        f"  SELECT line_id, source_file, line, s, regexp_full_match(s, '{VALID_ARRAY_RE2}') AS valid\n"
        f"  FROM (SELECT line_id, source_file, line, regexp_replace(line, '\\r$', '') AS s FROM {table})\n"
        f")"
    )


def edges_cte(name: str = "e") -> str:
    """``v`` over link_lines and ``name(line_id, src, dst)`` of its valid lines."""
    return (
        lines_cte("link_lines")
        + f",\n{name} AS (SELECT line_id, json_extract_string(js, '$[0]') AS src,"
        + " json_extract_string(js, '$[1]') AS dst FROM (SELECT line_id, CASE WHEN valid THEN s END AS js"
        + " FROM v WHERE valid))"
    )


def records_cte(name: str = "r") -> str:
    """``v`` over record_lines and ``name(line_id, fields, tag, key)`` of its valid lines."""
    return (
        lines_cte("record_lines")
        + f",\n{name} AS (SELECT line_id, fields, fields[1] AS tag, fields[2] AS key FROM"
        + " (SELECT line_id, CAST(json(CASE WHEN valid THEN s END) AS VARCHAR[]) AS fields FROM v WHERE valid))"
    )


def docs_cte(name: str = "d") -> str:
    """``v`` over doc_lines and ``name(line_id, doc, text)`` of its valid lines."""
    return (
        lines_cte("doc_lines")
        + f",\n{name} AS (SELECT line_id, json_extract_string(js, '$[0]') AS doc,"
        + " json_extract_string(js, '$[1]') AS text FROM (SELECT line_id, CASE WHEN valid THEN s END AS js"
        + " FROM v WHERE valid))"
    )


def text_cte(name: str = "t") -> str:
    """``name(line_id, source_file, s)`` over text_lines, one trailing CR removed."""
    return f"{name} AS (SELECT line_id, source_file, regexp_replace(line, '\\r$', '') AS s FROM text_lines)"


WS_TOKENS = r"regexp_extract_all({x}, '[^ \t\n\r\f]+')"
SPACE_TOKENS = (
    "CASE WHEN {x} = '' THEN [''] WHEN rtrim({x}, ' ') = '' THEN []::VARCHAR[]"
    " ELSE string_split(rtrim({x}, ' '), ' ') END"
)
DELIM_TOKENS = r"""regexp_split_to_array({x}, '[ \t\n\x0b\f\r,"'']')"""
WORD_TOKENS = (
    r"list_filter(regexp_extract_all(lower({x}), '[^ \t\n\r\f]+'), lambda w: regexp_full_match(w, '[a-z0-9_]+'))"
)


def tokens(rule: str, x: str) -> str:
    return rule.replace("{x}", x)
