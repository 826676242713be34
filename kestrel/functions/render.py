"""Renderers for the text forms of results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _str(c) -> Column:
    return _col(c).cast("string")


def pair_label(a, b, sep: str = " - ") -> Column:
    """``a<sep>b``: an unordered pair rendered ``a - b`` or a directed one ``a b``."""
    return F.concat(_str(a), F.lit(sep), _str(b))


def tab_line(key, value) -> Column:
    """``key<TAB>value``."""
    return F.concat(_str(key), F.lit("\t"), _str(value))


def tuple_line(key, value) -> Column:
    """``(key,value)``, unescaped."""
    return F.concat(F.lit("("), _str(key), F.lit(","), _str(value), F.lit(")"))


def colon_line(key, value) -> Column:
    """``key: value``."""
    return F.concat(_str(key), F.lit(": "), _str(value))


def format_postings(docs, style: str = "plain") -> Column:
    """Render a list of names.

    ``trailing`` gives ``a, b, `` (every name followed by ``, ``), ``plain``
    gives ``a, b`` and ``bracketed`` gives ``[a, b]``.
    """
    c = _col(docs)
    if style == "trailing":
        return F.array_join(F.transform(c, lambda d: F.concat(d, F.lit(", "))), "")
    joined = F.array_join(c, ", ")
    if style == "plain":
        return joined
    if style == "bracketed":
        return F.concat(F.lit("["), joined, F.lit("]"))
    raise ValueError(f"unknown postings style {style!r}")


def encode_records(parent, child, flat: bool = False) -> Column:
    """Two string arrays as JSON text: one merged array, or two arrays back to back.

    JSON text is compact (no spaces) and escapes only quote, backslash and
    control characters.
    """
    if flat:
        return F.to_json(F.concat(_col(parent), _col(child)))
    return F.concat(F.to_json(_col(parent)), F.to_json(_col(child)))


def concat_records(parent, child) -> Column:
    """Parent fields followed by child fields."""
    return F.concat(_col(parent), _col(child))
