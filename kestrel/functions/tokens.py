"""Tokenizers. Each maps a string Column to an ``array<string>`` Column.

Four rules exist side by side because they give different answers on
padded, tabbed and punctuated text:

* ``whitespace_tokens`` -- non-empty runs between space, tab, LF, CR, FF.
* ``space_tokens`` -- split at every single space; trailing empty pieces are
  dropped, leading and inner ones kept; an all-space string has no tokens and
  the empty string has the one token ``''``.
* ``delimiter_tokens`` -- split at every white-space character, comma, double
  quote or apostrophe, keeping every empty piece.
* ``word_tokens`` -- lower-cased whitespace tokens made entirely of ASCII
  letters, digits and underscores; ``red,`` is dropped, not trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space, comma, double quote and apostrophe: the delimiter set of the
# SQL-table word count (white space here is space, tab, LF, VT, FF and CR).
DELIMITER_PATTERN = "[ \\t\\n\\x0B\\f\\r,\"']"

_WHITESPACE_RUN_TOKEN = r"[^ \t\n\r\f]+"
_WORD = r"\A[a-z0-9_]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(text) -> Column:
    return F.regexp_extract_all(_col(text), F.lit(_WHITESPACE_RUN_TOKEN), 0)


def space_tokens(text) -> Column:
    c = _col(text)
    trimmed = F.rtrim(c)
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def delimiter_tokens(text, pattern: str = DELIMITER_PATTERN) -> Column:
    return F.split(_col(text), pattern, -1)


def word_tokens(text) -> Column:
    return F.filter(whitespace_tokens(F.lower(_col(text))), lambda w: w.rlike(_WORD))


def neighbouring_words(text) -> Column:
    """``array<struct<first, second>>``: lower-case words that stand next to each other.

    A token that isn't a word, such as ``red,``, keeps its neighbours apart.
    """
    tokens = whitespace_tokens(F.lower(_col(text)))
    pairs = F.arrays_zip(tokens.alias("first"), F.slice(tokens, 2, F.size(tokens)).alias("second"))
    return F.filter(pairs, lambda p: p["first"].rlike(_WORD) & F.coalesce(p["second"].rlike(_WORD), F.lit(False)))


def split_field(text, pattern: str, i: int) -> Column:
    """Piece ``i`` (0-based) of a regex split keeping empty pieces; null if missing."""
    return F.get(F.split(_col(text), pattern, -1), int(i))
