"""Small made-up documents with the oddities that real corpora have."""

from __future__ import annotations

DOCS = "doc_id long, text string, lang string, fingerprint string, kept int, score double"

# Invented for the tests: nulls in every column, empty and blank texts, repeated ids and rows,
# a long text, and extra columns that are named like results.
ODD = [
    (1, "the quick brown fox jumps over the lazy dog", "en", "x", 1, 0.5),
    (1, "the quick brown fox jumps over the lazy dog", "en", "x", 1, 0.5),
    (2, "the quick  brown fox jumps over the lazy dog", "en", None, None, None),
    (3, "", None, None, None, None),
    (4, None, None, None, None, None),
    (5, " \n\t ", "en", None, None, None),
    (None, "le vent souffle sur la plaine été", "fr", None, None, None),
    (None, None, None, None, None, None),
    (6, "123 456 !!", "de", None, None, None),
    (7, "word " * 30_000, "en", None, None, None),
    (8, "日本語のテキスト", None, None, None, None),
]


def odd(spark, rows=ODD):
    return spark.createDataFrame(rows, DOCS)
