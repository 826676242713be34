"""Texts one typing error apart, against a comparison of all pairs."""

from __future__ import annotations

from itertools import combinations

from kestrel.operators.similar import one_edit_pairs
from kestrel.plans.library import duplicate_books


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    cut = len(b) - len(a)
    return a != b and cut <= 1 and any(a[:i] == b[:i] and a[i + 1 - cut:] == b[i + 1:] for i in range(len(b)))


def test_pairs_equal_a_comparison_of_all(spark):
    texts = ["", "a", "b", "ab", "ba", "aab", "aaab", "abc", "bcd", "a\U0001f600c", "a c", "ac", "x" * 3000, "x" * 2999 + "y", "x" * 3001]
    rows = [(g, t) for g in ("g", "h") for t in texts]
    got = one_edit_pairs(spark.createDataFrame(rows, "g string, t string"), "g", "t").collect()
    want = sorted((g, *sorted(p)) for g in ("g", "h") for p in combinations(texts, 2) if one_edit(*p))
    assert sorted((r.g, *sorted((r.text_a, r.text_b))) for r in got) == want


def test_books_catalogued_twice(spark, scratch):
    # made-up books
    books = [
        ("b1", " The Sea ", {"u": "U", "v": "V"}), ("b2", "the sea", {"v": "V", "u": None}), ("b3", "The Seas", {"u": "U"}),
        ("b4", "The Sea", {"w": "W"}), ("b5", "The Sea", {}), ("b6", "The Sea", None), ("b7", None, {"u": "U"}), ("b8", "  ", {"u": "U"}),
        ("b9", " ", {"u": "U"}), ("b0", "The Tea", {"u": "U"}),
    ]
    schema = "write_id long, book_id string, title string, authors map<string,string>, published string, written_at timestamp"
    rows = spark.createDataFrame([(i, *b, None, None) for i, b in enumerate(books)], schema)
    folder = f"{scratch}/books_catalogued_twice"
    rows.selectExpr("* except (written_at)", "timestamp '2024-01-01' as written_at").write.parquet(f"{folder}/book_writes.parquet")
    got = {(r.book_a, r.book_b): (r.title_a, r.title_b, r.distance) for r in duplicate_books(spark, folder).collect()}
    assert got == {
        ("b1", "b2"): (" The Sea ", "the sea", 0), ("b1", "b3"): (" The Sea ", "The Seas", 1), ("b2", "b3"): ("the sea", "The Seas", 1),
        ("b0", "b1"): ("The Tea", " The Sea ", 1), ("b0", "b2"): ("The Tea", "the sea", 1),
    }
