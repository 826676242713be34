"""Word counts, indexes, sketches and top-k."""

from __future__ import annotations

from collections import Counter

from kestrel.functions import space_tokens, whitespace_tokens, word_tokens
from kestrel.operators import text as T
from kestrel.operators.sketches import approx_distinct, heavy_hitters
from kestrel.plans import text as TP


def docs(spark):
    return spark.createDataFrame([("d1", "Red red red,"), ("d2", "red")], "doc string, text string")


def test_occurrence_index(spark):
    got = {r.word: r.docs for r in T.inverted_index(docs(spark), "doc", "text", word_tokens).collect()}
    assert got == {"red": ["d1", "d1", "d2"]}


def test_distinct_index_keeps_case_and_punctuation(spark):
    got = {r.word: r.docs for r in T.inverted_index(docs(spark), "doc", "text", space_tokens, distinct=True).collect()}
    assert got == {"Red": ["d1"], "red": ["d1", "d2"], "red,": ["d1"]}


def test_word_count_and_frequency(spark):
    lines = spark.createDataFrame([("hello bingo",), ("hello  hello",), ("",)], "s string")
    ws = dict(T.word_count(lines, "s", whitespace_tokens).collect())
    sp = dict(T.word_count(lines, "s", space_tokens).collect())
    assert ws == {"hello": 3, "bingo": 1}
    assert sp == {"hello": 3, "bingo": 1, "": 2}
    long = T.posting_counts(docs(spark), "doc", "text", word_tokens)
    assert [tuple(r) for r in T.document_frequency(long).collect()] == [("red", 2, 3)]


def test_top_words_ties_by_word(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "word string, n long")
    got = [tuple(r) for r in T.top_words(counts, 3).collect()]
    assert got == [(1, "c", 5), (2, "a", 2), (3, "b", 2)]


def test_heavy_hitters_threshold_is_exact(spark):
    # 'a' is exactly 1% of 1000 tokens and must be kept; 'b' is 0.9% and must not
    items = spark.createDataFrame([("a",)] * 10 + [("b",)] * 9 + [(f"w{i}",) for i in range(981)], "w string")
    got = dict(heavy_hitters(items, "w", 0.01).collect())
    assert set(got) == {"a"} and abs(got["a"] - 0.01) < 1e-12


def test_approx_distinct_within_error(spark, sf01):
    lines = TP.text_lines(spark, sf01)
    tokens = lines.selectExpr("source_file", "explode(regexp_extract_all(s, '[^ \\t\\n\\r\\f]+', 0)) AS w")
    exact = {r[0]: r[1] for r in tokens.distinct().groupBy("source_file").count().collect()}
    est = dict(approx_distinct(tokens, "w", lg_k=14, by=["source_file"]).collect())
    assert est.keys() == exact.keys()
    for f, n in exact.items():
        assert abs(est[f] - n) <= 0.05 * n


def test_distinct_vertices_within_two_percent(spark, sf01):
    from kestrel.plans import links

    edges = links.decode_link_lines(spark, sf01).where("valid")
    exact = edges.selectExpr("explode(array(src, dst)) AS v").distinct().count()
    est = links.distinct_vertices_approx(spark, sf01).first().n_est
    assert abs(est - exact) <= 0.02 * exact


def test_heavy_hitter_words_meet_bounds(spark, sf01):
    lines = TP.text_lines(spark, sf01)
    toks = Counter(w for r in lines.select(whitespace_tokens("s").alias("t")).collect() for w in r.t)
    total = sum(toks.values())
    got = dict(TP.heavy_hitter_words(spark, sf01).collect())
    assert {w for w, n in toks.items() if n / total >= 0.01} <= set(got)
    assert all(toks[w] / total >= 0.009 and abs(s - toks[w] / total) <= 0.001 for w, s in got.items())


def test_distinct_words_per_file_counts_empty_files_as_zero(spark):
    lines = spark.createDataFrame([("f1", "a b a"), ("f2", "   "), ("f2", "")], "source_file string, s string")
    words = lines.selectExpr("source_file", "explode_outer(regexp_extract_all(s, '[^ \\t\\n\\r\\f]+', 0)) AS w")
    assert dict(approx_distinct(words, "w", by=["source_file"]).collect()) == {"f1": 2, "f2": 0}
