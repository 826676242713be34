"""Laws between jobs, and row order where order is part of the result."""

from __future__ import annotations

from pyspark.sql import functions as F

from kestrel.plans import library, links, text


def utf8(s):
    return s.encode("utf-8")


def test_posting_lengths_equal_word_tokens(spark, sf01):
    postings = text.word_index_occurrences(spark, sf01).agg(F.sum(F.size("docs"))).first()[0]
    assert postings == text.document_word_tokens(spark, sf01).count()


def test_document_frequency_law(spark, sf01):
    assert text.word_document_frequency(spark, sf01).where("n_docs > n_occurrences").count() == 0


def test_one_way_by_source_sums_to_one_way(spark, sf01):
    total = links.one_way_links_by_source(spark, sf01).agg(F.sum("n")).first()[0]
    assert total == links.one_way_links(spark, sf01).count()


def test_summary_law(spark, sf01):
    r = links.link_reciprocity_summary(spark, sf01).first()
    assert r.n_valid == r.n_self + r.n_returned + r.n_one_way
    assert r.n_lines == r.n_valid + r.n_invalid


def test_delimited_counts_come_back_in_byte_order(spark, sf01):
    for job in (text.word_counts_delimited, text.word_count_table_job):
        words = [r.word for r in job(spark, sf01).collect()]
        assert words == sorted(words, key=utf8)


def test_top_words_order(spark, sf01):
    rows = text.top_words(spark, sf01).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r.n, utf8(r.word)) for r in rows]
    assert keys == sorted(keys)


def test_book_positions_follow_publication(spark, sf01):
    rows = library.books_of_author_ordered(spark, sf01).orderBy("pos").collect()
    # published ascending with nulls last, then book id
    keys = [(r.published is None, r.published or 0, utf8(r.book_id)) for r in rows]
    assert keys == sorted(keys)
    year = library.books_of_year_ordered(spark, sf01).orderBy("pos").collect()
    assert [r.pos for r in year] == list(range(1, len(year) + 1))
    assert [(r.published, r.book_id) for r in year] == sorted((r.published, r.book_id) for r in year)


def test_sorted_job_positions_follow_names(spark, sf01, scratch):
    import os
    import tempfile

    out = os.path.join(tempfile.mkdtemp(prefix="law-", dir=scratch), "sorted")
    rows = links.one_way_links_sorted_job(spark, sf01, out=out).orderBy("pos").collect()
    one_way = sorted(((s, d) for s, d in links.one_way_links(spark, sf01).collect()), key=lambda p: (utf8(p[0]), utf8(p[1])))
    assert [r.line for r in rows] == [f"({s},{d})" for s, d in one_way]
