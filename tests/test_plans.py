"""Plan shape: built-in operators only, pushdown to the scan, no cartesian products."""

from __future__ import annotations

import pytest

from kestrel.plans import library, links, text
from kestrel.plans.registry import JOBS

LAZY = [
    "decode_link_lines", "mutual_links", "one_way_links", "links_minus_mutual", "lone_link_pairs",
    "surplus_links", "one_way_links_by_source", "distinct_vertices_approx", "link_reciprocity_summary",
    "decode_record_lines", "tagged_record_split", "order_line_pairs", "order_line_flat_pairs",
    "orphan_line_items", "duplicate_order_records", "decode_doc_lines", "text_line_tokens",
    "document_word_tokens", "word_counts_whitespace", "word_counts_space", "word_counts_delimited",
    "word_index_occurrences", "word_index_documents", "word_document_frequency", "top_words",
    "distinct_words_approx", "heavy_hitter_words", "raw_line_validation_report", "hotel_count",
    "hotels_by_address_value", "hotel_rooms_by_name", "hotel_rooms_flat", "hotels_by_city_room_totals",
    "book_by_id", "book_publication_instants", "books_by_authors", "books_by_author_published_key",
    "books_per_year_counts", "author_totals", "author_by_id", "author_by_name", "author_bibliography",
]

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_no_python_udf_or_cartesian_product(spark, sf001, name):
    text = plan(JOBS[name](spark, sf001))
    for banned in BANNED:
        assert banned not in text, f"{name} plan has {banned}"


def test_key_lookup_reaches_the_scan(spark, sf001):
    text = plan(library.book_by_id(spark, sf001))
    assert "PushedFilters: [IsNotNull(book_id), EqualTo(book_id,bk100000000)]" in text


def test_decoding_reads_only_needed_columns(spark, sf001):
    text = plan(links.one_way_links(spark, sf001))
    assert "ReadSchema: struct<line:string>" in text


def test_lines_are_decoded_once(spark, sf001):
    for query in (links.one_way_links, links.surplus_links, links.lone_link_pairs):
        text = plan(query(spark, sf001))
        assert text.count("from_json") == text.count("FileScan")


def test_reciprocity_is_one_shuffle(spark, sf001):
    text = plan(links.lone_link_pairs(spark, sf001))
    assert text.count("Exchange hashpartitioning") == 1


def test_year_table_is_partitioned(spark, sf001):
    table = library.books_by_years(spark, sf001, table="plantest.books_by_years")
    text = plan(table.where("year = 2000"))
    assert "PartitionFilters: [isnotnull(year" in text


def test_lines_are_not_shuffled_before_decoding(spark, sf001):
    for query in (links.one_way_links, text.word_counts_space):
        assert "RoundRobinPartitioning" not in plan(query(spark, sf001))


def test_author_lookup_reaches_the_scans(spark, sf001):
    assert plan(library.author_by_id(spark, sf001)).count("EqualTo(author_id,au0000000001)") == 2
