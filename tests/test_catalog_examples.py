"""Worked examples of the hotel and library catalogs, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from kestrel.plans import hotels, library


def day(n: int) -> dt.datetime:
    return dt.datetime(2026, 1, n)


@pytest.fixture(scope="module")
def tables(spark, scratch) -> str:
    folder = tempfile.mkdtemp(prefix="catalog-", dir=scratch)
    rows = {
        "book_writes": (
            "write_id bigint, book_id string, title string, authors map<string,string>, published string, written_at timestamp",
            [
                (1, "b1", "One", {"a1": "Ann"}, "2000-01-01", day(5)),
                (2, "b2", "Two", {"a1": "Ann", "a2": "Bo"}, "2000-01-01", day(6)),
                (3, "b3", "Three", {"a2": "Bo"}, None, day(7)),
                (4, "b1", "One, late", {"a3": "Cy"}, "1990-01-01", day(1)),
            ],
        ),
        "authors": ("author_id string, name string", [("a1", "Ann"), ("a2", "Bo"), ("a3", "Cy")]),
        "author_changes": (
            "change_id bigint, author_id string, name string, changed_at timestamp",
            [(1, "a2", "Bob", day(1)), (2, None, "Nobody", day(2)), (3, "a4", "Dee", day(3))],
        ),
        "hotel_writes": (
            "write_id bigint, hotel_id bigint, name string, address map<string,string>,"
            " rooms array<map<string,string>>, written_at timestamp",
            [
                (1, 7, "Seven", {"city": "Varn"}, [{"num": "1", "square": "10"}, {"num": "2", "square": "20"}], day(2)),
                (2, 8, "Eight", {"city": "Varn"}, None, day(2)),
                (3, None, "No key", None, None, day(3)),
                (4, 9, "Nine", None, [{"num": "5", "square": "9"}], day(2)),
                (5, 7, "Seven, late", {"city": "Old"}, [], day(1)),
            ],
        ),
    }
    for name, (schema, data) in rows.items():
        spark.createDataFrame(data, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def found(df, *columns) -> set[tuple]:
    rows = [tuple(r) for r in df.select(*columns).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


AUTHORS = {("a1", "Ann", 2), ("a2", "Bob", 2), ("a3", "Cy", 0), ("a4", "Dee", 0)}


def test_author_bibliography(spark, tables):
    years = {"a1": (2000, 2000), "a2": (2000, 2000), "a3": (None, None), "a4": (None, None)}
    got = found(library.author_bibliography(spark, tables), "author_id", "name", "total_books", "first_year", "last_year")
    assert got == {(*author, *years[author[0]]) for author in AUTHORS}


def test_one_book_stays_per_author_and_instant(spark, tables):
    at = dt.datetime(1999, 12, 31, 21)  # midnight at UTC+03:00
    got = found(library.books_by_author_published_key(spark, tables), "author_id", "published", "book_id", "title")
    assert got == {("a1", at, "b2", "Two"), ("a2", at, "b2", "Two")}


def test_library_tables(spark, tables):
    library.library_catalog_job(spark, tables, database="example_library")
    table = lambda name: spark.table(f"example_library.{name}")
    assert found(table("books"), "book_id", "title") == {("b1", "One"), ("b2", "Two"), ("b3", "Three")}
    assert found(table("books_by_authors"), "author_id", "book_id") == {("a1", "b1"), ("a1", "b2"), ("a2", "b2"), ("a2", "b3")}
    assert found(table("books_by_years").where("year IS NOT NULL"), "year", "book_id") == {(2000, "b1"), (2000, "b2")}
    assert found(table("authors"), "author_id", "name", "total_books") == AUTHORS
    assert found(table("rejected_author_changes"), "change_id", "name") == {(2, "Nobody")}


def test_patched_authors_set_keyless_changes_aside(spark, tables):
    patched = library.authors_patched(spark, tables, "example_views.authors", "example_views.rejected")
    assert found(patched, "author_id", "name") == {author[:2] for author in AUTHORS}
    assert found(spark.table("example_views.rejected"), "change_id", "name") == {(2, "Nobody")}


def test_hotel_rooms_and_cities(spark, tables):
    assert found(hotels.hotel_rooms_flat(spark, tables), "hotel_id", "pos", "num", "square") == {
        (7, 1, "1", "10"), (7, 2, "2", "20"), (9, 1, "5", "9"),
    }
    assert found(hotels.hotels_by_city_room_totals(spark, tables), "city", "hotels", "rooms") == {("Varn", 2, 2), (None, 1, 1)}


def test_hotel_writes_without_a_key_are_set_aside(spark, tables):
    current = hotels.hotel_catalog_job(spark, tables, database="example_hotels")
    assert found(current, "hotel_id", "name") == {(7, "Seven"), (8, "Eight"), (9, "Nine")}
    assert found(spark.table("example_hotels.rejected_writes"), "write_id", "name") == {(3, "No key")}
