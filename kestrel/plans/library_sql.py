"""DuckDB reference SQL for the library catalog (see ``kestrel.plans.library``)."""

_INSTANT = r"""CASE
  WHEN regexp_full_match({p}, '\d{4}-\d{2}-\d{2}')
    THEN try_strptime({p} || ' 00:00:00+0300', '%Y-%m-%d %H:%M:%S%z')
  WHEN regexp_full_match({p}, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    THEN try_strptime({p} || '+0300', '%Y-%m-%d %H:%M:%S%z')
  WHEN regexp_full_match({p}, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{4}')
    THEN try_strptime({p}, '%Y-%m-%d %H:%M:%S%z')
END"""

_YEAR = "CAST(year(({ts}) AT TIME ZONE 'UTC' + INTERVAL 3 HOUR) AS INTEGER)"


def _instant(p: str) -> str:
    return _INSTANT.replace("{p}", p)


def _year(ts: str) -> str:
    return _YEAR.replace("{ts}", ts)


_BOOKS = f"""b AS (
  SELECT book_id, title, authors, {_instant('published')} AS published, written_at, write_id
  FROM book_writes
  QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY written_at DESC, write_id DESC) = 1
)"""

_AUTHORS = """pa AS (
  SELECT author_id, name FROM (
    SELECT author_id, name, change_id, changed_at FROM author_changes WHERE author_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY changed_at DESC, change_id DESC) = 1
  ) c
  UNION ALL
  SELECT a.author_id, a.name FROM authors a
  WHERE NOT EXISTS (SELECT 1 FROM author_changes c WHERE c.author_id = a.author_id)
)"""

_CREDITS = "cr AS (SELECT unnest(map_keys(authors)) AS author_id, published FROM b)"

_TOTALS = f"""WITH {_BOOKS},
{_AUTHORS},
{_CREDITS},
tot AS (
  SELECT pa.author_id, pa.name, CAST(count(cr.author_id) AS BIGINT) AS total_books
  FROM pa LEFT JOIN cr ON cr.author_id = pa.author_id GROUP BY pa.author_id, pa.name
)"""

LIBRARY_CATALOG_JOB_SQL = f"WITH {_BOOKS}\nSELECT book_id, title, authors, published FROM b"
BOOK_BY_ID_SQL = f"WITH {_BOOKS}\nSELECT book_id, title, authors, published FROM b WHERE book_id = 'bk100000000'"
BOOK_PUBLICATION_INSTANTS_SQL = f"""WITH p AS (SELECT write_id, published AS published_text, {_instant('published')} AS published
                FROM book_writes)
SELECT write_id, published_text, published, {_year('published')} AS year FROM p"""
BOOKS_BY_AUTHORS_SQL = f"""WITH {_BOOKS}
SELECT unnest(map_keys(authors)) AS author_id, book_id, title, published FROM b"""
BOOKS_BY_AUTHOR_PUBLISHED_KEY_SQL = f"""WITH {_BOOKS},
x AS (SELECT unnest(map_keys(authors)) AS author_id, published, book_id, title, written_at, write_id
      FROM b WHERE published IS NOT NULL)
SELECT author_id, published, book_id, title FROM x
QUALIFY row_number() OVER (PARTITION BY author_id, published ORDER BY written_at DESC, write_id DESC) = 1"""
BOOKS_BY_YEARS_SQL = f"""WITH {_BOOKS}
SELECT {_year('published')} AS year, book_id, title, published FROM b WHERE published IS NOT NULL"""
BOOKS_OF_AUTHOR_ORDERED_SQL = f"""WITH {_BOOKS}
SELECT CAST(row_number() OVER (ORDER BY published ASC NULLS LAST, book_id) AS INTEGER) AS pos,
       book_id, title, published
FROM b WHERE list_contains(map_keys(authors), 'au0000000001')"""
BOOKS_OF_YEAR_ORDERED_SQL = f"""WITH {_BOOKS}
SELECT CAST(row_number() OVER (ORDER BY published, book_id) AS INTEGER) AS pos, book_id, title, published
FROM b WHERE published IS NOT NULL AND {_year('published')} = 2000"""
BOOKS_PER_YEAR_COUNTS_SQL = f"""WITH {_BOOKS}
SELECT {_year('published')} AS year, count(*) AS books FROM b WHERE published IS NOT NULL GROUP BY 1"""
AUTHORS_PATCHED_SQL = f"WITH {_AUTHORS}\nSELECT author_id, name FROM pa"
AUTHOR_TOTALS_SQL = _TOTALS + "\nSELECT author_id, name, total_books FROM tot"
AUTHOR_BY_ID_SQL = _TOTALS + "\nSELECT author_id, name, total_books FROM tot WHERE author_id = 'au0000000001'"
AUTHOR_BY_NAME_SQL = _TOTALS + "\nSELECT author_id, name, total_books FROM tot WHERE name = 'Orsella Vantorin'"
AUTHOR_BIBLIOGRAPHY_SQL = _TOTALS + f""",
yr AS (SELECT author_id, min({_year('published')}) AS first_year, max({_year('published')}) AS last_year
       FROM cr GROUP BY author_id)
SELECT tot.author_id, tot.name, tot.total_books, yr.first_year, yr.last_year
FROM tot LEFT JOIN yr ON yr.author_id = tot.author_id"""

BOOK_CREDITS_REFRESH_JOB_SQL = f"""WITH {_BOOKS},
{_AUTHORS},
x AS (SELECT book_id, unnest(map_entries(authors)) AS en FROM b),
y AS (SELECT x.book_id, en.key AS k, en.value AS old, coalesce(pa.name, en.value) AS new
      FROM x LEFT JOIN pa ON pa.author_id = en.key),
z AS (SELECT book_id, map_from_entries(list((k, new))) AS authors,
             CAST(count(*) FILTER (new IS DISTINCT FROM old) AS INTEGER) AS n FROM y GROUP BY 1)
SELECT b.book_id, b.title, coalesce(z.authors, b.authors) AS authors, coalesce(z.n, 0) AS n_renamed
FROM b LEFT JOIN z ON z.book_id = b.book_id"""

AUTHOR_READING_ORDER_JOB_SQL = f"""WITH {_BOOKS},
x AS (SELECT unnest(map_keys(authors)) AS author_id, book_id, title, published FROM b WHERE published IS NOT NULL)
SELECT author_id, CAST(row_number() OVER w AS INTEGER) AS book_no, book_id, title, published, lead(book_id) OVER w AS next_book_id
FROM x WINDOW w AS (PARTITION BY author_id ORDER BY published, book_id)"""

AUTHOR_RENAME_IMPACT_JOB_SQL = """WITH c AS (
  SELECT *, lag(name) OVER w AS previous, row_number() OVER w AS k FROM author_changes WHERE author_id IS NOT NULL
  WINDOW w AS (PARTITION BY author_id ORDER BY changed_at, change_id)
),
v AS (SELECT *, lead(written_at) OVER (PARTITION BY book_id ORDER BY written_at, write_id) AS until FROM book_writes),
u AS (SELECT unnest(map_keys(authors)) AS author_id, written_at, until FROM v),
n AS (SELECT c.change_id, count(*) AS n FROM c JOIN u ON u.author_id = c.author_id AND u.written_at <= c.changed_at
        AND (u.until IS NULL OR c.changed_at < u.until) GROUP BY 1)
SELECT c.change_id, c.author_id, CASE WHEN k = 1 THEN a.name ELSE previous END AS old_name, c.name AS new_name,
       coalesce(n.n, 0) AS n_books
FROM c LEFT JOIN authors a ON a.author_id = c.author_id LEFT JOIN n ON n.change_id = c.change_id"""

DUPLICATE_BOOKS_SQL = f"""WITH {_BOOKS},
x AS (SELECT book_id, title, lower(trim(title, ' ')) AS t, map_keys(authors) AS who FROM b WHERE length(trim(title, ' ')) > 0),
p AS (SELECT l.book_id AS book_a, r.book_id AS book_b, l.title AS title_a, r.title AS title_b, l.t AS t, r.t AS u
      FROM x l JOIN x r ON l.book_id < r.book_id AND abs(length(l.t) - length(r.t)) <= 1 AND list_has_any(l.who, r.who)),
-- The texts agree up to a place and, past at most one character of each, to their ends.
d AS (SELECT *, len(list_filter(range(greatest(length(t), length(u))), lambda i:
        left(t, i) = left(u, i) AND CASE WHEN length(t) = length(u) THEN substr(t, i + 2) = substr(u, i + 2)
          WHEN length(t) > length(u) THEN substr(t, i + 2) = substr(u, i + 1) ELSE substr(t, i + 1) = substr(u, i + 2) END)) > 0 AS near
      FROM p)
SELECT book_a, book_b, title_a, title_b, CAST(CASE WHEN t = u THEN 0 ELSE 1 END AS INTEGER) AS distance FROM d WHERE t = u OR near"""

LIBRARY_SQL = {
    "duplicate_books": DUPLICATE_BOOKS_SQL,
    "author_reading_order_job": AUTHOR_READING_ORDER_JOB_SQL,
    "author_rename_impact_job": AUTHOR_RENAME_IMPACT_JOB_SQL,
    "book_credits_refresh_job": BOOK_CREDITS_REFRESH_JOB_SQL,
    "library_catalog_job": LIBRARY_CATALOG_JOB_SQL,
    "book_by_id": BOOK_BY_ID_SQL,
    "book_publication_instants": BOOK_PUBLICATION_INSTANTS_SQL,
    "books_by_authors": BOOKS_BY_AUTHORS_SQL,
    "books_by_author_published_key": BOOKS_BY_AUTHOR_PUBLISHED_KEY_SQL,
    "books_by_years": BOOKS_BY_YEARS_SQL,
    "books_of_author_ordered": BOOKS_OF_AUTHOR_ORDERED_SQL,
    "books_of_year_ordered": BOOKS_OF_YEAR_ORDERED_SQL,
    "books_per_year_counts": BOOKS_PER_YEAR_COUNTS_SQL,
    "authors_patched": AUTHORS_PATCHED_SQL,
    "author_totals": AUTHOR_TOTALS_SQL,
    "author_by_id": AUTHOR_BY_ID_SQL,
    "author_by_name": AUTHOR_BY_NAME_SQL,
    "author_bibliography": AUTHOR_BIBLIOGRAPHY_SQL,
}
