"""Library catalog: books fed by a write log, authors patched by name changes,
and the author and year views derived from the books.

Books keep, per ``book_id``, the write with the latest ``written_at`` (ties:
highest ``write_id``). ``published`` is entered as local text at UTC+03:00 and
becomes an instant (see ``kestrel.functions.times``). Author names are patched
by the latest change per author (``changed_at``, then ``change_id``); a change
may set a name to null, and a change for an unknown author creates it. Book
counts per author are derived from the books' author maps, never kept by hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.nested import sorted_map
from kestrel.functions.times import local_text_to_instant, local_year
from kestrel.operators.history import with_neighbour, with_running_total
from kestrel.operators.keyed import latest_by_key, member_totals, patch, rekey_by_map, rekey_by_year
from kestrel.operators.ordering import with_position
from kestrel.operators.similar import one_edit_pairs
from kestrel.scratch import stored
from kestrel.sinks.catalog import create_table, overwrite_table, write_sorted
from kestrel.sources.lines import read_table

BOOK_SCHEMA = "book_id string, title string, authors map<string,string>, published timestamp"
BOOKS_BY_AUTHORS_SCHEMA = "author_id string, book_id string, title string, published timestamp"
BOOKS_BY_YEARS_SCHEMA = "book_id string, title string, published timestamp, year int"
AUTHOR_SCHEMA = "author_id string, name string, total_books bigint"


def current_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``book_id, title, authors, published, written_at, write_id`` of each book's
    surviving write, ``published`` as an instant."""
    writes = read_table(spark, tables_dir, "book_writes")
    latest = latest_by_key(
        writes, ["book_id"], ["written_at", "write_id"],
        ["title", "authors", "published", "written_at", "write_id"],
    )
    return latest.withColumn("published", local_text_to_instant("published"))


def books_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_books(spark, tables_dir).select("book_id", "title", "authors", "published")


def book_by_id(spark: SparkSession, tables_dir: str, book_id: str = "bk100000000") -> DataFrame:
    """The current row of one book; the key filter reaches the Parquet scan."""
    return books_table(spark, tables_dir).where(F.col("book_id") == F.lit(book_id))


def book_publication_instants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``write_id, published_text, published, year`` for every book write."""
    writes = read_table(spark, tables_dir, "book_writes")
    instant = local_text_to_instant("published")
    return writes.select(
        "write_id",
        F.col("published").alias("published_text"),
        instant.alias("published"),
        local_year(instant).alias("year"),
    )


def books_by_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``author_id, book_id, title, published``: one row per book and credited author."""
    return rekey_by_map(books_table(spark, tables_dir), "authors", "author_id", ["book_id", "title", "published"])


def books_by_author_published_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The author view keyed by ``(author_id, published)``, as a key-value store keeps
    it: of the books of one author at one instant, only the latest-written survives."""
    cur = current_books(spark, tables_dir).where(F.col("published").isNotNull())
    credits = cur.select(
        F.explode(F.map_keys("authors")).alias("author_id"),
        "published", "book_id", "title", "written_at", "write_id",
    )
    return latest_by_key(
        credits, ["author_id", "published"], ["written_at", "write_id"], ["book_id", "title"]
    )


def _with_year(books: DataFrame) -> DataFrame:
    return rekey_by_year(books, "published", books.columns)


def books_by_years(spark: SparkSession, tables_dir: str, table: str = "library_views.books_by_years") -> DataFrame:
    """``year, book_id, title, published``, written as a table partitioned by year."""
    rows = _with_year(books_table(spark, tables_dir)).select("book_id", "title", "published", "year")
    rows = rows.hint("rebalance", "year")  # about one file a year, more only for a large one
    out = create_table(spark, table, BOOKS_BY_YEARS_SCHEMA, rows, partition_by=["year"])
    return out.select("year", "book_id", "title", "published")


def books_of_author_ordered(spark: SparkSession, tables_dir: str, author_id: str = "au0000000001") -> DataFrame:
    """``pos, book_id, title, published``: one author's books by publication, nulls last."""
    books = books_table(spark, tables_dir).where(F.map_contains_key("authors", F.lit(author_id)))
    rows = with_position(
        books.select("book_id", "title", "published"),
        [F.col("published").asc_nulls_last(), F.col("book_id").asc()],
    )
    return rows.select(F.col("pos").cast("int").alias("pos"), "book_id", "title", "published")


def books_of_year_ordered(spark: SparkSession, tables_dir: str, year: int = 2000) -> DataFrame:
    """``pos, book_id, title, published``: books of one local year by publication."""
    books = _with_year(books_table(spark, tables_dir)).where(F.col("year") == F.lit(year))
    rows = with_position(
        books.select("book_id", "title", "published"), [F.col("published").asc(), F.col("book_id").asc()]
    )
    return rows.select(F.col("pos").cast("int").alias("pos"), "book_id", "title", "published")


def books_per_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``year, books``: current books per local publication year."""
    return _with_year(books_table(spark, tables_dir)).groupBy("year").agg(F.count(F.lit(1)).alias("books"))


def author_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "author_changes")


def patched_authors(spark: SparkSession, tables_dir: str, author_id: str | None = None) -> DataFrame:
    """``author_id, name`` after applying every keyed name change, of one author if given."""
    wanted = F.col("author_id").isNotNull() if author_id is None else F.col("author_id") == author_id
    base = read_table(spark, tables_dir, "authors").select("author_id", "name")
    base = base if author_id is None else base.where(wanted)
    changes = author_changes(spark, tables_dir).where(wanted)
    return patch(base, changes, ["author_id"], ["changed_at", "change_id"], ["name"])


def authors_patched(
    spark: SparkSession, tables_dir: str, table: str = "library_views.authors",
    rejected_table: str = "library_views.rejected_author_changes",
) -> DataFrame:
    """Set keyless changes aside and write the patched author table."""
    overwrite_table(author_changes(spark, tables_dir).where(F.col("author_id").isNull()), rejected_table)
    return overwrite_table(patched_authors(spark, tables_dir), table)


def _credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return books_table(spark, tables_dir).select(
        F.explode(F.map_keys("authors")).alias("author_id"), "published"
    )


def author_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``author_id, name, total_books``: current books crediting each author (0 if none)."""
    return member_totals(patched_authors(spark, tables_dir), _credits(spark, tables_dir), "author_id", "total_books")


def author_by_id(spark: SparkSession, tables_dir: str, author_id: str = "au0000000001") -> DataFrame:
    """One author by key with the number of current books crediting them."""
    credits = _credits(spark, tables_dir).where(F.col("author_id") == author_id)
    return member_totals(patched_authors(spark, tables_dir, author_id), credits, "author_id", "total_books")


def author_by_name(spark: SparkSession, tables_dir: str, name: str = "Orsella Vantorin") -> DataFrame:
    """Authors whose patched name is exactly ``name``, with their book totals."""
    return author_totals(spark, tables_dir).where(F.col("name") == F.lit(name))


def author_bibliography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``author_id, name, total_books, first_year, last_year`` (local publication years)."""
    stats = _credits(spark, tables_dir).groupBy("author_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(local_year("published")).alias("first_year"),
        F.max(local_year("published")).alias("last_year"),
    )
    return patched_authors(spark, tables_dir).join(stats, "author_id", "left").select(
        "author_id", "name",
        F.coalesce(F.col("_n"), F.lit(0).cast("long")).alias("total_books"),
        "first_year", "last_year",
    )


def library_catalog_job(spark: SparkSession, tables_dir: str, database: str = "library") -> DataFrame:
    """Create the library tables (replacing old ones): the keyed ``books`` table,
    ``books_by_authors``, ``books_by_years`` partitioned by year, and the patched
    ``authors`` with derived ``total_books``. Returns the books table."""
    books = create_table(spark, f"{database}.books", BOOK_SCHEMA, books_table(spark, tables_dir))
    create_table(
        spark, f"{database}.books_by_authors", BOOKS_BY_AUTHORS_SCHEMA,
        rekey_by_map(books, "authors", "author_id", ["book_id", "title", "published"]),
    )
    create_table(
        spark, f"{database}.books_by_years", BOOKS_BY_YEARS_SCHEMA,
        _with_year(books).select("book_id", "title", "published", "year").hint("rebalance", "year"),
        partition_by=["year"],
    )
    credits = books.select(F.explode(F.map_keys("authors")).alias("author_id"))
    overwrite_table(author_changes(spark, tables_dir).where(F.col("author_id").isNull()),
                    f"{database}.rejected_author_changes")
    create_table(
        spark, f"{database}.authors", AUTHOR_SCHEMA,
        member_totals(patched_authors(spark, tables_dir), credits, "author_id", "total_books"),
    )
    return spark.table(f"{database}.books")


def refreshed_credits(books: DataFrame, names: DataFrame) -> DataFrame:
    """``book_id, title, authors, n_renamed``: books with the current names of their authors.

    ``names`` holds ``author_id, name``. An author without a current name keeps the one in the book.
    Only entries that change are joined back to their books. Maps come back in key order; a null
    map stays null and counts no change.
    """
    entries = books.select("book_id", F.explode("authors").alias("author_id", "entered"))
    renamed = entries.join(names.where(F.col("name").isNotNull()), "author_id").where(~F.col("name").eqNullSafe(F.col("entered")))
    changes = renamed.groupBy(F.col("book_id").alias("_book")).agg(
        F.map_from_entries(F.collect_list(F.struct("author_id", "name"))).alias("_names")
    )
    authors = F.transform_values("authors", lambda author, name: F.coalesce(F.element_at("_names", author), name))
    return books.join(changes, F.col("book_id") == F.col("_book"), "left").select(
        "book_id", "title", sorted_map(F.when(F.col("_names").isNull(), F.col("authors")).otherwise(authors)).alias("authors"),
        F.coalesce(F.size(F.map_keys("_names")), F.lit(0)).cast("int").alias("n_renamed"),
    )


def book_credits_refresh_job(spark: SparkSession, tables_dir: str, database: str = "library_credits") -> DataFrame:
    """Bring the author names stored inside each book up to date, and write ``<database>.books``.

    Name changes without an author are set aside in ``<database>.rejected_author_changes``.
    """
    rejected = author_changes(spark, tables_dir).where(F.col("author_id").isNull())
    overwrite_table(rejected, f"{database}.rejected_author_changes")
    books = latest_by_key(
        read_table(spark, tables_dir, "book_writes"), ["book_id"], ["written_at", "write_id"], ["title", "authors"]
    )
    names = patched_authors(spark, tables_dir)
    return overwrite_table(refreshed_credits(stored(books, "books"), stored(names, "names")), f"{database}.books")


def author_reading_order_job(spark: SparkSession, tables_dir: str, table: str = "library_reading.books_of_authors") -> DataFrame:
    """``author_id, book_no, book_id, title, published, next_book_id``: each author's books in order of publication.

    The table is sorted by author and place, so one author's books are read without the others'.
    """
    books = books_table(spark, tables_dir).where(F.col("published").isNotNull())
    credits = stored(rekey_by_map(books, "authors", "author_id", ["book_id", "title", "published"]), "credits")
    numbered = with_running_total(credits, "author_id", "published", "book_id", F.lit(1), "book_no")
    rows = with_neighbour(numbered, "author_id", "published", "book_id", F.col("book_id"), "next_book_id")
    rows = rows.select("author_id", F.col("book_no").cast("int").alias("book_no"), "book_id", "title", "published", "next_book_id")
    return write_sorted(rows, table, ["author_id", "book_no"])


def author_rename_impact_job(
    spark: SparkSession, tables_dir: str, rejected_table: str = "library_renames.rejected_author_changes"
) -> DataFrame:
    """``change_id, author_id, old_name, new_name, n_books``: each rename and how many books credited the author then.

    A book's write credits its authors from its own time until the next write of the book. Each
    author's credits are summed over time as gains and losses, so no book is compared with a change.
    """
    changes = author_changes(spark, tables_dir)
    overwrite_table(changes.where(F.col("author_id").isNull()), rejected_table)
    changes = stored(changes.where(F.col("author_id").isNotNull()), "author_changes")
    named = F.struct(F.col("name").alias("n"))
    before = with_neighbour(changes, "author_id", "changed_at", "change_id", named, "old", after=False)
    first = read_table(spark, tables_dir, "authors").select("author_id", F.col("name").alias("first_name"))
    old = F.when(F.col("old").isNull(), F.col("first_name")).otherwise(F.col("old")["n"])

    books = read_table(spark, tables_dir, "book_writes").select("book_id", "write_id", "written_at", F.map_keys("authors").alias("authors"))
    spans = with_neighbour(books, "book_id", "written_at", "write_id", F.col("written_at"), "until")
    none = F.lit(None).cast("long")
    steps = spans.select(F.explode("authors").alias("author_id"), "written_at", "until")
    steps = steps.select("author_id", F.explode(F.array(
        F.struct(F.col("written_at").alias("at"), F.lit(1).alias("step")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("step"))
    )).alias("s")).select("author_id", "s.at", "s.step", none.alias("change_id")).where("at is not null")
    steps = steps.groupBy("author_id", "at", "change_id").agg(F.sum("step").alias("step"))
    asked = changes.select("author_id", F.col("changed_at").alias("at"), "change_id", F.lit(0).cast("long").alias("step"))
    line = stored(steps.select("author_id", "at", "change_id", "step").union(asked), "credits_over_time")
    # Nulls come first: what happens to the books at an instant counts for a change at that instant.
    counted = with_running_total(line, "author_id", "at", "change_id", F.col("step"), "n_books").where("change_id is not null")
    return (
        before.join(first, "author_id", "left")
        .select("change_id", "author_id", old.alias("old_name"), F.col("name").alias("new_name"))
        .join(counted.select("change_id", "n_books"), "change_id")
    )


def duplicate_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``book_a, book_b, title_a, title_b, distance``: books probably catalogued twice.

    They share an author, and their titles are equal or one character apart, case and outer spaces
    aside. Similar titles are looked for among the different titles of each author, so copies of a
    book meet only in the result. Books without a title or an author are in no pair.
    """
    plain = F.lower(F.trim("title"))
    books = books_table(spark, tables_dir).where(F.length(plain) > 0)
    credits = stored(books.select(F.explode(F.map_keys("authors")).alias("author_id"), "book_id", "title", plain.alias("plain")), "credits")
    titles = stored(credits.groupBy("author_id", "plain").agg(F.count("*").alias("n")), "titles")
    near = one_edit_pairs(titles, "author_id", "plain").withColumn("distance", F.lit(1))
    equal = titles.where("n > 1").select("author_id", F.col("plain").alias("text_a"), F.col("plain").alias("text_b"), F.lit(0).alias("distance"))
    pairs = stored(near.unionByName(equal), "title_pairs")

    def of(side: str) -> DataFrame:
        return credits.select("author_id", F.col("plain").alias(f"text_{side}"), F.struct("book_id", "title").alias(side))

    found = pairs.join(of("a"), ["author_id", "text_a"]).join(of("b"), ["author_id", "text_b"])
    found = found.where("distance = 1 or a.book_id < b.book_id")
    first, second = F.least("a", "b"), F.greatest("a", "b")
    return found.select(
        first["book_id"].alias("book_a"), second["book_id"].alias("book_b"),
        first["title"].alias("title_a"), second["title"].alias("title_b"), "distance",
    ).dropDuplicates(["book_a", "book_b"])
