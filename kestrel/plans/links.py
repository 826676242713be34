"""Link jobs: which directed links are not returned, and related views.

Input is a raw line table ``link_lines`` whose lines hold ``[from, to]`` JSON
arrays. Only valid lines (a JSON array of at least two strings once one
trailing CR is removed) are links; the others are set aside. Names compare
exactly: case, spaces and Unicode count, ``\\u`` escapes equal their characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.config import run_id
from kestrel.functions.json_lines import json_array, json_element, strip_one_cr
from kestrel.functions.render import pair_label, tab_line, tuple_line
from kestrel.functions.tokens import split_field
from kestrel.operators import edges as E
from kestrel.operators.components import connected_components
from kestrel.operators.ordering import repeat_rows, with_position
from kestrel.operators.ranking import page_rank, top_per_key
from kestrel.operators.sketches import approx_distinct
from kestrel.operators.text import top_words
from kestrel.operators.triangles import triangle_counts
from kestrel.plans.common import decoded, job_folder, publish, stamped_base, valid_edges
from kestrel.scratch import stored
from kestrel.sinks.catalog import load_lines_table, materialize, overwrite_table
from kestrel.sinks.text import refuse_existing, run_stamped_path, write_lines
from kestrel.sources.lines import quarantine, read_line_table

LINK_TABLE = "link_lines"


def decode_link_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw link line as ``line_id, src, dst, valid`` (names null when invalid)."""
    d = decoded(spark, tables_dir, LINK_TABLE)
    return d.select("line_id", F.get("fields", 0).alias("src"), F.get("fields", 1).alias("dst"), "valid")


def quarantine_link_lines(spark: SparkSession, tables_dir: str, table: str = "links.rejected_lines") -> DataFrame:
    """Write the invalid link lines (as stored, with line id and file) to their own table."""
    return overwrite_table(quarantine(decoded(spark, tables_dir, LINK_TABLE)), table)


def load_link_lines_table(spark: SparkSession, tables_dir: str, table: str = "links.lines") -> DataFrame:
    """Replace a one-column ``line`` table with the link lines (one trailing CR removed)."""
    lines = read_line_table(spark, tables_dir, LINK_TABLE).select(strip_one_cr("line").alias("line"))
    return load_lines_table(lines, table)


def materialize_edges_table(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Decode valid links once and save them as a new ``(src, dst)`` catalog table.

    Fails if the table exists. Without a name, each run creates its own
    ``links.edges_<run id>`` table.
    """
    name = table or f"links.edges_{run_id()}"
    return materialize(valid_edges(spark, tables_dir).select("src", "dst"), name)


def mutual_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each link paired with each occurrence of its reverse (``m x n`` rows per direction)."""
    return E.mutual_edges(valid_edges(spark, tables_dir))


def one_way_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link whose reverse never occurs, keeping direction and repeats."""
    return E.one_way_edges(valid_edges(spark, tables_dir))


def links_minus_mutual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All links minus those whose reverse occurs, as an anti join against the
    returned pairs; equal to ``one_way_links`` as a multiset."""
    links = valid_edges(spark, tables_dir).select("src", "dst")
    return E.subtract_edges(links, E.returned_pairs(links))


def lone_link_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unordered pairs ``(a, b)``, ``a <= b``, occurring on exactly one valid line."""
    return E.lone_pairs(valid_edges(spark, tables_dir))


def surplus_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed pairs seen more often than their reverse, with the surplus ``net``."""
    return E.surplus_edges(valid_edges(spark, tables_dir))


def one_way_links_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, the number of its one-way outgoing links."""
    return E.one_way_by_source(valid_edges(spark, tables_dir))


def distinct_vertices_approx(spark: SparkSession, tables_dir: str, lg_k: int = 16) -> DataFrame:
    """Estimated number of distinct names among sources and destinations (HLL sketch,
    about 0.4% relative standard error at the default size)."""
    links = valid_edges(spark, tables_dir)
    names = links.select(F.explode(F.array("src", "dst")).alias("name"))
    return approx_distinct(names, "name", lg_k=lg_k)


def mutual_link_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts joined by mutual links, labelled with the smallest name of their circle."""
    return connected_components(E.mutual_pairs(valid_edges(spark, tables_dir)))


def link_reciprocity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: line counts and the size of each answer to "which links are not returned".

    Valid lines are grouped by unordered pair and invalid lines fall into one
    null-keyed group of the same aggregate, so a single shuffle feeds every count.
    """
    d = decoded(spark, tables_dir, LINK_TABLE)
    valid = F.col("valid")
    src = F.when(valid, F.get("fields", 0))
    dst = F.when(valid, F.get("fields", 1))
    summary = d.groupBy(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")).agg(
        F.count_if(valid & (src <= dst)).alias("n_ab"),
        F.count_if(valid & (src > dst)).alias("n_ba"),
        F.count_if(~valid).alias("n_bad"),
    )
    zero = F.lit(0).cast("long")
    return summary.agg(
        F.coalesce(F.sum(F.col("n_ab") + F.col("n_ba") + F.col("n_bad")), zero).alias("n_lines"),
        F.coalesce(F.sum(F.col("n_ab") + F.col("n_ba")), zero).alias("n_valid"),
        F.coalesce(F.sum("n_bad"), zero).alias("n_invalid"),
        *E.reciprocity_aggregates(),
    )


def top_linked_accounts(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """``(rank, account, n_in)``: the ``k`` accounts receiving the most valid links,
    ties by name in UTF-8 byte order."""
    received = valid_edges(spark, tables_dir).groupBy(F.col("dst").alias("word")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return top_words(received, k).select("rank", F.col("word").alias("account"), F.col("n").alias("n_in"))


def account_reciprocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(account, n_out, n_in, n_out_returned)`` for every name on a valid link."""
    return E.account_reciprocity(valid_edges(spark, tables_dir))


def account_page_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(account, page_rank)``: accounts weighed by the weight of those that link to them."""
    return page_rank(valid_edges(spark, tables_dir))


def account_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(account, n_neighbours, n_triangles, clustering)``: how closely knit an account's surroundings are."""
    return triangle_counts(valid_edges(spark, tables_dir))


def link_back_suggestions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``(account, rank, suggestion, n_received)``: whom each account could link back.

    A suggestion links to the account and isn't linked by it; those that most accounts link to
    come first, ties by name. Both the pairs and the counts are stored, so the links of an account
    that sends very many can be split over tasks when the two are joined.
    """
    pairs = stored(E.pair_summary(valid_edges(spark, tables_dir)).where("n_self = 0"), "pairs")
    sides = F.array(
        F.when(F.col("n_ab") > 0, F.struct(F.col("b").alias("account"))),
        F.when(F.col("n_ba") > 0, F.struct(F.col("a").alias("account"))),
    )
    received = pairs.select(F.explode(F.array_compact(sides)).alias("r")).groupBy("r.account").agg(F.count("*").alias("n_received"))
    one_way = pairs.where("n_ab = 0 or n_ba = 0").select(
        F.when(F.col("n_ba") == 0, F.col("b")).otherwise(F.col("a")).alias("account"),
        F.when(F.col("n_ba") == 0, F.col("a")).otherwise(F.col("b")).alias("suggestion"),
    )
    counts = stored(received.withColumnRenamed("account", "suggestion"), "received")
    offers = one_way.join(counts, "suggestion", "left").withColumn("n_received", F.coalesce("n_received", F.lit(0).cast("long")))
    best = top_per_key(offers, "account", [F.desc("n_received"), F.asc("suggestion")], k)
    return best.select("account", "rank", "suggestion", "n_received")


def _rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine(decoded(spark, tables_dir, LINK_TABLE))


def lone_link_pairs_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write ``a - b<TAB>0`` for each lone pair to a run-stamped ``OUT_<UTC time>`` folder.

    Invalid lines go to ``<folder>_rejected``. Returns the written lines.
    """
    target = run_stamped_path(stamped_base(spark, "lone_link_pairs_job", out))
    lines = lone_link_pairs(spark, tables_dir).select(tab_line(pair_label("a", "b"), F.lit("0")).alias("line"))
    return publish(lines, target, _rejected(spark, tables_dir))


def lone_link_pairs_tuple_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write ``(a - b,1)`` for each lone pair to a run-stamped ``OUT_<UTC time>`` folder."""
    target = run_stamped_path(stamped_base(spark, "lone_link_pairs_tuple_job", out))
    lines = lone_link_pairs(spark, tables_dir).select(tuple_line(pair_label("a", "b"), F.lit("1")).alias("line"))
    return publish(lines, target, _rejected(spark, tables_dir))


def surplus_links_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write ``src dst<TAB>non-symmetric`` for each surplus link to a new folder."""
    target = job_folder(spark, "surplus_links_job", out)
    lines = surplus_links(spark, tables_dir).select(
        tab_line(pair_label("src", "dst", " "), F.lit("non-symmetric")).alias("line")
    )
    return publish(lines, target, _rejected(spark, tables_dir))


def one_way_links_sorted_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write one-way links as ``(src,dst)`` lines sorted by source then destination.

    Returns ``pos, line`` where ``pos`` is the 1-based position in that order.
    Copies of a repeated link carry their copy number as a tie-breaker, so the
    range partitioning of the sort can split even one link repeated very often.
    """
    target = job_folder(spark, "one_way_links_sorted_job", out)
    refuse_existing(spark, target, target + "_rejected")
    copies = repeat_rows(E.one_way_counts(valid_edges(spark, tables_dir)), "n", index_col="copy")
    rows = with_position(copies, ["src", "dst", "copy"])
    lines = rows.select(F.col("pos").cast("long").alias("pos"), tuple_line("src", "dst").alias("line"))
    write_lines(lines, target)  # in the order of the checkpointed sort
    _rejected(spark, tables_dir).write.mode("errorifexists").parquet(target + "_rejected")
    return lines


# A null never matches, so rows with one skip the join, where they would all meet in one task.
SQL_ONE_WAY_BY_JSON_PATH = """
SELECT e.n1, e.n2
FROM {edges} e
LEFT ANTI JOIN {edges} r ON e.n1 = r.n2 AND e.n2 = r.n1
WHERE e.n1 IS NOT NULL AND e.n2 IS NOT NULL
UNION ALL
SELECT n1, n2 FROM {edges} WHERE n1 IS NULL OR n2 IS NULL
"""

SQL_MINUS_MUTUAL_BY_SPLIT = """
SELECT e.lft, e.rght
FROM {edges} e
LEFT ANTI JOIN {edges} r ON e.lft = r.rght AND e.rght = r.lft
WHERE e.lft IS NOT NULL AND e.rght IS NOT NULL
UNION ALL
SELECT lft, rght FROM {edges} WHERE lft IS NULL OR rght IS NULL
"""


def one_way_links_table_job(
    spark: SparkSession, tables_dir: str, lines_table: str = "links.lines_for_json_path",
    edges_table: str = "links.edges_by_json_path",
) -> DataFrame:
    """The SQL-table form of one-way links.

    1. Replace the one-column ``lines_table`` with the link lines.
    2. Rebuild ``edges_table`` with ``n1, n2`` = elements 0 and 1 read by JSON
       path (null when the line is not a JSON array or the element is missing
       or null; numbers and arrays give their JSON text).
    3. Select the rows that no row reverses; a null never matches.
    """
    lines = load_link_lines_table(spark, tables_dir, lines_table)
    arrays = lines.select("line", json_array("line").alias("_arr"))
    edges = arrays.select(json_element("_arr", 0).alias("n1"), json_element("_arr", 1).alias("n2"))
    overwrite_table(edges, edges_table)
    return spark.sql(SQL_ONE_WAY_BY_JSON_PATH.format(edges=edges_table))


def links_minus_mutual_table_job(
    spark: SparkSession, tables_dir: str, lines_table: str = "links.lines_for_split",
    edges_table: str = "links.edges_by_split",
) -> DataFrame:
    """The second SQL-table form: names are pieces 1 and 4 of the raw line split at
    every double quote or comma (no JSON decoding); links minus mutual ones."""
    lines = load_link_lines_table(spark, tables_dir, lines_table)
    edges = lines.select(
        split_field("line", '[",]', 1).alias("lft"), split_field("line", '[",]', 4).alias("rght")
    )
    overwrite_table(edges, edges_table)
    return spark.sql(SQL_MINUS_MUTUAL_BY_SPLIT.format(edges=edges_table))
