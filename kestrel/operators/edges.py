"""Reciprocity of directed links.

Three meanings of "a link that is not returned" exist and give different
answers on repeated links, self-links and unbalanced pairs:

* ``one_way_edges`` -- every link whose reverse never occurs (direction and
  repeats kept, self-links never);
* ``lone_pairs`` -- unordered pairs seen on exactly one link, either direction;
* ``surplus_edges`` -- directed pairs seen more often than their reverse.

All of them, the mutual-link product and the one-row summary derive from one
aggregate, ``pair_summary``: per unordered pair ``(a, b)`` with ``a <= b`` in
UTF-8 byte order, the number of links ``a -> b`` and ``b -> a``. That is one
shuffle with map-side partial counts, and its key is the pair, so a hub account
that takes a large share of links does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ordering import repeat_rows


def pair_summary(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(a, b, n_ab, n_ba, n_self)`` per unordered pair; self-links count in ``n_ab`` and ``n_self``.

    Links with a null name count nowhere. They and self-links are told apart by the counts: a
    filter on the names would move below the decoding of the lines and decode each line again.
    """
    s, d = F.col(src), F.col(dst)
    forward = s <= d
    return (
        edges.groupBy(F.least(s, d).alias("a"), F.greatest(s, d).alias("b"))
        .agg(
            F.count_if(forward).alias("n_ab"),
            F.count_if(~forward).alias("n_ba"),
            F.count_if(s == d).alias("n_self"),
        )
        .where(F.col("n_ab") + F.col("n_ba") > 0)
    )


def one_way_of_summary(summary: DataFrame, self_link: Column) -> DataFrame:
    """``(src, dst, n)`` from pair counts; ``self_link`` tells which pairs are one name twice."""
    a, b, n_ab, n_ba = (F.col(c) for c in ("a", "b", "n_ab", "n_ba"))
    return summary.where(~self_link & ((n_ab == 0) | (n_ba == 0))).select(
        F.when(n_ba == 0, a).otherwise(b).alias("src"),
        F.when(n_ba == 0, b).otherwise(a).alias("dst"),
        F.when(n_ba == 0, n_ab).otherwise(n_ba).alias("n"),
    )


def one_way_counts(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(src, dst, n)``: directed pairs whose reverse never occurs, with their line count."""
    return one_way_of_summary(pair_summary(edges, src, dst), F.col("n_self") > 0)


def one_way_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Every link whose reverse never occurs; repeats repeat; self-links never."""
    return repeat_rows(one_way_counts(edges, src, dst), "n")


def one_way_by_source(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(src, n)``: one-way outgoing links per account, repeats counted."""
    return one_way_counts(edges, src, dst).groupBy("src").agg(F.sum("n").alias("n"))


def mutual_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Each link paired with each occurrence of its reverse: m x n rows per direction.

    The product is built from per-pair counts, so repeated links never meet in a
    self-join; the copies are expanded by ``repeat_rows``. Both directions come
    from one projection of the summary, so the input is scanned once.
    """
    a, b, n_ab, n_ba = (F.col(c) for c in ("a", "b", "n_ab", "n_ba"))
    product = F.when(a == b, n_ab * n_ab).otherwise(n_ab * n_ba)
    directed = pair_summary(edges, src, dst).select(
        F.explode(
            F.array(
                F.struct(a.alias("src"), b.alias("dst"), product.alias("n")),
                F.struct(b.alias("src"), a.alias("dst"), F.when(a == b, F.lit(0)).otherwise(product).alias("n")),
            )
        ).alias("_r")
    ).select("_r.*")
    return repeat_rows(directed, "n")


def returned_pairs(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct directed pairs whose reverse occurs (self-links included)."""
    a, b, n_ab, n_ba = (F.col(c) for c in ("a", "b", "n_ab", "n_ba"))
    both = (n_ab > 0) & (n_ba > 0)
    return (
        pair_summary(edges, src, dst)
        .select(
            F.explode(
                F.array(
                    F.struct(a.alias("src"), b.alias("dst"), ((a == b) | both).alias("keep")),
                    F.struct(b.alias("src"), a.alias("dst"), ((a != b) & both).alias("keep")),
                )
            ).alias("_r")
        )
        .where(F.col("_r.keep"))
        .select("_r.src", "_r.dst")
    )


def subtract_edges(edges: DataFrame, other: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """All links minus those whose ``(src, dst)`` appears in ``other`` (an anti join)."""
    keys = other.select(F.col(src).alias("_s"), F.col(dst).alias("_d")).distinct()
    cond = (F.col(src) == F.col("_s")) & (F.col(dst) == F.col("_d"))
    return edges.join(keys, cond, "left_anti")


def lone_pairs(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(a, b)``, ``a <= b``: unordered pairs on exactly one link; a lone self-link gives (x, x)."""
    return pair_summary(edges, src, dst).where(F.col("n_ab") + F.col("n_ba") == 1).select("a", "b")


def surplus_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(src, dst, net)``: directed pairs seen ``net > 0`` times more than their reverse."""
    summary = pair_summary(edges, src, dst)
    a, b, n_ab, n_ba = (F.col(c) for c in ("a", "b", "n_ab", "n_ba"))
    net = n_ab - n_ba
    return summary.where((F.col("n_self") == 0) & (net != 0)).select(
        F.when(net > 0, a).otherwise(b).alias("src"),
        F.when(net > 0, b).otherwise(a).alias("dst"),
        F.abs(net).alias("net"),
    )


def reciprocity_counts(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """One row: ``n_self, n_returned, n_one_way, n_lone_pairs, n_surplus`` over the links."""
    return reciprocity_from_summary(pair_summary(edges, src, dst))


def reciprocity_from_summary(summary: DataFrame) -> DataFrame:
    """The one-row reciprocity counts from a ``pair_summary``."""
    return summary.agg(*reciprocity_aggregates())


def reciprocity_aggregates() -> list:
    """Aggregate Columns over a ``pair_summary``: ``n_self, n_returned, n_one_way,
    n_lone_pairs, n_surplus``. Rows with a null pair are ignored, so a summary may
    carry other groups keyed by null."""
    a, b, n_ab, n_ba = (F.col(c) for c in ("a", "b", "n_ab", "n_ba"))
    pair = a.isNotNull() & b.isNotNull()
    loop = pair & (a == b)
    both = pair & (a != b) & (n_ab > 0) & (n_ba > 0)
    single = pair & (a != b) & ((n_ab == 0) | (n_ba == 0))
    total = n_ab + n_ba
    zero = F.lit(0).cast("long")
    return [
        F.coalesce(F.sum(F.when(loop, total)), zero).alias("n_self"),
        F.coalesce(F.sum(F.when(both, total)), zero).alias("n_returned"),
        F.coalesce(F.sum(F.when(single, total)), zero).alias("n_one_way"),
        F.count_if(pair & (total == 1)).alias("n_lone_pairs"),
        F.count_if(pair & (a != b) & (n_ab != n_ba)).alias("n_surplus"),
    ]


def account_reciprocity(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(account, n_out, n_in, n_out_returned)`` per name.

    ``n_out_returned`` counts the account's sent links whose reverse occurs (a
    self-link is its own reverse). Built from the pair summary, then grouped
    by account with map-side partial sums, so a hub account costs one partial
    row per task.
    """
    a, b, n_ab, n_ba = (F.col(c) for c in ("a", "b", "n_ab", "n_ba"))
    loop = a == b
    zero = F.lit(0).cast("long")
    per_side = pair_summary(edges, src, dst).select(
        F.explode(
            F.array(
                F.struct(
                    a.alias("account"), n_ab.alias("o"), F.when(loop, n_ab).otherwise(n_ba).alias("i"),
                    F.when(loop | (n_ba > 0), n_ab).otherwise(zero).alias("r"),
                ),
                F.struct(
                    b.alias("account"), F.when(loop, zero).otherwise(n_ba).alias("o"),
                    F.when(loop, zero).otherwise(n_ab).alias("i"),
                    F.when(~loop & (n_ab > 0), n_ba).otherwise(zero).alias("r"),
                ),
            )
        ).alias("_s")
    ).select("_s.*")
    return (
        per_side.groupBy("account")
        .agg(F.sum("o").alias("n_out"), F.sum("i").alias("n_in"), F.sum("r").alias("n_out_returned"))
        .where((F.col("n_out") > 0) | (F.col("n_in") > 0))
    )


def mutual_pairs(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(a, b)``, ``a < b``: distinct names linked in both directions."""
    return pair_summary(edges, src, dst).where((F.col("n_ab") > 0) & (F.col("n_ba") > 0)).select("a", "b")
