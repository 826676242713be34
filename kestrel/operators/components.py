"""Connected components by repeated contraction of an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.scratch import stored


def _undirected(edges: DataFrame, a, b) -> DataFrame:
    """One row per pair of different ends, smaller end first; pairs with a null end go."""
    return edges.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where(
        a.isNotNull() & b.isNotNull() & (a != b)
    ).distinct()


def connected_components(edges: DataFrame, src: str = "a", dst: str = "b") -> DataFrame:
    """The component of every vertex that has an edge: ``(vertex, component)``.

    ``component`` is the smallest vertex of the component. Loops and edges with a
    null end say nothing about connections and are ignored; an edge list without
    others gives no rows.

    In each round every vertex moves to the neighbour (or itself) that comes first
    in an order drawn anew for the round, and edges are rewritten to the vertices
    their ends moved to. Loops and repeats drop out, so the edge list shrinks by a
    constant factor a round, whatever the shape of the graph. Both sides of every
    join are stored tables, so the rows of a hub vertex can be split over tasks.
    """
    left = stored(_undirected(edges, F.col(src), F.col(dst)), "edges")
    moves: list[DataFrame] = []
    while not left.isEmpty():
        drawn = F.lit(len(moves))
        both = left.select("a", "b").union(left.select("b", "a"))
        move = both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b", drawn).alias("r"), F.col("b").alias("v"))).alias("m"))
        own = F.struct(F.xxhash64("a", drawn).alias("r"), F.col("a").alias("v"))
        move = stored(move.select(F.col("a").alias("vertex"), F.least("m", own)["v"].alias("to")), "moves")
        ends = left.join(move.toDF("a", "to_a"), "a").join(move.toDF("b", "to_b"), "b")
        left = stored(_undirected(ends, F.col("to_a"), F.col("to_b")), "edges")
        moves.append(move)
    if not moves:
        return left.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    roots = moves[-1]
    for move in reversed(moves[:-1]):
        later = roots.toDF("to", "root")
        roots = move.join(later, "to", "left").select("vertex", F.coalesce("root", "to").alias("to"))
    roots = stored(roots, "roots")
    smallest = stored(roots.groupBy("to").agg(F.min("vertex").alias("component")), "components")
    return roots.join(smallest, "to").select("vertex", "component")
