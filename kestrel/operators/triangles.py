"""Triangles of an undirected graph, without pairing up the neighbours of a hub."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.edges import pair_summary
from kestrel.scratch import stored


def triangle_counts(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(account, n_neighbours, n_triangles, clustering)`` for every account with a neighbour.

    Direction, repeats and self-links don't count. Each link is turned towards the end with more
    neighbours. So turned, no account has more than the root of twice the number of links ahead of
    it, however many it has in all, and a triangle is a link whose ends share an account ahead.
    """
    pairs = stored(pair_summary(edges, src, dst).where("n_self = 0").select("a", "b"), "pairs")
    degrees = pairs.select(F.explode(F.array("a", "b")).alias("account")).groupBy("account").agg(F.count("*").alias("n_neighbours"))
    degrees = stored(degrees.withColumn("id", F.monotonically_increasing_id()), "degrees")
    place = degrees.select("account", F.struct("n_neighbours", "id").alias("place"))
    turned = pairs.join(place.toDF("a", "at_a"), "a").join(place.toDF("b", "at_b"), "b").select(
        F.least("at_a", "at_b")["id"].alias("u"), F.greatest("at_a", "at_b")["id"].alias("v")
    )
    turned = stored(turned, "turned_links")
    ahead = stored(turned.groupBy("u").agg(F.collect_list("v").alias("ahead")), "ahead")
    both = turned.join(ahead, "u").join(ahead.toDF("v", "ahead_of_v"), "v")
    third = both.select("u", "v", F.array_intersect("ahead", "ahead_of_v").alias("third")).where(F.size("third") > 0)
    shares = F.concat(
        F.array(*[F.struct(F.col(c).alias("id"), F.size("third").cast("long").alias("n")) for c in ("u", "v")]),
        F.transform("third", lambda w: F.struct(w.alias("id"), F.lit(1).cast("long").alias("n"))),
    )
    found = third.select(F.explode(shares).alias("s")).groupBy("s.id").agg(F.sum("s.n").alias("n"))
    n, many = F.coalesce("n", F.lit(0).cast("long")), F.col("n_neighbours")
    clustering = F.when(many > 1, n / (many * (many - 1) / 2)).otherwise(0.0)
    return degrees.join(found, "id", "left").select("account", "n_neighbours", n.alias("n_triangles"), clustering.alias("clustering"))
