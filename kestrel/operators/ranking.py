"""Ranks that depend on each other, and the best few rows of every key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.scratch import stored


def top_per_key(df: DataFrame, key: str, order_by: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each key with their rank.

    Spark drops all but ``k`` rows a key within each task before it shuffles them, so the rows
    of a key that holds a large share of the table never meet in one task.
    """
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn(rank_col, rank).where(F.col(rank_col) <= k)


def page_rank(
    edges: DataFrame, src: str = "src", dst: str = "dst", damping: float = 0.85, tolerance: float = 0.001, steps: int = 3
) -> DataFrame:
    """``(account, page_rank)`` for every name on an edge; ranks sum to 1.

    An edge counts once however often it is repeated, and a self-link not at all. An account that
    links to nobody shares its rank among all. As that adds the same to every account, ranks are
    found without it, as multiples of the share that each is given, and scaled at the end.

    Every rank is within ``tolerance`` of the exact solution, relative to itself: if a round changes
    no rank by more than a part of the given share, what later rounds add is at most that part of
    the rank, since both spread over the links in the same way.

    Names are replaced by numbers first, so a step moves two numbers a link. A round of a few
    ``steps`` is stored: a lost executor costs a reread, and a hub's links can be split over tasks.
    """
    names = edges.select(F.explode(F.array(src, dst)).alias("account")).where(F.col("account").isNotNull()).distinct()
    names = stored(names.withColumn("id", F.monotonically_increasing_id()), "accounts")
    links = edges.where(F.col(src) != F.col(dst)).select(F.col(src).alias("s"), F.col(dst).alias("d")).distinct()
    links = stored(links.join(names.toDF("s", "a"), "s").join(names.toDF("d", "b"), "d").select("a", "b"), "links")
    senders = stored(links.groupBy("a").agg((F.lit(damping) / F.count("*")).alias("share")), "senders")
    links = stored(links.join(senders, "a"), "weighted_links")

    ranks = names.join(senders.select(F.col("a").alias("id"), F.lit(True).alias("sends")), "id", "left")
    ranks = stored(ranks.select("id", F.coalesce("sends", F.lit(False)).alias("sends"), F.lit(1.0).alias("rank")), "ranks")
    given = ranks.select("id", F.lit(1.0).alias("rank"))
    sums = [F.sum("rank"), F.coalesce(F.sum(F.when(F.col("sends"), F.col("rank"))), F.lit(0.0))]
    many, sent = ranks.agg(*sums).first()
    total, change = many, float("inf")
    while many and change > tolerance / 2:
        # The scale at which the sum of all ranks stays as it is.
        ranks = ranks.select("id", "sends", (F.col("rank") * many / (total - damping * sent)).alias("before"))
        value = ranks.select("id", F.col("before").alias("rank"))
        for _ in range(steps):
            moved = links.join(value.toDF("a", "rank"), "a").select(F.col("b").alias("id"), (F.col("rank") * F.col("share")).alias("part"))
            value = moved.union(given).groupBy("id").agg(F.sum("part").alias("rank"))
        ranks = stored(ranks.join(value, "id"), "ranks")
        total, sent, change = ranks.agg(*sums, F.max(F.abs(F.col("rank") - F.col("before")))).first()
    return names.join(ranks, "id").select("account", (F.col("rank") / F.lit(total or 1.0)).alias("page_rank"))
