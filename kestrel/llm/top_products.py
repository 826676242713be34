"""Exact search for the highest inner products of integer vectors, by pruned blocks.

A vector's components are the weights of its terms. All vectors are put in one order, with those
that share their strongest term side by side, and cut into ranges: blocks of a few hundred, and
shards of many blocks that fit a task. A block's largest and smallest weight of each term bound
every score in it. A query scores blocks in the order of their bounds and stops in a shard as soon
as the next bound is below the k-th best score it has. It starts with the shard it lies in itself;
what it finds there is the bar for all others, so those seldom send back more than they must.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.tables import read_table
from kestrel.operators.ordering import with_position
from kestrel.scratch import stored

BLOCK = 256
SHARD = 32_768
_NOTHING = -np.iinfo(np.int64).max  # its negative is a 64-bit integer too
_FOUND = "query_id long, vec_id long, score long"


def integer_vectors(rows: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Ids and vectors of ``floor(scale * component)``, without vectors that are null or hold a null or non-finite one."""
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(~bad)
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("long")))
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all rows of ``b``, both of 64-bit integers."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), dtype=np.int64)
    largest = a.shape[1] * float(np.abs(a).max()) * float(np.abs(b).max())
    if largest < 2**53:  # every partial sum is an integer that a double holds
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


class Shard:
    """A range of vectors in blocks, with the extremes of every term in each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block: int = BLOCK):
        order = np.lexsort((ids, np.arange(len(ids)) // block))  # of equal scores the smaller id comes first
        self.ids, self.vectors = ids[order], vectors[order]
        self.starts = np.arange(0, len(ids), block)
        self.highs = np.maximum.reduceat(vectors, self.starts).astype(np.float64)
        self.lows = np.minimum.reduceat(vectors, self.starts).astype(np.float64)
        self.block = block
        self.scored = 0

    def best(self, names: np.ndarray, wanted: np.ndarray, bar: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of each query's ``k`` best other vectors that reach its bar; the rest is ``_NOTHING``."""
        bounds = np.maximum(wanted, 0.0) @ self.highs.T + np.minimum(wanted, 0.0) @ self.lows.T
        bounds += 1e-12 * (np.abs(wanted) @ np.maximum(np.abs(self.highs), np.abs(self.lows)).T)  # more than rounding can take
        order = np.argsort(-bounds, axis=1, kind="stable")
        scores = np.full((len(names), k), _NOTHING)
        ids = np.full((len(names), k), np.iinfo(np.int64).max)
        every = np.arange(len(names))
        for turn in range(len(self.starts)):
            block = order[:, turn]
            going = bounds[every, block] >= np.maximum(scores[:, -1], bar)
            if not going.any():
                break
            for one in np.unique(block[going]):
                asking = np.flatnonzero(going & (block == one))
                here = slice(self.starts[one], self.starts[one] + self.block)
                found = products(wanted[asking], self.vectors[here])
                self.scored += found.size
                found[self.ids[here] == names[asking, None]] = _NOTHING
                near = np.argsort(-found, axis=1, kind="stable")[:, :k]
                both = np.hstack([scores[asking], np.take_along_axis(found, near, axis=1)])
                both_ids = np.hstack([ids[asking], self.ids[here][near]])
                keep = np.lexsort((both_ids, -both), axis=1)[:, :k]
                scores[asking] = np.take_along_axis(both, keep, axis=1)
                ids[asking] = np.take_along_axis(both_ids, keep, axis=1)
        scores[scores < bar[:, None]] = _NOTHING
        return scores, ids


def searched(placed: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The best of one shard for each row of ``asked``, which names the shard and the score to reach."""
    both = placed.select("shard", "place", "id", "vector", F.lit(_NOTHING).alias("bar")).union(
        asked.select("shard", F.lit(-1).cast("long"), "id", "vector", "bar")
    )
    asks = F.col("place") < 0
    both = both.repartition("shard").sortWithinPartitions("shard", asks, "place").select("shard", asks.alias("asks"), "id", "vector", "bar")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, parts, shard = None, [], None
        for batch in batches:
            for (at, asks), rows in batch.groupby(["shard", "asks"], sort=True):
                if at != name:
                    name, parts, shard = at, [], None
                ids, vectors = rows["id"].to_numpy(), np.stack(rows["vector"].to_list()).astype(np.int64)
                if not asks:
                    parts.append((ids, vectors))
                    continue
                if shard is None:
                    shard = Shard(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
                    parts = []
                for start in range(0, len(ids), 2048):
                    some = slice(start, start + 2048)
                    scores, found = shard.best(ids[some], vectors[some], rows["bar"].to_numpy()[some], k)
                    query, _ = good = np.nonzero(scores > _NOTHING)
                    yield pd.DataFrame({"query_id": ids[some][query], "vec_id": found[good], "score": scores[good]})

    return both.mapInPandas(search, _FOUND)


def top_products(
    rows: DataFrame, queries: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "vector", scale: int = 1024
) -> DataFrame:
    """The ``k`` highest integer inner products of every row for which ``queries`` (a condition on ``id``) holds.

    Columns: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``. All rows but the query's own are
    candidates; equal scores are ordered by id. Components count as ``floor(scale * x)``. Vectors
    that are null or hold a null or non-finite component take no part, nor do rows without an id; of
    rows that repeat an id the one with the smallest vector counts. A shorter vector is zero beyond
    its end. Scores must fit a 64-bit integer.
    """
    whole = stored(integer_vectors(rows, id_col, vector_col, scale), "integer_vectors")
    size = whole.agg(F.max(F.size("vector"))).first()[0] or 1
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("vector")))
    strongest = F.array_position("vector", F.array_max("vector"))
    ordered = with_position(whole.select("id", padded.alias("vector")), [strongest, "id"], "place")
    placed = stored(ordered.withColumn("shard", F.floor((F.col("place") - 1) / SHARD)), "placed_vectors")
    shards = placed.agg(F.max("shard")).first()[0] or 0

    asked = placed.where(queries).select("id", "vector", "shard")
    near = stored(searched(placed, asked.withColumn("bar", F.lit(_NOTHING)), k), "own_shard")
    bars = near.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).otherwise(_NOTHING).alias("bar"))
    others = (
        asked.withColumnRenamed("shard", "own")
        .join(bars, F.col("id") == F.col("query_id"), "left")
        .select("id", "vector", F.coalesce("bar", F.lit(_NOTHING)).alias("bar"), "own", F.explode(F.sequence(F.lit(0), F.lit(shards))).alias("shard"))
        .where("shard <> own")
    )
    found = near.union(searched(placed, others, k)) if shards else near
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    return top_products(read_table(spark, tables_dir, "embeddings"), F.col("id") % 100 == 0, vector_col="embedding")
