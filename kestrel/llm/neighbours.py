"""Approximate nearest neighbours over graphs built by NN-descent.

Vectors are dealt over shards that fit a task. In each, a graph starts from vectors that fall
close together along random directions. It is then improved in rounds: a vector is introduced to
those linked with its neighbours and keeps the nearest it has met, until hardly any link
changes. A query walks the graph of every shard greedily: it looks at the neighbours of the nearest
vectors found so far, until it has seen those of all that are near enough to matter. How many that are
follows from the recall that some of the queries reach, compared with a scan of the shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.tables import read_table
from kestrel.scratch import stored

SHARD = 16_384  # vectors
_BLOCK = 512
_SETTLED = 0.01  # the share of new links at which a graph counts as finished


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and vectors as doubles, without those that are null, empty, zero or not finite throughout."""
    vector = F.col(vector_col).cast("array<double>")
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
    return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(~bad & F.exists("vector", lambda x: x != 0))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances along the last axis, in double precision and summed in order."""
    return np.sqrt(np.add.accumulate((a - b) ** 2, axis=-1)[..., -1])


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """About the squared distances of all rows of ``a`` from all rows of ``b``."""
    return np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T), 0)


def _first(gaps: np.ndarray, k: int, *others: np.ndarray) -> list[np.ndarray]:
    """The ``k`` smallest gaps of each row in order, with what stands at their places in the others."""
    near = np.argpartition(gaps, k - 1, axis=1)[:, :k] if k < gaps.shape[1] else np.broadcast_to(np.arange(gaps.shape[1]), gaps.shape)
    near = np.take_along_axis(near, np.argsort(np.take_along_axis(gaps, near, axis=1), axis=1, kind="stable"), axis=1)
    return [np.take_along_axis(each, near, axis=1) for each in (gaps, *others)]


class Graph:
    """The vectors of one shard, each linked with about its ``k`` nearest, both ways."""

    def __init__(self, vectors: np.ndarray, k: int, views: int = 8, seed: int = 3):
        self.whole, self.middle = vectors, vectors.mean(axis=0)
        self.vectors = (vectors - self.middle).astype(np.float32)
        self.norms = (self.vectors**2).sum(axis=1)
        every = np.arange(len(vectors))
        self.near = np.repeat(every[:, None], k, axis=1)  # a vector stands for a neighbour that it lacks
        self.gaps = np.full(self.near.shape, np.inf, dtype=np.float32)
        for planes in np.random.default_rng(seed).normal(size=(views, 16, vectors.shape[1])).astype(np.float32):
            self.order = np.argsort((self.vectors @ planes.T > 0) @ (1 << np.arange(16)), kind="stable")
            for start in range(0, len(every), _BLOCK):
                some = self.order[start : start + _BLOCK]
                self._meet(some, np.broadcast_to(some, (len(some), len(some))), _squares(self.vectors[some], self.vectors[some]))
        new = self.near.size
        while new > _SETTLED * self.near.size:
            self._link_back()
            new = sum(self._introduce(every[start : start + 128]) for start in range(0, len(every), 128))
        self._link_back()

    def _meet(self, some: np.ndarray, met: np.ndarray, gaps: np.ndarray) -> int:
        """Keep the nearest of what some vectors have and have met; returns how many links are new."""
        k = self.near.shape[1]
        gaps[met == some[:, None]] = np.inf
        gaps, met = _first(gaps, 2 * k, met)
        ids, gaps = np.hstack([self.near[some], met]), np.hstack([self.gaps[some], gaps])
        order = np.argsort(ids, axis=1, kind="stable")  # what a vector has comes before the same met again
        ids, gaps = np.take_along_axis(ids, order, axis=1), np.take_along_axis(gaps, order, axis=1)
        gaps[:, 1:][ids[:, 1:] == ids[:, :-1]] = np.inf
        self.gaps[some], self.near[some], order = _first(gaps, k, ids, order)
        return int(((order >= k) & np.isfinite(self.gaps[some])).sum())

    def _link_back(self) -> None:
        """Link each vector with its neighbours and with the nearest of those that have it as theirs."""
        many, k = self.near.shape
        order = np.lexsort((self.gaps.reshape(-1), self.near.reshape(-1)))
        of, to = order // k, self.near.reshape(-1)[order]
        place = np.arange(len(to)) - np.searchsorted(to, to)
        back = np.repeat(np.arange(many)[:, None], k, axis=1)
        back[to[place < k], place[place < k]] = of[place < k]
        self.links = np.hstack([self.near, back])

    def _introduce(self, some: np.ndarray) -> int:
        k = self.near.shape[1]
        hosts = self.links[some][:, [*range(0, k, 8), *range(k, 2 * k, 8)]]
        met = self.links[hosts].reshape(len(some), -1)
        products = (self.vectors[met] @ self.vectors[some][:, :, None])[:, :, 0]
        return self._meet(some, met, np.maximum(self.norms[some][:, None] + self.norms[met] - 2 * products, 0))

    def walk(self, wanted: np.ndarray, reach: int, width: int = 8) -> np.ndarray:
        """The nearest ``reach`` vectors that each query finds, about in order.

        A query starts from vectors spread over the shard. In each round it looks at the links of the ``width``
        nearest that it hasn't looked at yet, until it has looked at the nearest ``reach``.
        """
        many, reach = len(self.vectors), min(reach, len(self.vectors))
        starts = self.order[np.linspace(0, many - 1, min(many, 8 * reach)).astype(int)]
        seen = np.zeros((len(wanted), many), dtype=bool)
        seen[:, starts] = True
        gaps, ids = _first(_squares(wanted, self.vectors[starts]), reach, np.broadcast_to(starts, (len(wanted), len(starts))))
        to_look = np.ones(ids.shape, dtype=bool)
        while to_look.any():
            now = to_look & (np.cumsum(to_look, axis=1) <= width)
            to_look &= ~now
            query = np.nonzero(now)[0]
            met = self.links[ids[now]]
            keys = (query[:, None] * many + met)[~seen[query[:, None], met]]
            query, met = np.divmod(np.unique(keys), many)
            seen[query, met] = True
            each = np.bincount(query, minlength=len(wanted))
            place = np.arange(len(query)) - np.repeat(np.cumsum(each) - each, each)
            new_ids, new_gaps = np.zeros((len(wanted), each.max()), dtype=ids.dtype), np.full((len(wanted), each.max()), np.inf, dtype=gaps.dtype)
            new_ids[query, place] = met
            new_gaps[query, place] = ((self.vectors[met] - wanted[query]) ** 2).sum(axis=1)
            looks = np.hstack([to_look, np.isfinite(new_gaps)])
            gaps, ids, to_look = _first(np.hstack([gaps, new_gaps]), reach, np.hstack([ids, new_ids]), looks)
        return ids

    def reach_for(self, wanted: np.ndarray, k: int, reach: int, recall: float) -> int:
        """``reach``, doubled until queries find the share ``recall`` of their ``k`` nearest."""
        true = _first(_squares(wanted, self.vectors), k, np.broadcast_to(np.arange(len(self.vectors)), (len(wanted), len(self.vectors))))[1]
        while reach < len(self.vectors):
            found = self.walk(wanted, reach)
            if np.mean([np.isin(a, b).mean() for a, b in zip(true, found)]) >= recall:
                break
            reach *= 2
        return reach


def search_shards(vectors: DataFrame, queries: DataFrame, k: int, shards: int, links: int, reach: int, recall: float, sample: int) -> DataFrame:
    """``(query, id, gap)``: the ``k`` nearest other vectors that each query finds in every shard.

    ``queries`` holds ids of ``vectors``. Each shard is one task, to which all queries go.
    """
    asked = vectors.join(queries.select("id"), "id", "left_semi")
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    both = vectors.select(shard.alias("shard"), F.lit(False).alias("asks"), "id", "vector").union(
        asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))), F.lit(True), "id", "vector")
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, graph, far = [], None, reach
        for batch in batches:
            for asks, rows in batch.groupby("asks", sort=True):
                names, wanted = rows["id"].to_numpy(), np.stack(rows["vector"].to_list())
                if not asks:
                    parts.append((names, wanted))
                    continue
                if graph is None:
                    if not parts:
                        return
                    ids, graph = np.concatenate([p[0] for p in parts]), Graph(np.concatenate([p[1] for p in parts]), links)
                    some = (wanted[:: -(-len(wanted) // sample)] - graph.middle).astype(np.float32)
                    far = graph.reach_for(some, k + 1, reach, recall)
                for start in range(0, len(names), 256):
                    name, vector = names[start : start + 256], wanted[start : start + 256]
                    found = graph.walk((vector - graph.middle).astype(np.float32), far)[:, : 2 * k + 2]
                    gaps = distances(graph.whole[found], vector[:, None])
                    gaps[ids[found] == name[:, None]] = np.inf
                    order = np.lexsort((ids[found], gaps), axis=1)[:, :k]
                    table = {"query": np.repeat(name, order.shape[1]), "id": np.take_along_axis(ids[found], order, axis=1).reshape(-1)}
                    table = pd.DataFrame({**table, "gap": np.take_along_axis(gaps, order, axis=1).reshape(-1)})
                    yield table[np.isfinite(table["gap"])]

    dealt = both.repartitionById(shards, "shard").sortWithinPartitions("asks", "id").select("asks", "id", "vector")
    return dealt.mapInPandas(search, "query long, id long, gap double")


def nearest_neighbours(
    rows: DataFrame,
    queries: Column,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    graph_links: int = 32,
    reach: int = 20,
    recall: float = 0.93,
    sample: int = 100,
) -> DataFrame:
    """The ``k`` nearest other rows of every row for which ``queries`` (a condition on ``id``) holds.

    Columns: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean distance. Equal
    distances are ordered by id. Rows with the same vector are one vector of the graph and come
    back as rows of their own. Vectors that are null, zero or not finite take no part; all
    others must have the same length. Ids are unique; of rows that repeat an id one counts.
    A query looks at the links of its ``reach`` nearest in each shard. That doubles until
    a ``sample`` of the queries finds the share ``recall`` of its true neighbours there.
    """
    every = stored(usable_vectors(rows, id_col, vector_col).dropDuplicates(["id"]), "vectors")
    vectors = stored(every.groupBy("vector").agg(F.min("id").alias("id")).select("id", "vector"), "distinct_vectors")
    names = stored(every.join(vectors.withColumnRenamed("id", "name"), "vector").select("id", "name"), "names")
    asked = names.where(queries)
    starts = stored(asked.select(F.col("name").alias("id")).distinct(), "starts")
    shards = max(1, -(-vectors.count() // SHARD))
    found = search_shards(vectors, starts, k, shards, graph_links, max(reach, k + 1), recall, sample)
    pools = stored(found.union(starts.select("id", "id", F.lit(0.0))), "pools")
    # A query needs no more than its k nearest vectors, and of each no more than k rows beside itself.
    pools = pools.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy("gap", "id"))).where(F.col("place") <= k + 1)
    copies = names.withColumn("place", F.row_number().over(Window.partitionBy("name").orderBy("id"))).where(F.col("place") <= k + 1)
    answers = (
        asked.select(F.col("id").alias("query_id"), F.col("name").alias("query"))
        .join(pools.select("query", F.col("id").alias("name"), "gap"), "query")
        .join(copies.select("name", F.col("id").alias("vec_id")), "name")
        .where("vec_id <> query_id")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("gap", "vec_id"))
    return answers.select("query_id", rank.alias("rank"), "vec_id", F.col("gap").alias("score")).where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("id") % 100 == 0, vector_col="embedding")
