"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A document's fingerprint sums up its word shingles in 64 bits. Two fingerprints are
linked when they differ in few bits. Linked pairs are found by walking a binary trie
of the fingerprints against itself: pairs of nodes are split together, bit by bit, and
a pair is dropped as soon as its paths differ in more bits than allowed.

To spread the walk over a cluster, the 64 bits are cut into ``distance + 2`` blocks. Two
fingerprints within the distance agree on at least two whole blocks, so for every pair of
blocks a trie is built with those blocks as its topmost bits, and each of its subtrees
below them is walked by one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tables import read_table
from kestrel.operators.components import connected_components
from kestrel.scratch import stored

_LANES = np.uint64(0x0101010101010101)
_BLOCK_OF_VALUES = 1 << 18


def simhash64(text: str | None, shingle: int = 3) -> int:
    """The unsigned 64-bit fingerprint of a text; zero for a text without words.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.
    A bit is set when it is set in over half of the XXH64 hashes (seed 42) of the
    shingles, repeats included. A text with fewer words is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    hash_of = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (hash_of(line[a:b], 42) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist())), dtype=np.uint64, count=n
    )
    counts = np.empty((8, 8), dtype=np.int64)  # [byte, bit]
    every_255 = np.arange(0, n, 255)
    for bit in range(8):  # eight counters of one byte each, emptied before they overflow
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, every_255)
        counts[:, bit] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    bits = (2 * counts.reshape(64) > n).astype(np.uint64)
    return int((bits << np.arange(64, dtype=np.uint64)).sum(dtype=np.uint64))


def fingerprint(text: str | Column, shingle: int = 3) -> Column:
    """The SimHash of a text column as a signed long."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        values = np.fromiter((simhash64(t, shingle) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(values.view(np.int64))

    return simhash(F.col(text) if isinstance(text, str) else text)


def close_pairs(values: np.ndarray, fixed_bits: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs in sorted, distinct ``values`` within ``distance`` bits of each other.

    Only pairs that agree on the topmost ``fixed_bits`` count. The frontier of the walk
    holds pairs of trie nodes, each node a range of the sorted values.
    """
    top = values >> np.uint64(64 - fixed_bits) if fixed_bits else np.zeros(len(values), np.uint64)
    starts = np.flatnonzero(np.concatenate([[True], top[1:] != top[:-1]])) if len(values) else np.zeros(0, np.int64)
    ends = np.append(starts[1:], len(values))
    many = ends - starts > 1
    node = (starts[many], ends[many], starts[many], ends[many], np.zeros(many.sum(), np.int64))
    found_a, found_b = [], []
    for bit in range(63 - fixed_bits, -1, -1):
        a0, a1, b0, b1, errors = node
        if not len(a0):
            break
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        a_mid, b_mid = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        two = a0 != b0  # of a node with itself, one of the two mixed pairs is enough
        parts = [
            (a0, a_mid, b0, b_mid, errors),
            (a_mid, a1, b_mid, b1, errors),
            (a0, a_mid, b_mid, b1, errors + 1),
            (a_mid[two], a1[two], b0[two], b_mid[two], errors[two] + 1),
        ]
        a0, a1, b0, b1, errors = (np.concatenate(x) for x in zip(*parts))
        keep = (errors <= distance) & (a0 < a1) & (b0 < b1) & ((a0 != b0) | (a1 - a0 > 1))
        a0, a1, b0, b1, errors = (x[keep] for x in (a0, a1, b0, b1, errors))
        leaf = (a1 - a0 == 1) & (b1 - b0 == 1)
        x, y = a0[leaf], b0[leaf]
        near = np.bitwise_count(values[x] ^ values[y]) <= distance
        found_a.append(x[near])
        found_b.append(y[near])
        node = tuple(v[~leaf] for v in (a0, a1, b0, b1, errors))
    if not found_a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(found_a), np.concatenate(found_b)


def _spanning(a: np.ndarray, b: np.ndarray) -> list[int]:
    """Positions of the links that join two parts not joined before."""
    parent: dict[int, int] = {}
    chosen = []
    for k, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
        for v in (x, y):
            parent.setdefault(v, v)
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        while parent[y] != y:
            parent[y] = y = parent[parent[y]]
        if x != y:
            parent[y] = x
            chosen.append(k)
    return chosen


def fingerprint_links(fingerprints: DataFrame, distance: int = 2, bits_col: str = "fingerprint") -> DataFrame:
    """Links ``(src, dst)`` between distinct fingerprints within ``distance`` bits.

    Links that only join what others found by the same task join already are left out, so
    dense groups give as many links as they have members; connections stay the same.
    """
    blocks = distance + 2
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    choices = list(combinations(range(blocks), 2))

    def reordered(pair: Sequence[int]) -> tuple[Column, int]:
        """The fingerprint with the blocks of ``pair`` moved to the top; how many bits they have."""
        value, at = F.lit(0).cast("long"), 64
        for k in [*pair, *(k for k in range(blocks) if k not in pair)]:
            width = edges[k + 1] - edges[k]
            at -= width
            block = F.shiftrightunsigned(bits_col, edges[k]).bitwiseAND(F.lit((1 << width) - 1))
            value = value.bitwiseOR(F.shiftleft(block, at))
        return value, sum(edges[k + 1] - edges[k] for k in pair)

    order = [reordered(pair) for pair in choices]
    tries = fingerprints.select(bits_col).distinct().select(
        F.col(bits_col).alias("value"),
        F.posexplode(F.array(*[v for v, _ in order])).alias("trie", "path"),
    )
    tops = [n for _, n in order]
    fixed = F.array(*[F.lit(n) for n in tops])
    subtree = F.xxhash64("trie", F.expr("shiftrightunsigned(path, 64 - fixed)"))
    tries = tries.withColumn("fixed", fixed[F.col("trie")]).repartition(subtree).select("trie", "path", "value")

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [(b["trie"].to_numpy(np.int8), b["path"].to_numpy(np.int64), b["value"].to_numpy(np.int64)) for b in batches]
        if not parts:
            return
        trie, path, value = (np.concatenate(x) for x in zip(*parts))
        path = path.view(np.uint64)
        for k, top in enumerate(tops):
            mine = np.flatnonzero(trie == k)
            mine = mine[np.argsort(path[mine])]
            paths, values = path[mine], value[mine]
            subtrees = paths >> np.uint64(64 - top)
            cuts = np.flatnonzero(subtrees[1:] != subtrees[:-1]) + 1
            at = 0
            while at < len(paths):  # whole subtrees, about a block of values at a time
                after = cuts[np.searchsorted(cuts, min(at + _BLOCK_OF_VALUES, len(paths))) :]
                end = int(after[0]) if len(after) else len(paths)
                a, b = close_pairs(paths[at:end], top, distance)
                chosen = _spanning(a, b)
                yield pd.DataFrame({"src": values[at:end][a[chosen]], "dst": values[at:end][b[chosen]]})
                at = end

    return tries.mapInPandas(walk, "src long, dst long")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 3,
    distance: int = 2,
    carry: Sequence[str] = (),
) -> DataFrame:
    """The group of near copies of every row of ``docs``.

    Columns: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` (the smallest id
    that links reach, the row's own included), ``component`` (a fingerprint that names the
    group) and the columns named in ``carry``. Texts without words, null among them, have
    the fingerprint zero and link like others. A null id never names a group unless all ids
    of the group are null.
    """
    rows = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.struct(*carry).alias("carried") if carry else F.lit(0).alias("carried"),
            fingerprint(text_col, shingle).alias("bits"),
        ),
        "fingerprints",
    )
    distinct = stored(rows.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    links = fingerprint_links(distinct, distance, "bits")
    groups = connected_components(links, "src", "dst").toDF("bits", "component")
    groups = distinct.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    groups = stored(groups, "fingerprint_groups")
    smallest = stored(groups.groupBy("component").agg(F.min("first").alias("component_id")), "group_ids")
    named = stored(groups.join(smallest, "component").select("bits", "component", "component_id"), "named_groups")
    return rows.join(named, "bits").select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id",
        F.lower(F.lpad(F.hex("component"), 16, "0")).alias("component"),
        *[F.col("carried")[c].alias(c) for c in carry],
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word shingles differ in at most two bits."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
