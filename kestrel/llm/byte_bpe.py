"""Byte-level BPE by replaying merges over many words at once.

Texts are cut into words by the vocabulary's split pattern. All distinct words of a batch
are encoded together: an inverted index says at which places a pair of tokens stands, and
merges are applied in rank order, each at all its places, updating only the neighbours it
touches. Decoding looks the bytes of every id up again.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tables import read_table

# White space is spelled out as the Unicode property, which \s is not in every library.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# The same for ASCII texts, where the standard library is faster.
_ASCII_SPLIT = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII
)
_REMEMBERED = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeReplay:
    """An encoder and decoder for one vocabulary; remembers words it has met."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.token[rank] = token
        self.byte_id = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.merged: dict[int, int] = {}  # pair of ids -> id of both together, or -1
        self.known: dict[str, bytes] = {}
        # Tokens that, once made, can be part of a token of lower rank.
        self.early = {
            part
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (a := ranks.get(token[:cut])) is not None and (b := ranks.get(token[cut:])) is not None
            for part in (a, b)
            if part > rank
        }

    def _merge_of(self, pair: int) -> int:
        found = self.merged.get(pair)
        if found is None:
            found = self.ranks.get(self.token[pair >> 32] + self.token[pair & 0xFFFFFFFF], -1)
            self.merged[pair] = found
        return found

    def _makes_sooner(self, merge: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where the merged token and a neighbour, or two merged ones, would merge before ``merge``."""
        sooner = np.full(len(left), 0 <= self._merge_of(merge << 32 | merge) < merge)
        for side, pairs in ((left, left << 32 | merge), (right, merge << 32 | right)):
            there = np.flatnonzero(side >= 0)
            distinct, which = np.unique(pairs[there], return_inverse=True)
            lower = np.array([0 <= self._merge_of(pair) < merge for pair in distinct.tolist()], dtype=bool)
            sooner[there] |= lower[which]
        return sooner

    def replay(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as packed little-endian 32-bit integers."""
        if not words:
            return []
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        ends = np.cumsum(lengths + 1)  # a free place after each word keeps pairs within words
        word_of = np.repeat(np.arange(len(words)), lengths + 1)
        free = np.zeros(int(ends[-1]), dtype=bool)
        free[ends - 1] = True
        ids = np.full(len(free), -1, dtype=np.int64)
        ids[~free] = self.byte_id[np.frombuffer(b"".join(words), dtype=np.uint8)]
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)

        index: dict[int, list[tuple[int, np.ndarray]]] = {}  # merge -> pairs that it joins and their places
        waiting: list[int] = []

        def enter(places: np.ndarray, pairs: np.ndarray) -> None:
            """Add places, each with the pair that begins there, to the index."""
            order = np.argsort(pairs, kind="stable")
            pairs, places = pairs[order], places[order]
            cuts = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])).tolist()
            for pair, start, end in zip(pairs[cuts].tolist(), cuts, [*cuts[1:], len(pairs)]):
                merge = self.merged.get(pair)
                if merge is None:
                    merge = self._merge_of(pair)
                if merge < 0:
                    continue
                if merge not in index:
                    index[merge] = []
                    heappush(waiting, merge)
                index[merge].append((pair, places[start:end]))

        first = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
        if len(first):
            enter(first, ids[first] << 32 | ids[first + 1])
        while waiting:
            merge = heappop(waiting)
            standing = []
            for pair, places in index.pop(merge):  # a neighbour may have taken one of the two meanwhile
                standing.append(places[(ids[places] == pair >> 32) & (ids[np.minimum(after[places], len(ids) - 1)] == pair & 0xFFFFFFFF)])
            places = standing[0] if len(standing) == 1 else np.unique(np.concatenate(standing))
            if not len(places):
                continue
            if len(standing) == 1:
                places = np.unique(places) if len(places) > 1 else places
            if len(places) > 1:
                number = np.arange(len(places))  # of places that overlap, take every other one from the left
                overlaps = np.concatenate([[False], after[places[:-1]] == places[1:]])
                taken = places
                if overlaps.any():
                    taken = places[(number - np.maximum.accumulate(np.where(overlaps, 0, number))) % 2 == 0]
                if merge in self.early:
                    sooner = self._makes_sooner(merge, ids[before[taken]], ids[after[after[taken]]])
                    if sooner.any():  # in those words, what the first place makes goes before the next place
                        slow = np.isin(word_of[places], word_of[taken[sooner]])
                        opening = np.concatenate([[True], word_of[places[1:]] != word_of[places[:-1]]])
                        later = places[slow & ~opening]
                        if len(later):
                            index[merge] = [(int(ids[at]) << 32 | int(ids[after[at]]), np.array([at])) for at in later.tolist()]
                            heappush(waiting, merge)
                        taken = np.union1d(places[slow & opening], taken[~np.isin(word_of[taken], word_of[taken[sooner]])])
                places = taken
            right = after[places]
            nearest = after[right]
            ids[places], ids[right] = merge, -2
            after[places] = nearest
            before[nearest] = places
            left = before[places]
            left, here = left[ids[left] >= 0], places[ids[nearest] >= 0]
            touched = np.concatenate([left, here])
            if len(touched):
                enter(touched, ids[touched] << 32 | ids[after[touched]])
        alive = ids >= 0
        packed = ids[alive].astype("<u4").tobytes()
        cuts = np.concatenate([[0], np.cumsum(alive)[ends - 1]]) * 4
        return [packed[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text, packed."""
        split = [(_ASCII_SPLIT if text.isascii() else SPLIT).findall(text) for text in texts]
        if len(self.known) > _REMEMBERED:
            self.known.clear()
            self.merged.clear()
        new = list(set().union(*split).difference(self.known))
        self.known.update(zip(new, self.replay([word.encode("utf-8", "replace") for word in new])))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> bytes:
        token = self.token
        return b"".join([token[k] for k in np.frombuffer(ids, dtype="<u4").tolist()])


@lru_cache(maxsize=1)
def merge_replay(ranks_path: str) -> MergeReplay:
    """One per process, so that a worker's tasks share the words it has met, and its memory."""
    return MergeReplay(read_ranks(ranks_path))


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _in_parts(texts: list[str], characters: int = 3_000_000) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= characters:
            yield part
            part, size = [], 0
    if part:
        yield part


def byte_bpe_ids(text: str | Column, ranks_path: str) -> Column:
    """The token ids of a text column as packed little-endian unsigned 32-bit integers.

    Null counts as the empty text, which has no ids. Strings of special tokens are ordinary text.
    """

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = merge_replay(ranks_path)
        for texts in batches:
            yield pd.Series([ids for part in _in_parts([t or "" for t in texts]) for ids in codec.encode(part)], dtype=object)

    return encode(F.col(text) if isinstance(text, str) else text)


def byte_bpe_text(ids: str | Column, ranks_path: str) -> Column:
    """The bytes that packed token ids stand for; null stays null."""

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = merge_replay(ranks_path)
        for packed in batches:
            yield pd.Series([None if p is None else codec.decode(p) for p in packed], dtype=object)

    return decode(F.col(ids) if isinstance(ids, str) else ids)


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Token counts and checksums of every document's ids and of the text they decode to."""
    path = vocabulary_file("byte_bpe_multi_50k.tiktoken", folder)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = merge_replay(path)
        for texts in batches:
            rows = []
            for part in _in_parts([t or "" for t in texts]):
                for ids in codec.encode(part):
                    rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", digest("text").alias("d")).select("doc_id", "d.n_tokens", "d.ids_sha256", "d.decoded_sha256")
