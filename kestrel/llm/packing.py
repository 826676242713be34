"""Packing tokenised documents into training sequences of a fixed capacity.

Only lengths matter for packing, and there are no more different lengths than tokens in a
sequence. So the plan is made on a histogram: pieces longer than a third of a sequence are
matched greedily, at most two to a sequence, the longest with the longest that still fits;
shorter ones then go, longest first, to the tightest gap. The plan says which places there
are for each length, and every piece takes the place of its number among the pieces of its
length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.byte_bpe import vocabulary_file
from kestrel.llm.tables import read_table
from kestrel.scratch import stored

_PART = 24_000_000  # bytes of text whose words are told apart at a time
_GATHERED = 1_000_000
_JOINED = 200
_SEPARATOR = "0"
Slot = tuple[int, int, int, int, int]  # length, first number, first sequence, how many, offset


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Slot]:
    """Places for all pieces: ``histogram`` says how many there are of each length.

    A slot serves ``how many`` pieces of its length, from its first number on, one in each
    sequence from the first sequence on, all at the same offset.
    """
    left = {length: n for length, n in histogram.items() if n > 0 and length > 0}
    if left and max(left) > capacity:
        raise ValueError(f"a piece of {max(left)} tokens is longer than a sequence of {capacity}")
    slots: list[Slot] = []
    served: defaultdict[int, int] = defaultdict(int)
    gaps: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> runs of sequences
    sequences = 0

    def place(length: int, first: int, many: int, offset: int) -> None:
        slots.append((length, served[length], first, many, offset))
        served[length] += many

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large[-1]
        partner = bisect_right(large, capacity - length) - 1
        other = large[partner] if partner >= 0 else None
        if other is None:
            many = left[length]
        else:
            many = left[length] // 2 if other == length else min(left[length], left[other])
            if many == 0:  # a last one of its length, whose best partner was itself
                other = large[partner - 1] if partner > 0 else None
                many = 1
        place(length, sequences, many, 0)
        free = capacity - length
        left[length] -= many
        if other is not None:
            place(other, sequences, many, length)
            free -= other
            left[other] -= many
        gaps[free].append((sequences, many))
        sequences += many
        large = [n for n in large if left[n]]

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        many = left[length]
        for gap in range(length, capacity + 1):
            while many and gaps.get(gap):
                first, runs = gaps[gap].pop()
                deep = min(gap // length, many)  # as many of this length as one such gap takes
                used = min(runs, many // deep)
                if used < runs:
                    gaps[gap].append((first + used, runs - used))
                for k in range(deep):
                    place(length, first, used, capacity - gap + k * length)
                gaps[gap - deep * length].append((first, used))
                many -= deep * used
            if not many:
                break
        while many:
            deep = min(capacity // length, many)
            new = many // deep
            for k in range(deep):
                place(length, sequences, new, k * length)
            gaps[capacity - deep * length].append((sequences, new))
            sequences += new
            many -= deep * new
    return slots


class WordIds:
    """Token ids of stretches without ASCII white space, which this kind of vocabulary drops.

    The library costs more for each text it is given than for a short word. So many words go into
    one text, each followed by a separator that is a single token, and the ids are cut there.
    """

    def __init__(self, tokenizer_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # every core has a task of its own
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.separator = self._encode([_SEPARATOR])[0]

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(one.ids, dtype="<u4") for one in found]

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words in one array, and where each word's ids start and how many they are."""
        starts, lengths = np.zeros((2, len(words)), dtype=np.int64)
        joined = [k for k, word in enumerate(words) if _SEPARATOR not in word]
        groups = [joined[k : k + _JOINED] for k in range(0, len(joined), _JOINED)]
        found = self._encode(["".join([f"{words[k]} {_SEPARATOR} " for k in some]) for some in groups])
        ids = np.concatenate([np.zeros(0, dtype="<u4"), *found])
        ends = np.flatnonzero(ids == self.separator[0]) if len(self.separator) == 1 else []
        if len(ends) == len(joined):
            starts[joined] = np.append(0, ends + 1)[:-1]
            lengths[joined] = ends - starts[joined]
        else:  # a vocabulary that has no token for the separator
            joined, ids = [], ids[:0]
        alone = np.setdiff1d(np.arange(len(words)), joined)
        found = self._encode([words[k] for k in alone])
        lengths[alone] = [len(one) for one in found]
        starts[alone] = len(ids) + np.cumsum(lengths[alone]) - lengths[alone]
        return np.concatenate([ids, *found]), starts, lengths


def text_ids(texts: pa.Array, word_ids: WordIds) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all texts in one array, and where each text's ids end. Each distinct word is tokenised once."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = words.flatten().dictionary_encode()
    ids, starts, lengths = word_ids(coded.dictionary.to_pylist())
    codes = coded.indices.to_numpy()
    parts = [np.zeros(0, dtype="<u4")]
    for at in range(0, len(codes), _GATHERED):
        own = codes[at : at + _GATHERED]
        many = lengths[own]
        parts.append(ids[np.repeat(starts[own] - np.cumsum(many) + many, many) + np.arange(many.sum())])
    word_ends = np.append(0, np.cumsum(lengths[codes]))
    return np.concatenate(parts), word_ends[np.cumsum(pc.list_value_length(words).to_numpy())]


def parts_of(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``_PART`` bytes each; a longer text is a part of its own."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64))
    start = 0
    while start < len(sizes):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + _PART, side="right")))
        yield start, end
        start = end


@lru_cache(maxsize=1)
def _word_ids(tokenizer_path: str) -> WordIds:
    return WordIds(tokenizer_path)


def token_pieces(
    docs: DataFrame, id_col: str, text_col: str, tokenizer_path: str, capacity: int, end_id: int, keep_ids: bool = False
) -> DataFrame:
    """Tokenised pieces of every document, with each piece's number among those of its length in its task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = _word_ids(tokenizer_path)
        task = TaskContext.get().partitionId()
        seen: defaultdict[int, int] = defaultdict(int)
        last = np.array([end_id], dtype="<u4").tobytes()
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "number", "ids"]
        long, short = pa.int64(), pa.int32()
        schema = pa.schema(list(zip(names, [long, short, long, long, long, short, long, pa.binary()])))
        for batch in batches:
            for first, end in parts_of(batch["text"]):
                ids, ends = text_ids(batch["text"].slice(first, end - first), word_ids)
                rows = []
                for doc_id, a, b in zip(batch["doc_id"].slice(first, end - first).to_pylist(), [0, *ends[:-1]], ends):
                    whole = ids[a:b].tobytes() + last
                    for piece, start in enumerate(range(0, len(whole), 4 * capacity)):
                        own = whole[start : start + 4 * capacity]
                        length = len(own) // 4
                        rows.append((doc_id, piece, start // 4, length, zlib.crc32(own), task, seen[length], own if keep_ids else None))
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, number long, ids binary"
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    end_id: int = 0,
    keep_ids: bool = False,
) -> DataFrame:
    """Where every piece of every document goes: ``sequence_id`` and ``offset``.

    Each document is its token ids and ``end_id``; one longer than ``capacity`` is cut into
    pieces of that length, with the rest as the last piece. Null counts as the empty text,
    which is the end token alone; rows that repeat an id are packed each on their own. With
    ``keep_ids`` the packed 32-bit ids of each piece come along in ``ids``.
    """
    pieces = stored(token_pieces(docs, id_col, text_col, tokenizer_path, capacity, end_id, keep_ids), "pieces")
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("many"))
    histogram = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("many").alias("n")).collect()}
    slots = sorted(plan_sequences(histogram, capacity))
    table = np.array(slots, dtype=np.int64).reshape(-1, 5).T
    plan = docs.sparkSession.sparkContext.broadcast(table)  # bounded by the number of lengths, not by the data

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        lengths, firsts, sequences, _, offsets = plan.value
        # numbers are below 2^48, so one sorted key finds the slot of a length and number
        k = np.searchsorted((lengths << 48) | firsts, (length.to_numpy() << 48) | number.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[k] + number.to_numpy() - firsts[k], "offset": offsets[k]})

    earlier = F.sum("many").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    before = counts.select("length", "task", F.coalesce(earlier, F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["length", "task"]).withColumn("at", place("length", F.col("before") + F.col("number")))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset"]
    return numbered.select(*columns, *(["ids"] if keep_ids else []))


def packed_documents(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return pack_documents(docs, vocabulary_file("word_bpe_49k.json", folder))
