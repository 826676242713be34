"""Alignment of the tokens that two tokenizers make of the same text.

Tokens of both are intervals of bytes. Sorted by their starts, they fall into groups: a group
ends where the next token starts at or after everything seen so far, which is where a token of
either tokenizer ends. All tokens of one group are linked with each other, and a link weighs as
much as there are documents with it.

Documents are worked through in chunks of bounded text. Where no token of either
vocabulary goes on after a word and a space, texts are cut into stretches at single spaces and each
distinct stretch of a chunk is aligned once. What other tasks know about a chunk's links comes back to the chunk as one
row for each distinct pair of ids, not for each document.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.byte_bpe import SPLIT, MergeReplay, read_ranks, vocabulary_file
from kestrel.llm.tables import read_table
from kestrel.scratch import stored

CHUNK = 2_000_000  # characters
_IN_A_PART = 15_000  # stretches
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_LONG_GAP = re.compile(r"\s{1000}")
_TOGETHER = 1000  # stretches that are tokenised in one text
_AT_ONCE = 20  # such texts whose tokens, which are large objects, are held at once


def coalesced(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The number of each interval's group, for intervals in any order; touching ones are apart."""
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    opens = np.concatenate([[False], starts[order][1:] >= reached[:-1]]) if len(order) else np.zeros(0, dtype=bool)
    group = np.empty(len(order), dtype=np.int64)
    group[order] = np.cumsum(opens)
    return group


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + size - 1`` of every row, one row after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Exact sums of the stretches of ``values`` between neighbouring ``starts``."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[starts[1:]] - total[starts[:-1]]


def packed(values: np.ndarray) -> bytes:
    """Non-negative integers in as few bytes each as the largest needs, behind a letter for their type."""
    kind = np.min_scalar_type(int(values.max(initial=0)))
    return kind.char.encode() + values.astype(kind).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=chr(data[0]), offset=1)


class TokenizerPair:
    """Both tokenizers, the bytes of their tokens, and the text of their ids."""

    def __init__(self, ranks: dict[bytes, int], b_file: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        self.ranks = ranks
        self.a = Encoding("a", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=b_file)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, k in ranks.items():
            self.a_bytes[k] = token
        self.b_bytes = []
        for k in range(self.b.vocab_size()):
            piece = self.b.id_to_piece(k)
            self.b_bytes.append(bytes([int(piece[3:5], 16)]) if self.b.is_byte(k) else piece.replace("▁", " ").encode())
        self.a_size, self.b_size = (np.array([len(x) for x in each]) for each in (self.a_bytes, self.b_bytes))
        goes_on = re.compile(rb"[^\s\xa0] ").search
        self.by_stretch = not any(map(goes_on, (*self.a_bytes, *self.b_bytes)))
        most = max(len(self.a_bytes), len(self.b_bytes))
        self.written = np.array([f"{k}{mark}" for mark in ",|;" for k in range(most)], dtype="S").reshape(3, most)

    def stretches(self, text: str) -> list[str]:
        """Parts of a text that are tokenised each on their own, without the space before each."""
        return _SINGLE_SPACE.split(text) if self.by_stretch else [text]

    def encode(self, words: list[str]) -> Iterator[tuple[int, list[int], list[int]]]:
        """Token ids for runs of words: ``(words in the run, A ids, B ids)``; no ids where bytes don't match."""
        runs: list[list[str]] = [[]]
        for word in words:
            runs[-1].append(word)
            # White space at the end of a text is tokenised otherwise than before a word.
            if len(runs[-1]) == _TOGETHER or not self.by_stretch or word[-1:].isspace():
                runs.append([])
        for at in range(0, len(runs), _AT_ONCE):
            yield from self._encode_runs([run for run in runs[at : at + _AT_ONCE] if run])

    def _encode_a(self, text: str) -> list[int]:
        if not _LONG_GAP.search(text):
            return self.a.encode_ordinary(text)
        # The library's split runs out of stack on very long white space.
        words = MergeReplay(self.ranks).replay([word.encode() for word in SPLIT.findall(text)])
        return np.frombuffer(b"".join(words), dtype="<u4").tolist()

    def _encode_runs(self, runs: list[list[str]]) -> Iterator[tuple[int, list[int], list[int]]]:
        texts = [" ".join(run) for run in runs]
        for run, text, b in zip(runs, texts, self.b.encode(texts, num_threads=1)):
            a = self._encode_a(" " + text)
            if b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b)) == b" " + text.encode():
                yield len(run), a, b
            elif len(run) == 1:
                yield 1, [], []
            else:
                yield from self._encode_runs([run[: len(run) // 2], run[len(run) // 2 :]])


class Part:
    """Some stretches, aligned: counts, written groups and links of each; a stretch without tokens isn't ``good``."""

    def __init__(self, pair: TokenizerPair, words: list[str]):
        sizes = np.array([1 + len(word.encode()) for word in words], dtype=np.int64)
        ids: tuple[list, list] = ([], [])
        self.good = np.ones(len(words), dtype=bool)
        at = 0
        for many, a, b in pair.encode(words):
            if not a:
                self.good[at] = False
                sizes[at] = 0
            ids[0].append(np.array(a, dtype=np.int64))
            ids[1].append(np.array(b, dtype=np.int64))
            at += many
        a, b = (np.concatenate([np.zeros(0, np.int64), *each]) for each in ids)
        ends = np.concatenate([np.cumsum(pair.a_size[a]), np.cumsum(pair.b_size[b])])
        starts = ends - np.concatenate([pair.a_size[a], pair.b_size[b]])
        group = coalesced(starts, ends)
        token, of_b = np.concatenate([a, b]), np.arange(len(ends)) >= len(a)
        word = np.searchsorted(np.cumsum(sizes), ends)
        groups = int(group.max()) + 1 if len(group) else 0
        word_of_group = np.zeros(groups, dtype=np.int64)
        word_of_group[group] = word
        self.counts = np.stack([np.bincount(x, minlength=len(words)) for x in (word[~of_b], word[of_b], word_of_group)])

        order = np.lexsort((starts, of_b, group))  # the ids of A, then those of B, group by group
        side, number = of_b[order], group[order]
        last = np.concatenate([(number[1:] != number[:-1]) | (side[1:] != side[:-1]), [True]]) if len(order) else np.zeros(0, bool)
        written = pair.written[np.where(last, 1 + side, 0), token[order]]
        letters = written.view(np.uint8)
        flat = letters[letters != 0].tobytes()
        length = np.bincount(word[order], np.char.str_len(written), minlength=len(words)).astype(np.int64)
        cuts = np.concatenate([[0], np.cumsum(length)]).tolist()
        self.written = [flat[start:end] for start, end in zip(cuts, cuts[1:])]

        # Each distinct id counts once in its group, so a long group of a few ids stays small.
        def distinct(of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
            keys, times = np.unique(group[of] << 32 | token[of], return_counts=True)
            return keys >> 32, keys & 0xFFFFFFFF, times, np.bincount(keys >> 32, minlength=groups)

        group_a, id_a, times_a, _ = distinct(~of_b)
        _, id_b, times_b, many_b = distinct(of_b)
        each = many_b[group_a]
        partner = _ragged((np.cumsum(many_b) - many_b)[group_a], each)
        self.links = np.repeat(id_a, each) << 32 | id_b[partner]
        self.link_times = np.repeat(times_a, each) * times_b[partner]
        self.many = np.bincount(word_of_group[np.repeat(group_a, each)], minlength=len(words))


class Stretches:
    """All stretches of a chunk, aligned part by part, with the distinct pairs of ids that their links join."""

    def __init__(self, pair: TokenizerPair, words: list[str]):
        parts = [Part(pair, words[k : k + _IN_A_PART]) for k in range(0, max(len(words), 1), _IN_A_PART)]
        self.good = np.concatenate([part.good for part in parts])
        self.written = [text for part in parts for text in part.written]
        self.pairs, self.link_pair = np.unique(np.concatenate([part.links for part in parts]), return_inverse=True)
        self.link_times = np.concatenate([part.link_times for part in parts])
        self.link_start = np.concatenate([[0], np.cumsum(np.concatenate([part.many for part in parts]))])
        counts = np.hstack([part.counts for part in parts])
        self.counts = np.vstack([counts, _sums(self.link_times, self.link_start)])


_CHUNK = (
    "chunk long, ids binary, named binary, counts binary, digests array<string>, groups array<string>, doc_start binary,"
    " word binary, times binary, links_each binary, link_pair binary, link_times binary, pairs array<long>, holders array<long>"
)
_RESULT = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string, groups string"
)


def _chunk(pair: TokenizerPair, number: int, ids: list[int | None], docs: list[np.ndarray], words: list[str], keep_groups: bool) -> dict:
    """One row for a chunk: its documents as distinct stretches, the stretches as links, and who holds each pair."""
    aligned = Stretches(pair, words)
    digests, groups, distinct, times = [], [], [], []
    counts = np.zeros((len(docs), 4), dtype=np.int64)
    for k, doc in enumerate(docs):
        if len(doc) and aligned.good[doc].all():
            text = b"".join(map(aligned.written.__getitem__, doc.tolist()))[:-1]
            own, often = np.unique(doc, return_counts=True)
            counts[k] = aligned.counts[:, own] @ often
        else:
            text, own, often = b"", doc[:0], doc[:0]
        digests.append(hashlib.sha256(text).hexdigest() if text else "")
        groups.append(text.decode() if keep_groups else "")
        distinct.append(own)
        times.append(often)
    doc_start = np.concatenate([[0], np.cumsum([len(own) for own in distinct])]).astype(np.int64)
    word, times = (np.concatenate([np.zeros(0, np.int64), *each]).astype(np.int32) for each in (distinct, times))
    doc_of = np.repeat(np.arange(len(docs)), np.diff(doc_start))
    many, holders = np.diff(aligned.link_start), np.zeros(len(aligned.pairs), dtype=np.int64)
    cuts = np.searchsorted(doc_of, np.unique(doc_of[::500_000])).tolist()  # whole documents, about so many stretches at a time
    for start, end in zip(cuts, [*cuts[1:], len(word)]):
        some = word[start:end]
        held = aligned.link_pair[_ragged(aligned.link_start[some], many[some])]
        keys = np.unique(np.repeat(doc_of[start:end], many[some]) * len(holders) + held)
        holders += np.bincount(keys % max(len(holders), 1), minlength=len(holders))
    return {
        "chunk": number, "ids": np.array([k or 0 for k in ids], dtype=np.int64).tobytes(),
        "named": np.array([k is not None for k in ids], dtype=bool).tobytes(), "counts": counts.tobytes(),
        "digests": digests, "groups": groups, "doc_start": doc_start.tobytes(), "word": packed(word), "times": packed(times),
        "links_each": packed(many), "link_pair": packed(aligned.link_pair), "link_times": packed(aligned.link_times), "pairs": aligned.pairs, "holders": holders,
    }


def _chunks(docs: DataFrame, ranks: Broadcast, b_file: Broadcast, keep_groups: bool) -> DataFrame:
    def row(*chunk) -> pa.RecordBatch:
        return pa.RecordBatch.from_pandas(pd.DataFrame([_chunk(*chunk, keep_groups)]), preserve_index=False)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair(ranks.value, b_file.value)
        number = TaskContext.get().partitionId() << 33
        ids, docs, known, size = [], [], {}, 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):  # one text at a time as a Python object
                doc_id, text = doc_id.as_py(), text.as_py()
                words = pair.stretches(text) if text else []
                docs.append(np.array([known.setdefault(word, len(known)) for word in words], dtype=np.int64))
                ids.append(doc_id)
                size += len(text or "") + 50
                if size > CHUNK:
                    yield row(pair, number, ids, docs, list(known))
                    number, ids, docs, known, size = number + 1, [], [], {}, 0
        if ids:
            yield row(pair, number, ids, docs, list(known))

    return docs.mapInArrow(align, _CHUNK)


def _weighed(chunk: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """The documents of one chunk, with the corpus-wide counts of its pairs."""
    row = chunk.iloc[0]
    doc_start = np.frombuffer(row["doc_start"], dtype=np.int64)
    word, times, many, link_pair, link_times = (unpacked(row[c]) for c in ("word", "times", "links_each", "link_pair", "link_times"))
    link_start = np.concatenate([[0], np.cumsum(many, dtype=np.int64)])
    found = {}
    for name in ("best", "total"):
        value = np.zeros(len(row["pairs"]), dtype=np.int64)
        value[answers["place"].to_numpy()] = answers[name].to_numpy()
        of_word = _sums(link_times * value[link_pair], link_start)
        found[name] = _sums(of_word[word] * times, doc_start)
    counts = np.frombuffer(row["counts"], dtype=np.int64).reshape(-1, 4)
    ids = pd.arrays.IntegerArray(np.frombuffer(row["ids"], dtype=np.int64).copy(), ~np.frombuffer(row["named"], dtype=bool))
    table = {"doc_id": ids, **dict(zip(("n_a", "n_b", "n_groups", "n_links"), counts.T)), "n_best": found["best"], "count_sum": found["total"]}
    return pd.DataFrame({**table, "groups_sha256": row["digests"], "groups": row["groups"]})


def align_tokenizers(
    docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text", keep_groups: bool = False
) -> DataFrame:
    """How the tokens of a byte-level BPE (A, a file of ranks) and a SentencePiece model (B) line up in each text.

    Both read the text behind one space. Columns: ``doc_id``; ``n_a``, ``n_b`` tokens; ``n_groups``;
    ``n_links``, pairs of an A and a B token in one group; ``n_best``, links whose ids are together in
    as many documents as any link of that A id; ``count_sum``, those numbers of documents summed over
    the links; ``groups_sha256``, the digest of the groups as text: ids of A, a bar, ids of B, with
    commas between ids and semicolons between groups. ``keep_groups`` adds that text as ``groups``.

    A null or empty text has no tokens, nor has one that a tokenizer doesn't give back byte by
    byte: counts are 0 and digests empty. Repeated rows count and come back each on their own.
    Both files are read once, where the job is started, and go to the tasks with it.
    """
    context = docs.sparkSession.sparkContext
    with open(b_path, "rb") as file:
        b_file = context.broadcast(file.read())
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    chunks = stored(_chunks(rows, context.broadcast(read_ranks(a_path)), b_file, keep_groups), "aligned_chunks")
    held = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "p"))
    held = held.select("chunk", "place", F.col("p.pairs").alias("pair"), F.col("p.holders").alias("n")).where("n > 0")
    totals = held.groupBy("pair").agg(F.sum("n").alias("total"))
    highest = F.max("total").over(Window.partitionBy(F.shiftright("pair", 32)))  # at most the B vocabulary in one group
    weighed = stored(totals.select("pair", "total", (F.col("total") == highest).cast("long").alias("best")), "pair_counts")
    answers = held.join(weighed, "pair").select(F.col("chunk").alias("of_chunk"), "place", "total", "best")
    found = chunks.groupBy("chunk").cogroup(answers.groupBy("of_chunk")).applyInPandas(_weighed, _RESULT)
    return found if keep_groups else found.drop("groups")


def tokenizer_alignment(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document."""
    a_path, b_path = (vocabulary_file(name, folder) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    return align_tokenizers(read_table(spark, tables_dir, "documents"), a_path, b_path)
