"""Alignment of two tokenizers against whole texts, token by token."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm import alignment
from kestrel.llm.byte_bpe import read_ranks, vocabulary_file
from tests.llm.rows import ODD, odd

FILES = ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def pair():
    with open(vocabulary_file(FILES[1]), "rb") as model:
        return alignment.TokenizerPair(read_ranks(vocabulary_file(FILES[0])), model.read())


@pytest.fixture(scope="module")
def library():
    """The same vocabulary as another library reads it."""
    found = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def plain_groups(pair, library, text):
    """Groups ``(A ids, B ids)`` of a whole text, cut where both sides have covered as many bytes."""
    if not text:
        return []
    a = library.encode(" " + text, add_special_tokens=False).ids
    b = pair.b.encode(text)
    if not b"".join(pair.a_bytes[k] for k in a) == b"".join(pair.b_bytes[k] for k in b) == (" " + text).encode():
        return []
    groups, at, to = [], 0, 0
    b = iter(b)
    for k in a:
        if at == to:
            groups.append(([], []))
        groups[-1][0].append(k)
        at += len(pair.a_bytes[k])
        while to < at:
            other = next(b)
            groups[-1][1].append(other)
            to += len(pair.b_bytes[other])
    return groups


def expected(pair, library, rows):
    docs = [plain_groups(pair, library, text) for _, text in rows]
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in docs]
    holders = Counter(link for doc in links for link in doc)
    highest = Counter()
    for (x, _), n in holders.items():
        highest[x] = max(highest[x], n)
    found = []
    for (doc_id, _), groups, own in zip(rows, docs, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        best = sum(n for link, n in own.items() if holders[link] == highest[link[0]])
        counts = (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(own.values()))
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        found.append((doc_id, *counts, best, sum(n * holders[link] for link, n in own.items()), digest, text))
    return Counter(found)


def texts():
    """Made-up texts with what tokenizers treat in their own way."""
    rng = random.Random(8)
    parts = ["the", "New", "York", "größer", "naïve", "日本語", "😀", "\n", "\n\n", "\t", " ", "  ", "x1", "2024", "don't", "'s", "...", "<|endoftext|>", " ", "<s>", "=>", "\x1c"]
    rows = ["".join(rng.choice(parts) + rng.choice([" ", " ", "", "  "]) for _ in range(rng.randrange(40))) for _ in range(300)]
    return rows + ["a▁b and more", "ab" * 5000, " " * 3000, " lead", "trail ", "\n x"]


def test_whole_texts_and_stretches_agree(spark, pair, library, monkeypatch):
    assert pair.by_stretch
    monkeypatch.setattr(alignment, "CHUNK", 3000)
    rows = [(k, text) for k, text in enumerate(texts())] + [row[:2] for row in ODD]
    table = odd(spark, [(*row, None, None, None, None) for row in rows]).repartition(3)
    found = alignment.align_tokenizers(table, *map(vocabulary_file, FILES), keep_groups=True).collect()
    assert Counter(map(tuple, found)) == expected(pair, library, rows)


def test_chunks_are_smaller_than_their_texts(pair):
    rng = random.Random(4)
    words = [f"w{k}x" for k in range(900)]
    picked = [rng.sample(range(900), 300) for _ in range(200)]
    row = alignment._chunk(pair, 0, list(range(200)), [np.array(doc) for doc in picked], words, False)
    assert sum(len(row[c]) for c in ("word", "times")) < sum(len(words[k]) for doc in picked for k in doc)
    values = np.array([0, 255, 256, 70_000])
    for many in range(len(values) + 1):
        assert alignment.unpacked(alignment.packed(values[:many])).tolist() == values[:many].tolist()


def test_no_documents(spark):
    found = alignment.align_tokenizers(odd(spark).where(F.lit(False)), *map(vocabulary_file, FILES))
    assert found.collect() == []
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def test_intervals_coalesce():
    starts, ends = np.array([4, 0, 2, 0, 4, 6]), np.array([6, 2, 4, 4, 5, 9])
    assert alignment.coalesced(starts, ends).tolist() == [1, 0, 0, 0, 1, 2]
    assert alignment.coalesced(starts[:0], ends[:0]).tolist() == []
