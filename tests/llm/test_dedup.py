"""Exact, near and passage deduplication against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from kestrel.llm.exact_dedup import exact_duplicates
from kestrel.llm.repeated_text import repeated_starts, without_repeats
from kestrel.llm.simhash import close_pairs, near_duplicates, simhash64
from tests.llm.rows import ODD, odd


def expected_exact(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        key = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups[key].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    found = []
    for key, members in groups.items():
        keep = min(members)[3]
        digest = hashlib.sha256(key.encode()).hexdigest()
        found += [(m[3], keep, len(members), m[3] == keep, digest) for m in members]
    return Counter(found)


@pytest.mark.parametrize("digest", [None, lambda content: F.substring(F.sha2(content, 256), 1, 1)], ids=["sha", "clashing"])
def test_exact_duplicates(spark, digest):
    options = {"digest": digest} if digest else {}
    found = exact_duplicates(odd(spark), **options).collect()
    assert Counter(map(tuple, found)) == expected_exact([row[:2] for row in ODD])


def test_exact_duplicates_use_no_python(spark):
    plan = exact_duplicates(odd(spark))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def plain_simhash(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", words)
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


@pytest.mark.parametrize("text", ["", None, "one", "One TWO", "a b c", "É é A a É", "x " * 700])
def test_simhash_of_a_text(text):
    assert simhash64(text) == plain_simhash(text)


def test_trie_walk_finds_all_close_pairs():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 62, 40, dtype=np.uint64)
    values = [c ^ np.uint64(sum(1 << int(b) for b in rng.integers(0, 64, k))) for c in centres for k in (0, 1, 2, 2, 3, 4)]
    values = np.unique(np.array(values, dtype=np.uint64))
    a, b = close_pairs(values, 0, 2)
    near = np.bitwise_count(values[:, None] ^ values[None]) <= 2
    assert {(min(p), max(p)) for p in zip(a.tolist(), b.tolist())} == {(i, j) for i, j in zip(*np.nonzero(near)) if i < j}


def test_near_duplicates_link_through_others(spark):
    rng = random.Random(2)
    words = [f"w{k}" for k in range(400)]
    base = [rng.choice(words) for _ in range(2000)]
    rows = [(k, " ".join(base[:1000] + [f"new{k}"] * (k % 3) + base[1000:]), "en", None, None, None) for k in range(10, 40)]
    rows += [(k, " ".join(rng.choices(words, k=50)), "en", None, None, None) for k in range(100, 130)] + ODD
    found = near_duplicates(odd(spark, rows)).collect()
    assert len(found) == len(rows)
    prints = sorted({int(row["fingerprint"], 16) for row in found})
    group = {p: p for p in prints}
    for _ in prints:  # spread the smallest fingerprint until nothing changes
        new = {p: min(group[q] for q in prints if (p ^ q).bit_count() <= 2) for p in prints}
        if new == group:
            break
        group = new
    smallest = defaultdict(lambda: None)
    for row in found:
        key = group[int(row["fingerprint"], 16)]
        if row["doc_id"] is not None:
            smallest[key] = min(row["doc_id"], smallest[key] if smallest[key] is not None else row["doc_id"])
    assert all(row["component_id"] == smallest[group[int(row["fingerprint"], 16)]] for row in found)


def plain_repeats(texts, length):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if count[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        yield bytes(c for c, g in zip(d, gone) if not g), len(d), sum(gone), runs


def test_repeated_starts_of_a_block():
    rng = random.Random(3)
    for length in (3, 9, 40):
        parts = ["".join(rng.choices("ab" if k % 2 else "abcdefg", k=rng.randrange(150))) for k in range(6)]
        text = b"\0" + b"\0".join(p.encode() for p in [*parts, parts[1] + parts[0][20:90]]) + b"\0"
        count = Counter(text[i : i + length] for i in range(len(text) - length + 1))
        wanted = [i for i in range(len(text) - length + 1) if count[text[i : i + length]] > 1 and 0 not in text[i : i + length]]
        assert repeated_starts(np.frombuffer(text, np.uint8), length).tolist() == wanted


def test_repeats_across_and_within_documents(spark):
    rng = random.Random(4)
    shared = "".join(rng.choices("abcdefgh é", k=600))
    texts = ["a" * 900, "ab" * 300, "x" * 400, "é" * 250, "zero\x00byte" * 60, shared, "q" + shared[50:500] + "q", shared, "", None]
    rows = [(k if k % 4 else None, t, None, None, None, None) for k, t in enumerate(texts)]
    found = without_repeats(odd(spark, rows)).collect()
    assert Counter((bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in found) == Counter(plain_repeats(texts, 400))


def test_empty_tables(spark):
    none = odd(spark, [])
    assert exact_duplicates(none).count() == near_duplicates(none).count() == without_repeats(none).count() == 0
