"""Personal data, language, toxicity, language-model scores and tokens."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.llm import byte_bpe, language, packing, personal_data, toxicity
from kestrel.llm.tables import held_out
from tests.llm.rows import ODD, odd


def plain_reference(text):
    """The identifiers by ordinary regular expressions."""

    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    def luhn(number):
        return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(number))) % 10 == 0

    email = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
    ip = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
    card = re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
    phone = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
    return {
        "email": [m.span() for m in email],
        "ip": [m.span() for m in ip if all(int(p) <= 255 for p in m[0].split("."))],
        "card": [m.span() for m in card if 16 <= len(digits(m)) <= 19 and luhn(digits(m))],
        "phone": [m.span() for m in phone if 8 <= len(digits(m)) <= 15],
    }


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet="a1.9@-+ _2(5", max_size=60))
def test_plain_identifiers(text):
    assert personal_data.plain_spans(text) == plain_reference(text)


# Invented addresses and numbers.
@pytest.mark.parametrize(
    ("text", "kind", "span"),
    [
        ("write john.doe [at] example [dot] com now", "email", "john.doe [at] example [dot] com"),
        ("mail jane at mail dot example dot org ok", "email", "jane at mail dot example dot org"),
        ("to ｊｏｈｎ＠ｅｘａｍｐｌｅ．ｃｏｍ", "email", "ｊｏｈｎ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
        ("to jоhn@exаmple.com", "email", "jоhn@exаmple.com"),
        ("to joe ＠ example.com", "email", "joe ＠ example.com"),
        ("call plus one five five five two three four five six seven now", "phone", "plus one five five five two three four five six seven"),
        ("host 192[.]168[.]0[.]12", "ip", "192[.]168[.]0[.]12"),
    ],
)
def test_disguised_identifiers(text, kind, span):
    hidden = personal_data.disguised_spans(text, personal_data.plain_spans(text))
    assert [text[a:b] for a, b in hidden[kind]] == [span]
    assert personal_data.redacted(text) == text.replace(span, f"<{kind}>")


@pytest.mark.parametrize("text", ["", "we met at home.Then", "six at one, two at five", "after the dot com boom", "un deux +", "thanks @john.doe for this", "see @foo.bar today"])
def test_prose_stays(text):
    assert personal_data.redacted(text) == text


def test_personal_data_of_odd_rows(spark):
    rows = odd(spark, [*ODD, (9, "a@b.co and a [at] b.co", None, None, None, None)])
    found = rows.select("doc_id", personal_data.personal_data("text").alias("f")).select("doc_id", "f.*").collect()
    assert len(found) == len(ODD) + 1
    assert [tuple(r) for r in found if r["doc_id"] == 9] == [(9, 1, 0, 0, 0, 1, "email:0:6", "email:0:6,email:11:22")]
    assert rows.where(~personal_data.without_personal_data("text").eqNullSafe(F.col("text"))).count() == 1


def test_languages_of_held_out_documents(spark, sf01):
    docs = spark.read.parquet(sf01 + "/documents.parquet")
    network = language.fit_language_network(docs.where(~held_out()), per_language=200)
    found = docs.where(held_out()).select("lang", language.predicted_language(network, "text")["lang"].alias("guess"))
    assert found.where("lang = guess").count() >= 0.97 * found.count()
    odd_ones = odd(spark).select("text", language.predicted_language(network, "text").alias("f")).select("text", "f.*").collect()
    for row in odd_ones:
        lettered = any(c.isalpha() for c in row["text"] or "")
        assert (row["lang"] != "und") == lettered and 0 <= row["score"] <= 1


def test_language_without_examples(spark):
    network = language.fit_language_network(odd(spark, []))
    assert {r[0] for r in odd(spark).select(language.predicted_language(network, "text")["lang"]).collect()} == {"und"}


def test_subsequence_kernel():
    def likeness(s, t):
        letters = set(t) | {"^", "$"}
        steps = [c for c in itertools.combinations(range(12), 4) if all(1 <= b - a <= 3 for a, b in zip(c, c[1:]))]
        s, t = f"^{s}$", f"^{t}$"
        shared = sum(
            toxicity._DECAY ** (i[3] - i[0] + j[3] - j[0] - 6)
            for i in steps
            for j in steps
            if i[3] < len(s) and j[3] < len(t) and all(s[a] == t[b] and s[a] in letters for a, b in zip(i, j))
        )
        return shared / math.sqrt(len(s) * len(t))

    words, landmarks = ["idiot", "i.d.iot", "ab", "aaaa", "stash", ""], ["idiot", "aaa", "trash"]
    wanted = [[likeness(w, m) for m in landmarks] for w in words]
    np.testing.assert_allclose(toxicity.SubsequenceKernel(landmarks)(words), wanted, atol=1e-5)


def test_insults_in_labelled_sentences(spark):
    """Invented sentences; the insults are mild stand-ins."""
    rng = random.Random(6)
    calm = ["river", "table", "cloud", "window", "yellow", "garden", "simple", "market", "people", "thread", "letter", "engine"]
    insults = ["idiot", "stupid", "moron"]
    rows = []
    for k in range(600):
        words = rng.choices(calm, k=12) + ([insults[k % 3]] if k % 4 == 0 else []) + [f"n{rng.randrange(10**6)}"]
        rows.append((k, " ".join(rng.sample(words, len(words))), None, None, None, None))
    docs = odd(spark, rows)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.learn_insults(docs, labels.where("doc_id < 400"))
    tests = [(1000, "you id.iot"), (1001, "such a stuupid thing"), (1002, "the yellow river"), (1003, None), (1004, ""), (1005, "what an idiot")]
    scored = odd(spark, rows + [(k, t, None, None, None, None) for k, t in tests]).select("doc_id", toxicity.toxicity(model, "text").alias("s"))
    score = {r["doc_id"]: r["s"] for r in scored.collect()}
    assert all((score[k] >= 0.5) == (k % 4 == 0) for k in range(400, 600))
    assert min(score[1000], score[1001]) > max(score[1002], score[1003], score[1004]) and score[1005] >= 0.5
    nothing = toxicity.learn_insults(docs, labels.where("false"))
    assert docs.select(F.max(toxicity.toxicity(nothing, "text"))).first()[0] < 0.5


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.vocabulary_file("byte_bpe_multi_50k.tiktoken")


def test_byte_bpe_equals_tiktoken(spark, vocabulary):
    ranks = byte_bpe.read_ranks(vocabulary)
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    model = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    pieces = ["a", "aa", "b", "é", "ß", " ", "  ", "\n", "\t", "\x1c", "\x85", "1", "२", "!", "'s", "'ll", "日本", "😀", "the", "ing", "zzz", "\x00"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(60))) for _ in range(2000)] + ["a" * 20_000, "-" * 20_000, ""]
    found = byte_bpe.MergeReplay(ranks).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [model.encode_ordinary(t) for t in texts]
    rows = odd(spark).withColumn("ids", byte_bpe.byte_bpe_ids("text", vocabulary)).withColumn("back", byte_bpe.byte_bpe_text("ids", vocabulary))
    assert all(bytes(r["back"]).decode() == (r["text"] or "") for r in rows.collect())


def test_plans_fill_sequences():
    rng = random.Random(3)
    for capacity in (10, 100, 2048):
        for _ in range(60):
            histogram = {rng.randint(1, capacity): rng.randint(1, 300) for _ in range(rng.randint(0, 60))}
            served, sequences = Counter(), {}
            for length, first, sequence, many, offset in packing.plan_sequences(histogram, capacity):
                assert first == served[length]
                served[length] += many
                for k in range(many):
                    sequences.setdefault(sequence + k, []).append((offset, length))
            assert served == Counter(histogram)
            for places in sequences.values():
                at = 0
                for offset, length in sorted(places):
                    assert offset == at
                    at += length
                assert at <= capacity
                assert sum(3 * length > capacity for _, length in places) <= 2


def test_packed_documents(spark):
    from tokenizers import Tokenizer

    path = byte_bpe.vocabulary_file("word_bpe_49k.json")
    found = packing.pack_documents(odd(spark), path, keep_ids=True).collect()
    tokenizer = Tokenizer.from_file(path)
    wanted = Counter()
    for doc_id, text, *_ in ODD:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        wanted.update((doc_id, k, 2048 * k, tuple(ids[2048 * k : 2048 * k + 2048])) for k in range(-(-len(ids) // 2048)))
    assert Counter((r["doc_id"], r["piece"], r["start"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in found) == wanted
    assert packing.pack_documents(odd(spark, []), path).count() == 0
    assert os.path.exists(path)


def test_words_are_tokenised_as_in_their_texts(monkeypatch):
    from tokenizers import Tokenizer

    path = byte_bpe.vocabulary_file("word_bpe_49k.json")
    monkeypatch.setattr(packing, "_GATHERED", 7)
    rng = random.Random(8)
    pieces = [
        "a", "the", "The", "0", "10", "00", " ", " ", "  ", "\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", "\u2003", ".", ",", "'s", "'", "é",
        "e\u0301", "\u0301", "ΟΔΟΣ", "İ", "ß", "日本", "😀", "٠", "０", "<|endoftext|>", "\x00", "ing",
    ]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(3000)] + [None, "", "x" * 5000]
    ids, ends = packing.text_ids(pa.array(texts), packing.WordIds(path))
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    for text, a, b in zip(texts, [0, *ends[:-1]], ends):
        assert ids[a:b].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_parts_cover_all_texts(monkeypatch):
    monkeypatch.setattr(packing, "_PART", 10)
    texts = pa.array(["", "x" * 4, "x" * 6, None, "x" * 30, "x" * 9, "é", "x"])
    assert list(packing.parts_of(texts)) == [(0, 4), (4, 5), (5, 6), (6, 8)]
    assert list(packing.parts_of(texts[:0])) == []


def test_sequences_have_no_gaps_and_are_few(spark):
    rng = random.Random(9)
    lengths = [rng.choice([1, 5, 20, 33, 40, 66, 90, 250]) for _ in range(500)]
    docs = odd(spark, [(k, "a " * (n - 1), None, None, None, None) for k, n in enumerate(lengths)]).repartition(5)
    found = packing.pack_documents(docs, byte_bpe.vocabulary_file("word_bpe_49k.json"), capacity=100).collect()
    sequences: dict[int, list[tuple[int, int]]] = {}
    for r in found:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 100
    assert sum(r["length"] for r in found) == sum(lengths)
    free: list[int] = []  # plain best-fit decreasing
    for n in sorted((r["length"] for r in found), reverse=True):
        fits = [k for k, left in enumerate(free) if left >= n]
        if fits:
            free[min(fits, key=free.__getitem__)] -= n
        else:
            free.append(100 - n)
    assert len(sequences) <= len(free)
