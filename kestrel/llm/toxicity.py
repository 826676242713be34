"""Toxic documents, found by a support vector machine over a subsequence string kernel.

Two words are alike as far as they share subsequences of letters, with a discount for every
letter skipped. An insult with gaps or extra characters therefore stays close to the plain
one. Words are compared with a few landmark words (the Nyström method), which makes the
machine a linear one; its weights are added up per subsequence once, so that scoring a word
is a matter of look-ups. A sentence is as toxic as its worst word, and
a document as its worst sentence; training looks for the words that make the sentences of
toxic documents stand out.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tables import held_out, read_table
from kestrel.scratch import stored

_SKIPS = [(a, b, c) for a in (1, 2, 3) for b in (1, 2, 3) for c in (1, 2, 3)]  # steps from letter to letter
_DECAY = 0.5  # for every letter skipped
_PLAIN_MARGIN = 1.5  # wanted for plain insults; more than that makes no difference
_STRETCH = 24  # longer words are compared stretch by stretch, each overlapping half of the last
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»„“”’…"
_SPACED_OUT = re.compile(r"(?<!\S)(?:\S[ \t]+){2,}\S(?!\S)")
_REMEMBERED = 500_000


def words_of(text: str) -> set[str]:
    """Distinct lower-case words; letters set apart by spaces count as one word."""
    text = text.lower()
    words = set(text.split())
    words.update("".join(m[0].split()) for m in _SPACED_OUT.finditer(text))
    return words


class SubsequenceKernel:
    """Likeness of words by shared subsequences of four letters, at most two skipped at a time.

    Both ends of a word count as letters, and values are scaled down by the words' lengths,
    so that a long word isn't like everything. ``landmarks`` fix the letters that matter.
    """

    def __init__(self, landmarks: list[str]):
        self.landmarks = landmarks
        letters = sorted(set("".join(landmarks)))
        self.base = len(letters) + 3  # zero stands for all other letters, one and two for the ends
        self.letter = np.zeros(0x110000 if letters and ord(letters[-1]) > 0xFFFF else 0x10000, np.int64)
        self.letter[[ord(c) for c in letters]] = np.arange(3, self.base)

    def _coded(self, words: list[str]) -> np.ndarray:
        width = max(map(len, words), default=0)
        plain = np.array(words, dtype=f"U{max(1, width)}").view(np.uint32).reshape(len(words), -1)
        codes = np.zeros((len(words), plain.shape[1] + 2), np.int64)
        codes[:, 0] = 1
        codes[:, 1:-1] = self.letter[np.where(plain < len(self.letter), plain, 0)]
        codes[np.arange(len(words)), [len(w) + 1 for w in words]] = 2
        return codes

    def _subsequences(self, codes: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """For each way to skip, its discount and the numbers of the subsequences; 0 if a letter doesn't matter."""
        n, base = codes.shape[1], self.base
        for a, b, c in _SKIPS:
            last = n - a - b - c
            if last > 0:
                four = [codes[:, at : at + last] for at in (0, a, a + b, a + b + c)]
                number = ((four[0] * base + four[1]) * base + four[2]) * base + four[3]
                yield _DECAY ** (a + b + c - 3), number

    def table(self, weights: np.ndarray) -> np.ndarray:
        """The weighted sum of the landmarks, by subsequence."""
        out = np.zeros(self.base**4, np.float32)
        for word, weight in zip(self.landmarks, weights):
            codes = self._coded([word])
            for discount, numbers in self._subsequences(codes):
                np.add.at(out, numbers[0], np.float32(weight * discount * (len(word) + 2) ** -0.5))
        out.reshape([self.base] * 4)[[0]] = 0
        for axis in range(1, 4):  # letters that don't matter match nothing
            np.moveaxis(out.reshape([self.base] * 4), axis, 0)[0] = 0
        return out

    def against(self, words: list[str], table: np.ndarray) -> np.ndarray:
        """The kernel of each word with what ``table`` adds up."""
        total = np.zeros(len(words), np.float64)
        order = np.argsort([len(w) for w in words], kind="stable")
        for start in range(0, len(order), 2048):
            some = order[start : start + 2048]
            for discount, numbers in self._subsequences(self._coded([words[k] for k in some])):
                total[some] += discount * table.take(numbers).sum(axis=1)
        return total / np.sqrt(np.array([len(w) + 2 for w in words]))

    def __call__(self, words: list[str]) -> np.ndarray:
        """The kernel of every word with every landmark."""
        known = np.unique(np.concatenate([n.reshape(-1) for _, n in self._subsequences(self._coded(self.landmarks))]))
        known = known[(known % self.base > 0) & (known // self.base % self.base > 0) & (known // self.base**2 % self.base > 0) & (known >= self.base**3)]

        def features(some: list[str]) -> np.ndarray:
            out = np.zeros((len(some), len(known) + 1), np.float32)
            for discount, numbers in self._subsequences(self._coded(some)):
                at = np.searchsorted(known, numbers)
                at[known[np.minimum(at, len(known) - 1)] != numbers] = len(known)
                np.add.at(out, (np.arange(len(some))[:, None], at), np.float32(discount))
            return out[:, :-1] / np.sqrt(np.array([[len(w) + 2] for w in some], np.float32))

        own = features(self.landmarks).T
        return np.concatenate([features(words[i : i + 1024]) @ own for i in range(0, len(words), 1024)])


@dataclass
class InsultModel:
    """Landmarks with their weights, and the margin from which a word counts as an insult."""

    landmarks: list[str]
    weights: np.ndarray
    bias: float
    threshold: float = 0.0

    def margins(self, words: list[str]) -> np.ndarray:
        """The machine's output for each word; the higher, the likelier an insult."""
        return self.scorer()(words)

    def scorer(self) -> Callable[[list[str]], np.ndarray]:
        kernel = SubsequenceKernel(self.landmarks)
        table = kernel.table(self.weights)
        return lambda words: self._worst_stretch(words, kernel, table)

    def _worst_stretch(self, words: list[str], kernel: SubsequenceKernel, table: np.ndarray) -> np.ndarray:
        found = np.full(len(words), -2.0)
        if not self.landmarks or not words:
            return found
        half = _STRETCH // 2
        bare = [w.strip(_MARKS) for w in words]
        parts = [(k, w[i : i + _STRETCH]) for k, w in enumerate(bare) for i in range(0, max(1, len(w) - half), half)]
        distinct = list({part for _, part in parts})
        place = {part: k for k, part in enumerate(distinct)}
        out = np.minimum(kernel.against(distinct, table) + self.bias, _PLAIN_MARGIN)
        np.maximum.at(found, [k for k, _ in parts], out[[place[part] for _, part in parts]])
        return found


def _disguises(word: str, rng: np.random.Generator) -> list[str]:
    """The word with characters put in or one left out, as those who dodge filters write it."""
    inner = int(rng.integers(1, len(word)))
    mark = ".-*_ x"[rng.integers(6)].strip()
    return [word[:inner] + mark + word[inner:], mark.join(word), word + word[-1] * 2]


def fit_insult_model(toxic_words: list[str], clean_words: list[str], most_landmarks: int = 160, seed: int = 5) -> InsultModel:
    """Train on words that do and don't make a sentence toxic.

    Landmarks are picked from the toxic words and the clean ones most like them. Disguised
    forms of the toxic words count as toxic too.
    """
    toxic_words = [w for w in toxic_words if len(w) > 1]
    if not toxic_words:
        return InsultModel([], np.zeros(0), -1.0)
    rng = np.random.default_rng(seed)
    clean = sorted(set(clean_words) - set(toxic_words) - {""})
    like_toxic = SubsequenceKernel(toxic_words)
    alike = like_toxic.against(clean, like_toxic.table(np.ones(len(toxic_words))))
    clean = [clean[k] for k in np.argsort(-alike, kind="stable")[:20000]]
    landmarks = toxic_words[: most_landmarks // 2] + clean[: most_landmarks // 2]
    forms = [x for word in toxic_words for x in _disguises(word, rng)]
    words = toxic_words + forms + clean
    sizes = [len(toxic_words), len(forms), len(clean)]
    labels, wanted = np.repeat([1.0, 1.0, -1.0], sizes), np.repeat([_PLAIN_MARGIN, 0.5, 1.0], sizes)
    cost = np.repeat([200.0 / len(toxic_words), 3.0 / len(forms), 400.0 / max(1, len(clean))], sizes) * 100

    # Nyström features: kernel values with the landmarks, whitened by the landmarks' own kernel.
    kernel = SubsequenceKernel(landmarks)
    values, vectors = np.linalg.eigh(kernel(landmarks).astype(np.float64))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-3 * values.max())) @ vectors.T
    x = np.hstack([kernel(words) @ whiten, np.ones((len(words), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(50):  # Newton steps for the squared hinge loss
        active = labels * (x @ w) < wanted
        a, c = x[active], cost[active]
        new = np.linalg.solve((a * c[:, None]).T @ a + np.eye(len(w)) * 0.02, (a * c[:, None]).T @ (labels * wanted)[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return InsultModel(landmarks, (whiten @ w[:-1]).astype(np.float32), float(w[-1]))


def witnesses(rows: Iterable[tuple[int, str]], most: int = 100) -> list[str]:
    """Words that explain the toxic documents: ``rows`` pairs documents with their words.

    The word found in most unexplained documents comes first, until few are left. Words as
    common as an insult, in a fiftieth of the documents or more, are taken in any case.
    """
    places: defaultdict[str, set[int]] = defaultdict(set)
    for doc, word in rows:
        places[word].add(doc)
    total = len(set().union(*places.values())) if places else 0
    common = sorted((w for w, docs in places.items() if len(docs) >= max(3, 0.02 * total)), key=lambda w: (-len(places[w]), w))
    chosen: list[str] = []
    while places and len(chosen) < most:
        word = max(places, key=lambda w: (len(places[w]), w))
        explained = places.pop(word)
        if len(explained) < 2:
            break
        chosen.append(word)
        places = defaultdict(set, {w: left for w, docs in places.items() if (left := docs - explained)})
    return list(dict.fromkeys(chosen + common[:most]))


def learn_insults(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", toxic_col: str = "toxic", sample: int = 2000
) -> InsultModel:
    """Train on at most ``sample`` toxic and four times as many other labelled documents.

    The sample follows a random order fixed by the ids. Words that turn up in toxic
    documents at least twenty times as often as in others are candidates for insults.
    """
    marked = labels.where(F.col(toxic_col).isNotNull()).select(F.col(id_col).alias("id"), (F.col(toxic_col) == 1).alias("toxic"))
    drawn = marked.where("id is not null").orderBy(F.xxhash64("id"), "id")
    marked = stored(drawn.where("toxic").limit(sample).union(drawn.where("not toxic").limit(4 * sample)), "labelled_sample")
    texts = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text")).join(marked, "id")
    texts = stored(texts.where("text is not null"), "labelled_texts")
    opening = F.xxhash64(F.substring("text", 1, 80))  # near copies of one document speak once
    single = texts.groupBy(opening.alias("opening"), "toxic").agg(F.min("id").alias("id")).select("id")
    marks = re.escape(_MARKS)
    words = texts.join(single, "id").select("id", "toxic", F.explode(F.array_distinct(F.split("text", r"\s+"))).alias("word"))
    words = words.select("id", "toxic", F.regexp_replace("word", f"^[{marks}]+|[{marks}]+$", "").alias("word")).where("word <> ''").distinct()
    words = stored(words, "labelled_words")
    counts = words.groupBy("word").agg(F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good"))
    sizes = {row["toxic"]: row["n"] for row in marked.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(True) or not sizes.get(False):
        return InsultModel([], np.zeros(0), -1.0)
    often = counts.where((F.col("bad") >= 3) & (F.col("bad") / sizes[True] > 20 * F.col("good") / sizes[False]))
    found = words.where("toxic").join(often.select("word"), "word").select("id", "word").toPandas()
    insults = witnesses(zip(found["id"], found["word"]))
    frequent = counts.where("good > 0").orderBy(F.desc("good"), "word").limit(100 * sample).toPandas()
    model = fit_insult_model(insults, list(frequent["word"]))
    worst = texts.select("toxic", worst_margin(model, "text").alias("margin")).toPandas()
    model.threshold = best_threshold(worst["margin"].to_numpy(), worst["toxic"].to_numpy(bool))
    return model


def best_threshold(margins: np.ndarray, toxic: np.ndarray) -> float:
    """The margin with the best balance of precision and recall (F1) on labelled documents."""
    order = np.argsort(-margins, kind="stable")
    margins, toxic = margins[order], toxic[order]
    quality = 2 * np.cumsum(toxic) / (np.arange(1, len(toxic) + 1) + toxic.sum())
    quality[:-1][margins[:-1] == margins[1:]] = -1  # no cut between equal margins
    best = int(quality.argmax())
    below = margins[best + 1] if best + 1 < len(margins) else margins[best] - 1
    return float(max(margins[best] - 0.1, (margins[best] + below) / 2))


def worst_margin(model: InsultModel, text: str | Column) -> Column:
    """The margin of the worst word of a text column; -2 for null and texts without words."""

    @F.pandas_udf("double")
    def worst(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        margins = model.scorer()
        for texts in batches:
            found = np.full(len(texts), -2.0)
            for at in range(0, len(texts), 1000):
                bags = [words_of(t or "") for t in texts.iloc[at : at + 1000]]
                new = list(set().union(*bags).difference(known))
                known.update(zip(new, margins(new).tolist()))
                found[at : at + len(bags)] = [max(map(known.__getitem__, bag), default=-2.0) for bag in bags]
                if len(known) > _REMEMBERED:
                    known.clear()
            yield pd.Series(found)

    return worst(F.col(text) if isinstance(text, str) else text)


def toxicity(model: InsultModel, text: str | Column) -> Column:
    """The chance between 0 and 1 that a text is toxic; null and empty texts get the lowest."""
    over = F.least(F.greatest(worst_margin(model, text) - model.threshold, F.lit(-8.0)), F.lit(8.0))
    return 1 / (1 + F.exp(-4 * over))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from labels outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    model = learn_insults(docs, labels)
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
