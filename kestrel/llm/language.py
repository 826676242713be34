"""Language identification by a small convolutional network over bytes.

The network looks at fixed-length windows of UTF-8 bytes: an embedding per byte, filters
of several widths, the strongest response of each filter, and a softmax over the
languages. It is trained in numpy on labelled documents and applied to every window of
every text; a document's language is the one its windows speak for together.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.tables import held_out, read_table

UNKNOWN = "und"
WINDOW = 192
_EMBEDDING = 8
_WIDTHS = (2, 3, 4)
_TAPS = max(_WIDTHS)
_FILTERS = 16 * len(_WIDTHS)
_CHUNK = 64  # windows scored at a time, so that the responses stay in the cache
_FLUSH = 1 << 15  # windows gathered from several texts before they are scored
_WORD_CHARACTERS = re.compile(r"[^\W\d_]+")


def has_letter(text: str) -> bool:
    return any(any(map(str.isalpha, m[0])) for m in _WORD_CHARACTERS.finditer(text))


def byte_windows(text: str) -> np.ndarray:
    """The text's bytes in rows of ``WINDOW``, the last one filled up with zeros."""
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    rows = np.zeros((max(1, -(-len(data) // WINDOW)), WINDOW), dtype=np.uint8)
    rows.reshape(-1)[: len(data)] = data
    return rows


def _filter_mask() -> np.ndarray:
    """Which taps each filter has: a third of the filters for each width."""
    widths = np.repeat(_WIDTHS, _FILTERS // len(_WIDTHS))
    return np.repeat(np.arange(_TAPS)[:, None] < widths, _EMBEDDING, axis=0).astype(np.float32)


@dataclass
class ByteNetwork:
    """Weights of the network; ``languages`` names the classes.

    The filling byte zero has a zero embedding, and filters may reach past the end of a window.
    """

    languages: list[str]
    embedding: np.ndarray  # 256 x _EMBEDDING
    filters: np.ndarray  # (_TAPS * _EMBEDDING) x _FILTERS
    filter_bias: np.ndarray
    out: np.ndarray  # _FILTERS x languages
    out_bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], rng: np.random.Generator) -> ByteNetwork:
        embedding = rng.normal(0, 0.5, (256, _EMBEDDING))
        embedding[0] = 0
        filters = rng.normal(0, 0.2, (_TAPS * _EMBEDDING, _FILTERS)) * _filter_mask()
        out = rng.normal(0, 0.1, (_FILTERS, len(languages)))
        weights = [embedding, filters, np.zeros(_FILTERS), out, np.zeros(len(languages))]
        return cls(languages, *[w.astype(np.float32) for w in weights])

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.filter_bias, self.out, self.out_bias]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        n = len(windows)
        padded = np.pad(windows, ((0, 0), (0, _TAPS - 1)))
        flat = self.embedding[padded].reshape(n, -1)
        under = np.lib.stride_tricks.sliding_window_view(flat, _TAPS * _EMBEDDING, axis=1)[:, ::_EMBEDDING]
        responses = (under.reshape(-1, _TAPS * _EMBEDDING) @ self.filters).reshape(n, WINDOW, _FILTERS)
        place = responses.argmax(axis=1)  # only the strongest position of a filter learns
        strongest = np.take_along_axis(responses, place[:, None], axis=1)[:, 0]
        hidden = np.maximum(strongest + self.filter_bias, 0)
        error = np.exp(_log_softmax(hidden @ self.out + self.out_bias))
        error[np.arange(n), labels] -= 1
        error /= n
        back = (error @ self.out.T) * (hidden > 0)
        rows = np.arange(n)[:, None]
        filters = np.einsum("nf,nfd->df", back, under[rows, place]) * _filter_mask()
        to_bytes = (back[:, :, None] * self.filters.T).reshape(-1, _EMBEDDING)
        touched = padded[rows[:, :, None], place[:, :, None] + np.arange(_TAPS)].reshape(-1)
        embedding = np.stack([np.bincount(touched, to_bytes[:, d], 256) for d in range(_EMBEDDING)], axis=1)
        embedding[0] = 0
        return [embedding, filters, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]

    def scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        """A function from windows to log probabilities.

        A filter's response is a sum over the bytes under it, so the responses to all pairs
        of neighbouring bytes are worked out once; a position then takes two look-ups.
        """
        taps = self.embedding @ self.filters.reshape(_TAPS, _EMBEDDING, _FILTERS)  # tap x byte x filter
        first, second = ((taps[k][:, None] + taps[k + 1][None]).reshape(-1, _FILTERS) for k in (0, 2))

        def pooled(windows: np.ndarray) -> np.ndarray:
            column = np.zeros((WINDOW + _TAPS, len(windows)), dtype=np.intp)  # by position, then window
            column[:WINDOW] = windows.T
            pairs = column[:-1] * 256 + column[1:]
            responses = first.take(pairs[:WINDOW], axis=0)
            responses += second.take(pairs[2 : WINDOW + 2], axis=0)
            return responses.max(axis=0)

        def score(windows: np.ndarray) -> np.ndarray:
            strongest = np.concatenate([pooled(windows[i : i + _CHUNK]) for i in range(0, len(windows), _CHUNK)])
            return _log_softmax(np.maximum(strongest + self.filter_bias, 0) @ self.out + self.out_bias)

        return score


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def train_network(texts: list[str], labels: list[str], steps: int = 500, batch: int = 128, seed: int = 7) -> ByteNetwork:
    """Fit the network to labelled pieces of text with Adam.

    Each step cuts its pieces anew, to lengths from a word to a whole window, so that
    short texts are recognised too; all languages come up equally often.
    """
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    network = ByteNetwork.fresh(languages, rng)
    data = [t.encode("utf-8", "replace") for t in texts]
    by_language = [[k for k, x in enumerate(labels) if x == name] for name in languages]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in network.parameters()]
    for step in range(1, steps + 1 if len(languages) > 1 else 1):
        rate = 0.01 * (1 - step / (steps + 1))
        wanted = rng.integers(len(languages), size=batch)
        windows = np.zeros((batch, WINDOW), dtype=np.uint8)
        for row, language in enumerate(wanted):
            piece = data[by_language[language][rng.integers(len(by_language[language]))]]
            length = min(len(piece), WINDOW if rng.random() < 0.5 else int(rng.integers(12, WINDOW)))
            at = int(rng.integers(len(piece) - length + 1))
            windows[row, :length] = np.frombuffer(piece[at : at + length], dtype=np.uint8)
        for p, g, (m, v) in zip(network.parameters(), network.gradients(windows, wanted), moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
        network.embedding[0] = 0
    return network


def labelled_pieces(
    docs: DataFrame, id_col: str, text_col: str, lang_col: str, per_language: int, pieces: int = 6
) -> DataFrame:
    """Up to ``per_language`` documents of each language in a random order fixed by their ids.

    Of each text, ``pieces`` stretches at random places of the whole text are returned.
    """
    span = 2 * WINDOW
    text = F.col(text_col)
    rows = docs.where(F.col(lang_col).isNotNull() & text.rlike(r"\p{L}")).select(
        F.col(lang_col).alias("lang"),
        F.xxhash64(F.col(id_col), F.lit(11)).alias("drawn"),
        F.transform(
            F.sequence(F.lit(1), F.lit(pieces)),
            lambda k: F.substring(
                text, (F.lit(1) + F.pmod(F.xxhash64(F.col(id_col), k), F.greatest(F.lit(1), F.length(text) - span))).cast("int"), F.lit(span)
            ),
        ).alias("pieces"),
    )
    rows = rows.withColumn("part", F.pmod("drawn", F.lit(16)))
    for group in (["lang", "part"], ["lang"]):  # the first of each part, so that no task reads a whole language
        place = F.row_number().over(Window.partitionBy(*group).orderBy("drawn"))
        rows = rows.withColumn("place", place).where(F.col("place") <= per_language).drop("place")
    return rows.select("lang", "pieces")


def fit_language_network(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 600
) -> ByteNetwork:
    """Train on at most ``per_language`` documents of each language."""
    rows = labelled_pieces(docs, id_col, text_col, lang_col, per_language).collect()
    pieces = sorted((row["lang"], p) for row in rows for p in row["pieces"] if has_letter(p))
    return train_network([p for _, p in pieces], [lang for lang, _ in pieces])


def predicted_language(network: ByteNetwork, text: str | Column) -> Column:
    """A struct ``(lang, score)`` for a text column.

    All bytes of the text count. The score is the probability of the language averaged
    over windows. Null texts and texts without a letter give ``und`` and score 0, as does
    every text when the network knows no language.
    """

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        score = network.scorer()
        for texts in batches:
            found = pd.DataFrame({"lang": UNKNOWN, "score": np.zeros(len(texts))}, index=range(len(texts)))
            rows: list[int] = []
            windows: list[np.ndarray] = []

            def settle() -> None:
                starts = np.cumsum([0] + [len(w) for w in windows[:-1]])
                logs = score(np.concatenate(windows))
                best = np.add.reduceat(logs, starts).argmax(axis=1)
                chances = np.add.reduceat(np.exp(logs), starts)[np.arange(len(rows)), best] / [len(w) for w in windows]
                found.loc[rows, "lang"] = np.array(network.languages, dtype=object)[best]
                found.loc[rows, "score"] = np.clip(chances.astype(np.float64), 0, 1)
                rows.clear()
                windows.clear()

            gathered = 0
            for k, text in enumerate(texts):
                if text is None or not network.languages or not has_letter(text):
                    continue
                rows.append(k)
                windows.append(byte_windows(text))
                gathered += len(windows[-1])
                if gathered >= _FLUSH:
                    settle()
                    gathered = 0
            if rows:
                settle()
            yield found

    return predict(F.col(text) if isinstance(text, str) else text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from labelled documents outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    network = fit_language_network(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), predicted_language(network, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
