"""Word counts and inverted indexes.

A tokenizer is any function from a string Column to an ``array<string>``
Column (see ``kestrel.functions.tokens``). Counting explodes tokens and groups
by word, so Spark's map-side partial aggregation folds a frequent word within
each task before the shuffle.

Posting lists are built in two steps: first the long form ``(word, doc, n)``,
one row per word and document, which partial aggregation keeps small; the
per-word array is built only as the last step, from distinct documents rather
than from every occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.scratch import stored

Tokenizer = Callable[[Column], Column]


def explode_tokens(
    df: DataFrame, text_col: str, tokenizer: Tokenizer, word_col: str = "word",
    pos_col: str | None = None, keep: list[str] | None = None,
) -> DataFrame:
    """One row per token, carrying ``keep`` columns; ``pos_col`` is the 1-based position."""
    keep = [c for c in (keep if keep is not None else df.columns) if c != text_col]
    toks = tokenizer(F.col(text_col))
    if pos_col:
        return df.select(*keep, F.posexplode(toks).alias("_pos", word_col)).select(
            *keep, (F.col("_pos") + 1).cast("int").alias(pos_col), word_col
        )
    return df.select(*keep, F.explode(toks).alias(word_col))


def word_count(df: DataFrame, text_col: str, tokenizer: Tokenizer, ordered: bool = False) -> DataFrame:
    """``(word, n)``: occurrences of each token over all rows."""
    counts = (
        df.select(F.explode(tokenizer(F.col(text_col))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.orderBy("word") if ordered else counts


def posting_counts(df: DataFrame, doc_col: str, text_col: str, tokenizer: Tokenizer) -> DataFrame:
    """Long form of an index: ``(word, doc, n)`` with ``n`` occurrences of word in doc."""
    return (
        df.select(F.col(doc_col).alias("doc"), F.explode(tokenizer(F.col(text_col))).alias("word"))
        .groupBy("word", "doc")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def inverted_index(
    df: DataFrame, doc_col: str, text_col: str, tokenizer: Tokenizer, distinct: bool = False
) -> DataFrame:
    """``(word, docs)``: sorted documents per token, once per occurrence or distinct."""
    long = posting_counts(df, doc_col, text_col, tokenizer)
    return postings_from_counts(long, distinct)


def postings_from_counts(long: DataFrame, distinct: bool = False) -> DataFrame:
    """``(word, docs)`` from the long form; documents in UTF-8 byte order."""
    if distinct:
        return long.groupBy("word").agg(F.sort_array(F.collect_list("doc")).alias("docs"))
    per_word = long.groupBy("word").agg(
        F.sort_array(F.collect_list(F.struct("doc", "n"))).alias("_dn")
    )
    return per_word.select(
        "word",
        F.flatten(F.transform("_dn", lambda x: F.array_repeat(x["doc"], x["n"].cast("int")))).alias("docs"),
    )


def document_frequency(long: DataFrame) -> DataFrame:
    """``(word, n_docs, n_occurrences)`` from the long form of an index."""
    return long.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum("n").alias("n_occurrences")
    )


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """``(rank, word, n)``: the ``k`` most frequent words, ties by word ascending.

    ``orderBy(...).limit(k)`` runs as a per-task top-k followed by a merge of
    at most ``k`` rows per task, so ranking touches only those rows.
    """
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("word").asc()))
        .cast("int")
        .alias("rank"),
        "word",
        "n",
    )


def word_bucket(word: Column, buckets: int) -> Column:
    """The part of a stored index that holds a word."""
    return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int")


def search_index(index: DataFrame, words: Sequence[str], buckets: int) -> DataFrame:
    """``(doc, n_hits)`` of the documents with every one of ``words``, from a stored index.

    ``index`` holds ``word, doc, n, bucket`` with one row for each word and document. Only the
    buckets of the words are read. Case and order don't matter; without words nothing is found.
    """
    wanted = sorted({word.lower() for word in words})
    here = [(F.col("bucket") == word_bucket(F.lit(word), buckets)) & (F.col("word") == word) for word in wanted]
    hits = index.where(reduce(or_, here, F.lit(False)))
    return hits.groupBy("doc").agg(F.count("*").alias("_words"), F.sum("n").alias("n_hits")).where(
        F.col("_words") == len(wanted)
    ).drop("_words")


def collocations(pairs: DataFrame, least: int = 2, score: float = 10.83) -> DataFrame:
    """``(first, second, n, score)``: words that follow each other more often than by chance.

    ``pairs`` has a row for each time that ``second`` followed ``first``. ``score`` is the log-likelihood
    ratio of the pair against independence; pairs seen fewer than ``least`` times are left out.
    """
    counts = stored(pairs.groupBy("first", "second").agg(F.count("*").alias("n")), "pair_counts")
    every = F.lit(float(counts.agg(F.sum("n")).first()[0] or 0))
    firsts = stored(counts.groupBy("first").agg(F.sum("n").alias("a")), "first_words")
    seconds = stored(counts.groupBy("second").agg(F.sum("n").alias("b")), "second_words")
    n, a, b = (F.col(c).cast("double") for c in "nab")
    cells = [
        (n, a * b), (a - n, a * (every - b)), (b - n, (every - a) * b), (every - a - b + n, (every - a) * (every - b)),
    ]
    terms = [F.when(seen > 0, seen * F.ln(seen * every / expected)).otherwise(0.0) for seen, expected in cells]
    scored = counts.where(F.col("n") >= least).join(firsts, "first").join(seconds, "second").where(n * every > a * b)
    return scored.select("first", "second", "n", (2 * reduce(add, terms)).alias("score")).where(F.col("score") >= score)
