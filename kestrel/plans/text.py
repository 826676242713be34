"""Word-count and inverted-index jobs.

``text_lines`` holds prose lines for word counts; each line is counted on its
own. ``doc_lines`` holds one ``[name, text]`` JSON array per line; each valid
line is one document, so a document loaded twice counts twice, and a name
reused for another text lists that name once in distinct postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.json_lines import strip_one_cr
from kestrel.functions.render import colon_line, format_postings, tab_line, tuple_line
from kestrel.functions.tokens import delimiter_tokens, neighbouring_words, space_tokens, whitespace_tokens, word_tokens
from kestrel.operators import text as T
from kestrel.operators.ranking import top_per_key
from kestrel.operators.sketches import approx_distinct, heavy_hitters
from kestrel.plans.common import decoded, job_folder, publish, stamped_base, valid_docs
from kestrel.scratch import stored
from kestrel.sinks.catalog import load_lines_table, overwrite_table
from kestrel.sinks.text import refuse_existing, run_stamped_path, write_lines
from kestrel.sources.lines import quarantine, read_line_table

TEXT_TABLE = "text_lines"
DOC_TABLE = "doc_lines"


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, source_file, s``: every text line without one trailing CR."""
    return read_line_table(spark, tables_dir, TEXT_TABLE).select(
        "line_id", "source_file", strip_one_cr("line").alias("s")
    )


def text_line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text line tokenised by whitespace runs, single spaces and delimiters."""
    return text_lines(spark, tables_dir).select(
        "line_id",
        whitespace_tokens("s").alias("ws_tokens"),
        space_tokens("s").alias("space_tokens"),
        delimiter_tokens("s").alias("delim_tokens"),
    )


def word_counts_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, n)`` over whitespace-run tokens, case and punctuation kept."""
    return T.word_count(text_lines(spark, tables_dir), "s", whitespace_tokens)


def word_counts_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, n)`` over single-space tokens; the empty token counts."""
    return T.word_count(text_lines(spark, tables_dir), "s", space_tokens)


def word_counts_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, n)`` over delimiter tokens (white space, comma, quotes), ordered by word."""
    return T.word_count(text_lines(spark, tables_dir), "s", delimiter_tokens, ordered=True)


def word_counts_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(source_file, word, n)``: whitespace-token counts per input file."""
    lines = text_lines(spark, tables_dir)
    return (
        lines.select("source_file", F.explode(whitespace_tokens("s")).alias("word"))
        .groupBy("source_file", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """``(rank, word, n)``: the ``k`` most frequent whitespace tokens."""
    return T.top_words(word_counts_whitespace(spark, tables_dir), k)


def distinct_words_approx(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """``(source_file, n_est)``: estimated distinct whitespace tokens per file; 0 when none
    (HLL sketch per file, about 0.8% relative standard error at the default size)."""
    words = text_lines(spark, tables_dir).select(
        "source_file", F.explode_outer(whitespace_tokens("s")).alias("word")
    )
    return approx_distinct(words, "word", lg_k=lg_k, by=["source_file"])


def heavy_hitter_words(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """``(word, share_est)`` for whitespace tokens making up at least ``min_share`` of all."""
    words = text_lines(spark, tables_dir).select(F.explode(whitespace_tokens("s")).alias("word"))
    return heavy_hitters(words, "word", min_share)


def word_count_whitespace_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write ``token<TAB>count`` lines for whitespace tokens to a new folder."""
    lines = word_counts_whitespace(spark, tables_dir).select(tab_line("word", "n").alias("line"))
    return publish(lines, job_folder(spark, "word_count_whitespace_job", out))


def word_count_space_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write ``token<TAB>count`` lines for single-space tokens to a new folder."""
    lines = word_counts_space(spark, tables_dir).select(tab_line("word", "n").alias("line"))
    return publish(lines, job_folder(spark, "word_count_space_job", out))


def word_count_space_tuple_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write ``(token,count)`` lines to a new folder and ``token: count`` lines to a
    second folder beside it (``<folder>_listing``)."""
    folder = job_folder(spark, "word_count_space_tuple_job", out)
    refuse_existing(spark, folder, folder + "_listing")
    counts = stored(word_counts_space(spark, tables_dir), "word_counts")
    lines = counts.select(tuple_line("word", "n").alias("line"))
    write_lines(lines, folder)
    write_lines(counts.select(colon_line("word", "n").alias("line")), folder + "_listing")
    return lines


def word_count_table_job(spark: SparkSession, tables_dir: str, table: str = "words.lines") -> DataFrame:
    """The SQL-table word count: load the lines into a one-column table, split on
    white space, commas and quotes, count, and order by token."""
    lines = read_line_table(spark, tables_dir, TEXT_TABLE).select(strip_one_cr("line").alias("line"))
    loaded = load_lines_table(lines, table)
    return T.word_count(loaded, "line", delimiter_tokens, ordered=True)


def document_word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, pos, doc, word)``: each kept lower-case word of each valid document."""
    docs = valid_docs(spark, tables_dir)
    return T.explode_tokens(docs, "text", word_tokens, pos_col="pos", keep=["line_id", "doc"]).select(
        "line_id", "pos", "doc", "word"
    )


def word_index_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, docs)``: per lower-case word, its document once per occurrence, sorted."""
    return T.inverted_index(valid_docs(spark, tables_dir), "doc", "text", word_tokens, distinct=False)


def word_index_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, docs)``: per single-space token, the sorted distinct documents."""
    return T.inverted_index(valid_docs(spark, tables_dir), "doc", "text", space_tokens, distinct=True)


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, n_docs, n_occurrences)`` for each lower-case word."""
    long = T.posting_counts(valid_docs(spark, tables_dir), "doc", "text", word_tokens)
    return T.document_frequency(long)


def document_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``(doc, rank, word, n, n_docs, score)``: the words that set a document apart, by TF-IDF.

    ``score`` is ``n * ln(documents / n_docs)``, rounded to six decimals before words are ranked, so
    the order doesn't hang on the last bits of a logarithm. Lines with one name are one document.
    """
    docs = valid_docs(spark, tables_dir)
    every = docs.agg(F.count_distinct("doc")).first()[0]
    long = stored(T.posting_counts(docs, "doc", "text", word_tokens), "postings")
    spread = stored(long.groupBy("word").agg(F.count("*").alias("n_docs")), "document_frequency")
    score = F.round(F.col("n") * F.ln(F.lit(float(every)) / F.col("n_docs")), 6)
    scored = long.join(spread, "word").withColumn("score", score)
    best = top_per_key(scored, "doc", [F.desc("score"), F.asc("word")], k)
    return best.select("doc", "rank", "word", "n", "n_docs", "score")


INDEX_BUCKETS = 64


def word_index_table(spark: SparkSession, tables_dir: str, table: str, buckets: int = INDEX_BUCKETS) -> DataFrame:
    """Store ``word, doc, n`` of all documents as a table, partitioned by a hash of the word and sorted by word."""
    long = T.posting_counts(valid_docs(spark, tables_dir), "doc", "text", word_tokens)
    rows = long.withColumn("bucket", T.word_bucket(F.col("word"), buckets)).hint("rebalance", "bucket")
    return overwrite_table(rows.sortWithinPartitions("bucket", "word", "doc"), table, partition_by=["bucket"])


def document_search_job(
    spark: SparkSession, tables_dir: str, words: tuple[str, ...] = ("they", "from", "her"), database: str = "search"
) -> DataFrame:
    """``(doc, n_hits)``: documents that hold all of ``words``, found in ``<database>.word_index``.

    The index of all words is written first; later searches can use it with
    ``kestrel.operators.text.search_index``. Invalid lines go to ``<database>.rejected_lines``.
    """
    overwrite_table(_rejected_docs(spark, tables_dir), f"{database}.rejected_lines")
    index = word_index_table(spark, tables_dir, f"{database}.word_index")
    return T.search_index(index, words, INDEX_BUCKETS)


def word_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(first, second, n, score)``: words of the text lines that follow each other more often than by chance."""
    pairs = text_lines(spark, tables_dir).select(F.explode(neighbouring_words("s")).alias("p")).select("p.first", "p.second")
    return T.collocations(pairs)


def decode_doc_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw document line as ``line_id, doc, text, valid``."""
    d = decoded(spark, tables_dir, DOC_TABLE)
    return d.select("line_id", F.get("fields", 0).alias("doc"), F.get("fields", 1).alias("text"), "valid")


def quarantine_doc_lines(spark: SparkSession, tables_dir: str, table: str = "docs.rejected_lines") -> DataFrame:
    """Write the invalid document lines, as stored, to their own table."""
    return overwrite_table(quarantine(decoded(spark, tables_dir, DOC_TABLE)), table)


def _rejected_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine(decoded(spark, tables_dir, DOC_TABLE))


def word_index_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write ``word<TAB>d1, d1, d2, `` lines (one name per occurrence, each followed
    by ``, ``) to a run-stamped ``OUT_<UTC time>`` folder."""
    target = run_stamped_path(stamped_base(spark, "word_index_job", out))
    index = word_index_occurrences(spark, tables_dir)
    lines = index.select(tab_line("word", format_postings("docs", "trailing")).alias("line"))
    return publish(lines, target, _rejected_docs(spark, tables_dir))


def word_index_tuple_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write ``(word,d1, d1, d2)`` lines to a run-stamped ``OUT_<UTC time>`` folder."""
    target = run_stamped_path(stamped_base(spark, "word_index_tuple_job", out))
    index = word_index_occurrences(spark, tables_dir)
    lines = index.select(tuple_line("word", format_postings("docs", "plain")).alias("line"))
    return publish(lines, target, _rejected_docs(spark, tables_dir))


def token_document_index_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write ``token<TAB>[d1, d2]`` lines (distinct sorted documents) to a new folder."""
    target = job_folder(spark, "token_document_index_job", out)
    index = word_index_documents(spark, tables_dir)
    lines = index.select(tab_line("word", format_postings("docs", "bracketed")).alias("line"))
    return publish(lines, target, _rejected_docs(spark, tables_dir))
