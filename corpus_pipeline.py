"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns what the next one works on; all
but the last keep the columns of ``docs``, which is a stored table. ``run`` applies them to
the ``documents`` table and stores every stage's result in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.byte_bpe import vocabulary_file
from kestrel.llm.exact_dedup import exact_duplicates
from kestrel.llm.language import UNKNOWN, fit_language_network, predicted_language
from kestrel.llm.packing import pack_documents
from kestrel.llm.personal_data import without_personal_data
from kestrel.llm.simhash import near_duplicates
from kestrel.llm.tables import held_out, read_table
from kestrel.scratch import stored

_ROW = "__row"


def _numbered(docs: DataFrame) -> DataFrame:
    """Tell rows apart that repeat an id, by a number each.

    The numbers follow from how a scan is split, which changes with the cores at hand, so they
    are stored with the rows and every later job reads the same ones.
    """
    return stored(docs.withColumn(_ROW, F.monotonically_increasing_id()), "numbered_rows")


def _only(docs: DataFrame, rows: DataFrame) -> DataFrame:
    return docs.join(rows, _ROW, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns if c != _ROW])


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without a letter.

    Without any labelled document there is nothing to go by, and all stay.
    """
    network = fit_language_network(docs.where(~held_out()))
    if not network.languages:
        return docs
    return docs.where(predicted_language(network, "text")["lang"] != UNKNOWN)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each set of texts that are equal but for white space."""
    rows = _numbered(docs)
    kept = exact_duplicates(rows, carry=[_ROW]).where("kept")
    return _only(rows, kept.groupBy("doc_id", "text_sha256").agg(F.min(_ROW).alias(_ROW)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    rows = _numbered(docs)
    first = near_duplicates(rows, carry=[_ROW]).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return _only(rows, first.groupBy("component").agg(F.min(_ROW).alias(_ROW)))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace addresses, card numbers and phone numbers in the texts by their kind."""
    redacted = docs.withColumn("text", without_personal_data("text"))
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document in a training sequence of 2048 tokens."""
    return pack_documents(docs, vocabulary_file("word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
