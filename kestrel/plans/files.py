"""Jobs over folders of raw text files rather than line tables.

These read plain files -- one record per line, LF or CRLF, with or without a
final newline -- and then run the same operators as the table-based jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.json_lines import strip_one_cr
from kestrel.functions.render import encode_records, format_postings, tab_line
from kestrel.functions.tokens import space_tokens, word_tokens
from kestrel.operators import edges as E
from kestrel.operators.records import join_tagged, tagged_records
from kestrel.operators.text import inverted_index, word_count
from kestrel.plans.common import fields_of_lines, publish, stamped_base
from kestrel.plans.records import PARENT_TAG
from kestrel.sinks.text import run_stamped_path
from kestrel.sources.lines import decode_lines, quarantine, read_line_files


def word_counts_space_from_files(spark: SparkSession, path: str) -> DataFrame:
    """``(word, n)``: single-space token counts over every line of the text files."""
    lines = read_line_files(spark, path).select(strip_one_cr("line").alias("s"))
    return word_count(lines, "s", space_tokens)


def one_way_links_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Every link of the JSON link files whose reverse never occurs."""
    fields = fields_of_lines(read_line_files(spark, path))
    return E.one_way_edges(fields.select(F.get("fields", 0).alias("src"), F.get("fields", 1).alias("dst")))


def word_index_from_files(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Index the JSON document files: ``word<TAB>d1, d1, d2, `` lines, one name per occurrence.

    The lines go to a run-stamped ``OUT_<UTC time>`` folder, invalid input lines with their
    file to ``<folder>_rejected``. Returns the written lines.
    """
    lines = read_line_files(spark, path)
    docs = fields_of_lines(lines).select(F.get("fields", 0).alias("doc"), F.get("fields", 1).alias("text"))
    index = inverted_index(docs, "doc", "text", word_tokens, distinct=False)
    target = run_stamped_path(stamped_base(spark, "word_index_from_files", out))
    rendered = index.select(tab_line("word", format_postings("docs", "trailing")).alias("line"))
    return publish(rendered, target, quarantine(decode_lines(lines)))


def order_lines_join_from_files(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Join order and line-item files: ``key<TAB>[parent][child]`` lines.

    A child joins its key's last order, by file name and then by place in the file. Output
    folders are those of ``word_index_from_files``. Returns the written lines.
    """
    lines = read_line_files(spark, path)
    place = F.struct("source_file", "line_id").alias("line_id")
    records = tagged_records(fields_of_lines(lines).select(place, "fields"))
    pairs = join_tagged(records, PARENT_TAG)
    target = run_stamped_path(stamped_base(spark, "order_lines_join_from_files", out))
    rendered = pairs.select(tab_line("key", encode_records("parent", "child")).alias("line"))
    return publish(rendered, target, quarantine(decode_lines(lines)))
