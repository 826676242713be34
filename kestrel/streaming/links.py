"""Streaming link reciprocity.

The running state is the pair summary ``(a, b, n_ab, n_ba)`` of every micro-batch.
Added up, they give the current answer: one-way links (a link that became
two-way disappears) or lone pairs (a pair that gains a second line
disappears). Invalid lines of each batch are set aside under ``rejected``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.edges import one_way_of_summary
from kestrel.operators.ordering import repeat_rows
from kestrel.sources.lines import quarantine
from kestrel.streaming.sources import decoded_line_stream, edge_pairs
from kestrel.streaming.tables import VersionedTable, run_in_parts

ANSWERS = {
    "one_way": lambda s: repeat_rows(one_way_of_summary(s, F.col("a") == F.col("b")), "n"),
    "lone": lambda s: s.where(F.col("n_ab") + F.col("n_ba") == 1).select("a", "b"),
}
ANSWER_SCHEMAS = {"one_way": "src string, dst string", "lone": "a string, b string"}


def reciprocity_stream(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    answer: str = "one_way",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every link line landed in ``source`` and return the current answer.

    Results go to ``root/<answer>`` (a versioned table), rejected lines to
    ``root/rejected``; ``checkpoint`` holds progress and state.
    """
    decoded = decoded_line_stream(spark, source, max_files_per_trigger)
    table = VersionedTable(spark, f"{root}/{answer}")

    def counted(batch: DataFrame) -> DataFrame:
        return edge_pairs(batch).groupBy("a", "b").agg(
            F.count_if(F.col("forward")).alias("n_ab"), F.count_if(~F.col("forward")).alias("n_ba")
        )

    def current(parts: DataFrame) -> DataFrame:
        return ANSWERS[answer](parts.groupBy("a", "b").agg(F.sum("n_ab").alias("n_ab"), F.sum("n_ba").alias("n_ba")))

    schema = "a string, b string, n_ab bigint, n_ba bigint"
    run_in_parts(decoded, f"{checkpoint}/{answer}", counted, schema, current, table, (quarantine, f"{root}/rejected"))
    return table.current(ANSWER_SCHEMAS[answer])
