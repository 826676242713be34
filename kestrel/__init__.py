"""kestrel: batch and streaming analytics over raw text, link and tagged-record data.

The package is a set of plain functions over Spark DataFrames and Columns:

* ``kestrel.functions`` -- Column expressions (JSON line decoding, tokenizers,
  renderers for output lines, local-time parsing, nested values).
* ``kestrel.sources`` -- readers for raw line tables and text files.
* ``kestrel.sinks`` -- text-line writers and catalog table writers.
* ``kestrel.operators`` -- relational building blocks (link reciprocity,
  word counts and inverted indexes, tagged-record joins, keyed upserts,
  sketches, global positions).
* ``kestrel.plans`` -- end-to-end jobs over a folder of Parquet tables.
* ``kestrel.streaming`` -- Structured Streaming forms of the jobs.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
