"""Operators for preparing text corpora: cleaning, deduplication, scoring, search and packing.

Every operator takes and returns DataFrames and runs over whole tables and whole
texts. The modules also hold one job per operator, a function of ``(spark,
tables_dir)`` that applies it to a stored table.
"""
