"""Structured Streaming forms of the jobs.

Sources are folders of Parquet files read with ``readStream``; files are taken
oldest first, so rows arrive in the order the files were landed. Progress
(offsets and what earlier batches added) lives in the query's
checkpoint folder, so a stopped query resumes without losing or repeating rows.

Results are published as versioned tables (``kestrel.streaming.tables``): each
version is complete, goes to a folder of its own and is recorded
in a commit log, so a batch that is run again after a failure adds a new
attempt and readers only see committed ones.
"""
