"""Readers for raw line tables and text files."""

from kestrel.sources.lines import (
    decode_lines,
    name_fields,
    quarantine,
    read_line_files,
    read_line_table,
    read_lines,
    read_table,
    valid_records,
)

__all__ = [
    "decode_lines",
    "name_fields",
    "quarantine",
    "read_line_files",
    "read_line_table",
    "read_lines",
    "read_table",
    "valid_records",
]
