"""Writers: text lines in several styles, and catalog tables."""

from kestrel.sinks.catalog import (
    create_table,
    ensure_database,
    load_lines_table,
    load_text_files,
    materialize,
    overwrite_table,
)
from kestrel.sinks.text import run_stamped_path, write_arrays, write_lines, write_pairs

__all__ = [
    "create_table",
    "ensure_database",
    "load_lines_table",
    "load_text_files",
    "materialize",
    "overwrite_table",
    "run_stamped_path",
    "write_arrays",
    "write_lines",
    "write_pairs",
]
