"""DuckDB reference SQL for load monitoring (see ``kestrel.plans.monitoring``)."""

from kestrel.plans.sql_common import lines_cte

RAW_LINE_VALIDATION_REPORT_SQL = (
    "WITH "
    + lines_cte("link_lines", "a")
    + ",\n"
    + lines_cte("record_lines", "b")
    + ",\n"
    + lines_cte("doc_lines", "c")
    + """,
u AS (SELECT 'link_lines' AS source_table, source_file, valid FROM a
      UNION ALL SELECT 'record_lines', source_file, valid FROM b
      UNION ALL SELECT 'doc_lines', source_file, valid FROM c)
SELECT source_table, source_file, count(*) AS n_lines,
       count(*) FILTER (WHERE valid) AS n_valid, count(*) FILTER (WHERE NOT valid) AS n_invalid
FROM u GROUP BY source_table, source_file"""
)

MONITORING_SQL = {"raw_line_validation_report": RAW_LINE_VALIDATION_REPORT_SQL}
