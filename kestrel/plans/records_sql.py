"""DuckDB reference SQL for the tagged-record jobs (see ``kestrel.plans.records``)."""

from kestrel.plans.sql_common import lines_cte, records_cte

_R = "WITH " + records_cte()

DECODE_RECORD_LINES_SQL = "WITH " + lines_cte("record_lines") + """
SELECT line_id, CASE WHEN valid THEN CAST(json(s) AS VARCHAR[]) END AS fields, valid FROM v"""

QUARANTINE_RECORD_LINES_SQL = "WITH " + lines_cte("record_lines") + """
SELECT line_id, source_file, line FROM v WHERE NOT valid"""

TAGGED_RECORD_SPLIT_SQL = _R + """
SELECT line_id, tag, key, CASE WHEN tag = 'order' THEN 'parent' ELSE 'child' END AS role FROM r"""

_LAST_PARENT = """,
p AS (SELECT key, arg_max(fields, line_id) AS parent FROM r WHERE tag = 'order' GROUP BY key),
j AS (SELECT c.line_id AS child_line_id, c.key, p.parent, c.fields AS child
      FROM r c JOIN p ON c.key = p.key WHERE c.tag <> 'order')"""

ORDER_LINE_PAIRS_SQL = _R + _LAST_PARENT + "\nSELECT child_line_id, key, parent, child FROM j"

_FIRST_PARENT = """,
f AS (SELECT key, min(line_id) AS parent_line_id FROM r WHERE tag = 'order' GROUP BY key),
fp AS (SELECT f.key, f.parent_line_id, r.fields AS parent FROM f JOIN r ON r.line_id = f.parent_line_id),
j AS (SELECT x.line_id AS record_line_id, x.key, list_concat(fp.parent, x.fields) AS fields
      FROM r x JOIN fp ON x.key = fp.key WHERE x.line_id <> fp.parent_line_id)"""

ORDER_LINE_FLAT_PAIRS_SQL = _R + _FIRST_PARENT + "\nSELECT record_line_id, key, fields FROM j"

ORPHAN_LINE_ITEMS_SQL = _R + """
SELECT c.line_id, c.tag, c.key FROM r c
WHERE c.tag <> 'order' AND NOT EXISTS (SELECT 1 FROM r p WHERE p.tag = 'order' AND p.key = c.key)"""

DUPLICATE_ORDER_RECORDS_SQL = _R + """
SELECT key, count(*) AS n_parents, min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM r WHERE tag = 'order' GROUP BY key HAVING count(*) >= 2"""

ORDER_LINES_JOIN_JOB_SQL = _R + _LAST_PARENT + """
SELECT key || chr(9) || to_json(parent)::VARCHAR || to_json(child)::VARCHAR AS line FROM j"""

ORDER_LINES_JOIN_TUPLE_JOB_SQL = _R + _LAST_PARENT + """
SELECT '(' || key || ',' || to_json(parent)::VARCHAR || to_json(child)::VARCHAR || ')' AS line FROM j"""

ORDER_LINES_FLAT_JOIN_JOB_SQL = _R + _FIRST_PARENT + """
SELECT to_json(fields)::VARCHAR AS line FROM j"""

RECORDS_SQL = {
    "decode_record_lines": DECODE_RECORD_LINES_SQL,
    "quarantine_record_lines": QUARANTINE_RECORD_LINES_SQL,
    "tagged_record_split": TAGGED_RECORD_SPLIT_SQL,
    "order_line_pairs": ORDER_LINE_PAIRS_SQL,
    "order_line_flat_pairs": ORDER_LINE_FLAT_PAIRS_SQL,
    "orphan_line_items": ORPHAN_LINE_ITEMS_SQL,
    "duplicate_order_records": DUPLICATE_ORDER_RECORDS_SQL,
    "order_lines_join_job": ORDER_LINES_JOIN_JOB_SQL,
    "order_lines_join_tuple_job": ORDER_LINES_JOIN_TUPLE_JOB_SQL,
    "order_lines_flat_join_job": ORDER_LINES_FLAT_JOIN_JOB_SQL,
}
