"""DuckDB reference SQL for the link jobs (see ``kestrel.plans.links``)."""

from kestrel.plans.sql_common import edges_cte, lines_cte

_E = "WITH " + edges_cte()

DECODE_LINK_LINES_SQL = "WITH " + lines_cte("link_lines") + """
SELECT line_id,
       CASE WHEN valid THEN json_extract_string(s, '$[0]') END AS src,
       CASE WHEN valid THEN json_extract_string(s, '$[1]') END AS dst,
       valid
FROM v"""

QUARANTINE_LINK_LINES_SQL = "WITH " + lines_cte("link_lines") + """
SELECT line_id, source_file, line FROM v WHERE NOT valid"""

LOAD_LINK_LINES_TABLE_SQL = "SELECT regexp_replace(line, '\\r$', '') AS line FROM link_lines"

MATERIALIZE_EDGES_TABLE_SQL = _E + "\nSELECT src, dst FROM e"

MUTUAL_LINKS_SQL = _E + """
SELECT x.src, x.dst FROM e x JOIN e y ON x.src = y.dst AND x.dst = y.src"""

ONE_WAY_LINKS_SQL = _E + """
SELECT x.src, x.dst FROM e x
WHERE NOT EXISTS (SELECT 1 FROM e y WHERE y.src = x.dst AND y.dst = x.src)"""

LONE_LINK_PAIRS_SQL = _E + """
SELECT least(src, dst) AS a, greatest(src, dst) AS b FROM e GROUP BY 1, 2 HAVING count(*) = 1"""

SURPLUS_LINKS_SQL = _E + """,
c AS (SELECT src, dst, count(*) AS n FROM e WHERE src <> dst GROUP BY 1, 2)
SELECT c.src, c.dst, c.n - coalesce(r.n, 0) AS net
FROM c LEFT JOIN c r ON r.src = c.dst AND r.dst = c.src
WHERE c.n > coalesce(r.n, 0)"""

ONE_WAY_LINKS_BY_SOURCE_SQL = _E + """
SELECT x.src, count(*) AS n FROM e x
WHERE NOT EXISTS (SELECT 1 FROM e y WHERE y.src = x.dst AND y.dst = x.src)
GROUP BY x.src"""

LINK_RECIPROCITY_SUMMARY_SQL = _E + """,
c AS (SELECT src, dst, count(*) AS n FROM e GROUP BY 1, 2),
p AS (SELECT least(src, dst) AS a, greatest(src, dst) AS b, count(*) AS n FROM e GROUP BY 1, 2)
SELECT (SELECT count(*) FROM v) AS n_lines,
       (SELECT count(*) FROM v WHERE valid) AS n_valid,
       (SELECT count(*) FROM v WHERE NOT valid) AS n_invalid,
       (SELECT count(*) FROM e WHERE src = dst) AS n_self,
       (SELECT count(*) FROM e x WHERE x.src <> x.dst
          AND EXISTS (SELECT 1 FROM e y WHERE y.src = x.dst AND y.dst = x.src)) AS n_returned,
       (SELECT count(*) FROM e x WHERE x.src <> x.dst
          AND NOT EXISTS (SELECT 1 FROM e y WHERE y.src = x.dst AND y.dst = x.src)) AS n_one_way,
       (SELECT count(*) FROM p WHERE n = 1) AS n_lone_pairs,
       (SELECT count(*) FROM c x LEFT JOIN c y ON y.src = x.dst AND y.dst = x.src
          WHERE x.src <> x.dst AND x.n > coalesce(y.n, 0)) AS n_surplus"""

ACCOUNT_TRIANGLES_SQL = _E + """,
p AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e WHERE src <> dst),
g AS (SELECT account, count(*) AS n_neighbours FROM (SELECT unnest([a, b]) AS account FROM p) GROUP BY 1),
t AS (SELECT unnest([x.a, x.b, y.b]) AS account
      FROM p x JOIN p y ON y.a = x.b JOIN p z ON z.a = x.a AND z.b = y.b),
c AS (SELECT account, count(*) AS n FROM t GROUP BY 1)
SELECT account, n_neighbours, coalesce(n, 0) AS n_triangles,
       CASE WHEN n_neighbours > 1 THEN coalesce(n, 0) / (n_neighbours * (n_neighbours - 1) / 2) ELSE 0 END AS clustering
FROM g LEFT JOIN c USING (account)"""

LINK_BACK_SUGGESTIONS_SQL = _E + """,
l AS (SELECT DISTINCT src, dst FROM e WHERE src <> dst),
n AS (SELECT dst AS x, count(*) AS n_received FROM l GROUP BY 1)
SELECT l.dst AS account,
       CAST(row_number() OVER (PARTITION BY l.dst ORDER BY coalesce(n_received, 0) DESC, l.src) AS INTEGER) AS rank,
       l.src AS suggestion, coalesce(n_received, 0) AS n_received
FROM l LEFT JOIN n ON n.x = l.src
WHERE NOT EXISTS (SELECT 1 FROM l r WHERE r.src = l.dst AND r.dst = l.src)
QUALIFY rank <= 10"""

LONE_LINK_PAIRS_JOB_SQL = _E + """
SELECT least(src, dst) || ' - ' || greatest(src, dst) || chr(9) || '0' AS line
FROM e GROUP BY least(src, dst), greatest(src, dst) HAVING count(*) = 1"""

LONE_LINK_PAIRS_TUPLE_JOB_SQL = _E + """
SELECT '(' || least(src, dst) || ' - ' || greatest(src, dst) || ',1)' AS line
FROM e GROUP BY least(src, dst), greatest(src, dst) HAVING count(*) = 1"""

SURPLUS_LINKS_JOB_SQL = _E + """,
c AS (SELECT src, dst, count(*) AS n FROM e WHERE src <> dst GROUP BY 1, 2)
SELECT c.src || ' ' || c.dst || chr(9) || 'non-symmetric' AS line
FROM c LEFT JOIN c r ON r.src = c.dst AND r.dst = c.src
WHERE c.n > coalesce(r.n, 0)"""

ONE_WAY_LINKS_SORTED_JOB_SQL = _E + """
SELECT row_number() OVER (ORDER BY x.src, x.dst) AS pos, '(' || x.src || ',' || x.dst || ')' AS line
FROM e x
WHERE NOT EXISTS (SELECT 1 FROM e y WHERE y.src = x.dst AND y.dst = x.src)"""

ONE_WAY_LINKS_TABLE_JOB_SQL = """WITH l AS (SELECT regexp_replace(line, '\\r$', '') AS line FROM link_lines),
j AS (SELECT CASE WHEN json_valid(line) THEN line END AS js FROM l),
a AS (SELECT CASE WHEN json_type(js) = 'ARRAY' THEN js END AS arr FROM j),
t AS (SELECT json_extract_string(arr, '$[0]') AS n1, json_extract_string(arr, '$[1]') AS n2 FROM a)
SELECT x.n1, x.n2 FROM t x
WHERE NOT EXISTS (SELECT 1 FROM t y WHERE y.n1 = x.n2 AND y.n2 = x.n1)"""

LINKS_MINUS_MUTUAL_TABLE_JOB_SQL = """WITH l AS (SELECT regexp_replace(line, '\\r$', '') AS line FROM link_lines),
t AS (SELECT string_split_regex(line, '[",]')[2] AS lft, string_split_regex(line, '[",]')[5] AS rght FROM l)
SELECT x.lft, x.rght FROM t x
WHERE NOT EXISTS (SELECT 1 FROM t y WHERE y.lft = x.rght AND y.rght = x.lft)"""

TOP_LINKED_ACCOUNTS_SQL = _E + """,
c AS (SELECT dst AS account, count(*) AS n_in FROM e GROUP BY dst)
SELECT CAST(row_number() OVER (ORDER BY n_in DESC, account) AS INTEGER) AS rank, account, n_in
FROM c ORDER BY n_in DESC, account LIMIT 100"""

ACCOUNT_RECIPROCITY_SQL = _E + """,
c AS (SELECT src, dst, count(*) AS n FROM e GROUP BY 1, 2),
o AS (SELECT c.src AS account, sum(c.n) AS n_out,
             sum(CASE WHEN EXISTS (SELECT 1 FROM c r WHERE r.src = c.dst AND r.dst = c.src) THEN c.n ELSE 0 END)
               AS n_out_returned
      FROM c GROUP BY c.src),
i AS (SELECT dst AS account, sum(n) AS n_in FROM c GROUP BY dst)
SELECT coalesce(o.account, i.account) AS account, CAST(coalesce(o.n_out, 0) AS BIGINT) AS n_out,
       CAST(coalesce(i.n_in, 0) AS BIGINT) AS n_in, CAST(coalesce(o.n_out_returned, 0) AS BIGINT) AS n_out_returned
FROM o FULL OUTER JOIN i ON o.account = i.account"""

LINKS_SQL = {
    "account_triangles": ACCOUNT_TRIANGLES_SQL,
    "link_back_suggestions": LINK_BACK_SUGGESTIONS_SQL,
    "decode_link_lines": DECODE_LINK_LINES_SQL,
    "quarantine_link_lines": QUARANTINE_LINK_LINES_SQL,
    "load_link_lines_table": LOAD_LINK_LINES_TABLE_SQL,
    "materialize_edges_table": MATERIALIZE_EDGES_TABLE_SQL,
    "mutual_links": MUTUAL_LINKS_SQL,
    "one_way_links": ONE_WAY_LINKS_SQL,
    "links_minus_mutual": ONE_WAY_LINKS_SQL,
    "lone_link_pairs": LONE_LINK_PAIRS_SQL,
    "surplus_links": SURPLUS_LINKS_SQL,
    "one_way_links_by_source": ONE_WAY_LINKS_BY_SOURCE_SQL,
    "link_reciprocity_summary": LINK_RECIPROCITY_SUMMARY_SQL,
    "lone_link_pairs_job": LONE_LINK_PAIRS_JOB_SQL,
    "lone_link_pairs_tuple_job": LONE_LINK_PAIRS_TUPLE_JOB_SQL,
    "surplus_links_job": SURPLUS_LINKS_JOB_SQL,
    "one_way_links_sorted_job": ONE_WAY_LINKS_SORTED_JOB_SQL,
    "one_way_links_table_job": ONE_WAY_LINKS_TABLE_JOB_SQL,
    "links_minus_mutual_table_job": LINKS_MINUS_MUTUAL_TABLE_JOB_SQL,
    "top_linked_accounts": TOP_LINKED_ACCOUNTS_SQL,
    "account_reciprocity": ACCOUNT_RECIPROCITY_SQL,
}
