"""DuckDB reference SQL for sales and deliveries (see ``kestrel.plans.sales``)."""

from kestrel.plans.sql_common import records_cte

_DATE = "CASE WHEN regexp_full_match({x}, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST({x} AS DATE) END"
_AMOUNT = "[0-9]{1,12}(\\.[0-9]{1,2})?"


def _date(x: str) -> str:
    return _DATE.replace("{x}", x)


MONTHLY_SALES_JOB_SQL = "WITH " + records_cte() + f""",
o AS (SELECT key, {_date('fields[6]')} AS d FROM r
      WHERE len(fields) = 10 AND tag = 'order' AND {_date('fields[6]')} IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY key ORDER BY line_id DESC) = 1),
i AS (SELECT key, CAST(fields[7] AS DECIMAL(14,2)) * (1 - CAST(fields[8] AS DECIMAL(14,2))) AS revenue FROM r
      WHERE len(fields) = 17 AND tag = 'line_item' AND regexp_full_match(fields[7], '{_AMOUNT}')
        AND regexp_full_match(fields[8], '{_AMOUNT}'))
SELECT CAST(date_trunc('month', o.d) AS DATE) AS month, count(DISTINCT o.key) AS n_orders, count(i.key) AS n_items,
       CAST(coalesce(sum(i.revenue), 0) AS DECIMAL(38,4)) AS revenue
FROM o LEFT JOIN i ON i.key = o.key GROUP BY 1"""

SUPPLIER_DELAYS_SQL = "WITH " + records_cte() + f""",
i AS (SELECT key, fields[4] AS supplier, {_date('fields[13]')} AS promised, {_date('fields[14]')} AS received FROM r
      WHERE len(fields) = 17 AND tag = 'line_item'),
p AS (SELECT key, supplier, bool_or(received > promised) AS late FROM i
      WHERE promised IS NOT NULL AND received IS NOT NULL GROUP BY 1, 2),
q AS (SELECT *, count(*) OVER (PARTITION BY key) AS n, count(*) FILTER (late) OVER (PARTITION BY key) AS lates FROM p)
SELECT supplier, count(*) AS n_orders, count(*) FILTER (late) AS n_late,
       count(*) FILTER (late AND n > 1 AND lates = 1) AS n_sole
FROM q GROUP BY 1"""

SALES_SQL = {"monthly_sales_job": MONTHLY_SALES_JOB_SQL, "supplier_delays": SUPPLIER_DELAYS_SQL}
