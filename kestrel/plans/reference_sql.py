"""All DuckDB reference SQL by job name."""

from kestrel.plans.hotels_sql import HOTELS_SQL
from kestrel.plans.library_sql import LIBRARY_SQL
from kestrel.plans.links_sql import LINKS_SQL
from kestrel.plans.monitoring_sql import MONITORING_SQL
from kestrel.plans.records_sql import RECORDS_SQL
from kestrel.plans.sales_sql import SALES_SQL
from kestrel.plans.text_sql import TEXT_SQL

REFERENCE_SQL: dict[str, str] = {
    **LINKS_SQL,
    **RECORDS_SQL,
    **SALES_SQL,
    **TEXT_SQL,
    **MONITORING_SQL,
    **HOTELS_SQL,
    **LIBRARY_SQL,
}
