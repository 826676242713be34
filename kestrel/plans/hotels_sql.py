"""DuckDB reference SQL for the hotel catalog (see ``kestrel.plans.hotels``)."""

_CURRENT = """WITH h AS (
  SELECT hotel_id, name, address, rooms FROM hotel_writes WHERE hotel_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY written_at DESC, write_id DESC) = 1
)"""

HOTEL_CATALOG_JOB_SQL = _CURRENT + "\nSELECT hotel_id, name, address, rooms FROM h"
HOTEL_COUNT_SQL = _CURRENT + "\nSELECT count(*) AS n FROM h"
HOTELS_BY_ADDRESS_VALUE_SQL = _CURRENT + """
SELECT hotel_id, name, address, rooms FROM h WHERE list_contains(map_values(address), 'Varnholm')"""
HOTEL_ROOMS_BY_NAME_SQL = _CURRENT + "\nSELECT hotel_id, name, rooms FROM h WHERE name = 'Hotel Velmora'"
HOTEL_ROOMS_FLAT_SQL = _CURRENT + """,
x AS (SELECT hotel_id, unnest(generate_series(1, len(rooms))) AS pos, unnest(rooms) AS room
      FROM h WHERE len(rooms) > 0)
SELECT hotel_id, CAST(pos AS INTEGER) AS pos, map_extract_value(room, 'num') AS num,
       map_extract_value(room, 'square') AS square
FROM x"""
HOTELS_BY_CITY_ROOM_TOTALS_SQL = _CURRENT + """
SELECT map_extract_value(address, 'city') AS city, count(*) AS hotels,
       CAST(sum(coalesce(len(rooms), 0)) AS BIGINT) AS rooms
FROM h GROUP BY 1"""

_WRITES = """WITH w AS (
  SELECT * FROM hotel_writes WHERE hotel_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY write_id ORDER BY written_at) = 1
)"""

HOTEL_HISTORY_JOB_SQL = _WRITES + """
SELECT write_id, hotel_id, name, address, rooms, written_at AS valid_from,
       lead(written_at) OVER (PARTITION BY hotel_id ORDER BY written_at, write_id) AS valid_to
FROM w"""

HOTEL_MONTHLY_LOAD_JOB_SQL = _WRITES + """,
m AS (SELECT *, CAST(date_trunc('month', written_at AT TIME ZONE 'UTC') AS DATE) AS month FROM w
      QUALIFY row_number() OVER (PARTITION BY hotel_id, month ORDER BY written_at DESC, write_id DESC) = 1),
s AS (SELECT *, list_sort(map_entries(address)) AS a, [list_sort(map_entries(r)) FOR r IN rooms] AS b FROM m),
p AS (SELECT *, lag(month) OVER h AS before, lag(name) OVER h AS n0, lag(a) OVER h AS a0, lag(b) OVER h AS b0
      FROM s WINDOW h AS (PARTITION BY hotel_id ORDER BY month))
SELECT month, hotel_id, CASE WHEN before IS NULL THEN 'new'
  WHEN name IS NOT DISTINCT FROM n0 AND a IS NOT DISTINCT FROM a0 AND b IS NOT DISTINCT FROM b0 THEN 'same'
  ELSE 'changed' END AS change, name, address, rooms
FROM p"""

HOTELS_SQL = {
    "hotel_monthly_load_job": HOTEL_MONTHLY_LOAD_JOB_SQL,
    "hotel_history_job": HOTEL_HISTORY_JOB_SQL,
    "hotel_catalog_job": HOTEL_CATALOG_JOB_SQL,
    "hotel_count": HOTEL_COUNT_SQL,
    "hotels_by_address_value": HOTELS_BY_ADDRESS_VALUE_SQL,
    "hotel_rooms_by_name": HOTEL_ROOMS_BY_NAME_SQL,
    "hotel_rooms_flat": HOTEL_ROOMS_FLAT_SQL,
    "hotels_by_city_room_totals": HOTELS_BY_CITY_ROOM_TOTALS_SQL,
}
