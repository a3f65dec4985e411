"""The results of the lake jobs, stated for DuckDB."""

from millrace.plans.expected_sql import (
    try_parse_integer,
    try_parse_json,
    json_scalar,
    file_lines_query,
)
from millrace.plans.lake.flights import FLIGHT_FIELDS

_FLIGHT_COLUMNS = ", ".join(
    (
        try_parse_integer(f"cells[{no}]", "INT")
        if field.type == "int"
        else f"nullif(cells[{no}], '')"
    )
    + f" AS {field.name}"
    for no, field in enumerate(FLIGHT_FIELDS, start=1)
)

FLIGHTS_REFINE = f"""
SELECT {_FLIGHT_COLUMNS}
FROM (SELECT string_split(line, ',') AS cells FROM ({file_lines_query(r"flights/flights[^/]*\.csv")}))
WHERE year IS NOT NULL
"""

FLIGHT_ROUTE_COUNTS = f"""
SELECT origin, dest, count(*) AS n_flights FROM ({FLIGHTS_REFINE}) GROUP BY origin, dest
"""

PLANES_BY_YEAR = f"""
SELECT {json_scalar("doc", "year")} AS year, count(*) AS n_planes
FROM (SELECT {try_parse_json("line")} AS doc FROM ({file_lines_query(r"planes/[^/]*\.json")}))
WHERE json_type(doc) = 'OBJECT' GROUP BY ALL
"""

AIRPORTS_BY_COUNTRY = (
    "SELECT country, count(*) AS n_airports FROM airports GROUP BY country"
)

_ACCEPTED = """accepted AS (
    SELECT person_id, load_no, first_name, last_name, rating, count(*) AS n_copies
    FROM person_loads WHERE person_id IS NOT NULL
    GROUP BY person_id, load_no, first_name, last_name, rating
    QUALIFY count(*) OVER (PARTITION BY person_id, load_no) = 1
), loads AS (
    SELECT load_no, max(loaded_at) AS committed_at, count(*) AS n_source_rows
    FROM person_loads GROUP BY load_no)"""

PERSON_MERGE_LOADS = f"""
WITH {_ACCEPTED}
SELECT person_id, first_name, last_name, rating, load_no AS last_load_no FROM accepted
QUALIFY load_no = max(load_no) OVER (PARTITION BY person_id)
"""

PERSON_AS_OF_VERSION = f"""
WITH {_ACCEPTED}
SELECT as_of_version, person_id, first_name, last_name, rating
FROM (VALUES (0), (5)) AS versions(as_of_version) JOIN accepted ON load_no <= as_of_version
QUALIFY load_no = max(load_no) OVER (PARTITION BY as_of_version, person_id)
"""

PERSON_TABLE_HISTORY = f"""
WITH {_ACCEPTED}, marked AS (
    SELECT *, load_no = min(load_no) OVER (PARTITION BY person_id) AS is_new FROM accepted
), merges AS (
    SELECT load_no, committed_at, n_source_rows,
           (n_source_rows - coalesce(sum(n_copies), 0))::BIGINT AS n_rejected_rows,
           count(*) FILTER (is_new) AS n_inserted, count(*) FILTER (NOT is_new) AS n_updated
    FROM loads LEFT JOIN marked USING (load_no) GROUP BY load_no, committed_at, n_source_rows)
SELECT load_no AS table_version, (row_number() OVER (ORDER BY load_no DESC))::INT AS recency,
       committed_at, if(load_no = min(load_no) OVER (), 'WRITE', 'MERGE') AS operation,
       n_source_rows, n_rejected_rows, n_inserted, n_updated,
       (sum(n_inserted) OVER (ORDER BY load_no))::BIGINT AS n_table_rows
FROM merges
"""

PERSON_EXPIRE_VERSIONS = f"""
WITH {_ACCEPTED}, old AS (
    SELECT load_no FROM loads QUALIFY committed_at < max(committed_at) OVER () - INTERVAL 168 HOURS)
FROM (SELECT person_id, load_no,
             lead(load_no) OVER (PARTITION BY person_id ORDER BY load_no) AS superseded_in,
             first_name, last_name, rating
      FROM accepted)
WHERE superseded_in IS NULL OR superseded_in NOT IN (FROM old)
"""

# All columns but the name of the application that answered.
TOP_UNSHIPPED_ORDERS = """
SELECT l_orderkey, round(sum(l_extendedprice * (1 - l_discount)), 4) AS revenue,
       orders.o_orderdate::DATE AS o_orderdate, o_orderpriority
FROM customer JOIN orders ON o_custkey = c_custkey JOIN lineitem ON l_orderkey = o_orderkey
WHERE c_mktsegment = 'BUILDING' AND orders.o_orderdate < TIMESTAMP '1995-03-15'
  AND l_shipdate > TIMESTAMP '1995-03-15'
GROUP BY l_orderkey, orders.o_orderdate, o_orderpriority
ORDER BY revenue DESC NULLS LAST, orders.o_orderdate, l_orderkey LIMIT 10
"""
