"""DuckDB queries that compute the expected results of the fleet jobs."""

from millrace.plans.expected_sql import (
    NUMBER_PATTERN,
    floor_to_multiple,
    epoch_to_timestamp,
    try_parse_integer,
    json_integer,
    json_number,
    try_parse_json,
    json_scalar,
    json_text,
    deduplicate_json_keys,
    file_lines_query,
    try_parse_double,
    decode_utf8,
    window_start_ms,
)

_HOUR = 3_600_000
_ARRIVAL_HOUR = window_start_ms("record_ts", _HOUR)
_TRACKING = """source_system, event_ms, vehicle_id, driver_id, route_id, event_type, latitude,
    longitude, correlation_id"""
_LAST_FIRST = "ORDER BY log_offset DESC, partition_no DESC"

_UNSAFE = "unsafe AS (FROM vehicle_tracking WHERE event_type != 'Normal')"

_POSITION_MESSAGES = f"""messages AS (
    SELECT *, {try_parse_json("payload")} AS doc
    FROM device_messages WHERE regexp_full_match(topic, 'truck/[^/]*/position'))"""

_LOG_LINES = f"""log_lines AS (
    SELECT *, string_split(line, ',') AS cells FROM ({file_lines_query(r"logs/[^/]*\.dat")}))"""

_DRIVERS = f"""drivers AS (
    SELECT driver_id, driver_row.* FROM driver_changes
    QUALIFY row_number() OVER (PARTITION BY driver_id {_LAST_FIRST}) = 1
        AND driver_row IS NOT NULL)"""

_SHIPMENTS = """shipments AS (
    FROM shipment_changes
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY log_pos DESC) = 1 AND op != 'd')"""

MQTT_POSITION_BRIDGE = f"""
WITH {_POSITION_MESSAGES}, keyed AS (
    SELECT *, coalesce({json_integer("doc", "truckId")}::VARCHAR,
                       {json_text("doc", "truckId")}) AS k
    FROM messages)
SELECT message_id,
       CASE WHEN doc IS NULL THEN 'failure' WHEN k IS NULL THEN 'unmatched' ELSE 'matched' END
           AS outcome,
       if(k IS NULL, NULL, 'vehicle_tracking_sysA') AS out_topic, k AS msg_key, payload
FROM keyed
"""

TRUCK_LOG_INGEST = f"""
WITH {_LOG_LINES}
SELECT file_path, line_no, if(len(cells) > 3, 'matched', 'unmatched') AS outcome,
       if(len(cells) > 3, cells[3], NULL) AS msg_key, line AS msg_value
FROM log_lines
"""

_REFINED = f"""{_POSITION_MESSAGES}, {_LOG_LINES}, refined AS (
    SELECT 'Tracking_SysA' AS source_system, {try_parse_integer("(a ->> 'timestamp')")} AS event_ms,
           {try_parse_integer("(a ->> 'truckid')")} AS vehicle_id,
           {try_parse_integer("(a ->> 'driverid')")} AS driver_id,
           {try_parse_integer("(a ->> 'routeid')")} AS route_id,
           {json_scalar("a", "eventtype")} AS event_type,
           {try_parse_double("(a ->> 'latitude')")} AS latitude,
           {try_parse_double("(a ->> 'longitude')")} AS longitude,
           {json_scalar("a", "correlationid")} AS correlation_id
    FROM (SELECT {deduplicate_json_keys("doc", "lower")} AS a FROM messages)
    WHERE a IS NOT NULL
      AND list_count([event_ms, vehicle_id, driver_id, route_id, latitude, longitude]) = list_count(
          a ->> ['timestamp', 'truckid', 'driverid', 'routeid', 'latitude', 'longitude'])
    UNION ALL
    SELECT 'Tracking_SysB', {try_parse_integer("cells[2]")}, {try_parse_integer("cells[3]")},
           {try_parse_integer("cells[4]")} AS driver_id, {try_parse_integer("cells[5]")} AS route_id,
           nullif(cells[6], ''), {try_parse_double("split_part(cells[7], ':', 1)")},
           {try_parse_double("split_part(cells[7], ':', 2)")}, nullif(cells[8], '')
    FROM log_lines
    WHERE len(cells) = 8
      AND (cells[4] = '') = (driver_id IS NULL) AND (cells[5] = '') = (route_id IS NULL))"""

TRACKING_REFINE = f"WITH {_REFINED} FROM refined"

FLEET_SAFETY_END_TO_END = f"""
WITH {_REFINED}
SELECT {floor_to_multiple("event_ms", _HOUR)} AS win_start, win_start + {_HOUR} AS win_end, event_type,
       count(*) AS nof
FROM refined WHERE event_type != 'Normal' AND event_ms IS NOT NULL GROUP BY ALL
"""

PROBLEMATIC_DRIVING_JSON = f"""
WITH {_POSITION_MESSAGES}, typed AS (
    SELECT message_id, {json_integer("doc", "timestamp")} AS event_ms,
           {epoch_to_timestamp("event_ms", 1000)} AS event_time,
           {json_integer("doc", "truckId")} AS truck_id,
           {json_integer("doc", "driverId")} AS driver_id,
           {json_integer("doc", "routeId")} AS route_id,
           {json_text("doc", "eventType")} AS event_type,
           {json_number("doc", "latitude")} AS latitude,
           {json_number("doc", "longitude")} AS longitude,
           {json_scalar("doc", "correlationId")} AS correlation_id
    FROM messages)
SELECT *, json_object(
    'timestamp', event_ms, 'truckId', truck_id, 'driverId', driver_id, 'routeId', route_id,
    'eventType', event_type, 'latitude', latitude, 'longitude', longitude,
    'correlationId', correlation_id,
    'eventTime', strftime(event_time, '%Y-%m-%dT%H:%M:%S.%gZ'))::VARCHAR AS msg_value
FROM typed WHERE event_type != 'Normal'
"""


def _last_non_null(column: str) -> str:
    return f"first({column} {_LAST_FIRST}) FILTER ({column} IS NOT NULL) AS {column}"


VEHICLE_LATEST_STATE = f"""
SELECT vehicle_id, {_last_non_null("driver_id")}, {_last_non_null("source_system")},
       {_last_non_null("event_type")}, {_last_non_null("latitude")}, {_last_non_null("longitude")}
FROM vehicle_tracking WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
"""

VEHICLE_STATE_LOOKUP = f"FROM ({VEHICLE_LATEST_STATE}) WHERE vehicle_id = 60"

VEHICLE_STATE_CHANGELOG = """
SELECT partition_no, log_offset, vehicle_id,
       last_value(driver_id IGNORE NULLS) OVER log AS driver_id,
       last_value(source_system IGNORE NULLS) OVER log AS source_system,
       last_value(event_type IGNORE NULLS) OVER log AS event_type,
       last_value(latitude IGNORE NULLS) OVER log AS latitude,
       last_value(longitude IGNORE NULLS) OVER log AS longitude
FROM vehicle_tracking WHERE vehicle_id IS NOT NULL
WINDOW log AS (PARTITION BY vehicle_id ORDER BY log_offset, partition_no)
"""

VEHICLE_HISTORY_LOOKUP = f"""
SELECT partition_no, log_offset, record_ts, row_key, {_TRACKING}
FROM vehicle_tracking WHERE vehicle_id = 60
"""

VEHICLE_KV_HASHES = rf"""
SELECT 'vehicle_tracking_refined:' || regexp_replace(row_key, '^"(.*)"$', '\1', 's') AS hash_key,
       list_count([source_system, event_ms::VARCHAR, vehicle_id::VARCHAR, driver_id::VARCHAR,
                   route_id::VARCHAR, event_type, latitude::VARCHAR, longitude::VARCHAR,
                   correlation_id])::INT AS n_fields,
       {_TRACKING}
FROM vehicle_tracking WHERE row_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hash_key {_LAST_FIRST}) = 1
"""


def _format_local_time(epoch_ms: str, zone: str, layout: str) -> str:
    return f"strftime(timezone('{zone}', timezone('UTC', epoch_ms({epoch_ms}))), '{layout}')"


TRACKING_HOURLY_ARCHIVE = f"""
SELECT {_format_local_time("event_ms", "Europe/Zurich", "year=%Y/month=%m/day=%d/hour=%H")} AS folder,
       count(*) AS n_records, min(event_ms) AS min_event_ms, max(event_ms) AS max_event_ms
FROM vehicle_tracking WHERE event_ms >= 0 AND event_ms < epoch_ms(TIMESTAMP '3000-01-01')
GROUP BY folder
"""

PROBLEMATIC_DRIVING_STREAM = f"""
WITH {_UNSAFE} SELECT partition_no, log_offset, record_ts, row_key, {_TRACKING} FROM unsafe
"""

STREAM_PREVIEW = """
SELECT partition_no, log_offset, record_ts, vehicle_id, driver_id, event_type, latitude, longitude
FROM vehicle_tracking ORDER BY record_ts, log_offset, partition_no LIMIT 10
"""

DRIVER_CURRENT_TABLE = f"""
WITH {_DRIVERS}
SELECT * REPLACE (CAST({epoch_to_timestamp("birthdate", 86_400_000_000)} AS DATE) AS birthdate) FROM drivers
"""

PROBLEMATIC_DRIVING_WITH_DRIVER = f"""
WITH {_UNSAFE}, {_DRIVERS}
SELECT partition_no, log_offset, driver_id, first_name, last_name, available, vehicle_id, route_id,
       event_type
FROM unsafe LEFT JOIN drivers USING (driver_id)
"""

_VERSIONS = f"""versions AS (
    SELECT driver_id, epoch_us(record_ts)::HUGEINT AS valid_from, driver_row.* FROM driver_changes
    QUALIFY row_number() OVER (PARTITION BY driver_id, record_ts {_LAST_FIRST}) = 1)"""

DRIVER_AS_OF_STREAM = f"""
WITH {_UNSAFE}, {_VERSIONS}
SELECT partition_no, log_offset, record_ts, e.driver_id, first_name, last_name, available,
       vehicle_id, route_id, event_type
FROM unsafe e ASOF LEFT JOIN versions v
  ON e.driver_id = v.driver_id AND epoch_us(record_ts)::HUGEINT >= valid_from
"""

DRIVER_SAFETY_SCORECARD = f"""
WITH {_UNSAFE}, {_VERSIONS}, totals AS (
    SELECT e.driver_id, count(*) AS n_events, count(*) FILTER (event_type != 'Normal') AS n_unsafe,
           count(*) FILTER (event_type != 'Normal' AND available = 'N') AS n_unsafe_unavailable
    FROM vehicle_tracking e ASOF LEFT JOIN versions v
      ON e.driver_id = v.driver_id AND event_ms::HUGEINT * 1000 >= valid_from
    WHERE e.driver_id IS NOT NULL GROUP BY e.driver_id
), commonest AS (
    SELECT driver_id, event_type AS top_event_type FROM unsafe GROUP BY driver_id, event_type
    QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY count(*) DESC, event_type) = 1)
FROM totals LEFT JOIN commonest USING (driver_id)
"""

_WHITE_SPACE = (
    r"[\x09-\x0D\x1C-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
    r"\x{2028}\x{2029}\x{205F}\x{3000}]"
)

DRIVER_NAMES_CLEANED = f"""
SELECT partition_no, log_offset, driver_id,
       regexp_replace(driver_row.first_name, '{_WHITE_SPACE}', '', 'g') AS first_name_clean,
       regexp_replace(driver_row.last_name, '{_WHITE_SPACE}', '', 'g') AS last_name_clean,
       lower(first_name_clean) AS first_name_lower,
       upper(replace(last_name_clean, 'ß', 'ss')) AS last_name_upper
FROM driver_changes WHERE driver_row IS NOT NULL
"""

EVENT_TYPE_HOURLY_COUNTS = f"""
WITH {_UNSAFE}
SELECT {_ARRIVAL_HOUR} AS win_start, win_start + {_HOUR} AS win_end, event_type, count(*) AS nof
FROM unsafe GROUP BY ALL
"""

EVENT_TYPE_HOPPING_COUNTS = f"""
WITH {_UNSAFE}, hops AS (
    SELECT {window_start_ms("record_ts", _HOUR // 2)} - unnest([0, {_HOUR // 2}]) AS win_start, event_type
    FROM unsafe)
SELECT win_start, win_start + {_HOUR} AS win_end, event_type, count(*) AS nof FROM hops GROUP BY ALL
"""

HOURLY_COUNTS_LOCAL_REPORT = f"""
SELECT *, {_format_local_time("win_start", "Europe/Paris", "%Y-%m-%d %H:%M:%S")} AS start_text,
       {_format_local_time("win_end", "Europe/Paris", "%Y-%m-%d %H:%M:%S")} AS end_text
FROM ({EVENT_TYPE_HOURLY_COUNTS})
WHERE win_start > epoch_ms(TIMESTAMP '2024-10-26') AND win_start < epoch_ms(TIMESTAMP '2024-10-28')
"""

WINDOW_TABLES_PULL = f"""
WITH {_UNSAFE}, pulls(pull_no, until) AS (
    VALUES (1, TIMESTAMPTZ '2024-10-27 01:20:00+00'), (2, TIMESTAMPTZ '2024-10-30 12:45:00+00'),
           (3, TIMESTAMPTZ 'infinity')
), windowed AS (
    SELECT 'tumbling' AS window_table, {_ARRIVAL_HOUR} AS win_start, * FROM unsafe
    UNION ALL
    SELECT 'hopping', {window_start_ms("record_ts", _HOUR // 2)} - unnest([0, {_HOUR // 2}]), *
    FROM unsafe
)
SELECT pull_no, window_table, win_start, win_start + {_HOUR} AS win_end, event_type, count(*) AS nof
FROM windowed JOIN pulls ON record_ts < until GROUP BY ALL
"""

HOURLY_COUNTS_WITH_GRACE = f"""
WITH {_UNSAFE}, timed AS (
    SELECT {floor_to_multiple("event_ms", _HOUR)} AS win_start, win_start + {_HOUR} AS win_end, event_type,
           max(event_ms) OVER (PARTITION BY partition_no ORDER BY log_offset)
               >= win_end + 24 * {_HOUR} AS too_late
    FROM unsafe WHERE event_ms IS NOT NULL)
SELECT win_start, win_end, event_type, count(*) FILTER (NOT too_late) AS nof,
       count(*) FILTER (too_late) AS n_too_late
FROM timed GROUP BY ALL
"""

HOURLY_COUNT_CHANGELOG = f"""
WITH {_UNSAFE}
SELECT partition_no, log_offset, {_ARRIVAL_HOUR} AS win_start, event_type,
       row_number() OVER (
           PARTITION BY win_start, event_type ORDER BY record_ts, log_offset, partition_no) AS nof
FROM unsafe
"""

SHIPMENT_CURRENT_TABLE = f"""
WITH {_SHIPMENTS} SELECT shipment_id, vehicle_id, target_wkt, create_ts, update_ts FROM shipments
"""

SHIPMENTS_BY_VEHICLE = f"""
WITH {_SHIPMENTS}
SELECT vehicle_id, count(*) AS n_shipments,
       string_agg(shipment_id, ',' ORDER BY shipment_id) AS shipment_ids,
       coalesce(string_agg(target_wkt, ';' ORDER BY shipment_id), '') AS target_wkts
FROM shipments WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
"""

_POINT = rf"\s*{NUMBER_PATTERN}\s+{NUMBER_PATTERN}\s*"
_RING = rf"\s*\({_POINT}(,{_POINT}){{2,}}\)\s*"

_IS_POLYGON = (
    rf"regexp_full_match(target_wkt, '(?i)\s*polygon\s*\({_RING}(,{_RING})*\)\s*')"
)

_DESTINATIONS = f"""{_SHIPMENTS}, fences AS (
    SELECT vehicle_id, min(shipment_id) AS shipment_id, arg_min(target_wkt, shipment_id) AS wkt
    FROM shipments WHERE {_IS_POLYGON} GROUP BY vehicle_id)"""

_ONE_ZONE = """fences AS (
    SELECT DISTINCT vehicle_id, 0 AS shipment_id,
           '((-90.626220703125 38.80118939192329, -90.62347412109375 38.460041065720446,'
           || '-90.06866455078125 38.436379603, -90.04669189453125 38.792626957868904))' AS wkt
    FROM vehicle_tracking)"""


def _geofence_status_sql(join_key: str, order_by: str) -> str:
    """Build CTEs that join positions to ``fences`` and derive their current and previous status."""
    return rf"""rings AS (
    SELECT {join_key}, shipment_id,
           list_transform(string_split(ring, ','),
                          lambda p: regexp_extract_all(p, '\S+')::DOUBLE[]) AS points
    FROM (SELECT *, unnest(regexp_extract_all(wkt, '\(([^()]*)\)', 1)) AS ring FROM fences)
), edges AS (
    SELECT {join_key}, shipment_id, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
    FROM (SELECT *, unnest(points) AS a, unnest(points[2:] || points[:1]) AS b FROM rings)
), positions AS (
    SELECT *, longitude AS x, latitude AS y FROM vehicle_tracking
    WHERE NOT isnan(latitude) AND NOT isnan(longitude)
), located AS (
    SELECT partition_no, log_offset, record_ts, vehicle_id, event_ms, shipment_id,
           if(bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
                      AND x BETWEEN least(x1, x2) AND greatest(x1, x2)
                      AND y BETWEEN least(y1, y2) AND greatest(y1, y2))
              OR count(*) FILTER (
                  (y1 > y) != (y2 > y) AND x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1,
              'INSIDE', 'OUTSIDE') AS status
    FROM positions JOIN edges USING ({join_key}) GROUP BY ALL
), stepped AS (
    SELECT *, lag(status) OVER (PARTITION BY vehicle_id ORDER BY {order_by}) AS was,
           if(was != status, if(status = 'INSIDE', 'ENTERING', 'LEAVING'), status) AS transition,
           row_number() OVER (PARTITION BY vehicle_id ORDER BY log_offset DESC, partition_no DESC)
               = 1 AS is_last
    FROM located)"""


_LOCATED = _geofence_status_sql("vehicle_id", "log_offset, partition_no")

GEOFENCE_POSITION_STATUS = f"""
WITH {_DESTINATIONS}, {_LOCATED}
SELECT partition_no, log_offset, vehicle_id, shipment_id, status FROM located
"""

GEOFENCE_FIXED_ZONE = f"""
WITH {_ONE_ZONE}, {_LOCATED}
SELECT vehicle_id, was AS status_before, status AS status_now, transition FROM stepped WHERE is_last
"""

GEOFENCE_TRANSITIONS = f"""
WITH {_DESTINATIONS}, {_LOCATED}
SELECT partition_no, log_offset, vehicle_id, event_ms,
       lag(event_ms) OVER drive AS previous_event_ms,
       if(status = 'INSIDE', 'ENTERING', 'LEAVING') AS transition
FROM located WHERE event_ms IS NOT NULL
WINDOW drive AS (PARTITION BY vehicle_id ORDER BY event_ms, log_offset, partition_no)
QUALIFY status != lag(status) OVER drive
"""

GEOFENCE_STATUS_STREAM = f"""
WITH {_DESTINATIONS}, {_LOCATED}
SELECT vehicle_id, transition AS status, log_offset AS last_offset FROM stepped WHERE is_last
"""

ARRIVAL_ALERTS = f"""
WITH {_DESTINATIONS}, {_LOCATED}
SELECT partition_no, log_offset, vehicle_id, 'text' AS tile, 'tweet' AS tile_key,
       'Vehicle ' || vehicle_id || ' is near its destination' AS message,
       json_object('message', message)::VARCHAR AS data
FROM stepped WHERE transition = 'ENTERING'
"""

SHIPMENT_ARRIVAL_END_TO_END = f"""
WITH timed AS (
    SELECT *, coalesce(max(update_ts) OVER (ORDER BY log_pos), '-infinity') AS since
    FROM (SELECT DISTINCT * FROM shipment_changes)
), states AS MATERIALIZED (
    SELECT *, lead(since, 1, 'infinity') OVER (PARTITION BY shipment_id ORDER BY log_pos) AS until
    FROM timed QUALIFY op != 'd' AND {_IS_POLYGON}
), fences AS (
    SELECT partition_no, log_offset, min(shipment_id) AS shipment_id,
           arg_min(target_wkt, shipment_id) AS wkt
    FROM vehicle_tracking JOIN states USING (vehicle_id)
    WHERE since <= record_ts AND record_ts < until GROUP BY ALL
), {_geofence_status_sql("partition_no, log_offset", "record_ts, log_offset, partition_no")}
SELECT partition_no, log_offset, record_ts, vehicle_id, shipment_id,
       'Vehicle ' || vehicle_id || ' is near its destination' AS message
FROM stepped WHERE transition = 'ENTERING'
"""

DRIVER_VIOLATION_TILES = f"""
SELECT partition_no, log_offset, driver_id, 'text' AS tile, 'tweet' AS tile_key,
       concat(first_name, ' ', last_name, ' ', event_type) AS message,
       json_object('message', message)::VARCHAR AS data
FROM ({PROBLEMATIC_DRIVING_WITH_DRIVER})
"""

HOURLY_PIE_TILES = f"""
SELECT win_start, 'pie_chart' AS tile, 'pie' AS tile_key, 'Last Hour' AS title,
       string_agg(event_type || '=' || nof, '|' ORDER BY event_type) AS counts,
       json_object('title', 'Last Hour', 'counts',
                   map(list(event_type ORDER BY event_type), list(nof ORDER BY event_type))
       )::VARCHAR AS data
FROM ({EVENT_TYPE_HOURLY_COUNTS}) GROUP BY win_start
"""

_CSV_POSITIONS = f"""csv_positions AS (
    SELECT partition_no, log_offset, record_ts, nullif(cells[1], '') AS ts,
           nullif(cells[2], '') AS truck_id, {try_parse_integer("cells[3]")} AS driver_id,
           {try_parse_integer("cells[4]")} AS route_id, nullif(cells[5], '') AS event_type,
           {try_parse_double("cells[6]")} AS latitude, {try_parse_double("cells[7]")} AS longitude,
           nullif(cells[8], '') AS correlation_id
    FROM (SELECT *, string_split({decode_utf8("msg_value")}, ',') AS cells
          FROM topic_records WHERE topic = 'truck_position')
    WHERE len(cells) = 8
      AND (cells[3] = '') = (driver_id IS NULL) AND (cells[4] = '') = (route_id IS NULL)
      AND (cells[6] = '') = (latitude IS NULL) AND (cells[7] = '') = (longitude IS NULL))"""

# Omits the output partition column, which depends on a hash function that DuckDB lacks.
LEGACY_POSITIONS_WITHOUT_PARTITION = f"""
WITH {_CSV_POSITIONS}
SELECT partition_no, log_offset, truck_id AS msg_key,
       * EXCLUDE (partition_no, log_offset, record_ts),
       json_object('TS', ts, 'TRUCKID', truck_id, 'DRIVERID', driver_id, 'ROUTEID', route_id,
                   'EVENTTYPE', event_type, 'LATITUDE', latitude, 'LONGITUDE', longitude,
                   'CORRELATIONID', correlation_id)::VARCHAR AS msg_value
FROM csv_positions
"""

DANGEROUS_DRIVING_20S_COUNTS = f"""
WITH {_CSV_POSITIONS}
SELECT {window_start_ms("record_ts", 20_000)} AS win_start, win_start + 20000 AS win_end, event_type,
       count(*) AS nof
FROM csv_positions WHERE event_type != 'Normal' GROUP BY ALL
"""

DANGEROUS_DRIVING_VALIDATED = f"""
WITH records AS (
    SELECT partition_no, log_offset, {try_parse_json(decode_utf8("msg_value"))} AS doc
    FROM topic_records WHERE topic = 'truck_position_json'
), valid AS (
    FROM (SELECT partition_no, log_offset, {json_text("doc", "TS")} AS ts,
                 {json_text("doc", "TRUCKID")} AS truck_id,
                 {json_integer("doc", "DRIVERID")} AS driver_id,
                 {json_integer("doc", "ROUTEID")} AS route_id,
                 {json_text("doc", "EVENTTYPE")} AS event_type,
                 {json_number("doc", "LATITUDE")} AS latitude,
                 {json_number("doc", "LONGITUDE")} AS longitude
          FROM records)
    WHERE COLUMNS(*) IS NOT NULL
), outcomes AS (
    SELECT partition_no, log_offset,
           CASE WHEN event_type IS NULL THEN 'error' WHEN event_type = 'Normal' THEN 'skipped'
                ELSE 'emitted' END AS outcome
    FROM records LEFT JOIN valid USING (partition_no, log_offset))
FROM outcomes LEFT JOIN (FROM valid WHERE event_type != 'Normal') USING (partition_no, log_offset)
"""
