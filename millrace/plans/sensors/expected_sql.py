"""DuckDB reference queries for the expected results of the sensor jobs."""

from millrace.plans.expected_sql import (
    epoch_to_timestamp,
    json_integer,
    json_number,
    try_parse_json,
    json_scalar,
    json_text,
    deduplicate_json_keys,
    decode_utf8,
)

_STATUSES = rf"""parsed AS (
    SELECT *, {decode_utf8("msg_value")} AS payload_text, {try_parse_json("payload_text")} AS doc
    FROM topic_records WHERE topic = 'SENSORS_RAW' AND msg_value IS NOT NULL
), fields AS (
    SELECT *, {json_scalar("folded", "id")} AS sensor_id,
           {json_text("folded", "timestamp")} AS time_text, folded -> 'enabled' AS flag
    FROM (SELECT *, {deduplicate_json_keys("doc", "lower")} AS folded FROM parsed)
), statuses AS (
    SELECT *, if(regexp_full_match(time_text, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d'),
                 try_strptime(time_text, '%Y-%m-%d %H:%M:%S'), NULL) AS event_time,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json_object'
                WHEN json_type(flag) NOT IN ('BOOLEAN', 'NULL') THEN 'wrong_type'
                WHEN event_time IS NULL THEN 'bad_timestamp' END AS reason
    FROM fields)"""

SENSOR_STATUS_VALIDATE = f"""
WITH {_STATUSES}
SELECT partition_no, log_offset, sensor_id, event_time, try_cast(flag AS BOOLEAN) AS enabled
FROM statuses WHERE reason IS NULL
"""

SENSOR_ERROR_LOG = f"""
WITH {_STATUSES}
SELECT partition_no, log_offset, topic, reason, base64(msg_value) AS record_b64, payload_text,
       CASE reason WHEN 'not_json_object' THEN 'the payload is not one whole JSON object'
                   WHEN 'wrong_type' THEN 'enabled is not of type boolean'
                   ELSE 'timestamp is not a time written as yyyy-MM-dd HH:mm:ss'
       END AS error_message
FROM statuses WHERE reason IS NOT NULL
"""

SENSOR_TIMESERIES_POINTS = rf"""
WITH subscribed AS (
    SELECT message_id, {try_parse_json("payload")} AS sent FROM device_messages
    WHERE topic = 'iot/device' OR starts_with(topic, 'iot/device/')
), messages AS (
    SELECT message_id, {json_text("doc", "ts")} AS ts,
           epoch_ms(try_strptime(ts, '%Y-%m-%dT%H:%M:%S.%g%z')) AS time_ms,
           {json_scalar("doc", "uuid")} AS uuid, {json_scalar("doc", "level")} AS level,
           {json_number("doc", "temp")} AS temp
    FROM (SELECT message_id, {deduplicate_json_keys("sent")} AS doc FROM subscribed))
SELECT 'device' AS measurement, time_ms, uuid, level, arg_max(temp, message_id) AS temp
FROM messages
WHERE regexp_full_match(ts, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{{3}}[-+]\d{{4}}')
  AND time_ms IS NOT NULL AND temp IS NOT NULL
GROUP BY time_ms, uuid, level
"""

_READINGS = f"""readings AS (
    SELECT *, {try_parse_json(decode_utf8("msg_value"))} AS doc
    FROM topic_records WHERE topic = 'sensor-readings')"""

SENSOR_MONTH_BUCKETS = f"""
WITH {_READINGS}, latest AS (
    SELECT {json_text("doc", "sensor_id")} AS sensor_id, {json_integer("doc", "reading_ms")} AS ms,
           {epoch_to_timestamp("ms", 1000)} AS reading_time, strftime(reading_time, '%Y-%m') AS bucket_id,
           {json_text("doc", "reading_type")} AS reading_type,
           {json_number("doc", "reading_value", "DECIMAL(18, 4)")} AS reading_value
    FROM readings WHERE sensor_id IS NOT NULL AND ms IS NOT NULL AND reading_type IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id, ms, reading_type
                               ORDER BY record_ts DESC, log_offset DESC, partition_no DESC) = 1)
SELECT sensor_id, bucket_id, reading_time, reading_type, reading_value,
       row_number() OVER (PARTITION BY sensor_id, bucket_id ORDER BY ms DESC, reading_type)
           AS bucket_pos
FROM latest
"""

HEADER_KEY_CHAIN = f"""
WITH {_READINGS}, chained AS (
    SELECT *, list_filter(headers, lambda h: h.key = 'file.name.without.extension')[-1] AS header,
           json_merge_patch(doc, '{{"filename": null, "key": null}}') AS stripped
    FROM readings WHERE json_type(doc) = 'OBJECT')
SELECT partition_no, log_offset,
       nullif(regexp_extract({decode_utf8("header.value")}, '^[0-9]+'), '') AS msg_key,
       array_to_string(list_sort(list_distinct(json_keys(stripped))), ',') AS field_names,
       stripped::VARCHAR AS msg_value
FROM chained
"""
