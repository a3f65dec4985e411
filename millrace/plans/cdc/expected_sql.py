"""DuckDB SQL for the expected results of the CDC jobs."""

from millrace.plans.expected_sql import (
    epoch_to_timestamp,
    json_integer,
    try_parse_json,
    json_text,
)

_PERSON = "'customer.cdc_demo.person'"
_ADDRESS = "'customer.cdc_demo.address'"

CHANGE_EVENTS = f"""envelopes AS (
    SELECT topic, partition_no, log_offset, doc, {json_text("doc", "op")} AS op,
           if(op = 'd', {json_integer("doc", "before.id")}, {json_integer("doc", "after.id")})
               AS row_id,
           {json_integer("doc", "source.lsn")} AS lsn, doc -> 'before' AS before,
           doc -> 'after' AS after, {json_integer("doc", "source.ts_ms")} AS committed_ms,
           {json_integer("doc", "ts_ms")} AS captured_ms,
           {epoch_to_timestamp(json_integer("doc", "after.modifieddate"), 1)} AS modified_at
    FROM (SELECT *, {try_parse_json("envelope")} AS doc FROM cdc_events)
), events AS (
    FROM envelopes WHERE op IN ('r', 'c', 'u', 'd') AND lsn IS NOT NULL AND row_id IS NOT NULL)"""

ROW_STATES = f"""{CHANGE_EVENTS}, states AS (
    FROM events
    QUALIFY op != 'd' AND row_number() OVER (
        PARTITION BY topic, row_id ORDER BY lsn DESC, log_offset DESC, partition_no DESC) = 1)"""

_IS_FIRST_DELIVERY = """
    row_number() OVER (PARTITION BY topic, row_id, lsn ORDER BY log_offset, partition_no) = 1"""


def _json_string_columns(doc: str, *field_names: str) -> str:
    return ", ".join(f"{json_text(doc, name)} AS {name}" for name in field_names)


CDC_PARSE_EVENTS = f"""
WITH {CHANGE_EVENTS}
SELECT topic, partition_no, log_offset, {json_text("doc", "source.table")} AS source_table, op,
       row_id, lsn, {json_integer("doc", "source.txId")} AS tx_id,
       coalesce({json_text("doc", "source.snapshot")} = 'true', false) AS is_snapshot,
       coalesce(json_type(before) = 'OBJECT', false) AS has_before,
       {epoch_to_timestamp("committed_ms", 1000)} AS committed_at,
       {epoch_to_timestamp("captured_ms", 1000)} AS captured_at, modified_at
FROM events
"""

CDC_ROUTE_TOPICS = r"""
SELECT topic, partition_no, log_offset,
       regexp_replace(topic, '^customer.cdc_demo.(.*)$', 'priv.\1.cdc.v2') AS out_topic, msg_key,
       envelope
FROM cdc_events
"""

CDC_UNWRAP_ADDRESSES = f"""
WITH {CHANGE_EVENTS}
SELECT partition_no, log_offset, row_id::VARCHAR AS msg_key,
       {json_integer("after", "person_id")} AS person_id,
       {_json_string_columns("after", "street", "zip_code", "city")}, modified_at
FROM events WHERE topic = {_ADDRESS} AND op != 'd'
"""

CDC_PERSON_REPLICA = f"""
WITH {ROW_STATES}
SELECT row_id AS person_id, {_json_string_columns("after", "title", "first_name", "last_name", "email")},
       modified_at
FROM states WHERE topic = {_PERSON}
"""

CDC_PERSON_ADDRESS_VIEW = f"""
WITH {ROW_STATES}
SELECT p.row_id AS person_id, a.row_id AS address_id,
       {_json_string_columns("p.after", "first_name", "last_name", "email")},
       {_json_string_columns("a.after", "street", "zip_code", "city")}
FROM states p LEFT JOIN states a
  ON a.topic = {_ADDRESS} AND {json_integer("a.after", "person_id")} = p.row_id
WHERE p.topic = {_PERSON}
"""

CDC_CHANGED_COLUMNS = f"""
WITH {CHANGE_EVENTS}, updates AS (
    FROM events WHERE topic = {_PERSON} AND op = 'u' AND json_type(before) = 'OBJECT'
    QUALIFY {_IS_FIRST_DELIVERY})
SELECT row_id AS person_id, lsn, column_name,
       if(json_type(before -> column_name) = 'VARCHAR', before ->> column_name, NULL) AS old_value,
       if(json_type(after -> column_name) = 'VARCHAR', after ->> column_name, NULL) AS new_value
FROM (SELECT *, unnest(['title', 'first_name', 'last_name', 'email']) AS column_name FROM updates)
WHERE old_value IS DISTINCT FROM new_value
"""

# Exact capture delays, used to validate the approximate percentiles.
CAPTURE_DELAYS = f"""
WITH {CHANGE_EVENTS}
SELECT topic, CAST({epoch_to_timestamp("committed_ms", 1000)} AS DATE) AS commit_day,
       list_sort(list(captured_ms - committed_ms)) AS delays
FROM envelopes WHERE op IN ('c', 'u', 'd') AND captured_ms - committed_ms IS NOT NULL GROUP BY ALL
"""

OUTBOX_ROUTE = """
SELECT DISTINCT event_id, 'priv.' || event_type || '.event.v1' AS out_topic,
       aggregate_id AS msg_key, payload_json AS msg_value, created_at AS event_ts
FROM outbox_events WHERE event_type != ''
"""

OUTBOX_FROM_CHANGES = f"""
WITH {CHANGE_EVENTS}, caused AS (
    SELECT *, CASE WHEN topic = {_PERSON} AND op = 'c' THEN 'CustomerCreated'
                   WHEN topic = {_ADDRESS} AND op = 'u' THEN 'CustomerMoved' END AS event_type,
           sha256(json_array(event_type, row_id::VARCHAR, lsn::VARCHAR)::VARCHAR) AS h,
           list_sort(json_keys(after)) AS names
    FROM events QUALIFY {_IS_FIRST_DELIVERY})
SELECT event_type, row_id, lsn,
       concat(h[1:8], '-', h[9:12], '-8', h[14:16], '-8', h[18:20], '-', h[21:32]) AS event_id,
       if(topic = {_PERSON}, row_id, {json_integer("after", "person_id")}) AS aggregate_id,
       {epoch_to_timestamp("committed_ms", 1000)} AS created_at,
       to_json(map(names, list_transform(names, lambda name: after -> name)))::VARCHAR
           AS payload_json
FROM caused WHERE event_type IS NOT NULL
"""
