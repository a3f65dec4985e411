"""DuckDB queries that compute the expected results of the topic jobs."""

from millrace.plans.expected_sql import (
    try_parse_integer,
    try_parse_json,
    json_scalar,
    json_text,
    try_parse_double,
    decode_utf8,
)

_HEX_COLUMNS = "lower(hex(msg_key)) AS key_hex, lower(hex(msg_value)) AS value_hex"
_PARTITION_CLAUSE = "PARTITION BY topic, partition_no"


def _first_offset_from(timestamp: str) -> str:
    return f"min(log_offset) FILTER (record_ts >= TIMESTAMPTZ '{timestamp}+00')"


TOPIC_OFFSETS_AT_TIME = f"""
SELECT topic, partition_no, min(log_offset) AS begin_offset, max(log_offset) + 1 AS end_offset,
       count(*) AS n_records, {_first_offset_from("2024-10-30 12:00:00")} AS offset_at_time
FROM topic_records GROUP BY topic, partition_no
"""

TOPIC_TIME_SLICE = f"""
SELECT topic, partition_no, log_offset, record_ts, {_HEX_COLUMNS} FROM topic_records
QUALIFY log_offset >= {_first_offset_from("2024-10-27 00:00:00")} OVER ({_PARTITION_CLAUSE})
    AND (log_offset >= {_first_offset_from("2024-10-29 00:00:00")} OVER ({_PARTITION_CLAUSE})) IS NOT TRUE
"""

TOPIC_TAIL = f"""
SELECT topic, partition_no,
       (row_number() OVER ({_PARTITION_CLAUSE} ORDER BY log_offset DESC))::INT AS from_end, log_offset,
       record_ts, {_HEX_COLUMNS}
FROM topic_records QUALIFY from_end <= 2
"""

TOPIC_COMPACT = f"""
SELECT topic, partition_no, log_offset, {_HEX_COLUMNS}
FROM topic_records WHERE topic IN ('accounts', 'person-avro') AND msg_key IS NOT NULL
QUALIFY log_offset = max(log_offset) OVER ({_PARTITION_CLAUSE}, msg_key) AND msg_value IS NOT NULL
"""

TOPIC_PARTITION_ARCHIVE = """
SELECT partition_no, 'topics/truck_position/partition=' || partition_no AS folder,
       count(*) AS n_records, count(*) FILTER (msg_value IS NULL) AS n_null_values,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM topic_records WHERE topic = 'truck_position' GROUP BY partition_no
"""

LIVE_PUSH_SUBSCRIPTION = f"""
WITH pushed AS (
    FROM topic_records WHERE topic IN ('truck_position', 'truck_position_json', 'sensor-readings')
    QUALIFY log_offset >= {_first_offset_from("2024-10-30 12:00:00")} OVER ({_PARTITION_CLAUSE}))
SELECT topic, partition_no, log_offset, record_ts,
       row_number() OVER (PARTITION BY topic ORDER BY record_ts, log_offset, partition_no)
           AS n_records,
       {_HEX_COLUMNS}
FROM pushed
"""

TOPIC_AS_TABLE = f"""
SELECT partition_no, log_offset,
       CASE WHEN octet_length(msg_key) = 8 THEN msg_key::BIT::BIGINT END AS account_key,
       coalesce(octet_length(msg_key) != 8, false) AS key_corrupt,
       coalesce(octet_length(msg_key), 0) AS key_length,
       msg_value IS NOT NULL AND json_type(doc) IS DISTINCT FROM 'OBJECT' AS message_corrupt,
       coalesce(octet_length(msg_value), 0) AS message_length,
       {try_parse_integer(json_scalar("doc", "customerKey"))} AS customer_key,
       {json_text("doc", "name")} AS account_name,
       {try_parse_integer(json_scalar("doc", "nationKey"))} AS nation_key,
       {try_parse_double(json_scalar("doc", "accountBalance"))} AS account_balance,
       {json_text("doc", "marketSegment")} AS market_segment
FROM (SELECT *, {try_parse_json(decode_utf8("msg_value"))} AS doc FROM topic_records WHERE topic = 'accounts')
"""

TOPIC_BALANCE_SUM = f"""
SELECT count(*) AS n_messages, count(account_balance) AS n_balances,
       sum(account_balance) AS total_balance
FROM ({TOPIC_AS_TABLE})
"""
