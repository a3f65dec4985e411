"""DuckDB reference queries for the expected results of the landing jobs."""

from millrace.plans.expected_sql import (
    epoch_to_timestamp,
    try_parse_integer,
    file_lines_query,
)

BINARY_FILES_TO_RECORDS = """
SELECT file_path, 'binary-content' AS out_topic, string_split(file_path, '/')[-1] AS msg_key,
       octet_length(file_bytes) AS n_bytes, sha256(file_bytes) AS sha256
FROM landed_files WHERE file_path LIKE 'images/%.png'
"""

KEYED_LINES_PUBLISH = f"""
SELECT file_path, line_no, if(contains(line, ','), split_part(line, ',', 1), NULL) AS msg_key,
       line[strpos(line, ',') + 1:] AS msg_value
FROM ({file_lines_query(r"keyed/[^/]*\.txt")})
"""


def _timed_rows(file_prefix: str) -> str:
    return rf"""numbered AS (
        SELECT file_path, string_split(line, ',') AS cells,
               (row_number() OVER (PARTITION BY file_path ORDER BY line_no) - 1)::INT AS row_no
        FROM ({file_lines_query(rf"recordings/{file_prefix}_[^/]*\.csv")})
    ), timed AS (
        SELECT *, (try_cast(cells[1] AS DECIMAL(15, 3)) * 1000)::BIGINT AS ms FROM numbered
        WHERE row_no > 0 AND regexp_full_match(cells[1], '[0-9]+(\.[0-9]{{1,3}})?'))"""


RECORDING_REBASE_GAPS = f"""
WITH {_timed_rows("gaps")}
SELECT file_path, row_no,
       TIMESTAMP '2024-10-25'
           + to_milliseconds(sum(ms) OVER (PARTITION BY file_path ORDER BY row_no))
           AS event_time,
       nullif(cells[2], '') AS device_id, nullif(cells[3], '') AS reading
FROM timed
"""

RECORDING_REBASE_ANCHOR = f"""
WITH {_timed_rows("anchor")}, named AS (
    SELECT *, list_filter(cells[:5], lambda cell: cell != '') AS contents,
           list_filter(['time', 'kind', 'id', 'value', 'note'], lambda name, i: cells[i] != '')
               AS names
    FROM timed WHERE ms >= 10000 AND cells[2] IN ('A', 'B'))
SELECT file_path, row_no, TIMESTAMP '2024-10-25' + to_milliseconds(ms - 10000) AS event_time,
       cells[2] AS route, array_to_string(names, ',') AS field_names,
       to_json(map(names, contents))::VARCHAR AS record_json
FROM named
"""

RECORDING_FAST_FORWARD = f"""
WITH {_timed_rows("anchor")}
SELECT file_path, row_no, TIMESTAMP '2024-10-25' + to_milliseconds(ms - 10000) AS event_time,
       ms < 10000 AS is_backlog, nullif(cells[3], '') AS device_id, nullif(cells[4], '') AS reading
FROM timed
"""

RECORDING_REPLAY_ABSOLUTE = f"""
WITH timed AS (
    SELECT *, {epoch_to_timestamp(try_parse_integer("split_part(line, ',', 2)"), 1000)} AS event_time
    FROM ({file_lines_query(r"logs/[^/]*\.dat")}))
SELECT file_path, line_no, event_time,
       epoch_ms(event_time) - epoch_ms(min(event_time) OVER (PARTITION BY file_path)) AS wait_ms,
       line
FROM timed WHERE event_time IS NOT NULL
"""
