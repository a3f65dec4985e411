"""DuckDB queries that compute the expected results of the wiki jobs."""

from millrace.plans.expected_sql import (
    epoch_to_timestamp,
    parse_iso_timestamp,
    json_boolean,
    json_integer,
    try_parse_json,
    json_text,
    window_start_ms,
)

_CHANGES = f"""changes AS (
    SELECT frame_id, {json_integer("doc", "id")} AS change_id,
           {json_text("doc", "type")} AS change_type,
           {json_integer("doc", "namespace", "INT")} AS namespace,
           {json_text("doc", "title")} AS title, {json_text("doc", "comment")} AS comment,
           {json_text("doc", "user")} AS user_name, {json_boolean("doc", "bot")} AS bot,
           {json_integer("doc", "timestamp")} AS epoch_s,
           {json_text("doc", "server_name")} AS server_name, {json_text("doc", "wiki")} AS wiki,
           {json_text("doc", "meta.domain")} AS domain, {json_text("doc", "meta.uri")} AS uri,
           {json_text("doc", "meta.id")} AS event_uuid,
           {parse_iso_timestamp(json_text("doc", "meta.dt"))} AS event_time,
           {json_integer("doc", "length.old")} AS length_old,
           {json_integer("doc", "length.new")} AS length_new, received_at, event_data
    FROM (SELECT *, {try_parse_json("event_data")} AS doc FROM wiki_frames WHERE event_name = 'message')
    WHERE json_type(doc) = 'OBJECT')"""

WIKI_FRAME_INGEST = f"""
WITH {_CHANGES} SELECT frame_id, server_name AS msg_key, event_data AS msg_value FROM changes
"""

WIKI_TYPED_CHANGES = (
    f"WITH {_CHANGES} SELECT * EXCLUDE (received_at, event_data) FROM changes"
)

WIKI_CHANGE_DOCUMENTS = f"""
WITH {_CHANGES}
SELECT 'wikipedia-recent-changes-avro.v1+0+' || frame_id AS doc_id,
       {epoch_to_timestamp("epoch_s", 1_000_000)} AS changed_at, title, user_name,
       if(length(comment) <= 256, comment, NULL) AS comment_keyword, event_data AS document
FROM changes
"""

WIKI_BYTE_CHANGES = f"""
WITH {_CHANGES}
SELECT frame_id, if(bot, 'bot', 'human') AS route, user_name, title, domain,
       length_new - length_old AS byte_change
FROM changes WHERE bot IS NOT NULL AND byte_change IS NOT NULL
"""

WIKI_REPEAT_EDITORS = f"""
WITH {_CHANGES}
SELECT {window_start_ms("received_at", 300_000)} AS win_start, user_name, uri, count(*) AS n_changes
FROM changes WHERE domain = 'commons.wiki.example' AND user_name IS NOT NULL AND uri IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

# Exact distinct counts, used to validate the HLL estimates.
EXACT_DISTINCT_EDITORS = f"""
WITH {_CHANGES}
SELECT domain, epoch_ms({window_start_ms("received_at", 3_600_000)}) AS hour_start, count(*) AS n_changes,
       count(DISTINCT user_name) AS n_editors, count(DISTINCT uri) AS n_pages
FROM changes WHERE domain IS NOT NULL GROUP BY ALL
"""
