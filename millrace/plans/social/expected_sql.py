"""DuckDB queries that compute the expected results of the firehose jobs."""

from millrace.plans.expected_sql import (
    parse_iso_timestamp,
    json_integer,
    try_parse_json,
    json_text,
    window_start_ms,
)

_MESSAGES = f"""messages AS (
    SELECT *, {json_text("doc", "record.did")} AS did,
           {json_text("doc", "record.commit.collection")} AS collection,
           {json_text("doc", "record.commit.rkey")} AS rkey,
           {json_text("doc", "record.commit.operation")} AS operation,
           doc -> '$.record.commit.record' AS content
    FROM (SELECT *, {try_parse_json("payload")} AS doc FROM social_feed)
), posts AS (
    SELECT *, {json_text("content", "text")} AS post_text,
           {parse_iso_timestamp("(doc ->> 'capture_time')")} AS capture_time
    FROM messages WHERE collection = 'app.bsky.feed.post')"""

_FEATURES = f"""{_MESSAGES}, facets AS (
    SELECT *, unnest(content -> '$.facets[*]') AS facet,
           generate_subscripts(content -> '$.facets[*]', 1)::INT AS facet_no
    FROM posts
), features AS (
    SELECT *, unnest(facet -> '$.features[*]') AS feature,
           generate_subscripts(facet -> '$.features[*]', 1)::INT AS feature_no
    FROM facets)"""

SOCIAL_ROUTE_COLLECTIONS = f"""
WITH {_MESSAGES}
SELECT partition_no, log_offset, collection AS out_topic, payload FROM messages
WHERE collection IN ('app.bsky.feed.post', 'app.bsky.feed.repost', 'app.bsky.feed.like',
                     'app.bsky.graph.follow', 'app.bsky.actor.profile')
"""

SOCIAL_POST_DOCUMENTS = f"""
WITH {_MESSAGES}
SELECT concat_ws('+', collection, partition_no, log_offset) AS doc_id, capture_time, did, operation,
       post_text, if(length(post_text) <= 256, post_text, NULL) AS text_keyword, payload AS document
FROM posts WHERE (capture_time IS NULL) = ((doc ->> 'capture_time') IS NULL)
"""

SOCIAL_POST_TEXTS = f"""
WITH {_MESSAGES}
SELECT partition_no, log_offset, did, post_text, {json_text("content", "langs[0]")} AS first_lang
FROM posts
"""

SOCIAL_POST_ENTITIES = f"""
WITH {_FEATURES}
SELECT partition_no, log_offset, facet_no, feature_no,
       string_split({json_text("feature", '"$type"')}, '#')[-1] AS kind,
       coalesce({json_text("feature", "tag")}, {json_text("feature", "uri")},
                {json_text("feature", "did")}) AS entity,
       {json_integer("facet", "index.byteStart", "INT")} AS byte_start,
       {json_integer("facet", "index.byteEnd", "INT")} AS byte_end,
       CASE WHEN 0 <= byte_start AND byte_start < byte_end AND byte_end <= strlen(post_text)
            THEN try(decode(unhex(hex(post_text)[2 * byte_start + 1 : 2 * byte_end])))
       END AS span_text
FROM features
"""

SOCIAL_KEYWORD_STREAM = rf"""
WITH {_MESSAGES}
SELECT partition_no, log_offset, did,
       array_to_string(list_filter(['freight', 'harbour'], lambda word: list_contains(
           regexp_extract_all(lower(post_text), '[\pL\p{{Nd}}]+'), word)), ',') AS keywords,
       post_text
FROM posts WHERE operation = 'create' AND keywords != ''
"""

SOCIAL_POST_HISTOGRAM = f"""
WITH {_MESSAGES}
SELECT bucket_start, count(capture_time) AS n_posts
FROM range(TIMESTAMP '2024-10-28 13:30:00', TIMESTAMP '2024-10-28 14:30:00', INTERVAL 1 MINUTE)
    AS buckets(bucket_start)
LEFT JOIN posts ON date_trunc('minute', capture_time) = bucket_start
GROUP BY bucket_start
"""

SOCIAL_FIELD_TYPES = f"""
WITH RECURSIVE {_MESSAGES}, walk(collection, field_path, value) AS (
    SELECT collection, NULL::VARCHAR, content FROM messages
    WHERE collection IS NOT NULL AND json_type(content) = 'OBJECT'
    UNION ALL
    SELECT collection,
           if(json_type(walk.value) = 'ARRAY', field_path || '[]',
              concat_ws('.', field_path, child.key)),
           child.value
    FROM walk, json_each(walk.value) AS child WHERE json_type(walk.value) IN ('OBJECT', 'ARRAY')
), typed AS (
    SELECT *, regexp_replace(json_type(value), 'U?BIGINT|DOUBLE', 'NUMBER') AS kind FROM walk)
SELECT collection, field_path, count(*) FILTER (kind = 'OBJECT') AS n_objects,
       count(*) FILTER (kind = 'ARRAY') AS n_arrays,
       count(*) FILTER (kind = 'VARCHAR') AS n_strings,
       count(*) FILTER (kind = 'NUMBER') AS n_numbers,
       count(*) FILTER (kind = 'BOOLEAN') AS n_booleans, count(DISTINCT kind) > 1 AS is_mixed
FROM typed WHERE field_path IS NOT NULL AND kind != 'NULL' GROUP BY ALL
"""

SOCIAL_TOP_HASHTAGS = f"""
WITH {_FEATURES}, counts AS (
    SELECT epoch_ms({window_start_ms("record_ts", 3_600_000)}) AS hour_start,
           lower({json_text("feature", "tag")}) AS tag, count(DISTINCT (did, rkey)) AS n_posts
    FROM features WHERE operation = 'create' AND did IS NOT NULL AND rkey IS NOT NULL AND tag != ''
    GROUP BY ALL)
SELECT hour_start,
       (row_number() OVER (PARTITION BY hour_start ORDER BY n_posts DESC, tag))::INT AS tag_rank,
       tag, n_posts
FROM counts QUALIFY tag_rank <= 10
"""

SOCIAL_FOLLOW_MATCH = f"""
WITH {_MESSAGES}, entries AS (
    FROM messages WHERE did IS NOT NULL AND rkey IS NOT NULL
    QUALIFY operation IS DISTINCT FROM 'delete' AND row_number() OVER (
        PARTITION BY did, collection, rkey
        ORDER BY {json_integer("doc", "record.time_us")} DESC NULLS LAST, log_offset DESC,
                 partition_no DESC) = 1)
SELECT f.did AS follower, p.did AS followee,
       {json_text("p.content", "displayName")} AS followee_name, count(*) AS n_edges
FROM entries f JOIN entries p ON p.did = {json_text("f.content", "subject")}
WHERE f.collection = 'app.bsky.graph.follow' AND p.collection = 'app.bsky.actor.profile'
  AND p.rkey = 'self' AND followee_name != ''
  AND f.did IN (SELECT did FROM entries WHERE collection = 'app.bsky.feed.post')
GROUP BY ALL
"""

SOCIAL_REPLY_THREADS = f"""
WITH RECURSIVE {_MESSAGES}, links AS (
    SELECT 'at://' || did || '/app.bsky.feed.post/' || rkey AS uri,
           {json_text("content", "reply.parent.uri")} AS parent
    FROM posts WHERE operation = 'create' AND uri IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uri ORDER BY log_offset, partition_no) = 1
), reached(uri, depth, is_complete) AS (
    SELECT uri, if(parent IS NULL, 0, 1), parent IS NULL FROM links
    WHERE parent IS NULL OR parent NOT IN (SELECT uri FROM links)
    UNION ALL
    SELECT links.uri, depth + 1, is_complete FROM links JOIN reached ON parent = reached.uri)
SELECT uri, depth, coalesce(is_complete, false) AS is_complete
FROM links LEFT JOIN reached USING (uri)
"""
