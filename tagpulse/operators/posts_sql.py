"""Reference SQL (DuckDB dialect) for the post operators, over a view named
``post_messages``. Tests run it beside the Spark operators and compare rows.

``POSTS_CTE`` states the decode rules once: one row per distinct record; the
payload is a post only when it is one complete JSON object; string fields
must be JSON strings, counts JSON integers, tags a JSON array; the event time
must match ``yyyy-MM-dd HH:mm:ss`` exactly.
"""

POSTS_CTE = """
records AS (
    SELECT DISTINCT msg_partition, msg_offset, timezone('UTC', broker_ts) AS broker_ts, msg_value
    FROM post_messages
),
shaped AS (
    SELECT *, CASE WHEN octet_length(msg_value) > 0 THEN decode(msg_value) END AS txt
    FROM records
),
valid AS (
    SELECT *, CASE WHEN json_valid(txt) THEN txt END AS json_txt FROM shaped
),
checked AS (
    SELECT msg_partition, msg_offset, broker_ts, msg_value,
           coalesce(json_type(json_txt) = 'OBJECT', false) AS is_object,
           CASE WHEN json_type(json_txt) = 'OBJECT' THEN json_txt END AS txt
    FROM valid
),
decoded AS (
    SELECT msg_partition, msg_offset, broker_ts, msg_value, is_object,
        CASE WHEN is_object AND json_type(txt, '$.user_id') = 'VARCHAR' THEN txt ->> '$.user_id' END AS user_id,
        CASE WHEN is_object AND json_type(txt, '$.timestamp') = 'VARCHAR' THEN txt ->> '$.timestamp' END AS "timestamp",
        CASE WHEN is_object AND json_type(txt, '$.content') = 'VARCHAR' THEN txt ->> '$.content' END AS content,
        CASE WHEN is_object AND json_type(txt, '$.hashtags') = 'ARRAY'
             THEN from_json(txt -> '$.hashtags', '["VARCHAR"]') END AS hashtags,
        CASE WHEN is_object AND json_type(txt, '$.location') = 'VARCHAR' THEN txt ->> '$.location' END AS location,
        CASE WHEN is_object AND json_type(txt, '$.likes') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(txt ->> '$.likes' AS INTEGER) END AS likes,
        CASE WHEN is_object AND json_type(txt, '$.retweets') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(txt ->> '$.retweets' AS INTEGER) END AS retweets
    FROM checked
),
posts AS (
    SELECT *, try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS event_time FROM decoded
),
timed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start
    FROM posts WHERE event_time IS NOT NULL
),
mentions AS (
    SELECT window_start, event_time, hashtag
    FROM (SELECT window_start, event_time, unnest(hashtags) AS hashtag FROM timed)
    WHERE hashtag IS NOT NULL
),
window_counts AS (
    SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, hashtag,
           count(*) AS count
    FROM mentions GROUP BY window_start, hashtag
)
"""

DECODE_POST_MESSAGES = "WITH " + POSTS_CTE + """
SELECT msg_partition, msg_offset, broker_ts, user_id, "timestamp", content, hashtags,
       location, likes, retweets, event_time
FROM posts
"""

QUARANTINE_BAD_MESSAGES = "WITH " + POSTS_CTE + """
SELECT msg_partition, msg_offset, broker_ts,
       CASE WHEN msg_value IS NULL OR octet_length(msg_value) = 0 THEN 'no_value'
            WHEN NOT is_object THEN 'not_object'
            ELSE 'bad_time' END AS reason,
       msg_value AS raw_value
FROM posts WHERE event_time IS NULL
"""

EXPLODE_POST_TAGS = "WITH " + POSTS_CTE + """
SELECT msg_partition, msg_offset, CAST(pos - 1 AS INTEGER) AS position, hashtag, event_time
FROM (SELECT msg_partition, msg_offset, event_time,
             unnest(hashtags) AS hashtag, unnest(range(1, len(hashtags) + 1)) AS pos
      FROM posts)
WHERE hashtag IS NOT NULL
"""

MESSAGE_QUALITY_REPORT = "WITH " + POSTS_CTE + """,
raw AS (
    SELECT CAST(timezone('UTC', broker_ts) AS DATE) AS day, count(*) AS rows_read
    FROM post_messages GROUP BY 1
),
outcome AS (
    SELECT CAST(broker_ts AS DATE) AS day,
           CASE WHEN msg_value IS NULL OR octet_length(msg_value) = 0 THEN 'no_value'
                WHEN NOT is_object THEN 'not_object'
                WHEN event_time IS NULL THEN 'bad_time'
                WHEN coalesce(len(list_filter(hashtags, lambda x: x IS NOT NULL)), 0) = 0 THEN 'untagged'
                ELSE 'tagged' END AS outcome
    FROM posts
)
SELECT raw.day, raw.rows_read, o.records, raw.rows_read - o.records AS redelivered,
       o.no_value, o.not_object, o.bad_time, o.untagged, o.tagged
FROM raw JOIN (
    SELECT day, count(*) AS records,
           count(*) FILTER (WHERE outcome = 'no_value') AS no_value,
           count(*) FILTER (WHERE outcome = 'not_object') AS not_object,
           count(*) FILTER (WHERE outcome = 'bad_time') AS bad_time,
           count(*) FILTER (WHERE outcome = 'untagged') AS untagged,
           count(*) FILTER (WHERE outcome = 'tagged') AS tagged
    FROM outcome GROUP BY day) o USING (day)
"""

INGESTED_POSTS = "WITH " + POSTS_CTE + """
SELECT msg_partition, msg_offset, broker_ts, user_id, "timestamp", content, hashtags,
       location, likes, retweets, event_time
FROM posts WHERE event_time IS NOT NULL
"""
