"""Reference SQL (DuckDB dialect) for trend signals and lateness over ``post_messages``."""

from tagpulse.operators.posts_sql import POSTS_CTE

TAG_MOMENTUM = "WITH " + POSTS_CTE + """
SELECT c.window_start, c.hashtag, c.count, coalesce(p.count, 0) AS prev_count,
       c.count - coalesce(p.count, 0) AS change
FROM window_counts c
LEFT JOIN window_counts p
  ON p.hashtag = c.hashtag AND p.window_start = c.window_start - INTERVAL 15 MINUTE
"""

TAG_LIFESPAN = "WITH " + POSTS_CTE + """
SELECT hashtag, min(window_start) AS first_window, max(window_start) AS last_window,
       count(*) AS active_windows, CAST(sum(count) AS BIGINT) AS mentions
FROM window_counts GROUP BY hashtag
"""

TAG_PAIR_COUNTS = "WITH " + POSTS_CTE + """,
post_tags AS (
    SELECT DISTINCT msg_partition, msg_offset, hashtag
    FROM (SELECT msg_partition, msg_offset, unnest(hashtags) AS hashtag FROM timed)
    WHERE hashtag IS NOT NULL
)
SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(*) AS posts
FROM post_tags a JOIN post_tags b
  ON a.msg_partition = b.msg_partition AND a.msg_offset = b.msg_offset AND a.hashtag < b.hashtag
GROUP BY 1, 2
"""

TAG_SHARE_PER_WINDOW = "WITH " + POSTS_CTE + """
SELECT window_start, hashtag,
       CAST(count AS DOUBLE) / sum(count) OVER (PARTITION BY window_start) AS share
FROM window_counts
"""

APPROX_TOP_TAGS = "WITH " + POSTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY mentions DESC, hashtag) AS INTEGER) AS rank,
       hashtag, mentions AS est_mentions
FROM (SELECT hashtag, count(*) AS mentions FROM mentions GROUP BY hashtag)
ORDER BY rank LIMIT 10
"""

LATE_POST_AUDIT = "WITH " + POSTS_CTE + """,
marked AS (
    SELECT msg_partition, msg_offset, event_time, window_start,
           max(event_time) OVER (ORDER BY broker_ts, msg_partition, msg_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             - INTERVAL 10 MINUTE AS watermark
    FROM timed
)
SELECT msg_partition, msg_offset, event_time, window_start, watermark,
       CAST(floor((epoch_us(watermark) - epoch_us(window_start + INTERVAL 15 MINUTE)) / 1000000) AS BIGINT)
         AS lateness_seconds
FROM marked
WHERE watermark IS NOT NULL AND window_start + INTERVAL 15 MINUTE <= watermark
"""

LATE_POSTS_BY_WINDOW = """
SELECT window_start, count(*) AS late_posts, max(lateness_seconds) AS max_lateness_seconds
FROM (""" + LATE_POST_AUDIT + """)
GROUP BY window_start
"""
