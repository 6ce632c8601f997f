"""Reference SQL (DuckDB dialect) for the window aggregates over ``post_messages``."""

from tagpulse.operators.posts_sql import POSTS_CTE

HASHTAG_WINDOW_COUNTS = "WITH " + POSTS_CTE + """
SELECT window_start, window_end, hashtag, count FROM window_counts
"""

WINDOW_POST_TOTALS = "WITH " + POSTS_CTE + """
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS total_tweets
FROM timed GROUP BY window_start
"""

WINDOW_DISTINCT_TAGS = "WITH " + POSTS_CTE + """
SELECT t.window_start, coalesce(c.n, 0) AS unique_hashtags
FROM (SELECT DISTINCT window_start FROM timed) t
LEFT JOIN (SELECT window_start, count(*) AS n FROM window_counts GROUP BY 1) c USING (window_start)
"""

WINDOW_DISTINCT_TAG_ARRAYS = "WITH " + POSTS_CTE + """
SELECT window_start, count(DISTINCT hashtags) AS distinct_arrays
FROM timed GROUP BY window_start
"""

TOP_TAG_PER_WINDOW = "WITH " + POSTS_CTE + """
SELECT window_start, hashtag AS most_popular_hashtag, count AS top_count
FROM (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, hashtag) AS rn
      FROM window_counts)
WHERE rn = 1
"""

WINDOW_SUMMARY_RECOMPUTE = "WITH " + POSTS_CTE + """,
totals AS (SELECT window_start, count(*) AS total_tweets FROM timed GROUP BY 1),
tags AS (SELECT window_start, count(*) AS unique_hashtags FROM window_counts GROUP BY 1),
top AS (
    SELECT window_start, hashtag
    FROM (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, hashtag) AS rn
          FROM window_counts)
    WHERE rn = 1
)
SELECT totals.window_start, totals.window_start + INTERVAL 15 MINUTE AS window_end,
       totals.total_tweets, coalesce(tags.unique_hashtags, 0) AS unique_hashtags,
       top.hashtag AS most_popular_hashtag
FROM totals LEFT JOIN tags USING (window_start) LEFT JOIN top USING (window_start)
"""

DAILY_TAG_COUNTS = "WITH " + POSTS_CTE + """
SELECT CAST(event_time AS DATE) AS day, hashtag, count(*) AS mentions
FROM mentions GROUP BY 1, 2
"""

TOP3_TAGS_PER_WINDOW = "WITH " + POSTS_CTE + """
SELECT window_start, CAST(rn AS INTEGER) AS rank, hashtag, count
FROM (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, hashtag) AS rn
      FROM window_counts)
WHERE rn <= 3
"""

BUSIEST_WINDOWS = "WITH " + POSTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY total_tweets DESC, window_start) AS INTEGER) AS rank,
       window_start, window_start + INTERVAL 15 MINUTE AS window_end, total_tweets
FROM (SELECT window_start, count(*) AS total_tweets FROM timed GROUP BY 1)
ORDER BY rank LIMIT 10
"""
