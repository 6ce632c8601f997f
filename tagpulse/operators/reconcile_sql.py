"""Reference SQL (DuckDB dialect) for digests and reconciliation."""

from tagpulse.operators.count_log_sql import COUNT_LOG_WINDOW_TOTALS, LEADING_TAG_BY_TOTAL
from tagpulse.operators.windows_sql import HASHTAG_WINDOW_COUNTS, WINDOW_SUMMARY_RECOMPUTE

STREAM_DIGEST = """
SELECT (SELECT count(*) FROM tag_counts_log) AS total_records,
       (SELECT top_hashtag FROM (""" + LEADING_TAG_BY_TOTAL + """)) AS top_hashtag,
       (SELECT count(*) FROM window_summaries) AS window_count
"""

DIGEST_RUN_STATS = """
SELECT CAST(timezone('UTC', finished_at) AS DATE) AS day, count(*) AS runs,
       avg(execution_time) AS mean_seconds, max(execution_time) AS max_seconds,
       max(total_records) AS max_records,
       count(*) FILTER (WHERE top_hashtag = 'None') AS empty_runs
FROM batch_digests GROUP BY 1
"""

COUNT_DRIFT = """
WITH logged AS (""" + COUNT_LOG_WINDOW_TOTALS + """),
recomputed AS (""" + HASHTAG_WINDOW_COUNTS + """)
SELECT coalesce(l.window_start, r.window_start) AS window_start,
       coalesce(l.hashtag, r.hashtag) AS hashtag,
       CASE WHEN r.hashtag IS NULL THEN 'only_logged'
            WHEN l.hashtag IS NULL THEN 'only_recomputed'
            ELSE 'differs' END AS status,
       l.count AS logged_count, r.count AS recomputed_count
FROM logged l FULL OUTER JOIN recomputed r
  ON l.window_start = r.window_start AND l.hashtag = r.hashtag
WHERE l.hashtag IS NULL OR r.hashtag IS NULL OR l.count <> r.count
"""

SUMMARY_DRIFT = """
WITH stored AS (SELECT * FROM window_summaries),
recomputed AS (""" + WINDOW_SUMMARY_RECOMPUTE + """)
SELECT coalesce(s.window_start, r.window_start) AS window_start,
       CASE WHEN r.window_start IS NULL THEN 'only_stored'
            WHEN s.window_start IS NULL THEN 'only_recomputed'
            ELSE 'differs' END AS status,
       CAST(s.total_tweets AS BIGINT) AS stored_total_tweets, r.total_tweets AS recomputed_total_tweets,
       CAST(s.unique_hashtags AS BIGINT) AS stored_unique_hashtags,
       r.unique_hashtags AS recomputed_unique_hashtags,
       s.most_popular_hashtag AS stored_most_popular, r.most_popular_hashtag AS recomputed_most_popular
FROM stored s FULL OUTER JOIN recomputed r ON s.window_start = r.window_start
WHERE s.window_start IS NULL OR r.window_start IS NULL
   OR s.total_tweets IS DISTINCT FROM r.total_tweets
   OR s.unique_hashtags IS DISTINCT FROM r.unique_hashtags
   OR s.most_popular_hashtag IS DISTINCT FROM r.most_popular_hashtag
"""

SUMMARY_LOG_CONSISTENCY = """
WITH totals AS (""" + COUNT_LOG_WINDOW_TOTALS + """),
ranked AS (
    SELECT window_start, hashtag,
           row_number() OVER (PARTITION BY window_start ORDER BY count DESC, hashtag) AS rn,
           count(*) OVER (PARTITION BY window_start) AS n
    FROM totals
)
SELECT s.window_start, s.most_popular_hashtag, r.hashtag AS log_top_hashtag,
       coalesce(r.n, 0) AS log_tags,
       s.most_popular_hashtag IS NOT DISTINCT FROM r.hashtag AS consistent
FROM window_summaries s LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) r
  ON s.window_start = r.window_start
"""
