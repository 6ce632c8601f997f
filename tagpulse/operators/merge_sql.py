"""Reference SQL (DuckDB dialect) for the merge, backfill and export jobs."""

from tagpulse.operators.count_log_sql import COUNT_LOG_WINDOW_TOTALS
from tagpulse.operators.windows_sql import HASHTAG_WINDOW_COUNTS, WINDOW_SUMMARY_RECOMPUTE

REFRESH_WINDOW_SUMMARIES = """
WITH recomputed AS (""" + WINDOW_SUMMARY_RECOMPUTE + """)
SELECT s.window_start, s.window_end, CAST(s.total_tweets AS BIGINT) AS total_tweets,
       CAST(s.unique_hashtags AS BIGINT) AS unique_hashtags, s.most_popular_hashtag
FROM window_summaries s
WHERE s.window_start NOT IN (SELECT window_start FROM recomputed)
UNION ALL
SELECT window_start, window_end, total_tweets, unique_hashtags, most_popular_hashtag FROM recomputed
"""

MERGE_COUNT_TOTALS = """
WITH logged AS (""" + COUNT_LOG_WINDOW_TOTALS + """),
recomputed AS (""" + HASHTAG_WINDOW_COUNTS + """)
SELECT coalesce(l.window_start, r.window_start) AS window_start,
       coalesce(l.window_start, r.window_start) + INTERVAL 15 MINUTE AS window_end,
       coalesce(l.hashtag, r.hashtag) AS hashtag,
       CASE WHEN r.hashtag IS NOT NULL THEN r.count ELSE l.count END AS count
FROM logged l FULL OUTER JOIN recomputed r
  ON l.window_start = r.window_start AND l.hashtag = r.hashtag
"""

BACKFILL_WINDOW_COUNTS = """
WITH logged AS (""" + COUNT_LOG_WINDOW_TOTALS + """),
recomputed AS (""" + HASHTAG_WINDOW_COUNTS + """)
SELECT window_start, window_end, hashtag, count FROM logged
WHERE window_start IS NULL OR window_start < TIMESTAMP '2025-03-10 00:00:00'
   OR window_start >= TIMESTAMP '2025-03-12 00:00:00'
UNION ALL
SELECT window_start, window_end, hashtag, count FROM recomputed
WHERE window_start >= TIMESTAMP '2025-03-10 00:00:00' AND window_start < TIMESTAMP '2025-03-12 00:00:00'
"""

EXPORT_WINDOW_COUNTS_BY_DAY = """
SELECT CAST(window_start AS DATE) AS day, window_start, window_end, hashtag, count
FROM (""" + HASHTAG_WINDOW_COUNTS + """)
"""

COMPACTED_COUNT_LOG = """
WITH log AS (
    SELECT timezone('UTC', processed_at) AS processed_at, hashtag, tag_count,
           timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end
    FROM tag_counts_log
),
marked AS (
    SELECT *, coalesce(date_trunc('day', window_start) + INTERVAL 1 DAY + INTERVAL 10 MINUTE
                       <= (SELECT max(processed_at) FROM log), false) AS closed
    FROM log
)
SELECT max(processed_at) AS processed_at, hashtag, CAST(sum(tag_count) AS BIGINT) AS tag_count, window_start,
       window_start + INTERVAL 15 MINUTE AS window_end
FROM marked WHERE closed GROUP BY window_start, hashtag
UNION ALL
SELECT processed_at, hashtag, tag_count, window_start, window_end FROM marked WHERE NOT closed
"""
