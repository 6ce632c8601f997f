"""Reference SQL (DuckDB dialect) for the count-table reports, over ``tag_counts_log``."""

COUNT_LOG_WINDOW_TOTALS = """
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, hashtag,
       CAST(coalesce(sum(tag_count), 0) AS BIGINT) AS count, count(*) AS batches
FROM tag_counts_log GROUP BY window_start, hashtag
"""

TAG_WINDOW_STATS = """
SELECT hashtag, count(*) AS windows_appeared, max(tag_count) AS max_count
FROM tag_counts_log GROUP BY hashtag
"""

TOP_TAGS_BY_PEAK = """
SELECT CAST(row_number() OVER (ORDER BY max_count DESC NULLS LAST, hashtag) AS INTEGER) AS rank,
       hashtag, windows_appeared, max_count
FROM (""" + TAG_WINDOW_STATS + """)
ORDER BY rank LIMIT 10
"""

WINDOW_ACTIVITY = """
SELECT window_start, window_end, count(*) AS unique_hashtags, max(tag_count) AS max_hashtag_count
FROM tag_counts_log GROUP BY window_start, window_end
"""

MOST_ACTIVE_WINDOWS = """
SELECT CAST(row_number() OVER (ORDER BY unique_hashtags DESC, window_start NULLS LAST,
                                        window_end NULLS LAST) AS INTEGER) AS rank,
       window_start, window_end, unique_hashtags, max_hashtag_count
FROM (""" + WINDOW_ACTIVITY + """)
ORDER BY rank LIMIT 5
"""

TAG_TREND_SERIES = """
SELECT window_start, hashtag, max(tag_count) AS count
FROM tag_counts_log GROUP BY window_start, hashtag
"""

TAG_TREND_HEAD = """
SELECT CAST(row_number() OVER (ORDER BY window_start NULLS LAST, count DESC NULLS LAST, hashtag) AS INTEGER) AS rank,
       window_start, hashtag, count
FROM (""" + TAG_TREND_SERIES + """)
ORDER BY rank LIMIT 10
"""

TAG_TOTALS = """
SELECT hashtag, CAST(sum(tag_count) AS BIGINT) AS total_count
FROM tag_counts_log GROUP BY hashtag
"""

LEADING_TAG_BY_TOTAL = """
SELECT coalesce(max(hashtag), 'None') AS top_hashtag, max(total_count) AS total_count
FROM (SELECT * FROM (""" + TAG_TOTALS + """)
      ORDER BY total_count DESC NULLS LAST, hashtag LIMIT 1)
"""

LEADING_TAG_BY_PEAK = """
SELECT coalesce(max(hashtag), 'None') AS top_hashtag, max(max_count) AS max_count
FROM (SELECT * FROM (""" + TAG_WINDOW_STATS + """)
      ORDER BY max_count DESC NULLS LAST, hashtag LIMIT 1)
"""
