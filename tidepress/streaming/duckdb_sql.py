"""Independent DuckDB queries that compute the streaming jobs' results from the input tables."""

from tidepress.plans.news.duckdb_sql import DATED_ARTICLES, FRESH_RESPONSES
from tidepress.plans.trending.duckdb_sql import (
    CLEANED_DELIVERIES,
    DELIVERED_LINES,
    DELIVERED_WINNERS,
)

LANDED_RECORDS = DELIVERED_LINES

UPSERTED_CHART = CLEANED_DELIVERIES

DAILY_WINNERS = (
    f"SELECT * EXCLUDE (pub_dt, likes, comment_count) FROM ({DELIVERED_WINNERS})"
)

ARTICLE_COUNTS = (
    f"SELECT day, source, count(*) AS n FROM ({DATED_ARTICLES}) GROUP BY day, source"
)

HOURLY_CACHE_HITS = f"""
SELECT date_trunc('hour', requested_at) AS hour_start, count(*) AS n_requests,
       count(response_id) AS n_hits
FROM ({FRESH_RESPONSES}) GROUP BY hour_start
"""
