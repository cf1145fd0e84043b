"""Independent DuckDB SQL reference implementations of the chart queries over the input tables."""

_FIELD_NAMES = """video_id, title, publishedat, channelid, channeltitle, categoryid, trending_date,
    view_count, likes, dislikes, comment_count"""

_CHART_COLUMNS = """video_id, title, publishedat, channelid, channeltitle, categoryid,
    category_title, trending_date, view_count, likes, dislikes, comment_count, country"""

_COUNTRY = "split_part(string_split(file_path, '/')[-1], '_', 1)"
_HOWTO = "(categoryid = 26 OR starts_with(upper(cat_title), 'HOWTO'))"
_GAMING = "(categoryid = 20 OR starts_with(upper(cat_title), 'GAMING'))"
_CATEGORY_GROUP = f"if({_HOWTO}, 'HOWTO_STYLE', if({_GAMING}, 'GAMING', NULL))"
_LIKES_PCT = "100 * likes::DOUBLE / nullif(view_count, 0)"
_COMMENTS_PER_1000 = "1000 * comment_count::DOUBLE / nullif(view_count, 0)"


def _parse_number_sql(expr: str) -> str:
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    value = f"try_cast(round(try_cast(trim({expr}) AS DECIMAL(38, 12))) AS BIGINT)"
    return f"if(regexp_full_match({expr}, '{pattern}'), {value}, NULL)"


def _parse_date_sql(expr: str) -> str:
    has_date_prefix = rf"regexp_matches({expr}, '^\d\d\d\d-\d\d-\d\d')"
    return f"if({has_date_prefix}, try_cast({expr}[:10] AS DATE), NULL)"


def _is_blank_sql(expr: str) -> str:
    return f"replace(coalesce({expr}, ''), ' ', '') = ''"


def _count_if_sql(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def _percent_of_rows_sql(condition: str) -> str:
    return f"((20000 * {_count_if_sql(condition)} + count(*)) // (2 * count(*))) / 100"


def _fill_titles_sql(chart_sql: str) -> str:
    title_expr = f"""if(categoryid IS NOT NULL AND {_is_blank_sql("category_title")},
                   categoryid::VARCHAR, category_title)"""
    return f"SELECT * REPLACE ({title_expr} AS category_title) FROM ({chart_sql})"


def _placed(chart_sql: str, tiebreakers: str) -> str:
    return f"""
    SELECT *, row_number() OVER entry AS place FROM ({_fill_titles_sql(chart_sql)})
    WHERE trim(upper(replace(video_id, '"', '')), ' ') IS DISTINCT FROM '#NAME?'
    WINDOW entry AS (PARTITION BY video_id, country, trending_date ORDER BY view_count DESC, {tiebreakers})
    """


def _cleaned(chart_sql: str, tiebreakers: str) -> str:
    return f"SELECT * EXCLUDE (place) FROM ({_placed(chart_sql, tiebreakers)}) WHERE place = 1"


def _eligible_rows_sql(cleaned_sql: str) -> str:
    return f"""
    SELECT country, trending_date AS day_dt, publishedat AS pub_dt, video_id, title, channeltitle,
           categoryid, category_title AS cat_title, view_count, likes, comment_count
    FROM ({cleaned_sql})
    WHERE year(trending_date) = 2024 AND categoryid NOT IN (10, 24)
      AND upper(category_title) NOT IN ('MUSIC', 'ENTERTAINMENT')
    """


def _daily_rank_sql(cleaned_sql: str) -> str:
    return f"""
    SELECT *, (row_number() OVER chart)::INT AS rk FROM ({_eligible_rows_sql(cleaned_sql)})
    WINDOW chart AS (PARTITION BY country, day_dt ORDER BY view_count DESC, video_id)
    """


LANDING_FILES = f"""
SELECT file_path,
       CASE WHEN suffix(file_path, '_trending_data.csv') THEN 'trending'
            WHEN suffix(file_path, '_category_id.json') THEN 'category' ELSE 'other' END AS kind,
       if(kind = 'other', NULL, {_COUNTRY}) AS country, sum(strlen(body))::BIGINT AS size_bytes
FROM (SELECT file_path, csv_text || chr(10) AS body FROM trending_lines
      UNION ALL SELECT file_path, json_text FROM category_files)
GROUP BY file_path
"""

_CSV_COLUMNS = ", ".join(
    f"cells[{n}] AS {name}" for n, name in enumerate(_FIELD_NAMES.split(","), 1)
)

RAW_RECORDS = f"""
SELECT line_id, file_path, {_CSV_COLUMNS}, {_COUNTRY} AS country
FROM (
    SELECT line_id, file_path,
           [nullif(if(prefix(cell, '"'), replace(cell[2:-2], '""', '"'), cell), '')
            FOR cell IN regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM trending_lines
    WHERE suffix(file_path, '_trending_data.csv') AND line_no <> 1 AND NOT {_is_blank_sql("csv_text")}
)
"""

_VALIDATED_RECORDS = f"""
SELECT file_path,
       CASE WHEN publishedat IS NOT NULL AND {_parse_date_sql("publishedat")} IS NULL THEN 'publishedat'
            WHEN categoryid IS NOT NULL AND {_parse_number_sql("categoryid")} IS NULL THEN 'categoryid'
            WHEN trending_date IS NOT NULL AND {_parse_date_sql("trending_date")} IS NULL THEN 'trending_date'
       END AS bad_field,
       * EXCLUDE (file_path)
FROM ({RAW_RECORDS})
"""

REJECTED_RECORDS = f"""
SELECT * EXCLUDE (line_id) FROM ({_VALIDATED_RECORDS}) WHERE bad_field IS NOT NULL
"""

_TYPED_LINES = f"""
SELECT line_id, video_id, title, {_parse_date_sql("publishedat")} AS publishedat, channelid, channeltitle,
       {_parse_number_sql("categoryid")} AS categoryid, {_parse_date_sql("trending_date")} AS trending_date,
       {_parse_number_sql("view_count")} AS view_count, {_parse_number_sql("likes")} AS likes,
       {_parse_number_sql("dislikes")} AS dislikes, {_parse_number_sql("comment_count")} AS comment_count, country
FROM ({_VALIDATED_RECORDS}) WHERE bad_field IS NULL
"""

TYPED_RECORDS = f"SELECT * EXCLUDE (line_id) FROM ({_TYPED_LINES})"

CATEGORIES = f"""
WITH documents AS (
    SELECT {_COUNTRY} AS country, try_cast(json_text AS JSON) AS whole,
           if(json_exists(whole, '$.items'), json_extract(whole, '$.items'), whole) AS holder
    FROM category_files WHERE suffix(file_path, '_category_id.json')
), entries AS (
    SELECT country, unnest(json_extract(holder, '$[*]') || json_extract(holder, '$.*')) AS entry
    FROM documents
)
SELECT country, {_parse_number_sql("json_extract_string(entry, '$.id')")} AS categoryid,
       json_extract_string(entry, '$.snippet.title') AS category_title
FROM entries WHERE categoryid IS NOT NULL
"""

CATEGORY_LOOKUP = f"""
SELECT DISTINCT ON (country, categoryid) * FROM ({CATEGORIES}) ORDER BY category_title
"""

DELIVERED_LINES = f"""
SELECT line_id, {_CHART_COLUMNS}
FROM ({_TYPED_LINES}) LEFT JOIN ({CATEGORY_LOOKUP}) USING (country, categoryid)
"""

DELIVERED_CHART = f"SELECT * EXCLUDE (line_id) FROM ({DELIVERED_LINES})"

CLEANED_DELIVERIES = _cleaned(DELIVERED_CHART, _FIELD_NAMES)

DELIVERED_WINNERS = (
    f"SELECT * EXCLUDE (rk) FROM ({_daily_rank_sql(CLEANED_DELIVERIES)}) WHERE rk = 1"
)

_DATES_AS_TEXT = (
    "publishedat::VARCHAR AS publishedat, trending_date::VARCHAR AS trending_date"
)

DELIVERED_DAY_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY t.view_count DESC, {_FIELD_NAMES})::INT AS rk,
       * REPLACE ({_DATES_AS_TEXT})
FROM ({TYPED_RECORDS}) t WHERE country = 'DE' AND t.trending_date = '2024-05-01' QUALIFY rk <= 10
"""

STORED_DAY_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY view_count DESC, video_id, id)::INT AS rk,
       * REPLACE ({_DATES_AS_TEXT})
FROM trending_history WHERE country = 'IN' AND trending_date = '2020-08-12' QUALIFY rk <= 50
"""

CATEGORY_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY categoryid, category_title)::INT AS rk, *
FROM ({CATEGORIES}) WHERE country = 'DE' QUALIFY rk <= 20
"""

_TITLE_USAGE = f"""
SELECT category_title, list(country) AS countries FROM ({CATEGORIES}) GROUP BY category_title
"""

MOST_REPEATED_CATEGORY = f"""
SELECT category_title FROM ({_TITLE_USAGE}) WHERE len(countries) > 1
ORDER BY len(countries) DESC, category_title LIMIT 1
"""

SINGLE_COUNTRY_CATEGORIES = f"""
SELECT category_title FROM ({_TITLE_USAGE}) WHERE list_unique(countries) = 1 ORDER BY ALL
"""

MISSING_CATEGORY_IDS = f"""
SELECT coalesce(array_to_string(list_sort(list(DISTINCT categoryid::VARCHAR)), ','), 'None')
       AS missing_categoryids
FROM trending_history WHERE categoryid IS NOT NULL AND {_is_blank_sql("category_title")}
"""

TITLES_WITHOUT_CHANNEL = f"""
SELECT DISTINCT title FROM trending_history WHERE {_is_blank_sql("channeltitle")} ORDER BY ALL
"""

FILLED_CATEGORY_TITLES = _fill_titles_sql("FROM trending_history")

_BACKFILLED = f"""
SELECT h.* REPLACE (coalesce(h.category_title, known.category_title) AS category_title)
FROM trending_history h LEFT JOIN ({CATEGORY_LOOKUP}) known USING (country, categoryid)
"""

BACKFILLED_CATEGORY_TITLES = f"""
SELECT id, country, trending_date AS day_dt, publishedat AS pub_dt, video_id, title, channeltitle,
       categoryid, category_title AS cat_title, view_count, likes, comment_count
FROM ({_BACKFILLED})
"""

DUPLICATE_IDS = (
    f"SELECT id FROM ({_placed('FROM trending_history', 'id')}) WHERE place > 1"
)

CLEANED_CHART = _cleaned("FROM trending_history", "id")

ROW_COUNT_CHECK = f"""
SELECT count(*) AS rowcount, if(rowcount = 2597494, 'PASS', 'FAIL') AS status,
       2597494 - rowcount AS diff_to_expected
FROM ({CLEANED_CHART})
"""

MERGED_DELIVERIES = f"""
SELECT {_CHART_COLUMNS},
       CASE WHEN id IS NOT NULL THEN 'kept'
            WHEN count(*) OVER entry = 2 THEN 'updated' ELSE 'inserted' END AS outcome
FROM (({CLEANED_CHART}) UNION ALL BY NAME ({CLEANED_DELIVERIES}))
WINDOW entry AS (PARTITION BY video_id, country, trending_date)
QUALIFY row_number() OVER (entry ORDER BY view_count DESC, id) = 1
"""

TOP_VIDEOS_ON_DAY = f"""
SELECT country, title, channeltitle, view_count, (row_number() OVER chart)::INT AS rk
FROM (SELECT *, category_title AS cat_title FROM ({CLEANED_CHART}))
WHERE trending_date = '2024-04-01' AND {_GAMING}
WINDOW chart AS (PARTITION BY country ORDER BY view_count DESC, video_id)
QUALIFY rk <= 23 ORDER BY country, rk
"""

KEYWORD_VIDEOS_BY_COUNTRY = f"""
SELECT country, count(video_id) AS ct
FROM (SELECT DISTINCT country, video_id FROM ({CLEANED_CHART}) WHERE contains(lower(title), 'bts'))
GROUP BY ALL ORDER BY ct DESC, country
"""

MONTHLY_TOP_VIDEO = f"""
SELECT DISTINCT ON (year_month, country)
       country, date_trunc('month', trending_date)::DATE AS year_month, title, channeltitle,
       category_title, view_count,
       (10000 * likes::HUGEINT // nullif(view_count, 0)) / 100 AS likes_ratio
FROM ({CLEANED_CHART}) WHERE year(trending_date) = 2024
ORDER BY year_month, country, view_count DESC, title, video_id, id
"""

DOMINANT_CATEGORY = f"""
FROM (
    SELECT DISTINCT ON (country) country, category_title,
           count(DISTINCT video_id) OVER (PARTITION BY country, category_title)
               AS total_category_video,
           count(DISTINCT video_id) OVER (PARTITION BY country) AS total_country_video
    FROM ({CLEANED_CHART}) WHERE trending_date < '2022-01-01'
    ORDER BY total_category_video DESC, category_title
)
SELECT *, (10000 * total_category_video // nullif(total_country_video, 0)) / 100 AS percentage
ORDER BY category_title, country
"""

TOP_CHANNEL = f"""
SELECT channeltitle, count(video_id) AS num_distinct_videos
FROM (SELECT DISTINCT channeltitle, video_id FROM ({CLEANED_CHART}))
WHERE NOT {_is_blank_sql("channeltitle")} GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 1
"""

QUESTION_REPORT = f"""
SELECT 'top_videos_on_day' AS question, country, DATE '2024-04-01' AS period, rk, title AS label,
       view_count AS amount, NULL::DOUBLE AS pct
FROM ({TOP_VIDEOS_ON_DAY})
UNION ALL SELECT 'keyword_videos_by_country', country, NULL, NULL, NULL, ct, NULL
FROM ({KEYWORD_VIDEOS_BY_COUNTRY})
UNION ALL SELECT 'monthly_top_video', country, year_month, NULL, title, view_count, likes_ratio
FROM ({MONTHLY_TOP_VIDEO})
UNION ALL SELECT 'dominant_category', country, NULL, NULL, category_title, total_category_video,
                 percentage
FROM ({DOMINANT_CATEGORY})
UNION ALL SELECT 'top_channel', NULL, NULL, NULL, channeltitle, num_distinct_videos, NULL
FROM ({TOP_CHANNEL})
"""

ANALYSIS_BASE = _eligible_rows_sql(CLEANED_CHART)

DAILY_RANK = _daily_rank_sql(CLEANED_CHART)

DAILY_WINNERS = f"SELECT * EXCLUDE (rk) FROM ({DAILY_RANK}) WHERE rk = 1"

GLOBAL_TOP_CATEGORY = f"""
SELECT cat_title AS category, count(*) AS days_won FROM ({DAILY_WINNERS})
GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 1
"""

GLOBAL_CATEGORY_WIN_SHARE = f"""
SELECT country, category, {_percent_of_rows_sql("cat_title = category")} AS pct_days_global_pick_wins
FROM (SELECT *, (SELECT category FROM ({GLOBAL_TOP_CATEGORY})) AS category FROM ({DAILY_WINNERS}))
GROUP BY country, category ORDER BY 3 DESC, 1
"""

COUNTRY_BEST_CATEGORY = f"""
SELECT DISTINCT ON (country) country, cat_title AS best_category, count(*) AS days_won
FROM ({DAILY_WINNERS}) GROUP BY ALL ORDER BY 1, 3 DESC, 2
"""

CATEGORY_RECOMMENDATION = f"""
SELECT 'GLOBAL_RECOMMENDATION (2024)' AS section, NULL::VARCHAR AS country, *, NULL::DOUBLE AS pct
FROM ({GLOBAL_TOP_CATEGORY})
UNION ALL SELECT 'PORTABILITY (share of 2024 days won by global pick)', country, category, NULL,
                 pct_days_global_pick_wins
FROM ({GLOBAL_CATEGORY_WIN_SHARE})
UNION ALL SELECT 'COUNTRY_BEST (2024)', *, NULL FROM ({COUNTRY_BEST_CATEGORY})
"""

CATEGORY_WINS = f"""
FROM ({DAILY_WINNERS}) SELECT cat_title, categoryid, count(*) AS days_as_top_global
GROUP BY ALL ORDER BY 3 DESC, 1, 2
"""

HEAD_TO_HEAD = f"""
SELECT country, {_count_if_sql(_HOWTO)} AS howto_wins, {_count_if_sql(_GAMING)} AS gaming_wins,
       howto_wins - gaming_wins AS diff_howto_minus_gaming
FROM ({DAILY_WINNERS}) GROUP BY country ORDER BY 4 DESC, 2 DESC, 1
"""

WIN_SHARE = f"""
SELECT country, {_percent_of_rows_sql(_HOWTO)} AS pct_days_howto_wins
FROM ({DAILY_WINNERS}) GROUP BY country ORDER BY 2 DESC, 1
"""

TOP_TEN_PRESENCE = f"""
SELECT country, {_percent_of_rows_sql("best_rank <= 10")} AS pct_days_with_howto_in_top10
FROM (SELECT country, day_dt, min(rk) FILTER ({_HOWTO}) AS best_rank FROM ({DAILY_RANK})
      GROUP BY country, day_dt)
GROUP BY country ORDER BY 2 DESC, 1
"""

ENGAGEMENT = f"""
SELECT grp, round(COLUMNS('^(avg|med)_')::DECIMAL(38, 11), 2)::DOUBLE
FROM (
    SELECT {_CATEGORY_GROUP} AS grp,
           avg({_LIKES_PCT}) AS avg_likes_pct, median({_LIKES_PCT}) AS med_likes_pct,
           avg({_COMMENTS_PER_1000}) AS avg_comments_per_1000,
           median({_COMMENTS_PER_1000}) AS med_comments_per_1000
    FROM ({DAILY_RANK}) WHERE rk <= 10 AND grp IS NOT NULL GROUP BY grp
)
"""

MONTHLY_WIN_SHARE = f"""
SELECT make_date(2024, month(day_dt), 1) AS year_month, count(*) AS total_days,
       {_count_if_sql(_HOWTO)} AS howto_days, {_percent_of_rows_sql(_HOWTO)} AS howto_share_pct
FROM ({DAILY_WINNERS}) GROUP BY year_month ORDER BY year_month
"""

DAYS_TO_TREND = f"""
SELECT {_CATEGORY_GROUP} AS grp, median(day_dt - pub_dt)::DOUBLE AS med_days_to_trend
FROM ({DAILY_WINNERS}) WHERE pub_dt IS NOT NULL AND grp IS NOT NULL GROUP BY grp
"""

WINNING_CHANNELS = f"""
SELECT country, count(DISTINCT channeltitle) FILTER ({_HOWTO}) AS distinct_howto_channels_with_wins
FROM ({DAILY_WINNERS}) GROUP BY country ORDER BY 2 DESC, 1
"""

TITLE_KEYWORD_COUNTS = f"""
SELECT country,
       count(*) FILTER (contains(words, 'haul')) AS haul_mentions,
       count(*) FILTER (contains(words, 'outfit')) AS outfit_mentions,
       count(*) FILTER (contains(words, 'lookbook')) AS lookbook_mentions,
       count(*) FILTER (regexp_matches(words, 'sneaker|shoes')) AS shoe_mentions
FROM (SELECT country, lower(title) AS words FROM ({DAILY_RANK}) WHERE rk <= 10)
GROUP BY country ORDER BY 5 DESC, 1
"""

CATEGORY_ENGAGEMENT = f"""
SELECT category_title, measure, count(*) AS n, avg(rate) AS mean, median(rate) AS median
FROM (
    SELECT category_title, {_LIKES_PCT} AS likes_pct, {_COMMENTS_PER_1000} AS comments_per_1000
    FROM ({CLEANED_CHART})
) UNPIVOT (rate FOR measure IN (likes_pct, comments_per_1000))
GROUP BY ALL
"""

TRENDING_STREAKS = f"""
WITH days AS MATERIALIZED (
    FROM ({CLEANED_CHART}) WHERE video_id IS NOT NULL AND trending_date IS NOT NULL
),
firsts AS (
    FROM days ANTI JOIN (SELECT country, video_id, trending_date + 1 AS trending_date FROM days)
    USING (country, video_id, trending_date)
),
lasts AS (
    FROM days ANTI JOIN (SELECT country, video_id, trending_date - 1 AS trending_date FROM days)
    USING (country, video_id, trending_date)
)
SELECT f.country, f.video_id, f.trending_date AS first_day, l.trending_date AS last_day,
       (last_day - first_day + 1)::INT AS n_days, f.category_title,
       l.view_count - f.view_count AS views_gained
FROM firsts f ASOF JOIN lasts l
ON f.country = l.country AND f.video_id = l.video_id AND f.trending_date <= l.trending_date
"""
