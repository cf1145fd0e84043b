"""Independent DuckDB SQL reference implementations of the news queries over the input tables.

Queries that require HTML parsing cannot be expressed in SQL and are omitted.
"""

from tidepress.plans.corpus.duckdb_sql import (
    word_cloud_ctes,
    percent_share_sql,
    tfidf_sql,
)


def _json_field_sql(path: str, default: str) -> str:
    value_sql = f"json_extract_string(article, '{path}')"
    return f"if(json_exists(article, '{path}'), {value_sql}, '{default}')"


FEED_LISTINGS = f"""
SELECT batch_id, article_pos, category, country, lang,
       {_json_field_sql("$.title", "No Title")} AS title, {_json_field_sql("$.url", "")} AS url,
       {_json_field_sql("$.source.name", "Unknown")} AS source,
       {_json_field_sql("$.description", "No description available")} AS description
FROM (
    SELECT *, unnest(articles) AS article,
           (generate_subscripts(articles, 1) - 1)::INT AS article_pos
    FROM (SELECT *, json_extract(try_cast(payload AS JSON), '$.articles[*]') AS articles
          FROM feed_batches)
)
WHERE json_type(article) = 'OBJECT'
"""

TOP_HEADLINES = f"""
SELECT * EXCLUDE (category, country, lang) FROM ({FEED_LISTINGS})
WHERE category = 'general' AND country = 'us' AND lang = 'en'
"""

SEARCH_RESULTS = f"""
SELECT * EXCLUDE (category, country, lang) FROM ({FEED_LISTINGS})
WHERE lang = 'en' AND (title ILIKE '%solar%' OR description ILIKE '%solar%')
                  AND (title ILIKE '%market%' OR description ILIKE '%market%')
"""

FRESH_RESPONSES = """
SELECT DISTINCT ON (request_id) q.*, response_id, fetched_at, response_id IS NULL AS needs_fetch
FROM page_requests q LEFT JOIN page_responses r
  ON q.url = r.url AND epoch_us(requested_at) - epoch_us(fetched_at) BETWEEN 0 AND 3599999999
ORDER BY fetched_at DESC, response_id DESC
"""

PLANNED_FETCHES = """
WITH RECURSIVE requests AS (
    SELECT *, epoch_us(requested_at) AS micros FROM page_requests WHERE url <> ''
), fetches(url, micros) AS (
    SELECT url, min(micros) FROM requests GROUP BY url
    UNION ALL
    SELECT url, min(q.micros) FROM fetches f JOIN requests q USING (url)
    WHERE q.micros >= f.micros + 3600000000 GROUP BY url
)
SELECT first(request_id ORDER BY q.micros, request_id) AS request_id, url,
       min(requested_at) AS requested_at, count(*) AS n_served
FROM fetches f JOIN requests q USING (url)
WHERE q.micros - f.micros BETWEEN 0 AND 3599999999 GROUP BY url, f.micros
"""

READ_BACK_ARTICLES = """
SELECT article_id,
       CASE WHEN NOT list_contains(
           ['', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>',
            '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'],
           COLUMNS(* EXCLUDE (article_id))
       ) THEN COLUMNS(* EXCLUDE (article_id)) END
FROM saved_articles
"""

_ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?$"
)

CLEANED_ARTICLES = f"""
SELECT DISTINCT ON (url) * EXCLUDE (iso) REPLACE (
    CASE WHEN iso.day <> ''
         THEN try_cast(iso.day || ' ' || coalesce(nullif(iso.clock, ''), '00:00')
                       || coalesce(nullif(iso.seconds, ''), ':00')
                       || coalesce(nullif(iso.zone, ''), 'Z') AS TIMESTAMPTZ)
         WHEN trim(published_date) = published_date
         THEN timezone('UTC', try_strptime(published_date, ['%B %d, %Y', '%b %d, %Y', '%d %B %Y']))
    END AS published_date
)
FROM (
    SELECT article_id, coalesce(COLUMNS(* EXCLUDE (article_id)), 'Unknown'),
           regexp_extract(published_date, '{_ISO_TIMESTAMP_PATTERN}', ['day', 'clock', 'seconds', 'zone'])
               AS iso
    FROM ({READ_BACK_ARTICLES})
)
ORDER BY article_id
"""

DATED_ARTICLES = f"""
SELECT timezone('UTC', published_date)::DATE AS day, source
FROM ({CLEANED_ARTICLES}) WHERE published_date IS NOT NULL
"""

ARTICLE_SUMMARIES = """
SELECT article_id, ifnull(title, 'None') || ' by ' || ifnull(author, 'None')
                   || ' on ' || ifnull(published_date, 'None') AS summary
FROM saved_articles
"""

_SOURCE_COUNTS = f"""
SELECT source, count(*) AS n FROM ({CLEANED_ARTICLES}) GROUP BY source ORDER BY n DESC, source
"""

TOP_SOURCES = f"{_SOURCE_COUNTS} LIMIT 10"

SOURCE_SHARE = percent_share_sql(f"{_SOURCE_COUNTS} LIMIT 5")

ARTICLES_PER_DAY = (
    f"SELECT day, count(*) AS n FROM ({DATED_ARTICLES}) GROUP BY day ORDER BY day"
)

LONGEST_TITLES = f"""
SELECT row_number() OVER (ORDER BY length(title) DESC, title)::INT AS rk, title,
       length(title)::INT AS title_length
FROM ({CLEANED_ARTICLES}) QUALIFY rk <= 10
"""

WEEKDAY_SOURCE_MATRIX = f"""
WITH dated AS ({DATED_ARTICLES})
SELECT weekday_no, dayname(DATE '2023-12-31' + weekday_no) AS weekday, source,
       if(weekday_no IN (SELECT isodow(day) FROM dated),
          (SELECT count(*) FROM dated WHERE isodow(day) = weekday_no AND source = cell.source),
          NULL) AS n
FROM (SELECT DISTINCT source, unnest(range(1, 8))::INT AS weekday_no FROM dated) cell
"""

WEEKDAY_SOURCE_TABLE = f"""
PIVOT ({WEEKDAY_SOURCE_MATRIX})
ON weekday IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday')
USING first(n) GROUP BY source
"""

_CONTENT_TOKENS = rf"""
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY run_no) AS place, spelling,
       lower(spelling) AS term
FROM (
    SELECT doc_id, generate_subscripts(runs, 1) AS run_no,
           regexp_replace(ltrim(unnest(runs), ''''), '''[sS]$', '') AS spelling
    FROM (SELECT article_id AS doc_id, regexp_extract_all(content, '[\pL\pN_'']+') AS runs
          FROM ({CLEANED_ARTICLES}))
)
WHERE NOT regexp_full_match(spelling, '\p{{Nd}}*')
"""

CONTENT_WORD_WEIGHTS = f"""
{word_cloud_ctes(_CONTENT_TOKENS)},
spellings AS (
    SELECT DISTINCT ON (word) word, if(word = term, spelling, spelling[:-2]) AS spelled
    FROM counted GROUP BY word, spelled ORDER BY count(*) DESC, spelled
)
SELECT term, concat_ws(' ', x.spelled, y.spelled) AS shown, n, weight
FROM cloud JOIN spellings x ON x.word = split_part(term, ' ', 1)
      LEFT JOIN spellings y ON y.word = split_part(term, ' ', 2)
"""

SOURCE_TOP_TERMS = f"""
WITH articles AS (
    SELECT article_id AS doc_id, content AS text, source,
           count(*) OVER (PARTITION BY source) AS size
    FROM ({CLEANED_ARTICLES})
)
SELECT source, (row_number() OVER heaviest)::INT AS rk, term, weight
FROM (SELECT source, term, sum(weight / size) AS weight
      FROM ({tfidf_sql("FROM articles")}) JOIN articles USING (doc_id) GROUP BY ALL)
WINDOW heaviest AS (PARTITION BY source ORDER BY round(weight, 9) DESC, term)
QUALIFY rk <= 10
"""
