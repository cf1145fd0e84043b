"""Independent DuckDB SQL reference implementations of the corpus queries over the input tables."""

_WORD_PATTERN = r"[^\s\p{Z}\x0b\x1c-\x1f\x85]+"

SPLIT_WORDS = f"""
SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{_WORD_PATTERN}') AS words FROM submission_texts
"""

DOC_LENGTHS = f"SELECT doc_id, len(words) AS n_words FROM ({SPLIT_WORDS})"

_OCCURRENCES = f"""
SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM ({SPLIT_WORDS})
"""

RAW_WORD_COUNTS = f"SELECT word, count(*) AS n FROM ({_OCCURRENCES}) GROUP BY word"


def _histogram_sql(values_sql: str, bins: int) -> str:
    return f"""
    WITH sizes(x) AS ({values_sql}),
    edges AS (
        SELECT unnest(range({bins}))::INT AS bin, a, b
        FROM (SELECT min(x) - if(min(x) = max(x), 0.5, 0)::DOUBLE AS a,
                     max(x) + if(min(x) = max(x), 0.5, 0)::DOUBLE AS b
              FROM sizes HAVING count(*) > 0)
    )
    SELECT bin, a + bin * (b - a) / {bins} AS lo, a + (bin + 1) * (b - a) / {bins} AS hi,
           (SELECT count(*) FROM sizes
            WHERE least(floor((x - a) * {bins} / (b - a)), {bins - 1}) = bin) AS n
    FROM edges
    """


def _density_sql(points: int, margin: int) -> str:
    return f"""
    WITH lengths AS ({DOC_LENGTHS}),
    shape AS (
        SELECT count(*) AS size, stddev_samp(n_words) * pow(size, -0.2) AS h,
               min(n_words) - {margin} * h AS a, max(n_words) + {margin} * h AS b
        FROM lengths HAVING min(n_words) < max(n_words)
    ),
    grid AS (
        SELECT *, a + point * (b - a) / {points - 1} AS x
        FROM (SELECT *, unnest(range({points}))::INT AS point FROM shape)
    ),
    curve AS (
        SELECT point, x, (SELECT sum(exp(-pow((x - n_words) / h, 2) / 2)) FROM lengths)
                         / (size * h * sqrt(2 * pi())) AS height
        FROM grid
    )
    SELECT point, x, if(height < 1e-300, 0, height) AS density FROM curve
    """


def percent_share_sql(top_k_sql: str) -> str:
    """Build SQL that adds each row's rounded percentage of the total `n` in `top_k_sql`."""
    per_mille = "(2000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ())"
    return f"SELECT *, ({per_mille}) / 10 AS pct FROM ({top_k_sql})"


def word_cloud_ctes(tokens_sql: str) -> str:
    """Build the `counted`, `phrases` and `cloud` CTEs.

    `tokens_sql` must return `(doc_id, place, term)` with consecutive positions in each document.
    """

    def log_likelihood(k: str, m: str, p: str) -> str:
        return f"(({k}) * ln(greatest({p}, 1e-10)) + ({m} - ({k})) * ln(greatest(1 - {p}, 1e-10)))"

    return f"""
    WITH unstopped AS MATERIALIZED (FROM ({tokens_sql}) WHERE term NOT IN (FROM stop_words)),
    counted AS MATERIALIZED (
        SELECT *, if(suffix(term, 's') AND NOT suffix(term, 'ss')
                     AND term[:-2] IN (SELECT term FROM unstopped), term[:-2], term) AS word
        FROM unstopped
    ),
    words AS (SELECT word, count(*) AS n FROM counted GROUP BY word),
    pairs AS (
        SELECT x.word AS word1, y.word AS word2, count(*) AS n
        FROM counted x JOIN counted y ON x.doc_id = y.doc_id AND x.place + 1 = y.place GROUP BY ALL
    ),
    phrases AS (
        SELECT word1, word2, n, if(total IN (a, b), 0, 2 * (
                   {log_likelihood("n", "a", "n / a")}
                   + {log_likelihood("b - n", "total - a", "(b - n) / (total - a)")}
                   - {log_likelihood("n", "a", "b / total")}
                   - {log_likelihood("b - n", "total - a", "b / total")})) AS score
        FROM (SELECT pairs.*, x.n AS a, y.n AS b, (SELECT count(*) FROM counted) AS total
              FROM pairs JOIN words x ON x.word = word1 JOIN words y ON y.word = word2)
        WHERE score > 30
    ),
    cloud AS (
        SELECT term, n::BIGINT AS n, n / max(n) OVER () AS weight
        FROM (
            SELECT word1 || ' ' || word2 AS term, n FROM phrases
            UNION ALL
            SELECT word, n - (SELECT coalesce(sum(p.n), 0) FROM phrases p WHERE word1 = word)
                           - (SELECT coalesce(sum(p.n), 0) FROM phrases p WHERE word2 = word)
            FROM words
        )
        WHERE n > 0 ORDER BY n DESC, term LIMIT 200
    )
    """


def tfidf_sql(documents_sql: str) -> str:
    """Build SQL for the TF-IDF weights `(doc_id, term, weight)` of a `(doc_id, text)` query."""
    return rf"""
    WITH documents AS ({documents_sql}),
    counts AS (
        SELECT doc_id, term, count(*) AS tf
        FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\pL\pN_]{{2,}}')) AS term
              FROM documents)
        WHERE term NOT IN (FROM stop_words) GROUP BY ALL
    ),
    vocabulary AS (
        SELECT term, ln((1 + (SELECT count(*) FROM documents)) / (1 + count(*))) + 1 AS idf
        FROM counts GROUP BY term ORDER BY sum(tf) DESC, term LIMIT 1000
    )
    SELECT doc_id, term, tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY doc_id)) AS weight
    FROM counts JOIN vocabulary USING (term)
    """


CORPUS_STATS = f"""
SELECT count(*) AS n_documents,
       coalesce(length(string_agg(coalesce(text, ''), ' ')), 0) AS n_characters,
       coalesce(sum(l.n_words), 0)::BIGINT AS n_words, avg(l.n_words) AS mean_words
FROM submission_texts JOIN ({DOC_LENGTHS}) l USING (doc_id)
"""

DOC_LENGTH_HISTOGRAM = _histogram_sql(f"SELECT n_words FROM ({DOC_LENGTHS})", 30)

WORD_LENGTH_HISTOGRAM = _histogram_sql(f"SELECT length(word) FROM ({_OCCURRENCES})", 20)

DOC_LENGTH_DENSITY = _density_sql(points=200, margin=3)

DOC_LENGTH_OUTLINE = _density_sql(points=100, margin=2)

DOC_LENGTH_SUMMARY = f"""
WITH lengths AS ({DOC_LENGTHS})
SELECT *,
       (SELECT min(n_words) FROM lengths WHERE n_words >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       (SELECT max(n_words) FROM lengths WHERE n_words <= q3 + 1.5 * (q3 - q1)) AS whisker_high
FROM (SELECT count(*) AS n_documents, quantile_cont(n_words, 0.25) AS q1,
             quantile_cont(n_words, 0.5) AS median, quantile_cont(n_words, 0.75) AS q3
      FROM lengths)
"""

TOP_RAW_WORDS = f"{RAW_WORD_COUNTS} ORDER BY n DESC, word LIMIT 20"

TOP_WORD_SHARE = percent_share_sql(f"{RAW_WORD_COUNTS} ORDER BY n DESC, word LIMIT 8")

_FILTERED_WORDS = rf"""
FROM (SELECT doc_id, place,
             regexp_replace(lower(word), '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS word
      FROM ({_OCCURRENCES}))
WHERE regexp_full_match(word, '\pL+') AND word NOT IN (FROM stop_words)
"""

LEMMATIZED_VOCABULARY = f"""
WITH words AS MATERIALIZED (SELECT word, count(*) AS n FROM ({_FILTERED_WORDS}) GROUP BY word),
endings(plural, singular) AS (
    VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'),
           ('ches', 'ch'), ('shes', 'sh'), ('men', 'man'), ('ies', 'y')
),
irregular AS (SELECT word, lemma FROM words JOIN noun_lexicon ON word = irregular_form),
candidates AS (
    SELECT word, word AS candidate FROM words
    UNION ALL FROM irregular
    UNION ALL SELECT word, left(word, length(word) - length(plural)) || singular
    FROM words JOIN endings ON suffix(word, plural) WHERE word NOT IN (SELECT word FROM irregular)
),
best AS (
    SELECT DISTINCT ON (word) * FROM candidates
    WHERE candidate IN (SELECT lemma FROM noun_lexicon) ORDER BY length(candidate), candidate
)
SELECT word, coalesce(candidate, word) AS lemma, n FROM words LEFT JOIN best USING (word)
"""


def _terms_sql(min_length: int) -> str:
    return f"""
    SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY k.place) AS place, lemma AS term
    FROM ({_FILTERED_WORDS}) k JOIN ({LEMMATIZED_VOCABULARY}) USING (word)
    WHERE length(word) >= {min_length}
    """


def _token_lists_sql(min_length: int) -> str:
    return f"""
    SELECT doc_id, coalesce(tokens, []) AS tokens
    FROM submission_texts LEFT JOIN (
        SELECT doc_id, list(term ORDER BY place) AS tokens FROM ({_terms_sql(min_length)}) GROUP BY ALL
    ) USING (doc_id)
    """


CLEAN_TOKENS = _token_lists_sql(min_length=1)

TOPIC_TOKENS = _token_lists_sql(min_length=3)

TOP_CLEAN_WORDS = f"""
SELECT term, count(*) AS n FROM ({_terms_sql(1)}) GROUP BY term ORDER BY n DESC, term LIMIT 20
"""

WORD_COLLOCATIONS = f"{word_cloud_ctes(_terms_sql(1))} FROM phrases"

WORD_CLOUD_WEIGHTS = f"{word_cloud_ctes(_terms_sql(1))} FROM cloud"

DICTIONARY = f"""
SELECT (row_number() OVER (ORDER BY term) - 1)::INT AS term_id, *
FROM (SELECT term, count(DISTINCT doc_id) AS doc_freq FROM ({_terms_sql(3)}) GROUP BY term
      HAVING doc_freq >= 3 AND 2 * doc_freq <= (SELECT count(*) FROM submission_texts)
      ORDER BY doc_freq DESC, term LIMIT 100000)
"""

BAG_OF_WORDS = f"""
SELECT doc_id, term_id, count(*) AS n
FROM ({_terms_sql(3)}) JOIN ({DICTIONARY}) USING (term) GROUP BY ALL
"""

TFIDF = tfidf_sql("FROM submission_texts")
