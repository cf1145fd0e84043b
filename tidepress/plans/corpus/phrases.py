"""Word counts and bigram collocations for word clouds.

Collocations are detected with the log-likelihood ratio from Dunning, "Accurate methods for the
statistics of surprise and coincidence" (1993).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepress.functions.tokens import cloud_words
from tidepress.operators.frequencies import most_frequent, sum_counts, value_counts
from tidepress.operators.joins import Lookup
from tidepress.operators.ranking import first_per_group
from tidepress.plans.corpus.lexicon import Lexicon
from tidepress.session import materialize

_COLLOCATION_THRESHOLD = 30
_MIN_PROBABILITY = 1e-10


class WordCloud:
    """Word and collocation counts derived from a single bigram table.

    `bigram_counts` is a materialized `(token, following, n)` table. The last token of a document
    has a null `following`, so the table also provides unigram counts. Stop words are excluded and
    act as phrase boundaries. A token ending in a single `s` is merged into the *word* without that
    suffix if the singular also occurs.
    """

    def __init__(self, bigram_counts: DataFrame, stop_words: DataFrame):
        self._neighbours = bigram_counts
        stop_tokens = stop_words.select(F.col("word").alias("token"))
        token_counts = sum_counts(bigram_counts, "token").join(
            stop_tokens, "token", "left_anti"
        )
        # Each window partition has at most two tokens: the singular sorts before its plural.
        stem_window = Window.partitionBy(F.regexp_replace("token", r"(?<!s)s\z", ""))
        self.words = Lookup(
            token_counts.select(
                "token",
                F.min("token").over(stem_window).alias("word"),
                F.sum("n").over(stem_window).alias("word_n"),
            ),
            "token",
        )

    @classmethod
    def of_terms(cls, documents: DataFrame, lexicon: Lexicon) -> "WordCloud":
        """Build a word cloud from the documents' cleaned terms."""
        bigrams = _explode_bigrams(lexicon.tokens(documents))
        return cls(
            materialize(value_counts(bigrams, "token", "following")), lexicon.stop_words
        )

    def collocations(self) -> DataFrame:
        """Return `(word1, word2, n, score)` for bigrams scoring above the collocation threshold."""
        with_first_word = self.words.join(
            self._neighbours.dropna(), "inner"
        ).selectExpr("word AS word1", "word_n AS n1", "following AS token", "n")
        bigrams = self.words.join(with_first_word, "inner").selectExpr(
            "word1", "n1", "word AS word2", "word_n AS n2", "n"
        )
        total = self._word_counts().agg(F.sum("n")).scalar()
        score = _likelihood_ratio(*map(F.col, ("n", "n1", "n2", "total")))
        return (
            sum_counts(bigrams, "word1", "word2", "n1", "n2")
            .withColumn("total", total)
            .select("word1", "word2", "n", score.alias("score"))
            .filter(F.col("score") > _COLLOCATION_THRESHOLD)
        )

    def weights(self, k: int = 200) -> DataFrame:
        """Return `(term, n, weight)` for the `k` most frequent words and collocations.

        Each collocation's count is subtracted from its component words to avoid double counting.
        """
        count_deltas = self.collocations().selectExpr(
            "stack(3, word1 || ' ' || word2, n, word1, -n, word2, -n) AS (term, n)"
        )
        counts = sum_counts(self._word_counts().union(count_deltas), "term").filter(
            F.col("n") > 0
        )
        weight = F.col("n") / F.max("n").over(Window.partitionBy())
        return most_frequent(counts, "term", k).withColumn("weight", weight)

    def _word_counts(self) -> DataFrame:
        words = self.words.rows.filter(F.col("token") == F.col("word"))
        return words.select("word", "word_n").toDF("term", "n")


def build_raw_word_cloud(
    documents: DataFrame, stop_words: DataFrame, k: int = 200
) -> DataFrame:
    """Build a `(term, shown, n, weight)` word cloud from raw text.

    `shown` is the display form, which uses the most frequent casing of each word.
    """
    raw_bigrams = _explode_bigrams(
        documents.select(cloud_words(F.col("text")).alias("tokens"))
    )
    bigrams = raw_bigrams.selectExpr(
        "token AS spelling", "lower(following) AS following"
    )
    counts = value_counts(bigrams, "spelling", "following")
    bigram_counts = materialize(counts.withColumn("token", F.lower("spelling")))
    cloud = WordCloud(bigram_counts, stop_words)
    term_words = materialize(
        cloud.weights(k).select(
            "*", F.posexplode(F.split("term", " ")).alias("place", "word")
        )
    )

    singular = F.left("spelling", F.length("spelling") - 1)
    display_form = F.when(F.col("token") == F.col("word"), F.col("spelling")).otherwise(
        singular
    )
    form_counts = sum_counts(
        cloud.words.join(bigram_counts, "inner"), "word", display_form.alias("shown")
    )
    top_forms = first_per_group(form_counts, ["word"], [F.desc("n"), "shown"]).drop("n")
    ordered_forms = F.sort_array(F.collect_list(F.struct("place", "shown")))["shown"]
    return (
        top_forms.join(F.broadcast(term_words), "word")
        .groupBy("term", "n", "weight")
        .agg(F.array_join(ordered_forms, " ").alias("shown"))
        .select("term", "shown", "n", "weight")
        .orderBy(F.desc("n"), "term")
    )


def _explode_bigrams(tokens: DataFrame) -> DataFrame:
    """Explode `tokens` into `(token, following)` rows; `following` is null for the last token."""
    bigrams = F.arrays_zip("tokens", F.slice("tokens", 2, F.size("tokens")))
    return tokens.select(F.inline(bigrams)).toDF("token", "following")


def _likelihood_ratio(
    n_bigram: Column, n_first: Column, n_second: Column, total: Column
) -> Column:
    """Compute Dunning's log-likelihood ratio for the second word's dependence on the first."""

    def log_likelihood(successes: Column, trials: Column, p: Column) -> Column:
        min_p = F.lit(_MIN_PROBABILITY)
        failures = trials - successes
        return successes * F.ln(F.greatest(p, min_p)) + failures * F.ln(
            F.greatest(1 - p, min_p)
        )

    n_second_only = n_second - n_bigram
    n_not_first = total - n_first
    log_ratio = (
        log_likelihood(n_bigram, n_first, n_bigram / n_first)
        + log_likelihood(
            n_second_only, n_not_first, F.try_divide(n_second_only, n_not_first)
        )
        - log_likelihood(n_bigram, n_first, n_second / total)
        - log_likelihood(n_second_only, n_not_first, n_second / total)
    )
    return F.when((n_first == total) | (n_second == total), 0.0).otherwise(
        2 * log_ratio
    )
