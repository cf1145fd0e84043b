"""Length statistics and word frequencies for raw document text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepress.functions.tokens import raw_words
from tidepress.operators.distributions import Distribution
from tidepress.operators.frequencies import sum_counts, value_counts
from tidepress.plans.corpus.counts import word_counts


class DocumentLengths:
    """Summaries of the words-per-document distribution, which is computed once and reused."""

    def __init__(self, documents: DataFrame):
        self._lengths = Distribution(
            value_counts(documents, _word_count_column()), "n_words"
        )

    def histogram(self, bins: int = 30) -> DataFrame:
        """Count documents by length in equal-width bins."""
        return self._lengths.histogram(bins)

    def density(self) -> DataFrame:
        """Return a kernel density estimate of document lengths."""
        return self._lengths.density(points=200, margin=3)

    def violin_outline(self) -> DataFrame:
        """Return the density estimate on a coarser, narrower grid for a violin plot."""
        return self._lengths.density(points=100, margin=2)

    def summary(self) -> DataFrame:
        """Return the quartiles and whiskers for a violin plot's inner box plot."""
        return self._lengths.summary().withColumnRenamed("n", "n_documents")


def corpus_stats(documents: DataFrame) -> DataFrame:
    """Return one row of corpus totals. The character count includes one space between documents."""
    n_documents = F.count("*")
    n_characters = F.zeroifnull(F.sum(F.length("text"))) + F.greatest(
        n_documents - 1, F.lit(0)
    )
    return documents.select("text", _word_count_column()).agg(
        n_documents.alias("n_documents"),
        n_characters.alias("n_characters"),
        F.zeroifnull(F.sum("n_words")).alias("n_words"),
        F.try_divide(F.sum("n_words"), n_documents).alias("mean_words"),
    )


def split_words(documents: DataFrame) -> DataFrame:
    """Split each document into an ordered array of raw `words`."""
    return documents.select("doc_id", raw_words(F.col("text")).alias("words"))


def doc_lengths(documents: DataFrame) -> DataFrame:
    """Return the word count of each document."""
    return documents.select("doc_id", _word_count_column())


def word_occurrences(documents: DataFrame) -> DataFrame:
    """Explode documents into one row per raw `word` occurrence."""
    return documents.select(F.explode(raw_words(F.col("text"))).alias("word"))


def raw_word_counts(documents: DataFrame) -> DataFrame:
    """Return `(word, n)` counts for all raw words."""
    return word_counts(documents, raw_words)


def word_length_histogram(counts: DataFrame, bins: int = 20) -> DataFrame:
    """Build a word length histogram weighted by `n` from `(word, n)` rows; words may repeat."""
    length_counts = sum_counts(counts, F.length("word").alias("length"))
    return Distribution(length_counts, "length").histogram(bins)


def _word_count_column() -> Column:
    return F.size(raw_words(F.col("text"))).cast("bigint").alias("n_words")
