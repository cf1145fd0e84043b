"""Corpus-wide token counts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepress.operators.frequencies import sum_counts, value_counts

Tokenizer = Callable[[Column], Column]


def word_counts(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize `text` with a tokenizer from `functions.tokens` and return `(word, n)` counts.

    Tokens never contain spaces, so the text is first split on literal spaces, which is several
    times faster than a regex. The tokenizer then runs only once per distinct chunk.
    """
    chunks = documents.select(F.explode(F.split("text", " ")).alias("word"))
    return sum_counts(retokenize(value_counts(chunks, "word"), tokenizer), "word")


def retokenize(counts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Explode each `(word, n)` row into one row per token in the word."""
    return counts.select(F.explode(tokenizer(F.col("word"))).alias("word"), "n")


def term_frequencies(tokens: DataFrame) -> DataFrame:
    """Return each `term` with its total count `n` and document frequency `doc_freq`."""
    # Append each document's distinct tokens to its token array to get both counts in one pass.
    exploded = tokens.select(
        F.size("tokens").alias("length"),
        F.posexplode(F.concat("tokens", F.array_distinct("tokens"))).alias(
            "place", "term"
        ),
    )
    return exploded.groupBy("term").agg(
        F.count_if(F.col("place") < F.col("length")).alias("n"),
        F.count_if(F.col("place") >= F.col("length")).alias("doc_freq"),
    )
