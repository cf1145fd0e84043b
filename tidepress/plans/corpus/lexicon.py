"""Text normalization: lowercase, keep alphabetic words, remove stop words and lemmatize nouns."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepress.functions.tokens import letter_words
from tidepress.operators.frequencies import sum_counts
from tidepress.operators.joins import Lookup
from tidepress.operators.sparse import map_lists
from tidepress.plans.corpus.counts import retokenize
from tidepress.session import create_local_df
from tidepress.sources.tables import SCHEMAS, read_table

# Suffix rules for regular English nouns, as (plural, singular) pairs.
NOUN_SUFFIX_RULES = (
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
)


class Lexicon:
    """Text normalizer backed by stop words `(word)` and known nouns `(lemma, irregular_form)`.

    A word's *term* is the shortest known noun among the word itself and its singular forms. These
    come from the noun table for irregular plurals and from `NOUN_SUFFIX_RULES` otherwise. Unknown
    words are unchanged and stop words are dropped. The rules are applied in reverse to pluralize
    the known nouns, so one lookup table, proportional to the lexicon in size, covers any corpus.
    """

    def __init__(self, stop_words: DataFrame, nouns: DataFrame):
        self.stop_words = stop_words
        self._rewrites = Lookup(_rewrites(stop_words, nouns), "word")

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Lexicon":
        """Load a lexicon from the `stop_words` and `noun_lexicon` input tables."""
        stop_words = read_table(spark, data_dir, "stop_words")
        return cls(stop_words, read_table(spark, data_dir, "noun_lexicon"))

    @classmethod
    def basic_english(cls, spark: SparkSession) -> "Lexicon":
        """Create a lexicon with Spark's default English stop words and no lemmatization."""
        stop_word_rows = zip(StopWordsRemover.loadDefaultStopWords("english"))
        stop_words = create_local_df(spark, SCHEMAS["stop_words"], stop_word_rows)
        return cls(stop_words, create_local_df(spark, SCHEMAS["noun_lexicon"]))

    def fingerprint(self) -> int:
        """Return a hash of the lookup table that changes when any word's mapping changes."""
        rewrites = self._rewrites.rows
        return rewrites.agg(F.bit_xor(F.xxhash64(*rewrites.columns))).first()[0] or 0

    def vocabulary(self, raw_word_counts: DataFrame) -> DataFrame:
        """Return `(word, term, n)` counts for each distinct cleaned word."""
        return sum_counts(self._cleaned(raw_word_counts), "word", "term")

    def term_totals(self, raw_word_counts: DataFrame) -> DataFrame:
        """Return corpus-wide `(term, n)` counts."""
        return sum_counts(self._cleaned(raw_word_counts), "term")

    def tokens(self, documents: DataFrame, min_length: int = 1) -> DataFrame:
        """Return `(doc_id, tokens)` with each document's terms in their original order.

        Words with fewer than `min_length` letters are dropped before lemmatization. No shuffle is
        needed if the lexicon is small enough to broadcast.
        """
        words = letter_words(F.col("text"), min_length)
        if self._rewrites.is_small:
            terms = _apply_rewrites(words, self._rewrites.rows.toArrow())
            return documents.select("doc_id", terms.alias("tokens"))
        exploded = documents.select(
            "doc_id", F.posexplode_outer(words).alias("place", "word")
        )
        terms = F.array_compact(
            F.sort_array(F.collect_list(F.struct("place", "term")))["term"]
        )
        return self._with_term(exploded).groupBy("doc_id").agg(terms.alias("tokens"))

    def _cleaned(self, raw_word_counts: DataFrame) -> DataFrame:
        """Convert raw word counts to cleaned word counts, processing each distinct word once."""
        return self._with_term(retokenize(raw_word_counts, letter_words)).filter(
            F.isnotnull("term")
        )

    def _with_term(self, words: DataFrame) -> DataFrame:
        term = F.when(F.isnull("is_stop"), F.coalesce("lemma", "word"))
        return self._rewrites.join(words).select(*words.columns, term.alias("term"))


def _rewrites(stop_words: DataFrame, nouns: DataFrame) -> DataFrame:
    """Build the `(word, lemma, is_stop)` lookup table, omitting words that map to themselves."""
    plural_exprs = ", ".join(
        f"if(endswith(lemma, '{singular}'), "
        f"left(lemma, length(lemma) - {len(singular)}) || '{plural}', NULL), 'regular'"
        for plural, singular in NOUN_SUFFIX_RULES
    )
    noun_forms = nouns.selectExpr(
        f"stack({len(NOUN_SUFFIX_RULES) + 2}, lemma, 'itself', irregular_form, 'irregular', {plural_exprs}) "
        "AS (word, kind)",
        "lemma",
    )

    def shortest_lemma(kind: str) -> Column:
        candidate = F.when(
            F.col("kind").isin("itself", kind), F.struct(F.length("lemma"), "lemma")
        )
        return F.min(candidate)["lemma"]

    is_stop = F.max(F.when(F.col("kind") == "stop", True))
    lemma = (
        F.when(is_stop, None)
        .when(F.bool_or(F.col("kind") == "irregular"), shortest_lemma("irregular"))
        .otherwise(shortest_lemma("regular"))
    )
    return (
        noun_forms.union(stop_words.selectExpr("word", "'stop'", "NULL"))
        .filter(F.isnotnull("word"))
        .groupBy("word")
        .agg(lemma.alias("lemma"), is_stop.alias("is_stop"))
        .filter("lemma IS DISTINCT FROM word")
    )


def _apply_rewrites(words: Column, rewrites: pa.Table) -> Column:
    """Lemmatize arrays of words and remove stop words using an Arrow UDF.

    Spark has no hash lookup for array elements: map lookups are linear scans, and a join would
    require exploding and re-aggregating every document.
    """
    lookup_keys = rewrites["word"].combine_chunks()
    lemmas = rewrites["lemma"].combine_chunks()

    def rewrite_chunk(word_lists: pa.Array) -> pa.Array:
        flat_words = word_lists.flatten()
        match_indices = pc.index_in(flat_words, lookup_keys)
        terms = pc.if_else(
            match_indices.is_null(), flat_words, lemmas.take(match_indices)
        )
        valid_prefix_sum = np.append(
            0, terms.is_valid().to_numpy(zero_copy_only=False).cumsum()
        )
        offsets = word_lists.offsets.to_numpy()
        return pa.ListArray.from_arrays(
            valid_prefix_sum[offsets - offsets[0]], terms.drop_null()
        )

    @F.arrow_udf("array<string>")
    def rewrite(word_lists: pa.Array) -> pa.Array:
        return map_lists(rewrite_chunk, word_lists)

    return rewrite(words)
