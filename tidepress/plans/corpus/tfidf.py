"""TF-IDF vectorization of raw text with a fixed-size vocabulary."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepress.functions.tokens import index_terms
from tidepress.operators.frequencies import most_frequent, value_counts
from tidepress.operators.ranking import top_n_per_group
from tidepress.operators.sparse import explode_vectors
from tidepress.plans.corpus.counts import word_counts
from tidepress.session import create_local_df, materialize

# Sentinel term id added once to every document, so its count equals the number of documents.
_ALL_DOCUMENTS_SENTINEL = -1


@dataclass(frozen=True)
class TermWeights:
    """A sorted vocabulary and the inverse document frequency of each term."""

    terms: tuple[str, ...]
    idf: tuple[float, ...]

    def vectors(self, documents: DataFrame) -> DataFrame:
        """Replace `text` with an L2-normalized sparse vector, as `indices` and `values` arrays.

        Documents with no vocabulary terms get empty arrays. Does not trigger a shuffle.
        """
        return self.weigh(_term_counts(documents, self.terms))

    def weigh(self, counts_df: DataFrame) -> DataFrame:
        """Compute normalized TF-IDF vectors from the term counts in the MLlib vector `counts`."""
        scaler = ElementwiseProduct(
            scalingVec=self.idf or [1.0], inputCol="counts", outputCol="raw"
        )
        normalized = Normalizer(inputCol="raw", outputCol="unit").transform(
            scaler.transform(counts_df)
        )
        unwrapped = normalized.withColumn("unit", F.unwrap_udt("unit"))
        return unwrapped.select("*", "unit.indices", "unit.values").drop(
            "counts", "raw", "unit"
        )

    def cells(self, vectors: DataFrame, key: str) -> DataFrame:
        """Explode vectors into `(key, term, weight)` rows."""
        return self._named(explode_vectors(vectors, key, "weight")).select(
            key, "term", "weight"
        )

    def top_terms(
        self, vectors: DataFrame, by: str, k: int, pad: bool = False
    ) -> DataFrame:
        """Return each group's top `k` terms by mean weight as `(by, rk, term, weight, n_docs)`.

        If `pad` is set, groups with fewer than `k` terms are padded with zero-weight terms.
        """
        padding = list(range(min(k, len(self.terms)))) if pad else []
        extended = vectors.withColumns(
            {
                "indices": F.concat(
                    "indices", F.lit([_ALL_DOCUMENTS_SENTINEL, *padding])
                ),
                "values": F.concat("values", F.lit([1.0] + [0.0] * len(padding))),
            }
        )
        totals = (
            explode_vectors(extended, by, "weight").groupBy(by, "term_id").sum("weight")
        )

        # After aggregation, each group has at most one row per term, regardless of its size.
        total = F.col("sum(weight)")
        is_sentinel = F.col("term_id") == _ALL_DOCUMENTS_SENTINEL
        n_docs = (
            F.max(F.when(is_sentinel, total))
            .over(Window.partitionBy(by))
            .cast("bigint")
        )
        means = totals.withColumn("n_docs", n_docs).withColumn(
            "weight", total / F.col("n_docs")
        )
        # Round so that weights differing only by floating-point summation order count as ties.
        order_by = [F.round("weight", 9).desc(), "term_id"]
        ranked_terms = top_n_per_group(means.filter(~is_sentinel), [by], order_by, k)
        return self._named(ranked_terms).select(by, "rk", "term", "weight", "n_docs")

    def _named(self, df: DataFrame) -> DataFrame:
        term_lookup = create_local_df(
            df.sparkSession, "term_id int, term string", enumerate(self.terms)
        )
        return df.join(F.broadcast(term_lookup), "term_id")


def fit_tfidf(
    documents: DataFrame, stop_words: DataFrame, vocab_size: int = 1000
) -> tuple[TermWeights, DataFrame]:
    """Fit TF-IDF on the `vocab_size` most frequent terms; return the weights and document vectors.

    A term in `df` of N documents has IDF `ln((1 + N) / (1 + df)) + 1`. MLlib's estimators are not
    used because they break vocabulary ties nondeterministically and omit the `+ 1`.
    """
    candidates = word_counts(documents, index_terms).join(
        stop_words, "word", "left_anti"
    )
    terms = sorted(
        row.word for row in most_frequent(candidates, "word", vocab_size).collect()
    )

    counts_df = materialize(_term_counts(documents, terms))
    term_ids = F.array_append(
        F.unwrap_udt("counts")["indices"], _ALL_DOCUMENTS_SENTINEL
    )
    doc_freq = dict(
        value_counts(counts_df.select(F.explode(term_ids).alias("id")), "id").collect()
    )
    n_documents = doc_freq.pop(_ALL_DOCUMENTS_SENTINEL, 0)
    idf = (
        math.log((1 + n_documents) / (1 + doc_freq[i])) + 1 for i in range(len(terms))
    )
    weights = TermWeights(tuple(terms), tuple(idf))
    return weights, weights.weigh(counts_df)


def _term_counts(documents: DataFrame, terms: Sequence[str]) -> DataFrame:
    # MLlib rejects an empty vocabulary, so fall back to a placeholder term that never occurs.
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(terms) or [""], "tokens", "counts"
    )
    tokens = documents.withColumn("tokens", index_terms(F.col("text")))
    return vectorizer.transform(tokens).drop("text", "tokens")
