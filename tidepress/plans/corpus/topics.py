"""Topic modeling: dictionary building and latent Dirichlet allocation (LDA) on cleaned terms."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from math import log
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tidepress.operators.frequencies import most_frequent, value_counts
from tidepress.operators.lda import fit_lda, fit_ldas, with_topic_distribution
from tidepress.operators.ranking import top_n_per_group
from tidepress.operators.sparse import (
    explode_vectors,
    count_cooccurrences,
    count_vectors,
)
from tidepress.plans.corpus.lexicon import Lexicon
from tidepress.session import create_local_df, materialize, limit_arrow_batch_size
from tidepress.sources.database import Database

NUM_TOPICS = 5
NUM_PASSES = 15

_MIN_TOPIC_WORD_LENGTH = 3


def topic_tokens(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Tokenize documents for topic modeling, dropping words below the minimum length."""
    return lexicon.tokens(documents, _MIN_TOPIC_WORD_LENGTH)


def build_dictionary(
    tokens: DataFrame,
    n_documents: int,
    min_doc_freq: int = 3,
    max_doc_fraction: float = 0.5,
    size: int = 100_000,
) -> DataFrame:
    """Return `(term_id, term, doc_freq)` for up to `size` terms, filtered by document frequency."""
    doc_terms = tokens.select(F.explode(F.array_distinct("tokens")).alias("term"))
    candidates = value_counts(doc_terms, "term").filter(
        F.col("n").between(min_doc_freq, max_doc_fraction * n_documents)
    )
    term_id = F.row_number().over(Window.orderBy("term")) - 1
    return most_frequent(candidates, "term", size).select(
        term_id.alias("term_id"), "term", F.col("n").alias("doc_freq")
    )


@dataclass(frozen=True)
class EncodedCorpus:
    """A corpus as count `vectors`, with the `dictionary` built from it, sorted by term id."""

    dictionary: pa.Table
    vectors: DataFrame
    n_documents: int

    @classmethod
    def of(cls, documents: DataFrame, lexicon: Lexicon) -> "EncodedCorpus":
        """Clean and encode documents, scanning their text only once."""
        observation = Observation()
        tokens = topic_tokens(documents, lexicon).observe(
            observation, F.count("*").alias("documents")
        )
        with limit_arrow_batch_size(documents.sparkSession):
            tokens, n_documents = materialize(tokens), observation.get["documents"]
        dictionary = build_dictionary(tokens, n_documents).toArrow().sort_by("term_id")
        return cls(
            dictionary,
            count_vectors(tokens, dictionary["term"].to_pylist()),
            n_documents,
        )

    def bag_of_words(self) -> DataFrame:
        """Explode the count vectors into `(doc_id, term_id, n)` rows."""
        return explode_vectors(self.vectors, "doc_id", "n").withColumn(
            "n", F.col("n").cast("bigint")
        )


@dataclass(frozen=True)
class TopicModel:
    """An LDA model with `k` topics, numbered from 1.

    `table` is the dictionary plus a `topic_counts` column holding the term's pseudo-count in each
    topic. Storing both in one table keeps their term ids consistent.
    """

    table: DataFrame
    k: int

    @classmethod
    def fit(
        cls,
        corpus: EncodedCorpus,
        k: int = NUM_TOPICS,
        passes: int = NUM_PASSES,
        seed: int = 42,
    ) -> "TopicModel":
        """Fit `k` topics with both priors set to `1 / k`."""
        vocab_size = corpus.dictionary.num_rows
        with limit_arrow_batch_size(corpus.vectors.sparkSession):
            topics = fit_lda(
                corpus.vectors, dimensions=vocab_size, k=k, passes=passes, seed=seed
            )
        counts = pa.array(topics.T.tolist(), pa.list_(pa.float64()))
        table = corpus.dictionary.append_column("topic_counts", counts)
        return cls(corpus.vectors.sparkSession.createDataFrame(table), k)

    @classmethod
    def load(cls, db: Database) -> "TopicModel":
        """Load the most recently saved model."""
        table = db.read("topic_model")
        first_row = table.first()
        return cls(table, len(first_row.topic_counts) if first_row else NUM_TOPICS)

    def save(self, db: Database) -> "TopicModel":
        """Write the dictionary and topics to the `topic_model` table and return the saved model."""
        return TopicModel(db.replace("topic_model", self.table), self.k)

    def term_weights(self) -> DataFrame:
        """Return each term's probability in each topic as `(topic, term, weight)`."""
        counts = self.table.select(
            "term", F.posexplode("topic_counts").alias("place", "n")
        )
        weight = F.col("n") / F.sum("n").over(Window.partitionBy("place"))
        return counts.select(
            (F.col("place") + 1).alias("topic"), "term", weight.alias("weight")
        )

    def top_terms(self, n: int = 10) -> DataFrame:
        """Return each topic's top `n` terms by weight, also concatenated in `topic_line`."""
        ranked_terms = top_n_per_group(
            self.term_weights(), ["topic"], [F.desc("weight"), "term"], n
        )
        topic_window = (
            Window.partitionBy("topic")
            .orderBy("rk")
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        topic_line = F.array_join(F.collect_list("term").over(topic_window), ", ")
        return ranked_terms.select(
            "topic", "rk", "term", "weight", topic_line.alias("topic_line")
        )

    def encode(self, documents: DataFrame, lexicon: Lexicon) -> DataFrame:
        """Encode new documents as count vectors using the model's dictionary."""
        return count_vectors(topic_tokens(documents, lexicon), self._column("term"))

    def with_main_topic(self, vectors: DataFrame) -> DataFrame:
        """Add the topic distribution `shares` and the dominant `topic` (lowest number on ties)."""
        topics = np.reshape(self._column("topic_counts"), (-1, self.k)).T
        return with_topic_distribution(vectors, topics).withColumn(
            "topic", _main_topic()
        )

    def mix(self, vectors: DataFrame) -> DataFrame:
        """Return `(doc_id, topic, share, is_main)`. Documents with no terms get uniform shares."""
        # Use an outer explode: Spark adds a filter for an inner one, which would rerun inference.
        return (
            self.with_main_topic(vectors)
            .select(
                "doc_id", F.col("topic").alias("main"), F.posexplode_outer("shares")
            )
            .selectExpr(
                "doc_id",
                "pos + 1 AS topic",
                "col AS share",
                "pos + 1 = main AS is_main",
            )
        )

    def _column(self, name: str) -> list:
        return (
            self.table.select("term_id", name)
            .toArrow()
            .sort_by("term_id")[name]
            .to_pylist()
        )


def coherence_curve(
    corpus: EncodedCorpus, ks: Sequence[int] = range(2, 9), n: int = 10, seed: int = 42
) -> DataFrame:
    """Fit a model for each topic count in `ks` and return `(k, topic, terms, coherence, n_docs)`.

    Uses UMass coherence (Mimno et al., 2011): how often documents containing one of a topic's top
    `n` terms also contain the lower-ranked ones. Documents with no dictionary terms are excluded.
    """
    spark = corpus.vectors.sparkSession
    terms = corpus.dictionary["term"].to_pylist()
    schema = "k int, topic int, terms array<string>, coherence double, n_docs bigint"
    if not terms:
        return create_local_df(spark, schema)
    with limit_arrow_batch_size(spark):
        vectors = materialize(corpus.vectors).filter(F.size("indices") > 0)
        models = fit_ldas(
            vectors, dimensions=len(terms), ks=ks, passes=NUM_PASSES, seed=seed
        )
    top_term_ids, assignments = {}, vectors
    for k, topics in zip(ks, models):
        assignments = with_topic_distribution(assignments, topics).withColumn(
            f"{k}", _main_topic()
        )
        for topic, weights in enumerate(topics, 1):
            top_term_ids[k, topic] = np.argsort(-weights, kind="stable")[:n].tolist()
    doc_counts_df = value_counts(
        assignments.unpivot([], [*map(str, ks)], "k", "topic"), "k", "topic"
    )
    doc_counts = {
        (int(k), topic): n_docs for k, topic, n_docs in doc_counts_df.collect()
    }

    def build_topic_row(key: tuple[int, int], cooccurrence: np.ndarray) -> tuple:
        pairs = combinations(range(len(cooccurrence)), 2)
        scores = [log((cooccurrence[i, j] + 1) / cooccurrence[i, i]) for i, j in pairs]
        topic_terms = [terms[term_id] for term_id in top_term_ids[key]]
        return (
            *key,
            topic_terms,
            fmean(scores) if scores else None,
            doc_counts.get(key, 0),
        )

    cooccurrence_matrices = count_cooccurrences(vectors, list(top_term_ids.values()))
    return create_local_df(
        spark, schema, map(build_topic_row, top_term_ids, cooccurrence_matrices)
    )


def _main_topic() -> Column:
    return F.array_position("shares", F.array_max("shares")).cast("int")
