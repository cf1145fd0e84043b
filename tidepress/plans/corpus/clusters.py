"""Cluster documents by vocabulary using k-means on TF-IDF vectors."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepress.operators.frequencies import sum_counts, value_counts
from tidepress.operators.kmeans import fit_kmeans, with_nearest_centre
from tidepress.plans.corpus.tfidf import TermWeights
from tidepress.session import create_local_df
from tidepress.sources.database import Database

NUM_CLUSTERS = 5


@dataclass(frozen=True)
class ClusterModel:
    """Term weights and one centroid per cluster. Cluster ids start at 0."""

    weights: TermWeights
    centroids: np.ndarray

    @classmethod
    def fit(
        cls,
        weights: TermWeights,
        vectors: DataFrame,
        k: int = NUM_CLUSTERS,
        starts: int = 10,
        seed: int = 42,
    ) -> "ClusterModel":
        """Return the best of `starts` k-means runs on `vectors`, which `weights` produced."""
        vocab_size = len(weights.terms)
        models = fit_kmeans(
            vectors,
            key="doc_id",
            dimensions=vocab_size,
            ks=[k],
            starts=starts,
            seed=seed,
        )
        return cls(weights, models[k].centres if models else np.zeros((1, vocab_size)))

    @classmethod
    def load(cls, db: Database) -> "ClusterModel":
        """Load the most recently saved model. Its table has one row per vocabulary term."""
        rows = sorted(db.read("cluster_model").collect())
        weights = TermWeights(
            tuple(row.term for row in rows), tuple(row.idf for row in rows)
        )
        centroids = (
            np.array([row.centroids for row in rows]).T if rows else np.zeros((1, 0))
        )
        return cls(weights, centroids)

    def save(self, db: Database) -> None:
        """Write the vocabulary, weights and centroids to the `cluster_model` table."""
        rows = zip(self.weights.terms, self.weights.idf, self.centroids.T.tolist())
        schema = "term string, idf double, centroids array<double>"
        db.replace("cluster_model", create_local_df(db.spark, schema, rows).coalesce(1))

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Add each vector's nearest `cluster` and its `distance`."""
        return with_nearest_centre(vectors, self.centroids)

    def top_terms(self, assignments: DataFrame, n: int = 10) -> DataFrame:
        """Return each cluster's size and the `n` highest-weighted terms in its mean vector."""
        return self.weights.top_terms(assignments, "cluster", n, pad=True)

    def score(self, documents: DataFrame) -> DataFrame:
        """Score documents as `(doc_id, n_terms, cluster, distance)`; empty without a vocabulary."""
        return (
            self.assign(self.weights.vectors(documents))
            .select("doc_id", F.size("indices").alias("n_terms"), "cluster", "distance")
            .filter(F.lit(bool(self.weights.terms)))
        )


def cluster_sizes(assignments: DataFrame) -> DataFrame:
    """Count the documents in each cluster."""
    return value_counts(assignments, "cluster").orderBy("cluster")


def cost_curve(
    weights: TermWeights,
    vectors: DataFrame,
    max_k: int = 8,
    starts: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Return `(k, cost, sizes)` for k from 1 to `max_k`, capped at the distinct vector count."""
    models = fit_kmeans(
        vectors,
        key="doc_id",
        dimensions=len(weights.terms),
        ks=range(1, max_k + 1),
        starts=starts,
        seed=seed,
    )
    rows = [
        (k, model.cost, sorted(model.sizes[model.sizes > 0].tolist(), reverse=True))
        for k, model in models.items()
        if len(model.centres) == k
    ]
    return create_local_df(
        vectors.sparkSession, "k int, cost double, sizes array<bigint>", rows
    )


def topic_cluster_crosstab(
    doc_topics: DataFrame, doc_clusters: DataFrame, n_topics: int, n_clusters: int
) -> DataFrame:
    """Return the document count `n` per dominant `topic` and `cluster`, including zero counts."""
    joined = doc_topics.select("doc_id", "topic").join(
        doc_clusters.select("doc_id", "cluster"), "doc_id"
    )
    zero_rows = [
        (topic + 1, cluster, 0)
        for topic in range(n_topics)
        for cluster in range(n_clusters)
    ]
    zero_counts = create_local_df(
        joined.sparkSession, "topic int, cluster int, n bigint", zero_rows
    )
    counts = zero_counts.union(joined.select("topic", "cluster", F.lit(1)))
    return sum_counts(counts, "topic", "cluster").orderBy("topic", "cluster")
