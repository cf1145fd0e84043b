"""Euclidean k-means on sparse vectors, fitting multiple restarts and values of k at once.

MLlib fits one model at a time, so ten restarts for each of eight values of k scan the data hundreds
of times. Here all models share each pass, so the slowest to converge sets the number of scans.
Tasks densify their vectors block by block, which works well up to a few thousand dimensions.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepress.operators.sparse import Block, tree_aggregate
from tidepress.session import cached

_ZERO_DISTANCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Clustering:
    """A fitted model: cluster centres (one per row), cluster sizes and sum of squared errors."""

    centres: np.ndarray
    sizes: np.ndarray
    cost: float


def fit_kmeans(
    vectors: DataFrame,
    *,
    key: str,
    dimensions: int,
    ks: Sequence[int],
    starts: int = 10,
    seed: int = 42,
    max_iterations: int = 300,
    tolerance: float = 1e-7,
) -> dict[int, Clustering]:
    """Return the lowest-cost model for each k over `starts` runs of Lloyd's algorithm.

    A run converges when the sum of its squared centre shifts is at most `tolerance`. A model has
    fewer than k centres if there are fewer than k distinct vectors; empty input gives no models.
    k-means++ initialization samples by the unique column `key`, so partitioning doesn't affect it.
    """
    point_hash = F.xxhash64(key, F.lit(seed)).alias("ticket")
    with cached(vectors.select("indices", "values", point_hash)) as points:
        inits = _init_centres(points, dimensions, starts, max(ks))
        if not len(inits[0]):
            return {}
        # The first k centres of a larger k-means++ sample are a valid k-means++ sample for k.
        runs = _run_lloyd(
            points, [init[:k] for k in ks for init in inits], max_iterations, tolerance
        )
    return {
        k: min(runs[i * starts : (i + 1) * starts], key=lambda run: round(run.cost, 6))
        for i, k in enumerate(ks)
    }


def with_nearest_centre(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the nearest centre's index as `cluster` and its `distance`. The lowest index wins ties."""

    @F.arrow_udf("cluster int, distance double")
    def find_nearest_centre(indices: pa.Array, values: pa.Array) -> pa.Array:
        block = Block(indices, values)
        # Row-wise sums give bit-identical results for equal vectors; a matrix product may not.
        sq_dists = np.array(
            [
                block.row_sums(
                    block.values * (block.values - 2 * centre[block.columns])
                )
                + centre @ centre
                for centre in centres
            ]
        )
        fields = [
            sq_dists.argmin(axis=0).astype("int32"),
            np.sqrt(sq_dists.min(axis=0).clip(0)),
        ]
        return pa.StructArray.from_arrays(fields, ["cluster", "distance"])

    return vectors.withColumn(
        "_nearest", find_nearest_centre("indices", "values")
    ).select(*vectors.columns, "_nearest.*")


def _init_centres(
    points: DataFrame, dimensions: int, starts: int, max_k: int
) -> list[np.ndarray]:
    """Choose up to `max_k` initial centres per restart with k-means++, one pass per centre."""
    models = [np.empty((0, dimensions))] * starts
    for _ in range(max_k):
        models = [
            np.vstack([centres, sample[1:]]) if np.isfinite(sample[0]) else centres
            for centres, sample in zip(models, _sample_next_centres(points, models))
        ]
    return models


def _sample_next_centres(points: DataFrame, models: list[np.ndarray]) -> np.ndarray:
    """Sample one vector per restart, weighted by squared distance to its nearest existing centre.

    Each vector gets an exponentially distributed score with its weight as the rate; the lowest is
    selected. Each result row holds that score (infinite if no candidate remains), then the vector.
    """
    dimensions = models[0].shape[1]

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        samples = np.full((len(models), 1 + dimensions), np.inf)
        for batch in batches:
            block = Block(batch["indices"], batch["values"])
            dense = block.dense(dimensions)
            sq_norms = block.row_sums(np.square(block.values))
            for restart, partial_dists in enumerate(
                _partial_squared_distances(dense, models)
            ):
                rates = (
                    sq_norms + partial_dists.min(axis=0)
                    if len(partial_dists)
                    else np.ones(len(block))
                )
                variates = _exponential_from_hashes(
                    batch["ticket"].to_numpy(), draw=(restart, len(partial_dists))
                )
                scores = np.full(len(block), np.inf)
                np.divide(
                    variates, rates, out=scores, where=rates > _ZERO_DISTANCE_TOLERANCE
                )
                if scores.min() < samples[restart, 0]:
                    samples[restart] = np.append(scores.min(), dense[scores.argmin()])
        return samples

    def merge_samples(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(left[:, :1] <= right[:, :1], left, right)

    return tree_aggregate(points, sample_partition, merge_samples)


def _run_lloyd(
    points: DataFrame,
    initial_centres: list[np.ndarray],
    max_iterations: int,
    tolerance: float,
) -> list[Clustering]:
    """Run Lloyd's algorithm from all initializations in shared passes, skipping converged runs."""
    runs: dict[int, Clustering] = {}
    active = dict(enumerate(initial_centres))
    for _ in range(max_iterations):
        runs.update(zip(active, _update_centres(points, list(active.values()))))
        active = {
            run_id: runs[run_id].centres
            for run_id, prev_centres in active.items()
            if np.square(runs[run_id].centres - prev_centres).sum() > tolerance
        }
        if not active:
            break
    return list(runs.values())


def _update_centres(points: DataFrame, models: list[np.ndarray]) -> list[Clustering]:
    """Update each model's centres to the cluster means. Empty clusters keep their centres."""
    n_clusters, dimensions = np.vstack(models).shape
    model_offsets = np.append(0, _model_split_indices(models))

    def compute_cluster_stats(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        """Return the size, sum of squared norms and vector sum for each cluster of every model."""
        stats = np.zeros((n_clusters, 2 + dimensions))
        for batch in batches:
            block = Block(batch["indices"], batch["values"])
            dense = block.dense(dimensions)
            membership = np.zeros((n_clusters, len(block)))
            for offset, partial_dists in zip(
                model_offsets, _partial_squared_distances(dense, models)
            ):
                membership[
                    offset + partial_dists.argmin(axis=0), np.arange(len(block))
                ] = 1
            stats[:, 0] += membership.sum(axis=1)
            stats[:, 1] += membership @ block.row_sums(np.square(block.values))
            stats[:, 2:] += membership @ dense
        return stats

    updated = []
    for prev_centres, stats in zip(
        models,
        np.vsplit(
            tree_aggregate(points, compute_cluster_stats), _model_split_indices(models)
        ),
    ):
        sizes = stats[:, :1]
        sq_norm_sums = stats[:, 1]
        vector_sums = stats[:, 2:]
        centres = np.divide(
            vector_sums, sizes, out=prev_centres.copy(), where=sizes > 0
        )
        cost = max(float(sq_norm_sums.sum() - (vector_sums * centres).sum()), 0.0)
        updated.append(Clustering(centres, sizes.ravel().astype("int64"), cost))
    return updated


def _partial_squared_distances(
    dense: np.ndarray, models: list[np.ndarray]
) -> list[np.ndarray]:
    """Return, per model, the squared centre-to-vector distances minus the vectors' squared norms."""
    centres = np.vstack(models)
    sq_norms = np.einsum("ij,ij->i", centres, centres)
    return np.vsplit(
        sq_norms[:, None] - 2 * (centres @ dense.T), _model_split_indices(models)
    )


def _model_split_indices(models: list[np.ndarray]) -> np.ndarray:
    return np.cumsum([len(centres) for centres in models])[:-1]


def _exponential_from_hashes(hashes: np.ndarray, draw: tuple[int, ...]) -> np.ndarray:
    """Map each hash to a standard exponential variate, using `draw` as the random seed."""
    odd_factor = np.random.default_rng(draw).integers(
        2**64, dtype="uint64"
    ) | np.uint64(1)
    return -np.log((hashes.astype("uint64") * odd_factor + 0.5) / 2.0**64)
