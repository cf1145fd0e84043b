"""Latent Dirichlet allocation by variational Bayes (Blei, Ng and Jordan, 2003) on count vectors.

A model is a matrix of pseudo-counts with one row per topic and one column per term. Both priors
are 1 / k for k topics. In each pass, tasks distribute every term count across the topics, and
these expected counts are summed to produce the next model.

MLlib's LDA infers one document at a time, each randomly initialized. Batched inference with uniform
initialization takes a third of the time, and the result does not depend on the partitioning.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepress.operators.sparse import (
    Tiles,
    balanced_slices,
    tree_aggregate,
    list_slices,
    rebatch_by_cells,
)
from tidepress.session import cached

_START_PASSES = 7
# Larger blocks are slightly faster but use more memory, which only pays off with several models.
_CELLS_PER_MODEL, _MOST_CELLS = 100_000, 300_000
# Small enough for a chunk's term weights to stay in the CPU cache between iterations.
_ODDS_PER_RUN = 1 << 18
# A document's topic mix is refined in rounds until every proportion's change is within tolerance.
_STEPS_PER_ROUND = 6
_TOLERANCE_IN_START = 0.05
_TOLERANCE_IN_FIT = 1e-3
_TOLERANCE_IN_RESULT = 1e-7


def fit_lda(
    vectors: DataFrame, *, dimensions: int, k: int, passes: int, seed: int
) -> np.ndarray:
    """Fit `k` topics with `passes` passes over the data and return the topic-term pseudo-counts."""
    return fit_ldas(vectors, dimensions=dimensions, ks=[k], passes=passes, seed=seed)[0]


def fit_ldas(
    vectors: DataFrame, *, dimensions: int, ks: Sequence[int], passes: int, seed: int
) -> list[np.ndarray]:
    """Fit one model for each topic count in `ks`, sharing the passes over the data.

    Random initialization often reaches a local optimum that merges two true topics and splits
    another. Models are therefore warm-started by roughly fitting 2k topics and merging the closest.
    """
    if not dimensions:
        return [np.zeros((k, 0)) for k in ks]
    models = [
        np.random.default_rng(seed).gamma(100.0, size=(2 * k, dimensions)) for k in ks
    ]
    priors = [1 / k for k in ks]
    with cached(_repartition_by_cores(vectors.select("indices", "values"))) as counts:
        # Populate the cache now. `tree_aggregate` would do so via `.rdd`, whose tasks don't inherit
        # the session config, so upstream Python UDFs would ignore its batch size limit.
        counts.count()
        for _ in range(_START_PASSES):
            models = _next_models(counts, models, priors, _TOLERANCE_IN_START)
        for i, k in enumerate(ks):
            while len(models[i]) > k:
                models[i] = _merge_closest_topics(models[i])
        for _ in range(passes):
            models = _next_models(counts, models, priors, _TOLERANCE_IN_FIT)
    return models


def with_topic_distribution(vectors: DataFrame, topics: np.ndarray) -> DataFrame:
    """Add each vector's topic distribution as `shares`. It is uniform for empty vectors."""
    term_weights = _relative_term_weights(topics).astype("float64")
    k = len(topics)

    @F.arrow_udf("array<double>")
    def infer_topics(indices: pa.Array, values: pa.Array) -> pa.Array:
        mixes = np.empty((len(indices), k))
        for chunk in list_slices(indices):
            tiles = Tiles(indices[chunk], values[chunk])
            mixes[chunk] = _run_e_step(
                tiles, term_weights, 1 / k, _TOLERANCE_IN_RESULT
            )[0].T
        proportions = mixes / mixes.sum(axis=1, keepdims=True)
        return pa.array(proportions.tolist(), pa.list_(pa.float64()))

    return vectors.withColumn("shares", infer_topics("indices", "values"))


def _repartition_by_cores(vectors: DataFrame) -> DataFrame:
    """Repartition evenly to a multiple of the core count, as each pass waits for its last task."""
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    return vectors.repartition(
        cores * max(1, round(vectors.rdd.getNumPartitions() / cores))
    )


def _next_models(
    vectors: DataFrame, models: list[np.ndarray], priors: list[float], tolerance: float
) -> list[np.ndarray]:
    """Run one EM pass and return each model's prior plus its expected topic-term counts."""
    model_weights = [_relative_term_weights(topics) for topics in models]
    split_indices = np.cumsum([*map(len, models)])

    def sum_expected_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros((split_indices[-1], model_weights[0].shape[1]))
        for batch in batches:
            tiles = Tiles(batch["indices"], batch["values"])
            for model_totals, term_weights, prior in zip(
                np.split(totals, split_indices), model_weights, priors
            ):
                _, weights, ratios = _run_e_step(tiles, term_weights, prior, tolerance)
                for topic_totals, weight in zip(model_totals, weights):
                    np.add.at(
                        topic_totals, tiles.columns.ravel(), (ratios * weight).ravel()
                    )
        for model_totals, term_weights in zip(
            np.split(totals, split_indices), model_weights
        ):
            model_totals *= term_weights
        return totals

    batch_cells = min(_CELLS_PER_MODEL * len(models), _MOST_CELLS)
    totals = tree_aggregate(
        vectors,
        sum_expected_counts,
        blocks=lambda batches: rebatch_by_cells(batches, batch_cells),
    )
    return [
        prior + model_totals
        for prior, model_totals in zip(priors, np.split(totals, split_indices))
    ]


def _run_e_step(
    tiles: Tiles, term_weights: np.ndarray, prior: float, tolerance: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return topic pseudo-counts per document, topic weights per tile and count ratios per cell.

    A topic's expected count in a cell is its weight times the cell's ratio times the term weight.
    Converged documents are no longer updated, so their results don't depend on others in the block.
    """
    k, dtype = len(term_weights), term_weights.dtype
    mixes = np.ones((k, len(tiles.per_vector)), dtype)
    active_docs = np.flatnonzero(tiles.per_vector)
    active_tiles = np.arange(tiles.per_vector.sum())
    weights = np.empty((k, len(active_tiles)), dtype)
    ratios = np.empty(tiles.values.shape, dtype)
    columns = tiles.columns
    counts = tiles.values.astype(dtype)
    tiles_per_chunk = max(1, _ODDS_PER_RUN // (k * len(columns)))
    while len(active_docs):
        lengths = tiles.per_vector[active_docs]
        is_active = np.empty(len(active_docs), bool)
        offsets = np.append(0, lengths.cumsum())
        for chunk in balanced_slices(offsets, tiles_per_chunk):
            tile_slice = slice(offsets[chunk.start], offsets[chunk.stop])
            cell_weights = term_weights.take(columns[:, tile_slice], axis=1)
            mix = mixes.take(active_docs[chunk], axis=1)
            prev_mix, mix, weight, ratio = _refine(
                mix, lengths[chunk], cell_weights, counts[:, tile_slice], prior
            )
            tile_ids = (
                tile_slice
                if len(active_tiles) == weights.shape[1]
                else active_tiles[tile_slice]
            )
            mixes[:, active_docs[chunk]], weights[:, tile_ids], ratios[:, tile_ids] = (
                mix,
                weight,
                ratio,
            )
            is_active[chunk] = np.abs(mix - prev_mix).max(axis=0) > tolerance * mix.sum(
                axis=0
            )
        active_docs = active_docs[is_active]
        remaining = np.flatnonzero(is_active.repeat(lengths))
        active_tiles = active_tiles[remaining]
        columns = columns.take(remaining, axis=1)
        counts = counts.take(remaining, axis=1)
    return mixes, weights.astype("float64"), ratios.astype("float64")


def _refine(
    mix: np.ndarray,
    lengths: np.ndarray,
    odds: np.ndarray,
    counts: np.ndarray,
    prior: float,
) -> tuple[np.ndarray, ...]:
    """Run one round of updates. Return the last two mixes and the final weights and ratios."""
    doc_offsets = lengths.cumsum() - lengths
    tile_to_doc = np.repeat(np.arange(len(lengths)), lengths)
    counts = np.ascontiguousarray(counts)
    for _ in range(_STEPS_PER_ROUND):
        doc_weights = np.exp(_digamma(mix))
        weight = doc_weights.take(tile_to_doc, axis=1)
        ratio = np.einsum("kct,kt->ct", odds, weight)
        np.divide(counts, ratio, out=ratio)
        sums = np.add.reduceat(
            np.einsum("kct,ct->kt", odds, ratio), doc_offsets, axis=1
        )
        prev_mix, mix = mix, prior + doc_weights * sums
    return prev_mix, mix, weight, ratio


def _merge_closest_topics(topics: np.ndarray) -> np.ndarray:
    """Merge the two topics that are closest by Ward's criterion on Hellinger distances."""
    sizes = topics.sum(axis=1, keepdims=True)
    sqrt_probs = np.sqrt(topics / sizes)
    merge_costs = (1 - sqrt_probs @ sqrt_probs.T) / (1 / sizes + 1 / sizes.T)
    np.fill_diagonal(merge_costs, np.inf)
    pair = list(np.unravel_index(merge_costs.argmin(), merge_costs.shape))
    return np.vstack([np.delete(topics, pair, axis=0), topics[pair].sum(axis=0)])


def _relative_term_weights(topics: np.ndarray) -> np.ndarray:
    """Return topic-term weights, scaled so that each term's maximum across topics is 1."""
    if not topics.size:
        return topics
    expected_log = _digamma(topics) - _digamma(topics.sum(axis=1, keepdims=True))
    return np.exp(expected_log - expected_log.max(axis=0)).astype("float32")


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma to about six decimal places using its asymptotic series at `x + 4`."""
    inverse = 1 / (x + 4)
    inverse_sq = inverse * inverse
    series = -np.log(inverse) - inverse / 2 - inverse_sq * (1 / 12 - inverse_sq / 120)
    return series - sum(1 / (x + step) for step in range(4))
