"""Tests for partitioning, computing and aggregating a pass over count vectors."""

import numpy as np
import pyarrow as pa
import pytest

from tidepress.operators import lda, sparse
from tidepress.session import create_local_df


def test_lda_partition_count_is_multiple_of_core_count(spark, monkeypatch):
    num_cores = spark.sparkContext.defaultParallelism
    partition_counts = set()

    def record_partition_count(vectors, models, *_):
        partition_counts.add(vectors.rdd.getNumPartitions())
        return models

    monkeypatch.setattr(lda, "_next_models", record_partition_count)
    ids_df = spark.range(0, 100, 1, num_cores + 1)
    vectors_df = ids_df.selectExpr(
        "array(int(id % 4)) AS indices", "array(1D) AS values"
    )
    lda.fit_lda(vectors_df, dimensions=4, k=2, passes=1, seed=0)
    assert [n % num_cores for n in partition_counts] == [0]


def test_tiled_e_step_matches_reference_inference():
    rng = np.random.default_rng(0)
    indices = [rng.permutation(80)[:n] for n in (0, 1, 15, 16, 17, 0, 32, 70, 0)]
    values = [rng.integers(1, 9, len(term_ids)).astype(float) for term_ids in indices]
    topic_weights = rng.random((3, 80)) ** 4
    expected = np.zeros((3, 80))
    for term_ids, counts in zip(indices, values):
        gamma = np.ones(3)
        for _ in range(2_000):
            topic_counts = (
                np.exp(lda._digamma(gamma))[:, None] * topic_weights[:, term_ids]
            )
            topic_counts *= counts / topic_counts.sum(axis=0)
            gamma = 1 / 3 + topic_counts.sum(axis=1)
        expected[:, term_ids] += topic_counts
    tiles = sparse.Tiles(pa.array(indices), pa.array(values))
    _, weights, ratios = lda._run_e_step(tiles, topic_weights, 1 / 3, 1e-10)
    sums = [
        np.bincount(tiles.columns.ravel(), (ratios * weight).ravel(), 80)
        for weight in weights
    ]
    np.testing.assert_allclose(topic_weights * sums, expected, atol=1e-5)


@pytest.mark.parametrize("rows_per_batch", [7, 6_000])
def test_rebatch_bounds_block_size_regardless_of_input_batch_size(rows_per_batch):
    table = pa.table({"id": range(6_000), "indices": [list(range(100))] * 6_000})
    blocks = list(sparse.rebatch_by_cells(iter(table.to_batches(rows_per_batch))))
    assert pa.Table.from_batches(blocks) == table
    assert len(blocks) <= 4 and max(map(len, blocks)) <= 2_700


@pytest.mark.parametrize("partitions", [2, 34])
def test_tree_aggregate_merges_all_matrix_chunks(spark, partitions):
    matrix = np.arange(5 * 50_000.0).reshape(5, -1)

    def aggregate_partition(batches):
        return matrix * sum(map(len, batches))

    assert (
        sparse.tree_aggregate(spark.range(0, 100, 1, partitions), aggregate_partition)
        == 100 * matrix
    ).all()


def test_cooccurrence_counts_match_set_based_reference(spark, any_size):
    rng = np.random.default_rng(0)
    indices = [rng.permutation(50)[: n % 40].tolist() for n in range(600)]
    records = [(term_ids, [2.0] * len(term_ids)) for term_ids in indices]
    vectors_df = create_local_df(
        spark, "indices array<int>, values array<double>", records
    ).coalesce(2)
    groups = [rng.permutation(55)[:30].tolist() for _ in range(3)]
    docs = [*map(set, indices)]
    expected = [
        [[sum({a, b} <= doc for doc in docs) for b in group] for a in group]
        for group in groups
    ]
    assert sparse.count_cooccurrences(vectors_df, groups).tolist() == expected
    assert not sparse.count_cooccurrences(vectors_df.limit(0), groups).any()
    assert sparse.count_cooccurrences(vectors_df, [[], []]).tolist() == [[], []]


def test_e_step_chunks_large_block_without_changing_result(monkeypatch):
    rng = np.random.default_rng(0)
    indices = [rng.permutation(200)[: n % 150] for n in range(1_500)]
    tiles = sparse.Tiles(
        pa.array(indices), pa.array([1.0 + term_ids % 3 for term_ids in indices])
    )
    topic_weights = rng.random((8, 200), "float32") ** 4
    original_refine = lda._refine
    chunk_sizes = []

    def refine_spy(gamma, lengths, chunk_weights, *args):
        chunk_sizes.append(chunk_weights.nbytes)
        return original_refine(gamma, lengths, chunk_weights, *args)

    monkeypatch.setattr(lda, "_refine", refine_spy)
    chunked_result = lda._run_e_step(tiles, topic_weights, 1 / 8, 1e-3)
    assert max(chunk_sizes) < 1_100_000
    monkeypatch.setattr(lda, "_ODDS_PER_RUN", 1 << 30)
    for actual, expected in zip(
        chunked_result, lda._run_e_step(tiles, topic_weights, 1 / 8, 1e-3)
    ):
        np.testing.assert_allclose(actual, expected, rtol=1e-4)
