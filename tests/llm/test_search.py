"""Tests for top-k search against a brute-force reference."""

import numpy as np
import pytest

from tests.llm.corpus import assert_matches_sql, with_conflicting_columns
from tests.support import assert_same_rows, rows
from tidepress.llm.duckdb_sql import NEAREST_EMBEDDINGS
from tidepress.llm.queries import nearest_embeddings
from tidepress.llm.search import ImpactIndex, top_inner_products
from tidepress.session import create_local_df


def vectors(spark, records):
    return with_conflicting_columns(
        create_local_df(spark, "vec_id bigint, vector array<bigint>", records)
    )


def reference_top_k(queries, items, k):
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, v)), item_id)
            for item_id, v in items
            if item_id != query_id
        ]
        results += [
            (query_id, rank, item_id, -score)
            for rank, (score, item_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return results


def test_nearest_embeddings_matches_sql(spark, sample_dir):
    assert_matches_sql(
        nearest_embeddings(spark, sample_dir), sample_dir, NEAREST_EMBEDDINGS
    )


@pytest.mark.parametrize("largest", [1, 200, 3 * 10**8])
def test_top_k_is_exact_with_many_small_blocks(spark, largest):
    embeddings = np.random.default_rng(0).integers(-largest, largest + 1, (700, 12))
    embeddings[::3] = embeddings[0]
    items = list(enumerate(embeddings.tolist()))
    result_df = top_inner_products(
        vectors(spark, items[:150]), vectors(spark, items), 4, 12 * 100
    )
    assert_same_rows(rows(result_df), reference_top_k(items[:150], items, 4))


def test_handles_edge_case_rows_and_empty_inputs(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, []),
        (3, [0, 0, 0]),
        (4, [-5]),
        (4, [-5]),
        (5, [1, 1]),
        (5, [2, 9]),
    ]
    df = vectors(
        spark, [*valid_rows, (None, [9]), (6, None), (7, [1, None]), (8, [2**62])]
    )
    for k in (1, 6, 20):
        assert_same_rows(
            rows(top_inner_products(df, df, k)),
            reference_top_k(valid_rows, valid_rows, k),
        )
    empty_df = vectors(spark, [])
    assert rows(top_inner_products(empty_df, df, 2)) == []
    assert rows(top_inner_products(df, empty_df, 2)) == []


def test_excludes_non_finite_vectors(spark, tmp_path):
    invalid_vectors = [
        [float("nan")],
        [float("inf")],
        [-float("inf")],
        [None],
        None,
        [3e38],
    ]
    records = [
        (0, [0.5]),
        (1, [-0.001]),
        *((50 * n, vector) for n, vector in enumerate(invalid_vectors, 1)),
    ]
    df = create_local_df(spark, "vec_id bigint, embedding array<float>", records)
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert rows(nearest_embeddings(spark, str(tmp_path))) == [(0, 1, 1, -128)]


def test_early_termination_skips_low_impact_postings():
    rng = np.random.default_rng(1)
    items = np.repeat(rng.normal(0, 30, (300, 64)), 8, axis=0) + rng.normal(
        0, 2, (2400, 64)
    )
    items = items.astype(np.int64)
    ids = np.arange(2400)
    index = ImpactIndex(ids, items)
    query_ids, neighbor_ids, _ = np.concatenate(
        list(index.search(ids[:50], items[:50], 5)), axis=1
    )
    assert len(neighbor_ids) == 250 and (neighbor_ids // 8 == query_ids // 8).all()
    assert index.postings_read < 0.4 * 50 * np.count_nonzero(items)
