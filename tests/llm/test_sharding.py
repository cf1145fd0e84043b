"""Tests for sharding: exact shard sizes, uniform shuffling and row preservation."""

import zlib
from collections import Counter, defaultdict
from math import comb

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, rows, read_table_rows
from tidepress.llm.queries import document_shards
from tidepress.llm.sharding import (
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)


def assert_balanced_and_contiguous(assignments, num_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(assignments) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    ("sent", "received"),
    [
        ([5, 0, 9], [4, 4, 0, 6]),
        ([3], [1, 2]),
        ([], [0]),
        ([10**11] * 3, [15 * 10**10] * 2),
    ],
)
def test_communication_matrix_matches_row_and_column_totals(sent, received):
    matrix = sample_communication_matrix(sent, received, seed=1)
    assert (
        matrix.sum(axis=1).tolist() == sent and matrix.sum(axis=0).tolist() == received
    )
    assert (matrix >= 0).all()


def test_communication_matrix_cells_are_hypergeometric():
    sent, received = [3, 5, 4], [6, 2, 4]
    samples = np.array(
        [sample_communication_matrix(sent, received, seed) for seed in range(3000)]
    )
    for (i, j), _ in np.ndenumerate(samples[0]):
        for n in range(sent[i] + 1):
            expected_prob = (
                comb(received[j], n)
                * comb(12 - received[j], sent[i] - n)
                / comb(12, sent[i])
            )
            assert (samples[:, i, j] == n).mean() == pytest.approx(
                expected_prob, abs=0.035
            )


def test_assigns_slots_to_edge_case_and_duplicate_rows(spark, any_size):
    records = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 200_000]),
        *[(None, "copy")] * 45,
    ]
    sharded_df = shuffle_into_shards(
        with_conflicting_columns(documents(spark, records)), 4
    )
    assert_same_rows(rows(sharded_df["doc_id", "text"]), records)
    assert_balanced_and_contiguous(rows(sharded_df["shard", "slot"]), 4)
    assert_conflicting_columns_preserved(sharded_df)
    assert shuffle_into_shards(sharded_df, 2).columns == sharded_df.columns


@pytest.mark.parametrize("size", [0, 3])
def test_fewer_rows_than_shards(spark, size):
    sharded_df = shuffle_into_shards(spark.range(size), 7)
    assert sorted(rows(sharded_df["shard", "slot"])) == [
        (shard, 0) for shard in range(size)
    ]


def test_assignment_is_reproducible_and_independent_of_input_position(spark):
    ordered_df = spark.range(0, 20_000, 1, 5)
    first_run, same_seed, other_seed = (
        sorted(rows(shuffle_into_shards(ordered_df, 4, s))) for s in (1, 1, 2)
    )
    assert first_run == same_seed != other_seed
    cell_counts = Counter(
        (n // 2000, shard, slot // 1000) for n, shard, slot in first_run
    )
    # The 99.9% quantile of chi-squared with 171 degrees of freedom is 234.
    assert (
        len(cell_counts) == 200
        and sum((n - 100) ** 2 / 100 for n in cell_counts.values()) < 234
    )


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = get_physical_plan(shuffle_into_shards(spark.range(100), 4))
    assert (
        plan.count(") Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    )


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(shuffle_into_shards(spark.range(90), 3), str(tmp_path / "shards"))
    for shard in range(3):
        shard_df = spark.read.parquet(str(tmp_path / "shards" / f"shard={shard}"))
        assert rows(shard_df.select("slot")) == [(slot,) for slot in range(30)]


def test_document_shards_returns_size_and_checksum_per_document(spark, sample_dir):
    actual = rows(document_shards(spark, sample_dir))
    texts = {
        row[0]: row[1].encode() for row in read_table_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert_balanced_and_contiguous([row[4:6] for row in actual], 40)


def test_null_and_empty_text_have_same_size_and_checksum(spark, tmp_path):
    documents(spark, [None, ""]).write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        rows(document_shards(spark, str(tmp_path))["size", "text_crc32"])
        == [(16, 0)] * 2
    )
