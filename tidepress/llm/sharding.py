"""Uniformly permute rows into exact-size shards with a single Spark shuffle of the data.

Under a random permutation, the matrix of row counts sent from each partition to each shard
follows a multivariate hypergeometric distribution (Gustedt 2008, "Efficient sampling of random
permutations"). This matrix is sampled first. Each input partition then permutes its rows and
splits them according to its matrix row, and each receiver permutes the rows it receives.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepress.llm.frames import count_blocks, constant_table, pack_row, unpack_row
from tidepress.session import materialize, get_rows_per_task

# monotonically_increasing_id stores the row number within the partition in its low 33 bits.
_PARTITION_ROW_MASK = (1 << 33) - 1


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, max_blocks: int = 2_048
) -> DataFrame:
    """Permute rows uniformly, adding a 0-based `shard` and a gapless 0-based `slot` within it.

    Shard sizes differ by at most one row. Values are never inspected, so nulls and long texts pass
    through and each duplicate row gets its own slot. Empty input gives empty output, and existing
    `shard` or `slot` columns are replaced. The order is deterministic for a given seed and input
    partitions.

    Large shards are split across tasks, each filling its own slot range. To bound the matrix size,
    there are at most `max_blocks` sender tasks and as many receiver tasks (or one per shard).
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    spark = df.sparkSession
    # Materialize so that the partition counts stay valid if a task is retried.
    permuted = materialize(
        pack_row(df.coalesce(max_blocks))
        .withColumn("draw", F.xxhash64(F.lit(seed), F.monotonically_increasing_id()))
        .sortWithinPartitions("draw")
        .withColumn("sender", F.spark_partition_id())
        .withColumn(
            "rank", F.monotonically_increasing_id().bitwiseAND(_PARTITION_ROW_MASK)
        )
        .drop("draw")
    )
    counts = dict(sorted(permuted.groupBy("sender").count().collect()))
    receivers = _plan_receivers(
        sum(counts.values()), num_shards, get_rows_per_task(spark), max_blocks
    )
    shard_ids, first_slots, sizes = zip(*receivers)
    matrix = sample_communication_matrix(list(counts.values()), sizes, seed)

    split_points = constant_table(
        spark,
        "sender int, cuts array<bigint>",
        zip(counts, matrix.cumsum(axis=1).tolist()),
    )
    receiver_lookup = constant_table(
        spark,
        "receiver int, shard int, first_slot bigint",
        zip(range(len(receivers)), shard_ids, first_slots),
    )
    routed = _with_receiver(
        permuted.join(F.broadcast(split_points), "sender"), len(receivers)
    )
    receiver_window = Window.partitionBy("receiver").orderBy("draw", "sender", "rank")
    shuffled = (
        routed.drop("cuts")
        .repartitionById(len(receivers), "receiver")
        .withColumn("draw", F.xxhash64(F.lit(seed), "sender", "rank"))
        .withColumn("place", F.row_number().over(receiver_window) - 1)
        .join(F.broadcast(receiver_lookup), "receiver")
    )
    return unpack_row(
        shuffled, shard=F.col("shard"), slot=F.col("first_slot") + F.col("place")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `shuffle_into_shards` to a new directory, partitioned by shard.

    Each Parquet file contains a sorted range of slots.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_communication_matrix(sender_sizes, receiver_sizes, seed: int) -> np.ndarray:
    """Sample the sender-to-receiver row counts of a uniformly random permutation.

    Rows sum to `sender_sizes` and columns to `receiver_sizes`. The senders are repeatedly bisected,
    and at each split the first half samples its rows from the receivers without replacement.
    """
    # Unlike the newer Generator, RandomState supports populations of a billion or more.
    rng = np.random.RandomState(seed % 2**32)
    padded = np.zeros(1 << max(len(sender_sizes) - 1, 0).bit_length(), np.int64)
    padded[: len(sender_sizes)] = sender_sizes
    matrix = np.array([receiver_sizes], np.int64)
    while len(matrix) < len(padded):
        num_draws = padded.reshape(len(matrix), 2, -1)[:, 0].sum(axis=1)
        remaining = matrix.sum(axis=1)
        first_half = np.zeros_like(matrix)
        for receiver, capacity in enumerate(matrix.T):
            remaining -= capacity
            if len(active := np.flatnonzero(num_draws)):
                sampled = rng.hypergeometric(
                    capacity[active], remaining[active], num_draws[active]
                )
                first_half[active, receiver] = sampled
                num_draws[active] -= sampled
        matrix = np.stack([first_half, matrix - first_half], axis=1).reshape(
            -1, len(receiver_sizes)
        )
    return matrix[: len(sender_sizes)]


def _plan_receivers(
    num_rows: int, num_shards: int, task_rows: int, max_blocks: int
) -> list[tuple]:
    """Return `(shard, first slot, row count)` for each receiver task."""
    splits = min(
        count_blocks(num_rows, num_shards * task_rows), max(1, max_blocks // num_shards)
    )
    receivers = []
    for shard in range(num_shards):
        shard_size = num_rows // num_shards + (shard < num_rows % num_shards)
        bounds = [shard_size * split // splits for split in range(splits + 1)]
        receivers += [
            (shard, start, stop - start) for start, stop in zip(bounds, bounds[1:])
        ]
    return receivers


def _with_receiver(df: DataFrame, num_receivers: int) -> DataFrame:
    """Add `receiver`, the number of split points in `cuts` at or below `rank`, by binary search."""
    df = df.withColumn("receiver", F.lit(0))
    for bit in reversed(range((num_receivers - 1).bit_length())):
        candidate = F.col("receiver") + (1 << bit)
        can_advance = F.get("cuts", candidate - 1) <= F.col("rank")
        df = df.withColumn(
            "receiver", F.when(can_advance, candidate).otherwise(F.col("receiver"))
        )
    return df
