"""Ranking and deduplication within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepress.operators.joins import broadcast_if_small
from tidepress.operators.skew import find_hot_keys, key_hash
from tidepress.session import materialize, get_rows_per_task

Order = Sequence[Column | str]

# Up to this rank, Spark applies the window group limit both before and after the shuffle.
_GROUP_LIMIT_THRESHOLD = 1_000
# Above this many large groups, ranking the small groups separately is no longer worthwhile.
_MOST_LISTED_GROUPS = 1_000


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Return the first `n` rows per group with a 1-based rank `rk`. Null keys form a group.

    Each task emits at most `n` rows per group, so no task receives all rows of a hot group.
    """
    rank_fn = _rank_by_window if n <= _GROUP_LIMIT_THRESHOLD else rank_within
    return rank_fn(df, by, order).filter(F.col("rk") <= n)


def first_per_group(df: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group according to `order`."""
    return top_n_per_group(df, by, order, 1).drop("rk")


def flag_duplicates(
    df: DataFrame, by: Sequence[str], order: Order, row_id: str
) -> DataFrame:
    """Add `is_duplicate`, true for the rows that `first_per_group` drops, using one shuffle.

    A window ranks each group in a single task, so hot groups skip the shuffle and are compared with
    their first row through a broadcast join. There are at most a few thousand hot groups.
    """
    hot_hashes = list(find_hot_keys(df, by))
    is_hot = key_hash(by).isin(hot_hashes)
    ranked = _rank_by_window(df.filter(~is_hot), by, order)
    flagged = ranked.select(*df.columns, (F.col("rk") > 1).alias("is_duplicate"))
    if not hot_hashes:
        return flagged
    hot_rows = df.filter(is_hot)
    first_ids = first_per_group(hot_rows, by, order).select(
        row_id, F.lit(True).alias("_is_first")
    )
    hot_flagged = hot_rows.join(F.broadcast(first_ids), row_id, "left")
    return flagged.union(hot_flagged.select(*df.columns, F.isnull("_is_first")))


def duplicate_ids(
    df: DataFrame, by: Sequence[str], order: Order, row_id: str
) -> DataFrame:
    """Return the `row_id` of every row that `first_per_group` drops."""
    return flag_duplicates(df, by, order, row_id).filter("is_duplicate").select(row_id)


def ranked_top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the first `k` rows of the whole table with a 1-based rank in a leading `rk` column."""
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(rank.alias("rk"), "*")


def rank_within(
    df: DataFrame, by: Sequence[str], order: Order, dtype: str = "int"
) -> DataFrame:
    """Add `rk`, the 1-based row number within each group.

    Group sizes are computed first. Groups that fit in a task are ranked in one shuffle, and larger
    ones across tasks. End `order` with a unique column so that ties can also be split across tasks.
    """
    group_sizes = df.groupBy(key_hash(by).alias("_key")).count()
    large_groups = group_sizes.filter(
        F.col("count") > get_rows_per_task(df.sparkSession)
    )
    large_keys = [key for key, _ in large_groups.take(_MOST_LISTED_GROUPS + 1)]
    if len(large_keys) > _MOST_LISTED_GROUPS:
        return _rank_by_global_sort(df, by, order, dtype)
    is_large = key_hash(by).isin(large_keys)
    ranked = _rank_by_window(df.filter(~is_large), by, order).withColumn(
        "rk", F.col("rk").cast(dtype)
    )
    if not large_keys:
        return ranked
    return ranked.union(_rank_by_global_sort(df.filter(is_large), by, order, dtype))


def _rank_by_global_sort(
    df: DataFrame, by: Sequence[str], order: Order, dtype: str
) -> DataFrame:
    """Rank within groups of any size using a global sort, which range-partitions the table evenly.

    A row's rank is its position within its partition plus its group's rows in earlier partitions.
    """
    # Range boundaries are sampled, so materialize the partitions before computing offsets on them.
    sorted_df = materialize(
        df.orderBy(*by, *order).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    ).withColumn("_group", F.struct(*by))
    window = Window.partitionBy("_group").orderBy("_slice")
    offsets = (
        sorted_df.groupBy("_group", "_slice")
        .agg(F.count("*").alias("_rows"), F.max("_place").alias("_last"))
        .select(
            "_group",
            "_slice",
            (F.sum("_rows").over(window) - F.col("_last")).alias("_shift"),
        )
    )
    return sorted_df.join(broadcast_if_small(offsets), ["_group", "_slice"]).select(
        *df.columns, (F.col("_place") + F.col("_shift")).cast(dtype).alias("rk")
    )


def _rank_by_window(df: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    return df.withColumn(
        "rk", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
