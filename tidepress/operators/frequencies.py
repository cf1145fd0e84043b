"""Counts, percentages and crosstabs. A frequency table has key columns and a bigint count `n`."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepress.functions.numbers import percent_rounded
from tidepress.session import materialize

_SKETCH_MERGE_GROUPS = 1_024


def value_counts(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count rows per key. Null keys form their own group."""
    return df.groupBy(*keys).agg(F.count("*").alias("n"))


def sum_counts(counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up a frequency table by the given keys."""
    return counts.groupBy(*keys).agg(F.sum("n").alias("n"))


def flag_counts(
    df: DataFrame, by: Column | str, flags: Mapping[str, Column]
) -> DataFrame:
    """Count rows per group as `n`, plus the rows where each flag is true under that flag's name."""
    counts = [F.count_if(flag).alias(name) for name, flag in flags.items()]
    return df.groupBy(by).agg(F.count("*").alias("n"), *counts)


def most_frequent(counts: DataFrame, key: str, k: int) -> DataFrame:
    """Return the `k` rows with the highest counts, breaking ties by ascending key."""
    return counts.orderBy(F.desc("n"), F.asc_nulls_last(key)).limit(k)


def top_k_share(counts: DataFrame, key: str, k: int) -> DataFrame:
    """Return the `k` most frequent keys with `pct`, each key's percentage of the top-k total."""
    pct = percent_rounded(F.col("n"), F.sum("n").over(Window.partitionBy()), places=1)
    return most_frequent(counts, key, k).withColumn("pct", pct)


def frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Find values in at least a `min_support` fraction of non-null rows, with counts in `approx_n`.

    Uses a fixed-size frequent-items sketch in a single pass, without shuffling the distinct values.
    The count error is less than `min_support / 4` of the rows. No frequent value is missed, and no
    value with support below `min_support / 2` is returned.
    """
    sketch_size = int(16 / min_support)
    max_results = int(2 / min_support)
    partial_sketch = F.expr(
        f"approx_top_k_accumulate(`{column}`, {sketch_size})"
    ).alias("sketch")
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {sketch_size})").alias(
        "sketch"
    )
    # Merge in two stages so that no task receives every partition's sketch. The second stage groups
    # by a constant because Spark 4.1 fails on an empty partition when there is no grouping key.
    return (
        df.filter(F.isnotnull(column))
        .withColumn("_merge_group", F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("_merge_group")
        .agg(partial_sketch, F.count("*").alias("n"))
        .groupBy(F.lit("all"))
        .agg(merged_sketch, F.sum("n").alias("total"))
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {max_results}))", "total")
        .filter(F.col("count") >= F.col("total") * 0.75 * min_support)
        .select(F.col("item").alias(column), F.col("count").alias("approx_n"))
    )


def concat_distinct_values(
    df: DataFrame, column: str, default: str = "None"
) -> DataFrame:
    """Return one row with the distinct non-null values, sorted as strings and comma-separated."""
    values = df.select(F.col(column).cast("string")).distinct()
    joined = F.array_join(F.array_sort(F.collect_list(column)), ",")
    return values.agg(
        F.when(F.count(column) > 0, joined).otherwise(default).alias(column)
    )


def crosstab(
    df: DataFrame, row_col: str, pivot_col: str, labels: Sequence[str]
) -> DataFrame:
    """Build a crosstab with one row per `row_col` value and one count column per `pivot_col` label.

    Missing pairs count as 0, but a label that never occurs gives an all-null column. `row_col` may
    have any cardinality.
    """
    counts = materialize(
        value_counts(df.filter(F.col(pivot_col).isin(*labels)), row_col, pivot_col)
    )
    aggs = [
        F.sum(F.when(F.col(pivot_col) == label, F.col("n"))).alias(label)
        for label in labels
    ]
    observed = counts.agg(F.collect_set(pivot_col)).scalar()
    filled = [
        F.when(F.array_contains("_seen", label), F.zeroifnull(label)).alias(label)
        for label in labels
    ]
    return (
        counts.groupBy(row_col)
        .agg(*aggs)
        .withColumn("_seen", observed)
        .select(row_col, *filled)
    )
