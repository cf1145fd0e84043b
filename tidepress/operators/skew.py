"""Detect and salt hot keys, which have too many rows for a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tidepress.operators.frequencies import frequent_values
from tidepress.session import create_local_df, get_rows_per_task

SALT_BUCKETS = "_pieces"
SALT = "_salt"

# Keys below this fraction of the rows don't cause stragglers, even with a thousand executors.
_HOT_KEY_MIN_SHARE = 0.0005
_MAX_SALT_BUCKETS = 4_096


def key_hash(keys: Sequence[str]) -> Column:
    """Return the hash that identifies a row's key in `find_hot_keys`. Null keys are hashed too."""
    return F.xxhash64(*keys or [F.lit(0)])


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's `key_hash` to its salt bucket count, the number of tasks its rows need.

    A frequency sketch finds them in one pass without shuffling the rows, and at most a few thousand
    keys can be hot. The approximate counts only affect partitioning, never query results.
    """
    rows_per_task = get_rows_per_task(df.sparkSession)
    frequent = frequent_values(
        df.select(key_hash(keys).alias("key")), "key", _HOT_KEY_MIN_SHARE
    )
    hot_keys = frequent.filter(F.col("approx_n") > rows_per_task).collect()
    return {
        key: min(math.ceil(count / rows_per_task), _MAX_SALT_BUCKETS)
        for key, count in hot_keys
    }


def with_salt_buckets(
    df: DataFrame, keys: Sequence[str], hot_keys: dict[int, int]
) -> DataFrame:
    """Add the `SALT_BUCKETS` column with each key's count from `hot_keys`, defaulting to 1."""
    bucket_counts = create_local_df(
        df.sparkSession, f"_hot_key bigint, {SALT_BUCKETS} int", hot_keys.items()
    )
    joined = df.join(
        F.broadcast(bucket_counts), key_hash(keys) == F.col("_hot_key"), "left"
    )
    return joined.select(
        *df.columns, F.coalesce(SALT_BUCKETS, F.lit(1)).alias(SALT_BUCKETS)
    )


def salt_hot_keys(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add the `SALT` column to both tables so that they can be joined on `keys` and `SALT`.

    Fact rows with a hot key are spread across salt buckets, and that key's lookup rows are
    replicated to every bucket. All other rows get salt 0 and are not replicated. Each fact row
    therefore still joins to each matching lookup row exactly once.
    """
    hot_keys = find_hot_keys(facts, keys)
    if not hot_keys:
        return facts.withColumn(SALT, F.lit(0)), lookup.withColumn(SALT, F.lit(0))

    # Equal keys only produce the same hash if their data types match.
    lookup = lookup.withColumns(
        {k: F.col(k).cast(facts.schema[k].dataType) for k in keys}
    )
    # Use a hash instead of a random salt so that a row gets the same bucket on task retry.
    fact_salt = F.pmod(F.hash(*map(_to_hashable, facts.schema)), F.col(SALT_BUCKETS))
    all_salts = F.explode(F.sequence(F.lit(0), F.col(SALT_BUCKETS) - 1))
    return (
        with_salt_buckets(facts, keys, hot_keys).select(
            *facts.columns, fact_salt.alias(SALT)
        ),
        with_salt_buckets(lookup, keys, hot_keys).select(
            *lookup.columns, all_salts.alias(SALT)
        ),
    )


def _to_hashable(field: StructField) -> Column:
    """Return the column, cast to string if it contains a map or variant, which Spark can't hash."""
    is_unhashable = any(
        type_name in field.dataType.simpleString() for type_name in ("map<", "variant")
    )
    return F.col(field.name).cast("string") if is_unhashable else F.col(field.name)
