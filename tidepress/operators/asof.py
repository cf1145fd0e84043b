"""As-of join with a time to live (TTL).

A range join would pair every probe with every version of the same key. Instead, both inputs are
unioned into one timeline and partitioned into TTL-length periods, and a running max forward-fills
the latest version. Each version is replicated to the next period, where it may still be valid.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepress.functions.dates import MICROS_PER_SECOND, period_number
from tidepress.operators.skew import (
    SALT_BUCKETS,
    SALT,
    find_hot_keys,
    salt_hot_keys,
    with_salt_buckets,
)


def asof_join_with_ttl(
    probes: DataFrame,
    versions: DataFrame,
    *,
    key: str,
    probe_time: str,
    version_time: str,
    version_id: str,
    ttl_seconds: int,
) -> DataFrame:
    """Add to each probe the `version_id` and `version_time` of its key's latest valid version.

    A version is valid from its timestamp (inclusive) until `ttl_seconds` later (exclusive).
    Timestamp ties go to the highest id. Both columns are null if there is no valid version, such
    as for a null key. Hot keys are handled on either or both sides of the join.
    """
    ttl = ttl_seconds * MICROS_PER_SECOND
    period = period_number(F.col(version_time), ttl_seconds)
    version_rows = versions.dropna(subset=[key, version_time]).select(
        key,
        F.col(version_time).alias(probe_time),
        F.struct(version_time, version_id).alias("_version"),
        F.explode(F.array(period, period + 1)).alias("_period"),
    )
    probe_rows = probes.withColumn(
        "_period", period_number(F.col(probe_time), ttl_seconds)
    )
    timeline = probe_rows.unionByName(version_rows, allowMissingColumns=True)
    keys = [key, "_period"]
    if hot_keys := find_hot_keys(timeline, keys):
        timeline = _split_hot_periods(
            with_salt_buckets(timeline, keys, hot_keys), keys, probe_time, ttl
        )
        keys = [*keys, "_slot", SALT]

    running_window = Window.partitionBy(*keys).orderBy(probe_time)
    age = F.unix_micros(probe_time) - F.unix_micros(F.col("_latest")[version_time])
    valid = F.when(age < ttl, F.col("_latest"))
    return (
        timeline.withColumn("_latest", F.max("_version").over(running_window))
        .filter(F.isnull("_version"))
        .select(
            *probes.columns,
            *(valid[name].alias(name) for name in (version_id, version_time)),
        )
    )


def _split_hot_periods(
    df: DataFrame, keys: Sequence[str], time_col: str, ttl: int
) -> DataFrame:
    """Split each period into one time slot per salt bucket, then salt any slots that are still hot.

    Only the latest version in each slot is replicated to later slots. Salting the whole period
    would replicate every version to all of its `SALT_BUCKETS` buckets.
    """
    slot = F.col("_slot")
    num_slots = F.col(SALT_BUCKETS)
    elapsed = F.greatest(F.unix_micros(time_col) - F.col("_period") * ttl, F.lit(0))
    df = df.withColumn("_slot", F.floor(elapsed / ttl * num_slots))

    versions = df.filter(F.isnotnull("_version"))
    latest = F.max("_version").alias("_version")
    deduped = versions.groupBy(*keys, "_slot", time_col).agg(latest)
    replicated = (
        versions.filter(slot + 1 < num_slots)
        .groupBy(*keys, slot, num_slots)
        .agg(F.max(time_col).alias(time_col), latest)
        .withColumn("_slot", F.explode(F.sequence(slot + 1, num_slots - 1)))
        .drop(SALT_BUCKETS)
    )
    probes = df.filter(F.isnull("_version")).drop(SALT_BUCKETS)
    probe_rows, version_rows = salt_hot_keys(
        probes, deduped.unionByName(replicated), [*keys, "_slot"]
    )
    return probe_rows.unionByName(version_rows, allowMissingColumns=True)
