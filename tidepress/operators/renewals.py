"""Find the events that renew a fixed-TTL lease, such as the requests that refill a cache.

An event renews its key's lease if the previous lease has expired. Each result depends on the last,
so no window function can compute it. Non-hot keys are scanned sequentially in time order.

Hot keys are never sent to a single task, however their events are distributed in time. An as-of
join links each timestamp to the one that would renew next. Starting from known renewals, these
links are followed by pointer doubling, so the number of rounds is logarithmic in the chain length.
"""

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepress.functions.dates import MICROS_PER_SECOND, floor_divide
from tidepress.operators.asof import asof_join_with_ttl
from tidepress.operators.joins import Lookup
from tidepress.session import materialize, get_rows_per_task

_KEY_TIME_COLUMNS = ["key", "start"]


def find_renewals(
    events: DataFrame, *, key: str, time: str, event_id: str, ttl_seconds: int
) -> DataFrame:
    """Return the events that renew a lease as `(event_id, key, time, n_served)`.

    Timestamp ties are broken by event id, and events with a null key or time are ignored.
    `n_served` counts the events covered by a lease, including the renewal itself.
    Events served during a lease do not extend it.
    """
    if ttl_seconds <= 0:
        raise ValueError("ttl_seconds must be positive")
    log = events.dropna(subset=[key, time]).select(
        F.col(key).alias("key"),
        F.unix_micros(time).alias("start"),
        F.col(event_id).alias("id"),
        F.lit(1).cast("bigint").alias("weight"),
    )
    counts = log.groupBy("key").count()
    hot_keys = Lookup(
        counts.filter(F.col("count") > get_rows_per_task(events.sparkSession)), "key"
    )
    if hot_keys.rows.isEmpty():
        renewals = _walk(log, ttl_seconds * MICROS_PER_SECOND)
    else:
        non_hot_renewals = _walk(
            hot_keys.join(log, "left_anti"), ttl_seconds * MICROS_PER_SECOND
        )
        renewals = non_hot_renewals.unionByName(
            _resolve_renewal_chains(hot_keys.join(log, "left_semi"), ttl_seconds)
        )
    return renewals.select(
        F.col("id").alias(event_id),
        F.col("key").alias(key),
        F.timestamp_micros("start").alias(time),
        F.col("weight").alias("n_served"),
    )


def _resolve_renewal_chains(log: DataFrame, ttl_seconds: int) -> DataFrame:
    """Find renewals by pointer doubling, with the total weight of the events each one serves."""
    ttl = ttl_seconds * MICROS_PER_SECOND
    start = F.col("start")
    event_times = materialize(
        log.groupBy(_KEY_TIME_COLUMNS).agg(
            F.min("id").alias("id"), F.sum("weight").alias("weight")
        )
    )

    def join_asof(
        probes: DataFrame, probe_time: Column, versions: DataFrame, version_time: Column
    ) -> DataFrame:
        return asof_join_with_ttl(
            probes.withColumn("at", F.timestamp_micros(probe_time)),
            versions.select(
                "key",
                start.alias("target"),
                F.timestamp_micros(version_time).alias("time"),
            ),
            key="key",
            probe_time="at",
            version_time="time",
            version_id="target",
            ttl_seconds=ttl_seconds,
        )

    # Negate the timestamps so the as-of join finds the first event at or after lease expiry.
    successors = join_asof(
        event_times[_KEY_TIME_COLUMNS], -(start + ttl), event_times, -start
    )
    pointers = materialize(
        successors.filter(F.isnotnull("target")).select(*_KEY_TIME_COLUMNS, "target")
    )
    renewals = materialize(_find_session_starts(event_times, ttl))
    while not (
        new_renewals := materialize(
            pointers.join(renewals, _KEY_TIME_COLUMNS)["key", "target"]
        )
    ).isEmpty():
        # Only pointers that start at a renewal or at another pointer's target are followed again.
        active = pointers.join(
            renewals.union(pointers["key", "target"]).distinct(), _KEY_TIME_COLUMNS
        )
        next_hops = Lookup(pointers.toDF("key", "target", "further"), "key", "target")
        pointers = materialize(
            next_hops.join(active, "inner").selectExpr(
                *_KEY_TIME_COLUMNS, "further AS target"
            )
        )
        renewals = renewals.union(new_renewals)

    served_counts = (
        join_asof(event_times.drop("id"), start, renewals, start)
        .groupBy("key", "target")
        .sum("weight")
    )
    return event_times.drop("weight").join(
        served_counts.toDF(*_KEY_TIME_COLUMNS, "weight"), _KEY_TIME_COLUMNS
    )


def _find_session_starts(event_times: DataFrame, ttl: int) -> DataFrame:
    """Return timestamps with no event in the preceding `ttl`. Each is first in its time bucket."""
    buckets = event_times.groupBy(
        "key", floor_divide(F.col("start"), ttl).alias("period")
    ).agg(F.min("start").alias("start"), F.max("start").alias("last"))
    prev_buckets = buckets.selectExpr("key", "period + 1 AS period", "last AS previous")
    has_gap = F.isnull("previous") | (F.col("start") - F.col("previous") >= ttl)
    return (
        buckets.join(prev_buckets, ["key", "period"], "left")
        .filter(has_gap)
        .select(_KEY_TIME_COLUMNS)
    )


def _walk(log: DataFrame, ttl: int) -> DataFrame:
    """Find renewals by scanning each key in time order, with one Arrow batch in memory at a time."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last renewal may serve events in the next batch, so prepend it to that batch.
        carryover = []
        for batch in batches:
            renewals = _find_batch_renewals(pa.concat_batches([*carryover, batch]), ttl)
            yield renewals[:-1]
            carryover = [renewals[-1:]]
        yield from carryover

    sorted_log = log.repartition("key").sortWithinPartitions(*_KEY_TIME_COLUMNS, "id")
    return sorted_log.mapInArrow(scan_partition, log.schema)


def _find_batch_renewals(log: pa.RecordBatch, ttl: int) -> pa.RecordBatch:
    group_ends = np.append(
        np.flatnonzero(pc.not_equal(log["key"][1:], log["key"][:-1])) + 1, len(log)
    )
    timestamps = log["start"].to_numpy().tolist()
    renewal_indices = []
    i = 0
    for end in group_ends.tolist():
        while i < end:
            renewal_indices.append(i)
            i = bisect_left(timestamps, timestamps[i] + ttl, i, end)
    weights = pa.array(np.add.reduceat(log["weight"].to_numpy(), renewal_indices))
    return (
        log.take(renewal_indices)
        .drop_columns("weight")
        .append_column(log.field("weight"), weights)
    )
