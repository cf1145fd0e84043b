"""Helpers for the Spark session, library configuration and checkpointing intermediate results."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_BYTES = "spark.tidepress.broadcastBytes"
ROWS_PER_TASK = "spark.tidepress.rowsPerTask"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_STEPS = 8
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHORT_BATCH = 1_000_000


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. Jobs also run in any other session."""
    builder = SparkSession.builder.appName("tidepress")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(overrides or {})}).getOrCreate()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 1024 * 1024)))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a skewed key is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "100000"))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a session on one machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tidepress-")
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}_{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def create_local_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple] = ()
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register `df` as the session-scoped temp view `name` and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of a `with` block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session configuration for the duration of a `with` block."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Cap Arrow batches at 1 MB within a `with` block, unless a lower limit is already set.

    A Python worker needs several times the batch size in memory and retains it for later tasks.
    """
    size_match = re.fullmatch(
        r"(\d+)(k?)b?", (spark.conf.get(_BATCH_BYTES, None) or "").strip().lower()
    )
    within_limit = (
        size_match
        and int(size_match[1]) * (1024 if size_match[2] else 1) <= _SHORT_BATCH
    )
    return settings(spark, {} if within_limit else {_BATCH_BYTES: str(_SHORT_BATCH)})


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that small ones don't leave the cluster idle.

    Returns their results in order. If one fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
