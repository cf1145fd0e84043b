"""DataFrame helpers shared by the operators. None of them runs Python on the executors."""

import json
import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tidepress.session import materialize

ROW = "row"

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def pack_row(df: DataFrame, **derived: Column) -> DataFrame:
    """Pack each row into the `ROW` struct and add `derived` columns, avoiding name collisions."""
    aliased = [column.alias(name) for name, column in derived.items()]
    return df.select(F.struct("*").alias(ROW), *aliased)


def unpack_row(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Expand the `ROW` struct into columns; `new_columns` replace them by name or are appended."""
    row = F.col(ROW)
    fields = {name: row.getField(name) for name in df.schema[ROW].dataType.names}
    original_names = {name.lower(): name for name in fields}
    fields |= {
        original_names.get(name, name): column for name, column in new_columns.items()
    }
    return df.select(*(column.alias(name) for name, column in fields.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however the optimiser rewrites the plan."""
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in `text`, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(text: Column) -> tuple[Column, Column]:
    """Return two 64-bit hashes that together identify a text."""
    return F.xxhash64(text), F.xxhash64(F.lit(1), text)


def constant_table(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame from a bounded number of rows, embedded as a SQL literal."""
    struct_type = StructType.fromDDL(schema)
    records_json = json.dumps([dict(zip(struct_type.names, row)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(records_json), ArrayType(struct_type)))
    )


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize `df` in the shared directory and compute aggregate metrics in the same pass.

    The row count is always included as `rows`. An aggregate over no rows is 0.
    """
    observation = Observation()
    aliased = [
        metric.alias(name) for name, metric in {"rows": F.count("*"), **metrics}.items()
    ]
    materialized = materialize(df.observe(observation, *aliased))
    return materialized, {
        name: observation.get.get(name) or 0 for name in ("rows", *metrics)
    }


def limit_batch_bytes(spark: SparkSession, max_bytes: int = 8_000_000) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    A batch and its derived data are held in memory by both the executor and its Python worker.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(max_bytes))


def count_blocks(total_size: int, block_size: int) -> int:
    """Return the number of `block_size` blocks needed to hold `total_size`, at least one."""
    return max(1, -(-total_size // block_size))
