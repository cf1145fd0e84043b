"""Helpers for writing test inputs and comparing Spark results with DuckDB SQL and Python values."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidepress.sources.tables import SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


class SimulatedJobFailure(Exception):
    """Raised by a test to simulate a killed job."""


def write_table(
    data_dir: Path, name: str, records: Iterable[tuple], part: int = 0
) -> None:
    """Write the records as a Parquet part file of an input table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in records], schema
    )
    (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(table, data_dir / f"{name}.parquet" / f"part-{part}.parquet")


def write_files(base_dir: Path, files: dict[str, str | bytes]) -> str:
    """Write files under `base_dir` and return its path as a string."""
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(base_dir)


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    """Read an input table as tuples without using Spark."""
    table = pq.read_table(Path(data_dir, f"{name}.parquet"))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def connect_duckdb(data_dir: str):
    """Open a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in `data_dir` and return its rows."""
    return connect_duckdb(data_dir).sql(sql).fetchall()


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, with timestamps in UTC."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], ordered=False
) -> None:
    """Assert that the rows match, including duplicates, within floating-point tolerance."""
    normalize = list if ordered else lambda records: sorted(records, key=_sort_key)
    actual = normalize(actual)
    expected = normalize(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str, ordered=False) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query."""
    expected = connect_duckdb(data_dir).sql(sql)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    expected_schema = list(zip(expected.columns, types))
    assert df.dtypes == expected_schema, f"{df.dtypes} != {expected_schema}"
    assert_same_rows(rows(df), expected.fetchall(), ordered)


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (v is None, 0 if v is None or isinstance(v, float) else v) for v in row
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
