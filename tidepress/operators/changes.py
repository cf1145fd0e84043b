"""UPDATE and DELETE operations for immutable DataFrames, with SQL null semantics."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepress.functions.text import missing_to_null


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply the column assignments to rows where the condition is true."""
    return df.withColumns(
        {
            name: F.when(condition, expr).otherwise(F.col(name))
            for name, expr in assignments.items()
        }
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where the condition is true, keeping those where it is false or null."""
    return df.filter(~condition.eqNullSafe(True))


def fill_missing(df: DataFrame, columns: Iterable[str], value: str) -> DataFrame:
    """Replace nulls and missing-value markers such as `N/A` in string columns with `value`."""
    fill_value = F.lit(value)
    return df.withColumns(
        {name: F.coalesce(missing_to_null(name), fill_value) for name in columns}
    )
