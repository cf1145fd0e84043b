"""The catalog database into which a job publishes its tables."""

import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidepress.session import make_scratch_path, run_concurrently
from tidepress.sources.filesystem import StoragePath
from tidepress.sources.versions import VersionedFolder

_IDENTIFIER_RE = re.compile(r"[A-Za-z]\w*", re.ASCII)
_SCHEMA_FILE = "_SCHEMA"


class Database:
    """A database of external Parquet tables, created if it does not exist.

    Each table is stored in a `VersionedFolder` under `location`, and the catalog points to its
    latest committed version. Storage is the source of truth: tables missing from the catalog (for
    example, after an in-memory catalog restarts) are re-registered when the database is opened.

    `partitioning` maps the names of partitioned tables to their partition columns, such as
    `{"final": ["trending_date"]}`.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        partitioning: Mapping[str, Sequence[str]] | None = None,
    ):
        self.spark = spark
        self.name = _validate_identifier(name)
        self._partitioning = partitioning or {}
        self.location = self._create(location)
        for table in filter(
            _IDENTIFIER_RE.fullmatch, StoragePath(spark, self.location).names()
        ):
            if self.has(table) and not self._is_registered(table):
                schema = self.read(table).schema.toDDL()
                self._register(table, schema, self._folder(table).current_path())

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Database":
        """Create a database in the checkpoint directory for a run with no output location."""
        path = make_scratch_path(spark, prefix)
        return cls(spark, path.rpartition("/")[2], path)

    def has(self, table: str) -> bool:
        """Return whether the table has a committed version."""
        return self._folder(table).newest() is not None

    def read(self, table: str) -> DataFrame:
        """Read the table's current snapshot, which stays readable when the table is replaced."""
        path = self._folder(table).current_path()
        schema = StoragePath(self.spark, f"{path}/{_SCHEMA_FILE}").read_text()
        return self.spark.read.schema(schema).parquet(path)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Create or replace a table and return a DataFrame of the written data.

        `df` may be derived from the table itself. The write is atomic: an interruption leaves
        either the old data or the new data.
        """
        is_registered = self._is_registered(table)
        schema = df.schema.toDDL()
        partition_columns = self._partitioning.get(table)

        def write_version(path: str) -> None:
            output_df = (
                df.hint("rebalance", *partition_columns) if partition_columns else df
            )
            output_df.write.parquet(path, partitionBy=partition_columns)
            # Save the schema because Parquet files don't store partition column types.
            StoragePath(self.spark, f"{path}/{_SCHEMA_FILE}").create_file(schema)

        path = self._folder(table).commit(write_version)
        if is_registered:
            self._repoint(table, df, path)
        else:
            self._register(table, schema, path)
        return self.spark.read.schema(schema).parquet(path)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace independent tables concurrently and return the written data by table name."""
        writes = (partial(self.replace, table, df) for table, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def run_stages(
        self, job: str, fingerprint: str, stages: Mapping[str, Callable[[], object]]
    ) -> None:
        """Run stages in order, skipping those the last run completed with the same `fingerprint`.

        `fingerprint` must cover every input the results depend on. An interrupted stage is rerun
        from the beginning.
        """
        progress = VersionedFolder(
            self.spark, f"{self.location}/_progress/{_validate_identifier(job)}"
        )
        labels = [f"{fingerprint}_{stage}" for stage in ("started", *stages)]
        steps = [lambda: None, *stages.values()]
        last_commit = progress.newest()
        resume_index = (
            labels.index(last_commit.label) + 1
            if last_commit and last_commit.label in labels
            else 0
        )
        for label, step in zip(labels[resume_index:], steps[resume_index:]):
            step()
            progress.commit(lambda path: None, label)

    def _create(self, location: str | None) -> str:
        create_sql = f"CREATE DATABASE IF NOT EXISTS `{self.name}`"
        if location is None:
            self.spark.sql(create_sql)
            return self.spark.catalog.getDatabase(self.name).locationUri
        location = StoragePath(self.spark, location).qualified()
        self.spark.sql(f"{create_sql} LOCATION {_quote_sql_literal(location)}")
        return location

    def _is_registered(self, table: str) -> bool:
        """Return whether the table exists in the catalog.

        Raises `ValueError` if it is not external, since dropping a managed table deletes its data.
        """
        catalog = self.spark.catalog
        name = self._qualified(table)
        if not catalog.tableExists(name):
            return False
        if catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        return True

    def _register(self, table: str, schema: str, path: str) -> None:
        name = self._qualified(table)
        partition_columns = self._partitioning.get(table)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(_validate_identifier, partition_columns))})"
            if partition_columns
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet {partition_clause} LOCATION {_quote_sql_literal(path)}"
        )
        if partition_columns:
            self.spark.catalog.recoverPartitions(name)

    def _repoint(self, table: str, df: DataFrame, path: str) -> None:
        """Update the table location, atomically if possible so readers never find it missing."""
        name = self._qualified(table)
        catalog_columns = [
            (c.name, c.dataType, c.isPartition)
            for c in self.spark.catalog.listColumns(name)
        ]
        if table not in self._partitioning and catalog_columns == [
            (*field, False) for field in df.dtypes
        ]:
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION {_quote_sql_literal(path)}"
            )
            self.spark.catalog.refreshTable(name)
        else:
            self.spark.sql(f"DROP TABLE {name}")
            self._register(table, df.schema.toDDL(), path)

    def _folder(self, table: str) -> VersionedFolder:
        return VersionedFolder(
            self.spark, f"{self.location}/{_validate_identifier(table)}"
        )

    def _qualified(self, table: str) -> str:
        return f"`{self.name}`.`{table}`"


def _validate_identifier(name: str) -> str:
    if not _IDENTIFIER_RE.fullmatch(name):
        raise ValueError(
            f"{name!r} is not a letter followed by letters, digits and underscores"
        )
    return name


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
