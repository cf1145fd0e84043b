"""Scans of landed files, read in place and filtered by file name.

Every scan has a `file_path` column, relative to the scanned folder. Patterns are case-sensitive
globs on the file name. Tasks list the folder into a materialized manifest and open the files
through PyArrow. Unlike with Spark's built-in readers, the file listing stays distributed, and names
that start with `_` or `.` or contain a colon are read like any other.
"""

import csv
import os
import re
from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase
from itertools import islice
from sys import getsizeof
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidepress.functions.text import is_blank
from tidepress.session import create_local_df, materialize
from tidepress.sources.arrays import iter_arrow_chunks
from tidepress.sources.csv_records import FileSplit
from tidepress.sources.filesystem import StoragePath

# RFC 4180 CSV: embedded quotes are doubled, and backslashes and whitespace are literal.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

SPLIT_BYTES = 32 * 1024 * 1024

_FILE_ENTRY_SCHEMA = (
    "file_path string, is_folder boolean, size_bytes bigint, modified bigint"
)
_FILE_OPEN_COST_BYTES = 4 * 1024


def list_files(
    spark: SparkSession, folder: str, pattern: str = "*", path_regex: str | None = None
) -> DataFrame:
    """List files recursively as `(file_path, size_bytes)` rows, without opening them.

    If given, `path_regex` must match the entire `file_path`.
    """
    files_df = (
        _Folder(spark, folder).entries(spark, pattern).select("file_path", "size_bytes")
    )
    return (
        files_df.where(F.col("file_path").rlike(rf"\A(?:{path_regex})\z"))
        if path_regex
        else files_df
    )


def folder_fingerprint(spark: SparkSession, folder: str, recursive: bool = True) -> int:
    """Return a hash that changes when a file in the folder is added, removed or rewritten."""
    files_df = _Folder(spark, folder).entries(spark, "*", recursive)
    return (
        files_df.agg(F.bit_xor(F.xxhash64(F.lit(folder), *files_df.columns))).first()[0]
        or 0
    )


def scan_binary(
    spark: SparkSession, folder: str, pattern: str, recursive=True
) -> DataFrame:
    """Return one `(file_path, content)` row per file, with null content for unreadable files.

    An Arrow iterator UDF applied to `content` runs in the Python worker that reads the files, so a
    task needs no second worker. Filtering on `content` reads the files again.
    """
    root = _Folder(spark, folder)

    def try_read_file(file_path: str) -> bytes | None:
        try:
            return root.read(file_path)
        except OSError:
            return None

    @F.arrow_udf("binary")
    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        contents = (try_read_file(path.as_py()) for paths in batches for path in paths)
        return iter_arrow_chunks(contents, pa.binary())

    files_df, _ = _repartition_by_size(
        root.entries(spark, pattern, recursive)["file_path", "size_bytes"]
    )
    return files_df.select("file_path", read_files("file_path").alias("content"))


def scan_json(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return one `(file_path, json_text)` row per file, left unparsed so any schema is accepted."""
    root = _Folder(spark, folder)

    def read_json_text(file_path: str, size_bytes: int) -> Iterator[tuple]:
        yield file_path, root.read(file_path).decode("utf-8-sig", "replace")

    files_df, _ = _repartition_by_size(
        root.entries(spark, pattern)["file_path", "size_bytes"]
    )
    return _flat_map_rows(
        files_df, read_json_text, "file_path string, json_text string"
    )


def scan_csv(
    spark: SparkSession,
    folder: str,
    pattern: str,
    fields: Sequence[str],
    piece_bytes: int = SPLIT_BYTES,
    recursive: bool = True,
    position: str | None = None,
) -> DataFrame:
    """Read CSV records into string columns by position, skipping each file's header record.

    Empty and missing fields are null, extra fields are ignored and blank lines are skipped. A
    record with a stray quote ends at its line break. Files larger than `piece_bytes` are split
    across tasks, even with multiline fields; this needs a first pass to resolve the quote state.

    `position` names an extra column that orders the records within each file.
    """
    root = _Folder(spark, folder)
    file_size = F.col("size_bytes")
    split_offsets = F.sequence(F.lit(0), file_size - 1, F.lit(piece_bytes))
    splits_df, max_offset = _repartition_by_size(
        root.entries(spark, pattern, recursive)
        .where(file_size > 0)
        .select("file_path", F.explode(split_offsets).alias("start"), file_size)
        .withColumn(
            "size_bytes", F.least(file_size - F.col("start"), F.lit(piece_bytes))
        ),
        F.max("start"),
    )

    def read_split(
        file_path: str, start: int, size_bytes: int, starts_quoted: bool
    ) -> Iterator[tuple]:
        with root.open(file_path) as file:
            records = FileSplit(file, start, start + size_bytes).records(starts_quoted)
            for sort_key, record in enumerate(
                islice(records, int(start == 0), None), start
            ):
                yield file_path, sort_key, record.decode(errors="replace")

    splits_df = (
        _with_quote_state(splits_df, root)
        if max_offset
        else splits_df.select("*", F.lit(False))
    )
    records_df = _flat_map_rows(
        splits_df, read_split, "file_path string, place bigint, record string"
    )
    non_blank_df = records_df.where(~is_blank(F.col("record")))
    position_cols = [F.col("place").alias(position)] if position else []
    return non_blank_df.select(
        parse_csv_fields("record", fields), "file_path", *position_cols
    )


def read_csv_header(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the column names of a folder's top-level CSV files, which must share one header."""
    root = _Folder(spark, folder)

    def read_header(file_path: str, size_bytes: int) -> Iterator[tuple]:
        with root.open(file_path) as file:
            for record in FileSplit(file, 0, 1).records(starts_quoted=False):
                yield (next(csv.reader([record.decode("utf-8-sig", "replace")])),)

    files_df, _ = _repartition_by_size(
        root.entries(spark, pattern, recursive=False)["file_path", "size_bytes"]
    )
    headers_df = _flat_map_rows(files_df, read_header, "names array<string>")
    headers = [row.names for row in headers_df.distinct().take(2)]
    if len(headers) != 1:
        raise ValueError(f"The files in {folder} must have one header, not {headers}")
    return headers[0]


def parse_csv_fields(record_col: str, fields: Sequence[str]) -> Column:
    """Parse the leading fields of a CSV record column into string columns named by `fields`."""
    parsed = F.from_csv(
        record_col, ", ".join(f"{name} string" for name in fields), CSV_DIALECT
    )
    # A generator blocks predicate pushdown; with a projection, each filter would reparse the record.
    return F.inline(F.array(parsed))


class _Folder:
    """A folder that tasks can list and read. Each task opens its own storage connection."""

    def __init__(self, spark: SparkSession, path: str):
        location = StoragePath(spark, path)
        if not location.exists():
            raise FileNotFoundError(path)
        self._uri = re.sub(r"\As3[an]:", "s3:", quote(location.qualified(), safe=":/@"))
        self._storage = None

    def open(self, file_path: str) -> pa.NativeFile:
        fs, root = self._connected()
        return fs.open_input_file(root + file_path)

    def read(self, file_path: str) -> bytes:
        with self.open(file_path) as file:
            return file.read()

    def listed(self, folder: str) -> Iterator[FileInfo]:
        """Yield a subfolder's direct children. Mounted file systems are listed lazily."""
        fs, root = self._connected()
        if isinstance(fs, LocalFileSystem):
            with os.scandir(root + folder) as entries:
                yield from (fs.get_file_info(entry.path) for entry in entries)
        else:
            yield from fs.get_file_info(FileSelector(root + folder))

    def entries(
        self, spark: SparkSession, pattern: str, recursive: bool = True
    ) -> DataFrame:
        """List the matching files, traversing top-level subfolders in parallel."""

        def list_children(folder: str, *_) -> Iterator[tuple]:
            for info in self.listed(folder):
                if info.type == FileType.Directory and recursive:
                    yield f"{folder}{info.base_name}/", True, 0, 0
                elif info.type == FileType.File and fnmatchcase(
                    info.base_name, pattern
                ):
                    yield folder + info.base_name, False, info.size, info.mtime_ns

        def walk(*entry) -> Iterator[tuple]:
            if not entry[1]:
                yield entry
            for child in list_children(*entry) if entry[1] else ():
                yield from walk(*child)

        top_level_df = _flat_map_rows(
            create_local_df(spark, "folder string", [("",)]),
            list_children,
            _FILE_ENTRY_SCHEMA,
        )
        if not recursive:
            return top_level_df
        return _flat_map_rows(
            top_level_df.repartition(spark.sparkContext.defaultParallelism),
            walk,
            _FILE_ENTRY_SCHEMA,
        )

    def _connected(self) -> tuple[FileSystem, str]:
        if not self._storage:
            fs, root = FileSystem.from_uri(self._uri)
            self._storage = fs, root.rstrip("/") + "/"
        return self._storage


def _repartition_by_size(
    df: DataFrame, extra_agg: Column | None = None
) -> tuple[DataFrame, object]:
    """Materialize `df` and repartition it based on its total `size_bytes`.

    Return the DataFrame and the value of `extra_agg`, which defaults to the row count.
    """
    observation = Observation()
    cost_bytes = F.sum(F.col("size_bytes") + _FILE_OPEN_COST_BYTES).alias("bytes")
    extra_metric = (F.count("*") if extra_agg is None else extra_agg).alias("also")
    materialized_df = materialize(
        df.observe(observation, cost_bytes, F.count("*").alias("rows"), extra_metric)
    )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        max(parallelism, (observation.get["bytes"] or 0) // SPLIT_BYTES),
        observation.get["rows"],
    )
    return materialized_df.repartition(max(num_partitions, 1)), observation.get["also"]


def _flat_map_rows(df: DataFrame, func, schema: str) -> DataFrame:
    """Apply `func` to each row's values and emit the tuples it yields in size-bounded batches."""
    arrow_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch))
        )
        results = (result for row in input_rows for result in func(*row))
        for chunk in iter_arrow_chunks(
            results, arrow_type, lambda result: getsizeof(result[-1])
        ):
            yield pa.RecordBatch.from_struct_array(chunk)

    return df.mapInArrow(map_batches, schema)


def _with_quote_state(splits_df: DataFrame, root: _Folder) -> DataFrame:
    """Add a `starts_quoted` column that flags splits starting inside a quoted field.

    Each split computes its end state for both possible start states. Chaining these transitions
    from the start of the file gives each split's actual start state.
    """

    def compute_end_states(
        file_path: str, start: int, size_bytes: int
    ) -> Iterator[tuple]:
        with root.open(file_path) as file:
            split = FileSplit(file, start, start + size_bytes)
            yield file_path, start, size_bytes, [
                split.ends_quoted(state) for state in (False, True)
            ]

    def resolve_start_states(file_splits: pa.Table) -> pa.Table:
        file_splits = file_splits.sort_by("start")
        start_states = [False]
        for end_states in file_splits["ends"].to_pylist()[:-1]:
            start_states.append(end_states[start_states[-1]])
        return file_splits.drop_columns("ends").append_column(
            "starts_quoted", pa.array(start_states)
        )

    split_schema = "file_path string, start bigint, size_bytes bigint"
    end_states_df = _flat_map_rows(
        splits_df, compute_end_states, f"{split_schema}, ends array<boolean>"
    )
    resolved_df = end_states_df.groupBy("file_path").applyInArrow(
        resolve_start_states, f"{split_schema}, starts_quoted boolean"
    )
    return _repartition_by_size(resolved_df)[0]
