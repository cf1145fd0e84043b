"""Read and write CSV for exchange with other tools: UTF-8, a header row and doubled quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidepress.functions.text import missing_to_null
from tidepress.sources.files import CSV_DIALECT, SPLIT_BYTES, read_csv_header, scan_csv
from tidepress.sources.filesystem import StoragePath
from tidepress.sources.versions import VersionedFolder

_WRITE_OPTIONS = {
    **CSV_DIALECT,
    "header": True,
    "lineSep": "\n",
    "quoteAll": True,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Exclude checksum files and markers such as _SUCCESS, which hold no table data.
_DATA_FILE_GLOB = "[!_.]*"
_COMPRESSION_SUFFIXES = (
    ".gz",
    ".gzip",
    ".bz2",
    ".deflate",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)


class CsvExport:
    """A CSV table stored in a versioned directory.

    Until the first `write`, the table is read from the CSV files in the root directory, so an
    export from another tool can be cleaned in place. These files must use LF or CRLF line endings.
    Unless compressed, they are read in splits of `piece_bytes`, one task per split.
    """

    def __init__(self, spark: SparkSession, path: str, piece_bytes: int = SPLIT_BYTES):
        self.spark, self._piece_bytes = spark, piece_bytes
        self._folder = VersionedFolder(spark, path)

    def current_path(self) -> str:
        """Return the directory that contains the current CSV files."""
        latest_version = self._folder.newest()
        return latest_version.path if latest_version else self._folder.path

    def write(self, df: DataFrame, rows_per_file: int = 200_000) -> str:
        """Replace the table with `df` and return the new version's directory.

        `df` may be derived from `read`, and an interrupted write loses no data. Files are kept
        small because most readers cannot split a file that has multiline fields.
        """
        writer = df.write.options(**_WRITE_OPTIONS, maxRecordsPerFile=rows_per_file)
        return self._folder.commit(writer.csv)

    def header(self) -> list[str]:
        """Return the column names of the current files."""
        path = self.current_path()
        if self._is_read_in_pieces(path):
            return read_csv_header(self.spark, path, _DATA_FILE_GLOB)
        return self.spark.read.options(**self._read_options(path)).csv(path).columns

    def read(self, schema: str, position: str | None = None) -> DataFrame:
        """Read the columns in `schema` by name, converting placeholders such as `N/A` to null.

        If set, `position` names an extra column that sorts rows in their original file order.
        """
        columns = [
            missing_to_null(field.name).cast(field.dataType).alias(field.name)
            for field in StructType.fromDDL(schema)
        ]
        if position:
            # Zero-pad numbers in file names so that part 100000 sorts after part 99999.
            file_name = F.col("_file")
            file_sort_key = F.regexp_replace(
                F.regexp_replace(file_name, r"\d+", "0000000000$0"),
                r"0*(\d{10,})",
                "$1",
            )
            columns.append(F.struct(file_sort_key, file_name, "_place").alias(position))
        return self._cells().select(*columns)

    def _cells(self) -> DataFrame:
        """Read all columns as strings, plus the source file (`_file`) and row order (`_place`)."""
        path = self.current_path()
        column_names = self.header()
        if self._is_read_in_pieces(path):
            fields = [f"field{index}" for index in range(len(column_names))]
            options = {
                "piece_bytes": self._piece_bytes,
                "recursive": False,
                "position": "place",
            }
            raw_df = scan_csv(self.spark, path, _DATA_FILE_GLOB, fields, **options)
        else:
            string_schema = StructType(
                [StructField(name, StringType()) for name in column_names]
            )
            csv_df = self.spark.read.options(**self._read_options(path)).csv(
                path, schema=string_schema
            )
            raw_df = csv_df.select(
                "*", "_metadata.file_name", F.monotonically_increasing_id()
            )
        return raw_df.toDF(*column_names, "_file", "_place")

    def _is_read_in_pieces(self, path: str) -> bool:
        return path == self._folder.path and not any(
            name.endswith(_COMPRESSION_SUFFIXES)
            for name in StoragePath(self.spark, path).names()
        )

    def _read_options(self, path: str) -> dict[str, object]:
        options = {
            **CSV_DIALECT,
            "header": True,
            "multiLine": True,
            "enforceSchema": False,
        }
        # Auto-detect line endings only in external files: detection may rewrite embedded newlines.
        return options if path == self._folder.path else {**options, "lineSep": "\n"}
