"""Parse chart source files into typed rows.

Source files are named `<COUNTRY>_..._trending_data.csv`; the country appears only in the name. They
are read either directly or from a table with one row per CSV record. Both produce the same *raw
records*: `file_path`, the eleven fields as strings, and `country`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepress.functions.dates import date_prefix
from tidepress.functions.numbers import try_number
from tidepress.functions.text import file_key, is_blank, label_groups
from tidepress.plans.trending.categories import CATEGORY_SUFFIX
from tidepress.sources.files import parse_csv_fields, scan_csv

CHART_SUFFIX = "_trending_data.csv"

# The fields of a chart record, in file order.
FIELDS = (
    "video_id",
    "title",
    "publishedat",
    "channelid",
    "channeltitle",
    "categoryid",
    "trending_date",
    "view_count",
    "likes",
    "dislikes",
    "comment_count",
)

# A record is rejected if a strict field fails to parse; an invalid count field is just set to null.
_STRICT_FIELD_PARSERS = {
    "publishedat": date_prefix,
    "categoryid": try_number,
    "trending_date": date_prefix,
}
_COUNT_FIELDS = ("view_count", "likes", "dislikes", "comment_count")


def scan_chart_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw records from all chart files under a folder."""
    records = scan_csv(spark, folder, f"*{CHART_SUFFIX}", FIELDS)
    return records.select("file_path", *FIELDS, _country_from_path())


def split_chart_lines(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse `(file_path, line_no, csv_text)` rows into raw records, with `extra_cols` first."""
    records = lines.filter(
        F.col("file_path").endswith(CHART_SUFFIX)
        & (F.col("line_no") != 1)
        & ~is_blank(F.col("csv_text"))
    )
    return records.select(
        *extra_cols,
        "file_path",
        parse_csv_fields("csv_text", FIELDS),
        _country_from_path(),
    )


def typed_records(raw: DataFrame) -> DataFrame:
    """Return the valid records with their date and numeric fields parsed."""
    typed_cols = {
        name: parse(F.col(name)) for name, parse in _STRICT_FIELD_PARSERS.items()
    }
    typed_cols |= {name: try_number(F.col(name)) for name in _COUNT_FIELDS}
    return (
        raw.filter(_invalid_field_label().isNull())
        .withColumns(typed_cols)
        .drop("file_path")
    )


def rejected_records(raw: DataFrame) -> DataFrame:
    """Return the invalid records unparsed, with the first invalid field's name in `bad_field`."""
    flagged = raw.select(
        "file_path", _invalid_field_label().alias("bad_field"), *FIELDS, "country"
    )
    return flagged.filter(F.col("bad_field").isNotNull())


def classify_files(files: DataFrame) -> DataFrame:
    """Derive the file type and country from the path of each `(file_path, size_bytes)` row."""
    path = F.col("file_path")
    file_type = label_groups(
        {
            "trending": path.endswith(CHART_SUFFIX),
            "category": path.endswith(CATEGORY_SUFFIX),
        }
    )
    return files.select(
        "file_path",
        F.coalesce(file_type, F.lit("other")).alias("kind"),
        F.when(file_type.isNotNull(), file_key(path)).alias("country"),
        "size_bytes",
    )


def file_sizes(lines: DataFrame, category_files: DataFrame) -> DataFrame:
    """Return `(file_path, size_bytes)` for source files whose contents are stored in tables."""
    return (
        lines.select("file_path", (F.octet_length("csv_text") + 1).alias("size_bytes"))
        .union(category_files.select("file_path", F.octet_length("json_text")))
        .groupBy("file_path")
        .agg(F.sum("size_bytes").alias("size_bytes"))
    )


def _country_from_path() -> Column:
    return file_key(F.col("file_path")).alias("country")


def _invalid_field_label() -> Column:
    return label_groups(
        {
            name: F.isnotnull(name) & parse(F.col(name)).isNull()
            for name, parse in _STRICT_FIELD_PARSERS.items()
        }
    )
