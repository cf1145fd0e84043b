"""Cleaning and summaries of article records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepress.functions.dates import parse_timestamp_utc
from tidepress.functions.text import missing_to_null
from tidepress.operators.changes import fill_missing
from tidepress.operators.ranking import first_per_group

FIELDS = (
    "title",
    "url",
    "source",
    "author",
    "published_date",
    "description",
    "content",
)
UNKNOWN = "Unknown"


def clean(articles: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Keep the first article per URL by `order_by`, then fill missing values and parse dates."""
    return normalize(deduplicate_by_url(articles, order_by))


def normalize(articles: DataFrame) -> DataFrame:
    """Write `Unknown` in missing cells and make `published_date` a timestamp, or null."""
    filled = fill_missing(articles, FIELDS, UNKNOWN)
    return filled.withColumn(
        "published_date", parse_timestamp_utc(F.col("published_date"))
    )


def deduplicate_by_url(articles: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Keep the first row per URL, unmodified. Rows with a missing URL form a single group."""
    return first_per_group(
        articles.withColumn("_url", normalized_url()), ["_url"], order_by
    ).drop("_url")


def normalized_url() -> Column:
    """Return the `url` value that `normalize` would produce."""
    return F.coalesce(missing_to_null("url"), F.lit(UNKNOWN))


def summary() -> Column:
    """`<title> by <author> on <published_date>`, with `None` for a null."""
    return F.format_string(
        "%s by %s on %s",
        *(
            F.coalesce(name, F.lit("None"))
            for name in ("title", "author", "published_date")
        ),
    )
