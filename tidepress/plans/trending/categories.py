"""Video categories: per-country lookup, data quality checks and category filters."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepress.functions.json import explode_json_records
from tidepress.functions.numbers import try_number
from tidepress.functions.text import file_key
from tidepress.operators.frequencies import most_frequent, value_counts
from tidepress.operators.joins import Lookup
from tidepress.operators.ranking import ranked_top_k
from tidepress.sources.files import scan_json

CATEGORY_SUFFIX = "_category_id.json"


@dataclass(frozen=True)
class Category:
    """A video category, matched across countries by id or title prefix.

    `name` is the title prefix, also used in column names; `label` is the display name in reports.
    """

    name: str
    categoryid: int
    label: str

    def matches(self, title_col: str = "cat_title") -> Column:
        """Return a predicate matching on `categoryid` or a case-insensitive `title_col` prefix."""
        title_matches = F.upper(title_col).startswith(self.name.upper())
        return (F.col("categoryid") == self.categoryid) | title_matches


HOWTO = Category("howto", 26, "HOWTO_STYLE")
GAMING = Category("gaming", 20, "GAMING")


def scan_category_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the category files under `landing_dir` as `(file_path, json_text)` rows."""
    return scan_json(spark, landing_dir, f"*{CATEGORY_SUFFIX}")


def flatten_categories(documents: DataFrame) -> DataFrame:
    """Return one `(country, categoryid, category_title)` row per entry with a numeric id.

    Entries are read from `items`, or from the document root if that key is missing. Invalid JSON
    produces no rows.
    """
    category_files = documents.filter(F.col("file_path").endswith(CATEGORY_SUFFIX))[
        "file_path", "json_text"
    ]
    fields = {"id": ("$.id", None), "category_title": ("$.snippet.title", None)}
    return (
        explode_json_records(
            category_files, "json_text", "items", fields, any_shape=True
        )
        .select(
            file_key(F.col("file_path")).alias("country"),
            try_number(F.col("id")).alias("categoryid"),
            "category_title",
        )
        .filter(F.col("categoryid").isNotNull())
    )


def deduplicate_titles(categories: DataFrame) -> DataFrame:
    """Keep the minimum title per country and category id to prevent join fan-out."""
    min_title = F.min("category_title").alias("category_title")
    return categories.groupBy("country", "categoryid").agg(min_title)


def build_title_lookup(categories: DataFrame) -> Lookup:
    """Build a `category_title` lookup keyed by `country` and `categoryid`."""
    return Lookup(deduplicate_titles(categories), "country", "categoryid")


def backfill_titles(chart: DataFrame, title_lookup: Lookup) -> DataFrame:
    """Fill null category titles from the current lookup. Blank titles are left unchanged."""
    joined = title_lookup.join(
        chart.withColumnRenamed("category_title", "stored_title")
    )
    filled_title = F.coalesce("stored_title", "category_title")
    return joined.withColumn("category_title", filled_title).select(*chart.columns)


def preview_categories(
    categories: DataFrame, country: str = "DE", k: int = 20
) -> DataFrame:
    """Return the first `k` categories for `country`, ordered by id."""
    country_categories = categories.filter(F.col("country") == country)
    return ranked_top_k(
        country_categories, ["categoryid", F.asc_nulls_last("category_title")], k
    )


def most_repeated_category(categories: DataFrame) -> DataFrame:
    """Return the most frequent title in the lookup, or no rows if no title repeats."""
    repeated = value_counts(categories, "category_title").filter(F.col("n") > 1)
    return most_frequent(repeated, "category_title", 1).select("category_title")


def single_country_categories(categories: DataFrame) -> DataFrame:
    """Return the category titles used by only one country."""
    return (
        categories.groupBy("category_title")
        .agg((F.min("country") == F.max("country")).alias("single"))
        .filter("single")
        .select("category_title")
        .orderBy(F.asc_nulls_last("category_title"))
    )
