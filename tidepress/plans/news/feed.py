"""Parse raw news API responses into *listings*, one row per article in each response."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepress.functions.json import explode_json_records
from tidepress.functions.text import contains_any

# Supported values for headline filters.
CATEGORIES = (
    "business",
    "entertainment",
    "general",
    "health",
    "science",
    "sports",
    "technology",
)
COUNTRIES = ("us", "gb", "ca", "au", "fr", "de")

LISTING_KEY = ("batch_id", "article_pos")

# Maps each listing field to its JSON path and the default used when the key is missing.
_LISTING_FIELDS = {
    "title": ("$.title", "No Title"),
    "url": ("$.url", ""),
    "source": ("$.source.name", "Unknown"),
    "description": ("$.description", "No description available"),
}


@dataclass(frozen=True)
class Selection:
    """A filter that selects articles matching `search`, or headlines if `search` is blank."""

    search: str = ""
    category: str = "general"
    country: str = "us"
    lang: str = "en"

    def __post_init__(self):
        for value, allowed in ((self.category, CATEGORIES), (self.country, COUNTRIES)):
            if value not in allowed:
                raise ValueError(f"{value!r} is not one of {', '.join(allowed)}")

    def listings(self, batches: DataFrame) -> DataFrame:
        """Return matching listings. Every search term must appear in the title or description."""
        batches = batches.filter(F.col("lang") == self.lang)
        terms = self.search.split()
        if not terms:
            condition = (F.col("category") == self.category) & (
                F.col("country") == self.country
            )
            return parse_feed(batches.filter(condition))
        listings = parse_feed(batches)
        searchable_text = F.concat_ws(" ", "title", "description")
        for term in terms:
            listings = listings.filter(contains_any(searchable_text, [term]))
        return listings


def parse_feed(batches: DataFrame, *keep_cols: str) -> DataFrame:
    """Parse feed payloads into listings, retaining the batch columns in `keep_cols`.

    Payloads that are invalid JSON or have no `articles` array produce no rows.
    """
    payloads = batches.select("batch_id", *keep_cols, "payload")
    listings = explode_json_records(payloads, "payload", "articles", _LISTING_FIELDS)
    return listings.withColumnRenamed("position", "article_pos").select(
        *LISTING_KEY, *keep_cols, *_LISTING_FIELDS
    )
