"""News jobs that enrich feed listings into full articles and build reports on them.

A feed provides only a title, URL and description, and lists the same story many times. Author, date
and content therefore come from the stored page, and cleaning deduplicates by URL so that reports
count stories rather than listings. Each job is safe to interrupt at any point and rerun.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepress.plans.news import articles, feed, pages, reports
from tidepress.plans.news.feed import LISTING_KEY, Selection
from tidepress.session import materialize
from tidepress.sources.csv_export import CsvExport
from tidepress.sources.database import Database
from tidepress.sources.incremental import IncrementalTable

CLEANED_SCHEMA = (
    "title string, url string, source string, author string, published_date timestamp, "
    "description string, content string"
)
_EXPORT_SCHEMA = ", ".join(f"{name} string" for name in articles.FIELDS)

log = logging.getLogger(__name__)


def collect(
    batches: DataFrame,
    responses: DataFrame,
    export: CsvExport,
    article_filter: Selection = Selection(),
) -> DataFrame:
    """Filter listings, enrich them with page metadata and export them in feed order.

    If no article matches, the previous export is left unchanged.
    """
    collected = materialize(pages.enrich(article_filter.listings(batches), responses))
    if collected.isEmpty():
        log.warning("No article matches %s; nothing is exported", article_filter)
    else:
        export.write(collected.orderBy(*LISTING_KEY).select(*articles.FIELDS))
    return collected


def clean_export(export: CsvExport) -> DataFrame:
    """Overwrite an export with its cleaned articles and return them.

    Deduplication keeps the row with the lowest `article_id` per URL, or the first in file order if
    the export has no such column.
    """
    if "article_id" in export.header():
        raw_articles = export.read(f"article_id bigint, {_EXPORT_SCHEMA}")
        cleaned = articles.clean(raw_articles, ["article_id"])
    else:
        raw_articles = export.read(_EXPORT_SCHEMA, position="position")
        cleaned = (
            articles.clean(raw_articles, ["position"])
            .orderBy("position")
            .drop("position")
        )
    cleaned = materialize(cleaned)
    export.write(cleaned)
    return cleaned


def write_reports(db: Database, cleaned: DataFrame) -> DataFrame:
    """Write the four standard reports on cleaned articles and return them as one digest."""
    return reports.digest(db.replace_all(reports.build_standard_reports(cleaned)))


def feed_to_report(
    db: Database,
    batches: DataFrame,
    responses: DataFrame,
    export: CsvExport,
    article_filter: Selection = Selection(),
) -> DataFrame:
    """Collect and export articles, clean the export and write the reports."""
    collected = collect(batches, responses, export, article_filter)
    # If nothing matched, the export is stale output from an earlier run and must not be reported.
    return write_reports(
        db,
        articles.normalize(collected) if collected.isEmpty() else clean_export(export),
    )


def open_archive(spark: SparkSession, path: str) -> IncrementalTable:
    """Open the table of cleaned articles at `path` that `merge_into_archive` appends to."""
    return IncrementalTable(spark, path, CLEANED_SCHEMA)


def merge_into_archive(
    archive: IncrementalTable, batches: DataFrame, responses: DataFrame
) -> DataFrame:
    """Append feed articles with new URLs and return all archive rows with an `outcome` column.

    Existing rows are not rewritten, and pages are parsed only for new URLs.
    """
    archived = archive.read()
    existing_urls = archived.select(F.col("url").alias("known_url"))
    listings = articles.deduplicate_by_url(feed.parse_feed(batches), LISTING_KEY)
    new_listings = listings.join(
        existing_urls, articles.normalized_url() == F.col("known_url"), "left_anti"
    )
    inserted = archive.add(articles.normalize(pages.enrich(new_listings, responses)))
    return archived.withColumn("outcome", F.lit("kept")).union(
        inserted.withColumn("outcome", F.lit("inserted"))
    )
