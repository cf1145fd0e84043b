"""News queries with default parameters, run against a directory of input tables.

Queries that run a job write its exports and tables to new paths in the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tidepress.plans.news import articles, feed, jobs, pages, reports
from tidepress.plans.news.feed import Selection
from tidepress.session import make_scratch_path
from tidepress.sources.csv_export import CsvExport
from tidepress.sources.database import Database
from tidepress.sources.tables import SCHEMAS, read_table, repartition_small_scan


def parse_article_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw feed responses into one row per listed article."""
    return feed.parse_feed(
        _read_feed_batches(spark, data_dir), "category", "country", "lang"
    )


def top_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the general US headline listings, without page enrichment."""
    return Selection().listings(_read_feed_batches(spark, data_dir))


def search_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings matching `solar market`, without page enrichment."""
    return Selection(search="solar market").listings(
        _read_feed_batches(spark, data_dir)
    )


def extract_page_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the content, author and date from every stored page."""
    return pages.page_metadata(_responses(spark, data_dir))


def enrich_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each listing from the latest stored page for its URL."""
    return pages.enrich(
        feed.parse_feed(_read_feed_batches(spark, data_dir)),
        _responses(spark, data_dir),
    )


def enrich_from_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each listing from the page that was cached when its feed was fetched."""
    listings = feed.parse_feed(_read_feed_batches(spark, data_dir), "fetched_at")
    return pages.enrich_from_cache(listings, _responses(spark, data_dir))


def fresh_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each page request in the cache (one-hour TTL) and flag misses for fetching."""
    requests = read_table(spark, data_dir, "page_requests")
    return pages.lookup_cached_responses(
        requests, read_table(spark, data_dir, "page_responses")
    )


def plan_page_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches needed to serve the request log with a one-hour cache TTL."""
    return pages.plan_fetches(read_table(spark, data_dir, "page_requests"))


def collect_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the general US headlines with page metadata and export them."""
    return jobs.collect(
        _read_feed_batches(spark, data_dir),
        _responses(spark, data_dir),
        _scratch_export(spark),
    )


def collect_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the articles matching `solar market` with page metadata and export them."""
    batches = _read_feed_batches(spark, data_dir)
    responses = _responses(spark, data_dir)
    return jobs.collect(
        batches, responses, _scratch_export(spark), Selection(search="solar market")
    )


def feed_to_news_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the headline pipeline and return a digest by source, day, title length and weekday."""
    batches = _read_feed_batches(spark, data_dir)
    responses = _responses(spark, data_dir)
    return jobs.feed_to_report(
        Database.scratch(spark, "news"), batches, responses, _scratch_export(spark)
    )


def article_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the saved articles to CSV and read them back."""
    export = _scratch_export(spark)
    export.write(repartition_small_scan(read_table(spark, data_dir, "saved_articles")))
    return export.read(SCHEMAS["saved_articles"])


def merge_article_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed an archive with the cleaned saved articles, then merge in the feed's new URLs."""
    archive = jobs.open_archive(spark, make_scratch_path(spark, "archive"))
    archive.add(_cleaned(spark, data_dir))
    return jobs.merge_into_archive(
        archive, _read_feed_batches(spark, data_dir), _responses(spark, data_dir)
    )


def article_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-line summary of each saved article."""
    saved_articles = read_table(spark, data_dir, "saved_articles")
    return saved_articles.select("article_id", articles.summary().alias("summary"))


def top_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sources by article count."""
    return reports.top_sources(_cleaned(spark, data_dir))


def source_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five sources, each with its share of their combined article count."""
    return reports.source_share(_cleaned(spark, data_dir))


def articles_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per publication day."""
    return reports.articles_per_day(_cleaned(spark, data_dir))


def longest_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten longest article titles."""
    return reports.longest_titles(_cleaned(spark, data_dir))


def weekday_source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per source, pivoted by publication weekday."""
    return reports.weekday_source_table(_cleaned(spark, data_dir))


def weekday_source_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles by publication weekday and source, in long format."""
    return reports.weekday_source_matrix(_cleaned(spark, data_dir))


def content_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 words and phrases for a word cloud of article content."""
    stop_words = read_table(spark, data_dir, "stop_words")
    return reports.content_word_weights(_cleaned(spark, data_dir), stop_words)


def source_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms per source by mean TF-IDF weight."""
    stop_words = read_table(spark, data_dir, "stop_words")
    return reports.source_top_terms(_cleaned(spark, data_dir), stop_words)


def _read_feed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "feed_batches"))


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "page_responses"))


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return articles.clean(read_table(spark, data_dir, "saved_articles"), ["article_id"])


def _scratch_export(spark: SparkSession) -> CsvExport:
    return CsvExport(spark, make_scratch_path(spark, "export"))
