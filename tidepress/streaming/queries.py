"""Entry points that run each streaming job over all available data in a folder of input tables.

Each job stores its checkpoint and tables in the `state` folder, so later runs with that folder read
only new files. If `state` is omitted, the job starts fresh under the shared scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession

from tidepress.plans.corpus.lexicon import Lexicon
from tidepress.plans.trending.categories import flatten_categories
from tidepress.session import make_scratch_path
from tidepress.sources.tables import read_table, repartition_small_scan, stream_table
from tidepress.streaming.corpus import PdfWordCounts
from tidepress.streaming.news import (
    ArticleCollection,
    ArticleCounts,
    CacheHits,
    cache_traffic,
)
from tidepress.streaming.trending import ChartLanding, ChartUpsert, DailyWinners


def stream_trending_landing(
    spark: SparkSession, data_dir: str, state: str = ""
) -> DataFrame:
    """Incrementally ingest valid chart records, casting types and adding category titles."""
    job = ChartLanding(spark, _folder(spark, state), _read_categories(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "trending_lines"))


def stream_trending_upsert(
    spark: SparkSession, data_dir: str, state: str = ""
) -> DataFrame:
    """Incrementally upsert new and corrected records into the cleaned chart."""
    job = ChartUpsert(spark, _folder(spark, state), _read_categories(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "trending_lines"))


def stream_daily_winners(
    spark: SparkSession, data_dir: str, state: str = ""
) -> DataFrame:
    """Incrementally update each country's daily winners for 2024 from new and corrected records."""
    job = DailyWinners(spark, _folder(spark, state), _read_categories(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "trending_lines"))


def stream_collect_articles(
    spark: SparkSession, data_dir: str, state: str = ""
) -> DataFrame:
    """Incrementally ingest feed responses, keeping one cleaned article per URL."""
    responses_df = repartition_small_scan(read_table(spark, data_dir, "page_responses"))
    job = ArticleCollection(spark, _folder(spark, state), responses_df)
    return job.catch_up(stream_table(spark, data_dir, "feed_batches"))


def stream_articles_per_day(
    spark: SparkSession, data_dir: str, state: str = ""
) -> DataFrame:
    """Incrementally count saved articles per publication day and source."""
    job = ArticleCounts(spark, _folder(spark, state))
    return job.catch_up(stream_table(spark, data_dir, "saved_articles"))


def stream_cache_hits(spark: SparkSession, data_dir: str, state: str = "") -> DataFrame:
    """Incrementally count page requests and cache hits per hour."""
    requests_df = stream_table(spark, data_dir, "page_requests")
    responses_df = stream_table(spark, data_dir, "page_responses")
    return CacheHits(spark, _folder(spark, state)).catch_up(
        cache_traffic(requests_df, responses_df)
    )


def stream_pdf_word_counts(
    spark: SparkSession, data_dir: str, state: str = ""
) -> DataFrame:
    """Incrementally count the occurrences of each cleaned word in uploaded PDFs."""
    job = PdfWordCounts(spark, _folder(spark, state), Lexicon.read(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "submission_files"))


def _folder(spark: SparkSession, state: str) -> str:
    return state or make_scratch_path(spark, "stream")


def _read_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_categories(read_table(spark, data_dir, "category_files"))
