"""Streaming jobs for feed responses, saved articles and page cache traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepress.functions.dates import SECONDS_PER_HOUR, period_number, utc_date
from tidepress.operators.joins import Lookup, broadcast_if_small
from tidepress.operators.ranking import first_per_group
from tidepress.plans.news import articles, feed, pages
from tidepress.plans.news.feed import LISTING_KEY
from tidepress.plans.news.jobs import CLEANED_SCHEMA
from tidepress.session import materialize
from tidepress.sources.incremental import Transform
from tidepress.sources.tables import repartition_small_scan
from tidepress.streaming.job import StreamJob, merge_by_sum

_REQUEST_COLUMNS = ("period", "url", "request_id", "requested_at")
_RESPONSE_COLUMNS = ("period", "url", "response_id", "fetched_at")


class ArticleCollection(StreamJob):
    """Maintains the `articles` table: the earliest listing per URL, enriched and cleaned.

    Consumes a stream of feed responses. The stored pages are static and are parsed once at startup.
    """

    def __init__(self, spark: SparkSession, folder: str, responses: DataFrame):
        super().__init__(spark, folder)
        self._pages = pages.build_latest_page_lookup(responses)
        self.articles = self._table(
            "articles",
            f"batch_id bigint, article_pos int, {CLEANED_SCHEMA}",
            merge=lambda df: first_per_group(df, ["url"], LISTING_KEY),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        listings_df = materialize(
            articles.deduplicate_by_url(
                feed.parse_feed(repartition_small_scan(batch_df)), LISTING_KEY
            )
        )
        self.articles.add(
            articles.normalize(pages.with_page_metadata(listings_df, self._pages)),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.articles.read()


class ArticleCounts(StreamJob):
    """Maintains the `counts` table: cleaned article counts per publication day and source.

    Consumes a stream of saved articles. When an earlier version of a URL arrives, the count for
    the version it replaces is retracted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = self._table(
            "counts", "day date, source string, n bigint", merge_by_sum("n")
        )
        self._counted = self._table(
            "counted",
            "url string, article_id bigint, day date, source string",
            merge=lambda df: first_per_group(df, ["url"], ["article_id"]),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        day = utc_date(F.col("published_date")).alias("day")
        incoming_df = materialize(
            articles.clean(batch_df, ["article_id"]).select(
                "url", "article_id", day, "source"
            )
        )
        existing_df = self._counted.read(
            lambda df: df.join(
                broadcast_if_small(incoming_df.select("url")), "url", "left_semi"
            )
        ).select("url", F.struct("article_id", "day", "source").alias("old"))
        upserts_df = incoming_df.join(existing_df, "url", "left").filter(
            F.isnull("old") | (F.col("article_id") < F.col("old.article_id"))
        )
        deltas_df = upserts_df.selectExpr(
            "stack(2, day, source, 1L, old.day, old.source, -1L) AS (day, source, n)"
        )
        # Write `counted` last so that a replayed batch reads the same state as the first attempt.
        self.counts.add(deltas_df.filter(F.isnotnull("day")), batch_id)
        self._counted.add(incoming_df, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class CacheHits(StreamJob):
    """Maintains the `hourly` table: page requests and cache hits per UTC hour.

    Consumes the stream from `cache_traffic`. Hits are final, so they are not kept in state. Misses
    are retained because a matching response may arrive arbitrarily late.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ttl_seconds: int = pages.CACHE_TTL_SECONDS,
    ):
        super().__init__(spark, folder)
        self._cache_seconds = ttl_seconds
        self.hourly = self._table(
            "hourly",
            "hour_start timestamp, n_requests bigint, n_hits bigint",
            merge_by_sum("n_requests", "n_hits"),
        )
        self._responses = self._table(
            "responses",
            "period bigint, url string, response_id bigint, fetched_at timestamp",
            merge=lambda df: df,
            sort_by=["period"],
        )
        self._misses = self._table(
            "misses",
            "period bigint, url string, request_id bigint, requested_at timestamp, n bigint",
            merge=merge_by_sum("n"),
            sort_by=["period"],
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        period = period_number(
            F.coalesce("requested_at", "fetched_at"), self._cache_seconds
        )
        events_df = batch_df.withColumn("period", period)
        requests_df = events_df.select(*_REQUEST_COLUMNS).filter(
            F.isnotnull("request_id")
        )
        responses_df = events_df.select(*_RESPONSE_COLUMNS).filter(
            F.isnotnull("response_id")
        )

        prior_misses_df = self._misses.read(
            _make_url_period_filter(responses_df, +1)
        ).drop("n")
        pending_requests_df = requests_df.withColumn("new", F.lit(1)).union(
            prior_misses_df.withColumn("new", F.lit(0))
        )
        candidate_responses_df = self._responses.read(
            _make_url_period_filter(requests_df, -1)
        ).union(responses_df)
        lookup_results_df = materialize(
            pages.lookup_cached_responses(
                pending_requests_df, candidate_responses_df, self._cache_seconds
            )
        )

        is_new = F.col("new")
        is_hit = F.isnotnull("response_id").cast("int")
        hour_start = (
            period_number(F.col("requested_at"), SECONDS_PER_HOUR) * SECONDS_PER_HOUR
        )
        hourly_cols = {
            "hour_start": F.timestamp_seconds(hour_start),
            "n_requests": is_new,
            "n_hits": is_hit,
        }
        self.hourly.add(lookup_results_df.withColumns(hourly_cols), batch_id)
        self._responses.add(responses_df, batch_id)
        # A new miss adds 1 and a late hit retracts it. Write `misses` last so that a replayed
        # batch reads the same state as the first attempt.
        deltas_df = lookup_results_df.withColumn("n", is_new - is_hit).filter(
            F.isnotnull("url") & (is_new != is_hit)
        )
        self._misses.add(deltas_df, batch_id)

    def result(self) -> DataFrame:
        return self.hourly.read()


def cache_traffic(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Union the page request and page response streams."""
    response_events_df = responses.select("url", "response_id", "fetched_at")
    return requests.unionByName(response_events_df, allowMissingColumns=True)


def _make_url_period_filter(events_df: DataFrame, period_offset: int) -> Transform:
    """Return a filter matching each event's URL at its `period` or `period + period_offset`."""

    def filter_by_url_period(df: DataFrame) -> DataFrame:
        period = F.col("period")
        keys_df = events_df.select(
            "url", F.explode(F.array(period, period + period_offset)).alias("period")
        )
        key_lookup = Lookup(keys_df.distinct(), "period", "url")
        min_period, max_period = key_lookup.rows.agg(
            F.min(period), F.max(period)
        ).first()
        return key_lookup.join(
            df.filter(period.between(min_period, max_period)), "left_semi"
        )

    return filter_by_url_period
