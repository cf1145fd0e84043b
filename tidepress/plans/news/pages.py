"""Extract metadata from stored page responses and match them to listings and requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepress.functions.dates import SECONDS_PER_HOUR
from tidepress.operators.asof import asof_join_with_ttl
from tidepress.operators.joins import Lookup, apply_bloom_filter
from tidepress.operators.ranking import first_per_group
from tidepress.operators.renewals import find_renewals
from tidepress.plans.news.articles import FIELDS, UNKNOWN
from tidepress.plans.news.feed import LISTING_KEY
from tidepress.session import materialize
from tidepress.sources.html import extract_page_fields
from tidepress.sources.page_bytes import decode_page

CACHE_TTL_SECONDS = SECONDS_PER_HOUR

_SCRAPED_FIELDS = ("author", "published_date", "content")

# Placeholder values for pages with no available content.
_FETCH_FAILED = "Error fetching: "
_BAD_STATUS = "Unavailable"
_NO_PARAGRAPHS = "No content found"
_NEVER_FETCHED = _FETCH_FAILED + "no response"


def page_metadata(
    responses: DataFrame, keep_cols: Sequence[str] = ("response_id", "url")
) -> DataFrame:
    """Each response's `content`, `author` and `published_date`, none of them null."""
    is_success = F.isnull("error") & F.col("status").eqNullSafe(200)
    content = F.coalesce(
        F.concat(F.lit(_FETCH_FAILED), "error"),
        "page.content",
        F.when(is_success, _NO_PARAGRAPHS).otherwise(_BAD_STATUS),
    )
    return responses.withColumn(
        "page", extract_page_fields(F.when(is_success, F.col("html")))
    ).select(
        *keep_cols,
        content.alias("content"),
        F.coalesce("page.author", F.lit(UNKNOWN)).alias("author"),
        F.coalesce("page.published_date", F.lit(UNKNOWN)).alias("published_date"),
    )


def body_metadata(responses: DataFrame) -> DataFrame:
    """Decode each raw `body` and return its `page_metadata`, `n_bytes` and `encoding`."""
    decoded = responses.select(
        "response_id",
        "status",
        "error",
        F.octet_length("body").cast("bigint").alias("n_bytes"),
        decode_page(F.col("body")).alias("decoded"),
    )
    return page_metadata(
        decoded.select("*", "decoded.*"), ("response_id", "n_bytes", "encoding")
    )


def build_latest_page_lookup(
    responses: DataFrame, urls: DataFrame | None = None
) -> Lookup:
    """Build a metadata lookup from the latest response per URL, optionally limited to `urls`."""
    latest = first_per_group(
        responses.select("url", "fetched_at", "response_id"),
        ["url"],
        [F.desc("fetched_at"), F.desc("response_id")],
    )
    if urls is not None:
        latest = latest.join(urls.select("url").distinct(), "url")
    return Lookup(
        _parse_selected_responses(responses, latest).drop("response_id"), "url"
    )


def with_page_metadata(listings: DataFrame, page_lookup: Lookup) -> DataFrame:
    """Enrich listings from `build_latest_page_lookup`, without dropping or duplicating rows."""
    defaults = {"author": UNKNOWN, "published_date": UNKNOWN, "content": _NEVER_FETCHED}
    return page_lookup.join(listings).fillna(defaults).select(*LISTING_KEY, *FIELDS)


def enrich(listings: DataFrame, responses: DataFrame) -> DataFrame:
    """Enrich each listing from the latest response for its URL, regardless of status or age."""
    listings = materialize(listings)
    return with_page_metadata(listings, build_latest_page_lookup(responses, listings))


def lookup_cached_responses(
    requests: DataFrame, responses: DataFrame, ttl_seconds: int = CACHE_TTL_SECONDS
) -> DataFrame:
    """Look up requests `(url, requested_at, ...)` in the cache; flag misses with `needs_fetch`."""
    joined = asof_join_with_ttl(
        requests,
        responses,
        key="url",
        probe_time="requested_at",
        version_time="fetched_at",
        version_id="response_id",
        ttl_seconds=ttl_seconds,
    )
    return joined.withColumn("needs_fetch", F.isnull("response_id"))


def enrich_from_cache(
    listings: DataFrame, responses: DataFrame, ttl_seconds: int = CACHE_TTL_SECONDS
) -> DataFrame:
    """Enrich each listing from the page cached as of its batch's `fetched_at`, if any."""
    requests = materialize(
        listings.selectExpr(*LISTING_KEY, "url", "fetched_at AS requested_at")
    )
    cache_results = materialize(
        lookup_cached_responses(requests, responses, ttl_seconds)
    )
    pages = _parse_selected_responses(
        responses, cache_results.select("response_id").distinct()
    ).drop("url")
    return (
        Lookup(pages, "response_id")
        .join(cache_results)
        .select(*LISTING_KEY, "url", "response_id", "needs_fetch", *_SCRAPED_FIELDS)
    )


def plan_fetches(
    requests: DataFrame, ttl_seconds: int = CACHE_TTL_SECONDS
) -> DataFrame:
    """Return the fetches needed from a cold cache, with the number of requests each one serves."""
    return find_renewals(
        requests.filter(F.col("url") != ""),
        key="url",
        time="requested_at",
        event_id="request_id",
        ttl_seconds=ttl_seconds,
    )


def _parse_selected_responses(responses: DataFrame, selected: DataFrame) -> DataFrame:
    """Return `page_metadata` for the `selected` ids (must be distinct) without shuffling HTML."""
    id_lookup = Lookup(selected.select("response_id"), "response_id")
    if id_lookup.is_small:
        return page_metadata(id_lookup.join(responses, "left_semi"))
    candidates = apply_bloom_filter(responses, id_lookup.rows, "response_id")
    # Use an inner join: Spark would push a semi-join below the parsing and shuffle the raw HTML.
    return page_metadata(candidates).join(id_lookup.rows, "response_id")
