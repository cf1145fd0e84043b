"""Test news queries against SQL or Python references, and check the jobs' output files and tables."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest

from tests import plain
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    rows,
    fetch_sql_rows,
    write_files,
)
from tidepress.plans.news import articles, jobs, queries
from tidepress.plans.news import duckdb_sql as sql
from tidepress.plans.news.feed import Selection, parse_feed
from tidepress.session import create_local_df
from tidepress.sources.csv_export import CsvExport
from tidepress.sources.page_bytes import decode_body
from tidepress.sources.tables import read_table

EXPECTED = {
    queries.parse_article_feed: sql.FEED_LISTINGS,
    queries.top_headlines: sql.TOP_HEADLINES,
    queries.search_articles: sql.SEARCH_RESULTS,
    queries.fresh_responses: sql.FRESH_RESPONSES,
    queries.plan_page_fetches: sql.PLANNED_FETCHES,
    queries.article_csv_round_trip: sql.READ_BACK_ARTICLES,
    queries.article_summaries: sql.ARTICLE_SUMMARIES,
    queries.top_sources: sql.TOP_SOURCES,
    queries.source_share: sql.SOURCE_SHARE,
    queries.articles_per_day: sql.ARTICLES_PER_DAY,
    queries.longest_titles: sql.LONGEST_TITLES,
    queries.weekday_source_table: sql.WEEKDAY_SOURCE_TABLE,
    queries.weekday_source_matrix: sql.WEEKDAY_SOURCE_MATRIX,
    queries.content_word_weights: sql.CONTENT_WORD_WEIGHTS,
    queries.source_top_terms: sql.SOURCE_TOP_TERMS,
}


def is_headline(listing):
    return listing["asked"] == ["general", "us", "en"]


def is_search_result(listing):
    fields = [(listing[name] or "").lower() for name in ("title", "description")]
    has_all_terms = all(
        any(term in field for field in fields) for term in ("solar", "market")
    )
    return has_all_terms and listing["asked"][2] == "en"


@pytest.fixture
def feed_and_pages(spark, odd_dir):
    return [
        read_table(spark, odd_dir, name) for name in ("feed_batches", "page_responses")
    ]


def read_exported_csv(export):
    return [
        path.read_bytes() for path in sorted(Path(export.current_path()).glob("*.csv"))
    ]


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, EXPECTED[query])


@pytest.mark.parametrize(
    "query",
    [queries.fresh_responses, queries.plan_page_fetches, queries.content_word_weights],
)
def test_large_input_code_paths_match_reference_sql(spark, odd_dir, as_if_large, query):
    assert_matches_sql(query(spark, odd_dir), odd_dir, EXPECTED[query])


@pytest.mark.parametrize(
    "query", [queries.plan_page_fetches, queries.article_csv_round_trip]
)
def test_queries_handle_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), empty_dir, EXPECTED[query])


def test_page_metadata_matches_reference(spark, data_dir):
    expected = []
    for url, responses in plain.responses_by_url(data_dir).items():
        for _, response_id, *page in responses:
            author, published, content = plain.scrape(*page)
            expected.append((response_id, url, content, author, published))
    assert_same_rows(rows(queries.extract_page_metadata(spark, data_dir)), expected)


@pytest.mark.parametrize(
    ("query", "wanted"),
    [
        (queries.enrich_articles, bool),
        (queries.collect_headlines, is_headline),
        (queries.collect_search_results, is_search_result),
    ],
)
def test_listings_are_enriched_from_latest_page(spark, data_dir, query, wanted):
    expected = plain.enrich_articles(data_dir, wanted)
    assert expected
    assert_same_rows(rows(query(spark, data_dir)), expected)


def test_enrichment_without_broadcast_matches_reference(spark, odd_dir, as_if_large):
    assert_same_rows(
        rows(queries.enrich_articles(spark, odd_dir)), plain.enrich_articles(odd_dir)
    )


def test_enrich_from_cache_uses_only_pages_within_ttl(spark, data_dir):
    responses = plain.responses_by_url(data_dir)
    expected = []
    for listing in plain.listings(data_dir):
        url, fetched_at = listing["url"], listing["fetched_at"]
        fresh_pages = [
            page
            for page in responses[url]
            if fetched_at - timedelta(hours=1) < page[0] <= fetched_at
        ]
        cache_hit = (
            (max(fresh_pages)[1], False, *plain.scrape(*max(fresh_pages)[2:]))
            if fresh_pages
            else None
        )
        expected.append(
            (*listing["key"], url, *(cache_hit or (None, True, None, None, None)))
        )
    assert_same_rows(rows(queries.enrich_from_cache(spark, data_dir)), expected)


def test_news_report_matches_reference(spark, data_dir):
    cleaned = plain.clean_articles(plain.enrich_articles(data_dir, is_headline))
    _, _, titles, _, sources, _, dates, _, _ = zip(*cleaned)
    daily_counts = Counter(f"{ts:%Y-%m-%d}" for ts in dates if ts)
    weekday_counts = Counter(
        (source, f"{ts:%A}") for source, ts in zip(sources, dates) if ts
    )
    longest_titles = sorted(titles, key=lambda title: (-len(title), title))[:10]
    expected = [
        *(
            ("top_sources", source, None, n)
            for source, n in plain.most_common(sources, 10)
        ),
        *(("per_day", day, None, n) for day, n in daily_counts.items()),
        *(("longest_titles", title, None, len(title)) for title in longest_titles),
        *(("weekday_source", *pair, n) for pair, n in weekday_counts.items()),
    ]
    assert_same_rows(rows(queries.feed_to_news_report(spark, data_dir)), expected)


def test_archive_keeps_the_first_version_of_each_url(spark, data_dir):
    incoming = {
        row[3]: (*row[2:], "inserted")
        for row in plain.clean_articles(plain.enrich_articles(data_dir))
    }
    existing = {
        row[2]: (*row[1:], "kept")
        for row in fetch_sql_rows(data_dir, sql.CLEANED_ARTICLES)
    }
    assert_same_rows(
        rows(queries.merge_article_archive(spark, data_dir)),
        (incoming | existing).values(),
    )


def test_merge_into_archive_is_idempotent(spark, feed_and_pages, tmp_path):
    archive = jobs.open_archive(spark, str(tmp_path))
    first_run_df = jobs.merge_into_archive(archive, *feed_and_pages)
    second_run_df = jobs.merge_into_archive(archive, *feed_and_pages)
    assert set(rows(second_run_df.select("outcome"))) == {("kept",)}
    assert_same_rows(rows(archive.read()), rows(first_run_df.drop("outcome")))


@pytest.mark.parametrize("asked", [{"category": "weather"}, {"country": "US"}])
def test_article_filter_rejects_unknown_category_or_country(asked):
    with pytest.raises(ValueError, match="is not one of"):
        Selection(**asked)


def test_search_ignores_case_order_category_and_country(feed_and_pages, odd_dir):
    batches_df, _ = feed_and_pages
    result_df = Selection(" MARKET\tSolar ", "sports", "fr").listings(batches_df)
    assert_matches_sql(result_df, odd_dir, sql.SEARCH_RESULTS)
    assert_matches_sql(
        Selection(search=" \t").listings(batches_df), odd_dir, sql.TOP_HEADLINES
    )


def test_export_is_unchanged_by_rerun_or_empty_result(
    spark, db, feed_and_pages, tmp_path
):
    export = CsvExport(spark, str(tmp_path / "export"))
    jobs.feed_to_report(db, *feed_and_pages, export)
    first_run_csv = read_exported_csv(export)
    assert export.header() == list(articles.FIELDS)

    jobs.feed_to_report(db, *feed_and_pages, export)
    assert read_exported_csv(export) == first_run_csv

    export_path = export.current_path()
    assert (
        rows(jobs.feed_to_report(db, *feed_and_pages, export, Selection("absent")))
        == []
    )
    assert export.current_path() == export_path


def test_clean_export_overwrites_export_and_is_idempotent(spark, data_dir, tmp_path):
    export = CsvExport(spark, str(tmp_path))
    export.write(read_table(spark, data_dir, "saved_articles"))
    for _ in range(2):
        assert_matches_sql(jobs.clean_export(export), data_dir, sql.CLEANED_ARTICLES)
    saved_df = export.read(f"article_id bigint, {jobs.CLEANED_SCHEMA}")
    assert_matches_sql(saved_df, data_dir, sql.CLEANED_ARTICLES)


def test_clean_export_without_ids_keeps_first_row_per_url(spark, tmp_path):
    lines = [
        ",".join(articles.FIELDS),
        "z,u,s,a,2025-03-05T10:00:00.123456Z,d,c",
        "a,u,,,,,",
    ]
    export = CsvExport(spark, write_files(tmp_path, {"articles.csv": "\n".join(lines)}))
    jobs.clean_export(export)
    ((title, published),) = rows(export.read("title string, published_date timestamp"))
    assert (title, published.isoformat()) == ("z", "2025-03-05T10:00:00.123456+00:00")


@pytest.mark.parametrize("extra", ['"etag": 1, "etag": 2', '"etag": "LONG"'])
def test_parse_feed_handles_duplicate_keys_and_oversized_fields(spark, extra):
    articles_json = (
        '[{"title": null, "url": "u", "source": {"name": "é"}}, 3, {"source": null}]'
    )
    baseline_payload = '{"articles": %s}' % articles_json
    payload = '{%s, "articles": %s}' % (
        extra.replace("LONG", "x" * 21_000_000),
        articles_json,
    )
    # All but the first two payloads are intentionally invalid.
    payloads = [
        baseline_payload,
        payload,
        payload[:-1],
        payload.replace("3", "NaN"),
        "",
        None,
    ]
    batches_df = create_local_df(
        spark, "batch_id int, payload string", enumerate(payloads)
    )
    actual = rows(parse_feed(batches_df))
    assert sorted(row[:2] for row in actual) == [(0, 0), (0, 2), (1, 0), (1, 2)]
    assert {row[1:] for row in actual if row[0] == 1} == {
        row[1:] for row in actual if row[0] == 0
    }


@pytest.mark.parametrize(
    ("body", "encoding", "ending"),
    [
        (b"", "utf-8", ""),
        (b"\xef\xbb\xbf<meta charset=koi8-r>\xff", "utf-8", ">\ufffd"),
        (b"\xfe\xff\x00\xe9", "utf-16be", "é"),
        (
            b"<!-- <meta charset=utf-8> --><META CHARSET='Windows-1251'>\xe9",
            "windows-1251",
            "й",
        ),
        (
            b'<meta http-equiv=Content-Type content="text/html; charset=koi8-r">\xe9',
            "koi8-r",
            "И",
        ),
        (b"<meta charset=unheard-of>\xc3\xa9", "utf-8", "é"),
        (b"\x93\x81", "windows-1252", "“\ufffd"),
    ],
)
def test_decode_body_detects_encoding_from_bytes(body, encoding, ending):
    # The response bodies are synthetic, including the undecodable bytes.
    detected_encoding, text = decode_body(body)
    assert (
        detected_encoding == encoding
        and text.endswith(ending)
        and not text.startswith("\ufeff")
    )
