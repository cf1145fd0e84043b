"""Tests that streaming jobs match batch results regardless of micro-batching and restarts."""

import random
from collections import Counter
from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException

from tests import plain
from tests.samples import EDGE_CASE_TABLES, START
from tests.support import (
    SimulatedJobFailure,
    assert_matches_sql,
    assert_same_rows,
    rows,
    write_table,
)
from tidepress.plans.corpus.lexicon import Lexicon
from tidepress.plans.trending.categories import flatten_categories
from tidepress.plans.trending.duckdb_sql import REJECTED_RECORDS
from tidepress.sources.incremental import IncrementalTable
from tidepress.sources.tables import read_table, stream_table
from tidepress.streaming import duckdb_sql as sql
from tidepress.streaming import queries
from tidepress.streaming.corpus import PdfWordCounts
from tidepress.streaming.job import StreamJob
from tidepress.streaming.news import (
    ArticleCollection,
    ArticleCounts,
    CacheHits,
    cache_traffic,
)
from tidepress.streaming.trending import ChartLanding, DailyWinners

EXPECTED = {
    queries.stream_trending_landing: sql.LANDED_RECORDS,
    queries.stream_trending_upsert: sql.UPSERTED_CHART,
    queries.stream_daily_winners: sql.DAILY_WINNERS,
    queries.stream_articles_per_day: sql.ARTICLE_COUNTS,
    queries.stream_cache_hits: sql.HOURLY_CACHE_HITS,
}


def reference_word_frequencies(data_dir):
    tokens = plain.clean_tokens(data_dir, list(plain.read_pdf_texts(data_dir).values()))
    term_counts = Counter(term for document in tokens for term in document)
    document_frequencies = Counter(
        term for document in tokens for term in set(document)
    )
    return [(term, n, document_frequencies[term]) for term, n in term_counts.items()]


@pytest.fixture
def categories(spark, odd_dir):
    return flatten_categories(read_table(spark, odd_dir, "category_files"))


@pytest.fixture
def run_with_stops(spark, tmp_path, monkeypatch):
    """Return a runner that feeds edge-case tables to a job in three randomized micro-batches.

    In the second micro-batch, the job fails and is restarted after each table write.
    """
    original_add = IncrementalTable.add
    failed_paths = set()

    def add_then_fail(table, new_rows, batch_id):
        stored_df = original_add(table, new_rows, batch_id)
        if batch_id == 1 and table.folder.path not in failed_paths:
            failed_paths.add(table.folder.path)
            raise SimulatedJobFailure("stopped by the test")
        return stored_df

    def run(
        make_job: Callable[[str], StreamJob], *table_names: str, combine=lambda df: df
    ):
        monkeypatch.setattr(IncrementalTable, "add", add_then_fail)
        for part in range(3):
            for name in table_names:
                shuffled = random.Random(0).sample(
                    EDGE_CASE_TABLES[name], len(EDGE_CASE_TABLES[name])
                )
                write_table(tmp_path, name, shuffled[part::3], part)
            stream_df = combine(
                *(stream_table(spark, str(tmp_path), name) for name in table_names)
            )
            while True:
                job = make_job(str(tmp_path / "job"))
                try:
                    job.catch_up(stream_df)
                    break
                except StreamingQueryException as error:
                    assert "stopped by the test" in str(error)
        assert failed_paths
        return job

    return run


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), sample_dir, EXPECTED[query])


def test_collected_articles_match_python_reference(spark, sample_dir):
    result_df = queries.stream_collect_articles(spark, sample_dir)
    assert_same_rows(
        rows(result_df), plain.clean_articles(plain.enrich_articles(sample_dir))
    )


def test_word_counts_match_python_reference(spark, sample_dir):
    result_df = queries.stream_pdf_word_counts(spark, sample_dir)
    assert_same_rows(rows(result_df), reference_word_frequencies(sample_dir))


def test_landing_appends_each_record_exactly_once(
    spark, odd_dir, categories, run_with_stops
):
    job = run_with_stops(
        lambda folder: ChartLanding(spark, folder, categories), "trending_lines"
    )
    assert_matches_sql(job.result(), odd_dir, sql.LANDED_RECORDS)
    assert_matches_sql(job.quarantine.read(), odd_dir, REJECTED_RECORDS)


def test_chart_and_winners_recover_from_failures(
    spark, odd_dir, categories, run_with_stops
):
    job = run_with_stops(
        lambda folder: DailyWinners(spark, folder, categories), "trending_lines"
    )
    assert_matches_sql(job.chart.read(), odd_dir, sql.UPSERTED_CHART)
    assert_matches_sql(job.result(), odd_dir, sql.DAILY_WINNERS)


def test_daily_winner_is_recomputed_after_correction(spark, categories, tmp_path):
    job = DailyWinners(spark, str(tmp_path / "job"), categories)

    def ingest_and_get_winners(part, *entries):
        records = [
            f"{video},t,,c,c,{category_id},2024-05-01,{views}"
            for video, category_id, views in entries
        ]
        lines = [
            (n, "US_trending_data.csv", 2, START, text)
            for n, text in enumerate(records)
        ]
        write_table(tmp_path, "trending_lines", lines, part)
        winners_df = job.catch_up(stream_table(spark, str(tmp_path), "trending_lines"))
        return rows(winners_df.select("video_id"))

    assert ingest_and_get_winners(0, ("first", 20, 9), ("second", 26, 5)) == [
        ("first",)
    ]
    assert ingest_and_get_winners(1, ("first", 10, 10)) == [("second",)]
    assert ingest_and_get_winners(2, ("second", 24, 6)) == []


def test_article_collection_recovers_from_failures(spark, odd_dir, run_with_stops):
    responses_df = read_table(spark, odd_dir, "page_responses")
    job = run_with_stops(
        lambda folder: ArticleCollection(spark, folder, responses_df), "feed_batches"
    )
    assert_same_rows(
        rows(job.result()), plain.clean_articles(plain.enrich_articles(odd_dir))
    )


def test_article_counts_retract_superseded_versions(spark, odd_dir, run_with_stops):
    job = run_with_stops(lambda folder: ArticleCounts(spark, folder), "saved_articles")
    assert_matches_sql(job.result(), odd_dir, sql.ARTICLE_COUNTS)


def test_late_responses_turn_cache_misses_into_hits(spark, odd_dir, run_with_stops):
    table_names = ("page_requests", "page_responses")
    job = run_with_stops(
        lambda folder: CacheHits(spark, folder), *table_names, combine=cache_traffic
    )
    assert_matches_sql(job.result(), odd_dir, sql.HOURLY_CACHE_HITS)


def test_word_counts_include_each_file_exactly_once(spark, odd_dir, run_with_stops):
    lexicon = Lexicon.read(spark, odd_dir)
    job = run_with_stops(
        lambda folder: PdfWordCounts(spark, folder, lexicon), "submission_files"
    )
    assert_same_rows(rows(job.result()), reference_word_frequencies(odd_dir))
    texts_df = job.documents.read().select("file_path", "text")
    assert_same_rows(rows(texts_df), plain.read_pdf_texts(odd_dir).items())
    unreadable_paths = sorted(path for path, _ in rows(job.unreadable_files.read()))
    assert unreadable_paths == ["cut.pdf", "empty.pdf", "page.pdf"]
