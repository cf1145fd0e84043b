"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from tests.support import get_physical_plan
from tidepress.plans.corpus import queries as corpus
from tidepress.plans.corpus.counts import term_frequencies
from tidepress.plans.corpus.lexicon import Lexicon
from tidepress.plans.corpus.tfidf import TermWeights
from tidepress.plans.news import pages
from tidepress.plans.news import queries as news
from tidepress.plans.trending import chart, landing
from tidepress.plans.trending import queries as trending
from tidepress.sources.pdf import extract_pdf_text
from tidepress.sources.tables import read_table


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def get_scanned_columns(df):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return set(re.findall(r"(\w+):", ",".join(schemas)))


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (trending.top_videos_on_day, "EqualTo(trending_date,2024-04-01)"),
        (trending.monthly_top_video, "GreaterThanOrEqual(trending_date,2024-01-01)"),
        (trending.dominant_category, "LessThan(trending_date,2022-01-01)"),
        (trending.win_share, "LessThanOrEqual(trending_date,2024-12-31)"),
        (news.top_headlines, "EqualTo(category,general)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_dir, query, pushed):
    assert (
        pushed
        in re.search(r"PushedFilters: .*", get_physical_plan(query(spark, sample_dir)))[
            0
        ]
    )


def test_unused_columns_are_pruned(spark, sample_dir):
    assert get_scanned_columns(news.top_sources(spark, sample_dir)) == {
        "article_id",
        "url",
        "source",
    }
    assert "html" not in get_scanned_columns(news.fresh_responses(spark, sample_dir))
    assert "title" not in get_scanned_columns(trending.win_share(spark, sample_dir))


def test_partial_window_group_limit_precedes_both_shuffles(spark, sample_dir):
    plan = get_physical_plan(trending.top_ten_presence(spark, sample_dir))
    assert re.findall(r"row_number\(\), (\d+), Partial", plan) == ["1", "10"]


def test_cache_lookup_uses_no_join(spark, sample_dir):
    assert not any(
        "Join" in name
        for name in get_plan_operators(news.fresh_responses(spark, sample_dir))
    )


def test_csv_record_is_parsed_once(spark, sample_dir):
    raw_df = landing.split_chart_lines(read_table(spark, sample_dir, "trending_lines"))
    assert get_physical_plan(landing.typed_records(raw_df)).count("from_csv(") == 1


def test_documents_are_encoded_without_shuffle(spark, sample_dir):
    documents_df = read_table(spark, sample_dir, "submission_texts")
    assert "Exchange" not in get_plan_operators(
        Lexicon.read(spark, sample_dir).tokens(documents_df)
    )
    assert set(
        get_plan_operators(TermWeights(("aa",), (1.0,)).vectors(documents_df))
    ) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
    }


def test_html_is_not_shuffled_for_large_selection(spark, sample_dir, as_if_large):
    responses_df = read_table(spark, sample_dir, "page_responses")
    plan = get_physical_plan(
        pages._parse_selected_responses(
            responses_df, responses_df.filter("response_id % 2 = 0")
        )
    )
    shuffle_and_sort_nodes = re.findall(
        r"^\(\d+\) (?:Exchange|Sort)\b.*\nInput .*", plan, re.MULTILINE
    )
    assert shuffle_and_sort_nodes and not any(
        "html" in node for node in shuffle_and_sort_nodes
    )


def test_chart_cleaning_shuffles_by_natural_key_not_row_id(spark, odd_dir, as_if_large):
    plan = get_physical_plan(
        chart.repair_and_flag_duplicates(read_table(spark, odd_dir, "trending_history"))
    )
    assert set(re.findall(r"hashpartitioning\((\w+)#", plan)) == {"video_id"}


def test_python_udfs_are_evaluated_once_per_row(spark, sample_dir):
    documents_df = read_table(spark, sample_dir, "submission_texts")
    for result_df in (
        news.extract_page_metadata(spark, sample_dir),
        extract_pdf_text(read_table(spark, sample_dir, "submission_files")).filter(
            "readable"
        ),
        term_frequencies(Lexicon.read(spark, sample_dir).tokens(documents_df)),
    ):
        assert get_plan_operators(result_df).count("ArrowEvalPython") == 1


def test_topic_distributions_are_inferred_once(spark, odd_dir):
    assert (
        get_physical_plan(corpus.document_topic_mix(spark, odd_dir)).count("infer(")
        == 1
    )
