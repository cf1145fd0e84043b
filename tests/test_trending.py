"""Tests for the chart queries against reference SQL, and end-to-end tests for the chart jobs."""

import math
from datetime import date
from unittest.mock import Mock

import pytest

from tests.samples import HEADER
from tests.support import (
    SimulatedJobFailure,
    assert_matches_sql,
    assert_same_rows,
    rows,
    fetch_sql_rows,
    write_files,
)
from tidepress.plans.trending import categories, chart, jobs, landing, queries
from tidepress.plans.trending import duckdb_sql as sql
from tidepress.plans.trending.contest import Contest
from tidepress.plans.trending.questions import Questions
from tidepress.session import create_local_df
from tidepress.sources.database import Database
from tidepress.sources.tables import read_table

EXPECTED_UNORDERED = {
    queries.list_landing_files: sql.LANDING_FILES,
    queries.land_trending_typed: sql.TYPED_RECORDS,
    queries.rejected_trending_records: sql.REJECTED_RECORDS,
    queries.preview_delivered_day: sql.DELIVERED_DAY_PREVIEW,
    queries.preview_day: sql.STORED_DAY_PREVIEW,
    queries.category_lookup: sql.CATEGORY_LOOKUP,
    queries.preview_categories: sql.CATEGORY_PREVIEW,
    queries.most_repeated_category: sql.MOST_REPEATED_CATEGORY,
    queries.missing_category_ids: sql.MISSING_CATEGORY_IDS,
    queries.fill_category_titles: sql.FILLED_CATEGORY_TITLES,
    queries.backfill_category_titles: sql.BACKFILLED_CATEGORY_TITLES,
    queries.duplicate_trending_rows: sql.DUPLICATE_IDS,
    queries.clean_trending: sql.CLEANED_CHART,
    queries.check_row_count: sql.ROW_COUNT_CHECK,
    queries.merge_trending_deliveries: sql.MERGED_DELIVERIES,
    queries.top_channel: sql.TOP_CHANNEL,
    queries.trending_question_report: sql.QUESTION_REPORT,
    queries.analysis_base: sql.ANALYSIS_BASE,
    queries.daily_rank: sql.DAILY_RANK,
    queries.daily_winners: sql.DAILY_WINNERS,
    queries.global_pick: sql.GLOBAL_TOP_CATEGORY,
    queries.category_recommendation: sql.CATEGORY_RECOMMENDATION,
    queries.engagement: sql.ENGAGEMENT,
    queries.days_to_trend: sql.DAYS_TO_TREND,
    queries.category_engagement: sql.CATEGORY_ENGAGEMENT,
    queries.trending_runs: sql.TRENDING_STREAKS,
}
EXPECTED_ORDERED = {
    queries.single_country_categories: sql.SINGLE_COUNTRY_CATEGORIES,
    queries.titles_without_channel: sql.TITLES_WITHOUT_CHANNEL,
    queries.top_videos_on_day: sql.TOP_VIDEOS_ON_DAY,
    queries.keyword_videos_by_country: sql.KEYWORD_VIDEOS_BY_COUNTRY,
    queries.monthly_top_video: sql.MONTHLY_TOP_VIDEO,
    queries.dominant_category: sql.DOMINANT_CATEGORY,
    queries.pick_portability: sql.GLOBAL_CATEGORY_WIN_SHARE,
    queries.country_best_category: sql.COUNTRY_BEST_CATEGORY,
    queries.category_wins: sql.CATEGORY_WINS,
    queries.head_to_head: sql.HEAD_TO_HEAD,
    queries.win_share: sql.WIN_SHARE,
    queries.top_ten_presence: sql.TOP_TEN_PRESENCE,
    queries.monthly_win_share: sql.MONTHLY_WIN_SHARE,
    queries.winning_channels: sql.WINNING_CHANNELS,
    queries.title_signals: sql.TITLE_KEYWORD_COUNTS,
}
EXPECTED = EXPECTED_UNORDERED | EXPECTED_ORDERED


def make_csv_record(video_id, category_id, day, views, title="t"):
    return f"{video_id},{title},2024-01-01,c,Channel,{category_id},{day},{views},1,0,1"


def make_chart_csv(*records):
    return "\n".join([HEADER, *records, ""])


LANDING_FILES = {
    "drop_1/US_trending_data.csv": make_chart_csv(
        make_csv_record("a", 20, "2024-01-02", 9, title='"two\nlines, ""quoted"""'),
        make_csv_record("a", 20, "2024-01-02", 5),
        make_csv_record("b", 10, "2024-01-02", 99),
        make_csv_record("c", 77, "2024-01-03", "N/A"),
        make_csv_record("#NAME?", 20, "2024-01-03", 1),
        make_csv_record("d", 20, "2024-02-30", 1),
    ),
    "drop_1/DE_trending_data.csv": make_chart_csv(
        *[make_csv_record("a", 20, "2023-01-02", 1)] * 2
    ),
    "drop_1/FR_trending_data.csv.bak": make_chart_csv(
        make_csv_record("z", 20, "2024-01-02", 1)
    ),
    "look_up/US_category_id.json": '{"items": [{"id": "20", "snippet": {"title": "Gaming"}}]}',
}
EXPECTED_SUMMARY = [
    ("US", 5, 3, 2, "77", 1, "77", 50.0),
    ("DE", 2, 1, 0, None, 0, "77", None),
]


@pytest.fixture
def folder(tmp_path):
    return write_files(tmp_path / "landing", LANDING_FILES)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(
        query(spark, data_dir), data_dir, EXPECTED[query], query in EXPECTED_ORDERED
    )


@pytest.mark.parametrize(
    "query",
    [queries.clean_trending, queries.merge_trending_deliveries, queries.daily_rank],
)
def test_large_input_code_paths_match_reference_sql(spark, odd_dir, as_if_large, query):
    assert_matches_sql(query(spark, odd_dir), odd_dir, EXPECTED[query])


@pytest.mark.parametrize(
    "query",
    [
        queries.missing_category_ids,
        queries.clean_trending,
        queries.category_recommendation,
    ],
)
def test_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), empty_dir, EXPECTED[query])


def test_every_ingested_row_has_unique_id(spark, data_dir):
    final_df = queries.build_chart_table(spark, data_dir)
    assert_matches_sql(final_df.drop("id"), data_dir, sql.DELIVERED_CHART)
    assert final_df.select("id").dropna().distinct().count() == final_df.count()


def test_daily_winners_registers_temp_view(spark, odd_dir):
    winners_df = queries.daily_winners(spark, odd_dir)
    assert_same_rows(rows(spark.sql("SELECT * FROM daily_winners")), rows(winners_df))


def test_daily_rank_registers_ranked_analysis_base_as_temp_view(spark, data_dir):
    queries.daily_rank(spark, data_dir)
    base_rows = rows(queries.analysis_base(spark, data_dir))
    assert_same_rows(rows(spark.table("daily_rank").drop("rk")), base_rows)


@pytest.mark.parametrize("extra", ['"etag": 1, "etag": 2', '"etag": "LONG"'])
def test_flatten_categories_handles_duplicate_keys_and_oversized_fields(spark, extra):
    extra = extra.replace("LONG", "x" * 21_000_000)
    entry = '{%s, "id": 19.5, "snippet": {"title": "Gaming"}}' % extra
    # The last document is deliberately truncated for the test.
    json_texts = [
        '{"items": [%s, 7]}' % entry,
        '{"only": %s}' % entry,
        '{"items": [%s' % entry,
    ]
    files = [(f"{n}_category_id.json", text) for n, text in enumerate(json_texts)]
    documents_df = create_local_df(spark, "file_path string, json_text string", files)
    result_df = categories.flatten_categories(documents_df)
    assert sorted(rows(result_df)) == [("0", 20, "Gaming"), ("1", 20, "Gaming")]


def test_ingest_preserves_all_records_after_unbalanced_quote(db, tmp_path):
    records = [
        make_csv_record(n, 20, "2024-01-02", 1, '"a, b"' if n % 9 else "t")
        for n in range(1002)
    ]
    # The quoting of this record is deliberately malformed for the test.
    records[1] = make_csv_record(1, 20, "2024-01-02", 1, title='"never closed')
    input_dir = write_files(
        tmp_path / "in", {"_late/US_trending_data.csv": make_chart_csv(*records)}
    )
    video_ids = rows(jobs.ingest(db, input_dir).select("video_id"))
    assert sorted(int(video_id) for (video_id,) in video_ids) == [*range(1002)]


def test_approx_video_counts_are_within_five_percent(spark, data_dir):
    exact_counts = fetch_sql_rows(
        data_dir,
        f"""
        SELECT country, year(trending_date), category_title, count(*), count(DISTINCT video_id)
        FROM ({sql.CLEANED_CHART}) WHERE trending_date IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        row[:4]: row[4] for row in rows(queries.approx_category_videos(spark, data_dir))
    }
    assert estimates == pytest.approx(
        {row[:4]: row[4] for row in exact_counts}, rel=0.05
    )


def test_approx_medians_are_within_one_percent_rank_error(spark, data_dir):
    rates = fetch_sql_rows(
        data_dir,
        f"""
        SELECT category_title, count(*), list(100.0::DOUBLE * likes / nullif(view_count, 0)),
               list(1000.0::DOUBLE * comment_count / nullif(view_count, 0))
        FROM ({sql.CLEANED_CHART}) GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in rows(queries.approx_engagement_medians(spark, data_dir))
    }
    assert estimates.keys() == {row[:2] for row in rates}
    for row in rates:
        for estimate, values in zip(estimates[row[:2]], row[2:]):
            non_null = sorted(value for value in values if value is not None)
            near_median = non_null[
                max(int(0.49 * len(non_null)) - 1, 0) : math.ceil(0.51 * len(non_null))
                + 1
            ]
            assert estimate in (near_median or [None])


def test_ingest_quarantines_bad_records_and_is_idempotent(spark, db, folder):
    for _ in range(2):
        final_df = jobs.ingest(db, folder)
    tables = ("trending_raw", "trending", "quarantine", "category", "final")
    assert [spark.table(f"{db.name}.{table}").count() for table in tables] == [
        8,
        7,
        1,
        1,
        7,
    ]
    rejected_df = db.read("quarantine").select("file_path", "bad_field", "video_id")
    assert rows(rejected_df) == [("drop_1/US_trending_data.csv", "trending_date", "d")]
    multiline_df = final_df.filter("view_count = 9").select(
        "country", "title", "category_title"
    )
    assert rows(multiline_df) == [("US", 'two\nlines, "quoted"', "Gaming")]


def test_clean_audits_before_cleaning_and_is_idempotent(db, folder):
    cleaned_rows = rows(jobs.clean(db, jobs.ingest(db, folder), expected_rows=5))
    assert rows(db.read("missing_category_ids")) == [("10,20,77",)]
    assert rows(db.read("row_count_check")) == [(4, "FAIL", 1)]
    assert db.read("duplicates").count() == 2

    assert_same_rows(
        rows(jobs.clean(db, db.read("final"), expected_rows=4)), cleaned_rows
    )
    assert rows(db.read("row_count_check")) == [(4, "PASS", 0)]


def test_merge_preserves_existing_ids_and_is_idempotent(spark, db, folder, tmp_path):
    existing_df = db.replace("final", chart.clean(jobs.ingest(db, folder)))
    corrections = make_chart_csv(
        make_csv_record("a", 20, "2024-01-02", 9, title="no more views"),
        make_csv_record("c", 20, "2024-01-03", 0),
        make_csv_record("", 20, "", 1),
    )
    corrections_dir = write_files(
        tmp_path / "later", {"US_trending_data.csv": corrections}
    )
    raw_df = landing.scan_chart_files(spark, corrections_dir)

    merged_df = jobs.merge_deliveries(db, raw_df, db.read("category"))
    outcomes = dict(
        rows(merged_df.filter("country = 'US'").select("video_id", "outcome"))
    )
    assert outcomes == {"a": "kept", "b": "kept", "c": "updated", None: "inserted"}
    key_cols = ["id", *chart.KEY]
    assert set(rows(existing_df.select(key_cols))) < set(
        rows(db.read("final").select(key_cols))
    )

    rerun_df = jobs.merge_deliveries(db, raw_df, db.read("category"))
    assert set(rows(rerun_df.select("outcome"))) == {("kept",)}
    assert_same_rows(rows(db.read("final")), rows(merged_df.drop("outcome")))


def test_pipeline_resumes_after_failure_and_restarts_on_new_files(
    spark, db, folder, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(jobs, "recommend", Mock(side_effect=SimulatedJobFailure))
        with pytest.raises(SimulatedJobFailure):
            jobs.files_to_recommendation(db, folder)

    for completed_step in ("ingest", "audit", "apply_audit", "answer_questions"):
        monkeypatch.setattr(jobs, completed_step, Mock(side_effect=SimulatedJobFailure))
    reopened_db = Database(spark, db.name, db.location)
    assert_same_rows(
        rows(jobs.files_to_recommendation(reopened_db, folder)), EXPECTED_SUMMARY
    )
    assert db.read("duplicates").count() == 2 and db.has("title_signals")

    write_files(tmp_path / "landing", {"drop_2/GB_trending_data.csv": make_chart_csv()})
    with pytest.raises(SimulatedJobFailure):
        jobs.files_to_recommendation(reopened_db, folder)


def test_questions_and_contest_respect_custom_parameters(spark, db, odd_dir):
    cleaned_df = chart.clean(read_table(spark, odd_dir, "trending_history"))
    params = Questions(
        day=date(2022, 1, 1), keyword="HAUL", year=2021, before_year=2024
    )
    expected_sql = sql.QUESTION_REPORT.replace("< '2022-01-01'", "< '2024-01-01'")
    for old, new in {
        "2024-04-01": "2022-01-01",
        "'bts'": "'haul'",
        "= 2024": "= 2021",
    }.items():
        expected_sql = expected_sql.replace(old, new)
    assert_matches_sql(
        jobs.answer_questions(db, cleaned_df, params), odd_dir, expected_sql
    )

    rules = Contest(year=2021, excluded_titles=("Tier",), excluded_ids=())
    expected_sql = sql.CATEGORY_RECOMMENDATION.replace("2024", "2021").replace(
        "(10, 24)", "(-1)"
    )
    expected_sql = expected_sql.replace("'MUSIC', 'ENTERTAINMENT'", "'TIER'")
    assert_matches_sql(jobs.recommend(db, cleaned_df, rules), odd_dir, expected_sql)
