"""Trending chart queries that run with standard parameters on a directory of input tables.

Queries that run a job publish its tables to a scratch database in the checkpoint directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidepress.plans.trending import (
    categories,
    chart,
    contest,
    evidence,
    history,
    jobs,
    landing,
    questions,
)
from tidepress.plans.trending.contest import Contest
from tidepress.session import cached, materialize, register_temp_view
from tidepress.sources.database import Database
from tidepress.sources.tables import read_table, repartition_small_scan


def list_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landing file with its size and the reader that handles it."""
    lines_df = read_table(spark, data_dir, "trending_lines")
    category_files_df = read_table(spark, data_dir, "category_files")
    return landing.classify_files(landing.file_sizes(lines_df, category_files_df))


def land_trending_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed records that pass strict validation and quarantine the rest."""
    with cached(_read_raw_records(spark, data_dir)) as raw_df:
        return jobs.land_typed(_scratch_database(spark), raw_df)


def rejected_trending_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined records with the field that failed validation, so they can be fixed."""
    return jobs.quarantine(_scratch_database(spark), _read_raw_records(spark, data_dir))


def build_chart_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chart table from the raw records, adding category titles and row ids."""
    db = _scratch_database(spark)
    with cached(_read_raw_records(spark, data_dir)) as raw_df:
        typed_df = jobs.land_typed(db, raw_df)
    return jobs.build_final(db, typed_df, _read_categories(spark, data_dir))


def preview_delivered_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview Germany's ten most viewed landing records on 1 May 2024 to check type casting."""
    typed_df = landing.typed_records(_read_raw_records(spark, data_dir))
    return chart.preview_day(
        typed_df, "DE", date(2024, 5, 1), 10, chart.TIEBREAK_BY_CONTENT
    )


def preview_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview India's 50 most viewed history rows on 12 August 2020 to spot-check a load."""
    return chart.preview_day(
        _read_history(spark, data_dir), "IN", date(2020, 8, 12), 50
    )


def category_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup used in joins, deduplicated to one title per country and category id."""
    return categories.deduplicate_titles(_read_categories(spark, data_dir))


def preview_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview Germany's first 20 categories by id to spot-check the lookup."""
    return categories.preview_categories(_read_categories(spark, data_dir))


def most_repeated_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently repeated category title in the lookup."""
    return categories.most_repeated_category(_read_categories(spark, data_dir))


def single_country_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category titles used by only one country."""
    return categories.single_country_categories(_read_categories(spark, data_dir))


def missing_category_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category ids in the history table that have no title."""
    return chart.missing_category_ids(_read_history(spark, data_dir))


def titles_without_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the video titles in the history table that appear without a channel title."""
    return chart.titles_without_channel(_read_history(spark, data_dir))


def fill_category_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows with blank category titles replaced by the category id."""
    return chart.fill_category_titles(_read_history(spark, data_dir))


def backfill_category_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows with null category titles backfilled from the current lookup."""
    title_lookup = categories.build_title_lookup(_read_categories(spark, data_dir))
    backfilled_df = categories.backfill_titles(
        _read_history(spark, data_dir), title_lookup
    )
    return contest.select_analysis_columns(backfilled_df, "id")


def duplicate_trending_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of the history rows that deduplication removes."""
    return jobs.write_duplicate_ids(
        _scratch_database(spark), chart.duplicates(_read_history(spark, data_dir))
    )


def clean_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return the cleaned chart. The input table is not modified."""
    return jobs.clean(_scratch_database(spark), _read_history(spark, data_dir))


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cleaned chart's row count with the expected count."""
    return chart.check_row_count(_cleaned(spark, data_dir), jobs.EXPECTED_ROWS)


def merge_trending_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries into the cleaned chart and return each row with its merge outcome."""
    db = _scratch_database(spark)
    db.replace("final", _cleaned(spark, data_dir))
    raw_df = _read_raw_records(spark, data_dir)
    return jobs.merge_deliveries(db, raw_df, _read_categories(spark, data_dir)).drop(
        "id"
    )


def top_videos_on_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's 23 most viewed gaming videos on 1 April 2024."""
    return questions.top_videos_on_day(_cleaned(spark, data_dir))


def keyword_videos_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct videos with `BTS` in the title, per country."""
    reduced_df = questions.reduce_titles_to_keyword(_read_history(spark, data_dir))
    return questions.count_keyword_videos_by_country(chart.clean(reduced_df))


def monthly_top_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most viewed video per country and month of 2024, with its likes ratio."""
    return questions.monthly_top_video(_cleaned(spark, data_dir))


def dominant_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's category with the most distinct videos before 2022."""
    return questions.dominant_category(_cleaned(spark, data_dir))


def top_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel title with the most distinct trending videos."""
    return questions.top_channel(_cleaned(spark, data_dir))


def trending_question_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the five chart questions from one cleaned table and return a combined report."""
    db = _scratch_database(spark)
    return jobs.answer_questions(db, db.replace("final", _cleaned(spark, data_dir)))


def analysis_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2024 rows used as ranking input. No titles need backfilling after cleaning."""
    return Contest().entrants(_cleaned(spark, data_dir))


def daily_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank eligible videos per country and day, and register the `daily_rank` temp view."""
    return register_temp_view(
        Contest().ranking(_cleaned(spark, data_dir)), "daily_rank"
    )


def daily_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top video per country and day, and register the `daily_winners` temp view."""
    return register_temp_view(
        materialize(_get_winners(spark, data_dir)), "daily_winners"
    )


def global_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category with the most daily wins across all countries in 2024."""
    return contest.global_pick(_get_winners(spark, data_dir))


def pick_portability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of days won by the global top category, per country."""
    return contest.pick_portability(materialize(_get_winners(spark, data_dir)))


def country_best_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category with the most daily wins in each country."""
    return contest.country_best_category(_get_winners(spark, data_dir))


def category_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a category for a new channel and report whether it applies in every country."""
    return jobs.recommend(_scratch_database(spark), _cleaned(spark, data_dir))


def category_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each category's daily wins across all countries."""
    return evidence.category_wins(_get_winners(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of days won by how-to and gaming videos, per country."""
    return evidence.head_to_head(_get_winners(spark, data_dir))


def win_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of days won by a how-to video, per country."""
    return evidence.win_share(_get_winners(spark, data_dir))


def top_ten_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of days with a how-to video in the top ten, per country."""
    return evidence.top_ten_presence(_get_top_ten(spark, data_dir))


def engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likes and comments per view for how-to and gaming videos in the daily top ten."""
    return evidence.engagement(_get_top_ten(spark, data_dir))


def monthly_win_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the how-to category's share of daily wins across all countries, per month."""
    return evidence.monthly_win_share(_get_winners(spark, data_dir))


def days_to_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median days from publication to a daily win for how-to and gaming videos."""
    return evidence.days_to_trend(_get_winners(spark, data_dir))


def winning_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how-to channels with at least one daily win, per country."""
    return evidence.winning_channels(_get_winners(spark, data_dir))


def title_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fashion keywords in the titles of the daily top ten, per country."""
    return evidence.title_signals(_get_top_ten(spark, data_dir))


def approx_category_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct video count per country, year and category."""
    return history.approx_category_videos(_cleaned(spark, data_dir))


def approx_engagement_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median likes and comments per view for each category."""
    return history.approx_engagement_medians(_cleaned(spark, data_dir))


def category_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact mean and median likes and comments per view for each category."""
    return history.category_engagement(_cleaned(spark, data_dir))


def trending_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's trending streaks per country, with the views gained during each."""
    return history.trending_streaks(_cleaned(spark, data_dir))


def _scratch_database(spark: SparkSession) -> Database:
    return Database.scratch(spark, "trending")


def _read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.split_chart_lines(
        repartition_small_scan(read_table(spark, data_dir, "trending_lines"))
    )


def _read_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.flatten_categories(read_table(spark, data_dir, "category_files"))


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trending_history")


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return chart.clean(_read_history(spark, data_dir))


def _get_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    return Contest().winners(_cleaned(spark, data_dir))


def _get_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    return Contest().leaders(_cleaned(spark, data_dir), 10)
