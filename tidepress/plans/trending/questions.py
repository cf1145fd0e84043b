"""Five standard reporting questions answered from the cleaned chart table."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepress.functions import dates
from tidepress.functions.numbers import percent_truncated
from tidepress.functions.text import contains_any, is_blank
from tidepress.operators.frequencies import most_frequent
from tidepress.operators.ranking import first_per_group, top_n_per_group
from tidepress.plans.trending.categories import GAMING, Category

_DIGEST_TYPES = {
    "country": "string",
    "period": "date",
    "rk": "int",
    "label": "string",
    "amount": "bigint",
    "pct": "double",
}


@dataclass(frozen=True)
class Questions:
    """Parameters for the five reporting questions."""

    day: date = date(2024, 4, 1)
    keyword: str = "BTS"
    year: int = 2024
    before_year: int = 2022

    def answers(self, chart_df: DataFrame) -> dict[str, DataFrame]:
        """Return each question's result, keyed by question name."""
        return {
            "top_videos_on_day": top_videos_on_day(chart_df, self.day),
            "keyword_videos_by_country": count_keyword_videos_by_country(
                chart_df, self.keyword
            ),
            "monthly_top_video": monthly_top_video(chart_df, self.year),
            "dominant_category": dominant_category(chart_df, self.before_year),
            "top_channel": top_channel(chart_df),
        }

    def digest(self, answers: Mapping[str, DataFrame]) -> DataFrame:
        """Union all results under a common schema, with nulls in columns that don't apply."""
        video_mapping = {"country": "country", "label": "title", "amount": "view_count"}
        column_mappings = {
            "top_videos_on_day": {
                **video_mapping,
                "period": f"DATE '{self.day}'",
                "rk": "rk",
            },
            "keyword_videos_by_country": {"country": "country", "amount": "ct"},
            "monthly_top_video": {
                **video_mapping,
                "period": "year_month",
                "pct": "likes_ratio",
            },
            "dominant_category": {
                "country": "country",
                "label": "category_title",
                "amount": "total_category_video",
                "pct": "percentage",
            },
            "top_channel": {"label": "channeltitle", "amount": "num_distinct_videos"},
        }
        aligned_dfs = []
        for question, mapping in column_mappings.items():
            select_exprs = (
                f"CAST({mapping.get(column, 'NULL')} AS {dtype}) AS {column}"
                for column, dtype in _DIGEST_TYPES.items()
            )
            aligned_dfs.append(
                answers[question].selectExpr(f"'{question}' AS question", *select_exprs)
            )
        return reduce(lambda left, right: left.union(right), aligned_dfs)


def top_videos_on_day(
    chart_df: DataFrame,
    day: date = Questions.day,
    category: Category = GAMING,
    n: int = 23,
) -> DataFrame:
    """Return each country's `n` most viewed videos for the given category and day."""
    filtered_df = chart_df.filter(
        (F.col("trending_date") == day) & category.matches("category_title")
    )
    order_by = [F.desc_nulls_last("view_count"), F.asc_nulls_last("video_id")]
    return (
        top_n_per_group(filtered_df, ["country"], order_by, n)
        .select("country", "title", "channeltitle", "view_count", "rk")
        .orderBy("country", "rk")
    )


def count_keyword_videos_by_country(
    chart_df: DataFrame, keyword: str = Questions.keyword
) -> DataFrame:
    """Count distinct videos whose title contains `keyword`, per country."""
    return (
        chart_df.filter(contains_any(F.col("title"), [keyword]))
        .groupBy("country")
        .agg(F.count_distinct("video_id").alias("ct"))
        .orderBy(F.desc("ct"), "country")
    )


def reduce_titles_to_keyword(
    chart_df: DataFrame, keyword: str = Questions.keyword
) -> DataFrame:
    """Replace titles that contain `keyword` with the keyword itself, and set the rest to null.

    The keyword count needs nothing more, so this avoids shuffling full titles during cleaning.
    """
    return chart_df.withColumn(
        "title", F.when(contains_any(F.col("title"), [keyword]), keyword)
    )


def monthly_top_video(chart_df: DataFrame, year: int = Questions.year) -> DataFrame:
    """Return the most viewed video per country and month of `year`, with likes per 100 views."""
    year_df = chart_df.filter(dates.in_year(F.col("trending_date"), year)).withColumn(
        "year_month", F.trunc("trending_date", "month")
    )
    order_by = [
        F.desc_nulls_last("view_count"),
        *map(F.asc_nulls_last, ("title", "video_id", "id")),
    ]
    likes_ratio = percent_truncated(F.col("likes"), F.col("view_count")).alias(
        "likes_ratio"
    )
    video_columns = ("title", "channeltitle", "category_title", "view_count")
    return (
        first_per_group(year_df, ["country", "year_month"], order_by)
        .select("country", "year_month", *video_columns, likes_ratio)
        .orderBy("year_month", "country")
    )


def dominant_category(
    chart_df: DataFrame, before_year: int = Questions.before_year
) -> DataFrame:
    """Return each country's top category by distinct videos before `before_year`, with its share.

    A video that changed category counts in each category but only once for its country, so the
    country total uses a separate grouping set instead of summing the category counts.
    """
    counts_df = (
        chart_df.filter(dates.before_year(F.col("trending_date"), before_year))
        .groupingSets(
            [["country", "category_title"], ["country"]], "country", "category_title"
        )
        .agg(
            F.count_distinct("video_id").alias("n"),
            (F.grouping("category_title") == 1).alias("is_total"),
        )
    )
    sort_key = F.struct(-F.col("n"), F.isnull("category_title"), "category_title", "n")
    return (
        counts_df.groupBy("country")
        .agg(
            F.min(F.when(~F.col("is_total"), sort_key)).alias("best"),
            F.max(F.when(F.col("is_total"), F.col("n"))).alias("total_country_video"),
        )
        .select(
            "country",
            "best.category_title",
            F.col("best.n").alias("total_category_video"),
            "total_country_video",
            percent_truncated(F.col("best.n"), F.col("total_country_video")).alias(
                "percentage"
            ),
        )
        .orderBy(F.asc_nulls_last("category_title"), "country")
    )


def top_channel(chart_df: DataFrame) -> DataFrame:
    """Return the channel title with the most distinct videos."""
    video_counts_df = (
        chart_df.filter(~is_blank(F.col("channeltitle")))
        .groupBy("channeltitle")
        .agg(F.count_distinct("video_id").alias("n"))
    )
    return most_frequent(video_counts_df, "channeltitle", 1).withColumnRenamed(
        "n", "num_distinct_videos"
    )
