"""Category statistics and video trending streaks over the full chart history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepress.functions.numbers import safe_ratio
from tidepress.operators.distributions import mean_median

# 2^14 HyperLogLog registers give a relative standard error of 0.8%.
_SKETCH_BITS = 14
# The rank error of an approximate median is at most 1/10,000 of the row count.
_QUANTILE_ACCURACY = 10_000


def engagement_rates() -> dict[str, Column]:
    """Return likes per 100 views and comments per 1,000 views; null if views are zero or null."""
    views = F.col("view_count")
    return {
        "likes_pct": safe_ratio(F.col("likes"), views, 100),
        "comments_per_1000": safe_ratio(F.col("comment_count"), views, 1000),
    }


def approx_category_videos(chart: DataFrame) -> DataFrame:
    """Return row and approximate distinct video counts per country, year and category title."""
    # Hash the ids because the HLL sketch ignores empty strings.
    video_hash = F.when(F.isnotnull("video_id"), F.xxhash64("video_id"))
    approx_videos = F.hll_sketch_estimate(F.hll_sketch_agg(video_hash, _SKETCH_BITS))
    return (
        chart.dropna(subset=["trending_date"])
        .groupBy(
            "country", F.year("trending_date").alias("trending_year"), "category_title"
        )
        .agg(F.count("*").alias("n_rows"), approx_videos.alias("approx_videos"))
    )


def approx_engagement_medians(chart: DataFrame) -> DataFrame:
    """Return the row count and approximate median of each engagement rate per category title."""
    medians = [
        F.percentile_approx(rate, 0.5, _QUANTILE_ACCURACY).alias(f"med_{name}")
        for name, rate in engagement_rates().items()
    ]
    return chart.groupBy("category_title").agg(F.count("*").alias("n_rows"), *medians)


def category_engagement(chart: DataFrame) -> DataFrame:
    """Return the exact mean and median of each engagement rate per category title."""
    return mean_median(chart, ["category_title"], engagement_rates(), row_id="id")


def trending_streaks(chart: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive days that a video is on a country's cleaned chart.

    Each window partition has at most one row per day, so its size is bounded by the date range.
    """
    partition_cols = ("country", "video_id")
    day = F.col("trending_date")
    # Gaps and islands: the date minus the row number is constant within a streak.
    streak_id = F.unix_date(day) - F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(day)
    )
    return (
        chart.dropna(subset=["video_id", "trending_date"])
        .withColumn("stretch", streak_id)
        .groupBy(*partition_cols, "stretch")
        .agg(
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            F.count("*").cast("int").alias("n_days"),
            F.min_by("category_title", day).alias("category_title"),
            (F.max_by("view_count", day) - F.min_by("view_count", day)).alias(
                "views_gained"
            ),
        )
        .drop("stretch")
    )
