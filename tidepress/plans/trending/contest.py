"""Recommend a category for a new channel based on which ranks first in the most daily charts."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepress.functions.dates import in_year
from tidepress.functions.numbers import percent_rounded
from tidepress.operators.frequencies import most_frequent, value_counts
from tidepress.operators.ranking import first_per_group, rank_within, top_n_per_group

COUNTRY_DAY = ("country", "day_dt")


@dataclass(frozen=True)
class Contest:
    """Eligibility rules for each country's daily ranking: a year and the categories to exclude.

    Music (id 10) and Entertainment (id 24) are excluded by default, by title or id. Pass the
    cleaned chart, so that a duplicate is never ranked in place of an excluded row.
    """

    year: int = 2024
    excluded_titles: tuple[str, ...] = ("MUSIC", "ENTERTAINMENT")
    excluded_ids: tuple[int, ...] = (10, 24)

    def entrants(self, chart: DataFrame) -> DataFrame:
        """Return the rows eligible for ranking. Rows with a null category id are excluded."""
        return select_analysis_columns(
            chart.filter(
                in_year(F.col("trending_date"), self.year)
                & F.isnotnull("categoryid")
                & ~F.col("categoryid").isin(list(self.excluded_ids))
                & ~F.upper("category_title").isin(
                    [t.upper() for t in self.excluded_titles]
                )
            )
        )

    def ranking(self, chart: DataFrame) -> DataFrame:
        """Return all eligible rows with `rk`, their rank by views within each country and day."""
        return rank_within(self.entrants(chart), COUNTRY_DAY, _order_by_views())

    def leaders(self, chart: DataFrame, n: int = 10) -> DataFrame:
        """Return the top `n` eligible rows per country and day without computing a full ranking."""
        return top_n_per_group(self.entrants(chart), COUNTRY_DAY, _order_by_views(), n)

    def winners(self, chart: DataFrame) -> DataFrame:
        """Return the most viewed eligible video for each country and day."""
        return self.leaders(chart, 1).drop("rk")

    def recommendation(self, reports: Mapping[str, DataFrame]) -> DataFrame:
        """Union the three tables from `build_recommendation_reports` as sections of one report."""

        def with_section(title: str, df: DataFrame) -> DataFrame:
            return df.select(F.lit(title).alias("section"), "*")

        global_top = with_section(
            f"GLOBAL_RECOMMENDATION ({self.year})", reports["global_pick"]
        )
        win_share = with_section(
            f"PORTABILITY (share of {self.year} days won by global pick)",
            reports["pick_portability"].withColumnRenamed(
                "pct_days_global_pick_wins", "pct"
            ),
        )
        country_best = with_section(
            f"COUNTRY_BEST ({self.year})",
            reports["country_best_category"].withColumnRenamed(
                "best_category", "category"
            ),
        )
        return (
            global_top.unionByName(win_share, allowMissingColumns=True)
            .unionByName(country_best, allowMissingColumns=True)
            .select("section", "country", "category", "days_won", "pct")
        )


def select_analysis_columns(chart: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `extra_cols`, then the chart columns used for analysis under their analysis names."""
    return chart.selectExpr(
        *extra_cols,
        "country",
        "trending_date AS day_dt",
        "publishedat AS pub_dt",
        "video_id",
        "title",
        "channeltitle",
        "categoryid",
        "category_title AS cat_title",
        "view_count",
        "likes",
        "comment_count",
    )


def build_recommendation_reports(winners: DataFrame) -> dict[str, DataFrame]:
    """Return the three recommendation reports, keyed by name. Reads `winners` several times."""
    return {
        "global_pick": global_pick(winners),
        "pick_portability": pick_portability(winners),
        "country_best_category": country_best_category(winners),
    }


def global_pick(winners: DataFrame) -> DataFrame:
    """Return the category that won the most country-days, breaking ties by ascending title."""
    win_counts = value_counts(winners, "cat_title")
    return most_frequent(win_counts, "cat_title", 1).toDF("category", "days_won")


def pick_portability(winners: DataFrame) -> DataFrame:
    """Return the percentage of days won by the global top category in each country."""
    top_category = global_pick(winners).select("category").scalar()
    win_pct = percent_rounded(
        F.count_if(F.col("cat_title") == F.col("category")), F.count("*")
    )
    return (
        winners.withColumn("category", top_category)
        .groupBy("country", "category")
        .agg(win_pct.alias("pct_days_global_pick_wins"))
        .orderBy(F.desc("pct_days_global_pick_wins"), "country")
    )


def country_best_category(winners: DataFrame) -> DataFrame:
    """Return the category with the most wins per country, breaking ties by ascending title."""
    win_counts = value_counts(winners, "country", "cat_title")
    country_best = first_per_group(win_counts, ["country"], [F.desc("n"), "cat_title"])
    return country_best.toDF("country", "best_category", "days_won").orderBy("country")


def country_summary(
    ingested: DataFrame, cleaned: DataFrame, winners: DataFrame
) -> DataFrame:
    """Summarize each country: ingested and cleaned row counts, local and global top categories."""

    def count_by_country(df: DataFrame, output_col: str) -> DataFrame:
        return value_counts(df, "country").withColumnRenamed("n", output_col)

    return (
        count_by_country(ingested, "rows_ingested")
        .join(count_by_country(cleaned, "rows_clean"), "country", "left")
        .join(count_by_country(winners, "days"), "country", "left")
        .join(country_best_category(winners), "country", "left")
        .withColumn("global_pick", global_pick(winners).select("category").scalar())
        .join(pick_portability(winners).drop("category"), "country", "left")
        .fillna(0, ["rows_clean", "days", "days_won"])
    )


def _order_by_views() -> list[Column]:
    return [F.desc_nulls_last("view_count"), F.asc_nulls_last("video_id")]
