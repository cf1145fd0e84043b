"""Reports that evaluate a category using the daily winners and top ten from a `Contest`.

The inputs cover one year with at most ten rows per country and day, regardless of chart size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepress.functions.numbers import percent_rounded, round_half_up
from tidepress.functions.text import contains_any, label_groups
from tidepress.operators.frequencies import flag_counts, value_counts
from tidepress.plans.trending.categories import GAMING, HOWTO, Category
from tidepress.plans.trending.contest import COUNTRY_DAY
from tidepress.plans.trending.history import engagement_rates

# Keywords to match in video titles for each fashion topic.
FASHION_KEYWORDS = {
    "haul": ("haul",),
    "outfit": ("outfit",),
    "lookbook": ("lookbook",),
    "shoe": ("sneaker", "shoes"),
}


def build_evidence_reports(
    winners: DataFrame, top_ten: DataFrame
) -> dict[str, DataFrame]:
    """Return all reports for the how-to versus gaming comparison, keyed by name."""
    return {
        "category_wins": category_wins(winners),
        "head_to_head": head_to_head(winners),
        "win_share": win_share(winners),
        "top_ten_presence": top_ten_presence(top_ten),
        "engagement": engagement(top_ten),
        "monthly_win_share": monthly_win_share(winners),
        "days_to_trend": days_to_trend(winners),
        "winning_channels": winning_channels(winners),
        "title_signals": title_signals(top_ten),
    }


def category_wins(winners: DataFrame) -> DataFrame:
    """Count the country-days won per category title and id."""
    return (
        value_counts(winners, "cat_title", "categoryid")
        .orderBy(F.desc("n"), "cat_title", "categoryid")
        .withColumnRenamed("n", "days_as_top_global")
    )


def head_to_head(
    winners: DataFrame, category: Category = HOWTO, other: Category = GAMING
) -> DataFrame:
    """Return the days won by each of two categories, and their difference, per country."""
    wins_col = f"{category.name}_wins"
    other_wins_col = f"{other.name}_wins"
    diff_col = f"diff_{category.name}_minus_{other.name}"
    return (
        flag_counts(
            winners,
            "country",
            {wins_col: category.matches(), other_wins_col: other.matches()},
        )
        .select(
            "country",
            wins_col,
            other_wins_col,
            (F.col(wins_col) - F.col(other_wins_col)).alias(diff_col),
        )
        .orderBy(F.desc(diff_col), F.desc(wins_col), "country")
    )


def win_share(winners: DataFrame, category: Category = HOWTO) -> DataFrame:
    """Return the percentage of days won by the category in each country."""
    daily_flags = winners.select("country", category.matches().alias("holds"))
    return _share_of_days(daily_flags, f"pct_days_{category.name}_wins")


def top_ten_presence(top_ten: DataFrame, category: Category = HOWTO) -> DataFrame:
    """Return the percentage of days on which the category appears in each country's top ten."""
    daily_flags = top_ten.groupBy(*COUNTRY_DAY).agg(
        F.bool_or(category.matches()).alias("holds")
    )
    return _share_of_days(daily_flags, f"pct_days_with_{category.name}_in_top10")


def engagement(
    top_ten: DataFrame, categories: Sequence[Category] = (HOWTO, GAMING)
) -> DataFrame:
    """Return the mean and median like and comment rates per category."""
    agg_exprs = [
        round_half_up(agg_func(rate)).alias(f"{prefix}_{name}")
        for name, rate in engagement_rates().items()
        for prefix, agg_func in (("avg", F.avg), ("med", F.median))
    ]
    return _grouped(top_ten, categories).groupBy("grp").agg(*agg_exprs).orderBy("grp")


def monthly_win_share(winners: DataFrame, category: Category = HOWTO) -> DataFrame:
    """Return total country-days per month, with the count and percentage won by the category."""
    month = F.trunc("day_dt", "month").alias("year_month")
    wins_col = f"{category.name}_days"
    return (
        flag_counts(winners, month, {wins_col: category.matches()})
        .withColumn(
            f"{category.name}_share_pct", percent_rounded(F.col(wins_col), F.col("n"))
        )
        .withColumnRenamed("n", "total_days")
        .orderBy("year_month")
    )


def days_to_trend(
    winners: DataFrame, categories: Sequence[Category] = (HOWTO, GAMING)
) -> DataFrame:
    """Return the median number of days from publication to each daily win, per category."""
    return (
        _grouped(winners.dropna(subset=["pub_dt"]), categories)
        .groupBy("grp")
        .agg(F.median(F.datediff("day_dt", "pub_dt")).alias("med_days_to_trend"))
        .orderBy("grp")
    )


def winning_channels(winners: DataFrame, category: Category = HOWTO) -> DataFrame:
    """Count the distinct channels with a daily win in the category, per country."""
    output_col = f"distinct_{category.name}_channels_with_wins"
    channel_count = F.count_distinct(F.when(category.matches(), F.col("channeltitle")))
    return (
        winners.groupBy("country")
        .agg(channel_count.alias(output_col))
        .orderBy(F.desc(output_col), "country")
    )


def title_signals(
    top_ten: DataFrame, topic_keywords: Mapping[str, Sequence[str]] = FASHION_KEYWORDS
) -> DataFrame:
    """Count rows with a title keyword match per country and topic, sorted by the last topic."""
    flags = {
        f"{topic}_mentions": contains_any(F.col("title"), keywords)
        for topic, keywords in topic_keywords.items()
    }
    mentions = flag_counts(top_ten, "country", flags).drop("n")
    return mentions.orderBy(F.desc(mentions.columns[-1]), "country")


def _share_of_days(daily_flags: DataFrame, output_col: str) -> DataFrame:
    pct = percent_rounded(F.count_if("holds"), F.count("*"))
    return (
        daily_flags.groupBy("country")
        .agg(pct.alias(output_col))
        .orderBy(F.desc(output_col), "country")
    )


def _grouped(df: DataFrame, categories: Sequence[Category]) -> DataFrame:
    """Filter to the given categories and add the first matching category's label as `grp`."""
    group_label = label_groups(
        {category.label: category.matches() for category in categories}
    )
    return df.withColumn("grp", group_label).dropna(subset=["grp"])
