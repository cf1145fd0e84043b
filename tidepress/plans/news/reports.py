"""Reports on cleaned articles. Dates and weekdays are in UTC."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepress.functions.dates import WEEKDAYS, format_date, utc_date, weekday_name
from tidepress.operators.frequencies import (
    crosstab,
    most_frequent,
    top_k_share,
    value_counts,
)
from tidepress.operators.ranking import ranked_top_k
from tidepress.plans.corpus.phrases import build_raw_word_cloud
from tidepress.plans.corpus.tfidf import fit_tfidf
from tidepress.session import materialize


def top_sources(articles: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` sources by article count."""
    return most_frequent(value_counts(articles, "source"), "source", k)


def source_share(articles: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` sources, each with its share of their combined article count."""
    return top_k_share(value_counts(articles, "source"), "source", k)


def articles_per_day(articles: DataFrame) -> DataFrame:
    """Count articles per day, omitting days with no articles."""
    return value_counts(filter_dated_articles(articles), "day").orderBy("day")


def longest_titles(articles: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` longest article titles."""
    lengths = articles.select("title", F.length("title").alias("title_length"))
    return ranked_top_k(lengths, [F.desc("title_length"), "title"], k)


def weekday_source_table(articles: DataFrame) -> DataFrame:
    """Count articles per source, pivoted by weekday. Weekdays with no articles at all are null."""
    return crosstab(filter_dated_articles(articles), "source", "weekday", WEEKDAYS)


def weekday_source_matrix(articles: DataFrame) -> DataFrame:
    """Unpivot `weekday_source_table` to long format, numbering weekdays from Monday = 1."""
    cells = F.array(
        *(F.struct(F.lit(d).alias("weekday"), F.col(d).alias("n")) for d in WEEKDAYS)
    )
    return (
        weekday_source_table(articles)
        .select("source", F.posexplode(cells).alias("place", "cell"))
        .select(
            (F.col("place") + 1).alias("weekday_no"), "cell.weekday", "source", "cell.n"
        )
    )


def content_word_weights(
    articles: DataFrame, stop_words: DataFrame, k: int = 200
) -> DataFrame:
    """Return the top `k` words and phrases for a word cloud of article content."""
    return build_raw_word_cloud(
        articles.select(F.col("content").alias("text")), stop_words, k
    )


def source_top_terms(
    articles: DataFrame, stop_words: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` terms per source by mean TF-IDF weight."""
    documents = materialize(articles.select("source", F.col("content").alias("text")))
    weights, vectors = fit_tfidf(documents, stop_words)
    return weights.top_terms(vectors, "source", k).drop("n_docs")


def filter_dated_articles(articles: DataFrame) -> DataFrame:
    """Keep articles with a publication date and add `day` and `weekday` columns."""
    day = F.explode(F.array(utc_date(F.col("published_date"))))
    # The explode blocks predicate pushdown, which would cause each date to be parsed twice.
    dated_articles = articles.withColumn("day", day).filter(F.isnotnull("day"))
    return dated_articles.withColumn("weekday", weekday_name(F.col("day")))


def build_standard_reports(articles: DataFrame) -> dict[str, DataFrame]:
    """Build the four standard reports, keyed by name."""
    return {
        "top_sources": top_sources(articles),
        "per_day": articles_per_day(articles),
        "longest_titles": longest_titles(articles),
        "weekday_source": value_counts(
            filter_dated_articles(articles), "weekday", "source"
        ),
    }


def digest(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the output of `build_standard_reports` into `(report, label, weekday, n)` rows."""
    null_weekday = F.lit(None).cast("string")
    projections = {
        "top_sources": ("source", null_weekday, "n"),
        "per_day": (format_date(F.col("day")), null_weekday, "n"),
        "longest_titles": ("title", null_weekday, "title_length"),
        "weekday_source": ("source", "weekday", "n"),
    }
    combined, *rest = (
        reports[name].select(F.lit(name), *cols) for name, cols in projections.items()
    )
    for report in rest:
        combined = combined.union(report)
    return combined.toDF("report", "label", "weekday", "n")
