"""Build, audit and clean the chart table, which has one row per video, country and day."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepress.functions.dates import format_date
from tidepress.functions.text import is_blank, normalize_token
from tidepress.operators.changes import delete_where, update_where
from tidepress.operators.frequencies import concat_distinct_values
from tidepress.operators.joins import Lookup, broadcast_if_small
from tidepress.operators.ranking import (
    duplicate_ids,
    first_per_group,
    flag_duplicates,
    ranked_top_k,
)
from tidepress.plans.trending.landing import FIELDS

KEY = ("video_id", "country", "trending_date")
COLUMNS = (
    "video_id",
    "title",
    "publishedat",
    "channelid",
    "channeltitle",
    "categoryid",
    "category_title",
    "trending_date",
    "view_count",
    "likes",
    "dislikes",
    "comment_count",
    "country",
)

# Tiebreak columns for duplicates with equal view counts. Newly generated ids are random, so
# incoming rows are ordered by their content instead.
TIEBREAK_BY_ID = ("id",)
TIEBREAK_BY_CONTENT = FIELDS

# The error value a spreadsheet writes when it misreads a video id as a formula.
_INVALID_VIDEO_ID = "#NAME?"


def with_category_titles(
    records: DataFrame, title_lookup: Lookup, *extra_cols: str
) -> DataFrame:
    """Join category titles and select `extra_cols`, then the chart columns. Preserves row count."""
    return title_lookup.join(records).select(*extra_cols, *COLUMNS)


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a random UUID `id` to each row. Write the result before joining on this column."""
    return df.select(F.uuid().alias("id"), "*")


def fill_category_titles(chart: DataFrame) -> DataFrame:
    """Fill blank category titles with the category id."""
    return update_where(
        chart,
        _lacks_category_title(),
        {"category_title": F.col("categoryid").cast("string")},
    )


def repair(chart: DataFrame) -> DataFrame:
    """Apply row-level cleaning: fill category titles and drop rows with invalid video ids."""
    has_invalid_id = normalize_token(F.col("video_id")) == _INVALID_VIDEO_ID
    return delete_where(fill_category_titles(chart), has_invalid_id)


def deduplicate_by_views(chart: DataFrame, tiebreakers: tuple[str, ...]) -> DataFrame:
    """Keep the row with the most views for each video, country and day."""
    return first_per_group(chart, KEY, _dedup_order(tiebreakers))


def clean(chart: DataFrame, tiebreakers: tuple[str, ...] = TIEBREAK_BY_ID) -> DataFrame:
    """Repair and deduplicate the chart. Filters on the key are still pushed down to the scan."""
    return deduplicate_by_views(repair(chart), tiebreakers)


def duplicates(
    chart: DataFrame, tiebreakers: tuple[str, ...] = TIEBREAK_BY_ID
) -> DataFrame:
    """Return the `id` of every row that `clean` drops as a duplicate."""
    return duplicate_ids(repair(chart), KEY, _dedup_order((*tiebreakers, "id")), "id")


def repair_and_flag_duplicates(
    chart: DataFrame, tiebreakers: tuple[str, ...] = TIEBREAK_BY_ID
) -> DataFrame:
    """Repair the chart and set `is_duplicate` on the rows that `clean` drops as duplicates."""
    return flag_duplicates(repair(chart), KEY, _dedup_order((*tiebreakers, "id")), "id")


def exclude_ids(chart: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Anti-join on `id`, broadcasting `excluded_ids` if small to avoid shuffling the chart."""
    return chart.join(broadcast_if_small(excluded_ids.select("id")), "id", "left_anti")


def compute_upserts(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return the source rows to upsert into a cleaned chart, with their `id` and `outcome`.

    A new key is `inserted` with a new id. An existing key is `updated`, keeping its id, only if
    the source row has more views. The join uses only the target's key, id and view count.
    """
    key = F.struct(*KEY).alias("key")
    existing = target.select(
        key, F.col("id").alias("old_id"), F.col("view_count").alias("old_views")
    )
    new_views = F.col("view_count")
    old_views = F.col("old_views")
    outcome = F.when(F.isnull("old_id"), "inserted").when(
        (new_views > old_views) | (new_views.isNotNull() & old_views.isNull()),
        "updated",
    )
    return (
        clean(source, TIEBREAK_BY_CONTENT)
        .select("*", key)
        .join(existing, "key", "left")
        .filter(outcome.isNotNull())
        .select(
            F.coalesce("old_id", F.uuid()).alias("id"),
            *COLUMNS,
            outcome.alias("outcome")
        )
    )


def missing_category_ids(chart: DataFrame) -> DataFrame:
    """Return one row listing the category ids without a title, or the string `None` if empty."""
    untitled = chart.filter(_lacks_category_title())
    return concat_distinct_values(untitled, "categoryid").toDF("missing_categoryids")


def titles_without_channel(chart: DataFrame) -> DataFrame:
    """Return the distinct video titles that appear with a blank channel title."""
    titles = chart.filter(is_blank(F.col("channeltitle"))).select("title").distinct()
    return titles.orderBy(F.asc_nulls_last("title"))


def check_row_count(df: DataFrame, expected_rows: int) -> DataFrame:
    """Return one row comparing the actual and expected row counts. A mismatch does not raise."""
    row_count = F.count("*")
    return df.agg(
        row_count.alias("rowcount"),
        F.when(row_count == expected_rows, "PASS").otherwise("FAIL").alias("status"),
        (expected_rows - row_count).alias("diff_to_expected"),
    )


def preview_day(
    chart: DataFrame,
    country: str,
    day: date,
    k: int,
    tiebreakers: tuple[str, ...] = TIEBREAK_BY_ID,
) -> DataFrame:
    """Return the top `k` rows by views for one country and day, with dates as strings."""
    daily_chart = chart.filter(
        (F.col("country") == country) & (F.col("trending_date") == day)
    )
    top_k = ranked_top_k(daily_chart, _dedup_order(("video_id", *tiebreakers)), k)
    return top_k.withColumns(
        {c: format_date(F.col(c)) for c in ("publishedat", "trending_date")}
    )


def _lacks_category_title() -> Column:
    return F.isnotnull("categoryid") & is_blank(F.col("category_title"))


def _dedup_order(tiebreakers: tuple[str, ...]) -> list[Column]:
    return [
        F.desc_nulls_last("view_count"),
        *map(F.asc_nulls_last, dict.fromkeys(tiebreakers)),
    ]
