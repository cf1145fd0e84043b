"""Streaming jobs for chart CSV records `(line_id, file_path, line_no, csv_text)`."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepress.functions.dates import in_year
from tidepress.operators.joins import Lookup
from tidepress.operators.ranking import first_per_group
from tidepress.plans.trending import chart, landing
from tidepress.plans.trending.categories import build_title_lookup
from tidepress.plans.trending.contest import COUNTRY_DAY, Contest
from tidepress.session import cached, run_concurrently
from tidepress.sources.tables import CHART_SCHEMA, repartition_small_scan
from tidepress.streaming.job import StreamJob

_QUARANTINE_SCHEMA = ", ".join(
    f"{name} string" for name in ("file_path", "bad_field", *landing.FIELDS, "country")
)
_WINNERS_SCHEMA = (
    "country string, day_dt date, video_id string, title string, channeltitle string, "
    "categoryid bigint, cat_title string, view_count bigint, revision bigint"
)


class _DeliveryJob(StreamJob):
    """Parses incoming records, adds category titles and appends invalid records to `quarantine`."""

    def __init__(self, spark: SparkSession, folder: str, categories_df: DataFrame):
        super().__init__(spark, folder)
        self.quarantine = self._table("quarantine", _QUARANTINE_SCHEMA)
        self._titles = build_title_lookup(categories_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            landing.split_chart_lines(repartition_small_scan(batch_df), "line_id")
        ) as raw_df:
            valid_df = chart.with_category_titles(
                landing.typed_records(raw_df), self._titles, "line_id"
            )
            run_concurrently(
                self.spark,
                lambda: self._accept(valid_df, batch_id),
                lambda: self.quarantine.add(landing.rejected_records(raw_df), batch_id),
            )

    @abstractmethod
    def _accept(self, valid_df: DataFrame, batch_id: int) -> None:
        """Write the valid records of a micro-batch."""


class ChartLanding(_DeliveryJob):
    """Appends every valid record to the `landed` table exactly once."""

    def __init__(self, spark: SparkSession, folder: str, categories_df: DataFrame):
        super().__init__(spark, folder, categories_df)
        self.landed = self._table("landed", f"line_id bigint, {CHART_SCHEMA}")

    def result(self) -> DataFrame:
        return self.landed.read()

    def _accept(self, valid_df: DataFrame, batch_id: int) -> None:
        self.landed.add(valid_df, batch_id)


class ChartUpsert(_DeliveryJob):
    """Upserts cleaned records into `chart`, keeping the most viewed per video, country and day."""

    def __init__(self, spark: SparkSession, folder: str, categories_df: DataFrame):
        super().__init__(spark, folder, categories_df)
        self.chart = self._table(
            "chart",
            CHART_SCHEMA,
            merge=lambda df: chart.deduplicate_by_views(df, chart.TIEBREAK_BY_CONTENT),
            sort_by=["trending_date", "country"],
        )

    def result(self) -> DataFrame:
        return self.chart.read()

    def _accept(self, valid_df: DataFrame, batch_id: int) -> None:
        self.chart.add(chart.repair(valid_df), batch_id)


class DailyWinners(ChartUpsert):
    """Also maintains the `winners` table by recomputing each country-day affected by a batch.

    A running maximum is not sufficient: a correction can move the winner into an excluded
    category, in which case a previously lower-ranked video becomes the winner.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        categories_df: DataFrame,
        rules: Contest = Contest(),
    ):
        super().__init__(spark, folder, categories_df)
        self._rules = rules
        self._decisions = self._table(
            "winners",
            _WINNERS_SCHEMA,
            merge=lambda df: first_per_group(df, COUNTRY_DAY, [F.desc("revision")]),
        )

    def result(self) -> DataFrame:
        # A country-day with no eligible videos left is stored as a tombstone with a null winner.
        return self._decisions.read().filter(F.isnotnull("categoryid")).drop("revision")

    def _accept(self, valid_df: DataFrame, batch_id: int) -> None:
        incoming_df = self.chart.add(chart.repair(valid_df), batch_id)
        day = F.col("trending_date")
        join_keys = ("country", "trending_date")
        contest_year_df = incoming_df.filter(in_year(day, self._rules.year))
        affected_keys = Lookup(
            contest_year_df.select(*join_keys).distinct(), *join_keys
        )
        # Collect the dates (at most 366) as literals so the filter is pushed down to the Parquet scan.
        is_affected_day = day.isin(
            affected_keys.rows.agg(F.collect_set(day)).first()[0]
        )
        affected_chart_df = self.chart.read(
            lambda df: affected_keys.join(df.filter(is_affected_day), "left_semi")
        )
        winners_df = affected_keys.rows.toDF(*COUNTRY_DAY).join(
            self._rules.winners(affected_chart_df), list(COUNTRY_DAY), "left"
        )
        revision = F.lit(batch_id).cast("bigint")
        self._decisions.add(winners_df.withColumn("revision", revision), batch_id)
