"""Run the jobs for video charts, news and PDF collections."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tidepress.operators.frequencies import value_counts
from tidepress.plans.corpus import jobs as corpus_jobs
from tidepress.plans.corpus import queries as corpus_queries
from tidepress.plans.corpus.lexicon import Lexicon
from tidepress.plans.news import feed
from tidepress.plans.news import jobs as news_jobs
from tidepress.plans.news import queries as news_queries
from tidepress.plans.trending import jobs as chart_jobs
from tidepress.plans.trending import queries as chart_queries
from tidepress.plans.trending.contest import Contest
from tidepress.plans.trending.landing import classify_files, scan_chart_files
from tidepress.plans.trending.questions import Questions
from tidepress.session import build_session
from tidepress.sources.csv_export import CsvExport
from tidepress.sources.database import Database
from tidepress.sources.files import list_files
from tidepress.sources.tables import read_table, repartition_small_scan
from tidepress.streaming import queries as stream_queries

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def _discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


STREAMS = _discover_queries(stream_queries)
QUERIES = _discover_queries(chart_queries, news_queries, corpus_queries) | STREAMS


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tidepress").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    args.run(spark, args).show(args.rows, truncate=80)


def inventory(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List a landing folder, and show which files the chart jobs would read."""
    files = list_files(spark, args.folder, path_regex=args.matching)
    return classify_files(files).orderBy("file_path")


def charts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """From a folder of chart deliveries to each country's best category; resumes after a stop."""
    questions = Questions(args.day, args.keyword, args.year, args.before_year)
    rules = Contest(args.year, tuple(args.exclude_titles), tuple(args.exclude_ids))
    db = _get_chart_database(spark, args)
    return chart_jobs.files_to_recommendation(
        db, args.folder, questions, rules, args.expected_rows
    )


def merge_charts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert a folder of new deliveries into the chart table that `charts` built."""
    db = _get_chart_database(spark, args)
    raw = chart_jobs.land_raw(db, scan_chart_files(spark, args.folder))
    return value_counts(
        chart_jobs.merge_deliveries(db, raw, db.read("category")), "outcome"
    )


def news(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Collect headlines or search results, export and clean them, and report on them."""
    selection = feed.Selection(args.search, args.category, args.country)
    db = Database(spark, args.database, args.location)
    export = CsvExport(spark, args.export)
    return news_jobs.feed_to_report(
        db, *_read_feed_and_pages(spark, args.data_dir), export, selection
    )


def clean_articles(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace a CSV export of articles by its cleaned rows."""
    return news_jobs.clean_export(CsvExport(spark, args.export))


def archive_articles(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add the feed's new URLs to an archive of cleaned articles."""
    archive = news_jobs.open_archive(spark, args.archive)
    merged = news_jobs.merge_into_archive(
        archive, *_read_feed_and_pages(spark, args.data_dir)
    )
    return value_counts(merged, "outcome")


def pdfs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Extract a folder of PDFs, and profile them, find their topics or clusters, or do all that."""
    db = Database(spark, args.database, args.location)
    if args.analysis == "extract":
        return corpus_jobs.extract_folder(db, args.folder)
    if not args.lexicon:
        logging.getLogger(__name__).warning(
            "Without --lexicon, nouns keep their plural endings."
        )
    lexicon = (
        Lexicon.read(spark, args.lexicon)
        if args.lexicon
        else Lexicon.basic_english(spark)
    )
    if args.analysis == "profile":
        return corpus_jobs.profile_folder(db, args.folder, lexicon)
    if args.analysis == "themes":
        return corpus_jobs.folder_to_themes(db, args.folder, lexicon, args.k)
    if args.analysis == "topics":
        return corpus_jobs.fit_folder_topics(db, args.folder, lexicon, args.k)
    return corpus_jobs.fit_folder_clusters(db, args.folder, lexicon.stop_words, args.k)


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one named analysis over a folder of input tables."""
    result = QUERIES[args.name](spark, args.data_dir)
    if not args.output:
        return result
    result.write.parquet(args.output)
    return spark.read.parquet(args.output)


def catch_up(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Let a streaming job process the files that have arrived since its last run."""
    return STREAMS[args.name](spark, args.data_dir, args.state)


def _format_query_help(queries: Mapping[str, Callable[..., DataFrame]]) -> str:
    return "\n".join(
        f"{name}: {function.__doc__}" for name, function in queries.items()
    )


def _get_chart_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    partitioning = {"final": ["trending_date"]} if args.partition_by_day else None
    return Database(spark, args.database, args.location, partitioning)


def _read_feed_and_pages(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        repartition_small_scan(read_table(spark, data_dir, t))
        for t in ("feed_batches", "page_responses")
    ]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidepress", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of your Spark settings"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument(
        "--rows", type=int, default=50, help="rows of the result to print"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Command, *shared: argparse.ArgumentParser
    ) -> Callable[..., argparse.Action]:
        name = run.__name__.replace("_", "-")
        summary = run.__doc__
        command = commands.add_parser(
            name, parents=shared, help=summary, description=summary
        )
        command.formatter_class = argparse.RawTextHelpFormatter
        command.set_defaults(run=run)
        return command.add_argument

    publishing = argparse.ArgumentParser(add_help=False)
    publishing.add_argument(
        "--database", required=True, help="database for the result tables"
    )
    publishing.add_argument(
        "--location", help="its folder; by default in Spark's warehouse"
    )
    deliveries = argparse.ArgumentParser(add_help=False, parents=[publishing])
    deliveries.add_argument(
        "folder", help="folder of chart CSV and category JSON files"
    )
    deliveries.add_argument(
        "--partition-by-day", action="store_true", help="for large charts"
    )
    tables = argparse.ArgumentParser(add_help=False)
    tables.add_argument("data_dir", help="folder of input tables")

    option = add(inventory)
    option("folder", help="folder of chart CSV and category JSON files")
    option(
        "--matching",
        metavar="REGEX",
        help="list only the paths that match it as a whole",
    )

    option = add(charts, deliveries)
    option("--day", type=date.fromisoformat, default=Questions.day)
    option("--keyword", default=Questions.keyword)
    option("--year", type=int, default=Questions.year)
    option("--before-year", type=int, default=Questions.before_year)
    option("--exclude-titles", nargs="*", default=Contest.excluded_titles)
    option("--exclude-ids", nargs="*", type=int, default=Contest.excluded_ids)
    option("--expected-rows", type=int, default=chart_jobs.EXPECTED_ROWS)

    add(merge_charts, deliveries)

    option = add(news, tables, publishing)
    option("export", help="folder for the CSV export")
    option(
        "--search", default=feed.Selection.search, help="overrides category and country"
    )
    option("--category", choices=feed.CATEGORIES, default=feed.Selection.category)
    option("--country", choices=feed.COUNTRIES, default=feed.Selection.country)

    option = add(clean_articles)
    option("export", help="folder of the CSV export")

    option = add(archive_articles, tables)
    option("archive", help="folder of the archive table")

    option = add(pdfs, publishing)
    option("analysis", choices=("extract", "profile", "topics", "clusters", "themes"))
    option("folder", help="folder of PDF files")
    option("--lexicon", help="folder with the tables stop_words and noun_lexicon")
    option("-k", type=int, default=5, help="number of topics or clusters")

    option = add(query, tables)
    option("name", choices=QUERIES, metavar="name", help=_format_query_help(QUERIES))
    option("--output", help="new folder for the whole result, as Parquet")

    option = add(catch_up, tables)
    option("name", choices=STREAMS, metavar="name", help=_format_query_help(STREAMS))
    option("state", help="folder for the job's progress and tables")
    return parser
