"""Chart pipeline jobs, from source files to a category recommendation for a new channel.

Source files contain overlapping and revised records, so they are ingested as is and then cleaned
to one row per video, country and day. An audit records pending changes first, since they cannot be
recovered after cleaning. The question, recommendation and evidence reports all derive from the same
cleaned table. Each job writes its results as tables, and a rerun overwrites them.
"""

import hashlib
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepress.plans.trending import categories, chart, contest, evidence, landing
from tidepress.plans.trending.contest import Contest
from tidepress.plans.trending.questions import Questions
from tidepress.session import run_concurrently
from tidepress.sources.database import Database
from tidepress.sources.files import folder_fingerprint

# Row count of the cleaned table for the ten countries' charts from August 2020 to April 2024.
EXPECTED_ROWS = 2_597_494

log = logging.getLogger(__name__)


def land_raw(db: Database, raw: DataFrame) -> DataFrame:
    """Write raw records to `trending_raw` so that the CSV is parsed only once."""
    return db.replace("trending_raw", raw)


def quarantine(db: Database, raw: DataFrame) -> DataFrame:
    """Write records with an invalid date or category id to `quarantine`."""
    return db.replace("quarantine", landing.rejected_records(raw))


def land_typed(db: Database, raw: DataFrame) -> DataFrame:
    """Write valid records to `trending` and rejected records to `quarantine`."""
    tables = {
        "trending": landing.typed_records(raw),
        "quarantine": landing.rejected_records(raw),
    }
    return db.replace_all(tables)["trending"]


def land_categories(db: Database, folder: str) -> DataFrame:
    """Flatten a folder's category files and write the entries to `category`."""
    documents = categories.scan_category_files(db.spark, folder)
    return db.replace("category", categories.flatten_categories(documents))


def build_final(db: Database, typed: DataFrame, category: DataFrame) -> DataFrame:
    """Write typed records with category titles and row ids to `final`, and check the row count."""
    enriched = chart.with_category_titles(
        typed, categories.build_title_lookup(category)
    )
    final = db.replace("final", chart.with_row_id(enriched))
    final_count, typed_count = run_concurrently(db.spark, final.count, typed.count)
    if final_count != typed_count:
        raise RuntimeError(
            f"final has {final_count} rows, but {typed_count} records were accepted"
        )
    return final


def ingest(db: Database, folder: str) -> DataFrame:
    """Load a landing folder of chart CSV and category JSON files into the `final` table."""
    typed, category = run_concurrently(
        db.spark,
        lambda: land_typed(
            db, land_raw(db, landing.scan_chart_files(db.spark, folder))
        ),
        lambda: land_categories(db, folder),
    )
    return build_final(db, typed, category)


def write_duplicate_ids(db: Database, ids: DataFrame) -> DataFrame:
    """Write the ids that cleaning will remove to `duplicates`, and log their count."""
    duplicates = db.replace("duplicates", ids)
    log.info("Cleaning will remove %d duplicate rows", duplicates.count())
    return duplicates


def audit(
    db: Database, final: DataFrame, tiebreakers: tuple[str, ...] = chart.TIEBREAK_BY_ID
) -> None:
    """Record data quality issues in the chart, and in `category` if it exists, before cleaning.

    Repaired rows are written to `checked` with duplicates flagged, to avoid a second shuffle.
    """

    def audit_duplicates() -> None:
        flagged = db.replace(
            "checked", chart.repair_and_flag_duplicates(final, tiebreakers)
        )
        write_duplicate_ids(db, flagged.filter("is_duplicate").select("id"))

    audits = {
        "missing_category_ids": chart.missing_category_ids(final),
        "titles_without_channel": chart.titles_without_channel(final),
    }
    if db.has("category"):
        category = db.read("category")
        audits["most_repeated_category"] = categories.most_repeated_category(category)
        audits["single_country_categories"] = categories.single_country_categories(
            category
        )
    run_concurrently(db.spark, audit_duplicates, lambda: db.replace_all(audits))


def apply_audit(db: Database, expected_rows: int = EXPECTED_ROWS) -> DataFrame:
    """Overwrite `final` with the repaired, deduplicated chart and write `row_count_check`."""
    cleaned = db.replace(
        "final", db.read("checked").filter("NOT is_duplicate").drop("is_duplicate")
    )
    check = db.replace(
        "row_count_check", chart.check_row_count(cleaned, expected_rows)
    ).first()
    log.info(
        "%s: final has %d rows, %d expected",
        check.status,
        check.rowcount,
        expected_rows,
    )
    return cleaned


def clean(
    db: Database, final: DataFrame, expected_rows: int = EXPECTED_ROWS
) -> DataFrame:
    """Audit a chart, usually `db.read("final")`, and overwrite `final` with its cleaned rows."""
    audit(db, final)
    return apply_audit(db, expected_rows)


def merge_deliveries(db: Database, raw: DataFrame, category: DataFrame) -> DataFrame:
    """Upsert raw records into the cleaned `final` and return all merged rows with their `outcome`.

    Inserted and updated rows are also written to `merge_changes`. The merge is idempotent:
    repeating it with the same records leaves `final` unchanged.
    """
    target = db.read("final")
    source = chart.with_category_titles(
        landing.typed_records(raw), categories.build_title_lookup(category)
    )
    changes = db.replace_all(
        {
            "merge_changes": chart.compute_upserts(target, source),
            "quarantine": landing.rejected_records(raw),
        }
    )["merge_changes"]
    unchanged = chart.exclude_ids(target, changes.filter(F.col("outcome") == "updated"))
    merged = changes.unionByName(unchanged.withColumn("outcome", F.lit("kept")))
    db.replace("final", merged.drop("outcome"))
    return merged


def answer_questions(
    db: Database, cleaned: DataFrame, questions: Questions = Questions()
) -> DataFrame:
    """Write the results of the five analysis questions and return them as one summary report."""
    return questions.digest(db.replace_all(questions.answers(cleaned)))


def recommend(
    db: Database, cleaned: DataFrame, rules: Contest = Contest()
) -> DataFrame:
    """Write `daily_rank`, `daily_winners` and the derived reports; return the recommendation."""
    ranking = db.replace("daily_rank", rules.ranking(cleaned))
    winners = db.replace("daily_winners", ranking.filter(F.col("rk") == 1).drop("rk"))
    return rules.recommendation(
        db.replace_all(contest.build_recommendation_reports(winners))
    )


def write_evidence_reports(db: Database) -> dict[str, DataFrame]:
    """Write the reports comparing how-to with gaming, using the tables written by `recommend`."""
    top_ten = db.read("daily_rank").filter(F.col("rk") <= 10)
    return db.replace_all(
        evidence.build_evidence_reports(db.read("daily_winners"), top_ten)
    )


def summarize_countries(db: Database) -> DataFrame:
    """Write each country's row counts and recommended categories to `country_summary`."""
    summary = contest.country_summary(
        ingested=db.read("trending"),
        cleaned=db.read("final"),
        winners=db.read("daily_winners"),
    )
    return db.replace("country_summary", summary)


def files_to_recommendation(
    db: Database,
    folder: str,
    questions: Questions = Questions(),
    rules: Contest = Contest(),
    expected_rows: int = EXPECTED_ROWS,
) -> DataFrame:
    """Run every stage from a landing folder to `country_summary`, and return that table.

    An interrupted run resumes at its first incomplete stage unless the files or parameters changed.
    """
    inputs = repr(
        (folder_fingerprint(db.spark, folder), questions, rules, expected_rows)
    )
    db.run_stages(
        "files_to_recommendation",
        hashlib.sha256(inputs.encode()).hexdigest()[:16],
        {
            "ingest": lambda: ingest(db, folder),
            "audit": lambda: audit(db, db.read("final"), chart.TIEBREAK_BY_CONTENT),
            "clean": lambda: apply_audit(db, expected_rows),
            "questions": lambda: answer_questions(db, db.read("final"), questions),
            "recommend": lambda: recommend(db, db.read("final"), rules),
            "evidence": lambda: write_evidence_reports(db),
            "summary": lambda: summarize_countries(db),
        },
    )
    return db.read("country_summary")
