"""Tests for the CLI, run against the shared test SparkSession."""

import pytest

from tests.samples import make_pdf
from tests.support import rows, write_files, write_table
from tests.test_trending import LANDING_FILES
from tidepress import cli


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_loads_and_merges_charts_partitioned_by_day(run, db, tmp_path):
    landing_dir = write_files(tmp_path / "landing", LANDING_FILES)
    target_args = ("--database", db.name, "--partition-by-day")
    assert "|US|5|3|2|10|1|10|50.0|" in run(
        "charts", landing_dir, *target_args, "--exclude-ids", 20
    )
    assert "|kept|4|" in run("merge-charts", landing_dir, *target_args)


def test_inventory_classifies_landing_files(run, tmp_path):
    output = run("inventory", write_files(tmp_path, LANDING_FILES))
    assert "|drop_1/DE_trending_data.csv|trending|DE|" in output
    assert "|drop_1/FR_trending_data.csv.bak|other|NULL|" in output


def test_news_commands(run, db, odd_dir, tmp_path):
    export_dir = tmp_path / "export"
    assert "top_sources" in run(
        "news", odd_dir, export_dir, "--database", db.name, "--search", "solar"
    )
    assert "|published_date|" in run("clean-articles", export_dir)
    assert "|inserted|" in run("archive-articles", odd_dir, tmp_path / "archive")


def test_pdfs_command_uses_built_in_stop_words(run, db, tmp_path):
    files = {"a.pdf": make_pdf("the ballot"), "b.pdf": make_pdf("the ferry")}
    output = run(
        "pdfs", "clusters", write_files(tmp_path / "in", files), "--database", db.name
    )
    assert "|1|ballot|1.0|1|" in output and "|the|" not in output


def test_query_command_writes_to_new_output_directory(run, spark, odd_dir, tmp_path):
    run("query", odd_dir, "missing_category_ids", "--output", tmp_path / "out")
    assert rows(spark.read.parquet(str(tmp_path / "out"))) == [
        ("10,100,20,24,26,29,3",)
    ]


def test_catch_up_command_reads_only_new_files(run, tmp_path):
    state_dir = tmp_path / "state"
    for part in range(2):
        article = (part, "t", f"url{part}", "Daily", "a", "2025-03-05", "d", "c")
        write_table(tmp_path, "saved_articles", [article], part)
        output = run("catch-up", tmp_path, "stream_articles_per_day", state_dir)
        assert f"|2025-03-05|Daily|{part + 1}|" in output
    assert len(list((state_dir / "counts").iterdir())) == 2
