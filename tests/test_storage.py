"""Tests for file scans, CSV exports and stored tables, with a focus on interrupted writes."""

import csv
import gzip
import random
import tracemalloc
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import SimulatedJobFailure, assert_same_rows, rows, write_files
from tidepress.functions.text import MISSING_MARKERS
from tidepress.session import (
    create_local_df,
    materialize,
    settings,
    get_checkpoint_dir,
    run_concurrently,
)
from tidepress.sources import files
from tidepress.sources.csv_export import CsvExport
from tidepress.sources.csv_records import FileSplit
from tidepress.sources.database import Database
from tidepress.sources.incremental import IncrementalTable
from tidepress.sources.versions import VersionedFolder
from tidepress.streaming.job import merge_by_sum


def with_failing_last_row(df):
    """Return a DataFrame that raises an error when its last row (id 2) is evaluated."""
    return df.filter(F.when(F.col("id") == 2, F.raise_error("stopped")).isNull())


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    assert checkpoint_dir.is_relative_to(
        get_checkpoint_dir(spark).removeprefix("file:")
    )
    assert any(checkpoint_dir.glob("rdd-*/part-*")) and materialized_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = (
        cluster_session.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_settings_are_restored_after_failure(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.openCostInBytes": "1",
    }
    before = [spark.conf.get(key, None) for key in overrides]
    with pytest.raises(SimulatedJobFailure), settings(spark, overrides):
        raise SimulatedJobFailure
    assert [spark.conf.get(key, None) for key in overrides] == before


def test_run_concurrently_finishes_other_steps_before_raising(spark, db):
    assert run_concurrently(spark, spark.range(2).count, spark.range(5).count) == [2, 5]
    with pytest.raises(SimulatedJobFailure):
        run_concurrently(
            spark,
            Mock(side_effect=SimulatedJobFailure),
            lambda: db.replace("kept", spark.range(2)),
        )
    assert db.read("kept").count() == 2


def test_flat_directory_listing_uses_bounded_memory(spark, tmp_path):
    folder = files._Folder(
        spark, write_files(tmp_path, {f"{n}.pdf": b"" for n in range(5_000)})
    )
    next(folder.listed(""))
    tracemalloc.start()
    file_count = sum(info.is_file for info in folder.listed(""))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert file_count == 5_000 and peak_bytes < 100_000


def test_listing_includes_empty_files_and_names_with_special_characters(
    spark, tmp_path
):
    contents = {"a b+c%20.pdf": "123", "x=1/empty.pdf": "", "z": "1"}
    folder = write_files(tmp_path / "in box", contents)
    expected = [("a b+c%20.pdf", 3), ("x=1/empty.pdf", 0)]
    assert_same_rows(rows(files.list_files(spark, folder, "*.pdf")), expected)
    assert rows(files.list_files(spark, folder, "*.PDF")) == []
    assert rows(files.list_files(spark, folder, path_regex=r"x=\d/.*")) == expected[1:]


def test_fingerprint_changes_when_files_change(spark, tmp_path):
    before = files.folder_fingerprint(spark, write_files(tmp_path, {"a": "1"}))
    assert files.folder_fingerprint(spark, str(tmp_path)) == before
    assert (
        files.folder_fingerprint(spark, write_files(tmp_path, {"b/c": "1"})) != before
    )


@pytest.mark.parametrize("piece_bytes", [7, 1000])
def test_csv_scan_maps_columns_by_position(spark, tmp_path, piece_bytes):
    text = 'h,h\r\n"a,""b""",c\\\r\n\r\n  \r\n ,\r\nshort\r\n1,2,3\r\nh,h\r\n'
    folder = write_files(tmp_path, {"d/x.csv": text, "x.csv.bak": text})
    result_df = files.scan_csv(spark, folder, "*.csv", ["p", "q"], piece_bytes)
    expected = [('a,"b"', "c\\"), (" ", None), ("short", None), ("1", "2"), ("h", "h")]
    assert_same_rows(rows(result_df), [(*record, "d/x.csv") for record in expected])


def test_multiline_csv_file_is_split_across_partitions(spark, tmp_path):
    rng = random.Random(0)
    records = [
        (str(n), "x" + "".join(rng.choices('a,"\n é', k=n % 900))) for n in range(1500)
    ]
    with (tmp_path / "_x: y.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([("id", "cell"), *records])
    result_df = files.scan_csv(
        spark, str(tmp_path), "*.csv", ["id", "cell"], piece_bytes=20_000
    )
    result_rows = rows(result_df.select("id", "cell", F.spark_partition_id()))
    assert_same_rows([row[:2] for row in result_rows], records)
    assert len({row[2] for row in result_rows}) > 1


def read_records_in_chunks(data, chunk_size):
    records, in_quotes = [], False
    for start in range(0, len(data), chunk_size):
        split = FileSplit(pa.BufferReader(data), start, start + chunk_size)
        records += split.records(in_quotes)
        in_quotes = split.ends_quoted(in_quotes)
    return records


def test_unbalanced_quote_affects_only_its_own_line():
    # The quoting is deliberately malformed for the test.
    lines = [
        b'a,"never closed',
        b"b,plain",
        b'c,"quoted"',
        b'd,5" disk,"two\nlines"',
        b'e,"open',
    ]
    assert read_records_in_chunks(b"\n".join([*lines, b"f"]), 1000) == [*lines, b"f"]


def test_records_are_independent_of_split_boundaries(monkeypatch):
    monkeypatch.setattr("tidepress.sources.csv_records._READ_AHEAD", 3)
    rng = random.Random(0)
    for _ in range(4000):
        data = bytes(rng.choices(b'aa,,""\n\n', k=rng.randrange(1, 40)))
        unsplit_records = read_records_in_chunks(data, 1000)
        assert b"\n".join(unsplit_records) == data.removesuffix(b"\n")
        assert read_records_in_chunks(data, rng.randint(1, 9)) == unsplit_records


def test_unreadable_file_produces_row_with_null_content(spark, tmp_path):
    scan_df = files.scan_binary(spark, write_files(tmp_path, {"a": "1", "b": "2"}), "*")
    (tmp_path / "b").unlink()
    assert_same_rows(rows(scan_df), [("a", b"1"), ("b", None)])


def test_csv_export_round_trip(spark, tmp_path):
    rng = random.Random(0)
    cells = ["".join(rng.choices('a ,""\\\n\r\t#é🙂\0﻿', k=n % 9)) for n in range(3000)]
    cells += [*MISSING_MARKERS, None, " NA", "x" * 300_000]
    export = CsvExport(spark, str(tmp_path))
    export.write(
        create_local_df(spark, "id int, cell string", enumerate(cells)),
        rows_per_file=100,
    )
    expected = [
        (None if cell in MISSING_MARKERS else cell, n) for n, cell in enumerate(cells)
    ]
    assert_same_rows(rows(export.read("cell string, id int")), expected)


def test_csv_export_is_readable_by_other_tools(spark, tmp_path):
    df = create_local_df(spark, "a string, b string", [('x "y"\nz', None)]).coalesce(1)
    (csv_path,) = Path(CsvExport(spark, str(tmp_path)).write(df)).glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [["a", "b"], ['x "y"\nz', ""]]


def test_external_csv_is_read_in_file_order_and_overwritten_without_data_loss(
    spark, tmp_path
):
    folder = write_files(
        tmp_path, {"p10.csv": "id\r\n3\r\n0\r\n", "p9.csv": "id\r\n2\r\n1\r\n"}
    )
    export = CsvExport(spark, folder)
    ordered_df = export.read("id int", position="place").orderBy("place").drop("place")
    assert rows(ordered_df) == [(2,), (1,), (3,), (0,)]
    with pytest.raises(Exception, match="stopped"):
        export.write(with_failing_last_row(export.read("id int")))
    export.write(export.read("id int").filter("id > 1"))
    assert_same_rows(rows(export.read("id int")), [(2,), (3,)])


def test_external_csv_file_preserves_row_order_across_partitions(spark, tmp_path):
    rng = random.Random(0)
    records = [
        ("x" + "".join(rng.choices('a,"\n é', k=n % 300)), -n) for n in range(900)
    ]
    with (tmp_path / "all.csv").open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows([("cell", "id", "not, used"), *records])
    export = CsvExport(
        spark, write_files(tmp_path, {"_SUCCESS": "", "empty.csv": ""}), 9_000
    )
    result_df = export.read("cell string, id int", position="place")
    assert rows(result_df.orderBy("place").drop("place")) == records
    assert len(set(rows(result_df.select(F.spark_partition_id())))) > 1


def test_external_csv_supports_compression_and_requires_matching_headers(
    spark, tmp_path
):
    compressed_dir = write_files(
        tmp_path / "packed", {"a.csv.gz": gzip.compress(b"id\n1\n")}
    )
    assert rows(CsvExport(spark, compressed_dir).read("id int")) == [(1,)]
    mismatched_dir = write_files(
        tmp_path / "mixed", {"a.csv": "id,n\n1,2\n", "b.csv": "n,id\n3,4\n"}
    )
    with pytest.raises(ValueError, match="one header"):
        CsvExport(spark, mismatched_dir).read("id int")


def test_commit_supersedes_incomplete_and_previous_versions(spark, tmp_path):
    def fail_mid_write(path):
        Path(path).mkdir()
        raise SimulatedJobFailure

    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        folder.current_path()
    first_version = folder.commit(lambda path: None)
    with pytest.raises(SimulatedJobFailure):
        folder.commit(fail_mid_write)
    assert folder.current_path() == first_version and folder.superseded() == []
    assert folder.commit(lambda path: None) == folder.current_path()
    assert len(folder.superseded()) == 2 and first_version in folder.superseded()


def test_replacing_table_from_itself_is_atomic(spark, db):
    db.replace("numbers", spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        db.replace("numbers", with_failing_last_row(db.read("numbers")))
    assert db.read("numbers").count() == spark.table(f"{db.name}.numbers").count() == 3
    db.replace(
        "numbers", db.read("numbers").filter("id = 1").withColumn("new", F.lit("x"))
    )
    assert (
        rows(db.read("numbers"))
        == rows(spark.table(f"{db.name}.numbers"))
        == [(1, "x")]
    )


def test_replace_updates_catalog_when_schema_is_unchanged(spark, db):
    for row_count in (3, 1):
        db.replace("numbers", spark.range(row_count))
        assert spark.table(f"{db.name}.numbers").count() == row_count


def test_existing_tables_are_registered_in_new_catalog(spark, db):
    db.replace("numbers", spark.range(3))
    reopened_db = Database(spark, f"{db.name}_again", db.location)
    assert spark.table(f"{reopened_db.name}.numbers").count() == 3


def test_partitioned_table_round_trip(spark, db):
    partitioned_db = Database(spark, db.name, db.location, {"days": ["day"]})
    day_expr = "date_add(DATE '2024-01-01', nullif(int(id), 3)) AS day"
    df = spark.range(4).selectExpr(day_expr, "id")
    for input_df in (df, df.filter("day IS NULL"), df.limit(0)):
        partitioned_db.replace("days", input_df)
        for result_df in (partitioned_db.read("days"), spark.table(f"{db.name}.days")):
            assert result_df.select("day", "id").dtypes == input_df.dtypes
            assert_same_rows(rows(result_df.select("day", "id")), rows(input_df))
    assert any(Path(db.location.removeprefix("file:")).glob("days/*/day=2024-01-02"))


def test_replace_never_drops_managed_table(spark, db):
    spark.range(2).write.saveAsTable(f"{db.name}.owned")
    with pytest.raises(ValueError, match="not an external table"):
        db.replace("owned", spark.range(5))
    assert spark.table(f"{db.name}.owned").count() == 2
    assert not db.has("owned")


def test_table_names_must_be_identifiers(spark, db):
    with pytest.raises(ValueError):
        db.replace("../escape", spark.range(1))


def test_upsert_table_merges_parts_and_applies_each_batch_once(spark, tmp_path):
    table = IncrementalTable(
        spark, str(tmp_path), "key int, n bigint", merge_by_sum("n")
    )
    assert rows(table.read()) == []
    for batch_id in (0, 1, 2, 3, 4, 5, 6, 7, 7, 8, 8):
        table.add(
            create_local_df(spark, "key int, n bigint", [(batch_id % 2, 1)]), batch_id
        )
    assert_same_rows(rows(table.read()), [(0, 5), (1, 4)])
    assert rows(table.read(lambda df: df.filter("key = 0"))) == [(0, 5)]
    assert [(part.first, part.number) for part in table.folder.live()] == [
        (9, 9),
        (1, 8),
    ]
    with pytest.raises(ValueError, match="ahead of"):
        table.add(table.read(), 3)


def test_append_table_compacts_parts_and_recovers_from_failed_write(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), "id bigint")
    for batch_id in range(7):
        table.add(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
    with pytest.raises(Exception, match="stopped"):
        table.add(with_failing_last_row(spark.range(3)), 7)
    for batch_id in (7, 7, 8):
        assert rows(table.add(spark.range(batch_id, batch_id + 1), batch_id)) == [
            (batch_id,)
        ]
    assert_same_rows(rows(table.read()), rows(spark.range(9)))
    assert [(part.first, part.number) for part in table.folder.live()] == [
        (10, 10),
        (9, 9),
        (1, 8),
    ]
