"""Tests for file readers, versioned output publishing and shared scratch storage."""

import csv
import random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, transform

from gablemark.functions import text
from gablemark.operators.lineage import drop_scratch_table, scratch_scope, scratch_table
from gablemark.session import run_concurrently, get_shared_dir
from gablemark.sources import files, schemas
from gablemark.sources.lines import MAX_RECORD_LINES, read_csv_records, read_log_lines
from gablemark.sources.store import Store
from gablemark.sources.tables import read_rows
from tests.helpers import assert_same_rows, records, table


def ids(store: Store, **read_kwargs) -> list[int]:
    return sorted(
        row["id"] for row in records(store.read("numbers", "id bigint", **read_kwargs))
    )


def test_incremental_versions_accumulate_until_full_snapshot(spark, tmp_path):
    store = Store(spark, str(tmp_path / "new"))
    assert ids(store) == []
    store.replace("numbers", spark.range(2))
    with store.publish(full=False) as version:
        version.write("numbers", spark.range(5, 6))
    assert ids(store) == [0, 1, 5]
    store.replace("numbers", spark.range(9, 10))
    assert ids(store) == [9]
    assert ids(store, as_of=2) == [0, 1, 5]
    assert [version.number for version in store.superseded()] == [1, 2]


def test_interrupted_publish_is_not_committed(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.replace("numbers", spark.range(1))
    with pytest.raises(KeyboardInterrupt), store.publish(full=True) as version:
        version.write("numbers", spark.range(5))
        raise KeyboardInterrupt
    assert ids(store) == [0]


def test_concurrent_write_conflict_rejects_later_commit(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="another job"), store.publish(full=True):
        store.replace("numbers", spark.range(1))
    assert ids(store) == [0]


def test_csv_records_are_parsed_across_partition_boundaries(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "256")
    edge_cases = ["plain", "a,b", 'say "hi"', "two\nlines", '"\n\n",\r\n', "", "南北"]
    rows = [[str(n), edge_cases[n % 7], edge_cases[n % 5]] for n in range(150)]
    with open(tmp_path / "a crawl+1%.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows(rows)
    (tmp_path / "notes.txt").write_text("no crawl")

    fields = transform(text.split_csv_record(col("line_text")), text.unquote)
    actual = records(
        read_csv_records(spark, str(tmp_path)).withColumn("fields", fields)
    )
    actual.sort(key=lambda record: record["line_no"])
    assert [record["fields"] for record in actual] == rows
    assert {record["source_file"] for record in actual} == {"a crawl+1%.csv"}
    assert [record["line_no"] for record in actual[:5]] == [1, 2, 3, 4, 7]


def test_unclosed_quote_does_not_merge_remaining_lines(spark, tmp_path):
    (tmp_path / "cut.csv").write_text('a\n"b\nc\nd\n')
    assert read_csv_records(spark, str(tmp_path)).count() == 4


def test_record_boundaries_match_stdlib_csv_reader(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "1024")
    content = "".join(random.Random(1).choices('ab,,""\n', k=12_000)) + 'x",\n'
    (tmp_path / "noise.csv").write_text(content)
    reader = csv.reader(content.splitlines(keepends=True))
    expected_start_lines = [1, *[reader.line_num + 1 for _ in reader]][:-1]
    actual_df = read_csv_records(spark, str(tmp_path)).orderBy("line_no")
    assert [record["line_no"] for record in records(actual_df)] == expected_start_lines


def test_quoted_field_exceeding_max_record_lines_is_not_merged(spark, tmp_path):
    (tmp_path / "far.csv").write_text(
        '"a\n' + "b\n" * MAX_RECORD_LINES + 'c"\n"d\ne"\n'
    )
    assert read_csv_records(spark, str(tmp_path)).count() == MAX_RECORD_LINES + 3


@pytest.mark.parametrize("folder", [".", "missing"])
def test_directory_without_csv_files_raises(spark, tmp_path, folder):
    (tmp_path / "crawl.xlsx").write_text("no crawl")
    with pytest.raises(FileNotFoundError, match="no CSV file"):
        read_csv_records(spark, str(tmp_path / folder))


def test_log_lines_are_numbered_per_file(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "128")
    logs = {"north": [f"line {n}" for n in range(90)], "south": ["", "last"]}
    for name, lines in logs.items():
        (tmp_path / f"{name}.jsonl").write_text("\n".join(lines))
    expected = [
        {"deployment": name, "line_no": line_no, "line_text": line}
        for name, lines in logs.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    assert_same_rows(read_log_lines(spark, str(tmp_path)), expected)
    assert read_log_lines(spark, str(tmp_path / "missing.jsonl")).isEmpty()


@pytest.mark.parametrize(
    ("name", "content"),
    [
        ("holdout.csv", "y_pred,note,hhid,y_true\n2.5,x,7,3\n"),
        ("holdout.jsonl", '{"y_pred": 2.5, "note": "x", "hhid": 7, "y_true": 3}\n'),
    ],
)
def test_text_formats_resolve_schema_columns_by_name(spark, tmp_path, name, content):
    (tmp_path / name).write_text(content)
    df = read_rows(spark, str(tmp_path / name), schemas.HOLDOUT_PREDICTIONS)
    assert records(df) == [
        {"hhid": 7, "y_true": 3.0, "y_pred": 2.5, "p10": None, "p90": None}
    ]


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (30, 1, 2)]) == [
        30,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_scratch_scope_drops_only_its_own_tables(spark, tmp_path):
    published_df = Store(spark, str(tmp_path)).replace("numbers", spark.range(1))
    with scratch_scope():
        [temp_df] = run_concurrently(spark, [lambda: scratch_table(published_df)])
        [temp_file] = temp_df.inputFiles()
        with scratch_scope(lasting=True):
            retained_df = scratch_table(published_df)
        drop_scratch_table(published_df)
    assert not files.exists(spark, temp_file)
    assert retained_df.count() == published_df.count() == 1
