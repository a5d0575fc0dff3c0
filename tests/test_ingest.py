"""Tests for selecting, reading, cleaning and repairing crawl files."""

from datetime import date

import pytest

from gablemark.ingest import manifest, queries, sql
from gablemark.sources.tables import read_table
from tests.helpers import (
    records,
    table,
)


def test_lists_source_files_by_city_and_reports_missing_dates(spark, tmp_path):
    (tmp_path / "bj").mkdir()
    (tmp_path / "bj" / "crawl_20230401.csv").write_text("hhid\n")
    files_df = manifest.list_source_files(spark, str(tmp_path))
    assert records(files_df) == [
        {"file_name": "crawl_20230401.csv", "city": "bj", "size_bytes": 5}
    ]
    required_df = manifest.find_required_files(files_df, ["2023-04-01", "2023-10-27"])
    assert manifest.get_missing_dates(required_df) == [date(2023, 10, 27)]
