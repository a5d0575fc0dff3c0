"""Tests for building, updating and reading the warehouse."""

import pytest
from gablemark.warehouse import queries, sql
from gablemark.warehouse.listings import current_listings
from gablemark.warehouse.state import Warehouse
from tests.helpers import (
    table,
)


def test_opening_missing_warehouse_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no warehouse"):
        Warehouse.open(spark, str(tmp_path))
