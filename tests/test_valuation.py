"""Tests for feature parity with the SQL implementation and model accuracy on holdout listings."""

from dataclasses import replace
from statistics import fmean

import numpy as np
import pandas as pd
import pytest

from gablemark.monitoring.ledger import Ledger, mae_history, compute_time_split_gaps
from gablemark.sources.tables import read_table
from gablemark.valuation import queries, sql
from gablemark.valuation.model import BoostedModel
from gablemark.valuation.training import Recipe
from tests.helpers import (
    table,
)
from tests.made_up_market import FAST_TREE_SETTINGS

SMALL_ENSEMBLE_SETTINGS = replace(FAST_TREE_SETTINGS, max_trees=10)


@pytest.fixture
def ledger(spark, tmp_path):
    return Ledger(spark, str(tmp_path / "ledger"))


def mape(rows: list[dict], label_col: str = "y_true") -> float:
    return 100 * fmean(abs(row["y_pred"] / row[label_col] - 1) for row in rows)


def test_model_load_reports_all_missing_artifacts(spark, tmp_path):
    for artifact in ("main", "q10", "cat_maps"):
        (tmp_path / artifact).mkdir()
    with pytest.raises(FileNotFoundError, match="lacks q90, te_maps, metadata.json"):
        BoostedModel.load(spark, str(tmp_path))
