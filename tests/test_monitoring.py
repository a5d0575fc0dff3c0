"""Tests for usage, latency and drift monitoring, the experiment ledger and the quality gate."""

import random

import pytest

from gablemark.market.catalog import Analyses
from gablemark.monitoring import drift, ledger, queries, sql
from tests.helpers import (
    table,
)


def test_ledger_preserves_insertion_order(spark, tmp_path):
    run_ledger = ledger.Ledger(spark, str(tmp_path))
    for exp_id, mae in [("z", 200.0), ("m", None), ("a", 150.0)]:
        run_ledger.append({"exp_id": exp_id, "holdout_mae": mae})
    history_df = ledger.mae_history(run_ledger.lines()).select(
        "run_no", "exp_id", "vs_first_pct"
    )
    assert sorted(history_df.collect()) == [(1, "z", 0.0), (2, "a", -25.0)]
