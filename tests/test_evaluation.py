"""Test error metrics, the error report and prediction interval calibration."""

import random

import pytest

from gablemark.evaluation import calibration, metrics, queries, sql
from gablemark.sources import schemas
from gablemark.sources.tables import read_table
from tests.helpers import index_by_key, table


@pytest.mark.parametrize("half_width", [200.0, 4_000.0])
def test_calibrates_narrow_and_wide_intervals_to_80_percent_coverage(spark, half_width):
    rng = random.Random(4)
    interval = {
        "y_pred": 50_000.0,
        "p10": 50_000 - half_width,
        "p90": 50_000 + half_width,
    }
    rows = [
        {"hhid": n, "y_true": rng.gauss(50_000, 1_000), **interval}
        for n in range(4_001)
    ]
    predictions_df = table(spark, schemas.HOLDOUT_PREDICTIONS, rows)
    actual = calibration.compute_conformal_calibration(predictions_df).first()
    assert (actual.n_calibration, actual.n_evaluation) == (2_000, 2_001)
    assert abs(actual.coverage_before - 0.8) > 0.15
    assert actual.coverage_after == pytest.approx(0.8, abs=0.03)


def test_calibration_is_noop_for_single_interval(spark):
    row = {"hhid": 1, "y_true": 5.0, "y_pred": 5.0, "p10": 4.0, "p90": 6.0}
    predictions_df = table(spark, schemas.HOLDOUT_PREDICTIONS, [row])
    assert calibration.compute_conformal_calibration(predictions_df).first() == (
        0,
        1,
        *[None] * 5,
    )
    assert calibration.apply_calibration(predictions_df).first() == (
        1,
        4.0,
        5.0,
        6.0,
        40.0,
    )


def test_fold_metrics_include_mean_and_population_stddev(spark):
    errors = [(0, 1.0), (0, -3.0), (1, 6.0)]
    rows = [
        {"fold": fold, "y_true": 10.0, "y_pred": 10 + error} for fold, error in errors
    ]
    predictions_df = table(spark, "fold int, y_true double, y_pred double", rows)
    metrics_by_fold = index_by_key(metrics.compute_fold_metrics(predictions_df), "fold")
    actual = {name: (row["n"], row["mae"]) for name, row in metrics_by_fold.items()}
    assert actual == {"0": (2, 2), "1": (1, 6), "mean": (3, 4), "std": (3, 2)}
    assert {row["r2"] for row in metrics_by_fold.values()} == {None}
