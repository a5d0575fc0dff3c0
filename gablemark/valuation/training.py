"""Training runs: fit, cross-validate, evaluate on the holdout set, calibrate, save and log."""

import time
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from functools import partial
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gablemark import __version__
from gablemark.domain import AGE_REF_YEAR
from gablemark.evaluation.calibration import compute_conformal_calibration
from gablemark.evaluation.metrics import (
    METRICS,
    compute_fold_metrics,
    compute_holdout_metrics,
)
from gablemark.monitoring.ledger import Ledger
from gablemark.operators.lineage import checkpoint, scratch_table
from gablemark.operators.unions import union_all
from gablemark.session import run_concurrently
from gablemark.sources import schemas
from gablemark.sources.store import Store, Version
from gablemark.valuation.features import FEATURE_SETS, SOURCE_COLUMNS
from gablemark.valuation.inputs import TrainingSet
from gablemark.valuation.linear import LinearModel
from gablemark.valuation.model import BoostedModel
from gablemark.valuation.orders import TreeParams
from gablemark.valuation.split import assign_splits
from gablemark.warehouse.state import Warehouse

# Listing columns required for training.
LISTING_COLUMNS = ("hhid", "city", "unit_price", "last_seen", *SOURCE_COLUMNS)

Model = LinearModel | BoostedModel


@dataclass(frozen=True)
class Recipe:
    """A model's feature set and tree hyperparameters (``None`` for a linear model)."""

    feature_set: str
    trees: TreeParams | None

    @property
    def features(self) -> tuple[str, ...]:
        """The feature names, in model input order."""
        return FEATURE_SETS[self.feature_set]

    @property
    def is_for_serving(self) -> bool:
        """Whether the model is a release candidate rather than a baseline."""
        return self.trees is not None and self.feature_set != "core"

    def fit(
        self, listings: DataFrame, train_filter: Column, intervals: bool = False
    ) -> Model:
        """Fit the encodings and the model on the listings that match ``train_filter``."""
        [model] = self.fit_each(listings, [train_filter])
        return model.with_intervals() if intervals else model

    def fit_each(
        self, listings: DataFrame, train_filters: Sequence[Column]
    ) -> list[Model]:
        """Fit one point-estimate model per training filter, concurrently."""
        spark = listings.sparkSession
        features = self.features
        if self.trees is None:
            return LinearModel.fit_each(listings, train_filters, features)
        dataset_tasks = [
            partial(TrainingSet.of, listings.filter(train_filter), features)
            for train_filter in train_filters
        ]
        return BoostedModel.fit_each(run_concurrently(spark, dataset_tasks), self.trees)

    def describe(self) -> dict[str, Any]:
        """Return the fields that describe this config in the ledger and the model metadata."""
        return {
            "model": "linear" if self.trees is None else "gbdt",
            "features": self.feature_set,
            "n_features": len(self.features),
            "params": {} if self.trees is None else asdict(self.trees),
        }


LINEAR_BASELINE = Recipe("core", None)
BOOSTED_CORE = Recipe("core", TreeParams())
BOOSTED_FULL = Recipe("full", TreeParams())
VALUATION_MODEL = Recipe("full+te", TreeParams(num_leaves=127))


@dataclass(frozen=True)
class TrainingRun:
    """A fitted model, its holdout predictions and the run metadata (``facts``)."""

    model: Model
    holdout: DataFrame
    facts: dict[str, Any]

    def with_facts(self, **facts: Any) -> Self:
        """Return a copy with ``facts`` merged into the metadata of the run and its boosted model."""
        facts, model = self.facts | facts, self.model
        if isinstance(model, BoostedModel):
            model = replace(model, metadata=facts)
        return replace(self, model=model, facts=facts)

    def save(self, version: Version) -> None:
        """Write the holdout predictions and, unless it is the linear baseline, the model."""
        write_tasks = [partial(version.write, "holdout_predictions", self.holdout)]
        if isinstance(self.model, BoostedModel):
            write_tasks.append(partial(self.model.save, version))
        run_concurrently(version.spark, write_tasks)

    def release(self, version: Version) -> None:
        """Save the run for serving, after checking that its model is complete and so loadable."""
        if not (isinstance(self.model, BoostedModel) and self.model.is_complete):
            raise ValueError("only a boosted model with its intervals can be published")
        self.save(version)

    def ledger_record(self) -> dict[str, Any]:
        """Flatten the run into a single ledger record."""
        metadata = self.facts
        cv_metrics = self.facts["cv"] or {}
        passthrough_keys = (
            "exp_id",
            "model",
            "features",
            "n_features",
            "params",
            "n_train",
            "n_test",
        )
        return {
            **{name: metadata[name] for name in passthrough_keys},
            "split": "random",
            **{
                f"cv_{name}": cv_metrics.get(name)
                for name in ("mae", "mae_std", "mape_pct", "r2")
            },
            **{f"holdout_{name}": metadata["holdout"][name] for name in METRICS},
            "interval_coverage_80": metadata["holdout"]["interval_coverage"],
            "seconds": metadata["train_seconds"],
        }


def train_model(
    warehouse: Warehouse,
    exp_id: str,
    location: str,
    ledger: Ledger,
    recipe: Recipe = VALUATION_MODEL,
    with_cv: bool = True,
    publish: bool | None = None,
) -> TrainingRun:
    """Train on the warehouse, save the result to ``location`` and log the run in the ledger.

    By default, a run is published if ``recipe.is_for_serving``. Unpublished runs are saved
    separately as trials and do not affect the served model.
    """
    run = run_training(build_training_table(warehouse), recipe, exp_id, with_cv)
    if recipe.is_for_serving if publish is None else publish:
        publish_run(run, location, ledger)
    else:
        with _get_trial_store(run.holdout.sparkSession, location).publish(
            full=True
        ) as version:
            run.save(version)
        ledger.append(run.ledger_record())
    return run


def read_trial_predictions(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest trial's holdout predictions, or an empty DataFrame if there is no trial."""
    return _get_trial_store(spark, location).read(
        "holdout_predictions", schemas.HOLDOUT_PREDICTIONS
    )


def publish_run(run: TrainingRun, location: str, ledger: Ledger) -> None:
    """Publish the run's model, replacing the one at ``location``, and log the run in the ledger."""
    with Store(run.holdout.sparkSession, location).publish(full=True) as version:
        run.release(version)
    ledger.append(run.ledger_record())


def build_training_table(warehouse: Warehouse) -> DataFrame:
    """Select the training columns, assign splits and materialize the result for repeated reads."""
    return scratch_table(assign_splits(warehouse.listings.select(*LISTING_COLUMNS)))


def run_training(
    listings: DataFrame,
    recipe: Recipe,
    exp_id: str,
    with_cv: bool = True,
    intervals: bool = True,
) -> TrainingRun:
    """Fit and evaluate a model on the output of ``build_training_table``, without publishing it."""
    start_time = time.monotonic()
    run, cv_metrics, n_train = run_concurrently(
        listings.sparkSession,
        [
            partial(
                _fit_and_evaluate,
                listings,
                recipe,
                intervals and recipe.trees is not None,
            ),
            lambda: (
                _summarize_cv_metrics(cross_validate(listings, recipe))
                if with_cv
                else None
            ),
            listings.filter(~col("is_holdout")).count,
        ],
    )
    return run.with_facts(
        model_version=__version__,
        exp_id=exp_id,
        **recipe.describe(),
        n_train=n_train,
        cv=cv_metrics,
        age_ref_year=AGE_REF_YEAR,
        trained_at=datetime.now(UTC).isoformat(timespec="seconds"),
        train_seconds=round(time.monotonic() - start_time, 1),
    )


def cross_validate(listings: DataFrame, recipe: Recipe) -> DataFrame:
    """Compute cross-validation metrics. Each fold is scored by a model fitted on the other folds."""
    folds = sorted(
        row.fold for row in listings.select("fold").dropna().distinct().collect()
    )
    if len(folds) < 2:
        raise ValueError("there are too few listings to cross-validate")
    models = recipe.fit_each(listings, [col("fold") != fold for fold in folds])

    def predict_fold(fold: int, model: Model) -> DataFrame:
        predictions_df = model.predict(listings.filter(col("fold") == fold))
        return checkpoint(
            predictions_df.select("fold", col("unit_price").alias("y_true"), "y_pred")
        )

    predict_tasks = [
        partial(predict_fold, *pair) for pair in zip(folds, models, strict=True)
    ]
    return compute_fold_metrics(
        union_all(run_concurrently(listings.sparkSession, predict_tasks))
    )


def _get_trial_store(spark: SparkSession, location: str) -> Store:
    return Store(spark, f"{location}/trials")


def _fit_and_evaluate(
    listings: DataFrame, recipe: Recipe, intervals: bool
) -> TrainingRun:
    model = recipe.fit(listings, ~col("is_holdout"), intervals)
    holdout_df = listings.filter("is_holdout").withColumnRenamed("unit_price", "y_true")
    if intervals:
        predictions_df = model.predict_interval(holdout_df)
    else:
        null_bound = lit(None).cast("double")
        predictions_df = model.predict(holdout_df).withColumns(
            {"p10": null_bound, "p90": null_bound}
        )
    holdout_predictions = checkpoint(
        predictions_df.select("hhid", "y_true", "y_pred", "p10", "p90")
    )
    metrics, calibration = run_concurrently(
        listings.sparkSession,
        [
            lambda: compute_holdout_metrics(holdout_predictions).first().asDict(),
            lambda: (
                compute_conformal_calibration(holdout_predictions).first().asDict()
                if intervals
                else None
            ),
        ],
    )
    metadata = {"n_test": metrics["n"], "holdout": metrics, "conformal": calibration}
    return TrainingRun(model, holdout_predictions, metadata)


def _summarize_cv_metrics(fold_metrics_df: DataFrame) -> dict[str, float]:
    metrics_by_fold = {row.fold: row for row in fold_metrics_df.collect()}
    return {
        **{name: metrics_by_fold["mean"][name] for name in METRICS},
        **{f"{name}_std": metrics_by_fold["std"][name] for name in METRICS},
    }
