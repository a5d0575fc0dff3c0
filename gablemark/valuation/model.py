"""Training, inference and persistence for the gradient-boosted price model."""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expm1, greatest, least, lit, transform
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gablemark.evaluation.calibration import calibrated_interval
from gablemark.operators.lineage import with_column_no_pushdown
from gablemark.session import run_concurrently, distribute_package
from gablemark.sources import files
from gablemark.sources.store import Store, Version
from gablemark.sources.tables import create_literal_df
from gablemark.valuation import boosting
from gablemark.valuation.inputs import TrainingSet, TreeFeaturizer
from gablemark.valuation.orders import TreeParams
from gablemark.valuation.trees import TreeLevel, Tree, downcast_integers, predict

QUANTILE_LEVELS = {"q10": 0.1, "q90": 0.9}
ARTIFACTS = ("main", *QUANTILE_LEVELS, "cat_maps", "te_maps", "metadata.json")

_TREES_SCHEMA = (
    "tree bigint, rows array<double>, value array<double>, levels array<struct<"
    "feature array<bigint>, offset array<bigint>, child array<int>, gain array<double>>>"
)


@dataclass(frozen=True)
class BoostedModel:
    """Tree ensembles keyed by name: 'main' for ln(1 + unit price), others for residual quantiles.

    The prediction methods accept listings or valuation forms and preserve the input columns.
    ``key`` is the column that uniquely identifies a home. ``origin`` is set only on newly fitted
    models, not on loaded ones.
    """

    inputs: TreeFeaturizer
    trees: Mapping[str, Sequence[Tree]]
    metadata: Mapping[str, Any] = field(default_factory=dict)
    origin: tuple[boosting.FitSpec, boosting.FitResult] | None = None

    @classmethod
    def fit_each(
        cls, training_sets: Sequence[TrainingSet], params: TreeParams
    ) -> list[Self]:
        """Fit one point model per training set, sharing passes over the data."""
        specs = [data.least_squares(params) for data in training_sets]
        return [
            cls(data.inputs, {"main": result.trees}, origin=(spec, result))
            for data, spec, result in zip(
                training_sets, specs, boosting.fit_boosted_trees(specs), strict=True
            )
        ]

    @property
    def is_complete(self) -> bool:
        """Whether the model has all the ensembles that ``load`` requires."""
        return self.trees.keys() >= {"main", *QUANTILE_LEVELS}

    def with_intervals(self) -> Self:
        """Return a copy with both quantile models fitted to the point model's residuals."""
        quantile_trees = boosting.fit_residual_quantiles(*self.origin, QUANTILE_LEVELS)
        return replace(self, trees={**self.trees, **quantile_trees})

    def predict(self, homes: DataFrame, key: str = "hhid") -> DataFrame:
        """Add ``y_pred``, the predicted unit price in yuan."""
        outputs_df = self._outputs(homes, ["main"], key)
        return outputs_df.select(*homes.columns, expm1("main").alias("y_pred"))

    def predict_interval(self, homes: DataFrame, key: str = "hhid") -> DataFrame:
        """Add ``y_pred`` and its uncalibrated prediction interval, ``p10`` and ``p90``."""
        return self._outputs(homes, ["main", *QUANTILE_LEVELS], key).select(
            *homes.columns,
            expm1("main").alias("y_pred"),
            expm1(col("main") + least("q10", lit(0.0))).alias("p10"),
            expm1(col("main") + greatest("q90", lit(0.0))).alias("p90"),
        )

    def price(self, homes: DataFrame, key: str = "hhid") -> DataFrame:
        """Add the calibrated prices used in serving: 0 <= ``p10`` <= ``p50`` <= ``p90``."""
        offsets = self.metadata.get("conformal") or {}
        low, price, high = calibrated_interval(
            lit(offsets.get("q_lo_adj") or 0.0), lit(offsets.get("q_hi_adj") or 0.0)
        )
        return self.predict_interval(homes, key).select(
            *homes.columns,
            least(low, price).alias("p10"),
            price.alias("p50"),
            greatest(high, price).alias("p90"),
        )

    def price_blends(
        self, base: Column, other: Column, swaps: Sequence[Collection[str]]
    ) -> Column:
        """Return an array of counterfactual unit prices, given the feature arrays of two homes.

        Each element prices ``base`` with one feature set from ``swaps`` taken from ``other``.
        Variants of a home differ in few features and often coincide, so they are deduplicated
        before scoring.
        """
        broadcast = _broadcast_models(self.inputs, [self.trees["main"]])
        masks = [
            np.isin(self.inputs.features, list(swapped))[:, None] for swapped in swaps
        ]

        @arrow_udf("array<double>")
        def predict_variants(base_values: pa.Array, other_values: pa.Array) -> pa.Array:
            binning, [trees] = broadcast.value
            base_bins = binning.bins(base_values)
            other_bins = binning.bins(other_values)
            variant_bins = np.hstack(
                [np.where(mask, other_bins, base_bins) for mask in masks]
            )
            unique_bins, inverse = _deduplicate_bins(variant_bins)
            return _to_list_array(
                np.split(predict(trees, unique_bins)[inverse], len(masks))
            )

        return transform(
            predict_variants(base, other), lambda log_price: expm1(log_price)
        )

    def importance(self) -> DataFrame:
        """Return each feature's share of the point model's total split gain, and its rank."""
        total_gains = np.zeros(len(self.inputs.features))
        for level in (level for tree in self.trees["main"] for level in tree.levels):
            np.add.at(total_gains, level.feature, level.gain)
        shares = (total_gains / (total_gains.sum() or 1)).round(4).tolist()
        gains = dict(zip(self.inputs.features, shares, strict=True))
        ranked = sorted(gains, key=lambda feature: (-gains[feature], feature))
        return create_literal_df(
            self.inputs.encodings.categories.sparkSession,
            [
                (feature, gains[feature], rank)
                for rank, feature in enumerate(ranked, start=1)
            ],
            "feature string, importance double, importance_rank int",
        )

    def save(self, version: Version) -> None:
        """Write the trees, encodings, feature importances and metadata to ``version``."""
        tables = {
            **{
                name: _trees_to_df(version.spark, trees)
                for name, trees in self.trees.items()
            },
            "cat_maps": self.inputs.encodings.categories,
            "te_maps": self.inputs.encodings.targets,
            "importance": self.importance(),
        }
        version.write_all(tables)
        n_trees = {name: len(trees) for name, trees in self.trees.items()}
        metadata = {**self.metadata, "n_trees": n_trees, **self.inputs.describe()}
        metadata_json = json.dumps(metadata, ensure_ascii=False, indent=2)
        files.create_text(version.spark, f"{version.path}/metadata.json", metadata_json)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Self:
        """Load the latest version published at ``location``, or the model stored directly in it."""
        model_dir = resolve_model_dir(spark, location)
        if missing := find_missing_artifacts(spark, model_dir):
            raise FileNotFoundError(
                f"the model at {model_dir} lacks {', '.join(missing)}"
            )
        metadata = read_metadata(spark, model_dir)
        names = ["main", *QUANTILE_LEVELS]
        tasks = [partial(_read_trees, spark, f"{model_dir}/{name}") for name in names]
        trees = dict(zip(names, run_concurrently(spark, tasks), strict=True))
        return cls(TreeFeaturizer.load(spark, model_dir, metadata), trees, metadata)

    def _outputs(self, homes: DataFrame, names: Sequence[str], key: str) -> DataFrame:
        outputs = predict_tree_outputs(
            self.inputs, [self.trees[name] for name in names]
        )
        scored_df = with_column_no_pushdown(
            self.inputs.with_values(homes, key), "outputs", outputs
        )
        return scored_df.withColumns(
            {name: col("outputs")[i] for i, name in enumerate(names)}
        )


def predict_tree_outputs(
    featurizer: TreeFeaturizer, models: Sequence[Sequence[Tree]]
) -> Column:
    """Return an array column with each model's raw prediction for the row's ``values``."""
    broadcast = _broadcast_models(featurizer, models)

    @arrow_udf("array<double>")
    def predict_batch(values: pa.Array) -> pa.Array:
        binning, ensembles = broadcast.value
        bins = binning.bins(values)
        return _to_list_array([predict(trees, bins) for trees in ensembles])

    return predict_batch("values")


def resolve_model_dir(spark: SparkSession, location: str) -> str:
    """Return the path of the latest published version, or ``location`` if there is none."""
    latest_version = Store(spark, location).latest()
    return latest_version.path if latest_version else location


def find_missing_artifacts(spark: SparkSession, location: str) -> list[str]:
    """Return the required artifacts that are missing from the model at ``location``."""
    existing = files.list_names(spark, resolve_model_dir(spark, location))
    return [name for name in ARTIFACTS if name not in existing]


def read_metadata(spark: SparkSession, location: str) -> dict[str, Any]:
    """Read a saved model's metadata without loading the model."""
    return json.loads(
        files.read_text(spark, f"{resolve_model_dir(spark, location)}/metadata.json")
    )


def _broadcast_models(
    featurizer: TreeFeaturizer, models: Sequence[Sequence[Tree]]
) -> Broadcast:
    """Broadcast the binning and the tree ensembles.

    Tree size is bounded by the hyperparameters and category counts rather than the row count,
    and usually totals a few megabytes.
    """
    spark = featurizer.encodings.categories.sparkSession
    distribute_package(spark)
    return spark.sparkContext.broadcast((featurizer.binning, models))


def _deduplicate_bins(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bins of the distinct rows and the inverse indices that restore the input."""
    rows = np.ascontiguousarray(bins.T).view(f"V{len(bins) * bins.itemsize}").ravel()
    _, first_indices, inverse = np.unique(rows, return_index=True, return_inverse=True)
    return bins.take(first_indices, axis=1), inverse


def _to_list_array(columns: Sequence[np.ndarray]) -> pa.Array:
    values = np.column_stack(columns).ravel()
    return pa.ListArray.from_arrays(np.arange(0, len(values) + 1, len(columns)), values)


def _trees_to_df(spark: SparkSession, trees: Sequence[Tree]) -> DataFrame:
    rows = [
        tree._asdict()
        | {"tree": tree_id, "levels": [level._asdict() for level in tree.levels]}
        for tree_id, tree in enumerate(trees)
    ]
    table = pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(_TREES_SCHEMA))
    )
    return spark.createDataFrame(table, _TREES_SCHEMA).coalesce(1)


def _read_trees(spark: SparkSession, path: str) -> list[Tree]:
    def parse_level(fields: pa.StructScalar) -> TreeLevel:
        feature, offset, child, gain = (
            field.values.to_numpy() for field in fields.values()
        )
        return TreeLevel(feature, offset, downcast_integers(child), gain)

    table = spark.read.schema(_TREES_SCHEMA).parquet(path).toArrow().sort_by("tree")
    return [
        Tree(
            tuple(map(parse_level, levels)),
            rows.values.to_numpy(),
            value.values.to_numpy(),
        )
        for levels, rows, value in zip(*table.select(Tree._fields).columns, strict=True)
    ]
