"""Featurization for the tree models, which take one bin index per feature."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, log1p

from gablemark.operators.lineage import drop_scratch_table, scratch_table
from gablemark.valuation.binning import Binning
from gablemark.valuation.blocks import BlockDataset
from gablemark.valuation.boosting import FitSpec
from gablemark.valuation.encodings import (
    CATEGORICAL,
    CATEGORIES_SCHEMA,
    SMOOTHING,
    TARGET_ENCODED,
    TARGET_ENCODINGS_SCHEMA,
    Encodings,
)
from gablemark.valuation.features import with_numeric_features
from gablemark.valuation.orders import TreeParams
from gablemark.valuation.trees import Loss


@dataclass(frozen=True)
class TreeFeaturizer:
    """A tree model's ordered feature list, with the fitted encodings and binning."""

    features: Sequence[str]
    encodings: Encodings
    binning: Binning

    def with_values(self, homes: DataFrame, key: str = "hhid") -> DataFrame:
        """Add the feature array column ``values`` unless it is already present."""
        if "values" in homes.columns:
            return homes
        return _with_feature_values(homes, self.features, self.encodings, key)

    def describe(self) -> dict[str, Any]:
        """Return the metadata that ``load`` needs, with the saved tables, to restore this object.

        Category lists are unbounded in size, so they are stored in the ``cat_maps`` table instead.
        """
        target_encoded_cols = [
            name for name in TARGET_ENCODED if f"te_{name}" in self.features
        ]
        return {
            "feature_cols": list(self.features),
            "categorical_cols": [name for name in self.features if name in CATEGORICAL],
            "bins": dict(zip(self.features, self.binning.scales, strict=True)),
            "te": (
                {"cols": target_encoded_cols, "k": SMOOTHING}
                if target_encoded_cols
                else None
            ),
            "encodings": {
                "prior": self.encodings.prior,
                "n_listings": self.encodings.n_listings,
                "n_categories": dict(self.encodings.n_categories),
            },
        }

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, metadata: Mapping[str, Any]
    ) -> Self:
        """Load the featurizer of the model saved in ``model_dir``."""
        encodings = Encodings(
            categories=spark.read.schema(CATEGORIES_SCHEMA).parquet(
                f"{model_dir}/cat_maps"
            ),
            targets=spark.read.schema(TARGET_ENCODINGS_SCHEMA).parquet(
                f"{model_dir}/te_maps"
            ),
            **metadata["encodings"],
        )
        features = metadata["feature_cols"]
        return cls(
            features, encodings, Binning([metadata["bins"][name] for name in features])
        )


@dataclass(frozen=True)
class TrainingSet:
    """Encoded training listings, labelled with ln(1 + unit price) and reusable across fits."""

    inputs: TreeFeaturizer
    examples: BlockDataset

    @classmethod
    def of(cls, train_df: DataFrame, features: Sequence[str]) -> Self:
        """Fit and apply the encodings and binning. ``train_df`` should be materialized."""
        encodings = Encodings.fit(train_df)
        if encodings.n_listings == 0:
            raise ValueError("there are no listings to train on")
        df = _with_feature_values(train_df, features, encodings, "hhid")
        df = scratch_table(
            df.select("hhid", "values", log1p("unit_price").alias("label"))
        )
        binning = Binning.fit(
            df, [encodings.n_categories.get(name) for name in features]
        )
        examples = BlockDataset.pack(df, binning, "hhid", encodings.n_listings)
        drop_scratch_table(df)
        return cls(TreeFeaturizer(features, encodings, binning), examples)

    def least_squares(self, params: TreeParams) -> FitSpec:
        """Return a squared-error fit spec with ln(1 + mean price) as the base score."""
        return FitSpec(
            self.examples,
            params,
            Loss(round(math.log1p(self.inputs.encodings.prior), 3)),
        )


def _with_feature_values(
    homes: DataFrame, features: Sequence[str], encodings: Encodings, key: str
) -> DataFrame:
    columns = [f"{name}_index" if name in CATEGORICAL else name for name in features]
    values = expr(f"array({', '.join(f'double({column})' for column in columns)})")
    encoded_df = encodings.apply(with_numeric_features(homes), features, key)
    return encoded_df.select(*homes.columns, values.alias("values"))
