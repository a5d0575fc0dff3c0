"""Linear regression baseline against which the other models are compared."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expm1, log1p, posexplode

from gablemark.operators.lineage import scratch_table
from gablemark.operators.quantiles import exact_medians
from gablemark.session import run_concurrently
from gablemark.valuation.encodings import CATEGORICAL, Encodings
from gablemark.valuation.features import NUMERIC, with_numeric_features

_NULLABLE_FEATURES = ("total_floors", "building_age")

# Some features are perfectly collinear. A penalty this small only breaks the tie between equivalent
# solutions, choosing the one that gives zero weight to categories unseen in training.
_RIDGE_PENALTY = 1e-9


@dataclass(frozen=True)
class LinearModel:
    """Least-squares regression on ln(1 + unit price) with one-hot encoded categories."""

    features: Sequence[str]
    encodings: Encodings
    medians: Mapping[str, float]
    regression: PipelineModel

    @classmethod
    def fit_each(
        cls,
        listings: DataFrame,
        train_filters: Sequence[Column],
        features: Sequence[str],
    ) -> list[Self]:
        """Fit one model per training filter. Encodings are fitted once, on all listings."""
        if not {*NUMERIC, *CATEGORICAL}.issuperset(features):
            raise ValueError("the linear baseline takes no target encodings")
        encodings = Encodings.fit(listings)
        extra_cols = [
            log1p("unit_price").alias("label"),
            array(*train_filters).alias("trains"),
        ]
        examples_df = scratch_table(
            _prepare_inputs(listings, encodings, features, "hhid", keep=extra_cols)
        )
        medians = _compute_imputation_medians(examples_df)
        numeric_cols = [
            _input_column_name(name) for name in features if name in NUMERIC
        ]
        categorical_cols = [
            _input_column_name(name) for name in features if name in CATEGORICAL
        ]
        one_hot_cols = [f"{name}_indicators" for name in categorical_cols]

        def fit_subset(index: int) -> Self:
            stages = [
                OneHotEncoder(
                    inputCols=categorical_cols, outputCols=one_hot_cols, dropLast=False
                ),
                VectorAssembler(
                    inputCols=[*numeric_cols, *one_hot_cols], outputCol="features"
                ),
                LinearRegression(solver="normal", regParam=_RIDGE_PENALTY),
            ]
            train_df = examples_df.filter(col("trains")[index]).fillna(medians[index])
            regression = Pipeline(stages=stages).fit(train_df)
            return cls(features, encodings, medians[index], regression)

        tasks = [partial(fit_subset, index) for index in range(len(train_filters))]
        return run_concurrently(listings.sparkSession, tasks)

    def predict(self, homes: DataFrame, key: str = "hhid") -> DataFrame:
        """Add ``y_pred``, the predicted unit price in yuan."""
        inputs_df = _prepare_inputs(
            homes, self.encodings, self.features, key, keep=homes.columns
        )
        predictions_df = self.regression.transform(inputs_df.fillna(dict(self.medians)))
        return predictions_df.select(
            *homes.columns, expm1("prediction").alias("y_pred")
        )


def _input_column_name(feature: str) -> str:
    return f"input_{feature}"


def _prepare_inputs(
    homes: DataFrame,
    encodings: Encodings,
    features: Sequence[str],
    key: str,
    keep: Sequence[Column | str],
) -> DataFrame:
    """Return the ``keep`` columns and each feature cast to double.

    Categorical columns carry their cardinality as metadata, which saves Spark ML a pass.
    """

    def to_input_column(name: str) -> Column:
        if name in NUMERIC:
            return col(name).cast("double").alias(_input_column_name(name))
        metadata = {
            "ml_attr": {"type": "nominal", "num_vals": encodings.n_categories[name]}
        }
        return (
            col(f"{name}_index")
            .cast("double")
            .alias(_input_column_name(name), metadata=metadata)
        )

    encoded_df = encodings.apply(with_numeric_features(homes), features, key)
    return encoded_df.select(*keep, *map(to_input_column, features))


def _compute_imputation_medians(
    examples_df: DataFrame,
) -> Mapping[int, dict[str, float]]:
    """Compute the imputation medians of all training subsets at once, using 0 if no value exists."""
    nullable_cols = {
        _input_column_name(name): col(_input_column_name(name))
        for name in _NULLABLE_FEATURES
    }
    exploded_df = examples_df.select(
        *nullable_cols, posexplode("trains").alias("selection", "holds")
    )
    rows = (
        exact_medians(exploded_df.filter("holds"), ["selection"], nullable_cols)
        .fillna(0.0)
        .collect()
    )
    medians = {
        row.selection: {name: row[name] for name in nullable_cols} for row in rows
    }
    return defaultdict(lambda: dict.fromkeys(nullable_cols, 0.0), medians)
