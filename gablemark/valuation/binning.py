"""Feature binning, fitted on the full training set in a single pass."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asinh, col, posexplode, rint

from gablemark.valuation.trees import FeatureSpec, downcast_integers

MAX_BINS = 255

# Values are quantized to steps of 0.001 on the asinh scale before counting. This keeps integers up
# to 1,000 distinct and bounds the histogram size: the full 32-bit range spans 45,000 steps.
_STEPS_PER_UNIT = 1000


@dataclass(frozen=True)
class Binning:
    """The cardinality of each categorical feature and the ascending bin edges of each numeric one.

    For numeric features, bin 0 is reserved for nulls and the outermost bins are unbounded.
    """

    scales: Sequence[int | list[float]]

    @classmethod
    def fit(cls, df: DataFrame, n_categories: Sequence[int | None]) -> Self:
        """Fit bins to the ``values`` column. Unlike sketches, exact counts ignore row order."""
        numeric_indices = [idx for idx, n in enumerate(n_categories) if n is None]
        values_df = df.select(posexplode("values").alias("line", "value")).dropna()
        step = rint(asinh("value") * _STEPS_PER_UNIT).alias("step")
        histogram_df = (
            values_df.filter(col("line").isin(numeric_indices))
            .groupBy("line", step)
            .count()
        )
        feature_ids, steps, counts = (
            c.to_numpy() for c in histogram_df.toArrow().sort_by("step").columns
        )
        edges = {
            idx: _compute_bin_edges(
                steps[feature_ids == idx], counts[feature_ids == idx]
            )
            for idx in numeric_indices
        }
        return cls([edges.get(idx, n) for idx, n in enumerate(n_categories)])

    def layout(self) -> list[FeatureSpec]:
        """Return the ``FeatureSpec`` for each row of the matrix produced by ``bins``."""
        return [
            (
                FeatureSpec(idx, scale, is_categorical=True)
                if isinstance(scale, int)
                else FeatureSpec(idx, len(scale) + 2, is_categorical=False)
            )
            for idx, scale in enumerate(self.scales)
        ]

    def bins(self, feature_vectors: pa.ListArray) -> np.ndarray:
        """Convert feature vectors to a matrix of bin indices with shape (n_features, n_rows)."""
        values = (
            feature_vectors.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, len(self.scales))
        )
        binned_features = [
            (
                feature_values
                if isinstance(scale, int)
                else np.where(
                    np.isnan(feature_values),
                    0,
                    np.searchsorted(scale, feature_values) + 1,
                )
            )
            for scale, feature_values in zip(self.scales, values.T, strict=True)
        ]
        return downcast_integers(np.array(binned_features))


def _compute_bin_edges(steps: np.ndarray, counts: np.ndarray) -> list[float]:
    """Compute bin edges, using one bin per quantized value if there are at most ``MAX_BINS``.

    Otherwise, blend equal-frequency and equal-width binning, since equal-frequency binning alone
    would collapse a long, sparse tail into a single bin.
    """
    edges = np.sinh((steps[:-1] + steps[1:]) / (2 * _STEPS_PER_UNIT))
    if len(steps) > MAX_BINS:
        quantile_ranks = (counts.cumsum() - counts / 2) / counts.sum()
        normalized_steps = (steps - steps[0]) / (steps[-1] - steps[0])
        edges = edges[
            np.diff(
                (MAX_BINS * (0.75 * quantile_ranks + 0.25 * normalized_steps)).astype(
                    int
                )
            )
            > 0
        ]
    return edges.tolist()
