"""Per-cell sampling probabilities by iterative proportional fitting (Deming and Stephan, 1940).

Each sweep goes through the dimensions and scales the cells of each value by the ratio of its target
to its expected token count. Probabilities are the cumulative factors capped at 1; later sweeps
compensate for the cap in the value's other cells. If the fit does not converge, the last dimension
matches its target most closely.

``rake_table`` uses joins and scales to any number of cells. ``rake_in_memory`` runs the same steps
on arrays, which saves several Spark jobs per step for small tables.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from gablemark.operators.joins import lookup, as_scalar_subquery
from gablemark.operators.lineage import (
    drop_scratch_table,
    observed,
    scratch_scope,
    scratch_table,
)
from gablemark.operators.unions import union_all

# Either target token shares by value, or an exponent applied to each value's current share.
type Target = Mapping[str | None, float] | float

_MAX_FACTOR = 1e12


@dataclass(frozen=True)
class RakingSettings:
    """Raking stops once all corrections are within ``tolerance`` of 1, or after ``max_sweeps``."""

    max_sweeps: int = 500
    tolerance: float = 1e-9
    # Maximum number of cells to rake in a single process. Does not affect the results.
    cells_in_memory: int = 1_000_000


def rake_table(
    cells: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    settings: RakingSettings,
) -> tuple[DataFrame, float]:
    """Return the cells with a fitted ``probability``, and the maximum error against a target share.

    Every step is materialized to shared storage. Skewed values are partially aggregated before
    the shuffle and salted in the join.
    """
    state = cells.select(struct(*targets).alias("cell"), "n_tokens")
    marginals = {
        name: _build_target_marginal(state, name, targets[name], token_share)
        for name in targets
    }
    state = state.withColumn("factor", lit(token_share))
    for _ in range(settings.max_sweeps):
        max_delta = 0
        for name, marginal in marginals.items():
            state, delta = _apply_raking_step(state, name, marginal)
            max_delta = max(max_delta, delta)
        if max_delta < settings.tolerance:
            break

    [expected_total] = state.agg(greatest(_expected_tokens(), lit(1))).first()
    fitted_marginals = union_all(
        _compute_current_marginal(state, name, marginal)
        for name, marginal in marginals.items()
    )
    [max_error] = fitted_marginals.agg(
        F.max(F.abs(col("reached") / expected_total - col("share")))
    ).first()
    fitted = scratch_table(
        state.select("cell.*", "n_tokens", _sampling_probability().alias("probability"))
    )
    for table in (state, *marginals.values()):
        drop_scratch_table(table)
    return fitted, max_error or 0.0


def rake_in_memory(
    cells: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    settings: RakingSettings,
) -> tuple[DataFrame, float]:
    """Compute the same result as ``rake_table`` on the driver, for cells that fit in memory."""
    table = cells.toArrow().sort_by([(name, "ascending") for name in targets])
    tokens = table["n_tokens"].to_numpy().astype(float)
    codes = []
    shares = []
    for name, target in targets.items():
        encoded = table[name].combine_chunks().dictionary_encode(null_encoding="encode")
        codes.append(encoded.indices.to_numpy())
        shares.append(
            _compute_target_shares(
                target, encoded.dictionary.to_pylist(), np.bincount(codes[-1], tokens)
            )
        )
    probabilities = rake(tokens, codes, shares, token_share * tokens.sum(), settings)

    cell_shares = tokens * probabilities / max((tokens * probabilities).sum(), 1)
    errors = np.concatenate(
        [np.bincount(code, cell_shares) for code in codes]
    ) - np.concatenate(shares)
    fitted = cells.sparkSession.createDataFrame(
        table.append_column("probability", [probabilities])
    )
    return fitted, float(np.abs(errors).max(initial=0))


def rake(
    tokens: np.ndarray,
    codes: Sequence[np.ndarray],
    shares: Sequence[np.ndarray],
    budget: float,
    settings: RakingSettings = RakingSettings(),
) -> np.ndarray:
    """Fit cell probabilities so that each code in each dimension gets its share of the budget."""
    target_totals = [
        _allocate_capped_budget(share, np.bincount(code, tokens), budget)
        for code, share in zip(codes, shares, strict=True)
    ]
    factors = np.full(len(tokens), budget / max(tokens.sum(), 1))
    for _ in range(settings.max_sweeps):
        max_delta = 0
        for code, target in zip(codes, target_totals, strict=True):
            current = np.bincount(code, tokens * factors.clip(max=1))
            correction = np.divide(
                target, current, out=np.ones(len(target)), where=current > 0
            )
            factors = (factors * correction[code]).clip(max=_MAX_FACTOR)
            max_delta = np.abs(correction - 1).max(initial=max_delta)
        if max_delta < settings.tolerance:
            break
    return factors.clip(max=1)


def _build_target_marginal(
    cells: DataFrame, dimension: str, target: Target, token_share: float
) -> DataFrame:
    """Return each ``value`` of a dimension with its target ``share`` and token count (``goal``)."""
    value = col("value")[0]
    supply = col("supply")
    share = col("share")
    value_totals = scratch_table(
        cells.groupBy(_value(dimension)).agg(F.sum("n_tokens").alias("supply"))
    )

    def normalise(weight: Column) -> Column:
        total = as_scalar_subquery(value_totals.agg(F.sum(weight).alias("total")))[
            "total"
        ]
        return zeroifnull(try_divide(weight, total))

    if isinstance(target, Mapping):
        non_null_targets = {
            key: float(fraction) for key, fraction in target.items() if key is not None
        }
        keys = lit([*non_null_targets]).cast("array<string>")
        fractions = lit([*non_null_targets.values()])
        mapped_share = map_from_arrays(keys, fractions.cast("array<double>"))[value]
        explicit_share = when(value.isNull(), target.get(None)).otherwise(mapped_share)
        residual_share = max(1 - sum(target.values()), 0) * normalise(
            when(explicit_share.isNull(), supply)
        )
        weight = coalesce(explicit_share, residual_share)
    else:
        weight = F.pow(supply, target)
    shares = scratch_table(value_totals.withColumn("share", normalise(weight)))

    tokens_per_share, prev_n_capped = 0.0, -1
    while True:
        is_capped = share * tokens_per_share > supply
        n_capped, remaining_budget, uncapped_share = shares.agg(
            count_if(is_capped),
            token_share * F.sum(supply) - F.sum(when(is_capped, supply).otherwise(0)),
            F.sum(when(~is_capped, share)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_share:
            break
        tokens_per_share = remaining_budget / uncapped_share
        prev_n_capped = n_capped
    marginal = scratch_table(
        shares.withColumn("goal", least(supply, share * tokens_per_share))
    )
    for table in (value_totals, shares):
        drop_scratch_table(table)
    return marginal


def _apply_raking_step(
    state: DataFrame, dimension: str, marginal: DataFrame
) -> tuple[DataFrame, float]:
    """Rescale one dimension and return the updated cells and the largest ``|correction - 1|``."""
    correction = coalesce(try_divide("goal", "reached"), lit(1)).alias("correction")
    factor = least(col("factor") * col("correction"), lit(_MAX_FACTOR)).alias("factor")
    with scratch_scope():
        corrections = _compute_current_marginal(state, dimension, marginal).select(
            "value", correction
        )
        corrections, metrics = observed(
            corrections, worst=F.max(F.abs(col("correction") - 1))
        )
        joined = lookup(
            state.select("*", _value(dimension)),
            scratch_table(corrections),
            ["value"],
            "cell",
        )
        with scratch_scope(lasting=True):
            corrected = scratch_table(joined.select("cell", "n_tokens", factor))
    drop_scratch_table(state)
    return corrected, metrics.get["worst"] or 0


def _compute_current_marginal(
    state: DataFrame, dimension: str, marginal: DataFrame
) -> DataFrame:
    return (
        state.groupBy(_value(dimension))
        .agg(_expected_tokens().alias("reached"))
        .join(marginal, "value")
    )


def _value(dimension: str) -> Column:
    """Return a cell's value in a dimension, wrapped in an array to make a null-safe join key."""
    return array(col("cell")[dimension].cast("string")).alias("value")


def _sampling_probability() -> Column:
    return least("factor", lit(1.0))


def _expected_tokens() -> Column:
    return F.sum(col("n_tokens") * _sampling_probability())


def _compute_target_shares(
    target: Target, values: list, supply: np.ndarray
) -> np.ndarray:
    if isinstance(target, Mapping):
        unlisted_supply = supply * [value not in target for value in values]
        residual_shares = (
            max(1 - sum(target.values()), 0)
            * unlisted_supply
            / max(unlisted_supply.sum(), 1)
        )
        weights = np.array([target.get(value, 0) for value in values]) + residual_shares
    else:
        weights = supply**target
    return weights / (weights.sum() or 1)


def _allocate_capped_budget(
    shares: np.ndarray, supply: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate the token budget in proportion to ``shares``, capping each value at its supply."""
    is_capped = np.zeros(len(shares), bool)
    while True:
        tokens_per_share = (budget - supply[is_capped].sum()) / (
            shares[~is_capped].sum() or 1
        )
        allocations = np.where(is_capped, supply, shares * tokens_per_share)
        if not (allocations > supply).any():
            return allocations
        is_capped |= allocations > supply
