"""Distributed gradient boosting that trains any number of models in shared passes over the data.

Spark's ``GBTRegressor`` would need thousands of passes per model and supports neither quantile loss
nor a leaf limit. This implementation needs a few dozen because tree construction is pipelined: each
pass starts new trees, adds a level to those in progress, and finalizes those that are fully grown.
Leaf values are computed sequentially, tree by tree, so no update to the residuals exceeds the
learning rate. All folds or hyperparameter settings of an experiment share the same passes.

Each final model trains on all of its rows. Its tree count is chosen by a paired early-stopping
model (``is_scout``), which trains alongside it on 90% of the rows and validates on the rest.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from statistics import NormalDist
from typing import Any, NamedTuple

from gablemark.operators.lineage import drop_scratch_table
from gablemark.valuation.blocks import BlockDataset
from gablemark.valuation.orders import ERRORS, VALUES, PassRequest, TreeParams
from gablemark.valuation.passes import PassRunner, with_residuals_as_labels
from gablemark.valuation.trees import Loss, Tree


@dataclass(frozen=True)
class FitSpec:
    """The training data, hyperparameters and loss for one model."""

    examples: BlockDataset
    settings: TreeParams
    loss: Loss


class ValidationResult(NamedTuple):
    """An early-stopping model's mean validation and training errors after ``n_trees`` trees."""

    unseen_error: float
    n_trees: int
    seen_error: float


class FitResult(NamedTuple):
    """An additive tree ensemble and the validation result that determined its size."""

    trees: list[Tree]
    validation: ValidationResult


@dataclass
class _TreePipeline:
    """Training state for one model, with its trees grouped by pipeline stage."""

    fit: FitSpec
    is_scout: bool
    n_begun: int = 0
    growing: dict[int, Tree] = field(default_factory=dict)
    grown: list[Tree] = field(default_factory=list)
    finished: list[Tree] = field(default_factory=list)
    validations: list[ValidationResult] = field(default_factory=list)

    def next_order(self) -> PassRequest:
        spec, params = self.fit, self.fit.settings
        new_tree_ids = range(self.n_begun, params.max_trees)[: params.trees_per_pass]
        self.growing |= dict.fromkeys(new_tree_ids, Tree())
        self.n_begun += len(new_tree_ids)
        trees = self.growing, self.grown
        return PassRequest(
            spec.examples.features, params, spec.loss, self.is_scout, *trees
        )

    def advance(self, results: Mapping[int, Any]) -> list[Tree]:
        """Apply one pass's results to every tree and return the newly finished trees."""
        params = self.fit.settings
        if self.is_scout and self.finished:
            train_error, val_error = results[ERRORS]
            self.validations.append(
                ValidationResult(val_error, len(self.finished), train_error)
            )
        trees_with_leaves = zip(self.grown, results.get(VALUES, []), strict=True)
        finished = [Tree(tree.levels, *leaves) for tree, leaves in trees_with_leaves]
        self.finished += finished
        previous, self.growing, self.grown = self.growing, {}, []
        for tree_id in previous:
            tree = results[tree_id]
            if len(tree.rows) > len(previous[tree_id].rows) and len(
                params.open_leaves(tree)
            ):
                self.growing[tree_id] = tree
            else:
                self.grown.append(tree)
        return finished

    def verdict(self) -> ValidationResult | None:
        """Return the best validation result once patience or ``max_trees`` is hit, else None."""
        if self.validations:
            best = min(self.validations)
            params = self.fit.settings
            stop_at = min(best.n_trees + params.patience, params.max_trees)
            if self.validations[-1].n_trees >= stop_at:
                return best
        return None


def fit_boosted_trees(specs: Sequence[FitSpec]) -> list[FitResult]:
    """Fit one independent model per spec, sharing passes over the data."""
    pipelines = [
        _TreePipeline(spec, is_scout) for spec in specs for is_scout in (True, False)
    ]
    pairs = list(zip(pipelines[::2], pipelines[1::2], strict=True))

    def is_running(index: int) -> bool:
        best = pairs[index // 2][0].verdict()
        return best is None or len(pipelines[index].finished) < best.n_trees

    with PassRunner([pipeline.fit.examples for pipeline in pipelines]) as runner:
        while running := [i for i in range(len(pipelines)) if is_running(i)]:
            results = runner.run({i: pipelines[i].next_order() for i in running})
            runner.subtract({i: pipelines[i].advance(results[i]) for i in running})
    return [
        _finalize_model(model, early_stopper.verdict())
        for early_stopper, model in pairs
    ]


def fit_residual_quantiles(
    spec: FitSpec, point_model: FitResult, levels: Mapping[str, float]
) -> dict[str, list[Tree]]:
    """Fit trees to each named quantile of the point model's residuals, using the spec's settings.

    Training residuals understate the error on new data, so they are first scaled up by the
    early-stopping model's ratio of validation to training error. Each model is initialized at its
    quantile of a normal approximation to the residuals.
    """
    val_error, _, train_error = point_model.validation
    scale = max(val_error / train_error, 1) if train_error else 1
    stddev = scale * train_error * math.sqrt(math.pi / 2)
    residuals = with_residuals_as_labels(spec.examples, point_model.trees, scale)
    losses = [
        Loss(stddev * NormalDist().inv_cdf(level), level) for level in levels.values()
    ]
    models = fit_boosted_trees(
        [FitSpec(residuals, spec.settings, loss) for loss in losses]
    )
    drop_scratch_table(residuals.blocks)
    return {name: model.trees for name, model in zip(levels, models, strict=True)}


def _finalize_model(model: _TreePipeline, validation: ValidationResult) -> FitResult:
    """Truncate to the best tree count and add the base score to the first tree's leaves.

    Models have no separate intercept in which to store the base score.
    """
    first, *rest = model.finished[: validation.n_trees]
    return FitResult(
        [first._replace(value=first.value + model.fit.loss.start), *rest], validation
    )
