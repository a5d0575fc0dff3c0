"""Forward and backward passes of a bidirectional GRU with attention pooling.

Inputs have shape (step, window, feature), and hidden states have shape (step, unit, window).
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

type Parameters = dict[str, np.ndarray]

_DIRECTIONS = (slice(None), slice(None, None, -1))


class _StepCache(NamedTuple):
    """Activations of one time step, cached for the backward pass."""

    before: np.ndarray
    reset: np.ndarray
    update: np.ndarray
    proposal: np.ndarray
    recalled: np.ndarray


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the parameters in place."""

    def __init__(
        self, parameters: Parameters, betas: tuple[float, float] = (0.9, 0.999)
    ) -> None:
        self._parameters = parameters
        self._decays = betas
        self._n_steps = 0
        self._moments = {
            name: np.zeros((2, *value.shape)) for name, value in parameters.items()
        }

    def step(self, gradients: Parameters, learning_rate: float) -> None:
        """Perform a single optimization step."""
        self._n_steps += 1
        first_rate, second_rate = (
            (1 - beta) / (1 - beta**self._n_steps) for beta in self._decays
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += first_rate * (gradient - first_moment)
            second_moment += second_rate * (gradient**2 - second_moment)
            self._parameters[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_parameters(
    n_features: int, n_units: int, rng: np.random.Generator
) -> Parameters:
    """Initialize random weights. All parameters except ``offset`` have one slice per direction."""

    def random_weights(*shape: int) -> np.ndarray:
        return rng.standard_normal((2, *shape), np.float32) / shape[-1] ** 0.5

    return {
        "input": random_weights(3 * n_units, n_features),
        "state": random_weights(3 * n_units, n_units) / 2,
        "bias": np.zeros((2, 3 * n_units, 1), np.float32),
        "attention": random_weights(n_units),
        "output": random_weights(n_units),
        "offset": np.zeros(1, np.float32),
    }


def forward(
    parameters: Parameters,
    inputs: np.ndarray,
    attention_mask: np.ndarray,
    *,
    learning: bool = False,
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Parameters, np.ndarray]]]:
    """Return one logit per window, and a backward function.

    Attention ignores steps where ``attention_mask`` is false. The backward function is only valid
    when ``learning`` is true; it maps logit gradients to parameter and input gradients.
    """
    caches = [[] if learning else None for _ in _DIRECTIONS]
    states = [
        _forward_direction(parameters, direction, inputs[order], caches[direction])[
            order
        ]
        for direction, order in enumerate(_DIRECTIONS)
    ]
    attention_scores, step_logits = (
        sum(
            weights @ hidden
            for weights, hidden in zip(parameters[name], states, strict=True)
        )
        for name in ("attention", "output")
    )
    attention_scores = np.where(attention_mask, attention_scores, -np.inf)
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = (attention * step_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Parameters, np.ndarray]:
        gradients = {name: np.zeros_like(value) for name, value in parameters.items()}
        gradients["offset"] += d_logits.sum()
        d_step_logits = attention * d_logits
        d_inputs = np.zeros_like(inputs)
        d_heads = {
            "output": d_step_logits,
            "attention": d_step_logits * (step_logits - pooled),
        }
        for direction, order in enumerate(_DIRECTIONS):
            d_states = sum(
                parameters[name][direction, :, None] * d_heads[name][:, None]
                for name in d_heads
            )
            for name, d_head in d_heads.items():
                gradients[name][direction] = np.einsum(
                    "suw,sw->u", states[direction], d_head
                )
            d_inputs[order] += _backward_direction(
                parameters,
                direction,
                inputs[order],
                caches[direction],
                d_states[order],
                gradients,
            )
        return gradients, d_inputs

    return pooled + parameters["offset"], backward


def _forward_direction(
    parameters: Parameters, direction: int, inputs: np.ndarray, cache: list | None
) -> np.ndarray:
    input_weights, state_weights, bias = (
        parameters[name][direction] for name in ("input", "state", "bias")
    )
    n_units = state_weights.shape[1]
    states = np.empty((len(inputs), n_units, inputs.shape[1]), inputs.dtype)
    state = np.zeros_like(states[0])
    for step, features in enumerate(inputs):
        input_proj = input_weights @ features.T + bias
        state_proj = state_weights @ state
        gates = sigmoid(input_proj[:-n_units] + state_proj[:-n_units])
        reset, update = gates[:n_units], gates[n_units:]
        candidate = np.tanh(input_proj[-n_units:] + reset * state_proj[-n_units:])
        if cache is not None:
            cache.append(
                _StepCache(state, reset, update, candidate, state_proj[-n_units:])
            )
        state = np.add(candidate, update * (state - candidate), out=states[step])
    return states


def _backward_direction(
    parameters: Parameters,
    direction: int,
    inputs: np.ndarray,
    cache: list[_StepCache],
    d_states: np.ndarray,
    gradients: Parameters,
) -> np.ndarray:
    """Accumulate one direction's gradients into ``gradients`` and return its input gradients."""
    d_state, d_input_proj = 0, []
    for step_cache, d_step_output in zip(reversed(cache), d_states[::-1], strict=True):
        prev_state, reset, update, candidate, state_proj = step_cache
        d_state = d_state + d_step_output
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_update = d_state * (prev_state - candidate) * update * (1 - update)
        d_reset = d_candidate * state_proj * reset * (1 - reset)
        d_input_proj.append(np.concatenate([d_reset, d_update, d_candidate]))
        d_state_proj = np.concatenate([d_reset, d_update, d_candidate * reset])
        gradients["state"][direction] += d_state_proj @ prev_state.T
        d_state = d_state * update + parameters["state"][direction].T @ d_state_proj
    d_input_proj = np.stack(d_input_proj[::-1])
    gradients["input"][direction] += (d_input_proj @ inputs).sum(axis=0)
    gradients["bias"][direction] += d_input_proj.sum(axis=(0, 2))[:, None]
    return d_input_proj.transpose(0, 2, 1) @ parameters["input"][direction]
