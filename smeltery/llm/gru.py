"""A bidirectional GRU with attention pooling and backpropagation, implemented in NumPy.

Inputs have shape (time step, feature, batch), so that each step operates on contiguous memory. Both
directions are computed together, along an axis of length 2.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from smeltery.llm.arrays import sigmoid

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize small random weights. Rows per direction: update gate, reset gate, candidate."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": rng.normal(0, 0.1, 2 * hidden_size),
        "output": rng.normal(0, 0.1, 2 * hidden_size),
        "offset": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def logits(weights: Weights, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return one logit per sequence, ignoring padded steps. Each length must be at least 1."""
    mask = np.arange(len(inputs))[:, None] < lengths
    return _attention_pool(
        weights, _gru_forward(weights, inputs, mask, None), mask
    ).logits


def forward_with_backprop(
    weights: Weights, inputs: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """Return the logits and a function mapping their gradient to the weight and input gradients."""
    mask = np.arange(len(inputs))[:, None] < lengths
    caches: list[_StepCache] = []
    outputs = _gru_forward(weights, inputs, mask, caches)
    pooled = _attention_pool(weights, outputs, mask)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_values = pooled.attention * d_logits.astype(inputs.dtype)
        d_scores = d_values * (pooled.values - (pooled.logits - weights["offset"]))
        d_outputs = weights["output"][:, None] * d_values[:, None]
        d_outputs += weights["attention"][:, None] * d_scores[:, None]
        gradients, d_inputs = _gru_backward(weights, inputs, caches, d_outputs)
        gradients["output"] = np.einsum("thb,tb->h", outputs, d_values)
        gradients["attention"] = np.einsum("thb,tb->h", outputs, d_scores)
        gradients["offset"] = d_logits.sum(keepdims=True)
        return gradients, d_inputs

    return pooled.logits, backward


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights = weights
        self._moments = {
            name: np.zeros((2, *values.shape)) for name, values in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denom = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-6
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / denom
            )


@dataclass(frozen=True)
class _StepCache:
    state: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray


@dataclass(frozen=True)
class _PoolingOutput:
    attention: np.ndarray
    values: np.ndarray
    logits: np.ndarray


def _stack_directions(steps: np.ndarray) -> np.ndarray:
    return np.stack([steps, steps[::-1]], axis=1)


def _gru_forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, caches: list | None
) -> np.ndarray:
    """Return the concatenated forward and backward hidden states for each time step."""
    seq_len, _, batch_size = inputs.shape
    hidden_size = weights["recurrent"].shape[2]
    state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
    outputs = np.empty((seq_len, 2 * hidden_size, batch_size), inputs.dtype)
    stacked_mask = _stack_directions(mask.astype(inputs.dtype))[:, :, None]
    for t, x in enumerate(_stack_directions(inputs)):
        x_proj = weights["input"] @ x
        x_proj += weights["bias"]
        h_proj = weights["recurrent"] @ state
        gates = sigmoid(x_proj[:, : 2 * hidden_size] + h_proj[:, : 2 * hidden_size])
        update = gates[:, :hidden_size] * stacked_mask[t]
        reset = gates[:, hidden_size:]
        candidate = np.tanh(
            x_proj[:, 2 * hidden_size :] + reset * h_proj[:, 2 * hidden_size :]
        )
        if caches is not None:
            caches.append(
                _StepCache(
                    state, update, reset, h_proj[:, 2 * hidden_size :], candidate
                )
            )
        state = state + update * (candidate - state)
        outputs[t, :hidden_size], outputs[-1 - t, hidden_size:] = state
    return outputs


def _attention_pool(
    weights: Weights, outputs: np.ndarray, mask: np.ndarray
) -> _PoolingOutput:
    scores = np.where(mask, weights["attention"] @ outputs, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    values = weights["output"] @ outputs
    return _PoolingOutput(
        attention, values, (attention * values).sum(axis=0) + weights["offset"]
    )


def _gru_backward(
    weights: Weights,
    inputs: np.ndarray,
    caches: list[_StepCache],
    d_outputs: np.ndarray,
) -> tuple[Weights, np.ndarray]:
    hidden_size = weights["recurrent"].shape[2]
    d_states = np.stack(
        [d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]], axis=1
    )
    d_x_proj = np.empty(
        (len(caches), 2, 3 * hidden_size, inputs.shape[2]), inputs.dtype
    )
    d_h_proj = np.empty_like(d_x_proj)
    d_state = 0
    for t, cache in reversed(list(enumerate(caches))):
        d_state = d_state + d_states[t]
        d_gated = d_state * cache.update
        d_candidate = d_gated * (1 - cache.proposal**2)
        d_update = d_gated * (cache.proposal - cache.state) * (1 - cache.update)
        d_h_candidate = d_candidate * cache.reset
        d_reset = d_h_candidate * cache.recalled * (1 - cache.reset)
        np.concatenate([d_update, d_reset, d_candidate], axis=1, out=d_x_proj[t])
        np.concatenate([d_update, d_reset, d_h_candidate], axis=1, out=d_h_proj[t])
        d_state = d_state - d_gated + weights["recurrent"].mT @ d_h_proj[t]
    gradients = {
        "input": (d_x_proj @ _stack_directions(inputs).mT).sum(axis=0),
        "recurrent": (d_h_proj @ np.array([cache.state for cache in caches]).mT).sum(
            axis=0
        ),
        "bias": d_x_proj.sum(axis=0).sum(axis=2, keepdims=True),
    }
    d_x = weights["input"].mT @ d_x_proj
    return gradients, d_x[:, 0] + d_x[::-1, 1]
