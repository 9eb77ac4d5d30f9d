"""A NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Arrays have the batch as their last axis and stack both directions, so each time step takes a few operations on
contiguous memory regardless of batch size.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise random weights and zero biases. ``hidden_size`` is the state size per direction."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "state": (2, 3 * hidden_size, hidden_size),
        "key": (hidden_size, 2 * hidden_size),
        "query": (1, hidden_size),
        "value": (1, 2 * hidden_size),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)
        for name, shape in shapes.items()
    }
    return weights | {
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "bias": np.zeros(1, np.float32),
    }


def _sum_outer_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a @ b.swapaxes(-1, -2)).sum(axis=0)


def forward(
    weights: Weights, inputs: np.ndarray, learn: bool = False
) -> tuple[np.ndarray, Callable]:
    """Run the forward pass on inputs of shape (step, feature, batch) and return ``(logits, backward)``.

    ``backward`` maps logit gradients to weight and input gradients. It can only be called if ``learn`` is set.
    """
    steps, _, batch_size = inputs.shape
    hidden_size = weights["state"].shape[-1]
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    states = np.zeros((steps + 1, 2, hidden_size, batch_size), inputs.dtype)
    activations = []
    for step in range(steps):
        x_proj = weights["input"] @ bidir_inputs[step] + weights["gate_bias"]
        h_proj = weights["state"] @ states[step]
        gates = sigmoid(x_proj[:, : 2 * hidden_size] + h_proj[:, : 2 * hidden_size])
        update, reset, h_candidate = (
            gates[:, :hidden_size],
            gates[:, hidden_size:],
            h_proj[:, 2 * hidden_size :],
        )
        candidate = np.tanh(x_proj[:, 2 * hidden_size :] + reset * h_candidate)
        np.add(states[step], update * (candidate - states[step]), out=states[step + 1])
        if learn:
            activations.append((update, reset, h_candidate, candidate))

    context = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    keys = np.tanh(weights["key"] @ context)
    values = weights["value"] @ context
    energy = weights["query"] @ keys
    attention = np.exp(energy - energy.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = (attention * values).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_values = attention * d_logits
        d_energy = d_values * (values - pooled)
        d_keys = (weights["query"].T * d_energy) * (1 - keys**2)
        d_context = weights["value"].T * d_values + weights["key"].T @ d_keys
        d_outputs = np.stack(
            [d_context[:, :hidden_size], d_context[::-1, hidden_size:]], axis=1
        )

        d_x_proj, d_h_proj = np.empty(
            (2, steps, 2, 3 * hidden_size, batch_size), inputs.dtype
        )
        d_state = 0
        for step in reversed(range(steps)):
            update, reset, h_candidate, candidate = activations[step]
            d_state = d_state + d_outputs[step]
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - states[step]) * update * (1 - update)
            d_reset = d_candidate * h_candidate * reset * (1 - reset)
            d_x_proj[step] = np.concatenate([d_update, d_reset, d_candidate], axis=1)
            d_h_proj[step] = np.concatenate(
                [d_update, d_reset, d_candidate * reset], axis=1
            )
            d_state = (
                d_state * (1 - update)
                + weights["state"].swapaxes(1, 2) @ d_h_proj[step]
            )

        d_bidir_inputs = weights["input"].swapaxes(1, 2) @ d_x_proj
        gradients = {
            "input": _sum_outer_products(d_x_proj, bidir_inputs),
            "state": _sum_outer_products(d_h_proj, states[:-1]),
            "key": _sum_outer_products(d_keys, context),
            "query": _sum_outer_products(d_energy, keys),
            "value": _sum_outer_products(d_values, context),
            "gate_bias": d_x_proj.sum(axis=(0, 3))[..., None],
            "bias": d_logits.sum(keepdims=True),
        }
        return gradients, d_bidir_inputs[:, 0] + d_bidir_inputs[::-1, 1]

    return pooled[0] + weights["bias"], backward


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *weight.shape), weight.dtype)
            for name, weight in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Perform a single optimisation step."""
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-6
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / denominator
            )
