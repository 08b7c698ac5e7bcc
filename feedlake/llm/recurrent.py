"""A bidirectional GRU (Cho et al., 2014) with attention pooling for scoring windows of feature vectors.

Inputs have shape (step, window, feature). Internally, the two directions are stacked and the window (batch) axis comes
last, so each time step takes only a few operations on contiguous arrays.
"""

from typing import NamedTuple

import numpy as np

from feedlake.llm.training import sigmoid

Weights = dict[str, np.ndarray]


class StepCache(NamedTuple):
    """Activations from one time step in both directions, cached for backpropagation."""

    inputs: np.ndarray
    previous: np.ndarray
    recalled: np.ndarray
    reset: np.ndarray
    update: np.ndarray
    candidate: np.ndarray


class ForwardResult(NamedTuple):
    """Per-window logits and the intermediate values needed for the backward pass."""

    logits: np.ndarray
    states: np.ndarray
    attention: np.ndarray
    values: np.ndarray
    steps: list[StepCache]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights. Gate rows are ordered reset, update, candidate; head rows are attention, output."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "heads": rng.normal(0, (2 * hidden_size) ** -0.5, (2, 2 * hidden_size)),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, for_training: bool = False
) -> ForwardResult:
    """Run the forward pass. `mask` has shape (step, window) and is False for padding, which attention ignores."""
    seq_len, batch_size, _ = inputs.shape
    hidden_size = weights["recurrent"].shape[2]
    states = np.empty((seq_len, 2 * hidden_size, batch_size), inputs.dtype)
    state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
    steps = []
    for t_fwd, t_bwd in enumerate(reversed(range(seq_len))):
        step_inputs = inputs[[t_fwd, t_bwd]]
        input_proj = weights["input"] @ step_inputs.swapaxes(1, 2)
        input_proj += weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size])
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, -hidden_size:] + reset * hidden_proj[:, -hidden_size:]
        )
        if for_training:
            steps.append(
                StepCache(
                    step_inputs,
                    state,
                    hidden_proj[:, -hidden_size:],
                    reset,
                    update,
                    candidate,
                )
            )
        state = state + update * (candidate - state)
        states[t_fwd, :hidden_size], states[t_bwd, hidden_size:] = state

    attention_logits, values = (weights["heads"] @ states).swapaxes(0, 1)
    attention_logits = np.where(mask, attention_logits, -np.inf)
    attention = np.exp(attention_logits - attention_logits.max(axis=0))
    attention /= attention.sum(axis=0)
    return ForwardResult(
        (attention * values).sum(axis=0) + weights["bias"],
        states,
        attention,
        values,
        steps,
    )


def backward(
    weights: Weights, outputs: ForwardResult, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate `d_logits` and return the gradients with respect to the weights and the inputs."""
    seq_len, _, batch_size = outputs.states.shape
    hidden_size = weights["recurrent"].shape[2]
    d_values = outputs.attention * d_logits
    d_heads = np.stack(
        [d_values * (outputs.values - (outputs.logits - weights["bias"])), d_values],
        axis=1,
    )
    d_states = weights["heads"].T @ d_heads
    gradients = {name: np.zeros_like(values) for name, values in weights.items()}
    gradients["heads"] += (d_heads @ outputs.states.swapaxes(1, 2)).sum(axis=0)
    gradients["bias"] += d_logits.sum()

    d_inputs = np.zeros(
        (seq_len, batch_size, weights["input"].shape[2]), d_states.dtype
    )
    d_state = np.zeros((2, hidden_size, batch_size), d_states.dtype)
    for t_bwd, t_fwd in enumerate(reversed(range(seq_len))):
        step = outputs.steps[t_fwd]
        d_state += np.stack(
            [d_states[t_fwd, :hidden_size], d_states[t_bwd, hidden_size:]]
        )
        d_candidate = d_state * step.update * (1 - step.candidate**2)
        d_reset = d_candidate * step.recalled * step.reset * (1 - step.reset)
        d_update = (
            d_state * (step.candidate - step.previous) * step.update * (1 - step.update)
        )
        d_input_proj = np.concatenate([d_reset, d_update, d_candidate], axis=1)
        d_hidden_proj = np.concatenate(
            [d_reset, d_update, d_candidate * step.reset], axis=1
        )
        gradients["input"] += d_input_proj @ step.inputs
        gradients["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
        gradients["recurrent"] += d_hidden_proj @ step.previous.swapaxes(1, 2)
        d_step_inputs = d_input_proj.swapaxes(1, 2) @ weights["input"]
        d_inputs[t_fwd] += d_step_inputs[0]
        d_inputs[t_bwd] += d_step_inputs[1]
        d_state = (
            d_state * (1 - step.update)
            + weights["recurrent"].swapaxes(1, 2) @ d_hidden_proj
        )
    return gradients, d_inputs
