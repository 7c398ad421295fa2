"""Forward and backward passes of a bidirectional GRU with attention pooling.

Arrays have shape (step, direction, feature, window), so both directions are computed in one matrix
multiplication and each gate is a contiguous block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from ledgerlight.llm.support.arrays import sigmoid

Weights = dict[str, np.ndarray]


def initialise_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Create random initial weights. Gate matrix rows are ordered as update gate, reset gate, candidate state."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "state": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": np.zeros(2 * hidden_size),
        "output": rng.normal(0, hidden_size**-0.5, 2 * hidden_size),
        "output_bias": np.zeros(1),
    }
    return {name: array.astype(np.float32) for name, array in weights.items()}


def compute_logits(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return one logit per window. ``inputs`` has shape (step, feature, window); ``mask`` is false for padding."""
    states = _concat_directions(
        _run_gru_forward(weights, _stack_bidirectional(inputs), mask)[1:]
    )
    return (
        weights["output"] @ _attention_pool(weights, states, mask)[1]
        + weights["output_bias"]
    )


def compute_gradients(
    weights: Weights,
    inputs: np.ndarray,
    mask: np.ndarray,
    loss_grad_fn: Callable[[np.ndarray], np.ndarray],
) -> tuple[Weights, np.ndarray]:
    """Return the loss gradients w.r.t. the weights and inputs. ``loss_grad_fn`` gives the gradient w.r.t. the logits."""
    bi_inputs = _stack_bidirectional(inputs)
    gate_cache = []
    hidden_states = _run_gru_forward(weights, bi_inputs, mask, gate_cache)
    states = _concat_directions(hidden_states[1:])
    attn_weights, pooled = _attention_pool(weights, states, mask)

    d_logits = loss_grad_fn(weights["output"] @ pooled + weights["output_bias"]).astype(
        inputs.dtype
    )
    d_pooled = np.outer(weights["output"], d_logits)
    d_scores = attn_weights * ((states - pooled) * d_pooled).sum(1)
    d_states = (
        attn_weights[:, None] * d_pooled
        + d_scores[:, None] * weights["attention"][:, None]
    )
    d_fwd, d_bwd = np.split(d_states, 2, axis=1)
    d_x_proj, d_h_proj = _backprop_through_time(
        weights, hidden_states, gate_cache, np.stack([d_fwd, d_bwd[::-1]], axis=1)
    )

    d_bi_inputs = weights["input"].mT @ d_x_proj
    grads = {
        "input": (d_x_proj @ bi_inputs.mT).sum(0),
        "state": (d_h_proj @ hidden_states[:-1].mT).sum(0),
        "bias": d_x_proj.sum((0, 3))[..., None],
        "attention": (states * d_scores[:, None]).sum((0, 2)),
        "output": pooled @ d_logits,
        "output_bias": d_logits.sum(keepdims=True),
    }
    return grads, d_bi_inputs[:, 0] + d_bi_inputs[::-1, 1]


def _stack_bidirectional(inputs: np.ndarray) -> np.ndarray:
    return np.stack([inputs, inputs[::-1]], axis=1)


def _concat_directions(states: np.ndarray) -> np.ndarray:
    """Concatenate the forward and backward hidden states at each token position."""
    return np.concatenate([states[:, 0], states[::-1, 1]], axis=1)


def _run_gru_forward(
    weights: Weights,
    bi_inputs: np.ndarray,
    mask: np.ndarray,
    gate_cache: list | None = None,
) -> np.ndarray:
    """Return the initial zero state and the state after each step. ``gate_cache`` collects activations for backprop.

    On padding steps the update gate is forced to 1, so the state is unchanged and no gradient reaches the step.
    """
    hidden_size = weights["state"].shape[-1]
    padding = _stack_bidirectional(~mask)[:, :, None]
    hidden_states = np.zeros(
        (len(bi_inputs) + 1, 2, hidden_size, bi_inputs.shape[-1]), bi_inputs.dtype
    )
    for step, inputs in enumerate(bi_inputs):
        x_proj = weights["input"] @ inputs + weights["bias"]
        h_proj = weights["state"] @ hidden_states[step]
        gates = sigmoid(x_proj[:, : 2 * hidden_size] + h_proj[:, : 2 * hidden_size])
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        candidate_h_proj = h_proj[:, 2 * hidden_size :]
        np.maximum(update, padding[step], out=update)
        candidate = np.tanh(x_proj[:, 2 * hidden_size :] + reset * candidate_h_proj)
        hidden_states[step + 1] = candidate + update * (hidden_states[step] - candidate)
        if gate_cache is not None:
            gate_cache.append((update, reset, candidate_h_proj, candidate))
    return hidden_states


def _attention_pool(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the attention weight of each step and the attention-weighted mean of the states."""
    scores = np.where(mask, weights["attention"] @ states, -np.inf)
    attn_weights = np.exp(scores - scores.max(0))
    attn_weights /= attn_weights.sum(0)
    return attn_weights, np.einsum("sw,sfw->fw", attn_weights, states)


def _backprop_through_time(
    weights: Weights, hidden_states: np.ndarray, gate_cache: list, d_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-step gradients w.r.t. the input and hidden-state projections that feed the gates."""
    d_x_proj, d_h_proj, d_carry = [], [], 0
    for step in reversed(range(len(gate_cache))):
        update, reset, candidate_h_proj, candidate = gate_cache[step]
        d_state = d_states[step] + d_carry
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_update = d_state * (hidden_states[step] - candidate) * update * (1 - update)
        d_reset = d_candidate * candidate_h_proj * reset * (1 - reset)
        d_x_proj.append(np.concatenate([d_update, d_reset, d_candidate], axis=1))
        d_h_proj.append(
            np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        )
        d_carry = d_state * update + weights["state"].mT @ d_h_proj[-1]
    return np.stack(d_x_proj[::-1]), np.stack(d_h_proj[::-1])
