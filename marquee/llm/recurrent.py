"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of word inputs, time first: (words, windows, inputs).  A mask marks the
words that exist; the others are zero inputs, which the attention leaves out.
"""

from __future__ import annotations

import numpy as np

UNITS = 8


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def new_parameters(inputs: int, seed: int = 0) -> dict[str, np.ndarray]:
    random = np.random.default_rng(seed)

    def near_zero(*shape: int) -> np.ndarray:
        return (random.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)

    parameters = {"query": near_zero(2 * UNITS), "out": near_zero(2 * UNITS), "bias": np.zeros(1, np.float32)}
    for way in ("forward", "backward"):
        parameters[f"{way}_in"] = near_zero(inputs, 3 * UNITS)
        parameters[f"{way}_gates"] = near_zero(UNITS, 2 * UNITS)
        parameters[f"{way}_state"] = near_zero(UNITS, UNITS)
        parameters[f"{way}_shift"] = np.zeros(3 * UNITS, np.float32)
    return parameters


def _run(p: dict, way: str, inputs: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each word, and what the way back needs."""
    steps = range(len(inputs)) if way == "forward" else range(len(inputs) - 1, -1, -1)
    driven = inputs @ p[f"{way}_in"] + p[f"{way}_shift"]
    state = np.zeros((inputs.shape[1], UNITS), np.float32)
    states, trace = np.empty((*inputs.shape[:2], UNITS), np.float32), []
    for t in steps:
        gates = _sigmoid(driven[t, :, : 2 * UNITS] + state @ p[f"{way}_gates"])
        keep, reset = gates[:, :UNITS], gates[:, UNITS:]
        fresh = np.tanh(driven[t, :, 2 * UNITS :] + (reset * state) @ p[f"{way}_state"])
        trace.append((t, state, keep, reset, fresh))
        state = fresh + keep * (state - fresh)
        states[t] = state
    return states, trace


def _attend(p: dict, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    energy = np.where(mask, states @ p["query"], np.float32(-1e9))
    share = np.exp(energy - energy.max(0))
    share /= share.sum(0)
    return share, np.einsum("tb,tbu->bu", share, states)


def logits(p: dict, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """One value for each window; above zero means positive."""
    states = np.concatenate([_run(p, way, inputs)[0] for way in ("forward", "backward")], axis=2)
    return _attend(p, states, mask)[1] @ p["out"] + p["bias"]


def gradients(p: dict, inputs: np.ndarray, mask: np.ndarray, target: np.ndarray) -> dict:
    """Gradients of the mean cross-entropy."""
    runs = {way: _run(p, way, inputs) for way in ("forward", "backward")}
    states = np.concatenate([states for states, _ in runs.values()], axis=2)
    share, pooled = _attend(p, states, mask)
    error = ((_sigmoid(pooled @ p["out"] + p["bias"]) - target) / len(target)).astype(np.float32)
    found = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
    into_pool = error[:, None] * p["out"]
    into_share = np.einsum("tbu,bu->tb", states, into_pool)
    into_energy = share * (into_share - (share * into_share).sum(0))
    found["query"] = np.einsum("tb,tbu->u", into_energy, states)
    into_states = share[:, :, None] * into_pool + into_energy[:, :, None] * p["query"]
    for i, (way, (_, trace)) in enumerate(runs.items()):
        own = into_states[:, :, i * UNITS : (i + 1) * UNITS]
        into_driven = np.empty((*inputs.shape[:2], 3 * UNITS), np.float32)
        gates, kernel = p[f"{way}_gates"], p[f"{way}_state"]
        into_gates, into_kernel = np.zeros_like(gates), np.zeros_like(kernel)
        later = np.zeros((inputs.shape[1], UNITS), np.float32)
        for t, state, keep, reset, fresh in reversed(trace):
            later = later + own[t]
            into_fresh = later * (1 - keep) * (1 - fresh**2)
            into_reset_state = into_fresh @ kernel.T
            into_keep = later * (state - fresh) * keep * (1 - keep)
            into_reset = into_reset_state * state * reset * (1 - reset)
            both = np.concatenate([into_keep, into_reset], axis=1)
            into_gates += state.T @ both
            into_kernel += (reset * state).T @ into_fresh
            into_driven[t] = np.concatenate([both, into_fresh], axis=1)
            later = later * keep + into_reset_state * reset + both @ gates.T
        found[f"{way}_in"] = np.einsum("tbi,tbu->iu", inputs, into_driven)
        found[f"{way}_shift"] = into_driven.sum((0, 1))
        found[f"{way}_gates"], found[f"{way}_state"] = into_gates, into_kernel
    return found


def train(
    inputs: np.ndarray, mask: np.ndarray, target: np.ndarray, epochs: int, batch: int = 256, rate: float = 0.01
) -> dict[str, np.ndarray]:
    """Fit a new network with Adam; windows are the second axis of ``inputs``."""
    p, random, step = new_parameters(inputs.shape[2]), np.random.default_rng(1), 0
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    for _ in range(epochs):
        order = random.permutation(len(target))
        for start in range(0, len(order), batch):
            at, step = order[start : start + batch], step + 1
            for name, slope in gradients(p, inputs[:, at], mask[:, at], target[at]).items():
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.001 * (slope**2 - square[name])
                size = np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8
                p[name] -= (rate * mean[name] / (1 - 0.9**step) / size).astype(np.float32)
    return p
