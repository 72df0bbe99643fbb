"""The d-8-4-8-d autoencoder in NumPy: forward pass, gradients and Adam.

Layers: dense+tanh, batch normalisation (batch statistics while training,
moving averages otherwise), dense+tanh bottleneck, dense+tanh, dense linear
output; mean squared error against the input.  Defaults follow the usual
deep-learning library settings: Glorot-uniform weights, zero biases,
batch-norm momentum 0.99 and epsilon 0.001, Adam with learning rate 0.001,
betas 0.9 / 0.999 and epsilon 1e-7.

This module runs inside Spark tasks on one shard of rows at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

PARAM_ORDER = ["W0", "b0", "gamma", "beta", "W1", "b1", "W2", "b2", "W3", "b3"]


@dataclass(frozen=True)
class TrainingConfig:
    epochs: int = 5
    batch_size: int = 2048
    patience: int = 2
    learning_rate: float = 1e-3
    beta_1: float = 0.9
    beta_2: float = 0.999
    adam_epsilon: float = 1e-7
    bn_momentum: float = 0.99
    bn_epsilon: float = 1e-3
    seed: int = 42
    hidden: tuple[int, int, int] = (8, 4, 8)
    rows_per_shard: int = 65536
    max_shards: int = 256  # beyond that, shards get more rows


def param_shapes(d: int, hidden=(8, 4, 8)) -> dict[str, tuple[int, ...]]:
    h1, h2, h3 = hidden
    return {"W0": (d, h1), "b0": (h1,), "gamma": (h1,), "beta": (h1,), "W1": (h1, h2), "b1": (h2,),
            "W2": (h2, h3), "b2": (h3,), "W3": (h3, d), "b3": (d,)}


def init_params(d: int, config: TrainingConfig) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(config.seed)
    shapes = param_shapes(d, config.hidden)
    params = {}
    for name in PARAM_ORDER:
        shape = shapes[name]
        if name.startswith("W"):
            limit = np.sqrt(6.0 / (shape[0] + shape[1]))
            params[name] = rng.uniform(-limit, limit, size=shape)
        elif name == "gamma":
            params[name] = np.ones(shape)
        else:
            params[name] = np.zeros(shape)
    return params


@dataclass
class TrainingState:
    """Parameters, Adam moments, step count and batch-norm moving statistics."""

    params: dict[str, np.ndarray]
    m: dict[str, np.ndarray]
    v: dict[str, np.ndarray]
    step: float
    moving_mean: np.ndarray
    moving_variance: np.ndarray

    @classmethod
    def fresh(cls, d: int, config: TrainingConfig) -> "TrainingState":
        params = init_params(d, config)
        zeros = {k: np.zeros_like(p) for k, p in params.items()}
        return cls(params, zeros, {k: np.zeros_like(p) for k, p in params.items()}, 0.0,
                   np.zeros(config.hidden[0]), np.ones(config.hidden[0]))

    def to_vector(self) -> np.ndarray:
        parts = [self.params[k].ravel() for k in PARAM_ORDER]
        parts += [self.m[k].ravel() for k in PARAM_ORDER]
        parts += [self.v[k].ravel() for k in PARAM_ORDER]
        parts += [np.array([self.step]), self.moving_mean, self.moving_variance]
        return np.concatenate(parts)

    @classmethod
    def from_vector(cls, vec: np.ndarray, d: int, config: TrainingConfig) -> "TrainingState":
        shapes = param_shapes(d, config.hidden)
        pos = 0

        def take(shape):
            nonlocal pos
            size = int(np.prod(shape))
            out = np.array(vec[pos:pos + size], dtype=np.float64).reshape(shape)
            pos += size
            return out

        params = {k: take(shapes[k]) for k in PARAM_ORDER}
        m = {k: take(shapes[k]) for k in PARAM_ORDER}
        v = {k: take(shapes[k]) for k in PARAM_ORDER}
        step = float(take((1,))[0])
        h1 = config.hidden[0]
        return cls(params, m, v, step, take((h1,)), take((h1,)))


def forward(params, x: np.ndarray, bn_epsilon: float, moving=None):
    """Forward pass; batch statistics when ``moving`` is None, else (mean, variance)."""
    a1 = x @ params["W0"] + params["b0"]
    h1 = np.tanh(a1)
    if moving is None:
        mu = h1.mean(axis=0)
        var = h1.var(axis=0)
    else:
        mu, var = moving
    inv_std = 1.0 / np.sqrt(var + bn_epsilon)
    xhat = (h1 - mu) * inv_std
    n = params["gamma"] * xhat + params["beta"]
    h2 = np.tanh(n @ params["W1"] + params["b1"])
    h3 = np.tanh(h2 @ params["W2"] + params["b2"])
    r = h3 @ params["W3"] + params["b3"]
    cache = (x, h1, mu, var, inv_std, xhat, n, h2, h3, r)
    return r, cache


def loss_and_gradients(params, x: np.ndarray, bn_epsilon: float):
    """Mean squared reconstruction error of one batch and its gradients (training mode)."""
    r, cache = forward(params, x, bn_epsilon)
    x, h1, mu, var, inv_std, xhat, n, h2, h3, r = cache
    b, d = x.shape
    diff = r - x
    loss = float(np.mean(diff * diff))
    dr = 2.0 * diff / (b * d)
    g = {}
    g["W3"] = h3.T @ dr
    g["b3"] = dr.sum(axis=0)
    da3 = (dr @ params["W3"].T) * (1.0 - h3 * h3)
    g["W2"] = h2.T @ da3
    g["b2"] = da3.sum(axis=0)
    da2 = (da3 @ params["W2"].T) * (1.0 - h2 * h2)
    g["W1"] = n.T @ da2
    g["b1"] = da2.sum(axis=0)
    dn = da2 @ params["W1"].T
    g["gamma"] = (dn * xhat).sum(axis=0)
    g["beta"] = dn.sum(axis=0)
    dxhat = dn * params["gamma"]
    dh1 = (inv_std / b) * (b * dxhat - dxhat.sum(axis=0) - xhat * (dxhat * xhat).sum(axis=0))
    da1 = dh1 * (1.0 - h1 * h1)
    g["W0"] = x.T @ da1
    g["b0"] = da1.sum(axis=0)
    return loss, g, (mu, var)


def adam_step(state: TrainingState, grads, config: TrainingConfig) -> None:
    state.step += 1.0
    t = state.step
    alpha = config.learning_rate * np.sqrt(1.0 - config.beta_2 ** t) / (1.0 - config.beta_1 ** t)
    for k in PARAM_ORDER:
        g = grads[k]
        state.m[k] = config.beta_1 * state.m[k] + (1.0 - config.beta_1) * g
        state.v[k] = config.beta_2 * state.v[k] + (1.0 - config.beta_2) * g * g
        state.params[k] = state.params[k] - alpha * state.m[k] / (np.sqrt(state.v[k]) + config.adam_epsilon)


def run_epoch(state: TrainingState, x: np.ndarray, order: np.ndarray, config: TrainingConfig) -> tuple[float, int]:
    """Mini-batch Adam over ``x`` in ``order``; returns (sum of batch losses, batches)."""
    total, batches = 0.0, 0
    for start in range(0, len(order), config.batch_size):
        batch = x[order[start:start + config.batch_size]]
        loss, grads, (mu, var) = loss_and_gradients(state.params, batch, config.bn_epsilon)
        adam_step(state, grads, config)
        mom = config.bn_momentum
        state.moving_mean = mom * state.moving_mean + (1.0 - mom) * mu
        state.moving_variance = mom * state.moving_variance + (1.0 - mom) * var
        total += loss
        batches += 1
    return total, batches
