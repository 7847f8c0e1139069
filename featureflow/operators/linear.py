"""Least-squares training by full-batch gradient descent, driven by sufficient statistics.

The least-squares gradient mean((w.x - y) x) equals (XᵀX w - Xᵀy) / n, which is linear in
the moments of the training table. One distributed pass (``linalg.moment_sums``) therefore
yields everything every step needs, and T steps cost T products of a k by k matrix on the
driver instead of T scans of the data. Training and validation RMSE come from the same
moments: Σ(y - Xw)² = Σy² - 2 wᵀXᵀy + wᵀXᵀX w.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from featureflow.operators.linalg import Moments


@dataclass
class DescentRun:
    """Weights after each requested iteration count, and the pre-update training RMSE."""

    weights: dict[int, np.ndarray] = field(default_factory=dict)
    train_rmse: list[float] = field(default_factory=list)


def gradient_descent(train: Moments, iterations: int, step: float = 1.0, reg: float = 0.0,
                     intercept: bool = True, record: tuple[int, ...] = (),
                     curve: bool = False) -> DescentRun:
    """w <- (1 - e*L) w - e * mean((w.x - y) x), with e = step / sqrt(t), for t = 1..T.

    With ``intercept`` the last design column is the constant 1; its weight starts at 1.0
    and is penalised like the others. Without it every weight starts at 0.
    """
    k = train.k
    w = np.zeros(k)
    if intercept:
        w[-1] = 1.0
    run = DescentRun()
    wanted = set(record) | {iterations}
    with np.errstate(over="ignore", invalid="ignore"):
        for t in range(1, iterations + 1):
            if curve:
                run.train_rmse.append(train.rmse(w))
            e = step / np.sqrt(t)
            grad = (train.xtx @ w - train.xty) / train.n
            w = (1.0 - e * reg) * w - e * grad
            if t in wanted:
                run.weights[t] = w.copy()
    return run


def minibatch_descent(batches: dict[int, Moments], k: int, iterations: int, step: float = 1.0,
                      reg: float = 0.0) -> np.ndarray:
    """The same update with an intercept, where step t sees only the rows summed in ``batches[t]``.

    ``k`` counts the weights, the intercept included. A step without rows changes nothing.
    """
    w = np.zeros(k)
    w[-1] = 1.0
    for t in range(1, iterations + 1):
        if t in batches:
            e, m = step / np.sqrt(t), batches[t]
            w = (1.0 - e * reg) * w - e * (m.xtx @ w - m.xty) / m.n
    return w


def exact_ridge(train: Moments, reg: float) -> np.ndarray:
    """The weights that minimise mean((w.x - y)^2) + reg * |w|^2."""
    return np.linalg.lstsq(train.xtx / train.n + reg * np.eye(train.k), train.xty / train.n, rcond=None)[0]


def finite_or_none(x: float, limit: float | None = None):
    """None for NaN, infinities and (optionally) values above ``limit``."""
    if x is None or not np.isfinite(x):
        return None
    if limit is not None and x > limit:
        return None
    return float(x)


def lasso_path(train: Moments, halvings: int = 10, tolerance: float = 1e-13) -> list[tuple[float, np.ndarray]]:
    """(penalty, weights) that minimise mean((w.x + b - y)^2) / 2 + penalty * sum|w|, with b last and free of penalty.

    The first penalty is the smallest that leaves no feature; each further one is half the one before. Coordinate
    descent: every feature in turn takes its best weight given the others, which is exactly 0 if its covariance with
    what they leave unexplained is within the penalty. Each penalty starts from the weights of the one before.
    """
    x, y = train.xtx[:-1, -1] / train.n, train.sy / train.n
    cov, target = train.xtx[:-1, :-1] / train.n - np.outer(x, x), train.xty[:-1] / train.n - x * y
    w = np.zeros(len(target))
    largest = float(np.abs(target).max(initial=0.0))
    path = []
    for k in range(halvings + 1):
        penalty = largest / 2**k
        change = np.inf
        while change > tolerance * max(1.0, np.abs(w).max(initial=0.0)):
            change = 0.0
            for j in range(len(w)):
                if cov[j, j] <= 1e-15:
                    continue  # a constant feature explains nothing
                left = target[j] - cov[j] @ w + cov[j, j] * w[j]
                new = max(left - penalty, 0.0) / cov[j, j] + min(left + penalty, 0.0) / cov[j, j]
                change = max(change, abs(new - w[j]))
                w[j] = new
        path.append((penalty, np.append(w, y - w @ x)))
    return path


def cross_validated_rmse(folds: list[Moments], reg: float) -> float:
    """RMSE over all rows, each predicted by the exact ridge solution on the other folds.

    The moments of the other folds are the total less the fold's own, so the rows are read once for all folds.
    """
    total = sum(f.values for f in folds)
    return float(np.sqrt(max(sum(f.sse(exact_ridge(Moments(total - f.values), reg)) for f in folds), 0.0) / total[0]))
