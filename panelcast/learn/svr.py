"""Support-vector regression with a degree-3 polynomial kernel, solved to a known gap.

The kernel is the sum of ``(x . y / width) ** d`` for d = 1 to 3.  It has few terms, so the
solver works on them directly: Newton steps on a smoothed loss, whose first and second
derivatives Spark adds up over the rows.  The same pass gives every row's dual weight, and with
them a lower bound of the best possible objective.  Smoothing is reduced until the objective is
within ``tolerance`` of that bound.

The terms are expanded per batch inside the tasks and never stored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from math import factorial, prod

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from panelcast.learn.parallel import Standardizer, sum_over_rows

#: Below this the smoothed loss can't be told from the true one in double precision.
LEAST_SMOOTHING = 1e-9
#: The shares of a Newton step to choose from where the whole one is too long.
SHARES = 0.7 ** np.arange(1, 31)


def logistic(x: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(x / 2)) / 2


def monomials(width: int, degree: int = 3) -> list[tuple[int, ...]]:
    return [c for d in range(1, degree + 1) for c in combinations_with_replacement(range(width), d)]


def expand(x: np.ndarray, terms: list[tuple[int, ...]]) -> np.ndarray:
    """The kernel's terms for every row: products of two rows' terms add up to the kernel."""
    out = np.empty((len(x), len(terms)))
    for j, t in enumerate(terms):
        ways = factorial(len(t)) / prod(map(factorial, Counter(t).values()))
        out[:, j] = np.prod(x[:, list(t)], axis=1) * np.sqrt(ways / x.shape[1] ** len(t))
    return out


@dataclass
class PolySVR:
    """A fitted model.  No model has an objective below ``bound``."""

    scaler: Standardizer
    centre: float
    weights: np.ndarray
    objective: float
    bound: float
    steps: int

    @property
    def gap(self) -> float:
        """How far the objective can be from the best one, as a share of it."""
        return (self.objective - self.bound) / max(self.objective, 1e-12)

    def predict(self, x: np.ndarray) -> np.ndarray:
        z = expand(self.scaler.apply(x), monomials(x.shape[1]))
        return z @ self.weights[:-1] + self.weights[-1] + self.centre


def fit_poly_svr(rows: DataFrame, cols: Sequence[str], label: str, scaler: Standardizer, centre: float,
                 epsilon: float = 0.2, c: float = 1.0, tolerance: float = 1e-3) -> PolySVR:
    """Fit to all ``rows``, which are read once per step and should be stored.

    ``centre`` is taken off the labels first; the constant is one more weight.  Without rows
    the model predicts ``centre``.
    """
    cols, terms = list(cols), monomials(len(cols))
    m = len(terms) + 1
    rows = rows.select(*cols, label)

    def terms_and_label(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        z = expand(scaler.apply(batch[cols].to_numpy(float)), terms)
        return np.column_stack([z, np.ones(len(z))]), batch[label].to_numpy(float) - centre

    def sums(weights: np.ndarray, smooth: float) -> np.ndarray:
        def part(batch: pd.DataFrame) -> np.ndarray:
            z, y = terms_and_label(batch)
            miss = y - z @ weights
            above, below = logistic((miss - epsilon) / smooth), logistic((-miss - epsilon) / smooth)
            dual = c * (above - below)
            soft = np.logaddexp(0, (miss - epsilon) / smooth) + np.logaddexp(0, (-miss - epsilon) / smooth)
            curve = c / smooth * (above * (1 - above) + below * (1 - below))
            return np.concatenate([[c * np.maximum(np.abs(miss) - epsilon, 0).sum(), c * smooth * soft.sum(),
                                    dual @ y - epsilon * np.abs(dual).sum()], dual @ z, ((z * curve[:, None]).T @ z).ravel()])
        return sum_over_rows(rows, part)

    def shorter(weights: np.ndarray, move: np.ndarray, smooth: float) -> float:
        """The share of a step that lowers the smoothed objective most, all tried in one pass."""
        def part(batch: pd.DataFrame) -> np.ndarray:
            z, y = terms_and_label(batch)
            miss = (y - z @ weights)[:, None] + (z @ move)[:, None] * SHARES
            return c * smooth * (np.logaddexp(0, (miss - epsilon) / smooth) + np.logaddexp(0, (-miss - epsilon) / smooth)).sum(axis=0)
        ahead = weights[:, None] - move[:, None] * SHARES
        return float(SHARES[np.argmin((ahead ** 2).sum(axis=0) / 2 + sum_over_rows(rows, part))])

    weights, smooth, steps = np.zeros(m), 1.0, 1
    now = sums(weights, smooth)
    best = PolySVR(scaler, centre, weights, 0.0, 0.0, steps)
    if not len(now):
        return best
    best.objective = now[0]
    while True:
        pull = now[3:3 + m]
        objective = weights @ weights / 2 + now[0]
        if objective <= best.objective:
            best.weights, best.objective = weights, objective
        best.bound, best.steps = max(best.bound, now[2] - pull @ pull / 2), steps
        if best.gap <= tolerance or smooth < LEAST_SMOOTHING:
            return best
        slope = weights - pull
        # The gap is half the slope's square and what smoothing adds; the slope comes first.
        if slope @ slope > tolerance * best.objective / 2:
            move = np.linalg.solve(np.eye(m) + now[3 + m:].reshape(m, m), slope)
            soft = weights @ weights / 2 + now[1]
            ahead, after = weights - move, sums(weights - move, smooth)
            steps += 1
            if ahead @ ahead / 2 + after[1] > soft - slope @ move / 10:
                ahead = weights - shorter(weights, move, smooth) * move
                after, steps = sums(ahead, smooth), steps + 2
            if ahead @ ahead / 2 + after[1] < soft:
                weights, now = ahead, after
                continue
        smooth /= 5
        now, steps = sums(weights, smooth), steps + 1
