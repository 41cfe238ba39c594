"""Linear algebra routines. Each operates on a bounded chunk of data inside a Spark task."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle these functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Convergence tolerances: stop once no point can reduce the squared norm by about this much or more.
RELATIVE_GAP, ABSOLUTE_GAP = 1e-4, 1e-13


def hyperplane_lsh_keys(vectors: np.ndarray, bands: int, bits: int) -> np.ndarray:
    """Return an LSH key per vector and band, using ``bits`` fixed random hyperplanes per band."""
    planes = np.random.default_rng(seed=0).standard_normal(
        (vectors.shape[1], bands * bits)
    )
    sign_bits = (vectors @ planes > 0).reshape(len(vectors), bands, bits)
    return sign_bits @ (1 << np.arange(bits))


def pack_unit_vectors(vectors: np.ndarray) -> list[bytes]:
    """Serialize unit vectors as float16, which changes inner products by less than 0.002."""
    return [vector.tobytes() for vector in vectors.astype("<f2")]


def find_similar_pairs(tile: pd.DataFrame, min_similarity: float) -> pd.DataFrame:
    """Return a tile's left/right ticker pairs whose inner product is ``min_similarity`` or more."""
    packed = np.frombuffer(b"".join(tile["packed"]), dtype="<f2")
    vectors = packed.reshape(len(tile), -1).astype(np.float32)
    tickers = tile["ticker"].to_numpy()
    left = tile["on_left"].to_numpy()
    right = tile["on_right"].to_numpy()
    rows, columns = np.nonzero(vectors[left] @ vectors[right].T >= min_similarity)
    if (left & right).any():
        rows, columns = rows[rows < columns], columns[rows < columns]
    return pd.DataFrame({"one": tickers[left][rows], "other": tickers[right][columns]})


def solve_min_norm_weights(points: np.ndarray) -> np.ndarray:
    """Return the weights (non-negative, summing to 1) of the minimum-norm convex combination.

    Implements Wolfe, "Finding the Nearest Point in a Polytope" (1976). Each iteration adds the most
    improving point to the active set, then drops any points whose weight falls to zero.
    """
    weights = np.zeros(len(points))
    weights[np.square(points).sum(axis=1).argmin()] = 1.0
    prev_sq_norm = np.inf
    while True:
        x = weights @ points
        sq_norm, dots = x @ x, points @ x
        if (
            sq_norm >= prev_sq_norm
            or sq_norm - dots.min() <= RELATIVE_GAP * sq_norm + ABSOLUTE_GAP
        ):
            return weights
        prev_sq_norm = sq_norm
        weights = _run_wolfe_minor_cycle(
            points, weights, np.union1d(np.flatnonzero(weights), dots.argmin())
        )


def _run_wolfe_minor_cycle(
    points: np.ndarray, weights: np.ndarray, active: np.ndarray
) -> np.ndarray:
    """Minimize the norm over the ``active`` set, dropping points whose weight reaches 0."""
    current = weights[active]
    while True:
        base = points[active[0]]
        coeffs = np.linalg.lstsq((points[active[1:]] - base).T, -base, rcond=None)[0]
        unconstrained = np.concatenate(([1 - coeffs.sum()], coeffs))
        negative = np.flatnonzero(unconstrained < 0)
        if not negative.size:
            new_weights = np.zeros_like(weights)
            new_weights[active] = unconstrained
            return new_weights
        step_sizes = current[negative] / (current[negative] - unconstrained[negative])
        current = np.maximum(current + step_sizes.min() * (unconstrained - current), 0)
        drop_idx = negative[step_sizes.argmin()]
        active = np.delete(active, drop_idx)
        current = np.delete(current, drop_idx)


def solve_yule_walker(autocorrelations: np.ndarray) -> np.ndarray:
    """Solve the Yule-Walker equations for each row of autocorrelations at lags 1, 2, and so on."""
    lags = np.arange(autocorrelations.shape[1])
    from_lag_zero = np.insert(autocorrelations, 0, 1.0, axis=1)
    toeplitz = from_lag_zero[:, np.abs(lags[:, None] - lags)]
    return np.linalg.solve(toeplitz, autocorrelations[..., None])[..., 0]


def forecast_cumulative_sums(
    coeffs: np.ndarray, history: np.ndarray, steps: int
) -> np.ndarray:
    """Forecast ``steps`` values per row of ``history`` (latest first); return cumulative sums."""
    forecasts = np.zeros((len(history), steps + 1))
    for step in range(1, steps + 1):
        forecasts[:, step] = (coeffs * history).sum(axis=1)
        history = np.column_stack((forecasts[:, step], history[:, :-1]))
    return forecasts.cumsum(axis=1)
