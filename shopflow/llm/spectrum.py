"""Leading eigenpairs of a symmetric matrix by slicing its spectrum.

The pivots of an LDL' factorisation of ``a - shift * I`` have the signs of its
eigenvalues (Sylvester's law of inertia), so one factorisation counts the
eigenvalues above a shift. Bisection on these counts puts each wanted
eigenvalue alone into an interval, Rayleigh quotient iteration finds it there,
and two more counts prove its number.
"""

from __future__ import annotations

import numpy as np

# Bunch and Parlett's bound between pivots of one and of two rows.
PIVOT = (1 + 17 ** 0.5) / 8
EPSILON = np.finfo(float).eps


def count_above(a: np.ndarray, shift: float) -> int:
    """How many eigenvalues of the symmetric matrix ``a`` are larger than ``shift``."""
    left = a - shift * np.eye(len(a))
    positive = 0
    while len(left):
        size = np.abs(left)
        single = int(size.diagonal().argmax())
        row, column = np.unravel_index(int(size.argmax()), size.shape)
        if size[row, column] == 0:
            break
        if size[single, single] >= PIVOT * size[row, column]:
            pivot = [single]
            positive += left[single, single] > 0
        else:
            # Its determinant is negative: one eigenvalue on either side of zero.
            pivot = [row, column]
            positive += 1
        rest = np.delete(np.arange(len(left)), pivot)
        side = left[np.ix_(rest, pivot)]
        left = left[np.ix_(rest, rest)] - side @ np.linalg.solve(left[np.ix_(pivot, pivot)], side.T)
        left = (left + left.T) / 2
    return int(positive)


def _solve(a: np.ndarray, shift: float, v: np.ndarray, nudge: float) -> np.ndarray:
    try:
        found = np.linalg.solve(a - shift * np.eye(len(a)), v)
        if np.isfinite(found).all():
            return found
    except np.linalg.LinAlgError:
        pass
    return np.linalg.solve(a - (shift + nudge) * np.eye(len(a)), v)


def _unit(v: np.ndarray, others: np.ndarray) -> np.ndarray:
    """``v`` without its part along the rows of ``others``, at length one."""
    for _ in range(2):
        v = v / np.linalg.norm(v)
        v = v - others.T @ (others @ v)
    return v / np.linalg.norm(v)


def _iterate(a: np.ndarray, shift: float, found: np.ndarray, nudge: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration that starts near ``shift``, at right angles to ``found``."""
    v = _unit(np.random.default_rng(len(found)).standard_normal(len(a)), found)
    for _ in range(3):
        v = _unit(_solve(a, shift, v, nudge), found)
    value = v @ a @ v
    error = np.linalg.norm(a @ v - value * v)
    for _ in range(20):
        w = _unit(_solve(a, value, v, nudge), found)
        next_value = w @ a @ w
        next_error = np.linalg.norm(a @ w - next_value * w)
        if next_error >= error:
            break
        value, v, error = next_value, w, next_error
    return float(value), v


def leading_eigenpairs(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest positive eigenvalues, falling, and their unit eigenvectors as rows.

    Fewer come back where ``a`` has fewer eigenvalues above its rounding error.
    An eigenvector's largest component is positive. Equal eigenvalues get some
    orthonormal basis of their common space.
    """
    top = float(np.abs(a).sum(axis=1).max()) if len(a) else 0.0
    rounding = 8 * len(a) * EPSILON * top
    values, vectors = [], np.zeros((0, len(a)))
    if top == 0:
        return np.array(values), vectors
    counts = {shift: count_above(a, shift) for shift in (rounding, top + rounding)}
    for number in range(1, min(k, counts[rounding]) + 1):
        while True:
            low = max(s for s, c in counts.items() if c >= number)
            high = min(s for s, c in counts.items() if c < number and s > low)
            middle = (low + high) / 2
            narrow = high - low <= rounding
            if narrow or counts[low] - counts[high] == 1:
                value, vector = _iterate(a, middle, vectors, rounding)
                if narrow or low <= value <= high:
                    break
            counts[middle] = count_above(a, middle)
        if count_above(a, value + 2 * rounding) >= number or count_above(a, value - 2 * rounding) < number:
            raise ArithmeticError(f"eigenvalue {number} could not be confirmed")
        values.append(value)
        vectors = np.vstack([vectors, vector * np.sign(vector[np.abs(vector).argmax()])])
    return np.array(values), vectors
