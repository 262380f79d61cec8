"""Largest singular values and right singular vectors of a small square matrix.

Householder reflections make the matrix bidiagonal, the dqds iteration finds the squares of all singular values to high
relative accuracy, and a twisted factorisation at each of them gives its vector.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
#: Squares of singular values closer than this, as a share of the larger one, get vectors that are set at right angles.
CLUSTER = 1e-6


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection leaves only the first entry of ``x``; zero where there is nothing to reflect."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size > 0 else v


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and upper diagonal of a bidiagonal form, and the reflections that were applied from the right."""
    a, n, right = matrix.astype(float), len(matrix), []
    for k in range(n):
        v = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 1:
            v = _reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right.append(v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One dqds transform; None if ``shift`` is beyond the smallest value."""
    new_q, new_e, d = [], [], q[0] - shift
    for k, off in enumerate(e):
        if d < 0:
            return None
        top = d + off
        ratio = q[k + 1] / top if top > 0 else 0.0
        new_q.append(top)
        new_e.append(off * ratio)
        d = d * ratio - shift if top > 0 else q[k + 1] - shift
    return None if d < 0 else ([*new_q, d], new_e)


def squared_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, in falling order."""
    parts = [((diagonal**2).tolist(), (upper**2).tolist(), 0.0)]
    least = max(map(max, ((diagonal**2).tolist(), [*(upper**2), 0.0]))) * _EPS**2
    found = []
    while parts:
        q, e, shifted = parts.pop()
        while q:
            cut = next((k for k, off in enumerate(e) if off <= _EPS**2 * (shifted + min(q[k], q[k + 1])) or off <= least), None)
            if cut is not None:
                parts.append((q[cut + 1 :], e[cut + 1 :], shifted))
                q, e = q[: cut + 1], e[:cut]
                continue
            if len(q) == 1:
                found.append(shifted + q[0])
                break
            if 1.5 * q[0] < q[-1]:  # the iteration settles the last value first, so that should be the smallest
                q, e = q[::-1], e[::-1]
            # The smaller eigenvalue of the last two rows is near the smallest value; a shift beyond that is made smaller.
            a, b, c = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-2] * e[-1], q[-1] + e[-1]
            half = (a - c) / 2
            root = np.hypot(half, np.sqrt(b))
            shift = max(0.0, (a * c - b) / ((a + c) / 2 + root)) if root > 0 else 0.0
            shift *= 1 - 4 * _EPS
            while (swept := _sweep(q, e, shift)) is None:
                shift = shift / 4 if shift > least else 0.0
            q, e = swept
            shifted += shift
    return np.sort(found)[::-1]


def _twisted(d: np.ndarray, low: np.ndarray, value: float, start: np.ndarray | None = None) -> np.ndarray:
    """The vector for ``value`` of L D L', from factorisations of L D L' - ``value`` that meet where the rest is least.

    With ``start``, one step of inverse iteration from there instead.
    """
    n, tiny = len(d), _EPS * max(np.abs(d).max(), value) * _EPS
    down, multiplier, s = np.zeros(n), np.zeros(n), np.zeros(n)
    s[0] = -value
    for k in range(n):
        down[k] = s[k] + d[k] or tiny
        if k < n - 1:
            multiplier[k] = d[k] * low[k] / down[k]
            s[k + 1] = multiplier[k] * low[k] * s[k] - value
    if start is not None:
        x = start.copy()
        for k in range(1, n):
            x[k] -= multiplier[k - 1] * x[k - 1]
        x /= np.where(np.abs(down) > tiny, down, tiny)
        for k in range(n - 2, -1, -1):
            x[k] -= multiplier[k] * x[k + 1]
        return x / np.linalg.norm(x)
    up, p = np.zeros(n), np.zeros(n)
    p[-1] = d[-1] - value
    for k in range(n - 2, -1, -1):
        pivot = d[k] * low[k] ** 2 + p[k + 1] or tiny
        up[k] = d[k] * low[k] / pivot
        p[k] = p[k + 1] * d[k] / pivot - value
    twist = int(np.abs(s + p + value).argmin())
    x = np.zeros(n)
    x[twist] = 1
    for k in range(twist - 1, -1, -1):
        x[k] = -multiplier[k] * x[k + 1]
    for k in range(twist, n - 1):
        x[k + 1] = -up[k] * x[k]
    return x / np.linalg.norm(x)


def top_singular(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Squares of up to ``most`` singular values, largest first, and their right singular vectors as columns.

    Values that are zero within rounding are left out.
    """
    scale = np.abs(matrix).max(initial=0.0)
    if not scale:
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonal, upper, right = bidiagonal(matrix / scale)
    values = squared_values(diagonal, upper)
    values = values[values > values[0] * (16 * len(matrix) * _EPS) ** 2][:most]
    floor = _EPS * max(np.abs(diagonal).max(), np.abs(upper).max(initial=0.0))
    diagonal = np.where(np.abs(diagonal) < floor, floor, diagonal)
    low = upper / diagonal[:-1]
    draw = np.random.default_rng(1)
    vectors = np.zeros((len(matrix), len(values)))
    for k, value in enumerate(values):
        x = _twisted(diagonal**2, low, value)
        close = vectors[:, :k][:, values[:k] - value <= CLUSTER * values[:k]]
        if close.shape[1]:
            x = draw.normal(size=len(x))
            for _ in range(4):
                x = _twisted(diagonal**2, low, value * (1 + 2 * _EPS), x - close @ (close.T @ x))
            x -= close @ (close.T @ x)
            x /= np.linalg.norm(x)
        vectors[:, k] = x
    for k in range(len(right) - 1, -1, -1):
        v = right[k]
        vectors[k + 1 :] -= 2 * np.outer(v, v @ vectors[k + 1 :])
    return values * scale**2, vectors
