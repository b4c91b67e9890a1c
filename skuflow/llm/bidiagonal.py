"""Singular values and right singular vectors of a small triangular matrix.

Householder reflections bring the matrix to bidiagonal form. The dqds recurrence
finds the squared singular values with a small relative error each, and a
twisted factorisation then gives each vector by two short recurrences. Matrices
are as wide as a vector has entries, so this runs in one process.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector u for which x - 2 u (u.x) is zero but for its first entry."""
    u = x.copy()
    u[0] += np.copysign(np.linalg.norm(x), x[0])
    norm = np.linalg.norm(u)
    return u / norm if norm else u


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right basis: matrix = (some orthogonal) @ bidiagonal @ basis.T."""
    work, n = matrix.astype(float), len(matrix)
    basis = np.eye(n)
    for k in range(n):
        u = _reflector(work[k:, k])
        work[k:, k:] -= 2 * np.outer(u, u @ work[k:, k:])
        if k < n - 2:
            u = _reflector(work[k, k + 1:])
            work[k:, k + 1:] -= 2 * np.outer(work[k:, k + 1:] @ u, u)
            basis[:, k + 1:] -= 2 * np.outer(basis[:, k + 1:] @ u, u)
    return np.diag(work).copy(), np.diag(work, 1).copy(), basis


def _dqds(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One transform of the squared entries with a shift, or none if the shift exceeds the smallest value."""
    new_q, new_e, d = [], [], q[0] - shift
    if d < 0:
        return None
    for k, off in enumerate(e):
        total = d + off
        ratio = q[k + 1] / total if total else 0.0
        new_q.append(total)
        new_e.append(off * ratio)
        d = (d * ratio if total else q[k + 1]) - shift
        if d < 0:
            return None
    return [*new_q, d], new_e


def squared_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, largest first."""
    q, e, taken, found = (diagonal ** 2).tolist(), (above ** 2).tolist(), 0.0, []
    while q:
        if not e or e[-1] <= EPS ** 2 * (taken + q[-1]):
            found.append(taken + q.pop())
            e = e[:-1]
            continue
        # The last two rows' smaller value is close to the smallest of all once the end has nearly split off.
        a, b, c = q[-2], e[-1], q[-1]
        half = (a + b + c) / 2
        shift = a * c / (half + np.sqrt(max(0.0, half * half - a * c))) if half else 0.0
        step = None
        for part in (1 - 4 * EPS, 0.75, 0.25):
            step = step or _dqds(q, e, part * shift)
            if step:
                taken += part * shift
                break
        q, e = step or _dqds(q, e, 0.0)
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multipliers from the top and from the bottom for ``value``, and the pivot left at each row where they may meet."""
    n, tiny = len(diagonal), np.finfo(float).tiny ** 0.5
    d, low = diagonal ** 2, above / diagonal[:-1]
    down, up, s, p = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n)
    s[0], p[-1] = -value, d[-1] - value
    for k in range(n - 1):
        down[k] = d[k] * low[k] / ((s[k] + d[k]) or tiny)
        s[k + 1] = down[k] * low[k] * s[k] - value
    for k in range(n - 2, -1, -1):
        part = d[k] / ((d[k] * low[k] ** 2 + p[k + 1]) or tiny)
        up[k] = low[k] * part
        p[k] = p[k + 1] * part - value
    return down, up, s + p + value


def right_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit right singular vectors of an unsplit bidiagonal matrix, as columns, for some of its squared values."""
    found = np.zeros((len(diagonal), 0))
    for value in values:
        down, up, pivots = _twisted(diagonal, above, value)
        best, length = None, 0.0
        for twist in np.argsort(np.abs(pivots), kind="stable"):
            z = np.zeros(len(diagonal))
            z[twist] = 1
            for k in range(twist - 1, -1, -1):
                z[k] = -down[k] * z[k + 1]
            for k in range(twist, len(z) - 1):
                z[k + 1] = -up[k] * z[k]
            z /= np.linalg.norm(z)
            # Values that nearly agree may give the same vector twice; another twist then gives the other one.
            for _ in range(2):
                z -= found @ (found.T @ z)
            if np.linalg.norm(z) > length:
                best, length = z, np.linalg.norm(z)
            if length > 0.5:
                break
        found = np.column_stack((found, best / length))
    return found


def principal_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest squared singular values of a square matrix, and their right singular vectors as columns.

    Values that are zero but for rounding are left out.
    """
    size = np.abs(matrix).max(initial=0)
    if not size:
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonal, above, basis = bidiagonalise(matrix / size)
    diagonal = np.where(np.abs(diagonal) < EPS ** 2, EPS ** 2, diagonal)
    cuts = np.flatnonzero(np.abs(above) <= EPS * (np.abs(diagonal[:-1]) + np.abs(diagonal[1:]))) + 1
    parts = [(a, b, squared_values(diagonal[a:b], above[a:b - 1])) for a, b in zip([0, *cuts], [*cuts, len(diagonal)])]
    chosen = np.sort(np.concatenate([values for *_, values in parts]))[::-1]
    chosen = chosen[chosen > (EPS * len(matrix)) ** 2 * chosen[0]][:count]
    values, vectors = [], []
    for a, b, own in parts:
        own = own[own >= chosen[-1]]
        values.append(own)
        vectors.append(basis[:, a:b] @ right_vectors(diagonal[a:b], above[a:b - 1], own))
    values, vectors = np.concatenate(values), np.column_stack(vectors)
    order = np.argsort(-values, kind="stable")[:count]
    return values[order] * size ** 2, vectors[:, order]
