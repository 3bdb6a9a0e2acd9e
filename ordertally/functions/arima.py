"""The numeric steps of the ARIMA(p, 1, q) estimator: exact likelihood, search for its maximum, forecasts.

A state-space filter reads a series' differences in order and keeps, for many
candidate coefficients at once, a few numbers each: what it needs to know is
the same however long the series is. Its one-step errors and their variances
give the exact Gaussian likelihood (Harvey 1989), with no start-up values left
out, so series of half a dozen values can be fitted too.

Coefficients are searched as partial autocorrelations between -1 and 1, where
every point is a stationary and invertible model (Monahan 1984).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations, product

import numpy as np

LAST_VALUE = "last_value"
_PACF_LIMIT = 0.99
_BLOCK = 64
_STEP = 0.01
_ROUNDS = 20


def _from_pacf(r: np.ndarray) -> np.ndarray:
    """Coefficients of a stationary AR polynomial from partial autocorrelations in (-1, 1)."""
    phi = np.zeros(0)
    for k, rk in enumerate(r):
        phi = np.append(phi - rk * phi[::-1], rk) if k else np.array([rk])
    return phi


def _to_pacf(phi: np.ndarray) -> np.ndarray:
    """Partial autocorrelations of AR coefficients (inverse of ``_from_pacf``), clipped inside (-1, 1)."""
    phi = np.array(phi, dtype=float)
    r = np.zeros(len(phi))
    for k in range(len(phi) - 1, -1, -1):
        rk = float(np.clip(phi[k], -_PACF_LIMIT, _PACF_LIMIT))
        r[k] = rk
        if k:
            prev = phi[:k]
            phi = (prev + rk * prev[::-1]) / (1.0 - rk * rk)
    return r


def stationary(ar: np.ndarray) -> np.ndarray:
    """The nearest AR coefficients (through clipped partial autocorrelations) that are stationary."""
    return _from_pacf(_to_pacf(ar)) if len(ar) else np.zeros(0)


def invertible(ma: np.ndarray) -> np.ndarray:
    """The same projection for MA coefficients: 1 + theta(B) must have its roots outside the unit circle."""
    return -_from_pacf(_to_pacf(-np.asarray(ma, dtype=float))) if len(ma) else np.zeros(0)


def coefficients(point: np.ndarray, p: int) -> tuple[np.ndarray, np.ndarray]:
    """AR and MA coefficients at a point of the search, whose entries are unbounded."""
    pacf = _PACF_LIMIT * np.tanh(point)
    return _from_pacf(pacf[:p]), -_from_pacf(pacf[p:])


class Filter:
    """Exact one-step errors of ARMA models, one per row of ``ar`` and ``ma``, over one series read piece by piece."""

    def __init__(self, ar: np.ndarray, ma: np.ndarray):
        (k, self.p), self.q = ar.shape, ma.shape[1]
        r = max(self.p, self.q + 1)
        self.ar, self.ma = ar, ma
        self.transition = np.zeros((k, r, r))
        self.transition[:, :self.p, 0] = ar
        self.transition[:, np.arange(r - 1), np.arange(1, r)] = 1.0
        noise = np.zeros((k, r))
        noise[:, 0], noise[:, 1:self.q + 1] = 1.0, ma
        self.noise = noise[:, :, None] * noise[:, None, :]
        self.turned = self.transition.transpose(0, 2, 1).copy()
        twice = np.einsum("kij,klm->kiljm", self.transition, self.transition).reshape(k, r * r, r * r)
        self.spread = np.linalg.solve(np.eye(r * r) - twice, self.noise.reshape(k, r * r, 1)).reshape(k, r, r)
        self.state = np.zeros((k, r))
        self.n, self.log_variances, self.squares = 0, np.zeros(k), np.zeros(k)
        self.past, self.errors = [0.0] * self.p, [np.zeros(k)] * self.q  # latest first
        self.weights: np.ndarray | None = None

    def update(self, z: np.ndarray) -> None:
        """Read the next differences."""
        for at, value in enumerate(z):
            if self.n % 8 == 7 and self.n > max(self.p, self.q) and np.abs(self.spread - self.noise).max() < 1e-10:
                self._settled(z[at:])
                return
            variance, error = self.spread[:, 0, 0], value - self.state[:, 0]
            carried = np.matmul(self.transition, self.spread)
            gain = carried[:, :, 0] / variance[:, None]
            self.state = np.matmul(self.transition, self.state[:, :, None])[:, :, 0] + gain * error[:, None]
            self.spread = np.matmul(carried - gain[:, :, None] * self.spread[:, :1], self.turned) + self.noise
            self._count(np.log(variance), error * error / variance, 1)
            self.past, self.errors = [value, *self.past][:self.p], [error, *self.errors][:self.q]

    def _count(self, log_variances: np.ndarray | float, squares: np.ndarray, n: int) -> None:
        self.log_variances, self.squares, self.n = self.log_variances + log_variances, self.squares + squares, self.n + n

    def _settled(self, z: np.ndarray) -> None:
        """Once the variances stand still, errors follow from each other: solve for a block of them at a time."""
        if self.weights is None:
            response = np.zeros((len(self.ma), _BLOCK))
            response[:, 0] = 1.0
            for k in range(1, _BLOCK):
                for j in range(min(k, self.q)):
                    response[:, k] -= self.ma[:, j] * response[:, k - 1 - j]
            back = np.subtract.outer(np.arange(_BLOCK), np.arange(_BLOCK))
            self.weights = np.where(back >= 0, response[:, np.maximum(back, 0)], 0.0)
        for start in range(0, len(z), _BLOCK):
            block = z[start:start + _BLOCK]
            size, known = len(block), np.array([*self.past[::-1], *block])
            rest = np.tile(block, (len(self.ma), 1)).astype(float)
            for i in range(self.p):
                rest -= self.ar[:, i:i + 1] * known[self.p - 1 - i:self.p - 1 - i + size]
            for j in range(self.q):
                for k in range(min(j + 1, size)):
                    rest[:, k] -= self.ma[:, j] * self.errors[j - k]
            errors = np.matmul(self.weights[:, :size, :size], rest[:, :, None])[:, :, 0]
            self._count(0.0, (errors * errors).sum(axis=1), size)
            self.past = list(known[::-1][:self.p])
            self.errors = [*errors.T[::-1][:self.q], *self.errors][:self.q]
        self.state = np.zeros_like(self.state)
        for i in range(self.state.shape[1]):
            for j in range(i, self.p):
                self.state[:, i] += self.ar[:, j] * self.past[j - i]
            for j in range(i, self.q):
                self.state[:, i] += self.ma[:, j] * self.errors[j - i]

    def misfit(self) -> np.ndarray:
        """Minus the log-likelihood of each model at its best innovation variance, without the constant."""
        with np.errstate(divide="ignore", invalid="ignore"):
            found = 0.5 * (self.n * np.log(self.squares / self.n) + self.log_variances)
        return np.where(np.isfinite(found), found, np.inf)

    def forecast(self, model: int, last: float, steps: int) -> np.ndarray:
        """The level's next ``steps`` values under one model, from its last value."""
        state, out = self.state[model], []
        for _ in range(steps):
            out.append(state[0])
            state = self.transition[model] @ state
        return last + np.cumsum(out)


@dataclass
class Search:
    """Newton's method on the misfit; every round needs one pass over the series for all its candidates."""

    p: int
    q: int
    round: int = 0
    misfit: float = np.inf
    accepted_misfit: float = np.inf
    accepted: np.ndarray = field(default_factory=lambda: np.zeros(0))
    centre: np.ndarray = field(default_factory=lambda: np.zeros(0))
    best: np.ndarray = field(default_factory=lambda: np.zeros(0))
    predicted: np.ndarray = field(default_factory=lambda: np.zeros(0))
    settled: bool = False

    @property
    def done(self) -> bool:
        return self.settled or self.round >= _ROUNDS

    def points(self) -> np.ndarray:
        """First a coarse grid, then the centre and its neighbours, singly and in pairs."""
        size = self.p + self.q
        if not self.round:
            return np.array(list(product((-0.7, 0.0, 0.7), repeat=size)))
        steps = _STEP * np.eye(size)
        pairs = [steps[i] + steps[j] for i, j in combinations(range(size), 2)]
        return self.centre + np.array([np.zeros(size), *steps, *-steps, *pairs])

    def filter(self) -> Filter:
        models = [coefficients(point, self.p) for point in self.points()]
        return Filter(np.array([ar for ar, _ in models]), np.array([ma for _, ma in models]))

    def learn(self, read: Filter, last: float, steps: int) -> None:
        """Keep the best model so far and choose the next centre."""
        points, found = self.points(), read.misfit()
        least = int(np.argmin(found))
        if found[least] < self.misfit:
            self.misfit, self.best, self.predicted = float(found[least]), points[least], read.forecast(least, last, steps)
        if not self.round:
            self.centre = self.best
        elif np.isfinite(found).all() and found[0] <= self.accepted_misfit:
            move = self._move(found)
            self.settled = bool(np.abs(move).max() < 1e-3 or self.accepted_misfit - found[0] < 1e-6 and self.round > 1)
            self.accepted, self.accepted_misfit, self.centre = self.centre, float(found[0]), self.centre + move
        else:  # the move went too far
            self.centre = self.accepted + (self.centre - self.accepted) / 4 if len(self.accepted) else self.best
        self.round += 1

    def _move(self, found: np.ndarray) -> np.ndarray:
        """Newton's step from the centre, downhill along every axis and of bounded length."""
        size = self.p + self.q
        up, down, pairs = found[1:size + 1], found[size + 1:2 * size + 1], found[2 * size + 1:]
        slope, curve = (up - down) / (2 * _STEP), np.diag(up + down - 2 * found[0])
        for k, (i, j) in enumerate(combinations(range(size), 2)):
            curve[i, j] = curve[j, i] = pairs[k] - up[i] - up[j] + found[0]
        values, axes = np.linalg.eigh(curve / _STEP ** 2)
        move = -axes @ ((axes.T @ slope) / np.maximum(np.abs(values), 1e-3))
        move *= min(1.0, 0.7 / max(np.abs(move).max(), 1e-12))
        return np.clip(self.centre + move, -3.0, 3.0) - self.centre

    def state(self) -> list[float]:
        """What the next pass needs, as plain numbers."""
        return [float(self.round), self.misfit, self.accepted_misfit, *self.centre, *self.best, *self.accepted]

    @classmethod
    def resumed(cls, p: int, q: int, state: list[float], predicted: list[float]) -> Search:
        round_, misfit, accepted_misfit, *points = state
        centre, best, *accepted = np.split(np.array(points), range(p + q, len(points), p + q))
        return cls(p, q, int(round_), misfit, accepted_misfit, accepted[0] if accepted else np.zeros(0), centre, best,
                   np.array(predicted))


class Reader:
    """Fits one series from its values in order, given in pieces; null values are left out."""

    def __init__(self, order: tuple[int, int], steps: int, held: int, search: list[float] | None, predicted: list[float] | None):
        self.search = Search.resumed(*order, search, predicted) if search else Search(*order)
        self.steps, self.limit = steps, held
        self.rows, self.last, self.pieces, self.count = 0, None, [], 0
        self.passing: Filter | None = None

    def read(self, values: np.ndarray) -> None:
        self.rows += len(values)
        values = values[~np.isnan(values)]
        if not len(values):
            return
        z = np.diff(values) if self.last is None else np.diff(values, prepend=self.last)
        self.last, self.count = float(values[-1]), self.count + len(z)
        self.pieces.append(z)
        if self.passing is None and self.count > self.limit:
            self.passing = self.search.filter()
        if self.passing is not None:
            self.passing.update(np.concatenate(self.pieces))
            self.pieces = []

    def result(self) -> tuple:
        """Rows, search state if another pass is needed, coefficients, method and forecasts."""
        size = self.search.p + self.search.q
        if self.passing is not None:
            self.search.learn(self.passing, self.last, self.steps)
            if not self.search.done:
                return self.rows, self.search.state(), None, None, "", self.search.predicted.tolist()
        else:
            z = np.concatenate([np.zeros(0), *self.pieces])
            if len(z) <= size or not z.any():  # fewer differences than there are numbers to estimate, or all alike
                return self.rows, None, None, None, LAST_VALUE, [self.last] * self.steps
            while not self.search.done:
                reading = self.search.filter()
                reading.update(z)
                self.search.learn(reading, self.last, self.steps)
        ar, ma = coefficients(self.search.best, self.search.p)
        label = f"arima({self.search.p},1,{self.search.q})"
        return self.rows, None, ar.tolist(), ma.tolist(), label, self.search.predicted.tolist()
