"""How many tables the customers of a dish take in a Chinese restaurant, drawn given everything else.

With ``c`` customers, ``t`` tables have a probability in proportion to a generalised Stirling
number S(c, t), which counts the ways to seat them, times the odds that the restaurant and its
parent give to ``t`` new tables. Up to ``TABULATED`` customers the numbers come from their
recurrence. Beyond it they come from the sizes of tables, which are independent draws from one
heavy-tailed distribution if only their sum is known to be ``c``: by a series for few tables,
which is exact, and by a saddle point for many, which is right to a hundredth.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

TABULATED = 1024
_AT_ONCE = 250_000
_UNLIKELY = 40.0  # draws less likely than the best by this in natural logarithms are left out


@lru_cache
def log_stirling(discount: float) -> np.ndarray:
    """Logarithms of S(c, t) for all c and t up to ``TABULATED``."""
    table = np.full((TABULATED + 1, TABULATED + 1), -np.inf)
    table[0, 0] = 0.0
    tables = np.arange(1, TABULATED + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        for c in range(TABULATED):
            seated = np.where(tables <= c, np.log(c - discount * tables), -np.inf)
            table[c + 1, 1:] = np.logaddexp(table[c, :-1], np.where(tables <= c, table[c, 1:] + seated, -np.inf))
    return table


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function of positive numbers."""
    x = np.asarray(x, float)
    shift = np.where(x < 10, np.prod(x[..., None] + np.arange(10), axis=-1), 1.0)
    y = np.where(x < 10, x + 10, x)
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(shift)


def large_log_stirling(c: int, t: np.ndarray, discount: float) -> np.ndarray:
    """Logarithms of S(c, t) for more than ``TABULATED`` customers."""
    t = np.asarray(t, float)
    few = t <= 2.4 * c**discount
    result = log_gamma(np.array(c + 1.0)) - log_gamma(t + 1) - t * np.log(discount)
    if few.any():
        own, j = t[few][:, None], np.arange(1, 120)
        power = discount * j
        usable = (power < c) & (j <= own)
        ways = log_gamma(own + 1) - log_gamma(j + 1.0) - log_gamma(np.maximum(own - j, 0) + 1)
        size = ways + log_gamma(power + 1) + log_gamma(np.maximum(c - power, 1.0)) - log_gamma(np.array(c + 1.0))
        terms = np.where(usable, -(-1.0) ** j * np.sin(np.pi * power) / np.pi * np.exp(np.where(usable, size, -np.inf) - size[:, :1]), 0.0)
        result[few] += np.log(terms.sum(1)) + size[:, 0]
    if not few.all():
        own = t[~few]
        # With q = 1 - z, the mean size of a table at the saddle point z is c / t.
        low, high = np.full(len(own), -60.0), np.full(len(own), -1e-12)
        for _ in range(60):
            middle = (low + high) / 2
            q = np.exp(middle)
            mean = discount * (1 - q) * q ** (discount - 1) / -np.expm1(discount * middle)
            low, high = np.where(mean > c / own, middle, low), np.where(mean > c / own, high, middle)
        q, z, f = np.exp(low), -np.expm1(low), -np.expm1(discount * low)
        mean = c / own
        second = discount * (1 - discount) * z * z * q ** (discount - 2) / f
        spare = c - own  # customers who join others; the saddle point has their factorial by its leading terms
        leading = spare * np.log(spare) - spare + 0.5 * np.log(2 * np.pi * spare)
        result[~few] += leading - log_gamma(spare + 1) + own * np.log(f) - c * np.log(z) - 0.5 * np.log(2 * np.pi * own * np.maximum(second + mean - mean * mean, 1e-300))
    return result


def _draw(weights: np.ndarray, dice: np.random.Generator) -> np.ndarray:
    """A place in each row, by weights given as logarithms."""
    sums = np.exp(weights - weights.max(1, keepdims=True)).cumsum(1)
    return (sums < dice.random((len(weights), 1)) * sums[:, -1:]).sum(1)


def _of_many(c: int, others: float, chance: float, discount: float, strength: float, dice: np.random.Generator) -> int:
    """The tables of one dish with more than ``TABULATED`` customers."""
    def weights(t: np.ndarray) -> np.ndarray:
        opened = log_gamma(others + strength / discount + t) - log_gamma(np.array(others + strength / discount))
        return large_log_stirling(c, t, discount) + opened + t * np.log(discount * chance)

    low, high = 1, c - 1
    while high - low > 2000:  # close in on the numbers that are likely at all
        grid = np.unique(np.linspace(low, high, 60).astype(np.int64) if high < 20 * low else np.geomspace(low, high, 60).astype(np.int64))
        found = weights(grid)
        likely = np.flatnonzero(found > found.max() - _UNLIKELY)
        narrower = int(grid[max(0, likely[0] - 1)]), int(grid[min(len(grid) - 1, likely[-1] + 1)])
        if narrower[1] - narrower[0] > 0.7 * (high - low):
            break
        low, high = narrower
    tables = np.arange(low, high + 1)
    return int(tables[_draw(weights(tables)[None], dice)[0]])


def draw_tables(customers: np.ndarray, others: np.ndarray, chance: np.ndarray, discount: float, strength: float,
                dice: np.random.Generator) -> np.ndarray:
    """Tables of each dish, drawn given its customers and all other dishes.

    ``others`` counts the restaurant's tables of other dishes, ``chance`` is the dish's
    probability in the parent restaurant. One customer has one table, none have none.
    """
    taken = np.minimum(customers, 1)
    order = np.argsort(customers, kind="stable")
    ordered = customers[order]
    known = log_stirling(discount)
    first, end = np.searchsorted(ordered, 2), np.searchsorted(ordered, TABULATED, side="right")
    while first < end:
        # Dishes of similar numbers of customers together, as a table as wide as the largest.
        width = min(TABULATED, int(ordered[first] * 1.3) + 1)
        stop = min(np.searchsorted(ordered, width, side="right"), first + _AT_ONCE // width, end)
        rows = order[first:stop]
        tables = np.arange(width)
        opened = np.log((strength + discount * (others[rows, None] + tables)) * chance[rows, None]).cumsum(1)
        taken[rows] = 1 + _draw(known[customers[rows], 1:width + 1] + opened, dice)
        first = stop
    for row in order[end:]:
        taken[row] = _of_many(int(customers[row]), float(others[row]), float(chance[row]), discount, strength, dice)
    return taken
