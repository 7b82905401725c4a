"""Distribution tails used by the drift tests, evaluated on one row per feature.

These are small numeric helpers (no SciPy): the Kolmogorov distribution
tail, the chi-square upper tail via the regularised incomplete gamma
function, and the standard normal two-sided tail.
"""

from __future__ import annotations

import math


def kolmogorov_q(x: float) -> float:
    """Q(x) = 2 * sum_{k>=1} (-1)^(k-1) exp(-2 k^2 x^2); Q(0) = 1."""
    if x is None or math.isnan(x):
        return float("nan")
    if x <= 0:
        return 1.0
    if x < 1.0:
        # Equivalent theta-function form, which converges fast for small x.
        s = sum(math.exp(-((2 * k - 1) ** 2) * math.pi ** 2 / (8 * x * x)) for k in range(1, 50))
        return max(0.0, min(1.0, 1.0 - math.sqrt(2 * math.pi) / x * s))
    total = 0.0
    for k in range(1, 200):
        term = math.exp(-2 * k * k * x * x)
        total += term if k % 2 else -term
        if term < 1e-18:
            break
    return max(0.0, min(1.0, 2 * total))


def _gamma_series(a: float, x: float) -> float:
    term = 1.0 / a
    total = term
    n = a
    for _ in range(10000):
        n += 1
        term *= x / n
        total += term
        if abs(term) < abs(total) * 1e-16:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_continued_fraction(a: float, x: float) -> float:
    tiny = 1e-300
    b = x + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_sf(stat: float, dof: int) -> float:
    """Upper tail P(X >= stat) of the chi-square distribution with ``dof`` degrees."""
    if stat is None or math.isnan(stat):
        return float("nan")
    if math.isinf(stat):
        return 0.0
    if dof <= 0:
        return 1.0
    a, x = dof / 2.0, stat / 2.0
    if x <= 0:
        return 1.0
    if x < a + 1:
        return max(0.0, 1.0 - _gamma_series(a, x))
    return max(0.0, min(1.0, _gamma_continued_fraction(a, x)))


def normal_two_sided(z: float) -> float:
    """2 * (1 - Phi(|z|))."""
    if z is None or math.isnan(z):
        return float("nan")
    return math.erfc(abs(z) / math.sqrt(2.0))
