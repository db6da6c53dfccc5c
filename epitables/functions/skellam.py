"""Two-sided test of equal Poisson rates behind two counts.

For counts x and y, with d = |x - y| and m = (x + y)/2, the difference D of two
independent Poisson(m) variables follows a Skellam(m, m) law, and the p-value is
2 * P(D > d): the observed difference itself is excluded, so equal counts give a
p-value below 1 (1 against 1 gives 0.6915). Both counts 0 give NULL.

Spark has no Skellam distribution, and summing Poisson terms grows with the counts
while `1 - cdf` loses the far tail. The tail P(D >= k) is instead obtained by
inverting the generating function exp(n(cosh(s + it) - 1)) on a circle through its
saddle point, with a 64-point midpoint rule over t: a fixed amount of work per
cell at any count size, with a relative error of about 1e-10.

The 64-term sum is evaluated with numpy on Arrow batches (a vectorised pandas UDF).
Written as Spark expressions it is correct but runs interpreted, about a hundred
times slower per cell; the UDF runs in the same stage as its input, so it adds no
shuffle.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Ship this module's code with the UDF so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_POINTS = 64
_J = (np.arange(_POINTS, dtype=np.float64) + 0.5)[None, :]


def two_sided_tail(n: np.ndarray, k: np.ndarray) -> np.ndarray:
    """2 * P(D >= k) for D ~ Skellam(n/2, n/2), n > 0, k >= 1 (float arrays)."""
    n = n[:, None]
    k = k[:, None]
    s = np.arcsinh(np.maximum(k, 2.0 * np.sqrt(n)) / n)
    h = np.minimum(np.pi, 12.0 / np.sqrt(n * np.cosh(s))) / _POINTS
    r = np.exp(-s)
    t = _J * h
    cos_t, sin_t = np.cos(t), np.sin(t)
    a = n * np.sinh(s) * sin_t - k * t
    mag = np.exp(n * (np.cosh(s) * cos_t - 1.0) - k * s)
    num = np.cos(a) * (1.0 - r * cos_t) + np.sin(a) * r * sin_t
    den = 1.0 - 2.0 * r * cos_t + r * r
    return (2.0 * h[:, 0] / np.pi) * np.sum(mag * num / den, axis=1)


def p_values(new: np.ndarray, old: np.ndarray) -> np.ndarray:
    """Two-sided p-values for arrays of counts; NaN where both are 0 or either is missing."""
    new = np.asarray(new, dtype=np.float64)
    old = np.asarray(old, dtype=np.float64)
    n = new + old
    out = np.full(n.shape, np.nan)
    ok = np.isfinite(n) & (n > 0)
    if ok.any():
        k = np.abs(new[ok] - old[ok]) + 1.0
        out[ok] = np.minimum(1.0, two_sided_tail(n[ok], k))
    return out


def _p_value_batch(new: pd.Series, old: pd.Series) -> pd.Series:
    return pd.Series(p_values(new.to_numpy(dtype=np.float64, na_value=np.nan),
                              old.to_numpy(dtype=np.float64, na_value=np.nan)))


_UDF = {}


def _p_value_udf():
    # Created on first use: defining a pandas UDF needs an active session.
    if "p" not in _UDF:
        _UDF["p"] = F.pandas_udf(_p_value_batch, "double")
    return _UDF["p"]


def skellam_p_value(new: Column, old: Column) -> Column:
    """2 * P(D > |new - old|) with D ~ Skellam(m, m), m = (new + old)/2; NULL when both
    are 0 or either is NULL."""
    p = _p_value_udf()(new.cast("double"), old.cast("double"))
    return F.when(new.isNotNull() & old.isNotNull() & ((new + old) > 0), p)
