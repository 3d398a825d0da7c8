"""Tail probabilities for the drift tests.

The Kolmogorov series is a JVM-side higher-order expression.  The chi-square
upper tail needs the regularised incomplete gamma function, which Spark SQL
lacks; it runs as an Arrow-batched pandas UDF over the per-feature statistics
(one row per feature), never over data rows.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

try:
    from pyspark import cloudpickle

    # Ship this small module's code with the UDF, so Python workers need no install.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass


def kolmogorov_q(x: Column, terms: int = 100) -> Column:
    """Q(x) = 2 sum_{k>=1} (-1)^(k-1) exp(-2 k^2 x^2), clamped to [0, 1]; 1 for small x."""
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)),
        F.lit(0.0),
        lambda acc, k: acc
        + F.lit(2.0) * F.when(k % 2 == 1, F.lit(1.0)).otherwise(F.lit(-1.0)) * F.exp(-2.0 * k * k * x * x),
    )
    q = F.when(x < 0.2, F.lit(1.0)).otherwise(series)
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), q))


def _gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x) (series below a + 1, continued fraction above)."""
    if x is None or a is None or math.isnan(x) or math.isnan(a):
        return float("nan")
    if x <= 0:
        return 1.0
    gln = math.lgamma(a)
    # near x = a both forms need some eight times the root of a
    steps = int(10_000 + 20 * math.sqrt(a))
    if x < a + 1.0:
        ap, s, d = a, 1.0 / a, 1.0 / a
        for _ in range(steps):
            ap += 1.0
            d *= x / ap
            s += d
            if abs(d) < abs(s) * 1e-15:
                break
        return max(0.0, 1.0 - s * math.exp(-x + a * math.log(x) - gln))
    b = x + 1.0 - a
    c = 1.0 / 1e-300
    d = 1.0 / b
    h = d
    for i in range(1, steps):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        if abs(d) < 1e-300:
            d = 1e-300
        c = b + an / c
        if abs(c) < 1e-300:
            c = 1e-300
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return min(1.0, math.exp(-x + a * math.log(x) - gln) * h)


def chi2_sf_values(stat: np.ndarray, dof: np.ndarray) -> np.ndarray:
    out = np.empty(len(stat))
    for i, (s, k) in enumerate(zip(stat, dof)):
        if s is None or k is None or np.isnan(s) or np.isnan(k):
            out[i] = np.nan
        elif k <= 0:
            out[i] = 1.0
        else:
            out[i] = _gamma_q(k / 2.0, s / 2.0)
    return out


@F.pandas_udf(T.DoubleType())
def chi2_sf(stat: pd.Series, dof: pd.Series) -> pd.Series:
    """Upper tail of the chi-square distribution with ``dof`` degrees of freedom."""
    return pd.Series(chi2_sf_values(stat.astype(float).to_numpy(), dof.astype(float).to_numpy()))


def normal_two_sided_p(z: Column) -> Column:
    """erfc(|z| / sqrt 2), as the chi-square(1) tail of z squared."""
    return chi2_sf(z * z, F.lit(1.0))
