"""Chi-square tail probability, as a vectorised pandas UDF.

For whole degrees of freedom k the upper tail at x is a finite sum. With h = x / 2 it
is the sum of exp(-h) h^s / Gamma(s + 1) over s = k/2 - 1, k/2 - 2, ... down to 0 for
even k, and down to 1/2, plus erfc(sqrt(h)), for odd k.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# Ship this module's code with the UDF, so Python workers need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK = 1 << 20


def chi2_upper_tail(x: float, k: int) -> float:
    """P(X > x) for X ~ chi-square with ``k`` (whole) degrees of freedom.

    Terms are summed in blocks from their logarithms, so neither a large x nor a large k
    overflows. The terms rise up to s = h and fall after it; a block on the way up from the
    top that adds nothing any more ends the sum, as all later terms are smaller still.
    """
    if x is None or k is None or math.isnan(x) or k <= 0 or x <= 0:
        return 1.0
    h, top, low = x / 2, k / 2 - 1, (k % 2) / 2
    total = math.erfc(math.sqrt(h)) if k % 2 else 0.0
    # Begin at the largest term and go both ways.
    peak = min(top, low + max(0, math.floor(h - low)))
    if top < low:
        return min(1.0, total)
    first = peak * math.log(h) - h - math.lgamma(peak + 1)
    for step, count in ((-1, round(peak - low)), (1, round(top - peak))):
        log, s = first, peak
        while count > 0:
            n = min(count, _BLOCK)
            ratios = np.log(h / (s + 1 + np.arange(n))) if step > 0 else np.log((s - np.arange(n)) / h)
            logs = log + np.cumsum(ratios)
            added = float(np.exp(logs).sum())
            total += added
            if added <= total * 1e-18:
                break
            log, s, count = float(logs[-1]), s + step * n, count - n
    return min(1.0, total + math.exp(first))


@pandas_udf(DoubleType())
def chi2_sf(x: pd.Series, k: pd.Series) -> pd.Series:
    return pd.Series([chi2_upper_tail(float(a), int(b)) for a, b in zip(x, k)], dtype="float64")
