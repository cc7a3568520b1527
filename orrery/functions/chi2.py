"""Upper tail of the chi-square distribution, as a vectorised Spark function.

Spark SQL has no chi-square distribution function. For whole degrees of freedom
its upper tail is a finite sum: of Poisson terms if they are even, and of terms
half a step apart beside the normal tail if they are odd.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# Ship this module's code with the UDF, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def chi2_survival(statistic: float, dof: int) -> float:
    """P(X >= statistic) for a chi-square variable with ``dof`` degrees of freedom."""
    if statistic is None or dof is None or (isinstance(statistic, float) and math.isnan(statistic)):
        return float("nan")
    if dof <= 0:
        return 1.0
    if statistic <= 0:
        return 1.0
    half, odd = statistic / 2.0, dof % 2
    steps = np.arange(1, (dof + 1) // 2) - odd / 2.0  # powers of the terms after the first
    logs = np.cumsum(np.log(half) - np.log(steps)) - half
    if not odd:
        return float(min(1.0, math.exp(-half) + np.exp(logs).sum()))
    # Terms are half ** (i - 0.5) / gamma(i + 0.5), and gamma(0.5) is the root of pi.
    return float(min(1.0, math.erfc(math.sqrt(half)) + np.exp(logs - 0.5 * math.log(math.pi * half)).sum()))


@F.pandas_udf(T.DoubleType())
def chi2_sf(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    """Vectorised ``chi2_survival`` over a batch of (statistic, dof) pairs."""
    out = np.empty(len(statistic), dtype="float64")
    for i, (s, k) in enumerate(zip(statistic.to_numpy(dtype="float64"), dof.to_numpy())):
        out[i] = chi2_survival(float(s), int(k)) if not pd.isna(k) else float("nan")
    return pd.Series(out)
