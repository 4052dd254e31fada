"""Chi-square distribution helper used on per-feature summaries.

Spark SQL has no chi-square distribution function, so the p-value of a
per-feature test is computed by a vectorized pandas UDF over the small
summary table (one row per feature), never over input rows.
"""

from __future__ import annotations

import itertools
import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

def _chi2_functions():
    """Build the chi-square helpers as closures.

    Closures travel to Python workers by value, so the UDF below works
    whether or not this package is installed on the executors.
    """
    eps = 1e-15
    tiny = 1e-300

    def gamma_p_series(a, x):
        term = 1.0 / a
        total = term
        # Terms shrink once n exceeds x - a; that takes about sqrt(a) steps near the mean.
        for n in itertools.count(1):
            term *= x / (a + n)
            total += term
            if abs(term) < abs(total) * eps:
                break
        return math.exp(-x + a * math.log(x) - math.lgamma(a)) * total

    def gamma_q_fraction(a, x):
        # Modified Lentz evaluation of the continued fraction for Q(a, x).
        b = x + 1.0 - a
        c = 1.0 / tiny
        d = 1.0 / b
        h = d
        for i in itertools.count(1):
            an = -i * (i - a)
            b += 2.0
            d = an * d + b
            if abs(d) < tiny:
                d = tiny
            c = b + an / c
            if abs(c) < tiny:
                c = tiny
            d = 1.0 / d
            delta = d * c
            h *= delta
            if abs(delta - 1.0) <= 4 * eps:
                break
        return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h

    def cdf(statistic, dof):
        """Chi-square distribution function, the regularized lower gamma P(k/2, x/2)."""
        if dof <= 0 or statistic <= 0:
            return 0.0
        a = dof / 2.0
        x = statistic / 2.0
        if math.isinf(x):
            return 1.0
        if x < a + 1.0:
            return min(1.0, gamma_p_series(a, x))
        return 1.0 - gamma_q_fraction(a, x)

    def p_value(statistic, dof):
        """One minus the chi-square distribution function, in double precision.

        Far-tail statistics give exactly 0; a test with no degrees of freedom
        (a constant predictor) gives 1.
        """
        if statistic is None or dof is None or math.isnan(float(statistic)):
            return None
        if dof <= 0:
            return 1.0
        return 1.0 - cdf(float(statistic), float(dof))

    return cdf, p_value


chi2_cdf, chi2_p_value = _chi2_functions()


def p_value_column(statistic: Column | str, dof: Column | str) -> Column:
    """p-value column from statistic and degrees-of-freedom columns."""
    _, p_value = _chi2_functions()

    @F.pandas_udf(DoubleType())
    def p_values(stat: pd.Series, k: pd.Series) -> pd.Series:
        return pd.Series(
            [p_value(None if pd.isna(s) else s, None if pd.isna(d) else d) for s, d in zip(stat, k)],
            dtype="float64",
        )

    stat_col = F.col(statistic) if isinstance(statistic, str) else statistic
    dof_col = F.col(dof) if isinstance(dof, str) else dof
    return p_values(stat_col.cast("double"), dof_col.cast("double"))
