"""Exact null distribution of the Mann-Whitney U statistic for small tie-free arms."""

from __future__ import annotations

import sys
from fractions import Fraction
from functools import lru_cache
from math import comb, lcm

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Python workers may not have this package installed: ship this module's
# functions to them by value when a UDF built from them is serialised.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@lru_cache
def _partition_period(m: int) -> tuple[int, list[int]]:
    """(L, numerator) with 1 / ((1 - x)(1 - x)(1 - x^2)...(1 - x^m)) = numerator / (1 - x^L)^(m + 1)."""
    period = lcm(*range(1, m + 1))
    numerator = np.ones(1, dtype=object)
    for part in (1, *range(1, m + 1)):
        # Times 1 + x^part + ... + x^(period - part).
        wider = np.zeros(len(numerator) + period - part, dtype=object)
        for at in range(0, period, part):
            wider[at : at + len(numerator)] += numerator
        numerator = wider
    return period, numerator.tolist()


def subsets_up_to(m: int, big: int, k: int) -> int:
    """How many ways of ranking arms of sizes m and ``big`` have U <= k.

    It is the coefficient of x^k in prod_{i=1..m} (1 - x^(big+i)) / (1 - x^i), divided by
    (1 - x). The numerator has at most 2^m terms, and the coefficients of the rest follow a
    formula that repeats with period lcm(1..m). So time and memory depend on m alone, which
    should be small; the other arm may have any size.
    """
    terms = {0: 1}
    for i in range(1, m + 1):
        for power, factor in list(terms.items()):
            if power + big + i <= k:
                terms[power + big + i] = terms.get(power + big + i, 0) - factor
    period, numerator = _partition_period(m)
    total = 0
    for power, factor in terms.items():
        whole, rest = divmod(k - power, period)
        for turn, at in enumerate(range(rest, len(numerator), period)):
            if turn <= whole:
                total += factor * numerator[at] * comb(whole - turn + m, m)
    return total


def exact_two_sided_p(u: float, n1: int, n2: int) -> float:
    """Two-sided exact p-value: 2 * P(U <= min(u, n1*n2 - u)), capped at 1."""
    m, big = min(n1, n2), max(n1, n2)
    k = int(round(min(u, n1 * n2 - u)))
    if k < 0:
        return 1.0
    p = Fraction(2 * subsets_up_to(m, big, k), comb(n1 + n2, m))
    return min(1.0, float(p))


def exact_p_series(u: pd.Series, n1: pd.Series, n2: pd.Series) -> pd.Series:
    """Vector form for a pandas UDF; NULL inputs give NULL."""
    out = [
        None if pd.isna(uu) or pd.isna(a) or pd.isna(b) else exact_two_sided_p(float(uu), int(a), int(b))
        for uu, a, b in zip(u, n1, n2)
    ]
    return pd.Series(out, dtype="float64")


def exact_p_udf():
    """A pandas UDF (u, n1, n2) -> exact two-sided p, NULL where an input is NULL."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    return F.pandas_udf(exact_p_series, T.DoubleType())
