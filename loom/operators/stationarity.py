"""Augmented Dickey-Fuller tests for many series at once.

Spark gathers each series (a few dozen months) into an ordered array, and an
Arrow-batched pandas function solves the small least-squares problems with NumPy
for many series per call. The number of series, not their length, is what grows,
so the work spreads over tasks by series key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# MacKinnon (1994) approximation of the ADF p-value, constant and no trend: the
# statistic goes through a polynomial (ascending coefficients), then the normal CDF.
ADF_SMALL_P = (2.1659, 1.4412, 0.038269)            # statistic <= -1.61
ADF_LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)  # statistic > -1.61
ADF_P_MIN_STAT, ADF_P_MAX_STAT, ADF_STAR = -18.83, 2.74, -1.61


def adf_pvalue(stat: float) -> float:
    if stat < ADF_P_MIN_STAT:
        return 0.0
    if stat > ADF_P_MAX_STAT:
        return 1.0
    coefs = ADF_SMALL_P if stat <= ADF_STAR else ADF_LARGE_P
    z = sum(c * stat ** i for i, c in enumerate(coefs))
    return 0.5 * (1.0 + math.erf(z / math.sqrt(2.0)))


def _ols(X: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float, bool]:
    """Coefficients, sum of squared residuals, and whether the columns are independent."""
    beta, _, rank, _ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    return beta, float(resid @ resid), rank == X.shape[1]


def _design(y: np.ndarray, k: int, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows t = start..n (1-based): dy_t on [1, y_(t-1), dy_(t-1) .. dy_(t-k)]."""
    n = len(y)
    dy = np.diff(y)  # dy[j] = y[j+1] - y[j]  ->  dy_t = dy[t-2] for 1-based t
    ts = np.arange(start, n + 1)
    cols = [np.ones(len(ts)), y[ts - 2]]
    for j in range(1, k + 1):
        cols.append(dy[ts - 2 - j])
    return np.column_stack(cols), dy[ts - 2]


def adf_test(values: Sequence[float]) -> tuple[int | None, float | None, float | None]:
    """``(lag, stat, p)`` with lag chosen by AIC on a common sample, or Nones when undefined."""
    y = np.asarray(values, dtype=float)
    n = len(y)
    if n == 0:
        return None, None, None
    m = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    if m < 0 or np.all(y == y[0]):
        return None, None, None
    best_k, best_aic = 0, math.inf
    for k in range(m + 1):
        X, target = _design(y, k, m + 2)
        N = len(target)
        if N <= X.shape[1]:
            continue
        _, ssr, _ = _ols(X, target)
        if ssr <= 0:
            continue
        aic = N * math.log(ssr / N) + 2 * (k + 2)
        if aic < best_aic - 1e-12:
            best_k, best_aic = k, aic
    X, target = _design(y, best_k, best_k + 2)
    N, p = X.shape
    if N <= p:
        return None, None, None
    beta, ssr, independent = _ols(X, target)
    if not independent or ssr <= 0:
        return None, None, None
    se = math.sqrt(ssr / (N - p) * np.linalg.inv(X.T @ X)[1, 1])
    if se == 0:
        return None, None, None
    stat = float(beta[1] / se)
    return best_k, stat, adf_pvalue(stat)


@F.pandas_udf(T.StructType([T.StructField("lag", T.IntegerType()), T.StructField("stat", T.DoubleType()),
                             T.StructField("p", T.DoubleType())]))
def adf_of_arrays(values: pd.Series) -> pd.DataFrame:
    """ADF lag, statistic and p-value for each series in an Arrow batch of value arrays."""
    rows = [adf_test(np.asarray(v, dtype=float)) for v in values]
    out = pd.DataFrame(rows, columns=["lag", "stat", "p"])
    return out.astype({"lag": "Int32", "stat": "float64", "p": "float64"})


def adf_by_series(long: DataFrame, keys: Sequence[str], order: str, value: str,
                  alpha: float = 0.01) -> DataFrame:
    """One row per series: n, lag, stat, p, stationary (p < alpha; a NULL p is not stationary).

    NULL values and NULL order keys are left out; a series with nothing else has n = 0. Each series is gathered into one
    ordered array by a JVM aggregation (series are short: one value per month), and
    the regressions run over Arrow batches of many series per Python call.
    """
    keys = list(keys)
    known = F.col(value).isNotNull() & F.col(order).isNotNull()
    series = long.groupBy(*keys).agg(F.sort_array(F.collect_list(F.when(
        known, F.struct(F.col(order).alias("o"), F.col(value).cast("double").alias("v"))))).alias("_s"))
    tested = series.select(*keys, F.size("_s").cast("int").alias("n"),
                           adf_of_arrays(F.transform("_s", lambda s: s["v"])).alias("r"))
    return tested.select(*keys, "n", "r.lag", "r.stat", "r.p").withColumn(
        "stationary", F.coalesce(F.col("p") < alpha, F.lit(False)))
