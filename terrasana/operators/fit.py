"""Least-squares fits and correlations as aggregations.

Every statistic is a sum over rows, so it is computed with partial
aggregation in every task; only the final few numbers per group meet in one
place. The multiple regression aggregates the centred cross-product matrix
(p x p numbers, independent of the row count) and solves it in one small
pandas step over that single aggregated row.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def simple_fit(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Per group: least-squares slope and intercept of ``y`` on ``x``.

    Only rows with both values count. With fewer than two distinct x values
    the line is undefined and both are null.
    """
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    # Guarded division: a constant x has no line (null), not an error.
    slope = F.try_divide(F.covar_pop(y, x), F.var_pop(x))
    out = rows.groupBy(*by).agg(slope.alias("slope"), F.avg(x).alias("_mx"), F.avg(y).alias("_my"))
    return out.select(*by, "slope", (F.col("_my") - F.col("slope") * F.col("_mx")).alias("intercept"))


def pearson(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Per group: n pairs with both values and their Pearson correlation.

    r is null with fewer than two pairs or when either variable is constant. A
    group without any pair keeps its row, with n = 0.
    """
    paired = F.col(x).isNotNull() & F.col(y).isNotNull()
    rows = df.withColumns({x: F.when(paired, F.col(x)), y: F.when(paired, F.col(y))})
    # corr() divides by zero (an error under ANSI mode) for a constant
    # variable, so r is built from population moments with a guarded division.
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    out = rows.groupBy(*by).agg(F.count(x).alias("n"), r.alias("_r"))
    ok = (F.col("n") >= 2) & F.col("_r").isNotNull()
    return out.select(*by, "n", F.when(ok & ~F.isnan("_r"), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("_r")))).alias("r"))


_OLS_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("coefficient", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("r2", T.DoubleType()),
])


def ols(df: DataFrame, y: str, xs: Sequence[str]) -> DataFrame:
    """Ordinary least squares ``y = b0 + sum(b_i * x_i)`` over complete rows.

    Returns one row per term (intercept first) with the coefficient, the rows
    used and R squared. Coefficients and R squared are null when there are
    fewer rows than terms or the design is singular.
    """
    xs = list(xs)
    rows = df.select(y, *xs).dropna()
    p = len(xs)
    # One pass: covar_pop merges centred co-moments across partitions in a
    # numerically stable way, so n * covar_pop is the centred cross-product
    # sum without a separate pass for the means.
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(y).alias("m_y")]
    aggs += [F.avg(x).alias(f"m_{i}") for i, x in enumerate(xs)]
    aggs += [F.covar_pop(xs[i], xs[j]).alias(f"c_{i}_{j}") for i in range(p) for j in range(i, p)]
    aggs += [F.covar_pop(xs[i], y).alias(f"c_{i}_y") for i in range(p)]
    aggs.append(F.var_pop(y).alias("c_y_y"))
    moments = rows.agg(*aggs)

    def solve_moments(moments: pd.Series) -> pd.DataFrame:
        n = int(moments["n"])
        terms = ["intercept", *xs]
        empty = pd.DataFrame({"term": terms, "coefficient": [None] * (p + 1),
                              "n": [n] * (p + 1), "r2": [None] * (p + 1)})
        if n < p + 1:
            return empty
        sxx = n * np.array([[moments[f"c_{i}_{j}" if i <= j else f"c_{j}_{i}"] for j in range(p)]
                            for i in range(p)], dtype=float)
        sxy = n * np.array([moments[f"c_{i}_y"] for i in range(p)], dtype=float)
        syy = n * float(moments["c_y_y"])
        scale = np.sqrt(np.diag(sxx))
        if np.any(scale <= 0) or not np.all(np.isfinite(sxx)):
            return empty
        corr = sxx / np.outer(scale, scale)
        if np.linalg.matrix_rank(corr, tol=1e-10) < p:
            return empty
        beta = np.linalg.solve(sxx, sxy)
        means = np.array([moments[f"m_{i}"] for i in range(p)], dtype=float)
        intercept = float(moments["m_y"] - means @ beta)
        rss = syy - float(beta @ sxy)
        r2 = (1.0 - rss / syy) if syy > 0 else None
        return pd.DataFrame({"term": terms, "coefficient": [intercept, *beta.tolist()],
                             "n": [n] * (p + 1), "r2": [r2] * (p + 1)})

    # The solver is nested so it travels with the task by value: executors
    # need numpy and pandas, not this package.
    def solve(batches):
        for pdf in batches:
            for _, row in pdf.iterrows():
                yield solve_moments(row)

    schema = _OLS_SCHEMA
    return moments.mapInPandas(solve, schema)

