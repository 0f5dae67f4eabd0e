"""Student t statistics as column expressions over per-cohort aggregates.

The t-test needs only ``count``, ``avg`` and ``var_samp`` per cohort, which Spark computes
with partial (map-side) aggregation; the statistic and its p-value are then expressions on
one row per test. The two-sided p-value is the regularised incomplete beta function
``I_x(df/2, 1/2)`` at ``x = df / (df + t^2)``, evaluated by the commons-math3 library that
ships with Spark.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Below the 97.5% quantile of the normal distribution, which those of Student's t exceed.
START_T = 1.95
#: df = 1 needs most steps to settle, fewer than ten.
NEWTON_STEPS = 15


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """``I_x(a, b)`` in the JVM; null when any input is null."""
    call = F.java_method(F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
                         x.cast("double"), a.cast("double"), b.cast("double"))
    return F.when(x.isNotNull() & a.isNotNull() & b.isNotNull(), call.cast("double"))


def pooled_t(n1: Column, m1: Column, v1: Column, n2: Column, m2: Column, v2: Column) -> tuple[Column, Column]:
    """Pooled-variance two-sample t (cohort 1 minus cohort 2) and its degrees of freedom.

    t is null when a cohort is empty, df < 1 or the pooled variance is not positive.
    """
    df = n1 + n2 - F.lit(2)
    ss = F.coalesce(v1, F.lit(0.0)) * (n1 - 1) + F.coalesce(v2, F.lit(0.0)) * (n2 - 1)
    pooled = ss / df
    ok = (n1 > 0) & (n2 > 0) & (df >= 1) & (pooled > 0)
    t = F.when(ok, (m1 - m2) / F.sqrt(pooled * (F.lit(1.0) / n1 + F.lit(1.0) / n2)))
    return t, df


def two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of a Student t statistic; null when t is null."""
    dfd = df.cast("double")
    x = dfd / (dfd + t * t)
    return F.when(t.isNotNull() & (df >= 1), regularized_beta(x, dfd / 2, F.lit(0.5)))


def _log_gamma(a: Column) -> Column:
    return F.java_method(F.lit("org.apache.commons.math3.special.Gamma"), F.lit("logGamma"), a).cast("double")


def t_quantile_975(df: Column) -> Column:
    """Upper 97.5% Student t quantile (two-sided 95%) for a column of degrees of freedom; null for
    df < 1.

    Newton steps on the two-sided p-value, which falls and flattens as t grows: from a start below
    every such quantile they rise towards it without overshooting.
    """
    dfd = df.cast("double")
    peak = F.exp(_log_gamma((dfd + 1) / 2) - _log_gamma(dfd / 2)) / F.sqrt(dfd * math.pi)

    def step(t: Column, _: Column) -> Column:
        density = peak * F.pow(1 + t * t / dfd, -(dfd + 1) / 2)
        return t + (two_sided_p(t, dfd) - 0.05) / (2 * density)

    return F.when(dfd >= 1, F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(START_T), step))
