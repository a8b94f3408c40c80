"""Least-squares linear trends per group and short forecasts from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def linear_trend(
    series: DataFrame, group: Sequence[str], t: str, y: str, min_points: int = 2
) -> DataFrame:
    """Per group, the ordinary least-squares fit ``y = intercept + slope * t``.

    Uses Spark's ``regr_slope`` and ``regr_intercept`` aggregates, which are
    computed in one partial aggregation; groups with fewer than
    ``min_points`` points are left out.
    """
    fit = series.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.regr_intercept(F.col(y).cast("double"), F.col(t).cast("double")).alias("intercept"),
        F.regr_slope(F.col(y).cast("double"), F.col(t).cast("double")).alias("slope"),
    )
    return fit.where(F.col("_n") >= min_points).drop("_n")


def forecast_steps(fit: DataFrame, last_t: Column, steps: int) -> DataFrame:
    """One row per group and each of the ``steps`` points after ``last_t``."""
    ahead = fit.withColumn("_step", F.explode(F.sequence(F.lit(1), F.lit(steps))))
    t = last_t + F.col("_step")
    return ahead.withColumn("t", t).withColumn(
        "forecast", F.col("intercept") + F.col("slope") * F.col("t").cast("double")
    ).drop("_step")
