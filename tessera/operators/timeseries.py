"""Daily series from ticks, observed-day holdout, per-series min-max scaling and
next-step pairs.

All windows here run over one row per series and day, after the ticks have been reduced
by a partial aggregation, so a series holding most of the ticks adds no skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dates import epoch_to_date


def daily_mean(ticks: DataFrame, ts: str = "Timestamp", value: str = "Weighted_Price",
               by: Sequence[str] = ("series",)) -> DataFrame:
    """Per series and UTC day: plain mean of the values that are neither NULL nor NaN,
    ``n_rows`` (all rows that day) and ``n_values`` (rows used). A day whose rows all lack
    a value keeps a NULL mean; days without rows are absent."""
    v = F.col(value)
    ok = v.isNotNull() & ~F.isnan(v)
    return (
        ticks.select(*by, epoch_to_date(F.col(ts)).alias("day"), F.when(ok, v).alias("_v"))
        .groupBy(*by, "day")
        .agg(F.avg("_v").alias("mean_price"), F.count(F.lit(1)).alias("n_rows"),
             F.count("_v").alias("n_values"))
    )


def holdout_tail(daily: DataFrame, n: int = 30, by: Sequence[str] = ("series",),
                 order: str = "day") -> DataFrame:
    """Observed days with a mean: the last ``n`` of each series are 'test', earlier 'train'."""
    obs = daily.filter(F.col("mean_price").isNotNull())
    w = Window.partitionBy(*by).orderBy(F.col(order).desc())
    return obs.select(
        *by, order, "mean_price",
        F.when(F.row_number().over(w) <= n, "test").otherwise("train").alias("split"),
    )


def scale_bounds(split: DataFrame, by: Sequence[str] = ("series",)) -> DataFrame:
    """Per series with training days: ``lo``, ``hi`` of training means and ``n_train``."""
    return split.filter(F.col("split") == "train").groupBy(*by).agg(
        F.min("mean_price").alias("lo"), F.max("mean_price").alias("hi"),
        F.count(F.lit(1)).alias("n_train"),
    )


def _range(lo: Column, hi: Column) -> Column:
    return F.when(hi == lo, F.lit(1.0)).otherwise(hi - lo)


def min_max_scale(x: Column, lo: Column, hi: Column) -> Column:
    """``(x - lo) / (hi - lo)`` with a range of 1 when ``hi == lo``; no clipping."""
    return (x - lo) / _range(lo, hi)


def inverse_scale(y: Column, lo: Column, hi: Column) -> Column:
    """Back to original units: ``y * (hi - lo) + lo`` with the same range rule."""
    return y * _range(lo, hi) + lo


def with_bounds(df: DataFrame, bounds: DataFrame, by: Sequence[str] = ("series",)) -> DataFrame:
    """Attach each series' ``lo``/``hi``, one row per series."""
    return df.join(bounds.select(*by, "lo", "hi"), list(by), "inner")


def next_step_pairs(split: DataFrame, bounds: DataFrame, by: Sequence[str] = ("series",),
                    part: str = "train") -> DataFrame:
    """``(day, next_day, x, y)`` over consecutive observed days of ``part``: x is the
    scaled mean of the day, y of the next day; the last day has no pair."""
    days = split.filter(F.col("split") == part)
    w = Window.partitionBy(*by).orderBy("day")
    paired = days.select(
        *by, "day", "mean_price",
        F.lead("day").over(w).alias("next_day"), F.lead("mean_price").over(w).alias("next_mean"),
    ).filter(F.col("next_day").isNotNull())
    b = with_bounds(paired, bounds, by)
    lo, hi = F.col("lo"), F.col("hi")
    return b.select(
        *by, "day", "next_day",
        min_max_scale(F.col("mean_price"), lo, hi).alias("x"),
        min_max_scale(F.col("next_mean"), lo, hi).alias("y"),
        "mean_price", "next_mean", "lo", "hi",
    )
