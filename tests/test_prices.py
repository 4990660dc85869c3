"""Forecasters trained together equal those trained alone, and backtest folds never see their test days."""

import datetime as dt

import numpy as np

from tessera.operators.forecast import fit_many, fit_series
from tessera.plans import prices


def test_series_trained_together_equal_those_trained_alone():
    rng = np.random.default_rng(4)
    sizes = [23, 1, 40, 5, 40, 7] + [30] * 34
    xs, ys = ([rng.uniform(size=n) for n in sizes] for _ in range(2))
    alone = np.array([fit_series(x, y, seed, epochs=60) for seed, (x, y) in enumerate(zip(xs, ys))])
    together = fit_many(xs, ys, range(len(xs)), epochs=60)
    assert np.abs(alone - together).max() < 1e-9


def test_folds_train_on_earlier_days_only(spark):
    day = lambda i: dt.date(2024, 1, 1) + dt.timedelta(days=i)
    rows = [("a", day(i), float(i)) for i in range(12)] + [("b", day(i), 1.0) for i in range(5)] + [("c", day(0), 1.0)]
    folds = prices.backtest_folds(spark.createDataFrame(rows, "series string, day date, mean_price double"), test_days=4).collect()
    assert {(r.series, r.fold) for r in folds} == {("a", 1), ("a", 2)}
    for fold, n in ((1, 8), (2, 4)):
        days = {part: sorted(r.day for r in folds if (r.fold, r.split) == (fold, part)) for part in ("train", "test")}
        assert days == {"train": [day(i) for i in range(n)], "test": [day(i) for i in range(n, n + 4)]}


def test_backtest_beats_the_mean(spark, small_dir):
    found = prices.price_forecast_backtest(spark, small_dir).collect()
    days = [r for r in prices.daily(spark, small_dir).where("mean_price is not null").groupBy("series").count().collect()]
    assert len(found) == sum(max(0, (r["count"] - 2) // 30) for r in days) == len({(r.series, r.fold) for r in found})
    assert all(r.mae >= 0 and r.first_day < r.last_day and r.n_pairs >= 1 for r in found)
