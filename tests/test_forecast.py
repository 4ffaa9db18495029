"""The NumPy forecaster and its Spark jobs."""

import datetime as dt

import numpy as np
import pytest
from tickertone.plans import forecast as FJ


def _learnable(n=200, steps=30, seed=0):
    rng = np.random.default_rng(seed)
    series = 0.5 + 0.4 * np.sin(np.arange(n + steps) / 6.0) + 0.02 * rng.standard_normal(n + steps)
    x = np.stack([np.stack([np.zeros(steps), series[i:i + steps]], axis=1) for i in range(n)])
    return x, series[steps:steps + n]


def _facts(spark, tickers=("A", "B"), n=60):
    rows = []
    for k, t in enumerate(tickers):
        for i in range(n):
            rows.append((t, dt.date(2024, 1, 1) + dt.timedelta(days=i), float(10.0 + k + np.sin(i / 5.0)),
                         float(np.cos(i / 7.0))))
    return spark.createDataFrame(rows, "ticker string, day date, close double, sentiment_index double")


def test_training_bounds_use_training_rows_only(spark):
    facts = _facts(spark, ("A",), 40)  # 10 windows: 8 train, rows 0..37 used
    b = FJ.training_bounds(facts).first()
    closes = [r.close for r in facts.orderBy("day").collect()]
    assert b.close_max == pytest.approx(max(closes[:38])) and b.close_min == pytest.approx(min(closes[:38]))
