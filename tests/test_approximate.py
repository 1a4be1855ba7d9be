"""Queries without an exact reference: checked against brute force."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.operators.forecast import make_series_smoother


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approximate_profile_is_close(spark, data_dir):
    exact = jobs.profile_raw(spark, data_dir).first().asDict()
    approx = jobs.approx_profile_raw(spark, data_dir).first().asDict()
    for k, v in exact.items():
        if k.startswith("unique_"):
            assert abs(approx[k] - v) <= 0.05 * v
        else:
            assert approx[k] == v


def test_daily_quantiles_within_rank_tolerance(spark, data_dir):
    got = {r.city: r for r in jobs.daily_transaction_quantiles(spark, data_dir).collect()}
    daily = (
        jobs.enrich_sales(spark, data_dir).groupBy("city", "sale_date").count().toPandas()
    )
    for city, counts in daily.groupby("city")["count"]:
        values = np.sort(counts.to_numpy())
        days = len(values)
        tol = max(1, math.ceil(0.01 * days))
        r = got[city]
        assert r.days == days
        for q, v in ((0.5, r.p50_daily_txns), (0.9, r.p90_daily_txns)):
            target = math.ceil(q * days)
            positions = np.nonzero(values == v)[0] + 1
            assert len(positions) and min(abs(positions - target)) <= tol


def test_linear_forecast_matches_least_squares(spark, data_dir):
    monthly = (
        jobs.enrich_sales(spark, data_dir).groupBy("month_start").agg(F.sum("total_revenue").alias("r"))
        .toPandas().sort_values("month_start")
    )
    months = pd.to_datetime(monthly["month_start"])
    t = (months.dt.year - months.dt.year.iloc[0]) * 12 + months.dt.month - months.dt.month.iloc[0]
    slope, intercept = np.polyfit(t.to_numpy(float), monthly["r"].astype(float).to_numpy(), 1)
    got = jobs.forecast_revenue(spark, data_dir).orderBy("month_start").toPandas()
    assert len(got) == 12
    last = int(t.iloc[-1])
    expected = intercept + slope * np.arange(last + 1, last + 13)
    assert np.allclose(got["forecast_revenue"].to_numpy(), expected, rtol=1e-6)


def test_seasonal_smoothing_recovers_a_seasonal_trend():
    months = pd.date_range("2021-01-01", periods=48, freq="MS")
    t = np.arange(60)
    series = 1000 + 15 * t + 120 * np.sin(2 * np.pi * t / 12)
    out = make_series_smoother()(months[:36], pd.Series(series[:36]))
    assert list(pd.to_datetime(out["month_start"])) == list(months[36:48])
    error = np.abs(out["forecast_revenue"].to_numpy() - series[36:48]) / series[36:48]
    assert error.max() < 0.05


def test_smoothed_forecast_job_gives_next_year(spark, data_dir):
    got = jobs.smoothed_revenue_forecast(spark, data_dir).orderBy("month_start").collect()
    assert len(got) == 12
    assert all(math.isfinite(r.forecast_revenue) for r in got)
