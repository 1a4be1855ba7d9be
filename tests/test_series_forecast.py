"""Per-series trends on sales with known revenue."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from tallyhouse import jobs
from tallyhouse.operators.forecast import forecast_series


def test_missing_months_count_as_zero(spark):
    rows = [("A", None, 1, "10.00"), ("A", None, 3, "40.00"), ("B", "Audio", 2, "6.00"), ("B", "Audio", 2, None)]
    sales = spark.createDataFrame(
        [(c, f, dt.date(2024, m, 1), v and Decimal(v)) for c, f, m, v in rows],
        "city string, product_family string, month_start date, total_revenue decimal(13,2)",
    )
    found = forecast_series(sales, ("city", "product_family"), horizon=10).collect()
    got = {(r.city, r.month_start): (r.forecast_revenue, r.prior_year_revenue) for r in found}
    assert len(found) == 20
    # A has 10, 0, 40: mean 50/3, slope 15; B has 0, 6, 0: mean 2, slope 0.
    assert got["A", dt.date(2024, 4, 1)] == (pytest.approx(50 / 3 + 30), 0)
    assert got["A", dt.date(2025, 1, 1)] == (pytest.approx(50 / 3 + 165), 10)
    assert got["B", dt.date(2024, 4, 1)] == (pytest.approx(2), 0)
    assert forecast_series(sales.filter("city = 'B'"), ("city",)).count() == 0


def test_series_add_up_to_the_whole(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    whole = {r.month_start: r.forecast_revenue for r in jobs.forecast_revenue(spark, folder).collect()}
    parts = jobs.city_family_forecast(spark, folder).groupBy("month_start").sum("forecast_revenue").collect()
    assert {r[0]: r[1] for r in parts} == pytest.approx(whole, rel=1e-9)
