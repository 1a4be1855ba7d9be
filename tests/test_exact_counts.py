"""Counts with expected values written out, for missing flags, sorted writes and repeated loads."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.operators import analysis, forecast, insights
from tallyhouse.operators.cleaning import clean_products, clean_sales
from tallyhouse.operators.enrich import enrich_sales
from tallyhouse.plans import pipeline
from tallyhouse.plans.incremental import DailyMergeStore, merge_lines, stored_daily_mart
from tallyhouse.plans.layout import Layout
from tallyhouse.schemas import SALES_RAW
from tallyhouse.sources.tables import read_table, replace_table
from tallyhouse.streaming import jobs as streaming
from tests.fixtures import products_df, sales_df


def lines(spark, file, dates, flag=None):
    rows = [(file, i + 1, d, "SKU0001", "online", "Northport", "card", flag, "0", "500") for i, d in enumerate(dates)]
    return spark.createDataFrame(rows, SALES_RAW)


def test_months_without_known_flags_have_no_returns(spark):
    raw = lines(spark, "web1/sales_20240101.csv", ["2024-01-05"] * 3).unionByName(
        lines(spark, "web1/sales_20230201.csv", ["2023-02-05"] * 2, "1")
    )
    enriched = enrich_sales(clean_sales(raw), clean_products(products_df(spark)))
    monthly = {r.month_label: (r.returns, r.return_rate_pct) for r in analysis.monthly_trend(enriched).collect()}
    assert monthly["Jan 2024"] == (None, None) and monthly["Feb 2023"][0] == 2
    assert {r.sale_year: r.returns for r in insights.annual_kpis(enriched).collect()} == {2023: 2, 2024: 0}
    assert {(r.sale_year, r.returns) for r in insights.sku_annual_ranking(enriched).collect()} == {(2023, 2), (2024, 0)}
    cube = insights.revenue_cube(enriched).filter("grouping_level = 3").collect()
    assert {r.sale_year: r.returns for r in cube} == {2023: 2, 2024: 0}


def test_sorted_writes_count_each_row_once(spark, scratch):
    rows = spark.range(10_000).withColumn("year", F.col("id") % 3)
    assert replace_table(rows, f"{scratch}/t", partition_by=["year"], sort_by=["id"]) == 10_000


def test_merge_takes_files_without_a_date_after_dated_ones(spark, scratch):
    store, products = DailyMergeStore(spark, scratch), products_df(spark)
    for file in ("pos1/sales_20240101.csv", "pos1/export.csv", "pos1/export.csv"):
        merge_lines(spark, lines(spark, file, ["2024-01-05"] * 2, "0"), products, store)
    assert [r.total_transactions for r in stored_daily_mart(store).collect()] == [4]


def test_bronze_ids_are_never_used_again(spark, data_root):
    first = {r[0] for r in jobs.load_bronze(spark, f"{data_root}/sf0.001").select("_row_id").collect()}
    second = {r[0] for r in jobs.load_bronze(spark, f"{data_root}/sf0.001").select("_row_id").collect()}
    assert len(first) == len(second) and max(first) < min(second)


def test_a_failed_load_keeps_its_ids(spark, scratch, monkeypatch):
    layout, raw, products = Layout(scratch), lines(spark, "pos1/sales_20240101.csv", ["2024-01-05"] * 20), products_df(spark)
    with monkeypatch.context() as broken:
        broken.setattr(pipeline, "product_lines", lambda _: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            pipeline.load_bronze(spark, raw, products, layout)
    ids = lambda: {r[0] for r in read_table(spark, layout.bronze("sales_raw")).select("_row_id").collect()}
    failed = ids()
    pipeline.load_bronze(spark, raw, products, layout)
    assert len(failed) == len(ids()) == 20 and not failed & ids()


def test_families_with_unknown_event_flags_only_are_listed(spark):
    rows = [("2024-01-05", "SKU0001", "online", "Northport", "card", "1", None, "500"), ("2024-01-05", "SKU0005", "online", "Northport", "card", "1", "1", "500")]
    enriched = enrich_sales(clean_sales(sales_df(spark, rows)), clean_products(products_df(spark)))
    found = {r.product_family: tuple(r)[1:5] for r in insights.event_comparison(enriched, ["product_family"]).collect()}
    assert found == {"Charger": (0, 0, None, None), "Earbuds": (1, 0, Decimal("0.00"), None)}


def test_growth_splits_into_volume_mix_and_value(spark):
    make = lambda year, channel, n, revenue: [(year, "Mouse", channel, Decimal(revenue))] * n
    rows = make(2023, "Online", 2, 10) + make(2023, "In-Store", 2, 5) + make(2024, "Online", 6, 12) + make(2024, "Unknown", 2, 1) + make(2026, "Online", 1, 9)
    enriched = spark.createDataFrame(rows, "sale_year int, product_family string, channel string, total_revenue decimal(13,2)")
    found = {(r.sale_year, r.channel): tuple(map(int, tuple(r)[3:])) for r in insights.growth_drivers(enriched).collect()}
    assert found == {(2024, "Online"): (52, 20, 20, 12), (2024, "In-Store"): (-10, 10, -20, 0), (2024, "Unknown"): (2, 0, 2, 0)}


def test_backtest_scores_both_forecasts_on_held_back_months(spark):
    month = lambda i: dt.date(2021 + i // 12, 1 + i % 12, 1)
    rows = [(month(i), Decimal(100 + 10 * i)) for i in range(36) if i != 30]  # a straight line, one month without sales
    monthly = spark.createDataFrame(rows, "month_start date, total_revenue decimal(23,2)")
    found = forecast.forecast_backtest(monthly).collect()
    line = {r.month_start: r for r in found if r.model == "straight line"}
    assert sorted(line) == [month(i) for i in range(24, 36)] and len(found) == 24
    assert all(abs(r.forecast_revenue - (100 + 10 * i)) < 1e-6 for i, r in enumerate((line[m] for m in sorted(line)), 24))
    assert line[month(30)].actual_revenue == 0 and line[month(30)].error_pct is None
    assert abs(line[month(35)].mean_abs_error_pct) < 1e-6
    assert {r.model for r in forecast.forecast_backtest(monthly.filter("month_start >= '2023-12-01'")).collect()} == set()


def test_stream_keeps_the_late_first_delivery_of_an_old_file(spark, scratch):
    old = lines(spark, "pos1/sales_20250301.csv", ["2025-03-01"] * 12)
    for batch in (lines(spark, "pos1/sales_20250601.csv", ["2025-06-01"] * 5), old, old):
        batch.write.mode("append").parquet(f"{scratch}/landing")
        stream = streaming.sales_stream(spark, f"{scratch}/landing")
        streaming.start_bronze_ingest(stream, f"{scratch}/bronze", f"{scratch}/checkpoint").awaitTermination()
    assert streaming.read_stream_bronze(spark, f"{scratch}/bronze").count() == 17
