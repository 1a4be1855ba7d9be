"""Cleaning, enrichment, marts and analyses on a hand-built set of sales."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import analysis, marts, quality
from tallyhouse.operators.cleaning import clean_products, clean_sales, rejected_sales
from tallyhouse.operators.enrich import enrich_sales
from tallyhouse.sources.landing import landed_lines
from tests.fixtures import products_df, sales_df

D = dt.date


@pytest.fixture(scope="module")
def enriched(spark):
    return enrich_sales(clean_sales(sales_df(spark)), clean_products(products_df(spark))).cache()


def test_products_family_and_tier(spark):
    rows = {r.sku: r for r in clean_products(products_df(spark)).collect()}
    assert (rows["SKU0001"].product_family, rows["SKU0001"].price_tier) == ("Charger", "Budget")
    assert (rows["SKU0005"].product_family, rows["SKU0005"].price_tier) == ("Earbuds", "Mid-Range")
    assert (rows["SKU0012"].product_family, rows["SKU0012"].price_tier) == ("Smartwatch", "Premium")
    assert (rows["SKU0021"].product_family, rows["SKU0021"].price_tier) == ("Unknown", "Mid-Range")
    assert (rows["SKU0022"].product_family, rows["SKU0022"].price_tier) == ("Unknown", "Premium")
    assert (rows["SKU0023"].sku_price, rows["SKU0023"].price_tier) == (None, "Premium")
    assert rows["SKU0012"].sku_price == Decimal("12999.00")


def test_cleaned_rows(enriched):
    got = {
        r.line_no: (
            r.week_start, r.day_of_week, r.channel, r.city, r.payment_method,
            r.gross_revenue, r.total_revenue, r.refund_amount,
        )
        for r in enriched.collect()
    }
    n = None
    expected = {
        1: (D(2023, 1, 2), 1, "Online", "Halvoy", "Card", 2499, 2999, 0),
        2: (D(2023, 1, 2), 2, "In-Store", "Halvoy", "Cash", 2499, 2499, 0),
        3: (D(2023, 1, 2), 2, "Online", "Halvoy", "COD", 0, 0, 4999),
        4: (D(2023, 4, 3), 7, "In-Store", "Halvoy", "COD", 4999, 5499, 0),
        5: (D(2023, 4, 10), 2, "Online", "Unknown", "Other", 12999, 12999, 0),
        6: (D(2023, 4, 10), 2, "Online", "Unknown", "Other", 12999, 12999, 0),
        7: (D(2023, 4, 10), 3, "In-Store", "Mirrowen", "COD", 0, 0, 12999),
        8: (D(2024, 1, 1), 1, "Online", "Mirrowen", "Bank Transfer", n, n, 0),
        9: (D(2024, 2, 26), 5, "Unknown", "Mirrowen", "Other", 0, 0, n),
        10: (D(2024, 2, 26), 5, "Online", "Mirrowen", "Card", 2499, n, 0),
    }
    assert got == expected


def test_totals(enriched):
    t = enriched.agg(
        F.count(F.lit(1)), F.sum("gross_revenue"), F.sum("total_revenue"),
        F.sum("refund_amount"), F.sum("delivery_charges"),
    ).first()
    assert tuple(t) == (10, 38494, 36995, 17998, 2000)


def test_rejected_lines(spark):
    rows = sorted((r.line_no, r.reason) for r in rejected_sales(sales_df(spark)).collect())
    assert rows == [(11, "bad date"), (12, "no sku")]


def test_anomaly_reasons(spark):
    got = {r.line_no: r.anomaly_reason for r in quality.anomalies(clean_sales(sales_df(spark))).collect()}
    assert got == {
        4: "In-store order has non-zero delivery charge",
        5: "Online order has unexpected delivery charge",
        6: "Online order has unexpected delivery charge",
        7: "COD payment used for in-store transaction",
    }


def test_profile(spark):
    p = quality.profile_raw(landed_lines(sales_df(spark))).first()
    assert tuple(p) == (12, 9, 4, 2, 0, 1, 2, 2, "2023-01-01", "2024-02-29")


def test_mart_sizes(enriched):
    assert marts.daily_sales(enriched).count() == 9
    assert marts.sku_performance(enriched).count() == 7
    assert marts.city_performance(enriched).count() == 11
    assert marts.city_performance(enriched, ties="first").count() == 6
    assert marts.event_return_analysis(enriched).count() == 9


def test_product_ranks_in_2023(enriched):
    rows = (
        marts.sku_performance(enriched)
        .filter("sale_year = 2023")
        .orderBy("revenue_rank_in_year")
        .collect()
    )
    got = [(r.sku, r.quarter_label, r.total_revenue, r.revenue_rank_in_year) for r in rows]
    assert got == [
        ("SKU0012", "Q2 2023", 25998, 1),
        ("SKU0005", "Q2 2023", 5499, 2),
        ("SKU0001", "Q1 2023", 5498, 3),
        ("SKU0005", "Q1 2023", 0, 4),
        ("SKU9999", "Q4 2023", None, 5),
    ]


def test_city_ranks_with_ties(enriched):
    city = marts.city_performance(enriched)
    ranks_2023 = sorted(r.revenue_rank for r in city.filter("sale_year = 2023").collect())
    assert ranks_2023 == [1, 2, 2, 4, 4, 6, 6, 8, 8]
    assert [r.revenue_rank for r in city.filter("sale_year = 2024").collect()] == [1, 1]
    mirrowen_2024 = city.filter("sale_year = 2024").first()
    assert mirrowen_2024.return_rate_pct == Decimal("50.00")


def test_net_negative_segments(enriched):
    got = sorted(
        ((r.city, r.product_family) for r in analysis.net_negative_segments(enriched).collect()),
        key=str,
    )
    assert got == sorted([("Halvoy", "Earbuds"), ("Mirrowen", "Smartwatch"), ("Mirrowen", None)], key=str)


def test_known_flag_rate(enriched):
    feb = analysis.monthly_trend(enriched).filter(F.col("month_start") == "2024-02-01").first()
    assert feb.return_rate_pct == Decimal("100.00")
    assert feb.month_label == "Feb 2024"


def test_flag_charge_and_date_forms(spark):
    rows = [
        ("20230413", "SKU0001 ", "online ", "Mirrowen ", "CARD", "true", "", ""),
        ("04/13/2023", "SKU0001", "Online", "Mirrowen", "card", "false", "1", "500"),
        ("", "SKU0001", "online", "Mirrowen", "card", "0", "0", "500"),
    ]
    got = clean_sales(sales_df(spark, rows)).orderBy("line_no").collect()
    assert [r.sale_date for r in got] == [D(2023, 4, 13), D(2023, 4, 13)]
    first = got[0]
    assert (first.sku, first.channel, first.city, first.payment_method) == (
        "SKU0001", "Online", "Mirrowen", "Card",
    )
    assert (first.is_returned, first.is_event_day, first.delivery_charges) == (True, False, 0)


@pytest.mark.parametrize(
    "bad", [("2", "0", "0"), ("0", "yes", "0"), ("0", "0", "abc")],
)
def test_unparseable_values_fail(spark, bad):
    row = ("2023-04-13", "SKU0001", "online", "Mirrowen", "card", *bad)
    with pytest.raises(Exception):
        clean_sales(sales_df(spark, [row])).collect()


def test_unparseable_price_fails(spark):
    with pytest.raises(Exception):
        clean_products(products_df(spark, [("SKU0001", "X", "12,4a9")])).collect()


def test_duplicate_product_key_doubles_sales(spark):
    products = products_df(spark, [("SKU0001", "A", "100"), ("sku0001 ", "A", "100")])
    rows = [("2023-04-13", "SKU0001", "online", "Mirrowen", "card", "0", "0", "500")]
    out = enrich_sales(clean_sales(sales_df(spark, rows)), clean_products(products))
    assert out.count() == 2


def test_redelivered_lines_count_once(spark):
    once = sales_df(spark)
    twice = once.unionByName(once)
    assert clean_sales(twice).count() == clean_sales(once).count() == 10


def test_empty_input(spark):
    empty = sales_df(spark, [])
    enriched = enrich_sales(clean_sales(empty), clean_products(products_df(spark)))
    assert marts.daily_sales(enriched).count() == 0
    assert quality.anomaly_summary(clean_sales(empty)).count() == 0


def test_top_product_join_matches_the_city_mart(enriched):
    one_per_quarter = marts.city_performance(enriched, ties="first").drop(
        "most_popular_sku", "revenue_rank"
    )
    joined = marts.attach_top_product(one_per_quarter, marts.city_top_products(enriched))
    keys = ["city", "sale_year", "quarter_label", "most_popular_sku"]
    got = sorted((tuple(r) for r in joined.select(*keys).collect()), key=str)
    want = sorted((tuple(r) for r in marts.city_performance(enriched).select(*keys).collect()), key=str)
    assert got == want
