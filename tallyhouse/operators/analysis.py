"""Analyst queries over enriched sales and over the gold marts.

Every query aggregates first; share-of-total and within-group windows then
run on the aggregated rows only (a handful of channels, months or cities),
never on the fact itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import count_true, pct, safe_mean


def _known_rate(returns: str, known: str):
    """Return rate among rows whose return flag is known."""
    return pct(returns, known)


def channel_distribution(enriched: DataFrame) -> DataFrame:
    """Share of sales and revenue per channel, largest first."""
    agg = enriched.groupBy("channel").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("sku_price").alias("_price_sum"),
        F.count("sku_price").alias("_price_rows"),
    )
    everything = Window.partitionBy()
    return agg.select(
        "channel",
        "transactions",
        pct("transactions", F.sum("transactions").over(everything)).alias("pct_of_total"),
        "total_revenue",
        safe_mean("_price_sum", "_price_rows", 0, 10).alias("avg_price_pkr"),
    ).orderBy(F.desc("transactions"))


def monthly_trend(enriched: DataFrame) -> DataFrame:
    """Monthly sales, revenue and return rate (among known flags), by month; no returns are known if no flag is."""
    agg = enriched.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("total_revenue").alias("total_revenue"),
        count_true("is_returned").alias("returns"),
        F.count("is_returned").alias("_known"),
    )
    return agg.select(
        "month_start",
        F.year("month_start").alias("sale_year"),
        F.date_format("month_start", "MMM yyyy").alias("month_label"),
        "transactions",
        "total_revenue",
        "returns",
        _known_rate("returns", "_known").alias("return_rate_pct"),
    ).orderBy("month_start")


def _return_measures(enriched: DataFrame, keys: list[str]) -> DataFrame:
    return enriched.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_units"),
        count_true("is_returned").alias("returned_units"),
        F.sum("refund_amount").alias("total_refund_value"),
        F.sum("gross_revenue").alias("gross_revenue"),
    )


def returns_by_family_tier(enriched: DataFrame) -> DataFrame:
    """Return volume, rate and refund value per product family and price tier."""
    agg = _return_measures(enriched, ["product_family", "price_tier"])
    return agg.select(
        "product_family",
        "price_tier",
        "total_units",
        "returned_units",
        pct("returned_units", "total_units").alias("return_rate_pct"),
        "total_refund_value",
    ).orderBy(F.desc_nulls_last("return_rate_pct"))


def net_negative_segments(enriched: DataFrame) -> DataFrame:
    """Family and city segments whose refunds reach or exceed gross revenue."""
    agg = _return_measures(enriched, ["product_family", "city"])
    return (
        agg.filter(F.col("total_refund_value") >= F.col("gross_revenue"))
        .select(
            "product_family",
            "city",
            "total_units",
            "returned_units",
            pct("returned_units", "total_units").alias("return_rate_pct"),
            "total_refund_value",
            "gross_revenue",
        )
        .orderBy(F.desc_nulls_last("return_rate_pct"))
    )


def event_impact(enriched: DataFrame) -> DataFrame:
    """Event days against other days: sales, revenue, revenue per sale, return rate."""
    agg = enriched.groupBy("is_event_day").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("total_revenue").alias("total_revenue"),
        F.count("total_revenue").alias("_revenue_rows"),
        count_true("is_returned").alias("_returns"),
        F.count("is_returned").alias("_known"),
    )
    return agg.select(
        "is_event_day",
        "transactions",
        "total_revenue",
        safe_mean("total_revenue", "_revenue_rows", 2, 13).alias("avg_revenue_per_txn"),
        _known_rate("_returns", "_known").alias("return_rate_pct"),
    )


def city_ranking(enriched: DataFrame) -> DataFrame:
    """Cities by revenue, with basket value, return rate and most used payment.

    The most used payment method is the statistical mode; ties go to the
    smallest label.
    """
    agg = enriched.groupBy("city").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("sku_price").alias("_price_sum"),
        F.count("sku_price").alias("_price_rows"),
        count_true("is_returned").alias("_returns"),
        F.count("is_returned").alias("_known"),
        F.mode("payment_method", deterministic=True).alias("top_payment_method"),
    )
    return agg.select(
        "city",
        "transactions",
        "total_revenue",
        safe_mean("_price_sum", "_price_rows", 2, 10).alias("avg_basket_value_pkr"),
        _known_rate("_returns", "_known").alias("return_rate_pct"),
        "top_payment_method",
    ).orderBy(F.desc_nulls_last("total_revenue"))


def event_return_crosstab(enriched: DataFrame) -> DataFrame:
    """Observed (event flag, return flag) pairs with their share in the event group."""
    agg = enriched.groupBy("is_event_day", "is_returned").agg(F.count(F.lit(1)).alias("count"))
    group = Window.partitionBy("is_event_day")
    return agg.select(
        "is_event_day",
        "is_returned",
        "count",
        pct("count", F.sum("count").over(group)).alias("pct_within_event_group"),
    ).orderBy(F.asc_nulls_first("is_event_day"), F.asc_nulls_first("is_returned"))


def payment_by_city(enriched: DataFrame) -> DataFrame:
    """Sales per payment method for each city; ``Other`` is not counted."""
    pm = F.col("payment_method")
    return (
        enriched.groupBy("city")
        .agg(
            F.count_if(pm == "Cash").alias("cash_txns"),
            F.count_if(pm == "Card").alias("card_txns"),
            F.count_if(pm == "COD").alias("cod_txns"),
            F.count_if(pm == "Bank Transfer").alias("bt_txns"),
        )
        .orderBy("city")
    )


# --- queries over the marts -------------------------------------------------

DAILY_ADDITIVE = [
    "total_transactions",
    "total_units",
    "total_revenue",
    "gross_revenue",
    "total_delivery_income",
    "total_returns",
    "total_refunds",
    "event_day_txns",
]


def _same_type_sum(df: DataFrame, c: str):
    """Sum that keeps the column's own type (decimal(23,2) stays decimal(23,2))."""
    return F.sum(c).cast(df.schema[c].dataType).alias(c)


def _roll_up_daily(daily: DataFrame, keys: list[str]) -> DataFrame:
    return daily.groupBy(*keys).agg(
        *[_same_type_sum(daily, c) for c in DAILY_ADDITIVE],
        F.avg(F.col("return_rate_pct").cast("double")).alias("avg_return_rate_pct"),
        F.avg(F.col("avg_order_value").cast("double")).alias("avg_order_value"),
    )


def annual_channel_summary(daily: DataFrame) -> DataFrame:
    """The daily mart rolled up to year and channel; the two rates are plain
    unweighted means of the daily values."""
    return _roll_up_daily(daily, ["sale_year", "channel"]).orderBy("sale_year", "channel")


def monthly_channel_summary(daily: DataFrame) -> DataFrame:
    """The daily mart rolled up to year, month and channel."""
    return _roll_up_daily(daily, ["sale_year", "sale_month", "channel"]).orderBy(
        "sale_year", "sale_month", "channel"
    )


RANKED_SKU_COLUMNS = [
    "sale_year",
    "sku",
    "sku_name",
    "product_family",
    "price_tier",
    "total_revenue",
    "return_rate_pct",
    "revenue_rank_in_year",
]


def top_skus(sku_mart: DataFrame, k: int = 5) -> DataFrame:
    """Product-quarters ranked k or better in their year, ties included."""
    return (
        sku_mart.filter(F.col("revenue_rank_in_year") <= k)
        .select(*RANKED_SKU_COLUMNS)
        .orderBy("sale_year", "revenue_rank_in_year")
    )


def bottom_skus(sku_mart: DataFrame, k: int = 5) -> DataFrame:
    """Product-quarters whose rank is within k of their year's largest rank."""
    worst = F.max("revenue_rank_in_year").over(Window.partitionBy("sale_year"))
    return (
        sku_mart.withColumn("_worst", worst)
        .filter(F.col("revenue_rank_in_year") > F.col("_worst") - k)
        .select(*RANKED_SKU_COLUMNS)
        .orderBy("sale_year", F.desc("revenue_rank_in_year"))
    )


def city_leaderboard(city_mart: DataFrame) -> DataFrame:
    """The city mart as a yearly leaderboard, one row per quarter (and tied product)."""
    return city_mart.select(
        "sale_year",
        "city",
        "total_revenue",
        "avg_basket_pkr",
        "return_rate_pct",
        "online_pct",
        "cash_pct",
        "cod_pct",
        "bank_transfer_pct",
        "most_popular_sku",
        "revenue_rank",
    ).orderBy("sale_year", "revenue_rank")


def event_uplift(event_mart: DataFrame) -> DataFrame:
    """Per event flag: unweighted mean daily volume and return rate, totals."""
    agg = event_mart.groupBy("is_event_day").agg(
        F.sum("avg_daily_txns").alias("_txn_sum"),
        F.count("avg_daily_txns").alias("_txn_rows"),
        F.sum("return_rate_pct").alias("_rate_sum"),
        F.count("return_rate_pct").alias("_rate_rows"),
        F.sum("transactions").alias("total_transactions"),
        F.sum("total_revenue").cast("decimal(23,2)").alias("total_revenue"),
    )
    return agg.select(
        "is_event_day",
        safe_mean("_txn_sum", "_txn_rows", 2, 12).alias("avg_txns_per_day"),
        safe_mean("_rate_sum", "_rate_rows", 2, 5).alias("avg_return_rate_pct"),
        "total_transactions",
        "total_revenue",
    )


def family_return_uplift(event_mart: DataFrame) -> DataFrame:
    """Largest event-day and other-day return rate per family, and their gap."""
    flag = F.col("is_event_day")
    agg = event_mart.groupBy("product_family").agg(
        F.max(F.when(flag, F.col("return_rate_pct"))).alias("return_rate_event_day"),
        F.max(F.when(~flag, F.col("return_rate_pct"))).alias("return_rate_non_event"),
    )
    return agg.withColumn(
        "return_rate_uplift",
        (F.col("return_rate_event_day") - F.col("return_rate_non_event")).cast("decimal(6,2)"),
    ).orderBy(F.desc_nulls_last("return_rate_uplift"))
