"""Gold marts built from enriched sales.

Each mart aggregates the fact once at its grain (a partial aggregate on
every task, one shuffle of partial results, a final aggregate), and only
then ranks or joins, so windows and joins touch aggregated rows only.
Columns derived from a grouping key (year, quarter label, day type) are
computed after the aggregation to keep the shuffled rows narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import week_start
from tallyhouse.functions.measures import count_true, pct, safe_mean

DAILY_SALES_COLUMNS = [
    "sale_date",
    "sale_year",
    "sale_month",
    "quarter_label",
    "week_start",
    "day_type",
    "channel",
    "total_transactions",
    "total_units",
    "total_revenue",
    "gross_revenue",
    "total_delivery_income",
    "total_returns",
    "total_refunds",
    "return_rate_pct",
    "event_day_txns",
    "avg_order_value",
]


DAILY_KEYS = ["sale_date", "channel"]

# Additive parts of the daily mart: partial results can be summed.
DAILY_ADDITIVE = [
    "total_transactions",
    "total_units",
    "total_revenue",
    "gross_revenue",
    "total_delivery_income",
    "total_returns",
    "total_refunds",
    "event_day_txns",
    "revenue_rows",
]


def daily_partials(enriched: DataFrame) -> DataFrame:
    """Additive daily measures per sale date and channel.

    Partials of disjoint sets of sales add up (``merge_daily_partials``) to
    the partials of their union, which is what incremental and streaming
    maintenance of the daily mart rely on.
    """
    return enriched.groupBy(*DAILY_KEYS).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("units_sold").cast("long").alias("total_units"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("gross_revenue").alias("gross_revenue"),
        F.sum("delivery_charges").cast("long").alias("total_delivery_income"),
        count_true("is_returned").alias("total_returns"),
        F.sum("refund_amount").alias("total_refunds"),
        F.count_if(F.col("is_event_day")).alias("event_day_txns"),
        F.count("total_revenue").alias("revenue_rows"),
    )


def merge_partials(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Adds partial rows up per key; a sum stays NULL only if all its parts are.

    Every column besides ``keys`` is a sum or, if binary, a bitmap.
    """
    merged = []
    for field in partials.drop(*keys).schema.fields:
        add = F.bitmap_or_agg if field.dataType.typeName() == "binary" else F.sum
        merged.append(add(field.name).cast(field.dataType).alias(field.name))
    return partials.groupBy(*keys).agg(*merged)


def merge_daily_partials(partials: DataFrame) -> DataFrame:
    """The daily partials of all sales whose partials are given."""
    return merge_partials(partials.select(*DAILY_KEYS, *DAILY_ADDITIVE), DAILY_KEYS)


def finish_daily(partials: DataFrame) -> DataFrame:
    """Daily mart rows from additive partials: calendar columns, rate and mean."""
    d = F.col("sale_date")
    return partials.withColumns(
        {
            "sale_year": F.year(d),
            "sale_month": F.month(d),
            "quarter_label": F.concat(
                F.lit("Q"), F.quarter(d).cast("string"), F.lit(" "), F.year(d).cast("string")
            ),
            "week_start": week_start(d),
            "day_type": F.when(F.dayofweek(d).isin(1, 7), F.lit("Weekend")).otherwise(
                F.lit("Weekday")
            ),
            "return_rate_pct": pct("total_returns", "total_transactions"),
            "avg_order_value": safe_mean("total_revenue", "revenue_rows", 2, 13),
        }
    ).select(*DAILY_SALES_COLUMNS)


def daily_sales(enriched: DataFrame) -> DataFrame:
    """Daily mart: sales, revenue, delivery income, refunds and return rate
    per sale date and channel.

    Delivery income counts every row, returned ones included; the return
    rate divides by all rows; the order value averages non-NULL revenue.
    """
    return finish_daily(daily_partials(enriched))


SKU_KEYS = ["sku", "sku_name", "product_family", "price_tier", "sku_price"]


def sku_partials(enriched: DataFrame) -> DataFrame:
    """Additive measures per product line and quarter."""
    return enriched.groupBy(*SKU_KEYS, "quarter_start").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("total_revenue").alias("total_revenue"),
        count_true("is_returned").alias("returns"),
        F.sum("refund_amount").alias("total_refund_cost"),
        F.count_if(F.col("channel") == "Online").alias("online_units"),
        F.count_if(F.col("channel") == "In-Store").alias("instore_units"),
        F.count_if(F.col("is_event_day")).alias("event_day_units"),
        F.count_if(~F.col("is_event_day")).alias("non_event_units"),
    )


def finish_skus(partials: DataFrame) -> DataFrame:
    """Product mart rows, with their rank in the year, from additive partials."""
    q = F.col("quarter_start")
    out = partials.withColumns(
        {
            "sale_year": F.year(q),
            "quarter_label": F.concat(
                F.lit("Q"), F.quarter(q).cast("string"), F.lit(" "), F.year(q).cast("string")
            ),
            "return_rate_pct": pct("returns", "total_transactions"),
        }
    )
    by_year = Window.partitionBy("sale_year").orderBy(F.desc_nulls_last("total_revenue"))
    return out.withColumn("revenue_rank_in_year", F.rank().over(by_year)).select(
        *SKU_KEYS,
        "sale_year",
        "quarter_label",
        "total_transactions",
        "total_revenue",
        "returns",
        "return_rate_pct",
        "total_refund_cost",
        "online_units",
        "instore_units",
        "event_day_units",
        "non_event_units",
        "revenue_rank_in_year",
    )


def sku_performance(enriched: DataFrame) -> DataFrame:
    """Product mart: per product line and quarter, ranked by revenue in its year.

    The rank compares quarterly rows within a year, so one product can hold
    several of a year's top places; NULL revenue ranks last.
    """
    return finish_skus(sku_partials(enriched))


def city_top_products(enriched: DataFrame) -> DataFrame:
    """Product names ranked by number of sales within each city and year.

    Returned sales count; an unmatched code's NULL name is a name of its own.
    """
    counts = enriched.groupBy("city", "sale_year", "sku_name").agg(
        F.count(F.lit(1)).alias("sales")
    )
    return _rank_products(counts)


CITY_COLUMNS = [
    "city",
    "sale_year",
    "quarter_label",
    "transactions",
    "total_revenue",
    "avg_basket_pkr",
    "return_rate_pct",
    "online_pct",
    "cash_pct",
    "cod_pct",
    "bank_transfer_pct",
    "most_popular_sku",
    "revenue_rank",
]


_CITY_ADDITIVE = ["transactions", "total_revenue", "_price_sum", "_price_rows", "_returns",
                  "_online", "_cash", "_cod", "_bt"]


CITY_KEYS = ["city", "quarter_start", "sku_name"]


def city_partials(enriched: DataFrame) -> DataFrame:
    """One pass over the sales: additive city measures per quarter and product name.

    Both the quarterly city rows and the yearly product ranking are sums of
    these rows, so the fact is scanned and shuffled once for the whole mart.
    """
    return enriched.groupBy(*CITY_KEYS).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("sku_price").alias("_price_sum"),
        F.count("sku_price").alias("_price_rows"),
        count_true("is_returned").alias("_returns"),
        F.count_if(F.col("channel") == "Online").alias("_online"),
        F.count_if(F.col("payment_method") == "Cash").alias("_cash"),
        F.count_if(F.col("payment_method") == "COD").alias("_cod"),
        F.count_if(F.col("payment_method") == "Bank Transfer").alias("_bt"),
    )


def attach_top_product(city_rows: DataFrame, ranked_products: DataFrame) -> DataFrame:
    """Repeats each city row once per product ranked first in its city and year.

    A left join on (city, sale_year) with the first-ranked products only; ties
    multiply rows, and a row whose city and year have no ranked product keeps
    a NULL ``most_popular_sku``. ``city_performance`` gets the same result in
    a single pass by marking top products with windows.
    """
    top = ranked_products.filter(F.col("sku_rank") == 1).select(
        "city", "sale_year", F.col("sku_name").alias("most_popular_sku")
    )
    return city_rows.join(top, on=["city", "sale_year"], how="left")


def _rank_products(counts: DataFrame) -> DataFrame:
    w = Window.partitionBy("city", "sale_year").orderBy(F.desc("sales"))
    return counts.withColumn("sku_rank", F.rank().over(w))


def city_performance(enriched: DataFrame, ties: str = "all") -> DataFrame:
    """City mart: quarterly sales, basket, return rate, channel and payment
    shares, the year's most popular product and a revenue rank in the year.

    ``ties="all"`` repeats a quarter once per product tied for first in its
    city and year, and ranks after that repetition. ``ties="first"`` keeps
    one row per quarter with the smallest tied name (NULL only when it is
    the sole top name), so revenue sums to the enriched total.

    The sales are aggregated once, to city x quarter x product. Windows over
    those rows mark the year's top product names and carry them to every
    row of the city and year; one more aggregation gives the quarterly rows.
    The plan is a single branch, so the fact is scanned and shuffled once.
    """
    return finish_cities(city_partials(enriched), ties)


def finish_cities(partials: DataFrame, ties: str = "all") -> DataFrame:
    """City mart rows from additive partials; see ``city_performance``."""
    if ties not in ("all", "first"):
        raise ValueError(f"ties must be 'all' or 'first', not {ties!r}")
    fine = partials.withColumn("sale_year", F.year("quarter_start"))
    city_year = Window.partitionBy("city", "sale_year")
    product_year = Window.partitionBy("city", "sale_year", "sku_name")
    marked = fine.withColumn("_year_sales", F.sum("transactions").over(product_year))
    top_name = F.when(
        F.col("_year_sales") == F.max("_year_sales").over(city_year),
        F.struct(F.col("sku_name").alias("name")),
    )
    marked = marked.withColumn("_tops", F.collect_set(top_name).over(city_year))
    types = {f.name: f.dataType for f in fine.schema.fields}
    quarters = marked.groupBy("city", "sale_year", "quarter_start").agg(
        *[F.sum(c).cast(types[c]).alias(c) for c in _CITY_ADDITIVE],
        F.first("_tops").alias("_tops"),
    )
    if ties == "all":
        quarters = quarters.withColumn("_top", F.explode("_tops")).withColumn(
            "most_popular_sku", F.col("_top")["name"]
        )
    else:
        names = F.transform("_tops", lambda t: t["name"])
        quarters = quarters.withColumn("most_popular_sku", F.array_min(names))
    q = F.col("quarter_start")
    rows = quarters.select(
        "city",
        "sale_year",
        F.concat(
            F.lit("Q"), F.quarter(q).cast("string"), F.lit(" "), F.year(q).cast("string")
        ).alias("quarter_label"),
        "transactions",
        "total_revenue",
        safe_mean("_price_sum", "_price_rows", 0, 10).alias("avg_basket_pkr"),
        pct("_returns", "transactions").alias("return_rate_pct"),
        pct("_online", "transactions").alias("online_pct"),
        pct("_cash", "transactions").alias("cash_pct"),
        pct("_cod", "transactions").alias("cod_pct"),
        pct("_bt", "transactions").alias("bank_transfer_pct"),
        "most_popular_sku",
    )
    w = Window.partitionBy("sale_year").orderBy(F.desc_nulls_last("total_revenue"))
    return rows.withColumn("revenue_rank", F.rank().over(w)).select(*CITY_COLUMNS)


EVENT_KEYS = ["is_event_day", "product_family", "channel", "city"]


def _event_days(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy(*EVENT_KEYS, "sale_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("total_revenue").alias("total_revenue"),
        F.count("total_revenue").alias("revenue_rows"),
        count_true("is_returned").alias("returned"),
    )


def _event_rows(groups: DataFrame) -> DataFrame:
    """Event mart rows from summed groups with their number of ``days``."""
    return groups.select(
        *EVENT_KEYS,
        "transactions",
        F.col("total_revenue").cast("decimal(23,2)").alias("total_revenue"),
        "returned",
        pct("returned", "transactions").alias("return_rate_pct"),
        safe_mean("total_revenue", "revenue_rows", 2, 13).alias("avg_order_value"),
        safe_mean("transactions", "days", 2, 12).alias("avg_daily_txns"),
    )


def event_return_analysis(enriched: DataFrame) -> DataFrame:
    """Event mart over all years: per event flag, family, channel and city.

    Daily volume is rows divided by the distinct dates on which that group
    sold. It is computed in two exact steps (per group and date, then per
    group) instead of a distinct count, which keeps every step a plain
    partial-then-final aggregate.
    """
    sums = [F.sum(c).alias(c) for c in ("transactions", "total_revenue", "revenue_rows", "returned")]
    return _event_rows(_event_days(enriched).groupBy(*EVENT_KEYS).agg(*sums, F.count(F.lit(1)).alias("days")))


EVENT_PARTIAL_KEYS = [*EVENT_KEYS, "era"]


def event_partials(enriched: DataFrame) -> DataFrame:
    """Event measures that can be added up, with the days on which each group sold as a bitmap.

    Bitmaps of different sales are merged bit by bit, so a day counts once however
    many deliveries bring sales of it. One bitmap covers an ``era`` of 32,768 days.
    """
    day = F.unix_date("sale_date")
    sums = [F.sum(c).alias(c) for c in ("transactions", "total_revenue", "revenue_rows", "returned")]
    bitmap = F.bitmap_construct_agg(F.bitmap_bit_position(day)).alias("days")
    dated = _event_days(enriched).withColumn("era", F.bitmap_bucket_number(day))
    return dated.groupBy(*EVENT_PARTIAL_KEYS).agg(*sums, bitmap)


def finish_events(partials: DataFrame) -> DataFrame:
    """Event mart rows from merged partials."""
    counted = partials.withColumn("days", F.bitmap_count("days")).drop("era")
    return _event_rows(merge_partials(counted, EVENT_KEYS))


def event_uplift_check(event_mart: DataFrame) -> DataFrame:
    """Unweighted means of the event mart's daily volume and return rate per flag."""
    agg = event_mart.groupBy("is_event_day").agg(
        F.sum("avg_daily_txns").alias("_txn_sum"),
        F.count("avg_daily_txns").alias("_txn_rows"),
        F.sum("return_rate_pct").alias("_rate_sum"),
        F.count("return_rate_pct").alias("_rate_rows"),
    )
    return agg.select(
        "is_event_day",
        safe_mean("_txn_sum", "_txn_rows", 2, 12).alias("avg_txns_per_day"),
        safe_mean("_rate_sum", "_rate_rows", 2, 5).alias("avg_return_rate_pct"),
    )
