"""Dashboard figures: shares, trends, heatmaps, growth, cubes and rankings.

All read enriched sales, aggregate at the figure's grain first, and apply
windows (shares, running totals, ranks, previous-year lookups) to the
aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import count_true, half_up_ratio, pct


def product_revenue_share(enriched: DataFrame) -> DataFrame:
    """Revenue per product with its share of the family and of all revenue."""
    agg = enriched.groupBy("product_family", "sku", "sku_name").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("total_revenue").alias("revenue"),
    )
    family = F.sum("revenue").over(Window.partitionBy("product_family"))
    total = F.sum("revenue").over(Window.partitionBy())
    return agg.select(
        "product_family",
        "sku",
        "sku_name",
        "transactions",
        "revenue",
        half_up_ratio("revenue", family, 2, 5, multiplier=100).alias("pct_of_family"),
        half_up_ratio("revenue", total, 2, 5, multiplier=100).alias("pct_of_total"),
    )


def revenue_trend(enriched: DataFrame, grain: str = "quarter") -> DataFrame:
    """Revenue and sales per period and channel; grain is week, month or quarter."""
    start = {"week": "week_start", "month": "month_start", "quarter": "quarter_start"}[grain]
    agg = enriched.groupBy(start, "channel").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("total_revenue").alias("revenue"),
    )
    if grain == "quarter":
        q = F.col(start)
        label = F.concat(
            F.lit("Q"), F.quarter(q).cast("string"), F.lit(" "), F.year(q).cast("string")
        )
        return agg.select(start, label.alias("quarter_label"), "channel", "transactions", "revenue")
    return agg.select(start, "channel", "transactions", "revenue")


def product_heatmap(enriched: DataFrame) -> DataFrame:
    """Sales per family and calendar month; all twelve months for every family.

    The pivot on a fixed month list keeps one aggregate pass; months without
    sales come out as 0 and are unpivoted back to rows.
    """
    months = list(range(1, 13))
    wide = (
        enriched.groupBy("product_family")
        .pivot("sale_month", months)
        .agg(F.count(F.lit(1)))
        .fillna(0, subset=[str(m) for m in months])
    )
    return wide.select(
        "product_family",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("sale_month"),
                        F.col(str(m)).cast("long").alias("transactions"),
                    )
                    for m in months
                ]
            )
        ),
    )


def _growth(current: str, previous: str) -> F.Column:
    prev = F.col(previous)
    return F.when(
        prev > 0,
        half_up_ratio(F.col(current) - prev, prev, 2, 12, multiplier=100),
    )


def annual_kpis(enriched: DataFrame) -> DataFrame:
    """Yearly revenue, return rate (known flags) and growth over the previous year."""
    agg = enriched.groupBy("sale_year").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("total_revenue").alias("revenue"),
        F.count_if("is_returned").alias("returns"),
        F.count("is_returned").alias("_known"),
    )
    w = Window.partitionBy().orderBy("sale_year")
    prev = F.lag(F.struct("sale_year", "revenue")).over(w)
    with_prev = agg.withColumn(
        "_prev",
        F.when(prev["sale_year"] == F.col("sale_year") - 1, prev["revenue"]),
    )
    return with_prev.select(
        "sale_year",
        "transactions",
        "revenue",
        "returns",
        pct("returns", "_known").alias("return_rate_pct"),
        _growth("revenue", "_prev").alias("revenue_growth_pct"),
    )


def cumulative_revenue(enriched: DataFrame) -> DataFrame:
    """Monthly revenue with running totals within the year and overall."""
    agg = enriched.groupBy("month_start").agg(
        F.coalesce(F.sum("total_revenue"), F.lit(0).cast("decimal(23,2)")).alias("revenue")
    )
    upto = Window.unboundedPreceding, Window.currentRow
    ytd = Window.partitionBy("sale_year").orderBy("month_start").rowsBetween(*upto)
    overall = Window.partitionBy().orderBy("month_start").rowsBetween(*upto)
    return agg.withColumn("sale_year", F.year("month_start")).select(
        "month_start",
        "sale_year",
        "revenue",
        F.sum("revenue").over(ytd).cast("decimal(23,2)").alias("ytd_revenue"),
        F.sum("revenue").over(overall).cast("decimal(23,2)").alias("cumulative_revenue"),
    )


def city_channel_split(enriched: DataFrame) -> DataFrame:
    """All-time revenue rank of each city with its in-store and online shares."""
    agg = enriched.groupBy("city").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("total_revenue").alias("total_revenue"),
        F.count_if(F.col("channel") == "In-Store").alias("_instore"),
        F.count_if(F.col("channel") == "Online").alias("_online"),
    )
    w = Window.partitionBy().orderBy(F.desc_nulls_last("total_revenue"))
    return agg.select(
        "city",
        "transactions",
        "total_revenue",
        F.rank().over(w).alias("revenue_rank"),
        pct("_instore", "transactions").alias("instore_pct"),
        pct("_online", "transactions").alias("online_pct"),
    )


EVENT_COMPARISON_COLUMNS = [
    "event_transactions",
    "non_event_transactions",
    "event_revenue",
    "non_event_revenue",
    "event_refunds",
    "non_event_refunds",
    "event_return_rate_pct",
    "non_event_return_rate_pct",
    "return_rate_uplift_pct",
]


def event_comparison(enriched: DataFrame, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Event days against other days, overall or per ``by`` group.

    Rows with an unknown event flag count for neither side; a group that has only
    such rows is still listed. The relative uplift of the
    return rate is computed exactly from the four underlying counts:
    ``(a/b - c/d) / (c/d) = (a*d - b*c) / (b*c)``.
    """
    flag = F.col("is_event_day")
    ret = F.col("is_returned")
    measures = []
    for side, cond in (("event", flag), ("non_event", ~flag)):
        measures += [
            F.count_if(cond).alias(f"{side}_transactions"),
            F.sum(F.when(cond, F.col("total_revenue"))).alias(f"{side}_revenue"),
            F.sum(F.when(cond, F.col("refund_amount"))).alias(f"{side}_refunds"),
            F.count_if(cond & ret).alias(f"_{side}_returns"),
            F.count(F.when(cond, ret)).alias(f"_{side}_known"),
        ]
    agg = enriched.groupBy(*by).agg(*measures)
    a, b = F.col("_event_returns"), F.col("_event_known")
    c, d = F.col("_non_event_returns"), F.col("_non_event_known")
    big = "decimal(38,0)"
    uplift = F.when(
        (b > 0) & (d > 0) & (c > 0),
        half_up_ratio(
            a.cast(big) * d.cast(big) - b.cast(big) * c.cast(big),
            b.cast(big) * c.cast(big),
            2,
            12,
            multiplier=100,
        ),
    )
    return agg.select(
        *by,
        "event_transactions",
        "non_event_transactions",
        "event_revenue",
        "non_event_revenue",
        "event_refunds",
        "non_event_refunds",
        pct(a, b).alias("event_return_rate_pct"),
        pct(c, d).alias("non_event_return_rate_pct"),
        uplift.alias("return_rate_uplift_pct"),
    )


def payment_mix(enriched: DataFrame, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Count, share and rank of each payment method, nationally or per ``by`` scope."""
    agg = enriched.groupBy(*by, "payment_method").agg(F.count(F.lit(1)).alias("transactions"))
    scope = Window.partitionBy(*by)
    return agg.select(
        *by,
        "payment_method",
        "transactions",
        pct("transactions", F.sum("transactions").over(scope)).alias("pct"),
        F.rank().over(scope.orderBy(F.desc("transactions"))).alias("method_rank"),
    )


def revenue_cube(enriched: DataFrame) -> DataFrame:
    """Sales and revenue by year, channel and family with all eight roll-ups.

    The fact is aggregated once at the finest grain; the cube then expands
    only those few aggregated rows, not the sales themselves.
    ``grouping_level`` is 4 for a rolled-up year, plus 2 for channel, plus 1
    for family; a rolled-up dimension is NULL.
    """
    keys = ["sale_year", "channel", "product_family"]
    fine = enriched.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("total_revenue").alias("revenue"),
        F.count_if("is_returned").alias("returns"),
    )
    return fine.cube(*keys).agg(
        F.grouping_id().cast("int").alias("grouping_level"),
        F.sum("transactions").alias("transactions"),
        F.sum("revenue").cast("decimal(23,2)").alias("revenue"),
        F.sum("returns").alias("returns"),
    ).select(*keys, "grouping_level", "transactions", "revenue", "returns")


def city_yoy_growth(enriched: DataFrame) -> DataFrame:
    """Yearly revenue per city, online share and growth over the city's previous year."""
    agg = enriched.groupBy("city", "sale_year").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("total_revenue").alias("revenue"),
        F.count_if(F.col("channel") == "Online").alias("_online"),
    )
    w = Window.partitionBy("city").orderBy("sale_year")
    prev = F.lag(F.struct("sale_year", "revenue")).over(w)
    with_prev = agg.withColumn(
        "_prev", F.when(prev["sale_year"] == F.col("sale_year") - 1, prev["revenue"])
    )
    return with_prev.select(
        "city",
        "sale_year",
        "transactions",
        "revenue",
        pct("_online", "transactions").alias("online_pct"),
        _growth("revenue", "_prev").alias("revenue_growth_pct"),
    )


def sku_annual_ranking(enriched: DataFrame) -> DataFrame:
    """Products ranked by true annual revenue, one row per code and year."""
    agg = enriched.groupBy("sale_year", "sku").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("total_revenue").alias("total_revenue"),
        F.count_if("is_returned").alias("returns"),
    )
    w = Window.partitionBy("sale_year").orderBy(F.desc_nulls_last("total_revenue"))
    return agg.withColumn("revenue_rank", F.rank().over(w))


def daily_transaction_quantiles(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of daily sales per city.

    Daily counts are aggregated exactly; the quantiles use Spark's mergeable
    approximate-percentile sketch (rank error about 1/accuracy of the days),
    so a city's days are never gathered into one place.
    """
    daily = enriched.groupBy("city", "sale_date").agg(F.count(F.lit(1)).alias("n"))
    q = daily.groupBy("city").agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile_approx("n", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select(
        "city",
        "days",
        F.col("_q")[0].cast("long").alias("p50_daily_txns"),
        F.col("_q")[1].cast("long").alias("p90_daily_txns"),
    )


def day_type_comparison(enriched: DataFrame) -> DataFrame:
    """Weekdays against weekends per channel: days with sales, sales, revenue,
    sales per day and return rate (among known flags).

    Sales per day divides by the dates of that day type and channel that had
    sales; it is counted in two exact steps (per date, then per group).
    """
    per_day = enriched.groupBy("day_type", "channel", "sale_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_revenue").alias("rev"),
        count_true("is_returned").alias("ret"),
        F.count("is_returned").alias("known"),
    )
    agg = per_day.groupBy("day_type", "channel").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("n").alias("transactions"),
        F.sum("rev").cast("decimal(23,2)").alias("total_revenue"),
        F.sum("ret").alias("_returns"),
        F.sum("known").alias("_known"),
    )
    return agg.select(
        "day_type",
        "channel",
        "days",
        "transactions",
        "total_revenue",
        half_up_ratio("transactions", "days", 2, 12).alias("avg_daily_txns"),
        pct("_returns", "_known").alias("return_rate_pct"),
    )


def price_tier_mix(enriched: DataFrame) -> DataFrame:
    """Each price tier's sales, revenue and share of its channel's sales."""
    agg = enriched.groupBy("channel", "price_tier").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("total_revenue").alias("revenue"),
    )
    channel = Window.partitionBy("channel")
    return agg.select(
        "channel",
        "price_tier",
        "transactions",
        "revenue",
        pct("transactions", F.sum("transactions").over(channel)).alias("pct_of_channel"),
    )


def monthly_refund_exposure(enriched: DataFrame) -> DataFrame:
    """Per month and channel: gross revenue, refunds and refunds as a share of
    the gross revenue that returned units would otherwise have earned."""
    agg = enriched.groupBy("month_start", "channel").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("gross_revenue").cast("decimal(23,2)").alias("gross_revenue"),
        F.sum("refund_amount").cast("decimal(23,2)").alias("refunds"),
    )
    exposure = F.col("gross_revenue") + F.col("refunds")
    return agg.select(
        "month_start",
        "channel",
        "transactions",
        "gross_revenue",
        "refunds",
        F.when(exposure > 0, half_up_ratio("refunds", exposure, 2, 5, multiplier=100)).alias(
            "refund_pct"
        ),
    )


def event_lift(enriched: DataFrame) -> DataFrame:
    """Revenue of each sales event against ordinary days of the same weekday around it.

    A date belongs to an event if more of its sales say so than deny it; an
    event is a longest run of such dates. Each date is held against the mean
    of the ordinary dates one to four weeks before and after it. Sales are
    reduced to one row per calendar date first, so the unpartitioned window
    numbers event dates only.
    """
    daily = enriched.groupBy("sale_date").agg(
        F.coalesce(F.sum("total_revenue"), F.lit(0)).cast("decimal(23,2)").alias("revenue"),
        (F.count_if("is_event_day") > F.count_if(~F.col("is_event_day"))).alias("is_event"),
    )
    weeks = F.array(*(F.lit(7 * w) for w in range(-4, 5) if w))
    ordinary = daily.filter(~F.col("is_event")).select(
        F.explode(F.transform(weeks, lambda days: F.date_add("sale_date", days))).alias("sale_date"),
        F.col("revenue").alias("nearby"),
    )
    usual = ordinary.groupBy("sale_date").agg(
        (F.sum("nearby").cast("double") / F.count("nearby")).alias("expected")
    )
    number = F.row_number().over(Window.orderBy("sale_date"))
    events = (
        daily.filter("is_event")
        .join(usual, "sale_date", "left")
        .withColumn("run", F.date_sub("sale_date", number))
        .groupBy("run")
        .agg(
            F.min("sale_date").alias("event_start"),
            F.max("sale_date").alias("event_end"),
            F.count(F.lit(1)).cast("int").alias("days"),
            F.sum("revenue").cast("decimal(23,2)").alias("revenue"),
            F.when(F.count("expected") == F.count(F.lit(1)), F.sum("expected")).alias("expected_revenue"),
        )
    )
    expected = F.nullif(F.col("expected_revenue"), F.lit(0.0))
    lift = 100 * (F.col("revenue").cast("double") - expected) / expected
    return events.drop("run").withColumn("lift_pct", lift)


def growth_drivers(enriched: DataFrame) -> DataFrame:
    """Each year's revenue growth by family and channel, split into volume, mix and value.

    Volume is what the segment would have gained had it grown like all sales, mix what it gained or
    lost by growing faster or slower, and value the rest: more or less revenue per sale. Every
    row of a year counts once for that year and once as the year before the next one, so
    no join is needed.
    """
    segment = ["product_family", "channel"]
    yearly = enriched.groupBy("sale_year", *segment).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("total_revenue"), F.lit(0)).cast("decimal(23,2)").alias("r")
    )
    turns = F.explode(F.array(F.lit(0), F.lit(1))).alias("earlier")
    sides = yearly.select("*", turns).withColumn("sale_year", F.col("sale_year") + F.col("earlier"))
    of = lambda c, earlier: F.sum(F.when(F.col("earlier") == earlier, F.col(c)).otherwise(0))
    both = sides.groupBy("sale_year", *segment).agg(
        of("n", 1).alias("n0"), of("n", 0).alias("n1"),
        of("r", 1).cast("decimal(23,2)").alias("r0"), of("r", 0).cast("decimal(23,2)").alias("r1"),
    )
    year = Window.partitionBy("sale_year")
    both = both.withColumns({f"all{i}": F.sum(f"n{i}").over(year) for i in (0, 1)}).filter("all0 > 0 and all1 > 0")
    big = lambda c: F.col(c).cast("decimal(19,0)")
    faster = big("n1") * big("all0") - big("all1") * big("n0")
    change = F.col("r1") - F.col("r0")
    volume = half_up_ratio(F.col("r0") * (F.col("all1") - F.col("all0")), "all0", 2, 23)
    mix = F.when(F.col("n0") == 0, F.col("r1")).otherwise(half_up_ratio(F.col("r0") * faster, big("n0") * big("all0"), 2, 23))
    found = both.select("sale_year", *segment, change.alias("revenue_change"), volume.alias("volume_effect"), mix.alias("mix_effect"))
    value = F.col("revenue_change") - F.col("volume_effect") - F.col("mix_effect")
    money = {c: F.col(c).cast("decimal(23,2)") for c in ("revenue_change", "volume_effect", "mix_effect", "value_effect")}
    return found.withColumn("value_effect", value).withColumns(money)
