"""Ready-to-run jobs over a folder of landed tables.

Each job takes a Spark session and the folder holding ``sales_raw``,
``sku_raw`` and ``landed_files`` (Parquet), and returns its result as a
DataFrame. Jobs that write tables write them under a new folder inside the
session's shared checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import analysis, drivers, files, forecast, insights, marts, quality
from tallyhouse.operators.cleaning import clean_products as _clean_products
from tallyhouse.operators.cleaning import clean_sales as _clean_sales
from tallyhouse.operators.cleaning import rejected_sales as _rejected_sales
from tallyhouse.operators.enrich import enrich_sales as _enrich_sales
from tallyhouse.plans import checks, cities, pipeline
from tallyhouse.plans.incremental import merge_daily_sales_in_runs
from tallyhouse.plans.layout import Layout
from tallyhouse.plans.publishing import publish_checked_files as _publish_checked_files
from tallyhouse.plans.refresh import refresh_incrementally
from tallyhouse.plans.stored import save_reports
from tallyhouse.plans.workspace import lasting_folder, run_folder
from tallyhouse.sources import landing
from tallyhouse.sources.tables import read_table, replace_table


def raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed sales lines of ``data_dir`` as text."""
    return landing.read_sales_raw(spark, f"{data_dir}/sales_raw.parquet")


def raw_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product list of ``data_dir`` as text."""
    return landing.read_products(spark, f"{data_dir}/sku_raw.parquet")


def landed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing log of ``data_dir``: one row per file delivery."""
    return landing.read_landed_files(spark, f"{data_dir}/landed_files.parquet")


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product line with normalised code, numeric price, family and tier."""
    return _clean_products(raw_products(spark, data_dir))


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sales: one row per distinct landed line with a valid date and code."""
    return _clean_sales(raw_sales(spark, data_dir))


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sales joined to products, with gross revenue, total revenue and refund."""
    return _enrich_sales(clean_sales(spark, data_dir), clean_products(spark, data_dir))


def rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the dropped lines to a quarantine table and returns it."""
    path = f"{run_folder(spark, 'rejected_sales')}/quarantine/rejected_sales"
    replace_table(_rejected_sales(raw_sales(spark, data_dir)), path)
    return read_table(spark, path)


# --- quality ----------------------------------------------------------------------


def anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sales that break a delivery-charge or payment rule, one reason each."""
    return quality.anomalies(clean_sales(spark, data_dir))


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per reason with their share of all cleaned sales."""
    return quality.anomaly_summary(clean_sales(spark, data_dir))


def profile_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact one-row profile of the landed lines before cleaning."""
    return quality.profile_raw(landing.landed_lines(raw_sales(spark, data_dir)))


def approx_profile_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed-line profile with sketch-based distinct counts, for very large inputs."""
    return quality.profile_raw(landing.landed_lines(raw_sales(spark, data_dir)), approximate=True)


def unmatched_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold product codes that match no listed product, with volume and date range."""
    return quality.unmatched_skus(clean_sales(spark, data_dir), raw_products(spark, data_dir))


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """City spellings that differ only by case, surrounding spaces or Unicode form."""
    return quality.city_name_variants(clean_sales(spark, data_dir))


def repeated_sale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of distinct lines of one file with identical cleaned content, for review."""
    return quality.repeated_sale_rows(clean_sales(spark, data_dir))


def event_flag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale dates whose lines disagree on whether the day was an event day."""
    return quality.event_flag_conflicts(clean_sales(spark, data_dir))


def daily_sales_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten rows of the daily mart by date and channel."""
    return quality.daily_sales_preview(daily_sales(spark, data_dir))


def file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file against the landing log, with a status per file."""
    return files.file_reconciliation(raw_sales(spark, data_dir), landed_log(spark, data_dir))


def late_sales_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: cleaned lines dated before the file's business window."""
    return files.late_sales_by_file(clean_sales(spark, data_dir), landed_log(spark, data_dir))


# --- marts ------------------------------------------------------------------------


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mart: sales, revenue, delivery income, refunds and return rate per date and channel."""
    return marts.daily_sales(enrich_sales(spark, data_dir))


def sku_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product mart per product line and quarter, ranked by revenue within the year."""
    return marts.sku_performance(enrich_sales(spark, data_dir))


def city_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names ranked by number of sales within each city and year."""
    return marts.city_top_products(enrich_sales(spark, data_dir))


def city_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """City mart per quarter with the year's most popular products (ties repeat rows)."""
    return marts.city_performance(enrich_sales(spark, data_dir))


def city_performance_first_tie(spark: SparkSession, data_dir: str) -> DataFrame:
    """City mart with one row per quarter; tied top products resolved to the lowest name."""
    return marts.city_performance(enrich_sales(spark, data_dir), ties="first")


def event_return_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event mart per event flag, family, channel and city over all years."""
    return marts.event_return_analysis(enrich_sales(spark, data_dir))


def event_uplift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted means of the event mart's daily volume and return rate per flag."""
    return marts.event_uplift_check(event_return_analysis(spark, data_dir))


# --- analyses ---------------------------------------------------------------------


def channel_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sales and revenue per channel."""
    return analysis.channel_distribution(enrich_sales(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales, revenue and return rate among known flags."""
    return analysis.monthly_trend(enrich_sales(spark, data_dir))


def returns_by_family_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, rate and refund value per product family and price tier."""
    return analysis.returns_by_family_tier(enrich_sales(spark, data_dir))


def net_negative_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family and city segments whose refunds reach or exceed gross revenue."""
    return analysis.net_negative_segments(enrich_sales(spark, data_dir))


def event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event days against other days: sales, revenue, revenue per sale, return rate."""
    return analysis.event_impact(enrich_sales(spark, data_dir))


def city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities by revenue with basket value, return rate and most used payment method."""
    return analysis.city_ranking(enrich_sales(spark, data_dir))


def event_return_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event flag against return flag, with shares within each event group."""
    return analysis.event_return_crosstab(enrich_sales(spark, data_dir))


def payment_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per payment method for each city."""
    return analysis.payment_by_city(enrich_sales(spark, data_dir))


def annual_channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily mart rolled up to year and channel."""
    return analysis.annual_channel_summary(daily_sales(spark, data_dir))


def monthly_channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily mart rolled up to year, month and channel."""
    return analysis.monthly_channel_summary(daily_sales(spark, data_dir))


def top_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five product-quarters by revenue in each year, ties included."""
    return analysis.top_skus(sku_performance(spark, data_dir))


def bottom_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest-ranked product-quarters by revenue in each year."""
    return analysis.bottom_skus(sku_performance(spark, data_dir))


def city_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city mart as a yearly leaderboard."""
    return analysis.city_leaderboard(city_performance(spark, data_dir))


def event_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event mart summary per flag: mean daily volume and return rate, totals."""
    return analysis.event_uplift(event_return_analysis(spark, data_dir))


def family_return_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest event-day and other-day return rate per family, and the gap."""
    return analysis.family_return_uplift(event_return_analysis(spark, data_dir))


# --- dashboard figures -------------------------------------------------------------


def product_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per product with its share of the family and of all revenue."""
    return insights.product_revenue_share(enrich_sales(spark, data_dir))


def revenue_trend_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and sales per quarter and channel."""
    return insights.revenue_trend(enrich_sales(spark, data_dir), "quarter")


def revenue_trend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and sales per week (Monday start) and channel."""
    return insights.revenue_trend(enrich_sales(spark, data_dir), "week")


def product_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per family and calendar month, all twelve months for every family."""
    return insights.product_heatmap(enrich_sales(spark, data_dir))


def annual_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly revenue, return rate and growth over the previous year."""
    return insights.annual_kpis(enrich_sales(spark, data_dir))


def cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue with running totals within the year and overall."""
    return insights.cumulative_revenue(enrich_sales(spark, data_dir))


def city_channel_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time revenue rank of each city with its in-store and online shares."""
    return insights.city_channel_split(enrich_sales(spark, data_dir))


def event_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event days against other days: revenue, refunds, rates and relative uplift."""
    return insights.event_comparison(enrich_sales(spark, data_dir))


def event_comparison_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event comparison per product family."""
    return insights.event_comparison(enrich_sales(spark, data_dir), by=["product_family"])


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """National count, share and rank of each payment method."""
    return insights.payment_mix(enrich_sales(spark, data_dir))


def payment_mix_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, share and rank of each payment method within each city."""
    return insights.payment_mix(enrich_sales(spark, data_dir), by=["city"])


def payment_mix_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, share and rank of each payment method within each channel."""
    return insights.payment_mix(enrich_sales(spark, data_dir), by=["channel"])


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and revenue by year, channel and family with all subtotals."""
    return insights.revenue_cube(enrich_sales(spark, data_dir))


def city_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly revenue per city, online share and growth over the previous year."""
    return insights.city_yoy_growth(enrich_sales(spark, data_dir))


def sku_annual_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products ranked by true annual revenue, one row per code and year."""
    return insights.sku_annual_ranking(enrich_sales(spark, data_dir))


def daily_transaction_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of daily sales per city."""
    return insights.daily_transaction_quantiles(enrich_sales(spark, data_dir))


def forecast_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line monthly revenue trend projected twelve months ahead."""
    return forecast.forecast_revenue(enrich_sales(spark, data_dir))


def smoothed_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal exponential-smoothing forecast of monthly revenue for the next year."""
    return forecast.smoothed_revenue_forecast(enrich_sales(spark, data_dir))


# --- layer loads and hand-offs ---------------------------------------------------------


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands both inputs into bronze and returns the bronze sales table.

    Loads of one data folder share their bronze root, so row ids go on rising.
    """
    layout = Layout(lasting_folder(spark, "load_bronze", data_dir))
    pipeline.load_bronze(spark, raw_sales(spark, data_dir), raw_products(spark, data_dir), layout)
    return read_table(spark, layout.bronze(pipeline.BRONZE_SALES))


def _bronze_layout(spark: SparkSession, data_dir: str, job: str) -> Layout:
    layout = Layout(run_folder(spark, job))
    pipeline.load_bronze(spark, raw_sales(spark, data_dir), raw_products(spark, data_dir), layout)
    return layout


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds silver from a fresh bronze load; returns rows per silver table."""
    layout = _bronze_layout(spark, data_dir, "load_silver")
    log = pipeline.load_silver(spark, layout)
    return log.to_df(spark).select("table_name", "rows")


def load_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds gold from freshly loaded bronze and silver; returns rows per mart."""
    layout = _bronze_layout(spark, data_dir, "load_gold")
    pipeline.load_silver(spark, layout)
    log = pipeline.load_gold(spark, layout)
    return log.to_df(spark).select("table_name", "rows")


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze, silver and gold in order; returns the run log."""
    layout = Layout(run_folder(spark, "refresh_all"))
    log = pipeline.refresh_all(
        spark, raw_sales(spark, data_dir), raw_products(spark, data_dir), layout
    )
    return log.to_df(spark)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refreshes all layers, then checks conservation between them."""
    layout = Layout(run_folder(spark, "layer_reconciliation"))
    pipeline.refresh_all(spark, raw_sales(spark, data_dir), raw_products(spark, data_dir), layout)
    stored_marts = {n: read_table(spark, layout.gold(n)) for n in pipeline.GOLD_MARTS}
    return checks.layer_reconciliation(
        spark,
        landed_lines=read_table(spark, layout.bronze(pipeline.BRONZE_SALES)),
        clean=read_table(spark, layout.silver(pipeline.SILVER_SALES)),
        rejected=_rejected_sales(
            read_table(spark, layout.bronze(pipeline.BRONZE_SALES)), deduplicate=False
        ),
        products=read_table(spark, layout.silver(pipeline.SILVER_PRODUCTS)),
        enriched=pipeline.read_enriched(spark, layout),
        marts=stored_marts,
    )


def export_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the four marts, exports them as CSV folders and verifies the read-back.

    Enriched sales and the marts are written once as Parquet first, so the
    marts, the export and its comparison read stored rows. Exports of one data folder
    share a place, where the newest one is the current one.
    """
    layout = Layout(run_folder(spark, "export_marts"))
    replace_table(enrich_sales(spark, data_dir), layout.silver(pipeline.SILVER_ENRICHED))
    stored = {}
    for name, mart in pipeline.build_marts(pipeline.read_enriched(spark, layout)).items():
        replace_table(mart, layout.gold(name))
        stored[name] = read_table(spark, layout.gold(name))
    return checks.export_marts(spark, stored, lasting_folder(spark, "exported_marts", data_dir))


def partitioned_enriched_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores enriched sales partitioned by year; returns rows per year."""
    folder = run_folder(spark, "partitioned_enriched_write")
    return checks.partitioned_enriched_write(
        spark, enrich_sales(spark, data_dir), f"{folder}/sales_enriched"
    )


def daily_sales_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brings the stored daily mart up to date by merging newly landed files run after run.

    Merges of one data folder share their store, so each takes what landed since the one before.
    """
    folder = lasting_folder(spark, "daily_sales_merge", data_dir)
    return merge_daily_sales_in_runs(
        spark,
        raw_sales(spark, data_dir),
        raw_products(spark, data_dir),
        landed_log(spark, data_dir),
        f"{folder}/daily_merge",
    )


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brings all nine tables up to date from newly landed files only; returns the ledger of deliveries.

    Refreshes of one data folder share their tables and ledger.
    """
    root = lasting_folder(spark, "incremental_refresh", data_dir)
    inputs = (read(spark, data_dir) for read in (raw_sales, raw_products, landed_log))
    return refresh_incrementally(spark, *inputs, root).ledger()


def _refreshed_layout(spark: SparkSession, data_dir: str, job: str) -> Layout:
    layout = _bronze_layout(spark, data_dir, job)
    pipeline.load_silver(spark, layout)
    return layout


def stored_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refreshes the stored tables, then saves all fifteen analyses of them as reports."""
    layout = _refreshed_layout(spark, data_dir, "stored_analyses")
    pipeline.load_gold(spark, layout)
    return save_reports(spark, layout)


def conform_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores sales and the city mart with one name per city; returns what moved."""
    return cities.conform_cities(spark, _refreshed_layout(spark, data_dir, "conform_cities"))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both revenue forecasts of the latest twelve months, held back, against what was earned."""
    path = f"{run_folder(spark, 'forecast_backtest')}/monthly_revenue"
    monthly = forecast.monthly_revenue(enrich_sales(spark, data_dir))
    replace_table(monthly.withColumnRenamed("revenue", "total_revenue"), path)
    return forecast.forecast_backtest(read_table(spark, path))


def growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's revenue growth split into more sales, changed mix and revenue per sale."""
    return insights.growth_drivers(enrich_sales(spark, data_dir))


def return_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The effect of family, channel, city, payment, weekend and event day on returns, others held equal."""
    path = f"{run_folder(spark, 'return_drivers')}/return_groups"
    replace_table(drivers.return_groups(enrich_sales(spark, data_dir)), path)
    return drivers.return_drivers(read_table(spark, path))


def unreported_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue that each kind of data fault keeps out of the reports, per sending system."""
    raw = raw_sales(spark, data_dir)
    reconciled = files.file_reconciliation(raw, landed_log(spark, data_dir))
    return files.unreported_revenue(reconciled, _rejected_sales(raw), enrich_sales(spark, data_dir))


def publish_checked_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes silver and gold tables from files that pass reconciliation and holds back the others."""
    root = lasting_folder(spark, "publish_checked_files", data_dir)
    inputs = (read(spark, data_dir) for read in (raw_sales, raw_products, landed_log))
    return _publish_checked_files(spark, *inputs, root)


def day_type_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekdays against weekends per channel: days, sales, revenue, sales per day, returns."""
    return insights.day_type_comparison(enrich_sales(spark, data_dir))


def price_tier_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and revenue per price tier with its share of the channel."""
    return insights.price_tier_mix(enrich_sales(spark, data_dir))


def monthly_refund_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and channel: gross revenue, refunds and refund share."""
    return insights.monthly_refund_exposure(enrich_sales(spark, data_dir))


def sender_landing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sending system: files, deliveries, re-deliveries and days to land."""
    return files.sender_landing_lag(landed_log(spark, data_dir))


def revenue_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and sales per month and channel."""
    return insights.revenue_trend(enrich_sales(spark, data_dir), "month")


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sales month: revenue known by the end of each month in which files landed."""
    clean, products = clean_sales(spark, data_dir), clean_products(spark, data_dir)
    enriched = _enrich_sales(clean, products, keep=("source_file",))
    return files.revenue_restatement(enriched, landed_log(spark, data_dir))


def event_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sales event's revenue against ordinary days of the same weekday around it."""
    return insights.event_lift(enrich_sales(spark, data_dir))


def city_family_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next year's monthly revenue of every city and product family."""
    return forecast.forecast_series(enrich_sales(spark, data_dir), ("city", "product_family"))
