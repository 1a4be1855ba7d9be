"""Analyses over the stored layers, for use after a refresh.

Summaries of a mart read that mart's few rows; the others read the stored
enriched sales. Nothing is computed from landed lines again. ``save_reports`` keeps
the results of all of them as tables.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import analysis
from tallyhouse.plans.layout import Layout
from tallyhouse.plans.pipeline import SILVER_ENRICHED, read_enriched
from tallyhouse.sources.tables import publish_version, read_table, replace_table

MART_OF = {
    analysis.annual_channel_summary: "daily_sales",
    analysis.monthly_channel_summary: "daily_sales",
    analysis.top_skus: "sku_performance",
    analysis.bottom_skus: "sku_performance",
    analysis.city_leaderboard: "city_performance",
    analysis.event_uplift: "event_return_analysis",
    analysis.family_return_uplift: "event_return_analysis",
}


def analyse_stored(
    spark: SparkSession, layout: Layout, analyse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Applies an analysis, such as ``analysis.top_skus``, to the stored table that it is about."""
    mart = MART_OF.get(analyse)
    return analyse(read_table(spark, layout.gold(mart)) if mart else read_enriched(spark, layout))


REPORTS = (
    analysis.channel_distribution, analysis.monthly_trend, analysis.returns_by_family_tier,
    analysis.net_negative_segments, analysis.event_impact, analysis.city_ranking,
    analysis.event_return_crosstab, analysis.payment_by_city, *MART_OF,
)


def report_path(layout: Layout, report: str) -> str:
    """The table of a saved report, to be read with ``read_table``."""
    return layout.path("reports", report)


def save_reports(spark: SparkSession, layout: Layout, concurrent: int = 4) -> DataFrame:
    """Runs all analyses on the stored tables and saves each result under its name.

    The new reports replace the earlier ones together, once all are written; after a failure,
    which is raised, the earlier ones stay. Returns (report, source_table, rows); a
    report without rows is saved empty.
    """

    def save(analyse: Callable[[DataFrame], DataFrame]) -> dict:
        name = analyse.__name__
        return replace_table(analyse_stored(spark, layout, analyse), report_path(layout, name), metrics={}, publish=False)

    with ThreadPoolExecutor(max_workers=max(1, concurrent)) as pool:
        saved = list(pool.map(save, REPORTS))
    for report in saved:
        publish_version(spark, report["path"])
    rows = [(f.__name__, MART_OF.get(f, SILVER_ENRICHED), x["rows"]) for f, x in zip(REPORTS, saved)]
    return spark.createDataFrame(rows, "report string, source_table string, rows long")
