"""Releases of the silver and gold tables made only from files that pass reconciliation.

Each run makes a release: all layers rebuilt in a folder of its own from the files that pass, and a
holding table with the lines of the others. The last step names the release as the
current one, so a run that fails changes nothing for readers, and a held file is published
by the first run in which it passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import clean_products, clean_sales
from tallyhouse.operators.enrich import enrich_sales
from tallyhouse.operators.files import file_reconciliation
from tallyhouse.plans import pipeline
from tallyhouse.plans.layout import Layout
from tallyhouse.sources.landing import spread_lines
from tallyhouse.sources.tables import new_version_path, read_table, replace_table

PASSING = ("ok", "unknown")


def current_release(spark: SparkSession, root: str) -> Layout:
    """The layers of the last release that was finished."""
    return Layout(read_table(spark, Layout(root).meta("releases")).first()["folder"])


def holding_path(release: Layout) -> str:
    """The table of the raw lines of held files."""
    return release.path("holding", pipeline.BRONZE_SALES)


def publish_checked_files(
    spark: SparkSession, raw_sales: DataFrame, raw_products: DataFrame, landed_files: DataFrame, root: str
) -> DataFrame:
    """Makes and publishes a release; returns each landed file with its status, and what it adds or would add."""
    release = Layout(new_version_path(Layout(root).path("releases", "layers")))
    checked = file_reconciliation(raw_sales, landed_files).filter("lines > 0")
    checked = checked.select("source_file", "status", F.col("status").isin(*PASSING).alias("published"), "lines")
    replace_table(checked, release.meta("checked_files"))
    checked = read_table(spark, release.meta("checked_files"))
    passing, failing = (F.broadcast(checked.filter(c).select("source_file")) for c in ("published", "not published"))

    replace_table(spread_lines(raw_sales.join(failing, "source_file", "left_semi")), holding_path(release))
    pipeline.refresh_all(spark, raw_sales.join(passing, "source_file", "left_semi"), raw_products, release)
    held = clean_sales(read_table(spark, holding_path(release)), deduplicate=False)
    both = pipeline.read_enriched(spark, release).unionByName(enrich_sales(held, clean_products(raw_products)))
    sums = both.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("total_revenue").cast("decimal(23,2)").alias("total_revenue")
    )
    replace_table(checked.join(sums, "source_file", "left").na.fill(0, ["transactions"]), release.meta("published_files"))
    row = spark.createDataFrame([(release.root,)], "folder string")
    replace_table(row.coalesce(1), Layout(root).meta("releases"))
    return read_table(spark, release.meta("published_files"))
