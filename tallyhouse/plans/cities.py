"""One name for every city across its spellings, applied to stored sales.

The stored silver and gold tables keep cities as they were spelled. From them, this
makes three tables of a layer of their own: ``city_names`` (spelling, name), and
``sales_enriched`` and ``city_performance`` under the common names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.config import DEFAULT_RULES, Rules
from tallyhouse.operators.marts import city_performance
from tallyhouse.operators.quality import canonical_city_udf
from tallyhouse.plans.layout import CLUSTER_ORDER, Layout
from tallyhouse.plans.pipeline import SILVER_ENRICHED, SILVER_SALES, read_enriched
from tallyhouse.sources.tables import publish_version, read_table, replace_table


def city_names(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """(city, name) of every spelling: the name is the most frequent spelling, on a tie the lowest.

    Spellings that differ only by case, surrounding spaces or Unicode form are one city. The
    label of sales without a city is never joined with a city that is spelled like it.
    """
    spelled = clean.groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    one = F.when(F.col("city") != rules.unknown_city, canonical_city_udf()("city"))
    best = F.first("city").over(Window.partitionBy("one").orderBy(F.desc("n"), "city"))
    return spelled.withColumn("one", one).select("city", best.alias("name"))


def conform_cities(spark: SparkSession, layout: Layout) -> DataFrame:
    """Stores sales and the city mart under common city names; returns what moved, by city.

    The three tables become current together. Transactions and revenue add up to those of
    enriched sales. Cities are joined after counting by spelling, so a large city
    does not gather in one task.
    """

    def write(df: DataFrame, name: str, **options) -> DataFrame:
        written = replace_table(df, layout.path("conformed", name), metrics={}, publish=False, **options)["path"]
        versions.append(written)
        return spark.read.parquet(written)

    versions: list[str] = []
    names = write(city_names(read_table(spark, layout.silver(SILVER_SALES))), "city_names")
    enriched = read_enriched(spark, layout)
    renamed = enriched.join(F.broadcast(names), "city").withColumn("city", F.col("name")).select(*enriched.columns)
    sales = write(renamed, SILVER_ENRICHED, partition_by=["sale_year"], sort_by=CLUSTER_ORDER, in_ranges=True)
    write(city_performance(sales), "city_performance")
    for version in versions:
        publish_version(spark, version)

    spelled = enriched.groupBy("city").agg(F.count(F.lit(1)).alias("n"), F.sum("total_revenue").alias("revenue"))
    cities = spelled.join(names, "city").groupBy("name").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("n").alias("transactions"),
        F.sum(F.when(F.col("city") != F.col("name"), F.col("n")).otherwise(0)).alias("renamed"),
        F.sum("revenue").cast("decimal(23,2)").alias("total_revenue"),
    )
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("total_revenue")))
    return cities.withColumnRenamed("name", "city").withColumn("revenue_rank", rank)
