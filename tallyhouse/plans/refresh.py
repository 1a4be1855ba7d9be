"""Refresh of all layers from newly landed files only.

A full refresh rebuilds every table. Here each run takes the deliveries that no
earlier run has taken and changes only what they touch:

- bronze gains a version with the new lines;
- cleaned and enriched sales gain a sorted version of the new rows for each month they fall in.
  A month made of ``MOST_VERSIONS`` versions is written anew as one, so months stay clustered and
  few rows are written twice;
- each mart has stored partial sums, with the days on which a group sold as a bitmap. Those of the new
  sales are added, and ranks and rates are worked out from the sums. No earlier sale is read;
- if the product list has changed, earlier sales are enriched anew, since they may now match other products.

The last step of a run is one row in ``commits`` that names the versions of every
table. All tables thus change together, and what an interrupted run wrote is never
read; running it again takes the same deliveries.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators import marts
from tallyhouse.operators.cleaning import clean_products, clean_sales
from tallyhouse.operators.enrich import enrich_sales
from tallyhouse.plans.incremental import landing_groups
from tallyhouse.plans.layout import CLUSTER_ORDER, Layout
from tallyhouse.plans.pipeline import (
    BRONZE_PRODUCTS, BRONZE_SALES, SILVER_ENRICHED, SILVER_PRODUCTS, SILVER_SALES,
    in_date_ranges, product_lines, reserve_row_ids, with_audit_columns,
)
from tallyhouse.schemas import LINE_KEY
from tallyhouse.sources.landing import scan_tasks, spread_lines
from tallyhouse.sources.tables import latest_version, partition_values, replace_table

MOST_VERSIONS = 8
#: Name, keys of the partial sums, how to make them from sales, and how to make the mart from them.
MARTS = (
    ("daily_sales", marts.DAILY_KEYS, marts.daily_partials, marts.finish_daily),
    ("sku_performance", [*marts.SKU_KEYS, "quarter_start"], marts.sku_partials, marts.finish_skus),
    ("city_performance", marts.CITY_KEYS, marts.city_partials, marts.finish_cities),
    ("event_return_analysis", marts.EVENT_PARTIAL_KEYS, marts.event_partials, marts.finish_events),
)
LEDGER_COLUMNS = ["source_file", "landed_at", "new_lines", "rejected_lines", "sale_dates"]
LEDGER_SCHEMA = "source_file string, landed_at timestamp, new_lines long, rejected_lines long, sale_dates long"


class RefreshStore:
    """The nine tables under ``root`` and the ledger of the deliveries that they hold."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.layout = spark, Layout(root)

    def versions(self) -> dict[str, list[str]]:
        """Folders of each table (sales: of each month, as ``table/month``) as of the last finished run."""
        newest = latest_version(self.spark, self.layout.meta("commits"))
        return self.spark.read.parquet(newest).first()["versions"] if newest else {}

    def commit(self, versions: dict[str, list[str]]) -> None:
        row = self.spark.createDataFrame([(versions,)], "versions map<string, array<string>>")
        replace_table(row.coalesce(1), self.layout.meta("commits"))

    def table(self, name: str, versions: dict[str, list[str]] | None = None) -> DataFrame:
        """The rows of a table, named as in a full refresh, as of the last finished run."""
        versions = self.versions() if versions is None else versions
        folders = [f for key, found in versions.items() if key.partition("/")[0] == name for f in found]
        if not folders:
            raise FileNotFoundError(f"no finished run has written {name}")
        return self.spark.read.parquet(*folders)

    def ledger(self) -> DataFrame:
        """One row per delivery taken: its new lines, how many were rejected, and their sale dates."""
        versions = self.versions()
        if "ledger" not in versions:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.table("ledger", versions).select(*LEDGER_COLUMNS)


def _month(column: str) -> F.Column:
    """Month as a folder name that is never read back as a number."""
    return F.date_format(column, "'m'yyyyMM")


def _add_sales(store: RefreshStore, versions: dict, table: str, rows: DataFrame) -> DataFrame:
    """Writes new rows, given in ranges, by month, and months that have many versions as one; returns the new rows."""

    def write(df: DataFrame, in_ranges: bool = False) -> tuple[str, list[str]]:
        by_month = df.withColumn("month", _month("sale_date"))
        path = store.layout.silver(table)
        folder = replace_table(by_month, path, partition_by=["month"], sort_by=CLUSTER_ORDER, metrics={}, in_ranges=in_ranges)["path"]
        return folder, partition_values(store.spark, folder, "month")

    folder, months = write(rows, in_ranges=True)
    # Without new rows there are no files to take the columns from.
    added = store.spark.read.schema(rows.schema).parquet(folder)
    for month in months:
        versions.setdefault(f"{table}/{month}", []).append(f"{folder}/month={month}")
    full = [key for key in versions if key.startswith(f"{table}/") and len(versions[key]) > MOST_VERSIONS]
    if full:
        folder, months = write(store.spark.read.parquet(*(f for key in full for f in versions[key])))
        versions |= {f"{table}/{month}": [f"{folder}/month={month}"] for month in months}
    return added


def _add_to_mart(store: RefreshStore, versions: dict, mart: tuple, new_sales: DataFrame) -> dict[str, list[str]]:
    """Writes the partial sums of a mart with those of new sales added, and the mart; returns both folders."""
    name, keys, partials_of, finish = mart
    sums = partials_of(new_sales)
    if f"{name}_sums" in versions:
        stored = store.table(f"{name}_sums", versions)
        sums = marts.merge_partials(stored.unionByName(sums), keys)
    written = replace_table(sums, store.layout.meta(f"{name}_sums"), metrics={})["path"]
    rows = finish(store.spark.read.parquet(written))
    return {f"{name}_sums": [written], name: [replace_table(rows, store.layout.gold(name), metrics={})["path"]]}


def _ledger_rows(deliveries: DataFrame, lines: DataFrame, clean: DataFrame) -> DataFrame:
    """The ledger rows of a run: the new lines of a file count for its earliest delivery."""
    landed = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
    dates = clean.groupBy("source_file", "sale_date").agg(F.count(F.lit(1)).alias("n"))
    dates = dates.groupBy("source_file").agg(F.sum("n").alias("kept"), F.count(F.lit(1)).alias("dates"))
    first = F.row_number().over(Window.partitionBy("source_file").orderBy("landed_at")) == 1
    counted = deliveries.withColumn("first", first).join(landed, "source_file", "left").join(dates, "source_file", "left")
    count = lambda c: F.when(F.col("first"), F.coalesce(c, F.lit(0))).otherwise(F.lit(0)).cast("long")
    kept = F.coalesce("kept", F.lit(0))
    return counted.select(
        "source_file", "landed_at", count(F.col("lines")).alias("new_lines"),
        count(F.col("lines") - kept).alias("rejected_lines"), count(F.col("dates")).alias("sale_dates"),
    )


def refresh_from_deliveries(store: RefreshStore, raw_sales: DataFrame, raw_products: DataFrame, deliveries: DataFrame) -> None:
    """One run: brings every table up to date with the lines of ``deliveries`` (source_file, landed_at).

    Lines that an earlier run has taken, as when a file is delivered again, add nothing.
    """
    spark, layout, versions = store.spark, store.layout, store.versions()
    bases = reserve_row_ids(spark, layout, [BRONZE_SALES, BRONZE_PRODUCTS], scan_tasks(raw_sales))
    products = with_audit_columns(product_lines(raw_products), bases[BRONZE_PRODUCTS], "sku_details")
    versions[BRONZE_PRODUCTS] = [replace_table(products, layout.bronze(BRONZE_PRODUCTS), metrics={})["path"]]

    files = deliveries.select("source_file").distinct()
    lines = spread_lines(raw_sales.join(F.broadcast(files), "source_file", "left_semi"))
    if "ledger" in versions:
        before = store.table("ledger", versions).join(files, "source_file", "left_semi")
        holding = [row[0] for row in before.select("lines_in").distinct().collect()]
        if holding:
            lines = lines.join(spark.read.parquet(*holding).select(*LINE_KEY), list(LINE_KEY), "left_anti")
    landed = replace_table(with_audit_columns(lines, bases[BRONZE_SALES]), layout.bronze(BRONZE_SALES), metrics={})["path"]
    versions.setdefault(BRONZE_SALES, []).append(landed)
    lines = spark.read.parquet(landed)

    loaded = F.current_timestamp()
    silver_products = clean_products(store.table(BRONZE_PRODUCTS, versions), keep=("_loaded_at",))
    silver_products = silver_products.withColumnRenamed("_loaded_at", "_bronze_loaded_at").withColumn("_silver_loaded_at", loaded)
    line = F.xxhash64(*(c for c in silver_products.columns if c[0] != "_")).cast("decimal(20,0)")
    written = replace_table(silver_products, layout.silver(SILVER_PRODUCTS), metrics={"all_lines": F.sum(line)})
    versions[SILVER_PRODUCTS] = [written["path"]]
    listed = [f"{written['rows']} {written['all_lines']}"]
    silver_products = store.table(SILVER_PRODUCTS, versions)

    clean = clean_sales(in_date_ranges(lines), deduplicate=False, keep=("_row_id",), dated=True).withColumn("_silver_loaded_at", loaded)
    clean = new_sales = _add_sales(store, versions, SILVER_SALES, clean)
    if versions.get("product_list", listed) != listed:
        versions = {k: v for k, v in versions.items() if k.partition("/")[0] != SILVER_ENRICHED and not k.endswith("_sums")}
        clean = store.table(SILVER_SALES, versions).drop("month")
    versions["product_list"] = listed
    enriched = enrich_sales(clean, F.broadcast(silver_products)).withColumn("_silver_loaded_at", loaded)
    enriched = _add_sales(store, versions, SILVER_ENRICHED, enriched)
    with ThreadPoolExecutor(len(MARTS)) as pool:  # Spark runs these small jobs side by side
        running = [pool.submit(_add_to_mart, store, versions.copy(), mart, enriched) for mart in MARTS]
        for folders in [task.result() for task in running]:
            versions |= folders

    rows = _ledger_rows(deliveries, lines, new_sales).withColumn("lines_in", F.lit(landed))
    versions.setdefault("ledger", []).append(replace_table(rows, layout.meta("ledger"), metrics={})["path"])
    store.commit(versions)


def refresh_incrementally(
    spark: SparkSession, raw_sales: DataFrame, raw_products: DataFrame, landed_files: DataFrame, root: str, runs: int = 3
) -> RefreshStore:
    """Takes what has landed since the last call, oldest first, in ``runs`` runs, then files that the log lacks.

    How deliveries fall into runs changes nothing in the tables.
    """
    store = RefreshStore(spark, root)
    listed = landed_files.select("source_file", "landed_at").distinct()
    taken = store.ledger().select("source_file", "landed_at")
    new = listed.join(taken, ["source_file", "landed_at"], "left_anti")
    for group in landing_groups(new, runs):
        if not group.isEmpty():
            refresh_from_deliveries(store, raw_sales, raw_products, group)
    unlisted = raw_sales.select("source_file").distinct().join(listed, "source_file", "left_anti")
    unlisted = unlisted.join(taken, "source_file", "left_anti").withColumn("landed_at", F.lit(None).cast("timestamp"))
    if not unlisted.isEmpty() or not store.versions():
        refresh_from_deliveries(store, raw_sales, raw_products, unlisted)
    return store
