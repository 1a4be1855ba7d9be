"""Full-refresh loads of the bronze, silver and gold layers.

Each layer reads the previous layer's stored tables, so lineage is cut at
every layer and a failed run can simply be rerun: every write replaces its
table, and the contents depend only on the inputs. Row counts come from
Spark observations collected while writing, with no extra pass.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.config import DEFAULT_RULES, Rules
from tallyhouse.operators import marts
from tallyhouse.operators.cleaning import clean_products, clean_sales, valid_sales
from tallyhouse.operators.enrich import enrich_sales
from tallyhouse.plans.layout import CLUSTER_ORDER, Layout, read_if_exists
from tallyhouse.schemas import PRODUCT_TEXT_COLUMNS, SALES_RAW
from tallyhouse.sources.landing import scan_tasks, spread_lines
from tallyhouse.sources.tables import publish_version, read_table, replace_table

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)

RUN_LOG_DETAIL_SCHEMA = T.StructType(
    [
        *RUN_LOG_SCHEMA.fields,
        T.StructField("started_at", T.TimestampType()),
        T.StructField("seconds", T.DoubleType()),
    ]
)


@dataclass
class RunLog:
    """Rows written per table, with start time and duration."""

    entries: list[tuple[str, str, int, datetime, float]] = field(default_factory=list)

    def record(self, layer: str, table: str, write) -> int:
        started = datetime.now(timezone.utc).replace(tzinfo=None)
        t0 = time.perf_counter()
        rows = write()
        self.entries.append((layer, table, rows, started, time.perf_counter() - t0))
        return rows

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([e[:3] for e in self.entries], RUN_LOG_SCHEMA)

    def detail_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.entries, RUN_LOG_DETAIL_SCHEMA)

    def extend(self, other: "RunLog") -> None:
        self.entries.extend(other.entries)


# --- row ids ------------------------------------------------------------------

_HIGH_WATER = "row_id_high_water"


def reserve_row_ids(spark: SparkSession, layout: Layout, tables: list[str], read_tasks: int = 0) -> dict[str, int]:
    """Sets a range of row ids aside for each table and returns where it starts.

    The ranges are recorded before anything is written, so a load that fails never
    leaves its ids to the next one. A range has room for every id that a write
    after a shuffle can give out, and one that also takes rows from ``read_tasks`` tasks as they were read.
    """
    old = read_if_exists(spark, layout.meta(_HIGH_WATER))
    marks = {} if old is None else {r["table_name"]: r["high_water"] for r in old.collect()}
    bases = {table: marks.get(table, -1) + 1 for table in tables}
    shuffled = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.initialPartitionNum")
    span = (max(int(spark.conf.get(c, None) or 0) for c in shuffled) + read_tasks) << 33
    marks |= {table: base + span - 1 for table, base in bases.items()}
    rows = spark.createDataFrame(sorted(marks.items()), "table_name string, high_water long")
    replace_table(rows.coalesce(1), layout.meta(_HIGH_WATER))
    return bases


def with_audit_columns(
    df: DataFrame, row_id_base: int, source_file: str | None = None
) -> DataFrame:
    """Adds a unique ``_row_id`` above ``row_id_base``, ``_loaded_at`` and,
    when given, ``_source_file``.

    Ids come from ``monotonically_increasing_id`` (unique, not dense,
    computed on the executors with no shuffle of its own) from the start of
    a range that ``reserve_row_ids`` set aside.
    """
    out = df.withColumns(
        {
            "_row_id": F.monotonically_increasing_id() + F.lit(row_id_base),
            "_loaded_at": F.current_timestamp(),
        }
    )
    if source_file is not None:
        out = out.withColumn("_source_file", F.lit(source_file))
    return out


# --- layers ---------------------------------------------------------------------

BRONZE_SALES = "sales_raw"
BRONZE_PRODUCTS = "sku_details_raw"
SILVER_PRODUCTS = "sku_details_cleaned"
SILVER_SALES = "sales_cleaned"
SILVER_ENRICHED = "sales_enriched"
GOLD_MARTS = ("daily_sales", "sku_performance", "city_performance", "event_return_analysis")


def load_bronze(
    spark: SparkSession,
    raw_sales: DataFrame,
    raw_products: DataFrame,
    layout: Layout,
    products_source: str = "sku_details",
) -> RunLog:
    """Lands sales lines and product lines as untouched text with audit columns.

    Each landed sales line is kept exactly once (a re-delivered file adds
    nothing); product lines are all kept, repeated ones included. Values that
    would not parse later are never rejected here.
    """
    log = RunLog()
    bases = reserve_row_ids(spark, layout, [BRONZE_SALES, BRONZE_PRODUCTS], scan_tasks(raw_sales))

    def land(table: str, df: DataFrame, source_file: str | None = None) -> int:
        return replace_table(with_audit_columns(df, bases[table], source_file), layout.bronze(table))

    sales = spread_lines(raw_sales.select(*SALES_RAW.fieldNames()))
    log.record("bronze", BRONZE_SALES, lambda: land(BRONZE_SALES, sales))
    products = product_lines(raw_products)
    log.record("bronze", BRONZE_PRODUCTS, lambda: land(BRONZE_PRODUCTS, products, products_source))
    return log


def product_lines(raw_products: DataFrame) -> DataFrame:
    """Every product line as text, shuffled so that reserved row ids suffice."""
    return raw_products.select(*[F.col(c).cast("string") for c in PRODUCT_TEXT_COLUMNS]).repartition("sku")


def load_silver(spark: SparkSession, layout: Layout, rules: Rules = DEFAULT_RULES) -> RunLog:
    """Rebuilds cleaned products, cleaned sales and enriched sales from bronze.

    Bronze already holds one row per line, so the only shuffle of the sales is
    the one that clusters them by date, product, city and channel within each
    year. It moves the narrow landed text, so that finding the ranges parses only dates.
    Enrichment reads the stored cleaned tables back, in the ranges that they are
    stored in; the enriched table is stored once for every gold mart.
    """
    log = RunLog()
    loaded = F.current_timestamp()
    bronze_products = read_table(spark, layout.bronze(BRONZE_PRODUCTS))
    products = (
        clean_products(bronze_products, rules, keep=("_loaded_at",))
        .withColumnRenamed("_loaded_at", "_bronze_loaded_at")
        .withColumn("_silver_loaded_at", loaded)
    )
    log.record(
        "silver", SILVER_PRODUCTS, lambda: replace_table(products, layout.silver(SILVER_PRODUCTS))
    )

    bronze_sales = read_table(spark, layout.bronze(BRONZE_SALES))
    cleaned = clean_sales(
        in_date_ranges(bronze_sales, rules), rules, deduplicate=False, keep=("_row_id",), dated=True
    ).withColumn("_silver_loaded_at", loaded)
    log.record(
        "silver",
        SILVER_SALES,
        lambda: replace_table(
            cleaned, layout.silver(SILVER_SALES), partition_by=["sale_year"], sort_by=CLUSTER_ORDER, in_ranges=True
        ),
    )

    stored_clean = read_table(spark, layout.silver(SILVER_SALES))
    stored_products = read_table(spark, layout.silver(SILVER_PRODUCTS))
    enriched = enrich_sales(stored_clean, F.broadcast(stored_products)).withColumn("_silver_loaded_at", loaded)
    log.record(
        "silver",
        SILVER_ENRICHED,
        lambda: replace_table(
            enriched, layout.silver(SILVER_ENRICHED), partition_by=["sale_year"], sort_by=CLUSTER_ORDER, in_ranges=True
        ),
    )
    return log


def in_date_ranges(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Landed lines with a valid date and code, each task holding a range of ``CLUSTER_ORDER``."""
    return valid_sales(lines, rules).repartitionByRange(*CLUSTER_ORDER)


def read_enriched(spark: SparkSession, layout: Layout) -> DataFrame:
    """The stored enriched sales, columns in their defined order."""
    from tallyhouse.operators.enrich import ENRICHED_COLUMNS

    return read_table(spark, layout.silver(SILVER_ENRICHED)).select(*ENRICHED_COLUMNS)


def build_marts(enriched: DataFrame) -> dict[str, DataFrame]:
    """The four gold marts over the given enriched sales."""
    events = marts.event_return_analysis(enriched)
    return {
        "daily_sales": marts.daily_sales(enriched),
        "sku_performance": marts.sku_performance(enriched),
        "city_performance": marts.city_performance(enriched),
        "event_return_analysis": events,
    }


def load_gold(spark: SparkSession, layout: Layout, concurrent: int = 4) -> RunLog:
    """Rebuilds the four marts from the stored enriched table.

    The marts are independent reads of the enriched table, so their writes
    are submitted as concurrent Spark jobs (``concurrent`` at a time); the
    small final stages of one mart then overlap the scans of another. The new
    marts become current together once all are written; after a failure, which
    is raised, the earlier ones all stay.
    """
    marts_to_write = build_marts(read_enriched(spark, layout))
    logs = {name: RunLog() for name in marts_to_write}
    versions = []

    def write(name: str) -> int:
        written = replace_table(marts_to_write[name], layout.gold(name), metrics={}, publish=False)
        versions.append(written["path"])
        return written["rows"]

    with ThreadPoolExecutor(max_workers=max(1, concurrent)) as pool:
        running = [pool.submit(logs[n].record, "gold", n, lambda n=n: write(n)) for n in marts_to_write]
        for future in running:
            future.result()
    for version in versions:
        publish_version(spark, version)
    log = RunLog()
    for name in marts_to_write:
        log.extend(logs[name])
    return log


def refresh_all(
    spark: SparkSession,
    raw_sales: DataFrame,
    raw_products: DataFrame,
    layout: Layout,
    rules: Rules = DEFAULT_RULES,
) -> RunLog:
    """Runs bronze, silver and gold strictly in order and returns the run log.

    A failing layer raises before any later layer is written. The detailed
    log, with start times and seconds per table, is also stored under the
    root's ``_meta/run_log``.
    """
    log = RunLog()
    log.extend(load_bronze(spark, raw_sales, raw_products, layout))
    log.extend(load_silver(spark, layout, rules))
    log.extend(load_gold(spark, layout))
    log.detail_df(spark).coalesce(1).write.mode("append").parquet(layout.meta("run_log"))
    return log
