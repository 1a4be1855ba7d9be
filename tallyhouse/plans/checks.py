"""Post-load checks and hand-offs: conservation between layers, CSV exports
and the partitioned enriched layout."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.enrich import ENRICHED_COLUMNS
from tallyhouse.functions.parsing import normalize_sku
from tallyhouse.plans.layout import CLUSTER_ORDER
from tallyhouse.sources.tables import export_csv, read_csv_export, read_table, replace_table


class ReconciliationError(AssertionError):
    """Raised when a conservation check between layers fails."""


def _money_text(v) -> str:
    return str((Decimal(0) if v is None else Decimal(v)).quantize(Decimal("0.01")))


def layer_reconciliation(
    spark: SparkSession,
    landed_lines: DataFrame,
    clean: DataFrame,
    rejected: DataFrame,
    products: DataFrame,
    enriched: DataFrame,
    marts: dict[str, DataFrame],
    fail: bool = True,
) -> DataFrame:
    """Conservation checks between layers, one row per check.

    Each side is a single global aggregate (a partial count or sum per task
    and a one-row merge), so only scalars reach the driver. With ``fail``,
    any failed check raises ``ReconciliationError`` after the table is built.
    """
    landed = landed_lines.count()
    n_clean = clean.count()
    n_rejected = rejected.count()
    # Extra enriched rows: a cleaned sale of a code listed k times adds k - 1.
    listed = products.select(normalize_sku("sku").alias("sku")).groupBy("sku").agg(
        (F.count(F.lit(1)) - 1).alias("extra")
    ).filter(F.col("extra") > 0)
    extra = clean.join(listed, on="sku").agg(F.sum("extra")).first()[0] or 0
    e = enriched.agg(F.count(F.lit(1)), F.sum("total_revenue")).first()
    d = marts["daily_sales"].agg(F.sum("total_transactions"), F.sum("total_revenue")).first()
    s = marts["sku_performance"].agg(F.sum("total_transactions"), F.sum("total_revenue")).first()
    ev = marts["event_return_analysis"].agg(F.sum("transactions")).first()
    rows = [
        ("landed = cleaned + rejected", str(landed), str(n_clean + n_rejected)),
        ("enriched = cleaned + extra product matches", str(e[0]), str(n_clean + int(extra))),
        ("daily transactions", str(e[0]), str(d[0] or 0)),
        ("sku transactions", str(e[0]), str(s[0] or 0)),
        ("event transactions", str(e[0]), str(ev[0] or 0)),
        ("daily revenue", _money_text(e[1]), _money_text(d[1])),
        ("sku revenue", _money_text(e[1]), _money_text(s[1])),
    ]
    table = spark.createDataFrame(
        [(n, a, b, a == b) for n, a, b in rows],
        "check_name string, left_value string, right_value string, passed boolean",
    )
    failed = [n for n, a, b in rows if a != b]
    if fail and failed:
        raise ReconciliationError(f"layer checks failed: {', '.join(failed)}")
    return table


def export_marts(spark: SparkSession, marts: dict[str, DataFrame], root: str) -> DataFrame:
    """Writes each mart as a headed CSV folder and confirms it reads back unchanged.

    The read-back is compared with the mart as multisets (``exceptAll`` in
    both directions, on the small mart rows); any difference raises.
    """
    rows = []
    for name, mart in marts.items():
        written, version = export_csv(mart, f"{root.rstrip('/')}/{name}")
        back = read_csv_export(spark, version, mart.schema)
        if back.exceptAll(mart).limit(1).count() or mart.exceptAll(back).limit(1).count():
            raise AssertionError(f"export of {name} does not read back unchanged")
        rows.append((name, written, len(mart.columns)))
    return spark.createDataFrame(rows, "mart string, rows bigint, columns int")


def partitioned_enriched_write(spark: SparkSession, enriched: DataFrame, path: str) -> DataFrame:
    """Stores enriched sales with one partition per year, clustered for filters.

    Rows are range-partitioned on (year, date, product, city, channel) and
    sorted within each file, so a year filter reads one directory and date,
    product, city or channel filters skip row groups by their statistics; a
    hot city or date still spreads over several files. Returns rows per year,
    counted from the written files' metadata.
    """
    replace_table(
        enriched.select(*ENRICHED_COLUMNS),
        path,
        partition_by=["sale_year"],
        sort_by=CLUSTER_ORDER,
    )
    return (
        read_table(spark, path)
        .groupBy("sale_year")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.col("sale_year").cast("int"), "rows")
    )
