"""Checks of landed sales files against the landing log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import half_up_ratio, pct
from tallyhouse.sources.landing import line_counts

FILE_DATE_PATTERN = r"sales_(\d{8})"

_UNKNOWN = 2**63 - 1


def file_window_start(source_file: F.Column) -> F.Column:
    """First day of a file's business window: the eight digits after ``sales_``."""
    return F.try_to_date(F.regexp_extract(source_file, FILE_DATE_PATTERN, 1), "yyyyMMdd")


def file_sender(source_file: F.Column) -> F.Column:
    """Sending system: the text before the first ``/`` of the file name."""
    return F.substring_index(source_file, "/", 1)


def _deliveries(landed_files: DataFrame) -> DataFrame:
    return landed_files.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("landed_at").alias("first_landed_at"),
        # The earliest delivery's declared count; on an equal landing time the
        # larger one. Negating makes "larger" sort first; an unknown count
        # sorts after every known one.
        F.min(
            F.struct(
                F.col("landed_at"),
                F.coalesce(-F.col("declared_rows"), F.lit(_UNKNOWN)).alias("neg"),
            )
        )["neg"].alias("_neg_declared"),
    )


def file_reconciliation(raw: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Every landed sales file against the landing log, with a status.

    Distinct lines are counted exactly, as bits (``line_counts``), so neither a file's
    lines nor a row for each line are kept in memory; both sides
    are reduced to one row per file before the full outer join.
    """
    present = line_counts(raw).withColumnRenamed("copies", "_rows")
    log = _deliveries(landed_files)
    joined = log.join(present, on="source_file", how="full_outer")
    deliveries = F.coalesce(F.col("deliveries"), F.lit(0)).cast("long")
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("long")
    declared = F.when(F.col("_neg_declared") != _UNKNOWN, -F.col("_neg_declared")).cast("long")
    repeated = (F.coalesce(F.col("_rows"), F.lit(0)) - lines).cast("long")
    status = (
        F.when(deliveries == 0, F.lit("unlisted"))
        .when(lines == 0, F.lit("missing"))
        .when(declared.isNull(), F.lit("unknown"))
        .when(lines < declared, F.lit("short"))
        .when(lines > declared, F.lit("over"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "source_file",
        deliveries.alias("deliveries"),
        "first_landed_at",
        declared.alias("declared_rows"),
        lines.alias("lines"),
        repeated.alias("repeated_lines"),
        status.alias("status"),
    )


def late_sales_by_file(clean: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Late-arriving sales per file: cleaned lines dated before the file's window.

    ``clean`` holds one row per distinct line, so counting rows counts lines.
    """
    window_start = file_window_start(F.col("source_file"))
    lines = clean.select("source_file", "line_no", "sale_date").withColumn(
        "window_start", window_start
    )
    late = F.col("sale_date") < F.col("window_start")
    per_file = lines.groupBy("source_file", "window_start").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late).alias("late_lines"),
        F.coalesce(
            F.max(F.when(late, F.datediff("window_start", "sale_date"))), F.lit(0)
        ).alias("max_days_late"),
    )
    first_landing = landed_files.groupBy("source_file").agg(
        F.min("landed_at").alias("first_landed_at")
    )
    return per_file.join(first_landing, on="source_file", how="left").select(
        "source_file",
        file_sender(F.col("source_file")).alias("sender"),
        "window_start",
        "lines",
        "late_lines",
        F.col("max_days_late").cast("int").alias("max_days_late"),
        "first_landed_at",
    )


def _utc_date(ts: F.Column) -> F.Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def sender_landing_lag(landed_files: DataFrame) -> DataFrame:
    """How long each sending system takes to deliver its files.

    Per sender: files listed, deliveries (re-deliveries included), files
    delivered more than once, and the mean and largest number of days from
    a file's window start (the date in its name) to its first landing.
    """
    per_file = landed_files.groupBy("sender", "source_file").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("landed_at").alias("first_landed_at"),
    ).withColumn(
        "days_to_land",
        F.datediff(_utc_date(F.col("first_landed_at")), file_window_start(F.col("source_file"))),
    )
    agg = per_file.groupBy("sender").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("deliveries").alias("deliveries"),
        F.count_if(F.col("deliveries") > 1).alias("redelivered_files"),
        F.sum("days_to_land").alias("_days"),
        F.count("days_to_land").alias("_dated"),
        F.max("days_to_land").alias("max_days_to_land"),
    )
    return agg.select(
        "sender",
        "files",
        "deliveries",
        "redelivered_files",
        half_up_ratio("_days", "_dated", 2, 12).alias("avg_days_to_land"),
        "max_days_to_land",
    )


def revenue_restatement(enriched: DataFrame, landed_files: DataFrame) -> DataFrame:
    """How each sales month's revenue grew as its files landed.

    ``enriched`` must keep ``source_file``. Sales count in the month (UTC) in
    which their file first landed; those of unlisted files have no landing
    month and come last. Sales are summed per month and file before the join.
    """
    per_file = enriched.groupBy("month_start", "source_file").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("total_revenue").alias("revenue")
    )
    first = landed_files.groupBy("source_file").agg(F.min("landed_at").alias("first_landed_at"))
    landed_month = F.trunc(_utc_date(F.col("first_landed_at")), "month")
    monthly = (
        per_file.join(first, "source_file", "left")
        .groupBy("month_start", landed_month.alias("landed_month"))
        .agg(
            F.sum("transactions").alias("transactions"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(23,2)").alias("revenue"),
        )
    )
    month = Window.partitionBy("month_start")
    so_far = month.orderBy(F.col("landed_month").asc_nulls_last())
    running = F.sum("revenue").over(so_far).cast("decimal(23,2)")
    return monthly.withColumn("cumulative_revenue", running).withColumn(
        "reported_pct", pct("cumulative_revenue", F.sum("revenue").over(month), precision=12)
    )


def unreported_revenue(reconciled: DataFrame, rejected: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per sender and data fault: sales missing from reported revenue, and what they would have earned.

    ``reconciled`` are the rows of ``file_reconciliation``; ``enriched`` needs ``source_file``. A sale counts
    for the first fault that fits, and is worth the mean revenue of the sender's complete sales.
    Every input is reduced to a few rows per sender before anything is joined.
    """
    sender = file_sender(F.col("source_file")).alias("sender")
    short = F.greatest(F.coalesce(F.col("declared_rows") - F.col("lines"), F.lit(0)), F.lit(0))
    missing = reconciled.groupBy(sender).agg(F.sum(short).alias("sales")).withColumn("fault", F.lit("not received"))
    dropped = rejected.groupBy(sender).agg(F.count(F.lit(1)).alias("sales")).withColumn("fault", F.lit("rejected"))
    fault = (
        F.when(F.col("product_family").isNull(), F.lit("unknown product"))  # listed products always have a family
        .when(F.col("sku_price").isNull(), F.lit("no price"))
        .when(F.col("delivery_charges").isNull(), F.lit("no delivery charge"))
    )
    sold = enriched.groupBy(sender, fault.alias("fault")).agg(F.count(F.lit(1)).alias("sales"), F.sum("total_revenue").alias("revenue"))
    worth = sold.filter("fault is null").select("sender", (F.col("revenue").cast("double") / F.col("sales")).alias("mean"))
    faults = missing.unionByName(dropped).unionByName(sold.filter("fault is not null").drop("revenue")).filter("sales > 0")
    return faults.join(worth, "sender", "left").select("sender", "fault", "sales", (F.col("sales") * F.col("mean")).alias("estimated_revenue"))
