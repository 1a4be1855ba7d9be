"""Streaming daily mart with bounded state, finalised dates and a late-line table.

Spark's built-in event-time watermark drops too-late rows silently, but here
they must be kept for review, so the watermark is tracked by the sink
itself, per micro-batch, with the same rule Spark uses: the largest sale
date seen so far minus an allowed lateness.

For each micro-batch (all DataFrame operations, run on the cluster):

1. lines dated before the current watermark are too late: they go to the
   ``late`` table and nowhere else;
2. the other lines are de-duplicated against the keys already counted for
   still-open dates, aggregated into additive daily partials and added to
   the open partials;
3. the watermark advances; open dates that fall below it are final: their
   mart rows are appended to ``final`` and they leave the open state, along
   with their line keys.

State therefore holds only dates inside the lateness window, whatever the
volume of the stream. Each batch writes new versions of its outputs and
state and then a commit row naming them (``tallyhouse.streaming.sinks``);
a replayed batch that already committed is skipped, and nothing is deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.cleaning import clean_products, clean_sales
from tallyhouse.operators.enrich import enrich_sales
from tallyhouse.operators.marts import (
    DAILY_SALES_COLUMNS,
    daily_partials,
    finish_daily,
    merge_daily_partials,
)
from tallyhouse.sources.tables import replace_table
from tallyhouse.streaming.sinks import BatchLog, read_committed
from tallyhouse.schemas import LINE_KEY
from tallyhouse.sources.landing import landed_lines_by_file


_COMMITS = (
    "batch long, watermark date, open string, seen string, final string, late string"
)


def process_batch(
    batch: DataFrame,
    batch_id: int,
    products: DataFrame,
    folder: str,
    lateness_days: int,
) -> None:
    """One micro-batch of the watermarked daily mart; see the module notes."""
    spark = batch.sparkSession
    log = BatchLog(spark, folder, _COMMITS)
    prev = log.newest()
    if prev and prev["batch"] >= batch_id:
        return
    watermark = prev["watermark"] if prev else None
    cleaned = clean_sales(landed_lines_by_file(batch), deduplicate=False).cache()

    too_late = F.col("sale_date") < F.lit(watermark) if watermark else F.lit(False)
    late = replace_table(cleaned.filter(too_late), f"{folder}/late", metrics={})

    on_time = cleaned.filter(~too_late)
    seen = spark.read.parquet(prev["seen"]) if prev else None
    if seen is not None:
        on_time = on_time.join(seen.select(*LINE_KEY), list(LINE_KEY), "left_anti")
    on_time = on_time.cache()
    partials = daily_partials(enrich_sales(on_time, clean_products(products)))
    if prev is not None:
        partials = merge_daily_partials(spark.read.parquet(prev["open"]).unionByName(partials))

    newest = on_time.agg(F.max("sale_date")).first()[0]
    candidates = [w for w in (watermark, newest and newest - dt.timedelta(days=lateness_days)) if w]
    new_mark = max(candidates) if candidates else None
    final = F.col("sale_date") < F.lit(new_mark) if new_mark else F.lit(False)

    merged = partials.cache()
    finished = replace_table(finish_daily(merged.filter(final)), f"{folder}/final", metrics={})
    still_open = replace_table(merged.filter(~final), f"{folder}/open", metrics={})
    keys = on_time.select(*LINE_KEY, "sale_date")
    if seen is not None:
        keys = seen.select(*LINE_KEY, "sale_date").unionByName(keys)
    kept = replace_table(keys.filter(~final), f"{folder}/seen", metrics={})
    log.commit(
        batch=batch_id,
        watermark=new_mark,
        open=still_open["path"],
        seen=kept["path"],
        final=finished["path"],
        late=late["path"],
    )
    for df in (cleaned, on_time, merged):
        df.unpersist()


def start_watermarked_daily_sales(
    stream: DataFrame,
    products: DataFrame,
    folder: str,
    checkpoint: str,
    lateness_days: int = 35,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the watermarked daily mart over a stream of landed lines."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda b, i: process_batch(b, i, products, folder, lateness_days)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    return writer.start()


def read_watermarked_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Finalised mart rows plus the still-open dates, with an ``is_final`` flag."""
    done = BatchLog(spark, folder, _COMMITS).committed()
    if not done:
        raise FileNotFoundError(f"no committed micro-batch in {folder}")
    final = read_committed(spark, f"{folder}/final", [r["final"] for r in done])
    open_rows = finish_daily(spark.read.parquet(done[-1]["open"]))
    return final.select(*DAILY_SALES_COLUMNS).withColumn("is_final", F.lit(True)).unionByName(
        open_rows.withColumn("is_final", F.lit(False))
    )


def read_late_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned lines that arrived after their date was final, for review."""
    done = BatchLog(spark, folder, _COMMITS).committed()
    late = read_committed(spark, f"{folder}/late", [r["late"] for r in done])
    if late is None:
        raise FileNotFoundError(f"no committed micro-batch in {folder}")
    return late
