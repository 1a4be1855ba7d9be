"""Streaming maintenance of bronze, the daily mart, alerts and weekly revenue.

Each job reads a folder that landed sales files keep arriving in, as a
file stream with the explicit all-text schema. Exactly-once results across
restarts and re-deliveries come from three things together:

- the checkpoint records which files each micro-batch took, so a restart resumes
  where it stopped;
- every line key (source_file, line_no) that a batch brings is kept, as one bit, in a
  table next to the output, so a line arriving again, in a re-delivered file or after
  a restart, is dropped (``new_lines``);
- sinks write each micro-batch as new table versions and commit them, with
  the line keys, by batch id (``tallyhouse.streaming.sinks``), so a batch replayed after a
  failure is recognised and never counted twice, and nothing is deleted.

Lines of files that come once are not shuffled to be told apart. Aggregate outputs are
keyed by calendar (dates x channels, weeks x cities): each batch adds its sums to the
stored ones, which costs little whatever the data volume.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.cleaning import clean_products, clean_sales
from tallyhouse.operators.enrich import enrich_sales
from tallyhouse.operators.marts import DAILY_KEYS, daily_partials, finish_daily, merge_partials
from tallyhouse.operators.quality import ANOMALY_COLUMNS, anomalies
from tallyhouse.sources.landing import landed_lines, line_bit, line_bits, line_word
from tallyhouse.sources.tables import replace_table
from tallyhouse.streaming.sinks import BatchLog, read_committed
from tallyhouse.schemas import SALES_RAW


def sales_stream(
    spark: SparkSession,
    landing_dir: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Landed sales lines as a stream, one micro-batch per group of new files.

    A limit in bytes suits files of any size: small ones are taken together, so the
    fixed costs of a batch do not grow with their number.
    """
    reader = spark.readStream.schema(SALES_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(landing_dir).select(*SALES_RAW.fieldNames())


MOST_VERSIONS = 8  # of the line keys, before they are merged into one


def _of_files(lines: DataFrame, files: DataFrame, how: str) -> DataFrame:
    return lines.join(F.broadcast(files), lines["source_file"].eqNullSafe(files["source_file"]), how)


def new_lines(batch: DataFrame, folder: str, seen: list[str]) -> tuple[DataFrame, list[str]]:
    """The lines of a micro-batch that are in none before it, each once, and where all line keys are now.

    ``seen`` are the versions of the table at ``folder`` that hold the keys of earlier
    batches. Keys of any age are kept, so the first delivery of an old file is never taken for
    a repeated one. Only files that repeat lines or that an earlier batch had too are shuffled.
    """
    spark = batch.sparkSession
    written = replace_table(line_bits(batch), folder, metrics={})["path"]
    bits = spark.read.parquet(written)
    sizes = bits.groupBy("source_file").agg(F.sum("n").alias("rows"), F.sum(F.bit_count("bits")).alias("lines"))
    files = sizes.filter("rows > lines").select("source_file")
    if not seen:
        again = landed_lines(_of_files(batch, files, "left_semi"))
        return again.unionByName(_of_files(batch, files, "left_anti")), [written]

    earlier = spark.read.parquet(*seen)
    known = _of_files(earlier, sizes.select("source_file"), "left_semi")
    files = files.unionByName(known.select("source_file")).distinct()
    again = landed_lines(_of_files(batch, files, "left_semi")).withColumns({"_word": line_word(), "_bit": line_bit()})
    same = again["source_file"].eqNullSafe(known["source_file"]) & again["_word"].eqNullSafe(known["word"])
    again = again.join(known, same & (again["_bit"].bitwiseAND(known["bits"]) != 0), "left_anti").drop("_word", "_bit")
    seen = [*seen, written]
    if len(seen) > MOST_VERSIONS:
        merged = spark.read.parquet(*seen).groupBy("source_file", "word").agg(F.bit_or("bits").alias("bits"), F.sum("n").alias("n"))
        seen = [replace_table(merged, folder, metrics={})["path"]]
    return again.unionByName(_of_files(batch, files, "left_anti")), seen


def _start(
    stream: DataFrame,
    folder: str,
    commits: str,
    checkpoint: str,
    write: Callable[[DataFrame, dict | None], dict],
    available_now: bool,
) -> StreamingQuery:
    """Calls ``write`` with the new lines of each micro-batch and the last commit row, and commits what it returns."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        log = BatchLog(batch.sparkSession, folder, commits)
        last = log.newest()
        if last and last["batch"] >= batch_id:
            return
        batch.persist()  # so that the landed files are read once
        try:
            lines, seen = new_lines(batch, f"{folder}/seen", last["seen"] if last else [])
            log.commit(batch=batch_id, seen=seen, **write(lines, last))
        finally:
            batch.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return writer.trigger(**trigger).start()


# --- bronze ingest -----------------------------------------------------------------

_BRONZE_COMMITS = "batch long, seen array<string>, lines string, rows long, high_water long"


def start_bronze_ingest(
    stream: DataFrame,
    bronze_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Appends every new landed line to the bronze table, exactly once.

    Each micro-batch gets row ids above every id earlier batches handed out
    (the high-water mark is part of each batch's commit row), so ids stay
    unique and are never reused; committed batches are never rewritten.
    """

    def write(lines: DataFrame, last: dict | None) -> dict:
        base = last["high_water"] + 1 if last else 0
        out = lines.withColumns(
            {
                "_row_id": F.monotonically_increasing_id() + F.lit(base),
                "_loaded_at": F.current_timestamp(),
            }
        )
        written = replace_table(out, f"{bronze_dir}/lines", metrics={"top": F.max("_row_id")})
        top = written["top"]
        return {"lines": written["path"], "rows": written["rows"], "high_water": int(top) if top is not None else base - 1}

    return _start(stream, bronze_dir, _BRONZE_COMMITS, checkpoint, write, available_now)


def read_stream_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The bronze table written by ``start_bronze_ingest``."""
    log = BatchLog(spark, bronze_dir, _BRONZE_COMMITS)
    lines = read_committed(spark, f"{bronze_dir}/lines", [r["lines"] for r in log.committed()])
    if lines is None:
        raise FileNotFoundError(f"no committed batch in {bronze_dir}")
    return lines.select(*SALES_RAW.fieldNames(), "_row_id", "_loaded_at")


# --- calendar-keyed aggregates -------------------------------------------------------


_SUM_COMMITS = "batch long, seen array<string>, sums string"


def _add_sums(folder: str, keys: list[str], sums_of: Callable[[DataFrame], DataFrame]):
    """A writer that adds the sums of a batch's lines to those of all earlier batches."""

    def write(lines: DataFrame, last: dict | None) -> dict:
        sums = sums_of(lines)
        if last:
            sums = merge_partials(lines.sparkSession.read.parquet(last["sums"]).unionByName(sums), keys)
        return {"sums": replace_table(sums, f"{folder}/sums", metrics={})["path"]}

    return write


def _read_sums(spark: SparkSession, folder: str) -> DataFrame:
    last = BatchLog(spark, folder, _SUM_COMMITS).newest()
    if last is None:
        raise FileNotFoundError(f"no committed batch in {folder}")
    return spark.read.parquet(last["sums"])


def _enriched(lines: DataFrame, products: DataFrame) -> DataFrame:
    return enrich_sales(clean_sales(lines, deduplicate=False), clean_products(products))


def start_daily_sales(
    stream: DataFrame,
    products: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keeps the daily mart's additive parts current as lines arrive.

    A late line simply updates its own date: every (date, channel) group is kept,
    which is bounded by the calendar. The rate and
    mean are derived when the mart is read (``read_stream_daily_sales``).
    """
    write = _add_sums(out_dir, DAILY_KEYS, lambda lines: daily_partials(_enriched(lines, products)))
    return _start(stream, out_dir, _SUM_COMMITS, checkpoint, write, available_now)


STREAM_DAILY_COLUMNS = [
    "sale_date",
    "channel",
    "total_transactions",
    "total_revenue",
    "total_returns",
    "total_refunds",
    "return_rate_pct",
    "avg_order_value",
]


def read_stream_daily_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """The daily mart as of the last finished micro-batch."""
    return finish_daily(_read_sums(spark, out_dir)).select(*STREAM_DAILY_COLUMNS)


def start_weekly_city_revenue(
    stream: DataFrame,
    products: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Weekly sales, revenue and returns per city, updated as lines arrive."""

    def weekly(lines: DataFrame) -> DataFrame:
        return _enriched(lines, products).groupBy("week_start", "city").agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("total_revenue").alias("revenue"),
            F.count_if("is_returned").alias("returns"),
        )

    write = _add_sums(out_dir, ["week_start", "city"], weekly)
    return _start(stream, out_dir, _SUM_COMMITS, checkpoint, write, available_now)


def read_stream_weekly_city_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_sums(spark, out_dir).select(
        "week_start", "city", "transactions", "revenue", "returns"
    )


# --- alerts ---------------------------------------------------------------------------


def start_anomaly_alerts(
    stream: DataFrame,
    alerts_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Appends one alert per arriving line that breaks a charge or payment rule."""

    def write(lines: DataFrame, last: dict | None) -> dict:
        alerts = anomalies(clean_sales(lines, deduplicate=False))
        written = replace_table(alerts, f"{alerts_dir}/alerts", metrics={})
        return {"alerts": written["path"], "rows": written["rows"]}

    return _start(stream, alerts_dir, _ALERT_COMMITS, checkpoint, write, available_now)


_ALERT_COMMITS = "batch long, seen array<string>, alerts string, rows long"


def read_anomaly_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """Every alert raised so far, one per flagged line."""
    log = BatchLog(spark, alerts_dir, _ALERT_COMMITS)
    alerts = read_committed(spark, f"{alerts_dir}/alerts", [r["alerts"] for r in log.committed()])
    if alerts is None:
        raise FileNotFoundError(f"no committed batch in {alerts_dir}")
    return alerts.select(*ANOMALY_COLUMNS)
