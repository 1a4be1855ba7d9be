"""Incremental maintenance of the daily mart from newly landed files.

Instead of rebuilding, each run takes the files landed since the previous
run, keeps only lines never merged before, aggregates them into additive
daily partials and adds those to the stored partials. Every run writes new
versions and deletes nothing:

- ``state/version=...``: the additive daily partials after a run;
- ``ledger/version=.../file_window=<yyyyMM>``: line keys merged by a run,
  partitioned by the month in the file name so a run reads only the ledger
  months its files can touch;
- ``deliveries/version=...``: the log entries of the deliveries that a run took;
- ``commits/version=...``: one row per finished run naming the versions it wrote. A run counts only once its commit row exists, so the versions of
  an interrupted run are never read, and rerunning it writes fresh ones.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import clean_products, clean_sales
from tallyhouse.operators.enrich import enrich_sales
from tallyhouse.operators.files import file_window_start
from tallyhouse.operators.marts import (
    DAILY_KEYS,
    daily_partials,
    finish_daily,
    merge_daily_partials,
)
from tallyhouse.sources.tables import (
    VERSION_COLUMN,
    committed_versions,
    latest_version,
    replace_table,
    version_of,
)
from tallyhouse.schemas import LINE_KEY, SALES_RAW
from tallyhouse.sources.landing import landed_lines

MERGE_RESULT_COLUMNS = [
    "sale_date",
    "channel",
    "total_transactions",
    "total_revenue",
    "total_returns",
    "total_refunds",
    "return_rate_pct",
    "avg_order_value",
]


class DailyMergeStore:
    """The stored daily partials, the merged-line ledger and the commit log."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def commits(self) -> list[dict]:
        """Committed runs, oldest first: run number and the versions it wrote."""
        paths = committed_versions(self.spark, f"{self.folder}/commits")
        if not paths:
            return []
        rows = self.spark.read.parquet(*paths).collect()
        return sorted((r.asDict() for r in rows), key=lambda r: r["run"])

    def _newest(self) -> dict | None:
        version = latest_version(self.spark, f"{self.folder}/commits")
        return self.spark.read.parquet(version).first().asDict() if version else None

    def next_run(self) -> int:
        last = self._newest()
        return last["run"] + 1 if last else 1

    def state(self) -> DataFrame | None:
        last = self._newest()
        return self.spark.read.parquet(last["state"]) if last else None

    def _written(self, table: str) -> DataFrame | None:
        """What committed runs wrote to ``table``: one scan that skips the folders of all other versions."""
        versions = [version_of(c[table]) for c in self.commits() if c[table]]
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.folder}/{table}").filter(F.col(VERSION_COLUMN).isin(versions))

    def merged_lines(self, windows: list[str]) -> DataFrame | None:
        """Line keys merged by committed runs; only the folders of the given file months are read."""
        done = self._written("ledger")
        return None if done is None else done.filter(F.col("file_window").isin(windows))

    def new_deliveries(self, landed_files: DataFrame) -> DataFrame:
        """(source_file, landed_at) of the deliveries that no committed run took, whenever they landed."""
        listed = landed_files.select("source_file", "landed_at").filter("landed_at is not null")
        done = self._written("deliveries")
        return listed if done is None else listed.join(done, ["source_file", "landed_at"], "left_anti")

    def write_run(self, run: int, partials: DataFrame, merged: DataFrame, deliveries: DataFrame | None) -> None:
        def write(df: DataFrame, table: str, **options) -> str | None:
            written = replace_table(df, f"{self.folder}/{table}", metrics={}, **options)
            return written["path"] if written["rows"] or table == "state" else None

        ledger = write(merged, "ledger", partition_by=["file_window"])
        taken = None if deliveries is None else write(deliveries, "deliveries")
        row = (run, write(partials, "state"), ledger, taken)
        commit = self.spark.createDataFrame([row], "run int, state string, ledger string, deliveries string")
        replace_table(commit.coalesce(1), f"{self.folder}/commits")


def _file_window(source_file: F.Column) -> F.Column:
    """Month of a file name such as m202301, never read back as a number; ``none`` without a date."""
    return F.coalesce(F.date_format(file_window_start(source_file), "'m'yyyyMM"), F.lit("none"))


def merge_lines(
    spark: SparkSession,
    lines: DataFrame,
    products: DataFrame,
    store: DailyMergeStore,
    deliveries: DataFrame | None = None,
) -> int:
    """Merges landed lines into the stored daily partials; returns the run number.

    ``deliveries`` are the landing-log entries that the lines came with.
    Lines already merged by a committed run (an earlier delivery of the same
    file, or a repeat of this run) are skipped, so repeating a run changes
    nothing. Only the ledger months named by this run's files are read.
    """
    run = store.next_run()
    window = _file_window(F.col("source_file")).alias("file_window")
    windows = [r[0] for r in lines.select(window).distinct().collect()]
    new = landed_lines(lines.select(*SALES_RAW.fieldNames())).select("*", window)
    done = store.merged_lines(windows)
    if done is not None:
        new = new.join(done.select(*LINE_KEY, "file_window"), [*LINE_KEY, "file_window"], "left_anti")
    new = new.cache()
    enriched = enrich_sales(
        clean_sales(new.drop("file_window"), deduplicate=False), clean_products(products)
    )
    delta = daily_partials(enriched)
    current = store.state()
    partials = delta if current is None else merge_daily_partials(current.unionByName(delta))
    store.write_run(run, partials, new.select(*LINE_KEY, "file_window"), deliveries)
    new.unpersist()
    return run


def landing_groups(deliveries: DataFrame, runs: int) -> Iterator[DataFrame]:
    """Cuts (source_file, landed_at) into ``runs`` consecutive groups at approximate quantiles of ``landed_at``."""
    timed = deliveries.withColumn("t", F.col("landed_at").cast("double"))
    probs = [i / runs for i in range(1, runs)]
    cuts = timed.agg(F.percentile_approx("t", probs, 10_000).alias("c")).first()["c"] if probs else []
    bounds = [None, *sorted(set(cuts or [])), None]
    for low, high in zip(bounds, bounds[1:]):
        after = F.lit(True) if low is None else F.col("t") > low
        until = F.lit(True) if high is None else F.col("t") <= high
        yield timed.filter(after & until).drop("t")


def merge_daily_sales_in_runs(
    spark: SparkSession,
    raw: DataFrame,
    products: DataFrame,
    landed_files: DataFrame,
    folder: str,
    runs: int = 4,
) -> DataFrame:
    """Catches the stored daily mart up with what landed since the last call, run by run.

    Deliveries that no earlier run took are taken in ``landed_at`` order and cut into ``runs``
    consecutive groups at approximate quantiles of their landing times; each
    group is one merge run over the lines of its files. Lines of files the
    landing log does not list are merged last. Returns the final stored mart.
    """
    store = DailyMergeStore(spark, folder)
    for taken in landing_groups(store.new_deliveries(landed_files), runs):
        merge_lines(spark, raw.join(taken, "source_file", "left_semi"), products, store, taken)
    listed = landed_files.filter("landed_at is not null").select("source_file").distinct()
    unlisted = raw.join(listed, "source_file", "left_anti")
    merge_lines(spark, unlisted, products, store)
    return stored_daily_mart(store)


def stored_daily_mart(store: DailyMergeStore) -> DataFrame:
    """The daily mart as of the last committed run."""
    state = store.state()
    if state is None:
        raise ValueError("no committed merge run yet")
    return finish_daily(state.select(*DAILY_KEYS, *[c for c in state.columns if c not in DAILY_KEYS])).select(
        *MERGE_RESULT_COLUMNS
    )
