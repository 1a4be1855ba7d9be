"""Exactly-once ``foreachBatch`` sinks that never delete.

Each micro-batch writes its output as new table versions and then records a
commit row naming them, keyed by batch id. Spark replays only the last batch
after a restart, with the same id and input, so a batch is skipped if the newest
commit row has its id or a later one. Versions written by a batch that failed
before committing are never read. Readers only follow commit rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.tables import (
    VERSION_COLUMN,
    committed_versions,
    latest_version,
    replace_table,
    version_of,
)


class BatchLog:
    """Commit rows of one sink, kept as versions under ``<folder>/commits``."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema

    @property
    def _commits(self) -> str:
        return f"{self.folder}/commits"

    def committed(self) -> list[dict]:
        """Commit rows, one per batch (the first commit of a batch wins), by batch id."""
        versions = [version_of(v) for v in committed_versions(self.spark, self._commits)]
        if not versions:
            return []
        rows = (
            self.spark.read.parquet(self._commits)
            .filter(F.col(VERSION_COLUMN).isin(versions))
            .collect()
        )
        first: dict[int, dict] = {}
        for r in sorted((r.asDict() for r in rows), key=lambda r: r[VERSION_COLUMN]):
            first.setdefault(r["batch"], r)
        return [first[b] for b in sorted(first)]

    def newest(self) -> dict | None:
        """The commit row of the last batch: all that the next batch reads, however long the log is."""
        version = latest_version(self.spark, self._commits)
        return self.spark.read.schema(self.schema).parquet(version).first().asDict() if version else None

    def commit(self, **values) -> None:
        replace_table(self.spark.createDataFrame([values], self.schema).coalesce(1), self._commits)


def read_committed(spark: SparkSession, table_dir: str, version_paths: list[str]) -> DataFrame | None:
    """The rows of the listed versions of a table folder, in one scan."""
    versions = [version_of(p) for p in version_paths]
    if not versions:
        return None
    return spark.read.parquet(table_dir).filter(F.col(VERSION_COLUMN).isin(versions)).drop(
        VERSION_COLUMN
    )
