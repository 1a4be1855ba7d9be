"""Where the pipeline's tables live under one root folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.tables import read_table_if_exists

# Stored sales are sorted by these within a year, so that filters on them skip row groups.
CLUSTER_ORDER = ["sale_date", "sku", "city", "channel"]


@dataclass(frozen=True)
class Layout:
    """Tables of the three layers, the exports and bookkeeping under ``root``.

    ``root`` should be shared storage every executor can reach (on a
    cluster, the folder configured as the checkpoint directory or a table
    location), never a machine-local temporary folder.
    """

    root: str

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def bronze(self, name: str) -> str:
        return self.path("bronze", name)

    def silver(self, name: str) -> str:
        return self.path("silver", name)

    def gold(self, name: str) -> str:
        return self.path("gold", name)

    def meta(self, name: str) -> str:
        return self.path("_meta", name)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of the table at ``path``, or None."""
    return read_table_if_exists(spark, path)
