"""Layer tables: versioned full-refresh writes, partitioned layouts and CSV exports.

A table lives in a folder; every write of it goes to a new version folder
inside (``version=v<microseconds>-<id>``) and nothing is ever deleted. Spark marks a
finished write with ``_SUCCESS``, so a version is complete exactly when that
marker exists, and readers take the newest complete version. Replacing a
table is therefore atomic for readers, a failed write leaves the previous
version current, and earlier versions stay until an operator's retention
policy removes them.

Every write reports the number of rows it wrote through a Spark
``Observation`` collected during the write itself, so counting costs no
extra pass over the data.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that holds it."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


VERSION_COLUMN = "version"
COMPLETE = "_SUCCESS"  # the marker that Spark leaves in a finished write


def new_version_path(path: str) -> str:
    """A fresh, time-ordered version folder inside the table folder ``path``.

    Named like a partition (``version=...``), so a whole table folder can
    also be read as one table with a ``version`` column and filtered to the
    versions that matter, with directory-level pruning.
    """
    stamp = f"v{time.time_ns() // 1000:017d}-{uuid.uuid4().hex[:8]}"
    return f"{path.rstrip('/')}/{VERSION_COLUMN}={stamp}"


def version_of(version_path: str) -> str:
    """The ``version`` value of a version folder path."""
    return version_path.rstrip("/").rsplit(f"{VERSION_COLUMN}=", 1)[1]


def _newest_first(spark: SparkSession, path: str) -> Iterator[str]:
    """Complete versions of the table at ``path``; each is checked only when asked for."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return
    folders = [status.getPath().toString() for status in fs.listStatus(hpath)]
    for folder in sorted(folders, reverse=True):
        if f"/{VERSION_COLUMN}=" in folder and path_exists(spark, f"{folder}/{COMPLETE}"):
            yield folder


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """Complete versions of the table at ``path``, oldest first."""
    return list(_newest_first(spark, path))[::-1]


def latest_version(spark: SparkSession, path: str) -> str | None:
    return next(_newest_first(spark, path), None)


def publish_version(spark: SparkSession, version_path: str) -> None:
    """Completes a version that ``replace_table`` wrote with ``publish=False``."""
    fs, marker = _hadoop_path(spark, f"{version_path}/{COMPLETE}")
    fs.createNewFile(marker)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the table at ``path``."""
    current = latest_version(spark, path)
    if current is None:
        raise FileNotFoundError(f"no complete version of the table at {path}")
    return spark.read.parquet(current)


def read_table_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    current = latest_version(spark, path)
    return None if current is None else spark.read.parquet(current)


def partition_values(spark: SparkSession, version_path: str, column: str) -> list[str]:
    """The values of the partition column ``column`` that a written version has folders for."""
    fs, hpath = _hadoop_path(spark, version_path)
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return sorted(name.partition("=")[2] for name in names if name.startswith(f"{column}="))


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    sort_by: list[str] | None = None,
    metrics: dict[str, Column] | None = None,
    publish: bool = True,
    in_ranges: bool = False,
) -> int | dict:
    """Writes ``df`` as Parquet at ``path``, replacing earlier contents.

    With ``partition_by``, one directory per partition value so filters on
    those columns read only matching directories. With ``sort_by``, rows
    are range-partitioned and sorted on the partition and sort columns so
    Parquet min/max statistics make filters on them selective; a hot value
    still spreads over several tasks because the range covers all keys. Rows that
    come from a table written so are still ``in_ranges`` and are sorted where they are.

    The rows go to a new version folder (see the module notes), which
    becomes the table's current contents once complete. Returns the number
    of rows written, counted while writing. With ``metrics`` (name ->
    aggregate expression), returns a dict holding ``rows``, ``path`` (the
    version written) and each metric, all observed in the same single pass.
    Without ``publish``, the earlier version stays current until
    ``publish_version`` is called, so that several tables can change together.
    """
    obs = Observation("written")
    exprs = [F.count(F.lit(1)).alias("rows")]
    exprs += [e.alias(name) for name, e in (metrics or {}).items()]
    out = df
    keys = list(partition_by or []) + [c for c in (sort_by or []) if c not in (partition_by or [])]
    if sort_by:
        # Counted after this step: finding the ranges reads the rows once more.
        out = out if in_ranges else out.repartitionByRange(*[F.col(c) for c in keys])
        out = out.sortWithinPartitions(*keys)
    writer = out.observe(obs, *exprs).write.mode("errorifexists")
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", publish)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    target = new_version_path(path)
    writer.parquet(target)
    observed = obs.get
    if metrics is not None:
        return {"rows": int(observed["rows"]), "path": target, **{k: observed[k] for k in metrics}}
    return int(observed["rows"])


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], sort_by: list[str]) -> int:
    """Partitioned, clustered Parquet write; see ``replace_table``."""
    return replace_table(df, path, partition_by=partition_by, sort_by=sort_by)


CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
}


def export_csv(df: DataFrame, path: str) -> tuple[int, str]:
    """Writes a headed CSV folder for BI tools as a new version of ``path``.

    Dates are ``yyyy-MM-dd``, decimals plain with their scale, NULL an empty
    field, and text containing commas or quotes quoted with doubled quotes.
    The newest complete version folder is the current export. Returns the
    number of rows written and the version folder.
    """
    obs = Observation("rows_exported")
    target = new_version_path(path)
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").options(
        **CSV_OPTIONS
    ).csv(target)
    return int(obs.get["rows"]), target


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Reads a folder written by ``export_csv`` back with the given schema.

    Unquoted empty fields read as NULL and quoted empty fields as empty
    text, mirroring how ``export_csv`` writes them.
    """
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("nullValue", "\u0000")
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )
