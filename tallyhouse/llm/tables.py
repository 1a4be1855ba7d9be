"""Helpers shared by the corpus operators: stored steps, free column names, row numbers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.plans.workspace import run_folder


def stored(df: DataFrame, step: str) -> DataFrame:
    """Writes ``df`` to a new table in the shared folder and reads it back.

    Cuts the lineage at a point that survives lost executors, and gives later
    joins a plain scan on this side, so that skewed keys can be split.
    """
    path = run_folder(df.sparkSession, step)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def number_rows(df: DataFrame, by: str, order: list[str], name: str, rows: int) -> DataFrame:
    """Adds ``name``: gapless numbers from 0 within each value of ``by`` (null is a value).

    The order within a value is a fixed shuffle by the hash of ``order``. The
    rows are numbered in about sqrt(``rows``) hash buckets, each moved up by the size
    of those before it, so that a value holding most rows still spreads over
    many tasks. ``rows`` is the approximate number of rows.
    """
    bucket, size, before, value = (free_name(df, x) for x in ("bucket", "bucket_rows", "rows_before", "in_array"))
    buckets = max(1, math.isqrt(rows))
    spread = df.withColumn(bucket, F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    # Arrays of one null are equal, so the join below finds the rows where the window has put them.
    spread = spread.withColumn(value, F.array(by))
    within = Window.partitionBy(value, bucket).orderBy(F.xxhash64(F.lit(1), *order), *order)
    earlier = Window.partitionBy(value).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        spread.groupBy(value, bucket)
        .agg(F.count(F.lit(1)).alias(size))
        .withColumn(before, F.coalesce(F.sum(size).over(earlier), F.lit(0)))
        .select(F.col(value).alias(f"{value}__"), F.col(bucket).alias(f"{bucket}__"), before)
    )
    numbered = spread.withColumn(name, F.row_number().over(within) - 1)
    same = (numbered[value] == offsets[f"{value}__"]) & (numbered[bucket] == offsets[f"{bucket}__"])
    return numbered.join(offsets, same).select(
        *df.columns, (F.col(name) + F.col(before)).cast("long").alias(name)
    )
