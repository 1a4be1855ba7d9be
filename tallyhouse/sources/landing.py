"""Readers for landed sales lines, the product list and the landing log.

Landed data is always read with an explicit schema. Columns are selected by
name and cast to text, so a staging table with typed columns lands exactly
as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.schemas import LANDED_FILES, LINE_KEY, SALES_RAW, SALES_TEXT_COLUMNS, SKU_RAW


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_sales_raw(spark: SparkSession, path: str) -> DataFrame:
    """Landed sales lines (Parquet) with the all-text sales schema."""
    return _conform(spark.read.schema(SALES_RAW).parquet(path), SALES_RAW)


def read_products(spark: SparkSession, path: str) -> DataFrame:
    """Product list lines (Parquet) as text."""
    return _conform(spark.read.schema(SKU_RAW).parquet(path), SKU_RAW)


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """The landing log: one row per delivery of a sales file."""
    return _conform(spark.read.parquet(path), LANDED_FILES)


def landed_lines(raw: DataFrame) -> DataFrame:
    """One row per distinct landed line, keyed by (source_file, line_no).

    A re-delivered file repeats its lines; exactly one row per line key is
    kept, while distinct lines with equal text stay separate because their
    ``line_no`` differs.

    Rows are hash-partitioned on the line key, and the de-duplication then
    needs no second exchange: every copy of a line is already in one task.
    Because the kept row is chosen by an aggregate, filters and parsing
    applied afterwards (date validity, label clean-up) stay above the
    shuffle and run in parallel on its output instead of in the scan tasks;
    copies are rare, so a map-side partial aggregate would shrink little.
    The key is unique per line, so one large file or one hot product or city
    spreads evenly over all tasks.
    """
    return (
        raw.select(*SALES_RAW.fieldNames())
        .repartition(*LINE_KEY)
        .dropDuplicates(list(LINE_KEY))
    )


def line_bit() -> F.Column:
    """The bit that stands for a line among the 64 of its ``word``; lines without a number share one."""
    return F.coalesce(F.expr("shiftleft(1L, cast(line_no & 63 as int))"), F.lit(1).cast("long"))


def line_word() -> F.Column:
    return F.shiftright("line_no", 6)


def line_bits(raw: DataFrame) -> DataFrame:
    """(source_file, word, bits, n): the line numbers of each file as bits, 64 to a row, and their rows."""
    return raw.groupBy("source_file", line_word().alias("word")).agg(
        F.bit_or(line_bit()).alias("bits"), F.count(F.lit(1)).alias("n")
    )


def line_counts(raw: DataFrame) -> DataFrame:
    """(source_file, lines, copies): the distinct lines of each file and all its rows.

    Each 64 line numbers of a file are the bits of one number, so that a task keeps one
    row for up to 64 lines and little is shuffled.
    """
    numbered = F.when(F.col("word").isNotNull(), F.bit_count("bits"))
    return line_bits(raw).groupBy("source_file").agg(
        F.sum(numbered).cast("long").alias("lines"), F.sum("n").alias("copies")
    )


def landed_lines_by_file(raw: DataFrame) -> DataFrame:
    """The rows of ``landed_lines``, with only the files that hold repeated lines shuffled.

    A first pass over two narrow columns finds those files; the lines of all others stay
    where they were read.
    """
    repeated = F.broadcast(line_counts(raw).filter("copies > lines").select("source_file"))
    once = raw.select(*SALES_RAW.fieldNames()).join(repeated, "source_file", "left_anti")
    again = landed_lines(raw.join(repeated, "source_file", "left_semi"))
    return again.unionByName(once).select(*SALES_RAW.fieldNames())


def scan_tasks(raw: DataFrame) -> int:
    """In how many tasks Spark reads a table."""
    return raw.rdd.getNumPartitions()


def spread_lines(raw: DataFrame) -> DataFrame:
    """The rows of ``landed_lines``, in enough tasks to use all cores.

    A table that is read in many tasks keeps its lines there (``landed_lines_by_file``). One that
    is read in a few is small, and the shuffle of ``landed_lines`` spreads it.
    """
    few = scan_tasks(raw) < raw.sparkSession.sparkContext.defaultParallelism
    return landed_lines(raw) if few else landed_lines_by_file(raw)


# Null marker for CSV reads: unquoted empty fields become NULL, "" stays "".
NULL_MARKER = "\u0000"


def read_text_csv(spark: SparkSession, path: str, columns, line_breaks: bool = True) -> DataFrame:
    """A headed, comma-separated export read into text columns without loss.

    Handles a UTF-8 byte-order mark, CRLF line ends and fields quoted with
    doubled inner quotes. The header line is skipped and the columns come
    from the explicit text schema, so the byte-order mark never reaches a
    name or value and nothing is inferred or cast. Empty unquoted fields
    read as NULL while a quoted empty field stays empty text (the null
    marker is set to a NUL character, which text exports never contain, so
    the two are told apart); spaces inside fields are kept. A malformed line
    fails the read instead of being dropped. Fields may hold line breaks;
    without ``line_breaks`` they may not, and many tasks share a large file.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", line_breaks)
        .option("nullValue", NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_product_csv(spark: SparkSession, path: str) -> DataFrame:
    """Product list delivered as a spreadsheet-style CSV (sku, sku_name, sku_price)."""
    return read_text_csv(spark, path, SKU_RAW.fieldNames())


def read_sales_csv(spark: SparkSession, path: str, columns=SALES_TEXT_COLUMNS) -> DataFrame:
    """Sales lines exported as a headed CSV, every column as text.

    Use ``with_line_keys`` to give such an export the (source_file, line_no)
    key the rest of the pipeline expects.
    """
    return read_text_csv(spark, path, columns, line_breaks=False)


def with_line_keys(df: DataFrame) -> DataFrame:
    """Adds ``source_file`` (the name of each row's file) and ``line_no`` (its number in it, from 1).

    For rows straight from a file reader. Each task numbers the records of its
    part of a file, and the records of the parts before are added, so the
    numbers do not depend on how the file was split.
    """
    part = ["_path", "_start"]
    read = df.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.col("_metadata.file_name").alias("source_file"),
        F.monotonically_increasing_id().alias("_place"),
        *df.columns,
    )
    parts = read.groupBy(*part).agg(F.min("_place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    shifts = parts.select(*part, (before - F.col("first") + 1).alias("shift"))
    line_no = (F.col("_place") + F.col("shift")).alias("line_no")
    return read.join(shifts, part).select("source_file", line_no, *df.columns)
