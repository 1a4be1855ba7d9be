"""Streams over landed lines: each line counts once, and remembering it takes one bit."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyhouse.schemas import SALES_RAW
from tallyhouse.streaming import jobs as streaming


def lines(spark, file, first, last):
    """Lines made up for the test, one sale of SKU-1 each."""
    values = {"source_file": F.lit(file), "line_no": F.col("id"), "date": F.lit("2024-01-02"), "sku": F.lit("SKU-1")}
    columns = [values.get(f.name, F.lit("x")).cast(f.dataType).alias(f.name) for f in SALES_RAW]
    return spark.range(first, last).select(*columns)


def test_lines_are_remembered_as_bits_over_restarts(spark, scratch, monkeypatch):
    monkeypatch.setattr(streaming, "MOST_VERSIONS", 2)
    unnamed = lines(spark, None, 0, 3)
    unnumbered = lines(spark, "c", 0, 2).withColumn("line_no", F.lit(None).cast("long"))
    a, b = lines(spark, "a", 0, 640), lines(spark, "b", 0, 100)
    twice = b.unionByName(b).unionByName(unnumbered).unionByName(unnamed)
    waves = [(a, 640), (twice, 744), (lines(spark, "a", 600, 700).unionByName(unnamed), 804), (a.unionByName(unnumbered), 804)]
    for wave, landed in waves:
        wave.write.mode("append").parquet(f"{scratch}/landing")
        stream = streaming.sales_stream(spark, f"{scratch}/landing")
        query = streaming.start_bronze_ingest(stream, f"{scratch}/bronze", f"{scratch}/checkpoint")
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
        bronze = streaming.read_stream_bronze(spark, f"{scratch}/bronze")
        assert bronze.count() == bronze.select("_row_id").distinct().count() == landed
    last = streaming.BatchLog(spark, f"{scratch}/bronze", streaming._BRONZE_COMMITS).newest()
    assert len(last["seen"]) <= 2 and spark.read.parquet(*last["seen"]).count() < 40
