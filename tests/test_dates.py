"""Sale dates: read without formats, and parsed once on their way into cleaned sales."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyhouse.functions.parsing import parse_sale_date
from tallyhouse.operators.cleaning import clean_sales, valid_sales
from tallyhouse.schemas import SALES_RAW


def test_month_first_dates_are_read_as_their_format_reads_them(spark):
    texts = ["1/2/2024", "01/02/2024", "12/31/1999", "2/29/2024", "2/29/2023", "13/1/2024", "0/1/2024", "00/01/2024",
             "1/0/2024", "4/31/2024", "1/2/0000", "1/2/0001", "1/2/24", "1/2/2024 ", " 1/2/2024", "1/2/2024\n", "/2/2024", None]
    rows = spark.createDataFrame([(t,) for t in texts], "date string")
    guarded = F.when(F.col("date").rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date("date", "M/d/yyyy"))
    parsed = rows.select("date", parse_sale_date("date").cast("string").alias("got"), guarded.cast("string").alias("wanted"))
    assert "gettimestamp" not in rows.select(parse_sale_date("date"))._jdf.queryExecution().optimizedPlan().toString()
    assert [r for r in parsed.collect() if r.got != r.wanted] == []


def test_dated_lines_are_cleaned_alike(spark):
    # Sales made up for the test.
    sales = [("2024-01-02", "sku0001 "), ("1/31/2024", "SKU0002"), ("20240229", "SKU0003"), ("soon", "SKU0004"), ("2024-01-02", None)]
    rows = [("a", i, date, sku, "online", "Lahore", "cash", "0", "1", "500") for i, (date, sku) in enumerate(sales)]
    lines = spark.createDataFrame(rows, SALES_RAW)
    once = clean_sales(valid_sales(lines), deduplicate=False, dated=True)
    assert once.orderBy("line_no").collect() == clean_sales(lines, deduplicate=False).orderBy("line_no").collect()
    assert once.count() == 3
