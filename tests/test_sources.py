"""Readers of spreadsheet-style CSV exports."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.functions.parsing import parse_sale_date
from tallyhouse.operators.cleaning import clean_sales
from tallyhouse.schemas import SALES_TEXT_COLUMNS
from tallyhouse.sources.landing import (
    landed_lines, landed_lines_by_file, line_counts, read_product_csv, read_sales_csv, with_line_keys,
)
from tallyhouse.sources.tables import read_table, replace_table


def _spreadsheet_csv(header, rows) -> bytes:
    def field(v):
        if v is None:
            return ""
        if v == "" or any(ch in v for ch in ',"\r\n'):
            return '"' + v.replace('"', '""') + '"'
        return v

    lines = [",".join(header)] + [",".join(field(v) for v in r) for r in rows]
    return ("﻿" + "\r\n".join(lines) + "\r\n").encode("utf-8")


# Made-up products exercising quoting, commas, quotes, trailing spaces and NULLs.
PRODUCTS = [
    ("SKU0001", "Charger, 18W", "1,799"),
    ("SKU0002", 'Mouse "Pro"', "4,499.00"),
    ("SKU0003 ", None, "3,299"),
    (None, "Lamp Lumé", None),
    ("SKU0002", 'Mouse "Pro"', "4,499.00"),
]


def test_product_csv_round_trip(spark, scratch):
    path = os.path.join(scratch, "products.csv")
    with open(path, "wb") as fh:
        fh.write(_spreadsheet_csv(["sku", "sku_name", "sku_price"], PRODUCTS))
    got = read_product_csv(spark, path)
    assert got.columns == ["sku", "sku_name", "sku_price"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(PRODUCTS, key=str)


def test_sales_csv_reads_as_text_and_cleans(spark, scratch):
    # Made-up sales lines; the second has an impossible date.
    rows = [
        ("2023-04-13", "SKU0001", "online", "Halvoy, Old Quay", "card", "0", "1", "500"),
        ("2023-02-30", "SKU0001", "instore", "Mirrowen", "cash", "0", "0", "0"),
        ("4/1/2024", "sku0005 ", "instore", None, "cod", "1", "0", ""),
    ]
    path = os.path.join(scratch, "sales.csv")
    with open(path, "wb") as fh:
        fh.write(_spreadsheet_csv(SALES_TEXT_COLUMNS, rows))
    raw = read_sales_csv(spark, path)
    assert sorted(map(tuple, raw.collect()), key=str) == sorted(rows, key=str)
    cleaned = clean_sales(with_line_keys(raw)).collect()
    assert sorted((r.sku, r.city) for r in cleaned) == [("SKU0001", "Halvoy, Old Quay"), ("SKU0005", "Unknown")]


def test_line_numbers_do_not_depend_on_how_a_file_is_split(spark, scratch):
    path = os.path.join(scratch, "tills_20230401.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("city,sku\n" + "".join(f"Mirrowen,{i}\n" for i in range(1, 3001)))
    whole = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        raw = read_sales_csv(spark, path, ["city", "sku"])
        assert raw.rdd.getNumPartitions() > 3
        rows = with_line_keys(raw).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", whole)
    assert len(rows) == 3000 and {r.source_file for r in rows} == {"tills_20230401.csv"}
    assert all(r.line_no == int(r.sku) for r in rows)


def test_only_files_with_repeats_are_shuffled(spark, data_root, scratch):
    raw = jobs.raw_sales(spark, f"{data_root}/odd")
    found, plain = (sorted(map(repr, lines(raw).collect())) for lines in (landed_lines_by_file, landed_lines))
    assert found == plain and len(found) < raw.count()


def test_lines_are_counted_without_a_row_for_each(spark):
    numbers = [*range(1, 200), 64, 64, 127, 5000]
    raw = spark.createDataFrame([("a", n) for n in numbers] + [("b", 7)], "source_file string, line_no long")
    counted = {r.source_file: (r.lines, r.copies) for r in line_counts(raw).collect()}
    assert counted == {"a": (200, 203), "b": (1, 1)}


def test_dates_read_by_a_cast_are_those_that_their_format_reads(spark):
    texts = ["2024-02-29", "2023-02-29", "20240229", "20230229", "0000-01-01", "00000101", "0001-01-01", "2024-13-01", "2/29/2024"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = [r[0] and str(r[0]) for r in rows.select(parse_sale_date("t")).collect()]
    assert found == ["2024-02-29", None, "2024-02-29", None, None, None, "0001-01-01", None, "2024-02-29"]


def test_rows_in_ranges_are_sorted_where_they_are(spark, scratch):
    rows = spark.range(1000, numPartitions=4).selectExpr("999 - id as id")
    replace_table(rows, f"{scratch}/t", sort_by=["id"], in_ranges=True)
    files = read_table(spark, f"{scratch}/t").selectExpr("id", "_metadata.file_name as f").groupBy("f").agg(F.min("id"), F.max("id"))
    assert sorted(tuple(r)[1:] for r in files.collect()) == [(0, 249), (250, 499), (500, 749), (750, 999)]
