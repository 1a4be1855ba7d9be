"""A small hand-built set of landed sales and products with known answers.

All rows are made up for the tests; each one exercises one rule (a Sunday,
lower-case codes, NULL labels, a return with a delivery fee, unmatched
codes, a leap day, NULL flags, an impossible date, a missing code).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import SALES_RAW, SKU_RAW

FILE = "pos01/sales_20230101.csv"

SALES = [
    ("2023-01-01", "SKU0001", "online", "Halvoy", "card", "0", "1", "500"),
    ("2023-01-02", "sku0001", "INSTORE", "Halvoy", "cash", "0", "0", "0"),
    ("2023-01-02", "SKU0005", "online", "Halvoy", "cod", "1", "0", "500"),
    ("2023-04-08", "SKU0005", "instore", "Halvoy", "cod", "0", "0", "500"),
    ("2023-04-10", "SKU0012", "online", None, None, "0", "0", "0"),
    ("2023-04-10", "SKU0012", "online", None, None, "0", "0", "0"),
    ("2023-04-11", "SKU0012", "instore", "Mirrowen", "cod", "1", "1", "0"),
    ("2023-12-31", "SKU9999", "online", "Mirrowen", "bt", "0", "0", "500"),
    ("2024-02-29", "SKU9999", None, "Mirrowen", "wallet", "1", "0", "0"),
    ("2024-02-29", "SKU0001", "online", "Mirrowen", "card", None, None, None),
    ("2023-02-30", "SKU0001", "online", "Halvoy", "card", "0", "0", "500"),
    ("2023-03-01", None, "online", "Halvoy", "card", "0", "0", "500"),
]

PRODUCTS = [
    ("SKU0001", "Charger A", "2,499"),
    ("SKU0005", "Earbuds B", "4,999"),
    ("SKU0012", "Watch C", "12,999"),
    ("SKU0021", "Edge Low", "3,000"),
    ("SKU0022", "Edge High", "8,000"),
    ("SKU0023", "No Price", None),
]


def sales_df(spark: SparkSession, rows=SALES, source_file: str = FILE) -> DataFrame:
    return spark.createDataFrame(
        [(source_file, i + 1, *r) for i, r in enumerate(rows)], SALES_RAW
    )


def products_df(spark: SparkSession, rows=PRODUCTS) -> DataFrame:
    return spark.createDataFrame(rows, SKU_RAW)
