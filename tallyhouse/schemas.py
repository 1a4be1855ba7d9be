"""Explicit schemas of the landed inputs.

Raw files are always read with these all-text schemas so that nothing is
inferred, cast or rejected on the way in.
"""

from __future__ import annotations

from pyspark.sql import types as T

SALES_TEXT_COLUMNS = (
    "date",
    "sku",
    "channel",
    "city",
    "payment_method",
    "return_flag",
    "event_flag",
    "delivery_charges",
)

# One landed sales line: its file, its record number and eight text fields.
SALES_RAW = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        *[T.StructField(c, T.StringType()) for c in SALES_TEXT_COLUMNS],
    ]
)

PRODUCT_TEXT_COLUMNS = ("sku", "sku_name", "sku_price")

SKU_RAW = T.StructType([T.StructField(c, T.StringType()) for c in PRODUCT_TEXT_COLUMNS])

LANDED_FILES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("sender", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("declared_rows", T.LongType()),
    ]
)

LINE_KEY = ("source_file", "line_no")
