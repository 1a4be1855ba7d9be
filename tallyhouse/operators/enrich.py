"""Enrichment: cleaned sales joined to cleaned products, with revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


ENRICHED_COLUMNS = [
    "source_file",
    "line_no",
    "sale_date",
    "sale_year",
    "sale_month",
    "sale_quarter",
    "day_of_week",
    "day_type",
    "week_start",
    "month_start",
    "quarter_start",
    "quarter_label",
    "sku",
    "sku_name",
    "product_family",
    "price_tier",
    "sku_price",
    "channel",
    "city",
    "payment_method",
    "is_returned",
    "is_event_day",
    "delivery_charges",
    "gross_revenue",
    "total_revenue",
    "refund_amount",
    "units_sold",
]

MONEY = "decimal(13,2)"


def with_revenue(df: DataFrame) -> DataFrame:
    """Per-sale money columns.

    A returned sale earns nothing and refunds its price. Any other sale,
    including one whose return flag is NULL, earns its price plus delivery.
    A NULL price or charge leaves the affected amount NULL, never 0.
    """
    returned = F.col("is_returned") == F.lit(True)
    price = F.col("sku_price").cast(MONEY)
    return df.withColumns(
        {
            "gross_revenue": F.when(returned, F.lit(0).cast(MONEY)).otherwise(price),
            "total_revenue": F.when(returned, F.lit(0).cast(MONEY)).otherwise(
                (F.col("sku_price") + F.col("delivery_charges")).cast(MONEY)
            ),
            "refund_amount": F.when(returned, price).otherwise(F.lit(0).cast(MONEY)),
            "units_sold": F.lit(1),
        }
    )


def enrich_sales(clean: DataFrame, products: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Left join of cleaned sales to cleaned products on the normalised code.

    Every sale is kept; one without a product has NULL product columns, and a
    code listed k times yields k rows. Spark broadcasts the product list if
    its measured size allows, so the fact side is not shuffled for the join.
    """
    dim = products.select("sku", "sku_name", "product_family", "price_tier", "sku_price")
    joined = clean.join(dim, on="sku", how="left")
    extra = [c for c in keep if c in joined.columns]
    return with_revenue(joined).select(*ENRICHED_COLUMNS, *extra)
