"""Silver cleaning: products and sales lines, and the lines cleaning drops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.config import DEFAULT_RULES, Rules
from tallyhouse.functions.calendar import with_calendar, with_period_starts
from tallyhouse.functions.parsing import (
    cod_instore_anomaly,
    delivery_anomaly,
    normalize_channel,
    normalize_city,
    normalize_payment,
    normalize_sku,
    parse_charge,
    parse_flag,
    parse_price,
    parse_sale_date,
    price_tier,
    product_family,
)
from tallyhouse.sources.landing import landed_lines

PRODUCT_COLUMNS = ["sku", "sku_name", "sku_price", "product_family", "price_tier"]

CLEAN_SALES_COLUMNS = [
    "source_file",
    "line_no",
    "sale_date",
    "sale_year",
    "sale_month",
    "day_of_year",
    "day_of_week",
    "sale_quarter",
    "week_start",
    "month_start",
    "quarter_start",
    "quarter_label",
    "day_type",
    "sku",
    "channel",
    "city",
    "payment_method",
    "is_returned",
    "is_event_day",
    "delivery_charges",
    "delivery_anomaly",
    "cod_instore_anomaly",
]


def _passthrough(df: DataFrame, keep: tuple[str, ...]) -> list[str]:
    return [c for c in keep if c in df.columns]


def clean_products(raw_products: DataFrame, rules: Rules = DEFAULT_RULES, keep=()) -> DataFrame:
    """Every product line, with a normalised code, numeric price, family and tier.

    No line is filtered or de-duplicated: a code listed twice stays twice.
    """
    sku = normalize_sku("sku")
    price = parse_price("sku_price")
    return raw_products.select(
        sku.alias("sku"),
        F.col("sku_name"),
        price.alias("sku_price"),
        product_family(sku, rules).alias("product_family"),
        price_tier(price, rules).alias("price_tier"),
        *_passthrough(raw_products, keep),
    )


def valid_sales(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Landed lines whose date parses and whose code is present, with ``sale_date``.

    Every other line is dropped here; ``rejected_sales`` lists those.
    """
    return lines.withColumn("sale_date", parse_sale_date("date", rules)).filter(
        F.col("sale_date").isNotNull() & F.col("sku").isNotNull()
    )


def clean_sales(
    lines: DataFrame,
    rules: Rules = DEFAULT_RULES,
    deduplicate: bool = True,
    keep: tuple[str, ...] = (),
    dated: bool = False,
) -> DataFrame:
    """Cleaned sales: one row per distinct landed line with a valid date and code.

    Parses the date, normalises code and labels, casts flags and charge,
    adds calendar columns and the two business-rule flags. A narrow
    projection and filter: with ``deduplicate=False`` (input already one row
    per line, as bronze is) there is no shuffle at all. ``dated`` lines come from
    ``valid_sales``, so their dates are not parsed again.
    """
    if deduplicate:
        lines = landed_lines(lines)
    parsed = lines if dated else valid_sales(lines, rules)
    labelled = parsed.select(
        "source_file",
        "line_no",
        "sale_date",
        normalize_sku("sku").alias("sku"),
        normalize_channel("channel", rules).alias("channel"),
        normalize_city("city", rules).alias("city"),
        normalize_payment("payment_method", rules).alias("payment_method"),
        parse_flag("return_flag", "return_flag").alias("is_returned"),
        parse_flag("event_flag", "event_flag").alias("is_event_day"),
        parse_charge("delivery_charges").alias("delivery_charges"),
        *_passthrough(parsed, keep),
    )
    dated = with_period_starts(with_calendar(labelled))
    flagged = dated.withColumns(
        {
            "delivery_anomaly": delivery_anomaly("channel", "delivery_charges", rules),
            "cod_instore_anomaly": cod_instore_anomaly("channel", "payment_method", rules),
        }
    )
    return flagged.select(*CLEAN_SALES_COLUMNS, *_passthrough(flagged, keep))


def rejected_sales(
    lines: DataFrame, rules: Rules = DEFAULT_RULES, deduplicate: bool = True
) -> DataFrame:
    """The distinct landed lines that ``clean_sales`` drops, with a reason.

    ``bad date`` when the date is NULL, empty or does not parse; otherwise
    ``no sku``. Raw date and code text are kept unchanged for review.
    """
    if deduplicate:
        lines = landed_lines(lines)
    sale_date = parse_sale_date("date", rules)
    return lines.filter(sale_date.isNull() | F.col("sku").isNull()).select(
        "source_file",
        "line_no",
        "date",
        "sku",
        F.when(sale_date.isNull(), F.lit("bad date")).otherwise(F.lit("no sku")).alias("reason"),
    )
