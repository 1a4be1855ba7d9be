"""Column functions: parsing, labels, calendar parts and exact measures."""

from tallyhouse.functions.calendar import with_calendar, with_period_starts, week_start
from tallyhouse.functions.measures import (
    count_true,
    half_up_ratio,
    pct,
    safe_mean,
)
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

__all__ = [
    "cod_instore_anomaly",
    "count_true",
    "delivery_anomaly",
    "half_up_ratio",
    "normalize_channel",
    "normalize_city",
    "normalize_payment",
    "normalize_sku",
    "parse_charge",
    "parse_flag",
    "parse_price",
    "parse_sale_date",
    "pct",
    "price_tier",
    "product_family",
    "safe_mean",
    "week_start",
    "with_calendar",
    "with_period_starts",
]
