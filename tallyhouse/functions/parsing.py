"""Parsing and normalisation of landed text, as Spark column expressions.

All functions return ``Column`` objects built from Spark built-ins, so they
stay inside whole-stage code generation. Values that the rules say must stop
a load (a price or charge that is not a number, a flag that is neither true
nor false) raise through ``raise_error`` whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.config import DEFAULT_RULES, Rules


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_sku(c: Column | str) -> Column:
    """Product code upper-cased with trailing spaces removed."""
    return F.upper(F.rtrim(_col(c)))


def _label_key(c: Column | str) -> Column:
    return F.lower(F.rtrim(_col(c)))


def normalize_channel(c: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """``online`` -> Online, ``instore`` -> In-Store, anything else or NULL -> Unknown."""
    key = _label_key(c)
    expr = F.lit(rules.unknown_channel)
    for raw, label in reversed(list(rules.channel_labels.items())):
        expr = F.when(key == raw, F.lit(label)).otherwise(expr)
    return expr


def normalize_payment(c: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """cash/card/cod/bt to their labels; anything else, NULL included, -> Other."""
    key = _label_key(c)
    expr = F.lit(rules.other_payment)
    for raw, label in reversed(list(rules.payment_labels.items())):
        expr = F.when(key == raw, F.lit(label)).otherwise(expr)
    return expr


def normalize_city(c: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Trailing spaces removed, NULL -> Unknown; case and Unicode form kept."""
    return F.coalesce(F.rtrim(_col(c)), F.lit(rules.unknown_city))


# How to write text of a layout as yyyy-MM-dd, which a cast reads several times faster than a format.
_AS_ISO = {
    "yyyy-MM-dd": lambda text: text,
    "yyyyMMdd": lambda text: F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)),
    "M/d/yyyy": lambda text: F.concat_ws(
        "-", F.substring_index(text, "/", -1), F.substring_index(text, "/", 1), F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    ),
}


def _date_in(text: Column, fmt: str) -> Column:
    if fmt not in _AS_ISO:
        return F.try_to_date(text, fmt)
    # Formats that begin with the year know no year 0, but casts do.
    return F.when(~text.startswith("0000"), _AS_ISO[fmt](text).try_cast("date"))


def parse_sale_date(c: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Sale date from ``yyyy-MM-dd``, ``yyyyMMdd`` or ``M/d/yyyy`` text.

    Only real calendar dates parse; anything else, empty text included, is
    NULL. Each layout is guarded by a pattern so that a lenient reading of
    one layout can never accept text written in another.
    """
    text = _col(c)
    expr = F.lit(None).cast("date")
    for pattern, fmt in reversed(rules.date_formats):
        expr = F.when(text.rlike(pattern), _date_in(text, fmt)).otherwise(expr)
    return expr


def parse_flag(c: Column | str, name: str = "flag") -> Column:
    """'1'/'true' -> true, '0'/'false'/empty -> false, NULL -> NULL; else fail."""
    key = F.lower(F.trim(_col(c)))
    return (
        F.when(_col(c).isNull(), F.lit(None).cast("boolean"))
        .when(key.isin("1", "true"), F.lit(True))
        .when(key.isin("0", "false", ""), F.lit(False))
        .otherwise(
            F.raise_error(F.concat(F.lit(f"unparseable {name}: "), _col(c))).cast("boolean")
        )
    )


def parse_charge(c: Column | str) -> Column:
    """Delivery charge as an integer: empty -> 0, NULL stays NULL, other text fails."""
    text = F.trim(_col(c))
    value = text.try_cast("int")
    return (
        F.when(_col(c).isNull(), F.lit(None).cast("int"))
        .when(text == "", F.lit(0))
        .when(value.isNotNull(), value)
        .otherwise(
            F.raise_error(F.concat(F.lit("unparseable delivery_charges: "), _col(c))).cast("int")
        )
    )


def parse_price(c: Column | str) -> Column:
    """List price without thousands commas as decimal(10,2); NULL stays NULL.

    Text that is not a number after removing the commas fails the job.
    """
    text = F.replace(_col(c), F.lit(","), F.lit(""))
    value = text.try_cast("decimal(10,2)")
    return (
        F.when(text.isNull(), F.lit(None).cast("decimal(10,2)"))
        .when(value.isNotNull(), value)
        .otherwise(
            F.raise_error(F.concat(F.lit("unparseable sku_price: "), _col(c))).cast(
                "decimal(10,2)"
            )
        )
    )


def product_family(sku: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Family of a normalised product code by its number; otherwise Unknown.

    Only codes shaped exactly ``SKU`` plus four digits have a number.
    """
    code = _col(sku)
    number = F.when(code.rlike(r"^SKU\d{4}$"), F.substring(code, 4, 4).cast("int"))
    expr = F.lit(rules.unknown_family)
    for low, high, family in reversed(rules.family_ranges):
        expr = F.when(number.between(low, high), F.lit(family)).otherwise(expr)
    return expr


def price_tier(price: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Budget below the first bound, Mid-Range below the second, else Premium.

    A NULL price is Premium, as the rule's final branch takes it.
    """
    low, high = rules.tier_bounds
    budget, mid, premium = rules.tier_labels
    p = _col(price)
    return F.when(p < low, F.lit(budget)).when(p < high, F.lit(mid)).otherwise(F.lit(premium))


def delivery_anomaly(
    channel: Column | str, charge: Column | str, rules: Rules = DEFAULT_RULES
) -> Column:
    """1 when a normalised channel carries a charge that breaks the fee rule."""
    ch, fee = _col(channel), _col(charge)
    instore = rules.channel_labels["instore"]
    online = rules.channel_labels["online"]
    broken = ((ch == instore) & fee.isNotNull() & (fee != rules.instore_fee)) | (
        (ch == online) & fee.isNotNull() & (fee != rules.online_fee)
    )
    return F.when(broken, F.lit(1)).otherwise(F.lit(0))


def cod_instore_anomaly(
    channel: Column | str, payment: Column | str, rules: Rules = DEFAULT_RULES
) -> Column:
    """1 when cash on delivery was used on an in-store sale."""
    broken = (_col(channel) == rules.channel_labels["instore"]) & (
        _col(payment) == rules.payment_labels["cod"]
    )
    return F.when(broken, F.lit(1)).otherwise(F.lit(0))
