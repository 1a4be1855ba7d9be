"""Data-quality checks on landed and cleaned sales."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.config import (
    DEFAULT_RULES,
    REASON_COD_INSTORE,
    REASON_INSTORE_CHARGE,
    REASON_ONLINE_CHARGE,
    Rules,
)
from tallyhouse.functions.measures import half_up_ratio
from tallyhouse.functions.parsing import normalize_sku

ANOMALY_COLUMNS = [
    "source_file",
    "line_no",
    "sale_date",
    "sku",
    "channel",
    "city",
    "payment_method",
    "delivery_charges",
    "anomaly_reason",
]


def anomaly_reason(rules: Rules = DEFAULT_RULES) -> F.Column:
    """The first broken rule of a cleaned sale, or NULL when none is broken."""
    ch, fee, pm = F.col("channel"), F.col("delivery_charges"), F.col("payment_method")
    instore, online = rules.channel_labels["instore"], rules.channel_labels["online"]
    return (
        F.when(
            (ch == instore) & fee.isNotNull() & (fee != rules.instore_fee),
            F.lit(REASON_INSTORE_CHARGE),
        )
        .when(
            (ch == online) & fee.isNotNull() & (fee != rules.online_fee),
            F.lit(REASON_ONLINE_CHARGE),
        )
        .when((ch == instore) & (pm == rules.payment_labels["cod"]), F.lit(REASON_COD_INSTORE))
    )


def anomalies(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cleaned sales that break a delivery-charge or payment rule, one reason each.

    Flagged sales are only listed here; they stay in every other output.
    """
    flagged = clean.filter((F.col("delivery_anomaly") == 1) | (F.col("cod_instore_anomaly") == 1))
    return flagged.withColumn("anomaly_reason", anomaly_reason(rules)).select(*ANOMALY_COLUMNS)


def anomaly_summary(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Violations per reason and their share of all cleaned sales, most frequent first.

    One pass over the cleaned rows counts every reason and the total at
    once (a conditional aggregate), then the reasons are unpivoted.
    """
    reason = anomaly_reason(rules)
    reasons = [REASON_INSTORE_CHARGE, REASON_ONLINE_CHARGE, REASON_COD_INSTORE]
    totals = clean.agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if(reason == r).alias(f"_r{i}") for i, r in enumerate(reasons)],
    )
    stacked = totals.select(
        "_all",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(r).alias("anomaly_reason"), F.col(f"_r{i}").alias("occurrences"))
                    for i, r in enumerate(reasons)
                ]
            )
        ),
    )
    return (
        stacked.filter(F.col("occurrences") > 0)
        .select(
            "anomaly_reason",
            "occurrences",
            half_up_ratio("occurrences", "_all", 4, 7, multiplier=100).alias("pct_of_total"),
        )
        .orderBy(F.desc("occurrences"), "anomaly_reason")
    )


def _folded(c: str) -> F.Column:
    return F.upper(F.rtrim(F.col(c)))


_PROFILE_FIELDS = ("n", "null_date", "null_sku", "null_city", "null_payment")


def _profile_row(kind: str, value: F.Column, counts: dict[str, F.Column] | None = None) -> F.Column:
    counts = counts or {}
    return F.struct(
        F.lit(kind).alias("kind"),
        value.cast("string").alias("value"),
        *[counts.get(f, F.lit(0)).cast("long").alias(f) for f in _PROFILE_FIELDS],
    )


def profile_raw(lines: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """One-row profile of landed lines before cleaning.

    Distinct dates, codes and cities ignore case and trailing spaces. The
    date range compares raw text by code point, not as dates.

    Exact counts: each line becomes a few small tagged rows (its folded date,
    code and city, its raw date, and one row of NULL counts), aggregated by
    (tag, value) with hash aggregation. The map-side partial aggregate
    collapses them to one row per distinct value and one count row per task
    before the shuffle, so nothing close to the line volume is shuffled or
    sorted; the final one-row aggregate runs over those few rows.

    With ``approximate=True`` the three distinct counts use HyperLogLog++
    sketches (relative error ``rsd``) in a single global aggregate; the
    other columns stay exact.
    """
    date, sku, city = F.col("date"), F.col("sku"), F.col("city")
    if approximate:
        return lines.agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.approx_count_distinct(_folded("date"), rsd).cast("long").alias("unique_dates"),
            F.approx_count_distinct(_folded("sku"), rsd).cast("long").alias("unique_skus"),
            F.approx_count_distinct(_folded("city"), rsd).cast("long").alias("unique_cities"),
            F.count_if(date.isNull()).alias("null_date"),
            F.count_if(sku.isNull()).alias("null_sku"),
            F.count_if(city.isNull()).alias("null_city"),
            F.count_if(F.col("payment_method").isNull()).alias("null_payment"),
            F.min("date").alias("earliest_date"),
            F.max("date").alias("latest_date"),
        )
    tagged = lines.select(
        F.inline(
            F.array(
                _profile_row("date", _folded("date")),
                _profile_row("sku", _folded("sku")),
                _profile_row("city", _folded("city")),
                _profile_row("raw_date", date),
                _profile_row(
                    "line",
                    F.lit(None),
                    {
                        "n": F.lit(1),
                        "null_date": date.isNull().cast("long"),
                        "null_sku": sku.isNull().cast("long"),
                        "null_city": city.isNull().cast("long"),
                        "null_payment": F.col("payment_method").isNull().cast("long"),
                    },
                ),
            )
        )
    ).filter((F.col("kind") == "line") | F.col("value").isNotNull())
    per_value = tagged.groupBy("kind", "value").agg(
        *[F.sum(f).alias(f) for f in _PROFILE_FIELDS]
    )
    kind, value = F.col("kind"), F.col("value")
    return per_value.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count_if(kind == "date").alias("unique_dates"),
        F.count_if(kind == "sku").alias("unique_skus"),
        F.count_if(kind == "city").alias("unique_cities"),
        *[
            F.coalesce(F.sum(f), F.lit(0)).cast("long").alias(f)
            for f in ("null_date", "null_sku", "null_city", "null_payment")
        ],
        F.min(F.when(kind == "raw_date", value)).alias("earliest_date"),
        F.max(F.when(kind == "raw_date", value)).alias("latest_date"),
    )


def preview(df: DataFrame, order_by: list[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows in a total order (a per-task top-n, then a merge)."""
    return df.orderBy(*order_by).limit(n)


def daily_sales_preview(daily: DataFrame, n: int = 10) -> DataFrame:
    """First rows of the daily mart by date, then channel."""
    return preview(
        daily.select("sale_date", "channel", "total_transactions", "total_revenue", "return_rate_pct"),
        ["sale_date", "channel"],
        n,
    )


def unmatched_skus(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Sold codes that match no product, with volume and date range."""
    listed = products.select(normalize_sku("sku").alias("sku")).distinct()
    missing = clean.join(listed, on="sku", how="left_anti")
    return missing.groupBy("sku").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("is_returned")).alias("returned"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )


def canonical_city_udf():
    """Vectorised NFC + trim + lower-case of city names.

    Built as a closure so the function ships to executors by value and needs
    nothing beyond the standard library there.
    """

    def canonical(names: pd.Series) -> pd.Series:
        import unicodedata

        return names.map(
            lambda s: None if s is None else unicodedata.normalize("NFC", s).strip(" ").lower()
        )

    return F.pandas_udf(canonical, "string")


def city_name_variants(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """City spellings that differ only by case, surrounding spaces or Unicode form.

    Rows are counted per exact city first; the Unicode normalisation then
    runs as a vectorised function over that short list of distinct names,
    not over the sales.
    """
    per_city = (
        clean.filter(F.col("city") != rules.unknown_city)
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("transactions"))
        .withColumn("canonical", canonical_city_udf()("city"))
    )
    variants = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return (
        per_city.withColumn("variants", variants)
        .filter(F.col("variants") >= 2)
        .select("city", "canonical", "transactions", "variants")
    )


REPEAT_KEYS = [
    "source_file",
    "sale_date",
    "sku",
    "channel",
    "city",
    "payment_method",
    "is_returned",
    "is_event_day",
    "delivery_charges",
]


def repeated_sale_rows(clean: DataFrame) -> DataFrame:
    """Groups of distinct lines of one file with identical cleaned content.

    They stay separate sales; this only lists them for review. Input is one
    row per distinct line, so a re-delivered file creates no group by itself.
    """
    return (
        clean.groupBy(*REPEAT_KEYS)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line"))
        .filter(F.col("copies") >= 2)
    )


def event_flag_conflicts(clean: DataFrame) -> DataFrame:
    """Sale dates whose lines disagree on whether the day was an event day."""
    flag = F.col("is_event_day")
    agg = clean.groupBy("sale_date").agg(
        F.count_if(flag).alias("event_rows"),
        F.count_if(~flag).alias("non_event_rows"),
        F.count_if(flag.isNull()).alias("null_rows"),
    )
    return agg.filter((F.col("event_rows") > 0) & (F.col("non_event_rows") > 0)).withColumn(
        "majority",
        F.when(F.col("event_rows") > F.col("non_event_rows"), F.lit(True)).when(
            F.col("event_rows") < F.col("non_event_rows"), F.lit(False)
        ),
    )
