"""Exact half-up rounding of rates, shares and means."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions.measures import half_up_ratio, pct, safe_mean


def _expected(num, den, scale, multiplier=1):
    if den == 0 or num is None:
        return None
    q = Decimal(num) * multiplier / Decimal(den)
    return abs(q).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP) * (1 if q >= 0 else -1)


@settings(max_examples=1, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-10**12, 10**12), st.integers(0, 10**9)), min_size=1, max_size=300
    )
)
def test_half_up_ratio_matches_decimal_arithmetic(spark, pairs):
    # Include exact halves, the case floating point gets wrong.
    pairs = pairs + [(1005, 1000), (5, 2), (-5, 2), (1, 8), (2, 0), (3, 400)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = df.select(
        "a", "b", half_up_ratio("a", "b", 2, 38, multiplier=100).alias("p"),
        half_up_ratio("a", "b", 0, 38).alias("m0"),
    ).collect()
    for r in got:
        assert r.p == _expected(r.a, r.b, 2, 100), r
        assert r.m0 == _expected(r.a, r.b, 0), r


def test_decimal_means_and_percentages(spark):
    df = spark.createDataFrame(
        [(Decimal("10.005"), 1), (Decimal("2.50"), 2), (None, 3), (Decimal("0.00"), 0)],
        "s decimal(23,3), n long",
    )
    rows = df.select(safe_mean("s", "n", 2, 13).alias("m"), pct("n", F.lit(3)).alias("p")).collect()
    assert [r.m for r in rows] == [Decimal("10.01"), Decimal("1.25"), None, None]
    assert [r.p for r in rows] == [Decimal("33.33"), Decimal("66.67"), Decimal("100.00"), Decimal("0.00")]
