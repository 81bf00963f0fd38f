"""Money columns: exact arithmetic, rounded once, halves away from zero."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.functions import money

SCHEMA = T.StructType(
    [
        T.StructField("amt", T.DecimalType(18, 4)),
        T.StructField("qty", T.DecimalType(12, 3)),
        T.StructField("rate", T.DecimalType(7, 4)),
    ]
)


def half_up(x: Fraction) -> Decimal:
    sign = -1 if x < 0 else 1
    q = abs(x) * 100
    cents = int(q) + (1 if q - int(q) >= Fraction(1, 2) else 0)
    return (Decimal(sign * cents) / 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def fits(value):
    """Values too large for decimal(20,2) come out null."""
    return value if value is not None and abs(value) < Decimal("1e18") else None


def expected(amt, qty, rate):
    a = Fraction(amt) if amt is not None else None
    r = Fraction(rate)
    unit = half_up(a / Fraction(qty)) if a is not None and qty not in (None, 0) else None
    gross = half_up(a) if a is not None else None
    net = half_up(a * 100 / (100 + r)) if a is not None and r != -100 else None
    vat = half_up(a * r / (100 + r)) if a is not None and r != -100 else None
    return fits(unit), fits(gross), fits(net), fits(vat)


def compute(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    out = df.select(
        money.unit_price("amt", "qty").alias("unit"),
        money.gross("amt").alias("gross"),
        money.net("amt", F.col("rate")).alias("net"),
        money.vat("amt", F.col("rate")).alias("vat"),
    )
    return [tuple(r) for r in out.collect()]


def test_documented_examples(spark):
    D = Decimal
    rows = [
        (D("22"), D("2"), D("10")),
        (D("7.5"), D("0"), D("10")),
        (D("0.03"), None, D("20")),
        (D("2.01"), D("2"), D("20")),
        (D("-11"), D("-1"), D("10")),
        (D("0.0050"), D("1"), D("10")),
        (D("-0.0050"), D("1"), D("10")),
        (D("0.0040"), D("1"), D("10")),
        (None, D("1"), D("10")),
    ]
    got = compute(spark, rows)
    assert got[0] == (D("11.00"), D("22.00"), D("20.00"), D("2.00"))
    assert got[1] == (None, D("7.50"), D("6.82"), D("0.68"))
    assert got[2] == (None, D("0.03"), D("0.03"), D("0.01"))  # net + VAT exceeds gross
    assert got[3] == (D("1.01"), D("2.01"), D("1.68"), D("0.34"))
    assert got[4][0] == D("11.00")
    assert got[5][1] == D("0.01") and got[6][1] == D("-0.01") and got[7][1] == D("0.00")
    assert str(got[7][1]) == "0.00"
    assert got[8] == (None, None, None, None)


amounts = st.decimals(min_value=Decimal("-100000"), max_value=Decimal("100000"), places=4, allow_nan=False)
quantities = st.one_of(
    st.none(), st.decimals(min_value=Decimal("-1000"), max_value=Decimal("1000"), places=3, allow_nan=False)
)
rates = st.sampled_from([Decimal("0"), Decimal("5.5"), Decimal("7"), Decimal("10"), Decimal("20"), Decimal("19.6")])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(amounts, quantities, rates), min_size=50, max_size=200))
def test_matches_exact_fractions(spark, rows):
    got = compute(spark, rows)
    for row, result in zip(rows, got):
        assert result == expected(*row), row


# Amounts around and far beyond the integer fast path, any declared rate.
big_amounts = st.decimals(
    min_value=Decimal("-99999999999999.9999"), max_value=Decimal("99999999999999.9999"), places=4, allow_nan=False
)
near_limit = st.sampled_from(
    [Decimal("9999999.9999"), Decimal("-9999999.9999"), Decimal("10000000"), Decimal("-10000000.0001")]
)
all_rates = st.decimals(min_value=Decimal("-99.9999"), max_value=Decimal("999.9999"), places=4, allow_nan=False)
small_qty = st.decimals(min_value=Decimal("-0.005"), max_value=Decimal("0.005"), places=3, allow_nan=False)


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(st.one_of(big_amounts, near_limit, amounts), st.one_of(quantities, small_qty), all_rates),
        min_size=50,
        max_size=200,
    )
)
def test_matches_exact_fractions_everywhere(spark, rows):
    got = compute(spark, rows)
    for row, result in zip(rows, got):
        assert result == expected(*row), row
