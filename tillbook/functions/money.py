"""Exact money arithmetic for the export columns.

Amounts are ``decimal(18,4)``, quantities ``decimal(12,3)`` and VAT rates
``decimal(7,4)`` percent.  Every value is computed exactly and rounded once to
cents, halves away from zero (Spark's ``round`` on decimals).  The operands are
kept at their narrow declared precisions on purpose: Spark sizes a decimal
quotient from its operands, and narrow operands leave 13 to 17 fraction digits
in the quotient, far more than needed to round to cents without a double
rounding error (the closest an exact quotient can come to a half cent without
hitting it is about 4e-9).  Widening an operand to ``decimal(38,18)`` would
cut the quotient to 6 digits.

VAT is ``amount * r / (100 + r)`` - the amount minus its *unrounded* net -
never rounded gross minus rounded net, so net plus VAT may differ from the
gross by a cent.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

AMOUNT = T.DecimalType(18, 4)
QUANTITY = T.DecimalType(12, 3)
RATE = T.DecimalType(7, 4)
CENTS = T.DecimalType(20, 2)
CENTS_SUM = T.DecimalType(30, 2)


def _hundred() -> Column:
    return F.lit(100).cast(T.DecimalType(3, 0))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rate_lit(rate: Decimal | float | int | str) -> Column:
    """A VAT percent as a ``decimal(7,4)`` literal."""
    return F.lit(Decimal(str(rate))).cast(RATE)


def to_cents(value: Column) -> Column:
    """Round to 2 places, halves away from zero, typed ``decimal(20,2)``.

    A value too large for ``decimal(20,2)`` (only a unit price can get there,
    from a huge amount over a tiny quantity) becomes null instead of failing
    the whole job.
    """
    return F.round(value, 2).try_cast(CENTS)


def unit_price(amount: Column | str, quantity: Column | str) -> Column:
    """Tax-included unit price; null for a zero or missing quantity."""
    return to_cents(F.try_divide(_col(amount).cast(AMOUNT), _col(quantity).cast(QUANTITY)))


def gross(amount: Column | str) -> Column:
    """Tax-included amount rounded to cents."""
    return to_cents(_col(amount).cast(AMOUNT))


def net(amount: Column | str, rate: Column) -> Column:
    """Amount with VAT removed: ``amount * 100 / (100 + r)``, rounded once."""
    r = rate.cast(RATE)
    return to_cents(F.try_divide(_col(amount).cast(AMOUNT) * _hundred(), _hundred() + r))


def vat(amount: Column | str, rate: Column) -> Column:
    """VAT part: ``amount * r / (100 + r)``, rounded once."""
    r = rate.cast(RATE)
    return to_cents(F.try_divide(_col(amount).cast(AMOUNT) * r, _hundred() + r))


def cents_sum(value: Column) -> Column:
    """Sum of cent values, typed ``decimal(30,2)``."""
    return F.sum(value).cast(CENTS_SUM)
