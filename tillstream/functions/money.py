"""Exact money arithmetic. Amounts stay decimal, so sums don't depend on the order of rows."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"

_CENT = Decimal("0.01")
_CENTS_UPPER_BOUND = 10**18


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def money_sum(amount: Column | str) -> Column:
    """Sum monetary amounts, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def line_gross() -> Column:
    """Return an order line's amount before discount and freight: ``sku_num * order_price``, or 0 if either is null."""
    return zero_if_null(F.col("sku_num") * F.col("order_price")).cast(MONEY_TOTAL_TYPE)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if ``denominator`` is 0. Decimal division would round to six places."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def proportional_share(part: Column, total: Column, amount: Column) -> Column:
    """Return ``amount * part / total`` to the nearest cent (ties toward positive infinity), or 0 if ``total`` is 0.

    Rounding uses integer division to avoid precision errors near half-cent boundaries. The common case of positive
    amounts that fit in a bigint uses bigint division; other values fall back to much slower decimal division.
    """
    dividend = _to_cents(part) * _to_cents(amount) * 2 + _to_cents(total)
    divisor = _to_cents(total) * 2
    fast_path = F.call_function(
        "div", dividend.try_cast("bigint"), divisor.cast("bigint")
    )
    # ``div`` truncates toward zero, so temporarily offset the quotient to be positive to get floor division.
    fallback = (
        F.call_function("div", dividend + divisor * _CENTS_UPPER_BOUND, divisor)
        - _CENTS_UPPER_BOUND
    )
    cents = F.coalesce(
        F.when((part >= 0) & (amount >= 0) & (total > 0), fast_path),
        F.when(total != 0, fallback),
        F.lit(0),
    )
    return (cents * _CENT).cast(MONEY_TYPE)


def _to_cents(amount: Column) -> Column:
    return (amount * 100).cast("decimal(38,0)")
